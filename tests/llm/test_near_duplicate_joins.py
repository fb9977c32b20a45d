"""Tables that grow with the corpus are never gathered in the driver."""

import pytest

from shoplens.llm.simhash import near_duplicates, near_links, one_of_each


@pytest.fixture()
def documents(spark):
    # Made-up texts; each comes in two copies.
    return spark.createDataFrame([(i, f"text number {i // 2} of a made up corpus") for i in range(40)], "doc_id long, text string")


def joins(df):
    """The plan as it ran."""
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_are_found_without_broadcasts(spark, documents):
    rows, plan = joins(near_duplicates(documents))
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in range(40)}
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    links, plan = joins(near_links(spark.createDataFrame([(1, 0), (2, 1), (3, -1)], "id long, fingerprint long"), 4))
    assert [tuple(r) for r in links] == [(2, 1)]
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_are_dropped_without_broadcasts(documents):
    rows, plan = joins(one_of_each(documents))
    assert sorted(r["doc_id"] for r in rows) == list(range(0, 40, 2))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
