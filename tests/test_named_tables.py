"""The clean tables that all jobs share by name."""

import pytest

from shoplens import jobs
from shoplens.sources.tables import NamedTable
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("name", ["clean_customers", "clean_orders", "clean_order_items", "clean_products"])
def test_clean_tables_are_read_by_name(spark, small_dir, name):
    expected = rows_of_spark(getattr(jobs, name)(spark, small_dir))
    assert expected
    assert_same_rows(rows_of_spark(spark.table(name)), expected)


@pytest.mark.parametrize("name, key", [("clean_customers", "customer_id"), ("clean_orders", "order_id")])
def test_streams_and_merges_change_the_same_table(spark, small_dir, name, key):
    getattr(jobs, name)(spark, small_dir)
    whole = rows_of_spark(spark.table(name))
    table = NamedTable(spark, name, small_dir)
    table.replace(table.read().where(f"{key} % 3 = 0"))
    getattr(jobs, f"streaming_{name}")(spark, small_dir)
    assert len(rows_of_spark(spark.table(name))) == len(whole)
    table.merge(table.read().where(f"{key} % 5 = 0").withColumn(key, -table.read()[key]), key)
    assert spark.table(name).count() > len(whole)
    getattr(jobs, f"upsert_{name}")(spark, small_dir)
    assert_same_rows(rows_of_spark(spark.table(name).where(f"{key} >= 0 or {key} is null")), whole)


def test_a_name_moves_to_the_table_of_another_export(spark, scratch):
    first, second = (NamedTable(spark, "moving", f"{scratch}/it's {x}") for x in "ab")
    first.replace(spark.range(3).toDF("k"))
    reader = spark.table("moving")
    assert first.exists() and not second.exists()
    second.replace(spark.range(5).toDF("k"))
    assert second.exists() and not first.exists()
    assert (reader.count(), spark.table("moving").count()) == (3, 5)
    second.replace(spark.createDataFrame([("x",)], "other string"))
    assert rows_of_spark(spark.table("moving")) == [("x",)]
