"""Reports of marked places in texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places in a text, in code points, end exclusive; ord is the position of the kind in the list of all kinds.
SPANS = "array<struct<start:int,ord:int,end:int,kind:string>>"


def span_report(found: DataFrame, column: str, base: list[str]) -> DataFrame:
    """Counts of the base kinds, which come first in the order of kinds, a digest of their places, and all places as text."""
    def of(kind: str) -> Column:
        return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(places(F.filter(column, lambda s: s["ord"] < len(base))).cast("binary"), 256).alias("base_sha256"),
        places(F.col(column)).alias("spans"))
