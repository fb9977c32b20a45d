"""Sorting and top-k.

A global top-k is an ordered limit, which Spark runs as a per-partition
top-k followed by one small merge (no full sort, no single hot task). Ties
on the metric are broken by the output keys so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, k: int, *ties: str) -> DataFrame:
    """The k rows with the largest metric, largest first."""
    return df.orderBy(F.col(metric).desc(), *[F.col(t).asc() for t in ties]).limit(k)


def top_k_per_group(df: DataFrame, group: str, metric: str, k: int, *ties: str) -> DataFrame:
    """The k rows with the largest metric within each group.

    row_number() <= k lets Spark keep only k rows per group in each map task
    before the shuffle, so a large group sends at most k rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.col(metric).desc(), *[F.col(t).asc() for t in ties])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def mirror_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    """Add the swapped copy of every row of a symmetric pair count kept as left < right."""
    others = [c for c in df.columns if c not in (left, right)]
    both = F.array(F.struct(left, right), F.struct(F.col(right).alias(left), F.col(left).alias(right)))
    return df.select(F.inline(both), *others)
