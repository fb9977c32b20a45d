"""Mixing the sources of a corpus to target weights by Poisson replication.

A source that should make up twice its present share is repeated twice on
average, one that should halve is kept half the time. Each document draws its
number of copies from a Poisson distribution around its source's rate, so no
source has to be counted off or sorted, and every document is decided alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table, stored

# Without target weights a source weighs its size to this power, which lifts small sources.
SMOOTHING = 0.7

# A larger rate is the sum of several equal ones of this size at most, and each has its own draw.
LARGEST_RATE = 64

# Distribution function of a Poisson variable with mean _mean at 0, 1, 2, ... up to
# where less than 2^-53 is left.
_POISSON = """
aggregate(
  sequence(1, cast(ceil(_mean + 12 * sqrt(_mean)) as int) + 24),
  named_struct('log', -_mean, 'cdf', array(exp(-_mean))),
  (s, k) -> named_struct(
    'log', s.log + ln(_mean) - ln(k),
    'cdf', concat(s.cdf, array(element_at(s.cdf, -1) + exp(s.log + ln(_mean) - ln(k))))),
  s -> s.cdf)
"""


def size() -> Column:
    """What a document adds to its source's size: its characters, and one for its end."""
    return F.coalesce(F.char_length("text"), F.lit(0)).cast("double") + 1


def repetition_rates(documents: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """(source, rate): how often each source's documents are repeated on average.

    The rates keep the size of the corpus and give each source its share of the
    weights. A source that weights doesn't name has weight 0 and is left out.
    """
    sizes = documents.groupBy("source").agg(F.sum(size()).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(SMOOTHING))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map()
        weight = F.coalesce(F.try_element_at(given.cast("map<string,double>"), F.coalesce("source", F.lit(""))), F.lit(0.0))
    sizes = stored(sizes.withColumn("weight", weight), "source-sizes")
    whole, share = sizes.agg(F.sum("size"), F.sum("weight")).first()
    return sizes.where("weight > 0").select(
        "source", (F.col("weight") / F.lit(share or 1.0) * F.lit(whole or 0.0) / F.col("size")).alias("rate"))


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 0) -> DataFrame:
    """The documents, repeated to the target weights of their sources and shuffled; copy numbers the copies from 0.

    weights maps sources to their target shares of all characters, in any unit;
    without it, shares are smoothed (see SMOOTHING). The number of copies
    depends on the seed, doc_id and text alone, so it is the same in every run,
    and repeated rows are drawn alike. Documents without a source form a source
    of their own, named "" in weights. Null texts count as empty. A column
    named copy is replaced. An empty table gives no rows.
    """
    draws = F.ceil(F.col("rate") / LARGEST_RATE).cast("int")
    rates = repetition_rates(documents, weights).select("source", draws.alias("_draws"), (F.col("rate") / draws).alias("_mean"))
    rates = stored(rates.select(F.col("source").alias("_source"), "_draws", F.expr(_POISSON).alias("_cdf")), "repetition-rates")
    kept = [c for c in documents.columns if c != "copy"]

    def drawn(k: Column) -> Column:
        # 53 random bits as a number from 0 up to 1.
        place = F.shiftrightunsigned(F.xxhash64("_random", k), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("_cdf", lambda c: c <= place))

    copies = F.aggregate(F.sequence(F.lit(1), "_draws"), F.lit(0), lambda n, k: n + drawn(k))
    repeated = documents.select(*kept).withColumn("_random", F.xxhash64(F.lit(seed), "doc_id", "text")).join(
        rates, F.col("source").eqNullSafe(F.col("_source"))).select(
        *kept, F.posexplode(F.array_repeat(F.lit(0), copies)).alias("copy", "_"))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy", "text")
    return repeated.select(*kept, "copy", place.alias("_place")).repartition("_place").sortWithinPartitions(
        "_place").drop("_place")


def mixed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table, its sources mixed to smoothed weights."""
    return mix_sources(read_table(spark, sf_dir, "documents"))
