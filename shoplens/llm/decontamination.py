"""Benchmark items that have leaked into documents.

A leaked item is a stretch of a document, about as long as the item, that has
nearly the same word shingles. The search goes in three steps:

1. Windows. A stretch that is similar to an item shares shingles with it, and
   where they stand tells where the stretch would begin. So the windows of a
   document are cut there, each as long as the item that the shingle is from.
   Documents that share no shingle with any item have none. A similar stretch
   even shares a run of shingles in a row, so it is enough to look at one
   shingle in as many words as the shortest such run is long.
2. Candidates. Windows and items get SimHash fingerprints of 64 bits, cut into
   blocks. If two fingerprints differ in no more than RADIUS bits, some block
   differs in one bit at most, so items are filed under each of their blocks and
   under its neighbours, and windows look up their own.
3. Check. Candidates are kept if their weighted shingles are similar enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import running
from shoplens.llm.tables import read_table, stored

SHINGLE = 5
SIMILARITY = 0.8
# First bit and width of the blocks of a fingerprint; with at most one differing
# bit in some block, all fingerprints within 2 * 9 - 1 bits are found.
BLOCKS = [(7 * i, 7) for i in range(8)] + [(56, 8)]
RADIUS = 2 * len(BLOCKS) - 1
# Shingles of all items that every task gets a copy of, at most; more are joined by shuffling.
COPIED_SHINGLES = 2_000_000


def words(text: str) -> Column:
    """The words of a text in small letters: what stands between ASCII white space, control characters and marks."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-/:-@\[-`{-\x7F]+"), "")


def shared_run(similarity: float) -> Column:
    """How many shingles in a row a stretch of at least this similarity shares with an item, at least.

    With n shingles on each side, no more than m = n (1 - s) / (1 + s) of the
    item's are missing. A changed word inside the item costs SHINGLE - 1 of them
    or more, so the others lie in at most m / (SHINGLE - 1) + 1 runs.
    """
    n = F.size("_all")
    missing = F.floor(n * F.lit((1 - similarity) / (1 + similarity)))
    return F.greatest(F.lit(1), F.floor((n - missing) / (F.floor(missing / (SHINGLE - 1)) + 1))).cast("int")


def shingles(of: str, step: int = 1) -> Column:
    """A hash of the words from each step-th position on, as far as a whole shingle follows."""
    last = F.size(of) - SHINGLE + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(of, i + k) for k in range(SHINGLE)]))


def weighted(of: str) -> Column:
    """Shingles with their number so far, so that a repeated shingle weighs as often as it occurs."""
    def number(before: Column, shingle: Column) -> Column:
        again = F.coalesce(before["shingle"] == shingle, F.lit(False))
        return F.struct(shingle.alias("shingle"), F.when(again, before["n"] + 1).otherwise(1).alias("n"))

    start = F.struct(F.lit(None).cast("long").alias("shingle"), F.lit(0).alias("n"))
    numbered = running(F.sort_array(of), start, number, "struct<shingle:bigint,n:int>")
    return F.transform(numbered, lambda s: F.xxhash64(s["shingle"], s["n"]))


def fingerprint(of: str) -> Column:
    """SimHash of an array of hashes: the bits that are set in over half of them."""
    def bit(i: Column) -> Column:
        ones = F.aggregate(of, F.lit(0), lambda n, h: n + F.getbit(h, i).cast("int"))
        one = F.call_function("shiftleft", F.lit(1).cast("bigint"), i)
        return F.when(2 * ones > F.size(of), one).otherwise(F.lit(0).cast("bigint"))

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), bit)
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))


def block_keys(of: str, neighbours: bool) -> Column:
    """Keys of the blocks of a fingerprint, with those one bit away if neighbours is set."""
    keys = []
    for i, (first, width) in enumerate(BLOCKS):
        block = F.shiftrightunsigned(of, first).bitwiseAND(F.lit((1 << width) - 1))
        for change in [0, *(1 << b for b in range(width))] if neighbours else [0]:
            keys.append(block.bitwiseXOR(F.lit(change)) + F.lit(i << 8))
    return F.array(*keys)


def leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, start, similarity) for each item found in a document, at its best place.

    start is the place of the first word. Similarity is the weight of the
    shingles that window and item share, over the weight of all they have.
    Case and punctuation don't count. Items under five words are too short to
    tell a leak from chance and are never found, nor are null texts. Rows
    without doc_id or item_id can't be named and are skipped. Of repeated rows
    the most similar one counts. Other columns are ignored. If either table is
    empty, there are no rows.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", words("text").alias("_words"))
    items = stored(items.select("item_id", F.size("_words").alias("n"), shingles("_words").alias("_all")).where(
        F.size("_all") > 0).select("item_id", "n", "_all", weighted("_all").alias("_item"), fingerprint("_all").alias(
            "_item_print")), "benchmark-items")
    known = items.select("n", F.posexplode("_all").alias("_at", "_shingle")).distinct()
    total, step = items.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.min(shared_run(similarity)), F.lit(1))).first()
    if total <= COPIED_SHINGLES:
        known = F.broadcast(known)
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", words("text").alias("_words"))
    found = texts.select("doc_id", F.size("_words").alias("_size"),
                         F.posexplode(shingles("_words", step)).alias("_nth", "_shingle"))
    # A window that would begin before the text or end after it is moved inside.
    start = F.greatest(F.lit(0), F.least(F.col("_nth") * step - F.col("_at"), F.col("_size") - F.col("n")))
    places = found.join(known, "_shingle").select("doc_id", start.alias("start"), "n").distinct()
    places = stored(places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("_places")), "window-places")
    near = documents.select("doc_id", "text").join(places, "doc_id").select("doc_id", "_places", words("text").alias("_words"))
    windows = near.select("doc_id", F.explode("_places").alias("_window"), "_words").select(
        "doc_id", "_window.start", "_window.n", F.slice("_words", F.col("_window.start") + 1, F.col("_window.n")).alias("_words"))
    windows = stored(windows.select("doc_id", "start", "n", shingles("_words").alias("_all")).select(
        "doc_id", "start", "n", weighted("_all").alias("_text"), fingerprint("_all").alias("_print")), "window-prints")
    # An item has windows of its own length, so it need not meet any others.
    filed = items.select("item_id", "n", "_item", "_item_print", F.explode(block_keys("_item_print", True)).alias("_block"))
    pairs = windows.withColumn("_block", F.explode(block_keys("_print", False))).join(filed, ["n", "_block"]).where(
        F.bit_count(F.col("_print").bitwiseXOR(F.col("_item_print"))) <= RADIUS)
    shared = F.size(F.array_intersect("_text", "_item"))
    scored = pairs.select("doc_id", "item_id", "start", (
        shared / (F.size("_text") + F.size("_item") - shared)).alias("similarity")).where(F.col("similarity") >= similarity)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"))).alias("_best"))
    return best.select("doc_id", "item_id", (-F.col("_best.col2")).alias("start"), "_best.similarity")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found; rows without doc_id stay."""
    return documents.join(leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *documents.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the benchmark table that are found in the documents table."""
    return leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
