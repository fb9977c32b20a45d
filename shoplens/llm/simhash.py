"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few of them. To find all
pairs within a radius without comparing all pairs, every fingerprint is put
into 2^(radius+1) - 1 hash tables, each keyed by the bits under one mask. The
masks come from a linear code: bit i has a random code word c(i) of radius + 1
bits, and mask v holds the bits whose c(i) has an odd overlap with v. For any
`radius` bit positions some v is orthogonal to all their code words, so two
fingerprints that differ in these positions only agree under mask v: no pair
within the radius is missed, whichever code words were drawn.

Every table here can have as many rows as there are documents, or more, so all
joins are merge joins; a broadcast would gather one side in the driver.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.groups import sorted_groups, star_edges
from shoplens.llm.tables import read_table, stored
from shoplens.operators.components import connected_components

BITS = 64
# Members of one bucket that are compared in one piece; larger buckets are split.
BLOCK = 2048
# Shingle hashes whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit number.

    Letters A-Z count as a-z and ASCII white space separates words. A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends.tolist()]
    n = max(1, len(words) - shingle + 1)
    stops = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = slice(at, min(n, at + SHINGLES_AT_ONCE))
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part], stops[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int, seed: int = 1) -> list[int]:
    """Masks under one of which any two numbers within the radius agree (signed 64-bit)."""
    draw = random.Random(seed)
    code = [draw.randrange(1, 2 ** (radius + 1)) for _ in range(BITS)]
    masks = [sum(1 << i for i, c in enumerate(code) if (c & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(prints: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all ids whose fingerprints are within the radius of each other.

    prints has one row (id, fingerprint) for each different fingerprint. A
    bucket's members come out as stars around their smallest id, not as pairs.
    A bucket of more than `block` members is dealt into blocks, and each two
    blocks meet in a group of their own, so no task has to hold a large bucket.
    """
    tables = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                       for i, m in enumerate(covering_masks(radius))])
    members = prints.select("id", "fingerprint", F.explode(tables).alias("bucket"))
    blocks = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = members.join(blocks.hint("merge"), "bucket").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
                     "id", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in sorted_groups(batches):
            def linked(rows: slice, bits=values.view(np.uint64)) -> np.ndarray:
                return np.bitwise_count(bits[rows, None] ^ bits[None, :]) <= radius
            yield star_edges(ids, linked)

    return met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Two documents are linked when their fingerprints differ in at most
    `radius` bits; component_id is the smallest doc_id that links lead to. Null
    and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows give repeated results. A row without doc_id gets the smallest
    doc_id that shares its fingerprint or is linked to it, and null if there is
    none. Other columns are ignored; an empty table gives no rows.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = near_links(firsts.where(F.col("id").isNotNull()), radius)
    groups = connected_components(links, "a", "b")
    known = firsts.join(groups.hint("merge"), firsts["id"] == groups["vertex"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(known.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group, the row with the smallest doc_id.

    Repeated rows of one doc_id count as copies of each other. Rows without
    doc_id cannot be told apart and all stay.
    """
    found = near_duplicates(documents, shingle, radius)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (documents.join(dropped.hint("merge"), "doc_id", "left_anti").withColumn("_nameless", nameless)
            .dropDuplicates(["doc_id", "_nameless"]).select(*documents.columns))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
