"""Removing word sequences that an earlier document has too.

All windows of WINDOW words are compared, across the whole corpus, without
moving every window. The minimiser of a window is the smallest hash of its
GRAM-word sequences. Neighbouring windows mostly share it, and equal windows
always do. So a stretch of windows with one minimiser (a super-k-mer) can travel
as one packed string to the bucket of its minimiser, and equal windows meet.

Most minimisers occur in one document only. A first pass over the minimisers
alone finds those of two documents or more, and only their stretches travel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table, stored

WINDOW = 13
GRAM = 5
# Text that a bucket of minimisers stands for, in bytes, and stretches of one minimiser that one task compares.
BUCKET_BYTES = 16 << 20
STRETCHES = 100_000

_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, GRAM + 1)], np.uint64)


def stretches(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each stretch of a document."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    each = np.array([zlib.crc32(w) for w in words], np.uint64) + np.uint64(1)
    grams = len(words) - GRAM + 1
    mixed = sum(each[k:k + grams] * _POWERS[k] for k in range(GRAM))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    windows = len(words) - WINDOW + 1
    least = mixed[:windows].copy()
    for k in range(1, WINDOW - GRAM + 1):
        np.minimum(least, mixed[k:k + windows], out=least)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return least[starts].view(np.int64), starts.astype(np.int32), np.diff(starts, append=windows).astype(np.int32)


def shared(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Rows (minimiser, doc_id, start, n) in order, which of them have a minimiser of two documents, and which to compare on.

    The first and last row of a minimiser of two documents are enough to tell rows elsewhere that it occurs here. All
    rows of any other one go on, as only rows elsewhere can show that they are shared.
    """
    order = np.lexsort((columns[1], columns[0]))
    columns = [c[order] for c in columns]
    new = np.append(True, columns[0][1:] != columns[0][:-1])[:len(order)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order))[:len(first)] - 1
    several = np.repeat(columns[1][first] != columns[1][last], last - first + 1)
    open_ = ~several
    open_[first], open_[last] = True, True
    return columns, several, open_


NAMES = ["minimiser", "doc_id", "start", "n"]


def by_bucket(buckets: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket that occurs, with its part of every column as a list; the order within a bucket stays."""
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.record_batch([pa.array(found, pa.int32())] + [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns],
                           ["bucket", *NAMES])


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """(minimiser, doc_id, start, n) of the stretches whose minimiser occurs in two documents or more.

    Each task first compares the documents that it reads; of a minimiser that
    several of them have, no more than two stretches go on to its bucket.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches((t or b"").split()) for t in batch.column(1).to_pylist()]
            if not found:
                continue
            ids = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            values, starts, sizes = (np.concatenate(part) for part in zip(*found))
            columns, several, open_ = shared([values, ids, starts, sizes])
            # Stretches that are known to be repeated go to bucket -1 - k, whose rows only pass through.
            place = (columns[0] % buckets).astype(np.int32)
            yield by_bucket(place[open_], [c[open_] for c in columns])
            yield by_bucket(-1 - place[several], [c[several] for c in columns])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        columns = [table[name].combine_chunks().flatten().to_numpy() for name in NAMES]
        if key[0].as_py() >= 0:
            columns, several, _ = shared(columns)
            columns = [c[several] for c in columns]
        return pa.table(dict(zip(NAMES, columns)))

    sketches = documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        sketch, "bucket int, minimiser array<long>, doc_id array<long>, start array<int>, n array<int>")
    return sketches.groupBy("bucket").applyInArrow(compare, "minimiser long, doc_id long, start int, n int")


def compressed(documents: DataFrame) -> DataFrame:
    """(doc_id, text): texts as compressed bytes, which go through two shuffles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [pack(t or b"") for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, text binary")


def words_of(packed: bytes) -> list[bytes]:
    """The words of a compressed text."""
    return zstandard.decompress(packed).split()


def earlier_windows(texts: DataFrame) -> DataFrame:
    """(doc_id, first): the first word of each window that a smaller doc_id has too.

    texts has (doc_id, text, stretches), texts compressed. Within a minimiser the stretches come
    by doc_id, so the first document with a window is the smallest one. A
    minimiser with many stretches is dealt to several tasks by doc_id; windows
    that are new to one of them are then compared among them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                rows += [(s["minimiser"], s["part"], doc_id, s["start"], b" ".join(words[s["start"]:s["start"] + s["n"] + WINDOW - 1]))
                         for s in found]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["minimiser", "part", "doc_id", "start", "words"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, seen = None, {}
        for batch in batches:
            rows: list[tuple] = []
            for minimiser, part, doc_id, start, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if (minimiser, part) != group:
                    group, seen = (minimiser, part), {}
                words = packed.split(b" ")
                for i in range(len(words) - WINDOW + 1):
                    window = b" ".join(words[i:i + WINDOW])
                    if seen.setdefault(window, doc_id) < doc_id:
                        rows.append((doc_id, start + i, None))
                    elif part >= 0:
                        rows.append((doc_id, start + i, window))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary()))],
                                  ["doc_id", "first", "open"])

    packed = texts.mapInArrow(cut, "minimiser long, part int, doc_id long, start int, words binary")
    packed = packed.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part", "doc_id")
    found = stored(packed.mapInArrow(count, "doc_id long, first int, open binary"), "repeated-windows")
    undecided = found.where(F.col("open").isNotNull())
    least = undecided.groupBy("open").agg(F.min("doc_id").alias("least"))
    later = undecided.join(least, "open").where(F.col("doc_id") > F.col("least"))
    return found.where(F.col("open").isNull()).select("doc_id", "first").unionByName(later.select("doc_id", "first"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document; kept is its text without the repeated words.

    Words are what stands between ASCII white space, and kept ones are joined by
    single spaces. A word goes if it lies in a window of WINDOW words that also
    stands in a document with a smaller doc_id, whatever goes from that one.
    Null texts have no words. Rows without doc_id have no place in the order:
    they lose nothing and nothing goes because of them. Rows that repeat a
    doc_id count as one document, and lose the words at the same places. Other
    columns are ignored.
    """
    ordered = documents.where(F.col("doc_id").isNotNull())
    found = stored(repeated_stretches(ordered), "repeated-stretches")
    common = found.groupBy("minimiser").agg(F.count("*").alias("many")).where(F.col("many") > STRETCHES)
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("many") / STRETCHES)), F.lit(-1)).cast("int")
    found = found.join(common, "minimiser", "left").select("doc_id", F.struct("minimiser", part.alias("part"), "start", "n").alias("s"))
    by_document = found.groupBy("doc_id").agg(F.collect_set("s").alias("stretches"))
    texts = stored(compressed(documents).join(by_document, "doc_id", "left"), "texts")
    gone = earlier_windows(texts.where(F.col("stretches").isNotNull())).groupBy("doc_id").agg(
        F.collect_set("first").alias("gone"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, firsts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = words_of(text)
                stays = np.ones(len(words), bool)
                for first in firsts or ():
                    stays[first:first + WINDOW] = False
                sizes.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join([w for w, s in zip(words, stays) if s] if firsts else words))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    schema = "doc_id long, n_words long, n_removed long, kept binary"
    whole = texts.where(F.col("stretches").isNull()).select("doc_id", "text", F.lit(None).cast("array<int>").alias("gone"))
    cut = texts.where(F.col("stretches").isNotNull()).select("doc_id", "text").join(gone, "doc_id", "left")
    return whole.unionByName(cut).mapInArrow(keep, schema)


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document of the documents table, as a SHA-256 digest."""
    return without_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
