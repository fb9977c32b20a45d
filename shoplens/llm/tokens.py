"""Token ids of a corpus in compact binary files.

The files are a Parquet folder of two parts:

vocabulary  one row (rank, token, n) for each token id in the corpus; rank 0 is
            the most frequent one
documents   one row for each document in ascending doc_id order, or in the order
            that the documents were given in: position,
            doc_id, n_tokens, control, data

A document's ids are stored as ranks. A rank takes one to four bytes in `data`,
lowest byte first, so the 256 most frequent ids take one byte each. `control`
holds the lengths apart from the data, two bits each, four to a byte from the
lowest bits up. A reader so knows from the control bytes alone where every rank
lies, and decodes all of them with table lookups instead of a loop.
`position` numbers the rows within each file in its lower 33 bits and the files
above them.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.tables import read_table, shared_path, stored

END_OF_DOCUMENT = 2
FILE_BITS = 33

# By control byte: the length of each of its four ranks, their sum, and for each
# of the 16 bytes of four unpacked ranks its place in the data and whether it is there.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
TOTALS = LENGTHS.sum(1)
PRESENT = np.arange(4) < LENGTHS[:, :, None]
PLACES = ((np.cumsum(LENGTHS, 1) - LENGTHS)[:, :, None] + np.arange(4)) * PRESENT
PRESENT, PLACES = PRESENT.reshape(256, 16), PLACES.reshape(256, 16)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ranks below 2^32."""
    ranks = ranks.astype("<u4")
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    codes = np.pad(codes, (0, -len(codes) % 4)).reshape(-1, 4)
    return (codes << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n ranks that pack() wrote."""
    groups = np.frombuffer(control, np.uint8)
    starts = np.cumsum(TOTALS[groups]) - TOTALS[groups]
    padded = np.frombuffer(data + bytes(16), np.uint8)
    return (padded[starts[:, None] + PLACES[groups]] * PRESENT[groups]).view("<u4").ravel()[:n]


# White space before a space; the space then doesn't belong to what follows it.
DOUBLE_SPACE = re.compile(r"\s ")
AFTER_WORD = re.compile(r"(?<=\S) ")


class Encoder:
    """Token ids of whole texts, by the tokenizers library.

    A byte-level BPE vocabulary never joins a word with the space after it. So
    a text may be cut at each space that follows a word, and the ids of its
    pieces, put together, are those of the text. Most pieces come again and
    again, so their ids are kept; the new ones of many texts are encoded in one
    go and told apart by their length in bytes. With other kinds of vocabulary
    each text is encoded as it is. plain takes the names of special tokens
    within texts for ordinary text.
    """

    # Pieces of a generation: the last one and the one before are kept. Longer pieces hardly come again.
    KEPT = 150_000
    LONGEST = 64
    AT_ONCE = 10_000

    def __init__(self, path: str, plain: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.width = Tokenizer.from_file(path), id_type(path)
        self.tokenizer.encode_special_tokens = plain
        made = json.loads(self.tokenizer.to_str())
        cut = made["pre_tokenizer"] or {}
        self.by_piece = (
            (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex"), made["normalizer"])
            == ("ByteLevel", False, True, None) and not any(" " in t["content"] for t in made["added_tokens"]))
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, encoded as it is."""
        return [np.array(e.ids, self.width).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: set[str]) -> None:
        """Put the ids of each piece, with a space in front, among the known ones."""
        if len(self.known) > self.KEPT:
            self.older, self.known = self.known, {}
        new = pieces - self.known.keys()
        again = new & self.older.keys()
        self.known.update([(p, self.older[p]) for p in again])
        new -= again
        # White space at the end of a piece would join the space of the next one.
        odd = [p for p in new if not p or p != p.strip()]
        self.known.update(zip(odd, self.whole([f" {p}" for p in odd])))
        plain = [*new.difference(odd)]
        for i in range(0, len(plain), self.AT_ONCE):
            part = plain[i:i + self.AT_ONCE]
            self.known.update(zip(part, self.together(part)))

    def gives_back(self, text: str, ids: bytes) -> bool:
        """Whether the bytes of the ids are those of the text, so that lengths tell where a piece ends."""
        return True

    def together(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with a space in front, from encoding all of them as one text."""
        text = f" {' '.join(pieces)}"
        ids = self.whole([text])[0]
        if not self.gives_back(text, ids):
            return self.whole([f" {p}" for p in pieces])
        ends = np.cumsum(self.sizes[np.frombuffer(ids, self.width)])
        lengths = [*map(len, pieces)] if text.isascii() else [len(p.encode()) for p in pieces]
        stops = (np.searchsorted(ends, np.cumsum(np.array(lengths) + 1)) + 1) * np.dtype(self.width).itemsize
        return [ids[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian integers of the width that the vocabulary needs."""
        if not self.by_piece:
            return self.whole(texts)
        cut = [AFTER_WORD.split(t) if DOUBLE_SPACE.search(t) else t.split(" ") for t in texts]
        starts = self.whole([pieces.pop(0) for pieces in cut])
        pieces = set().union(*cut)
        self.learn(pieces)
        found = [start + b"".join(map(self.known.__getitem__, pieces)) for start, pieces in zip(starts, cut)]
        for piece in pieces:
            if len(piece) > self.LONGEST:
                del self.known[piece]
        return found


@functools.cache
def encoder(path: str, plain: bool = False) -> Encoder:
    """This process's encoder of a vocabulary file; what it has learnt serves all tasks of the process."""
    return Encoder(path, plain)


def token_ids(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, place) of every document, the end id included; ids are little-endian 16-bit or 32-bit integers.

    place grows with the order of the documents.
    """
    end = np.array([END_OF_DOCUMENT], id_type(vocabulary)).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            ids = [found + end for found in encode([t or "" for t in batch.column(1).to_pylist()])]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), batch.column(2)], ["doc_id", "ids", "place"])

    return documents.select("doc_id", "text", F.monotonically_increasing_id().alias("place")).mapInArrow(
        run, "doc_id long, ids binary, place long")


def id_type(vocabulary: str) -> str:
    """Integers wide enough for the ids of a vocabulary file."""
    return "<u2" if Tokenizer.from_file(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"


def ranked_vocabulary(ids: DataFrame, width: str) -> np.ndarray:
    """(token, n) of every id in the corpus, most frequent first; as long as the vocabulary at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for row in batch.column(0):
                one = np.bincount(np.frombuffer(row.as_py(), width))
                if len(one) > len(counts):
                    counts = np.pad(counts, (0, len(one) - len(counts)))
                counts[:len(one)] += one
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["token", "n"])

    found = ids.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = np.array([tuple(r) for r in found.collect()], np.int64).reshape(-1, 2)
    return rows[np.lexsort((rows[:, 0], -rows[:, 1]))]


def write_tokens(documents: DataFrame, path: str, vocabulary: str, in_order: bool = False) -> None:
    """Encode all documents and write the two parts of the format described above.

    Null texts count as empty: such a document holds the end id only. Rows
    without doc_id come first; repeated rows are kept and follow each other.
    With in_order, all rows stay in the order of the table instead, such as a
    random one. An empty table gives files without rows.
    """
    spark, width = documents.sparkSession, id_type(vocabulary)
    ids = stored(token_ids(documents, vocabulary), "token-ids")
    ranked = ranked_vocabulary(ids, width)
    ranks = np.zeros(int(ranked[:, 0].max(initial=0)) + 1, np.uint32)
    ranks[ranked[:, 0]] = np.arange(len(ranked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(row.as_py(), width) for row in batch.column(1)]
            packed = [pack(ranks[f]) for f in found]
            yield pa.record_batch([batch.column(0), pa.array([len(f) for f in found], pa.int64()),
                                   pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())],
                                  ["doc_id", "n_tokens", "control", "data"])

    # Ids are packed after sorting: finding the ranges to sort by then reads no ids.
    order = ["place"] if in_order else ["doc_id", "ids"]
    ordered = ids.repartitionByRange(order[0]).sortWithinPartitions(*order)
    coded = ordered.mapInArrow(run, "doc_id long, n_tokens long, control binary, data binary")
    coded.select(F.monotonically_increasing_id().alias("position"), "*").write.option(
        "compression", "zstd").parquet(f"{path}/documents")
    table = pa.table({"rank": np.arange(len(ranked)), "token": ranked[:, 0], "n": ranked[:, 1]})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/vocabulary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(position, doc_id, ids) of files that write_tokens wrote; ids are little-endian unsigned 32-bit integers."""
    ranked = spark.read.parquet(f"{path}/vocabulary").select("rank", "token").collect()
    tokens = np.zeros(max(1, len(ranked)), "<u4")
    for rank, token in ranked:
        tokens[rank] = token

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in (3, 4, 2)))
            ids = [tokens[unpack(*row)].tobytes() for row in rows]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(ids, pa.binary())], ["position", "doc_id", "ids"])

    files = spark.read.parquet(f"{path}/documents").select("position", "doc_id", "n_tokens", "control", "data")
    return files.mapInArrow(run, "position long, doc_id long, ids binary")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    start is the number of ids of all documents before it, n_tokens counts the
    end id, and ids_crc32 is the CRC-32 of all its ids as 32-bit integers.
    """
    rows = stored(read_tokens(spark, path).select(
        "position", "doc_id", F.shiftright("position", FILE_BITS).alias("file"),
        F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")), "token-digests")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(documents: DataFrame, vocabulary: str | None = None, in_order: bool = False) -> DataFrame:
    """Write the documents as token files in the shared folder, and return their digests read from there.

    in_order keeps the order of the documents, see write_tokens.
    """
    path = shared_path(documents.sparkSession, "tokens")
    write_tokens(documents, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), in_order)
    return token_digests(documents.sparkSession, path)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the documents table to token files; one digest row for each document."""
    return encode_corpus(read_table(spark, sf_dir, "documents"))
