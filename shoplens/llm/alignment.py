"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

Each text is encoded with both vocabularies. Wherever a token of both ends at
the same byte the text is cut, and the tokens between two cuts form a group. The
tokens of a group are linked with each other. How many documents hold a link
tells how well two ids go together, for example to carry embeddings over from
one vocabulary to the other.

Most groups are one token on either side, with the same bytes. For these an
array, made once, gives the partner of every id, and counting them takes one
number for each id of the vocabulary. Only links outside that array travel as
pairs of ids.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoplens.llm.tables import read_table, stored
from shoplens.llm.tokens import Encoder, encoder

# Pairs of ids whose counts every task gets, at most. So many pairs can have more than this part of all rows.
COMMON = 1_000_000
# Links that a task adds up before it sends their counts on.
ROWS_AT_ONCE = 2_000_000
# Text that is encoded, and tokens that are aligned, at once.
CHARACTERS, TOKENS = 1 << 20, 1 << 17


class PieceEncoder(Encoder):
    """Ids of a vocabulary of pieces, none of which goes on over a space after a word. Texts start with a space."""

    def __init__(self, model: SentencePieceProcessor, table: list[bytes]) -> None:
        self.model, self.table = model, table
        self.width, self.sizes = "<u2" if len(table) <= 1 << 16 else "<u4", np.array([*map(len, table)])
        self.by_piece = not any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(len(table)))
        self.space = model.piece_to_id("▁")
        self.known, self.older = {}, {}

    def whole(self, texts: list[str]) -> list[bytes]:
        # The model puts a space in front itself, but not of nothing.
        found = self.model.encode([t[1:] for t in texts], num_threads=1)
        return [np.array([self.space] if t == " " else ids, self.width).tobytes() for t, ids in zip(texts, found)]

    def gives_back(self, text: str, ids: bytes) -> bool:
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids, self.width).tolist())) == text.encode()


class Vocabularies:
    """A byte-level vocabulary (A) and one of pieces (B), with the bytes of every id and each A id's partner in B."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.first = encoder(byte_path, plain=True)
        model = SentencePieceProcessor(model_file=piece_path)
        # Byte-level tokens spell visible characters as themselves and all other bytes, in order, from U+0100 on.
        visible = [b for b in range(0x21, 0x100) if chr(b).isprintable()]
        letters = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(0x100)) - set(visible)))}
        ids = self.first.tokenizer.get_vocab()
        self.first_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.first_bytes[i] = bytes(letters[c] for c in token)
        self.second_bytes = [
            bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]
        self.second = PieceEncoder(model, self.second_bytes)
        # Where several B ids have the same bytes the first whole piece is the partner.
        same = {b: i for i, b in reversed([*enumerate(self.second_bytes)]) if model.is_byte(i)}
        same |= {b: i for i, b in reversed([*enumerate(self.second_bytes)])
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.partner = np.array([same.get(b, -1) for b in self.first_bytes])
        self.sizes = tuple(np.array([*map(len, table)]) for table in (self.first_bytes, self.second_bytes))
        self.digits = tuple(decimal(len(table)) for table in (self.first_bytes, self.second_bytes))

    def encode(self, texts: list[str]) -> list[list[np.ndarray]]:
        """A and B ids of each text with a space in front; none if the ids don't give back its bytes."""
        spaced = [f" {t}" if t else "" for t in texts]
        a, b = ([np.frombuffer(ids, side.width).astype(np.int64) for ids in side.encode(spaced)] for side in (self.first, self.second))
        # Byte-level ids that are put together from pieces lose nothing.
        checked = [(self.second_bytes, b)] if self.first.by_piece else [(self.first_bytes, a), (self.second_bytes, b)]
        for i, text in enumerate(spaced):
            if any(b"".join(map(table.__getitem__, ids[i].tolist())) != text.encode() for table, ids in checked):
                a[i] = b[i] = np.zeros(0, np.int64)
        return [a, b]


def decimal(n: int) -> np.ndarray:
    """The decimal digits of each number below n, filled up with zero bytes in front."""
    width = len(str(n))
    text = "".join(f"{i:>{width}}" for i in range(n)).replace(" ", "\0")
    return np.frombuffer(text.encode(), np.uint8).reshape(n, width)


@functools.cache
def vocabularies(byte_path: str, piece_path: str) -> Vocabularies:
    """This process's pair of vocabularies."""
    return Vocabularies(byte_path, piece_path)


def aligned(both: Vocabularies, *encoded: list[np.ndarray]) -> pa.RecordBatch:
    """What ALIGNED holds of each text, from its A and B ids."""
    widths, texts = (len(both.first_bytes), len(both.second_bytes)), encoded[0]
    text = [np.repeat(np.arange(len(texts)), [*map(len, ids)]) for ids in encoded]
    ids = [np.concatenate(side) for side in encoded]
    # Both sides of a text have as many bytes, so positions count on from one text to the next.
    ends = [np.cumsum(sizes[i]) for sizes, i in zip(both.sizes, ids)]
    at = np.searchsorted(ends[1], ends[0])
    last = [np.isin(ends[0], ends[1][at[at < len(ends[1])]], assume_unique=True), np.zeros(len(ids[1]), bool)]
    last[1][at[last[0]]] = True
    group = [np.cumsum(cut) - cut for cut in last]
    members = [np.bincount(g, minlength=int(last[0].sum())) for g in group]
    group_text = text[0][last[0]]

    # A decimal id and a mark for each token, the A ids of a group before its B ids.
    before = np.cumsum(members[1]) - members[1], np.cumsum(members[0])
    written = np.zeros((len(ids[0]) + len(ids[1]), max(d.shape[1] for d in both.digits) + 1), np.uint8)
    for digits, side, g, offset, cut, mark in zip(both.digits, ids, group, before, last, b"|;"):
        place = np.arange(len(side)) + offset[g]
        written[place, :digits.shape[1]] = digits[side]
        written[place, -1] = np.where(cut, mark, ord(","))
    ends_text = np.cumsum(np.bincount(np.concatenate(text), minlength=len(texts)))
    stops = np.concatenate([[0], np.cumsum(np.count_nonzero(written, 1))])[ends_text].tolist()
    packed = written[written > 0].tobytes()
    digests = [hashlib.sha256(packed[a:b - 1]).hexdigest() if b > a else "" for a, b in zip([0, *stops], stops)]

    # Groups of one token on either side, and the distinct ids of all others.
    single = (members[0] == 1) & (members[1] == 1)
    sides = []
    for side, g, width in zip(ids, group, widths):
        found, n = np.unique(g[~single[g]] * width + side[~single[g]], return_counts=True)
        sides.append((found // width, found % width, n))
    (ga, a, na), (gb, b, nb) = sides
    start, size = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right") - np.searchsorted(gb, ga)
    left = np.repeat(np.arange(len(a)), size)
    right = np.arange(len(left)) - np.repeat(np.cumsum(size) - size, size) + start[left]
    firsts = np.concatenate([ids[0][single[group[0]]], a[left]])
    seconds = np.concatenate([ids[1][single[group[1]]], b[right]])
    times = np.concatenate([np.ones(int(single.sum()), np.int64), na[left] * nb[right]])
    where = np.concatenate([group_text[single], group_text[ga[left]]])

    columns = [np.bincount(t, minlength=len(texts)) for t in (*text, group_text)]
    columns.append(np.bincount(where, times, len(texts)).astype(np.int64))
    expected = both.partner[firsts] == seconds
    lists = []
    for chosen, values, width in ((expected, firsts, widths[0]), (~expected, firsts * widths[1] + seconds, widths[0] * widths[1])):
        keys, place = np.unique(where[chosen] * width + values[chosen], return_inverse=True)
        offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * width), pa.int32())
        n = np.bincount(place, times[chosen], len(keys)).astype(np.int64)
        lists += [pa.ListArray.from_arrays(offsets, pa.array(keys % width)), pa.ListArray.from_arrays(offsets, pa.array(n))]
    return pa.record_batch([*map(pa.array, columns), pa.array(digests, pa.string()), *lists], NAMES)


# Numbers of tokens, groups and links; a digest of the groups; the distinct A ids linked with their partners, and all
# other distinct links as A id times the size of B plus B id; each with how often it occurs.
NAMES = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "partners", "partner_times", "pairs", "pair_times"]
ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "partners array<long>, partner_times array<long>, pairs array<long>, pair_times array<long>")


def runs(sizes: list[int], most: int) -> Iterator[slice]:
    """Texts in runs of about so many characters or tokens, which bounds the memory that each step takes."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= most or i == len(sizes) - 1:
            yield slice(start, i + 1)
            start, total = i + 1, 0


def partner_counts(links: DataFrame, n: int) -> np.ndarray:
    """For each of n A ids, how many documents hold it linked with its partner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n)
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    counts = np.zeros(n, np.int64)
    for i, found in links.select("partners").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[i] = found
    return counts


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n): how many documents hold each link that partners don't cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch.column(0).flatten().to_numpy())
            rows += len(waiting[-1])
            if rows >= ROWS_AT_ONCE:
                yield added(waiting)
                waiting, rows = [], 0
        if waiting:
            yield added(waiting)

    def added(parts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([*map(pa.array, np.unique(np.concatenate(parts), return_counts=True))], ["pair", "n"])

    return links.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align(documents: DataFrame, byte_path: str, piece_path: str, common: int = COMMON) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

    A is the byte-level vocabulary and gets each text with a space in front; B,
    a vocabulary of pieces, adds that space itself. The count of a link is how
    many documents hold it. n_best counts the links whose count is the highest
    of their A id, count_sum adds up the counts of all links. The digest covers
    the groups as `a1,a2|b1;a3|b2,b3`. Null and empty texts, and texts whose
    tokens don't give back their bytes, have zeros and an empty digest. Rows
    without doc_id and repeated rows count as documents of their own. Other
    columns are ignored, and an empty table gives no rows.

    Counts of frequent links, no more than common, are sent to every task; the
    others, none of which occurs often, are joined.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(byte_path, piece_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for part in runs([*map(len, texts)], CHARACTERS):
                a, b = both.encode(texts[part])
                for run in runs([*map(len, a)], TOKENS):
                    found = aligned(both, a[run], b[run])
                    rows = slice(part.start + run.start, part.start + run.stop)
                    yield pa.record_batch([c[rows] for c in batch.columns[:2]] + found.columns, ["place", "doc_id", *NAMES])

    both = vocabularies(byte_path, piece_path)
    size = len(both.second_bytes)
    texts = documents.select(F.monotonically_increasing_id().alias("place"), "doc_id", "text")
    links = stored(texts.mapInArrow(encode, f"place long, doc_id long, {ALIGNED}"), "aligned")
    partners, pairs = partner_counts(links, len(both.first_bytes)), stored(pair_counts(links), "link-counts")
    best = partners.copy()
    for i, n in pairs.groupBy(F.expr(f"pair div {size}")).agg(F.max("n")).collect():
        best[i] = max(best[i], n)
    share = (pairs.agg(F.sum("n")).first()[0] or 0) // common
    frequent = pairs.where(F.col("n") > share).orderBy("pair").toArrow()
    known, counts = (frequent[name].to_numpy() for name in ("pair", "n"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = dict(zip(batch.schema.names, batch.columns))
            text = [np.repeat(np.arange(len(batch)), row[name].value_lengths().to_numpy()) for name in ("partners", "pairs")]
            ids, times, pair, pair_times = (row[name].flatten().to_numpy() for name in NAMES[-4:])
            at = np.minimum(np.searchsorted(known, pair), max(0, len(known) - 1))
            found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            a = np.concatenate([ids, pair[found] // size])
            n = np.concatenate([partners[ids], counts[at[found]]])
            times = np.concatenate([times, pair_times[found]])
            where = np.concatenate([text[0], text[1][found]])
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            np.add.at(sums[0], where, times * (n == best[a]))
            np.add.at(sums[1], where, times * n)
            offsets = pa.array(np.searchsorted(text[1][~found], np.arange(len(batch) + 1)), pa.int32())
            rare = [pa.ListArray.from_arrays(offsets, pa.array(v[~found])) for v in (pair, pair_times)]
            yield pa.record_batch([*batch.columns[:7], *map(pa.array, sums), *rare], names)

    names = ["place", "doc_id", *NAMES[:5], "n_best", "count_sum", "rare", "rare_times"]
    scored = stored(links.mapInArrow(score, "place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                            "n_best long, count_sum long, rare array<long>, rare_times array<long>"), "scored")
    highest = documents.sparkSession.createDataFrame(pa.table({"a": np.arange(len(best)), "highest": best}))
    rare = scored.select("place", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("rare_times").alias("times"))))
    rest = rare.join(pairs, "pair").join(F.broadcast(highest), F.expr(f"pair div {size} = a")).groupBy("place").agg(
        F.sum(F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("n")).alias("more"))
    return scored.join(rest, "place", "left").select(
        "doc_id", *NAMES[:4], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def vocabulary_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies go together in each document of the documents table."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
