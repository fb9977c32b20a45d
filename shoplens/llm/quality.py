"""Text quality scores by gradient-boosted trees over document statistics.

The trees are grown on histograms: every statistic is cut into bins once, and
the best split of a node is read from sums per bin. All trees have the same
depth and are kept as three arrays, so a batch of documents goes down all trees
at once, one array operation for each level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.labels import labelled_texts, remainder
from shoplens.llm.tables import read_table

THRESHOLD = 0.7
FOLDS, HELD_OUT = 4, 2
BINS = 64

_BYTES = np.arange(256)
# Kinds of bytes whose shares of a text are statistics: capitals, small letters,
# digits, bytes of non-ASCII characters, sentence marks, other marks, line ends.
KINDS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57), _BYTES >= 128,
    np.isin(_BYTES, list(b".,;:?'\"-()")), np.isin(_BYTES, list(b"!#$%&*+/<=>@[\\]^_`{|}~")), _BYTES == 10,
], 1).astype(float)


def statistics(text: bytes) -> np.ndarray:
    """Statistics of a UTF-8 text; all zero for one without words."""
    words = text.split()
    if not words:
        return np.zeros(len(KINDS[0]) + 10)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KINDS / len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    sizes = np.array([len(w) for w in words])
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    ends = sum(line.rstrip()[-1:] in b".?!" for line in lines)
    return np.array([
        *shares, np.log1p(len(words)), sizes.mean(), sizes.std(), np.log1p(sizes.max()), len(counts) / len(words),
        max(counts.values()) / len(words), pairs, len(set(lines)) / len(lines), np.log(len(words) / len(lines)),
        ends / len(lines)])


@dataclass
class Trees:
    """Binary trees of one depth. Node i has the children 2i + 1 (at or below its threshold) and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row of statistics."""
        node, tree = np.zeros((len(x), len(self.feature)), int), np.arange(len(self.feature))
        inner = self.feature.shape[1]
        while inner and len(x) and node[0, 0] < inner:
            above = np.take_along_axis(x, self.feature[tree, node], 1) > self.threshold[tree, node]
            node = 2 * node + 1 + above
        return self.base + self.leaves[tree, node - inner].sum(1)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, ridge: float = 2.0) -> Trees:
    """Boost trees on the logistic loss. Without rows every score is one half."""
    inner, width = 2 ** depth - 1, x.shape[1]
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0) if len(x) else np.zeros((BINS - 1, width))
    bins = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)], 1)
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    out = Trees(base, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    margin = np.full(len(x), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(x), int)
        for level in range(depth):
            nodes = 2 ** level
            place = ((node[:, None] * width + np.arange(width)) * BINS + bins).ravel()
            g, h = (np.bincount(place, np.repeat(s, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                    for s in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(1)
            f, b = best // (BINS - 1), best % (BINS - 1)
            at = slice(nodes - 1, 2 * nodes - 1)
            out.feature[t, at], out.threshold[t, at] = f, cuts[b, f]
            node = 2 * node + (bins[np.arange(len(x)), f[node]] > b[node])
        total = [np.bincount(node, s, inner + 1) for s in (slope, bend)]
        out.leaves[t] = rate * total[0] / (total[1] + ridge)
        margin += out.leaves[t][node]
    return out


def train(documents: DataFrame, labels: DataFrame) -> Trees:
    """Fit on a bounded sample of the labelled documents outside the held-out fold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t or b"").tolist() for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    sample = labelled_texts(documents, labels, "quality", FOLDS, HELD_OUT)
    table = sample.select(F.col("text").cast("binary"), "label").mapInArrow(run, "x array<double>, label int").toArrow()
    x = np.array(table["x"].to_pylist(), float).reshape(table.num_rows, len(statistics(b"")))
    y = table["label"].to_numpy().astype(float)
    order = np.lexsort((*x.T, y))
    return fit(x[order], y[order])


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    score is the estimated probability of the label quality = 1, and predicted
    is 1 from THRESHOLD up. Null and empty texts have statistics of zero and are
    scored like others. Rows without doc_id are scored and count as not held
    out; repeated rows give repeated results; other columns are never looked at.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                margin = model.value.margins(np.stack([statistics(t or b"") for t in batch.column(1).to_pylist()]))
                yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-margin)))], ["doc_id", "score"])

    scored = documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(remainder(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the documents table, learnt from the labels table."""
    return quality_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
