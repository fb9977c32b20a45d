"""Toxicity scores by a factorization machine over hashed terms.

A linear model adds up one weight for each term of a text. A factorization
machine also gives each term a short vector, and adds the dot product of the
vectors of every two terms that occur together. So it learns that a word is an
insult beside the name of a group and harmless elsewhere. All those products
come from two sums: half of |sum of vectors|^2 - sum of |vector|^2.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.labels import labelled_texts, remainder
from shoplens.llm.tables import read_table

BUCKETS = 1 << 20
FACTORS = 8
THRESHOLD = 0.7
FOLDS, HELD_OUT = 3, 1
WORD = re.compile(r"\w+")
STEM = 5
# Standard deviations above chance from which a term is clearly toxic.
CLEAR = 4


def terms(text: str | None) -> np.ndarray:
    """Buckets of the different words of a text and of their first letters, which inflected forms share."""
    words = set(WORD.findall((text or "").lower()))
    words.update([f"{w[:STEM]}*" for w in words])
    return np.unique(np.array([zlib.crc32(w.encode("utf-8", "replace")) % BUCKETS for w in words], np.int32))


def probability(margin: np.ndarray) -> np.ndarray:
    """The probability that log-odds stand for."""
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


@dataclass
class FactorizationMachine:
    """Row 0 of weights and vectors is zero and stands for all terms that were not learnt."""

    rows: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, documents: list[np.ndarray]) -> np.ndarray:
        """Log-odds of each document, given its buckets."""
        sizes = np.array([len(d) for d in documents])
        rows = self.rows[np.concatenate([*documents, [0]]).astype(np.int32)]
        rows[-1] = 0
        return self.bias + interactions(self.weights[rows], self.vectors[rows], np.cumsum(sizes) - sizes, sizes)[0]


def interactions(weights: np.ndarray, vectors: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple:
    """Each document's sum of weights and pair products, and its sum of vectors; the last row belongs to none."""
    some = (sizes > 0)[:, None]
    total = np.where(some, np.add.reduceat(vectors, starts), 0)
    squares = np.where(some, np.add.reduceat(vectors ** 2, starts), 0)
    linear = np.where(some[:, 0], np.add.reduceat(weights, starts), 0)
    return linear + 0.5 * (total ** 2 - squares).sum(1), total


def tendency(documents: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bucket its documents, and by how many standard deviations the toxic ones lie above what chance would give."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    seen, toxic = (np.bincount(np.concatenate([*some, np.zeros(0, np.int32)]).astype(np.int64), minlength=BUCKETS)
                   for some in (documents, [d for d, label in zip(documents, labels) if label]))
    return seen, (toxic - share * seen) / np.sqrt(share * (1 - share) * seen + 1)


def fit(documents: list[np.ndarray], labels: np.ndarray, epochs: int = 20, batch: int = 256, rate: float = 0.1,
        decay: float = 1e-3, least: int = 2, seed: int = 1) -> FactorizationMachine:
    """Fit the machine to documents given as buckets, by AdaGrad on the logistic loss.

    Most of a text says nothing about its label. So a term counts by its
    tendency, and terms below one standard deviation, or in fewer than `least`
    documents, are left out. A term may also decide only beside another one, as
    the name of a group does beside an insult. So the documents that hold some
    clearly toxic term are looked at once more by themselves, and terms count
    that clearly turn these to either side, however common they are elsewhere.
    Without documents every score is one half.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    seen, alone = tendency(documents, labels)
    suspect = np.array([(alone[d] > CLEAR).any() for d in documents], bool)
    beside = np.abs(tendency([d for d, s in zip(documents, suspect) if s], labels[suspect])[1])
    strength = np.maximum(np.where(alone > 1, alone, 0), np.where(beside > CLEAR, beside, 0))
    kept = np.flatnonzero((seen >= least) & (strength > 0))
    rows = np.zeros(BUCKETS, np.int32)
    rows[kept] = np.arange(1, len(kept) + 1)
    scale = np.append(0, strength[kept] / 4)
    draw = np.random.default_rng(seed)
    weights, vectors = np.zeros(len(scale)), draw.normal(0, 0.01, (len(scale), FACTORS))
    past_w, past_v, past_b = np.full(len(weights), 1e-6), np.full(vectors.shape, 1e-6), 1e-6
    documents = [r[r > 0] for r in (rows[d] for d in documents)]
    for _ in range(epochs):
        order = draw.permutation(len(documents))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            sizes = np.array([len(documents[i]) for i in some])
            used, place = np.unique(np.concatenate([*(documents[i] for i in some), [0]]), return_inverse=True)
            by = scale[used]
            w, v = (weights[used] * by)[place], (vectors[used] * by[:, None])[place]
            margin, total = interactions(w, v, np.cumsum(sizes) - sizes, sizes)
            error = (probability(bias + margin) - labels[some]) / len(some)
            each = np.append(np.repeat(error, sizes), 0)
            slope = each[:, None] * (np.vstack([np.repeat(total, sizes, 0), v[-1:]]) - v)
            step_w = np.bincount(place, each, len(used)) * by + decay / len(some) * weights[used]
            step_v = np.stack([np.bincount(place, s, len(used)) for s in slope.T], 1) * by[:, None]
            step_v += decay / len(some) * vectors[used]
            past_w[used] += step_w ** 2
            past_v[used] += step_v ** 2
            past_b += error.sum() ** 2
            weights[used] -= rate * step_w / np.sqrt(past_w[used])
            vectors[used] -= rate * step_v / np.sqrt(past_v[used])
            bias -= rate * error.sum() / np.sqrt(past_b)
    return FactorizationMachine(rows, bias, weights * scale, vectors * scale[:, None])


def train(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on a bounded sample of the labelled documents outside the held-out fold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1)], ["terms", "label"])

    sample = labelled_texts(documents, labels, "toxic", FOLDS, HELD_OUT).mapInArrow(run, "terms binary, label int")
    table = sample.toArrow().sort_by([("label", "ascending"), ("terms", "ascending")])
    found = [np.frombuffer(t.as_py(), np.int32) for t in table["terms"]]
    return fit(found, table["label"].to_numpy().astype(float))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    score is the estimated probability of the label toxic = 1, and predicted is
    1 from THRESHOLD up. Null and empty texts have no terms and get the score of
    the bias alone. Rows without doc_id are scored and count as not held out;
    repeated rows give repeated results; other columns are never looked at. An
    empty table gives no rows.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                margin = model.value.margins([terms(t) for t in batch.column(1).to_pylist()])
                score = pa.array(probability(margin))
                yield pa.record_batch([batch.column(0), score], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(remainder(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of the documents table, learnt from the labels table."""
    return toxicity_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
