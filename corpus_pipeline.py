"""From raw documents to token files: the steps that a training corpus goes through.

Each step takes the documents that the one before it kept. Between steps they
are written to the shared folder, so a step can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import without_leaks
from shoplens.llm.mixing import mix_sources
from shoplens.llm.simhash import one_of_each
from shoplens.llm.tables import read_table, stored
from shoplens.llm.tokens import encode_corpus
from shoplens.llm.toxicity import toxicity_scores


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; rows without doc_id stay."""
    scores = toxicity_scores(docs, read_table(spark, sf_dir, "labels"))
    rejected = scores.where(F.col("predicted") == 1).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents in the order that mixing gave them; one digest row for each."""
    return encode_corpus(docs, in_order=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), name)
    return docs
