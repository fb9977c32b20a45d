"""Texts with very many matches, sources with very high rates, and results against plain searches. All input is made up."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm import decontamination, mixing, secrets
from shoplens.llm.arrays import running

KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def test_running_states_are_those_of_a_loop(spark):
    rows = [(list(range(n)),) for n in (0, 1, 255, 256, 257, 3000)]
    got = spark.createDataFrame(rows, "v array<int>").select(running(F.col("v"), F.lit(0), lambda s, v: s + v, "int").alias("s"), "v")
    for r in got.collect():
        assert r.s == [sum(r.v[:k + 1]) for k in range(len(r.v))]


def test_secret_report_matches_plain_expressions(spark, tmp_path):
    draw = random.Random(6)
    # Invented credentials between invented words.
    pieces = ["password=", "Token: '", "api_key", "=", "AKIA", "Z" * 14, "0f" * 15, "ab12", " ", "\n", "é", "𝒳", "secret", "longvalue99", "İ"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(300)] + [None, ""]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    found = 0
    for r in secrets.secret_scan(spark, str(tmp_path)).collect():
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
            matches = [m for m in re.finditer(pattern, texts[r.doc_id] or "", re.ASCII) if len(m[group]) >= least]
            assert r[f"n_{kind}"] == len(matches)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in matches]
        found += len(spans)
        assert r.base_sha256 == hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()
    assert found > 300


def test_a_long_checksum_list_takes_seconds(spark):
    texts = spark.range(1).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(1, 100000), i -> concat(md5(cast(i as string)), '  file')), '\n')").alias("text"))
    began = time.monotonic()
    spans = secrets.find_secrets(texts).first().secrets
    assert [(s.start, s.end) for s in spans] == [(39 * i, 39 * i + 32) for i in range(100_000)]
    assert time.monotonic() - began < 60


def test_leaks_match_a_search_of_every_window(spark):
    draw = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [draw.choices(vocabulary, k=draw.randint(15, 59)) for _ in range(40)]
    items[3] = ["again"] * 20
    documents = []
    for i in range(160):
        inside = list(items[i % 40])
        # Changes near the end leave most shingles as they are.
        for k in range(i // 40):
            inside[-1 - k * draw.randint(1, 2)] = "other"
        documents.append(draw.choices(vocabulary, k=draw.randint(0, 80)) + inside + draw.choices(vocabulary, k=draw.randint(0, 80)))

    def counted(words):
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))

    expected = {}
    for i, words in enumerate(documents):
        for k, item in enumerate(items):
            want = counted(item)
            for start in range(len(words) - len(item) + 1):
                have = counted(words[start:start + len(item)])
                shared = (want & have).total()
                if shared and (similarity := shared / (want | have).total()) >= 0.8:
                    expected[i, k] = max(expected.get((i, k), 0), similarity)
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.leaks(
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(documents)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()}
    assert all(expected[pair] >= similarity - 1e-9 for pair, similarity in got.items())
    assert len(expected) > 60 and len(got) >= 0.97 * len(expected)


@pytest.mark.parametrize("rate", [0.3, 5, 1000, 1_000_000])
def test_copies_follow_the_rate(spark, rate):
    # One small source is to make up half of the corpus.
    length = max(1, int(2 * rate)) - 1
    documents = spark.createDataFrame([(0, "", "small")], "doc_id long, text string, source string").union(
        spark.range(1, 2).select("id", F.expr(f"repeat('x', {length})"), F.lit("large")))
    rates = {r.source: r.rate for r in mixing.repetition_rates(documents, {"small": 1, "large": 1}).collect()}
    copies = mixing.mix_sources(documents, {"small": 1, "large": 1}).where("source = 'small'").agg(
        F.count("*"), F.countDistinct("copy"), F.max("copy")).first()
    assert abs(copies[0] - rates["small"]) <= 6 * rates["small"] ** 0.5 + 1
    assert copies[1] == copies[0] and copies[2] in (None, copies[0] - 1)
