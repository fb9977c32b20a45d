"""Corpus operators on documents against plain loops over small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shoplens.llm import decontamination, mixing, secrets, simhash, substrings, tokens

SCHEMA = "doc_id long, text string, source string, copy string, fingerprint string"


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Invented prose with copies, near copies and shared passages, and odd rows."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts += [texts[5], texts[5] + " end", texts[7].upper()] + [f"{t} {passage} {t[::-1]}" for t in texts[10:20]]
    texts += ["", None, " \t\n ", "one", "a  b\n\nc ", passage * 40, "é 中文 \x00 <|endoftext|>  x"]
    return [(i * 3, t, ["hot", "b", None][min(2, i % 7)]) for i, t in enumerate(texts)]


def test_token_files_give_back_all_ids(spark, rows, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    repeated = [*reversed(rows), rows[4], (None, "no id", "b")]
    tokens.write_tokens(table(spark, repeated), scratch, path)
    plain = Tokenizer.from_file(path)
    expected = sorted(((-1 if i is None else i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in repeated))
    read = tokens.read_tokens(spark, scratch).orderBy("position").collect()
    got = [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read]
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert sorted(got) == expected
    digests = {(r.start, r.n_tokens, r.ids_crc32) for r in tokens.token_digests(spark, scratch).collect()}
    starts = np.cumsum([0, *(len(ids) for _, ids in got)])
    assert digests == {(int(s), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for s, (_, ids) in zip(starts, got)}


def test_token_files_keep_a_given_order(spark, rows, scratch):
    shuffled = [*rows, *rows]
    random.Random(8).shuffle(shuffled)
    tokens.write_tokens(table(spark, shuffled), scratch, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), in_order=True)
    assert [r.doc_id for r in tokens.read_tokens(spark, scratch).orderBy("position").collect()] == [i for i, _, _ in shuffled]


def test_ranks_of_every_length_survive_packing():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7])
    for n in range(len(ranks) + 1):
        assert tokens.unpack(*tokens.pack(ranks[:n]), n).tolist() == ranks[:n].tolist()


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, rows):
    prints = {i: simple_fingerprint(t) for i, t, _ in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], component[i]) for i in prints}
    kept = simhash.one_of_each(table(spark, [*rows, rows[0]]))
    assert kept.columns == ["doc_id", "text", "source", "copy", "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_masks_cover_the_radius():
    masks, draw = simhash.covering_masks(4), random.Random(1)
    for _ in range(2000):
        change = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(m % 2**64 & change == 0 for m in masks)


def test_large_buckets_are_compared_in_blocks(spark):
    prints = spark.createDataFrame([(i, i) for i in range(64)], "id long, fingerprint long")
    links = simhash.near_links(prints, 4, block=5).collect()
    assert {r.a for r in links} | {r.b for r in links} == set(range(64))


@pytest.mark.parametrize("stretches", [100_000, 2])
def test_repeated_windows_go_from_later_documents(spark, rows, stretches, monkeypatch):
    monkeypatch.setattr(substrings, "STRETCHES", stretches)
    first, expected = {}, {}
    for i, t, _ in sorted(rows):
        words, gone = (t or "").encode().split(), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    got = substrings.without_repeats(table(spark, [*rows, (None, rows[5][1], "b")])).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in got if r.doc_id is not None} == expected
    assert [r.n_removed for r in got if r.doc_id is None] == [0]


def test_stretches_go_to_any_number_of_buckets():
    draw = np.random.default_rng(1)
    columns = [draw.integers(0, 1 << 40, 5000) for _ in range(4)]
    for buckets in (1, 2_000, 1 << 20):
        place = columns[0] % buckets - buckets // 2
        rows = substrings.by_bucket(place, columns).to_pylist()
        assert [r["bucket"] for r in rows] == sorted(set(place.tolist()))
        assert all(r["start"] == columns[2][place == r["bucket"]].tolist() for r in rows[:50])


def test_every_copy_of_an_earlier_passage_goes(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    early, late = table(spark, [(1, passage, "b")]), table(spark, [(2, f"{passage} x {passage} y {passage} z {passage}", "b")])
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in substrings.without_repeats(early.union(late)).collect()}
    assert got == {1: (0, passage.encode()), 2: (240, b"x y z")}


def test_secrets_have_exact_places(spark):
    # Invented credentials.
    texts = ["é𝒳 password = 'abcd1234' token:short Secret=zzzzzzzz9", "AKIA" + "A" * 12 + " AKIA123 " + "0f" * 16, None, "",
             "api_key: x" + "y" * 5000, "token=password=longvalue1", "eyJabcdefgh.eyJabcdefgh.abcdefgh"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets]
           for r in secrets.find_secrets(table(spark, [(i, t, "b") for i, t in enumerate(texts)])).collect()}
    assert got == {
        0: [("assign", 3, 23), ("assign", 37, 53)], 1: [("access", 0, 16), ("hex", 25, 57)], 2: [], 3: [],
        4: [("assign", 0, 5010)], 5: [("assign", 0, 25)], 6: [("signed_token", 0, 32)]}


def test_trigram_queries_come_from_the_expressions():
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert secrets.trigram_query("x(abc|abd)?y") == []
    assert secrets.trigram_query("(abc|bcde)[0-9]") == [[frozenset({"abc"}), frozenset({"bcd", "cde"})]]


def test_leaked_items_are_found(spark, rows):
    draw = random.Random(5)
    items = [(k, " ".join(f"w{draw.randint(0, 500)}" for _ in range(n))) for k, n in enumerate([15, 38, 60, 3])] + [(9, None), (None, "a b c d e")]
    changed = items[2][1].split()
    changed[58] = "other"
    leaked = [(1000, f"Before it: {items[0][1].upper()}! After it.", "b"), (1001, items[1][1].replace(" ", ",\n"), "b"),
              (1002, " ".join(["x"] * 7000 + changed + ["y"] * 7000), "b"), (1003, " ".join(items[1][1].split()[:15]), "b"), (None, items[0][1], "b")]
    docs = table(spark, rows + leaked)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in decontamination.leaks(docs, benchmark).collect()}
    assert got == {(1000, 0, 2), (1001, 1, 0), (1002, 2, 7000)}
    left = decontamination.without_leaks(docs, benchmark)
    assert left.count() == len(rows) + 2
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_mixing_reaches_the_weights(spark):
    documents = table(spark, [(i, "word " * (i % 9), "hot" if i % 4 else "b") for i in range(8000)] + [(None, None, None)])
    mixed = mixing.mix_sources(documents, {"hot": 1, "b": 3}).collect()
    size = Counter()
    for r in mixed:
        size[r.source] += len(r.text) + 1
    assert set(size) == {"hot", "b"}
    assert size["b"] / sum(size.values()) == pytest.approx(0.75, abs=0.02)
    assert sum(size.values()) == pytest.approx(sum(5 * (i % 9) + 1 for i in range(8000)), rel=0.05)
    copies = Counter(r.doc_id for r in mixed if r.source == "b")
    rate = sum(copies.values()) / 2000
    share = sum(n == 1 for n in copies.values()) / 2000
    assert share == pytest.approx(rate * np.exp(-rate), abs=0.03)
    assert mixing.mix_sources(documents).columns == ["doc_id", "text", "source", "fingerprint", "copy"]


def test_empty_tables(spark, scratch):
    none = table(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.without_repeats(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert tokens.encode_corpus(none).count() == 0
