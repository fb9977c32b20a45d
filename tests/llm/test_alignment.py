"""Links between the tokens of two vocabularies, against plain loops over rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm import alignment

SCHEMA = "doc_id long, text string, pair string, n_a string"


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    parts = ["über", "straße", " ", "  ", "\n", "\t", "don't", "2024", "中文字", "<|endoftext|>", "<s>", "naïve", "!?..", "the", "ing", "word", "\x00", "🙂", "----"]
    made = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(80)]
    return [*made, None, "", " ", "x", made[3], made[3], "ab " * 3000, "▁", "a▁b"]


def plain_groups(text, first, second):
    """[(a ids, b ids)] by walking along both lists of tokens."""
    byte_of = {c: b for b, c in letters().items()}
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
         for i in second.encode(text)]
    whole = f" {text}".encode()
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    groups = []
    while a:
        left, right, size, other = [], [], 0, 0
        while not size or size != other:
            if size <= other:
                i, x = a.pop(0)
                left.append(i)
                size += len(x)
            else:
                i, x = b.pop(0)
                right.append(i)
                other += len(x)
        groups.append((left, right))
    return groups


def letters():
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


@pytest.mark.parametrize("common", [alignment.COMMON, 3])
def test_links_match_plain_loops(spark, paths, texts, common):
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    groups = [plain_groups(t or "", first, second) for t in texts]
    links = [[(a, b) for left, right in g for a in left for b in right] for g in groups]
    counts = Counter(pair for found in links for pair in set(found))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    expected = []
    for i, (g, found) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in g)
        expected.append((i, sum(len(x) for x, _ in g), sum(len(x) for _, x in g), len(g), len(found),
                         sum(counts[pair] == best[pair[0]] for pair in found), sum(counts[pair] for pair in found),
                         hashlib.sha256(text.encode()).hexdigest() if text else ""))
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    assert sorted(map(tuple, alignment.align(rows, *paths, common=common).collect())) == expected


def test_rows_without_text_or_id(spark, paths):
    rows = spark.createDataFrame([(None, "a b", "", ""), (1, "a b", "", ""), (1, "a b", "", ""), (2, None, "", "")], SCHEMA)
    got = alignment.align(rows, *paths).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in got) == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
    assert alignment.align(rows.limit(0), *paths).count() == 0
