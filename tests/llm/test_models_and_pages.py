"""Classifiers on held-out labels, embeddings against brute force, and page layout. All input is made up for the tests."""

import random

import numpy as np
import pytest

from shoplens.llm import embeddings, pages, quality, toxicity


def corpus(spark, label):
    """Invented prose; every third document is marked, by words for toxicity and by noise for quality."""
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(draw.randint(10, 60))]
        marked = i % 3 == 0
        if marked and label == "toxic":
            words[3:3] = draw.sample(["grumpus", "snorkle", "blithwit", "dunderlop"], 2)
        if not marked and label == "quality":
            words = [f"{w}$$#" for w in words]
        rows.append((i, " ".join(words), "clash", 0.5))
        labels.append((i, int(marked)))
    rows += [(None, "no id", "x", 0.1), (5000, None, "x", 0.1), (5001, "", "x", 0.1), rows[0]]
    labels += [(None, 1), (7, None), labels[0]]
    return (spark.createDataFrame(rows, "doc_id long, text string, label string, score double"),
            spark.createDataFrame(labels, f"doc_id long, {label} int"), dict(labels))


@pytest.mark.parametrize("label,score", [("toxic", toxicity.toxicity_scores), ("quality", quality.quality_scores)])
def test_classifiers_tell_held_out_documents(spark, label, score):
    documents, labels, truth = corpus(spark, label)
    got = score(documents, labels).collect()
    assert len(got) == 904 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id in truth and truth[r.doc_id] is not None]
    assert len(held) > 150
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.95
    assert score(documents.limit(0), labels).count() == 0
    unlearnt = score(documents, labels.limit(0)).collect()
    assert {(r.score, r.predicted) for r in unlearnt} == {(0.5, 0)}


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 16))
    near = x[draw.integers(0, 20, 300)] + draw.normal(size=(300, 16)) * 0.1
    x = np.concatenate([x, near, x[:5], x[:3] * 7]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i + 10, v.tolist(), 1) for i, v in enumerate(x)] + [(i, v, 1) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i + 10].n_links for i in range(len(x))] == (linked.sum(1) - 1).tolist()
    reach = np.linalg.matrix_power(linked.astype(float), 1) > 0
    for _ in range(10):
        reach = (reach.astype(float) @ reach.astype(float)) > 0
    assert [got[i + 10].component_id for i in range(len(x))] == (reach.argmax(1) + 10).tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(len(odd)))


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [1.0, 2.0, 0.0]), (4, [1.0, 2.0, 0.01]), (5, [1.0, 2.0, 0.0]), (6, [9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6)}
    assert embeddings.near_vectors(table.limit(0)).count() == 0


def test_all_vectors_are_compared_where_the_graph_finds_too_little(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_recall", lambda vectors, links: 0.0)
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    x = np.random.default_rng(3).normal(size=(30, 8)).repeat(5, 0) + np.random.default_rng(4).normal(size=(150, 8)) * 0.01
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.n_links, r.component_id) for r in embeddings.near_vectors(table).collect()} == {
        (i, 4, i - i % 5) for i in range(150)}


def test_pairs_of_terms_decide():
    """Toxic is an insult beside the name of a group; either is common in harmless texts. All words are made up."""
    draw = random.Random(1)
    vocabulary = ["".join(draw.choices("aeioulmnrst", k=draw.randint(3, 8))) for _ in range(800)]
    insults = ["grumpus", "snorkle", "blithwit", "dunderlop"]
    groups = ["norfolkers", "plainsfolk", "islanders", "hillmen", "coasters", "valleyers"]
    documents = []
    for i in range(6000):
        words = draw.choices(vocabulary, k=draw.randint(10, 60))
        words += [[draw.choice(insults), draw.choice(groups)], draw.sample(groups, 3), [draw.choice(insults)], []][i % 4]
        documents.append(toxicity.terms(" ".join(words)))
    labels = np.arange(6000) % 4 == 0
    model = toxicity.fit(documents[:3000], labels[:3000].astype(float))
    caught = toxicity.probability(model.margins(documents[3000:])) >= toxicity.THRESHOLD
    assert caught[labels[3000:]].mean() > 0.95 and caught[~labels[3000:]].mean() < 0.01


@pytest.mark.parametrize("html,text", [
    ("<p>a<b>b</b>  c<p>d", "ab c\n\nd"),
    ("<ul><li>x<li>y<ol start=3><li>1<li>2</ol></ul>z", "- x\n- y\n\n  3. 1\n  4. 2\n\nz"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>after", "Name       N\nlong name  1\n\nafter"),
    ("<head><title>t</title></head><div>a</div><div hidden>b</div><div style='display: none'>c</div>d", "a\nd"),
    ("<head><title>T</title><p>Hello", "Hello"),
    ("<html><head>\n<meta charset=utf-8><bgsound src=s><title>T</title><noscript><p>n</p></noscript>\n<script>s</script> Hello<p>you", "Hello\n\nyou"),
    ("Note: <textarea>\na &lt; <b>b</b>\n c</textarea> d", "Note: a < <b>b</b>\n c d"),
    ("<textarea hidden>a</textarea>b<textarea>c <i>d", "bc <i>d"),
    ("Size <select>x<option disabled>Pick<option>S<option selected>M</select>, <select><option disabled>Pick<option>red<option>blue</select>.",
     "Size M, red."),
    ("a<select multiple><optgroup label=g><option>b<option label=c>x</optgroup></select>d", "a\nb\nc\nd"),
    ("<style>.x, p{display:none}</style><i class='y x'>a</i><p>b</p>c<script>d</script><!-- e -->", "c"),
    ("<style>@media print{nav,.m{display:none}} @font-face{src:x}</style><nav>a</nav><p class=m>b", "a\n\nb"),
    ("<style>@media (max-width: 600px){.m{display:none}} @media screen and (min-width:40em){.n{display:none}}</style><i class=m>a</i><i class=n>b", "a"),
    ("<style media=print>p{display:none}</style><style>/* .a{} */ .a{display:none} .a{color:red;display:block}</style><p class=a>b", "b"),
    ("<style>#i{display:block}.c{display:none}b{display:none!important}</style><p id=i class=c>a<b style='display:inline'>x</b>", "a"),
    ("<div style='visibility:hidden'>a<table><tr><td>b<td><i style='visibility:visible'>c</i></table></div>d", "  c\n\nd"),
    ("<div style='display:none'>a<i style='display:block;visibility:visible'>b</i></div>c", "c"),
    ("<pre>a\n  b</pre>", "a\n  b"),
    ("a &amp; b&nbsp;c<br>d</p></td><![if x]>e", "a & b c\nde"),
    ("", ""), (None, ""), ("<div><p>", ""), ("<div>" * 5000 + "x", "x"),
])
def test_page_layout(html, text):
    assert pages.page_text(html) == text


def test_long_cells_do_not_widen_a_table():
    rows = "".join(f"<tr><td>{i}<td>b" for i in range(2000))
    text = pages.page_text(f"<table><tr><td>{'x' * 20_000}<td>y{rows}<tr><td colspan=1000>a<td>b</table>")
    assert len(text) < 60_000 and "\n7     b\n" in text


def test_pages_table(spark):
    rows = [(1, "<p>a", "u"), (None, None, "u"), (1, "<p>a", "u")]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, ""), (1, "a"), (1, "a")]
