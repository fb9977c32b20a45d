"""Personal data in texts, against regular expressions over whole texts. All names, numbers and accounts are made up."""

import random
import re

from shoplens.llm import personal

EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return sorted((m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(EXPRESSIONS.items())
                  for m in re.finditer(pattern, text) if valid(kind, m[0]))


def test_anchors_find_what_the_expressions_find():
    draw = random.Random(2)
    parts = ["a", "b.c", "@", "@", ".", "..", "-", " ", "  ", "+", "+1", "+49", "(0)", "1", "12", "300", "255", "1.2.3.4", "4111 1111", "1111-1111", "é", "𝒳", "_", "%", "\n",
             "00000", "4111111111111111", "٣"]
    for _ in range(40_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 16)))
        assert [s for s in personal.personal_spans(text) if s[1] < 4] == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "a@" * 150_000, "+1" + " " * 300_000, "1." * 150_000, "account " * 50_000, "http://a" * 50_000):
        assert not [s for s in personal.personal_spans(text) if s[3] in ("email", "phone", "card")]


def test_accounts_and_web_addresses():
    found = {text: [text[a:b] for a, _, b, kind in personal.personal_spans(text) if kind in ("web", "account")] for text in (
        "IBAN: DE89 3704 0044 0532 0130 00 BIC", "Account no. 1234 5678, thanks", "accountant 12345678", "passport: C01234567 x",
        "see https://u:p@example.org/~jo?x=1). Next", "x://y.z", "iban DE00 0000 0000 0000 0000 00")}
    assert list(found.values()) == [["DE89 3704 0044 0532 0130 00"], ["1234 5678"], [], ["C01234567"], ["https://u:p@example.org/~jo?x=1"], [], []]


def test_report_of_odd_rows(spark):
    texts = ["𝒳 jo@example.org 1.2.3.4", None, "", "none"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x")], "doc_id long, text string, found string")
    report = personal.span_report(personal.find_personal_data(rows), "found", personal.BASE).collect()
    assert {(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in report} == {
        (0, 1, 1, 0, 0, "email:2:16,ip:17:24"), (None, 1, 1, 0, 0, "email:2:16,ip:17:24"),
        (1, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, ""), (3, 0, 0, 0, 0, "")}
    assert personal.find_personal_data(rows.limit(0)).count() == 0
