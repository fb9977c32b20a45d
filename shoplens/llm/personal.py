"""Personal data in texts: addresses, numbers and accounts, with their places.

Most of a text can't belong to any of them. An automaton reads it once and stops
only at anchors: at-signs, digits, plus signs before a digit, the marks after the
scheme of a web address, and words that announce an account. From there a small
parser of each kind goes on to both sides as far as its characters reach, and
checks what it has found.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.spans import SPANS, span_report
from shoplens.llm.tables import read_table

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "web", "account"]
CUES = "iban account acct passport ssn".split()

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"([0-9]+)(?:\.([0-9]+))?(?:\.([0-9]+))?(?:\.([0-9]+))?")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEMES = frozenset("http https ftp ftps sftp ssh".split())
WEB = re.compile(r"(?:[^\s/?#@]{1,200}@)?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s<>\"]*)?")
# What may stand between a cue and the account, and the account itself: groups of capitals and digits.
ACCOUNT = re.compile(r"(?:\.|\x20(?:number|no\.?|nr\.?))?[\x20:#=]{1,3}([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Whether the check digit at the end fits the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def account_end(text: str, international: bool) -> int:
    """Length of the account number at the start of a text: a valid international one or, unless only that will do, six digits and more."""
    for end in range(len(text), 14, -1):
        code = text[:end].replace(" ", "")
        if text[end - 1] != " " and re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", code):
            if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                return end
    digits = re.match(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19}(?![A-Za-z0-9])", text)
    return digits.end() if digits and not international else 0


@functools.cache
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each gives the kind to look for and its length."""
    found = ahocorasick.Automaton()
    words = {"@": "email", "://": "web", **{f"+{d}": "phone" for d in range(10)}, **{str(d): "number" for d in range(10)}}
    words |= {way(cue): "account" for cue in CUES for way in (str.lower, str.title, str.upper)}
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def personal_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, ord, end, kind) of all personal data in a text, by start and then by kind.

    Places of one kind don't overlap, and the leftmost one counts. What fails its
    check is dropped, and the search goes on behind it.
    """
    spans = []
    # Where the search for each kind goes on, and how far the last at-sign reached.
    email = number = dotted = 0

    def add(kind: str, start: int, end: int) -> None:
        spans.append((start, KINDS.index(kind), end, kind))

    for last, (kind, size) in anchors().iter(text):
        at = last + 1 - size
        if kind == "number":
            if at >= number:
                run = NUMBER.match(text, at)
                number = run.end()
                if number - at >= 12:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        add("card", at, number)
            if at >= dotted:
                run = DOTTED.match(text, at)
                dotted = run.end() if run[4] else run.end(1)
                if run[4] and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in run.groups()):
                    add("ip", at, dotted)
        elif kind == "email":
            name = text[email:at]
            start, email = at - len(name) + len(name.rstrip(LOCAL)), at + 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                email = domain.end()
                add("email", start, email)
        elif kind == "phone":
            run = PHONE.match(text, at)
            if run and 9 <= sum(map(str.isdigit, run[0])) <= 15:
                add("phone", at, run.end())
        elif kind == "web":
            scheme = re.search(r"[A-Za-z]*$", text[max(0, at - 6):at])[0]
            if scheme.lower() in SCHEMES and (address := WEB.match(text, at + 3)):
                add("web", at - len(scheme), at + 3 + len(address[0].rstrip(".,;:!?)'")))
        elif not text[at - 1:at].isalnum() and (account := ACCOUNT.match(text, last + 1)):
            if length := account_end(account[1], text[at:last + 1].lower() == "iban"):
                add("account", account.start(1), account.start(1) + length)
    return sorted(set(spans))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, found) of every document; found holds (start, ord, end, kind) by start, then by the order of KINDS.

    start and end count code points, end is exclusive. Null texts count as
    empty. Rows without doc_id are searched like others, repeated rows give
    repeated results, other columns are ignored, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("ord", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        names = ["start", "ord", "end", "kind"]
        for batch in batches:
            found = [[dict(zip(names, s)) for s in personal_spans(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "found"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, found {SPANS}")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in the documents table."""
    return span_report(find_personal_data(read_table(spark, sf_dir, "documents")), "found", BASE)
