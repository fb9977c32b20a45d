"""Secrets in texts, found by regular expressions behind a trigram index.

Most texts hold no secret, and running every expression over all of them is
slow. An expression that can only match texts with certain letter sequences
need not see the others. So each expression gives a Boolean query over the
trigrams that any match must contain; an inverted index of those trigrams tells
which texts answer it, and only these are searched. Expressions without such
trigrams are run on all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import running
from shoplens.llm.spans import SPANS, span_report
from shoplens.llm.tables import read_table, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the fewest characters that a group of a match must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of hexadecimal digits are as long as they can be, so shorter ones need not be matched first.
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

# Strings that an optional or alternative part of an expression may spell, at most.
SPELLINGS = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams that a text must contain, in small letters, for the expression to match.

    All clauses have to hold, and a clause holds if all trigrams of one of its
    sets are there. No clause means that any text may match.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(spelt: set[str]) -> set[str]:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in spelt}
        if frozenset() not in sets:
            clauses.append(sorted(sets, key=sorted))
        return {""}

    def spell(parts, spelt: set[str], top: bool) -> set[str] | None:
        """What may be spelt after spelt; None inside a group if that isn't limited to a few strings."""
        for kind, value in parts:
            ways: set[str] | None = None
            if kind is op.LITERAL:
                ways = {chr(value).lower()}
            elif kind is op.SUBPATTERN:
                ways = spell(value[3], {""}, False)
            elif kind is op.BRANCH:
                each = [spell(branch, {""}, False) for branch in value[1]]
                ways = None if None in each else set().union(*each)
            elif kind is op.MAX_REPEAT and value[1] == 1:
                ways = spell(value[2], {""}, False)
                ways = ways and ways | {""}
            elif kind is op.MAX_REPEAT and value[0] == value[1] < SPELLINGS:
                ways = spell(list(value[2]) * value[0], {""}, False)
            if ways is not None and len(ways) * len(spelt) <= SPELLINGS:
                spelt = {a + b for a in spelt for b in ways}
            elif top:
                spelt = close(spelt)
            else:
                return None
        return spelt

    close(spell(_parser.parse(pattern), {""}, True))
    return clauses


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id): the documents that contain each trigram, in any case."""
    found = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return documents.select("doc_id", F.lower("text").alias("low")).select(F.explode(found).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """(doc_id, kinds): for each document, the kinds whose trigram queries it answers."""
    def answers(query: list[list[frozenset[str]]]) -> Column:
        clauses = [reduce(Column.__or__, [F.size(F.array_intersect("found", F.array(*map(F.lit, sorted(s))))) == len(s)
                                          for s in clause]) for clause in query]
        return reduce(Column.__and__, clauses)

    by_document = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))
    kinds = F.array_compact(F.array(*[F.when(answers(q), F.lit(kind)) for kind, q in queries.items()]))
    return by_document.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def spans(rule: Rule, order: int, text: str) -> Column:
    """The matches of a rule as (start, ord, end, kind) in code points.

    Cutting the text at the matches gives what lies between them, and so where they start.
    """
    found = F.arrays_zip(F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)))

    def place(before: Column, cut: Column) -> Column:
        start = before["end"] + F.char_length(cut["0"])
        return F.struct(start.alias("start"), (start + F.char_length(cut["1"])).alias("end"),
                        (F.char_length(cut["2"]) >= rule.least).alias("long"))

    # What follows the last match comes without a match, so its end is null.
    start = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(False).alias("long"))
    places = F.filter(running(found, start, place, "struct<start:int,end:int,long:boolean>"), lambda p: p["long"])
    return F.transform(places, lambda p: F.struct(
        p["start"].alias("start"), F.lit(order).alias("ord"), p["end"].alias("end"), F.lit(rule.kind).alias("kind"))).cast(SPANS)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE + MORE) -> DataFrame:
    """(doc_id, secrets) of every document; secrets holds (start, ord, end, kind) by start, then by the rules' order.

    Matches of a rule are the leftmost ones that don't overlap; those whose
    group is too short are dropped. start and end count code points, end is
    exclusive. Null texts count as empty. Rows without doc_id are searched like
    others, repeated rows give repeated results, other columns are ignored. An
    empty table gives no rows.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    index = trigram_index(documents, sorted({t for q in queries.values() for clause in q for s in clause for t in s}))
    # Few texts are candidates. Once stored, their size is known, and the texts need not be shuffled to meet them.
    found = stored(candidates(index, queries).withColumnRenamed("doc_id", "_id"), "secret-candidates")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast(SPANS)
    each = [F.when(F.array_contains("kinds", rule.kind) if rule.kind in queries else F.rlike("text", F.lit(rule.pattern)),
                   spans(rule, i, "text")).otherwise(none) for i, rule in enumerate(rules)]
    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.sort_array(F.concat(*each)).alias("secrets"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in the documents table."""
    return span_report(find_secrets(read_table(spark, sf_dir, "documents")), "secrets", [rule.kind for rule in BASE])
