"""Find credentials in texts through a trigram index.

Each rule's regular expression is turned into a Boolean query over trigrams: a
text can only match when it holds all trigrams of at least one alternative.
Every batch of texts gets an inverted index of the trigrams the rules ask for,
the query intersects the postings, and only the candidates meet the regular
expression. A rule without a mandatory trigram (long hexadecimal runs) reads
every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.shipping import ship_by_value

ship_by_value(__name__)

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

#: Alternatives of a query: a text qualifies if it holds every trigram of one of them.
Alternatives = frozenset[frozenset[str]]
ANY_TEXT: Alternatives = frozenset({frozenset()})
MAX_STRINGS = 48


class Rule(NamedTuple):
    """A kind of secret. A match counts if ``group`` of it has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _simplest(alternatives) -> Alternatives:
    """Without alternatives that ask for more than another one does."""
    found = set(alternatives)
    return frozenset(a for a in found if not any(b < a for b in found))


def _held_by(strings: set[str]) -> Alternatives:
    return _simplest(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)


def _both(a: Alternatives, b: Alternatives) -> Alternatives:
    """Texts must satisfy both; where the product is large, the stricter one alone is still necessary."""
    if len(a) * len(b) > MAX_STRINGS:
        return a if ANY_TEXT == b or ANY_TEXT != a and len(a) <= len(b) else b
    return _simplest(x | y for x, y in product(a, b))


def _strings_of(kind, value) -> set[str] | None:
    """All strings that one part of a pattern matches, or None if they are many."""
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.AT:
        return {""}
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.BRANCH:
        options = [_sequence(x) for x in value[1]]
        return set().union(*(s for s, _ in options)) if all(s is not None for s, _ in options) else None
    if kind is op.SUBPATTERN:
        return _sequence(value[3])[0]
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
        inner = _sequence(value[2])[0]
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _needs_of(kind, value) -> Alternatives:
    """What a part whose strings are many still asks of a text."""
    if kind is op.BRANCH:
        return _simplest(a for x in value[1] for a in _sequence(x)[1])
    if kind is op.SUBPATTERN:
        return _sequence(value[3])[1]
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
        return _sequence(value[2])[1]
    return ANY_TEXT


def _sequence(parts) -> tuple[set[str] | None, Alternatives]:
    """The strings of a whole sequence, if they are few, and the trigrams any match holds."""
    run: set[str] = {""}
    needs, whole = ANY_TEXT, True
    for kind, value in parts:
        strings = _strings_of(kind, value)
        if strings is not None and len(strings) * len(run) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        needs = _both(needs, _held_by(run))
        whole = False
        if strings is None:
            run, needs = {""}, _both(needs, _needs_of(kind, value))
        else:
            run = strings
    needs = _both(needs, _held_by(run))
    return (run if whole else None), needs


def trigram_query(pattern: str) -> Alternatives:
    """The lower-case trigrams that every text matching ``pattern`` holds, by alternatives."""
    return _sequence(_parser.parse(pattern))[1]


def _candidates(query: Alternatives, postings: dict[str, set[int]], n: int) -> list[int]:
    rows: set[int] = set()
    for wanted in query:
        if not wanted:
            return list(range(n))
        rows |= set.intersection(*(postings[t] for t in wanted))
    return sorted(rows)


def _spans_in_batches(batches: Iterator[pd.Series], rules: tuple[Rule, ...], queries: dict[str, Alternatives]) -> Iterator[pd.Series]:
    compiled = [re.compile(r.pattern, re.ASCII | re.IGNORECASE * r.any_case) for r in rules]
    trigrams = sorted({t for q in queries.values() for wanted in q for t in wanted})
    for texts in batches:
        texts = [t or "" for t in texts]
        postings: dict[str, set[int]] = {t: set() for t in trigrams}
        for row, text in enumerate(texts):
            low = text.lower()
            for t in trigrams:
                if t in low:
                    postings[t].add(row)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for k, (rule, regex) in enumerate(zip(rules, compiled, strict=True)):
            for row in _candidates(queries[rule.kind], postings, len(texts)):
                found[row] += [(m.start(), k, m.end()) for m in regex.finditer(texts[row])
                               if m.end(rule.group) - m.start(rule.group) >= rule.least]
        yield pd.Series([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(spans)] for spans in found], dtype=object)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Secrets in a text column: kind, start and end (code points, end exclusive), by start, then in the order of ``rules``.

    Matches of one kind never overlap. A null or empty text has none.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}

    @F.pandas_udf(SPAN_TYPE)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _spans_in_batches(batches, rules, queries)

    return spans(text)


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a digest of their spans, and all spans as text."""
    found = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
