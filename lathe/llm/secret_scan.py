"""Secrets in texts, found through an inverted index of trigrams.

From each rule's pattern follow trigrams that every match must hold.  The index
lists the texts that hold each of them; intersecting the lists leaves the texts
that may match a rule, and only those are searched with its pattern.  A rule
without mandatory trigrams searches all texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm.spans import FOUND, SPANS, as_spans, located


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and, if set, the least length of group ``value``."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Formats that public services document for their keys.
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE = ("assign", "access", "hex")
#: Alternatives beyond this many are not told apart, which only makes a query wider.
ALTERNATIVES = 32


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """The Boolean query of a pattern: any of these sets, each with all its lower-case trigrams.

    Walks the parsed pattern and keeps the strings that a stretch of it can
    spell; a part that can vary ends the stretch.  Of all stretches the one
    whose weakest alternative demands most is used.  Empty: no trigram is certain.
    """
    from re import _constants as op
    from re import _parser as parser

    stretches: list[set[str]] = []

    def spelled(items) -> set[str] | None:
        """All strings that the items spell, or None if there are too many."""
        strings = {""}
        for code, value in items:
            if code is op.LITERAL:
                own = {chr(value)}
            elif code is op.IN and all(k is op.LITERAL for k, _ in value):
                own = {chr(v) for _, v in value}
            elif code is op.SUBPATTERN:
                own = spelled(value[3])
            elif code is op.BRANCH:
                parts = [spelled(x) for x in value[1]]
                own = None if None in parts else set().union(*parts)
            elif code is op.MAX_REPEAT and value[1] <= 1:
                own = spelled(value[2])
                own = None if own is None else own | ({""} if value[0] == 0 else set())
            else:
                own = None
            if own is None or len(strings) * len(own) > ALTERNATIVES:
                return None
            strings = {a + b for a, b in product(strings, own)}
        return strings

    def walk(items) -> None:
        run: list = []
        for item in items:
            if spelled([*run, item]) is not None:
                run.append(item)
                continue
            stretches.append(spelled(run))
            run = [item] if spelled([item]) is not None else []
            if item[0] is op.SUBPATTERN:
                walk(item[1][3])
            elif item[0] is op.MAX_REPEAT and item[1][0] > 0:
                walk(item[1][2])
        stretches.append(spelled(run))

    walk(parser.parse(pattern))
    queries = [[frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in strings] for strings in stretches]
    best = max(queries, key=lambda q: min(map(len, q)), default=[])
    if not best or not min(map(len, best)):
        return []
    return sorted((q for q in set(best) if not any(other < q for other in best)), key=sorted)


def candidates(keyed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(key, rules): the texts whose trigrams allow a match, with the numbers of those rules.

    ``keyed`` has ``key`` (a hash of the text) and ``text``.  Texts with one
    hash share their lists; that can only add candidates.
    """
    queries = [(r, a, t, len(trigrams)) for r, rule in enumerate(rules) for a, trigrams in enumerate(mandatory_trigrams(rule.pattern)) for t in sorted(trigrams)]
    asked = sorted({q[2] for q in queries})
    lower = keyed.select("key", F.lower("text").alias("_lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in asked]))
    postings = lower.select("key", F.explode(held).alias("trigram")).distinct()
    # A row for each trigram of the rules.
    query = keyed.sparkSession.createDataFrame(queries, "rule int, alternative int, trigram string, needed int")
    met = postings.join(F.broadcast(query), "trigram").groupBy("key", "rule", "alternative", "needed").count().filter("count = needed")
    return met.groupBy("key").agg(F.collect_set("rule").alias("_rules"))


def matches(text: Column, rule: Rule) -> Column:
    found = located(text, rule.pattern)
    if rule.least:
        found = F.filter(found, lambda m: F.length(F.regexp_extract(m["value"], rule.pattern, rule.value)) >= rule.least)
    return found


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets`` added: all spans (start, rank, end, kind), sorted.

    Null and empty texts have none.  Spans of different kinds may overlap.
    """
    # The rest of a row travels as one column, so no name can clash; the text travels once.
    names = [c for c in docs.columns if c != "secrets"]
    rest = F.struct(F.lit(0).alias("_"), *[docs[c] for c in names if c != text])
    keyed = docs.select(rest.alias("_row"), docs[text].alias("_text"), F.xxhash64(docs[text]).alias("_key"))
    listed = candidates(keyed.select(F.col("_key").alias("key"), F.col("_text").alias("text")), rules)
    joined = keyed.join(listed, F.col("_key") == F.col("key"), "left")
    spans = []
    for number, rule in enumerate(rules):
        found = matches(F.col("_text"), rule)
        if mandatory_trigrams(rule.pattern):
            found = F.when(F.array_contains("_rules", number), found).otherwise(F.array().cast(FOUND))
        spans.append(as_spans(found, rule.kind, number))
    every = F.coalesce(F.array_sort(F.concat(*spans)), F.array().cast(SPANS))
    return joined.select(*[F.col("_text").alias(c) if c == text else F.col("_row").getField(c).alias(c) for c in names], every.alias("secrets"))
