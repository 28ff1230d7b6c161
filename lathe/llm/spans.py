"""Places of pattern matches in texts, with SQL functions only.

Patterns are Java regular expressions.  Repeated groups are written possessively
(``++``), which needs no stack space for each repetition in a long run.  The time
for a text grows nearly in proportion to its length and its matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sets matches apart while a text is split; no pattern matches either character.
MARK, INSTEAD = "\x01", "\x02"
FOUND = "array<struct<start:bigint,end:bigint,value:string>>"
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
#: Code points in a piece of a text, from which parts are taken.
PIECE = 64


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under ``join`` (such as sum or greatest), in few passes over it.

    Each pass joins every total with the one that ends where it starts, so totals cover
    twice as many values after it.
    """
    def spans_of(whole: Column) -> Column:
        reach = F.filter(F.array(*[F.lit(2**i) for i in range(31)]), lambda n: n < F.size(whole))
        return F.aggregate(reach, whole, lambda totals, n: F.transform(totals, lambda x, i: F.when(i >= n, join(x, F.get(totals, i - n))).otherwise(x)))

    return bound(values, spans_of)


def cut(pieces: Column, start: Column, end: Column) -> Column:
    """The part of a text from ``start`` up to ``end``, given its ``PIECES``; takes time for that part only."""
    first = F.floor(start / PIECE).cast("int")
    some = F.slice(pieces, first + 1, F.floor((end + PIECE - 1) / PIECE).cast("int") - first)
    return F.when(end > start, F.substring(F.array_join(some, ""), (start - first * PIECE + 1).cast("int"), (end - start).cast("int"))).otherwise("")


def in_pieces(text: Column) -> Column:
    """The text cut every PIECE code points."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def located(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as ``FOUND``; positions count code points, the end is exclusive."""
    marked = F.regexp_replace(F.translate(text, MARK, INSTEAD), pattern, f"{MARK}$0{MARK}")

    def matches(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.char_length(p).cast("bigint")), lambda a, b: a + b)
        every = F.zip_with(parts, ends, lambda part, end: F.struct((end - F.char_length(part)).alias("start"), end.alias("end"), part.alias("value")))
        # Texts between matches and matches take turns.
        return F.filter(every, lambda _, i: i % 2 == 1).cast(FOUND)

    return F.when(text.rlike(pattern), bound(F.split(marked, MARK, -1), matches)).otherwise(F.array().cast(FOUND))


def as_spans(found: Column, kind: str, rank: int) -> Column:
    """Matches as ``SPANS``; ``rank`` orders kinds that start at the same place."""
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first one names the place."""
    def replaced(ordered: Column) -> Column:
        covered = running(F.transform(ordered, lambda s: s["end"]), F.greatest)

        def joined(whole: Column) -> Column:
            # Where the spans before each one end, and where all of them end.
            starts = F.concat(F.array(F.lit(0).cast("bigint")), whole["covered"])
            placed = F.zip_with(F.concat(ordered, F.array(F.lit(None))), starts, lambda s, at: F.struct(s.alias("span"), at.alias("at")))
            kept = F.filter(placed, lambda p: p["span"].isNull() | (p["span"]["start"] >= p["at"]))
            return F.array_join(F.transform(kept, lambda p: F.when(p["span"].isNull(), cut(whole["pieces"], p["at"], whole["length"])).otherwise(
                F.concat(cut(whole["pieces"], p["at"], p["span"]["start"]), F.lit("<"), p["span"]["kind"], F.lit(">")))), "")

        return bound(F.struct(covered.alias("covered"), in_pieces(text).alias("pieces"), F.char_length(text).cast("bigint").alias("length")), joined)

    return F.when(F.size(spans) > 0, bound(F.array_sort(spans), replaced)).otherwise(text)
