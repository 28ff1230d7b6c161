"""Word-vector text files: a header ``"<count> <dims>"`` then ``word v1 ... vN`` per line.

Parsing is one projection with JVM array functions (``split``, ``transform``,
``try_cast``, ``forall``); invalid lines are kept apart with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def header_dims(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> int:
    """The dimension count from the header line (line 1)."""
    head = lines.filter(F.col(line_no) == 1).select(F.split(F.trim(F.col(line)), " +")[1].try_cast("int")).first()
    if head is None or head[0] is None:
        raise ValueError("vector file has no '<count> <dims>' header on line 1")
    return int(head[0])


def parse_vector_lines(lines: DataFrame, dims: int, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Parse every line after the header: ``line_no, word, vector, reason`` (reason null when valid).

    Fields are separated by single spaces.  A line is valid when it has exactly
    ``dims`` components after the word and each is a finite number.
    """
    parts = F.split(F.col(line), " ")
    comps = F.slice(parts, 2, dims + 1)
    values = F.transform(comps, lambda x: x.try_cast("float"))
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    numeric = F.forall(values, lambda v: v.isNotNull())
    n = F.size(parts) - 1
    reason = (
        F.when(F.col(line).isNull(), F.lit("empty"))
        .when(F.length(parts[0]) == 0, F.lit("empty_word"))
        .when(n != dims, F.concat(F.lit("component_count:"), n.cast("string")))
        .when(~numeric, F.lit("not_a_number"))
        .when(~finite, F.lit("not_finite"))
    )
    return lines.filter(F.col(line_no) > 1).select(
        F.col(line_no).alias("line_no"),
        parts[0].alias("word"),
        F.when(reason.isNull(), values).alias("vector"),
        reason.alias("reason"),
    )


def first_per_word(vectors: DataFrame, key=None) -> DataFrame:
    """One row per word (or per ``key`` expression): the one with the smallest line number."""
    k = F.col("word") if key is None else key
    pick = F.min_by(F.struct("line_no", "word", "vector"), F.col("line_no"))
    return vectors.groupBy(k.alias("_k")).agg(pick.alias("_v")).select("_k", "_v.line_no", "_v.word", "_v.vector")


def format_vector_lines(df: DataFrame, word: str = "word", vector: str = "vector") -> DataFrame:
    """``word v1 ... vN`` text lines, the inverse of :func:`parse_vector_lines`."""
    comps = F.transform(F.col(vector), lambda v: v.cast("string"))
    return df.select(F.concat_ws(" ", F.col(word), F.array_join(comps, " ")).alias("value"))
