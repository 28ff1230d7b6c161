"""Row-level flags and cuts used when preparing features and scoring."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lathe.functions.keys import col


def flag_equals(column: str, value) -> Column:
    """1 when the column equals ``value``, 0 otherwise; a null stays null."""
    return (col(column) == F.lit(value)).cast("int")


def flag_in(column: str, values: Iterable) -> Column:
    """1 when the column is one of ``values``, else 0; a null gives 0, unlike SQL IN."""
    return F.coalesce(col(column).isin(list(values)), F.lit(False)).cast("int")


def threshold(score: Column | str, cut: float = 0.5) -> Column:
    """1 when the score is at least ``cut`` (the cut is inclusive), else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return (s >= F.lit(cut)).cast("int")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
