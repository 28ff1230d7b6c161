"""Numbers mined from log text with user patterns.

A pattern's first group is the value.  ``NUM`` in a pattern stands for a
decimal number with an optional sign, fraction and exponent, so ``1e-04``
reads as 0.0001.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def expand(pattern: str) -> str:
    """Replace ``NUM`` with the number pattern (non-capturing, so group 1 stays the value)."""
    return pattern.replace("NUM", NUMBER)


def extract_metrics(df: DataFrame, text: str, definitions: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per match of each (name, pattern) in ``text``: ``metric``, ``value`` and ``match`` index.

    Every match in a message gives one value; ``match`` counts matches from 0
    in the order they appear.  Unconvertible captures are dropped.
    """
    found = F.array(*[
        F.struct(F.lit(name).alias("metric"), F.regexp_extract_all(F.col(text), F.lit(expand(p)), 1).alias("vals"))
        for name, p in definitions
    ])
    rows = df.select("*", F.explode(found).alias("_m")).select("*", F.posexplode("_m.vals").alias("match", "_v"))
    return rows.select(
        *df.columns, F.col("_m.metric").alias("metric"), F.col("_v").try_cast("double").alias("value"),
        F.col("match").cast("int").alias("match"),
    ).filter(F.col("value").isNotNull())
