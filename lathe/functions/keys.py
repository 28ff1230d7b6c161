"""Reproducible randomness derived from a row's key.

``u(seed, key)`` is the first 8 hex digits of ``md5("<seed>:<key>")`` read
as an unsigned integer and divided by 2**32.  It depends only on the key, so
splits, samples and shards are the same for any partitioning, batch size or
restart, and the same expression can be written in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int | str, key: Column | str) -> Column:
    """A number in [0, 1) that is a pure function of ``seed`` and ``key``."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def quote(name: str) -> str:
    """Back-quote a column name so that dots are not read as struct access."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A flat column reference that is safe for names such as ``emp.var.rate``."""
    return F.col(quote(name))
