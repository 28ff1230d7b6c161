"""Hyperparameter JSON: typed values and canonical configurations.

Values arrive as strings, sometimes wrapped in one more pair of JSON quotes,
and booleans as ``TRUE``/``FALSE``.  Everything here is a JVM expression over
``from_json`` maps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def param_map(json_text: Column) -> Column:
    """The JSON object as ``map<string,string>`` with wrapped values unwrapped and ``_`` keys dropped."""
    raw = F.from_json(json_text, "map<string,string>")
    kept = F.map_filter(raw, lambda k, v: ~k.startswith("_"))
    return F.transform_values(kept, lambda k, v: unwrap(v))


def unwrap(value: Column) -> Column:
    """A value wrapped in one further pair of JSON double quotes, decoded once; others as they are."""
    wrapped = value.startswith('"') & value.endswith('"') & (F.length(value) >= 2)
    decoded = F.get_json_object(F.concat(F.lit('{"v":'), value, F.lit("}")), "$.v")
    return F.when(wrapped, decoded).otherwise(value)


def to_boolean(value: Column) -> Column:
    """``TRUE``/``true`` true, ``FALSE``/``false`` false, anything else null."""
    return F.when(value.isin("TRUE", "true"), F.lit(True)).when(value.isin("FALSE", "false"), F.lit(False))


def typed_params(json_text: Column, params: Sequence[tuple[str, str]]) -> list[Column]:
    """One column per (name, type); null when the key is absent or the value does not convert."""
    m = param_map(json_text)
    out = []
    for name, kind in params:
        v = F.trim(m[name])
        value = to_boolean(v) if kind == "boolean" else v.try_cast(kind)
        out.append(value.alias(name))
    return out


def config_key(json_text: Column) -> Column:
    """A canonical string of the configuration: names sorted, values unwrapped and trimmed."""
    m = F.transform_values(param_map(json_text), lambda k, v: F.trim(v))
    return F.to_json(F.array_sort(F.map_entries(m)))
