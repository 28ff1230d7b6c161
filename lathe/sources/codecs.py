"""Whole-table codecs: CSV and JSON payloads, LIBSVM lines, .npy arrays, JSON Lines.

Each codec converts a column of every row at once.  Text formats use JVM
expressions (``to_csv``/``from_csv``, ``to_json``/``from_json``, higher-order
array functions); only the binary ``.npy`` codec needs NumPy, and it runs
on Arrow batches inside the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.keys import col

# Whitespace is data: keep leading and trailing blanks on both sides of the codec.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def encode_csv(columns: Sequence[str]) -> Column:
    """One CSV line per row: fixed column order, nulls empty, quotes doubled where needed."""
    return F.to_csv(F.struct(*[col(c) for c in columns]), {"escape": '"', "quote": '"', "emptyValue": '""', **KEEP_BLANKS})


_EMPTY_MARK = "\u0001"


def decode_csv(line: Column, schema: str) -> Column:
    """A struct parsed from a CSV line with the given DDL schema (empty field = null, "" = empty string).

    Spark's CSV parser reads a quoted empty field as null too, so such fields
    are marked before parsing and turned back into empty strings after.
    """
    # From field to field, so that a quoted value holding `,"` is passed over whole.
    marked = F.regexp_replace(line, r'\G(,?(?:(?:"(?:[^"]|"")++"|[^",]++|),)*+)""(?=,|$)', "$1\"" + _EMPTY_MARK + '"')
    parsed = F.from_csv(marked, schema, {"escape": '"', "quote": '"', "mode": "PERMISSIVE", **KEEP_BLANKS})
    names = [f.strip().split(" ")[0].strip("`") for f in _split_ddl(schema)]
    return F.struct(*[
        F.when(parsed[n].cast("string") == F.lit(_EMPTY_MARK), F.lit("")).otherwise(parsed[n]).alias(n)
        if _is_string(schema, n) else parsed[n].alias(n)
        for n in names
    ])


def _split_ddl(schema: str) -> list[str]:
    return [part for part in schema.split(",") if part.strip()]


def _is_string(schema: str, name: str) -> bool:
    for part in _split_ddl(schema):
        tokens = part.strip().split()
        if tokens and tokens[0].strip("`") == name:
            return tokens[-1].lower() == "string"
    return False


def encode_libsvm(df: DataFrame, label: str, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``label pos:value ...`` lines, positions from 1 in ``features`` order; zeros and nulls omitted.

    Adds ``line`` and ``feature_count`` (the pairs written) to the ``keep`` columns.
    """
    pairs = F.array(*[
        F.when(col(c).isNotNull() & (col(c) != 0), F.concat(F.lit(f"{i + 1}:"), col(c).cast("string")))
        for i, c in enumerate(features)
    ])
    present = F.filter(pairs, lambda x: x.isNotNull())
    line = F.concat_ws(" ", col(label).cast("string"), F.array_join(present, " "))
    return df.select(*[col(c) for c in keep], F.rtrim(line).alias("line"), F.size(present).cast("int").alias("feature_count"))


def decode_libsvm(line: Column, size: int) -> Column:
    """A struct of ``label`` and dense ``features`` (array of doubles) from a LIBSVM line."""
    tokens = F.split(F.trim(line), " +")
    pairs = F.transform(F.slice(tokens, F.lit(2), F.size(tokens)), lambda t: F.split(t, ":"))
    as_map = F.map_from_entries(F.transform(pairs, lambda p: F.struct(p[0].cast("int"), p[1].cast("double"))))
    dense = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.coalesce(as_map[i], F.lit(0.0)))
    return F.struct(tokens[0].cast("double").alias("label"), dense.alias("features"))


def json_batches(df: DataFrame, by: Sequence[str], order: str, columns: Sequence[str], batch_size: int = 100) -> DataFrame:
    """Cut each group's records, ordered by ``order``, into ``{"instances": [...]}`` documents.

    Records are numbered within their group with a bucketed running count
    and assigned to batch ``(rank - 1) // batch_size``; each document is one
    aggregate per (group, batch), so no group is gathered into one task.
    """
    from lathe.operators.ordered import cumulative_sums

    by = list(by)
    record = F.to_json(F.struct(*[col(c) for c in columns]), {"ignoreNullFields": "false"})
    rows = df.select(*[col(c) for c in by], col(order).alias("_o"), record.alias("_r"), F.lit(1).alias("_one"))
    ranked = cumulative_sums(rows, by, "_o", ["_one"])
    batched = ranked.withColumn("batch_no", F.floor((F.col("cum__one") - 1) / batch_size).cast("bigint"))
    grouped = batched.groupBy(*by, "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_records"),
        F.min("_o").alias("first_event_id"),
        F.max("_o").alias("last_event_id"),
        F.array_sort(F.collect_list(F.struct(F.col("_o"), F.col("_r")))).alias("_items"),
    )
    doc = F.concat(F.lit('{"instances":['), F.array_join(F.transform("_items", lambda s: s["_r"]), ","), F.lit("]}"))
    return grouped.select(*by, "batch_no", "n_records", "first_event_id", "last_event_id", doc.alias("document"))


NPY_MAGIC = b"\x93NUMPY"


def npy_float32(values) -> bytes:
    """A version 1.0 .npy file holding a 1-D little-endian float32 array (C order)."""
    arr = np.asarray(values, dtype="<f4")
    header = "{'descr': '<f4', 'fortran_order': False, 'shape': (%d,), }" % len(arr)
    pad = 64 - (6 + 4 + len(header) + 1) % 64
    header_bytes = (header + " " * pad + "\n").encode("latin1")
    return b"\x93NUMPY\x01\x00" + len(header_bytes).to_bytes(2, "little") + header_bytes + arr.tobytes()


def encode_npy(df: DataFrame, column: str, out: str = "npy") -> DataFrame:
    """Add ``out``: each array in ``column`` as .npy bytes (float32, C order, format 1.0)."""
    schema = df.select("*", F.lit(b"").alias(out)).schema

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf[out] = [None if v is None else npy_float32(v) for v in pdf[column]]
            yield pdf

    return df.mapInPandas(encode, schema)


def npy_roundtrip_equal(df: DataFrame, column: str, blob: str, out: str = "roundtrip_equal") -> DataFrame:
    """Add ``out``: whether decoding ``blob`` (without pickle) gives ``column``'s values bit for bit."""
    schema = df.select("*", F.lit(True).alias(out)).schema

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import io

        for pdf in batches:
            flags = []
            for v, b in zip(pdf[column], pdf[blob]):
                if v is None or b is None:
                    flags.append(v is None and b is None)
                    continue
                raw = bytes(b)
                got = np.load(io.BytesIO(raw), allow_pickle=False)
                want = np.asarray(v, dtype="<f4")
                flags.append(bool(raw.startswith(b"\x93NUMPY") and got.dtype == np.dtype("<f4")
                                  and got.shape == want.shape and got.tobytes() == want.tobytes()))
            pdf[out] = flags
            yield pdf

    return df.mapInPandas(check, schema)


def write_jsonl(df: DataFrame, path: str) -> None:
    """JSON Lines files, one object per row; timestamps ISO-8601 UTC with microseconds."""
    (df.write.mode("overwrite")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .option("ignoreNullFields", "false")
       .json(path))


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines with a fixed schema (no inference), timestamps as written by :func:`write_jsonl`."""
    return (spark.read.schema(schema)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("mode", "FAILFAST")
            .json(path))

