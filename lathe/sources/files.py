"""Raw files as rows: whole files as bytes, and the text members of archives as lines.

Both read through Spark's ``binaryFile`` source, so listing, partition
pruning and task placement are Spark's.  An archive is not splittable: each
file is one task's input, and its members are streamed out line by line on
the executor, never gathered on the driver.
"""

from __future__ import annotations

import csv
import io
import itertools
import tarfile
import zipfile
from collections.abc import Iterator
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lathe.functions.keys import col

LINE_SCHEMA = "archive string, member string, line_no bigint, line string"


def read_blobs(spark: SparkSession, path: str, glob: str | None = None, charset: str | None = None) -> DataFrame:
    """Every file under ``path``: ``path, length, modificationTime, content`` (bytes).

    With ``charset`` a ``text`` column holds the decoded content as well.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    if charset:
        df = df.withColumn("text", F.decode(F.col("content"), charset))
    return df


def _members(blob: bytes) -> Iterator[tuple[str, IO[bytes]]]:
    """Name and open stream of every file in a zip or tar archive."""
    buf = io.BytesIO(blob)
    if zipfile.is_zipfile(buf):
        with zipfile.ZipFile(buf) as z:
            for info in z.infolist():
                if not info.is_dir():
                    with z.open(info) as f:
                        yield info.filename, f
        return
    buf.seek(0)
    with tarfile.open(fileobj=buf, mode="r:*") as t:
        for m in t:
            if m.isfile():
                yield m.name, t.extractfile(m)


def read_archives(spark: SparkSession, path: str, glob: str = "*", encoding: str = "utf-8",
                  batch_lines: int = 10000) -> DataFrame:
    """Text lines of every member of every zip or tar archive under ``path``.

    Output: ``archive, member, line_no (1-based), line``.  A line ends with a
    line feed, with or without a carriage return before it; no other character
    cuts it.  Bytes that are not valid in ``encoding`` fail the job.  Lines are
    emitted in batches of ``batch_lines``, so a large member does not build one
    huge frame.
    """
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive, blob in zip(pdf["path"], pdf["content"]):
                for member, stream in _members(bytes(blob)):
                    lines = enumerate(io.TextIOWrapper(stream, encoding, newline="\n"), start=1)
                    while chunk := list(itertools.islice(lines, batch_lines)):
                        yield pd.DataFrame({
                            "archive": archive, "member": member, "line_no": [n for n, _ in chunk],
                            "line": [line.removesuffix("\n").removesuffix("\r") for _, line in chunk],
                        })

    return read_blobs(spark, path, glob).select("path", "content").mapInPandas(explode, LINE_SCHEMA)


def read_archived_tables(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*", delimiter: str = ",",
                         encoding: str = "utf-8", batch_rows: int = 10000) -> DataFrame:
    """Rows of every delimited text file in every zip or tar archive under ``path``, as one typed table.

    Each file starts with a header line, and its fields are matched to
    ``schema`` by name, so files may order their columns differently.  Quoted
    fields may hold delimiters, doubled quotes and line breaks.  An empty field
    is null; a quoted empty one is empty text.  A file that lacks a column, a
    row with another number of fields and a value that is not of its type fail
    the job.  Output: ``archive`` (its path), then the columns of ``schema``.
    """
    names = schema.names

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)  # fields of any length
        for pdf in batches:
            for archive, blob in zip(pdf["path"], pdf["content"]):
                for member, stream in _members(bytes(blob)):
                    text = io.TextIOWrapper(stream, encoding, newline="")
                    rows = csv.reader(text, delimiter=delimiter, quoting=csv.QUOTE_NOTNULL, strict=True)
                    header = next(rows, None)
                    if header is None:
                        continue
                    while chunk := list(itertools.islice(rows, batch_rows)):
                        if any(len(r) != len(header) for r in chunk):
                            raise ValueError(f"{archive}: {member} has a row whose number of fields differs from the header's")
                        table = pd.DataFrame(chunk, columns=header, dtype=object)[names]
                        table.insert(0, "_archive", archive)
                        yield table

    texts = T.StructType([T.StructField(n, T.StringType()) for n in ["_archive", *names]])
    rows = read_blobs(spark, path, glob).select("path", "content").mapInPandas(parse, texts)
    return rows.select(F.col("_archive").alias("archive"), *[col(f.name).cast(f.dataType).alias(f.name) for f in schema])
