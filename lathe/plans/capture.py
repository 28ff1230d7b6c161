"""Capture-log jobs: ingest, sample, range reads, traffic windows and payload codecs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.session import workspace
from lathe.sources.capture import DECODED_COLUMNS, FEATURE_TYPES, REQUEST_FEATURES, decode_capture, good_events
from lathe.sources.codecs import decode_csv, encode_csv, json_batches
from lathe.sources.tables import read_table
from lathe.streaming import capture as capture_stream


def _source(sf_dir: str) -> str:
    return os.path.join(sf_dir, "invocations.parquet")


def ingest_capture(spark: SparkSession, sf_dir: str) -> str:
    """Run the ingest stream over the capture log; the path of the hourly capture table."""
    table, _ = capture_stream.ingest(spark, _source(sf_dir), workspace(spark, "capture_ingest"))
    return table


def capture_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct decoded events written by the ingest stream, read back from the capture table."""
    return spark.read.parquet(ingest_capture(spark, sf_dir)).select(*DECODED_COLUMNS)


def capture_sampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reproducible 20% sample by request id, read back from its hourly table."""
    table = capture_stream.sample(spark, _source(sf_dir), workspace(spark, "capture_sampling"))
    return spark.read.parquet(table).select(*capture_stream.SAMPLE_COLUMNS)


def read_capture_range(spark: SparkSession, table: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of the capture table with ``start <= event_ts < end``.

    The date bounds prune partitions, so only the folders of the range are
    listed and read; the timestamp bounds then cut the edge days exactly.
    """
    df = spark.read.parquet(table)
    first_day, last_day = start.date(), (end - dt.timedelta(microseconds=1)).date()
    return df.filter(
        (F.col("date") >= F.lit(first_day)) & (F.col("date") <= F.lit(last_day))
        & (F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end))
    )


def capture_range_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The capture table's rows from 2026-04-01 (inclusive) to 2026-04-08 (exclusive), UTC."""
    table = ingest_capture(spark, sf_dir)
    start = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc)
    return read_capture_range(spark, table, start, end).select(*DECODED_COLUMNS)


def endpoint_traffic_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint and event hour: rows, events, errors, late events and mean latency, from a stream."""
    return capture_stream.traffic_windows(spark, _source(sf_dir), workspace(spark, "endpoint_traffic_windows"))


def decoded_good_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch form of the ingest: distinct events whose request decoded cleanly."""
    inv = read_table(spark, sf_dir, "invocations", spread=True).dropDuplicates(["event_id"])
    return good_events(decode_capture(inv))


def csv_payload_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode decoded records as CSV lines, decode them back, and check every feature survives."""
    events = decoded_good_events(spark, sf_dir)
    ddl = ", ".join(f"`{c}` {FEATURE_TYPES[c]}" for c in REQUEST_FEATURES)
    encoded = events.select("event_id", *REQUEST_FEATURES, encode_csv(REQUEST_FEATURES).alias("payload"))
    back = encoded.withColumn("_back", decode_csv(F.col("payload"), ddl))
    same = F.lit(True)
    for c in REQUEST_FEATURES:
        same = same & F.col(c).eqNullSafe(F.col(f"_back.`{c}`"))
    return back.select("event_id", "payload", same.alias("roundtrip_equal"))


def json_instances_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per endpoint, decoded records in event-id order cut into ``{"instances": [...]}`` documents of 100."""
    events = decoded_good_events(spark, sf_dir)
    return json_batches(events, ["endpoint"], "event_id", REQUEST_FEATURES, batch_size=100)
