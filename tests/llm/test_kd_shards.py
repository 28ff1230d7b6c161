"""Shards: every row once, equal bytes whatever the skew, and like metadata together."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lathe.llm import jobs
from lathe.llm.kd_shards import shard


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_documents_lie_in_even_shards(spark, table, request):
    folder = request.getfixturevalue(table)
    rows = jobs.byte_shards(spark, folder).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)
    check_slots(rows)
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    share, longest = sum(sizes.values()) / 16, max(r["size"] for r in rows)
    assert set(sizes) <= set(range(16)) and all(abs(n - share) <= longest for n in sizes.values())


@pytest.mark.parametrize("shards", [1, 2, 5, 12])
def test_hot_values_and_equal_rows_are_parted(spark, shards):
    """A third of the rows are wholly equal and another third share their source."""
    rows = [(1, "a", 5.0)] * 6000 + [(i, "a", float(i % 7)) for i in range(6000)] + [(i, f"s{i % 90}", None) for i in range(6000)]
    table = spark.createDataFrame(rows, "id long, source string, score double").withColumn("bytes", F.lit(10))
    found = shard(table, "bytes", shards, ["score"], ["source"], ["id", "source"]).collect()
    check_slots(found)
    counts = Counter(r.shard for r in found)
    assert len(found) == 18000 and len(counts) == shards and max(counts.values()) - min(counts.values()) <= 0.02 * 18000 / shards + 1


def test_near_metadata_stays_together(spark):
    table = spark.range(8000).select("id", (F.col("id") % 8).alias("level"), F.concat(F.lit("s"), (F.col("id") / 8 % 4).cast("int")).alias("source"), F.lit(1).alias("bytes"))
    found = shard(table, "bytes", 8, ["level"], ["source"], ["level", "source"]).collect()
    kinds = Counter((r.shard, r.level, r.source) for r in found)
    # 32 equal kinds in 8 shards: each is in few of them.
    assert len(kinds) <= 32 + 16


def test_odd_rows(odd_docs, no_docs):
    sized = lambda docs: docs.withColumn("size", F.length("text")).withColumn("_part", F.lit("x")).withColumn("value", F.lit(float("nan")))
    found = shard(sized(odd_docs), "size", 4, ["value", "position"], ["lang", "text"], ["doc_id", "_part"]).collect()
    assert len(found) == odd_docs.count()
    check_slots(found)
    assert shard(sized(no_docs), "size", 4, ["value"], ["lang"], ["doc_id"]).count() == 0
    assert {r.shard for r in shard(sized(odd_docs.filter("text is null")), "size", 4, [], [], ["doc_id"]).collect()} == {0}
