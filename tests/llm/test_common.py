"""Samples of labelled rows: the smallest hashes of each label, drawn without gathering a label."""

from collections import defaultdict

from pyspark.sql import functions as F

from lathe.llm.common import bounded_sample


def test_sample_is_bounded_and_even(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 10 > 0, "hot").when(F.col("id") % 100 > 0, "rare").alias("label"))
    found = defaultdict(set)
    for r in bounded_sample(rows, "label", ["id"], 5000).withColumn("_h", F.xxhash64(F.lit(1), "id")).collect():
        found[r.label].add((r._h, r.id))
    every = defaultdict(list)
    for r in rows.filter("label is not null").withColumn("_h", F.xxhash64(F.lit(1), "id")).collect():
        every[r.label].append((r._h, r.id))
    assert {k: set(sorted(v)[:5000]) for k, v in every.items()} == dict(found)
    plan = bounded_sample(rows, "label", ["id"], 5000)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
