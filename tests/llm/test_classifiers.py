"""Language and quality on documents that were held out."""

import numpy as np
from pyspark.sql import functions as F

from lathe.llm import jobs, language, quality_net


def test_languages(spark, small_dir):
    folder = f"{small_dir}/../sf0.01"
    found = jobs.document_languages(spark, folder)
    right = found.join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score"))
    accuracy, low, high = right.first()
    assert accuracy >= 0.95 and 0 <= low <= high <= 1 and found.count() == 1000


def test_quality(spark, small_dir):
    folder = f"{small_dir}/../sf0.01"
    found = jobs.document_scores(spark, folder)
    rows = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted for r in rows if r.quality == 1]) >= 0.95
    assert np.mean([r.predicted for r in rows if r.quality == 0]) <= 0.3
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.collect())


def test_odd_rows(odd_docs, no_docs):
    content = language.dictionaries(odd_docs)
    rows = odd_docs.select("text", language.classify(F.col("text"), content).alias("p")).select("text", "p.*").collect()
    for r in rows:
        letters = any(map(str.isalpha, r.text or ""))
        assert (r.lang_pred in content) if letters else (r.lang_pred == "und")
    assert no_docs.select(language.classify(F.col("text"), language.dictionaries(no_docs))).count() == 0
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"))
    for docs in (odd_docs, no_docs):
        net = quality_net.fit(docs, labels)
        assert all(0 <= r[0] <= 1 for r in docs.select(quality_net.score(F.col("text"), net)).collect())


def test_chunks_cover_the_whole_text():
    rng = np.random.default_rng(0)
    good = [bytes(rng.choice(list(b"abcdefgh "), rng.integers(300, 900)).tolist()) for _ in range(60)]
    bad = [t[:200] + b"###***" * 20 + t[200:] for t in good]
    net = quality_net.train(good + bad, np.repeat([1, 0], 60), steps=300)
    long = bytes(rng.choice(list(b"abcdefgh "), quality_net.STRETCH + 70_000).tolist())
    size = len(net.chunks(long, net.pairs()))
    blocks = sum(-(-len(long[i : i + quality_net.STRETCH]) // quality_net.BLOCK) for i in range(0, len(long), quality_net.STRETCH))
    assert abs(size - (blocks - 1)) <= 1
    junk_at_the_end = long[:-5000] + b"###***" * 800
    assert net.chunks(junk_at_the_end, net.pairs()).min() < net.chunks(long, net.pairs()).min() - 1
