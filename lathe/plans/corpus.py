"""Jobs over the plain-text corpus: vocabulary, shards, topics and word vectors.

Tokens are maximal runs of non-white-space characters, case and accents
kept.  Word counts are one partial aggregate (map-side combine), so a very
frequent word never gathers its occurrences in one task.
"""

from __future__ import annotations

import math
import os

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.keys import unit_hash
from lathe.models.skipgram import SkipGram
from lathe.operators.ordered import cumulative_sums
from lathe.plans.vectors import principal_components, similarity_eval
from lathe.session import materialize, workspace
from lathe.sources.tables import read_table
from lathe.sources.vectors import format_vector_lines

MIN_COUNT = 5
MAX_VOCABULARY = 2_000_000
TOKENS_PER_PARTITION = 4_000_000


def tokens(text: str = "text") -> F.Column:
    """Maximal runs of non-white-space characters; an empty or blank line gives none."""
    return F.filter(F.split(F.col(text), r"\s+"), lambda t: F.length(t) > 0)


def word_counts(lines: DataFrame) -> DataFrame:
    """``word, n`` over every line (repeated lines count each time)."""
    return lines.select(F.explode(tokens()).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, n: int, min_count: int) -> DataFrame:
    """The ``n`` most frequent words with at least ``min_count`` occurrences; ties by word.

    ``orderBy().limit()`` plans as a per-partition top-n merged once, and the
    rank is numbered over those ``n`` rows only.
    """
    top = counts.filter(F.col("n") >= min_count).orderBy(F.col("n").desc(), F.col("word").asc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())).cast("int").alias("rank"),
                      "word", F.col("n").cast("bigint").alias("n"))


def top_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 400 most frequent words that occur at least 5 times, with counts and ranks."""
    return top_words(word_counts(read_table(spark, sf_dir, "text_lines")), 400, MIN_COUNT)


def shard_positions(df: DataFrame, key: str, shards: int, seed: int) -> DataFrame:
    """``shard = floor(shards * u(seed, key))`` and the position inside it by (u, key), from 0.

    Positions are bucketed running counts, so a shard is numbered by many
    tasks rather than sorted whole in one.
    """
    h = df.select(F.col(key), unit_hash(seed, F.col(key)).alias("_h"), F.lit(1).alias("_one"))
    h = h.withColumn("shard", F.floor(F.col("_h") * shards).cast("int"))
    ranked = cumulative_sums(h, ["shard"], "_h", ["_one"], tiebreak=[key])
    return ranked.select(key, "shard", (F.col("cum__one") - 1).cast("bigint").alias("position"))


def shard_shuffle(spark: SparkSession, sf_dir: str, shards: int = 16, seed: int = 7) -> DataFrame:
    """Lines assigned to 16 reproducible shards with positions; each shard written as one file in order."""
    lines = read_table(spark, sf_dir, "text_lines")
    placed = shard_positions(lines, "line_id", shards, seed)
    out = os.path.join(workspace(spark, "shard_shuffle"), "shards")
    (lines.join(placed, "line_id").repartition(shards, "shard").sortWithinPartitions("shard", "position")
     .write.mode("overwrite").partitionBy("shard").parquet(out))
    return placed


def thinned_sequences(lines: DataFrame, min_count: int = MIN_COUNT, rate: float = 0.0001, longest: int = 1000, seed: int = 17) -> DataFrame:
    """Lines as sequences of at most ``longest`` words: rare words dropped, very frequent ones thinned out.

    Of a word with share ``f`` of all occurrences that remain, each occurrence is
    kept with chance ``sqrt(rate / f) + rate / f``, decided by a hash of its line and
    position.  Only words with ``f`` over ``rate`` lose any, and there are at most
    ``1 / rate`` of those, so they are broadcast and no frequent word gathers in a task.
    """
    counts = materialize(word_counts(lines).filter(F.col("n") >= min_count))
    total = float(counts.agg(F.sum("n")).first()[0] or 1)
    share = F.col("n") / F.lit(total)
    frequent = F.broadcast(counts.filter(share > rate).select("word", share.alias("f")))
    words = lines.select("line_id", F.posexplode(tokens()).alias("at", "word")).withColumn("at", F.col("at") + 1)
    chance = unit_hash(seed, F.concat_ws(":", "line_id", "at"))
    thinned = words.join(frequent, "word").filter(chance < F.sqrt(F.lit(rate) / F.col("f")) + F.lit(rate) / F.col("f")).drop("f")
    others = words.join(frequent, "word", "left_anti").join(counts.filter(share <= rate), "word", "left_semi")
    kept = materialize(thinned.unionByName(others).withColumn("block", F.floor(F.col("at") / longest)))
    # Places count on from block to block, so a long line is numbered by many tasks.
    before = Window.partitionBy("line_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy("line_id", "block").agg(F.count(F.lit(1)).alias("n")).select("line_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("line_id", "block").orderBy("at")) - 1
    placed = kept.join(starts, ["line_id", "block"]).withColumn("sequence_no", F.floor(place / longest).cast("int"))
    return placed.groupBy("line_id", "sequence_no").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("found")).select(
        "line_id", "sequence_no", F.size("found").alias("n_words"), F.col("found.word").alias("words"))


def word_training_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus as sequences for training word vectors, also written as text with one sequence in each line."""
    path = os.path.join(workspace(spark, "word_training_corpus"), "sequences")
    thinned_sequences(read_table(spark, sf_dir, "text_lines")).write.parquet(path)
    sequences = spark.read.parquet(path)
    sequences.select(F.array_join("words", " ").alias("value")).write.text(f"{path}_txt")
    return sequences


def vocabulary(spark: SparkSession, lines: DataFrame, min_count: int) -> list[str]:
    """Words with at least ``min_count`` occurrences, most frequent first (capped list on the driver)."""
    kept = word_counts(lines).filter(F.col("n") >= min_count)
    size = kept.count()
    if size > MAX_VOCABULARY:
        raise ValueError(f"vocabulary of {size} words exceeds {MAX_VOCABULARY}; raise min_count")
    return [r["word"] for r in kept.orderBy(F.col("n").desc(), F.col("word")).collect()]


def fit_topics(spark: SparkSession, sf_dir: str, k: int = 12, seed: int = 42, top_n: int = 10):
    """LDA over lines with at least one vocabulary word (5+ occurrences).

    Returns the model, the lines as count vectors, and each topic's top words
    with their weights (``k`` x ``top_n`` pairs, small enough for the driver).
    """
    lines = read_table(spark, sf_dir, "text_lines")
    vocab = vocabulary(spark, lines, MIN_COUNT)
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="counts")
    docs = cv.transform(lines.select("line_id", tokens().alias("tokens")))
    docs = docs.filter(F.size(F.unwrap_udt("counts")["indices"]) > 0).persist()
    lda = LDA(k=k, seed=seed, maxIter=50, optimizer="online", subsamplingRate=0.5, featuresCol="counts",
              topicDistributionCol="mix", learningOffset=64.0, optimizeDocConcentration=True)
    model = lda.fit(docs)
    top = [[(vocab[i], float(w)) for i, w in zip(r.termIndices, r.termWeights)]
           for r in model.describeTopics(top_n).orderBy("topic").collect()]
    return model, docs, top


def topic_model(spark: SparkSession, sf_dir: str, k: int = 12, seed: int = 42) -> DataFrame:
    """12-topic LDA over lines with at least one vocabulary word: each line's topic mixture and top topic.

    The vocabulary is every word with at least 5 occurrences.  The top 10
    words of each topic are written as a table.
    """
    model, docs, top = fit_topics(spark, sf_dir, k, seed)
    rows = [(t, r + 1, w, weight) for t, words in enumerate(top) for r, (w, weight) in enumerate(words)]
    spark.createDataFrame(rows, "topic int, rank int, word string, weight double").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(workspace(spark, "topic_model"), "topic_words"))
    mix = vector_to_array("mix")
    total = F.aggregate(mix, F.lit(0.0), lambda a, x: a + x)
    normalized = F.transform(mix, lambda x: x / total)
    scored = model.transform(docs).select("line_id", normalized.alias("topic_mix"))
    return scored.select("line_id", "topic_mix",
                         (F.array_position("topic_mix", F.array_max("topic_mix")) - 1).cast("int").alias("top_topic"))


def topic_coherence(spark: SparkSession, sf_dir: str, k: int = 12, seed: int = 42) -> DataFrame:
    """Top 10 words of each topic and the topic's NPMI coherence over the corpus lines.

    Probabilities are shares of lines containing a word (or both words of a
    pair).  Each line is reduced to the set of top words it contains, and only
    the fixed list of top-word pairs of each topic is checked against it, so
    the work per line is bounded by the model, not by the line.  A pair that
    never co-occurs counts -1.
    """
    _, _, top = fit_topics(spark, sf_dir, k, seed)
    words = sorted({w for ws in top for w, _ in ws})
    pairs = sorted({(a, b) for ws in top for i, (a, _) in enumerate(ws) for b, _ in ws[i + 1:]})
    pairs = sorted({(min(a, b), max(a, b)) for a, b in pairs})
    lines = read_table(spark, sf_dir, "text_lines").select(tokens().alias("t"))
    present = lines.select(F.array_intersect(F.array_distinct("t"), F.array(*[F.lit(w) for w in words])).alias("p"))
    pair_lit = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    both = F.filter(pair_lit, lambda q: F.array_contains("p", q["a"]) & F.array_contains("p", q["b"]))
    n_lines = lines.count()
    single = {r.w: r.n for r in present.select(F.explode("p").alias("w")).groupBy("w").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    joint = {(r.a, r.b): r.n for r in present.select(F.explode(both).alias("q")).groupBy("q.a", "q.b").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for t, ws in enumerate(top):
        scores = []
        for i, (a, _) in enumerate(ws):
            for b, _ in ws[i + 1:]:
                key = (min(a, b), max(a, b))
                n_ab = joint.get(key, 0)
                if n_ab == 0:
                    scores.append(-1.0)
                    continue
                p_ab = n_ab / n_lines
                p_a, p_b = single[a] / n_lines, single[b] / n_lines
                scores.append(1.0 if p_ab == 1.0 else math.log(p_ab / (p_a * p_b)) / -math.log(p_ab))
        rows.append((t, [w for w, _ in ws], float(sum(scores) / len(scores)) if scores else None))
    return spark.createDataFrame(rows, "topic int, top_words array<string>, npmi double")


def word_vector_training(spark: SparkSession, sf_dir: str, dims: int = 100, window: int = 5, epochs: int = 5,
                         learning_rate: float = 0.3, seed: int = 42,
                         partition_tokens: int = TOKENS_PER_PARTITION) -> DataFrame:
    """Skip-gram vectors (100 dims, window 5, words with 5+ occurrences, 5 epochs) for every kept word.

    Writes the vectors as a text file (word then components), the evaluation
    against judged pairs (pair count and Spearman correlation) and a 2-D
    projection of the 400 most frequent words.
    """
    lines = read_table(spark, sf_dir, "text_lines")
    counts = materialize(word_counts(lines).filter(F.col("n") >= MIN_COUNT))
    # The tasks' models are averaged after every epoch, which blurs vectors trained
    # on little text; give each task a few million tokens at least.
    # Their number follows from the text alone, so the vectors do not change with the cluster.
    parts = int(max(1, (counts.agg(F.sum("n")).first()[0] or 0) // partition_tokens))
    model = SkipGram(dims, window, epochs, rate=learning_rate, seed=seed)
    vectors = model.fit(lines.select("line_id", tokens().alias("tokens")), counts, parts).persist()
    run = workspace(spark, "word_vector_training")
    format_vector_lines(vectors).write.mode("overwrite").text(os.path.join(run, "vectors_txt"))
    keyed = vectors.withColumn("line_no", F.xxhash64("word"))
    evaluation = similarity_eval(read_table(spark, sf_dir, "judged_pairs"), keyed)
    evaluation.write.mode("overwrite").parquet(os.path.join(run, "evaluation"))
    top = top_words(counts, 400, MIN_COUNT).join(vectors, "word")
    mean, comps, _ = principal_components(top, "vector", 2)
    centred = F.zip_with(F.col("vector").cast("array<double>"), F.array(*[F.lit(float(m)) for m in mean]),
                         lambda v, m: v - m)
    proj = [F.aggregate(F.zip_with(centred, F.array(*[F.lit(float(x)) for x in c]), lambda a, b: a * b),
                        F.lit(0.0), lambda acc, x: acc + x) for c in comps]
    top.select("rank", "word", proj[0].alias("x"), proj[1].alias("y")).write.mode("overwrite").parquet(
        os.path.join(run, "top_words_2d"))
    return vectors.select("word", "vector")
