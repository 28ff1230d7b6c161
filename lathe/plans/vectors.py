"""Jobs over the word-vector file: parsing, codecs, lookup, evaluation, clusters and projections."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.ordered import average_ranks
from lathe.operators.wide_neighbors import nearest_by_cosine
from lathe.session import workspace
from lathe.sources.codecs import encode_npy, npy_roundtrip_equal
from lathe.sources.tables import read_table
from lathe.sources.vectors import first_per_word, header_dims, parse_vector_lines


def parsed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All lines after the header, parsed, with ``reason`` null for valid ones."""
    lines = read_table(spark, sf_dir, "vector_file")
    return parse_vector_lines(lines, header_dims(lines))


def valid_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parsed_vectors(spark, sf_dir).filter(F.col("reason").isNull()).select("line_no", "word", "vector")


def vector_file_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid word vectors (line_no, word, vector); invalid lines are written to a quarantine."""
    parsed = parsed_vectors(spark, sf_dir)
    quarantine = os.path.join(workspace(spark, "vector_file_parse"), "quarantine")
    parsed.filter(F.col("reason").isNotNull()).select("line_no", "reason").write.mode("overwrite").parquet(quarantine)
    return parsed.filter(F.col("reason").isNull()).select("line_no", "word", "vector")


def npy_vector_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each word's vector (first valid line) as .npy bytes, with a bit-exact decode check."""
    words = first_per_word(valid_vectors(spark, sf_dir)).select("word", "vector")
    encoded = encode_npy(words, "vector", "npy")
    return npy_roundtrip_equal(encoded, "vector", "npy").select("word", "npy", "roundtrip_equal")


def vector_normalization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Centre each dimension and divide by the largest absolute centred component overall.

    The per-dimension mean, minimum and maximum come from one MLlib
    ``Summarizer`` aggregate (a vector of ``dims`` numbers each), so the
    scale needs no second pass: it is the largest of |max - mean| and
    |min - mean| over dimensions.
    """
    vectors = valid_vectors(spark, sf_dir)
    stats = vectors.select(
        Summarizer.metrics("mean", "max", "min").summary(array_to_vector("vector")).alias("s")
    ).first()["s"]
    mean = stats["mean"].toArray()
    scale = float(max(np.max(np.abs(stats["max"].toArray() - mean)), np.max(np.abs(stats["min"].toArray() - mean))))
    m = F.array(*[F.lit(float(x)) for x in mean])
    normalized = F.zip_with(F.col("vector"), m, lambda v, mu: (v.cast("double") - mu) / F.lit(scale))
    return vectors.select("line_no", "word", normalized.alias("normalized"))


def vector_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vector of each distinct requested word (exact match), null for unknown words."""
    pairs = read_table(spark, sf_dir, "judged_pairs")
    requests = pairs.select(F.col("word1").alias("word")).union(pairs.select(F.col("word2").alias("word"))).distinct()
    vectors = first_per_word(valid_vectors(spark, sf_dir)).select("word", "vector")
    return requests.join(vectors, "word", "left")


def cosine(a: Column, b: Column) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    na = F.sqrt(F.aggregate(F.transform(a, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))
    nb = F.sqrt(F.aggregate(F.transform(b, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))
    return F.try_divide(dot, na * nb)


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n`` and the Pearson correlation of the average ranks of ``x`` and ``y``."""
    ranked = average_ranks(average_ranks(df, x, "_rx"), y, "_ry")
    return ranked.agg(F.count(F.lit(1)).alias("n"), F.corr("_rx", "_ry").alias("spearman"))


def similarity_eval(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Spearman correlation of vector cosine with judged scores, words matched lower-cased.

    ``vectors`` has ``word`` and ``vector``; the first line of each lower-cased
    word wins.  Returns ``n_pairs``, ``n_skipped`` and ``spearman``.
    """
    lowered = first_per_word(vectors, F.lower(F.col("word"))).select(F.col("_k").alias("w"), "vector")
    a = lowered.select(F.col("w").alias("w1"), F.col("vector").alias("v1"))
    b = lowered.select(F.col("w").alias("w2"), F.col("vector").alias("v2"))
    joined = (pairs.withColumn("w1", F.lower("word1")).withColumn("w2", F.lower("word2"))
              .join(a, "w1", "left").join(b, "w2", "left"))
    usable = F.col("score").isNotNull() & F.col("v1").isNotNull() & F.col("v2").isNotNull()
    used = joined.filter(usable).select("score", cosine(F.col("v1"), F.col("v2")).alias("cosine"))
    total = pairs.count()
    corr = spearman(used, "cosine", "score").first()
    n = int(corr["n"] or 0)
    value = corr["spearman"] if n >= 2 else None
    return pairs.sparkSession.createDataFrame(
        [(n, total - n, None if value is None else float(value))], "n_pairs bigint, n_skipped bigint, spearman double"
    )


def word_similarity_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spearman correlation of cosine similarity with the judged word-pair scores."""
    vectors = valid_vectors(spark, sf_dir).select("line_no", "word", "vector")
    return similarity_eval(read_table(spark, sf_dir, "judged_pairs"), vectors)


def distinct_word_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return first_per_word(valid_vectors(spark, sf_dir)).select("word", "vector")


def word_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten words with the most similar vectors for each word, exactly."""
    return nearest_by_cosine(distinct_word_vectors(spark, sf_dir), "word", "vector", 10).select(
        F.col("key").alias("word"), "rank", F.col("neighbor").alias("neighbour"), "similarity")


def squared_distance(v: Column, center: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in center])
    return F.aggregate(F.zip_with(v, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, d: acc + d)


def nearest_center(v: Column, centers: list[list[float]]) -> Column:
    """Struct (d2, cluster) of the nearest centre; ties to the lower cluster id."""
    return F.array_min(F.array(*[
        F.struct(squared_distance(v, c).alias("d2"), F.lit(i).alias("cluster")) for i, c in enumerate(centers)
    ]))


def lloyd(df: DataFrame, vector: str, centers: list[list[float]], max_iter: int = 100) -> tuple[list[list[float]], DataFrame]:
    """Refine centres until assignments stop changing; returns final centres and assigned rows.

    Each step is one aggregate: the members' mean per cluster (MLlib
    ``Summarizer``), k x dims numbers back to the driver.  At the fixed point
    every row's cluster is its nearest centre and every centre is its
    members' mean.
    """
    vec = F.col(vector).cast("array<double>")
    for _ in range(max_iter):
        assigned = df.select("*", nearest_center(vec, centers)["cluster"].alias("cluster"))
        means = assigned.groupBy("cluster").agg(Summarizer.mean(array_to_vector(vec)).alias("m")).collect()
        new = [list(c) for c in centers]
        for r in means:
            new[r["cluster"]] = [float(x) for x in r["m"].toArray()]
        moved = assigned.filter(nearest_center(vec, new)["cluster"] != F.col("cluster")).limit(1).count()
        centers = new
        if moved == 0:
            break
    assigned = df.select("*", nearest_center(vec, centers).alias("_n"))
    return centers, assigned


def word_vector_clusters(spark: SparkSession, sf_dir: str, k: int = 12, seed: int = 42) -> DataFrame:
    """k-means (k = 12) of the word vectors: each word's nearest centre and its distance.

    MLlib's k-means gives the starting centres; Lloyd steps run to the fixed
    point so that assignment and centres agree exactly.  The centre table is
    written beside the result.
    """
    words = distinct_word_vectors(spark, sf_dir).persist()
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(
        words.select(array_to_vector("vector").alias("features"))
    )
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    centers, assigned = lloyd(words, "vector", centers)
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(centers)]
    spark.createDataFrame(rows, "cluster int, center array<double>").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(workspace(spark, "word_vector_clusters"), "centers"))
    return assigned.select("word", F.col("_n.cluster").cast("int").alias("cluster"),
                           F.sqrt(F.col("_n.d2")).alias("distance"))


def principal_components(df: DataFrame, vector: str, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, the first ``k`` unit components (largest entry positive) and the explained-variance shares.

    MLlib's ``PCA`` computes the covariance as a distributed aggregate and
    solves the dims x dims eigenproblem on the driver.
    """
    feats = df.select(array_to_vector(F.col(vector).cast("array<double>")).alias("f"))
    mean = feats.select(Summarizer.mean(F.col("f")).alias("m")).first()["m"].toArray()
    dims = len(mean)
    model = PCA(k=dims, inputCol="f", outputCol="p").fit(feats)
    comps = np.array(model.pc.toArray().T[:k], copy=True)
    for i in range(len(comps)):
        if comps[i][np.argmax(np.abs(comps[i]))] < 0:
            comps[i] = -comps[i]
    return mean, comps, model.explainedVariance.toArray()[:k]


def word_vector_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """2-D projection of each centred word vector and the two components' explained-variance shares."""
    words = distinct_word_vectors(spark, sf_dir)
    mean, comps, share = principal_components(words, "vector", 2)
    centred = F.zip_with(F.col("vector").cast("array<double>"), F.array(*[F.lit(float(m)) for m in mean]),
                         lambda v, m: v - m)

    def project(c: np.ndarray) -> Column:
        w = F.array(*[F.lit(float(x)) for x in c])
        return F.aggregate(F.zip_with(centred, w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)

    return words.select("word", project(comps[0]).alias("pc1"), project(comps[1]).alias("pc2"),
                        F.lit(float(share[0])).alias("explained_1"), F.lit(float(share[1])).alias("explained_2"))
