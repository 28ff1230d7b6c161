"""Nearest rows against comparing all pairs."""

import numpy as np
from pyspark.sql import functions as F

from lathe.llm import jobs, learned_index
from lathe.llm.learned_index import balanced_parts, graph, learn, nearest, parts_for


def truth(rows, wanted, most=5):
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids, matrix = np.array([i for i, _ in good]), np.array([v / np.linalg.norm(v) for _, v in good])
    found = {}
    for i, v in zip(ids, matrix):
        if wanted(i):
            score = np.where(ids == i, -np.inf, (matrix * v).sum(axis=1))
            order = np.lexsort((ids, -np.round(score, 12)))[:most]
            found[int(i)] = [(int(ids[j]), score[j]) for j in order if score[j] > -np.inf]
    return found


def answers(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(found[r.query_id]) == r.rank
    return found


def recall(found, expected):
    return np.mean([len({i for i, _ in found[q]} & {i for i, _ in near}) / len(near) for q, near in expected.items()])


def test_recall_without_structure(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/../sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()]
    found, expected = answers(jobs.nearest_vectors(spark, f"{small_dir}/../sf0.1").collect()), truth(rows, lambda i: i % 50 == 0)
    assert found.keys() == expected.keys() and recall(found, expected) >= 0.9
    vectors = {i: np.array(v, float) for i, v in rows}
    for q, near in found.items():
        for i, score in near:
            assert np.isclose(score, vectors[q] @ vectors[i] / np.linalg.norm(vectors[q]) / np.linalg.norm(vectors[i]), atol=1e-12)


def test_clusters_need_few_parts_and_ties_go_to_small_ids(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 16)) * 5
    points = centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16)) * 0.3
    points[2000:] = points[1999]  # a third of all rows are one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = answers(nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect())
    expected = truth(rows, lambda i: i % 20 == 0)
    assert recall(found, expected) >= 0.95
    assert [i for i, _ in found[2500]] == [1999, 2000, 2001, 2002, 2003]


def test_rows_and_queries_are_compared_in_blocks(spark, monkeypatch):
    def bounded(ids, rows, query_ids, queries, most, compare=learned_index.best_in_block):
        if max(len(ids), len(query_ids)) > 300:
            raise ValueError(f"{len(ids)} rows and {len(query_ids)} queries at once")
        return compare(ids, rows, query_ids, queries, most)

    monkeypatch.setattr(learned_index, "BLOCK", 200)
    monkeypatch.setattr(learned_index, "best_in_block", bounded)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(2).normal(size=(1500, 8)))]
    found = answers(nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), parts=1).collect())
    expected = truth(rows, lambda i: True)
    assert found.keys() == expected.keys() and recall(found, expected) == 1


def test_parts_are_balanced():
    vectors = np.random.default_rng(1).normal(size=(1000, 8))
    sizes = np.bincount(balanced_parts(graph(vectors, 10), vectors, 8), minlength=8)
    assert sizes.sum() == 1000 and sizes.max() <= 1.1 * 1000 / 8 + 1


def test_larger_tables_compare_a_smaller_share():
    assert [parts_for(n) for n in (0, 10_000, 1_000_000, 10**9)] == [16, 16, 125, 256]
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(400, 16))
    points = centres[rng.integers(0, 400, 8000)] + rng.normal(size=(8000, 16)) * 0.1
    points /= np.linalg.norm(points, axis=1)[:, None]
    shares = []
    for parts in (16, 125):
        router = learn(points[:4000] if parts == 16 else points, parts)
        shares.append(router.asked / parts)
        # Queries that the index was not fitted on, against rows that are not in the sample either.
        new = centres[rng.integers(0, 400, 4000)] + rng.normal(size=(4000, 16)) * 0.1
        new /= np.linalg.norm(new, axis=1)[:, None]
        ranked = router.ranked(new)
        close = graph(new, 5)[:500]
        met = (ranked[close, 0][:, :, None] == ranked[:500, None, : router.asked]).any(axis=2)
        assert met.mean() >= 0.9
    assert shares[1] < shares[0] / 2


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [None, 1.0]), (None, [1.0, 1.0]), (6, []), (7, [1.0, 1.0]), (20, [-1.0, 0.0])]
    data = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, rank int, score string")
    found = answers(nearest(data, F.col("vec_id") % 20 == 0).collect())
    assert {q: [i for i, _ in near] for q, near in found.items()} == {0: [1, 7, 20], 20: [7, 0, 1]}
    assert nearest(data.limit(0), F.col("vec_id") % 20 == 0).count() == 0
