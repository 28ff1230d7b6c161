"""Operator behaviour on small frames built here, including awkward rows."""

from __future__ import annotations

import math
import random

import numpy as np
import datetime as dt
import pytest
from pyspark.sql import functions as F

from lathe.functions.keys import unit_hash
from lathe.functions.params import typed_params
from lathe.functions.patterns import extract_metrics
from lathe.functions.scalar import flag_equals, flag_in, threshold
from lathe.operators import bias, evaluate
from lathe.operators.labels import labels_within
from lathe.operators.neighbors import knn, vote
from lathe.operators.ordered import average_ranks, cumulative_sums, exact_quantiles
from lathe.operators.prepare import fit_dummies, split_exact, split_weighted
from lathe.operators.regression import fit_groups


def test_key_hash_matches_definition(spark):
    import hashlib

    got = spark.range(1, 6).select("id", unit_hash(42, F.col("id")).alias("u")).collect()
    for r in got:
        want = int(hashlib.md5(f"42:{r['id']}".encode()).hexdigest()[:8], 16) / 2**32
        assert math.isclose(r["u"], want, rel_tol=0, abs_tol=1e-15)


def test_flags_and_cut(spark):
    df = spark.createDataFrame([(999, "student"), (3, None), (None, "admin.")], "pdays int, job string")
    rows = df.select(flag_equals("pdays", 999).alias("a"), flag_in("job", ["student", "retired"]).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(1, 1), (0, 0), (None, 0)]
    cut = spark.createDataFrame([(0.5,), (0.4999,), (None,)], "s double").select(threshold("s").alias("p")).collect()
    assert [r.p for r in cut] == [1, 0, None]


def test_auc_edge_cases(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, s double")
    assert evaluate.auc(df, "y", "s").first()["auc"] == pytest.approx(0.75)
    tied = spark.createDataFrame([(0, 0.3), (1, 0.3), (1, 0.3)], "y int, s double")
    assert evaluate.auc(tied, "y", "s").first()["auc"] == pytest.approx(0.5)
    one = spark.createDataFrame([(1, 0.3), (1, 0.2)], "y int, s double")
    assert evaluate.auc(one, "y", "s").first()["auc"] is None


def test_auc_balanced_accuracy_on_hard_predictions(spark):
    rows = [(1, 1.0)] * 30 + [(1, 0.0)] * 10 + [(0, 0.0)] * 45 + [(0, 1.0)] * 15
    df = spark.createDataFrame(rows, "y int, s double")
    balanced = (30 / 40 + 45 / 60) / 2
    assert evaluate.auc(df, "y", "s").first()["auc"] == pytest.approx(balanced)


def test_roc_and_auc_agree_with_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2), rng.choice("ab")) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, s double, g string")
    got = {r["g"]: r["auc"] for r in evaluate.auc(df, "y", "s", ["g"], buckets=7).collect()}
    for g in "ab":
        pos = [s for y, s, gg in rows if gg == g and y == 1]
        neg = [s for y, s, gg in rows if gg == g and y == 0]
        want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert got[g] == pytest.approx(want)
    roc = {r["threshold"]: (r["tp"], r["fp"]) for r in evaluate.roc_curve(df, "y", "s", buckets=5).collect()}
    for t, (tp, fp) in roc.items():
        assert tp == sum(1 for y, s, _ in rows if y == 1 and s >= t)
        assert fp == sum(1 for y, s, _ in rows if y == 0 and s >= t)


def test_running_sums_do_not_depend_on_partitioning(spark):
    rows = [(i % 3, float(i % 17), 1) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, v double, one int").groupBy("g", "v").agg(F.sum("one").alias("one"))
    a = cumulative_sums(df.repartition(1), ["g"], "v", ["one"], buckets=2).orderBy("g", "v").collect()
    b = cumulative_sums(df.repartition(7), ["g"], "v", ["one"], buckets=9).orderBy("g", "v").collect()
    assert a == b


def test_exact_quantiles_match_definition(spark):
    rng = random.Random(5)
    values = [rng.choice([1.0, 2.0, 2.0, 3.0, 7.5, None]) for _ in range(101)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, [], "x", [0.25, 0.5, 0.75], buckets=3).first()
    present = sorted(v for v in values if v is not None)
    for i, p in enumerate([0.25, 0.5, 0.75]):
        want = next(v for k, v in enumerate(present) if (k + 1) / len(present) >= p)
        assert got[f"q{i}"] == want


def test_average_ranks_share_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (5.0,)], "x double")
    got = sorted((r.x, r.r) for r in average_ranks(df, "x", "r").collect())
    assert got == [(1.0, 1.0), (2.0, 2.5), (2.0, 2.5), (5.0, 4.0)]


def test_dummies_unseen_level_and_dotted_name(spark):
    train = spark.createDataFrame([("a", "x"), ("b", None)], "`emp.var.rate` string, k string")
    enc = fit_dummies(train, ["emp.var.rate"])
    assert enc.levels == {"emp.var.rate": ["a", "b"]}
    live = spark.createDataFrame([("c", "y"), (None, "z"), ("a", "w")], "`emp.var.rate` string, k string")
    out = enc.transform(live).collect()
    assert [(r["k"], r["emp.var.rate_a"], r["emp.var.rate_b"]) for r in out] == [("y", 0, 0), ("z", 0, 0), ("w", 1, 0)]


def test_dummy_name_collision_is_refused(spark):
    df = spark.createDataFrame([("A",), ("a",)], "x string")
    with pytest.raises(ValueError):
        fit_dummies(df, ["x"])


def test_exact_split_sizes(spark):
    df = spark.range(150).withColumnRenamed("id", "key")
    out = split_exact(df, "key", 0.7, seed=42, buckets=16)
    counts = dict(out.groupBy("split").count().collect())
    assert counts == {"train": 105, "other": 45}
    h = sorted((r["u"], r["key"]) for r in df.select("key", unit_hash(42, F.col("key")).alias("u")).collect())
    want = {k for _, k in h[:105]}
    assert {r.key for r in out.filter("split = 'train'").collect()} == want


def test_weighted_split_is_key_based(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    a = split_weighted(df.repartition(3), "key", [0.7, 0.2, 0.1], ["train", "validation", "test"])
    b = split_weighted(df.repartition(11), "key", [0.7, 0.2, 0.1], ["train", "validation", "test"])
    assert sorted(a.collect()) == sorted(b.collect())


def test_log_metric_patterns(spark):
    # Made-up log lines in the shapes training jobs print.
    lines = [("j", "mse: 1e-04"), ("j", "[3]#011train-auc:0.78#011validation-auc:-0.74"), ("j", "gcv: .5 gcv: 2E+1"),
             ("j", "noise mse:")]
    df = spark.createDataFrame([(a, b, 1) for a, b in lines], "job_name string, message string, ts int")
    defs = [("train-auc", r"train-auc:(NUM)"), ("validation-auc", r"validation-auc:(NUM)"), ("gcv", r"gcv: (NUM)"),
            ("mse", r"mse: (NUM)")]
    got = sorted((r.metric, r.value, r.match) for r in extract_metrics(df, "message", defs).collect())
    assert got == [("gcv", 0.5, 0), ("gcv", 20.0, 1), ("mse", 0.0001, 0), ("train-auc", 0.78, 0),
                   ("validation-auc", -0.74, 0)]


def test_typed_params_unwrap_and_booleans(spark):
    docs = ['{"eta": "\\"0.5\\"", "prune": "TRUE", "max_depth": "7", "_x": "1"}',
            '{"eta": "abc", "prune": "maybe", "max_depth": "7.5"}', '{}']
    df = spark.createDataFrame([(d,) for d in docs], "h string")
    got = df.select(*typed_params(F.col("h"), [("eta", "double"), ("prune", "boolean"), ("max_depth", "int"),
                                               ("_x", "int")])).collect()
    assert [tuple(r) for r in got] == [(0.5, True, 7, None), (None, None, None, None), (None, None, None, None)]


def test_bias_with_empty_side_gives_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0)], "job string, y int")
    row = bias.data_bias(df, F.col("y"), ["job"]).first()
    assert row["n_a"] == 0 and row["label_difference"] is None and row["class_imbalance"] == pytest.approx(-1.0)


def test_conditional_disparity_weighted_mean(spark):
    rows = [("s1", 1, True), ("s1", 0, False), ("s1", 0, True), ("s2", 1, False), ("s2", 0, True), ("s3", 1, True)]
    df = spark.createDataFrame(rows, "edu string, y int, old boolean")
    out = {r.stratum: r for r in bias.conditional_disparity(df, F.col("y"), F.col("old"), "edu").collect()}
    assert out["s1"].dd == pytest.approx(0.5 - 1.0)
    assert out["s2"].dd == pytest.approx(1.0 - 0.0)
    assert out["s3"].dd is None
    assert out[None].cdd == pytest.approx((3 * -0.5 + 2 * 1.0) / 5)


def test_labels_within_delay(spark):
    preds = spark.createDataFrame(
        [(1, "a", dt.datetime.fromisoformat("2026-03-01T00:00:00"), 0.9)], "event_id long, inference_id string, event_ts timestamp, score double")
    labels = spark.createDataFrame(
        [(10, "a", dt.datetime.fromisoformat("2026-03-02T00:00:00"), 1), (11, "a", dt.datetime.fromisoformat("2026-03-05T00:00:01"), 0)],
        "label_id long, inference_id string, label_ts timestamp, label int")
    got = labels_within(preds, labels, 72).collect()
    assert len(got) == 1 and got[0]["label"] == 1
    late = labels.filter("label_id = 11")
    assert labels_within(preds, late, 72).count() == 0


def test_group_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 3))
    y = 1.0 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=60)
    rows = [("g", float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    rows += [("few", 1.0, 2.0, 3.0, 4.0)] * 3
    rows += [("flat", float(i), 1.0, 2.0, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, y double")
    out = {r.g: r for r in fit_groups(df, ["g"], "y", ["a", "b", "c"], 5, ["i", "ba", "bb", "bc"]).collect()}
    want = np.linalg.lstsq(np.column_stack([np.ones(60), x]), y, rcond=None)[0]
    assert [out["g"].i, out["g"].ba, out["g"].bb, out["g"].bc] == pytest.approx(list(want), rel=1e-8)
    assert out["few"].status == "too_few_rows" and out["few"].i is None
    assert out["flat"].status == "singular"


def brute_knn(train, queries, k):
    out = {}
    for qk, *qv in queries:
        d = sorted((math.dist(qv, tv), tk) for tk, *tv in train)
        out[qk] = [tk for _, tk in d[:k]]
    return out


def test_knn_is_exact(spark):
    rng = random.Random(7)
    pts = [(i, float(rng.randint(0, 6)), float(rng.randint(0, 6)), rng.choice(["x", "y"])) for i in range(1, 240)]
    pts += [(1000 + i, 3.0, 3.0, "z") for i in range(40)]  # one hot point holding many copies
    train = [p for p in pts if p[0] % 3 != 0]
    queries = [p for p in pts if p[0] % 3 == 0] + [(5000, 40.0, -9.0, "x")]
    schema = "id long, a double, b double, lab string"
    tdf, qdf = spark.createDataFrame(train, schema), spark.createDataFrame(queries, schema)
    got = knn(tdf, qdf, "id", ["a", "b"], k=5, carry=["lab"]).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.query_key, []).append((r["rank"], r.neighbor_key))
    want = brute_knn([(t[0], t[1], t[2]) for t in train], [(q[0], q[1], q[2]) for q in queries], 5)
    assert {q: [k for _, k in sorted(v)] for q, v in by_q.items()} == want
    voted = vote(spark.createDataFrame(
        [(1, "x", 1.0), (1, "y", 0.5), (1, "x", 2.0), (1, "y", 2.5)], "query_key long, neighbor_lab string, distance double"),
        "neighbor_lab").first()
    assert (voted.predicted, voted.votes) == ("x", 2)


def test_cut_forest_ranks_planted_outlier_first(spark):
    from lathe.models.forest import fit_cut_forest, score_cut_forest

    rng = np.random.default_rng(4)
    pts = rng.normal(size=(400, 3))
    rows = [(i, *map(float, p)) for i, p in enumerate(pts)] + [(999, 7.0, -7.0, 7.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    forest = fit_cut_forest(df, "id", ["a", "b", "c"], trees=40, sample_size=64)
    scored = score_cut_forest(df, forest, ["a", "b", "c"], sample_size=64)
    top = scored.orderBy(F.col("anomaly_score").desc()).first()
    assert top.id == 999 and 0 < top.anomaly_score <= 1


def test_constant_columns_are_singular(spark):
    from lathe.operators.regression import fit_groups

    rows = [(g, float(i), 0.1 * (g + 3), float(i % 7), 2.0 * i + 1) for g in range(8) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, y double")
    got = fit_groups(df, ["g"], "y", ["a", "b", "c"], 5, ["w0", "w1", "w2", "w3"]).collect()
    assert [(r.status, r.w1) for r in got] == [("singular", None)] * 8


def test_ordered_totals_of_nothing_and_of_many_buckets(spark):
    from lathe.operators import evaluate
    from lathe.operators.ordered import cumulative_sums, exact_quantiles

    rows = spark.range(1000).selectExpr("id % 3 as g", "cast(id as double) as x", "1 as one")
    assert cumulative_sums(rows.limit(0), ["g"], "x", ["one"]).count() == exact_quantiles(rows.limit(0), ["g"], "x", [0.5]).count() == 0
    assert evaluate.auc(rows.limit(0), "one", "x", ["g"]).count() == 0
    many = cumulative_sums(rows, ["g"], "x", ["one"], buckets=300)
    assert many.filter("cum_one != floor(x / 3) + 1").count() == 0


def test_far_off_points_do_not_make_the_grid_coarse(spark):
    from lathe.operators.neighbors import _first_side

    rng = random.Random(3)
    near = [(rng.random(), rng.random()) for _ in range(2000)]
    frame = spark.createDataFrame([*near, (1000.0, 1000.0)], "a double, b double").persist()
    # Cells from the range alone would put all 2,000 points into one.
    assert _first_side(frame, ["a", "b"], [0.0, 0.0], 1000.0, 2001, 5) < 0.2


def test_neighbor_means_count_every_tie(spark):
    from lathe.operators.neighbors import neighbor_means

    rng = random.Random(5)
    train = [(float(rng.randint(0, 8)), float(rng.randint(0, 8)), rng.random()) for _ in range(150)]
    train += [(4.0, 4.0, 2.0)] * 30 + [(900.0, 0.0, 1.0)]
    queries = [(float(rng.randint(-1, 9)), float(rng.randint(0, 8))) for _ in range(60)] + [(500.0, 1.0), (4.0, 4.0)]
    schema = "a double, b double, v double"
    tdf, qdf = spark.createDataFrame(train, schema), spark.createDataFrame(queries, "a double, b double")
    got = {(r.a, r.b): r.prediction for r in neighbor_means(tdf, qdf, ["a", "b"], "v", 5).collect()}
    assert got.keys() == set(queries)
    for q in queries:
        d = sorted((round(math.dist(q, t[:2]), 6), t[2]) for t in train)
        tied = [v for far, v in d if far <= d[4][0]]
        assert got[q] == pytest.approx(sum(tied) / len(tied))
    assert neighbor_means(tdf.limit(0), qdf, ["a", "b"], "v", 5).count() == 0


def test_neighbours_across_regions_equal_all_pairs(spark, monkeypatch):
    from lathe.operators import neighbors

    monkeypatch.setattr(neighbors, "REGION_ROWS", 40)
    rng = random.Random(8)
    # Clusters of very different density, copies, and queries far from all points.
    point = lambda: tuple(round(rng.gauss(c, w), 1) for c, w in [rng.choice([(0, 0.3), (5, 4), (400, 1)])] * 3)
    train = [(i, *point()) for i in range(900)] + [(i, 1.0, 1.0, 1.0) for i in range(900, 960)]
    asked = [(i, *point()) for i in range(150)] + [(150, -900.0, 3.0, 70.0), (151, 1.0, 1.0, 1.0), (152, 1.0, 1.0, 1.0)]
    schema = "id long, a double, b double, c double"
    found = {}
    plan = knn(spark.createDataFrame(train, schema), spark.createDataFrame(asked, schema), "id", ["a", "b", "c"], 5)
    for r in plan.orderBy("query_key", "rank").collect():
        found.setdefault(r.query_key, []).append(r.neighbor_key)
    apart = lambda q, t: math.sqrt(sum((x - y) * (x - y) for x, y in zip(q[1:], t[1:])))
    assert found == {q[0]: [i for _, i in sorted((apart(q, t), t[0]) for t in train)[:5]] for q in asked}
