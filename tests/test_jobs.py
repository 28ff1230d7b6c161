"""End-to-end properties of the jobs whose results are models, samples, streams or codecs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lathe.operators import evaluate
from lathe.plans import capture, conversion, corpus, specimens, traffic, vectors
from tests.conftest import DATA_DIR

MID = os.path.join(DATA_DIR, "sf0.01")
SMALL = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(DATA_DIR, "odd")


def auc_of(df) -> float:
    return evaluate.auc(df, "y_yes", "score").first()["auc"]


def test_linear_learner_is_good_and_repeatable(spark):
    a = {r.contact_id: r.score for r in conversion.linear_learner(spark, MID).collect()}
    b = {r.contact_id: r.score for r in conversion.linear_learner(spark, MID).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-6 for k in a)
    assert auc_of(conversion.linear_learner(spark, MID)) > 0.70


def test_factorization_machine_beats_constant(spark):
    assert auc_of(conversion.factorization_machine(spark, MID)) >= 0.6


def test_splines_explain_half_the_variance(spark):
    out = specimens.spline_tuning(spark, MID)
    kept = out.join(spark.read.parquet(os.path.join(MID, "specimens.parquet")).select("specimen_id", "petal_length"),
                    "specimen_id").filter("petal_length <= 10")
    row = kept.agg(F.avg(F.pow(F.col("sepal_length") - F.col("prediction"), 2)).alias("mse"),
                   F.var_pop("sepal_length").alias("var")).first()
    assert row.mse < 0.5 * row.var
    complete = specimens.complete_specimens(spark, MID).count()
    assert out.count() == complete - math.floor(0.7 * complete)


def test_capture_range_reads_only_its_days(spark):
    out = capture.capture_range_read(spark, SMALL)
    assert out.filter((F.col("event_ts") < "2026-04-01") | (F.col("event_ts") >= "2026-04-08")).count() == 0
    assert out.count() == out.select("event_id").distinct().count()


def test_payload_codecs_round_trip(spark):
    assert capture.csv_payload_roundtrip(spark, ODD).filter(~F.col("roundtrip_equal")).count() == 0
    assert traffic.payload_bytes(spark, ODD).filter(~F.col("roundtrip_equal")).count() == 0
    assert vectors.npy_vector_encode(spark, ODD).filter(~F.col("roundtrip_equal")).count() == 0
    docs = capture.json_instances_batches(spark, ODD)
    assert docs.filter("n_records > 100").count() == 0
    parsed = docs.select("endpoint", F.explode(F.from_json("document", "struct<instances:array<map<string,string>>>")
                                               ["instances"]).alias("r"))
    assert parsed.count() == capture.decoded_good_events(spark, ODD).count()


def test_jsonl_round_trip(spark):
    got = traffic.jsonl_export(spark, ODD)
    want = spark.read.parquet(os.path.join(ODD, "label_events.parquet"))
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_prediction_bias_counts_each_event_once(spark):
    got = traffic.prediction_bias_report(spark, ODD)
    events = traffic._scored(spark, ODD).join(capture.decoded_good_events(spark, ODD).filter("job is not null").select("event_id"), "event_id", "left_semi")
    first = got.first()
    assert first["n_d"] + first["n_a"] == events.count() == events.select("event_id").distinct().count()


def test_models_of_folders_with_one_name_are_kept_apart(spark):
    assert conversion.model_path(spark, "/a/tables") != conversion.model_path(spark, "/b/tables")


def test_traffic_windows_match_a_batch_count(spark):
    got = capture.endpoint_traffic_windows(spark, ODD)
    inv = spark.read.parquet(os.path.join(ODD, "invocations.parquet"))
    want = inv.groupBy("endpoint", F.date_trunc("hour", "event_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_id").alias("n_events"))
    assert got.select("endpoint", "window_start", "n_rows", "n_events").exceptAll(want).count() == 0


def test_sample_is_keyed(spark):
    a = capture.capture_sampling(spark, SMALL)
    ids = {r.event_id for r in a.collect()}
    b = {r.event_id for r in capture.capture_sampling(spark, SMALL).collect()}
    assert ids == b and len(ids) > 0


def test_vector_jobs(spark):
    parsed = vectors.vector_file_parse(spark, ODD)
    assert parsed.filter(F.size("vector") != 100).count() == 0
    norm = np.array([r.normalized for r in vectors.vector_normalization(spark, ODD).collect()])
    assert np.abs(norm).max() == pytest.approx(1.0) and np.allclose(norm.mean(axis=0), 0, atol=1e-9)
    clusters = vectors.word_vector_clusters(spark, SMALL)
    words = {r.word: np.array(r.vector, dtype=float) for r in vectors.distinct_word_vectors(spark, SMALL).collect()}
    assign = {r.word: (r.cluster, r.distance) for r in clusters.collect()}
    centers = {}
    for c in range(12):
        members = [words[w] for w, (k, _) in assign.items() if k == c]
        assert members, "every cluster has members"
        centers[c] = np.mean(members, axis=0)
    for w, (k, d) in assign.items():
        dists = [np.linalg.norm(words[w] - centers[c]) for c in range(12)]
        assert k == int(np.argmin(dists)) and d == pytest.approx(dists[k], rel=1e-6)
    pca = vectors.word_vector_pca(spark, SMALL).collect()
    assert 0 < pca[0].explained_2 <= pca[0].explained_1 < 1
    x = np.array([words[r.word] for r in pca])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T))
    top = vecs[:, np.argsort(vals)[::-1][0]]
    top = top if top[np.argmax(np.abs(top))] > 0 else -top
    assert np.allclose([r.pc1 for r in pca], xc @ top, atol=1e-6)


def test_corpus_jobs(spark):
    mix = corpus.topic_model(spark, SMALL).collect()
    assert all(abs(sum(r.topic_mix) - 1) < 1e-6 and len(r.topic_mix) == 12 for r in mix)
    shards = corpus.shard_shuffle(spark, SMALL).collect()
    by = {}
    for r in shards:
        by.setdefault(r.shard, []).append(r.position)
    assert all(sorted(v) == list(range(len(v))) for v in by.values())
    vecs = corpus.word_vector_training(spark, MID)
    counts = corpus.word_counts(spark.read.parquet(os.path.join(MID, "text_lines.parquet"))).filter("n >= 5")
    assert {r.word for r in vecs.collect()} == {r.word for r in counts.collect()}
    evaluation = vectors.similarity_eval(spark.read.parquet(os.path.join(MID, "judged_pairs.parquet")),
                                         vecs.withColumn("line_no", F.xxhash64("word"))).first()
    assert evaluation.spearman > 0


def test_conversion_tuning_records_every_trial(spark):
    trials = conversion.conversion_tuning(spark, SMALL, n_trials=4, parallelism=2).collect()
    assert len(trials) == 4 and sum(r.is_best for r in trials) == 1
    assert all(0 < r.eta <= 1 and 1 <= r.max_depth <= 10 for r in trials)


def test_score_drift_matches_pandas(spark):
    import pandas as pd

    from lathe.plans.drift import score_drift
    from lathe.plans.traffic import predictions

    got = {(r.endpoint, r.day): (r.n, r.gap) for r in score_drift(spark, SMALL).collect()}
    p = predictions(spark.read.parquet(os.path.join(SMALL, "invocations.parquet"))).select(
        "endpoint", F.to_date("event_ts").alias("day"), "score").toPandas()
    for endpoint, g in p.groupby("endpoint"):
        first = g["day"].min()
        base = g[g["day"] < first + pd.Timedelta(days=7)]["score"].sort_values().to_numpy()
        points = [base[int(np.ceil(k / 10 * len(base) - 1e-9)) - 1] for k in range(1, 10)]
        bshare = [np.mean(base <= e) for e in points]
        for day, d in g.groupby("day"):
            s = d["score"].to_numpy()
            gap = max(abs(np.mean(s <= e) - b) for e, b in zip(points, bshare))
            n, want = got[(endpoint, day)]
            assert n == len(s) and want == pytest.approx(gap)


def test_caller_address_anomaly_covers_every_pair(spark):
    from lathe.plans.anomaly import caller_address_anomaly

    out = caller_address_anomaly(spark, SMALL)
    inv = spark.read.parquet(os.path.join(SMALL, "invocations.parquet")).dropDuplicates(["event_id"])
    want = inv.groupBy("caller_id", "source_ip").count()
    assert out.count() == want.count()
    assert out.filter(F.isnan("score") | F.col("score").isNull()).count() == 0


def test_leaderboard_has_one_winner(spark):
    rows = conversion.conversion_leaderboard(spark, SMALL).collect()
    assert len(rows) == 3 and sum(r.is_best for r in rows) == 1 and {r.task for r in rows} == {"binary"}
    best = [r for r in rows if r.is_best][0]
    assert best.validation_auc == max(r.validation_auc for r in rows if r.validation_auc is not None)


def test_topic_coherence_matches_line_counts(spark):
    lines = [set(t for t in (r.text or "").split() if t)
             for r in spark.read.parquet(os.path.join(SMALL, "text_lines.parquet")).collect()]
    n = len(lines)
    for row in corpus.topic_coherence(spark, SMALL).collect()[:2]:
        ws, scores = row.top_words, []
        for i, a in enumerate(ws):
            for b in ws[i + 1:]:
                nab = sum(1 for s in lines if a in s and b in s)
                if nab == 0:
                    scores.append(-1.0)
                    continue
                pa, pb, pab = (sum(1 for s in lines if a in s) / n, sum(1 for s in lines if b in s) / n, nab / n)
                scores.append(1.0 if pab == 1 else math.log(pab / (pa * pb)) / -math.log(pab))
        assert row.npmi == pytest.approx(sum(scores) / len(scores))


def test_traffic_anomaly_hours_rank_every_hour(spark):
    from lathe.plans.anomaly import traffic_anomaly_hours

    rows = traffic_anomaly_hours(spark, SMALL, trees=10, sample_size=64).collect()
    per = {}
    for r in rows:
        per.setdefault(r.endpoint, []).append((r["rank"], r.anomaly_score))
    for ranks in per.values():
        ordered = sorted(ranks)
        assert [k for k, _ in ordered] == list(range(1, len(ordered) + 1))
        assert all(a >= b for (_, a), (_, b) in zip(ordered, ordered[1:]))


def test_species_are_told_apart(spark):
    rows = specimens.species_classifier(spark, MID).collect()
    assert sum(r.species == r.predicted for r in rows) >= 0.85 * len(rows)
    kinds = len({r.predicted for r in rows})
    assert all(1 / (kinds + 1) <= r.probability <= 1 for r in rows)


def plain_metrics(rows) -> dict[str, float]:
    """Quality and absolute bias of (score, label, age) rows, from their definitions; undefined ones are left out."""
    def rate(rows, hit, among=lambda r: True):
        among_rows = [r for r in rows if among(r)]
        return sum(map(hit, among_rows)) / len(among_rows) if among_rows else None

    pred = lambda r: r.score >= 0.5
    right = lambda r: pred(r) == (r.label == 1)
    recall = lambda rows: rate(rows, pred, lambda r: r.label == 1)
    found = {"accuracy": rate(rows, right), "precision": rate(rows, lambda r: r.label == 1, pred), "recall": recall(rows)}
    p, q = found["precision"], found["recall"]
    found["f1"] = 2 * p * q / (p + q) if p is not None and q is not None and p + q else None
    pairs = [(a.score > b.score) + 0.5 * (a.score == b.score) for a in rows if a.label == 1 for b in rows if b.label == 0]
    found["auc"] = sum(pairs) / len(pairs) if pairs else None
    old, young = [r for r in rows if r.age is not None and r.age >= 60], [r for r in rows if r.age is not None and r.age < 60]
    for name, measure in {"label": lambda g: rate(g, lambda r: r.label == 1), "prediction": lambda g: rate(g, pred),
                          "recall": recall, "accuracy": lambda g: rate(g, right)}.items():
        a, b = measure(old), measure(young)
        found[f"{name}_difference"] = None if a is None or b is None else abs(a - b)
    return {k: v for k, v in found.items() if v is not None}


def test_sepal_length_models_beat_half_the_variance(spark):
    out = specimens.sepal_length_models(spark, MID)
    usual = spark.read.parquet(os.path.join(MID, "specimens.parquet")).filter("petal_length <= 10").select("specimen_id")
    rows = out.join(usual, "specimen_id", "left_semi").toPandas()
    for model in ("linear", "factorised", "nearest"):
        assert ((rows.sepal_length - rows[model]) ** 2).mean() < 0.5 * rows.sepal_length.var(ddof=0), model


def test_replayed_requests_score_like_contacts(spark):
    out = conversion.traffic_replay(spark, SMALL).toPandas().set_index("event_id")
    assert out.replay_score.between(0, 1).all()
    assert (out.changed == ((out.served_score >= 0.5) != (out.replay_score >= 0.5))).all()
    requests = capture.decoded_good_events(spark, SMALL).filter("score is not null")
    assert set(out.index) == {r.event_id for r in requests.select("event_id").collect()}
    # The same features as a contact get the score of batch scoring.
    contacts = requests.select(F.col("event_id").alias("contact_id"), *capture.REQUEST_FEATURES)
    again = conversion.saved_model(spark, SMALL).score(conversion.with_flags(contacts)).collect()
    assert all(out.replay_score[r.contact_id] == r.score for r in again)
    # Any scoring function can take the model's place.
    fixed = conversion.traffic_replay(spark, SMALL, lambda df: df.withColumn("score", F.lit(0.5)))
    assert fixed.filter("changed != (served_score < 0.5)").count() == 0


def test_retrained_model_beats_chance_on_later_requests(spark):
    out = conversion.traffic_retraining(spark, MID)
    assert out.count() == out.select("event_id").distinct().count() > 0
    assert out.filter("new_score < 0 or new_score > 1 or new_score is null").count() == 0
    assert evaluate.auc(out, "label", "new_score").first()["auc"] > 0.55
