"""Models per group: failures stay in their group, and saved models score again."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lathe.models import per_group
from lathe.models.logistic import logistic
from lathe.plans.conversion import segment_models


def test_any_function_trains_and_one_failure_stops_nothing(spark, tmp_path, monkeypatch):
    def train(rows):
        if rows["group"].iloc[0] == "bad":
            raise RuntimeError("out of luck")
        if len(rows) < 3:
            raise ValueError("too_few")
        return rows["x"].mean(), {"rows": len(rows)}

    monkeypatch.setattr(per_group, "SCORED_ROWS", 40)
    rows = spark.range(400).select("id", F.when(F.col("id") < 300, "hot").when(F.col("id") < 390, "bad").when(F.col("id") < 392, "few").alias("group"), (F.col("id") % 7).alias("x"))
    per_group.fit_per_group(rows, "group", "id", train).write.parquet(str(tmp_path / "models"))
    models = spark.read.parquet(str(tmp_path / "models"))
    assert {(r.group, r.n_rows, r.status, r.error) for r in models.collect()} == {
        ("hot", 300, "ok", None), ("bad", 90, "failed", "RuntimeError: out of luck"), ("few", 2, "too_few", None)}
    scored = per_group.score_per_group(models, rows, "group", "id", lambda model, group: group["x"] - model).collect()
    mean = np.mean([i % 7 for i in range(300)])
    assert {r.id: round(r.score, 9) for r in scored} == {i: round(i % 7 - mean, 9) for i in range(300)} and len(scored) == 300
    bounded = per_group.fit_per_group(rows, "group", "id", train, most=100).filter("group = 'hot'").first()
    assert bounded.n_rows == 300 and 60 < bounded.metrics["rows"] < 140


def test_logistic_model_matches_the_distributed_one(spark):
    rng = np.random.default_rng(2)
    rows = [(float(a), float(b), int(rng.random() < 1 / (1 + np.exp(-a + b / 2)))) for a, b in rng.normal(size=(500, 2))]
    table = spark.createDataFrame(rows, "a double, b double, y int")
    train, predict = logistic("y", ["a", "b"], [], penalty=0.05)
    frame = table.toPandas()
    own = predict(train(frame)[0], frame)
    given = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        table.select("y", *[((F.col(c) - frame[c].mean()) / frame[c].std(ddof=0)).alias(c) for c in "ab"]))
    other = LogisticRegression(labelCol="y", regParam=0.05, standardization=False, tol=1e-12, maxIter=500).fit(given).transform(given)
    assert np.allclose(own, [r.probability[1] for r in other.select("probability").collect()], atol=1e-5)


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_segments(spark, table, request):
    rows = segment_models(spark, request.getfixturevalue(table)).collect()
    assert len({r.contact_id for r in rows}) == len(rows) > 0
    assert {r.status for r in rows} <= {"ok", "one_class", "no_segment"}
    for r in rows:
        assert (r.score is not None) == (r.status == "ok") and (r.segment is None) == (r.status == "no_segment")
