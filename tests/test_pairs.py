"""The pair model on made-up passages."""

import random

from pyspark.sql import functions as F

from lathe.models.pairs import PairModel, fit_pair_model
from lathe.operators.evaluate import auc


def test_learns_from_words_alone_and_survives_saving(spark, tmp_path):
    """Invented passages of equal length about one of four subjects; pairs belong together if they share it."""
    rng = random.Random(3)
    passage = lambda subject: [f"s{subject}w{rng.randrange(25)}" if rng.random() < 0.7 else f"common{rng.randrange(40)}" for _ in range(20)]
    rows = []
    for i in range(600):
        a = i % 4
        b = a if i % 8 < 4 else (a + rng.randrange(1, 4)) % 4
        rows.append((i, passage(a), passage(b), int(a == b), 0.5))
    pairs = spark.createDataFrame(rows, "id long, left array<string>, right array<string>, label int, score double")
    model = fit_pair_model(pairs.filter("id < 400"))
    model.save(str(tmp_path / "model"))
    test = pairs.filter("id >= 400")
    scored = PairModel.load(str(tmp_path / "model")).score(test)
    assert scored.columns == ["id", "left", "right", "label", "score"] and scored.count() == 200
    assert auc(scored, "label", "score").first()["auc"] > 0.8
    assert {r.id: round(r.score, 9) for r in model.score(test).collect()} == {r.id: round(r.score, 9) for r in scored.collect()}


def test_awkward_sequences(spark):
    rows = [(i, [f"a{i % 3}", "x"], [f"a{i % 2}"], i % 2) for i in range(60)]
    model = fit_pair_model(spark.createDataFrame(rows, "id long, left array<string>, right array<string>, label int"), min_count=1)
    odd = spark.createDataFrame([(None, ["a1"]), ([], []), (["never seen"], ["a1", None])], "left array<string>, right array<string>")
    assert all(0 <= r.score <= 1 for r in model.score(odd).collect())
    assert model.score(odd.limit(0)).filter(F.col("score").isNull()).count() == 0
