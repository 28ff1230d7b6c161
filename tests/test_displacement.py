"""Displacement scores: planted outliers, equal rows, and trees grown with the row itself."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lathe.models.displacement import displacement, fit_trees, grow, score_displacement
from lathe.operators.evaluate import auc
from lathe.plans.specimens import specimen_outliers


def in_tree(point, points, rng):
    """Displacement of a point in a tree that is grown over it and the others."""
    nodes, at, most = grow(np.vstack([point, points]), rng), 0, 0.0
    while nodes[at][1] >= 0:
        child, other = nodes[at][3:5] if point[nodes[at][1]] <= nodes[at][2] else nodes[at][4:2:-1]
        most, at = max(most, nodes[other][5] / nodes[child][5]), child
    return most


def test_expected_displacement_is_that_of_trees_with_the_row(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 6, (40, 2)).astype(float)
    names = ["node", "feature", "cut", "below", "above", "size", "low", "high"]
    for point in ([9.0, 2.0], [3.0, 3.0], [0.0, 7.0], points[0]):
        grown = np.mean([in_tree(np.array(point), points, rng) for _ in range(1500)])
        put_in = np.mean([displacement(np.array([point]), [dict(zip(names, n)) for n in grow(points, rng)])[0] for _ in range(1500)])
        assert abs(grown - put_in) < 0.12 * grown, point


@pytest.mark.parametrize("equal", [True, False])
def test_a_small_group_of_outliers_stands_out(spark, equal):
    rng = np.random.default_rng(7)
    rows = [(i, *map(float, rng.normal(5, 1, 4).round(1)), 0) for i in range(6000)]
    rows += [(6000 + i, 5.1, 3.0, 44.0 + (0 if equal else i % 9), 1.3, 1) for i in range(50)]
    table = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, odd int")
    trees = fit_trees(table, "id", ["a", "b", "c", "d"])
    scored = score_displacement(trees, table, "id", ["a", "b", "c", "d"]).join(table, "id")
    assert auc(scored, "odd", "score").first()["auc"] > 0.97
    assert scored.groupBy("a", "b", "c", "d").agg(F.countDistinct("score").alias("n")).filter("n > 1").count() == 0


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_specimens(spark, table, request):
    folder = request.getfixturevalue(table)
    rows = specimen_outliers(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, spark.read.parquet(f"{folder}/specimens.parquet").count() + 1))
    assert rows == sorted(rows, key=lambda r: (-r.score, r.specimen_id)) and rows[-1].score >= 0
