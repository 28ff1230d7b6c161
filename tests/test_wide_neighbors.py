"""Nearest rows by cosine against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lathe.operators import wide_neighbors
from lathe.operators.wide_neighbors import nearest_by_cosine
from lathe.plans import vectors


def all_pairs(rows, k):
    """Neighbours of every key by rounded cosine, ties by key."""
    good = sorted((key, np.array(v, float)) for key, v in rows if key is not None and v and None not in v and np.isfinite(v).all() and any(v))
    units = np.array([v / np.abs(v).max() for _, v in good])
    units = units / np.sqrt((units * units).sum(axis=1))[:, None]
    found = {}
    for i, (key, _) in enumerate(good):
        score = (units * units[i]).sum(axis=1).round(6)
        order = [j for j in np.argsort(-score, kind="stable") if j != i][:k]
        found[key] = [(good[j][0], score[j]) for j in order]
    return found


def listed(rows):
    found = {}
    for key, rank, neighbor, similarity in sorted(map(tuple, rows), key=lambda r: (r[0], r[1])):
        found.setdefault(key, []).append((neighbor, similarity))
        assert len(found[key]) == rank
    return found


def test_clusters_with_copies_compare_few_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    points = centres[rng.integers(0, 30, 1500)] + rng.normal(size=(1500, 24)) * 0.05
    points[1000:] = points[0]  # a third of all rows are one vector
    points[990:1000] = points[1] * 3.0  # another length, the same direction
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    counted = spark.sparkContext.accumulator(0)

    def counting(rows, queries, most, digits, compare=wide_neighbors.closest_in_block):
        counted.add(len(rows) * len(queries))
        return compare(rows, queries, most, digits)

    monkeypatch.setattr(wide_neighbors, "closest_in_block", counting)
    monkeypatch.setattr(wide_neighbors, "BLOCK", 100)
    found = listed(nearest_by_cosine(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 5).collect())
    assert found == all_pairs(rows, 5)
    assert counted.value < 1000 * 1000 / 4


def test_vectors_without_clusters(spark):
    rows = [(f"w{i}", v.tolist()) for i, v in enumerate(np.random.default_rng(4).normal(size=(400, 20)))]
    assert listed(nearest_by_cosine(spark.createDataFrame(rows, "id string, v array<double>"), "id", "v", 7).collect()) == all_pairs(rows, 7)


def test_odd_rows(spark):
    rows = [("a", [1.0, 0.0]), ("B", [2.0, 0.0]), ("é", [1.0, 1.0]), ("zero", [0.0, 0.0]), ("none", None), ("part", [None, 1.0]),
            ("nan", [float("nan"), 1.0]), (None, [1.0, 0.0]), ("back", [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "key string, unit array<double>, cell string")
    assert listed(nearest_by_cosine(table, "key", "unit", 10).collect()) == all_pairs(rows, 10)
    assert nearest_by_cosine(table.limit(0), "key", "unit", 10).count() == 0
    assert nearest_by_cosine(table.limit(1), "key", "unit", 10).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_word_neighbours(spark, folder, request):
    tables = request.getfixturevalue(folder)
    words = [tuple(r) for r in vectors.distinct_word_vectors(spark, tables).collect()]
    assert listed(vectors.word_neighbours(spark, tables).collect()) == all_pairs(words, 10)
