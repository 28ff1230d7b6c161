"""Weak slices against a direct search over all groups."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

from lathe.operators.slices import weak_slices
from lathe.plans import traffic

COLUMNS = ["rank", "feature_1", "value_1", "feature_2", "value_2", "n", "effect"]


def searched(rows, by, features, loss, most=10):
    found = []
    for group, part in rows.groupby(by):
        kept, alone = [], {}
        singles = [((f, v),) for f in features for v in part[f].dropna().unique()]
        pairs = [((f, v), (g, w)) for f, g in itertools.combinations(features, 2) for v in part[f].dropna().unique() for w in part[g].dropna().unique()]
        for values in singles + pairs:
            inside = np.logical_and.reduce([part[f] == v for f, v in values])
            a, b = part[loss][inside], part[loss][~inside]
            if len(a) < max(30, 0.01 * len(part)) or not len(b) or a.var(ddof=0) + b.var(ddof=0) < 1e-12:
                continue
            effect = round((a.mean() - b.mean()) / np.sqrt((a.var(ddof=0) + b.var(ddof=0)) / 2), 6)
            if len(values) == 1:
                alone[values[0]] = effect
            if effect > 0 and (len(values) == 1 or all(alone.get(v, -1) < effect for v in values)):
                kept.append((-effect, -len(a), *itertools.chain(*values), *[""] * (4 - 2 * len(values))))
        found += [(group, i, *[x or None for x in k[2:]], -k[1], -k[0]) for i, k in enumerate(sorted(kept)[:most], 1)]
    return found


def compare(got, expected):
    got = sorted(tuple(r) for r in got)
    assert [r[:7] for r in got] == [r[:7] for r in expected]
    assert np.allclose([r[7] for r in got], [r[7] for r in expected], atol=2e-6)


def test_a_weak_pair_is_found(spark):
    rng = np.random.default_rng(8)
    rows = pd.DataFrame({f: rng.choice(["x", "y", "z", None], 3000, p=[0.5, 0.3, 0.15, 0.05]) for f in "abc"})
    rows["site"] = rng.choice(["one", "two"], 3000, p=[0.9, 0.1])
    rows["loss"] = rng.random(3000) + ((rows["a"] == "x") & (rows["b"] == "y")) * 2.0
    table = spark.createDataFrame(rows.astype(object).where(rows.notna(), None), "a string, b string, c string, site string, loss double")
    got = weak_slices(table, "site", ["a", "b", "c"], "loss").select("site", *COLUMNS).collect()
    compare(got, searched(rows, "site", ["a", "b", "c"], "loss"))
    assert [tuple(r)[2:6] for r in got if r["rank"] == 1] == [("a", "x", "b", "y")] * 2


def test_equal_losses_and_no_rows(spark):
    table = spark.createDataFrame([("s", "v", 0.1)] * 50 + [("s", "w", 0.1)] * 50, "site string, a string, loss double")
    assert weak_slices(table, "site", ["a"], "loss").count() == 0
    assert weak_slices(table.limit(0), "site", ["a"], "loss").count() == 0


def test_weak_slices_of_traffic(spark, odd_dir):
    got = traffic.weak_slices(spark, odd_dir).collect()
    for endpoint in {r["endpoint"] for r in got}:
        ranked = sorted((r for r in got if r["endpoint"] == endpoint), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        assert all(r["mean_loss"] > r["rest_loss"] and r["n"] >= 30 for r in ranked)
