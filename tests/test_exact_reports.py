"""Profiles, latency quantiles and vector look-ups against pandas on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest
from lathe.plans.traffic import latency_quantiles_approx
from lathe.plans.vectors import vector_lookup


def lower_quantile(values, level):
    return sorted(values)[max(0, math.ceil(level * len(values) - 1e-9) - 1)]


def plain_profile(frame):
    found = {}
    for name in frame.columns:
        column = frame[name]
        values = column.dropna()
        stats = {"n": len(column), "n_missing": column.isna().sum(), "complete_rate": len(values) / len(column)}
        if pd.api.types.is_numeric_dtype(column):
            x = values.astype(float).to_numpy()
            stats |= {"mean": x.mean(), "sd": x.std(ddof=1), "min": x.min(), "max": x.max(), **{f"p{q}": lower_quantile(x, q / 100) for q in (25, 50, 75)}} if len(x) else \
                dict.fromkeys(["mean", "sd", "min", "max", "p25", "p50", "p75"])
            flat = not len(x) or x.min() == x.max()
            bins = np.zeros(len(x), int) if flat else np.minimum(np.floor((x - x.min()) / ((x.max() - x.min()) / 10)), 9)
            stats |= {f"hist_{k}": (bins == k).sum() for k in range(10)}
        else:
            lengths = values.str.len()
            stats |= {"n_distinct": values.nunique(), "n_empty": (values.str.strip() == "").sum(),
                      "min_length": lengths.min() if len(values) else None, "max_length": lengths.max() if len(values) else None}
        found |= {(name, s): None if v is None else float(v) for s, v in stats.items()}
    return found


def same(found, expected):
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == value or math.isclose(found[key], value, rel_tol=1e-9), (key, found[key], value)


def test_latency_quantiles(spark, odd_dir):
    events = pd.read_parquet(f"{odd_dir}/invocations.parquet").drop_duplicates("event_id").query("status_code == 200")
    groups = {k: g["latency_ms"] for k, g in events.groupby(["endpoint", events["event_ts"].dt.date])}
    rows = latency_quantiles_approx(spark, odd_dir).collect()
    assert {(r.endpoint, r.day): r.n for r in rows} == {k: len(g) for k, g in groups.items()}
    for r in rows:
        values = groups[r.endpoint, r.day]
        for value, level in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            exact = (values <= lower_quantile(values, level)).sum()
            assert (values == value).any() and abs((values <= value).sum() - exact) <= 0.01 * len(values)


def test_vectors_of_requested_words(spark, odd_dir):
    lines = pd.read_parquet(f"{odd_dir}/vector_file.parquet").sort_values("line_no")["line"].tolist()
    size, known = int(lines[0].split(" ")[1]), {}
    for line in lines[1:]:
        word, *parts = line.split(" ")
        try:
            vector = [float(p) for p in parts]
        except ValueError:
            continue
        if len(vector) == size and all(map(math.isfinite, vector)):
            known.setdefault(word, vector)
    pairs = pd.read_parquet(f"{odd_dir}/judged_pairs.parquet")
    rows = vector_lookup(spark, odd_dir).collect()
    assert sorted(r.word for r in rows) == sorted({*pairs["word1"], *pairs["word2"]})
    for r in rows:
        assert (r.vector is None) == (r.word not in known)
        assert r.vector is None or np.allclose(r.vector, known[r.word], rtol=1e-6)
