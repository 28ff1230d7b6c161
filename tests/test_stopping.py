"""The median stopping rule against a plain replay, round by round."""

from __future__ import annotations

import re
import statistics

import pytest

from lathe.operators.stopping import replay_median_stopping
from lathe.plans import tuning


def replayed(trials):
    """``trials``: (run, trial, start, {round: value}); the same rows as the job."""
    kept, found = {}, {}
    for run, trial, start, curve in sorted(trials, key=lambda t: (t[2], t[1])):
        stop = None
        for k in sorted(curve):
            means = [statistics.fmean(v for r, v in old.items() if r <= k) for old in kept.get(run, []) if min(old) <= k]
            if len(means) >= 3 and curve[k] < statistics.median(means) - 1e-9:
                stop = k
                break
        kept.setdefault(run, []).append({r: v for r, v in curve.items() if stop is None or r <= stop})
        found[trial] = [run, trial, len(curve), stop, sum(stop is not None and r > stop for r in curve), max(curve.values())]
    best = {run: max(f[5] for f in found.values() if f[0] == run) for run in kept}
    return sorted((*f, f[5] == best[f[0]]) for f in found.values())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replay_of_logged_runs(spark, folder, request):
    tables = request.getfixturevalue(folder)
    latest = {}
    for r in spark.read.parquet(f"{tables}/job_logs.parquet").collect():
        at = re.match(r"\[([0-9]+)\]", r["message"] or "")
        for value in re.findall(r"validation-auc:([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)", r["message"] or "") if at else []:
            curve = latest.setdefault(r["job_name"], {})
            curve[int(at[1])] = max(curve.get(int(at[1]), (r["ts"], float(value))), (r["ts"], float(value)))
    trials = [(r["tuning_job_name"], r["training_job_name"], r["start_ts"], {k: v for k, (_, v) in latest[r["training_job_name"]].items()})
              for r in spark.read.parquet(f"{tables}/tuning_trials.parquet").distinct().collect()
              if r["objective_name"] == "validation:auc" and r["training_job_name"] in latest]
    assert sorted(map(tuple, tuning.early_stopping_replay(spark, tables).collect())) == replayed(trials)


def test_gaps_ties_and_stopped_trials(spark):
    curves = [{1: 0.5, 2: 0.6, 4: 0.7}, {1: 0.5, 3: 0.5}, {2: 0.9}, {1: 0.1, 2: 0.55, 3: 0.2, 5: 0.95}, {1: 0.5, 2: 0.5, 3: 0.4}, {7: 0.6}]
    trials = [("run", f"t{i}", i // 2, c) for i, c in enumerate(curves)]
    rows = [(run, trial, start, k, v) for run, trial, start, c in trials for k, v in c.items()]
    table = spark.createDataFrame(rows, "run string, trial string, start int, round bigint, value double")
    got = sorted(map(tuple, replay_median_stopping(table).collect()))
    assert got == replayed(trials) and any(r[3] for r in got)
    assert replay_median_stopping(table.limit(0)).count() == 0
