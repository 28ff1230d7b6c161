"""Replaying finished tuning runs under the median stopping rule."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "run string, trial string, n_rounds bigint, stop_round bigint, n_saved bigint, best_value double, is_run_best boolean"


def stop_at(rounds: np.ndarray, values: np.ndarray, earlier: list[tuple[np.ndarray, np.ndarray]], least: int, slack: float) -> int | None:
    """The place of the first value below the median of the ``earlier`` trials' running means at its round."""
    if len(earlier) < least:
        return None
    means = np.full((len(earlier), len(rounds)), np.nan)
    for row, (seen, running) in zip(means, earlier):
        last = np.searchsorted(seen, rounds, side="right") - 1
        row[last >= 0] = running[last[last >= 0]]
    enough = (~np.isnan(means)).sum(axis=0) >= least
    below = np.zeros(len(rounds), bool)
    below[enough] = values[enough] < np.nanmedian(means[:, enough], axis=0) - slack
    return int(below.argmax()) if below.any() else None


def replay_median_stopping(values: DataFrame, least: int = 3, slack: float = 1e-9) -> DataFrame:
    """Where each trial would have stopped, for a metric that is to be large.

    ``values`` has one row for each ``run``, ``trial``, its ``start`` and ``round``,
    with the ``value`` reached.  Whether a trial stops depends on where the ones
    before it did, so a run is replayed by one task; each trial reaches it as one row.
    """
    curves = values.groupBy("run", "trial", "start").agg(F.array_sort(F.collect_list(F.struct("round", "value"))).alias("_c")).select(
        "run", "trial", "start", F.col("_c.round").alias("rounds"), F.col("_c.value").alias("values"))

    def replay(trials: pd.DataFrame) -> pd.DataFrame:
        earlier, rows = [], []
        for t in trials.sort_values(["start", "trial"]).itertuples():
            rounds, reached = np.asarray(t.rounds), np.asarray(t.values, float)
            stop = stop_at(rounds, reached, earlier, least, slack)
            seen = len(rounds) if stop is None else stop + 1
            earlier.append((rounds[:seen], np.cumsum(reached[:seen]) / np.arange(1, seen + 1)))
            rows.append((t.run, t.trial, len(rounds), None if stop is None else int(rounds[stop]), len(rounds) - seen, reached.max()))
        found = pd.DataFrame(rows, columns=["run", "trial", "n_rounds", "stop_round", "n_saved", "best_value"])
        return found.astype({"stop_round": "Int64"}).assign(is_run_best=found["best_value"] == found["best_value"].max())

    return curves.groupBy("run").applyInPandas(replay, SCHEMA)
