"""Least squares per group from sufficient statistics.

Each group's fit needs only X'X, X'y, y'y and n, which are sums: one partial
aggregate gives them for every group at once, however large a group is.
The small systems are solved with NumPy on Arrow batches of the statistics
table (one row per group), so no group's rows are ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.functions.keys import col


def normal_equations(df: DataFrame, by: Sequence[str], target: str, features: Sequence[str]) -> DataFrame:
    """Per group: ``n``, and the sums of x_i x_j, x_i y and y^2 with an intercept column x_0 = 1."""
    xs = [F.lit(1.0), *[col(f).cast("double") for f in features]]
    y = col(target).cast("double")
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(k)]
    return df.groupBy(*by).agg(*aggs)


def solve_groups(
    stats: DataFrame, by: Sequence[str], features: Sequence[str], min_rows: int, names: Sequence[str]
) -> DataFrame:
    """Coefficients per group from :func:`normal_equations`, with a status.

    ``status`` is ``ok``, ``too_few_rows`` (n < ``min_rows``) or ``singular``
    (design rank below the number of coefficients); coefficients are null
    unless ``ok``.  ``names`` are the output names: intercept first.
    """
    k = len(features) + 1
    by = list(by)
    schema_fields = [f"{c} {t}" for c, t in ((f.name, f.dataType.simpleString()) for f in stats.schema.fields if f.name in by)]
    out_schema = ", ".join([*schema_fields, "n bigint", *[f"{n} double" for n in names], "status string"])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                xtx = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
                xty = np.array([r[f"xy_{i}"] for i in range(k)])
                n = int(r["n"])
                coef: list[float | None] = [None] * k
                if n < min_rows:
                    status = "too_few_rows"
                else:
                    # Rank of the centred, scaled design.  A constant column keeps a spread of about
                    # 1e-8 of its mean, as its sums are rounded.
                    mean = xtx[0, 1:] / n
                    cov = xtx[1:, 1:] / n - np.outer(mean, mean)
                    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
                    scale = np.where(sd > 0, sd, 1.0)
                    corr = cov / np.outer(scale, scale)
                    eig = np.linalg.eigvalsh(corr) if len(corr) else np.array([])
                    rank = 1 + int(np.sum(eig > 1e-9)) if np.all(sd > 1e-6 * np.abs(mean)) else 0
                    if rank < k:
                        status = "singular"
                    else:
                        status = "ok"
                        coef = [float(v) for v in np.linalg.solve(xtx, xty)]
                rows.append([*[r[c] for c in by], n, *coef, status])
            yield pd.DataFrame(rows, columns=[*by, "n", *names, "status"])

    return stats.mapInPandas(solve, out_schema)


def fit_groups(df: DataFrame, by: Sequence[str], target: str, features: Sequence[str], min_rows: int,
               names: Sequence[str]) -> DataFrame:
    """Per group: least squares of ``target`` on an intercept and ``features``, plus the mean squared residual.

    The residual pass joins the (one row per group) coefficient table back to
    the rows, so the error is exact rather than derived from the sums.
    """
    by = list(by)
    coefs = solve_groups(normal_equations(df, by, target, features), by, features, min_rows, names)
    pred = F.col(names[0]) + sum((F.col(n) * col(f) for n, f in zip(names[1:], features)), F.lit(0.0))
    resid = df.join(coefs.select(*by, *names), by, "inner").select(*by, (col(target) - pred).alias("_r"))
    mse = resid.groupBy(*by).agg(F.avg(F.col("_r") * F.col("_r")).alias("mse"))
    return coefs.join(mse, by, "left").select(
        *by, "n", *names, F.when(F.col("status") == "ok", F.col("mse")).alias("mse"), "status"
    )
