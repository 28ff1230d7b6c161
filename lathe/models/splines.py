"""Adaptive regression splines (MARS, Friedman 1991) with Spark doing every data pass.

A model is a sum of basis terms; each term is a product of hinge factors
``max(0, x - t)`` or ``max(0, t - x)`` (degree at most 2 here).  The forward
pass adds, at each step, the pair of mirrored hinges (on a parent term, a
variable and a candidate knot) that lowers the residual sum of squares most,
until the gain in R squared falls below ``thresh``.  Pruning then removes
terms one at a time and keeps the subset with the lowest generalised
cross-validation score.

Every candidate is judged from sums alone: for the current basis B and a
candidate pair C the fit needs B'C, C'C and C'y.  One pass per forward step
computes those sums for all candidates: each Arrow batch is reduced to one
vector with NumPy, and the vectors are summed by MLlib's ``Summarizer``
(partial aggregation), so the data never leaves the executors and the driver
holds only small matrices.  Pruning needs no pass at all: it works from the
Gram matrix kept from the forward steps.  Scoring is a plain SQL expression.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.functions.keys import col

Factor = tuple[int, float, int]  # variable index, knot, sign (+1: max(0, x - t); -1: max(0, t - x))


@dataclass
class SplineModel:
    variables: list[str]
    terms: list[list[Factor]]
    coefficients: list[float]
    target: str = "y"
    history: list[dict] = field(default_factory=list)

    def term_expr(self, term: Sequence[Factor]) -> Column:
        out = F.lit(1.0)
        for v, t, s in term:
            x = col(self.variables[v]).cast("double")
            out = out * F.greatest((x - F.lit(t)) * F.lit(float(s)), F.lit(0.0))
        return out

    def predict(self) -> Column:
        """The prediction as one JVM expression over the variable columns."""
        return sum((F.lit(c) * self.term_expr(t) for c, t in zip(self.coefficients, self.terms)), F.lit(0.0))

    def to_json(self) -> str:
        return json.dumps({"variables": self.variables, "terms": self.terms, "coefficients": self.coefficients,
                           "target": self.target})

    @classmethod
    def from_json(cls, text: str) -> "SplineModel":
        d = json.loads(text)
        terms = [[(int(v), float(t), int(s)) for v, t, s in term] for term in d["terms"]]
        return cls(d["variables"], terms, [float(c) for c in d["coefficients"]], d["target"])


def _term_values(pdf: pd.DataFrame, variables: Sequence[str], term: Sequence[Factor]) -> np.ndarray:
    out = np.ones(len(pdf))
    for v, t, s in term:
        x = pdf[variables[v]].to_numpy(dtype=float)
        out = out * np.maximum((x - t) * s, 0.0)
    return out


def _candidate_sums(df: DataFrame, variables: list[str], target: str, basis: list[list[Factor]],
                    candidates: list[tuple[int, int, float]], chunk: int = 2048) -> np.ndarray:
    """Summed statistics over all rows, laid out as [n, y'y, B'B, B'y, per candidate (B'c+, B'c-, c'c, c'y)].

    A candidate (parent, variable, knot) stands for the pair of mirrored hinges on that parent.
    """
    m = len(basis)
    width = 2 + m * m + m + len(candidates) * (2 * m + 5)
    cols = [*variables, target]

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(width)
        for pdf in batches:
            for start in range(0, len(pdf), chunk):
                part = pdf.iloc[start:start + chunk]
                y = part[target].to_numpy(dtype=float)
                b = np.column_stack([_term_values(part, variables, t) for t in basis])
                pieces = [np.array([len(part), y @ y]), (b.T @ b).ravel(), b.T @ y]
                for parent, v, knot in candidates:
                    x = part[variables[v]].to_numpy(dtype=float)
                    c = np.column_stack([b[:, parent] * np.maximum(x - knot, 0.0),
                                         b[:, parent] * np.maximum(knot - x, 0.0)])
                    pieces += [(b.T @ c).T.ravel(), np.array([c[:, 0] @ c[:, 0], c[:, 0] @ c[:, 1], c[:, 1] @ c[:, 1]]),
                               c.T @ y]
                acc += np.concatenate(pieces)
        yield pd.DataFrame({"s": [acc.tolist()]})

    partial = df.select(*[col(c) for c in cols]).mapInPandas(reduce, "s array<double>")
    total = partial.select(Summarizer.sum(array_to_vector("s")).alias("t")).first()["t"]
    return total.toArray()


def _rss(gram: np.ndarray, xty: np.ndarray, yy: float) -> tuple[float, np.ndarray | None]:
    try:
        beta = np.linalg.lstsq(gram, xty, rcond=None)[0]
    except np.linalg.LinAlgError:
        return float("inf"), None
    return float(yy - beta @ xty), beta


def gcv_score(rss: float, n: int, terms: int, penalty: float) -> float:
    c = terms + penalty * (terms - 1) / 2.0
    if n <= c:
        return float("inf")
    return (rss / n) / (1.0 - c / n) ** 2


def fit_splines(df: DataFrame, target: str, variables: Sequence[str], thresh: float, prune: bool,
                degree: int = 2, max_terms: int = 21, knots: int = 20, penalty: float = 3.0) -> SplineModel:
    """Fit MARS on ``df`` (rows with nulls in ``variables`` or ``target`` must be dropped first)."""
    variables = list(variables)
    data = df.select(*[col(c).cast("double").alias(c) for c in [*variables, target]]).persist()
    probs = [(i + 0.5) / knots for i in range(knots)]
    knot_values = []
    for v in variables:
        qs = sorted({float(q) for q in data.approxQuantile(v, probs, 0.001) if q is not None})
        knot_values.append(qs)
    basis: list[list[Factor]] = [[]]
    gram = None
    xty = None
    yy = n = None
    history = []
    rss_now = None
    tss = None
    while len(basis) + 2 <= max_terms:
        cands = []
        for p, term in enumerate(basis):
            if len(term) >= degree:
                continue
            used = {f[0] for f in term}
            for v in range(len(variables)):
                if v in used:
                    continue
                for t in knot_values[v]:
                    cands.append((p, v, t))
        if not cands:
            break
        s = _candidate_sums(data, variables, target, basis, cands)
        m = len(basis)
        n, yy = int(s[0]), float(s[1])
        gram = s[2:2 + m * m].reshape(m, m)
        xty = s[2 + m * m:2 + m * m + m]
        if rss_now is None:
            rss_now, _ = _rss(gram, xty, yy)
            tss = rss_now
        off = 2 + m * m + m
        best = None
        for i, cand in enumerate(cands):
            block = s[off + i * (2 * m + 5): off + (i + 1) * (2 * m + 5)]
            bc = block[:2 * m].reshape(2, m).T
            cc = np.array([[block[2 * m], block[2 * m + 1]], [block[2 * m + 1], block[2 * m + 2]]])
            cy = block[2 * m + 3:2 * m + 5]
            g = np.block([[gram, bc], [bc.T, cc]])
            r, _ = _rss(g, np.concatenate([xty, cy]), yy)
            if best is None or r < best[0] - 1e-12:
                best = (r, cand, g, np.concatenate([xty, cy]))
        gain = (rss_now - best[0]) / tss if tss and tss > 0 else 0.0
        history.append({"terms": m, "rss": rss_now, "gain": gain})
        if gain < thresh:
            break
        p, v, t = best[1]
        basis = basis + [basis[p] + [(v, t, 1)], basis[p] + [(v, t, -1)]]
        gram, xty, rss_now = best[2], best[3], best[0]
    keep = list(range(len(basis)))
    if prune and len(basis) > 1:
        keep = _prune(gram, xty, yy, n, penalty)
    sub_gram = gram[np.ix_(keep, keep)]
    _, beta = _rss(sub_gram, xty[keep], yy)
    data.unpersist()
    return SplineModel(variables, [basis[i] for i in keep], [float(b) for b in beta], target, history)


def _prune(gram: np.ndarray, xty: np.ndarray, yy: float, n: int, penalty: float) -> list[int]:
    """Backward elimination by RSS, keeping the subset with the lowest GCV (the intercept stays)."""
    current = list(range(len(gram)))
    rss, _ = _rss(gram, xty, yy)
    best_set, best_gcv = list(current), gcv_score(rss, n, len(current), penalty)
    while len(current) > 1:
        trial = None
        for drop in current[1:]:
            rest = [i for i in current if i != drop]
            r, _ = _rss(gram[np.ix_(rest, rest)], xty[rest], yy)
            if trial is None or r < trial[0]:
                trial = (r, rest)
        current = trial[1]
        score = gcv_score(trial[0], n, len(current), penalty)
        if score < best_gcv:
            best_set, best_gcv = list(current), score
    return best_set
