"""Quality of whole texts by a small convolutional network over bytes, written in numpy.

Learned filters slide over all bytes of a text.  Their largest answers in each
chunk of two blocks (chunks overlap by one block) go through a hidden layer to
one value per chunk; the values of all chunks combine into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lathe.llm.common import bounded_sample

BLOCK, WIDTH, FILTERS, HIDDEN = 128, 4, 16, 16
#: Bytes that are looked at together; memory does not depend on a text's length.
STRETCH = BLOCK * 2048


@dataclass
class Net:
    """Weights: filters by place and byte, the hidden layer, and what combines the chunks."""

    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    hidden: np.ndarray  # (FILTERS + 2, HIDDEN)
    out: np.ndarray  # (HIDDEN + 1,)
    combine: np.ndarray  # for the mean, largest and smallest chunk value, and 1

    def pairs(self) -> np.ndarray:
        """The filters by pairs of bytes, which halves the look-ups."""
        f = self.filters
        return np.stack([(f[i][:, None] + f[i + 1][None]).reshape(65_536, FILTERS) for i in range(0, WIDTH, 2)])

    def chunks(self, raw: bytes, pairs: np.ndarray) -> np.ndarray:
        """One value for each chunk of a text; an empty text is one empty chunk."""
        tops, sizes = [], []
        for at in range(0, max(1, len(raw)), STRETCH):
            data = np.frombuffer(raw[at : at + STRETCH + WIDTH - 1].ljust(WIDTH, b"\0"), np.uint8).astype(np.int64)
            pair = data[:-1] * 256 + data[1:]
            answers = pairs[0][pair[:-2]] + pairs[1][pair[2:]]
            answers = answers[: max(1, min(len(answers), STRETCH))]
            starts = np.arange(0, len(answers), BLOCK)
            tops.append(np.maximum.reduceat(answers, starts, axis=0))
            sizes.append(np.diff(np.append(starts, len(answers))))
        top, size = np.concatenate(tops), np.concatenate(sizes) / (2 * BLOCK)
        if len(top) > 1:
            top, size = np.maximum(top[1:], top[:-1]), size[1:] + size[:-1]
        return self.values(top, size * (len(raw) > 0))

    def values(self, top: np.ndarray, size: np.ndarray) -> np.ndarray:
        h = np.maximum(np.column_stack([np.maximum(top, 0), size, np.ones(len(top))]) @ self.hidden, 0)
        return h @ self.out[:-1] + self.out[-1]

    def probability(self, raw: bytes, pairs: np.ndarray) -> float:
        values = self.chunks(raw, pairs)
        return float(1 / (1 + np.exp(-np.clip(summary(values) @ self.combine, -30, 30))))


def summary(values: np.ndarray) -> np.ndarray:
    values = np.clip(values, -8, 8)
    return np.array([values.mean(), values.max(), values.min(), 1.0])


def adam(params: list[np.ndarray], rate: float):
    """A step function for the Adam optimiser over ``params``, changed in place."""
    m, v, n = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], [0]

    def step(grads: list[np.ndarray]) -> None:
        n[0] += 1
        for p, g, a, b in zip(params, grads, m, v):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            p -= (rate * (a / (1 - 0.9 ** n[0])) / (np.sqrt(b / (1 - 0.999 ** n[0])) + 1e-8)).astype(p.dtype)

    return step


def train(texts: list[bytes], labels: np.ndarray, steps: int = 1500, batch: int = 128, seed: int = 0) -> Net:
    """Fit filters and hidden layer on random chunks with their text's label, then what combines the chunks.

    Both labels weigh the same.  With texts of one label only, or none, the
    answer is that label's share, or one half.
    """
    rng = np.random.default_rng(seed)
    net = Net(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.3, (FILTERS + 2, HIDDEN)).astype(np.float32),
        rng.normal(0, 0.3, HIDDEN + 1).astype(np.float32), np.zeros(4),
    )
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, groups)):
        net.combine[3] = 5.0 * (len(groups[1]) > 0) - 5.0 * (len(groups[0]) > 0)
        return net
    span, step = 2 * BLOCK, adam([net.filters, net.hidden, net.out], 0.01)
    for _ in range(steps):
        chosen = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        data, size = np.zeros((batch, span + WIDTH - 1), np.int64), np.zeros(batch)
        for row, i in enumerate(chosen):
            at = int(rng.integers(0, max(1, (len(texts[i]) - 1) // BLOCK))) * BLOCK
            end = span if rng.random() < 0.6 else int(rng.integers(1, span))  # short texts are as good as long ones
            part = np.frombuffer(texts[i][at : at + end + WIDTH - 1], np.uint8)
            data[row, : len(part)], size[row] = part, min(len(part), span) / span
        answers = sum(net.filters[j][data[:, j : j + span]] for j in range(WIDTH))
        inside = np.arange(span)[None] < np.maximum(1, size * span - WIDTH + 1)[:, None]
        answers[~inside] = -np.inf
        where = answers.argmax(axis=1)
        top = np.take_along_axis(answers, where[:, None], 1)[:, 0]
        x = np.column_stack([np.maximum(top, 0), size, np.ones(batch)]).astype(np.float32)
        z = x @ net.hidden
        h = np.maximum(z, 0)
        p = 1 / (1 + np.exp(-np.clip(h @ net.out[:-1] + net.out[-1], -30, 30)))
        error = ((p - labels[chosen]) / batch).astype(np.float32)
        back = error[:, None] * net.out[:-1] * (z > 0)
        to_top = (back @ net.hidden.T)[:, :FILTERS] * (top > 0)
        grad = np.zeros_like(net.filters)
        for j in range(WIDTH):
            np.add.at(grad[j], (np.take_along_axis(data, where + j, 1), np.arange(FILTERS)[None]), to_top)
        step([grad, x.T @ back, np.append(h.T @ error, error.sum())])
    pairs = net.pairs()
    sums = np.array([summary(net.chunks(t, pairs)) for t in texts])
    weight = np.where(labels == 1, 0.5 / len(groups[1]), 0.5 / len(groups[0]))
    step = adam([net.combine], 0.02)
    for _ in range(2000):
        p = 1 / (1 + np.exp(-np.clip(sums @ net.combine, -30, 30)))
        step([sums.T @ (weight * (p - labels)) + 1e-4 * net.combine])
    return net


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", most: int = 1500) -> Net:
    """Train on at most ``most`` documents of each label.

    ``docs`` and ``labels`` share ``key``; rows with a null key or label do not count.
    """
    marks = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).filter("_key is not null and _label in (0, 1)")
    chosen = bounded_sample(marks.distinct(), "_label", ["_key"], most)
    # At most twice ``most`` rows, even if documents share a key.
    rows = docs.join(F.broadcast(chosen), docs[key] == F.col("_key")).groupBy("_key", "_label").agg(F.min(text).alias("_text")).collect()
    rows.sort(key=lambda r: (r[0], r[1], r[2] or ""))
    return train([(r[2] or "").encode("utf-8", "replace") for r in rows], np.array([r[1] for r in rows], np.int64))


def score(text: Column, net: Net) -> Column:
    """The probability of label 1 for a whole text; null counts as empty."""

    @arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = net.pairs()
        for batch in batches:
            yield pa.array([net.probability((v.as_py() or "").encode("utf-8", "replace"), pairs) for v in batch], pa.float64())

    return scored(text)
