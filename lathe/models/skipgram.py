"""Skip-gram word vectors with negative sampling, trained by matrix products over runs of words.

A task takes many neighbouring words at a time: their products with the words in
their windows and with one shared set of random words are a few matrix products.
Each word's steps shrink with what it has moved already, so frequent words stay
stable.  After an epoch, a word's vector is the mean over the tasks that moved it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Neighbouring words whose windows are one matrix product, and how many of those are one step at most.
RUN = 32
RUNS = 32
#: Steps that a short text is cut into at least, as far as its runs suffice.
STEPS = 1000
#: Random words that the words of a step share.
SHARED = 64
#: Words of the vocabulary that are summed over the tasks together.
BLOCK = 4096


def encode(vocabulary, gap: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines as numbers of their words; others are left out, and ``gap`` places that hold no word follow each line."""
    known = pa.array(vocabulary.value, pa.string())
    for batch in batches:
        lines = batch.column(1)
        found = pc.fill_null(pc.index_in(lines.flatten(), known), -1).to_numpy().astype(np.int32)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lines), 0).to_numpy())
        kept = [np.append(line[line >= 0], np.full(gap, len(known), np.int32)) for line in np.split(found, ends[:-1])] if len(ends) else []
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([line.tobytes() for line in kept], pa.binary())], names=["line_id", "ids"])


def add_rows(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` and the sums of their rows."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[starts], np.add.reduceat(rows[order], starts, axis=0)


@dataclass
class Weights:
    """A vector for each word as the centre of a window and as a neighbour, and how far each has moved.  The last row is no word."""

    centre: np.ndarray
    near: np.ndarray
    moved: np.ndarray  # mean squared gradients so far, of both kinds

    @classmethod
    def start(cls, words: int, dims: int, seed: int) -> Weights:
        centre = (np.random.default_rng(seed).random((words + 1, dims), np.float32) - 0.5) / dims
        centre[-1] = 0
        return cls(centre, np.zeros_like(centre), np.full((2, words + 1), 1e-6, np.float32))

    def rows(self, piece: slice) -> np.ndarray:
        return np.hstack([self.centre[piece], self.near[piece], self.moved[:, piece].T])

    def add(self, at: int, change: np.ndarray) -> None:
        """Add to the :meth:`rows` from ``at`` on."""
        piece, dims = slice(at, at + len(change)), self.centre.shape[1]
        self.centre[piece] += change[:, :dims]
        self.near[piece] += change[:, dims : 2 * dims]
        self.moved[:, piece] += change[:, 2 * dims :].T

    def step(self, kind: int, ids: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        ids, gradient = add_rows(ids, gradient)
        self.moved[kind, ids] += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        (self.centre, self.near)[kind][ids] += gradient * (rate / np.sqrt(self.moved[kind, ids]))[:, None]


def train(weights: Weights, ids: np.ndarray, chances: np.ndarray, window: int, negatives: int, rate: float, rng: np.random.Generator) -> None:
    """One pass over a text of word numbers.  ``chances`` are the cumulated ones of drawing each word as a random one."""
    none, runs = len(chances), min(RUNS, max(1, len(ids) // (RUN * STEPS)))
    size = RUN * runs
    text = np.full(window + -(-len(ids) // size) * size + window, none, np.int32)
    text[window : window + len(ids)] = ids
    distance = np.abs(np.arange(RUN + 2 * window) - window - np.arange(RUN)[:, None])
    places = np.arange(runs)[:, None] * RUN + np.arange(RUN + 2 * window)
    for start in range(0, len(text) - 2 * window, size):
        near = text[start + places]
        centre = near[:, window : window + RUN]
        reach = rng.integers(1, window + 1, centre.shape)  # as usual, nearer words count more often
        pairs = (distance > 0) & (distance <= reach[:, :, None]) & (near != none)[:, None, :] & (centre != none)[:, :, None]
        x, y = weights.centre[centre], weights.near[near]
        pull = pairs / (1 + np.exp(np.clip(x @ y.transpose(0, 2, 1), -30, 30)))
        drawn = np.searchsorted(chances, rng.random(SHARED)).clip(max=none - 1)
        flat, z = x.reshape(size, -1), weights.near[drawn]
        share = (pairs.sum(2, dtype=np.float32).ravel() * (negatives / SHARED))[:, None]
        push = share / (1 + np.exp(np.clip(-(flat @ z.T), -30, 30)))
        weights.step(0, centre.ravel(), (pull @ y).reshape(size, -1) - push @ z, rate)
        weights.step(1, np.append(near.ravel(), drawn), np.vstack([(pull.transpose(0, 2, 1) @ x).reshape(near.size, -1), -(push.T @ flat)]), rate)


@dataclass
class SkipGram:
    dims: int = 100
    window: int = 5
    epochs: int = 5
    negatives: int = 5
    rate: float = 0.3
    seed: int = 42

    def fit(self, lines: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
        """``word, vector`` for every word of ``counts`` (``word, n``), learned from ``lines`` (``line_id, tokens``) by ``parts`` tasks.

        The driver holds the vocabulary and its vectors, but no text.
        """
        spark = lines.sparkSession
        known = counts.orderBy(F.col("n").desc(), "word").toPandas()
        if known.empty:
            return spark.createDataFrame([], "word string, vector array<float>")
        words = known["word"].tolist()
        chances = np.cumsum(known["n"].to_numpy(float) ** 0.75)
        context = spark.sparkContext
        vocabulary, drawn = context.broadcast(words), context.broadcast(chances / chances[-1])
        encoded = lines.select("line_id", "tokens").mapInArrow(partial(encode, vocabulary, self.window), "line_id long, ids binary")
        # The same lines in the same order, however the table is stored.
        texts = encoded.repartition(parts, "line_id").sortWithinPartitions("line_id").select("ids").rdd.mapPartitionsWithIndex(
            lambda part, rows: [(part, b"".join(row[0] for row in rows))]).persist(StorageLevel.MEMORY_AND_DISK)
        weights = Weights.start(len(words), self.dims, self.seed)
        try:
            for epoch in range(self.epochs):
                shared = context.broadcast((weights.centre, weights.near, weights.moved))
                moves = texts.flatMap(partial(self.moves, shared, drawn, epoch)).reduceByKey(add_moves, min(parts, -(-len(words) // BLOCK)))
                for at, (change, tasks) in moves.collect():
                    weights.add(at, change / np.maximum(tasks, 1)[:, None])
                shared.destroy()
        finally:
            texts.unpersist()
        vectors = pa.FixedSizeListArray.from_arrays(pa.array(weights.centre[:-1].ravel()), self.dims).cast(pa.list_(pa.float32()))
        return spark.createDataFrame(pa.table({"word": pa.array(words, pa.string()), "vector": vectors}))

    def moves(self, shared, drawn, epoch: int, text: tuple[int, bytes]) -> Iterator[tuple]:
        """How far a task's text moves the weights, by block of words, and which words it moves."""
        part, ids = text
        old, new = Weights(*shared.value), Weights(*(values.copy() for values in shared.value))
        train(new, np.frombuffer(ids, np.int32), drawn.value, self.window, self.negatives, self.rate, np.random.default_rng([self.seed, epoch, part]))
        for at in range(0, len(drawn.value), BLOCK):
            piece = slice(at, min(at + BLOCK, len(drawn.value)))
            change = new.rows(piece) - old.rows(piece)
            yield at, (change, change.any(axis=1).astype(np.float32))


def add_moves(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]
