"""Packing pieces of text into training sequences by vector best fit.

Each sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths, as attention stays inside a piece).  All three
needs of a piece follow from its length, so the plan is made for the table of
lengths and counts, never for single pieces: its size depends on the longest
allowed piece, not on the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lathe.llm.common import stored, with_positions


@dataclass(frozen=True)
class Capacities:
    """What a sequence holds at most, and how much each of the three residuals counts."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"  # or "dot"


def plan(lengths: np.ndarray, counts: np.ndarray, caps: Capacities) -> np.ndarray:
    """Place ``counts[i]`` pieces of ``lengths[i]`` tokens, longest first.

    Runs of sequences with equal content are one entry.  A piece goes to the
    entry with room under every constraint that scores best: the smallest
    weighted norm of what would stay free, or the smallest weighted dot product
    of the piece and the free room.  A new sequence opens only if none has room.
    Returns rows (length, first piece, first sequence, offset): pieces of that
    length from ``first piece`` on lie in consecutive sequences at ``offset``.
    """
    total = np.array([caps.tokens, caps.documents, caps.attention], float)
    weights = np.array(caps.weights)
    free, first, size = np.empty((0, 3)), np.empty(0, np.int64), np.empty(0, np.int64)
    rows, opened = [], 0
    for length, count in sorted(zip(lengths.tolist(), counts.tolist()), reverse=True):
        need, placed = np.array([length, 1, length * length], float), 0
        if (need > total).any():
            raise ValueError(f"a piece of {length} tokens is beyond the capacity of a sequence")
        while placed < count:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if not len(fits):
                # as many new sequences as the rest needs if each is filled with this length
                each = int((total // need).min())
                new = -(-(count - placed) // each)
                free, first, size = np.vstack([free, total]), np.append(first, opened), np.append(size, new)
                opened += new
                fits = np.array([len(free) - 1])
            room = free[fits] / total
            if caps.rule == "norm":
                score = (weights * (room - need / total) ** 2).sum(axis=1)
            else:
                score = (weights * room * (need / total)).sum(axis=1)
            at = fits[np.argmin(score)]
            here = min(count - placed, int(size[at]))
            rows.append((length, placed, first[at], caps.tokens - int(free[at, 0])))
            placed += here
            if here < size[at]:  # the others of the run stay as they are
                free, first, size = np.vstack([free, free[at]]), np.append(first, first[at] + here), np.append(size, size[at] - here)
                size[at] = here
            free[at] -= need
        open_ = free[:, 0] > 0
        free, first, size = free[open_], first[open_], size[open_]
    return np.array(rows, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, order: list[str], caps: Capacities = Capacities()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` (1 to ``caps.tokens``).

    Offsets are gapless from 0 in every sequence.  ``order`` names columns that
    tell pieces of one length apart; equal rows may swap places, which changes
    nothing.  No piece is dropped or split.  An empty table stays empty.
    """
    pieces = stored(pieces, "pieces")
    # One row per length: at most caps.tokens rows, whatever the corpus.
    table = np.array([tuple(r) for r in pieces.groupBy("length").count().collect()], np.int64).reshape(-1, 2)
    rows = plan(table[:, 0], table[:, 1], caps)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    starts = (rows[:, 0] << 40) + rows[:, 1]

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, position: pa.Array) -> pa.Array:
        piece = position.to_numpy()
        row = rows[np.searchsorted(starts, (length.to_numpy() << 40) + piece, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + piece - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"])

    placed = with_positions(pieces, ["length"], order).withColumn("_place", place("length", "_position"))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")
