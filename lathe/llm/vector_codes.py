"""Short codes for vectors: each part of a vector is replaced by the nearest entry of its codebook.

Codebooks are fitted by repeated assignment and averaging in whole numbers, so the
result is exact.  Most distances are never taken: each part keeps its closest
entries with lower bounds of their distances and one bound for all others.  When
entries move, the bounds shrink by as much; only where they no longer prove the
nearest entry are distances taken again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import same, stored

SCALE = 256
#: Components beyond this size count as this large, so that sums of squares stay whole.
LARGEST = 2.0**16
#: Lets rounded square roots err on the safe side.
SLACK = 1 + 1e-9
#: Rows whose distances are in memory at a time.
CHUNK = 8192


@dataclass(frozen=True)
class Codebooks:
    """``entries`` (part, entry, component) in whole numbers, and how many close entries each part keeps."""

    entries: np.ndarray
    near: tuple[int, ...]


def whole(vectors, parts: int, width: int) -> np.ndarray:
    """Vectors as whole numbers (row, part, component); the last part is filled up with zeros."""
    x = np.stack(vectors).astype(np.float64) if len(vectors) else np.zeros((0, 0))
    x = np.floor(np.clip(x, -LARGEST, LARGEST) * SCALE).astype(np.int64)
    return np.pad(x, ((0, 0), (0, parts * width - x.shape[1]))).reshape(-1, parts, width)


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances over the last axis."""
    return ((x - entries) ** 2).sum(-1)


def rounded_down(bounds: np.ndarray) -> np.ndarray:
    """Bounds in two bytes, never above their value."""
    with np.errstate(over="ignore"):
        small = bounds.astype(np.float16)
    return np.where(small > bounds, np.nextafter(small, np.float16(-np.inf)), small)


def closest(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` nearest entries of each row, nearest first (ties to the lower number), the squared
    distance to the first, and bounds: distances to the others, then to the next entry not kept."""
    distances = squared(x[:, None], entries)
    order = np.argsort(distances, axis=1, kind="stable")
    ranked = np.sqrt(np.take_along_axis(distances, order[:, 1 : keep + 1], 1))
    if keep == len(entries):
        ranked = np.hstack([ranked, np.full((len(x), 1), np.inf)])
    return order[:, :keep], distances[np.arange(len(x)), order[:, 0]], ranked


def settle(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray, keep: int):
    """As ``closest``, after entries have ``moved`` so far; also how many kept entries each row needed.

    Rows that the outer bound cannot settle need one more than are kept.
    """
    if keep < near.shape[1]:
        bounds = np.hstack([bounds[:, : keep - 1], bounds[:, keep - 1 :].min(1, keepdims=True)])
        near = near[:, :keep]
    near, rows = near.copy(), np.arange(len(x))
    bounds = np.hstack([bounds[:, :-1] - moved[near[:, 1:]], bounds[:, -1:] - moved.max()])
    own = squared(x, entries[near[:, 0]])
    open_ = bounds <= np.sqrt(own)[:, None] * SLACK
    needed = 1 + np.where(open_.any(1), bounds.shape[1] - np.argmax(open_[:, ::-1], 1), 0)
    doubtful = rows[needed > 1]
    if len(doubtful):
        distances = squared(x[doubtful, None], entries[near[doubtful]])
        order = np.lexsort((near[doubtful], distances), axis=1)
        near[doubtful] = np.take_along_axis(near[doubtful], order, 1)
        distances = np.take_along_axis(distances, order, 1)
        own[doubtful], bounds[doubtful, :-1] = distances[:, 0], np.sqrt(distances[:, 1:])
        beyond = doubtful[bounds[doubtful, -1] <= np.sqrt(distances[:, 0]) * SLACK]
        for some in np.array_split(beyond, len(beyond) // CHUNK + 1):
            near[some], own[some], bounds[some] = closest(x[some], entries, keep)
    return near, own, bounds, needed


def packed(columns: list[np.ndarray], kind) -> list[bytes]:
    return [row.tobytes() for row in np.hstack(columns).astype(kind)]


def unpacked(column: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def assigned(books: Codebooks, last: Codebooks | None, output: str):
    """A pass over all rows: ``state`` with nearest entries, bounds and entries needed, or the final ``codes``."""
    parts, _, width = books.entries.shape
    moved = None if last is None else np.sqrt(squared(books.entries, last.entries)) * SLACK

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                rows = batch.iloc[start : start + CHUNK]
                if last is None:
                    x = whole(rows["vector"].tolist(), parts, width)
                else:
                    x = unpacked(rows["vector"], np.int32).astype(np.int64).reshape(-1, parts, width)
                    near = np.split(unpacked(rows["near"], np.uint8).astype(np.int64), np.cumsum(last.near)[:-1], axis=1)
                    bounds = np.split(unpacked(rows["bounds"], np.float16).astype(np.float64), np.cumsum(last.near)[:-1], axis=1)
                found = []
                for p in range(parts):
                    if last is None:
                        found.append((*closest(x[:, p], books.entries[p], books.near[p]), np.zeros(len(x), int)))
                    else:
                        found.append(settle(x[:, p], books.entries[p], moved[p], near[p], bounds[p], books.near[p]))
                if output == "codes":
                    codes = np.stack([f[0][:, 0] for f in found], 1).astype(np.uint8)
                    yield pd.DataFrame({"vec_id": rows["vec_id"], "label": rows["label"], "code": [c.tobytes().hex() for c in codes], "error": sum(f[1] for f in found)})
                else:
                    yield pd.DataFrame({
                        "vec_id": rows["vec_id"], "label": rows["label"], "vector": packed([x.reshape(len(x), -1)], np.int32), "near": packed([f[0] for f in found], np.uint8),
                        "bounds": packed([rounded_down(f[2]) for f in found], np.float16), "needed": packed([f[3][:, None] for f in found], np.uint8)})

    return run


def averaged(state: DataFrame, books: Codebooks, settled: float) -> Codebooks:
    """Codebooks of the rounded-down means of the parts assigned to each entry; an unused entry stays.

    Each part will keep as many close entries as settled the given share of its
    rows, so parts whose entries hardly move keep few.
    """
    parts, size, width = books.entries.shape
    starts = np.concatenate([[0], np.cumsum(books.near)[:-1]])

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, needs = np.zeros((parts, size, width + 1), np.int64), np.zeros((parts, size + 2), np.int64)
        for batch in batches:
            x = unpacked(batch["vector"], np.int32).reshape(-1, parts, width)
            codes, needed = unpacked(batch["near"], np.uint8)[:, starts], unpacked(batch["needed"], np.uint8)
            for p in range(parts):
                np.add.at(totals[p], codes[:, p], np.hstack([x[:, p], np.ones((len(x), 1), np.int64)]))
                needs[p] += np.bincount(needed[:, p], minlength=size + 2)
        flat = np.concatenate([totals.ravel(), needs.ravel()])
        used = np.flatnonzero(flat)
        yield pd.DataFrame({"place": used, "total": flat[used]})

    # One number for each component of each entry, and a few for each part.
    flat = np.zeros(parts * size * (width + 1) + parts * (size + 2), np.int64)
    for place, total in state.select("vector", "near", "needed").mapInPandas(sums, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect():
        flat[place] = total
    totals, needs = np.split(flat, [parts * size * (width + 1)])
    totals, needs = totals.reshape(parts, size, width + 1), needs.reshape(parts, size + 2)
    counts = totals[..., -1:]
    entries = np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books.entries)
    near = tuple(int(np.clip(np.searchsorted(np.cumsum(n[1:]), settled * n[1:].sum()) + 1, 2, b)) if n[1:].any() and b > 2 else b for n, b in zip(needs, books.near))
    return Codebooks(entries, near)


def digest(books: Codebooks) -> str:
    return hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()


def encode(table: DataFrame, vector: str, parts: int = 16, size: int = 64, rounds: int = 2, keep: int | None = None, settled: float = 0.9) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all vectors, and the codebooks: one row (vec_id, label, code, error) for each vector.

    Vectors that are null or empty, hold null or non-finite components, or differ
    in length from the first one (by vec_id, null last) are left out.  Codebooks start as the parts
    of the first ``size`` vectors; fewer vectors give fewer entries.  ``code`` has two hex digits for each part,
    ``error`` is the squared distance to the entries.  ``keep`` close entries (an
    eighth of all at first) are stored for each part.  Without vectors there are no codebooks.
    """
    if not 0 < size <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = table.filter(x.isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False))).select("vec_id", "label", x.alias("vector"))
    label = table.schema["label"].dataType.simpleString()
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(size)
    start = [r["vector"] for r in first.collect()]
    result = f"vec_id bigint, label {label}, code string, error bigint"
    if not start:
        return table.sparkSession.createDataFrame([], result), None
    length = len(start[0])
    kept = kept.filter(F.size("vector") == length)
    width = -(-length // parts)
    entries = whole([v for v in start if len(v) == length], parts, width).transpose(1, 0, 2)
    books, last, state = Codebooks(entries, (min(keep or max(2, size // 8), entries.shape[1]),) * parts), None, kept
    schema = f"vec_id bigint, label {label}, vector binary, near binary, bounds binary, needed binary"
    for _ in range(rounds):
        state = stored(state.mapInPandas(assigned(books, last, "state"), schema), "vector-state")
        last, books = books, averaged(state, books, settled)
    return stored(state.mapInPandas(assigned(books, last, "codes"), result), "vector-codes"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error of all rows with the same label; rows without one count together."""
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, same([F.col("label")], [F.col("_label")])).drop("_label")
