"""Mixing sources to target weights by fitting each source's budget as a subset sum.

Documents are counted by source and exact length.  A source that must give more
than it has repeats all its documents; the rest of its budget is filled with
whole documents whose lengths add up to it, chosen on the table of lengths and
counts.  Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.llm.common import WORD, same, stored, with_positions

#: The dynamic programme fits this many last words (or the longest document, if longer).
LAST_WORDS = 1 << 16


def exact_fill(lengths: Sequence[int], counts: Sequence[int], budget: int) -> dict[int, int]:
    """Bounded knapsack: how many of each length add up as near to ``budget`` as can be.

    Of two sums equally near, the lower one counts.  Reachable sums are the set
    bits of one integer; counts are split into powers of two.  It stops as soon
    as the budget itself is reached.
    """
    sums, steps, inside = [1], [], (1 << (2 * budget + 1)) - 1
    for length, count in zip(lengths, counts):
        count = min(count, 2 * budget // length if length else 0)
        size = 1
        while count > 0:
            take = min(size, count)
            reached = (sums[-1] | (sums[-1] << (take * length))) & inside
            if reached != sums[-1]:
                sums.append(reached)
                steps.append((length, take))
            if reached >> budget & 1:
                break
            count -= take
            size *= 2
        if sums[-1] >> budget & 1:
            break
    at, chosen = (sums[-1] & ((1 << (budget + 1)) - 1)).bit_length() - 1, {}
    if above := sums[-1] >> (budget + 1):
        over = (above & -above).bit_length()  # from the budget to the next sum beyond it
        at = budget + over if over < budget - at else at
    for (length, take), before in zip(reversed(steps), reversed(sums[:-1])):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths come as near ``budget`` as can be.

    First every length gives the same share, so the mix keeps the source's
    spread of lengths; single documents follow while they fit; the last words
    are fitted by ``exact_fill``.
    """
    total = int((lengths * counts).sum())
    if not total or budget <= 0:
        return np.zeros(len(lengths), np.int64)
    budget = min(budget, total)
    taken = np.minimum(counts, np.floor(counts * (budget / total)).astype(np.int64))
    left = budget - int((taken * lengths).sum())
    last = max(LAST_WORDS, int(lengths.max()))
    for i in np.argsort(-lengths, kind="stable"):
        if left <= last:
            break
        if lengths[i] and lengths[i] <= left and taken[i] < counts[i]:
            more = min(int(counts[i] - taken[i]), max(1, (left - last) // int(lengths[i])))
            taken[i] += more
            left -= more * int(lengths[i])
    free = np.flatnonzero((counts > taken) & (lengths > 0) & (lengths <= 2 * left))
    free = free[np.argsort(-lengths[free], kind="stable")]
    extra = exact_fill(lengths[free].tolist(), (counts - taken)[free].tolist(), left)
    return taken + np.array([extra.get(int(n), 0) for n in lengths], np.int64)


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order (null last) weigh ``weights``, repeating, and
    divide ``share`` times all words; none gets over ``most`` times its own
    size, and what is cut off is divided among the others by weight.  Sources
    that reach their limit first come first in the running sums; from the first
    one that stays below its limit on, all get the same per unit of weight.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * most)
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    limits = limits.select(
        "*",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))).alias("_left"),
        F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)).alias("_weights"),
    ).withColumn("_level", F.when(F.col("_left") <= F.col("_limit") / F.col("_weight") * F.col("_weights"), F.col("_left") / F.col("_weights")))
    return limits.withColumn("_level", F.first("_level", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, 0))).select(
        "source", "source_size", F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))).alias("target"),
    )


def n_words(text: Column) -> Column:
    """Words of a whole text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(sized: DataFrame, key: str, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` (words, of the row's source) and ``copies`` to rows with ``source`` and ``size``.

    ``copies`` says how often the mix takes the document: at most ``most``
    rounded up, 0 for one left out and for one without words.  The same rows and
    seed give the same mix.  Sources may be null; equal rows are documents of
    their own.
    """
    sized = sized.select(*[c for c in sized.columns if c not in ("source_size", "target", "copies")])
    sized = stored(sized.withColumn("_seeded", F.xxhash64(F.lit(seed), key)), "sizes")
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("count"))
    sources = targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size")), weights, share, most)
    sources = sources.withColumnRenamed("source", "_source")
    table = lengths.join(sources, same([F.col("source")], [F.col("_source")])).drop("_source")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        rounds = int(target // size) if size else 0
        rows["rounds"] = rounds
        rows["extra"] = choose_counts(rows["size"].to_numpy(), rows["count"].to_numpy(), round(target) - rounds * size)
        return rows[["source", "size", "source_size", "target", "rounds", "extra"]].set_axis(
            ["_source", "_size", "source_size", "target", "rounds", "extra"], axis=1)

    # One group is a source's table of lengths, not its documents.
    fitted = table.groupBy("source").applyInPandas(fit, "_source string, _size long, source_size long, target double, rounds long, extra long")
    placed = with_positions(sized, ["source", "size"], ["_seeded", key])
    chosen = placed.join(fitted, same([F.col("source"), F.col("size")], [F.col("_source"), F.col("_size")]))
    copies = F.when(F.col("size") > 0, F.col("rounds") + (F.col("_position") < F.col("extra")).cast("long")).otherwise(0)
    return chosen.select(*[c for c in sized.columns if c != "_seeded"], "source_size", "target", copies.alias("copies"))
