"""Near-duplicates by SimHash fingerprints, linked with a self-join of binary tries.

Two fingerprints that differ in at most ``d`` of 64 bits agree wholly on one of
``d + 1`` blocks of bits.  So each fingerprint goes into ``d + 1`` tries, each
with another block first; in each, no error is allowed on that block and ``d``
on the rest.  The block decides the task, which walks its subtries in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lathe.llm.common import stored

BITS = 64
#: Node pairs that a task expands together; more wait on its stack.
AT_ONCE = 200_000


def fingerprint(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """The SimHash of a whole text as a long.

    Words are lower-cased in A-Z.  Shingles of ``shingle`` words, repeats
    included, are hashed with XXH64; a bit is set if it is set in over half the
    hashes.  A text with fewer words is one shingle; null or no words give 0.
    """

    @arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh64_intdigest

        shifts = np.arange(BITS, dtype=np.uint64)
        for batch in batches:
            prints = np.zeros(len(batch), np.uint64)
            for at, value in enumerate(batch):
                words = (value.as_py() or "").encode("utf-8", "replace").lower().split()
                if not words:
                    continue
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                starts = np.concatenate([[0], ends[: max(0, len(words) - shingle)]]).tolist()
                ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
                hashes = np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends)), np.uint64, len(starts))
                ones = np.zeros(BITS, np.int64)
                for i in range(0, len(hashes), 65_536):
                    part = hashes[i : i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
                    ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                prints[at] = ((2 * ones > len(hashes)).astype(np.uint64) << shifts).sum(dtype=np.uint64)
            yield pa.array(prints.view(np.int64))

    return of_texts(text)


def bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values).astype(np.int64)


def smallest_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the linked ones: each node gets the smallest node it can reach."""
    while len(left):
        low, high = np.minimum(labels[left], labels[right]), np.maximum(labels[left], labels[right])
        open_ = low < high
        if not open_.any():
            break
        left, right = left[open_], right[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def trie_links(prints: np.ndarray, lead: int, errors: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among sorted, distinct fingerprints that share their ``lead`` top bits.

    A node of the binary trie is a range of the sorted fingerprints with a
    common prefix.  Pairs of nodes are walked down together with the number of
    bits in which their prefixes differ; a pair beyond ``errors`` is dropped
    with all below it, and so is a pair whose members are linked already, which
    keeps dense groups from being compared member by member.
    """
    n, labels = len(prints), np.arange(len(prints))
    if n < 2:
        return labels[:0], labels[:0]
    # First allow few errors: what they link need not be looked at again.
    for allowed in sorted({min(1, errors), min(2, errors), errors}):
        block = prints >> np.uint64(BITS - lead) if lead else np.zeros(n, np.uint64)
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        last = np.append(first[1:], n)
        many = last - first > 1
        stack = [(lead, *(x[many] for x in (first, last, first, last)), np.zeros(int(many.sum()), np.int64))]
        while stack:
            depth, a, b, c, d, diff = stack.pop()
            if len(a) > AT_ONCE:
                half = len(a) // 2
                stack += [(depth, *(x[half:] for x in (a, b, c, d, diff))), (depth, *(x[:half] for x in (a, b, c, d, diff)))]
                continue
            single = (b - a == 1) & (d - c == 1)
            if single.any():  # two leaves: the rest of their bits at once
                left, right = a[single], c[single]
                near = (left != right) & (bit_count(prints[left] ^ prints[right]) <= allowed)
                labels = smallest_labels(labels, left[near], right[near])
                a, b, c, d, diff = (x[~single] for x in (a, b, c, d, diff))
            if not len(a):
                continue
            # Changes of label up to each place: none inside a range means that it is linked throughout.
            changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
            linked = (labels[a] == labels[c]) & (changes[b - 1] == changes[a]) & (changes[d - 1] == changes[c])
            a, b, c, d, diff = (x[~linked] for x in (a, b, c, d, diff))
            if not len(a):
                continue
            bit = np.uint64(BITS - 1 - depth)
            ones = np.concatenate([[0], np.cumsum((prints >> bit) & np.uint64(1), dtype=np.int64)])
            ab, cd = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])  # where the bit turns from 0 to 1
            own = (a == c) & (b == d)
            parts = [(a, ab, c, cd, diff, True), (ab, b, cd, d, diff, True), (a, ab, cd, d, diff + 1, True), (ab, b, c, cd, diff + 1, ~own)]
            below = []
            for p, q, r, s, wrong, wanted in parts:
                go = (q > p) & (s > r) & (wrong <= allowed) & wanted & ~((p == r) & (q == s) & (q - p == 1))
                below.append([x[go] for x in (p, q, r, s, wrong)])
            stack.append((depth + 1, *(np.concatenate(x) for x in zip(*below))))
    linked = np.flatnonzero(labels != np.arange(n))
    return linked, labels[linked]


def near_links(prints: DataFrame, errors: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``errors`` bits of each other, directly or in steps.

    ``prints`` has distinct, non-null longs in ``fingerprint``.  There are fewer
    links than fingerprints in each trie, however many lie close together.
    """
    width = BITS // (errors + 1)
    value = F.col("fingerprint")

    def rotated(by: int) -> Column:
        return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value

    tries = F.explode(F.array(*[F.struct(F.lit(i * width).alias("turn"), rotated(i * width).alias("bits")) for i in range(errors + 1)]))
    copies = prints.select(tries.alias("t")).select("t.turn", "t.bits", F.shiftrightunsigned("t.bits", BITS - width).alias("block"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            turns = rows["turn"].to_numpy()
            found = []
            for turn in np.unique(turns):
                bits = np.sort(rows["bits"].to_numpy()[turns == turn].view(np.uint64))
                for_bits = trie_links(bits, width, errors)
                back = [np.bitwise_or(x >> np.uint64(turn), x << np.uint64(BITS - turn)) if turn else x for x in (bits[i] for i in for_bits)]
                found.append(np.stack(back).view(np.int64))
            both = np.concatenate(found, axis=1)
            return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

        # Rows come sorted by trie and block; whole blocks are handed on as soon as enough have come.
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            turn, block = table["turn"].to_numpy(), table["block"].to_numpy()
            whole = int(np.flatnonzero((turn != turn[-1]) | (block != block[-1]))[-1:].sum() + 1) if turn[0] != turn[-1] or block[0] != block[-1] else 0
            if whole:
                yield links(table.slice(0, whole))
            held = table.slice(whole).to_batches()
            rows = len(table) - whole
        if rows:
            yield links(pa.Table.from_batches(held))

    return copies.repartition("turn", "block").sortWithinPartitions("turn", "block").mapInArrow(walk, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach, for all but the smallest nodes themselves.

    Every round points each node's neighbours to the smallest node around it,
    first the larger ones, then the smaller ones.  The links end as stars, after
    about as many rounds as the logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b"), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        links = stored(
            small.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b"))).distinct(),
            "links",
        )
        # Equal sums over two rounds: no link has changed.
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, errors: int = 4) -> DataFrame:
    """One row per row of ``docs``: its key, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest key among the texts that can be reached
    over links of at most ``errors`` differing bits.  Texts without words share
    the fingerprint 0.  Equal keys keep their rows; null keys are passed over
    in the minimum.
    """
    prints = stored(docs.select(key, fingerprint(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("_least")), "groups")
    joined = groups.join(components(near_links(groups.select("fingerprint"), errors)), F.col("fingerprint") == F.col("node"), "left")
    joined = joined.select("fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_group"))
    lowest = joined.groupBy("_group").agg(F.min("_least").alias("component_id"))
    return prints.join(joined.join(lowest, "_group").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")
