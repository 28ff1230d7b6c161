"""Targets against filling by hand, and the words taken against the targets."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from lathe.llm import jobs
from lathe.llm.mixing import choose_counts, exact_fill, mix, n_words


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        free -= full
    return target


def check(rows, source):
    sizes, taken, given, lengths = defaultdict(int), defaultdict(int), {}, defaultdict(list)
    for r in rows:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        given[s] = r.target
        lengths[s].append(r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    expected = plain_targets(sizes)
    for s in sizes:
        assert np.isclose(given[s], expected[s])
        rounds = given[s] // sizes[s]
        sums = 1  # bit n is set if some documents have n words together
        for n in lengths[s] if rounds < 2 else ():
            sums |= sums << n
        near = min(abs(i + rounds * sizes[s] - given[s]) for i in range(sums.bit_length()) if sums >> i & 1)
        assert abs(taken[s] - given[s]) <= near + 1, s
    assert {(source[r.doc_id], r.source_size) for r in rows} == set(sizes.items())


def test_sources_meet_their_targets(spark, small_dir):
    rows = jobs.mixed_sources(spark, small_dir).collect()
    check(rows, {r.doc_id: r.source for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()})
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.mixed_sources(spark, small_dir).collect()))


def test_odd_rows(odd_docs, no_docs):
    sized = lambda docs: docs.select("doc_id", "source", "position", n_words(F.col("text")).alias("size"))
    rows = mix(sized(odd_docs), "doc_id").collect()
    assert len(rows) == odd_docs.count() and all(r.copies == 0 for r in rows if not r["size"])
    assert mix(sized(no_docs), "doc_id").count() == 0


def test_fill_reaches_every_sum_that_can_be_reached():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths, counts = rng.choice(np.arange(2, 40), 5, False), rng.integers(1, 4, 5)
        sums = {0}
        for n, c in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * n for s in sums for k in range(c + 1)}
        budget = int(rng.integers(1, 200))
        best = min(sums, key=lambda s: (abs(s - budget), s))
        chosen = exact_fill(lengths.tolist(), counts.tolist(), budget)
        assert sum(n * k for n, k in chosen.items()) == best
        assert all(k <= counts[list(lengths).index(n)] for n, k in chosen.items())


def test_budgets_beyond_the_last_fit_are_met_exactly():
    lengths, counts = np.array([1, 3, 700, 90_000]), np.array([5, 1000, 4000, 60])
    taken = choose_counts(lengths, counts, 3_000_001)
    assert (taken * lengths).sum() == 3_000_001 and (taken <= counts).all()
