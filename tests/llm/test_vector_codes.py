"""Codes and codebooks against plain assignment and averaging over all entries."""

import hashlib

import numpy as np
import pytest

from lathe.llm import jobs, vector_codes


def plain_codes(rows, parts, size, rounds):
    """rows: (vec_id, vector, label).  Returns {(vec_id, code, error, label_error, digest)} in order."""
    good = sorted((r for r in rows if r[1] is not None and len(r[1]) and all(v is not None and np.isfinite(v) for v in r[1])), key=lambda r: (r[0], r[1]))
    x = np.floor(np.array([r[1] for r in good], float) * 256).astype(int).reshape(len(good), parts, -1)
    books = x[:size].copy()

    def nearest():
        distances = ((x[:, None] - books[None]) ** 2).sum(-1)
        return distances.argmin(1), distances.min(1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for entry in range(len(books)):
                members = x[codes[:, p] == entry, p]
                if len(members):
                    books[entry, p] = members.sum(0) // len(members)
    codes, errors = nearest()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    totals = {}
    for row, error in zip(good, errors.sum(1)):
        totals[row[2]] = totals.get(row[2], 0) + int(error)
    return sorted((r[0], "".join(f"{c:02x}" for c in code), int(error), totals[r[2]], digest) for r, code, error in zip(good, codes, errors.sum(1)))


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_embeddings_match_plain_fitting(spark, table, request):
    folder = request.getfixturevalue(table)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(map(tuple, jobs.compressed_vectors(spark, folder).collect())) == plain_codes(rows, 16, 64, 2)


@pytest.mark.parametrize("keep,rounds", [(2, 6), (5, 4), (12, 1)])
def test_bounds_never_change_the_result(spark, keep, rounds):
    """Coarse values give many ties; small clusters move far at first and then hardly at all."""
    rng = np.random.default_rng(keep)
    centres = rng.integers(-3, 4, (9, 6))
    rows = [(i, [float(v) / 64 for v in centres[i % 9] + rng.integers(-1, 2, 6)], i % 3 or None) for i in range(700)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int")
    codes, books = vector_codes.encode(table, "vector", parts=3, size=12, rounds=rounds, keep=keep)
    got = [(*r[:4], vector_codes.digest(books)) for r in vector_codes.with_label_error(codes).select("vec_id", "code", "error", "label_error").collect()]
    assert sorted(got) == plain_codes(rows, 3, 12, rounds)


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.5], "a"), (1, [0.5, -0.5], "a"), (2, None, "a"), (3, [], None), (4, [None, 1.0], None), (5, [float("nan"), 1.0], "b"), (6, [float("inf"), 1.0], "b"),
            (7, [1.0, 2.0, 3.0], "b"), (None, [1e300, 0.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, label string")
    codes, _ = vector_codes.encode(table, "vector", parts=1, size=2)
    assert sorted((str(r.vec_id), r.label) for r in codes.collect()) == [("1", "a"), ("1", "a"), ("None", None)]
    none, books = vector_codes.encode(table.limit(0), "vector")
    assert books is None and vector_codes.with_label_error(none).count() == 0
