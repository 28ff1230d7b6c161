"""Hash trees and proofs against a plain build on lists."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lathe.llm import jobs, merkle


def plain_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return plain_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """Root of a list of hashes and, for each, its siblings (before, after) level by level."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            start = at - at % 3
            ways[leaf].append((nodes[start:at], nodes[at + 1 : start + 3]))
            places[leaf] = at // 3
        nodes = [plain_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def plain_proofs(rows):
    """{(source, doc_id): the expected result} of rows (source, doc_id, leaf, found)."""
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0), r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = {source: plain_tree([r[2] for r in members]) for source, members in groups.items()}
    root, upper = plain_tree([subroot for subroot, _ in trees.values()])
    expected = []
    for (source, members), top in zip(groups.items(), upper):
        subroot, ways = trees[source]
        for (_, doc_id, leaf, found), way in zip(members, ways):
            folded, siblings = found, []
            for before, after in way + top:
                folded = plain_hash(*before, folded, *after)
                siblings += before + after
            expected.append((doc_id, leaf, subroot, root, plain_hash(*siblings), folded, folded == root))
    return expected


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_documents_match_a_plain_tree(spark, table, request):
    folder = request.getfixturevalue(table)
    rows = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        text = r.text.replace("\n", "") if r.text is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0 else r.text
        rows.append((r.source, r.doc_id, plain_leaf([r.doc_id, r.source, r.lang, r.n_chars, r.text]), plain_leaf([r.doc_id, r.source, r.lang, r.n_chars, text])))
    got = jobs.row_proofs(spark, folder).collect()
    assert in_order(got) == in_order(plain_proofs(rows))
    assert {r.verified for r in got} == {True, False}


@pytest.mark.parametrize("sizes", [[1], [3, 1], [2200, 1, 4, 730], [1] * 800])
def test_trees_of_every_height(spark, sizes):
    rows = [(None if g == 0 else f"é{g}", i if i % 50 else None, plain_hash(str((g, i // 2))), plain_hash(str((g, i // 2 + i % 5)))) for g, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, found string").withColumn("group_no", F.lit("x"))
    got = merkle.verify(table, "source", "doc_id", "leaf", "found").drop("source").collect()
    assert in_order(got) == in_order(plain_proofs(rows))


def test_odd_rows(odd_docs, no_docs):
    def proofs(docs):
        return merkle.verify(docs.withColumn("leaf", merkle.leaf_digest([F.col("doc_id"), F.col("text")])), "source", "doc_id", "leaf", "leaf")

    rows = proofs(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.verified for r in rows)
    assert proofs(no_docs).count() == 0
