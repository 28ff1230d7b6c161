"""Fingerprints and groups against comparing every pair."""

import re

import numpy as np
from xxhash import xxh64_intdigest

from lathe.llm.simhash import components, near_duplicates, smallest_labels, trie_links

U = 2**64


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check(docs, rows):
    prints = [plain_print(t) for _, t in docs]
    a = np.array(prints, np.uint64)
    left, right = np.nonzero(np.bitwise_count(a[:, None] ^ a[None]) <= 4)
    labels = smallest_labels(np.arange(len(a)), left, right)
    lowest = {}
    for (doc_id, _), group in zip(docs, labels):
        if doc_id is not None:
            lowest[group] = min(doc_id, lowest.get(group, doc_id))
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    expected = sorted(((d, p, lowest.get(g)) for (d, _), p, g in zip(docs, prints, labels)), key=key)
    assert sorted(((r.doc_id, r.fingerprint % U, r.component_id) for r in rows), key=key) == expected


def test_groups_equal_all_pairs(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
        check([tuple(r) for r in docs.collect()], near_duplicates(docs).collect())


def test_odd_rows(odd_docs, no_docs):
    check([(r.doc_id, r.text) for r in odd_docs.collect()], near_duplicates(odd_docs).collect())
    assert near_duplicates(no_docs).count() == 0


def test_trie_finds_chains_and_dense_groups():
    rng = np.random.default_rng(0)
    for flips in range(6):
        rows = [rng.integers(0, 2**64, 200, np.uint64)]
        for _ in range(3):
            change = np.zeros(200, np.uint64)
            for _ in range(flips):
                change |= np.uint64(1) << rng.integers(0, 64 if flips < 4 else 9, 200, np.uint64)
            rows.append(rows[-1] ^ change)
        prints = np.unique(np.concatenate(rows))
        for lead in (0, 12):
            near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
            if lead:
                near &= (prints[:, None] >> np.uint64(64 - lead)) == (prints[None] >> np.uint64(64 - lead))
            start = np.arange(len(prints))
            found = smallest_labels(start.copy(), *trie_links(prints, lead, 4))
            assert (found == smallest_labels(start.copy(), *np.nonzero(near))).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}
