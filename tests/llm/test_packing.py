"""Token pieces against the tokenizer itself, and packing against its capacities."""

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lathe.llm import jobs
from lathe.llm.packing import Capacities, plan


def check_packed(docs, rows, limit=4096):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), limit)):
            part = ids[start : start + limit]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), key=key) == sorted(expected, key=key)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= limit
    return len(sequences)


def test_packs_every_id_of_every_document(spark, small_dir):
    rows = jobs.packed_sequences(spark, small_dir).collect()
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    n = check_packed(docs, rows)
    assert n <= -(-sum(r.length for r in rows) // 4096) + 1


def test_odd_rows(odd_docs, no_docs):
    rows = jobs.pack_documents(odd_docs).withColumn("ids_crc32", F.crc32("ids")).collect()
    check_packed([(r.doc_id, r.text) for r in odd_docs.collect()], rows)
    assert jobs.pack_documents(no_docs).count() == 0


def test_letters_that_grow_in_lower_case(spark):
    docs = spark.createDataFrame([(1, "Σ İ. ΣΑΣ. İİ, i̇."), (2, "İ.")], "doc_id long, text string")
    check_packed([(r.doc_id, r.text) for r in docs.collect()], jobs.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids")).collect())


def test_plan_keeps_to_every_capacity():
    rng = np.random.default_rng(3)
    lengths, counts = np.arange(1, 101), rng.integers(0, 9, 100)
    for rule in ("norm", "dot"):
        caps = Capacities(100, 4, 6000 + 4000, rule=rule)
        used = defaultdict(lambda: np.zeros(3))
        rows = plan(lengths, counts, caps)
        for length, count in zip(lengths, counts):
            own = rows[rows[:, 0] == length]
            own = own[np.argsort(own[:, 1])]
            ends = np.append(own[1:, 1], count)
            for (_, piece, sequence, offset), end in zip(own, ends):
                for k in range(end - piece):
                    used[sequence + k] += (length, 1, length**2)
        assert sum(u[1] for u in used.values()) == counts.sum()
        assert all((u <= (caps.tokens, caps.documents, caps.attention)).all() for u in used.values())
