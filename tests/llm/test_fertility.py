"""Text counts against a plain count in Python, and the verdicts on labelled documents."""

import os
import re
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor

from lathe.llm import jobs
from lathe.llm.fertility import judge

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def check(docs, rows):
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    found = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows), key=key)
    assert found == sorted(((i, *plain_counts(t)) for i, t in docs), key=key)
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept in (True, False) and not (r.base_failed and r.kept)


def test_counts_and_verdicts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = jobs.document_quality(spark, small_dir).collect()
    check([(r.doc_id, r.text) for r in docs.collect()], rows)
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    clean = [r.kept for r in rows if quality.get(r.doc_id) == 1 and not r.base_failed]
    junk = [r.kept for r in rows if quality.get(r.doc_id) == 0]
    assert np.mean(clean) > 0.97 and np.mean(junk) < 0.3


def test_short_clean_texts_are_kept(spark, small_dir):
    folder = f"{small_dir}/../sf0.1"
    rows = jobs.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality"), "doc_id").filter("not base_failed").collect()
    for least, below in ((20, 60), (60, 200), (200, 10**9)):
        clean = [r.kept for r in rows if r.quality == 1 and least <= r.n_words < below]
        assert len(clean) > 100 and np.mean(clean) > 0.995, (least, below)
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.5


def test_odd_rows(odd_docs, no_docs):
    check([(r.doc_id, r.text) for r in odd_docs.collect()], judge(odd_docs, MODEL).select("doc_id", "quality.*").collect())
    assert judge(no_docs, MODEL).count() == 0


def test_tokens_are_those_of_the_words(spark):
    text = "Some plain words, and 漢字 \U0001f40c!"
    q = judge(spark.createDataFrame([(text, "en")], "text string, lang string"), MODEL).first().quality
    model = SentencePieceProcessor(model_file=MODEL)
    ids = [i for w in text.split() for i in model.encode(w)]
    assert q.n_tokens == len(ids) and q.byte_share == np.mean([model.is_byte(i) for i in ids])
    share = np.array(list(Counter(ids).values())) / len(ids)
    assert np.isclose(q.token_entropy, -(share * np.log2(share)).sum())
