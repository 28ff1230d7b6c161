"""Word vectors learned by tasks that hold runs of words as matrices."""

import numpy as np
from pyspark.sql import functions as F

from lathe.models.skipgram import SkipGram
from lathe.plans.corpus import tokens, word_counts


def test_words_of_the_same_surroundings_get_similar_vectors_however_the_lines_are_stored(spark):
    rng = np.random.default_rng(1)
    # Made-up text: a line holds words of one of two topics, and "rare" stands once.
    lines = [(i, " ".join(f"{'ab'[i % 2]}{n}" for n in rng.integers(0, 10, 40))) for i in range(300)] + [(300, "rare"), (301, ""), (302, None)]
    table = spark.createDataFrame(lines, "line_id long, text string")
    counts = word_counts(table).filter("n >= 5")

    def learned(rows):
        return {r.word: np.array(r.vector) for r in SkipGram(dims=20).fit(rows.select("line_id", tokens().alias("tokens")), counts, 2).collect()}

    found = learned(table)
    assert set(found) == {f"{topic}{n}" for topic in "ab" for n in range(10)}
    unit = {w: v / np.linalg.norm(v) for w, v in found.items()}
    same = [unit[v] @ unit[w] for v in unit for w in unit if v < w and v[0] == w[0]]
    other = [unit[v] @ unit[w] for v in unit for w in unit if v[0] != w[0]]
    assert np.median(same) > np.median(other) + 0.3
    again = learned(table.orderBy(F.col("line_id").desc()).repartition(5))
    assert all(np.allclose(found[w], again[w], atol=1e-4) for w in found)
