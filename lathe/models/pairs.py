"""Learn whether two token sequences belong together.

Each sequence becomes the mean of its words' vectors and its length.  The products
and distances of the two, part by part, go to a logistic model.  Every token of a
sequence counts, and scoring is a narrow projection.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.session import materialize

LEFT, RIGHT = "left", "right"


def pooled(mean: Column, tokens: Column) -> Column:
    """The mean of the word vectors at length one, then the logarithm of the number of tokens."""
    x = vector_to_array(mean)
    size = F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v))
    return F.concat(F.transform(x, lambda v: F.when(size > 0, v / size).otherwise(0.0)), F.array(F.log1p(F.size(tokens).cast("double"))))


def joined(a: Column, b: Column) -> Column:
    """Products and absolute differences of two embeddings, part by part."""
    return array_to_vector(F.concat(F.zip_with(a, b, lambda x, y: x * y), F.zip_with(a, b, lambda x, y: F.abs(x - y))))


@dataclass
class PairModel:
    """Scores pairs with array columns ``left`` and ``right``."""

    words: Word2VecModel
    head: PipelineModel

    def features(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``_joined``; other columns are kept in ``_row``."""
        rows = pairs.select(F.struct("*").alias("_row"), *[F.coalesce(F.col(side), F.array().cast("array<string>")).alias(f"_{side}") for side in (LEFT, RIGHT)])
        for side in (LEFT, RIGHT):
            rows = self.words.setInputCol(f"_{side}").setOutputCol("_mean").transform(rows).withColumn(f"_{side}", pooled(F.col("_mean"), F.col(f"_{side}"))).drop("_mean")
        return rows.select("_row", joined(F.col(f"_{LEFT}"), F.col(f"_{RIGHT}")).alias("_joined"))

    def score(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` plus ``score``: higher when the sequences more likely belong together.

        Null and empty sequences have a zero vector; unknown words count for the length only.
        """
        scored = self.head.transform(self.features(pairs))
        return scored.select(*[F.col("_row").getField(c).alias(c) for c in pairs.columns if c != "score"], vector_to_array("probability")[1].alias("score"))

    def save(self, path: str) -> None:
        self.words.write().overwrite().save(os.path.join(path, "words"))
        self.head.write().overwrite().save(os.path.join(path, "head"))

    @classmethod
    def load(cls, path: str) -> PairModel:
        return cls(Word2VecModel.load(os.path.join(path, "words")), PipelineModel.load(os.path.join(path, "head")))


def fit_pair_model(pairs: DataFrame, label: str = "label", size: int = 32, min_count: int = 5, epochs: int = 3, penalty: float = 0.01, seed: int = 42,
                   partition_tokens: int = 4_000_000) -> PairModel:
    """Train on pairs with ``left``, ``right`` and a 0/1 ``label``.

    Word vectors are learned from the pairs' own text, each ``left`` once; words
    with fewer than ``min_count`` occurrences have none.  They are trained in parts
    of about ``partition_tokens`` tokens, whose models are averaged.
    """
    pairs = materialize(pairs)
    text = pairs.filter(F.col(label) == 1).select(F.concat(LEFT, RIGHT).alias("tokens"))
    parts = (text.agg(F.sum(F.size("tokens"))).first()[0] or 0) // partition_tokens + 1
    words = Word2Vec(vectorSize=size, minCount=min_count, maxIter=epochs, seed=seed, stepSize=0.05, inputCol="tokens", numPartitions=int(parts)).fit(text)
    model = PairModel(words, None)
    rows = materialize(model.features(pairs).select(F.col("_row").getField(label).cast("double").alias("_label"), "_joined"))
    head = Pipeline(stages=[
        StandardScaler(inputCol="_joined", outputCol="_scaled", withMean=True),
        LogisticRegression(featuresCol="_scaled", labelCol="_label", regParam=penalty, standardization=False),
    ])
    model.head = head.fit(rows)
    return model
