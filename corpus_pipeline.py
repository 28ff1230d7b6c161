"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm import fertility, jobs, mixing, secret_scan, simhash, spans
from lathe.llm.common import stored
from lathe.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows = docs.select(F.struct("*").alias("_row"), "text", "lang")
    return fertility.judge(rows, jobs.vocabulary("piece_bpe_32k.model")).filter("quality.kept").select("_row.*")


def with_row(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart that share a doc_id; only wholly equal rows share it."""
    return docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.xxhash64(*docs.columns).alias("all")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: that with the smallest doc_id (a null one last)."""
    rows = with_row(docs)
    kept = simhash.near_duplicates(rows, key="_row").select(F.col("component_id").alias("_row")).distinct()
    return rows.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by its kind."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"), "text")
    clean = secret_scan.scan(rows).select("_row", spans.redacted(F.col("text"), F.col("secrets")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so that sources meet their weights."""
    rows = with_row(docs)
    mixed = mixing.mix(rows.select("_row", "source", mixing.n_words(F.col("text")).alias("size")), "_row")
    # Equal rows stand in for each other, so their copies are added up.
    copies = mixed.filter("copies > 0").groupBy("_row").agg(F.sum("copies").cast("int").alias("_copies"))
    taken = rows.dropDuplicates(["_row"]).join(copies, "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their ids and their places in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_copies),
    ("secret scans", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each one's rows are written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
