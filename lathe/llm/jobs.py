"""Jobs over a folder of tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm import (
    fertility, host_trust, kd_shards, language, learned_index, merkle, mixing, packing, pii, quality_net, secret_scan, simhash, spans, tokens,
    vector_codes,
)
from lathe.llm.common import stored
from lathe.sources.tables import read_table


def vocabulary(name: str) -> str:
    """A file of the folder of public vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 4096 tokens.

    One row per piece, with a checksum of its ids and its place in a sequence.
    """
    pieces = document_pieces(read_table(spark, folder, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), ["doc_id", "piece", "ids_crc32"])


def document_pieces(docs: DataFrame) -> DataFrame:
    pieces = tokens.token_pieces(docs.select("doc_id", "text"), vocabulary("word_bpe_49k.json"))
    return pieces.withColumn("piece", F.col("piece").cast("int"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Token pieces with their ``ids`` (little-endian unsigned 32-bit) and places: all that the sequences are built from."""
    pieces = stored(document_pieces(docs).withColumn("_id", F.monotonically_increasing_id()), "token-pieces")
    # Places are found without the ids, which are by far the largest column and so move only once.
    narrow = pieces.select("_id", "doc_id", "piece", "length", F.crc32("ids").alias("_digest"))
    places = packing.pack(narrow, ["doc_id", "piece", "_digest"]).select("_id", "sequence_id", "offset")
    return pieces.join(places, "_id").drop("_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokenizer fertility and the verdict of the quality rules for every document."""
    judged = fertility.judge(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), vocabulary("piece_bpe_32k.model"))
    return judged.select("doc_id", "quality.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, so that sources meet their weights."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix(docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size")), "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-copies that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    content = language.dictionaries(docs.filter(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language.classify(F.col("text"), content).alias("_found")).select(
        "doc_id", "held_out", "_found.*")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document between 0 and 1, learned from four fifths of the labels; ``held_out`` marks the others."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    net = quality_net.fit(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_net.score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three general kinds, a digest of their spans, and all spans."""
    found = secret_scan.scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    general = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.BASE), F.sha2(spans.written(general), 256).alias("base_sha256"), spans.written(F.col("secrets")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed formats' spans, and all spans."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    fixed = F.concat(*pii.KINDS)
    return found.select("doc_id", *counts, F.sha2(spans.written(fixed), 256).alias("base_sha256"), spans.written(F.concat(fixed, "more")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return learned_index.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rule or by the links of its host."""
    return host_trust.judge(read_table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict")


def row_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the hash tree of its source, tried on a copy that has lost line breaks.

    Documents with an even checksum of their id are copied without line breaks, so
    those that had any must fail.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, folder, "documents").select(*columns)
    lossy = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(lossy, F.translate("text", "\n", "")).otherwise(F.col("text"))
    listed, found = merkle.leaf_digest([F.col(c) for c in columns]), merkle.leaf_digest([*map(F.col, columns[:-1]), copied])
    proved = merkle.verify(docs.select("doc_id", "source", listed.alias("listed"), found.alias("found")), "source", "doc_id", "listed", "found")
    return proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; like sources, languages and lengths lie together."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = kd_shards.shard(sized, "size", 16, ["n_chars"], ["source", "lang"], ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes of 16 bytes, with their error and that of their label."""
    codes, books = vector_codes.encode(read_table(spark, folder, "embeddings"), "embedding")
    digest = F.lit(vector_codes.digest(books) if books else None).cast("string")
    return vector_codes.with_label_error(codes).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
