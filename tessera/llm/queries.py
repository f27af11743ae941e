"""The corpus operators over whole tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.clustering import cluster_vectors
from tessera.llm.decontamination import contaminated_documents
from tessera.llm.language import predict_languages
from tessera.llm.licenses import license_notices
from tessera.llm.line_dedup import duplicate_lines
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.pieces import encode_documents
from tessera.llm.pretokens import read_model
from tessera.llm.quality import quality_verdicts
from tessera.llm.sharding import balanced_shards
from tessera.llm.suffix_dedup import drop_repeated_passages
from tessera.llm.token_counts import token_counts
from tessera.llm.toxicity import toxicity_scores
from tessera.llm.vector_codes import compress_vectors
from tessera.sources.tables import read_table

SHARDS = 40
# Bytes that a document takes in a shard besides its text.
RECORD_BYTES = 16


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), piece_model())


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the documents that stand earlier in the corpus, whole or with a few words changed."""
    return duplicate_lines(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    return predict_languages(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with their places."""
    return license_notices(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality verdict for every document."""
    return quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it is linked with."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the passage's place and score."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return token_counts(read_table(spark, folder, "documents"), piece_model())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learnt from labels of those that are not held out."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of nearly equal bytes; documents with equal texts lie side by side."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("copies"),
    )
    placed = balanced_shards(sizes, "size", ["copies", "doc_id"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    cut = drop_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, with its distance."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codebook numbers, with the error that the code makes."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
