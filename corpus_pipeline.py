"""From raw documents to token ids: each stage works on what the one before it kept.

    run(spark, "/data/tables").write.parquet("/data/encoded")

reads ``documents`` and the tables that the stages need (``labels``,
``benchmark``) from the folder.  Every stage is written as Parquet below
``spark.checkpoint.dir`` and read again, so a lost executor costs one stage at
most.  All stages but the last return the columns of ``documents`` and the key
that the first one gives every row, so ids may be missing or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import contaminated_documents
from tessera.llm.line_dedup import drop_duplicate_lines
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.pieces import encode_documents
from tessera.llm.quality import quality_verdicts
from tessera.llm.queries import piece_model
from tessera.session import run_folder
from tessera.sources.tables import read_table


# Marks the column that numbers the rows in the order of their ids, those without an id first.
KEY_MARK = {"row_key": True}


def _key(docs: DataFrame) -> str:
    """The column that tells rows apart: the one that the first stage added, or else ``doc_id``."""
    return next((f.name for f in docs.schema.fields if f.metadata == KEY_MARK), "doc_id")


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have."""
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents with a key for every row; it is stored because it would differ if it were computed again."""
    out, key = run_folder(spark, "corpus-rows"), F.monotonically_increasing_id().alias(_free_name(docs, "row_key"), metadata=KEY_MARK)
    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select("*", key).write.parquet(out)
    return spark.read.parquet(out)


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with their row's key as ``doc_id``."""
    return docs.select(F.col(_key(docs)).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows whose key is not the ``doc_id`` of a row in ``dropped``."""
    key = _key(docs)
    return docs.join(dropped.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row a key, and drop documents that fail the quality rules, as null and empty texts do."""
    docs = _with_row_keys(spark, docs)
    key = _key(docs)
    verdicts = quality_verdicts(docs, read_table(spark, folder, "labels"), key=key)
    return _without(docs, verdicts.where("NOT kept").select(F.col(key).alias("doc_id")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand earlier in the corpus out of the texts, and count the characters that are left; null texts stay null."""
    key, own_id = _key(docs), _free_name(docs, "own_id")
    if key == "doc_id":
        cut = drop_duplicate_lines(docs)
    else:
        cut = drop_duplicate_lines(docs.withColumnsRenamed({"doc_id": own_id, key: "doc_id"}))
        cut = cut.withColumn("doc_id", F.col("doc_id").alias("doc_id", metadata=KEY_MARK)).withColumnsRenamed({"doc_id": key, own_id: "doc_id"})
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; texts without a word make one group."""
    return _without(docs, near_duplicate_groups(_by_row(docs)).where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    return _without(docs, contaminated_documents(_by_row(docs), read_table(spark, folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts that are left; null texts have no tokens."""
    return encode_documents(docs.drop(key) if (key := _key(docs)) != "doc_id" else docs, piece_model())


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded documents."""
    docs, out = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
