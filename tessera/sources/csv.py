"""CSV readers with schemas stated up front (never inferred, which would cost a scan)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.cover import LABEL, RAW_FEATURES

# Compared record pairs: two ids, four name similarities, five agreement flags, the answer.
PAIR_SCHEMA = T.StructType(
    [T.StructField("id_1", T.LongType()), T.StructField("id_2", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ["cmp_fname_c1", "cmp_fname_c2", "cmp_lname_c1", "cmp_lname_c2"]]
    + [T.StructField(c, T.IntegerType()) for c in ["cmp_sex", "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz"]]
    + [T.StructField("is_match", T.BooleanType())]
)

# Headerless survey lines: 54 integer features then the label, named by position.
COVER_SCHEMA = T.StructType([T.StructField(c, T.IntegerType()) for c in RAW_FEATURES + [LABEL]])


def read_pair_csv(spark: SparkSession, path: str, schema: T.StructType = PAIR_SCHEMA) -> DataFrame:
    """Block files with a header line in each file and ``?`` for missing values.

    All files below ``path`` are read together; folder names never become
    columns.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", "?")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def read_cover_csv(spark: SparkSession, path: str, id_column: str | None = None) -> DataFrame:
    """Headerless survey CSV named by position, empty fields as NULL, the label as double.

    Files whose lines start with a plot's id need a name for it in ``id_column``.
    """
    ids = [T.StructField(id_column, T.LongType())] if id_column else []
    raw = (
        spark.read.schema(T.StructType(ids + COVER_SCHEMA.fields))
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
    return raw.withColumn(LABEL, F.col(LABEL).cast("double"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files below ``path``, one ``value`` row per line."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """All CSV files below ``path`` read as strings with positional names; header lines stay as data.

    Useful for a first look at a delivery before its schema is settled.
    """
    return spark.read.option("header", "false").option("recursiveFileLookup", "true").csv(path)
