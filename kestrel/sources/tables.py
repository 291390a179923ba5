"""Fixed schemas and readers for the delivered tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reading with a declared schema keeps jobs independent of schema inference and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

PAGE_DUMP_SCHEMA = T.StructType([
    T.StructField("dump_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

NUMBERED_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SUBMITTED_LABELS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "page_dump": PAGE_DUMP_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "train_rows": NUMBERED_LINES_SCHEMA,
    "unlabeled_rows": NUMBERED_LINES_SCHEMA,
    "submitted_predictions": SUBMITTED_LABELS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def read_page_dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_dump")


def read_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def read_train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "train_rows")


def read_unlabeled_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "unlabeled_rows")


def read_submitted_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submitted_predictions")
