"""The streaming pipelines.

Each pipeline is a ``foreachBatch`` function over a file stream plus a
reader of its current result:

* token counts and station sums are folded per micro-batch into partial
  aggregates stored under the batch id; the current result sums the
  partials, so a batch replayed after a failure replaces its own partial;
  every so many batches the partials are folded into a snapshot so reads
  stay proportional to the keys, not to the number of batches;
* ingestion appends only rows not yet in the clean table, checked against
  the arrival days the batch touches, so a replay appends nothing twice;
* prediction writes each batch's predictions under its batch id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from kestrel import fs
from kestrel.functions import decimal_or_null, is_decimal
from kestrel.operators import ensemble as en
from kestrel.operators import readings as rd
from kestrel.operators import stations as st
from kestrel.operators import vectors as vec
from kestrel.operators import words
from kestrel.sources.tables import READING_COLUMNS, READINGS_SCHEMA
from kestrel.streaming.batches import compact, read_batches, read_totals, run_stream, write_batch


# ------------------------------------------------------------ token counts

WORD_KEYS, WORD_VALUES, WORD_SCHEMA = ["word"], ["n"], "word string, n long"


def stream_word_counts(lines: DataFrame, state_dir: str, once: bool = True,
                       compact_every: int | None = 50):
    """Count tokens of a stream of ``line`` rows into ``state_dir``; every
    ``compact_every`` batches the partial counts are folded into a snapshot."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(words.word_count(batch), f"{state_dir}/partials", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, state_dir, WORD_KEYS, WORD_VALUES, WORD_SCHEMA,
                    batch_id)
    return run_stream(lines.select("line"), handle, f"{state_dir}/checkpoint",
                      "word_counts", once)


def current_word_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    totals = read_totals(spark, state_dir, WORD_KEYS, WORD_VALUES, WORD_SCHEMA)
    if totals is None:
        return spark.createDataFrame([], "word string, n long")
    return totals.select("word", F.col("n").cast("long").alias("n"))


# ------------------------------------------------------------ station means

STATION_KEYS = ["station_id"]
STATION_VALUES = ["sum_tmin", "n_tmin", "sum_tmax", "n_tmax"]
STATION_SCHEMA = "station_id string, sum_tmin double, n_tmin long, sum_tmax double, n_tmax long"


def stream_station_means(readings: DataFrame, state_dir: str, once: bool = True,
                         compact_every: int | None = 50):
    """Fold a stream of raw readings into per-station TMIN/TMAX sums and
    counts.  Late rows count like any other: no watermark drops them."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = st.station_counts_and_sums(rd.select_elements(batch))
        write_batch(sums, f"{state_dir}/partials", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, state_dir, STATION_KEYS, STATION_VALUES,
                    STATION_SCHEMA, batch_id)
    return run_stream(readings, handle, f"{state_dir}/checkpoint", "station_means", once)


def current_station_means(spark: SparkSession, state_dir: str) -> DataFrame:
    totals = read_totals(spark, state_dir, STATION_KEYS, STATION_VALUES, STATION_SCHEMA)
    if totals is None:
        return spark.createDataFrame(
            [], "station_id string, mean_tmin double, mean_tmax double, n_tmin long, n_tmax long")
    return totals.select(
        "station_id",
        F.try_divide("sum_tmin", F.col("n_tmin").cast("double")).alias("mean_tmin"),
        F.try_divide("sum_tmax", F.col("n_tmax").cast("double")).alias("mean_tmax"),
        F.col("n_tmin").cast("long").alias("n_tmin"),
        F.col("n_tmax").cast("long").alias("n_tmax"))


# -------------------------------------------------------- readings ingest

CLEAN_COLUMNS = READING_COLUMNS[:4] + ["value_num"] + READING_COLUMNS[4:]
#: Declared, as a first batch without a valid row leaves no file to take it from.
CLEAN_SCHEMA = StructType([*READINGS_SCHEMA.fields, StructField("value_num", DoubleType()),
                           StructField("received_date", DateType())])


def stream_readings_ingest(readings: DataFrame, state_dir: str, once: bool = True):
    """Load a stream of raw readings into ``state_dir/clean`` (each distinct
    valid row once) and ``state_dir/quarantine`` (unusable rows).

    The clean table is partitioned by arrival day.  A verbatim re-delivery
    carries the arrival time of its first delivery, so checking the batch
    against the days it touches finds every earlier copy without reading the
    whole table.
    """
    clean_path = f"{state_dir}/clean"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            missing = F.col("element").isNull() | F.col("value").isNull()
            ok = ~missing & is_decimal(F.col("value"))
            write_batch(batch.where(~ok).withColumn(
                "reason", F.when(missing, "missing_field").otherwise("bad_value")),
                f"{state_dir}/quarantine", batch_id)
            fresh = (batch.where(ok).dropDuplicates(READING_COLUMNS)
                     .withColumn("received_date", F.to_date("received_at")))
            spark = batch.sparkSession
            if fs.exists(spark, clean_path):
                days = [r[0] for r in fresh.select("received_date").distinct().collect()]
                seen = (spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)
                        .where(F.col("received_date").isin(days)).select(*READING_COLUMNS))
                cond = [F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")) for c in READING_COLUMNS]
                fresh = fresh.alias("b").join(seen.alias("s"), cond, "left_anti")
            (fresh.select(*READING_COLUMNS[:4],
                          decimal_or_null(F.col("value")).alias("value_num"),
                          *READING_COLUMNS[4:], "received_date")
             .write.mode("append").partitionBy("received_date").parquet(clean_path))
        finally:
            batch.unpersist()
    return run_stream(readings, handle, f"{state_dir}/checkpoint", "readings_ingest", once)


def current_clean_readings(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/clean"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], CLEAN_SCHEMA).select(*CLEAN_COLUMNS)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


# -------------------------------------------------------------- prediction

def stream_predictions(lines: DataFrame, models: list, width: int, state_dir: str,
                       once: bool = True):
    """Predict a stream of ``(line_no, line)`` feature lines with the
    ensemble ``models`` (majority vote); unparseable lines are quarantined."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, bad = vec.parse_unlabeled(batch, width)
        predicted = en.member_votes(rows, models).select(
            F.col("row_id").alias("line_no"), en.majority(F.col("votes")).alias("prediction"))
        write_batch(predicted, f"{state_dir}/predictions", batch_id)
        write_batch(bad, f"{state_dir}/quarantine", batch_id)
    return run_stream(lines.select("line_no", "line"), handle, f"{state_dir}/checkpoint",
                      "predictions", once)


def current_predictions(spark: SparkSession, state_dir: str) -> DataFrame:
    path, schema = f"{state_dir}/predictions", "line_no long, prediction int"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_batches(spark, path, schema).select("line_no", "prediction")
