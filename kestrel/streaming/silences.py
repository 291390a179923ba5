"""Alarms for stations that stop reporting.

What is kept of a station is its *runs*: stretches of time in which it never
paused for more than ``MOST_DAYS``.  Readings that come late only extend, join or
add runs, so the runs say all that later batches need to know, and there are few
of them however many readings arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel import fs
from kestrel.functions import day_of
from kestrel.operators import readings as rd
from kestrel.operators.climate import MISSING
from kestrel.streaming.batches import run_stream, write_batch

#: Days between two reports that are no silence yet.
MOST_DAYS = 30
_RUNS = "station_id string, first_day date, last_day date, batch_id long"


def reporting_days(readings: DataFrame) -> DataFrame:
    """``(station_id, first_day, last_day)``: the days on which each station has a
    usable reading of any kind, as runs of one day."""
    day = day_of(F.col("obs_date"))
    return (rd.validate_readings(readings)[0].where(F.col("value_num") != MISSING)
            .select("station_id", day.alias("first_day"), day.alias("last_day"))
            .where("first_day is not null").distinct())


def merge_runs(runs: DataFrame) -> DataFrame:
    """Runs of the same station that are at most ``MOST_DAYS`` apart, as one."""
    ordered = Window.partitionBy("station_id").orderBy("first_day", "last_day")
    reached = F.max("last_day").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.date_diff("first_day", reached) > MOST_DAYS)
    return (runs.select("station_id", "first_day", "last_day", starts.cast("int").alias("starts"))
            .withColumn("run", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("station_id", "run").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
            .drop("run"))


def silences(runs: DataFrame) -> DataFrame:
    """``(station_id, last_day, next_day, days)``: the pauses between merged runs, and
    those that last until the latest day on which any station reported."""
    latest = runs.agg(F.max("last_day")).scalar()
    following = F.lead("first_day").over(Window.partitionBy("station_id").orderBy("first_day"))
    return (runs.select("station_id", "last_day", following.alias("next_day"))
            .withColumn("days", F.date_diff(F.coalesce("next_day", latest), "last_day"))
            .where(F.col("days") > MOST_DAYS))


def _turn(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/runs/turn={batch_id % 2}"


def stream_silences(readings: DataFrame, state_dir: str, once: bool = True):
    """Watch a stream of raw readings for stations that fall silent.

    Each batch adds the silences that it brings to light to ``state_dir/alarms``,
    those still going on included.  A silence is named by its station and last day
    and reported once.  The runs after a batch are written beside those before it,
    which stay until the next batch, so a batch that is run again after a stop
    starts from the same runs and replaces its own alarms.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.createDataFrame([], _RUNS)
        if batch_id:
            before = spark.read.schema(_RUNS).parquet(_turn(state_dir, batch_id - 1))
        runs = before.drop("batch_id")
        (merge_runs(runs.union(reporting_days(batch))).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(_turn(state_dir, batch_id)))
        after = spark.read.schema(_RUNS).parquet(_turn(state_dir, batch_id)).drop("batch_id")
        write_batch(silences(after).join(silences(runs).select("station_id", "last_day"), ["station_id", "last_day"],
                                         "left_anti"), f"{state_dir}/alarms", batch_id)
    return run_stream(readings, handle, f"{state_dir}/checkpoint", "silences", once)


def current_silences(spark: SparkSession, state_dir: str) -> DataFrame:
    """All silences as the readings so far show them; late readings may have
    shortened, split or ended some that were reported."""
    written = [p for p in (_turn(state_dir, 0), _turn(state_dir, 1)) if fs.exists(spark, f"{p}/_SUCCESS")]
    runs = spark.createDataFrame([], _RUNS)
    if written:
        runs = spark.read.schema(_RUNS).parquet(*written)
    return silences(runs.where(F.col("batch_id") == runs.agg(F.max("batch_id")).scalar()).drop("batch_id"))
