"""Streaming jobs over the delivered tables.

Each job streams a table with an ``availableNow`` trigger into a fresh
state folder and returns the current result once the data available now is
consumed.  To keep a job running, call the ``kestrel.streaming.jobs``
functions with ``once=False`` and a state folder of your own; restarting
with the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.climate import _DAY
from kestrel.plans.common import job_dir
from kestrel.plans.learning import saved_ensemble
from kestrel.plans.stations import _NUMBER, _NUMERIC, TEMPERATURE_ROWS_SQL
from kestrel.plans.words import WORD_COUNT_SQL
from kestrel.streaming import jobs, silences
from kestrel.streaming.sources import table_stream

#: Files that one micro-batch reads at most.
FILES_PER_BATCH = 100


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    state = job_dir(spark, "streaming_word_count")
    jobs.stream_word_counts(table_stream(spark, folder, "corpus_lines", FILES_PER_BATCH), state)
    return jobs.current_word_counts(spark, state)


def streaming_station_means(spark: SparkSession, folder: str) -> DataFrame:
    state = job_dir(spark, "streaming_station_means")
    jobs.stream_station_means(table_stream(spark, folder, "readings", FILES_PER_BATCH), state)
    return jobs.current_station_means(spark, state)


def streaming_readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    state = job_dir(spark, "streaming_readings_ingest")
    jobs.stream_readings_ingest(table_stream(spark, folder, "readings", FILES_PER_BATCH), state)
    return jobs.current_clean_readings(spark, state)


def streaming_prediction(spark: SparkSession, folder: str,
                         models_dir: str | None = None) -> DataFrame:
    models, manifest = saved_ensemble(spark, folder, models_dir=models_dir)
    state = job_dir(spark, "streaming_prediction")
    jobs.stream_predictions(table_stream(spark, folder, "unlabeled_rows", FILES_PER_BATCH), models,
                            manifest["n_features"], state)
    return jobs.current_predictions(spark, state)


def silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm for stations that stop reporting for more than 30 days."""
    state = job_dir(spark, "silent_stations")
    silences.stream_silences(table_stream(spark, folder, "readings", FILES_PER_BATCH), state)
    return silences.current_silences(spark, state)


# Reference SQL (DuckDB dialect): the final results equal these batch queries.

STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL

STREAMING_STATION_MEANS_SQL = f"""
SELECT station_id,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax,
       count(*) FILTER (WHERE element = 'TMIN')::BIGINT AS n_tmin,
       count(*) FILTER (WHERE element = 'TMAX')::BIGINT AS n_tmax
FROM ({TEMPERATURE_ROWS_SQL}) t
GROUP BY station_id
"""

STREAMING_READINGS_INGEST_SQL = f"""
SELECT DISTINCT station_id, obs_date, element, value, {_NUMBER} AS value_num,
       m_flag, q_flag, s_flag, obs_time, source_file, received_at
FROM readings
WHERE element IS NOT NULL AND value IS NOT NULL AND {_NUMERIC}
"""

SILENT_STATIONS_SQL = f"""
WITH days AS (
  SELECT DISTINCT station_id, CAST({_DAY} AS DATE) AS day FROM readings
  WHERE element IS NOT NULL AND value IS NOT NULL AND {_NUMERIC} AND {_NUMBER} <> -9999),
pauses AS (
  SELECT station_id, day AS last_day, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS next_day,
         (SELECT max(day) FROM days WHERE year(day) >= 1) AS latest
  FROM days WHERE year(day) >= 1)
SELECT station_id, last_day, next_day, CAST(coalesce(next_day, latest) - last_day AS INTEGER) AS days
FROM pauses WHERE coalesce(next_day, latest) - last_day > 30
"""
