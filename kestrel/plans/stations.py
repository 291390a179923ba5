"""Station statistics jobs over the ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import keyed, ordering, readings as rd, stations as st
from kestrel.plans.common import job_dir, materialize
from kestrel.sources import sinks
from kestrel.sources.tables import read_readings


def _temperatures(spark: SparkSession, folder: str) -> DataFrame:
    return rd.select_elements(read_readings(spark, folder))


def readings_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations; unusable rows are written to a quarantine table."""
    out = job_dir(spark, "readings_parse_validate")
    valid, quarantined = rd.validate_readings(read_readings(spark, folder))
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return materialize(valid, f"{out}/observations")


def select_temperature_elements(spark: SparkSession, folder: str) -> DataFrame:
    return _temperatures(spark, folder)


def station_tmax_mean(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_mean(_temperatures(spark, folder), "TMAX")


def station_means(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_means(_temperatures(spark, folder))


def station_year_means(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_year_means(_temperatures(spark, folder))


def station_series(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_series(st.station_year_means(_temperatures(spark, folder)))


def readings_sorted_by_station_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the temperature rows with each station contiguous and year-ordered
    in one file, and return the written rows."""
    out = job_dir(spark, "readings_sorted_by_station_year")
    laid_out = st.sort_within_station(_temperatures(spark, folder))
    laid_out.write.mode("overwrite").parquet(f"{out}/sorted")
    return spark.read.parquet(f"{out}/sorted")


def station_extremes_top(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    means = st.station_mean(_temperatures(spark, folder), "TMAX")
    top = ordering.top_k(means, [F.col("mean_tmax").desc(), F.col("station_id").asc()], k,
                         pos_col="rank")
    return top.select("rank", "station_id", "mean_tmax")


def station_means_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole station-means job: quarantine unusable rows, compute both means
    per station and write ``station<TAB>, min, max`` lines."""
    out = job_dir(spark, "station_means_report")
    valid, quarantined = rd.validate_readings(read_readings(spark, folder))
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    temps = valid.where(F.col("element").isin(*rd.TEMPERATURE_ELEMENTS)).select(
        "station_id", "element", F.col("value_num").alias("value"))
    means = materialize(st.station_means(temps), f"{out}/station_means")
    sinks.write_station_means(means, f"{out}/station_means_text")
    return means


def station_yearly_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole yearly-series job: one ``station<TAB> - [(year, min, max), ]``
    line per station, years ascending."""
    out = job_dir(spark, "station_yearly_series_report")
    valid, quarantined = rd.validate_readings(read_readings(spark, folder))
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    temps = valid.where(F.col("element").isin(*rd.TEMPERATURE_ELEMENTS)).select(
        "station_id", "year", "element", F.col("value_num").alias("value"))
    series = materialize(st.station_series(st.station_year_means(temps)), f"{out}/series")
    sinks.write_station_series(series, f"{out}/series_text")
    return series


def readings_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rd.quality_summary(read_readings(spark, folder))


def readings_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return rd.duplicate_report(read_readings(spark, folder))


def approx_station_tmax_quantiles(spark: SparkSession, folder: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th TMAX percentiles per station.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so a busy station never gathers its rows in one place.  With
    ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    tmax = _temperatures(spark, folder).where(F.col("element") == "TMAX")
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (tmax.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("station_id", "n", F.col("q")[0].alias("tmax_p10"),
                    F.col("q")[1].alias("tmax_p50"), F.col("q")[2].alias("tmax_p90")))


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the station queries return; tests compare against it.

_NUMERIC = r"""regexp_full_match(regexp_replace(coalesce(value, ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                        '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"""
_NUMBER = r"""CAST(regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)"""
_YEAR = r"""CASE WHEN regexp_full_match(substr(obs_date, 1, 4), '[0-9]{4}') THEN CAST(substr(obs_date, 1, 4) AS INTEGER) END"""

TEMPERATURE_ROWS_SQL = f"""
SELECT station_id, {_YEAR} AS year, element, {_NUMBER} AS value
FROM readings
WHERE element IN ('TMIN', 'TMAX') AND {_NUMERIC}
"""

STATION_MEANS_SQL = f"""
SELECT station_id,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM ({TEMPERATURE_ROWS_SQL}) t
GROUP BY station_id
"""

STATION_TMAX_MEAN_SQL = f"""
SELECT station_id, avg(value) AS mean_tmax, count(*)::BIGINT AS n
FROM ({TEMPERATURE_ROWS_SQL}) t
WHERE element = 'TMAX'
GROUP BY station_id
"""

STATION_YEAR_MEANS_SQL = f"""
SELECT station_id, year,
       floor(avg(value) FILTER (WHERE element = 'TMIN') * 100 + 0.5) / 100 AS mean_tmin,
       floor(avg(value) FILTER (WHERE element = 'TMAX') * 100 + 0.5) / 100 AS mean_tmax
FROM ({TEMPERATURE_ROWS_SQL}) t
GROUP BY station_id, year
"""

STATION_SERIES_SQL = f"""
SELECT station_id,
       list({{'year': year, 'mean_tmin': mean_tmin, 'mean_tmax': mean_tmax}} ORDER BY year) AS series
FROM ({STATION_YEAR_MEANS_SQL}) y
GROUP BY station_id
"""

STATION_EXTREMES_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_tmax DESC, station_id) AS INTEGER) AS rank,
       station_id, mean_tmax
FROM ({STATION_TMAX_MEAN_SQL}) m
ORDER BY mean_tmax DESC, station_id
LIMIT 100
"""

READINGS_QUALITY_SUMMARY_SQL = f"""
SELECT source_file,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE element IS NOT NULL AND value IS NOT NULL AND {_NUMERIC})::BIGINT AS n_valid,
       count(*) FILTER (WHERE element IS NULL OR value IS NULL)::BIGINT AS n_missing_field,
       count(*) FILTER (WHERE element IS NOT NULL AND value IS NOT NULL AND NOT {_NUMERIC})::BIGINT AS n_bad_value,
       count(*) FILTER (WHERE element IS NOT NULL AND value IS NOT NULL AND {_NUMERIC}
                        AND q_flag IS NOT NULL)::BIGINT AS n_q_flagged,
       count(*) FILTER (WHERE element IS NOT NULL AND value IS NOT NULL AND {_NUMERIC}
                        AND element IN ('TMIN', 'TMAX'))::BIGINT AS n_temperature
FROM readings
GROUP BY source_file
"""

READINGS_DUPLICATE_REPORT_SQL = """
SELECT source_file, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
       (sum(copies) - count(*))::BIGINT AS n_repeated
FROM (SELECT source_file, count(*) AS copies FROM readings
      GROUP BY ALL_COLUMNS_PLACEHOLDER) d
GROUP BY source_file
""".replace("ALL_COLUMNS_PLACEHOLDER",
            "station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, "
            "source_file, received_at")


def _merge_rounds(spark: SparkSession, folder: str, out: str, keys: tuple[str, ...]) -> None:
    """Merge the readings into the keyed table ``out/table`` one delivery round
    at a time, latest round first, and that round a second time.

    The round of a file is the number in its ``-update-NN`` suffix, 0 for a
    main file.  Each merge only appends a delta to the merge-on-read table
    (see ``kestrel.operators.keyed``).
    """
    valid, _ = rd.validate_readings(read_readings(spark, folder))
    rounds = F.coalesce(F.regexp_extract("source_file", r"-update-([0-9]+)\.[^/]*$", 1)
                        .try_cast("int"), F.lit(0))
    # Validate once; each merge then reads only its round's files.
    (valid.select(*keyed.KEYS, "value_num", "received_at", "source_file",
                  rounds.alias("round"))
     .write.partitionBy("round").parquet(f"{out}/staged"))
    staged = spark.read.parquet(f"{out}/staged")
    numbers = sorted((r["round"] for r in staged.select("round").distinct().collect()),
                     reverse=True)
    for n in numbers + numbers[:1]:
        keyed.merge_latest(staged.where(F.col("round") == n).drop("round"), f"{out}/table", keys=keys)


def readings_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one current value per station, day and element, where later
    deliveries replace earlier ones."""
    out = job_dir(spark, "readings_latest_upsert")
    _merge_rounds(spark, folder, out, keyed.KEYS)
    return keyed.read_keyed(spark, f"{out}/table")


def readings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Keep every value a reading has had, with the time it was current."""
    out = job_dir(spark, "readings_history")
    _merge_rounds(spark, folder, out, keyed.VERSION_KEYS)
    return keyed.read_history(spark, f"{out}/table")


READINGS_LATEST_UPSERT_SQL = f"""
SELECT station_id, obs_date, element,
       arg_max(value_num, (received_at, value_num, source_file)) AS value_num,
       max(received_at) AS received_at,
       arg_max(source_file, (received_at, value_num, source_file)) AS source_file
FROM (SELECT station_id, obs_date, element, {_NUMBER} AS value_num, received_at, source_file
      FROM readings WHERE element IS NOT NULL AND value IS NOT NULL AND {_NUMERIC}) v
GROUP BY station_id, obs_date, element
"""


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which years and elements each station reports, from the usable rows;
    explains NULL means in the station reports."""
    valid, _ = rd.validate_readings(read_readings(spark, folder))
    return rd.station_coverage(valid)


def readings_late_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How late update files relate to the main deliveries: restated keys,
    unchanged and changed values, and new keys."""
    valid, _ = rd.validate_readings(read_readings(spark, folder))
    return rd.late_restatements(valid)


_VALID_ROWS_SQL = f"""
SELECT station_id, obs_date, {_YEAR} AS year, element, {_NUMBER} AS value_num, source_file
FROM readings
WHERE element IS NOT NULL AND value IS NOT NULL AND {_NUMERIC}
"""

STATION_COVERAGE_SQL = f"""
SELECT station_id, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year)::BIGINT AS n_years,
       count(DISTINCT year) FILTER (WHERE element = 'TMIN')::BIGINT AS n_years_tmin,
       count(DISTINCT year) FILTER (WHERE element = 'TMAX')::BIGINT AS n_years_tmax,
       count(*)::BIGINT AS n_readings,
       list_sort(list(DISTINCT element)) AS elements
FROM ({_VALID_ROWS_SQL}) v
GROUP BY station_id
"""

READINGS_LATE_RESTATEMENTS_SQL = f"""
WITH v AS ({_VALID_ROWS_SQL}),
main AS (SELECT * FROM v WHERE NOT regexp_matches(source_file, '-update-[0-9]+')),
late AS (SELECT * FROM v WHERE regexp_matches(source_file, '-update-[0-9]+')),
flagged AS (
  SELECT l.source_file,
         EXISTS (SELECT 1 FROM main m WHERE m.station_id = l.station_id
                 AND m.obs_date = l.obs_date AND m.element = l.element) AS restates,
         EXISTS (SELECT 1 FROM main m WHERE m.station_id = l.station_id
                 AND m.obs_date = l.obs_date AND m.element = l.element
                 AND m.value_num = l.value_num) AS same
  FROM late l)
SELECT source_file, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE restates)::BIGINT AS n_restating,
       count(*) FILTER (WHERE restates AND same)::BIGINT AS n_unchanged,
       count(*) FILTER (WHERE restates AND NOT same)::BIGINT AS n_changed,
       count(*) FILTER (WHERE NOT restates)::BIGINT AS n_new
FROM flagged
GROUP BY source_file
"""

READINGS_PARSE_VALIDATE_SQL = f"""
SELECT station_id, obs_date, {_YEAR} AS year, element, {_NUMBER} AS value_num, q_flag,
       source_file, received_at
FROM readings
WHERE element IS NOT NULL AND value IS NOT NULL AND {_NUMERIC}
"""


def station_year_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each station-year's temperature means stand from the
    station's overall means."""
    return st.station_year_anomalies(_temperatures(spark, folder))


STATION_YEAR_ANOMALIES_SQL = f"""
WITH y AS (
  SELECT station_id, year,
         avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
         avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
  FROM ({TEMPERATURE_ROWS_SQL}) t GROUP BY station_id, year),
s AS (
  SELECT station_id,
         avg(value) FILTER (WHERE element = 'TMIN') AS all_tmin,
         avg(value) FILTER (WHERE element = 'TMAX') AS all_tmax
  FROM ({TEMPERATURE_ROWS_SQL}) t GROUP BY station_id)
SELECT y.station_id, y.year, y.mean_tmin, y.mean_tmax,
       y.mean_tmin - s.all_tmin AS tmin_anomaly, y.mean_tmax - s.all_tmax AS tmax_anomaly
FROM y JOIN s USING (station_id)
"""

READINGS_HISTORY_SQL = f"""
SELECT station_id, obs_date, element, arg_max(value_num, (value_num, source_file)) AS value_num,
       arg_max(source_file, (value_num, source_file)) AS source_file, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY station_id, obs_date, element ORDER BY received_at) AS valid_to
FROM (SELECT station_id, obs_date, element, {_NUMBER} AS value_num, received_at, source_file
      FROM readings WHERE element IS NOT NULL AND value IS NOT NULL AND {_NUMERIC}) v
GROUP BY station_id, obs_date, element, received_at
"""
