"""Validation and quality reporting for daily station readings.

A reading is usable when its element and value are present and the value,
ignoring surrounding blanks, is a decimal number.  Unusable rows are never
dropped silently: ``validate_readings`` returns them with a reason so a job
can write them to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import decimal_or_null, is_decimal, year_of
from kestrel.sources.tables import READING_COLUMNS

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")


def _problem(df: DataFrame):
    missing = F.col("element").isNull() | F.col("value").isNull()
    return (F.when(missing, F.lit("missing_field"))
            .when(~is_decimal(F.col("value")), F.lit("bad_value")))


def validate_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into typed observations and quarantined rows.

    Observations keep every element as written, with ``value_num`` the number
    and ``year`` the integer of the first four characters of ``obs_date``.
    Quarantined rows keep the original columns plus ``reason``
    (``missing_field`` or ``bad_value``).  The two outputs partition the input.
    """
    tagged = readings.withColumn("reason", _problem(readings))
    valid = tagged.where(F.col("reason").isNull()).select(
        "station_id", "obs_date", year_of(F.col("obs_date")).alias("year"), "element",
        decimal_or_null(F.col("value")).alias("value_num"),
        "q_flag", "source_file", "received_at")
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
    return valid, quarantined


def select_elements(readings: DataFrame, elements=TEMPERATURE_ELEMENTS,
                    ignore_case: bool = False) -> DataFrame:
    """Rows of the wanted elements with a numeric value, projected to
    ``(station_id, year, element, value)``.

    Matching is exact (case and spaces matter); with ``ignore_case`` the
    element is compared after upper-casing, surrounding spaces still matter.
    The element test comes first so Parquet can skip row groups by it.
    """
    wanted = [e.upper() for e in elements] if ignore_case else list(elements)
    element = F.upper(F.col("element")) if ignore_case else F.col("element")
    return (readings.where(element.isin(wanted))
            .where(is_decimal(F.col("value")))
            .select("station_id", year_of(F.col("obs_date")).alias("year"), "element",
                    decimal_or_null(F.col("value")).alias("value")))


def quality_summary(readings: DataFrame) -> DataFrame:
    """Per delivered file: all rows, usable rows, rows missing a field, rows
    with a bad value, usable rows with a quality flag and usable temperature
    rows.  One aggregation; partial counts are combined before the shuffle."""
    missing = F.col("element").isNull() | F.col("value").isNull()
    bad = ~missing & ~is_decimal(F.col("value"))
    valid = ~missing & ~bad
    return (readings.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(missing).alias("n_missing_field"),
        F.count_if(bad).alias("n_bad_value"),
        F.count_if(valid & F.col("q_flag").isNotNull()).alias("n_q_flagged"),
        F.count_if(valid & F.col("element").isin(*TEMPERATURE_ELEMENTS)).alias("n_temperature"),
    ))


def duplicate_report(readings: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows (equal in all columns, nulls
    equal) and the repeats between them.  Grouping on every column treats
    nulls as equal; the per-row-group counts shrink before the second shuffle.

    Most rows are distinct, so they are dealt out before they are counted: a
    task that counted those of its input first would have to hold them all."""
    per_row = (readings.repartition(*READING_COLUMNS).groupBy(*READING_COLUMNS)
               .agg(F.count(F.lit(1)).alias("copies")))
    return (per_row.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"))
        .select("source_file", "n_rows", "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")))


def latest_per_key(observations: DataFrame,
                   keys=("station_id", "obs_date", "element")) -> DataFrame:
    """One row per key: the latest ``received_at``, then the largest
    ``value_num``.  A max over a struct is a plain aggregate, so a hot key is
    reduced map-side instead of landing whole in one task."""
    best = F.max(F.struct("received_at", "value_num", "source_file")).alias("best")
    return (observations.groupBy(*keys).agg(best)
            .select(*keys, *[f"best.{c}" for c in ("value_num", "received_at", "source_file") if c not in keys]))


def station_coverage(observations: DataFrame) -> DataFrame:
    """Per station: first and last year, years reported, years with TMIN
    and with TMAX, usable readings, and the element spellings seen.

    ``observations`` are typed rows (``station_id, year, element``).  Rows
    are first counted per (station, year, element), so the per-station step
    sees at most years x elements rows however busy the station is.
    """
    cells = observations.groupBy("station_id", "year", "element").agg(
        F.count(F.lit(1)).alias("n"))
    return cells.groupBy("station_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").alias("n_years"),
        F.count_distinct(F.when(F.col("element") == "TMIN", F.col("year"))).alias("n_years_tmin"),
        F.count_distinct(F.when(F.col("element") == "TMAX", F.col("year"))).alias("n_years_tmax"),
        F.sum("n").alias("n_readings"),
        F.sort_array(F.collect_set("element")).alias("elements"))


UPDATE_SUFFIX = r"-update-[0-9]+"


def late_restatements(observations: DataFrame) -> DataFrame:
    """Per update file: its usable rows, how many restate a (station, day,
    element) present in the main files, how many of those repeat one of the
    main values and how many change it, and how many are new keys.

    Main files are those whose name has no ``-update-NN`` part.  Late rows
    are a small share of the table, so the main rows are first cut down to
    the keys that late rows touch (a semi-join whose small side adaptive
    execution can broadcast); only those are de-duplicated and joined back.
    """
    keys = ["station_id", "obs_date", "element"]
    is_late = F.col("source_file").rlike(UPDATE_SUFFIX)
    late = observations.where(is_late).select(*keys, "value_num", "source_file")
    touched = observations.where(~is_late).join(late.select(*keys).distinct(), keys, "left_semi")
    main_keys = touched.select(*keys).distinct().withColumn("restates", F.lit(True))
    main_values = (touched.select(*keys, "value_num").distinct()
                   .withColumn("same_value", F.lit(True)))
    flagged = (late.join(main_keys, keys, "left")
               .join(main_values, keys + ["value_num"], "left"))
    restates = F.coalesce(F.col("restates"), F.lit(False))
    same = F.coalesce(F.col("same_value"), F.lit(False))
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(restates).alias("n_restating"),
        F.count_if(restates & same).alias("n_unchanged"),
        F.count_if(restates & ~same).alias("n_changed"),
        F.count_if(~restates).alias("n_new"))
