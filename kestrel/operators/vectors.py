"""Numeric feature lines to feature arrays.

A line is split at commas with trailing empty fields dropped.  The expected
width W is the field count shared by the most non-blank lines (ties go to the
larger count); it is found by one small aggregate and attached to every line
as a scalar subquery, so parsing stays a single distributed pass.  Lines of
another width or with a non-numeric field are returned apart, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import is_decimal, strip_blanks


def fields_of(line: Column) -> Column:
    """Comma-separated fields with trailing empty fields removed
    (``'1.5,2,1,'`` has three fields, ``',,'`` none)."""
    stripped = F.regexp_replace(line, r",+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1))


def _with_width(lines: DataFrame) -> DataFrame:
    parsed = lines.select("line_no", "line", fields_of(F.col("line")).alias("fields"))
    non_blank = parsed.where(strip_blanks(F.col("line")) != "")
    widths = non_blank.groupBy(F.size("fields").alias("width")).agg(
        F.count(F.lit(1)).alias("lines"))
    # A scalar subquery: null when there are no lines.
    width = widths.agg(F.max_by("width", F.struct("lines", "width"))).scalar()
    return parsed.withColumn("width", width)


def _head(fields: Column, width: Column) -> Column:
    """The first ``width - 1`` fields (validity is checked separately, so this
    must not fail on lines of another width)."""
    return F.slice(fields, F.lit(1), F.greatest(width - 1, F.lit(0)))


def _numbers(fields: Column) -> Column:
    return F.transform(fields, lambda x: strip_blanks(x).try_cast("double"))


def _all_numeric(fields: Column) -> Column:
    return F.forall(fields, lambda x: is_decimal(x))


def parse_labeled(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(row_id, features, label)`` for valid lines and ``(line_no, line)``
    for the rest.  The label is the last number, whatever its value."""
    tagged = _with_width(lines)
    ok = F.coalesce((F.size("fields") == F.col("width")) & _all_numeric(F.col("fields")),
                    F.lit(False))
    tagged = tagged.withColumn("ok", ok)
    valid = tagged.where("ok").select(
        F.col("line_no").alias("row_id"),
        _numbers(_head(F.col("fields"), F.col("width"))).alias("features"),
        strip_blanks(F.try_element_at("fields", F.lit(-1))).try_cast("double").alias("label"))
    return valid, tagged.where(~F.col("ok")).select("line_no", "line")


def parse_unlabeled(lines: DataFrame, width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(row_id, features)`` for valid lines and ``(line_no, line)`` for the
    rest.  The last field is a placeholder and is dropped unread.  ``width``
    fixes W (for example from a trained model) instead of deriving it."""
    if width is None:
        tagged = _with_width(lines)
    else:
        tagged = lines.select("line_no", "line", fields_of(F.col("line")).alias("fields"),
                              F.lit(width).alias("width"))
    head = _head(F.col("fields"), F.col("width"))
    ok = F.coalesce((F.size("fields") == F.col("width")) & _all_numeric(head), F.lit(False))
    tagged = tagged.withColumn("ok", ok)
    valid = tagged.where("ok").select(F.col("line_no").alias("row_id"),
                                      _numbers(head).alias("features"))
    return valid, tagged.where(~F.col("ok")).select("line_no", "line")


def feature_distances(old: DataFrame, new: DataFrame, state_dir: str) -> DataFrame:
    """``(feature, n_train, n_new, distance)`` for each position, from 1, that
    both sides have: the largest difference between the shares of rows up to
    any value (two-sample Kolmogorov-Smirnov distance).

    Equal values are counted first.  The counts are dealt out by ranges of
    (feature, value) and summed within each range; what lies below a range
    comes from a table of one row per range, so no task gets a whole feature.
    """
    def values(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(F.posexplode("features").alias("feature", "value"),
                           F.lit(1 - side).alias("old"), F.lit(side).alias("new"))

    (values(old, 0).unionByName(values(new, 1)).groupBy("feature", "value")
     .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
     .repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
     .write.mode("overwrite").parquet(state_dir))
    counts = old.sparkSession.read.parquet(state_dir)
    feature = Window.partitionBy("feature")
    below = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("feature", "part").agg(F.sum("old").alias("o"), F.sum("new").alias("n"))
    ranges = ranges.select(
        "feature", "part", F.sum("o").over(feature).alias("n_train"), F.sum("n").over(feature).alias("n_new"),
        F.coalesce(F.sum("o").over(below), F.lit(0)).alias("old_below"),
        F.coalesce(F.sum("n").over(below), F.lit(0)).alias("new_below")).where("n_train > 0 and n_new > 0")
    upto = Window.partitionBy("feature", "part").orderBy("value")
    gap = F.abs((F.col("old_below") + F.sum("old").over(upto)) / F.col("n_train")
                - (F.col("new_below") + F.sum("new").over(upto)) / F.col("n_new"))
    return (counts.join(ranges, ["feature", "part"])
            .select("feature", "n_train", "n_new", gap.alias("gap"))
            .groupBy((F.col("feature") + 1).alias("feature"), "n_train", "n_new")
            .agg(F.max("gap").alias("distance")))


def truth_labels(lines: DataFrame) -> DataFrame:
    """``(line_no, label)``: the text after the last comma of each line,
    exactly as written (the whole line without a comma, ``''`` after a
    trailing comma)."""
    return lines.select("line_no", F.substring_index("line", ",", -1).alias("label"))


def read_labeled_vectors(spark, *paths: str) -> tuple[DataFrame, DataFrame]:
    """Labeled feature files (any width, label last) as parsed rows and
    quarantined lines; row ids are line positions in input order."""
    from kestrel.sources.text_files import read_numbered_lines
    return parse_labeled(read_numbered_lines(spark, *paths))


def read_unlabeled_vectors(spark, *paths: str,
                           width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Feature files whose last field is a placeholder, as parsed rows and
    quarantined lines."""
    from kestrel.sources.text_files import read_numbered_lines
    return parse_unlabeled(read_numbered_lines(spark, *paths), width)
