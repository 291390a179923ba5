"""Top-k and first-n selection without ordering whole tables in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 100, pos_col: str = "pos") -> DataFrame:
    """The k first rows under ``order`` with their 1-based position.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition; the position is numbered on those
    k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def nth_smallest(df: DataFrame, key: str, n: int, buckets: int = 1024,
                 exact_below: int = 4096) -> int | None:
    """The n-th smallest value of an integer column with distinct values.

    Counts rows per equal-width bucket of the current range, keeps the bucket
    that holds the n-th row and repeats inside it until few rows remain; then
    takes the remainder with a bounded top-k.  Each step is one aggregate over
    the rows of the range (filters reach the scan); no row is shuffled.
    """
    if n <= 0:
        return None
    stats = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats["n"] < n:
        return None
    lo, hi, rank = int(stats["lo"]), int(stats["hi"]), n
    count = stats["n"]
    while True:
        if count <= exact_below or lo == hi:
            part = df.where((F.col(key) >= lo) & (F.col(key) <= hi))
            rows = part.select(key).orderBy(key).limit(rank).collect()
            return int(rows[-1][0])
        width = (hi - lo) // buckets + 1
        bucket = F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).cast("long")
        counts = (df.where((F.col(key) >= lo) & (F.col(key) <= hi))
                  .groupBy(bucket.alias("b")).count().orderBy("b").collect())
        seen = 0
        for row in counts:
            if seen + row["count"] >= rank:
                rank -= seen
                count = row["count"]
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                break
            seen += row["count"]


def first_n(df: DataFrame, n: int, key: str = "row_id") -> DataFrame:
    """The ``n`` rows with the smallest distinct integer ``key`` (all rows if
    fewer), as a filter on a threshold found by ``nth_smallest``."""
    threshold = nth_smallest(df, key, n)
    if threshold is None:
        return df if n > 0 else df.limit(0)
    return df.where(F.col(key) <= threshold)


def positions(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their 1-based position ``pos`` in ascending ``order``.

    Ranges of the order are sorted in parallel and stored at ``path``; a row's
    position is its place in its range after the lengths of those before.  Rows
    that are equal in ``order`` follow each other in any order.
    """
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("pos", F.monotonically_increasing_id()).write.parquet(path))
    # The id holds the range in its upper bits and the place in the lower 33.
    stored = (rows.sparkSession.read.parquet(path)
              .withColumn("range", F.shiftright("pos", 33)).withColumn("pos", F.col("pos") % (1 << 33)))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stored.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
               .select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return stored.join(offsets, "range").withColumn("pos", F.col("pos") + F.col("offset") + 1).drop("range", "offset")
