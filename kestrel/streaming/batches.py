"""Idempotent micro-batch output and the runner shared by the streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id=<id>`` of the table at ``path``,
    replacing whatever an earlier attempt of the same batch wrote."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               name: str, once: bool = True):
    """Start ``stream`` with ``handle`` as its ``foreachBatch`` function and
    ``checkpoint`` as its checkpoint folder.  With ``once`` all data
    available now is processed (possibly in several batches) and the call
    returns when done; otherwise the started query is returned."""
    writer = (stream.writeStream.queryName(name).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _snapshots(spark, state_dir: str) -> list[int]:
    from kestrel import fs
    marks = []
    for name in fs.list_names(spark, f"{state_dir}/snapshots"):
        if name.startswith("upto=") and fs.exists(
                spark, f"{state_dir}/snapshots/{name}/_SUCCESS"):
            marks.append(int(name[len("upto="):]))
    return sorted(marks)


def read_batches(spark, path: str, schema: str):
    """Rows written by ``write_batch``.  The schema is declared, as batches
    without rows leave no file to take it from."""
    return spark.read.schema(f"{schema}, {BATCH_COL} long").parquet(path)


def read_totals(spark, state_dir: str, keys: list[str], values: list[str], schema: str):
    """Running totals: the newest complete snapshot plus the partials of the
    batches after it, summed per key.  None when nothing was written."""
    from kestrel import fs
    marks = _snapshots(spark, state_dir)
    parts = []
    if marks:
        parts.append(spark.read.schema(schema).parquet(f"{state_dir}/snapshots/upto={marks[-1]}")
                     .select(*keys, *values))
    if fs.exists(spark, f"{state_dir}/partials"):
        later = read_batches(spark, f"{state_dir}/partials", schema)
        if marks:
            later = later.where(F.col(BATCH_COL) > marks[-1])
        parts.append(later.select(*keys, *values))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def compact(spark, state_dir: str, keys: list[str], values: list[str], schema: str,
            upto: int) -> None:
    """Fold every partial up to batch ``upto`` into a snapshot.  Snapshots
    are written beside the partials; readers switch to one once it is
    complete, so nothing is deleted and a repeated compaction is skipped."""
    from kestrel import fs
    marks = _snapshots(spark, state_dir)
    last = marks[-1] if marks else -1
    if last >= upto or not fs.exists(spark, f"{state_dir}/partials"):
        return
    rows = (read_batches(spark, f"{state_dir}/partials", schema)
            .where((F.col(BATCH_COL) > last) & (F.col(BATCH_COL) <= upto))
            .select(*keys, *values))
    if marks:
        rows = rows.unionByName(
            spark.read.schema(schema).parquet(f"{state_dir}/snapshots/upto={last}").select(*keys, *values))
    (rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
     .write.mode("overwrite").parquet(f"{state_dir}/snapshots/upto={upto}"))
