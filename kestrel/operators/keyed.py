"""Keyed tables of readings, kept up to date by merging batches.

The table holds one row per (station, day, element): the reading received
last, and among readings received at the same instant the largest value.
That choice is associative, commutative and idempotent, so the table is the
same whatever the order of the batches and however often one is applied.

With the arrival time as part of the key, the table keeps every value a reading
has had: a history, from which any past state can be read.

A table is stored merge-on-read: a base table plus deltas, one per merged batch, each holding the batch's winner per
key.  A merge writes only its delta, so its cost follows the batch and not
the table; reading folds base and deltas with the same choice.  Once
``max_deltas`` deltas have piled up, the next merge compacts them into a new
base.  A numbered manifest names the live base and deltas; a merge or a
compaction becomes visible only when its manifest is written.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel import fs
from kestrel.operators.readings import latest_per_key

KEYS = ("station_id", "obs_date", "element")
VERSION_KEYS = (*KEYS, "received_at")
COLUMNS = (*KEYS, "value_num", "received_at", "source_file")
SCHEMA = ("station_id string, obs_date string, element string, value_num double, "
          "received_at timestamp, source_file string")


def _manifests(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(n[1:-5]) for n in fs.list_names(spark, f"{table}/manifests")
                  if n.startswith("v") and n.endswith(".json"))


def _current(spark: SparkSession, table: str) -> tuple[int, dict]:
    versions = _manifests(spark, table)
    if not versions:
        return 0, {"base": None, "deltas": []}
    v = versions[-1]
    return v, json.loads(fs.read_text_file(spark, f"{table}/manifests/v{v:08d}.json"))


def _publish(spark: SparkSession, table: str, version: int, manifest: dict) -> None:
    fs.write_text_file(spark, f"{table}/manifests/v{version:08d}.json", json.dumps(manifest))


def _fold(spark: SparkSession, table: str, manifest: dict, keys: tuple[str, ...]) -> DataFrame | None:
    parts = ([f"{table}/{manifest['base']}"] if manifest["base"] else []) + \
        [f"{table}/{d}" for d in manifest["deltas"]]
    if not parts:
        return None
    rows = spark.read.schema(SCHEMA).parquet(*parts)
    if not manifest["deltas"]:
        return rows
    return latest_per_key(rows, keys).select(*COLUMNS)


def merge_latest(observations: DataFrame, table: str, max_deltas: int = 8,
                 keys: tuple[str, ...] = KEYS) -> None:
    """Merge typed observations (``station_id, obs_date, element, value_num,
    received_at, source_file``) into the keyed table at ``table``, which must
    always be used with the same ``keys``."""
    spark = observations.sparkSession
    version, manifest = _current(spark, table)
    delta = f"delta-{uuid.uuid4().hex}"
    latest_per_key(observations, keys).select(*COLUMNS).write.parquet(f"{table}/{delta}")
    manifest = {"base": manifest["base"], "deltas": manifest["deltas"] + [delta]}
    if len(manifest["deltas"]) > max_deltas:
        manifest = _compact(spark, table, manifest, keys)
    _publish(spark, table, version + 1, manifest)


def _compact(spark: SparkSession, table: str, manifest: dict, keys: tuple[str, ...]) -> dict:
    base = f"base-{uuid.uuid4().hex}"
    _fold(spark, table, manifest, keys).write.parquet(f"{table}/{base}")
    return {"base": base, "deltas": []}


def compact(spark: SparkSession, table: str, keys: tuple[str, ...] = KEYS) -> None:
    """Fold all deltas into a new base now."""
    version, manifest = _current(spark, table)
    if manifest["deltas"]:
        _publish(spark, table, version + 1, _compact(spark, table, manifest, keys))


def read_keyed(spark: SparkSession, table: str, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The current table: one row per key."""
    _, manifest = _current(spark, table)
    folded = _fold(spark, table, manifest, keys)
    if folded is None:
        return spark.createDataFrame([], SCHEMA)
    return folded


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version of each reading in a table merged with ``VERSION_KEYS``:
    ``(station_id, obs_date, element, value_num, source_file, valid_from, valid_to)``.
    ``valid_to`` is null while a version is the current one."""
    later = Window.partitionBy(*KEYS).orderBy("received_at")
    return read_keyed(spark, table, VERSION_KEYS).select(
        *KEYS, "value_num", "source_file", F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(later).alias("valid_to"))


def as_of(history: DataFrame, instant) -> DataFrame:
    """The rows of a history that were current at ``instant``."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
