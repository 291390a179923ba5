"""Stream sources over delivered tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from kestrel import fs
from kestrel.sources.tables import SCHEMAS, table_path


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Files arriving under ``path`` (a folder) or the single file ``path``,
    read with a fixed schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not fs.is_dir(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream with the table's schema."""
    return file_stream(spark, table_path(folder, name), SCHEMAS[name], max_files_per_trigger)
