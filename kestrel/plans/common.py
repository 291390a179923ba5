"""Helpers shared by the job plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import ensure_checkpoint_dir, run_dir


def job_dir(spark: SparkSession, job: str) -> str:
    """Fresh output folder for one run of ``job`` in the shared folder."""
    ensure_checkpoint_dir(spark)
    return run_dir(spark, job)


def materialize(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table.

    Later steps and the caller read the written rows instead of re-running
    the plan, and the lineage is cut at a file every executor can reach.
    ``by`` names columns to partition the files by.
    """
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return df.sparkSession.read.parquet(path)
