"""Restart-safe output tables for ``foreachBatch`` sinks.

Spark replays a micro-batch with the same id and the same input after a
failure, so a sink stays exactly-once when each batch writes only to a folder
named by its batch id and overwrites it on replay:

* append logs: ``<path>/batch_id=<n>/``; the log is the union of all batches;
* maintained tables (upserts): a full snapshot per batch at
  ``<path>/version=<n>/``, built from the newest snapshot of an earlier batch;
  readers take the newest complete snapshot (one with a ``_SUCCESS`` marker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeframe.session import exists, list_dir

BATCH = "batch_id"
VERSION = "version"


def write_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Write the rows of a batch, with a folder for each value of the columns ``by``.
    Equal values are brought together first, so that a folder gets few files."""
    if by:
        df = df.hint("rebalance", *by)
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{path}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches of an append log (an empty frame before the first batch)."""
    if not list_dir(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in list_dir(spark, path):
        if name.startswith(f"{VERSION}=") and exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """The newest complete snapshot written by a batch older than ``before``."""
    versions = [v for v in _versions(spark, path) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{VERSION}={versions[-1]}")


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{VERSION}={batch_id}")
