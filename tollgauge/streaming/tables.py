"""Versioned result tables for streaming upserts.

A result table is a folder of versions ``v=N``; version N is the full table after
micro-batch N.  A batch merges its updated keys into the newest earlier version and
overwrites its own version folder, so replaying a batch after a failure rewrites the
same version and never doubles rows.  Readers take the newest version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        return None


def latest_before(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """The newest version older than ``batch_id``.

    Every batch writes its own version, so normally that is ``batch_id - 1``, read
    directly; only when it is missing are all versions listed.
    """
    if batch_id > 0:
        try:
            return spark.read.parquet(f"{table_dir}/v={batch_id - 1}")
        except AnalysisException:
            pass
    all_v = _versions(spark, table_dir)
    if all_v is None:
        return None
    v = all_v.filter(F.col("v") < batch_id).agg(F.max("v")).first()[0]
    if v is None:
        return None
    return spark.read.parquet(f"{table_dir}/v={v}")


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    all_v = _versions(spark, table_dir)
    if all_v is None:
        return None
    v = all_v.agg(F.max("v")).first()[0]
    return None if v is None else spark.read.parquet(f"{table_dir}/v={v}")


def upsert(updates: DataFrame, batch_id: int, table_dir: str, keys: list[str]) -> None:
    """Merge ``updates`` (full values for the changed keys) into the table as version ``batch_id``."""
    spark = updates.sparkSession
    prev = latest_before(spark, table_dir, batch_id)
    merged = updates
    if prev is not None:
        merged = prev.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")
