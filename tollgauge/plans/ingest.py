"""Ingest jobs: unify both fleets' raw trips, flag ghost trips, and write the clean
trips and the ghost audit log partitioned by fleet and file month.

Both tables come from one pass over the input: a single write partitioned by
``run``, ``trip_set`` (``clean`` or ``ghost``), ``taxi_type`` and ``source_month`` commits
them together. Every run writes a folder of its own, and readers take each fleet-month
from the newest run that has it. A rerun thus replaces a fleet-month as a whole, also when
it no longer has ghost trips; any failed write raises and fails the job.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import ghosts
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.trips import read_all_trips, read_trips

PARTITIONS = ["trip_set", "taxi_type", "source_month"]


def with_trip_set(flagged: DataFrame) -> DataFrame:
    return flagged.withColumn(
        "trip_set", F.when(F.col("is_ghost_trip"), F.lit("ghost")).otherwise(F.lit("clean"))
    )


def write_trip_sets(flagged: DataFrame, out_dir: str, rebalance: bool = True) -> None:
    """Write clean and ghost rows (flags included) under ``out_dir`` in one job.

    ``rebalance`` shuffles rows by partition first, so that each partition gets few files
    however the input splits mix months; Spark divides a hot month among several tasks.
    """
    out = with_trip_set(flagged)
    if rebalance:
        out = sinks.rebalance(out, PARTITIONS)
    out.write.mode("overwrite").partitionBy(*PARTITIONS).parquet(out_dir)


def write_run(flagged: DataFrame, out_dir: str, rebalance: bool = True) -> DataFrame:
    """Write trips as the newest run under ``out_dir`` and return them as written."""
    path = f"{out_dir}/run={time.time_ns() // 1000}"
    write_trip_sets(flagged, path, rebalance)
    return flagged.sparkSession.read.schema(with_trip_set(flagged).schema).parquet(path)


def current_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean and ghost trips, each fleet-month from the newest run that wrote it."""
    written = spark.read.parquet(out_dir)
    newest = written.groupBy("taxi_type", "source_month").agg(F.max("run").alias("run")).alias("n")
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("run", "taxi_type", "source_month")]
    return written.alias("w").join(newest, reduce(Column.__and__, same), "left_semi")


def read_trip_set(spark: SparkSession, out_dir: str, trip_set: str) -> DataFrame:
    """The clean table or the ghost audit log of ``ingest_clean_trips``."""
    return current_trips(spark, out_dir).filter(F.col("trip_set") == trip_set)


def partition_counts(written: DataFrame) -> DataFrame:
    """n_rows, n_clean and n_ghost per fleet and month of written trips.

    Only partition values and row counts are needed, so Parquet footers answer it.
    """
    return written.groupBy("taxi_type", "source_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("trip_set") == "clean").alias("n_clean"),
        F.count_if(F.col("trip_set") == "ghost").alias("n_ghost"),
    )


def ingest_clean_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rebalance: bool = True,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Ingest every trip file of both fleets; returns the per fleet-month split counts."""
    out_dir = out_dir or run_folder(spark, "ingest_clean_trips")
    flagged = ghosts.with_ghost_flags(read_all_trips(spark, data_dir), cfg)
    write_run(flagged, out_dir, rebalance)
    return partition_counts(current_trips(spark, out_dir))


def audit_one_month(
    spark: SparkSession,
    data_dir: str,
    fleet: str = "yellow",
    source_month: str = "2025-01",
    out_dir: str | None = None,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Audit one fleet-month file: write its clean rows and ghost audit log, report counts.

    The file month is pushed into the Parquet scan.
    """
    out_dir = out_dir or run_folder(spark, f"audit_{fleet}_{source_month}")
    trips = read_trips(spark, data_dir, fleet).filter(F.col("source_month") == source_month)
    # The counts need only the written flags. A global aggregate yields one row even for a month without data.
    report = ghosts.rule_counts(write_run(ghosts.with_ghost_flags(trips, cfg), out_dir))
    return report.select(
        F.lit(fleet).alias("taxi_type"), F.lit(source_month).alias("source_month"), *report.columns
    )


AUDIT_ONE_MONTH_SQL = """
WITH t AS (
  SELECT CASE WHEN (CAST(trip_distance AS VARCHAR) = 'nan') THEN NULL ELSE trip_distance END AS d, fare_amount AS fare,
         CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS DOUBLE) / 1e6 AS secs
  FROM yellow_trips WHERE source_month = '2025-01'
), f AS (
  SELECT coalesce(CASE WHEN secs = 0 THEN NULL ELSE d / (secs / 3600.0) END > 65, false) AS imp,
         coalesce(secs < 60 AND fare > 20, false) AS tel, coalesce(d = 0 AND fare > 0, false) AS sta
  FROM t
)
SELECT 'yellow' AS taxi_type, '2025-01' AS source_month, CAST(count(*) AS BIGINT) AS total_trips,
       CAST(count(*) FILTER (WHERE NOT (imp OR tel OR sta)) AS BIGINT) AS clean_trips,
       CAST(count(*) FILTER (WHERE imp OR tel OR sta) AS BIGINT) AS ghost_trips,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE imp OR tel OR sta) / count(*) END AS ghost_pct,
       CAST(count(*) FILTER (WHERE imp) AS BIGINT) AS impossible_physics,
       CAST(count(*) FILTER (WHERE tel) AS BIGINT) AS teleporter,
       CAST(count(*) FILTER (WHERE sta) AS BIGINT) AS stationary
FROM f
"""
