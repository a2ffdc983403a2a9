"""Keep the year's figures current from stored month summaries, so that old trips are never read again."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import month_summaries as ops
from tollgauge.operators import tollarea
from tollgauge.runtime import run_folder
from tollgauge.sources.dimensions import read_toll_area
from tollgauge.sources.trips import read_trips


def store_months(summaries: DataFrame, store: str) -> None:
    """Add summaries as the newest run; they replace those of the same months."""
    summaries.write.parquet(f"{store}/run={time.time_ns() // 1000}")


def stored_months(spark: SparkSession, store: str) -> DataFrame:
    """The newest summary of each month."""
    newest = Window.partitionBy("source_month").orderBy(F.desc("run"))
    runs = spark.read.parquet(store).withColumn("age", F.row_number().over(newest))
    return runs.filter("age = 1").drop("age", "run")


def year_to_date_figures(
    spark: SparkSession, data_dir: str, store: str | None = None, months: list[str] | None = None,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add ``months`` (``YYYY-MM``, by default all that have files) to the store; returns all figures.

    Trips of other months are not read. A month given again replaces its summary. Without a
    ``store`` to go on with, a new one is made.
    """
    store = store or run_folder(spark, "month_summaries")
    trips = read_trips(spark, data_dir, "yellow")
    if months is not None:
        trips = trips.filter(F.col("source_month").isin(months))
    flagged = tollarea.with_toll_flags(trips, read_toll_area(spark, data_dir), cfg)
    store_months(ops.month_summaries(flagged, cfg), store)
    return ops.year_to_date(stored_months(spark, store))
