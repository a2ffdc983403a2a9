"""Store the clean trips for readers who want one pickup zone or one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import clustering as ops
from tollgauge.operators import ghosts
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.trips import read_all_trips


def clustered_trip_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write both fleets' clean trips as one table, ``clean_trips``, clustered by pickup zone and date.

    Returns for each zone and date how many trips match and how many rows a filter on it reads.
    """
    out_dir = out_dir or run_folder(spark, "clustered_trip_store")
    clean = ghosts.clean_trips(ghosts.with_ghost_flags(read_all_trips(spark, data_dir), cfg))
    counts = sinks.write_parquet(ops.filter_counts(clean), f"{out_dir}/filter_counts")
    n_trips = counts.filter("kind = 'zone'").agg(F.sum("n_trips")).first()[0] or 0
    files = max(ops.FEWEST_FILES, -(-n_trips // ops.TRIPS_PER_FILE))
    stored = sinks.write_parquet(ops.along_curve(clean, counts, files, cfg), f"{out_dir}/clean_trips")
    return ops.rows_read(stored, counts)
