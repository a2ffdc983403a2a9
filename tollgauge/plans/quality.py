"""Trip-file validation job and the audit's headline summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import quality as ops
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_zone_lookup_raw
from tollgauge.sources.trips import read_raw_trips, trip_file_glob


def trip_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Validation counts per fleet and file month, written as a Parquet table."""
    known = ops.known_zone_ids(read_zone_lookup_raw(spark, data_dir))
    parts = [
        ops.quality_counts(read_raw_trips(spark, trip_file_glob(data_dir, fleet), fleet), fleet, known, cfg)
        for fleet in ("yellow", "green")
    ]
    report = parts[0].unionByName(parts[1])
    out_dir = out_dir or run_folder(spark, "trip_quality_report")
    return sinks.write_parquet(report, f"{out_dir}/trip_quality_report")


def _quality_sql(table: str, prefix: str) -> str:
    cols = "*"
    return f"""
  SELECT '{'yellow' if prefix == 'tpep' else 'green'}' AS taxi_type, source_month, count(*) AS n_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} i WHERE i.source_month = o.source_month)) AS n_repeated,
         count(*) FILTER (WHERE strftime({prefix}_pickup_datetime, '%Y-%m') <> source_month) AS n_stray,
         count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL
                          OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE Borough NOT IN ('Unknown', 'N/A'))
                          OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE Borough NOT IN ('Unknown', 'N/A'))) AS n_unknown_zone,
         count(*) FILTER (WHERE {prefix}_dropoff_datetime <= {prefix}_pickup_datetime
                          OR {prefix}_dropoff_datetime >= {prefix}_pickup_datetime + INTERVAL 3 HOUR) AS n_bad_duration,
         count(*) FILTER (WHERE fare_amount < 0) AS n_negative_fare,
         count(*) FILTER (WHERE congestion_surcharge IS NULL) AS n_missing_surcharge
  FROM {table} o GROUP BY source_month
"""


TRIP_QUALITY_REPORT_SQL = (
    "SELECT taxi_type, source_month, "
    + ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in
                ["n_rows", "n_repeated", "n_stray", "n_unknown_zone", "n_bad_duration", "n_negative_fare", "n_missing_surcharge"])
    + f" FROM ({_quality_sql('yellow_trips', 'tpep')} UNION ALL {_quality_sql('green_trips', 'lpep')})"
)
