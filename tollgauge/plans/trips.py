"""Trip reading jobs: the raw files of one fleet and year, the unified schema, and
both fleets combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.sources.trips import (
    clean_nan, read_all_trips, read_raw_trips, standardize, trip_file_glob,
)


def scan_trips(spark: SparkSession, data_dir: str, year: str = "2025", fleet: str = "yellow") -> DataFrame:
    """Raw trip rows of one fleet's files of ``year`` (by file month), NaN as NULL."""
    return clean_nan(read_raw_trips(spark, trip_file_glob(data_dir, fleet), fleet, year))


def standardize_trips(spark: SparkSession, data_dir: str, fleet: str = "green") -> DataFrame:
    """One fleet's raw trips mapped onto the unified trip schema."""
    return standardize(read_raw_trips(spark, trip_file_glob(data_dir, fleet), fleet), fleet)


def union_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fleets' trips in the unified schema."""
    return read_all_trips(spark, data_dir)


_CLEAN = "CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE {c} END AS {c}"

SCAN_TRIPS_SQL = "SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, " + ", ".join(
    _CLEAN.format(c=c) if c not in ("store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type") else c
    for c in ["passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
              "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "total_amount", "congestion_surcharge", "Airport_fee"]
) + ", source_month FROM yellow_trips WHERE source_month LIKE '2025%'"


def _unified_sql(table: str, prefix: str, fleet: str) -> str:
    money = ", ".join(_CLEAN.format(c=c) for c in
                      ["trip_distance", "fare_amount", "total_amount", "tip_amount", "congestion_surcharge"])
    return (
        f"SELECT {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime, "
        f"PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, {money}, "
        f"VendorID AS vendor_id, '{fleet}' AS taxi_type, source_month FROM {table}"
    )


STANDARDIZE_TRIPS_SQL = _unified_sql("green_trips", "lpep", "green")

UNION_FLEETS_SQL = _unified_sql("yellow_trips", "tpep", "yellow") + " UNION ALL " + _unified_sql("green_trips", "lpep", "green")
