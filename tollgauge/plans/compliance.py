"""Toll compliance jobs: how many trips touching the toll area paid the surcharge.

The yearly analyses read the yellow fleet's files of one year (by ``source_month``);
trips are counted as delivered, repeated rows included, and the raw (uncleaned)
trips are used, exactly as the audit defines its figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import compliance as comp
from tollgauge.operators import tollarea
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_toll_area, read_zone_lookup
from tollgauge.sources.trips import read_all_trips, read_trips, yearly_trips


def _yearly_zone_trips(spark: SparkSession, data_dir: str, cfg: AuditConfig) -> DataFrame:
    trips = yearly_trips(spark, data_dir, "yellow", cfg)
    flagged = tollarea.with_toll_flags(trips, read_toll_area(spark, data_dir), cfg)
    return tollarea.zone_trips(flagged)


def zone_trips(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yellow trips of the year that start or end in the toll area."""
    return _yearly_zone_trips(spark, data_dir, cfg).select(
        "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
        "trip_distance", "fare_amount", "tip_amount", "congestion_surcharge", "vendor_id", "source_month",
    )


def leakage_summary(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paid and unpaid toll-area trips with compliance and leakage percentages."""
    return comp.leakage_summary(_yearly_zone_trips(spark, data_dir, cfg))


def missing_surcharge_trips(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Toll-area trips charged no surcharge at all (zero or absent)."""
    return comp.missing_surcharge(_yearly_zone_trips(spark, data_dir, cfg)).select(
        "pickup_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount",
        "congestion_surcharge", "vendor_id", "source_month",
    )


def top_leakage_pickups(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The three pickup zones with the most unpaid toll-area trips."""
    missing = comp.missing_surcharge(_yearly_zone_trips(spark, data_dir, cfg))
    return comp.top_pickups(missing, read_zone_lookup(spark, data_dir), 3, cfg=cfg)


def _saved_pickup_counts(spark: SparkSession, trips: DataFrame) -> DataFrame:
    return sinks.write_parquet(comp.pickup_counts(trips), run_folder(spark, "pickup_counts"))


def leakage_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The leakage record (summary and top three unpaid pickup zones), saved as JSON."""
    counts = _saved_pickup_counts(spark, _yearly_zone_trips(spark, data_dir, cfg))
    record = comp.leakage_record(counts, read_zone_lookup(spark, data_dir), cfg)
    out_dir = out_dir or run_folder(spark, "leakage_audit")
    return sinks.write_json(record, f"{out_dir}/leakage_audit_results")


def classify_trips(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every yellow trip of the year with its class against the toll area."""
    trips = yearly_trips(spark, data_dir, "yellow", cfg)
    flagged = tollarea.with_toll_flags(trips, read_toll_area(spark, data_dir), cfg)
    return tollarea.classify(flagged).select(
        "pickup_datetime", "pickup_location_id", "dropoff_location_id", "congestion_surcharge",
        "source_month", "trip_class",
    )


def _entering_trips(spark: SparkSession, data_dir: str, cfg: AuditConfig) -> DataFrame:
    """Yellow trips of the year that enter the toll area once the toll is in force.

    The start is the toll area's earliest ``effective_from``.  That one value is read
    first so that the pickup-time bound becomes a literal the Parquet scan can use to
    skip row groups.
    """
    toll = read_toll_area(spark, data_dir)
    start = toll.agg(F.min("effective_from")).first()[0]
    trips = yearly_trips(spark, data_dir, "yellow", cfg)
    if start is not None:
        trips = trips.filter(F.col("pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
    flagged = tollarea.classify(tollarea.with_toll_flags(trips, toll, cfg))
    return flagged.filter(F.col("trip_class") == "entering")


def entering_leakage(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compliance of trips entering the toll area once the toll is in force, with
    their top three unpaid pickup zones."""
    counts = _saved_pickup_counts(spark, _entering_trips(spark, data_dir, cfg))
    return comp.entering_record(counts, read_zone_lookup(spark, data_dir), cfg)


def entering_compliance_by_hour(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compliance of trips entering the toll area once the toll is in force, per
    pickup hour of day: does paying depend on the time of day?"""
    entering = _entering_trips(spark, data_dir, cfg).withColumn("hour", F.hour("pickup_datetime").cast("int"))
    return comp.compliance_by(entering, "hour").select(
        "hour", F.col("zone_trips").alias("entering_trips"), "paid_trips", "missing_trips", "compliance_rate"
    )


def compliance_by_month(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compliance of toll-area trips per fleet and file month (all files)."""
    trips = read_all_trips(spark, data_dir)
    zt = tollarea.zone_trips(tollarea.with_toll_flags(trips, read_toll_area(spark, data_dir), cfg))
    return comp.compliance_by(zt, "taxi_type", "source_month")


def vendor_compliance(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compliance of toll-area trips per meter vendor (NULL vendors together)."""
    zt = _yearly_zone_trips(spark, data_dir, cfg)
    return comp.compliance_by(zt, "vendor_id").select("vendor_id", "zone_trips", "paid_trips", "compliance_rate")


def trip_class_monthly(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips and paid trips per file month and toll-area class (all yellow files)."""
    trips = read_trips(spark, data_dir, "yellow")
    classified = tollarea.classify(tollarea.with_toll_flags(trips, read_toll_area(spark, data_dir), cfg))
    return comp.class_counts(classified)


def surcharge_by_trip_class(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Surcharge compliance per fleet, file month and class of the trips that touch the toll area."""
    trips = tollarea.with_toll_flags(read_all_trips(spark, data_dir), read_toll_area(spark, data_dir), cfg)
    touching = tollarea.classify(trips).filter(F.col("trip_class") != "external")
    return comp.compliance_by(touching, "taxi_type", "source_month", "trip_class").withColumnsRenamed(
        {"zone_trips": "n_trips", "paid_trips": "n_paid", "missing_trips": "n_missing"})


# DuckDB statements over the raw tables (registered as views under their own names)
# that state what the jobs above return; the test-suite compares both.

ZONE_TRIPS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       CASE WHEN (CAST(trip_distance AS VARCHAR) = 'nan') THEN NULL ELSE trip_distance END AS trip_distance,
       CASE WHEN (CAST(fare_amount AS VARCHAR) = 'nan') THEN NULL ELSE fare_amount END AS fare_amount,
       CASE WHEN (CAST(tip_amount AS VARCHAR) = 'nan') THEN NULL ELSE tip_amount END AS tip_amount,
       CASE WHEN (CAST(congestion_surcharge AS VARCHAR) = 'nan') THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
       VendorID AS vendor_id, source_month
FROM yellow_trips
WHERE source_month LIKE '2025%'
  AND (PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area))
"""

LEAKAGE_SUMMARY_SQL = """
WITH z AS (
  SELECT congestion_surcharge AS s FROM yellow_trips
  WHERE source_month LIKE '2025%'
    AND (PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area))
), a AS (SELECT count(*) AS t, count(*) FILTER (WHERE s > 0) AS p FROM z)
SELECT CAST(t AS BIGINT) AS total_congestion_trips, CAST(p AS BIGINT) AS trips_with_surcharge,
       CAST(t - p AS BIGINT) AS trips_missing_surcharge,
       CASE WHEN t = 0 THEN 0.0 ELSE 100.0 * p / t END AS compliance_rate,
       100.0 - CASE WHEN t = 0 THEN 0.0 ELSE 100.0 * p / t END AS leakage_rate
FROM a
"""

MISSING_SURCHARGE_TRIPS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id,
       CASE WHEN (CAST(fare_amount AS VARCHAR) = 'nan') THEN NULL ELSE fare_amount END AS fare_amount,
       CASE WHEN (CAST(congestion_surcharge AS VARCHAR) = 'nan') THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
       VendorID AS vendor_id, source_month
FROM yellow_trips
WHERE source_month LIKE '2025%'
  AND (PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area))
  AND (congestion_surcharge = 0 OR congestion_surcharge IS NULL OR (CAST(congestion_surcharge AS VARCHAR) = 'nan'))
"""

TOP_LEAKAGE_PICKUPS_SQL = """
WITH m AS (
  SELECT PULocationID AS location_id, count(*) AS missing_count FROM yellow_trips
  WHERE source_month LIKE '2025%'
    AND (PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area))
    AND (congestion_surcharge = 0 OR congestion_surcharge IS NULL OR (CAST(congestion_surcharge AS VARCHAR) = 'nan'))
    AND PULocationID IS NOT NULL
  GROUP BY PULocationID
), r AS (
  SELECT *, row_number() OVER (ORDER BY missing_count DESC, location_id) AS rank FROM m
)
SELECT CAST(rank AS INT) AS rank, CAST(r.location_id AS INT) AS location_id,
       CASE WHEN z.Zone IS NULL OR z.Zone = 'N/A' THEN 'Unknown' ELSE z.Zone END AS zone,
       CAST(missing_count AS BIGINT) AS missing_count
FROM r LEFT JOIN taxi_zones z ON z.LocationID = r.location_id
WHERE rank <= 3
"""

CLASSIFY_TRIPS_SQL = """
WITH t AS (
  SELECT *, PULocationID IN (SELECT location_id FROM toll_area) AS pu_in,
            DOLocationID IN (SELECT location_id FROM toll_area) AS do_in
  FROM yellow_trips WHERE source_month LIKE '2025%'
)
SELECT tpep_pickup_datetime AS pickup_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id,
       CASE WHEN (CAST(congestion_surcharge AS VARCHAR) = 'nan') THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
       source_month,
       CASE WHEN coalesce(pu_in, false) AND coalesce(do_in, false) THEN 'internal'
            WHEN coalesce(do_in, false) THEN 'entering'
            WHEN coalesce(pu_in, false) THEN 'exiting' ELSE 'external' END AS trip_class
FROM t
"""

COMPLIANCE_BY_MONTH_SQL = """
WITH t AS (
  SELECT 'yellow' AS taxi_type, source_month, PULocationID AS pu, DOLocationID AS dol, congestion_surcharge AS s FROM yellow_trips
  UNION ALL
  SELECT 'green', source_month, PULocationID, DOLocationID, congestion_surcharge FROM green_trips
), z AS (
  SELECT * FROM t WHERE pu IN (SELECT location_id FROM toll_area) OR dol IN (SELECT location_id FROM toll_area)
)
SELECT taxi_type, source_month, CAST(count(*) AS BIGINT) AS zone_trips,
       CAST(count(*) FILTER (WHERE s > 0) AS BIGINT) AS paid_trips,
       CAST(count(*) - count(*) FILTER (WHERE s > 0) AS BIGINT) AS missing_trips,
       100.0 * count(*) FILTER (WHERE s > 0) / count(*) AS compliance_rate
FROM z GROUP BY taxi_type, source_month
"""

VENDOR_COMPLIANCE_SQL = """
SELECT VendorID AS vendor_id, CAST(count(*) AS BIGINT) AS zone_trips,
       CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS paid_trips,
       100.0 * count(*) FILTER (WHERE congestion_surcharge > 0) / count(*) AS compliance_rate
FROM yellow_trips
WHERE source_month LIKE '2025%'
  AND (PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area))
GROUP BY VendorID
"""

ENTERING_COMPLIANCE_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS hour, CAST(count(*) AS BIGINT) AS entering_trips,
       CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS paid_trips,
       CAST(count(*) - count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS missing_trips,
       100.0 * count(*) FILTER (WHERE congestion_surcharge > 0) / count(*) AS compliance_rate
FROM yellow_trips
WHERE source_month LIKE '2025%' AND tpep_pickup_datetime >= (SELECT min(effective_from) FROM toll_area)
  AND DOLocationID IN (SELECT location_id FROM toll_area)
  AND (PULocationID IS NULL OR PULocationID NOT IN (SELECT location_id FROM toll_area))
GROUP BY 1
"""

TRIP_CLASS_MONTHLY_SQL = """
WITH t AS (
  SELECT source_month, congestion_surcharge AS s,
         coalesce(PULocationID IN (SELECT location_id FROM toll_area), false) AS pu_in,
         coalesce(DOLocationID IN (SELECT location_id FROM toll_area), false) AS do_in
  FROM yellow_trips
)
SELECT source_month,
       CASE WHEN pu_in AND do_in THEN 'internal' WHEN do_in THEN 'entering'
            WHEN pu_in THEN 'exiting' ELSE 'external' END AS trip_class,
       CAST(count(*) AS BIGINT) AS n_trips, CAST(count(*) FILTER (WHERE s > 0) AS BIGINT) AS n_paid
FROM t GROUP BY 1, 2
"""

SURCHARGE_BY_TRIP_CLASS_SQL = """
WITH t AS (
  SELECT 'yellow' AS taxi_type, source_month, PULocationID AS pu, DOLocationID AS dol, congestion_surcharge AS s FROM yellow_trips
  UNION ALL
  SELECT 'green', source_month, PULocationID, DOLocationID, congestion_surcharge FROM green_trips
), c AS (
  SELECT taxi_type, source_month, s > 0 AND NOT isnan(s) AS paid,
         coalesce(pu IN (SELECT location_id FROM toll_area), false) AS p, coalesce(dol IN (SELECT location_id FROM toll_area), false) AS d
  FROM t
)
SELECT taxi_type, source_month, CASE WHEN p AND d THEN 'internal' WHEN d THEN 'entering' ELSE 'exiting' END AS trip_class,
       CAST(count(*) AS BIGINT) AS n_trips, CAST(count(*) FILTER (WHERE paid) AS BIGINT) AS n_paid,
       CAST(count(*) - count(*) FILTER (WHERE paid) AS BIGINT) AS n_missing, 100.0 * count(*) FILTER (WHERE paid) / count(*) AS compliance_rate
FROM c WHERE p OR d GROUP BY ALL
"""
