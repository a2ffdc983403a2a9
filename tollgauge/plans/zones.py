"""Zone jobs: the lookup, toll-area and borough lists, labels, counts, and drop-offs
per zone (the border effect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import zones as ops
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_toll_area, read_zone_lookup, read_zone_lookup_raw
from tollgauge.sources.trips import read_all_trips, yearly_trips


def scan_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zone_lookup(spark, data_dir)


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.congestion_zones(read_zone_lookup(spark, data_dir), read_toll_area(spark, data_dir))


def borough_zones(spark: SparkSession, data_dir: str, borough: str = "Central") -> DataFrame:
    return ops.borough_zones(read_zone_lookup(spark, data_dir), borough)


def zone_labels(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labels for every id in the lookup or in either fleet's pickups and drop-offs."""
    lookup = read_zone_lookup(spark, data_dir)
    trips = read_all_trips(spark, data_dir)
    ids = (
        trips.select(F.explode(F.array("pickup_location_id", "dropoff_location_id")).alias("location_id"))
        .unionByName(lookup.select("location_id"))
        .filter(F.col("location_id").isNotNull())
        .distinct()
    )
    return ops.zone_labels(lookup, ids, cfg)


def zone_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zone_statistics(read_zone_lookup_raw(spark, data_dir), read_toll_area(spark, data_dir))


def _dropoff_counts(spark, data_dir, cfg):
    return ops.dropoff_counts(yearly_trips(spark, data_dir, "yellow", cfg))


def dropoffs_by_zone(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.dropoffs_by_zone(
        _dropoff_counts(spark, data_dir, cfg), read_zone_lookup(spark, data_dir), read_toll_area(spark, data_dir), cfg
    )


def dropoffs_by_zone_type(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    per_zone = ops.with_zone_type(_dropoff_counts(spark, data_dir, cfg), read_toll_area(spark, data_dir), cfg)
    return ops.dropoffs_by_zone_type(per_zone)


def top_dropoff_zones(spark: SparkSession, data_dir: str, k: int = 10, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.top_dropoff_zones(dropoffs_by_zone(spark, data_dir, cfg), k)


def border_effect_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Save the per-zone drop-off table (CSV), its summary by zone type and the top 10."""
    out_dir = out_dir or run_folder(spark, "border_effect_report")
    counts = _dropoff_counts(spark, data_dir, cfg)
    toll = read_toll_area(spark, data_dir)
    table = ops.border_effect_table(counts, read_zone_lookup_raw(spark, data_dir), toll, cfg)
    saved = sinks.write_csv(table.orderBy("zone_id"), f"{out_dir}/border_effect_data")
    sinks.write_csv(ops.dropoffs_by_zone_type(saved), f"{out_dir}/border_effect_summary")
    named = ops.dropoffs_by_zone(
        saved.select("zone_id", "dropoff_count"), read_zone_lookup(spark, data_dir), toll, cfg
    )
    sinks.write_csv(ops.top_dropoff_zones(named, 10), f"{out_dir}/top_dropoff_zones")
    return saved


_NA = "CASE WHEN {c} = 'N/A' THEN NULL ELSE {c} END"

SCAN_ZONE_LOOKUP_SQL = f"""
SELECT LocationID AS location_id, {_NA.format(c='Borough')} AS borough, {_NA.format(c='Zone')} AS zone,
       {_NA.format(c='service_zone')} AS service_zone
FROM taxi_zones
"""

CONGESTION_ZONES_SQL = f"""
SELECT * FROM ({SCAN_ZONE_LOOKUP_SQL}) WHERE location_id IN (SELECT location_id FROM toll_area)
"""

BOROUGH_ZONES_SQL = f"""
SELECT * FROM ({SCAN_ZONE_LOOKUP_SQL}) WHERE borough = 'Central'
"""

ZONE_LABELS_SQL = f"""
WITH ids AS (
  SELECT LocationID AS id FROM taxi_zones
  UNION SELECT PULocationID FROM yellow_trips UNION SELECT DOLocationID FROM yellow_trips
  UNION SELECT PULocationID FROM green_trips UNION SELECT DOLocationID FROM green_trips
)
SELECT id AS location_id,
       CASE WHEN z.LocationID IS NULL THEN 'Unknown Zone ' || CAST(id AS VARCHAR)
            ELSE coalesce({_NA.format(c='z.Borough')}, 'Unknown') || ' - ' || coalesce({_NA.format(c='z.Zone')}, 'Unknown') END AS label
FROM ids LEFT JOIN taxi_zones z ON z.LocationID = ids.id
WHERE id IS NOT NULL
"""

ZONE_STATISTICS_SQL = """
SELECT 'Total Zones' AS category, CAST(count(*) AS BIGINT) AS count FROM taxi_zones
UNION ALL SELECT 'Toll Area Zones', count(*) FROM toll_area
UNION ALL SELECT b, (SELECT count(*) FROM taxi_zones WHERE Borough = b)
FROM (VALUES ('Central'), ('Riverside'), ('Eastport'), ('Northgate'), ('Harbor Isle'), ('Airfield')) v(b)
"""

_COUNTS = """
  SELECT DOLocationID AS zone_id, count(*) AS dropoff_count FROM yellow_trips
  WHERE source_month LIKE '2025%' AND DOLocationID IS NOT NULL GROUP BY 1
"""

DROPOFFS_BY_ZONE_SQL = f"""
SELECT zone_id, CAST(dropoff_count AS BIGINT) AS dropoff_count, l.borough, l.zone, l.service_zone,
       CASE WHEN zone_id IN (SELECT location_id FROM toll_area) THEN 'Congestion Zone' ELSE 'Other' END AS zone_type
FROM ({_COUNTS}) c LEFT JOIN ({SCAN_ZONE_LOOKUP_SQL}) l ON l.location_id = c.zone_id
"""

BORDER_EFFECT_REPORT_SQL = f"""
SELECT zone_id, CAST(dropoff_count AS BIGINT) AS dropoff_count, z.LocationID, z.Borough, z.Zone, z.service_zone,
       CASE WHEN zone_id IN (SELECT location_id FROM toll_area) THEN 'Congestion Zone' ELSE 'Other' END AS zone_type
FROM ({_COUNTS}) c LEFT JOIN taxi_zones z ON z.LocationID = c.zone_id
"""

DROPOFFS_BY_ZONE_TYPE_SQL = f"""
SELECT zone_type, CAST(sum(dropoff_count) AS BIGINT) AS total_dropoffs,
       CAST(round_even(avg(dropoff_count), 0) AS DOUBLE) AS avg_per_zone, CAST(count(*) AS BIGINT) AS num_zones
FROM ({DROPOFFS_BY_ZONE_SQL}) GROUP BY zone_type
"""

TOP_DROPOFF_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dropoff_count DESC, zone_id) AS INT) AS rank, zone_id,
       coalesce(zone, 'Unknown') AS zone, coalesce(borough, 'Unknown') AS borough, dropoff_count, zone_type
FROM ({DROPOFFS_BY_ZONE_SQL}) ORDER BY dropoff_count DESC, zone_id LIMIT 10
"""
