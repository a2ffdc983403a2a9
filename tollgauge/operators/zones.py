"""Zone lookup operators: toll-area and borough lists, readable labels, counts, and
drop-offs per zone with their border-effect summaries.

Per-zone counts are aggregated before they meet the lookup, so the join sees at most
one row per zone id; the lookup is a bounded dimension and is broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators.tollarea import zone_ids
from tollgauge.runtime import bounded_broadcast

# Boroughs the zone statistics report, in report order.
DEFAULT_BOROUGHS = ("Central", "Riverside", "Eastport", "Northgate", "Harbor Isle", "Airfield")

CONGESTION_ZONE = "Congestion Zone"
OTHER_ZONE = "Other"


def congestion_zones(lookup: DataFrame, toll_area: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lookup rows whose id is in the toll area."""
    return lookup.join(bounded_broadcast(zone_ids(toll_area), cfg.max_broadcast_rows), "location_id", "left_semi")


def borough_zones(lookup: DataFrame, borough: str = "Central") -> DataFrame:
    """Lookup rows of one borough, matched exactly (case and blanks matter)."""
    return lookup.filter(F.col("borough") == F.lit(borough))


def zone_labels(lookup: DataFrame, ids: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """``"{borough} - {zone}"`` per id; a missing part reads Unknown, an unknown id
    reads ``Unknown Zone {id}``.  ``ids`` holds distinct ids in ``location_id``."""
    lk = bounded_broadcast(
        lookup.select("location_id", "borough", "zone", F.lit(True).alias("_known")), cfg.max_broadcast_rows
    )
    joined = ids.join(lk, "location_id", "left")
    label = F.when(
        F.col("_known"),
        F.concat(F.coalesce("borough", F.lit("Unknown")), F.lit(" - "), F.coalesce("zone", F.lit("Unknown"))),
    ).otherwise(F.concat(F.lit("Unknown Zone "), F.col("location_id").cast("string")))
    return joined.select("location_id", label.alias("label"))


def zone_statistics(raw_lookup: DataFrame, toll_area: DataFrame, boroughs=DEFAULT_BOROUGHS) -> DataFrame:
    """Zone count, toll-area size and one count per listed borough (0 when absent)."""
    b = F.col("Borough")
    lk = raw_lookup.agg(
        F.count(F.lit(1)).alias("Total Zones"),
        *[F.count_if(b == F.lit(name)).alias(name) for name in boroughs],
    )
    ta = toll_area.agg(F.count(F.lit(1)).alias("Toll Area Zones"))
    wide = lk.crossJoin(ta).select("Total Zones", "Toll Area Zones", *boroughs)
    return wide.unpivot([], wide.columns, "category", "count")


def dropoff_counts(trips: DataFrame) -> DataFrame:
    """Drop-offs per non-NULL drop-off zone (``zone_id``, ``dropoff_count``)."""
    return (
        trips.filter(F.col("dropoff_location_id").isNotNull())
        .groupBy(F.col("dropoff_location_id").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("dropoff_count"))
    )


def with_zone_type(per_zone: DataFrame, toll_area: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    ids = bounded_broadcast(
        zone_ids(toll_area).select(F.col("location_id").alias("_tz"), F.lit(True).alias("_in")),
        cfg.max_broadcast_rows,
    )
    return (
        per_zone.join(ids, F.col("zone_id") == F.col("_tz"), "left")
        .withColumn("zone_type", F.when(F.col("_in"), F.lit(CONGESTION_ZONE)).otherwise(F.lit(OTHER_ZONE)))
        .drop("_tz", "_in")
    )


def dropoffs_by_zone(counts: DataFrame, lookup: DataFrame, toll_area: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-zone drop-offs with lookup names (NULL when no row) and zone type."""
    lk = bounded_broadcast(lookup.withColumnRenamed("location_id", "_lid"), cfg.max_broadcast_rows)
    joined = counts.join(lk, F.col("zone_id") == F.col("_lid"), "left")
    return with_zone_type(joined, toll_area, cfg).select(
        "zone_id", "dropoff_count", "borough", "zone", "service_zone", "zone_type"
    )


def border_effect_table(counts: DataFrame, raw_lookup: DataFrame, toll_area: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-zone drop-offs with the lookup columns exactly as stored, and zone type."""
    lk = bounded_broadcast(raw_lookup, cfg.max_broadcast_rows)
    joined = counts.join(lk, F.col("zone_id") == F.col("LocationID"), "left")
    return with_zone_type(joined, toll_area, cfg).select(
        "zone_id", "dropoff_count", "LocationID", "Borough", "Zone", "service_zone", "zone_type"
    )


def dropoffs_by_zone_type(per_zone: DataFrame) -> DataFrame:
    """Total, mean per zone (rounded half to even) and zone count per zone type."""
    return per_zone.groupBy("zone_type").agg(
        F.sum("dropoff_count").cast("bigint").alias("total_dropoffs"),
        F.bround(F.avg("dropoff_count"), 0).alias("avg_per_zone"),
        F.count(F.lit(1)).alias("num_zones"),
    )


def top_dropoff_zones(per_zone: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with the most drop-offs (ties to the lower id), names defaulting to Unknown.

    ``per_zone`` comes from ``dropoffs_by_zone``; at most one row per zone id, so the
    ranking window sees a bounded frame after the limit.
    """
    top = per_zone.orderBy(F.col("dropoff_count").desc(), F.col("zone_id").asc()).limit(k)
    w = Window.orderBy(F.col("dropoff_count").desc(), F.col("zone_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "zone_id",
        F.coalesce("zone", F.lit("Unknown")).alias("zone"),
        F.coalesce("borough", F.lit("Unknown")).alias("borough"),
        "dropoff_count",
        "zone_type",
    )
