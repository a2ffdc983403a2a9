"""Surcharge compliance of trips touching the toll area, and where unpaid trips start.

"Paid" means a positive congestion surcharge.  Two notions of "missing" coexist on
purpose: the summary counts every trip that is not paid (zero, NULL and negative
refunds), while the list of unpaid pickups only takes surcharges that are zero or
absent, leaving refunds out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions.columns import pct
from tollgauge.runtime import bounded_broadcast


def paid():
    """A positive congestion surcharge was charged."""
    return F.col("congestion_surcharge") > F.lit(0.0)


def uncharged():
    """No surcharge at all: zero or NULL (refunds excluded)."""
    return (F.col("congestion_surcharge") == F.lit(0.0)) | F.col("congestion_surcharge").isNull()


def leakage_summary(zone_trips: DataFrame) -> DataFrame:
    """One row: total, paid and missing trips, compliance and leakage in percent."""
    return _with_rates(zone_trips.agg(
        F.count(F.lit(1)).alias("total_congestion_trips"),
        F.count_if(paid()).alias("trips_with_surcharge"),
    ))


def _with_rates(totals: DataFrame) -> DataFrame:
    return totals.select(
        "total_congestion_trips",
        "trips_with_surcharge",
        (F.col("total_congestion_trips") - F.col("trips_with_surcharge")).alias("trips_missing_surcharge"),
        # 0 rather than NULL when there are no trips at all.
        F.coalesce(pct(F.col("trips_with_surcharge"), F.col("total_congestion_trips")), F.lit(0.0)).alias("compliance_rate"),
    ).withColumn("leakage_rate", F.lit(100.0) - F.col("compliance_rate"))


def missing_surcharge(zone_trips: DataFrame) -> DataFrame:
    """Trips charged no surcharge at all: zero or NULL (refunds excluded)."""
    return zone_trips.filter(uncharged())


def top_pickups(
    trips: DataFrame,
    zone_lookup: DataFrame,
    k: int = 3,
    count_name: str = "missing_count",
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The k pickup zones with the most trips, named from the lookup.

    Counts per non-NULL pickup id (partial aggregation before the shuffle, so a hot
    zone costs one row per task), keeps the k largest with ties to the lower id, and
    names each from the lookup ('Unknown' when absent).
    """
    counts = (
        trips.filter(F.col("pickup_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return _largest(counts, zone_lookup, k, count_name, cfg)


def _largest(counts: DataFrame, zone_lookup: DataFrame, k: int, count_name: str, cfg: AuditConfig) -> DataFrame:
    top = counts.orderBy(F.col(count_name).desc(), F.col("location_id").asc()).limit(k)
    names = bounded_broadcast(
        zone_lookup.select("location_id", F.col("zone").alias("_zone")), cfg.max_broadcast_rows
    )
    # Only k rows reach the window, so the single-partition ranking is bounded.
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col("location_id").asc())),
    )
    return ranked.join(names, "location_id", "left").select(
        F.col("rank").cast("int").alias("rank"),
        F.col("location_id").cast("int").alias("location_id"),
        F.coalesce(F.col("_zone"), F.lit("Unknown")).alias("zone"),
        F.col(count_name),
    )


def as_ranked_array(top: DataFrame, name: str, count_name: str = "missing_count") -> DataFrame:
    """Collapse a small ranked frame into one row holding an array of structs by rank."""
    return top.agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "location_id", "zone", count_name))
        ).alias(name)
    )


def pickup_counts(trips: DataFrame) -> DataFrame:
    """Trips, paid and uncharged trips per pickup zone, NULL included.

    A record's totals and its top zones both follow from this small table, so the trips
    are read once.
    """
    return trips.groupBy(F.col("pickup_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(paid()).alias("n_paid"),
        F.count_if(uncharged()).alias("n_uncharged"),
    )


def summary_of_counts(counts: DataFrame) -> DataFrame:
    """``leakage_summary`` from ``n_trips`` and ``n_paid`` of any grouping."""
    return _with_rates(counts.agg(
        F.coalesce(F.sum("n_trips"), F.lit(0)).alias("total_congestion_trips"),
        F.coalesce(F.sum("n_paid"), F.lit(0)).alias("trips_with_surcharge"),
    ))


def top_uncharged(
    counts: DataFrame, zone_lookup: DataFrame, k: int = 3, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The k pickup zones with the most uncharged trips, from ``location_id`` and ``n_uncharged``."""
    zones = counts.filter(F.col("location_id").isNotNull() & (F.col("n_uncharged") > 0)).groupBy("location_id")
    return _largest(zones.agg(F.sum("n_uncharged").alias("missing_count")), zone_lookup, k, "missing_count", cfg)


def leakage_record(counts: DataFrame, zone_lookup: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Summary row plus the top three unpaid pickup zones as an array of structs, from ``pickup_counts``."""
    top3 = as_ranked_array(top_uncharged(counts, zone_lookup, 3, cfg), "top3_missing_locations")
    return summary_of_counts(counts).crossJoin(top3)


def entering_record(counts: DataFrame, zone_lookup: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compliance of trips entering the toll area, with their top three unpaid pickups, from ``pickup_counts``."""
    return leakage_record(counts, zone_lookup, cfg).select(
        F.col("total_congestion_trips").alias("entering_trips"),
        "trips_with_surcharge",
        "trips_missing_surcharge",
        "compliance_rate",
        "top3_missing_locations",
    )


def compliance_by(zone_trips: DataFrame, *keys: str) -> DataFrame:
    """zone_trips, paid_trips, missing_trips and compliance_rate per key."""
    agg = zone_trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("zone_trips"),
        F.count_if(paid()).alias("paid_trips"),
    )
    return agg.select(
        *keys,
        "zone_trips",
        "paid_trips",
        (F.col("zone_trips") - F.col("paid_trips")).alias("missing_trips"),
        pct(F.col("paid_trips"), F.col("zone_trips")).alias("compliance_rate"),
    )


def class_counts(classified: DataFrame) -> DataFrame:
    """n_trips and n_paid per source_month and trip_class."""
    return classified.groupBy("source_month", "trip_class").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(paid()).alias("n_paid"),
    )
