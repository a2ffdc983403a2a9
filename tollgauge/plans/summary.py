"""The audit's headline record: compliance, top leakage zone, rain score and label,
wettest month and surcharge revenue, saved as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import compliance, demand, fleet, tollarea
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_toll_area, read_weather_daily, read_zone_lookup
from tollgauge.sources.trips import yearly_trips


def daily_pickups(flagged: DataFrame) -> DataFrame:
    """Trips, surcharges and toll-area compliance per pickup date and zone."""
    touching = F.col("pickup_in_zone") | F.col("dropoff_in_zone")
    keys = F.to_date("pickup_datetime").alias("date"), F.col("pickup_location_id").alias("location_id")
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("congestion_surcharge").alias("congestion_surcharge"),
        F.count_if(touching).alias("n_trips"),
        F.count_if(touching & compliance.paid()).alias("n_paid"),
        F.count_if(touching & compliance.uncharged()).alias("n_uncharged"),
    )


def audit_summary(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row of figures that all follow from one small table per pickup date and zone."""
    trips = tollarea.with_toll_flags(
        yearly_trips(spark, data_dir, "yellow", cfg), read_toll_area(spark, data_dir), cfg)
    counts = sinks.write_parquet(daily_pickups(trips), run_folder(spark, "daily_pickups"))
    days = demand.daily_trips_weather(
        counts.groupBy("date").agg(F.sum("trip_count").alias("trip_count")), read_weather_daily(spark, data_dir), cfg)

    comp = compliance.summary_of_counts(counts).select("compliance_rate")
    top = compliance.top_uncharged(counts, read_zone_lookup(spark, data_dir), 1, cfg).select(
        F.col("zone").alias("top_leakage_zone")
    )
    rain = demand.rain_elasticity(days, cfg).select(
        F.col("correlation").alias("rain_correlation"), F.col("elasticity_interpretation").alias("rain_label")
    )
    wet = demand.wettest_month(days).select(F.col("month_name").alias("wettest_month"))
    revenue = fleet.surcharge_revenue(counts)
    # Every input has at most one row; the optional ones are left-joined.
    return (
        comp.join(top, how="left").crossJoin(rain).join(wet, how="left").crossJoin(revenue)
        .select("compliance_rate", "top_leakage_zone", "rain_correlation", "rain_label", "wettest_month",
                "total_surcharge_revenue")
    )


def audit_summary_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "audit_summary_report")
    return sinks.write_json(audit_summary(spark, data_dir, cfg), f"{out_dir}/audit_summary")


def _audit_summary_sql() -> str:
    from tollgauge.plans.compliance import LEAKAGE_SUMMARY_SQL, TOP_LEAKAGE_PICKUPS_SQL
    from tollgauge.plans.demand import RAIN_ELASTICITY_SQL, WETTEST_MONTH_SQL
    from tollgauge.plans.fleet import SURCHARGE_REVENUE_SQL

    return f"""
WITH l AS ({LEAKAGE_SUMMARY_SQL}), t AS ({TOP_LEAKAGE_PICKUPS_SQL}), e AS ({RAIN_ELASTICITY_SQL}),
w AS ({WETTEST_MONTH_SQL}), r AS ({SURCHARGE_REVENUE_SQL})
SELECT l.compliance_rate, (SELECT zone FROM t WHERE rank = 1) AS top_leakage_zone,
       e.correlation AS rain_correlation, e.elasticity_interpretation AS rain_label,
       (SELECT month_name FROM w) AS wettest_month, r.total_surcharge_revenue
FROM l, e, r
"""


AUDIT_SUMMARY_REPORT_SQL = _audit_summary_sql()
