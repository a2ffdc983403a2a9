"""Mergeable summaries of months: figures over any months follow from one stored row for each.

Typical speeds come from KLL quantile sketches, numbers of routes from HyperLogLog sketches. Both
merge without loss of accuracy and keep their size however many trips they have seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import speed

QUANTILE_K = 1000  # ranks are off by some 0.3 % of the trips
ROUTES_LOG_K = 14  # numbers of routes are off by some 0.8 %


def month_summaries(trips: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per file month of trips with toll-area flags, months without a valid trip included."""
    mph = F.when(F.col("pickup_in_zone") | F.col("dropoff_in_zone"), speed.plausible_speed(cfg))
    route = F.when(F.col("speed_mph").isNotNull(), F.shiftleft(F.col("pickup_location_id").cast("long"), 32) + F.col("dropoff_location_id"))
    return trips.withColumn("speed_mph", mph).withColumn("route", route).groupBy("source_month").agg(
        F.count("speed_mph").alias("n_trips"),
        F.kll_sketch_agg_double("speed_mph", QUANTILE_K).alias("speeds"),
        F.hll_sketch_agg("route", ROUTES_LOG_K).alias("routes"),
    )


def year_to_date(summaries: DataFrame) -> DataFrame:
    """For each month, figures over the months of its year up to and including it."""
    months = summaries.select(F.col("source_month").alias("until"))
    same_year = F.substring("source_month", 1, 4) == F.substring("until", 1, 4)
    # One row per month of the calendar on either side.
    merged = months.join(summaries, same_year & (F.col("source_month") <= F.col("until"))).groupBy("until").agg(
        F.sum("n_trips").alias("n_trips"), F.kll_merge_agg_double("speeds", QUANTILE_K).alias("speeds"),
        F.hll_union_agg("routes").alias("routes"))

    def quantile(share: float):
        return F.when(F.col("n_trips") > 0, F.kll_sketch_get_quantile_double("speeds", F.lit(share)))

    return merged.select(
        F.col("until").alias("source_month"), "n_trips", quantile(0.5).alias("median_mph"),
        quantile(0.9).alias("p90_mph"), F.hll_sketch_estimate("routes").alias("approx_routes"))
