"""Forecast of daily pickups per zone.

Single days of a zone vary much more than its average, so the forecast rests on the last eight
weeks: the zone's own average for the weekday, drawn towards the zone's overall average with the weekly
pattern of all zones. Only sums per zone and date are needed, whatever the number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.runtime import bounded_broadcast

HISTORY_DAYS = 56
PATTERN_WEEKS = 8.0  # weeks of a zone's own weekday that the pattern of all zones is worth


def daily_zone_pickups(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Pickups per zone and date of the history and of ``[start, end)``; earlier ones have no date."""
    date = F.to_date("pickup_datetime")
    return trips.filter(F.col("pickup_location_id").isNotNull() & (date < F.lit(end))).groupBy(
        F.col("pickup_location_id").alias("zone_id"),
        F.when(date >= F.lit(start - dt.timedelta(HISTORY_DAYS)), date).alias("date"),
    ).agg(F.count("*").alias("n"))


def zone_demand_forecast(
    daily: DataFrame, start: dt.date, end: dt.date, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast and actual pickups for each date of ``[start, end)`` and zone with an earlier pickup.

    ``daily`` comes from ``daily_zone_pickups`` and should be stored, as it is read several times.
    A day without a pickup in any zone counts as not delivered, not as a day without demand.
    """
    past = F.coalesce(F.col("date") < F.lit(start), F.lit(True))
    weekday = F.weekday("date").alias("weekday")
    known = daily.filter(past & F.col("date").isNotNull())
    days = known.groupBy(weekday).agg(F.countDistinct("date").alias("days"), F.sum("n").alias("n"))
    every = days.agg(F.sum("days").alias("all_days"), F.sum("n").alias("all_n"))
    # How busy a weekday is against the average day: 1 where nothing is known.
    weekdays = daily.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday"))
    pattern = weekdays.join(days, "weekday", "left").join(F.broadcast(every)).select(
        "weekday", F.coalesce("days", F.lit(0)).alias("days"), "all_days",
        F.coalesce((F.col("n") / F.col("days")) / (F.col("all_n") / F.col("all_days")), F.lit(1.0)).alias("busy"))

    zones = daily.filter(past).groupBy("zone_id").agg(
        F.coalesce(F.sum(F.when(F.col("date").isNotNull(), F.col("n"))), F.lit(0)).alias("zone_n"))
    dates = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(1)))).alias("date")
    wanted = zones.select("zone_id", "zone_n", dates).withColumn("weekday", F.weekday("date"))
    own = known.groupBy("zone_id", weekday).agg(F.sum("n").alias("own_n"))
    actual = daily.filter(~past).select("zone_id", "date", F.col("n").alias("n_actual"))
    average = F.coalesce(F.try_divide("zone_n", "all_days"), F.lit(0.0)) * F.col("busy")
    predicted = (F.coalesce("own_n", F.lit(0)) + PATTERN_WEEKS * average) / (F.col("days") + PATTERN_WEEKS)
    return (
        wanted.join(F.broadcast(pattern), "weekday")
        .join(bounded_broadcast(own, cfg.max_broadcast_rows), ["zone_id", "weekday"], "left")
        .join(bounded_broadcast(actual, cfg.max_broadcast_rows), ["zone_id", "date"], "left")
        .select("zone_id", "date", F.coalesce("n_actual", F.lit(0)).alias("n_actual"), predicted.alias("n_predicted"))
    )
