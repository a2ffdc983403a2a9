"""Daily demand against the weather: trip counts per day, rain cohorts, rain elasticity,
trend line, wettest month and a least-squares demand model.

Daily counts are aggregated before they meet the weather, so the join sees one row
per day (a few hundred a year) whatever the trip volume; the weather side is a
bounded dimension and is broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions import columns as C
from tollgauge.runtime import bounded_broadcast

WEATHER_VALUES = ["precipitation_mm", "temperature_mean_c", "temperature_max_c", "temperature_min_c"]


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per calendar date of the (wall-clock) pickup time."""
    return trips.groupBy(F.to_date("pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def daily_trips_weather(counts: DataFrame, weather: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Inner join of daily counts with the weather of the same date; adds ``month``."""
    w = bounded_broadcast(weather.select("date", *WEATHER_VALUES), cfg.max_broadcast_rows)
    return counts.join(w, "date", "inner").select(
        "date", "trip_count", *WEATHER_VALUES, F.month("date").cast("int").alias("month")
    )


def demand_overview(days: DataFrame) -> DataFrame:
    return days.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("trip_count").alias("avg_daily_trips"),
    )


def rain_label(r, cfg: AuditConfig = DEFAULT_CONFIG, scale: str = "analysis"):
    """Label of demand's sensitivity to rain from the correlation r.

    ``analysis`` (default): ELASTIC < -0.3, MODERATELY ELASTIC < -0.1, INVERSE ELASTIC
    > 0.1, else INELASTIC.  ``weather``: the same two lower bands, then INELASTIC below
    0.1 and POSITIVE otherwise.  ``dashboard``: INELASTIC above the lower bands.
    A missing r takes the last branch of each scale.
    """
    base = F.when(r < cfg.rain_elastic, F.lit("ELASTIC")).when(r < cfg.rain_moderate, F.lit("MODERATELY ELASTIC"))
    if scale == "analysis":
        return base.when(r > cfg.rain_inverse, F.lit("INVERSE ELASTIC")).otherwise(F.lit("INELASTIC"))
    if scale == "weather":
        return base.when(r < cfg.rain_inverse, F.lit("INELASTIC")).otherwise(F.lit("POSITIVE"))
    if scale == "dashboard":
        return base.otherwise(F.lit("INELASTIC"))
    raise ValueError(f"unknown scale {scale!r}")


def rain_elasticity(days: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, scale: str = "analysis") -> DataFrame:
    agg = days.agg(
        F.count_if(F.col("precipitation_mm").isNotNull() & F.col("trip_count").isNotNull()).alias("n_pairs"),
        C.pearson_r("trip_count", "precipitation_mm").alias("correlation"),
    )
    return agg.withColumn("elasticity_interpretation", rain_label(F.col("correlation"), cfg, scale))


def cohort_stats(days: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row of day counts and mean trips for dry, rainy and heavy days.

    Heavy days are also rainy; a day without a precipitation value is in no cohort;
    an empty cohort averages 0.
    """
    p = F.col("precipitation_mm")
    n = F.col("trip_count")
    dry, rainy, heavy = p < cfg.rainy_mm, p >= cfg.rainy_mm, p >= cfg.heavy_mm
    return days.agg(
        F.count_if(dry).alias("dry_days"),
        F.coalesce(F.avg(F.when(dry, n)), F.lit(0.0)).alias("dry_avg"),
        F.count_if(rainy).alias("rainy_days"),
        F.coalesce(F.avg(F.when(rainy, n)), F.lit(0.0)).alias("rainy_avg"),
        F.count_if(heavy).alias("heavy_days"),
        F.coalesce(F.avg(F.when(heavy, n)), F.lit(0.0)).alias("heavy_avg"),
    )


def change_vs(value, base):
    """100 * (value - base) / base, 0 when base is 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * (value - base), base), F.lit(0.0))


def rain_cohorts(days: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    s = cohort_stats(days, cfg)
    return s.select(F.explode(F.array(
        F.struct(F.lit("dry").alias("cohort"), F.col("dry_days").alias("n_days"), F.col("dry_avg").alias("avg_trips"),
                 F.lit(0.0).alias("pct_change")),
        F.struct(F.lit("rainy").alias("cohort"), F.col("rainy_days").alias("n_days"), F.col("rainy_avg").alias("avg_trips"),
                 change_vs(F.col("rainy_avg"), F.col("dry_avg")).alias("pct_change")),
        F.struct(F.lit("heavy").alias("cohort"), F.col("heavy_days").alias("n_days"), F.col("heavy_avg").alias("avg_trips"),
                 change_vs(F.col("heavy_avg"), F.col("dry_avg")).alias("pct_change")),
    )).alias("c")).select("c.cohort", "c.n_days", "c.avg_trips", "c.pct_change")


def rain_trend(days: DataFrame, points: int = 100) -> DataFrame:
    """Least-squares line of trips on rainfall sampled at evenly spaced rainfall values.

    No rows unless rainfall takes at least two distinct values.
    """
    p, n = F.col("precipitation_mm"), F.col("trip_count").cast("double")
    fit = days.filter(p.isNotNull() & n.isNotNull()).agg(
        F.regr_slope(n, p).alias("slope"),
        F.regr_intercept(n, p).alias("intercept"),
        F.min(p).alias("_lo"),
        F.max(p).alias("_hi"),
    ).filter(F.col("_hi") > F.col("_lo"))
    x = F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    return (
        fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
        .select(
            F.col("i").cast("int").alias("i"),
            x.alias("x"),
            "slope",
            "intercept",
        )
        .select("i", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("y_fit"), "slope", "intercept")
    )


def wettest_month(days: DataFrame) -> DataFrame:
    """Month of year with the largest rainfall total over the given days (ties: lower month)."""
    totals = days.groupBy(F.month("date").cast("int").alias("month")).agg(
        F.sum(F.coalesce(F.col("precipitation_mm"), F.lit(0.0))).alias("precipitation_mm")
    )
    return totals.agg(
        F.max_by(F.struct("month", "precipitation_mm"), F.struct(F.col("precipitation_mm"), -F.col("month"))).alias("w")
    ).filter(F.col("w").isNotNull()).select(
        "w.month", C.full_month_name("w.month").alias("month_name"), "w.precipitation_mm"
    )


def demand_regression_terms():
    return ["intercept", "precipitation_mm", "temperature_mean_c",
            "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def demand_regression_moments(days: DataFrame) -> DataFrame:
    """One row of sufficient statistics for ordinary least squares: X'X and X'y.

    The design has an intercept, rainfall, mean temperature and one indicator per
    weekday Tuesday..Sunday (Monday is the base).  The sums are a single aggregate
    over the days, so the fit never needs the days in one place.
    """
    dow = F.weekday("date")
    xs = [F.lit(1.0), F.col("precipitation_mm"), F.col("temperature_mean_c")]
    xs += [F.when(dow == d, F.lit(1.0)).otherwise(F.lit(0.0)) for d in range(1, 7)]
    y = F.col("trip_count").cast("double")
    usable = days.filter(F.col("precipitation_mm").isNotNull() & F.col("temperature_mean_c").isNotNull())
    k = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(k)]
    aggs.append(F.count(F.lit(1)).alias("n"))
    return usable.agg(*aggs)


def hourly_zone_demand(trips: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pickups per zone and hour of the week in the periods before and after the toll.

    Averages divide by how often the weekday occurs in each period, since the periods differ.
    """
    periods = {"before": (cfg.before_start, cfg.before_end), "after": (cfg.after_start, cfg.after_end)}
    inside = {name: C.in_period("pickup_datetime", *dates) for name, dates in periods.items()}
    hour_of_week = F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")
    counts = (
        trips.filter((inside["before"] | inside["after"]) & F.col("pickup_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("zone_id"), hour_of_week.alias("hour_of_week"))
        .agg(*[F.count_if(rows).alias(f"n_{name}") for name, rows in inside.items()])
    )

    def average(name: str) -> Column:
        start, end = periods[name]
        weekdays = [(start + dt.timedelta(days=i)).weekday() for i in range((end - start).days)]
        dates = F.array(*[F.lit(weekdays.count(day)) for day in range(7)])
        return F.col(f"n_{name}") / dates[F.floor(F.col("hour_of_week") / 24).cast("int")]

    out = counts.withColumn("avg_before", average("before")).withColumn("avg_after", average("after"))
    return out.withColumn("change", F.col("avg_after") - F.col("avg_before"))
