"""Demand-and-weather jobs over the year's yellow trips and the cached daily weather."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import demand as ops
from tollgauge.operators import forecast
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_weather_daily
from tollgauge.sources.trips import read_trips, yearly_trips


def daily_trip_counts(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.daily_trip_counts(yearly_trips(spark, data_dir, "yellow", cfg))


def daily_trips_weather(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    counts = ops.daily_trip_counts(yearly_trips(spark, data_dir, "yellow", cfg))
    return ops.daily_trips_weather(counts, read_weather_daily(spark, data_dir), cfg)


def demand_overview(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.demand_overview(daily_trips_weather(spark, data_dir, cfg))


def rain_cohorts(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.rain_cohorts(daily_trips_weather(spark, data_dir, cfg), cfg)


def rain_elasticity(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.rain_elasticity(daily_trips_weather(spark, data_dir, cfg), cfg)


def rain_trend(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.rain_trend(daily_trips_weather(spark, data_dir, cfg))


def wettest_month(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.wettest_month(daily_trips_weather(spark, data_dir, cfg))


def rain_record(days: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: correlation and label, dry and rainy figures, wettest month."""
    el = ops.rain_elasticity(days, cfg).select("correlation", "elasticity_interpretation")
    co = ops.cohort_stats(days, cfg).select(
        F.col("dry_avg").alias("avg_trips_dry_days"),
        F.col("rainy_avg").alias("avg_trips_rainy_days"),
        ops.change_vs(F.col("rainy_avg"), F.col("dry_avg")).alias("pct_change_rainy"),
        F.col("dry_days").alias("num_dry_days"),
        F.col("rainy_days").alias("num_rainy_days"),
    )
    wm = ops.wettest_month(days).select(
        F.col("month_name").alias("wettest_month"), F.col("precipitation_mm").alias("wettest_month_precipitation_mm")
    )
    # Each side is a single aggregate row; with no days the wettest month is NULL.
    return el.crossJoin(co).join(wm, how="left")


def rain_elasticity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Save the joined daily table as a headed CSV and the rain record as JSON."""
    out_dir = out_dir or run_folder(spark, "rain_elasticity_report")
    days = sinks.write_csv(daily_trips_weather(spark, data_dir, cfg).orderBy("date"), f"{out_dir}/weather_trip_correlation")
    return sinks.write_json(rain_record(days, cfg), f"{out_dir}/rain_elasticity_results")


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, month: str = "2025-11", cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Daily pickups per zone forecast for ``month`` from the trips before it, beside what happened."""
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start + dt.timedelta(31)).replace(day=1)
    daily = forecast.daily_zone_pickups(read_trips(spark, data_dir, "yellow"), start, end)
    daily = sinks.write_parquet(daily, run_folder(spark, "daily_zone_pickups"))
    return forecast.zone_demand_forecast(daily, start, end, cfg)


def demand_weather_regression(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Least-squares fit of daily trips on rainfall, temperature and weekday.

    Spark reduces the days to the normal equations (a 9 x 9 matrix and a 9-vector)
    in one aggregate; the small system is solved here.  No rows when the design is
    rank-deficient, i.e. the fit is not unique.
    """
    terms = ops.demand_regression_terms()
    k = len(terms)
    m = ops.demand_regression_moments(daily_trips_weather(spark, data_dir, cfg)).first()
    schema = "term string, coefficient double"
    if m is None or not m["n"]:
        return spark.createDataFrame([], schema)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = m[f"xx_{i}_{j}"] or 0.0
    xty = np.array([m[f"xy_{i}"] or 0.0 for i in range(k)])
    if np.linalg.matrix_rank(xtx) < k:
        return spark.createDataFrame([], schema)
    beta = np.linalg.solve(xtx, xty)
    return spark.createDataFrame([(t, float(b)) for t, b in zip(terms, beta)], schema)


DAILY_TRIPS_WEATHER_SQL = """
WITH c AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS trip_count
  FROM yellow_trips WHERE source_month LIKE '2025%' GROUP BY 1
)
SELECT c.date, CAST(trip_count AS BIGINT) AS trip_count, precipitation_mm, temperature_mean_c,
       temperature_max_c, temperature_min_c, CAST(month(c.date) AS INT) AS month
FROM c JOIN weather_daily w ON w.date = c.date
"""

DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, CAST(count(*) AS BIGINT) AS trip_count
FROM yellow_trips WHERE source_month LIKE '2025%' GROUP BY 1
"""

DEMAND_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_days, min(date) AS first_date, max(date) AS last_date,
       avg(trip_count) AS avg_daily_trips
FROM ({DAILY_TRIPS_WEATHER_SQL})
"""

RAIN_COHORTS_SQL = f"""
WITH d AS ({DAILY_TRIPS_WEATHER_SQL}),
s AS (
  SELECT count(*) FILTER (WHERE precipitation_mm < 1) AS nd, coalesce(avg(trip_count) FILTER (WHERE precipitation_mm < 1), 0) AS ad,
         count(*) FILTER (WHERE precipitation_mm >= 1) AS nr, coalesce(avg(trip_count) FILTER (WHERE precipitation_mm >= 1), 0) AS ar,
         count(*) FILTER (WHERE precipitation_mm >= 10) AS nh, coalesce(avg(trip_count) FILTER (WHERE precipitation_mm >= 10), 0) AS ah
  FROM d
)
SELECT 'dry' AS cohort, CAST(nd AS BIGINT) AS n_days, CAST(ad AS DOUBLE) AS avg_trips, 0.0 AS pct_change FROM s
UNION ALL SELECT 'rainy', nr, ar, CASE WHEN ad = 0 THEN 0 ELSE 100.0 * (ar - ad) / ad END FROM s
UNION ALL SELECT 'heavy', nh, ah, CASE WHEN ad = 0 THEN 0 ELSE 100.0 * (ah - ad) / ad END FROM s
"""

RAIN_ELASTICITY_SQL = f"""
WITH d AS ({DAILY_TRIPS_WEATHER_SQL}),
r AS (
  SELECT count(*) FILTER (WHERE precipitation_mm IS NOT NULL) AS n_pairs,
         corr(trip_count, precipitation_mm) AS c FROM d
),
g AS (SELECT n_pairs, CASE WHEN (CAST(c AS VARCHAR) = 'nan') THEN NULL ELSE c END AS correlation FROM r)
SELECT CAST(n_pairs AS BIGINT) AS n_pairs, correlation,
       CASE WHEN correlation < -0.3 THEN 'ELASTIC' WHEN correlation < -0.1 THEN 'MODERATELY ELASTIC'
            WHEN correlation > 0.1 THEN 'INVERSE ELASTIC' ELSE 'INELASTIC' END AS elasticity_interpretation
FROM g
"""

RAIN_TREND_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_TRIPS_WEATHER_SQL}) WHERE precipitation_mm IS NOT NULL),
f AS (
  SELECT regr_slope(trip_count, precipitation_mm) AS slope, regr_intercept(trip_count, precipitation_mm) AS intercept,
         min(precipitation_mm) AS lo, max(precipitation_mm) AS hi FROM d
)
SELECT CAST(i AS INT) AS i, lo + i * (hi - lo) / 99.0 AS x, intercept + slope * (lo + i * (hi - lo) / 99.0) AS y_fit,
       slope, intercept
FROM f, range(100) t(i) WHERE hi > lo
"""

WETTEST_MONTH_SQL = f"""
WITH m AS (
  SELECT CAST(month(date) AS INT) AS month, sum(coalesce(precipitation_mm, 0)) AS p
  FROM ({DAILY_TRIPS_WEATHER_SQL}) GROUP BY 1
)
SELECT month, strftime(make_date(2000, month, 1), '%B') AS month_name, p AS precipitation_mm
FROM m ORDER BY p DESC, month LIMIT 1
"""

RAIN_ELASTICITY_REPORT_SQL = f"""
WITH d AS ({DAILY_TRIPS_WEATHER_SQL}),
e AS ({RAIN_ELASTICITY_SQL}),
s AS (
  SELECT count(*) FILTER (WHERE precipitation_mm < 1) AS nd, coalesce(avg(trip_count) FILTER (WHERE precipitation_mm < 1), 0) AS ad,
         count(*) FILTER (WHERE precipitation_mm >= 1) AS nr, coalesce(avg(trip_count) FILTER (WHERE precipitation_mm >= 1), 0) AS ar
  FROM d
),
w AS ({WETTEST_MONTH_SQL})
SELECT e.correlation, e.elasticity_interpretation, CAST(ad AS DOUBLE) AS avg_trips_dry_days,
       CAST(ar AS DOUBLE) AS avg_trips_rainy_days,
       CASE WHEN ad = 0 THEN 0.0 ELSE 100.0 * (ar - ad) / ad END AS pct_change_rainy,
       CAST(nd AS BIGINT) AS num_dry_days, CAST(nr AS BIGINT) AS num_rainy_days,
       w.month_name AS wettest_month, w.precipitation_mm AS wettest_month_precipitation_mm
FROM e CROSS JOIN s LEFT JOIN w ON true
"""


def hourly_zone_demand(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yellow pickups per zone and hour of the week before and after the toll: where and when demand moved."""
    return ops.hourly_zone_demand(read_trips(spark, data_dir, "yellow"), cfg)


HOURLY_ZONE_DEMAND_SQL = """
WITH d AS (
  SELECT CAST(x AS DATE) AS day, (isodow(x) - 1) AS wd, x >= DATE '2025-01-01' AS later
  FROM (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY)) AS x
        UNION ALL SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-03-31', INTERVAL 1 DAY)))
), days AS (
  SELECT wd, count(*) FILTER (WHERE NOT later) AS b, count(*) FILTER (WHERE later) AS a FROM d GROUP BY wd
), t AS (
  SELECT PULocationID AS zone_id, wd, CAST(24 * wd + hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_week,
         CAST(count(*) FILTER (WHERE NOT later) AS BIGINT) AS n_before, CAST(count(*) FILTER (WHERE later) AS BIGINT) AS n_after
  FROM yellow_trips JOIN d ON CAST(tpep_pickup_datetime AS DATE) = day
  WHERE PULocationID IS NOT NULL GROUP BY 1, 2, 3
)
SELECT zone_id, hour_of_week, n_before, n_after, n_before / b AS avg_before, n_after / a AS avg_after,
       n_after / a - n_before / b AS change
FROM t JOIN days USING (wd)
"""
