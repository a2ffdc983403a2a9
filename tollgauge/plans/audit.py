"""The whole audit of a year in one run: seven saved results from one pass over each fleet's trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions.columns import day_name, short_month_name
from tollgauge.operators import audit, compliance, demand, fleet, tollarea, zones
from tollgauge.plans.demand import rain_record
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_toll_area, read_weather_daily, read_zone_lookup, read_zone_lookup_raw
from tollgauge.sources.trips import yearly_trips

SAVED_AS_JSON = ("leakage_audit_results", "rain_elasticity_results")


def audit_results(
    spark: SparkSession, data_dir: str, sums: DataFrame, green_months: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each result with the number of trips it rests on (one row, ``n_trips``), from stored sums."""
    toll = read_toll_area(spark, data_dir)
    by = {name: audit.grouped_by(sums, name) for name in audit.GROUPINGS}

    touching = by["pickup_zone"].filter("n_touching > 0").select(
        F.col("pickup_location_id").alias("location_id"), F.col("n_touching").alias("n_trips"), "n_paid", "n_uncharged")
    months = by["month"].select("month", F.col("n_trips").alias("yellow_trips")).join(green_months, "month", "full")
    months = months.select("month", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("yellow_trips", "green_trips")])
    dropoffs = by["dropoff_zone"].filter("dropoff_location_id IS NOT NULL").select(
        F.col("dropoff_location_id").alias("zone_id"), F.col("n_trips").alias("dropoff_count"))
    speeds = by["hour"].filter("n_speeds > 0")
    tips = by["month"].filter("n_fares > 0")
    days = demand.daily_trips_weather(
        by["date"].select("date", F.col("n_trips").alias("trip_count")), read_weather_daily(spark, data_dir), cfg)

    def trips(counts: DataFrame, name: str) -> DataFrame:
        return counts.agg(F.coalesce(F.sum(name), F.lit(0)).alias("n_trips"))

    shares = fleet.shares_of_counts(months)
    return {
        "leakage_audit_results": (compliance.leakage_record(touching, read_zone_lookup(spark, data_dir), cfg), trips(touching, "n_trips")),
        "yellow_green_comparison": (shares.orderBy("month"), trips(shares, "total_trips")),
        "border_effect_data": (
            zones.border_effect_table(dropoffs, read_zone_lookup_raw(spark, data_dir), toll, cfg).orderBy("zone_id"),
            trips(dropoffs, "dropoff_count")),
        "velocity_data": (
            speeds.select("hour", "day_of_week", day_name("day_of_week").alias("day_name"), "speed_mph")
            .orderBy("day_of_week", "hour"), trips(speeds, "n_speeds")),
        "tip_surcharge_analysis": (
            tips.select("month", "avg_tip_pct", "avg_surcharge", "avg_tip_amount", "avg_fare",
                        short_month_name("month").alias("month_name")).orderBy("month"), trips(tips, "n_fares")),
        "rain_elasticity_results": (rain_record(days, cfg), trips(days, "trip_count")),
        "weather_trip_correlation": (days.orderBy("date"), trips(days, "trip_count")),
    }


def full_audit_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the audit of the year and save its results; returns their sizes and the trips behind them.

    The two records are saved as JSON, the tables as CSV with a header.
    """
    out_dir = out_dir or run_folder(spark, "full_audit_run")
    yellow = tollarea.with_toll_flags(yearly_trips(spark, data_dir, "yellow", cfg), read_toll_area(spark, data_dir), cfg)
    sums = sinks.write_parquet(audit.audit_sums(yellow, cfg), f"{out_dir}/sums/yellow")
    green = yearly_trips(spark, data_dir, "green", cfg).groupBy(F.month("pickup_datetime").alias("month"))
    green = sinks.write_parquet(green.agg(F.count("*").alias("green_trips")), f"{out_dir}/sums/green")
    report = None
    for name, (result, n_trips) in audit_results(spark, data_dir, sums, green, cfg).items():
        write = sinks.write_json if name in SAVED_AS_JSON else sinks.write_csv
        saved = write(result, f"{out_dir}/{name}").agg(F.count("*").alias("n_rows"))
        row = saved.join(n_trips).select(F.lit(name).alias("result"), "n_rows", "n_trips")
        report = row if report is None else report.unionByName(row)
    return report


_YELLOW = "SELECT count(*) FROM yellow_trips WHERE source_month LIKE '2025%'"
_TOUCHING = "(PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area))"
_HOURS = "((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600e6)"
_VALID = f"""source_month LIKE '2025%' AND {_TOUCHING} AND {_HOURS} > 0.01 AND {_HOURS} < 3 AND trip_distance > 0
  AND CAST(trip_distance AS VARCHAR) <> 'nan' AND trip_distance / {_HOURS} < 65"""
_FARES = "source_month LIKE '2025%' AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) <> 'nan'"
_WITH_WEATHER = "CAST(tpep_pickup_datetime AS DATE) IN (SELECT date FROM weather_daily)"

FULL_AUDIT_RUN_SQL = f"""
SELECT 'leakage_audit_results' AS result, 1 AS n_rows, ({_YELLOW} AND {_TOUCHING}) AS n_trips
UNION ALL
SELECT 'yellow_green_comparison', count(DISTINCT month(pickup)), count(*)
FROM (SELECT tpep_pickup_datetime AS pickup FROM yellow_trips WHERE source_month LIKE '2025%'
      UNION ALL SELECT lpep_pickup_datetime FROM green_trips WHERE source_month LIKE '2025%')
UNION ALL
SELECT 'border_effect_data', count(DISTINCT DOLocationID), count(DOLocationID) FROM yellow_trips WHERE source_month LIKE '2025%'
UNION ALL
SELECT 'velocity_data', count(DISTINCT (hour(tpep_pickup_datetime), dayofweek(tpep_pickup_datetime))), count(*)
FROM yellow_trips WHERE {_VALID}
UNION ALL
SELECT 'tip_surcharge_analysis', count(DISTINCT month(tpep_pickup_datetime)), count(*) FROM yellow_trips WHERE {_FARES}
UNION ALL
SELECT 'rain_elasticity_results', 1, ({_YELLOW} AND {_WITH_WEATHER})
UNION ALL
SELECT 'weather_trip_correlation', count(DISTINCT CAST(tpep_pickup_datetime AS DATE)), count(*)
FROM yellow_trips WHERE source_month LIKE '2025%' AND {_WITH_WEATHER}
"""
