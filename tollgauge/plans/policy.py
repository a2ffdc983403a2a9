"""Jobs behind decisions on the toll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import policy as ops
from tollgauge.operators import tollarea
from tollgauge.plans.geo import bordering_ids
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_toll_area, read_weather_daily
from tollgauge.sources.trips import (
    clean_nan, read_all_trips, read_raw_trips, read_trips, standardize, trip_file_glob, union_fleets, yearly_trips,
)


def _with_border(spark: SparkSession, data_dir: str, trips: DataFrame, cfg: AuditConfig) -> DataFrame:
    # The search for bordering zones runs once; its result is at most one row per zone.
    border = sinks.write_parquet(bordering_ids(spark, data_dir, cfg), run_folder(spark, "bordering_ids"))
    return ops.with_border_flag(tollarea.with_toll_flags(trips, read_toll_area(spark, data_dir), cfg), border, cfg)


def border_avoidance(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether trips from outside the toll area stop just before its border since the toll."""
    return ops.border_avoidance(_with_border(spark, data_dir, read_trips(spark, data_dir, "yellow"), cfg), cfg)


def unrecorded_surcharges(
    spark: SparkSession, data_dir: str, surcharge: float = 2.5, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Toll-area trips with a blank surcharge whose total contains one, per fleet and month."""
    fleets = []
    for fleet in ("yellow", "green"):
        raw = clean_nan(read_raw_trips(spark, trip_file_glob(data_dir, fleet), fleet))
        if "Airport_fee" not in raw.columns:
            raw = raw.withColumn("Airport_fee", F.lit(0.0))
        fleets.append(standardize(raw, fleet, keep=ops.OTHER_CHARGES))
    trips = tollarea.with_toll_flags(union_fleets(*fleets), read_toll_area(spark, data_dir), cfg)
    return ops.unrecorded_surcharges(tollarea.zone_trips(trips), surcharge)


def full_year_estimate(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips and surcharge revenue of the whole year, with a missing December imputed."""
    return ops.full_year_estimate(read_all_trips(spark, data_dir), cfg)


def route_time_change(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Travel times on the same routes before and after the toll."""
    trips = tollarea.with_toll_flags(read_trips(spark, data_dir, "yellow"), read_toll_area(spark, data_dir), cfg)
    return ops.route_time_change(trips, cfg)


def policy_revenue_estimate(
    spark: SparkSession, data_dir: str, fees: dict[str, float] = ops.FEES, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """What collecting missing surcharges, a heavy-rain surcharge and a border fee would have earned."""
    trips = _with_border(spark, data_dir, yearly_trips(spark, data_dir, "yellow", cfg), cfg)
    return ops.policy_revenue(trips, read_weather_daily(spark, data_dir), fees, cfg)


def _number(column: str) -> str:
    return f"CASE WHEN CAST({column} AS VARCHAR) <> 'nan' THEN {column} END"


_TOUCHING = "(PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area))"
_GAP = " - ".join(_number(c) for c in (
    "total_amount", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"))


def _surcharges(fleet: str, airport_fee: str) -> str:
    return f"""
SELECT '{fleet}' AS taxi_type, source_month, count(*) AS n_trips, count(*) FILTER (WHERE s > 0) AS n_paid,
       count(*) FILTER (WHERE s IS NULL) AS n_blank, count(*) FILTER (WHERE s IS NULL AND round(100 * gap) >= 250) AS n_found,
       100.0 * n_paid / n_trips AS recorded_rate, 100.0 * (n_paid + n_found) / n_trips AS corrected_rate
FROM (SELECT source_month, {_number('congestion_surcharge')} AS s, {_GAP} - coalesce({airport_fee}, 0) AS gap
      FROM {fleet}_trips WHERE {_TOUCHING})
GROUP BY source_month"""


UNRECORDED_SURCHARGES_SQL = _surcharges("yellow", _number("Airport_fee")) + " UNION ALL " + _surcharges("green", "0")

FULL_YEAR_ESTIMATE_SQL = f"""
WITH t AS (
  SELECT 'yellow' AS taxi_type, source_month AS m, tpep_pickup_datetime AS pickup, {_number('congestion_surcharge')} AS s FROM yellow_trips
  UNION ALL SELECT 'green', source_month, lpep_pickup_datetime, {_number('congestion_surcharge')} FROM green_trips
), g AS (
  SELECT taxi_type, '2025-' || lpad(CAST(i AS VARCHAR), 2, '0') AS period,
         i = 12 AND NOT EXISTS (SELECT 1 FROM t WHERE t.taxi_type = f.taxi_type AND m = '2025-12') AS is_imputed
  FROM (VALUES ('yellow'), ('green')) AS f(taxi_type), range(1, 13) AS r(i)
), v AS (
  SELECT taxi_type, period, is_imputed, CASE WHEN is_imputed THEN 0.3 * count(*) FILTER (WHERE m = '2023-12' AND strftime(pickup, '%Y-%m') = m)
                                      + 0.7 * count(*) FILTER (WHERE m = '2024-12' AND strftime(pickup, '%Y-%m') = m)
                   ELSE count(*) FILTER (WHERE m = period) END AS n,
         CASE WHEN is_imputed THEN 0.3 * coalesce(sum(s) FILTER (WHERE m = '2023-12' AND strftime(pickup, '%Y-%m') = m), 0)
                                 + 0.7 * coalesce(sum(s) FILTER (WHERE m = '2024-12' AND strftime(pickup, '%Y-%m') = m), 0)
              ELSE coalesce(sum(s) FILTER (WHERE m = period), 0) END AS revenue
  FROM g LEFT JOIN t USING (taxi_type) GROUP BY taxi_type, period, is_imputed
)
SELECT coalesce(taxi_type, 'all') AS taxi_type, coalesce(period, '2025') AS period, CAST(sum(n) AS DOUBLE) AS n_trips,
       CAST(sum(revenue) AS DOUBLE) AS revenue, bool_or(is_imputed) AS is_imputed
FROM v GROUP BY CUBE (taxi_type, period)
"""

ROUTE_TIME_CHANGE_SQL = f"""
WITH t AS (
  SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, hour(tpep_pickup_datetime) AS h, {_TOUCHING} AS touches_toll_area,
         tpep_pickup_datetime >= '2025-01-01' AS later, {_number('trip_distance')} AS d,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes
  FROM yellow_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND (tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-04-01'
         OR tpep_pickup_datetime >= '2025-01-01' AND tpep_pickup_datetime < '2025-04-01')
)
SELECT pickup_zone_id, dropoff_zone_id,
       CASE WHEN h IN (8, 9) THEN 'peak' WHEN h >= 22 OR h <= 6 THEN 'off_peak' ELSE 'other' END AS day_part, touches_toll_area,
       count(*) FILTER (WHERE NOT later) AS n_before, count(*) FILTER (WHERE later) AS n_after,
       median(minutes) FILTER (WHERE NOT later) AS minutes_before, median(minutes) FILTER (WHERE later) AS minutes_after,
       100 * (minutes_after - minutes_before) / minutes_before AS pct_change
FROM t WHERE minutes / 60 > 0.01 AND minutes < 180 AND d > 0 AND d / (minutes / 60) < 65
GROUP BY ALL HAVING n_before > 0 AND n_after > 0
"""

# The next two take the ids of the bordering zones, a list in parentheses, which needs geometry.
BORDER_AVOIDANCE_SQL = """
WITH t AS (
  SELECT PULocationID AS pickup_zone_id, tpep_pickup_datetime >= '2025-01-01' AS later,
         DOLocationID IN (SELECT location_id FROM toll_area) AS inside
  FROM yellow_trips
  WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT location_id FROM toll_area)
    AND (DOLocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN {border})
    AND (tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-04-01'
         OR tpep_pickup_datetime >= '2025-01-01' AND tpep_pickup_datetime < '2025-04-01')
)
SELECT pickup_zone_id, count(*) FILTER (WHERE inside AND NOT later) AS inside_before, count(*) FILTER (WHERE NOT inside AND NOT later) AS border_before,
       count(*) FILTER (WHERE inside AND later) AS inside_after, count(*) FILTER (WHERE NOT inside AND later) AS border_after,
       100.0 * border_before / nullif(border_before + inside_before, 0) AS border_pct_before,
       100.0 * border_after / nullif(border_after + inside_after, 0) AS border_pct_after, border_pct_after - border_pct_before AS shift
FROM t GROUP BY pickup_zone_id
"""

POLICY_REVENUE_ESTIMATE_SQL = f"""
WITH t AS (
  SELECT {_TOUCHING} AS touching, {_number('congestion_surcharge')} AS s, DOLocationID IN {{border}} AS border,
         CAST(tpep_pickup_datetime AS DATE) IN (SELECT date FROM weather_daily WHERE precipitation_mm >= 10 AND CAST(precipitation_mm AS VARCHAR) <> 'nan') AS wet
  FROM yellow_trips WHERE source_month LIKE '2025%'
), c AS (
  SELECT count(*) FILTER (WHERE touching AND coalesce(s, 0) = 0) AS missing_surcharge, count(*) FILTER (WHERE wet) AS heavy_rain,
         count(*) FILTER (WHERE border) AS border_dropoff, sum(s) AS revenue FROM t
)
SELECT measure, n AS n_trips, CAST(fee * n AS DOUBLE) AS added_revenue, CAST(100 * fee * n / nullif(revenue, 0) AS DOUBLE) AS pct_of_revenue
FROM c, (VALUES ('missing_surcharge', 2.5, (SELECT missing_surcharge FROM c)), ('heavy_rain', 1.5, (SELECT heavy_rain FROM c)),
                ('border_dropoff', 2.5, (SELECT border_dropoff FROM c))) AS f(measure, fee, n)
"""
