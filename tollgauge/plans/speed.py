"""Speed jobs: plausible toll-area trips, the hour-by-weekday speed grid, its matrix,
bands, quantiles, and the comparison of the first quarters before and after the toll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions.columns import day_name
from tollgauge.operators import speed as ops
from tollgauge.operators import tollarea
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_toll_area
from tollgauge.sources.trips import read_trips, within_pickup_window


def _valid(spark, data_dir, cfg, year):
    trips = within_pickup_window(read_trips(spark, data_dir, "yellow", year), cfg)
    zt = tollarea.zone_trips(tollarea.with_toll_flags(trips, read_toll_area(spark, data_dir), cfg))
    return ops.valid_speed_trips(zt, cfg)


def valid_speed_trips(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return _valid(spark, data_dir, cfg, cfg.year).select(
        "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
        "trip_distance", "speed_mph", "hour", "day_of_week",
    )


def velocity_grid(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.velocity_grid(_valid(spark, data_dir, cfg, cfg.year))


def velocity_pivot(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.pivot_grid(ops.velocity_grid(_valid(spark, data_dir, cfg, cfg.year)))


def velocity_bands(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.bands(ops.velocity_grid(_valid(spark, data_dir, cfg, cfg.year)), cfg=cfg)


def velocity_heatmap_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Save the grid with day names as a headed CSV and the three bands as JSON."""
    grid = ops.velocity_grid(_valid(spark, data_dir, cfg, cfg.year))
    out_dir = out_dir or run_folder(spark, "velocity_heatmap_report")
    table = grid.select("hour", "day_of_week", day_name("day_of_week").alias("day_name"), "speed_mph")
    saved = sinks.write_csv(table.orderBy("day_of_week", "hour"), f"{out_dir}/velocity_data")
    sinks.write_json(ops.bands(saved, cfg=cfg), f"{out_dir}/velocity_bands")
    return saved


def velocity_comparison(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    valid = ops.with_period(_valid(spark, data_dir, cfg, None), cfg)
    return ops.comparison(valid)


def speed_change(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    valid = ops.with_period(_valid(spark, data_dir, cfg, None), cfg)
    return ops.speed_change(valid, cfg)


def approx_speed_quantiles(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.speed_quantiles(_valid(spark, data_dir, cfg, cfg.year))


def _valid_sql(where: str) -> str:
    return f"""
  SELECT * FROM (
    SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
           CASE WHEN (CAST(trip_distance AS VARCHAR) = 'nan') THEN NULL ELSE trip_distance END AS trip_distance,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 3600.0 AS hours,
           CAST(hour(tpep_pickup_datetime) AS INT) AS hour, CAST(isodow(tpep_pickup_datetime) - 1 AS INT) AS day_of_week
    FROM yellow_trips
    WHERE {where}
      AND (PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area))
  ) WHERE hours > 0.01 AND hours < 3 AND trip_distance > 0
    AND trip_distance / hours > 0 AND trip_distance / hours < 65
"""


VALID_SPEED_TRIPS_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, trip_distance,
       trip_distance / hours AS speed_mph, hour, day_of_week
FROM ({_valid_sql("source_month LIKE '2025%'")})
"""

VELOCITY_GRID_SQL = f"""
SELECT hour, day_of_week, avg(speed_mph) AS speed_mph FROM ({VALID_SPEED_TRIPS_SQL}) GROUP BY 1, 2
"""

VELOCITY_BANDS_SQL = f"""
SELECT avg(speed_mph) AS overall_mph,
       avg(speed_mph) FILTER (WHERE hour IN (8, 9)) AS peak_mph,
       avg(speed_mph) FILTER (WHERE hour IN (22, 23, 0, 1, 2, 3, 4, 5, 6)) AS off_peak_mph
FROM ({VELOCITY_GRID_SQL})
"""

VELOCITY_PIVOT_SQL = (
    "SELECT day_of_week, "
    + ", ".join(f"max(speed_mph) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in range(24))
    + f" FROM ({VELOCITY_GRID_SQL}) GROUP BY day_of_week"
)

_PERIOD_VALID = f"""
  SELECT *, trip_distance / hours AS speed_mph,
         CASE WHEN pickup_datetime < TIMESTAMP '2024-04-01' THEN '2024' ELSE '2025' END AS period
  FROM ({_valid_sql("((tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01') OR (tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-04-01'))")})
"""

VELOCITY_COMPARISON_SQL = (
    f"WITH g AS (SELECT period, day_of_week, hour, avg(speed_mph) AS s FROM ({_PERIOD_VALID}) GROUP BY 1, 2, 3) "
    "SELECT period, day_of_week, "
    + ", ".join(f"max(s) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in range(24))
    + ", (SELECT min(s) FROM g) AS scale_min, (SELECT max(s) FROM g) AS scale_max FROM g GROUP BY period, day_of_week"
)

SPEED_CHANGE_SQL = f"""
WITH g AS (SELECT period, day_of_week, hour, avg(speed_mph) AS s FROM ({_PERIOD_VALID}) GROUP BY 1, 2, 3),
b AS (
  SELECT period, avg(s) AS overall, avg(s) FILTER (WHERE hour IN (8, 9)) AS peak,
         avg(s) FILTER (WHERE hour IN (22, 23, 0, 1, 2, 3, 4, 5, 6)) AS off_peak
  FROM g GROUP BY period
),
l AS (
  SELECT 'overall' AS band, (SELECT overall FROM b WHERE period = '2024') AS bf, (SELECT overall FROM b WHERE period = '2025') AS af
  UNION ALL SELECT 'peak', (SELECT peak FROM b WHERE period = '2024'), (SELECT peak FROM b WHERE period = '2025')
  UNION ALL SELECT 'off_peak', (SELECT off_peak FROM b WHERE period = '2024'), (SELECT off_peak FROM b WHERE period = '2025')
)
SELECT band, bf AS mph_before, af AS mph_after, af - bf AS delta_mph,
       CASE WHEN bf = 0 THEN NULL ELSE 100.0 * (af - bf) / bf END AS pct_change
FROM l
"""

VELOCITY_HEATMAP_REPORT_SQL = f"""
SELECT hour, day_of_week, dayname(DATE '2024-01-01' + day_of_week) AS day_name, speed_mph
FROM ({VELOCITY_GRID_SQL})
"""
