"""What the toll changed in the toll area, and what cleaning changes in the audit's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import effects as ops
from tollgauge.sources.dimensions import read_toll_area
from tollgauge.sources.trips import read_raw_trips, read_trips, trip_file_glob, within_pickup_window


def toll_effect_estimate(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Effect of the toll on drop-offs, speeds and tips in the toll area, with standard errors."""
    trips = within_pickup_window(read_trips(spark, data_dir, "yellow"), cfg)
    return ops.toll_effect(trips, read_toll_area(spark, data_dir), cfg)


def cleaning_effect_report(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headline figures of the year with and without repeated rows, stray months and ghost trips."""
    raw = read_raw_trips(spark, trip_file_glob(data_dir, "yellow"), "yellow", cfg.year)
    return ops.cleaning_effect(raw, read_toll_area(spark, data_dir), cfg)


TOLL_EFFECT_ESTIMATE_SQL = """
WITH t AS (
  SELECT DOLocationID AS zone, CASE WHEN CAST(trip_distance AS VARCHAR) <> 'nan' THEN trip_distance END AS d,
         CASE WHEN CAST(fare_amount AS VARCHAR) <> 'nan' THEN fare_amount END AS fare,
         CASE WHEN CAST(tip_amount AS VARCHAR) <> 'nan' THEN tip_amount END AS tip,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600e6 AS hours,
         tpep_pickup_datetime >= '2025-01-01' AS later
  FROM yellow_trips
  WHERE DOLocationID IS NOT NULL AND (tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-04-01'
        OR tpep_pickup_datetime >= '2025-01-01' AND tpep_pickup_datetime < '2025-04-01')
), v AS (
  SELECT zone, later, CAST(count(*) AS DOUBLE) AS dropoffs,
         avg(d / hours) FILTER (WHERE hours > 0.01 AND hours < 3 AND d > 0 AND d / hours > 0 AND d / hours < 65) AS speed,
         avg(greatest(0.0, least(100.0, 100.0 * tip / fare))) FILTER (WHERE fare > 0 AND tip IS NOT NULL) AS tip_pct
  FROM t GROUP BY zone, later
), m AS (UNPIVOT v ON dropoffs, speed, tip_pct INTO NAME measure VALUE x), c AS (
  SELECT measure, zone IN (SELECT location_id FROM toll_area) AS inside,
         ln(max(x) FILTER (WHERE later) / max(x) FILTER (WHERE NOT later)) AS change
  FROM m WHERE x > 0 GROUP BY measure, zone HAVING count(*) = 2
), s AS (
  SELECT measure, count(*) FILTER (WHERE inside) AS n_in, count(*) FILTER (WHERE NOT inside) AS n_out,
         avg(change) FILTER (WHERE inside) AS c_in, avg(change) FILTER (WHERE NOT inside) AS c_out,
         var_samp(change) FILTER (WHERE inside) AS v_in, var_samp(change) FILTER (WHERE NOT inside) AS v_out
  FROM c GROUP BY measure
)
SELECT measure, coalesce(n_in, 0) AS n_inside, coalesce(n_out, 0) AS n_outside, c_in AS change_inside,
       c_out AS change_outside, c_in - c_out AS effect, sqrt(v_in / n_in + v_out / n_out) AS std_error
FROM (VALUES ('dropoffs'), ('speed'), ('tip_pct')) AS names(measure) LEFT JOIN s USING (measure)
"""

_COLUMNS = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, PULocationID, DOLocationID,
  payment_type, source_month"""
_DOUBLES = """passenger_count trip_distance RatecodeID fare_amount extra mta_tax tip_amount tolls_amount
  improvement_surcharge total_amount congestion_surcharge Airport_fee""".split()

CLEANING_EFFECT_REPORT_SQL = f"""
WITH t AS (
  SELECT {_COLUMNS}, {', '.join(f"CASE WHEN CAST({c} AS VARCHAR) <> 'nan' THEN {c} END AS {c}" for c in _DOUBLES)}
  FROM yellow_trips WHERE source_month LIKE '2025%'
), v AS (
  SELECT 'raw' AS version, * FROM t
  UNION ALL SELECT 'no_repeats', * FROM (SELECT DISTINCT * FROM t)
  UNION ALL SELECT 'no_strays', * FROM t
  UNION ALL SELECT 'no_ghosts', * FROM t
  UNION ALL SELECT 'clean', * FROM (SELECT DISTINCT * FROM t)
), f AS (
  SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') <> source_month AS stray,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS secs,
         coalesce(secs <> 0 AND trip_distance / (secs / 3600) > 65, false) OR coalesce(secs < 60 AND fare_amount > 20, false)
         OR coalesce(trip_distance = 0 AND fare_amount > 0, false) AS ghost,
         PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area) AS touching
  FROM v
), k AS (
  SELECT * FROM f
  WHERE NOT (stray AND version IN ('no_strays', 'clean')) AND NOT (ghost AND version IN ('no_ghosts', 'clean'))
), m AS (
  SELECT version, avg(greatest(0.0, least(100.0, 100.0 * tip_amount / fare_amount))) FILTER (WHERE tip_amount IS NOT NULL) AS tip,
         avg(congestion_surcharge) AS surcharge
  FROM k WHERE fare_amount > 0 GROUP BY version, month(tpep_pickup_datetime)
), r AS (SELECT version, corr(tip, surcharge) AS r FROM m GROUP BY version), s AS (
  SELECT version, count(*) AS n_trips,
         coalesce(100.0 * count(*) FILTER (WHERE touching AND congestion_surcharge > 0) / nullif(count(*) FILTER (WHERE touching), 0), 0) AS rate,
         coalesce(sum(congestion_surcharge), 0) AS revenue
  FROM k GROUP BY version
)
SELECT version, coalesce(n_trips, 0) AS n_trips, coalesce(rate, 0) AS compliance_rate,
       coalesce(revenue, 0) AS total_surcharge_revenue, CASE WHEN CAST(r AS VARCHAR) <> 'nan' THEN r END AS tip_correlation
FROM (VALUES ('raw'), ('no_repeats'), ('no_strays'), ('no_ghosts'), ('clean')) AS names(version)
LEFT JOIN s USING (version) LEFT JOIN r USING (version)
"""
