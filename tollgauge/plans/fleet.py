"""Fleet volume jobs: monthly yellow-versus-green share, totals, first-quarter change,
surcharge revenue, file coverage, distinct zone pairs and the missing-month estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import fleet as ops
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.trips import read_all_trips, yearly_trips, yearly_all_trips


def monthly_fleet_share(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips per pickup month of year for both fleets' files of the year, with shares."""
    return ops.monthly_fleet_share(yearly_all_trips(spark, data_dir, cfg))


def fleet_totals(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.fleet_totals(yearly_all_trips(spark, data_dir, cfg))


def fleet_share_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Save the monthly comparison as a headed CSV and the year/first-quarter totals as JSON."""
    trips = yearly_all_trips(spark, data_dir, cfg)
    out_dir = out_dir or run_folder(spark, "fleet_share_report")
    monthly = sinks.write_csv(ops.monthly_fleet_share(trips).orderBy("month"), f"{out_dir}/yellow_green_comparison")
    sinks.write_json(ops.totals_of_months(monthly), f"{out_dir}/fleet_totals")
    return monthly


def q1_decline(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.q1_decline(read_all_trips(spark, data_dir), cfg)


def impute_missing_month(
    spark: SparkSession, data_dir: str, target_month: str = "2025-12", cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    return ops.impute_missing_month(read_all_trips(spark, data_dir), target_month, cfg)


def surcharge_revenue(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.surcharge_revenue(yearly_trips(spark, data_dir, "yellow", cfg))


def surcharge_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.surcharge_revenue_monthly(read_all_trips(spark, data_dir))


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_zone_pairs(read_all_trips(spark, data_dir))


def month_coverage(
    spark: SparkSession, data_dir: str, first_month: str = "2025-01", last_month: str = "2025-12"
) -> DataFrame:
    return ops.month_coverage(read_all_trips(spark, data_dir), first_month, last_month)


_BOTH = """
  SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup, source_month, fare_amount,
         congestion_surcharge, PULocationID AS pu, DOLocationID AS dol FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, source_month, fare_amount, congestion_surcharge,
         PULocationID, DOLocationID FROM green_trips
"""

MONTHLY_FLEET_SHARE_SQL = f"""
WITH t AS ({_BOTH}), c AS (
  SELECT CAST(month(pickup) AS INT) AS month,
         count(*) FILTER (WHERE taxi_type = 'yellow') AS y, count(*) FILTER (WHERE taxi_type = 'green') AS g
  FROM t WHERE source_month LIKE '2025%' GROUP BY 1
)
SELECT month, CAST(y AS BIGINT) AS yellow_trips, CAST(g AS BIGINT) AS green_trips, CAST(y + g AS BIGINT) AS total_trips,
       100.0 * y / (y + g) AS yellow_pct, 100.0 * g / (y + g) AS green_pct,
       strftime(make_date(2000, month, 1), '%b') AS month_name
FROM c
"""

FLEET_TOTALS_SQL = f"""
WITH t AS ({_BOTH}), a AS (
  SELECT count(*) FILTER (WHERE taxi_type = 'yellow') AS y, count(*) FILTER (WHERE taxi_type = 'green') AS g,
         count(*) FILTER (WHERE taxi_type = 'yellow' AND month(pickup) <= 3) AS qy,
         count(*) FILTER (WHERE taxi_type = 'green' AND month(pickup) <= 3) AS qg
  FROM t WHERE source_month LIKE '2025%'
)
SELECT CAST(y AS BIGINT) AS yellow_total, CAST(g AS BIGINT) AS green_total, CAST(y + g AS BIGINT) AS total,
       CASE WHEN y + g = 0 THEN 0.0 ELSE 100.0 * y / (y + g) END AS yellow_share_pct,
       CASE WHEN y + g = 0 THEN 0.0 ELSE 100.0 * g / (y + g) END AS green_share_pct,
       CAST(qy AS BIGINT) AS q1_yellow, CAST(qg AS BIGINT) AS q1_green
FROM a
"""

Q1_DECLINE_SQL = f"""
WITH t AS ({_BOTH}), f AS (SELECT * FROM (VALUES ('yellow'), ('green')) v(taxi_type)),
c AS (
  SELECT taxi_type,
         count(*) FILTER (WHERE pickup >= TIMESTAMP '2024-01-01' AND pickup < TIMESTAMP '2024-04-01') AS b,
         count(*) FILTER (WHERE pickup >= TIMESTAMP '2025-01-01' AND pickup < TIMESTAMP '2025-04-01') AS a
  FROM t GROUP BY taxi_type
)
SELECT f.taxi_type, CAST(coalesce(b, 0) AS BIGINT) AS q1_2024, CAST(coalesce(a, 0) AS BIGINT) AS q1_2025,
       CASE WHEN coalesce(b, 0) = 0 THEN NULL ELSE 100.0 * (coalesce(a, 0) - b) / b END AS pct_change
FROM f LEFT JOIN c USING (taxi_type)
"""

IMPUTE_MISSING_MONTH_SQL = f"""
WITH t AS ({_BOTH}),
missing AS (
  SELECT taxi_type FROM (VALUES ('yellow'), ('green')) v(taxi_type)
  WHERE taxi_type NOT IN (SELECT taxi_type FROM t WHERE source_month = '2025-12')
),
src AS (
  SELECT taxi_type, day(pickup) AS d, source_month, fare_amount FROM t
  WHERE source_month IN ('2024-12', '2023-12') AND strftime(pickup, '%Y-%m') = source_month
),
c AS (
  SELECT taxi_type, d,
         count(*) FILTER (WHERE source_month = '2024-12') AS n1, count(*) FILTER (WHERE source_month = '2023-12') AS n2,
         coalesce(sum(fare_amount) FILTER (WHERE source_month = '2024-12'), 0) AS f1,
         coalesce(sum(fare_amount) FILTER (WHERE source_month = '2023-12'), 0) AS f2
  FROM src GROUP BY taxi_type, d
)
SELECT taxi_type, make_date(2025, 12, CAST(d AS INT)) AS date, CAST(0.3 * n2 + 0.7 * n1 AS DOUBLE) AS imputed_trips,
       0.3 * f2 + 0.7 * f1 AS imputed_fare, true AS is_imputed
FROM c WHERE taxi_type IN (SELECT taxi_type FROM missing)
"""

SURCHARGE_REVENUE_SQL = """
SELECT CAST(coalesce(sum(congestion_surcharge), 0) AS DOUBLE) AS total_surcharge_revenue
FROM yellow_trips WHERE source_month LIKE '2025%'
"""

SURCHARGE_REVENUE_MONTHLY_SQL = f"""
WITH t AS ({_BOTH})
SELECT taxi_type, source_month, CAST(coalesce(sum(congestion_surcharge), 0) AS DOUBLE) AS revenue,
       CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS n_charged,
       CAST(count(*) FILTER (WHERE congestion_surcharge < 0) AS BIGINT) AS n_refunded
FROM t GROUP BY taxi_type, source_month
"""

MONTH_COVERAGE_SQL = f"""
WITH t AS ({_BOTH}),
g AS (
  SELECT f.taxi_type, strftime(m, '%Y-%m') AS source_month
  FROM (VALUES ('yellow'), ('green')) f(taxi_type),
       (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS m)
),
c AS (SELECT taxi_type, source_month, count(*) AS n FROM t GROUP BY 1, 2)
SELECT g.taxi_type, g.source_month, CAST(coalesce(n, 0) AS BIGINT) AS n_trips, coalesce(n, 0) > 0 AS is_present
FROM g LEFT JOIN c USING (taxi_type, source_month)
"""
