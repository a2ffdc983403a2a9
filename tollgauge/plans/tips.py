"""Tip jobs: tip share of the fare per trip and per month, and its link to the surcharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.operators import tips as ops
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.trips import yearly_trips


def _with_pct(spark, data_dir, cfg):
    return ops.tip_pct(yearly_trips(spark, data_dir, "yellow", cfg))


def tip_pct(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return _with_pct(spark, data_dir, cfg).select(
        "pickup_datetime", "fare_amount", "tip_amount", "congestion_surcharge", "tip_pct", "month"
    )


def monthly_tips(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.monthly_tips(_with_pct(spark, data_dir, cfg))


def tip_surcharge_correlation(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return ops.tip_surcharge_correlation(ops.monthly_tips(_with_pct(spark, data_dir, cfg)), cfg)


def tip_crowding_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Monthly tip table with the surcharge-tip correlation on every row, saved as CSV."""
    monthly = ops.monthly_tips(_with_pct(spark, data_dir, cfg)).cache()
    corr = ops.tip_surcharge_correlation(monthly, cfg).select("correlation")
    # A one-row frame joins at most twelve monthly rows.
    table = monthly.crossJoin(F.broadcast(corr)).orderBy("month")
    out_dir = out_dir or run_folder(spark, "tip_crowding_report")
    saved = sinks.write_csv(table, f"{out_dir}/tip_surcharge_analysis")
    monthly.unpersist()
    return saved


_PCT = """
  SELECT tpep_pickup_datetime AS pickup_datetime, fare_amount, tip_amount, congestion_surcharge,
         CASE WHEN 100.0 * tip_amount / fare_amount < 0 THEN 0.0
              WHEN 100.0 * tip_amount / fare_amount > 100 THEN 100.0
              ELSE 100.0 * tip_amount / fare_amount END AS tip_pct,
         CAST(month(tpep_pickup_datetime) AS INT) AS month
  FROM yellow_trips WHERE source_month LIKE '2025%' AND fare_amount > 0
"""

TIP_PCT_SQL = _PCT

MONTHLY_TIPS_SQL = f"""
SELECT month, avg(tip_pct) AS avg_tip_pct, avg(congestion_surcharge) AS avg_surcharge,
       avg(tip_amount) AS avg_tip_amount, avg(fare_amount) AS avg_fare,
       strftime(make_date(2000, month, 1), '%b') AS month_name
FROM ({_PCT}) GROUP BY month
"""

TIP_SURCHARGE_CORRELATION_SQL = f"""
WITH m AS ({MONTHLY_TIPS_SQL}),
r AS (
  SELECT count(*) FILTER (WHERE avg_surcharge IS NOT NULL AND avg_tip_pct IS NOT NULL) AS n_months,
         CASE WHEN isnan(corr(avg_tip_pct, avg_surcharge)) THEN NULL ELSE corr(avg_tip_pct, avg_surcharge) END AS correlation
  FROM m
)
SELECT CAST(n_months AS BIGINT) AS n_months, correlation,
       CASE WHEN correlation < -0.3 THEN 'NEGATIVE' WHEN correlation > 0.3 THEN 'POSITIVE' ELSE 'WEAK' END AS label
FROM r
"""

TIP_CROWDING_REPORT_SQL = f"""
WITH m AS ({MONTHLY_TIPS_SQL})
SELECT m.*, (SELECT CASE WHEN CAST(corr(avg_tip_pct, avg_surcharge) AS VARCHAR) = 'nan' THEN NULL
                         ELSE corr(avg_tip_pct, avg_surcharge) END FROM m) AS correlation
FROM m
"""
