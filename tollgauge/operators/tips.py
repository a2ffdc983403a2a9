"""Tips as a share of the fare, and whether the surcharge crowds them out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions import columns as C


def tip_pct(trips: DataFrame) -> DataFrame:
    """Trips with a positive fare, with ``tip_pct`` clipped to [0, 100] and pickup ``month``."""
    return trips.filter(F.col("fare_amount") > 0).withColumns({
        "tip_pct": C.clipped_tip_pct("tip_amount", "fare_amount"),
        "month": F.month("pickup_datetime").cast("int"),
    })


def monthly_tips(with_pct: DataFrame) -> DataFrame:
    """Monthly means of tip %, surcharge, tip and fare, each skipping its own NULLs."""
    return with_pct.groupBy("month").agg(
        F.avg("tip_pct").alias("avg_tip_pct"),
        F.avg("congestion_surcharge").alias("avg_surcharge"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.avg("fare_amount").alias("avg_fare"),
    ).withColumn("month_name", C.short_month_name("month"))


def label_tip_correlation(r, cfg: AuditConfig = DEFAULT_CONFIG):
    return (
        F.when(r < -cfg.tip_corr_cutoff, F.lit("NEGATIVE"))
        .when(r > cfg.tip_corr_cutoff, F.lit("POSITIVE"))
        .otherwise(F.lit("WEAK"))
    )


def tip_surcharge_correlation(monthly: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pearson r of monthly mean surcharge against monthly mean tip %, with its label."""
    both = F.col("avg_surcharge").isNotNull() & F.col("avg_tip_pct").isNotNull()
    agg = monthly.agg(
        F.count_if(both).alias("n_months"),
        C.pearson_r("avg_tip_pct", "avg_surcharge").alias("correlation"),
    )
    return agg.withColumn("label", label_tip_correlation(F.col("correlation"), cfg))
