"""Fleet volumes: monthly share of the yellow and green fleets, first-quarter change,
surcharge revenue, file coverage and the estimate of a missing month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions import columns as C

FLEETS = ("yellow", "green")


def _is(fleet: str):
    return F.col("taxi_type") == F.lit(fleet)


def monthly_fleet_share(trips: DataFrame) -> DataFrame:
    """Trips per pickup month of year (year ignored) for each fleet, zero-filled, with shares."""
    counts = trips.groupBy(F.month("pickup_datetime").alias("month")).agg(
        F.count_if(_is("yellow")).alias("yellow_trips"),
        F.count_if(_is("green")).alias("green_trips"),
    )
    return shares_of_counts(counts)


def shares_of_counts(counts: DataFrame) -> DataFrame:
    """``monthly_fleet_share`` from ``month, yellow_trips, green_trips``."""
    total = F.col("yellow_trips") + F.col("green_trips")
    return counts.select(
        F.col("month").cast("int").alias("month"),
        "yellow_trips",
        "green_trips",
        total.alias("total_trips"),
        C.pct(F.col("yellow_trips"), total).alias("yellow_pct"),
        C.pct(F.col("green_trips"), total).alias("green_pct"),
        C.short_month_name("month").alias("month_name"),
    )


def fleet_totals(trips: DataFrame) -> DataFrame:
    """Year totals, market shares and first-quarter totals (pickup month 1-3)."""
    return totals_of_months(monthly_fleet_share(trips))


def totals_of_months(monthly: DataFrame) -> DataFrame:
    """``fleet_totals`` from the rows of ``monthly_fleet_share``."""
    def total(trips: str, months=F.lit(True)):
        return F.coalesce(F.sum(F.when(months, F.col(trips))), F.lit(0))

    q1 = F.col("month") <= 3
    agg = monthly.agg(
        total("yellow_trips").alias("yellow_total"),
        total("green_trips").alias("green_total"),
        total("yellow_trips", q1).alias("q1_yellow"),
        total("green_trips", q1).alias("q1_green"),
    )
    total = F.col("yellow_total") + F.col("green_total")
    return agg.select(
        "yellow_total",
        "green_total",
        total.alias("total"),
        F.coalesce(C.pct(F.col("yellow_total"), total), F.lit(0.0)).alias("yellow_share_pct"),
        F.coalesce(C.pct(F.col("green_total"), total), F.lit(0.0)).alias("green_share_pct"),
        "q1_yellow",
        "q1_green",
    )


def fleets_frame(spark, fleets=FLEETS) -> DataFrame:
    return spark.createDataFrame([(f,) for f in fleets], "taxi_type string")


def q1_decline(trips: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, fleets=FLEETS) -> DataFrame:
    """First-quarter volume before and after, per fleet, placed by pickup time."""
    before = C.in_period("pickup_datetime", cfg.before_start, cfg.before_end)
    after = C.in_period("pickup_datetime", cfg.after_start, cfg.after_end)
    counts = (
        trips.filter(before | after)
        .groupBy("taxi_type")
        .agg(F.count_if(before).alias("q1_2024"), F.count_if(after).alias("q1_2025"))
    )
    out = fleets_frame(trips.sparkSession, fleets).join(counts, "taxi_type", "left")
    b = F.coalesce(F.col("q1_2024"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("q1_2025"), F.lit(0)).cast("bigint")
    return out.select(
        "taxi_type",
        b.alias("q1_2024"),
        a.alias("q1_2025"),
        C.pct(a - b, b).alias("pct_change"),
    )


def surcharge_revenue(trips: DataFrame) -> DataFrame:
    """Net surcharge revenue (refunds included, missing values skipped), 0 when none."""
    return trips.agg(F.coalesce(F.sum("congestion_surcharge"), F.lit(0.0)).alias("total_surcharge_revenue"))


def surcharge_revenue_monthly(trips: DataFrame) -> DataFrame:
    s = F.col("congestion_surcharge")
    return trips.groupBy("taxi_type", "source_month").agg(
        F.coalesce(F.sum(s), F.lit(0.0)).alias("revenue"),
        F.count_if(s > 0).alias("n_charged"),
        F.count_if(s < 0).alias("n_refunded"),
    )


def approx_distinct_zone_pairs(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog++ estimate of distinct (pickup, drop-off) zone pairs.

    The sketch is merged across tasks, so a hot month never needs its pairs in one
    place; ``rsd`` 0.01 keeps the estimate well inside a 5% error.
    """
    both = F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    pair = F.when(both, F.col("pickup_location_id").cast("bigint") * F.lit(1 << 32) + F.col("dropoff_location_id"))
    return trips.groupBy("taxi_type", "source_month").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.approx_count_distinct(pair, rsd).alias("approx_pairs"),
    )


def month_coverage(
    trips: DataFrame, first_month: str = "2025-01", last_month: str = "2025-12", fleets=FLEETS
) -> DataFrame:
    """Every expected (fleet, month) with its row count; presence by ``source_month``."""
    spark = trips.sparkSession
    first = dt.date.fromisoformat(first_month + "-01")
    last = dt.date.fromisoformat(last_month + "-01")
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(f) for f in fleets])).alias("taxi_type"),
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m"),
    ).select("taxi_type", C.year_month("_m").alias("source_month"))
    counts = (
        trips.filter(F.col("source_month").between(first_month, last_month))
        .groupBy("taxi_type", "source_month")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    # At most one count per fleet and month of the requested range: bounded by the grid.
    return grid.join(F.broadcast(counts), ["taxi_type", "source_month"], "left").select(
        "taxi_type", "source_month", n.alias("n_trips"), (n > 0).alias("is_present")
    )


def impute_missing_month(trips: DataFrame, target_month: str = "2025-12", cfg: AuditConfig = DEFAULT_CONFIG, fleets=FLEETS) -> DataFrame:
    """Daily trips and fares of a missing month from the same month 1 and 2 years back.

    Applies to each fleet with no row whose ``source_month`` is the target.  For a
    day of month d present in either source: weight_2 * value two years back +
    weight_1 * value one year back, an absent day counting 0.  Only source rows whose
    pickup lies inside their file's month are used.
    """
    year, month = (int(p) for p in target_month.split("-"))
    one_back = f"{year - 1:04d}-{month:02d}"
    two_back = f"{year - 2:04d}-{month:02d}"
    months = [target_month, one_back, two_back]
    relevant = trips.filter(F.col("source_month").isin(months))
    done = relevant.filter(F.col("source_month") == target_month).select("taxi_type").distinct()
    missing = fleets_frame(trips.sparkSession, fleets).join(done, "taxi_type", "left_anti")
    src = relevant.filter(
        F.col("source_month").isin(one_back, two_back)
        & (C.year_month("pickup_datetime") == F.col("source_month"))
    )
    is1 = F.col("source_month") == one_back
    is2 = F.col("source_month") == two_back
    fare = F.col("fare_amount")
    daily = src.groupBy("taxi_type", F.dayofmonth("pickup_datetime").alias("day")).agg(
        F.count_if(is1).alias("n1"),
        F.count_if(is2).alias("n2"),
        F.coalesce(F.sum(F.when(is1, fare)), F.lit(0.0)).alias("f1"),
        F.coalesce(F.sum(F.when(is2, fare)), F.lit(0.0)).alias("f2"),
    )
    w1, w2 = F.lit(cfg.impute_weight_one_year), F.lit(cfg.impute_weight_two_years)
    first_day = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return (
        # At most one row per fleet named in the parameters.
        daily.join(F.broadcast(missing), "taxi_type", "left_semi")
        .filter(F.col("day") <= F.dayofmonth(F.last_day(first_day)))
        .select(
            "taxi_type",
            F.make_date(F.lit(year), F.lit(month), F.col("day")).alias("date"),
            (w2 * F.col("n2") + w1 * F.col("n1")).alias("imputed_trips"),
            (w2 * F.col("f2") + w1 * F.col("f1")).alias("imputed_fare"),
            F.lit(True).alias("is_imputed"),
        )
    )
