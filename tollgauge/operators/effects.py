"""Effects on the audit's figures: of the toll against zones beyond it, and of cleaning the trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions import columns as C
from tollgauge.operators import ghosts, speed, tollarea, zones
from tollgauge.operators.compliance import paid
from tollgauge.sources.trips import clean_nan, standardize

MEASURES = ("dropoffs", "speed", "tip_pct")


def toll_effect(trips: DataFrame, toll_area: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Difference in differences: change of zones in the toll area minus change of the zones outside.

    A zone's change is the logarithm of its value after over its value before, so zones of
    all sizes count alike. One row per measure, its figures NULL where too few zones have both values.
    """
    values = {
        "dropoffs": lambda during: F.count_if(during),
        "speed": lambda during: F.avg(F.when(during, speed.plausible_speed(cfg))),
        "tip_pct": lambda during: F.avg(F.when(during & (F.col("fare_amount") > 0), C.clipped_tip_pct("tip_amount", "fare_amount"))),
    }
    before = C.in_period("pickup_datetime", cfg.before_start, cfg.before_end)
    after = C.in_period("pickup_datetime", cfg.after_start, cfg.after_end)
    per_zone = (
        trips.filter((before | after) & F.col("dropoff_location_id").isNotNull())
        .groupBy(F.col("dropoff_location_id").alias("zone_id"))
        .agg(*[value(during).cast("double").alias(f"{name}_{when}") for name, value in values.items()
               for when, during in (("before", before), ("after", after))])
    )
    inside = F.col("zone_type") == zones.CONGESTION_ZONE
    changes = zones.with_zone_type(per_zone, toll_area, cfg).select(inside.alias("inside"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"{name}_before").alias("before"), F.col(f"{name}_after").alias("after"))
        for name in MEASURES])).alias("m")).filter("m.before > 0 AND m.after > 0")
    change = F.log(F.col("m.after") / F.col("m.before"))
    sides = {"inside": F.col("inside"), "outside": ~F.col("inside")}
    found = changes.groupBy("m.measure").agg(*[figure for side, here in sides.items() for figure in (
        F.count_if(here).alias(f"n_{side}"), F.avg(F.when(here, change)).alias(f"change_{side}"),
        F.var_samp(F.when(here, change)).alias(f"variance_{side}"))])
    measures = trips.sparkSession.createDataFrame([(name,) for name in MEASURES], "measure string")
    return measures.join(found, "measure", "left").select(
        "measure", *[F.coalesce(f"n_{side}", F.lit(0)).alias(f"n_{side}") for side in sides],
        *[f"change_{side}" for side in sides], (F.col("change_inside") - F.col("change_outside")).alias("effect"),
        F.sqrt(sum(F.col(f"variance_{side}") / F.col(f"n_{side}") for side in sides)).alias("std_error"))


# Versions of the trips: without repeated rows, without stray pickup months, without ghost trips.
VERSIONS = {
    "raw": (False, False, False), "no_repeats": (True, False, False), "no_strays": (False, True, False),
    "no_ghosts": (False, False, True), "clean": (True, True, True),
}


def _totals(weight: Column, name: str) -> list[Column]:
    """Sums of which every figure of the report is made, with each distinct row counted ``weight`` times."""
    touching, fare = F.col("pickup_in_zone") | F.col("dropoff_in_zone"), F.col("fare_amount") > 0
    tip, surcharge = C.clipped_tip_pct("tip_amount", "fare_amount"), F.col("congestion_surcharge")
    sums = {
        "n_trips": F.lit(1), "n_touching": touching.cast("int"), "n_paid": F.when(touching & paid(), 1),
        "revenue": surcharge, "tips": F.when(fare, tip), "n_tips": F.when(fare & tip.isNotNull(), 1),
        "surcharges": F.when(fare, surcharge), "n_surcharges": F.when(fare & surcharge.isNotNull(), 1),
    }
    return F.struct(*[F.sum(value * weight).alias(key) for key, value in sums.items()]).alias(name)


def cleaning_effect(raw: DataFrame, toll_area: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headline figures of raw yellow trips and of four versions with rows removed.

    Equal rows meet once, each set as one row with its number of copies. Sums by month, stray and ghost
    flags, with and without copies, then hold all versions.
    """
    raw = clean_nan(raw)
    distinct = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    trips = tollarea.with_toll_flags(
        ghosts.with_ghost_flags(standardize(distinct, "yellow", keep=("copies",)), cfg), toll_area, cfg)
    stray = C.year_month("pickup_datetime") != F.col("source_month")
    sums = trips.groupBy(F.month("pickup_datetime").alias("month"), stray.alias("is_stray"), "is_ghost_trip").agg(
        _totals(F.col("copies"), "all_rows"), _totals(F.lit(1), "distinct_rows"))
    versions = F.explode(F.array(*[
        F.struct(F.lit(name).alias("version"), F.col("distinct_rows" if unique else "all_rows").alias("sums"),
                 (~(F.lit(no_strays) & F.col("is_stray")) & ~(F.lit(no_ghosts) & F.col("is_ghost_trip"))).alias("kept"))
        for name, (unique, no_strays, no_ghosts) in VERSIONS.items()]))
    kept = sums.select("month", versions.alias("v")).filter("v.kept").select("month", "v.version", "v.sums.*")
    names = ["n_trips", "n_touching", "n_paid", "revenue", "tips", "n_tips", "surcharges", "n_surcharges"]
    monthly = kept.groupBy("version", "month").agg(*[F.sum(name).alias(name) for name in names])
    figures = monthly.groupBy("version").agg(
        F.sum("n_trips").alias("n_trips"), C.pct(F.sum("n_paid"), F.sum("n_touching")).alias("compliance_rate"),
        F.sum("revenue").alias("revenue"),
        C.pearson_r(F.try_divide("tips", "n_tips"), F.try_divide("surcharges", "n_surcharges")).alias("tip_correlation"))
    versions = raw.sparkSession.createDataFrame([(name,) for name in VERSIONS], "version string")
    return versions.join(figures, "version", "left").select(
        "version", F.coalesce("n_trips", F.lit(0)).alias("n_trips"),
        F.coalesce("compliance_rate", F.lit(0.0)).alias("compliance_rate"),
        F.coalesce("revenue", F.lit(0.0)).alias("total_surcharge_revenue"), "tip_correlation")
