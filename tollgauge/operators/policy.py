"""Figures for decisions on the toll: riders who stop short of it, unrecorded surcharges, the full
year, travel times on equal routes, and what other fees would have earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions import columns as C
from tollgauge.operators import speed
from tollgauge.operators.compliance import paid, uncharged
from tollgauge.operators.fleet import FLEETS
from tollgauge.runtime import bounded_broadcast

OTHER_CHARGES = ("extra", "mta_tax", "tolls_amount", "improvement_surcharge", "Airport_fee")
FEES = {"missing_surcharge": 2.5, "heavy_rain": 1.5, "border_dropoff": 2.5}


def _periods(cfg: AuditConfig) -> dict[str, Column]:
    return {"before": C.in_period("pickup_datetime", cfg.before_start, cfg.before_end),
            "after": C.in_period("pickup_datetime", cfg.after_start, cfg.after_end)}


def with_border_flag(trips: DataFrame, border: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``dropoff_at_border`` from the ids of the zones around the toll area."""
    ids = bounded_broadcast(border.select(F.col("location_id").alias("_zone"), F.lit(True).alias("_at")), cfg.max_broadcast_rows)
    joined = trips.join(ids, F.col("dropoff_location_id") == F.col("_zone"), "left")
    return joined.withColumn("dropoff_at_border", F.coalesce("_at", F.lit(False))).drop("_zone", "_at")


def border_avoidance(flagged: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pickup zone outside the toll area, how many trips end inside it and how many at its border."""
    places = {"inside": F.col("dropoff_in_zone"), "border": F.col("dropoff_at_border") & ~F.col("dropoff_in_zone")}
    periods = _periods(cfg)
    counts = (
        flagged.filter(F.col("pickup_location_id").isNotNull() & ~F.col("pickup_in_zone"))
        .filter((periods["before"] | periods["after"]) & (places["inside"] | places["border"]))
        .groupBy(F.col("pickup_location_id").alias("pickup_zone_id"))
        .agg(*[F.count_if(during & here).alias(f"{place}_{when}")
               for when, during in periods.items() for place, here in places.items()])
    )
    shares = {f"border_pct_{when}": C.pct(F.col(f"border_{when}"), F.col(f"border_{when}") + F.col(f"inside_{when}"))
              for when in periods}
    return counts.withColumns(shares).withColumn("shift", F.col("border_pct_after") - F.col("border_pct_before"))


def unrecorded_surcharges(zone_trips: DataFrame, surcharge: float = 2.5) -> DataFrame:
    """Compliance per fleet and month, corrected for blank surcharges that the total contains all the same.

    Trips need ``OTHER_CHARGES``. The rest of the total that no item explains shows the charge.
    """
    charges = [F.coalesce(name, F.lit(0.0)) if name == "Airport_fee" else F.col(name) for name in OTHER_CHARGES]
    cents = F.round(100 * (F.col("total_amount") - sum(charges, F.col("fare_amount") + F.col("tip_amount"))))
    blank = F.col("congestion_surcharge").isNull()
    counts = zone_trips.groupBy("taxi_type", "source_month").agg(
        F.count("*").alias("n_trips"), F.count_if(paid()).alias("n_paid"), F.count_if(blank).alias("n_blank"),
        F.count_if(blank & (cents >= round(100 * surcharge))).alias("n_found"))
    return counts.withColumn("recorded_rate", C.pct(F.col("n_paid"), F.col("n_trips"))).withColumn(
        "corrected_rate", C.pct(F.col("n_paid") + F.col("n_found"), F.col("n_trips")))


def full_year_estimate(trips: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips and surcharges per fleet and month and for the year, a missing December imputed.

    The estimate weighs the Decembers one and two years earlier, without their stray pickups.
    """
    december, earlier = f"{cfg.year}-12", {f"{int(cfg.year) - 1}-12": cfg.impute_weight_one_year, f"{int(cfg.year) - 2}-12": cfg.impute_weight_two_years}
    month, surcharge = F.col("source_month"), F.col("congestion_surcharge")
    sums = trips.filter(month.startswith(cfg.year) | (month.isin(list(earlier)) & (C.year_month("pickup_datetime") == month)))
    sums = sums.groupBy("taxi_type", "source_month").agg(F.count("*").cast("double").alias("n_trips"), F.sum(surcharge).alias("revenue"))
    weight = F.coalesce(*[F.when(month == name, F.lit(share)) for name, share in earlier.items()], F.lit(1.0))
    own = ~month.isin(list(earlier))
    december_delivered = F.max(own & (month == december))
    periods = F.explode(F.array(*[F.struct(F.lit(f"{cfg.year}-{m:02d}").alias("period"), F.lit(m == 12).alias("last")) for m in range(1, 13)]))
    fleets = trips.sparkSession.createDataFrame([(name,) for name in FLEETS], "taxi_type string")
    # A few dozen sums from here on.
    placed = sums.select("taxi_type", own.alias("own"), F.when(own, month).otherwise(december).alias("period"),
                         *[(F.coalesce(name, F.lit(0.0)) * weight).alias(name) for name in ("n_trips", "revenue")])
    delivered = sums.groupBy("taxi_type").agg(december_delivered.alias("delivered"))
    grid = fleets.join(delivered, "taxi_type", "left").select("taxi_type", F.coalesce("delivered", F.lit(False)).alias("delivered"), periods.alias("p"))
    grid = grid.select("taxi_type", "p.period", (F.col("p.last") & ~F.col("delivered")).alias("is_imputed"))
    used = (F.col("own") != F.col("is_imputed"))
    months = grid.join(placed, ["taxi_type", "period"], "left").groupBy("taxi_type", "period", "is_imputed").agg(
        *[F.coalesce(F.sum(F.when(used, F.col(name))), F.lit(0.0)).alias(name) for name in ("n_trips", "revenue")])
    fleet, period = (F.explode(F.array(name, F.lit(whole))).alias(name) for name, whole in (("taxi_type", "all"), ("period", cfg.year)))
    both = months.select(fleet, "period", "n_trips", "revenue", "is_imputed").select("taxi_type", period, "n_trips", "revenue", "is_imputed")
    return both.groupBy("taxi_type", "period").agg(
        F.sum("n_trips").alias("n_trips"), F.sum("revenue").alias("revenue"), F.max("is_imputed").alias("is_imputed"))


def route_time_change(flagged: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median travel time per route and part of the day before and after the toll.

    Valid trips last under three hours, so a group has at most some ten thousand distinct
    durations, which is all that its exact median keeps.
    """
    periods, hour = _periods(cfg), F.hour("pickup_datetime")
    part = F.when(hour.isin(list(cfg.peak_hours)), "peak").when(hour.isin(list(cfg.off_peak_hours)), "off_peak").otherwise("other")
    minutes = C.wall_seconds("pickup_datetime", "dropoff_datetime").cast("double") / 60
    valid = flagged.filter(
        (periods["before"] | periods["after"]) & speed.plausible_speed(cfg).isNotNull()
        & F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
    routes = valid.groupBy(
        F.col("pickup_location_id").alias("pickup_zone_id"), F.col("dropoff_location_id").alias("dropoff_zone_id"),
        part.alias("day_part"), (F.col("pickup_in_zone") | F.col("dropoff_in_zone")).alias("touches_toll_area"),
    ).agg(*[F.count_if(during).alias(f"n_{when}") for when, during in periods.items()],
          *[F.percentile(F.when(during, minutes), 0.5).alias(f"minutes_{when}") for when, during in periods.items()])
    return routes.filter("n_before > 0 AND n_after > 0").withColumn(
        "pct_change", C.pct(F.col("minutes_after") - F.col("minutes_before"), F.col("minutes_before")))


def policy_revenue(
    flagged: DataFrame, weather: DataFrame, fees: dict[str, float] = FEES, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Trips that each measure would have charged, and what it would have added to the surcharges."""
    wet = bounded_broadcast(weather.filter(F.col("precipitation_mm") >= cfg.heavy_mm).select("date", F.lit(True).alias("wet")), cfg.max_broadcast_rows)
    charged = {
        "missing_surcharge": (F.col("pickup_in_zone") | F.col("dropoff_in_zone")) & uncharged(),
        "heavy_rain": F.col("wet"), "border_dropoff": F.col("dropoff_at_border"),
    }
    sums = flagged.withColumn("date", F.to_date("pickup_datetime")).join(wet, "date", "left").agg(
        F.sum("congestion_surcharge").alias("revenue"), *[F.count_if(trips).alias(name) for name, trips in charged.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("n_trips"), F.lit(float(fees[name])).alias("fee"))
                               for name in charged]))
    return sums.select("revenue", rows.alias("m")).select("m.*", "revenue").select(
        "measure", "n_trips", (F.col("fee") * F.col("n_trips")).alias("added_revenue"),
        C.pct(F.col("fee") * F.col("n_trips"), F.col("revenue")).alias("pct_of_revenue"))
