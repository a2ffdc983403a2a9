"""Trip speeds in the toll area by pickup hour and weekday.

A cell of the grid is the mean of its trips' speeds (not distance over time), and a
band is the unweighted mean of its cells, so an hour with few trips weighs as much
as a busy one.  Weekdays run Monday 0 to Sunday 6.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions import columns as C

HOURS = list(range(24))
HOUR_COLUMNS = [f"h{h:02d}" for h in HOURS]


def _is_plausible(hours: Column, speed: Column, cfg: AuditConfig) -> Column:
    return (
        (hours > cfg.min_trip_hours)
        & (hours < cfg.max_trip_hours)
        & (F.col("trip_distance") > 0)
        & (speed > 0)
        & (speed < cfg.max_speed_mph)
    )


def plausible_speed(cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """The speed of trips that ``valid_speed_trips`` keeps, NULL for all others."""
    hours = C.wall_seconds("pickup_datetime", "dropoff_datetime").cast("double") / F.lit(3600.0)
    speed = F.try_divide(F.col("trip_distance"), hours)
    return F.when(_is_plausible(hours, speed, cfg), speed)


def valid_speed_trips(trips: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips with min < hours < max, distance > 0 and 0 < speed < limit (all strict).

    Adds ``speed_mph``, ``hour`` (pickup hour) and ``day_of_week`` (Monday 0).
    """
    hours = C.wall_seconds("pickup_datetime", "dropoff_datetime").cast("double") / F.lit(3600.0)
    out = trips.withColumn("_hours", hours).withColumn(
        "speed_mph", F.try_divide(F.col("trip_distance"), F.col("_hours"))
    )
    out = out.filter(_is_plausible(F.col("_hours"), F.col("speed_mph"), cfg))
    return out.drop("_hours").withColumns({
        "hour": F.hour("pickup_datetime").cast("int"),
        "day_of_week": F.weekday("pickup_datetime").cast("int"),
    })


def velocity_grid(valid: DataFrame, *keys: str) -> DataFrame:
    """Mean speed per (keys..., hour, day_of_week)."""
    return valid.groupBy(*keys, "hour", "day_of_week").agg(F.avg("speed_mph").alias("speed_mph"))


def pivot_grid(grid: DataFrame, *keys: str) -> DataFrame:
    """Weekday-by-hour matrix from grid cells: one row per (keys..., day_of_week), h00..h23.

    The hour values are listed, so the pivot needs no extra pass to discover them.
    """
    wide = grid.groupBy(*keys, "day_of_week").pivot("hour", HOURS).agg(F.first("speed_mph"))
    return wide.select(
        *keys, "day_of_week", *[F.col(str(h)).cast("double").alias(name) for h, name in zip(HOURS, HOUR_COLUMNS)]
    )


def bands(grid: DataFrame, *keys: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """overall, peak and off-peak unweighted means of the cell means."""
    s = F.col("speed_mph")
    return grid.groupBy(*keys).agg(
        F.avg(s).alias("overall_mph"),
        F.avg(F.when(F.col("hour").isin(list(cfg.peak_hours)), s)).alias("peak_mph"),
        F.avg(F.when(F.col("hour").isin(list(cfg.off_peak_hours)), s)).alias("off_peak_mph"),
    )


def with_period(trips: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, before: str = "2024", after: str = "2025") -> DataFrame:
    """Keep trips picked up in the before or after period and tag them ``period``."""
    b = C.in_period("pickup_datetime", cfg.before_start, cfg.before_end)
    a = C.in_period("pickup_datetime", cfg.after_start, cfg.after_end)
    return trips.filter(b | a).withColumn("period", F.when(b, F.lit(before)).otherwise(F.lit(after)))


def comparison(valid_with_period: DataFrame) -> DataFrame:
    """Per period and weekday, the hour columns, plus one colour scale shared by both."""
    grid = velocity_grid(valid_with_period, "period")
    scale = grid.agg(F.min("speed_mph").alias("scale_min"), F.max("speed_mph").alias("scale_max"))
    # One row of two numbers joins every matrix row: a broadcast of fixed size.
    return pivot_grid(grid, "period").crossJoin(F.broadcast(scale))


def speed_change(valid_with_period: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Three bands with their speeds before and after and the change."""
    b = bands(velocity_grid(valid_with_period, "period"), "period", cfg=cfg)
    long = b.select(
        "period",
        F.explode(F.array(
            F.struct(F.lit("overall").alias("band"), F.col("overall_mph").alias("mph")),
            F.struct(F.lit("peak").alias("band"), F.col("peak_mph").alias("mph")),
            F.struct(F.lit("off_peak").alias("band"), F.col("off_peak_mph").alias("mph")),
        )).alias("b"),
    ).select("period", "b.band", "b.mph")
    names = valid_with_period.sparkSession.createDataFrame(
        [("overall",), ("peak",), ("off_peak",)], "band string"
    )
    wide = long.groupBy("band").agg(
        F.first(F.when(F.col("period") == "2024", F.col("mph")), ignorenulls=True).alias("mph_before"),
        F.first(F.when(F.col("period") == "2025", F.col("mph")), ignorenulls=True).alias("mph_after"),
    )
    out = names.join(wide, "band", "left")
    delta = F.col("mph_after") - F.col("mph_before")
    return out.select(
        "band",
        F.col("mph_before").cast("double").alias("mph_before"),
        F.col("mph_after").cast("double").alias("mph_after"),
        delta.alias("delta_mph"),
        F.try_divide(F.lit(100.0) * delta, F.col("mph_before")).alias("pct_change"),
    )


def speed_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup hour: exact trip count, approximate median and 90th percentile.

    ``percentile_approx`` returns actual values whose rank error is at most
    n / accuracy, and its sketches merge across tasks.
    """
    return valid.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.percentile_approx("speed_mph", [0.5, 0.9], accuracy).alias("_q"),
    ).select("hour", "n_trips", F.col("_q")[0].alias("median_mph"), F.col("_q")[1].alias("p90_mph"))
