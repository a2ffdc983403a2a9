"""``Column`` expressions for trip arithmetic, ghost rules and guarded statistics.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation.  The helpers encode a few semantic choices the audit depends on:

* NaN is treated as missing (``nan_to_null``); in Spark ``NaN > 65`` is true.
* Durations are wall-clock differences of ``timestamp_ntz`` values, so no session
  time zone or daylight-saving shift can change them.
* Division by zero yields NULL (``try_divide``) instead of raising under ANSI mode.
* A rule evaluated on a missing input is false, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL where the double is NaN, the value otherwise."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def wall_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Exact seconds between two ``timestamp_ntz`` values, as ``decimal(20,6)``."""
    return (col(dropoff) - col(pickup)).cast("decimal(20,6)")


def whole_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Wall-clock seconds as ``bigint`` (fractions truncated toward zero)."""
    return wall_seconds(pickup, dropoff).cast("bigint")


def speed_mph(distance: str | Column, seconds: Column) -> Column:
    """Distance over hours; NULL for a zero duration, negative for a negative one."""
    hours = seconds.cast("double") / F.lit(3600.0)
    return F.try_divide(col(distance), hours)


def is_impossible_speed(speed: Column, cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(speed > F.lit(cfg.max_speed_mph), F.lit(False))


def is_teleporter(seconds: Column, fare: str | Column, cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(
        (seconds < F.lit(cfg.teleport_seconds)) & (col(fare) > F.lit(cfg.teleport_fare)),
        F.lit(False),
    )


def is_stationary(distance: str | Column, fare: str | Column, cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(
        (col(distance) == F.lit(0.0)) & (col(fare) > F.lit(cfg.stationary_fare)),
        F.lit(False),
    )


def trip_class(pickup_in: Column, dropoff_in: Column) -> Column:
    """internal / entering / exiting / external from two non-NULL membership flags."""
    return (
        F.when(pickup_in & dropoff_in, F.lit("internal"))
        .when(dropoff_in, F.lit("entering"))
        .when(pickup_in, F.lit("exiting"))
        .otherwise(F.lit("external"))
    )


def clipped_tip_pct(tip: str | Column, fare: str | Column) -> Column:
    """100 * tip / fare clipped to [0, 100]; NULL without a tip or for a fare of 0."""
    pct = F.try_divide(F.lit(100.0) * col(tip), col(fare))
    return F.when(pct < 0, F.lit(0.0)).when(pct > 100, F.lit(100.0)).otherwise(pct)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double, NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def pearson_r(y: str | Column, x: str | Column) -> Column:
    """Aggregate Pearson correlation over complete pairs.

    NULL with fewer than two pairs or a constant series, where ``corr`` would
    divide by zero.
    """
    return F.try_divide(
        F.regr_sxy(col(y), col(x)),
        F.sqrt(F.regr_sxx(col(y), col(x)) * F.regr_syy(col(y), col(x))),
    )


def short_month_name(month: str | Column) -> Column:
    """'Jan' .. 'Dec' for a month number 1..12."""
    return F.date_format(F.make_date(F.lit(2000), col(month), F.lit(1)), "MMM")


def full_month_name(month: str | Column) -> Column:
    """'January' .. 'December' for a month number 1..12."""
    return F.date_format(F.make_date(F.lit(2000), col(month), F.lit(1)), "MMMM")


def day_name(day_of_week: str | Column) -> Column:
    """'Monday' .. 'Sunday' for a weekday number with Monday 0."""
    monday = F.make_date(F.lit(2024), F.lit(1), F.lit(1))
    return F.date_format(F.date_add(monday, col(day_of_week)), "EEEE")


_EPOCH = "1970-01-01 00:00:00"


def wall_clock_as_instant(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` read as if its wall clock were UTC, as a ``timestamp``.

    Exact and free of daylight-saving gaps.  Streaming watermarks need a
    ``timestamp`` event time; windows over the result fall on wall-clock hours and
    midnights.
    """
    micros = (wall_seconds(F.lit(_EPOCH).cast("timestamp_ntz"), col(ts)) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_micros(micros)


def instant_as_wall_clock(ts: str | Column) -> Column:
    """Inverse of ``wall_clock_as_instant``.

    Goes through epoch microseconds: subtracting two ``timestamp`` values would
    measure local time in the session zone and shift by an hour across DST.
    """
    secs = (F.unix_micros(col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def year_month(ts: str | Column) -> Column:
    """'YYYY-MM' of a ``timestamp_ntz`` from its own fields, with no time-zone step."""
    return F.format_string("%04d-%02d", F.year(col(ts)), F.month(col(ts)))


def in_period(ts: str | Column, start, end) -> Column:
    """start <= ts < end for ``timestamp_ntz`` ts and dates start, end."""
    t = col(ts)
    return (t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz"))
