"""Weather figures, rainy days, and the parsing and merging of raw weather responses.

Landed responses hold a JSON body whose ``daily`` object carries parallel arrays
(``time``, ``precipitation_sum``, ``temperature_2m_mean/max/min``).  They are
zipped into one row per day with built-in array functions, never in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAILY_SCHEMA = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_mean", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
    ])),
])

# Response arrays and the column each becomes.
DAILY_FIELDS = [
    ("precipitation_sum", "precipitation_mm"),
    ("temperature_2m_mean", "temperature_mean_c"),
    ("temperature_2m_max", "temperature_max_c"),
    ("temperature_2m_min", "temperature_min_c"),
]


def rainy_days(weather: DataFrame, threshold_mm: float = 1.0) -> DataFrame:
    return weather.filter(F.col("precipitation_mm") >= F.lit(threshold_mm))


def weather_summary(weather: DataFrame, rainy_mm: float = 1.0) -> DataFrame:
    """Eight headline figures as (metric, value) rows; each skips missing values."""
    p = F.col("precipitation_mm")
    one = weather.agg(
        F.count(F.lit(1)).cast("double").alias("total_days"),
        F.count_if(p >= rainy_mm).cast("double").alias("rainy_days"),
        F.coalesce(F.sum(p), F.lit(0.0)).alias("total_precipitation_mm"),
        F.avg(p).alias("avg_precipitation_mm"),
        F.max(p).alias("max_precipitation_mm"),
        F.avg("temperature_mean_c").alias("avg_temperature_c"),
        F.min("temperature_min_c").alias("min_temperature_c"),
        F.max("temperature_max_c").alias("max_temperature_c"),
    )
    return one.unpivot([], one.columns, "metric", "value")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``_daily`` (parsed ``daily`` object or NULL) and ``is_usable``.

    A usable response has status 200 and a JSON body whose ``daily`` object has a ``time`` array.
    """
    parsed = F.from_json(F.col("body"), DAILY_SCHEMA, {"mode": "PERMISSIVE"})
    return payloads.withColumn(
        "_daily", F.when(F.col("http_status") == 200, parsed.getField("daily"))
    ).withColumn("is_usable", F.col("_daily.time").isNotNull())


def flatten_daily(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per usable response and array position, with renamed daily values.

    An array that the response lacks gives NULL values.
    """
    none = F.array().cast("array<double>")
    zipped = F.arrays_zip(
        F.col("_daily.time").alias("time"),
        *[F.coalesce(F.col(f"_daily.{src}"), none).alias(src) for src, _ in DAILY_FIELDS],
    )
    return (
        parsed.filter("is_usable")
        .select(*keep, F.inline(zipped))
        .select(
            *keep,
            # A malformed date string gives NULL instead of failing the job.
            F.col("time").try_cast("date").alias("date"),
            *[F.col(src).alias(dst) for src, dst in DAILY_FIELDS],
        )
    )


def latest_per_station_day(daily: DataFrame) -> DataFrame:
    """Per station and date, the values of the latest fetch (ties: higher request id).

    ``max_by`` over a struct keeps a whole record per key in one aggregate, values
    that are NULL in the winning response included.
    """
    rec = F.struct(*[F.col(dst) for _, dst in DAILY_FIELDS], F.col("request_id"), F.col("fetched_at"))
    order = F.struct(F.col("fetched_at"), F.col("request_id"))
    keyed = daily.filter(F.col("date").isNotNull())
    return keyed.groupBy("station", "date").agg(F.max_by(rec, order).alias("r")).select(
        "station", "date", *[F.col(f"r.{dst}").alias(dst) for _, dst in DAILY_FIELDS],
        F.col("r.request_id").alias("source_request_id"), F.col("r.fetched_at").alias("fetched_at"),
    )


def failed_responses(parsed: DataFrame) -> DataFrame:
    """Responses set aside: failed status, or a body without a parsable ``daily`` object."""
    return parsed.filter(~F.col("is_usable")).select(
        "request_id", "station", "http_status", "fetched_at",
        F.when(F.col("http_status") != 200, F.lit("http_status")).otherwise(F.lit("unparsable_body")).alias("reason"),
    )
