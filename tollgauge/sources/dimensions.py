"""Readers for the dimension tables: zone lookup, toll area, weather, zone shapes.

These tables are small and do not grow with the trip volume; jobs broadcast them
after checking their size (``runtime.bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgauge.functions.columns import nan_to_null

# Names of tables that may arrive as CSV files with a header.
CSV_FILES = {"taxi_zones": "{taxi_zones,taxi_zone_lookup}*.csv", "weather_daily": "{weather_daily,weather_data}*.csv"}
# Quoted text is kept as it is, with line breaks; only a field without quotes and text is NULL.
CSV_OPTIONS = {"header": True, "enforceSchema": False, "escape": '"', "multiLine": True, "nullValue": "\0", "mode": "FAILFAST"}

# Text the zone lookup uses for a missing value.
MISSING_TEXT = "N/A"

ZONE_LOOKUP_RAW_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

TOLL_AREA_SCHEMA = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("area", T.StringType()),
    T.StructField("effective_from", T.DateType()),
])

WEATHER_DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("temperature_mean_c", T.DoubleType()),
    T.StructField("temperature_max_c", T.DoubleType()),
    T.StructField("temperature_min_c", T.DoubleType()),
])

ZONE_SHAPES_SCHEMA = T.StructType([
    T.StructField("feature_id", T.IntegerType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("zone", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

WEATHER_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    # A missing table raises AnalysisException (PATH_NOT_FOUND): the job fails.
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def _read_parquet_or_csv(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A table that may also arrive as CSV files."""
    try:
        return _read(spark, data_dir, name, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # The header is checked against the schema, so that columns in another order fail instead of mixing up.
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(f"{data_dir.rstrip('/')}/{CSV_FILES[name]}")


def missing_to_null(c: str):
    """NULL where the text is the lookup's missing-value marker."""
    return F.when(F.col(c) == F.lit(MISSING_TEXT), F.lit(None)).otherwise(F.col(c))


def read_zone_lookup_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup exactly as delivered (raw column names, 'N/A' kept)."""
    return _read_parquet_or_csv(spark, data_dir, "taxi_zones", ZONE_LOOKUP_RAW_SCHEMA)


def unify_zone_lookup(raw: DataFrame) -> DataFrame:
    """Rename to location_id, borough, zone, service_zone and turn 'N/A' into NULL."""
    return raw.select(
        F.col("LocationID").alias("location_id"),
        missing_to_null("Borough").alias("borough"),
        missing_to_null("Zone").alias("zone"),
        missing_to_null("service_zone").alias("service_zone"),
    )


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_zone_lookup(read_zone_lookup_raw(spark, data_dir))


def read_toll_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "toll_area", TOLL_AREA_SCHEMA)


def read_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached daily weather with NaN turned into NULL."""
    df = _read_parquet_or_csv(spark, data_dir, "weather_daily", WEATHER_DAILY_SCHEMA)
    return df.select(
        "date", *[nan_to_null(c).alias(c) for c in WEATHER_DAILY_SCHEMA.fieldNames()[1:]]
    )


def read_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "zone_shapes", ZONE_SHAPES_SCHEMA)


def read_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "weather_payloads", WEATHER_PAYLOADS_SCHEMA)
