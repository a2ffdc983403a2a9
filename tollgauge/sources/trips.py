"""Declared-schema readers for the two fleets' raw trip files and the unified schema.

Both fleets deliver one Parquet file per month; each row carries ``source_month``
(``YYYY-MM`` of the file it came from).  The readers declare the raw schema instead
of inferring it, so files whose physical integer widths drift still read, and absent
optional columns come back as typed NULLs.

The unified trip schema is what every analysis consumes:

    pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    trip_distance, fare_amount, total_amount, tip_amount, congestion_surcharge,
    vendor_id, taxi_type, source_month
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgauge.functions.columns import nan_to_null

YELLOW_RAW_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
    T.StructField("source_month", T.StringType()),
])

GREEN_RAW_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.DoubleType()),
    T.StructField("trip_type", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("source_month", T.StringType()),
])

RAW_SCHEMAS = {"yellow": YELLOW_RAW_SCHEMA, "green": GREEN_RAW_SCHEMA}

# Prefix of the pickup and drop-off time columns in each fleet's raw layout.
TIME_PREFIX = {"yellow": "tpep", "green": "lpep"}

UNIFIED_SCHEMA = T.StructType([
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("taxi_type", T.StringType(), nullable=False),
    T.StructField("source_month", T.StringType()),
])
UNIFIED_COLUMNS = [f.name for f in UNIFIED_SCHEMA.fields]

_MONEY_AND_DISTANCE = ["trip_distance", "fare_amount", "total_amount", "tip_amount", "congestion_surcharge"]


def trip_file_glob(data_dir: str, fleet: str) -> str:
    """Pattern that matches a fleet's trip files: one table, or one file per month (``{fleet}_tripdata_YYYY-MM``)."""
    return f"{data_dir.rstrip('/')}/{fleet}_trip{{s,data}}*.parquet"


# The month in a trip file's name, which may be followed by the name of a part.
MONTH_IN_PATH = r"_trip(?:s|data)[^/]*?(\d{4}-\d{2})[^/]*(?:/[^/]*)?$"

# Raw id columns, read as bigint and reported as int.
ID_COLUMNS = ("VendorID", "PULocationID", "DOLocationID")


def clean_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column and narrow the id columns to int,
    keeping names and order."""
    def fix(f: T.StructField):
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return nan_to_null(F.col(f.name)).alias(f.name)
        if f.name in ID_COLUMNS:
            return F.col(f.name).cast("int").alias(f.name)
        return F.col(f.name)
    return df.select([fix(f) for f in df.schema.fields])


def read_raw_trips(spark: SparkSession, path: str, fleet: str, year: str | None = None) -> DataFrame:
    """Raw trips of one fleet with the declared schema, from one table or a pattern of monthly files.

    ``source_month`` comes from the column, or where that is missing from the ``YYYY-MM`` in
    the file's name. ``year`` keeps the files of that year; pickup times play no part in
    that choice. The Parquet scan already skips rows whose column names another year.
    """
    df = spark.read.schema(RAW_SCHEMAS[fleet]).parquet(path)
    month = F.col("source_month")
    if year is None:
        return with_file_month(df)
    return with_file_month(df.filter(month.startswith(str(year)) | month.isNull())).filter(month.startswith(str(year)))


def with_file_month(raw: DataFrame) -> DataFrame:
    """Fill a missing ``source_month`` from the ``YYYY-MM`` in the name of the row's trip file.

    Works for batch and streaming file sources alike, and for files that are folders of parts.
    """
    from_name = F.regexp_extract(F.col("_metadata.file_path"), MONTH_IN_PATH, 1)
    return raw.withColumn("source_month", F.coalesce(F.col("source_month"), F.nullif(from_name, F.lit(""))))


def standardize(raw: DataFrame, fleet: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map one fleet's raw columns onto the unified schema, tag the fleet and ``keep`` further columns.

    Any fleet other than yellow uses the green (``lpep_``) time columns.  Columns the
    raw frame lacks (an old file without a surcharge or vendor) become typed NULLs.
    NaN becomes NULL.
    """
    prefix = TIME_PREFIX.get(fleet, "lpep")
    present = set(raw.columns)

    def pick(name: str, dtype: T.DataType) -> Column:
        return F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)

    cols = [
        pick(f"{prefix}_pickup_datetime", T.TimestampNTZType()).alias("pickup_datetime"),
        pick(f"{prefix}_dropoff_datetime", T.TimestampNTZType()).alias("dropoff_datetime"),
        pick("PULocationID", T.IntegerType()).alias("pickup_location_id"),
        pick("DOLocationID", T.IntegerType()).alias("dropoff_location_id"),
    ]
    cols += [nan_to_null(pick(c, T.DoubleType())).alias(c) for c in _MONEY_AND_DISTANCE]
    cols += [
        pick("VendorID", T.IntegerType()).alias("vendor_id"),
        F.lit(fleet).alias("taxi_type"),
        pick("source_month", T.StringType()).alias("source_month"),
    ]
    return raw.select(*cols, *keep)


def union_fleets(*frames: DataFrame) -> DataFrame:
    """Union unified trip frames by column name (rows of every input kept)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_trips(spark: SparkSession, data_dir: str, fleet: str, year: str | None = None) -> DataFrame:
    """Unified trips of one fleet from its trip files in ``data_dir``."""
    return standardize(read_raw_trips(spark, trip_file_glob(data_dir, fleet), fleet, year), fleet)


def yearly_trips(spark: SparkSession, data_dir: str, fleet: str, cfg) -> DataFrame:
    """Unified trips of one fleet from the files of ``cfg.year``, optionally limited
    to pickups inside ``[cfg.pickup_start, cfg.pickup_end)``."""
    return within_pickup_window(read_trips(spark, data_dir, fleet, cfg.year), cfg)


def yearly_all_trips(spark: SparkSession, data_dir: str, cfg) -> DataFrame:
    return within_pickup_window(read_all_trips(spark, data_dir, cfg.year), cfg)


def within_pickup_window(trips: DataFrame, cfg) -> DataFrame:
    ts = F.col("pickup_datetime")
    if cfg.pickup_start is not None:
        trips = trips.filter(ts >= F.lit(cfg.pickup_start).cast("timestamp_ntz"))
    if cfg.pickup_end is not None:
        trips = trips.filter(ts < F.lit(cfg.pickup_end).cast("timestamp_ntz"))
    return trips


def read_all_trips(spark: SparkSession, data_dir: str, year: str | None = None) -> DataFrame:
    """Unified trips of both fleets."""
    return union_fleets(
        read_trips(spark, data_dir, "yellow", year),
        read_trips(spark, data_dir, "green", year),
    )
