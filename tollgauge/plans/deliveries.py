"""Load inputs as they are delivered and report what each file holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.sources.deliveries import read_delivered_trips, trip_files
from tollgauge.sources.dimensions import missing_to_null, read_weather_daily, read_zone_lookup_raw
from tollgauge.sources.trips import TIME_PREFIX


def delivered_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables that a folder of deliveries makes up.

    Fails when the trip files of a fleet, the zone lookup or the weather are missing.
    """
    zones = read_zone_lookup_raw(spark, folder)
    text = ("Borough", "Zone", "service_zone")
    return {
        "yellow": read_delivered_trips(spark, folder, "yellow"),
        "green": read_delivered_trips(spark, folder, "green"),
        "taxi_zones": zones.withColumns({name: missing_to_null(name) for name in text}),
        "weather_daily": read_weather_daily(spark, folder),
    }


def load_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing values and dates of each delivered file, a file without rows included."""
    reports = []
    for dataset, loaded in delivered_tables(spark, folder).items():
        dates = {"yellow": F.to_date(f"{TIME_PREFIX['yellow']}_pickup_datetime"),
                 "green": F.to_date(f"{TIME_PREFIX['green']}_pickup_datetime"), "weather_daily": F.col("date")}
        date = dates.get(dataset, F.lit(None).cast("date"))
        missing = sum((F.col(name).isNull().cast("long") for name in loaded.columns), F.lit(0))
        month = F.col("source_month") if dataset in TIME_PREFIX else F.lit(None).cast("string")
        months = set(trip_files(spark, folder, dataset).values()) if dataset in TIME_PREFIX else {None}
        found = loaded.select(month.alias("source_month"), missing.alias("missing"), date.alias("date")).groupBy("source_month").agg(
            F.count("*").alias("n_rows"), F.sum("missing").alias("n_nulls"),
            F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        files = spark.createDataFrame([(m,) for m in months], "month string")
        reports.append(files.join(found, F.col("month").eqNullSafe(F.col("source_month")), "left").select(
            F.lit(dataset).alias("dataset"), F.col("month").alias("source_month"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_nulls", F.lit(0)).alias("n_nulls"),
            "first_date", "last_date"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2]).unionByName(reports[3])
