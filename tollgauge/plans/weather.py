"""Weather jobs: the cached daily table, rainy days, headline figures, and the
parsing and merging of raw daily-weather responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.operators import weather as ops
from tollgauge.runtime import run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_weather_daily, read_weather_payloads


def scan_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cached daily weather with its declared schema (a missing table fails)."""
    return read_weather_daily(spark, data_dir)


def rainy_days(spark: SparkSession, data_dir: str, threshold_mm: float = 1.0) -> DataFrame:
    return ops.rainy_days(read_weather_daily(spark, data_dir), threshold_mm)


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weather_summary(read_weather_daily(spark, data_dir))


def flatten_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable response and day: request_id, station, date and the values."""
    parsed = ops.parse_payloads(read_weather_payloads(spark, data_dir))
    return ops.flatten_daily(parsed, "request_id", "station")


def merge_weather(existing: DataFrame | None, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert responses into a daily table keyed by (station, date).

    Returns the merged table (latest fetch wins, ties to the higher request id) and
    the responses set aside.  Merging the same responses again yields the same table.
    """
    parsed = ops.parse_payloads(responses)
    incoming = ops.flatten_daily(parsed, "request_id", "station", "fetched_at")
    if existing is not None:
        incoming = incoming.unionByName(
            existing.select("source_request_id", "station", "fetched_at", "date",
                            *[dst for _, dst in ops.DAILY_FIELDS]).withColumnRenamed("source_request_id", "request_id")
        )
    return ops.latest_per_station_day(incoming), ops.failed_responses(parsed)


def weather_ingest(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge the landed responses into the station-day table under ``table_dir``.

    The table is versioned: each run reads the newest version (if any), merges, and
    writes the next version, so a failed run leaves the previous version intact.
    Failed or unparsable responses are written to a quarantine folder of the run.
    """
    table_dir = table_dir or run_folder(spark, "weather_ingest")
    existing, version = _latest_version(spark, table_dir)
    merged, failed = merge_weather(existing, read_weather_payloads(spark, data_dir))
    # Version N+1 is only read once its daily table is committed, so a rerun after a
    # failure may overwrite whatever a failed attempt left under that number.
    sinks.write_parquet(failed, f"{table_dir}/quarantine/v={version + 1}", mode="overwrite")
    saved = sinks.write_parquet(merged, f"{table_dir}/daily/v={version + 1}", mode="overwrite")
    return saved.drop("fetched_at")


def _latest_version(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int]:
    """Newest committed version of the daily table, found by partition discovery.

    Versions are ``v=N`` folders; a write that failed leaves only temporary files,
    which readers ignore, so an unfinished version is never picked up.
    """
    from pyspark.errors import AnalysisException

    try:
        versions = spark.read.parquet(f"{table_dir}/daily").select("v").distinct()
        v = versions.agg(F.max("v")).first()[0]
    except AnalysisException:
        return None, 0
    if v is None:
        return None, 0
    return spark.read.parquet(f"{table_dir}/daily/v={v}"), int(v)


FLATTEN_WEATHER_JSON_SQL = """
WITH ok AS (
  SELECT request_id, station, json_extract(body, '$.daily') AS d FROM weather_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_extract(body, '$.daily') IS NOT NULL
),
n AS (SELECT *, CAST(json_array_length(d, '$.time') AS INT) AS len FROM ok)
SELECT request_id, station,
       CAST(json_extract_string(d, '$.time[' || i || ']') AS DATE) AS date,
       CAST(json_extract(d, '$.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation_mm,
       CAST(json_extract(d, '$.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temperature_mean_c,
       CAST(json_extract(d, '$.temperature_2m_max[' || i || ']') AS DOUBLE) AS temperature_max_c,
       CAST(json_extract(d, '$.temperature_2m_min[' || i || ']') AS DOUBLE) AS temperature_min_c
FROM n, range(len) t(i)
"""

WEATHER_INGEST_SQL = f"""
WITH f AS ({FLATTEN_WEATHER_JSON_SQL}),
j AS (SELECT f.*, p.fetched_at FROM f JOIN weather_payloads p USING (request_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY fetched_at DESC, request_id DESC) AS k FROM j)
SELECT station, date, precipitation_mm, temperature_mean_c, temperature_max_c, temperature_min_c,
       request_id AS source_request_id
FROM r WHERE k = 1
"""

RAINY_DAYS_SQL = """
SELECT * FROM weather_daily WHERE precipitation_mm >= 1.0
"""

SCAN_WEATHER_SQL = """
SELECT * FROM weather_daily
"""

WEATHER_SUMMARY_SQL = """
WITH a AS (
  SELECT CAST(count(*) AS DOUBLE) AS total_days,
         CAST(count(*) FILTER (WHERE precipitation_mm >= 1) AS DOUBLE) AS rainy_days,
         CAST(coalesce(sum(precipitation_mm), 0) AS DOUBLE) AS total_precipitation_mm,
         avg(precipitation_mm) AS avg_precipitation_mm, max(precipitation_mm) AS max_precipitation_mm,
         avg(temperature_mean_c) AS avg_temperature_c, min(temperature_min_c) AS min_temperature_c,
         max(temperature_max_c) AS max_temperature_c
  FROM weather_daily
)
UNPIVOT a ON COLUMNS(*) INTO NAME metric VALUE value
"""
