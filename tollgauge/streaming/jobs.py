"""Streaming jobs: incremental ingest, daily compliance and hourly ghost rates.

Trip files are read with ``readStream`` and the declared raw schemas; progress and
aggregate state live in the checkpoint folder, so a stopped job resumes where it
stopped.  Results go through ``foreachBatch`` into versioned tables
(``streaming.tables``) or into the partitioned clean and ghost tables.  Each job runs
the stream over every file available now (``trigger(availableNow=True)``) and returns
the result table; run it again on the same ``out_dir`` (for example on a schedule)
and it processes only the files that arrived since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions.columns import instant_as_wall_clock, pct, wall_clock_as_instant
from tollgauge.operators import ghosts, tollarea
from tollgauge.operators.compliance import paid
from tollgauge.plans.ingest import partition_counts, write_trip_sets
from tollgauge.runtime import bounded_broadcast, run_folder
from tollgauge.sources.dimensions import read_toll_area
from tollgauge.sources.trips import RAW_SCHEMAS, standardize, trip_file_glob, union_fleets, with_file_month
from tollgauge.streaming import late_files, tables

# Files per micro-batch: large enough that a backlog runs in few batches, small enough
# that one batch of monthly files (hundreds of MB each) fits a cluster comfortably.
DEFAULT_FILES_PER_TRIGGER = 1000


def trip_stream(
    spark: SparkSession, data_dir: str, fleet: str, max_files_per_trigger: int | None = None, with_origin: bool = False
) -> DataFrame:
    """Unified trips of one fleet read as a stream of its trip files.

    Files without a ``source_month`` column take it from their name. ``with_origin`` adds each
    row's file and a digest of all its raw columns.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[fleet]).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = with_file_month(reader.parquet(trip_file_glob(data_dir, fleet)))
    return standardize(late_files.with_origin(raw) if with_origin else raw, fleet, late_files.ORIGIN if with_origin else ())


def _with_event_time(trips: DataFrame, watermark: str | None) -> DataFrame:
    """Add ``_event_time`` (the wall-clock pickup as a ``timestamp``), watermarked on request."""
    out = trips.withColumn("_event_time", wall_clock_as_instant("pickup_datetime"))
    return out.withWatermark("_event_time", watermark) if watermark else out


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- incremental ingest

FLEET_MONTH = ["taxi_type", "source_month"]


def _read_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_batch(
    batch: DataFrame, batch_id: int, out_dir: str, cfg: AuditConfig = DEFAULT_CONFIG, rebalance: bool = True,
    report_late: bool = False,
) -> None:
    """Process one micro-batch of new trip files, reading each file once.

    Fleet-months that an earlier run finished are skipped. Those of earlier batches of
    the same run are not: a month may lie in many files. Clean and ghost rows go to the
    batch's own folder in one job, which a replay of the batch replaces. ``report_late``
    compares the files of skipped months with what was ingested, and needs rows with their origin.
    """
    done = _read_written(batch.sparkSession, f"{out_dir}/finished")
    new = batch
    if done is not None:
        # One row per finished fleet-month: bounded by the calendar, checked before broadcast.
        months = bounded_broadcast(done.select(*FLEET_MONTH).distinct(), cfg.max_broadcast_rows)
        new = batch.join(months, FLEET_MONTH, "left_anti")
        if report_late:
            late = batch.join(months, FLEET_MONTH, "left_semi")
            late_files.write_differences(late, _read_written(batch.sparkSession, f"{out_dir}/trips"), out_dir, batch_id)
    write_trip_sets(ghosts.with_ghost_flags(new, cfg), f"{out_dir}/trips/batch_id={batch_id}", rebalance)


def finish_run(spark: SparkSession, out_dir: str) -> None:
    """Commit all fleet-months written so far, so that later runs skip them.

    A run that was stopped has not come here: its restart goes on with the same months.
    """
    written = _read_written(spark, f"{out_dir}/trips")
    if written is not None:
        last = written.agg(F.max("batch_id")).first()[0]
        months = written.select(*FLEET_MONTH).distinct()
        months.write.mode("overwrite").parquet(f"{out_dir}/finished/through={last}")


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    rebalance: bool = True,
    cfg: AuditConfig = DEFAULT_CONFIG,
    report_late: bool = False,
) -> DataFrame:
    """Ingest trip files not yet processed; returns per fleet-month split counts.

    Running it again on the same ``out_dir`` picks up from the checkpoint and only
    processes files that arrived since. Months that a finished run has ingested stay as
    they are. With ``report_late``, which must be the same in all runs, ``late_file_report`` lists
    the files that came too late; ingested rows then carry 16 more bytes and their file's path.
    """
    out_dir = out_dir or run_folder(spark, "incremental_ingest")
    stream = union_fleets(
        trip_stream(spark, data_dir, "yellow", max_files_per_trigger, report_late),
        trip_stream(spark, data_dir, "green", max_files_per_trigger, report_late),
    )
    writer = stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir, cfg, rebalance, report_late))
    _run(writer, f"{out_dir}/checkpoint")
    finish_run(spark, out_dir)
    written = _read_written(spark, f"{out_dir}/trips")
    if written is None:
        return spark.createDataFrame([], "taxi_type string, source_month string, n_rows bigint, n_clean bigint, n_ghost bigint")
    return partition_counts(written)


def late_file_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Ingest what is new and list every file that has ever come for a month already ingested.

    ``out_dir`` is that of earlier runs of this job; on the first run no file is late. The list
    tells how many rows a late file has, how many of them are new, and how many ingested rows
    it lacks. The ingested trips stay as they are.
    """
    incremental_ingest(spark, data_dir, out_dir, max_files_per_trigger, cfg=cfg, report_late=True)
    return late_files.read_differences(spark, out_dir)


# ---------------------------------------------------------------- daily compliance

def daily_compliance_updates(
    trips: DataFrame, toll_area: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, watermark: str | None = None
) -> DataFrame:
    """Streaming aggregate: zone trips and paid trips per pickup date.

    Days are one-day event-time windows of the wall-clock pickup time, so that an
    optional ``watermark`` (for example ``"30 days"``) lets Spark drop the state of
    closed days; without one every day stays open and a late row still counts.
    """
    trips = _with_event_time(trips, watermark)
    zt = tollarea.zone_trips(tollarea.with_toll_flags(trips, toll_area, cfg))
    return zt.groupBy(F.window("_event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("zone_trips"), F.count_if(paid()).alias("paid_trips")
    ).select(instant_as_wall_clock("w.start").cast("date").alias("pickup_date"), "zone_trips", "paid_trips")


def daily_compliance_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER, watermark: str | None = None,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Keep daily compliance of toll-area yellow trips current as files arrive.

    By default there is no watermark: a late row still updates its day, and the
    state holds one small record per calendar day.
    """
    out_dir = out_dir or run_folder(spark, "daily_compliance_stream")
    table = f"{out_dir}/daily_compliance"
    agg = daily_compliance_updates(
        trip_stream(spark, data_dir, "yellow", max_files_per_trigger), read_toll_area(spark, data_dir), cfg, watermark
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: tables.upsert(df, bid, table, ["pickup_date"])
    )
    _run(writer, f"{out_dir}/checkpoint")
    result = tables.read_latest(spark, table)
    if result is None:
        result = spark.createDataFrame([], "pickup_date date, zone_trips bigint, paid_trips bigint")
    return result.select(
        "pickup_date", "zone_trips", "paid_trips", pct(F.col("paid_trips"), F.col("zone_trips")).alias("compliance_rate")
    )


# ---------------------------------------------------------------- hourly ghost rate

def ghost_rate_updates(trips: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, watermark: str | None = None) -> DataFrame:
    """Streaming aggregate: trips and ghost trips per fleet and pickup hour.

    An optional ``watermark`` lets Spark drop the state of closed hours; without one
    every hour stays open and late rows still count.
    """
    flagged = ghosts.with_ghost_flags(_with_event_time(trips, watermark), cfg)
    return flagged.groupBy("taxi_type", F.window("_event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if("is_ghost_trip").alias("n_ghost")
    ).select("taxi_type", instant_as_wall_clock("w.start").alias("window_start"), "n_trips", "n_ghost")


def ghost_rate_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER, watermark: str | None = None,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Ghost trips per fleet and pickup hour, kept current as files of both fleets arrive."""
    out_dir = out_dir or run_folder(spark, "ghost_rate_stream")
    table = f"{out_dir}/ghost_rate"
    stream = union_fleets(
        trip_stream(spark, data_dir, "yellow", max_files_per_trigger),
        trip_stream(spark, data_dir, "green", max_files_per_trigger),
    )
    writer = ghost_rate_updates(stream, cfg, watermark).writeStream.outputMode("update").foreachBatch(
        lambda df, bid: tables.upsert(df, bid, table, ["taxi_type", "window_start"])
    )
    _run(writer, f"{out_dir}/checkpoint")
    result = tables.read_latest(spark, table)
    if result is None:
        result = spark.createDataFrame([], "taxi_type string, window_start timestamp_ntz, n_trips bigint, n_ghost bigint")
    return result.select(
        "taxi_type", "window_start", "n_trips", "n_ghost", pct(F.col("n_ghost"), F.col("n_trips")).alias("ghost_pct")
    )


DAILY_COMPLIANCE_STREAM_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS zone_trips,
       CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS paid_trips,
       100.0 * count(*) FILTER (WHERE congestion_surcharge > 0) / count(*) AS compliance_rate
FROM yellow_trips
WHERE PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area)
GROUP BY 1
"""

GHOST_RATE_STREAM_SQL = """
WITH t AS (
  SELECT *, CASE WHEN (CAST(dist AS VARCHAR) = 'nan') THEN NULL ELSE dist END AS d,
         CAST(epoch_us(dropoff) - epoch_us(pickup) AS DOUBLE) / 1e6 AS secs
  FROM (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
           trip_distance AS dist, fare_amount AS fare FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, fare_amount FROM green_trips
  )
), g AS (
  SELECT taxi_type, date_trunc('hour', pickup) AS window_start,
         coalesce(CASE WHEN secs = 0 THEN NULL ELSE d / (secs / 3600.0) END > 65, false)
         OR coalesce(secs < 60 AND fare > 20, false) OR coalesce(d = 0 AND fare > 0, false) AS ghost
  FROM t
)
SELECT taxi_type, window_start, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(*) FILTER (WHERE ghost) AS BIGINT) AS n_ghost,
       100.0 * count(*) FILTER (WHERE ghost) / count(*) AS ghost_pct
FROM g GROUP BY 1, 2
"""
