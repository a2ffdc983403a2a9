import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tollgauge.operators import quality as quality_ops
from tollgauge.plans import ingest, quality
from tollgauge.sources import sinks
from tollgauge.streaming import jobs


def test_audit_one_month(spark, sf001):
    assert_same(ingest.audit_one_month(spark, sf001), duck(sf001, ingest.AUDIT_ONE_MONTH_SQL))


def test_audit_empty_month_has_one_row(spark, sf001):
    r = ingest.audit_one_month(spark, sf001, "green", "1999-01").collect()
    assert len(r) == 1 and r[0].total_trips == 0 and r[0].ghost_pct == 0.0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_quality_report(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(quality.trip_quality_report(spark, d), duck(d, quality.TRIP_QUALITY_REPORT_SQL))


def test_copies_are_counted_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(quality_ops, "ROWS_PER_TASK", 100)
    # 3000 rows in one split: each value three times, 0.0 also as -0.0, and NaN and NULL.
    value = "CASE WHEN id % 1000 = 0 THEN IF(id = 0, -0.0D, 0.0D) WHEN id % 1000 = 1 THEN double('NaN') WHEN id % 1000 > 2 THEN id % 1000 END"
    copies = quality_ops.count_copies(spark.range(0, 3000, 1, 1).selectExpr(f"{value} AS a", "id % 10 AS b"))
    tasks = copies.groupBy(F.spark_partition_id()).agg(F.sum("_copies").alias("n")).collect()
    assert sum(t.n for t in tasks) == 3000 and max(t.n for t in tasks) < 300
    assert copies.filter("_copies = 3").count() == copies.count() == 1000
    # Rows are compared only after they were dealt out, and shuffled once.
    plan = copies._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan.split("Exchange")[1]


def test_large_months_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    # One split holds one large month and a small one.
    monkeypatch.setattr(sinks, "ROWS_PER_BLOCK", 1000)
    trips = spark.range(0, 20_000, 1, 1).selectExpr("id", "IF(id < 19000, '2025-01', '2025-02') AS source_month")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.rebalance(trips, ["source_month"]).write.partitionBy("source_month").parquet(f"{tmp_path}/trips")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.parquet(f"{tmp_path}/trips")
    assert written.columns == trips.columns and written.distinct().count() == written.count() == 20_000
    largest = written.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 10_000


def test_daily_compliance_stream(spark, sf001):
    assert_same(jobs.daily_compliance_stream(spark, sf001), duck(sf001, jobs.DAILY_COMPLIANCE_STREAM_SQL))


def test_ghost_rate_stream(spark, odd):
    assert_same(jobs.ghost_rate_stream(spark, odd), duck(odd, jobs.GHOST_RATE_STREAM_SQL))


@pytest.fixture(scope="module")
def monthly_files(spark, sf001):
    """The sf0.01 trip tables split into one Parquet file per fleet and month."""
    root = tempfile.mkdtemp(prefix="monthly-")
    for fleet in ("yellow", "green"):
        df = spark.read.parquet(os.path.join(sf001, f"{fleet}_trips.parquet"))
        months = sorted(r.source_month for r in df.select("source_month").distinct().collect())
        for m in months:
            df.filter(F.col("source_month") == m).coalesce(1).write.parquet(os.path.join(root, f"{fleet}_trips_{m}.parquet"))
    for name in ("toll_area", "taxi_zones"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root, months


def test_ingest_batch_replay_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="replay-")
    from tollgauge.sources.trips import read_all_trips
    batch = read_all_trips(spark, sf001).filter(F.col("source_month") == "2024-06")
    rows = batch.count()
    total = lambda: spark.read.parquet(f"{out}/trips").count()
    jobs.ingest_batch(batch, 0, out)
    jobs.ingest_batch(batch, 0, out)  # the same batch again, as after a crash before commit
    assert total() == rows
    jobs.ingest_batch(batch, 1, out)  # more files of the month in a later batch of the same run
    assert total() == 2 * rows
    jobs.finish_run(spark, out)
    jobs.ingest_batch(batch, 2, out)  # a later run skips the finished month
    assert total() == 2 * rows


def test_corrected_rerun_replaces_whole_months(spark, sf001):
    src, out = tempfile.mkdtemp(prefix="fixed-"), tempfile.mkdtemp(prefix="rerun-")
    for fleet in ("yellow", "green"):  # the same trips, corrected so that none is a ghost
        trips = spark.read.parquet(os.path.join(sf001, f"{fleet}_trips.parquet"))
        trips.withColumn("trip_distance", F.lit(None).cast("double")).withColumn("fare_amount", F.lit(1.0)).write.parquet(
            os.path.join(src, f"{fleet}_trips.parquet"))
    rows = ingest.ingest_clean_trips(spark, sf001, out).agg(F.sum("n_rows")).first()[0]
    again = ingest.ingest_clean_trips(spark, src, out).agg(F.sum("n_rows"), F.sum("n_ghost")).first()
    assert tuple(again) == (rows, 0)
    assert ingest.read_trip_set(spark, out, "ghost").count() == 0


def test_batch_jobs_read_monthly_files(spark, sf001, monthly_files):
    from tollgauge.plans import compliance, fleet
    src, _ = monthly_files
    assert_same(compliance.leakage_summary(spark, src), duck(sf001, compliance.LEAKAGE_SUMMARY_SQL))
    assert_same(fleet.monthly_fleet_share(spark, src), duck(sf001, fleet.MONTHLY_FLEET_SHARE_SQL))


def test_streams_with_a_generous_watermark(spark, odd):
    # A watermark wider than the data's time span evicts nothing, so results match.
    assert_same(jobs.ghost_rate_stream(spark, odd, watermark="3650 days"), duck(odd, jobs.GHOST_RATE_STREAM_SQL))
    assert_same(jobs.daily_compliance_stream(spark, odd, watermark="3650 days"), duck(odd, jobs.DAILY_COMPLIANCE_STREAM_SQL))


def test_stream_takes_month_from_file_name(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq
    # Made-up monthly files without a source_month column.
    for month, day in (("2025-03", 3), ("2025-04", 4)):
        t = dt.datetime(2025, int(month[-2:]), day, 10)
        pq.write_table(pa.table({
            "tpep_pickup_datetime": pa.array([t, t], pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([t + dt.timedelta(minutes=5)] * 2, pa.timestamp("us")),
            "trip_distance": pa.array([1.0, 0.0]), "fare_amount": pa.array([8.0, 8.0]),
        }), tmp_path / f"yellow_trips_{month}.parquet")
    pq.write_table(pa.table({"lpep_pickup_datetime": pa.array([], pa.timestamp("us"))}),
                   tmp_path / "green_trips_2025-03.parquet")
    got = jobs.incremental_ingest(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r.taxi_type, r.source_month, r.n_rows, r.n_ghost) for r in got) == [
        ("yellow", "2025-03", 2, 1), ("yellow", "2025-04", 2, 1)]
