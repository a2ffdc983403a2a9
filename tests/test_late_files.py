"""Files that come for a month already ingested are listed, and change nothing else."""

import duckdb
import pytest

from tests.oracle import spark_rows
from tollgauge.plans.ingest import partition_counts
from tollgauge.streaming import jobs, late_files


def deliver(odd, folder, fleet, month, ending="", rows="*"):
    source = f"(SELECT * EXCLUDE (source_month) FROM '{odd}/{fleet}_trips.parquet' WHERE source_month = '{month}')"
    duckdb.execute(f"COPY (SELECT {rows} FROM {source}) TO '{folder}/{fleet}_tripdata_{month}{ending}.parquet'")
    return duckdb.sql(f"SELECT count(*) FROM {source}").fetchall()[0][0]


def test_late_files_are_listed_once(spark, odd, tmp_path, monkeypatch):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    n = deliver(odd, folder, "yellow", "2025-01")
    n_green = deliver(odd, folder, "green", "2025-01")
    assert jobs.late_file_report(spark, str(folder), out).count() == 0
    before = spark_rows(partition_counts(spark.read.parquet(f"{out}/trips")))

    # The same rows again, the same rows twice, and a new month along with them.
    deliver(odd, folder, "yellow", "2025-01", "_again")
    deliver(odd, folder, "green", "2025-01", "_twice", "unnest([1, 2]) AS copy, *")
    deliver(odd, folder, "yellow", "2025-02")

    # The first attempt stops after the list is written, before the trips are.
    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(jobs, "write_trip_sets", stop)
        jobs.late_file_report(spark, str(folder), out)

    want = [("green", "2025-01", 2 * n_green, n_green, 0), ("yellow", "2025-01", n, 0, 0)]
    for _ in range(2):
        report = jobs.late_file_report(spark, str(folder), out)
        assert spark_rows(report.drop("source_file")) == want
    after = spark_rows(partition_counts(spark.read.parquet(f"{out}/trips")))
    assert [row for row in after if row[1] == "2025-01"] == before and len(after) == 3


def test_digests_tell_rows_apart(spark):
    # A value must not pass for the same value in the next column, where the other one is missing.
    rows = spark.createDataFrame([(1.0, None), (None, 1.0), (float("nan"), 1.0), (1.0, 1.0)], "a double, b double")
    values = rows.select(late_files.row_digest(rows).alias("d")).collect()
    assert values[1] == values[2] and len(set(values)) == 3
