"""Reports read the trips once, and lookup tables read alike from Parquet and CSV."""

import pytest

from tollgauge.plans import compliance, fleet, ingest, summary
from tollgauge.sources import dimensions, trips

REPORTS = [
    compliance.leakage_audit, compliance.entering_leakage, fleet.fleet_share_report, ingest.audit_one_month,
    summary.audit_summary_report,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_report_reads_each_trip_once(spark, odd, report, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    tables = {}
    standardize = trips.standardize

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def counted(raw, fleet_name):
        tables[fleet_name] = standardize(raw, fleet_name)
        return tables[fleet_name].mapInArrow(count, tables[fleet_name].schema)

    monkeypatch.setattr(trips, "standardize", counted)
    assert report(spark, odd).collect()
    assert read.value == sum(table.count() for table in tables.values()) > 0


@pytest.mark.parametrize("read, name", [
    (dimensions.read_zone_lookup, "taxi_zones"), (dimensions.read_weather_daily, "weather_daily"),
])
def test_csv_reads_like_parquet(spark, odd, tmp_path, read, name):
    raw = spark.read.parquet(dimensions.table_path(odd, name))
    exact = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    raw.coalesce(1).write.options(header=True, **exact).csv(str(tmp_path / f"{name}.csv"))
    rows = sorted(map(repr, read(spark, odd).collect()))
    assert rows and sorted(map(repr, read(spark, str(tmp_path)).collect())) == rows


def test_missing_lookup_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        dimensions.read_zone_lookup(spark, str(tmp_path))
