"""Folders of delivered files load into the same tables, whatever small ways the files differ in."""

import os

import duckdb
import pytest
from pyspark.errors import AnalysisException

from tests.oracle import spark_rows
from tollgauge.plans import compliance, fleet, zones
from tollgauge.plans.deliveries import delivered_tables, load_delivered_files


@pytest.fixture(scope="module")
def delivery(data_root, tmp_path_factory):
    """The tables as single files; later months hold a column as another type, in another order or not at all."""
    folder, tables = tmp_path_factory.mktemp("delivery"), os.path.join(data_root, "odd")
    con = duckdb.connect()
    for kind in ("yellow", "green"):
        source = f"read_parquet('{tables}/{kind}_trips.parquet')"
        for (month,) in con.execute(f"SELECT DISTINCT source_month FROM {source}").fetchall():
            columns = "* EXCLUDE (source_month)"
            if month > "2024-12":
                columns = "CAST(VendorID AS BIGINT) AS VendorID, * EXCLUDE (source_month, VendorID)"
            if month > "2025-06" and kind == "green":  # always NULL in the tables
                columns = "* EXCLUDE (source_month, ehail_fee) REPLACE (CAST(trip_type AS BIGINT) AS trip_type), 1 AS added"
            con.execute(f"COPY (SELECT {columns} FROM {source} WHERE source_month = '{month}') "
                        f"TO '{folder}/{kind}_tripdata_{month}.parquet'")
    con.execute(f"COPY (SELECT * FROM '{tables}/taxi_zones.parquet') TO '{folder}/taxi_zone_lookup.csv' (HEADER)")
    con.execute(f"COPY (SELECT * FROM '{tables}/weather_daily.parquet') TO '{folder}/weather_data_2025.csv' (HEADER)")
    os.symlink(f"{tables}/toll_area.parquet", folder / "toll_area.parquet")
    return str(folder)


def test_loaded_tables_equal_the_stored_ones(spark, delivery, odd):
    for name, loaded in delivered_tables(spark, delivery).items():
        table = spark.read.parquet(f"{odd}/{name + '_trips' if name in ('yellow', 'green') else name}.parquet")
        want = table.na.replace("N/A", None) if name == "taxi_zones" else table
        assert dict(loaded.dtypes) == dict(want.dtypes)
        assert spark_rows(loaded.select(want.columns)) == spark_rows(want)


def test_batch_jobs_run_on_deliveries(spark, delivery, odd):
    for job in (compliance.leakage_summary, fleet.monthly_fleet_share, zones.dropoffs_by_zone):
        assert spark_rows(job(spark, delivery)) == spark_rows(job(spark, odd))


def test_text_of_lookup_files(spark, delivery, tmp_path):
    # Made-up names with blanks, quotes, a line break, and empty text beside a missing value.
    (tmp_path / "taxi_zones.csv").write_text(
        'LocationID,Borough,Zone,service_zone\n1," a ","He said ""é""\nand left",""\n2,N/A,,x\n', encoding="utf-8")
    for name in os.listdir(delivery):
        if not name.endswith("lookup.csv"):
            os.symlink(f"{delivery}/{name}", tmp_path / name)
    rows = delivered_tables(spark, str(tmp_path))["taxi_zones"].orderBy("LocationID").collect()
    assert [tuple(r) for r in rows] == [(1, " a ", 'He said "é"\nand left', ""), (2, None, None, "x")]


def test_empty_and_missing_files(spark, delivery, tmp_path):
    for name in os.listdir(delivery):
        if not name.endswith(".csv"):
            os.symlink(f"{delivery}/{name}", tmp_path / name)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_delivered_files(spark, str(tmp_path))
    for name in os.listdir(delivery):
        if name.endswith(".csv"):
            os.symlink(f"{delivery}/{name}", tmp_path / name)
    duckdb.execute(f"COPY (SELECT * FROM '{delivery}/green_tripdata_2025-01.parquet' LIMIT 0) "
                   f"TO '{tmp_path}/green_tripdata_2026-01.parquet'")
    rows = load_delivered_files(spark, str(tmp_path)).filter("source_month = '2026-01'").collect()
    assert [tuple(r) for r in rows] == [("green", "2026-01", 0, 0, None, None)]
