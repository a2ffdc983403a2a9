"""Year-to-date figures from stored month summaries keep their error bounds and need no earlier trips."""

import bisect
import os

import duckdb
import pytest

from tollgauge.operators.month_summaries import month_summaries
from tollgauge.plans.year_to_date import stored_months, year_to_date_figures

HOURS = "((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600e6)"
VALID_SQL = f"""
SELECT source_month, trip_distance / {HOURS}, PULocationID, DOLocationID FROM '{{0}}/yellow_trips.parquet'
WHERE (PULocationID IN (SELECT location_id FROM '{{0}}/toll_area.parquet') OR DOLocationID IN (SELECT location_id FROM '{{0}}/toll_area.parquet'))
  AND {HOURS} > 0.01 AND {HOURS} < 3 AND trip_distance > 0 AND CAST(trip_distance AS VARCHAR) <> 'nan' AND trip_distance / {HOURS} < 65
"""


def check(figures, folder):
    trips = duckdb.sql(VALID_SQL.format(folder)).fetchall()
    months = {m for (m,) in duckdb.sql(f"SELECT DISTINCT source_month FROM '{folder}/yellow_trips.parquet'").fetchall()}
    assert {r.source_month for r in figures} == months and len(figures) == len(months)
    for r in figures:
        own = [t for t in trips if t[0][:4] == r.source_month[:4] and t[0] <= r.source_month]
        speeds, routes = sorted(t[1] for t in own), {t[2:] for t in own if None not in t[2:]}
        assert r.n_trips == len(own)
        assert abs(r.approx_routes - len(routes)) <= 0.05 * len(routes)
        for value, share in ((r.median_mph, 0.5), (r.p90_mph, 0.9)):
            if not own:
                assert value is None
                continue
            assert bisect.bisect_right(speeds, value) >= (share - 0.01) * len(own)
            assert len(own) - bisect.bisect_left(speeds, value) >= (0.99 - share) * len(own)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_error_bounds(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    check(year_to_date_figures(spark, folder).collect(), folder)


def test_months_arrive_one_by_one(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    months = [m for (m,) in duckdb.sql(f"SELECT DISTINCT source_month FROM '{odd}/yellow_trips.parquet' ORDER BY 1 DESC").fetchall()]
    year_to_date_figures(spark, odd, store, months[3:])
    plan = None
    for month in months[:3]:
        # Each step has a folder with that month's trips alone, delivered twice.
        folder = tmp_path / month
        folder.mkdir()
        os.symlink(f"{odd}/toll_area.parquet", folder / "toll_area.parquet")
        path = folder / f"yellow_tripdata_{month}.parquet"
        for rows in ("LIMIT 1", ""):
            duckdb.execute(f"COPY (SELECT * EXCLUDE (source_month) FROM '{odd}/yellow_trips.parquet' WHERE source_month = '{month}' {rows}) TO '{path}'")
            spark.catalog.clearCache()
            plan = year_to_date_figures(spark, str(folder), store)
    check(plan.collect(), odd)
    assert stored_months(spark, store).count() == len(months)


def test_month_without_valid_trips(spark):
    trips = spark.sql("""SELECT '2025-02' AS source_month, 1 AS pickup_location_id, 2 AS dropoff_location_id, 1.0D AS trip_distance,
        TIMESTAMP_NTZ '2025-02-01 10:00:00' AS pickup_datetime, TIMESTAMP_NTZ '2025-02-01 10:00:00' AS dropoff_datetime,
        true AS pickup_in_zone, false AS dropoff_in_zone""")
    assert month_summaries(trips).select("source_month", "n_trips").first() == ("2025-02", 0)
