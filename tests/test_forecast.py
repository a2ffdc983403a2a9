"""The demand forecast knows nothing of the month it is made for, and beats repeating the last week."""

import datetime as dt
import os

import duckdb
import pytest

from tollgauge.operators import forecast
from tollgauge.plans.demand import zone_demand_forecast

# Actual pickups beside the naive forecast: the zone's pickups on the last same weekday before the month.
NAIVE_SQL = """
WITH d AS (SELECT PULocationID AS zone_id, CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS n
           FROM '{}/yellow_trips.parquet' WHERE PULocationID IS NOT NULL GROUP BY 1, 2),
w AS (SELECT zone_id, CAST(unnest(range(DATE '2025-11-01', DATE '2025-12-01', INTERVAL 1 DAY)) AS DATE) AS date
      FROM (SELECT DISTINCT zone_id FROM d WHERE date < '2025-11-01'))
SELECT w.zone_id, w.date, coalesce(d.n, 0), coalesce(p.n, 0)
FROM w LEFT JOIN d USING (zone_id, date)
LEFT JOIN d p ON p.zone_id = w.zone_id AND p.date = DATE '2025-10-25' + CAST((w.date - DATE '2025-10-25') % 7 AS INT)
"""


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_beats_the_naive_forecast(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    naive = {(zone, date): (n, guess) for zone, date, n, guess in duckdb.sql(NAIVE_SQL.format(folder)).fetchall()}
    got = {(r.zone_id, r.date): r for r in zone_demand_forecast(spark, folder).collect()}
    assert {key: r.n_actual for key, r in got.items()} == {key: n for key, (n, _) in naive.items()}
    assert all(r.n_predicted >= 0 for r in got.values())
    error = sum((r.n_predicted - r.n_actual) ** 2 for r in got.values())
    assert error < sum((guess - n) ** 2 for n, guess in naive.values())


def test_later_trips_change_no_forecast(spark):
    start, end = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    def predict(rows):
        trips = spark.createDataFrame(rows, "pickup_location_id int, day string").selectExpr(
            "pickup_location_id", "CAST(day AS TIMESTAMP_NTZ) AS pickup_datetime")
        daily = forecast.daily_zone_pickups(trips, start, end)
        return {(r.zone_id, r.date): (r.n_actual, r.n_predicted) for r in forecast.zone_demand_forecast(daily, start, end).collect()}
    # Zone 1 has four pickups every Monday of the history, zone 2 a pickup years ago.
    past = [(1, str(dt.date(2025, 1, 6) + dt.timedelta(7 * week))) for week in range(8) for _ in range(4)]
    past += [(2, "2019-05-05"), (None, "2025-02-02")]
    before = predict(past)
    after = predict(past + [(1, "2025-03-03 10:00:00"), (3, "2025-03-04"), (2, "2025-04-01")])
    assert len(before) == 62 and before.keys() == after.keys()
    assert {key: p for key, (_, p) in before.items()} == {key: p for key, (_, p) in after.items()}
    assert before[1, dt.date(2025, 3, 3)] == (0, 4.0) and after[1, dt.date(2025, 3, 3)] == (1, 4.0)
    assert before[2, dt.date(2025, 3, 3)] == (0, 0.0)
    assert predict([(1, "2025-03-02")]) == {}
