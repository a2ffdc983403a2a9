"""Jobs without a single SQL statement: saved reports (round trips), the demand model
(against a direct least-squares solve), the approximate sketches (against exact
answers within their stated error) and the period comparison of drop-offs."""

import datetime as dt
import glob
import json
import os
import tempfile

import numpy as np
import pytest

from tests.oracle import duck, spark_rows
from tollgauge.plans import compliance, demand, fleet, geo, speed, summary, tips, weather, zones


def test_leakage_record_is_saved(spark, sf001):
    out = tempfile.mkdtemp(prefix="leak-")
    rec = compliance.leakage_audit(spark, sf001, out).collect()[0]
    files = glob.glob(os.path.join(out, "leakage_audit_results", "*.json"))
    saved = [json.loads(line) for f in files for line in open(f)]
    assert len(saved) == 1
    assert saved[0]["total_congestion_trips"] == rec.total_congestion_trips
    assert [t["location_id"] for t in saved[0]["top3_missing_locations"]] == [t.location_id for t in rec.top3_missing_locations]


def test_fleet_share_report_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="fleet-")
    saved = fleet.fleet_share_report(spark, sf001, out)
    assert spark_rows(saved) == spark_rows(fleet.monthly_fleet_share(spark, sf001))
    assert glob.glob(os.path.join(out, "yellow_green_comparison", "*.csv"))
    totals = spark.read.json(os.path.join(out, "fleet_totals")).collect()[0]
    assert totals.total == fleet.fleet_totals(spark, sf001).collect()[0].total


def test_tip_crowding_report(spark, sf001):
    saved = tips.tip_crowding_report(spark, sf001)
    corr = tips.tip_surcharge_correlation(spark, sf001).collect()[0].correlation
    monthly = spark_rows(tips.monthly_tips(spark, sf001))
    assert spark_rows(saved.drop("correlation")) == monthly
    assert {round(r.correlation, 9) for r in saved.collect()} == {round(corr, 9)}


def test_rain_record_matches_parts(spark, sf001):
    rec = demand.rain_elasticity_report(spark, sf001).collect()[0]
    el = demand.rain_elasticity(spark, sf001).collect()[0]
    co = {r.cohort: r for r in demand.rain_cohorts(spark, sf001).collect()}
    wm = demand.wettest_month(spark, sf001).collect()[0]
    assert rec.correlation == pytest.approx(el.correlation)
    assert rec.elasticity_interpretation == el.elasticity_interpretation
    assert rec.num_dry_days == co["dry"].n_days and rec.num_rainy_days == co["rainy"].n_days
    assert rec.avg_trips_rainy_days == pytest.approx(co["rainy"].avg_trips)
    assert rec.pct_change_rainy == pytest.approx(co["rainy"].pct_change)
    assert rec.wettest_month == wm.month_name
    assert rec.wettest_month_precipitation_mm == pytest.approx(wm.precipitation_mm)


def test_velocity_heatmap_report(spark, sf001):
    saved = speed.velocity_heatmap_report(spark, sf001)
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    for r in saved.collect():
        assert r.day_name == names[r.day_of_week]
    assert spark_rows(saved.drop("day_name")) == spark_rows(speed.velocity_grid(spark, sf001))


def test_border_effect_report_writes_summary_and_top(spark, sf001):
    out = tempfile.mkdtemp(prefix="border-")
    zones.border_effect_report(spark, sf001, out)
    summ = spark.read.option("header", True).csv(os.path.join(out, "border_effect_summary")).count()
    top = spark.read.option("header", True).csv(os.path.join(out, "top_dropoff_zones")).count()
    assert summ == 2 and top == 10


def test_audit_summary_matches_parts(spark, sf001):
    r = summary.audit_summary_report(spark, sf001).collect()[0]
    assert r.compliance_rate == pytest.approx(compliance.leakage_summary(spark, sf001).collect()[0].compliance_rate)
    top = compliance.top_leakage_pickups(spark, sf001).filter("rank = 1").collect()
    assert r.top_leakage_zone == (top[0].zone if top else None)
    el = demand.rain_elasticity(spark, sf001).collect()[0]
    assert r.rain_correlation == pytest.approx(el.correlation) and r.rain_label == el.elasticity_interpretation
    assert r.wettest_month == demand.wettest_month(spark, sf001).collect()[0].month_name
    assert r.total_surcharge_revenue == pytest.approx(fleet.surcharge_revenue(spark, sf001).collect()[0].total_surcharge_revenue)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_demand_regression_matches_least_squares(spark, request, which):
    d = request.getfixturevalue(which)
    days = duck(d, demand.DAILY_TRIPS_WEATHER_SQL)
    days = days[days.precipitation_mm.notna() & days.temperature_mean_c.notna()]
    dow = np.array([pd_date.weekday() for pd_date in days.date])
    x = np.column_stack([np.ones(len(days)), days.precipitation_mm, days.temperature_mean_c]
                        + [(dow == k).astype(float) for k in range(1, 7)])
    beta, *_ = np.linalg.lstsq(x, days.trip_count.astype(float), rcond=None)
    got = {r.term: r.coefficient for r in demand.demand_weather_regression(spark, d).collect()}
    terms = ["intercept", "precipitation_mm", "temperature_mean_c", "tuesday", "wednesday", "thursday",
             "friday", "saturday", "sunday"]
    assert list(got) == terms
    for t, b in zip(terms, beta):
        assert got[t] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_demand_regression_without_unique_fit(spark):
    from tollgauge.operators import demand as ops
    # Made-up days that are all Mondays: the weekday terms cannot be identified.
    days = spark.createDataFrame(
        [(dt.date(2025, 1, 6) + dt.timedelta(days=7 * i), 100 + i, float(i % 3), 5.0 + i) for i in range(10)],
        "date date, trip_count bigint, precipitation_mm double, temperature_mean_c double",
    )
    m = ops.demand_regression_moments(days).first()
    xtx = np.array([[m[f"xx_{min(i, j)}_{max(i, j)}"] for j in range(9)] for i in range(9)])
    assert np.linalg.matrix_rank(xtx) < 9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_pairs_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = duck(d, """
        SELECT taxi_type, source_month, count(*) AS n, count(DISTINCT (pu, dol)) FILTER (WHERE pu IS NOT NULL AND dol IS NOT NULL) AS k
        FROM (SELECT 'yellow' AS taxi_type, source_month, PULocationID AS pu, DOLocationID AS dol FROM yellow_trips
              UNION ALL SELECT 'green', source_month, PULocationID, DOLocationID FROM green_trips) GROUP BY 1, 2
    """)
    want = {(r.taxi_type, r.source_month): (r.n, r.k) for r in exact.itertuples()}
    got = fleet.approx_distinct_zone_pairs(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        n, k = want[(r.taxi_type, r.source_month)]
        assert r.n_trips == n
        assert abs(r.approx_pairs - k) <= 0.05 * k


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_speed_quantiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    valid = duck(d, speed.VALID_SPEED_TRIPS_SQL)
    got = speed.approx_speed_quantiles(spark, d).collect()
    assert sorted(r.hour for r in got) == sorted(valid.hour.unique())
    for r in got:
        s = np.sort(valid[valid.hour == r.hour].speed_mph.to_numpy())
        n = len(s)
        assert r.n_trips == n
        for value, q in ((r.median_mph, 0.5), (r.p90_mph, 0.9)):
            ranks = np.nonzero(np.isclose(s, value, rtol=0, atol=1e-9))[0]
            assert len(ranks) > 0, "not a speed of an actual trip"
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("job,col", [(geo.dropoff_change, "DOLocationID"), (geo.pickup_change, "PULocationID")])
def test_zone_change(spark, sf001, job, col):
    # Zones touching some toll-area zone, from the adjacency pairs.
    toll = {r.location_id for r in spark.read.parquet(f"{sf001}/toll_area.parquet").collect()}
    border = set()
    for r in geo.zone_adjacency(spark, sf001).collect():
        if r.zone_a in toll and r.zone_b not in toll:
            border.add(r.zone_b)
        if r.zone_b in toll and r.zone_a not in toll:
            border.add(r.zone_a)
    counts = duck(sf001, f"""
        SELECT {col} AS zone_id,
               count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01') AS b,
               count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-04-01') AS a,
               bool_or({col} IN (SELECT location_id FROM toll_area)) AS inside
        FROM yellow_trips WHERE {col} IS NOT NULL GROUP BY 1
    """)
    counts = counts[(counts.a > 0) | (counts.b > 0)]
    got = {r.zone_id: r for r in job(spark, sf001).collect()}
    assert set(got) == set(counts.zone_id)
    for c in counts.itertuples():
        r = got[c.zone_id]
        assert (r.n_before, r.n_after) == (c.b, c.a)
        want_class = "inside" if c.inside else ("bordering" if c.zone_id in border else "other")
        assert r.zone_class == want_class
        if c.b == 0:
            assert r.pct_change is None
        else:
            assert r.pct_change == pytest.approx(100.0 * (c.a - c.b) / c.b)


def test_weather_ingest_rerun_changes_nothing(spark, sf001):
    table = tempfile.mkdtemp(prefix="weather-")
    first = spark_rows(weather.weather_ingest(spark, sf001, table))
    second = spark_rows(weather.weather_ingest(spark, sf001, table))
    assert first == second
    failed = spark.read.parquet(os.path.join(table, "quarantine")).filter("v = 1")
    want = duck(sf001, "SELECT count(*) AS n FROM weather_payloads WHERE http_status <> 200 OR json_extract(body, '$.daily') IS NULL")
    assert failed.count() == int(want.n[0])


def test_entering_leakage_top_zones(spark, sf001):
    r = compliance.entering_leakage(spark, sf001).collect()[0]
    want = duck(sf001, """
        SELECT PULocationID AS id, count(*) AS n FROM yellow_trips
        WHERE source_month LIKE '2025%' AND tpep_pickup_datetime >= TIMESTAMP '2025-01-05'
          AND DOLocationID IN (SELECT location_id FROM toll_area)
          AND (PULocationID IS NULL OR PULocationID NOT IN (SELECT location_id FROM toll_area))
          AND (congestion_surcharge = 0 OR congestion_surcharge IS NULL) AND PULocationID IS NOT NULL
        GROUP BY 1 ORDER BY n DESC, id LIMIT 3
    """)
    assert [(t.location_id, t.missing_count) for t in r.top3_missing_locations] == list(zip(want.id, want.n))
    assert [t.rank for t in r.top3_missing_locations] == list(range(1, len(want) + 1))


def test_weather_ingest_recovers_from_a_half_written_version(spark, sf001):
    table = tempfile.mkdtemp(prefix="weather-retry-")
    # A failed attempt that got as far as the quarantine table of version 1.
    spark.range(1).write.parquet(os.path.join(table, "quarantine", "v=1"))
    rows = weather.weather_ingest(spark, sf001, table).count()
    assert rows > 0 and spark.read.parquet(os.path.join(table, "daily")).select("v").distinct().count() == 1
