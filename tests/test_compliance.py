import pytest

from tests.oracle import assert_same, duck
from tollgauge.plans import compliance as plan

CASES = [
    (plan.zone_trips, plan.ZONE_TRIPS_SQL),
    (plan.leakage_summary, plan.LEAKAGE_SUMMARY_SQL),
    (plan.missing_surcharge_trips, plan.MISSING_SURCHARGE_TRIPS_SQL),
    (plan.top_leakage_pickups, plan.TOP_LEAKAGE_PICKUPS_SQL),
    (plan.classify_trips, plan.CLASSIFY_TRIPS_SQL),
    (plan.compliance_by_month, plan.COMPLIANCE_BY_MONTH_SQL),
    (plan.vendor_compliance, plan.VENDOR_COMPLIANCE_SQL),
    (plan.trip_class_monthly, plan.TRIP_CLASS_MONTHLY_SQL),
    (plan.entering_compliance_by_hour, plan.ENTERING_COMPLIANCE_BY_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_leakage_record_matches_parts(spark, sf001):
    record = plan.leakage_audit(spark, sf001).collect()
    assert len(record) == 1
    summary = plan.leakage_summary(spark, sf001).collect()[0]
    top = plan.top_leakage_pickups(spark, sf001).orderBy("rank").collect()
    r = record[0]
    assert r.total_congestion_trips == summary.total_congestion_trips
    assert [(t.rank, t.location_id, t.zone, t.missing_count) for t in r.top3_missing_locations] == [
        (t.rank, t.location_id, t.zone, t.missing_count) for t in top
    ]


def test_entering_leakage_counts(spark, sf001):
    r = plan.entering_leakage(spark, sf001).collect()[0]
    want = duck(sf001, """
        SELECT count(*) AS n, count(*) FILTER (WHERE congestion_surcharge > 0) AS p FROM yellow_trips
        WHERE source_month LIKE '2025%' AND tpep_pickup_datetime >= TIMESTAMP '2025-01-05'
          AND DOLocationID IN (SELECT location_id FROM toll_area)
          AND (PULocationID IS NULL OR PULocationID NOT IN (SELECT location_id FROM toll_area))
    """).iloc[0]
    assert r.entering_trips == want.n and r.trips_with_surcharge == want.p
    assert r.trips_missing_surcharge == want.n - want.p
    assert len(r.top3_missing_locations) <= 3
    ranks = [t.rank for t in r.top3_missing_locations]
    assert ranks == sorted(ranks)


def test_small_rows_follow_the_rules(spark):
    # (PU, DO, surcharge): made-up trips covering paid, zero, NULL, refund and NULL ids.
    rows = [(4, 1, 2.5), (1, 4, 0.0), (4, 4, None), (4, 12, -2.5), (1, 2, 0.0), (None, 4, 0.0)]
    from tollgauge.operators import compliance as comp, tollarea
    trips = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, congestion_surcharge double")
    zones = spark.createDataFrame([(4,), (12,)], "location_id int")
    lookup = spark.createDataFrame([(1, "B", "One", "x"), (4, "B", None, "x")], "location_id int, borough string, zone string, service_zone string")
    zt = tollarea.zone_trips(tollarea.with_toll_flags(trips, zones))
    s = comp.leakage_summary(zt).collect()[0]
    assert (s.total_congestion_trips, s.trips_with_surcharge, s.trips_missing_surcharge) == (5, 1, 4)
    assert s.compliance_rate == pytest.approx(20.0) and s.leakage_rate == pytest.approx(80.0)
    top = comp.top_pickups(comp.missing_surcharge(zt), lookup, 3).orderBy("rank").collect()
    assert [(t.location_id, t.zone, t.missing_count) for t in top] == [(1, "One", 1), (4, "Unknown", 1)]


def test_pickup_window_drops_stray_pickups(spark, sf001):
    import dataclasses
    import datetime as dt
    from tollgauge.config import DEFAULT_CONFIG
    cfg = dataclasses.replace(DEFAULT_CONFIG, pickup_start=dt.date(2025, 3, 1), pickup_end=dt.date(2025, 9, 1))
    got = plan.leakage_summary(spark, sf001, cfg).collect()[0]
    want = duck(sf001, """
        SELECT count(*) AS n FROM yellow_trips
        WHERE source_month LIKE '2025%' AND tpep_pickup_datetime >= TIMESTAMP '2025-03-01'
          AND tpep_pickup_datetime < TIMESTAMP '2025-09-01'
          AND (PULocationID IN (SELECT location_id FROM toll_area) OR DOLocationID IN (SELECT location_id FROM toll_area))
    """)
    assert got.total_congestion_trips == int(want.n[0])
    assert got.total_congestion_trips < plan.leakage_summary(spark, sf001).collect()[0].total_congestion_trips
