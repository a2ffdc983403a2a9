"""Rule-level behaviour on small made-up rows, including the odd cases.

Every trip, day and zone in this file is invented for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tollgauge.operators import demand, fleet, speed, tips, tollarea, zones

T0 = dt.datetime(2025, 3, 4, 10, 0, 0)

# (name, seconds, miles, fare, impossible, teleporter, stationary, in speed grid)
GHOST_CASES = [
    ("ordinary", 900, 3.0, 15.0, False, False, False, True),
    ("exactly 65 mph", 3600, 65.0, 100.0, False, False, False, False),
    ("just over 65 mph", 3600, 65.5, 100.0, True, False, False, False),
    ("zero duration", 0, 2.0, 25.0, False, True, False, False),
    ("fare exactly 20", 0, 2.0, 20.0, False, False, False, False),
    ("exactly one minute", 60, 0.5, 25.0, False, False, False, True),
    ("negative duration", -120, 2.0, 25.0, False, True, False, False),
    ("stationary", 600, 0.0, 5.0, False, False, True, False),
    ("stationary and free", 600, 0.0, 0.0, False, False, False, False),
    ("two rules", 30, 1.0, 50.0, True, True, False, False),
    ("exactly 0.01 h", 36, 0.1, 5.0, False, False, False, False),
    ("exactly 3 h", 10800, 30.0, 90.0, False, False, False, False),
    ("all missing", None, None, None, False, False, False, False),
    ("NaN distance", 600, float("nan"), 30.0, False, False, False, False),
]


@pytest.fixture(scope="module")
def ghost_frame(spark):
    rows = []
    for name, secs, miles, fare, *_ in GHOST_CASES:
        drop = None if secs is None else T0 + dt.timedelta(seconds=secs)
        rows.append((name, T0, drop, miles, fare, 4, 4))
    df = spark.createDataFrame(
        rows, "name string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double, "
              "fare_amount double, pickup_location_id int, dropoff_location_id int",
    )
    return df.withColumn("trip_distance", F.when(F.isnan("trip_distance"), None).otherwise(F.col("trip_distance")))


def test_speed_grid_bounds(ghost_frame):
    kept = {r.name for r in speed.valid_speed_trips(ghost_frame).collect()}
    assert kept == {c[0] for c in GHOST_CASES if c[7]}


def test_trip_classes(spark):
    trips = spark.createDataFrame(
        [(4, 12), (1, 4), (4, 1), (1, 2), (None, 4)], "pickup_location_id int, dropoff_location_id int"
    )
    zone_set = spark.createDataFrame([(4,), (12,)], "location_id int")
    got = tollarea.classify(tollarea.with_toll_flags(trips, zone_set)).collect()
    assert [r.trip_class for r in got] == ["internal", "entering", "exiting", "external", "entering"]


def test_tip_pct_clips_and_keeps_null(spark):
    df = spark.createDataFrame(
        [(2.0, 10.0), (30.0, 10.0), (-1.0, 10.0), (None, 10.0), (2.0, 0.0)],
        "tip_amount double, fare_amount double",
    ).withColumn("pickup_datetime", F.lit(T0).cast("timestamp_ntz")).withColumn("congestion_surcharge", F.lit(2.5))
    got = [r.tip_pct for r in tips.tip_pct(df).collect()]
    assert got == [20.0, 100.0, 0.0, None]
    monthly = tips.monthly_tips(tips.tip_pct(df)).collect()[0]
    assert monthly.avg_tip_pct == pytest.approx(40.0)


def _days(spark, rows):
    return spark.createDataFrame(
        [(dt.date(2025, 1, 1) + dt.timedelta(days=i), n, p) for i, (p, n) in enumerate(rows)],
        "date date, trip_count bigint, precipitation_mm double",
    )


def test_rain_cohorts_example(spark):
    days = _days(spark, [(0.0, 100), (0.9, 100), (1.0, 110), (10.0, 130), (None, 999)])
    got = {r.cohort: (r.n_days, r.avg_trips, r.pct_change) for r in demand.rain_cohorts(days).collect()}
    assert got["dry"] == (2, 100.0, 0.0)
    assert got["rainy"][0] == 2 and got["rainy"][1] == pytest.approx(120.0) and got["rainy"][2] == pytest.approx(20.0)
    assert got["heavy"][0] == 1 and got["heavy"][1] == pytest.approx(130.0) and got["heavy"][2] == pytest.approx(30.0)


def test_rain_cohorts_empty_cohort(spark):
    days = _days(spark, [(0.0, 100), (0.5, 120)])
    got = {r.cohort: (r.n_days, r.avg_trips, r.pct_change) for r in demand.rain_cohorts(days).collect()}
    assert got["rainy"] == (0, 0.0, -100.0) and got["heavy"] == (0, 0.0, -100.0)


@pytest.mark.parametrize("r,label", [
    (-0.5, "ELASTIC"), (-0.3, "MODERATELY ELASTIC"), (-0.2, "MODERATELY ELASTIC"), (-0.1, "INELASTIC"),
    (0.1, "INELASTIC"), (0.2, "INVERSE ELASTIC"), (None, "INELASTIC"),
])
def test_rain_labels(spark, r, label):
    df = spark.createDataFrame([(r,)], "r double")
    assert df.select(demand.rain_label(F.col("r"))).first()[0] == label


def test_correlation_of_constant_series_is_null(spark):
    days = _days(spark, [(1.0, 100), (1.0, 120), (1.0, 90)])
    r = demand.rain_elasticity(days).collect()[0]
    assert r.n_pairs == 3 and r.correlation is None and r.elasticity_interpretation == "INELASTIC"


def test_wettest_month_tie_goes_to_lower_month(spark):
    days = spark.createDataFrame(
        [(dt.date(2025, 3, 1), 1, 5.0), (dt.date(2025, 2, 1), 1, 5.0), (dt.date(2025, 4, 1), 1, None)],
        "date date, trip_count bigint, precipitation_mm double",
    )
    r = demand.wettest_month(days).collect()[0]
    assert (r.month, r.month_name, r.precipitation_mm) == (2, "February", 5.0)


def test_imputation_weights(spark):
    # Made-up December trips: 100 two years back, 200 one year back, and one green
    # trip in the target month itself.
    rows = [("yellow", "2023-12", dt.datetime(2023, 12, 5, 8), 10.0)] * 100
    rows += [("yellow", "2024-12", dt.datetime(2024, 12, 5, 9), 20.0)] * 200
    rows += [("green", "2025-12", dt.datetime(2025, 12, 5, 9), 20.0)]
    trips = spark.createDataFrame(rows, "taxi_type string, source_month string, pickup_datetime timestamp_ntz, fare_amount double")
    got = fleet.impute_missing_month(trips).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.taxi_type, r.date, r.is_imputed) == ("yellow", dt.date(2025, 12, 5), True)
    assert r.imputed_trips == pytest.approx(170.0) and r.imputed_fare == pytest.approx(0.3 * 1000 + 0.7 * 4000)


def test_per_zone_mean_rounds_half_to_even(spark):
    per_zone = spark.createDataFrame([("Other", 2), ("Other", 3), ("Inside", 5)], "zone_type string, dropoff_count bigint")
    got = {r.zone_type: r.avg_per_zone for r in zones.dropoffs_by_zone_type(per_zone).collect()}
    assert got == {"Other": 2.0, "Inside": 5.0}


def test_bands_weigh_cells_equally(spark):
    grid = spark.createDataFrame([(8, 0, 10.0), (9, 0, 20.0), (23, 1, 30.0), (12, 2, 40.0)],
                                 "hour int, day_of_week int, speed_mph double")
    r = speed.bands(grid).collect()[0]
    assert (r.overall_mph, r.peak_mph, r.off_peak_mph) == (25.0, 15.0, 30.0)


def test_trip_files_with_64_bit_ids_read(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tollgauge.plans import trips as trip_jobs
    from tollgauge.sources.trips import read_trips
    # A made-up monthly file whose id columns are stored as 64-bit integers.
    table = pa.table({
        "VendorID": pa.array([2, None], pa.int64()),
        "tpep_pickup_datetime": pa.array([dt.datetime(2025, 1, 3, 8), dt.datetime(2025, 1, 3, 9)], pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([dt.datetime(2025, 1, 3, 8, 20), dt.datetime(2025, 1, 3, 9, 5)], pa.timestamp("us")),
        "trip_distance": pa.array([2.5, float("nan")]),
        "PULocationID": pa.array([161, 4], pa.int64()),
        "DOLocationID": pa.array([4, None], pa.int64()),
        "fare_amount": pa.array([14.0, 7.5]),
        "congestion_surcharge": pa.array([2.5, None]),
        "source_month": pa.array(["2025-01", "2025-01"]),
    })
    pq.write_table(table, tmp_path / "yellow_trips.parquet")
    got = read_trips(spark, str(tmp_path), "yellow").collect()
    assert [(r.vendor_id, r.pickup_location_id, r.dropoff_location_id, r.trip_distance) for r in got] == [
        (2, 161, 4, 2.5), (None, 4, None, None)]
    raw = trip_jobs.scan_trips(spark, str(tmp_path))
    assert dict(raw.dtypes)["PULocationID"] == "int" and raw.count() == 2


def test_wall_clock_round_trip_across_daylight_saving(spark):
    from tollgauge.functions.columns import instant_as_wall_clock, wall_clock_as_instant
    stamps = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 11, 17, 45, 1, 250000),
              dt.datetime(2024, 11, 3, 1, 30), dt.datetime(1999, 12, 31, 23, 59, 59)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    back = df.select(instant_as_wall_clock(wall_clock_as_instant("ts")).alias("b")).collect()
    assert [r.b for r in back] == stamps


def test_repeated_rows_counted_exactly(spark):
    from tollgauge.operators.quality import quality_counts
    from tollgauge.sources.trips import YELLOW_RAW_SCHEMA
    # Made-up raw rows: a triple copy, a pair that differs only in the sign of a zero
    # (equal to grouping), a pair differing in one field, and NULL-position twins.
    base = dict.fromkeys(YELLOW_RAW_SCHEMA.fieldNames())
    t = dt.datetime(2025, 1, 2, 3, 4)

    def row(**kw):
        r = dict(base, tpep_pickup_datetime=t, tpep_dropoff_datetime=t + dt.timedelta(minutes=9),
                 PULocationID=4, DOLocationID=4, source_month="2025-01", fare_amount=9.0)
        r.update(kw)
        return tuple(r[k] for k in YELLOW_RAW_SCHEMA.fieldNames())

    rows = [row(tip_amount=1.0)] * 3 + [row(tip_amount=0.0), row(tip_amount=-0.0)]
    rows += [row(tip_amount=2.0), row(tip_amount=2.5)]
    rows += [row(extra=5.0, mta_tax=None), row(extra=None, mta_tax=5.0)]
    raw = spark.createDataFrame(rows, YELLOW_RAW_SCHEMA)
    known = spark.createDataFrame([(4,)], "location_id int")
    r = quality_counts(raw, "yellow", known).collect()[0]
    assert (r.n_rows, r.n_repeated) == (9, 3)





@pytest.mark.parametrize("r,weather,dashboard", [
    (-0.5, "ELASTIC", "ELASTIC"), (-0.2, "MODERATELY ELASTIC", "MODERATELY ELASTIC"),
    (0.0, "INELASTIC", "INELASTIC"), (0.1, "POSITIVE", "INELASTIC"), (0.5, "POSITIVE", "INELASTIC"),
    (None, "POSITIVE", "INELASTIC"),
])
def test_other_rain_scales(spark, r, weather, dashboard):
    df = spark.createDataFrame([(r,)], "r double")
    got = df.select(demand.rain_label(F.col("r"), scale="weather"), demand.rain_label(F.col("r"), scale="dashboard")).first()
    assert tuple(got) == (weather, dashboard)


def test_job_parameters(spark, sf001):
    from tollgauge.plans import fleet as fleet_jobs, zones as zone_jobs
    top20 = zone_jobs.top_dropoff_zones(spark, sf001, k=20).collect()
    assert [r.rank for r in top20] == list(range(1, 21))
    counts = [r.dropoff_count for r in top20]
    assert counts == sorted(counts, reverse=True)
    riverside = zone_jobs.borough_zones(spark, sf001, "Riverside").collect()
    assert riverside and {r.borough for r in riverside} == {"Riverside"}
    cov = fleet_jobs.month_coverage(spark, sf001, "2023-11", "2024-02").collect()
    assert sorted((r.taxi_type, r.source_month, r.is_present) for r in cov) == [
        ("green", "2023-11", False), ("green", "2023-12", True), ("green", "2024-01", True), ("green", "2024-02", True),
        ("yellow", "2023-11", False), ("yellow", "2023-12", True), ("yellow", "2024-01", True), ("yellow", "2024-02", True),
    ]


def test_monthly_files_take_the_month_from_their_name(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tollgauge.sources.trips import read_raw_trips, standardize
    # Made-up monthly files without a source_month column, one stray pickup included.
    for month, pickups in (("2025-01", [dt.datetime(2025, 1, 5, 8), dt.datetime(2024, 12, 31, 23)]),
                           ("2025-02", [dt.datetime(2025, 2, 1, 9)])):
        table = pa.table({
            "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=10) for p in pickups], pa.timestamp("us")),
            "PULocationID": pa.array([4] * len(pickups), pa.int32()),
        })
        pq.write_table(table, tmp_path / f"yellow_tripdata_{month}.parquet")
    raw = read_raw_trips(spark, str(tmp_path / "yellow_tripdata_*.parquet"), "yellow", year="2025")
    got = sorted((r.source_month, r.pickup_datetime) for r in standardize(raw, "yellow").collect())
    assert got == [("2025-01", dt.datetime(2024, 12, 31, 23)), ("2025-01", dt.datetime(2025, 1, 5, 8)),
                   ("2025-02", dt.datetime(2025, 2, 1, 9))]
