"""The full run saves what the single jobs return."""

import os

import pytest

from tests.oracle import close, spark_rows
from tollgauge.plans import audit, compliance, demand, fleet, speed, tips, zones

SINGLE_JOBS = {
    "leakage_audit_results": compliance.leakage_audit, "yellow_green_comparison": fleet.monthly_fleet_share,
    "border_effect_data": zones.border_effect_report, "velocity_data": speed.velocity_heatmap_report,
    "tip_surcharge_analysis": tips.monthly_tips, "rain_elasticity_results": demand.rain_elasticity_report,
    "weather_trip_correlation": demand.daily_trips_weather,
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_saved_results_equal_the_single_jobs(spark, request, tmp_path, tables):
    data_dir, out_dir = request.getfixturevalue(tables), str(tmp_path / "out")
    report = {r.result: r for r in audit.full_audit_run(spark, data_dir, out_dir).collect()}
    assert report.keys() == SINGLE_JOBS.keys()
    for name, job in SINGLE_JOBS.items():
        want = job(spark, data_dir)
        if name in audit.SAVED_AS_JSON:
            saved = spark.read.schema(want.schema).json(os.path.join(out_dir, name))
        else:
            saved = spark.read.schema(want.schema).options(header=True, enforceSchema=False, nullValue="\\N", escape='"').csv(
                os.path.join(out_dir, name))
        got, want = spark_rows(saved), spark_rows(want)
        assert len(got) == len(want) == report[name].n_rows
        assert all(close(x, y) for g, w in zip(got, want) for x, y in zip(g, w)), name
