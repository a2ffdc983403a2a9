import datetime as dt

from tollgauge.operators import weather as ops
from tollgauge.plans.weather import merge_weather

T = dt.datetime(2025, 2, 1, 6, 0)

# Made-up service responses: a good one, a later re-fetch revising one day, a bad date,
# a rate-limited request and an HTML page returned with status 200.
GOOD = ('{"daily":{"time":["2025-01-01","2025-01-02"],"precipitation_sum":[1.5,null],'
        '"temperature_2m_mean":[1,2],"temperature_2m_max":[3,4],"temperature_2m_min":[0,1]}}')
REFETCH = ('{"daily":{"time":["2025-01-02"],"precipitation_sum":[7.0],'
           '"temperature_2m_mean":[2.5],"temperature_2m_max":[4.5],"temperature_2m_min":[null]}}')
BAD_DATE = ('{"daily":{"time":["2025-13-45"],"precipitation_sum":[1.0],'
            '"temperature_2m_mean":[1],"temperature_2m_max":[3],"temperature_2m_min":[0]}}')


def _payloads(spark):
    rows = [
        (1, "central", T, 200, GOOD),
        (2, "central", T + dt.timedelta(days=1), 200, REFETCH),
        (3, "central", T, 200, BAD_DATE),
        (4, "central", T, 429, '{"error": true, "reason": "Too many requests"}'),
        (5, "harbor", T, 200, "<html>maintenance</html>"),
    ]
    return spark.createDataFrame(rows, "request_id long, station string, fetched_at timestamp_ntz, http_status int, body string")


def test_flatten_keeps_each_request(spark):
    flat = ops.flatten_daily(ops.parse_payloads(_payloads(spark)), "request_id", "station").collect()
    assert sorted((r.request_id, r.date) for r in flat if r.date) == [
        (1, dt.date(2025, 1, 1)), (1, dt.date(2025, 1, 2)), (2, dt.date(2025, 1, 2))]
    assert [r.precipitation_mm for r in flat if r.request_id == 1 and r.date == dt.date(2025, 1, 2)] == [None]


def test_merge_latest_fetch_wins_and_failures_set_aside(spark):
    merged, failed = merge_weather(None, _payloads(spark))
    rows = {(r.station, r.date): r for r in merged.collect()}
    assert set(rows) == {("central", dt.date(2025, 1, 1)), ("central", dt.date(2025, 1, 2))}
    day2 = rows[("central", dt.date(2025, 1, 2))]
    assert (day2.precipitation_mm, day2.temperature_min_c, day2.source_request_id) == (7.0, None, 2)
    assert sorted((r.request_id, r.reason) for r in failed.collect()) == [(4, "http_status"), (5, "unparsable_body")]


def test_merge_again_changes_nothing(spark):
    merged, _ = merge_weather(None, _payloads(spark))
    again, _ = merge_weather(merged, _payloads(spark))
    cols = ["station", "date", "precipitation_mm", "temperature_mean_c", "temperature_max_c", "temperature_min_c", "source_request_id"]
    assert sorted(merged.select(cols).collect()) == sorted(again.select(cols).collect())


def test_response_without_an_array_is_ingested_or_set_aside(spark):
    bodies = ['{"daily":{"time":["2025-01-01"],"precipitation_sum":[1.5]}}', '{"daily":{"precipitation_sum":[1.5]}}']
    rows = [(i, "central", T, 200, body) for i, body in enumerate(bodies)]  # made-up responses
    payloads = spark.createDataFrame(
        rows, "request_id long, station string, fetched_at timestamp_ntz, http_status int, body string")
    merged, failed = merge_weather(None, payloads)
    assert [(r.precipitation_mm, r.temperature_max_c) for r in merged.collect()] == [(1.5, None)]
    assert [r.request_id for r in failed.collect()] == [1]


def test_csv_results_keep_their_text(spark, tmp_path):
    from tollgauge.sources.sinks import write_csv
    texts = ["", None, " a ", 'q"uote', "back\\slash", "two\nlines", "comma,", "\\"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert [r.text for r in write_csv(rows, str(tmp_path / "out")).orderBy("id").collect()] == texts
