import json

import pytest
from pyspark.sql import functions as F
from tollgauge.plans import geo
from tollgauge.sources.dimensions import read_toll_area, read_zone_shapes
from tollgauge.sources.geometry import parse_zone_shapes


def square(x, y, s=1.0):
    return [[(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]]


def test_rings_one_equal_bordering(spark, sf001):
    ring1 = {r.location_id for r in geo.border_rings(spark, sf001).filter("ring = 1").collect()}
    assert ring1 == {r.location_id for r in geo.bordering_zones(spark, sf001).collect()}


def test_scan_geometry_lifts_polygons(spark, odd):
    got = {r.feature_id: r for r in geo.scan_zone_geometry(spark, odd).collect()}
    raw = read_zone_shapes(spark, odd).collect()
    for r in raw:
        g = json.loads(r.geometry)
        want = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        assert [[[list(p) for p in ring] for ring in poly] for poly in got[r.feature_id].geometry] == want
        assert got[r.feature_id].location_id == r.location_id


def test_scan_geometry_rejects_bad_text(spark):
    # Made-up shapes: one valid square, one truncated text, one point geometry.
    rows = [
        (1, 1, "a", "b", json.dumps({"type": "Polygon", "coordinates": square(0, 0)})),
        (2, 2, "c", "d", '{"type":"Polygon","coordinates":[[[0,0],[1,'),
        (3, 3, "e", "f", '{"type":"Point","coordinates":[0,0]}'),
    ]
    from tollgauge.sources.geometry import parse_zone_shapes
    df = spark.createDataFrame(rows, "feature_id int, location_id int, zone string, borough string, geometry string")
    good, bad = parse_zone_shapes(df)
    assert [r.feature_id for r in good.collect()] == [1]
    assert sorted(r.feature_id for r in bad.collect()) == [2, 3]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_features(spark, request, which):
    sf001 = request.getfixturevalue(which)
    out = geo.export_zone_geojson(spark, sf001).collect()
    raw = {r.feature_id: r for r in read_zone_shapes(spark, sf001).collect()}
    toll = {r.location_id for r in read_toll_area(spark, sf001).collect()}
    assert {r.feature_id for r in out} == {f for f, r in raw.items() if r.location_id in toll}
    for r in out:
        f = json.loads(r.feature)
        assert f["type"] == "Feature"
        assert f["geometry"] == json.loads(raw[r.feature_id].geometry)
        assert f["properties"] == {
            "location_id": raw[r.feature_id].location_id, "zone": raw[r.feature_id].zone, "borough": raw[r.feature_id].borough,
        }


def test_zone_metric_geometry(spark, sf001):
    from tests.oracle import assert_same, duck
    want = duck(sf001, """
        SELECT feature_id, s.location_id, geometry, c.n AS dropoff_count FROM zone_shapes s
        LEFT JOIN (SELECT DOLocationID AS id, count(*) AS n FROM yellow_trips WHERE source_month LIKE '2025%'
                   GROUP BY 1) c ON c.id = s.location_id
    """)
    assert_same(geo.zone_metric_geometry(spark, sf001), want)


def _rect(x0, y0, x1, y1):
    return [[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def test_export_writes_one_feature_per_line(spark, sf001, tmp_path):
    import glob as _glob
    out = geo.export_zone_geojson(spark, sf001, str(tmp_path))
    lines = [line for f in _glob.glob(str(tmp_path / "congestion_zones.geojsonl" / "part-*")) for line in open(f)]
    assert len(lines) == out.count()
    assert sorted(json.loads(line)["properties"]["location_id"] for line in lines) == sorted(
        r.location_id for r in out.collect())


def test_shapes_with_missing_coordinates_are_set_aside(spark):
    text = '{"type":"Polygon","coordinates":[[[0,0],[1,%s],[1,1],[0,0]]]}'
    rows = [(i, i, "z", "b", text % y) for i, y in enumerate(["0", "null", '"NaN"', "1e999"])]
    shapes = spark.createDataFrame(rows, "feature_id int, location_id int, zone string, borough string, geometry string")
    good, bad = parse_zone_shapes(shapes)
    assert [r.feature_id for r in good.collect()] == [0] and bad.count() == 3


def test_rings_follow_long_chains(spark):
    from tollgauge.operators.spatial import rings
    ids = spark.range(13).select(F.col("id").cast("int").alias("location_id"))
    pairs = [(a, b, True, False) for i in range(11) for a, b in ((i, i + 1), (i + 1, i))]
    relations = spark.createDataFrame(pairs, "location_id int, other_id int, meets boolean, overlaps boolean")
    got = {r.location_id: r.ring for r in rings(ids, ids.filter("location_id = 0"), relations).collect()}
    assert got == {i: i for i in range(12)} | {12: None}


def test_dropoff_change_summary(spark, sf001):
    zones = geo.dropoff_change(spark, sf001).collect()
    got = {r.zone_class: r for r in geo.dropoff_change_summary(spark, sf001).collect()}
    assert set(got) == {z.zone_class for z in zones} | {"all"}
    for name, row in got.items():
        own = [z for z in zones if name in ("all", z.zone_class)]
        before, after = sum(z.n_before for z in own), sum(z.n_after for z in own)
        known = [z.pct_change for z in own if z.pct_change is not None]
        assert (row.n_zones, row.n_before, row.n_after) == (len(own), before, after)
        assert row.total_pct_change == pytest.approx(100 * (after - before) / before)
        assert row.mean_pct_change == pytest.approx(sum(known) / len(known))
