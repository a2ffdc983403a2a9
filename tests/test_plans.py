"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from tollgauge.plans import compliance, geo, zones


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_year_filter_and_pruning_reach_the_scan(spark, sf001, capsys):
    text = plan_text(compliance.leakage_summary(spark, sf001), capsys)
    assert "StringStartsWith(source_month,2025)" in text
    trip_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "source_month" in line][0]
    columns = trip_scan.split("struct<", 1)[1].rstrip(">").split(",")
    assert [c.split(":")[0] for c in columns] == ["PULocationID", "DOLocationID", "congestion_surcharge", "source_month"]


def test_lookup_tables_are_broadcast(spark, sf001, capsys):
    text = plan_text(zones.dropoffs_by_zone(spark, sf001), capsys)
    assert text.count("BroadcastHashJoin") >= 2


def test_aggregates_are_partial_before_the_shuffle(spark, sf001, capsys):
    text = plan_text(compliance.top_leakage_pickups(spark, sf001), capsys)
    assert text.count("HashAggregate") >= 2 and "TakeOrderedAndProject" in text


def test_python_only_in_the_polygon_test(spark, sf001, capsys):
    text = plan_text(geo.bordering_zones(spark, sf001), capsys)
    assert "ArrowEvalPython" in text


def test_broadcast_only_within_the_checked_bound(spark, capsys):
    from tollgauge.runtime import bounded_broadcast
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(20).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in plan_text(facts.join(bounded_broadcast(dim, 50), "k"), capsys)
        beyond = plan_text(facts.join(bounded_broadcast(dim.filter("k >= 0"), 5), "k"), capsys)
        assert "BroadcastHashJoin" not in beyond and "SortMergeJoin" in beyond
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_grown_table_is_counted_again(spark, tmp_path):
    from tollgauge.runtime import bounded_broadcast

    path = str(tmp_path / "dimension")
    hinted = lambda: "broadcast" in bounded_broadcast(spark.read.parquet(path), 50)._jdf.queryExecution().logical().toString()
    spark.range(40).write.parquet(path)
    assert hinted()
    spark.range(40).write.mode("append").parquet(path)
    assert not hinted()
