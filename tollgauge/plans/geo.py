"""Geometry jobs: parse zone outlines, export the toll-area outlines as GeoJSON,
attach drop-off counts to outlines, find zones bordering the toll area, rank zones by
touching steps from it, and compare drop-offs by zone class before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions.columns import in_period, pct
from tollgauge.operators import spatial
from tollgauge.operators.tollarea import zone_ids
from tollgauge.operators.zones import dropoff_counts
from tollgauge.runtime import bounded_broadcast, ensure_checkpoint_dir, run_folder
from tollgauge.sources import sinks
from tollgauge.sources.dimensions import read_toll_area, read_zone_shapes
from tollgauge.sources.geometry import parse_zone_shapes
from tollgauge.sources.trips import read_trips, within_pickup_window, yearly_trips


def scan_zone_geometry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed outlines, every shape a multipolygon.  Features whose geometry does not
    parse are left out and written, with their text, to a rejects table."""
    good, bad = parse_zone_shapes(read_zone_shapes(spark, data_dir))
    out_dir = out_dir or run_folder(spark, "scan_zone_geometry")
    sinks.write_parquet(bad, f"{out_dir}/rejected_features")
    return good


def _parsed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_zone_shapes(read_zone_shapes(spark, data_dir))[0]


def export_zone_geojson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Toll-area outlines as GeoJSON Features, one per line, geometry text kept verbatim."""
    shapes = read_zone_shapes(spark, data_dir).join(
        bounded_broadcast(zone_ids(read_toll_area(spark, data_dir)), DEFAULT_CONFIG.max_broadcast_rows),
        "location_id", "left_semi",
    )
    props = F.to_json(F.struct("location_id", "zone", "borough"), {"ignoreNullFields": "false"})
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'), F.col("geometry"), F.lit(',"properties":'), props, F.lit("}")
    )
    out = shapes.select("feature_id", "location_id", feature.alias("feature"))
    out_dir = out_dir or run_folder(spark, "export_zone_geojson")
    sinks.write_text(out, "feature", f"{out_dir}/congestion_zones.geojsonl")
    return out


def zone_metric_geometry(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every outline with the year's yellow drop-off count of its zone (NULL when none)."""
    counts = dropoff_counts(yearly_trips(spark, data_dir, "yellow", cfg))
    shapes = read_zone_shapes(spark, data_dir)
    return shapes.join(
        counts.withColumnRenamed("zone_id", "location_id"), "location_id", "left"
    ).select("feature_id", "location_id", "geometry", "dropoff_count")


def _relations(spark: SparkSession, data_dir: str) -> DataFrame:
    # Outlines are parsed once and saved; the pair search reads them several times.
    polys = sinks.write_parquet(spatial.polygons(_parsed_shapes(spark, data_dir)), run_folder(spark, "zone_polygons"))
    return spatial.zone_relations(polys)


def bordering_ids(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return spatial.bordering(_relations(spark, data_dir), read_toll_area(spark, data_dir), cfg.max_broadcast_rows)


def bordering_zones(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zones outside the toll area whose outlines touch it, named by their first feature."""
    names = read_zone_shapes(spark, data_dir).groupBy("location_id").agg(
        F.min_by("zone", "feature_id").alias("zone")
    )
    return bordering_ids(spark, data_dir, cfg).join(names, "location_id", "left").select("location_id", "zone")


def zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of shaped zones whose outlines touch, once, lower id first."""
    edges = spatial.touch_edges(_relations(spark, data_dir))
    return edges.filter(F.col("location_id") < F.col("other_id")).select(
        F.col("location_id").alias("zone_a"), F.col("other_id").alias("zone_b")
    )


def border_rings(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    # The exact pair test runs once; every round of the search reads its result.
    ensure_checkpoint_dir(spark)
    relations = _relations(spark, data_dir).checkpoint()
    all_ids = read_zone_shapes(spark, data_dir).select("location_id")
    return spatial.rings(all_ids, zone_ids(read_toll_area(spark, data_dir)), relations)


def zone_change(
    spark: SparkSession, data_dir: str, zone_col: str, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Trips per zone (by ``zone_col``) in the first quarter before and after, with
    the zone's class: inside the toll area, bordering it (touching some toll-area
    zone without overlapping it), or other."""
    trips = within_pickup_window(read_trips(spark, data_dir, "yellow"), cfg)
    before = in_period("pickup_datetime", cfg.before_start, cfg.before_end)
    after = in_period("pickup_datetime", cfg.after_start, cfg.after_end)
    counts = (
        trips.filter((before | after) & F.col(zone_col).isNotNull())
        .groupBy(F.col(zone_col).alias("zone_id"))
        .agg(F.count_if(before).alias("n_before"), F.count_if(after).alias("n_after"))
    )
    toll = zone_ids(read_toll_area(spark, data_dir)).select(F.col("location_id").alias("zone_id"), F.lit("inside").alias("_c1"))
    # The bordering set is at most one row per shaped zone; it is materialised once
    # so that its size check and the join do not both rerun the adjacency test.
    ensure_checkpoint_dir(spark)
    touching = spatial.touching_any(_relations(spark, data_dir), read_toll_area(spark, data_dir), cfg.max_broadcast_rows)
    border = touching.select(F.col("location_id").alias("zone_id"), F.lit("bordering").alias("_c2")).checkpoint()
    out = counts.join(bounded_broadcast(toll, cfg.max_broadcast_rows), "zone_id", "left").join(
        bounded_broadcast(border, cfg.max_broadcast_rows), "zone_id", "left"
    )
    return out.select(
        "zone_id",
        F.coalesce("_c1", "_c2", F.lit("other")).alias("zone_class"),
        "n_before",
        "n_after",
        pct(F.col("n_after") - F.col("n_before"), F.col("n_before")).alias("pct_change"),
    )


def dropoff_change(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop-offs per zone in the first quarter before and after, with the zone's class."""
    return zone_change(spark, data_dir, "dropoff_location_id", cfg)


def pickup_change(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pickups per zone in the first quarter before and after, with the zone's class:
    the other half of the border effect (do trips start just outside the toll area?)."""
    return zone_change(spark, data_dir, "pickup_location_id", cfg)


def dropoff_change_summary(spark: SparkSession, data_dir: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Change in drop-offs over the zones inside, bordering and beyond the toll area, and over all."""
    change = dropoff_change(spark, data_dir, cfg)
    sums = (
        change.withColumn("zone_class", F.explode(F.array("zone_class", F.lit("all")))).groupBy("zone_class")
        .agg(F.count("*").alias("n_zones"), F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"),
             F.avg("pct_change").alias("mean_pct_change"))
    )
    overall = spark.range(1).select(F.lit("all").alias("zone_class"))  # there also without any drop-offs
    return sums.join(overall, "zone_class", "full").select(
        "zone_class", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_zones", "n_before", "n_after")],
        pct(F.col("n_after") - F.col("n_before"), F.col("n_before")).alias("total_pct_change"), "mean_pct_change")


ZONE_METRIC_GEOMETRY_SQL = """
SELECT s.feature_id, s.location_id, s.geometry, CAST(c.n AS BIGINT) AS dropoff_count
FROM zone_shapes s
LEFT JOIN (SELECT DOLocationID AS id, count(*) AS n FROM yellow_trips
           WHERE source_month LIKE '2025%' AND DOLocationID IS NOT NULL GROUP BY 1) c ON c.id = s.location_id
"""
