"""Zone adjacency: which zones touch the toll area, and rings of zones around it.

Two regions touch when their outlines share at least one point (a shared corner is
enough) and their interiors do not overlap; coordinates are compared exactly.  A
zone's region is the union of all its polygons, so regions touch exactly when some
pair of their polygons meets and no pair overlaps.

The work is a spatial join written with DataFrame operations:

1. every polygon becomes a row with its bounding box;
2. boxes are cut into grid cells and equi-joined on the cell, each candidate pair
   being emitted only in the cell holding the lower-left corner of the two boxes'
   intersection, so no pair repeats and no ``distinct`` is needed;
3. each candidate polygon pair is tested exactly by an Arrow-batched pandas UDF
   (``functions.planar``), the only Python in the job;
4. per zone pair the results reduce with ``bool_or``.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgauge.functions import planar
from tollgauge.runtime import bounded_broadcast, ensure_checkpoint_dir

# The exact predicate travels with the UDF, so executors need no installed package.
cloudpickle.register_pickle_by_value(planar)


def polygons(shapes: DataFrame) -> DataFrame:
    """One row per polygon of each parsed shape, with its bounding box."""
    parts = shapes.select(
        "location_id", "feature_id", F.posexplode("geometry").alias("part", "rings")
    )
    pts = F.flatten(F.col("rings"))
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return parts.select(
        "location_id", "feature_id", "part", "rings",
        F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"),
    )


def candidate_pairs(polys: DataFrame, cells_per_box: float = 2.0) -> DataFrame:
    """Polygon pairs of different zones whose closed bounding boxes intersect.

    The cell size is the median box extent divided by ``cells_per_box``, read from
    the data, so a typical polygon spans a few cells whatever the coordinate units.
    Only ids and boxes go through the cell join; the rings are attached to the
    surviving pairs afterwards, so no geometry is copied once per cell.
    """
    keys = ["location_id", "feature_id", "part"]
    boxes = polys.select(*keys, "minx", "miny", "maxx", "maxy")
    ext = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))
    size = boxes.agg(
        (F.percentile_approx(ext, 0.5) / F.lit(cells_per_box)).alias("cell")
    ).select(F.when(F.col("cell") > 0, F.col("cell")).otherwise(F.lit(1.0)).alias("cell"))
    cell = F.col("cell")
    gridded = (
        boxes.crossJoin(F.broadcast(size))
        .withColumn("cx", F.explode(F.sequence(F.floor(F.col("minx") / cell), F.floor(F.col("maxx") / cell))))
        .withColumn("cy", F.explode(F.sequence(F.floor(F.col("miny") / cell), F.floor(F.col("maxy") / cell))))
    )
    a = gridded.select([F.col(c).alias(f"a_{c}") for c in gridded.columns])
    b = gridded.select([F.col(c).alias(f"b_{c}") for c in gridded.columns])
    joined = a.join(b, (F.col("a_cx") == F.col("b_cx")) & (F.col("a_cy") == F.col("b_cy")))
    ix0 = F.greatest("a_minx", "b_minx")
    iy0 = F.greatest("a_miny", "b_miny")
    pairs = joined.filter(
        (F.col("a_location_id") < F.col("b_location_id"))
        & (ix0 <= F.least("a_maxx", "b_maxx"))
        & (iy0 <= F.least("a_maxy", "b_maxy"))
        & (F.floor(ix0 / F.col("a_cell")) == F.col("a_cx"))
        & (F.floor(iy0 / F.col("a_cell")) == F.col("a_cy"))
    ).select(*[f"a_{k}" for k in keys], *[f"b_{k}" for k in keys])
    # Outlines can be large per row, so the planner's byte-size estimate (not a row
    # count) decides between broadcasting them and a shuffled join.
    rings = polys.select(*keys, "rings")
    ra = rings.select(*[F.col(k).alias(f"a_{k}") for k in keys], F.col("rings").alias("a_rings"))
    rb = rings.select(*[F.col(k).alias(f"b_{k}") for k in keys], F.col("rings").alias("b_rings"))
    return (
        pairs.join(ra, [f"a_{k}" for k in keys]).join(rb, [f"b_{k}" for k in keys])
        .select("a_location_id", "a_rings", "b_location_id", "b_rings")
    )


_RELATION = T.StructType([T.StructField("meets", T.BooleanType()), T.StructField("overlaps", T.BooleanType())])


@F.pandas_udf(_RELATION)
def _relate(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    out = [planar.relate_polygons(planar.as_rings(x), planar.as_rings(y)) for x, y in zip(a, b)]
    return pd.DataFrame(out, columns=["meets", "overlaps"])


def zone_relations(polys: DataFrame) -> DataFrame:
    """Per unordered zone pair with nearby polygons: ``meets`` and ``overlaps``.

    Takes the result of ``polygons``, which is read several times. Returned in both
    orientations (location_id, other_id) for easy grouping.
    """
    pairs = candidate_pairs(polys)
    rel = pairs.select("a_location_id", "b_location_id", _relate("a_rings", "b_rings").alias("r"))
    per_pair = rel.groupBy("a_location_id", "b_location_id").agg(
        F.bool_or("r.meets").alias("meets"), F.bool_or("r.overlaps").alias("overlaps")
    )
    fwd = per_pair.select(
        F.col("a_location_id").alias("location_id"), F.col("b_location_id").alias("other_id"), "meets", "overlaps"
    )
    back = per_pair.select(
        F.col("b_location_id").alias("location_id"), F.col("a_location_id").alias("other_id"), "meets", "overlaps"
    )
    return fwd.unionByName(back)


def bordering(relations: DataFrame, zone_set: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Ids outside the zone set whose region touches the union of the set's regions."""
    ids = bounded_broadcast(
        zone_set.select(F.col("location_id").alias("other_id")).dropDuplicates(), max_rows
    )
    outside = relations.join(
        ids.select(F.col("other_id").alias("location_id")), "location_id", "left_anti"
    )
    return (
        outside.join(ids, "other_id", "left_semi")
        .groupBy("location_id")
        .agg(F.bool_or("meets").alias("m"), F.bool_or("overlaps").alias("o"))
        .filter(F.col("m") & ~F.col("o"))
        .select("location_id")
    )


def touching_any(relations: DataFrame, zone_set: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Ids outside the zone set that touch at least one member (pairwise test).

    Differs from ``bordering`` only for a zone that touches one member while
    overlapping another.
    """
    ids = bounded_broadcast(zone_set.select(F.col("location_id").alias("other_id")).dropDuplicates(), max_rows)
    return (
        touch_edges(relations)
        .join(ids, "other_id", "left_semi")
        .join(ids.select(F.col("other_id").alias("location_id")), "location_id", "left_anti")
        .select("location_id")
        .dropDuplicates()
    )


def touch_edges(relations: DataFrame) -> DataFrame:
    """Directed edges of the touch graph between single zones."""
    return relations.filter(F.col("meets") & ~F.col("overlaps")).select("location_id", "other_id")


def rings(
    all_ids: DataFrame, zone_set: DataFrame, relations: DataFrame, max_rows: int = 1_000_000,
) -> DataFrame:
    """Touching steps from the zone set to every id (NULL when unreachable).

    A step joins two zones that touch each other.  Ring 1 is therefore every zone
    touching some zone of the set; it equals the zones touching the set's union
    unless a zone touches one member while overlapping another.
    Breadth-first search as repeated joins of the newest ring with the edge list.
    The assigned rings are one small table, checkpointed each round so that the
    plan does not grow with the number of rounds; a round that adds nothing ends it.
    The ids and edges are counted once: when both are within ``max_rows`` every
    round joins them by broadcast (the rings are a subset of the ids), otherwise by
    shuffle.
    """
    spark = all_ids.sparkSession
    ensure_checkpoint_dir(spark)
    ids = all_ids.select("location_id").dropDuplicates().checkpoint()
    edges = touch_edges(relations).join(ids, "location_id", "left_semi").checkpoint()
    small = ids.count() <= max_rows and edges.count() <= max_rows
    bc = F.broadcast if small else (lambda d: d)
    zone_set = bounded_broadcast(zone_set.select("location_id"), max_rows)
    ring0 = ids.join(zone_set, "location_id", "left_semi").withColumn("ring", F.lit(0))
    seen = ring0.checkpoint()
    step = 0
    while True:
        added = (
            seen.filter(F.col("ring") == step)
            .join(bc(edges), "location_id")
            .select(F.col("other_id").alias("location_id"))
            .join(bc(seen), "location_id", "left_anti")
            .dropDuplicates()
            .withColumn("ring", F.lit(step + 1))
        )
        grown = seen.unionByName(added).checkpoint()
        if grown.filter(F.col("ring") == step + 1).isEmpty():
            break
        seen, step = grown, step + 1
    return ids.join(bc(seen), "location_id", "left").select("location_id", F.col("ring").cast("int").alias("ring"))
