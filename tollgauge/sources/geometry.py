"""Zone outlines from GeoJSON geometry text.

Each geometry is parsed with Spark's JSON reader into nested coordinate arrays
(polygon, ring, point, [x, y]); a ``Polygon`` is lifted to a one-polygon
``MultiPolygon`` so that every shape has one type.  Coordinates are kept exactly as
parsed: nothing is reprojected, closed or simplified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTS = T.ArrayType(T.ArrayType(T.DoubleType()))
POLYGON = T.ArrayType(POINTS)
MULTIPOLYGON = T.ArrayType(POLYGON)

_AS_POLYGON = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", POLYGON)])
_AS_MULTI = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", MULTIPOLYGON)])


def _well_formed(multi):
    """Every polygon has rings, every ring points, every point two or more finite numbers."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is greater than infinity
    return (F.size(multi) > 0) & F.forall(
        multi,
        lambda poly: (F.size(poly) > 0) & F.forall(
            poly, lambda ring: (F.size(ring) > 0) & F.forall(ring, lambda pt: (F.size(pt) >= 2) & F.forall(pt, finite))
        ),
    )


def with_parsed_geometry(shapes: DataFrame, text_col: str = "geometry") -> DataFrame:
    """Add ``coords`` (multipolygon array, NULL when the text does not parse)."""
    gtype = F.get_json_object(F.col(text_col), "$.type")
    as_poly = F.from_json(F.col(text_col), _AS_POLYGON).getField("coordinates")
    as_multi = F.from_json(F.col(text_col), _AS_MULTI).getField("coordinates")
    multi = F.when(gtype == "MultiPolygon", as_multi).when(gtype == "Polygon", F.array(as_poly))
    return shapes.withColumn("coords", F.when(_well_formed(multi), multi))


def parse_zone_shapes(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw zone shapes into parsed rows and rejected rows.

    Parsed rows: feature_id, location_id, zone, borough, geometry (multipolygon).
    Rejected rows keep the raw text so that they can be reported.
    """
    parsed = with_parsed_geometry(shapes)
    good = parsed.filter(F.col("coords").isNotNull()).select(
        "feature_id", "location_id", "zone", "borough", F.col("coords").alias("geometry")
    )
    bad = parsed.filter(F.col("coords").isNull()).select(
        "feature_id", "location_id", "zone", "borough", F.col("geometry").alias("geometry_text")
    )
    return good, bad
