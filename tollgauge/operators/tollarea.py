"""Toll-area membership of trips, computed with broadcast joins against the zone set.

The zone set is a dimension (one row per zone id); it is broadcast only after its
row count is checked, so a wrongly huge input degrades to a shuffled join instead
of exhausting executor memory.  A NULL zone id is outside the toll area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions.columns import trip_class
from tollgauge.runtime import bounded_broadcast


def zone_ids(toll_area: DataFrame) -> DataFrame:
    """Distinct toll-area zone ids as one column ``location_id``."""
    return toll_area.select(F.col("location_id").cast("int").alias("location_id")).dropDuplicates()


def with_toll_flags(
    trips: DataFrame,
    zones: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
    pickup_col: str = "pickup_location_id",
    dropoff_col: str = "dropoff_location_id",
) -> DataFrame:
    """Add non-NULL booleans ``pickup_in_zone`` and ``dropoff_in_zone``.

    ``zones`` holds the zone ids in column ``location_id``.  Two broadcast hash
    joins keep the trip side unshuffled.
    """
    ids = bounded_broadcast(zone_ids(zones), cfg.max_broadcast_rows)
    pu = ids.select(F.col("location_id").alias("_pu_zone"), F.lit(True).alias("_pu_in"))
    do = ids.select(F.col("location_id").alias("_do_zone"), F.lit(True).alias("_do_in"))
    out = (
        trips.join(pu, F.col(pickup_col) == F.col("_pu_zone"), "left")
        .join(do, F.col(dropoff_col) == F.col("_do_zone"), "left")
        .withColumn("pickup_in_zone", F.coalesce(F.col("_pu_in"), F.lit(False)))
        .withColumn("dropoff_in_zone", F.coalesce(F.col("_do_in"), F.lit(False)))
    )
    return out.drop("_pu_zone", "_pu_in", "_do_zone", "_do_in")


def zone_trips(flagged: DataFrame) -> DataFrame:
    """Trips that start or end in the toll area (input from ``with_toll_flags``)."""
    return flagged.filter(F.col("pickup_in_zone") | F.col("dropoff_in_zone"))


def classify(flagged: DataFrame) -> DataFrame:
    """Add ``trip_class``: internal, entering, exiting or external."""
    return flagged.withColumn("trip_class", trip_class(F.col("pickup_in_zone"), F.col("dropoff_in_zone")))
