"""Lay out trips along a space-filling curve of pickup zone and date.

Zones and dates are each cut into slices of about equally many trips. A Hilbert curve runs through
all pairs of slices without a jump, so that files cut from it span few zones and few dates. Filters
on either then skip most files by their smallest and largest values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.runtime import bounded_broadcast

SLICE_BITS = 6
FEWEST_FILES = 64
TRIPS_PER_FILE = 2_000_000


def filter_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and per pickup date: ``kind, zone, date, n_trips``."""
    keyed = trips.select(F.col("pickup_location_id").alias("zone"), F.to_date("pickup_datetime").alias("date"))
    kind = F.when(F.grouping("zone") == 0, F.lit("zone")).otherwise(F.lit("date")).alias("kind")
    return keyed.groupingSets([["zone"], ["date"]], "zone", "date").agg(kind, F.count("*").alias("n_trips")).select(
        "kind", "zone", "date", "n_trips")


def _slices(counts: DataFrame, kind: str) -> DataFrame:
    """The slice of each zone or date, from the share of trips that come before its middle one."""
    # One row per zone or per day: a single task orders them.
    before = Window.orderBy(kind).rowsBetween(Window.unboundedPreceding, 0)
    rows = counts.filter(F.col("kind") == kind)
    middle = F.sum("n_trips").over(before) - F.col("n_trips") / 2
    total = F.sum("n_trips").over(Window.partitionBy())
    return rows.select(F.col(kind).alias(f"_{kind}"), F.floor(middle * (1 << SLICE_BITS) / total).cast("int").alias(f"_{kind}_slice"))


def hilbert_place(x: int, y: int, bits: int = SLICE_BITS) -> int:
    """Where the Hilbert curve through a square of ``2 ** bits`` cells a side passes ``(x, y)``."""
    place = 0
    for level in reversed(range(bits)):
        right, upper = x >> level & 1, y >> level & 1
        place = 4 * place + (3 * right ^ upper)
        if not upper:  # the curve enters the lower quarters turned
            if right:
                x, y = ~x, ~y
            x, y = y, x
    return place


def along_curve(trips: DataFrame, counts: DataFrame, files: int, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The trips in ``files`` partitions along the curve; a zone and day with very many trips may fill several."""
    zones, dates = (bounded_broadcast(_slices(counts, kind), cfg.max_broadcast_rows) for kind in ("zone", "date"))
    sides = range(1 << SLICE_BITS)
    curve = trips.sparkSession.createDataFrame(
        [(x, y, hilbert_place(x, y)) for x in sides for y in sides], "_zone_slice int, _date_slice int, _place int")
    placed = (
        trips.join(zones, F.col("pickup_location_id").eqNullSafe(F.col("_zone")))
        .join(dates, F.to_date("pickup_datetime").eqNullSafe(F.col("_date")))
        .join(F.broadcast(curve), ["_zone_slice", "_date_slice"])
    )
    order = ["_place", "pickup_location_id", "pickup_datetime"]
    return placed.repartitionByRange(files, *order).sortWithinPartitions(*order).select(trips.columns)


def rows_read(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """For each zone and date, the matching trips and the rows of all files whose range includes it."""
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("n"), F.min(F.col("pickup_location_id")).alias("zone_low"), F.max(F.col("pickup_location_id")).alias("zone_high"),
        F.min(F.to_date("pickup_datetime")).alias("date_low"), F.max(F.to_date("pickup_datetime")).alias("date_high"))
    wanted = counts.filter(F.coalesce(F.col("zone").cast("string"), F.col("date").cast("string")).isNotNull())
    inside = F.coalesce(F.col("zone").between(F.col("zone_low"), F.col("zone_high")),
                        F.col("date").between(F.col("date_low"), F.col("date_high")))
    # A few thousand zones and days against one row per file.
    return wanted.join(files, inside).groupBy("kind", "zone", "date", "n_trips").agg(F.sum("n").alias("n_read")).select(
        "kind", F.coalesce(F.col("zone").cast("string"), F.col("date").cast("string")).alias("value"), "n_trips", "n_read")
