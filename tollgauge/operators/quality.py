"""Validation of raw trip files: repeated rows, stray pickup months, unknown zones,
bad durations, negative fares and missing surcharges per fleet and file month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions.columns import year_month
from tollgauge.runtime import bounded_broadcast
from tollgauge.sources.trips import TIME_PREFIX

# Borough values that do not identify a real zone.
NON_ZONE_BOROUGHS = ("Unknown", "N/A")

# Rows that one task compares with each other: some 150 MB of memory.
ROWS_PER_TASK = 250_000


def known_zone_ids(raw_lookup: DataFrame) -> DataFrame:
    """Ids whose lookup row names a borough other than Unknown or N/A."""
    return (
        raw_lookup.filter(~F.col("Borough").isin(*NON_ZONE_BOROUGHS))
        .select(F.col("LocationID").alias("location_id"))
        .dropDuplicates()
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Each different row once, with the number of its copies as ``_copies``.

    Rows are dealt out by all their columns before they are compared, to as many tasks as
    their number asks for. A task's memory thus depends neither on the size of the input nor
    on how the files are split; comparing rows where they are read would hold a whole split.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK) or 1
    return rows.repartition(tasks, *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))


def quality_counts(raw: DataFrame, fleet: str, known_ids: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per file month of one fleet's raw rows: the validation counts.

    Repeated rows are found by grouping on every raw column; the per-month totals are
    then a second, tiny aggregation.
    """
    prefix = TIME_PREFIX.get(fleet, "lpep")
    pu, do = F.col(f"{prefix}_pickup_datetime"), F.col(f"{prefix}_dropoff_datetime")
    ids = bounded_broadcast(known_ids, cfg.max_broadcast_rows)
    kp = ids.select(F.col("location_id").alias("_kp"), F.lit(True).alias("_pu_known"))
    kd = ids.select(F.col("location_id").alias("_kd"), F.lit(True).alias("_do_known"))
    secs = (do - pu).cast("decimal(20,6)")
    per_row = {
        "n_stray": year_month(pu) != F.col("source_month"),
        "n_bad_duration": (secs <= 0) | (secs >= F.lit(cfg.max_trip_hours * 3600)),
        "n_negative_fare": F.col("fare_amount") < 0,
        "n_missing_surcharge": F.col("congestion_surcharge").isNull(),
    }
    flagged = (
        count_copies(raw).join(kp, F.col("PULocationID") == F.col("_kp"), "left")
        .join(kd, F.col("DOLocationID") == F.col("_kd"), "left")
    )
    unknown = ~(F.coalesce(F.col("_pu_known"), F.lit(False)) & F.coalesce(F.col("_do_known"), F.lit(False)))
    copies = F.col("_copies")
    aggs = [
        F.sum(copies).alias("n_rows"),
        F.sum(copies - 1).alias("n_repeated"),
        F.sum(F.when(per_row["n_stray"], copies).otherwise(0)).alias("n_stray"),
        F.sum(F.when(unknown, copies).otherwise(0)).alias("n_unknown_zone"),
        *[F.sum(F.when(per_row[k], copies).otherwise(0)).alias(k) for k in ("n_bad_duration", "n_negative_fare", "n_missing_surcharge")],
    ]
    out = flagged.groupBy("source_month").agg(*aggs)
    return out.select(
        F.lit(fleet).alias("taxi_type"), "source_month",
        *[F.col(c).cast("bigint").alias(c) for c in
          ["n_rows", "n_repeated", "n_stray", "n_unknown_zone", "n_bad_duration", "n_negative_fare", "n_missing_surcharge"]],
    )
