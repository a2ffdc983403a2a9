"""One pass over the trips for all results of the audit.

Each result follows from sums by its own keys: pickup zone, drop-off zone, month, date, or hour and
weekday. Grouping sets compute them side by side, so the trips are read once, and what is
kept is a table of some thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.config import AuditConfig, DEFAULT_CONFIG
from tollgauge.functions import columns as C
from tollgauge.operators import speed
from tollgauge.operators.compliance import paid, uncharged

GROUPINGS = {
    "pickup_zone": ["pickup_location_id"], "dropoff_zone": ["dropoff_location_id"], "month": ["month"],
    "date": ["date"], "hour": ["hour", "day_of_week"],
}


def audit_sums(trips: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts and means of trips with toll-area flags, by each of ``GROUPINGS``, named in ``grouping``."""
    touching, fare = F.col("pickup_in_zone") | F.col("dropoff_in_zone"), F.col("fare_amount") > 0
    keyed = trips.withColumns({
        "month": F.month("pickup_datetime"), "date": F.to_date("pickup_datetime"),
        "hour": F.hour("pickup_datetime"), "day_of_week": F.weekday("pickup_datetime"),
        "speed_mph": F.when(touching, speed.plausible_speed(cfg)),
        "tip_pct": C.clipped_tip_pct("tip_amount", "fare_amount"),
    })
    keys = [key for grouping in GROUPINGS.values() for key in grouping]
    names = F.coalesce(*[F.when(F.grouping(grouping[0]) == 0, F.lit(name)) for name, grouping in GROUPINGS.items()])
    means = {"avg_tip_pct": "tip_pct", "avg_surcharge": "congestion_surcharge", "avg_tip_amount": "tip_amount", "avg_fare": "fare_amount"}
    return keyed.groupingSets(list(GROUPINGS.values()), *keys).agg(
        names.alias("grouping"), F.count("*").alias("n_trips"),
        F.count_if(touching).alias("n_touching"), F.count_if(touching & paid()).alias("n_paid"),
        F.count_if(touching & uncharged()).alias("n_uncharged"),
        F.count("speed_mph").alias("n_speeds"), F.avg("speed_mph").alias("speed_mph"),
        F.count_if(fare).alias("n_fares"), *[F.avg(F.when(fare, F.col(value))).alias(name) for name, value in means.items()],
    )


def grouped_by(sums: DataFrame, grouping: str) -> DataFrame:
    """The rows of one grouping."""
    return sums.filter(F.col("grouping") == grouping)
