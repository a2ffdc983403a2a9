"""Trip files as they are delivered: one Parquet file per fleet and month.

Deliveries drift: a column is an integer in one month and a double in the next, or is missing.
Files of one layout are read together and cast to the declared layout.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.sources.trips import MONTH_IN_PATH, RAW_SCHEMAS, clean_nan, trip_file_glob, union_fleets, with_file_month

FOOTERS_AT_ONCE = 16


def trip_files(spark: SparkSession, folder: str, fleet: str) -> dict[str, str | None]:
    """The path of each delivered file of a fleet, with the month its name gives."""
    paths = spark.read.schema(RAW_SCHEMAS[fleet]).parquet(trip_file_glob(folder, fleet)).inputFiles()
    months = {path: re.search(MONTH_IN_PATH, path) for path in paths}
    return {path: month and month[1] for path, month in months.items()}


def read_delivered_trips(spark: SparkSession, folder: str, fleet: str) -> DataFrame:
    """Raw trips of all delivered files of a fleet in the declared layout, NaN as NULL.

    Columns that a file lacks are NULL, and columns not declared are left out. A value that
    doesn't fit its declared type fails the job.
    """
    layouts = defaultdict(list)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        paths = list(trip_files(spark, folder, fleet))
        for path, schema in zip(paths, pool.map(lambda path: spark.read.parquet(path).schema, paths)):
            layouts[schema.json()].append((path, schema))
    parts = []
    for files in layouts.values():
        names = {field.name.lower(): field.name for field in files[0][1]}
        part = spark.read.schema(files[0][1]).parquet(*[path for path, _ in files])
        if "source_month" not in names:
            part = with_file_month(part.withColumn("source_month", F.lit(None).cast("string")))
            names["source_month"] = "source_month"
        parts.append(part.select(*[
            (F.col(names[f.name.lower()]) if f.name.lower() in names else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMAS[fleet]]))
    return clean_nan(union_fleets(*parts))
