"""Compare trip files that come too late with the rows ingested for their month.

Ingested rows keep a digest of all their raw columns, so the comparison reads digests alone and
doesn't need the earlier file any more.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.columns import nan_to_null
from tollgauge.operators.quality import ROWS_PER_TASK

ORIGIN = ("source_file", "row_digest")
LATE_FILE = "source_file string, taxi_type string, source_month string, n_rows bigint, n_new bigint, n_gone bigint"


def row_digest(raw: DataFrame) -> Column:
    """A 128-bit digest of all columns of a row, NaN as NULL."""
    values = [nan_to_null(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in raw.schema.fields]
    # A NULL leaves a hash as it is, so which columns are NULL is hashed too.
    values += [value.isNull() for value in values]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def with_origin(raw: DataFrame) -> DataFrame:
    """Add the file and the digest of each raw row."""
    return raw.withColumns({"source_file": F.col("_metadata.file_path"), "row_digest": row_digest(raw)})


def write_differences(late: DataFrame, ingested: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one row per late file of a micro-batch; a replay of the batch replaces them.

    Equal rows are matched one to one. Digests are dealt out before they are counted, to as many
    tasks as the number of rows asks for.
    """
    spark, months = ingested.sparkSession, ["taxi_type", "source_month"]
    row = [*months, "row_digest"]

    def month_sizes(trips: DataFrame) -> tuple[int, DataFrame]:
        sizes = trips.groupBy(*months).agg(F.count("*").alias("n")).collect()
        return sum(size.n for size in sizes), spark.createDataFrame(sizes, "taxi_type string, source_month string, n_before bigint")

    n_late, wanted = month_sizes(late)
    # Partitions of other months are not read.
    ingested = ingested.join(F.broadcast(wanted), months, "left_semi")
    n_ingested, totals = month_sizes(ingested)
    tasks = -(-max(n_late, n_ingested) // ROWS_PER_TASK) or 1
    before = ingested.select(*row).repartition(tasks, *row).groupBy(*row).agg(F.count("*").alias("n_ingested"))
    counts = late.select("source_file", *row).repartition(tasks, *row).groupBy("source_file", *row).agg(F.count("*").alias("n"))
    files = counts.join(before, row, "left").groupBy("source_file", *months).agg(
        F.sum("n").alias("n_rows"), F.sum(F.least("n", F.coalesce("n_ingested", F.lit(0)))).alias("n_same"))
    files.join(F.broadcast(totals), months).select(
        "source_file", *months, "n_rows", (F.col("n_rows") - F.col("n_same")).alias("n_new"),
        (F.col("n_before") - F.col("n_same")).alias("n_gone"),
    ).write.mode("overwrite").parquet(f"{out_dir}/late_files/batch_id={batch_id}")


def read_differences(spark: SparkSession, out_dir: str) -> DataFrame:
    """All late files so far."""
    try:
        return spark.read.parquet(f"{out_dir}/late_files").drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], LATE_FILE)
