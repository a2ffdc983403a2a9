"""Result sinks: headed CSV, JSON records, GeoJSON lines and Parquet tables.

Each writer fails the job when the target already exists (``errorifexists``) unless
told to replace it, and returns the written result read back with the schema it was
written with, which both proves the write and cuts the lineage of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one task that a rebalanced write moves together at most.
ROWS_PER_BLOCK = 250_000


def write_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> DataFrame:
    """Write a headed CSV; ``single_file`` for results bounded by construction."""
    out = df.coalesce(1) if single_file else df
    # Text is written and read back exactly: blanks at either end, quotes and line breaks included.
    # NULL is written as \\N, so that it differs from empty text.
    opts = {
        "header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N",
        "escape": '"', "multiLine": True, "lineSep": "\n",
    }
    out.write.mode(mode).options(**opts).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**opts).csv(path)


def write_json(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> DataFrame:
    """Write JSON lines (nested structs and arrays allowed) and read them back."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one string column as plain text, one value per line."""
    df.select(column).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebalance(df: DataFrame, keys: list[str]) -> DataFrame:
    """Shuffle rows by ``keys`` for a write partitioned by them: few files, and no task with much more than others.

    Spark divides a large key among tasks, but never the rows that it got from one task. Those
    are therefore dealt out in blocks, as a large file may hold a single key.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    block = F.floor(row_in_task / F.lit(ROWS_PER_BLOCK))
    return df.withColumn("_block", block).hint("rebalance", *keys, "_block").drop("_block")
