"""Exact deduplication with a separate path for heavy hitters.

A few texts (licence files, error pages, empty rows) can make up a third of a crawl.
A Misra-Gries style summary of the digests names the candidates in one pass of
bounded memory. Their exact counts and winners form a table of at most ``max_heavy``
rows, which is broadcast, so that their copies are settled where they are read. All
other digests are rare by construction and meet in an ordinary shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgauge.llm.storage import Workspace, table, without_repeats


def fold_ascii(text: F.Column) -> F.Column:
    """Lower-case A-Z only. ``lower`` would change other scripts too, so it serves pure ASCII alone."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 of the case-folded text in UTF-8, as lowercase hex; NULL counts as empty text."""
    return F.sha2(fold_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def exact_groups(digests: DataFrame, id_col: str = "doc_id", max_heavy: int = 1000) -> DataFrame:
    """Settle every row of ``(id_col, text_sha256)``: who stays and how large its group is.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row per input row.
    The largest id of a group stays. ``digests`` is read three times, so it should be a
    stored table. An empty table gives an empty result; ids are expected to be unique,
    and rows that repeat an id count as separate members of the group.
    """
    tracked = 10 * max_heavy
    items = digests.agg(F.expr(f"approx_top_k(text_sha256, {max_heavy}, {tracked})").alias("top")).first().top or []
    # The summary misses no digest held by more than 1 / tracked of the rows; those worth a
    # broadcast row occur at least a hundred times.
    frequent = [r.item for r in items if r["count"] >= 100]
    winners = (
        digests.filter(F.col("text_sha256").isin(frequent))
        .groupBy("text_sha256").agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
    )
    split = digests.join(F.broadcast(winners), "text_sha256", "left")
    own = Window.partitionBy("text_sha256")
    rare = (
        split.filter(F.col("group_size").isNull())
        .withColumn("keep_id", F.max(id_col).over(own))
        .withColumn("group_size", F.count("*").over(own))
    )
    return split.filter(F.col("group_size").isNotNull()).unionByName(rare).select(
        id_col, "keep_id", "group_size", (F.col(id_col) == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
    return Workspace(spark, "exact_dedup").save(digests, "digests")


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by equal text (A-Z folded); the largest ``doc_id`` of a group stays."""
    return exact_groups(_digests(spark, table(spark, data_dir, "documents")))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; rows delivered twice stay once."""
    docs = without_repeats(Workspace(spark, "exact_dedup"), docs)
    groups = exact_groups(_digests(spark, docs))
    return docs.join(groups.filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
