"""Compare all members of groups of any size in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_blocks(members: DataFrame, keys: list[str], node: str, size: int) -> DataFrame:
    """Copy each member to the pairs of blocks in which it meets every other member of its group.

    Adds ``own`` (its block), ``low`` and ``high``; the pairs of blocks are the groups by
    ``keys, low, high``. Groups of up to about ``size`` members have one block and no copies.
    """
    counts = members.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64(node), F.col("n_blocks")).cast("int")
    return (
        members.join(counts, keys).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .drop("other", "n_blocks")
    )


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest of a symmetric boolean matrix: each node with the first node it can reach."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, labels, len(labels)).min(axis=1, initial=len(labels))
        least = least[least]
        if (least == labels).all():
            break
        labels = least
    nodes = np.flatnonzero(labels != np.arange(len(labels)))
    return nodes, labels[nodes]
