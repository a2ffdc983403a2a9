"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.storage import Workspace


def components(space: Workspace, links: DataFrame, name: str = "links") -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has two long columns, ``u`` and ``v``. Returns ``node, component``. Each
    step ties neighbours to the smallest node seen so far (large star, then small star),
    which takes about log(nodes) steps even on long chains. Steps are stored tables, and
    every aggregate is a minimum, so a hub with many links is no burden on one task.
    """
    step, seen = 0, None
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct()
    links = space.save(links, f"{name}_0")
    while True:
        # Large star: each larger neighbour moves to the smallest node around u, or to u itself.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u != v").distinct()
        # Small star: the smaller neighbours of u, and u, move to the smallest of them.
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionByName(nearest.select("u", F.col("m").alias("v"))).filter("u != v").distinct()
        step += 1
        links = space.save(small, f"{name}_{step}")
        space.drop(f"{name}_{step - 1}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
