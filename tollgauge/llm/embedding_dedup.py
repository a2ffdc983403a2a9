"""Near-duplicate vectors by cosine, found with randomly rotated binary codes.

A vector's code is the signs of its coordinates after random rotations. Codes do two jobs:

- Runs of code bits are buckets. Close vectors share one of the buckets with high
  probability; the number of bits grows with the table, so buckets stay small.
- Within a bucket, the code and a stored correction factor give an unbiased estimate of
  the cosine with a confidence bound. Only pairs that may reach the threshold are
  computed exactly, in double precision.

Equal vectors form one class beforehand. Buckets of any size are compared in blocks, which
return link counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.blocks import deal_blocks, spanning_links
from tollgauge.llm.components import components
from tollgauge.llm.storage import Workspace, table

BUCKET = 256  # vectors per bucket if they were spread evenly
BLOCK = 1024
MISSED = 0.001  # share of pairs right at the threshold that meet in no bucket
BOUND = 4.0  # width of the confidence bound, in units of the estimate's typical error


def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation; every task derives the same one."""
    basis, upper = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return basis * np.sign(np.diag(upper))


def _unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable rows and their unit vectors in double precision, for each vector length that occurs."""
    column = column.cast(pa.large_list(pa.float64()))
    lengths = pa.compute.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
        peak = np.abs(values).max(axis=1)  # NaN (from NULL too) and infinities show here
        good = np.isfinite(peak) & (peak > 0)
        values = values[good] / peak[good, None]
        yield rows[good], values / np.linalg.norm(values, axis=1, keepdims=True)


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, units in _unit_vectors(batch["embedding"]):
            digests = [hashlib.blake2b(unit.tobytes(), digest_size=16).digest() for unit in units]
            yield pa.record_batch({"vec_id": batch["vec_id"].take(pa.array(rows)), "digest": pa.array(digests, pa.binary())})


def _buckets(bits: int, bands: int):
    """One row per vector and band: its bucket there, and its buckets in all bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            for rows, units in _unit_vectors(batch["embedding"]):
                size = units.shape[1]
                if size not in rotations:
                    needed = -(-bits * bands // size)
                    rotations[size] = np.hstack([rotation(size, i + 1) for i in range(needed)])[:, : bits * bands]
                signs = (units @ rotations[size] > 0).reshape(len(units), bands, bits)
                keys = signs @ weights
                repeat = np.repeat(np.arange(len(rows)), bands)
                yield pa.record_batch({
                    "vec_id": batch["vec_id"].take(pa.array(rows[repeat])),
                    "members": batch["members"].take(pa.array(rows[repeat])),
                    "size": np.full(len(repeat), size, dtype=np.int32),
                    "band": np.tile(np.arange(bands, dtype=np.int32), len(rows)),
                    "bucket": keys.ravel(),
                    "keys": pa.array(list(keys[repeat].astype(np.int32)), pa.list_(pa.int32())),
                    "unit": pa.array(list(units[repeat]), pa.list_(pa.float64())),
                })
    return run


def close_pairs(units: np.ndarray, others: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose cosine reaches the threshold: estimated from codes first, then computed where needed."""
    size = units.shape[1]
    turn = rotation(size, 0)
    codes = np.sign(units @ turn) / math.sqrt(size)
    factors = np.einsum("ij,ij->i", codes, units @ turn)  # cosine between a vector and its code
    estimates = (codes.astype(np.float32) @ (others @ turn).astype(np.float32).T) / factors[:, None]
    errors = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / math.sqrt(max(size - 1, 1))
    a, b = np.nonzero(estimates + BOUND * errors[:, None] + 1e-6 >= threshold)
    close = np.einsum("ij,ij->i", units[a], others[b]) >= threshold
    return a[close], b[close]


def _block_links(threshold: float):
    """Per vector of a block pair: links to vectors first met here, and the first vector it reaches."""
    def run(rows: pa.Table) -> pa.Table:
        own, low, high = (rows[c].to_numpy() for c in ("own", "low", "high"))
        stack = lambda name: np.stack(rows[name].combine_chunks().flatten().to_numpy().reshape(len(own), -1))
        units, keys, members = stack("unit"), stack("keys"), rows["members"].to_numpy()
        band = rows["band"][0].as_py()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        a, b = close_pairs(units[left], units[right], threshold)
        a, b = left[a], right[b]
        new = (a != b) & ~(keys[a, :band] == keys[b, :band]).any(axis=1)
        a, b = a[new], b[new]
        counts = np.bincount(a, members[b], len(own))
        if low[0] != high[0]:  # within one block each pair occurs both ways already
            counts += np.bincount(b, members[a], len(own))
        used = np.unique(np.concatenate([a, b]))
        linked = np.zeros((len(used), len(used)), dtype=bool)
        linked[np.searchsorted(used, a), np.searchsorted(used, b)] = True
        reached = np.arange(len(used))
        nodes, firsts = spanning_links(linked | linked.T)
        reached[nodes] = firsts
        ids = rows["vec_id"].to_numpy()[used]
        return pa.table({"u": ids, "v": ids[reached], "n": counts[used].astype(np.int64)})
    return run


def near_duplicates(spark: SparkSession, vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors of ``vec_id, embedding`` whose cosine is at least ``threshold``.

    Returns per row ``vec_id, n_links, component_id, kept``: other vectors linked directly,
    the smallest id reachable over links (its own included), and whether that is its own.
    Every link reported is exact; ``MISSED`` bounds the share of links overlooked. Vectors that
    are NULL, empty, zero or hold NULL or non-finite numbers link with nothing, and vectors of
    different lengths never link. An empty table gives an empty result.
    """
    space = Workspace(spark, "embedding_dedup")
    vectors = vectors.select("vec_id", "embedding")
    prints = space.save(vectors.mapInArrow(_fingerprint, "vec_id long, digest binary"), "fingerprints")
    classes = space.save(
        prints.groupBy("digest").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("members")), "classes")
    bits = max(4, math.ceil(math.log2(max(classes.count(), 1) / BUCKET)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    bands = math.ceil(math.log(MISSED) / math.log(1 - agree))

    firsts = vectors.join(classes.select(F.col("class_id").alias("vec_id"), "members"), "vec_id")
    placed = firsts.mapInArrow(_buckets(bits, bands), "vec_id long, members long, size int, band int, bucket long, "
                                                      "keys array<int>, unit array<double>")
    where = ["size", "band", "bucket"]
    found = space.save(
        deal_blocks(placed, where, "vec_id", BLOCK).groupBy(*where, "low", "high")
        .applyInArrow(_block_links(threshold), "u long, v long, n long"), "links")
    counts = found.groupBy(F.col("u").alias("class_id")).agg(F.sum("n").alias("n"))
    groups = components(space, found.select("u", "v")).select(F.col("node").alias("class_id"), "component")
    known = classes.join(counts, "class_id", "left").join(groups, "class_id", "left").select(
        "digest", (F.coalesce("n", F.lit(0)) + F.col("members") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"))
    linked = prints.join(known, "digest").select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine of 0.9 or more."""
    return near_duplicates(spark, table(spark, data_dir, "embeddings"))
