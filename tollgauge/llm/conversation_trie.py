"""The tree of shared beginnings of conversations, with aggregates per node.

Conversations that begin alike share computed work. Each distinct beginning is a node of a
trie over turns. The trie is built in shards, each with all paths below some prefixes, as a
double array: a turn's number added to BASE of a node gives the place of its child, and CHECK at
that place names the parent. Nodes near the root lie in many shards, so their parts are
added up over all of them. These are few: a prefix is shared among shards only if so many
paths go through it that one task should not hold them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.storage import Workspace, table
from tollgauge.llm.words import mix

SHARD_PATHS = 20_000
MOST_SHARED = 200_000  # nodes that may lie in several shards; they pass through the driver
IDS_TOGETHER = 1_000
NO_IDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
SHARD_NODE = f"{NODE}, prefix long, above long, size long"
_TURN = np.uint64(0x9E3779B97F4A7C15)


class DoubleArray:
    """Children of trie nodes in two arrays; node 0 is the root."""

    def __init__(self):
        self.base = np.zeros(1024, dtype=np.int64)
        self.check = np.full(1024, -1, dtype=np.int64)
        self.check[0] = 0
        self.low = 1  # every place before it is taken

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, -1, dtype=np.int64))

    def _free(self, count: int) -> np.ndarray:
        """The first free places."""
        width = 2 * count + 64
        while True:
            self._reserve(self.low + width)
            free = np.flatnonzero(self.check[self.low : self.low + width] < 0)
            if len(free) >= count:
                self.low += int(free[0])
                return free[:count] + self.low - int(free[0])
            width *= 2

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give nodes without children theirs; pairs come in order of parent and turn."""
        firsts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1])) if len(parents) else np.zeros(0, int)
        counts = np.diff(np.append(firsts, len(parents)))
        for first, count in sorted(zip(firsts[counts > 1], counts[counts > 1]), key=lambda at: -at[1]):
            own = turns[first : first + count]
            bases = self._free(32) - own[0]
            self._reserve(int(bases[-1] + own[-1]) + 1)
            fits = (self.check[bases[:, None] + own] < 0).all(axis=1)
            taken = int(np.flatnonzero(self.check >= 0)[-1]) if not fits.any() else 0
            base = int(bases[fits.argmax()]) if fits.any() else taken + 1 - int(own[0])
            self._reserve(base + int(own[-1]) + 1)
            self.base[parents[first]] = base
            self.check[base + own] = parents[first]
        single = firsts[counts == 1]
        places = self._free(len(single)) if len(single) else single
        self.base[parents[single]] = places - turns[single]
        self.check[places] = parents[single]


def prefix_digests(turns: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each turn of the paths that start at ``at``, a digest of the path up to it."""
    places = np.arange(len(turns)) - np.repeat(at[:-1], np.diff(at))
    sums = np.append(np.uint64(0), np.cumsum(mix(mix(turns.view(np.uint64)) + (places + 1).astype(np.uint64) * _TURN)))
    return (sums[1:] - np.repeat(sums[at[:-1]], np.diff(at))).view(np.int64)


def _paths(rows: pa.RecordBatch | pa.Table, column: str = "turns") -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's begin (and the end)."""
    lists = rows[column]
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"prefix": prefix_digests(*_paths(batch))})


def _deal(shared: np.ndarray, shards: int):
    """Add to each path how many of its prefixes are shared, and the shard of the first that is not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, at = _paths(batch)
            digests = prefix_digests(turns, at)
            among = np.append(0, np.cumsum(np.isin(digests, shared)))
            n_shared = among[at[1:]] - among[at[:-1]]
            own = np.append(digests, 0)[np.minimum(at[:-1] + n_shared, np.maximum(at[1:] - 1, 0))]
            shard = mix(own.view(np.uint64)) % np.uint64(shards)
            yield batch.append_column("n_shared", pa.array(n_shared)).append_column("shard", pa.array(shard.astype(np.int64)))
    return run


def shard_nodes(paths: pa.Table) -> pa.Table:
    """Nodes of the trie of one shard. Of shared nodes, only what hangs on them directly counts."""
    turns, at = _paths(paths)
    digests, sizes = prefix_digests(turns, at), _paths(paths, "sizes")[0]
    lengths, n_shared = np.diff(at), paths["n_shared"].to_numpy()
    _, dense = np.unique(turns, return_inverse=True)
    trie, node = DoubleArray(), np.zeros(len(lengths), dtype=np.int64)
    levels, details = [np.zeros(1, dtype=np.int64)], [(np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), np.ones(1, dtype=bool))]
    order = np.argsort(-lengths, kind="stable")  # paths that go on stay in front
    for depth in range(1, int(lengths.max(initial=0)) + 1):
        order = order[: np.searchsorted(-lengths[order], -depth, side="right")]
        here = at[order] + depth - 1
        pairs, some = np.unique(np.stack([node[order], dense[here]], axis=1), axis=0, return_index=True)
        trie.add(pairs[:, 0], pairs[:, 1])
        node[order] = trie.base[node[order]] + dense[here]
        levels.append(node[order[some]])
        details.append((sizes[here[some]], digests[here[some]], n_shared[order[some]] >= depth))

    total = {name: np.zeros(len(trie.check), dtype=np.int64) for name in ("n_convs", "n_children", "n_leaves", "saved")}
    least = np.full(len(trie.check), np.iinfo(np.int64).max)
    total["n_convs"][node] = paths["n_convs"].to_numpy()
    least[node] = paths["conv_id"].to_numpy()
    ends = np.full(len(trie.check), -1)
    ends[node] = np.arange(len(node))
    for nodes, (size, _, shared) in zip(reversed(levels), reversed(details)):
        own = ~shared
        nodes, parents = nodes[own], trie.check[nodes[own]]
        total["n_leaves"][nodes] += total["n_children"][nodes] == 0
        total["saved"][nodes] += (total["n_convs"][nodes] - 1) * size[own]
        for name in ("n_convs", "n_leaves", "saved"):
            np.add.at(total[name], parents, total[name][nodes])
        np.add.at(total["n_children"], parents, 1)
        np.minimum.at(least, parents, least[nodes])

    nodes = np.concatenate(levels)
    depth = np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    size, digest, shared = (np.concatenate(part) for part in zip(*details))
    keys = np.zeros(len(trie.check), dtype=np.int64)
    keys[nodes] = digest
    lies_shared = np.zeros(len(trie.check), dtype=bool)
    lies_shared[nodes] = shared
    parents = trie.check[nodes]
    under_shared, root = lies_shared[parents], depth == 0
    return pa.table({
        "conv_id": least[nodes], "depth": depth, "parent_conv_id": pa.array(least[parents], mask=under_shared),
        "n_convs": total["n_convs"][nodes], "n_children": total["n_children"][nodes],
        "n_leaves": total["n_leaves"][nodes], "saved_tokens": total["saved"][nodes],
        "ends_sha256": paths["ends_sha256"].combine_chunks().take(pa.array(ends[nodes], mask=ends[nodes] < 0)),
        "prefix": pa.array(digest, mask=~shared), "above": pa.array(keys[parents], mask=~under_shared | root),
        "size": size.astype(np.int64),
    })


def merge_shared(parts: list[dict]) -> list[dict]:
    """Complete the shared nodes, given what hangs on each of them directly, from the deepest up."""
    nodes = {part["prefix"]: part for part in parts}
    for node in sorted(parts, key=lambda part: -part["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            above = nodes[node["above"]]
            above["conv_id"] = min(above["conv_id"], node["conv_id"])
            above["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += node[name]
    for node in parts:
        node["parent_conv_id"] = nodes[node["above"]]["conv_id"] if node["depth"] else None
    return parts


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per path its smallest conversation, how many have it, and the digest of their ids, which come in order."""
    path, first, count, digest = None, None, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for *key, conv_id, n, ids in zip(*(batch[name].to_pylist() for name in ("k1", "k2", "conv_id", "n", "ids"))):
            if key != path:
                done.append((first, count, digest.hexdigest()))
                path, first, count, digest = key, conv_id, 0, hashlib.sha256()
            digest.update((("," if count else "") + ids).encode())
            count += n
        yield _ended([row for row in done if row[1]])
    yield _ended([(first, count, digest.hexdigest())] if count else [])


def _ended(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    ids, counts, digests = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "n_convs": pa.array(counts, pa.int64()),
                            "ends_sha256": pa.array(digests, pa.string())})


def conversation_trie(paths: DataFrame, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """Nodes of the trie of conversations ``conv_id, turns, sizes``: a digest and a length for each turn.

    Returns per distinct beginning, the empty one included: ``conv_id`` (the smallest that begins
    so), ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes below, or the node itself), ``saved_tokens`` (length of all turns from here on that
    need not be computed again) and ``ends_sha256`` (of the ids that end here, in order and
    joined by commas). ``conv_id`` must be unique. Conversations without turns end at the root.
    An empty table has no nodes. A task holds whole paths, 12 bytes per turn.
    """
    spark, space = paths.sparkSession, Workspace(paths.sparkSession, "conversation_trie")
    keyed = space.save(paths.withColumns({"k1": F.xxhash64("turns"), "k2": F.xxhash64(F.lit(1), "turns")}), "paths")
    # A path may belong to a third of all conversations, so their ids are joined piece by piece.
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = keyed.groupBy("k1", "k2", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("piece")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), ids.alias("ids"))
    ended = pieces.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "piece").mapInArrow(
        _join_ends, "conv_id long, n_convs long, ends_sha256 string")
    distinct = space.save(keyed.drop("k1", "k2").join(ended, "conv_id"), "distinct")

    size = distinct.agg(F.count("*").alias("paths"), F.sum(F.size("turns")).alias("turns")).first()
    most = max(shard_paths, (size.turns or 0) // MOST_SHARED)
    crowded = distinct.select("turns").mapInArrow(_prefixes, "prefix long").groupBy("prefix").count()
    shared = np.array([r.prefix for r in crowded.filter(F.col("count") > most).collect()], dtype=np.int64)
    dealt = distinct.mapInArrow(_deal(shared, -(-size.paths // most) or 1),
                                f"{distinct.schema.toDDL()}, n_shared long, shard long")
    nodes = space.save(dealt.groupBy("shard").applyInArrow(shard_nodes, SHARD_NODE), "nodes")

    add = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(name).alias(name) for name in ("depth", "above", "size", "ends_sha256")]
    parts = nodes.filter("prefix IS NOT NULL").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), *add, *same)
    merged = merge_shared([row.asDict() for row in parts.collect()])
    names = [field.split()[0] for field in NODE.split(", ")]
    tops = spark.createDataFrame([tuple(node[name] for name in names) for node in merged], NODE)
    above = spark.createDataFrame([(node["prefix"], node["conv_id"]) for node in merged], "above long, top_id long")
    own = nodes.filter("prefix IS NULL").join(F.broadcast(above), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top_id"))
    return own.select(names).unionByName(tops).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS)))


def turn_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text``: ``conv_id, turns, sizes``.

    Turns are in order of ``turn``, NULL first, and turns of one number in order of their
    digests. NULL roles and texts count as empty.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("digest"), F.length(text).alias("size"))
    ordered = conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.digest").alias("turns"), F.col("turns.size").alias("sizes"))


def share_beginnings(paths: DataFrame, group: int = 100, most: int = 5) -> DataFrame:
    """Let conversations begin with turns of the first of their hundred, as branches of a dialogue do.

    A conversation takes up to ``most`` turns, as many as a checksum of its id says, in place
    of as many of its own. Where the first of the hundred is missing, nothing takes their place.
    """
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(group))
    shared = paths.filter(F.pmod("conv_id", F.lit(group)) == 0).select(
        F.col("conv_id").alias("_first"), *[F.slice(name, 1, most).alias(f"_{name}") for name in ("turns", "sizes")])
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")

    def joined(name: str) -> Column:
        rest = F.slice(name, taken + 1, F.greatest(F.size(name) - taken, F.lit(0)))
        return F.when(F.col("_first").isNull(), rest).otherwise(F.concat(F.slice(f"_{name}", F.lit(1), taken), rest)).alias(name)

    return paths.join(shared, first == F.col("_first"), "left").select("conv_id", joined("turns"), joined("sizes"))


def branch_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, each branched off the first of its hundred."""
    return conversation_trie(share_beginnings(turn_paths(table(spark, data_dir, "conversations"))))
