"""Similarity join of documents on the Jaccard index of their word n-grams.

The join is exact and runs in vertical partitions:

1. Documents with equal n-gram sets form one class, so copies cost nothing further.
2. All n-grams get one global order, rare ones first. Similar sets must share an n-gram
   among the rarest few of each (the prefix), so only those meet in a shuffle.
3. The global order is cut into fragments. The overlap of a pair is counted per fragment
   and summed. Pairs meeting on rare n-grams are counted by joins; classes that meet on
   common ones form families, where counts are matrix products over blocks of classes.
   A family returns link counts and a spanning forest, never all its pairs.

The frequencies behind the order come from a table of counters of fixed size, which gets
coarse as the table grows. Common n-grams then slip into the prefixes and tie unrelated classes
into large families. Where that shows, the n-grams that many classes met on go to the end of the
order, by their true counts, and the classes meet again, for as long as that shrinks the largest
family. All this sways the cost only: any order gives the same links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.blocks import deal_blocks, spanning_links
from tollgauge.llm.components import components
from tollgauge.llm.shingles import shingle_sets
from tollgauge.llm.storage import Workspace, table, without_repeats
from tollgauge.llm.words import mix
from tollgauge.runtime import bounded_broadcast

COUNTER_BITS = 20
COUNTER_PARTS = 64
FRAGMENTS = 4
COMMON = 24  # classes that share a prefix n-gram, above which they are joined as a family
BLOCK = 1024  # classes of a family compared in one matrix
MOST_MOVED = 1_000_000  # n-grams moved to the end of the order; every task holds them
MATRIX_COLUMNS = 512
LAST = 1 << 32  # above every counter
BROADCAST_ROWS = 2_000_000


def _slot(values: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """The counter of each value; there are a power of two of them."""
    return (values >> np.uint64(65 - len(counters).bit_length())).astype(np.int64)


def _summarise(n: int):
    """Per document the size and digest of its set; per task the n-gram counters, cut in parts."""
    size = 1 << COUNTER_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for first, at, values in shingle_sets(batch["text"], n):
                counters += np.bincount(_slot(values, counters), minlength=len(counters))
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(k)))]) for k in (1, 2)]
                digests = [(total[at[1:]] - total[at[:-1]]).view(np.int64) for total in sums]
                rows = len(at) - 1
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, rows), "n_shingles": np.diff(at).astype(np.int64),
                    "d1": digests[0], "d2": digests[1],
                    "part": pa.nulls(rows, pa.int32()), "counts": pa.nulls(rows, pa.binary()),
                })
        parts = np.split(counters.astype(np.uint32), COUNTER_PARTS)
        used = [i for i, part in enumerate(parts) if part.any()]
        none = pa.nulls(len(used), pa.int64())
        yield pa.record_batch({
            "doc_id": none, "n_shingles": none, "d1": none, "d2": none,
            "part": pa.array(used, pa.int32()), "counts": pa.array([parts[i].tobytes() for i in used], pa.binary()),
        })
    return run


def _add_counts(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    total = np.uint64(0)
    for counts in rows["counts"]:
        total = total + np.frombuffer(counts.as_buffer(), dtype=np.uint32).astype(np.uint64)
    capped = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([capped.tobytes()], pa.binary())})


def _prefixes(n: int, percent: int, frequency, moved):
    """The n-grams of each set that a similar set must share one of, with their place in the global order.

    ``moved`` holds n-grams that come last in that order, sorted, and how common they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, at, values in shingle_sets(batch["text"], n):
                sizes = np.diff(at)
                owners = np.repeat(np.arange(len(sizes)), sizes)
                weights = frequency.value[_slot(values, frequency.value)].astype(np.int64)
                last, common = moved.value
                if len(last):
                    at_last = np.minimum(np.searchsorted(last, values), len(last) - 1)
                    weights = np.where(last[at_last] == values, common[at_last] + LAST, weights)
                order = np.lexsort((values, weights, owners))
                places = np.arange(len(values)) - at[:-1][owners]
                length = sizes - (percent * sizes + 99) // 100 + 1
                keep = places < length[owners]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(owners[keep] + first)),
                    "gram": values[order][keep].view(np.int64),
                    "place": places[keep].astype(np.int32), "size": sizes[owners[keep]].astype(np.int32),
                })
    return run


def _segments(n: int, frequency, pivots: np.ndarray, fragments: int):
    """Each set cut at the pivots of the global order, one row per document and fragment, for the first fragments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, at, values in shingle_sets(batch["text"], n):
                fragment = np.searchsorted(pivots, frequency.value[_slot(values, frequency.value)], side="right")
                owners = np.repeat(np.arange(len(at) - 1), np.diff(at))
                values, owners, fragment = (x[fragment < fragments] for x in (values, owners, fragment))
                cells = owners * (len(pivots) + 1) + fragment
                order = np.argsort(cells, kind="stable")
                used, starts = np.unique(cells[order], return_index=True)
                offsets = pa.array(np.append(starts, len(values)), pa.int32())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(used // (len(pivots) + 1) + first)),
                    "fragment": (used % (len(pivots) + 1)).astype(np.int32),
                    "grams": pa.ListArray.from_arrays(offsets, pa.array(values[order].view(np.int64))),
                })
    return run


def _block_links(percent: int):
    """Per class of a block pair: the documents it links to here, and the first class it reaches.

    Overlaps are counted per fragment of the order, then summed.
    """
    def run(rows: pa.Table) -> pa.Table:
        nodes, example, owners = np.unique(rows["doc_id"].to_numpy(), return_index=True, return_inverse=True)
        own, members = (rows[name].to_numpy()[example] for name in ("own", "members"))
        within = rows["low"][0] == rows["high"][0]
        lists = rows["grams"].combine_chunks()
        grams = lists.flatten().to_numpy()
        owners = np.repeat(owners, lists.value_lengths().to_numpy())
        sizes = np.bincount(owners, minlength=len(nodes))
        _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
        order = np.argsort(np.argsort(count, kind="stable"), kind="stable")  # rare n-grams first
        shared = count[column] > 1
        column, owners = order[column[shared]] - int((count == 1).sum()), owners[shared]
        by_column = np.argsort(column, kind="stable")
        column, owners = column[by_column], owners[by_column]
        overlap = np.zeros((len(nodes), len(nodes)), dtype=np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
            here = slice(*np.searchsorted(column, [low, low + MATRIX_COLUMNS]))
            fragment = np.zeros((len(nodes), MATRIX_COLUMNS), dtype=np.float32)
            fragment[owners[here], column[here] - low] = 1
            overlap += fragment @ fragment.T
        linked = (100 + percent) * overlap.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :])
        linked &= ~np.eye(len(nodes), dtype=bool) if within else own[:, None] != own[None, :]
        counts = np.where(linked, members, 0).sum(axis=1, dtype=np.int64)
        reached = np.arange(len(nodes))
        u, v = spanning_links(linked)
        reached[u] = v
        found = counts > 0
        return pa.table({"u": nodes[found], "v": nodes[reached[found]], "n": counts[found]})
    return run


def _families(space: Workspace, shared: DataFrame, name: str) -> DataFrame:
    """Classes that meet on common n-grams, directly or through others: ``doc_id, component``."""
    hubs = shared.filter(F.col("holders") > COMMON).select(F.col("doc_id").alias("u"), F.col("hub").alias("v"))
    return space.save(components(space, hubs, f"{name}_links").withColumnRenamed("node", "doc_id"), name)


def _move_common(moved: tuple[np.ndarray, np.ndarray], shared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Add the n-grams that most classes met on, up to ``MOST_MOVED`` in all: sorted, with how many classes that were."""
    common = shared.filter(F.col("holders") > COMMON // 4).groupBy("gram").agg(F.first("holders").alias("holders"))
    level = F.floor(4 * F.log2("holders")).alias("level")
    total, least = len(moved[0]), None
    for row in common.groupBy(level).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > MOST_MOVED:
            break
        least = row.level
    rows = common.filter(level >= F.lit(least)).toArrow()
    grams, first = np.unique(np.append(moved[0], rows["gram"].to_numpy().view(np.uint64)), return_index=True)
    return grams, np.append(moved[1], rows["holders"].to_numpy())[first]


def _family_links(family: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Links within families: counts, and a spanning forest for each pair of blocks."""
    placed = deal_blocks(family, ["component"], "doc_id", BLOCK)
    return (
        segments.join(placed, "doc_id").groupBy("component", "low", "high")
        .applyInArrow(_block_links(percent), "u long, v long, n long")
    )


def _between_families(pairs: DataFrame, family: DataFrame) -> DataFrame:
    """Pairs but those within one family, where all classes are compared anyway."""
    left = family.select(F.col("doc_id").alias("u"), F.col("component").alias("left"))
    right = family.select(F.col("doc_id").alias("v"), F.col("component").alias("right"))
    apart = F.coalesce(F.col("left") != F.col("right"), F.lit(True))
    return pairs.join(left, "u", "left").join(right, "v", "left").filter(apart).select("u", "v", "sizes")


def _pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that meet on rare n-grams and may overlap enough, with the sum of their sizes."""
    rare = shared.filter(F.col("holders") <= COMMON)
    a, b = rare.alias("a"), rare.alias("b")
    # What can still overlap from the first shared n-gram on bounds the overlap of the pair.
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    sizes = F.col("a.size") + F.col("b.size")
    return (
        a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.doc_id") < F.col("b.doc_id"))
               & ((100 + percent) * most >= percent * sizes))
        .select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v"), sizes.alias("sizes")).distinct()
    )


def _may_link(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sets differ little enough within the first fragment to link at all."""
    left = segments.select(F.col("doc_id").alias("u"), F.col("grams").alias("left"))
    right = segments.select(F.col("doc_id").alias("v"), F.col("grams").alias("right"))
    none = F.array().cast("array<long>")
    left_grams, right_grams = F.coalesce("left", none), F.coalesce("right", none)
    differ = F.size(left_grams) + F.size(right_grams) - 2 * F.size(F.array_intersect(left_grams, right_grams))
    return (
        pairs.join(left, "u", "left").join(right, "v", "left")
        .filter((100 + percent) * differ <= (100 - percent) * F.col("sizes")).select("u", "v", "sizes")
    )


def _pair_links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Pairs that overlap enough: overlaps joined per fragment and summed per pair."""
    left = segments.select(F.col("doc_id").alias("u"), "fragment", F.col("grams").alias("left"))
    right = segments.select(F.col("doc_id").alias("v"), "fragment", F.col("grams").alias("right"))
    return (
        pairs.join(left, "u").join(right, ["v", "fragment"])
        .groupBy("u", "v", "sizes").agg(F.sum(F.size(F.array_intersect("left", "right"))).alias("overlap"))
        .filter((100 + percent) * F.col("overlap") >= percent * F.col("sizes")).select("u", "v")
    )


def similar_documents(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word ``n``-gram sets have a Jaccard index of ``percent`` / 100 or more.

    Reads ``doc_id`` and ``text``. Returns per document ``doc_id, n_shingles, component_id, n_links``:
    the size of its set, the smallest id it reaches over links, its own included, and how many
    other documents it links to directly.
    Shorter texts have one n-gram of all their words. NULL texts and texts without words
    have none and link with nothing. Rows that repeat both id and text count once. An
    empty table gives an empty result.
    """
    space = Workspace(spark, "ngram_join")
    return _group(space, without_repeats(space, docs.select("doc_id", "text")), n, percent)


def _group(space: Workspace, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``similar_documents`` of rows that don't repeat."""
    spark, docs = space.spark, docs.select("doc_id", "text")
    tasks = 4 * spark.sparkContext.defaultParallelism  # bounds how many sets of counters are added up
    summary = space.save(docs.coalesce(tasks).mapInArrow(
        _summarise(n), "doc_id long, n_shingles long, d1 long, d2 long, part int, counts binary"), "summary")
    sets = summary.filter("part IS NULL").select("doc_id", "n_shingles", "d1", "d2")
    counts = np.ones((COUNTER_PARTS, (1 << COUNTER_BITS) // COUNTER_PARTS), dtype=np.uint32)
    parts = summary.filter("part IS NOT NULL").select("part", "counts")
    for row in parts.groupBy("part").applyInArrow(_add_counts, "part int, counts binary").collect():
        counts[row.part] = np.frombuffer(row.counts, dtype=np.uint32)
    counts = counts.ravel()
    ranked = np.sort(counts)
    mass = np.cumsum(ranked, dtype=np.float64)
    pivots = np.unique(ranked[np.searchsorted(mass, mass[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS)])
    frequency = spark.sparkContext.broadcast(counts)

    classes = sets.filter("n_shingles > 0").groupBy("n_shingles", "d1", "d2").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("members"))
    classes = space.save(classes, "classes")
    members = classes.select("class_id", "members")

    def meet(moved: tuple[np.ndarray, np.ndarray], name: str) -> DataFrame:
        """Prefix n-grams that several classes hold, one row per n-gram and class."""
        cut = _prefixes(n, percent, frequency, spark.sparkContext.broadcast(moved))
        prefixes = docs.mapInArrow(cut, "doc_id long, gram long, place int, size int")
        prefixes = space.save(prefixes.join(members.withColumnRenamed("class_id", "doc_id"), "doc_id", "left_semi"), "prefixes")
        holders = prefixes.groupBy("gram").agg(F.count("*").alias("holders"), F.min("doc_id").alias("hub"))
        shared = space.save(prefixes.join(holders.filter("holders > 1"), "gram"), name)
        space.drop("prefixes")
        return shared

    moved, before, step = (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)), math.inf, 0
    while True:
        shared = meet(moved, f"shared_{step}")
        family = _families(space, shared, f"family_{step}")
        largest = family.groupBy("component").count().agg(F.max("count")).first()[0] or 0
        if largest <= BLOCK or 2 * largest > before:
            break
        moved, before = _move_common(moved, shared), largest
        space.drop(f"shared_{step}")
        step += 1

    def segments(ids: DataFrame, fragments: int, name: str) -> DataFrame:
        wanted = bounded_broadcast(space.save(ids.distinct(), f"{name}_ids"), BROADCAST_ROWS)
        cut = _segments(n, frequency, pivots, fragments)
        return space.save(docs.join(wanted, "doc_id", "left_semi").mapInArrow(
            cut, "doc_id long, fragment int, grams array<long>"), name)

    # The first fragment rules out most pairs, so that few whole sets have to move.
    ends = lambda pairs: pairs.select(F.explode(F.array("u", "v")).alias("doc_id"))
    pairs = space.save(_between_families(_pairs(shared, percent), family), "pairs")
    pairs = space.save(_may_link(pairs, segments(ends(pairs), 1, "first_segments"), percent), "close_pairs")
    whole = segments(ends(pairs).unionByName(family.select("doc_id")), FRAGMENTS, "segments")
    linked = space.save(_pair_links(pairs, whole, percent), "linked_pairs")
    both = linked.unionByName(linked.select(F.col("v").alias("u"), F.col("u").alias("v")))
    both = both.join(members.withColumnRenamed("class_id", "v"), "v").select("u", "v", F.col("members").alias("n"))
    sized = family.join(members.withColumnRenamed("class_id", "doc_id"), "doc_id")
    found = space.save(both.unionByName(_family_links(sized, whole, percent)), "found")
    counts = found.groupBy(F.col("u").alias("class_id")).agg(F.sum("n").alias("n"))
    groups = components(space, found.select("u", "v")).select(F.col("node").alias("class_id"), "component")
    named = classes.join(groups, "class_id", "left").join(counts, "class_id", "left").select(
        "n_shingles", "d1", "d2", F.coalesce("component", "class_id").alias("component_id"),
        (F.col("members") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    return sets.join(named, ["n_shingles", "d1", "d2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word n-grams, Jaccard index of 0.9 or more."""
    return similar_documents(spark, table(spark, data_dir, "documents"), n=3, percent=90)


def drop_near_copies(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stay when one of each near-duplicate group does, the one with the smallest id.

    Rows delivered twice stay once.
    """
    space = Workspace(spark, "near_copies")
    docs = without_repeats(space, docs)
    groups = _group(space, docs, n, percent)
    kept = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
