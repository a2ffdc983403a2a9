"""Mix sources to target weights, spread exactly over output shards.

Every source's documents are put in a random order and cut into blocks. A source's target
says how many blocks the mix draws: whole passes over the source first, then the rest as a
part of one more pass. A splitting tree deals these block quotas to the shards: each node
splits its blocks of all sources between two halves of its shards by a multivariate
hypergeometric draw, which is how an exact shuffle of all blocks would fall. Shards then
take disjoint runs of each source's blocks, and shuffle their documents locally.

Only one row per source passes through the driver. Documents find their shard where they
are read and move once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgauge.llm.storage import Workspace, table

WORD = r"[^\x20\x09-\x0D]+"
KEY_BITS = 63
CELL_BITS = 16
BLOCK_DOCUMENTS = 16
SHARD_WORDS = 5_000_000
MOST_QUOTAS = 1 << 20  # the driver holds one number per source and shard
MOST_PASSES = 3


@dataclass
class Share:
    """What the mix takes of one source: ``passes`` times all of it, then ``rest`` words."""

    source: str | None
    words: int
    documents: int
    target: float = 0.0
    passes: int = 0
    rest: int = 0
    block_bits: int = 0
    cut_key: int = -1  # the rest takes the documents ordered before this key whole
    cut_words: int = 0  # and so many words of the document that has it


def set_targets(shares: list[Share], weights: list[float], most: int = MOST_PASSES) -> None:
    """Share all words by weight; what exceeds ``most`` times a source goes to the others by weight."""
    left, open_ = float(sum(s.words for s in shares)), list(range(len(shares)))
    while open_:
        total = sum(weights[i] for i in open_)
        over = [i for i in open_ if left * weights[i] / total > most * shares[i].words]
        if not over:
            for i in open_:
                shares[i].target = left * weights[i] / total
            break
        for i in over:
            shares[i].target = float(most * shares[i].words)
        left -= sum(shares[i].target for i in over)
        open_ = [i for i in open_ if i not in over]
    for s in shares:
        s.passes = int(s.target // s.words) if s.words else 0
        s.rest = round(s.target) - s.passes * s.words if s.words else 0
        s.block_bits = min(CELL_BITS, max(0, (s.documents // BLOCK_DOCUMENTS).bit_length() - 1))


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal block counts per source to shards of nearly equal block counts; one row per shard."""
    if shards == 1:
        return blocks[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * half // shards, method="marginals")
    return np.vstack([split_quotas(left, half, rng), split_quotas(blocks - left, shards - half, rng)])


def _order_key(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - KEY_BITS)


def _find_cuts(sized: DataFrame, shares: list[Share]) -> None:
    """Find the document at which each source's rest is used up: first its cell of the order, then its key."""
    spark = sized.sparkSession
    rests = spark.createDataFrame([(i, s.rest) for i, s in enumerate(shares)], "share int, rest long")
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cell = F.shiftrightunsigned("key", KEY_BITS - CELL_BITS)
    crossed = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest"))
    cells = (
        sized.groupBy("share", cell.alias("cell")).agg(F.sum("size").alias("size"))
        .withColumn("before", before(Window.partitionBy("share").orderBy("cell")))
        .join(F.broadcast(rests), "share").filter(crossed)
        .select("share", "cell", (F.col("rest") - F.col("before")).alias("rest"))
    )
    cuts = (
        sized.withColumn("cell", cell).join(F.broadcast(cells), ["share", "cell"])
        .withColumn("before", before(Window.partitionBy("share").orderBy("key", "size")))
        .filter(crossed).select("share", "key", (F.col("rest") - F.col("before")).alias("words"))
    )
    for row in cuts.collect():
        shares[row.share].cut_key, shares[row.share].cut_words = row.key, row.words


def mix(
    spark: SparkSession, docs: DataFrame, weights: dict[str | None, float] | None = None, shards: int | None = None,
    seed: int = 17,
) -> tuple[DataFrame, list[Share]]:
    """Draw documents so that each source's words come to its weight's share of all words.

    Reads ``doc_id, source, text``. ``weights`` maps sources (a set small enough for
    the driver) to weights; by default they weigh 1, 2, 3, repeating, in order of name with
    NULL last. No source gives more than three times its words.

    Returns the draws and the shares. A draw has ``doc`` (the document's columns),
    ``share``, ``size`` (its words), ``words`` (how many of them this draw takes, from its start),
    ``shard`` and ``position``, its random place there. NULL texts have no words and are never drawn,
    nor are texts of white space. An empty table gives no draws. The same rows and seed give
    the same draws.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    named = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"], docs["source"],
                        size.alias("size"), _order_key(seed).alias("key"))
    sized = Workspace(spark, "mixing").save(named.select("source", "size", "key"), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("documents")).collect()
    totals.sort(key=lambda row: (row.source is None, row.source or ""))
    shares = [Share(row.source, row.words, row.documents) for row in totals]
    set_targets(shares, [weights.get(s.source, 0.0) if weights else i % 3 + 1.0 for i, s in enumerate(shares)])
    names = spark.createDataFrame([(s.source, i) for i, s in enumerate(shares)], "name string, share int")
    known = lambda rows: rows.join(F.broadcast(names), rows["source"].eqNullSafe(F.col("name")))
    _find_cuts(known(sized).select("share", "size", "key"), shares)

    blocks = np.array([
        (s.passes << s.block_bits) + ((s.cut_key >> (KEY_BITS - s.block_bits)) + 1 if s.rest else 0) for s in shares
    ], dtype=np.int64)
    shards = shards or min(max(1, MOST_QUOTAS // max(1, len(shares))), 1 + sum(s.words for s in shares) // SHARD_WORDS)
    ends = np.cumsum(split_quotas(blocks, shards, np.random.default_rng(seed)), axis=0) if len(shares) else blocks
    plan = F.broadcast(spark.createDataFrame(
        [(s.source, i, s.passes, s.cut_key, s.cut_words, s.block_bits, ends[:, i].tolist())
         for i, s in enumerate(shares)],
        "name string, share int, passes int, cut_key long, cut_words long, block_bits int, ends array<long>"))

    last = F.col("pass") == F.col("passes")
    words = F.when(~last | (F.col("key") < F.col("cut_key")), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(0)
    count = F.expr("shiftleft(1L, block_bits)")
    # Block 0 of a further pass is another one, so that a shard does not get the same blocks again.
    block = F.expr(f"shiftrightunsigned(key, {KEY_BITS} - block_bits)")
    turned = F.when(last, block).otherwise((block + F.col("pass") * F.lit(7919)) % count)
    draws = (
        named.join(plan, named["source"].eqNullSafe(F.col("name")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), "passes")))
        .withColumn("words", words).filter("words > 0")
        .withColumn("unit", F.col("pass") * count + turned)
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("unit"))))
        .filter(F.col("shard") < shards)  # blocks that the quotas give to no shard are not drawn
        .select("doc", "share", "size", "words", "shard", F.xxhash64(F.lit(seed + 1), "doc_id", "pass").alias("position"))
    )
    return draws, shares


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the default mix takes of every document, repeats counted, and the shards they go to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    draws, shares = mix(spark, docs)
    taken = draws.groupBy("doc.doc_id").agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list("shard")).alias("shards"))
    facts = F.broadcast(spark.createDataFrame(
        [(s.source, s.words, s.target) for s in shares], "name string, source_size long, target double"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (
        docs.select("doc_id", "source", size.alias("size"))
        .join(facts, F.col("source").eqNullSafe(F.col("name"))).join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
    )


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents of the default mix, in shards and shuffled within them.

    A document drawn several times appears as often. Texts stay whole: the one document of each source
    of which the target needs a part comes in if that is half of it or more.
    """
    draws, _ = mix(spark, docs)
    dealt = draws.filter(2 * F.col("words") >= F.col("size")).repartition("shard").sortWithinPartitions("shard", "position")
    return dealt.select(*[F.col("doc")[c].alias(c) for c in docs.columns])
