"""Pack tokenized documents into sequences of fixed length with little padding.

Documents are cut into full sequences and a rest. The rests are packed by their length
histogram alone: lengths are placed longest first, each into the open pack with most room
(shortest pack first), for all documents of that length together. This gives
patterns with counts, a small table however many documents there are. Documents then
join the patterns by their rank among the rests of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgauge.llm.storage import Workspace, table
from tollgauge.llm.tokens import word_tokens

SEQUENCE = 2048
END_OF_DOCUMENT = 1
RANKED_TOGETHER = 10_000  # rests of equal length that one task ranks; with ids, a full sequence takes 8 KB

PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long"


def _cut(path: str | None, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(path)
        for batch in batches:
            for first, at, ids in tokens.encode(batch["text"]):
                rows, starts, lengths, checks, totals, pieces = [], [], [], [], [], []
                for row in range(len(at) - 1):
                    own = np.append(ids[at[row] : at[row + 1]], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for start in range(0, len(own), size):
                        piece = own[start : start + size]
                        rows.append(first + row)
                        starts.append(start)
                        lengths.append(len(piece))
                        checks.append(zlib.crc32(piece))
                        totals.append(len(own))
                        if with_ids:
                            pieces.append(piece.astype(np.int32))
                columns = {
                    "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())),
                    "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int32()),
                    "ids_crc32": pa.array(checks, pa.int64()), "doc_tokens": pa.array(totals, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array(pieces, pa.list_(pa.int32()))
                yield pa.record_batch(columns)
    return run


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths that share a sequence) with how many sequences use each.

    The work depends on ``size``, not on the number of documents.
    """
    patterns: Counter[tuple[int, ...]] = Counter()
    open_packs: list[tuple[int, tuple[int, ...]]] = []  # (filled, pattern), least filled first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                _, pattern = heapq.heappop(open_packs)
                packs = patterns.pop(pattern)
                used = min(packs, left)
                if packs > used:
                    patterns[pattern] = packs - used
                    heapq.heappush(open_packs, (sum(pattern), pattern))
            else:
                pattern, used = (), left
            left -= used
            longer = (*pattern, length)
            if not patterns[longer]:
                heapq.heappush(open_packs, (sum(longer), longer))
            patterns[longer] += used
    return sorted(patterns.items())


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in a pattern: length, first and last rank it takes, first sequence, offset."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], taken[length] + packs, sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    return rows


def pack_pieces(space: Workspace, pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``doc_id, start, length``."""
    spark = pieces.sparkSession
    # Rests of one length are dealt to cells small enough to rank in one task each.
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    cells = spark.createDataFrame(
        [(length, -(-n // RANKED_TOGETHER)) for length, n in counts.items()], "length int, n_cells int")
    celled = pieces.join(F.broadcast(cells), "length").withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "start"), F.col("n_cells")).cast("int")).drop("n_cells")
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = celled.groupBy("length", "cell").count().select(
        "length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = celled.withColumn("rank", rank).join(firsts, ["length", "cell"]).withColumn(
        "rank", F.col("rank") + F.col("before"))
    slots = spark.createDataFrame(
        _slots(pack_histogram(counts, size)), "length int, low long, high long, sequence long, offset long")
    ranked, slots = ranked.alias("p"), slots.alias("s")
    fits = (F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return ranked.join(F.broadcast(slots), fits).select(
        *[F.col(f"p.{name}") for name in pieces.columns],
        (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def pack(
    spark: SparkSession, docs: DataFrame, size: int = SEQUENCE, tokenizer_path: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Tokenize ``doc_id, text`` and pack the ids, each text closed by an end-of-document id.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, [ids,]
    sequence_id, offset``. Pieces of a sequence lie side by side from offset 0. NULL and
    empty texts give a piece that holds the end-of-document id alone. Rows that repeat an
    id are packed each. An empty table gives an empty result.
    """
    space = Workspace(spark, "packing")
    schema = PIECES + (", ids array<int>" if with_ids else "")
    pieces = docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_path, size, with_ids), schema)
    return pack_pieces(space, space.save(pieces, "pieces"), size)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece, with a checksum of its ids."""
    packed = pack(spark, table(spark, data_dir, "documents"), with_ids=False)
    return packed.withColumn("length", F.col("length").cast("long"))
