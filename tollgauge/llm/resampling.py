"""Draw the documents most like a target text, by importance resampling.

A document's features are its runs of one or two words, each in the bucket of its CRC-32. How
much more common a bucket is in the target than in the corpus is its gain, and the mean gain of
a document's features is its weight. Gumbel noise on top turns the highest scores into a draw
without replacement.

Each text is scanned once, for the running CRC at the end of every word. CRCs are linear over
GF(2), so the CRC of a run of words follows from the two prefixes around it: the shorter one,
shifted by the length of the run, cancels out.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgauge.llm.storage import Workspace, table

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
SLICE_WORDS = 1 << 19

# Words are made of ASCII letters (A-Z folded), digits and all other characters' bytes; the rest parts them.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb" [^ ]+")
POLYNOMIAL = 0xEDB88320  # of CRC-32, lowest power first
FARTHEST = 255  # bytes that one look-up shifts by


def _shift_tables() -> np.ndarray:
    """For 0 to ``FARTHEST`` zero bytes, what each value of each of a CRC's four bytes turns into."""
    byte = np.arange(256, dtype=np.uint32)
    after = byte
    for _ in range(8):
        after = np.where(after & 1, after >> 1 ^ np.uint32(POLYNOMIAL), after >> 1)
    tables = [np.stack([byte << np.uint32(8 * place) for place in range(4)])]
    for _ in range(FARTHEST):
        tables.append(after[tables[-1] & 255] ^ tables[-1] >> 8)
    return np.stack(tables)


SHIFTS = _shift_tables().ravel()
SPACE = np.uint32(zlib.crc32(b" "))


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part of a CRC that bytes before it leave, after ``lengths`` more bytes."""
    crcs, going, left = crcs.copy(), slice(None), lengths
    while len(left):
        crc, at = crcs[going], np.minimum(left, FARTHEST) << 10
        crcs[going] = (SHIFTS[at + (crc & 255)] ^ SHIFTS[at + 256 + (crc >> 8 & 255)]
                       ^ SHIFTS[at + 512 + (crc >> 16 & 255)] ^ SHIFTS[at + 768 + (crc >> 24)])
        more = left > FARTHEST
        going, left = np.arange(len(crcs))[going][more], left[more] - FARTHEST
    return crcs


def _scan(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Running CRC and number of bytes up to the end of each word, with a space before every word."""
    words = WORD.findall(b" " + text.translate(FOLD))
    crcs = accumulate(words, lambda crc, word: zlib.crc32(word, crc), initial=0)
    ends = accumulate(map(len, words), initial=0)
    return (np.fromiter(crcs, dtype=np.uint32, count=len(words) + 1),
            np.fromiter(ends, dtype=np.int64, count=len(words) + 1))


def features(texts: pa.Array, longest: int = LONGEST_RUN) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the rows: words of each row, and the row and CRC-32 of each feature."""
    scans, words = [], 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        scans.append(_scan(text.as_py() or b""))
        words += len(scans[-1][0])
        if words < SLICE_WORDS and i + 1 < len(texts):
            continue
        crcs, ends = (np.concatenate(part) for part in zip(*scans))
        sizes = np.array([len(scan[0]) for scan in scans])
        rows = np.repeat(np.arange(len(sizes)), sizes)
        starts = shift(crcs, np.ones(len(crcs), dtype=np.int64)) ^ SPACE  # past the space before the next word
        owners, runs = [], []
        for n in range(1, longest + 1):
            at = np.flatnonzero(rows[n:] == rows[:-n])
            runs.append(crcs[at + n] ^ shift(starts[at], ends[at + n] - ends[at] - 1))
            owners.append(rows[at])
        yield sizes - 1, np.concatenate(owners), np.concatenate(runs)
        scans, words = [], 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for _, _, crcs in features(batch["text"]):
            counts += np.bincount(crcs % BUCKETS, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": used.astype(np.int32), "n": counts[used]})


def bucket_counts(texts: DataFrame) -> list[int]:
    """How many features of all texts fall into each bucket."""
    counts = [0] * BUCKETS
    found = texts.select(F.col("text").cast("string")).mapInArrow(_count, "bucket int, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Logarithm of how much more common each bucket is in the target, in thousandths, rounded down."""
    all_corpus, all_target = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((float(t + 1) * all_corpus) / (float(s + 1) * all_target)))
        for s, t in zip(corpus, target)
    ])


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for words, owners, crcs in features(batch["text"]):
                n = np.bincount(owners, minlength=len(words))
                total = np.bincount(owners, gains[crcs % BUCKETS], len(words)).astype(np.int64)
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, len(words)), "n_words": words,
                                       "n_features": n, "weight": total // np.maximum(n, 1)})
                first += len(words)
    return run


def rank_documents(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED
) -> DataFrame:
    """Score ``doc_id, text`` against the texts of ``target`` and draw ``percent`` of the documents.

    Returns ``doc_id, n_features, weight, score, rank`` for every row. ``rank`` counts the drawn
    documents from the highest score on (ties to the smaller id) and is NULL for the others.
    Documents with fewer than ``LEAST_WORDS`` words are scored but neither drawn nor counted.
    NULL and empty texts have no features and a weight of 0. Rows that repeat an id get the same
    noise and are drawn each for themselves. An empty table gives an empty result; an empty
    target favours what is rare in the corpus.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even))))
    scored = Workspace(spark, "resampling").save(scored, "scored")

    # Scores are whole numbers within some ten thousands of 0, so counts per score are a small table.
    counts = scored.filter(F.col("n_words") >= LEAST_WORDS).groupBy("score").count()
    drawn = scored.filter(F.col("n_words") >= LEAST_WORDS).count() * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("before")).filter(
        F.col("before") < drawn)
    placed = scored.join(F.broadcast(places), "score", "left").withColumn(
        "before", F.when(F.col("n_words") >= LEAST_WORDS, F.col("before")))
    alike = Window.partitionBy("score").orderBy("doc_id")
    ranks = placed.filter("before IS NOT NULL").withColumn("rank", F.col("before") + F.row_number().over(alike))
    ranks = ranks.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = placed.filter("before IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return ranks.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The drawn documents with all their columns."""
    drawn = rank_documents(spark, docs, target, percent, seed).filter("rank IS NOT NULL").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by their likeness to the benchmark texts, and draw a quarter of them."""
    return rank_documents(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
