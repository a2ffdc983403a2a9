"""Remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the words of a text and forgets all but the last few. A chunk ends
where that hash is largest in its neighbourhood, so boundaries depend on the words around
them alone: after an insertion, the chunks that follow are the same again. Single chunks
are short enough to be common phrases, so what is looked up by digest are windows: the
shortest runs of chunks that have enough words together. Windows in a row that repeat at
one distance in one other place are a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgauge.llm.storage import Workspace, table
from tollgauge.llm.words import Words, mix, words_of

GEAR_SHIFT = 16  # bits a word moves the hash on: a 64-bit hash holds four words
REACH = 3  # words on either side that a boundary must exceed, so chunks have four words or more
LEAST_WORDS = 16
_BASE = 0xD1342543DE82EF95  # odd, so that its powers can be divided by modulo 2**64


def chunk_ends(words: Words) -> np.ndarray:
    """For each word, whether a chunk ends after it."""
    gear = np.zeros(len(words.hashes), dtype=np.uint64)
    for back in range(64 // GEAR_SHIFT):
        gear[back:] += words.hashes[: len(gear) - back] << np.uint64(GEAR_SHIFT * back)
    gear = mix(gear)
    ends = np.ones(len(gear), dtype=bool)
    for step in range(1, REACH + 1):
        ends[step:] &= gear[step:] > gear[:-step]
        ends[:-step] &= gear[:-step] >= gear[step:]
    last = words.rows[1:][np.diff(words.rows) > 0] - 1
    ends[last] = True
    return ends


def _windows(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of the shortest runs of chunks with enough words, from each chunk on and up to each."""
    lasts = np.flatnonzero(chunk_ends(words))
    firsts = np.append(0, lasts + 1)[: len(lasts)]
    chunks = np.arange(len(lasts))
    # A passage need not end where a window from one of its chunks does, so windows up to each chunk count too.
    begin = np.append(chunks, np.searchsorted(firsts, lasts + 1 - least_words, side="right") - 1)
    end = np.append(np.searchsorted(lasts, firsts + least_words - 1), chunks)
    inside = (begin >= 0) & (end < len(lasts))
    begin, end = np.divmod(np.unique(begin[inside] * len(lasts) + end[inside]), max(len(lasts), 1))
    owners = words.owners()
    same = owners[firsts[begin]] == owners[lasts[end]]
    return firsts[begin[same]], lasts[end[same]]


def _digests(words: Words, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Digests of runs of words, which may overlap: differences of one running sum."""
    powers, inverse = (np.cumprod(np.full(len(words.hashes), base, dtype=np.uint64))
                       for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(mix(words.hashes) * powers))
    return mix((sums[lasts + 1] - sums[firsts]) * inverse[firsts] + mix((lasts - firsts).astype(np.uint64)))


def _find_windows(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                firsts, lasts = _windows(words, least_words)
                owners = words.owners()[firsts]
                chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))  # code points before each byte
                before = chars[words.texts[:-1]][owners]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(owners + words.first)),
                    "digest": _digests(words, firsts, lasts).view(np.int64),
                    "word": (firsts - words.rows[:-1][owners]).astype(np.int32),
                    "words": (lasts - firsts + 1).astype(np.int32),
                    "start": (chars[words.starts[firsts]] - before).astype(np.int32),
                    "end": (chars[words.ends[lasts]] - before).astype(np.int32),
                })
    return run


def repeated_passages(spark: SparkSession, docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``doc_id, text`` that occur more than once in the table.

    Returns one row per occurrence: ``doc_id, start, end`` (code points, end exclusive),
    ``words``, ``first_doc_id`` (the document that keeps the passage: the smallest id that has
    it) and ``removed`` (false for the occurrence that is kept). Passages that overlap in a
    document are one row, named after the document that keeps the longest of them. Text is
    removed only as part of a run of ``least_words`` that occurs earlier, and each word of it
    stays in one place. A passage's edges are chunk boundaries, up to about a dozen words
    inside the repeated text. Of passages with 40 words, more than nine in ten are found, and nearly
    all from 50 words on. Shorter ones are often missed, as no window may fit between their chunks. NULL and empty texts have no passages. If all texts differ,
    the result is empty.
    """
    windows = Workspace(spark, "repeats").save(docs.select("doc_id", "text").mapInArrow(
        _find_windows(least_words), "doc_id long, digest long, word int, words int, start int, end int"), "windows")
    place = F.struct("doc_id", "word")
    repeated = windows.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    found = (
        windows.join(repeated, "digest")
        .withColumn("removed", F.col("first") != place)
        .withColumn("until", F.col("word") + F.col("words"))
        .withColumn("other", F.when(F.col("removed"), F.col("first")).otherwise(F.col("last")))
        .withColumn("other", F.struct("other.doc_id", (F.col("other.word") - F.col("word")).alias("distance")))
    )
    # Windows in order of their first words are in order of their last words too. Where a window
    # that is kept overlaps removed ones, only the rest of it stays here.
    own = Window.partitionBy("doc_id").orderBy("word", "until")
    before, after = own.rowsBetween(Window.unboundedPreceding, 0), own.rowsBetween(0, Window.unboundedFollowing)
    cut = lambda *columns: F.when(F.col("removed"), F.struct(*columns))
    rest = lambda column, bounded: F.when(F.col("removed"), F.col(column)).otherwise(bounded).alias(column)
    found = (
        found.withColumn("before", F.max(cut("until", "end")).over(before))
        .withColumn("after", F.min(cut("word", "start")).over(after))
        .select("doc_id", "removed", "other",
                rest("word", F.greatest("word", "before.until")), rest("until", F.least("until", "after.word")),
                rest("start", F.greatest("start", F.col("before.end") + 1)), rest("end", F.least("end", "after.start")))
        .filter("until > word")
    )
    alike = Window.partitionBy("doc_id", "removed").orderBy("word", "until")
    goes_on = (F.lag("until").over(alike) > F.col("word")) | (
        (F.lag("until").over(alike) == F.col("word")) & (F.lag("other").over(alike) == F.col("other")))
    span = [F.min("word").alias("word"), F.max("until").alias("until"), F.min("start").alias("start"), F.max("end").alias("end")]
    return (
        found.withColumn("goes_on", goes_on)
        .withColumn("passage", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(alike))
        .groupBy("doc_id", "removed", "passage", "other").agg(*span)
        .withColumn("shared", F.struct(F.col("until") - F.col("word"), -F.col("other.doc_id")))
        .groupBy("doc_id", "removed", "passage").agg(*span, F.max_by("other.doc_id", "shared").alias("kept_by"))
        .select("doc_id", "start", "end", (F.col("until") - F.col("word")).cast("long").alias("words"),
                F.when(F.col("removed"), F.col("kept_by")).otherwise(F.col("doc_id")).alias("first_doc_id"), "removed")
        .filter(F.col("words") >= least_words)
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with all columns, each repeated passage left in one place only."""
    cuts = repeated_passages(spark, docs, least_words).filter("removed").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = cuts.select(F.col("doc_id").alias("_cut_id"), F.col("cuts").alias("_cuts"))
    ends = F.concat(F.array(F.lit(0)), F.col("_cuts.end"))
    starts = F.concat(F.col("_cuts.start"), F.array(F.length("text")))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    joined = docs.join(cuts, docs["doc_id"] == cuts["_cut_id"], "left")
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def find_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages that repeat among the documents."""
    return repeated_passages(spark, table(spark, data_dir, "documents"))
