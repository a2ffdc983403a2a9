"""Identify the language of texts by fusing several pieces of evidence with Bayes' rule.

- Text: likelihood of its byte trigrams under each language, learnt from the texts that
  declare the language.
- Declared language: how often texts of each language declare it.
- Address: how often the host publishes each language. Hosts with few texts lean on their
  address suffix, and suffixes with few texts on the whole corpus.

All counts are grouped aggregations over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.storage import Workspace, table
from tollgauge.runtime import bounded_broadcast

TRIGRAM_BITS = 14
FULL_EVIDENCE = 100  # trigrams of a text overlap, so they count as this many independent ones at most
LEAST_CHARS = 10_000  # a declared tag is a language if so much text declares it: enough to learn its trigrams
SMOOTHING = 20.0  # texts that the wider prior is worth against a host's own
SURE = 0.5
HOSTS_BROADCAST = 200_000


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hashed trigram at each letter, and letters per text; case and digits say nothing."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    low = data | np.uint8(32)
    letter = ((low >= 97) & (low <= 122)) | (data >= 128)
    low = np.where(letter, np.where(data < 128, low, data), 32).astype(np.uint32)
    codes = ((low[:-2] * 961 + low[1:-1]) * 961 + low[2:]) * np.uint32(2654435761) >> np.uint32(32 - TRIGRAM_BITS)
    owners = np.repeat(np.arange(len(texts)), np.diff(offsets))
    within = letter[1:-1] & (owners[:-2] == owners[2:]) if len(data) > 2 else np.zeros(0, dtype=bool)
    return owners[: len(within)][within], codes[within], np.bincount(owners[letter], minlength=len(texts))


def _pieces(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def _count_trigrams(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << TRIGRAM_BITS), dtype=np.int64)
        known = pa.array(languages, pa.string())
        for batch in batches:
            for piece in _pieces(batch):
                declared = pa.compute.index_in(piece["declared"], known).fill_null(-1).to_numpy(zero_copy_only=False)
                owners, codes, _ = _trigrams(piece["text"])
                which = declared[owners]
                cells = which[which >= 0].astype(np.int64) << TRIGRAM_BITS | codes[which >= 0]
                counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
        yield pa.record_batch({"language": np.arange(len(languages), dtype=np.int32),
                               "counts": pa.array([row.tobytes() for row in counts], pa.binary())})
    return run


def _add_counts(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(counts.as_buffer(), dtype=np.int64) for counts in rows["counts"])
    return pa.table({"language": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()])})


def _score_texts(logs: np.ndarray):
    """Log likelihood of each text per language, as evidence of ``FULL_EVIDENCE`` trigrams at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch):
                owners, codes, letters = _trigrams(piece["text"])
                counts = np.bincount(owners, minlength=piece.num_rows)
                scale = np.minimum(1, FULL_EVIDENCE / np.maximum(counts, 1))
                scores = np.stack([np.bincount(owners, row[codes], piece.num_rows) * scale for row in logs], axis=1)
                yield pa.record_batch({
                    "doc_id": piece["doc_id"], "declared": piece["declared"], "host": piece["host"],
                    "suffix": piece["suffix"], "letters": letters.astype(np.int64),
                    "best": np.where(counts > 0, scores.argmax(axis=1), -1).astype(np.int32),
                    "scores": pa.array(list(scores), pa.list_(pa.float64())),
                })
    return run


def _shares(counts: DataFrame, keys: list[str], wider: DataFrame | None, wider_keys: list[str], n: int) -> DataFrame:
    """Smoothed share of each language per key, as an array ``prior``."""
    own = counts.groupBy(*keys).agg(*[F.sum(F.when(F.col("best") == i, F.col("n")).otherwise(0)).alias(f"c{i}")
                                      for i in range(n)])
    own = own.join(wider.withColumnRenamed("prior", "wide"), wider_keys) if wider_keys else own.crossJoin(
        wider.withColumnRenamed("prior", "wide"))
    total = sum((F.col(f"c{i}") for i in range(n)), F.lit(0))
    prior = F.array(*[(F.col(f"c{i}") + SMOOTHING * F.col("wide")[i]) / (total + SMOOTHING) for i in range(n)])
    return own.select(*keys, prior.alias("prior"))


def identify(spark: SparkSession, docs: DataFrame, declared: str = "lang", address: str = "source") -> DataFrame:
    """The language of each text of ``doc_id, text`` and the columns of declared language and address.

    An address may be a URL, a host or any name of a publisher; its suffix is the last label
    after a dot. Returns ``doc_id, language, confidence, kept``. ``kept`` is false for texts
    without letters (NULL and empty ones too) and where no language has half of the
    probability. Missing declarations and addresses are no evidence. Of a declared tag such as
    ``en-GB``, only the language counts. A language is
    learnt from ``LEAST_CHARS`` of text that declares it, however large the table. If none has
    that much, nothing can be learnt: ``language`` is NULL and nothing is kept.
    """
    space = Workspace(spark, "languages")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(address), F.lit("")), r"^(?:[A-Za-z]+://)?([^/:?#]*)", 1))
    tag = F.regexp_replace(F.lower(F.trim(F.col(declared))), "[-_].*", "")  # regional forms are one language
    named = docs.select("doc_id", "text", tag.alias("declared"), host.alias("host"),
                        F.regexp_extract(host, r"\.([a-z]{2,})$", 1).alias("suffix"))
    tags = named.filter("declared != ''").groupBy("declared").agg(F.sum(F.length("text")).alias("chars"))
    languages = sorted(r.declared for r in tags.filter(F.col("chars") >= LEAST_CHARS).collect())
    n = len(languages)
    if not n:
        return docs.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(False).alias("kept"))

    tasks = 4 * spark.sparkContext.defaultParallelism  # bounds how many tables of counts are added up
    counted = named.coalesce(tasks).mapInArrow(_count_trigrams(languages), "language int, counts binary")
    counts = np.zeros((n, 1 << TRIGRAM_BITS))
    for row in counted.groupBy("language").applyInArrow(_add_counts, "language int, counts binary").collect():
        counts[row.language] = np.frombuffer(row.counts, dtype=np.int64)
    logs = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))
    scored = space.save(named.mapInArrow(
        _score_texts(logs),
        "doc_id long, declared string, host string, suffix string, letters long, best int, scores array<double>",
    ), "scored")

    found = scored.filter("best >= 0").groupBy("host", "suffix", "declared", "best").agg(F.count("*").alias("n"))
    found = space.save(found, "found")
    even = spark.range(1).select(F.array(*[F.lit(1.0 / n)] * n).alias("prior"))
    corpus = _shares(found, [], even, [], n)
    suffixes = _shares(found, ["suffix"], corpus, [], n)
    hosts = _shares(found, ["host", "suffix"], suffixes, ["suffix"], n).drop("suffix")
    # Share of each language's texts that declare what this text declares.
    declares = np.ones((n, n))
    for row in found.filter(F.col("declared").isin(languages)).groupBy("declared", "best").agg(F.sum("n").alias("n")).collect():
        declares[languages.index(row.declared), row.best] += row.n
    declares = np.log(declares / declares.sum(axis=0))
    says = spark.createDataFrame([(tag, declares[i].tolist()) for i, tag in enumerate(languages)],
                                 "declared string, says array<double>")

    prior = F.coalesce("prior", F.array(*[F.lit(1.0 / n)] * n))
    logs_of = F.zip_with(F.col("scores"), prior, lambda score, share: score + F.log(share))
    logs_of = F.when(F.col("says").isNull(), logs_of).otherwise(F.zip_with(logs_of, F.col("says"), lambda a, b: a + b))
    fused = (
        scored.join(bounded_broadcast(hosts, HOSTS_BROADCAST), "host", "left").join(F.broadcast(says), "declared", "left")
        .withColumn("logs", logs_of).withColumn("most", F.array_max("logs"))
    )
    confidence = 1 / F.aggregate("logs", F.lit(0.0), lambda total, log: total + F.exp(log - F.col("most")))
    names = F.array(*[F.lit(tag) for tag in languages])
    return fused.select(
        "doc_id", F.element_at(names, F.array_position("logs", F.col("most")).cast("int")).alias("language"),
        confidence.alias("confidence"), ((F.col("letters") > 0) & (confidence >= SURE)).alias("kept"))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    return identify(spark, table(spark, data_dir, "documents"))


def keep_identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents whose language could be told, with all their columns."""
    kept = identify(spark, docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
