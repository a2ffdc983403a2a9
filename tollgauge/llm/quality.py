"""Score text quality with random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random index vector; a word's own vector is the
sum of the index vectors around it, over all documents. Each word also has a form (letter
case, marks at its end, length, whether it repeats the word before), which is treated as a
second word at the same place. A document is the mean of its words' vectors and the mean
of its forms' vectors. A two-layer network turns these into a score, whose temperature is
set on labelled rows that the network did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.storage import table
from tollgauge.llm.words import Words, mix, words_of
from tollgauge.runtime import bounded_broadcast

WORD_BITS = 13
SIZE = 32
WINDOW = 2
PARTS = 16
TRAINING_ROWS = 40_000
HIDDEN = 48
EPOCHS = 60


def _entries(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row of the vector table for each word and for each word's form; the halves do not overlap."""
    data, starts, ends = words.data, words.starts, words.ends
    upper = np.append(0, np.cumsum((data >= 65) & (data <= 90)))
    marks = np.append(0, np.cumsum((data < 128) & ~(((data | 32) >= 97) & ((data | 32) <= 122))))
    same = np.zeros(len(starts), dtype=np.uint64)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    form = np.minimum(ends - starts, 15) + 16 * np.minimum(upper[ends] - upper[starts], 3) + 64 * np.minimum(
        marks[ends] - marks[starts], 4)
    final = np.where((data[ends - 1] | 32) >= 97, 0, data[ends - 1])
    hashed = mix(form.astype(np.uint64) * np.uint64(512) + final.astype(np.uint64) * np.uint64(2) + same)
    half = np.uint64(65 - WORD_BITS)
    return (words.hashes >> half).astype(np.int64), (hashed >> half).astype(np.int64) + (1 << (WORD_BITS - 1))


def _index_places(entries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two non-zero places of each entry's index vector, with their signs."""
    bits = mix(entries.astype(np.uint64) + np.uint64(99))
    return [((bits >> np.uint64(k)) % np.uint64(SIZE), 1.0 - 2.0 * ((bits >> np.uint64(k + 20)) & np.uint64(1)))
            for k in (0, 30)]


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = np.zeros((1 << WORD_BITS) * SIZE)
    for batch in batches:
        for words in words_of(batch["text"]):
            owners = words.owners()
            for entries in _entries(words):
                places = _index_places(entries)
                for step in range(WINDOW + 1):
                    a, b = slice(0, len(entries) - step), slice(step, None)
                    near = np.flatnonzero(owners[a] == owners[b])
                    for here, there in ((a, b), (b, a))[: 2 if step else 1]:
                        for place, sign in places:
                            cells = entries[here][near] * SIZE + place[there][near].astype(np.int64)
                            vectors += np.bincount(cells, sign[there][near], len(vectors))
    parts = np.split(vectors, PARTS)
    yield pa.record_batch({"part": np.arange(PARTS, dtype=np.int32), "sums": pa.array([p.tobytes() for p in parts])})


def _add_parts(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(sums.as_buffer()) for sums in rows["sums"])
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([total.tobytes()])})


def word_vectors(spark: SparkSession, docs: DataFrame) -> np.ndarray:
    """Unit context vectors over all documents, one row per hashed word or form."""
    tasks = 4 * spark.sparkContext.defaultParallelism  # bounds how many tables of sums are added up
    sums = docs.select("text").coalesce(tasks).mapInArrow(_count_contexts, "part int, sums binary")
    parts = {r.part: np.frombuffer(r.sums) for r in
             sums.groupBy("part").applyInArrow(_add_parts, "part int, sums binary").collect()}
    empty = np.zeros((1 << WORD_BITS) * SIZE // PARTS)
    vectors = np.concatenate([parts.get(i, empty) for i in range(PARTS)]).reshape(-1, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean form vector of each text; zeros for texts without words."""
    pooled = []
    for words in words_of(texts):
        counts = np.diff(words.rows)
        means = np.zeros((len(counts), 2 * SIZE), dtype=np.float32)
        filled = np.flatnonzero(counts)
        if len(filled):
            for i, entries in enumerate(_entries(words)):
                sums = np.add.reduceat(vectors[entries], words.rows[:-1][filled])
                means[filled, i * SIZE : (i + 1) * SIZE] = sums / counts[filled, None]
        pooled.append(means)
    return np.concatenate(pooled) if pooled else np.zeros((0, 2 * SIZE), dtype=np.float32)


@dataclass
class Network:
    """A two-layer network on standardised inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((inputs - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -50, 50)))


def fit(inputs: np.ndarray, labels: np.ndarray, seed: int = 5) -> Network:
    """Train by Adam on four fifths of the rows; the last fifth sets the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    network = Network(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, [
        rng.standard_normal((inputs.shape[1], HIDDEN)) / np.sqrt(inputs.shape[1]), np.zeros(HIDDEN),
        rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    scaled, step = (inputs - network.mean) / network.scale, 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 256)):
            w1, b1, w2, b2 = network.weights
            hidden = np.tanh(scaled[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -50, 50))) - labels[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden**2)
            slopes = [scaled[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            step += 1
            for w, slope, (first, second) in zip(network.weights, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                w -= 0.003 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = network.logits(inputs[held])
        loss = lambda t: np.logaddexp(0, np.where(labels[held] == 1, -logits, logits) / t).mean()
        network.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return network


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``doc_id, text`` by labelled examples ``doc_id, quality``.

    The network learns from at most ``TRAINING_ROWS`` labelled rows, those with the smallest
    hashed ids. Word vectors come from all documents. Returns ``doc_id, score``: the
    probability of label 1. NULL and empty texts share the score of a text without words.
    Labels other than 0 and 1 are ignored; if one of the two is missing, every score is the
    share of label 1, or 0.5 without any label.
    """
    texts = docs.select("doc_id", "text")
    vectors = spark.sparkContext.broadcast(word_vectors(spark, texts))
    chosen = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pool(batch["text"], vectors.value)
            yield pa.record_batch({"quality": batch["quality"], "inputs": pa.array([row.tobytes() for row in pooled], pa.binary())})

    rows = texts.join(bounded_broadcast(chosen, TRAINING_ROWS), "doc_id").select("text", "quality").mapInArrow(
        features, "quality int, inputs binary").toArrow()
    known = rows["quality"].to_numpy()
    if len(np.unique(known)) < 2:
        return docs.select("doc_id", F.lit(float(known.mean()) if len(known) else 0.5).alias("score"))
    inputs = np.frombuffer(b"".join(rows["inputs"].to_pylist()), dtype=np.float32).reshape(len(known), -1)
    order = np.lexsort(inputs.T)  # whatever order the rows came in, the same network results
    network = fit(inputs[order].astype(np.float64), known[order])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": network.scores(pool(batch["text"], vectors.value))})
    return texts.mapInArrow(score, "doc_id long, score double")


ACCEPTED = 0.3


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(
        spark, table(spark, data_dir, "documents"), table(spark, data_dir, "labels").filter(~held_out))
    accepted = (F.col("score") >= ACCEPTED).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", accepted.alias("predicted"))
