"""Importance resampling against a plain computation."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tollgauge.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [w.encode() for w in words] + [" ".join(pair).encode() for pair in zip(words, words[1:])]


def plain_ranks(docs, targets):
    """Rows as the job returns them, by doc_id."""
    corpus, target = (Counter(zlib.crc32(f) % 10_000 for text in texts for f in plain_features(text)[1])
                      for texts in ([text for _, text in docs], targets))
    s, t, rows, long_enough = corpus.total(), target.total(), {}, []
    for doc_id, text in docs:
        words, found = plain_features(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
                 for b in (zlib.crc32(f) % 10_000 for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(found), weight, score, None]
        if len(words) >= 20:
            long_enough.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(long_enough)[: 25 * len(long_enough) // 100], start=1):
        rows[doc_id][4] = rank
    return sorted(map(tuple, rows.values()))


def test_crcs_of_runs():
    rng = random.Random(1)
    texts = [None, "", "...", "One", "Ünï-CODE x1  y\tz", "a" * 3000 + " b", "é" * 70_000,
             " ".join(rng.choices(["ab", "c", "Dé", "f" * 260], k=500))]
    (words, owners, crcs), = resampling.features(pa.array(texts), longest=3)
    for row, text in enumerate(texts):
        found, runs = plain_features(text)
        runs += [" ".join(run).encode() for run in zip(found, found[1:], found[2:])]
        assert words[row] == len(found)
        assert sorted(crcs[owners == row].tolist()) == sorted(map(zlib.crc32, runs))


def test_slices_cover_all_rows(monkeypatch):
    monkeypatch.setattr(resampling, "SLICE_WORDS", 5)
    texts = ["a b", "c", "", "d e f g h i", None, "j"]
    assert np.concatenate([words for words, _, _ in resampling.features(pa.array(texts))]).tolist() == [2, 1, 0, 6, 0, 1]


def test_ranks_of_odd_documents(spark, odd_docs, odd_rows, no_docs):
    target = spark.createDataFrame([(odd_rows[20][1],), (None,)], "text string")
    docs = [(doc_id, text) for doc_id, text, *_ in odd_rows]
    got = resampling.rank_documents(spark, odd_docs, target).collect()
    assert sorted(map(tuple, got)) == plain_ranks(docs, [odd_rows[20][1]])
    drawn = resampling.resample(spark, odd_docs, target)
    assert drawn.columns == odd_docs.columns and drawn.count() == sum(r.rank is not None for r in got)
    assert resampling.rank_documents(spark, no_docs, target).count() == 0
    assert resampling.rank_documents(spark, odd_docs, target.limit(0)).count() == len(odd_rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ranks_of_stored_documents(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    docs, targets = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    want = plain_ranks([tuple(r) for r in docs.select("doc_id", "text").collect()], [r.text for r in targets.collect()])
    got = sorted(map(tuple, resampling.resample_documents(spark, folder).collect()))
    assert got == want
