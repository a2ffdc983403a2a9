"""Language, quality, mixing, packing, and the pipeline that joins them."""

import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tollgauge.llm import languages, mixing, packing, quality
from tollgauge.llm.tokens import word_tokens
from tollgauge.llm.words import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_match_the_pattern(odd_rows):
    texts = [text for _, text, *_ in odd_rows] + ["é\x1cB b\vÉ", "tail "]
    seen, row = {}, 0
    for words in words_of(pa.array(["skipped", *texts]).slice(1)):
        for low, high in zip(words.rows, words.rows[1:]):
            found = [bytes(words.data[s:e]).decode() for s, e in zip(words.starts[low:high], words.ends[low:high])]
            assert found == WORD.findall(texts[row] or "")
            for word, code in zip(found, words.hashes[low:high]):
                word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
                assert seen.setdefault(word, code) == code
            row += 1
    assert row == len(texts) and len(set(seen.values())) == len(seen)


def test_language_from_text_declaration_and_host(spark, odd_docs, no_docs):
    rng = random.Random(1)
    vocabulary = {"en": ["the", "where", "thing", "with"], "fr": ["être", "voilà", "quoi", "leur"]}
    rows = [(i, " ".join(rng.choices(vocabulary[tag], k=30)), tag, f"https://{tag}.example.{tag}/x")
            for i, tag in enumerate(["en", "fr"] * 100)]
    # A wrong declaration yields to a long text; texts without evidence of their own follow the host.
    rows += [(900, "the where thing with " * 9, "fr", None), (901, "zz zz", None, "http://fr.example.fr"),
             (902, None, None, None), (903, "12 !", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in languages.identify(spark, docs).collect()}
    assert all(got[i].language == tag and got[i].kept for i, _, tag, _ in rows[:200])
    assert (got[900].language, got[901].language) == ("en", "fr")
    assert not got[902].kept and not got[903].kept
    assert languages.identify(spark, odd_docs).count() == odd_docs.count()
    assert languages.keep_identified(spark, no_docs).count() == 0


def test_regional_tags_are_one_language(spark):
    rng = random.Random(5)
    vocabulary = {"en": ["the", "where", "thing", "with"], "fr": ["être", "voilà", "quoi", "leur"]}
    rows = [(i, " ".join(rng.choices(vocabulary[tag], k=30)), tag + rng.choice(["", "-US", "_gb", "-AU"]), None)
            for i, tag in enumerate(["en", "fr"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = languages.identify(spark, docs).collect()
    assert {(r.doc_id, r.language, r.kept) for r in got} == {(i, tag[:2], True) for i, _, tag, _ in rows}


def test_rare_languages_are_learnt_in_large_tables(spark):
    rng = random.Random(3)
    rare = [(i, " ".join(rng.choices(["egun", "etxea", "zuhaitz", "kaixo"], k=400)), "eu", None) for i in range(8)]
    docs = spark.range(100, 90_100).selectExpr("id AS doc_id", "'the where thing with' AS text", "'en' AS lang", "'a' AS source")
    docs = docs.unionByName(spark.createDataFrame(rare, "doc_id long, text string, lang string, source string"))
    got = languages.identify(spark, docs).filter("doc_id < 101").collect()
    assert {r.doc_id: (r.language, r.kept) for r in got} == {i: ("eu", True) for i in range(8)} | {100: ("en", True)}


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = quality.score_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").filter("held_out").select("quality", "predicted", "score").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) >= 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_without_both_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(9, 1), (12, None), (15, 7)], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(spark, odd_docs, labels).collect()} == {1.0}
    assert {r.score for r in quality.score_quality(spark, odd_docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(spark, no_docs, labels).count() == 0


def test_mix_reaches_its_targets(spark, odd_docs, odd_rows, no_docs):
    draws, shares = mixing.mix(spark, odd_docs, shards=5)
    assert [s.source for s in shares] == ["a.org", "b.fr", None]
    assert sum(s.target for s in shares) == pytest.approx(sum(s.words for s in shares))
    texts = {i: text for i, text, *_ in odd_rows}
    sizes = {i: len(WORD.findall(text or "")) for i, text in texts.items()}
    taken, per_share = Counter(), Counter()
    for r in draws.select("doc.doc_id", "share", "words", "shard").collect():
        taken[r.doc_id] += r.words
        per_share[r.share] += r.words
        assert 0 <= r.shard < 5
    assert all(taken[i] <= 3 * sizes[i] for i in sizes)
    assert all(abs(per_share[i] - s.target) <= 1 for i, s in enumerate(shares))
    mixed = mixing.mixed_documents(spark, odd_docs)
    assert mixed.columns == odd_docs.columns
    # Whole texts only, so each source is off by half of one document at most.
    drawn, sources = Counter(), {i: source for i, _, _, source, *_ in odd_rows}
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        drawn[r.source] += sizes[r.doc_id]
    assert all(abs(drawn[s.source] - s.target) <= 1 + max(sizes[i] for i in sizes if sources[i] == s.source) / 2 for s in shares)
    assert mixing.mixed_documents(spark, no_docs).count() == 0


def test_only_dealt_blocks_are_drawn(spark, odd_docs, monkeypatch):
    deal = mixing.split_quotas
    monkeypatch.setattr(mixing, "split_quotas", lambda *args: deal(*args) * 0)
    assert mixing.mix(spark, odd_docs, shards=5)[0].count() == 0


def test_targets_share_what_small_sources_cannot_give():
    shares = [mixing.Share("a", 1000, 9), mixing.Share("b", 10, 9), mixing.Share("c", 0, 1)]
    mixing.set_targets(shares, [1, 2, 3])
    assert [s.target for s in shares] == [980, 30, 0]


def test_quotas_are_dealt_exactly():
    dealt = mixing.split_quotas(np.array([1000, 0, 37, 5]), 7, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == [1000, 0, 37, 5] and np.ptp(dealt.sum(axis=1)) <= 3


def test_histogram_packs_every_length():
    rng = random.Random(3)
    for size in (7, 64, 2048):
        lengths = {rng.randint(1, size): rng.randint(1, 5000) for _ in range(200)}
        packed = Counter()
        for pattern, count in packing.pack_histogram(lengths, size):
            assert sum(pattern) <= size and count > 0
            for length in pattern:
                packed[length] += count
        assert packed == lengths


def test_token_ids_equal_the_tokenizers():
    texts = ["The the THE don'T", None, "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "", "É\u00a0x e\u0301 ΑΣ\t12"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ((first, at, ids),) = word_tokens(path).encode(pa.array(texts))
    assert first == 0
    for row, text in enumerate(texts):
        assert ids[at[row] : at[row + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_keeps_every_token(spark, odd_docs, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 10)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(spark, odd_docs, size=512).collect()
    texts, documents, sequences = {i: t for i, t, *_ in odd_rows}, defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) == r.ids_crc32
    for i, text in texts.items():
        pieces = sorted(documents[i], key=lambda r: r.start)
        assert [x for p in pieces for x in p.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack(spark, no_docs).count() == 0


def test_pipeline_stages_return_documents(spark, odd_docs):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == odd_docs.columns, name
        docs = spark.createDataFrame(result.collect(), odd_docs.schema)
        assert 0 < docs.count() <= odd_docs.count() * 3
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select(F.sum("length")).first()[0] > 0
