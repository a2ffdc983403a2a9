"""Exact copies, similar documents, repeated passages and close vectors against brute force."""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np

from tollgauge.llm import embedding_dedup, exact_dedup, ngram_join, repeats
from tollgauge.llm.components import components
from tollgauge.llm.storage import Workspace

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Groups(dict):
    def root(self, a):
        self.setdefault(a, a)
        while self[a] != a:
            a = self[a]
        return a

    def link(self, a, b):
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = min(a, b)


def test_exact_groups(spark, odd_docs, odd_rows):
    digests = odd_docs.select("doc_id", exact_dedup.text_digest(odd_docs["text"]).alias("text_sha256"))
    got = {r.doc_id: r for r in exact_dedup.exact_groups(digests).collect()}
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[hashlib.sha256((text or "").translate(FOLD).encode()).hexdigest()].append(doc_id)
    assert len(got) == len(odd_rows)
    for digest, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (
                max(ids), len(ids), i == max(ids), digest)


def test_frequent_texts_take_the_broadcast_path(spark):
    rows = [(i, "même" if i % 3 else str(i)) for i in range(900)]
    digests = spark.createDataFrame(rows, "doc_id long, text_sha256 string")
    got = exact_dedup.exact_groups(digests, max_heavy=5).filter("text_sha256 = 'même'").collect()
    assert len(got) == 600 and {(r.keep_id, r.group_size) for r in got} == {(899, 600)}


def test_copies_leave_with_their_columns(spark, odd_docs, no_docs):
    kept = exact_dedup.drop_copies(spark, odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [(r.text or "").translate(FOLD) for r in kept.collect()]
    assert len(texts) == len(set(texts))
    assert exact_dedup.drop_copies(spark, no_docs).count() == 0


def brute_similar(rows, n, percent):
    sets, groups, links = {}, Groups(), Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)] or ([tuple(words)] if words else [])
        sets[doc_id] = frozenset(runs)
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                groups.link(a, b)
                links.update((a, b))
    return {i: (len(sets[i]), groups.root(i), links[i]) for i in sets}


def test_similar_documents(spark, odd_docs, odd_rows, no_docs, monkeypatch):
    for n, percent, common, block in ((3, 90, 24, 1024), (5, 80, 4, 16), (5, 80, 1000, 1024)):
        monkeypatch.setattr(ngram_join, "COMMON", common)
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        got = ngram_join.similar_documents(spark, odd_docs, n, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == brute_similar(odd_rows, n, percent)
    assert ngram_join.similar_documents(spark, no_docs).count() == 0


def test_few_counters_leave_families_small(spark, monkeypatch):
    rng = random.Random(21)
    phrases = [" ".join(f"p{i}w{j}" for j in range(9)) for i in range(60)]
    rows = []
    for i in range(400):  # unrelated but for some common phrases
        own = [" ".join(f"d{i}w{rng.randrange(10**6)}" for _ in range(6)) for _ in range(12)]
        rows.append((i, " ".join(x for pair in zip(own, rng.sample(phrases, 12)) for x in pair)))
    rows += [(1000 + i, f"{text} more") for i, text in rows[:50]]
    families = []
    find = ngram_join._families

    def watched(space, shared, name):
        family = find(space, shared, name)
        families.append(max((r["count"] for r in family.groupBy("component").count().collect()), default=0))
        return family

    monkeypatch.setattr(ngram_join, "_families", watched)
    monkeypatch.setattr(ngram_join, "COUNTER_BITS", 6)
    monkeypatch.setattr(ngram_join, "COMMON", 8)
    monkeypatch.setattr(ngram_join, "BLOCK", 64)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_join.similar_documents(spark, docs).collect()}
    assert got == brute_similar(rows, 5, 80)
    assert families[0] > 300 and families[-1] < 30


def test_components_of_chains_hubs_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(50, 90)] + [(3, i) for i in range(200, 400)] + [(7, 7)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(150)]
    groups = Groups()
    for a, b in links:
        if a != b:
            groups.link(a, b)
    found = components(Workspace(spark, "test"), spark.createDataFrame(links, "u long, v long")).collect()
    assert {r.node: r.component for r in found} == {a: groups.root(a) for a in list(groups)}


def test_repeated_passages(spark, words, no_docs):
    rng = random.Random(4)
    passage = " ".join(rng.choices(words, k=60))
    rows = []
    for i in range(200):
        text = " ".join(rng.choices(words, k=rng.randint(20, 300)))
        rows.append((i, f"{text} {passage} é{i} end" if i % 10 == 0 else text))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    found = repeats.repeated_passages(spark, docs).collect()
    assert {r.doc_id for r in found} == set(range(0, 200, 10))
    texts = dict(rows)
    for r in found:
        assert texts[r.doc_id][r.start : r.end] in passage
        assert r.first_doc_id < r.doc_id if r.removed else r.first_doc_id == r.doc_id
    cleaned = {r.doc_id: r.text for r in repeats.remove_repeats(spark, docs).collect()}
    assert len(cleaned) == 202 and cleaned[900] is None and cleaned[0] == texts[0]
    for r in found:
        if r.removed:
            assert cleaned[r.doc_id] == texts[r.doc_id][: r.start] + texts[r.doc_id][r.end :]
    assert repeats.repeated_passages(spark, no_docs).count() == 0


def test_short_phrases_neither_split_nor_make_passages(spark, words):
    rng = random.Random(5)
    some = lambda k: rng.choices(words, k=k)
    passage, phrases = some(80), [some(12) for _ in range(12)]
    rows = [(i, some(40) + passage[5 * i : 5 * i + 14] + some(40)) for i in range(13)]  # parts too short to count
    rows += [(20 + i, some(30) + passage + some(30)) for i in range(3)]
    rows += [(40 + i, some(30) + phrase + some(30)) for i, phrase in enumerate(phrases)]
    rows += [(60, some(30) + sum(phrases, []) + some(30))]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id long, text string")
    found = repeats.repeated_passages(spark, docs).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.removed) for r in found) == [(20, 20, False), (21, 20, True), (22, 20, True)]
    assert all(r.words > 50 for r in found)


def test_removed_words_stay_in_one_place(spark, odd_docs, odd_rows):
    texts = {doc_id: text for doc_id, text, *_ in odd_rows}
    cleaned = {r.doc_id: r.text for r in repeats.remove_repeats(spark, odd_docs).collect()}
    found = repeats.repeated_passages(spark, odd_docs).collect()
    assert sum(r.removed for r in found) > 100
    assert all(len(texts[r.doc_id][r.start : r.end].split()) == r.words >= repeats.LEAST_WORDS for r in found)
    words = lambda frame: {word for text in frame.values() for word in (text or "").translate(FOLD).split()}
    assert words(cleaned) == words(texts)
    assert sum(len(t or "") for t in cleaned.values()) < 0.6 * sum(len(t or "") for t in texts.values())


def test_close_vectors(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((20, 24))
    vectors = [list(map(float, centres[i % 20] + 0.12 * rng.standard_normal(24))) for i in range(500)]
    vectors += [vectors[0]] * 30 + [[2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], [1.0, 2.1]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark, frame).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close, groups = units @ units.T >= 0.9, Groups()
    for a, b in np.argwhere(close).tolist():
        groups.link(a, b)
    links = close.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert all(got[i].component_id == groups.root(i) for i in range(len(vectors)))
    alone = range(len(vectors), len(vectors) + 6)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in alone)
    assert got[len(vectors) + 6].n_links == 1


def test_rows_delivered_twice_stay_once(spark, odd_docs):
    twice = odd_docs.unionByName(odd_docs)
    for drop in (exact_dedup.drop_copies, ngram_join.drop_near_copies):
        once = sorted((r.doc_id for r in drop(spark, odd_docs).collect()))
        assert sorted((r.doc_id for r in drop(spark, twice).collect())) == once
    links = lambda docs: sorted(map(tuple, ngram_join.similar_documents(spark, docs, n=3, percent=90).collect()))
    assert links(twice) == links(odd_docs)


def test_passages_of_forty_words_are_found(spark, words):
    rng = random.Random(12)
    text = lambda n: rng.choices(words, k=n)
    rows, passages = [], []
    for i in range(100):  # each passage in two documents, at different places
        passage = text(40)
        passages.append(set(passage))
        rows += [(2 * i, " ".join(text(60) + passage + text(30))), (2 * i + 1, " ".join(text(25) + passage + text(80)))]
    found = repeats.repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    for r in found:  # nothing but the planted passages
        assert set(texts[r.doc_id][r.start : r.end].split()) <= passages[r.doc_id // 2]
    assert len({r.doc_id for r in found if r.removed}) >= 90
