import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, component_id string, shard string"


@pytest.fixture(scope="package")
def words():
    rng = random.Random(7)
    return ["".join(rng.choices("abcdefghijklmnoprstuvwéß", k=rng.randint(2, 9))) for _ in range(3000)]


@pytest.fixture(scope="package")
def odd_rows(words):
    """Made-up documents: NULLs, empty and very long texts, copies, near copies, columns named like results."""
    rng = random.Random(8)
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    texts = [None, "", " \t\n", "a", "a b", "A B", "x" * 50_000, "ha " * 20_000, *prose]
    texts += [prose[3]] * 40 + [prose[4].upper()] * 3
    base = rng.choices(words, k=250)
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(250)] = rng.choice(words)
        texts.append(" ".join(copy))
    return [(i * 3, t, rng.choice(["en", "fr", None]), rng.choice(["a.org", "b.fr", "a.org", None]), None, "x", None)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="package")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(5)


@pytest.fixture(scope="package")
def no_docs(odd_docs):
    return odd_docs.limit(0)
