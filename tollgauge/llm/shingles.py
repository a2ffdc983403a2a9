"""Sets of word n-grams as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tollgauge.llm.words import Words, mix, words_of

_TURN = np.uint64(0xD6E8FEB86659FD93)


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``n`` words; a shorter row has one run of all its words."""
    owners = words.owners()
    total = np.zeros(len(owners), dtype=np.uint64)
    left = words.rows[1:][owners] - np.arange(len(owners))  # words from here to the end of the row
    for i in range(n):
        here = np.flatnonzero(left > i)
        total[here] = mix(total[here] * _TURN + words.hashes[here + i])
    short = np.diff(words.rows) < n
    whole = np.zeros(len(owners), dtype=bool)
    whole[words.rows[:-1][short & (np.diff(words.rows) > 0)]] = True
    keep = (left >= n) | whole
    return owners[keep], total[keep]


def shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the rows: first row, where each row's set starts (and the end), and the sets in order of hash."""
    for words in words_of(texts):
        owners, values = runs(words, n)
        order = np.lexsort((values, owners))
        owners, values = owners[order], values[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        owners, values = owners[new], values[new]
        yield words.first, np.searchsorted(owners, np.arange(len(words.rows))), values
