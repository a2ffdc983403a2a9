"""Token ids of whole texts, computed once per distinct word.

The tokenizer never joins characters across white space, so a text's ids are those of
its words in a row. Each Python worker keeps the ids of words it has seen. Names of special
tokens in a text get those tokens' ids, as the tokenizer does by default.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tollgauge.llm.words import Words, words_of

DEFAULT_FILE = "word_bpe_49k.json"
SLOT_BITS = 20
KNOWN_IDS = 8_000_000
LEARNT_TOGETHER = 2_000  # new words: the tokenizer returns about a kilobyte for each


class WordTokens:
    """A tokenizer with the ids of the words it has seen.

    ``known`` holds every word's hash in order. In front of it, each hash has one slot for
    the word last looked up there, which serves most words of a text. All words are
    forgotten once their ids exceed ``KNOWN_IDS``, which bounds the memory.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.full(1, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.places = np.zeros((1, 2), dtype=np.int32)  # where a word's ids start, and how many
        self.recent = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.recent_places = np.zeros((1 << SLOT_BITS, 2), dtype=np.int32)
        self.ids = np.zeros(1 << 20, dtype=np.uint32)
        self.used = 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = []
        for first in range(0, len(words), LEARNT_TOGETHER):
            some = words[first : first + LEARNT_TOGETHER]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            found += [np.array(e.ids, dtype=np.uint32) for e in encoded]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ends = self.used + np.cumsum(sizes)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(ends[-1])), dtype=np.uint32)])
        self.ids[self.used : ends[-1]] = np.concatenate(found)
        self.used = int(ends[-1])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.places = np.insert(self.places, at, np.stack([ends - sizes, sizes], axis=1), axis=0)

    def _look_up(self, words: Words) -> np.ndarray:
        slots = (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        places = self.recent_places[slots]
        other = np.flatnonzero(self.recent[slots] != words.hashes)
        if len(other):
            hashes, example, which = np.unique(words.hashes[other], return_index=True, return_inverse=True)
            picks = other[example]
            new = self.known[np.searchsorted(self.known, hashes)] != hashes
            if new.any():
                data, starts, ends = words.data.tobytes(), words.starts[picks[new]], words.ends[picks[new]]
                self._learn(hashes[new], [
                    data[s:e].decode("utf-8", "replace") for s, e in zip(starts.tolist(), ends.tolist())])
            found = self.places[np.searchsorted(self.known, hashes)]
            places[other] = found[which]
            self.recent[slots[picks]], self.recent_places[slots[picks]] = hashes, found
        return places

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of the rows: first row, where each row's ids start (and the end), and the ids."""
        for words in words_of(texts, ignore_case=False):
            if self.used > KNOWN_IDS:
                self._forget()
            starts, sizes = self._look_up(words).T
            ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
            ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
            yield words.first, ends[words.rows], ids


@lru_cache(maxsize=2)
def word_tokens(path: str | None) -> WordTokens:
    """The worker's own tokenizer; without a path, the default file in the folder ``TOKENIZER_DIR`` names."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordTokens(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
