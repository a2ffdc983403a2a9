"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a run of characters other than ASCII white space. Its 64-bit hash ignores
the case of A-Z unless told otherwise. Work stays proportional to the text and memory to one slice of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_TURN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive rows: row ``first + i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    first: int
    data: np.ndarray
    texts: np.ndarray  # where each row's bytes start in data, and the end
    rows: np.ndarray
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    hashes: np.ndarray

    def owners(self) -> np.ndarray:
        """The row of each word, counted from ``first``."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ignore_case: bool) -> np.ndarray:
    """Hash runs of bytes eight at a time, each step over the runs that go on so far."""
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    if ignore_case:
        padded += ((padded >= 65) & (padded <= 90)).view(np.uint8) * np.uint8(32)  # A-Z to a-z
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + _TURN)
    going, at = np.arange(len(starts)), starts
    while len(going):
        unused = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        chunk = (eights[at] << unused) >> unused
        hashes[going] = mix(hashes[going] * _TURN ^ chunk)
        more = left > 8
        going, at, left = going[more], at[more] + 8, left[more] - 8
    return hashes


def words_of(texts: pa.Array, ignore_case: bool = True) -> Iterator[Words]:
    """Slices of a string column that cover every row in order; NULL counts as empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        part = data[offsets[first] : offsets[last]]
        at = offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(part) + 1, dtype=bool)
        inside[:-1] = (part != 32) & ((part < 9) | (part > 13))
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        row_starts = at[:-1][at[:-1] < len(part)]
        begins[row_starts] = inside[row_starts]  # a word never runs on into the next text
        stops = inside[:-1] & ~inside[1:]
        row_ends = at[1:][at[1:] > at[:-1]] - 1
        stops[row_ends] = inside[row_ends]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes = _hash_runs(part, starts, ends, ignore_case)
        yield Words(first, part, at, np.searchsorted(starts, at), starts, ends, hashes)
        first = last
