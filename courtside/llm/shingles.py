"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from courtside.llm.arrow_text import POWERS, byte_codes, mix, pieces

# Words are runs of bytes other than space and the control characters 9 to 13.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
CODES = byte_codes(11)
CODES[65:91] = CODES[97:123]  # A-Z hash as a-z
PLACES = np.random.default_rng(12).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's range of words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (np.concatenate(([True], ~inside[:-1])) | edge[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate((~inside[1:], [True])) | edge[1:])) + 1
    up, down = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its shingles of width words.

    A text with fewer words has one shingle, its whole word sequence; a null
    text or one without words has none.
    """
    places = PLACES[:width]
    for _, data, bounds in pieces(texts):
        words, ranges = word_hashes(data, bounds)
        rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i, place in enumerate(places):
            rolled += words[i : i + len(rolled)] * place
        rolled = mix(rolled)
        for first, last in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
            if last - first >= width:
                yield distinct(rolled[first : last - width + 1])
            elif last > first:
                short = (words[first:last] * places[: last - first]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(last - first)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
