"""SuperMinHash signatures of sets of 64-bit hashes, and their bands."""

from __future__ import annotations

import numpy as np

from courtside.llm.arrow_text import mix

ROWS = 4
BANDS = 32
SLOTS = ROWS * BANDS
STEP = np.uint64(0x9E3779B97F4A7C15)
BAND_CODES = mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * STEP) | np.uint64(1)


def signature(items: np.ndarray) -> np.ndarray:
    """The SLOTS smallest (rank, random) values of a non-empty set, one per slot.

    Every item ranks the slots in a random order of its own, so it reaches each
    slot with a different rank; the ranks of one item are correlated across
    slots, which lowers the variance against independent minima. Ranks are
    visited in ascending order and the visit stops early, once no slot can
    improve any more. Two sets agree in a slot with the probability of their
    Jaccard similarity.
    """
    slots = np.full(SLOTS, np.uint64(2**64 - 1))
    step = ((items >> np.uint64(7)) | np.uint64(1))[:, None]
    rank, width = 0, max(1, 8 * SLOTS // len(items))
    while rank < SLOTS and int(slots.max()) >> 32 >= rank:
        ranks = np.arange(rank, min(rank + width, SLOTS), dtype=np.uint64)
        slot = (items[:, None] + step * ranks) & np.uint64(SLOTS - 1)
        random = mix(items[:, None] ^ (ranks + np.uint64(1)) * STEP) >> np.uint64(32)
        np.minimum.at(slots, slot.ravel().astype(np.intp), (random | ranks << np.uint64(32)).ravel())
        rank += width
    return slots


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ROWS slots; keys of different bands differ."""
    return mix((mix(slots) * BAND_CODES).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64))
