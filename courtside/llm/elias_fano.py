"""Elias-Fano coding of ascending offsets, with direct access to each of them."""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQB")
# Every SAMPLE-th set bit has its word noted, so a select scans few words.
SAMPLE = 256


def encode(values: np.ndarray) -> bytes:
    """Ascending non-negative values in about 2 + log2(largest / count) bits each."""
    values = np.asarray(values, np.uint64)
    count, largest = len(values), int(values[-1]) if len(values) else 0
    low_bits = max((largest // max(count, 1)).bit_length() - 1, 0)
    high = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    upper = np.zeros((count + (largest >> low_bits)) // 64 * 64 + 64, np.uint8)
    upper[high] = 1
    places = np.arange(low_bits, dtype=np.uint64)
    lower = (values[:, None] >> places & np.uint64(1)).astype(np.uint8)
    parts = np.packbits(upper, bitorder="little").tobytes(), np.packbits(lower, bitorder="little").tobytes()
    return HEADER.pack(count, len(parts[0]), low_bits) + parts[0] + parts[1]


class Offsets:
    """Reads single values or all values of an encoded sequence."""

    def __init__(self, data: bytes):
        self.count, size, self.low_bits = HEADER.unpack_from(data)
        self.upper = np.frombuffer(data, "<u8", size // 8, HEADER.size)
        self.lower = np.frombuffer(data, np.uint8, offset=HEADER.size + size)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.upper), dtype=np.int64)))
        self.samples = np.searchsorted(self.before, np.arange(0, self.count, SAMPLE), side="right") - 1

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        word = int(self.samples[index // SAMPLE])
        while self.before[word + 1] <= index:
            word += 1
        bits = int(self.upper[word])
        for _ in range(index - int(self.before[word])):
            bits &= bits - 1
        place = word * 64 + (bits & -bits).bit_length() - 1
        start = index * self.low_bits
        window = int.from_bytes(self.lower[start // 8 : (start + self.low_bits + 7) // 8].tobytes(), "little")
        return (place - index) << self.low_bits | window >> start % 8 & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.upper.view(np.uint8), bitorder="little"))
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(self.lower, count=self.count * self.low_bits, bitorder="little")
        places = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return high + (bits.reshape(self.count, self.low_bits) * places).sum(axis=1, dtype=np.uint64)
