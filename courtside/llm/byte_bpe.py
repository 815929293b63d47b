"""Byte-level BPE encoding and decoding of whole texts from a file of token ranks."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, then letters, digits and other signs with a leading space, then white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SLICE_CHARS = 1 << 19
# Encoded pre-tokens a worker remembers, each of at most CACHED_CHARS.
CACHED_PIECES = 500_000
CACHED_CHARS = 40


class RankQueue:
    """Positions waiting for a merge, in buckets by merge rank.

    Three levels of 64-bit words say which buckets have entries, so the lowest
    rank is found by three find-first-set steps however many positions wait.
    """

    def __init__(self, ranks: int):
        self.low = [0] * ((ranks >> 6) + 1)
        self.middle = [0] * ((ranks >> 12) + 1)
        self.top = 0
        self.buckets: dict[int, list[int]] = {}

    def fill(self, ranks: np.ndarray) -> None:
        """Add every position whose rank is not negative to the empty queue."""
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        cuts = np.flatnonzero(np.diff(ranks[order])) + 1
        for positions in np.split(order, cuts) if len(order) else ():
            self.open(int(ranks[positions[0]]), positions.tolist())

    def open(self, rank: int, positions: list[int]) -> None:
        self.buckets[rank] = positions
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.open(rank, [position])
        else:
            heappush(bucket, position)

    def lowest(self) -> int:
        high = (self.top & -self.top).bit_length() - 1
        word = self.middle[high]
        high = high << 6 | (word & -word).bit_length() - 1
        word = self.low[high]
        return high << 6 | (word & -word).bit_length() - 1

    def drop(self, rank: int) -> None:
        """Forget an empty bucket."""
        del self.buckets[rank]
        self.low[rank >> 6] &= ~(1 << (rank & 63))
        if not self.low[rank >> 6]:
            self.middle[rank >> 12] &= ~(1 << (rank >> 6 & 63))
            if not self.middle[rank >> 12]:
                self.top &= ~(1 << (rank >> 12))


class ByteBpe:
    """Encoder and decoder for one file of base64 tokens with their ranks."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.limit = max(self.tokens) + 1
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)])
        self.pairs = np.full(1 << 16, -1)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """Token ids of each non-empty piece.

        All pieces share one queue: their positions form linked lists that end
        at the piece. The pair of lowest rank is merged first, the leftmost
        among equals. A queued position whose pair has changed is skipped.
        """
        if not pieces:
            return
        ranks, tokens = self.ranks, self.tokens
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        ends = np.cumsum([len(piece) for piece in pieces]) - 1
        links = np.arange(1, len(data) + 1)
        links[ends] = -1
        first = np.full(len(data), -1)
        first[:-1] = self.pairs[data[:-1] << 8 | data[1:]]
        first[ends] = -1
        queue = RankQueue(self.limit)
        queue.fill(first)
        ids, after, due = self.single[data].tolist(), links.tolist(), first.tolist()
        links = np.arange(-1, len(data) - 1)
        links[ends[:-1] + 1] = -1
        before = links.tolist()
        while queue.top:
            rank = queue.lowest()
            bucket = queue.buckets[rank]
            overtaken = False
            while bucket and not overtaken:
                position = heappop(bucket)
                if due[position] != rank:
                    continue
                gone = after[position]
                right = after[position] = after[gone]
                ids[position] = rank
                due[gone] = due[position] = -1
                if right >= 0:
                    before[right] = position
                    pair = ranks.get(tokens[rank] + tokens[ids[right]], -1)
                    if pair >= 0:
                        due[position] = pair
                        queue.push(pair, position)
                        overtaken = pair < rank
                left = before[position]
                if left >= 0:
                    pair = due[left] = ranks.get(tokens[ids[left]] + tokens[rank], -1)
                    if pair >= 0:
                        queue.push(pair, left)
                        overtaken = overtaken or pair < rank
            if not bucket:
                queue.drop(rank)
        start = 0
        for piece in pieces:
            found, position = [], start
            while position >= 0:
                found.append(ids[position])
                position = after[position]
            yield found
            start += len(piece)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        known = self.known
        new = set(chain.from_iterable(split)).difference(known)
        merged = []
        for piece in new:
            whole = self.ranks.get(piece.encode())
            if whole is None:
                merged.append(piece)
            else:
                known[piece] = whole.to_bytes(4, "little")
        for piece, ids in zip(merged, self.merge([x.encode() for x in merged])):
            known[piece] = np.array(ids, "<u4").tobytes()
        for pieces in split:
            yield b"".join(map(known.__getitem__, pieces))
        if len(known) > CACHED_PIECES:
            for piece in list(islice(known, len(known) // 2)):
                del known[piece]
        for piece in new:
            if len(piece) > CACHED_CHARS:
                known.pop(piece, None)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """One encoder per worker process and rank file."""
    return ByteBpe(path)


def text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts in lists of bounded size; nulls are empty."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text.as_py() or ""
        if held and size + len(text) > SLICE_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of every row of docs; null texts have no tokens.

    ranks_path must be readable on every executor.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                ids = [np.frombuffer(x, "<i4") for x in load(ranks_path).encode(texts)]
                columns = [
                    batch.column("doc_id").slice(row, len(texts)),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array(ids, pa.list_(pa.int32())),
                ]
                row += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids array<int>")


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 per row of docs; null texts are empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bpe = load(ranks_path)
            sizes, encoded, decoded = [], [], []
            for texts in text_slices(batch.column("text")):
                for ids in bpe.encode(texts):
                    sizes.append(len(ids) // 4)
                    encoded.append(hashlib.sha256(ids).hexdigest())
                    decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(encoded), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
