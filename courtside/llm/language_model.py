"""Katz backoff language model over word pairs, for corpora of any size.

The corpus is held as blocks of coded tokens. Count tables are partitioned by
key: a block sends the counts of its distinct keys to the tasks that own them and
gets the totals back in the same order. So every block holds exactly the part of
the model that its own texts need, and each token is evaluated there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.arrow_text import mix, pieces
from courtside.llm.shingles import word_hashes
from courtside.sources.scratch import Scratch

BLOCK_TOKENS = 1_000_000
# Keys that one task adds up at a time, by expectation.
PART_KEYS = 1_000_000
# Counts above this are reliable and keep their full weight.
RELIABLE = 5
# Added to the count of every word, the unknown one included.
PRIOR = 0.1
START, END = np.uint64(0x51A27B0C9E3D4F68), np.uint64(0xC2F09A7D15B8E346)
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
TOTALS = "block long, part long, own binary, totals array<binary>, spectrum array<long>"


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes, so that high bytes that are alike take no room."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Block:
    """Texts as numbers of their words, with the word before each."""

    def __init__(self, row: dict):
        self.words = np.cumsum(unpack(row["words"], np.uint64), dtype=np.uint64)
        self.tokens = unpack(row["tokens"], np.int32)
        self.sizes = np.array(row["sizes"], np.int64)
        self.learned = np.repeat(np.array(row["learn"], float), self.sizes)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the distinct pairs, the words of each, and every token's pair."""
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        before[np.cumsum(self.sizes) - self.sizes] = np.searchsorted(self.words, START)
        keys = mix(self.words[before] * FIRST + self.words[self.tokens] * SECOND)
        keys, place, pair = np.unique(keys, return_index=True, return_inverse=True)
        return keys, before[place], self.tokens[place], pair


class Model:
    """Probabilities of words, and discounts of pair counts by Good and Turing."""

    def __init__(self, tokens: int, words: int, spectrum: list[int]):
        self.tokens, self.words = tokens, words
        self.kept = self._kept(spectrum)

    @staticmethod
    def _kept(spectrum: list[int]) -> np.ndarray:
        """Which part of a count of 0, 1, ... up to RELIABLE its pair keeps.

        spectrum[r] pairs were met r times. The discounts need falling numbers of
        pairs; where a small corpus gives none between 0 and 1, half a count is
        taken off.
        """
        kept = np.ones(RELIABLE + 2)
        met = np.array([*spectrum, *[0] * (RELIABLE + 2)][: RELIABLE + 2], float)
        r = np.arange(1, RELIABLE + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            excess = (RELIABLE + 1) * met[-1] / met[1]
            kept[1:-1] = ((r + 1) * met[2:] / met[1:-1] / r - excess) / (1 - excess)
        fair = (kept[1:-1] > 0) & (kept[1:-1] < 1)
        kept[1:-1] = np.where(fair, kept[1:-1], (r - 0.5) / r)
        return kept

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts; over all words and one unknown they add up to 1."""
        return (counts + PRIOR) / (self.tokens + PRIOR * (self.words + 1))

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.kept[np.minimum(counts, RELIABLE + 1).astype(int)]

    def after(self, seen: np.ndarray, left: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(divisor, backoff) of words by what followed them.

        seen counts all followers, left those after the discount, and known is the
        probability that all different followers have on their own. A word with
        only reliable followers leaves one count to others. One without followers
        passes everything on.
        """
        divisor = np.where(left < seen, seen, seen + 1)
        rest = 1 - left / np.maximum(divisor, 1)
        return divisor, np.where(seen > 0, rest / np.maximum(1 - known, PRIOR / (self.tokens + PRIOR * (self.words + 1))), 1.0)


def score_texts(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probability of every text under a model of the texts where learn holds.

    Tokens are the words between ASCII white space, A-Z in lower case, and one end
    per text. A pair of words met in training has its discounted share of the first
    word's followers; any other gets the share that the discounts leave, in
    proportion to the probability of its second word. Returns doc_id, n_tokens,
    n_known (tokens met in training), train_tokens, base_score (by word
    probabilities alone) and score per row of docs. Null and empty texts have only
    an end; repeated rows count and are scored each; rows where learn is null are
    not learnt from; an empty table gives an empty one. Words are told apart by
    64-bit hashes.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    blocks = scratch.save(
        rows.mapInArrow(
            _code,
            f"block long, doc_ids array<{kind}>, learn array<boolean>, sizes array<long>, "
            "n_tokens long, n_learned long, words binary, tokens binary",
        ),
        "blocks",
    )
    size = blocks.agg(F.sum("n_tokens").alias("all"), F.sum("n_learned").alias("learned")).first()
    bits = max((size["all"] or 0) // PART_KEYS, 1).bit_length()

    words = _totals(_shares(blocks, _word_counts, bits), scratch, "words")
    pairs = _totals(_shares(blocks, _pair_counts, bits), scratch, "pairs")
    model = Model(size["learned"] or 0, sum(_spectrum(words)[1:]), _spectrum(pairs))
    known = blocks.join(_aligned(words, "of_words"), "block").join(_aligned(pairs, "of_pairs"), "block")
    followers = _totals(_shares(known, lambda row: _followers(row, model), bits), scratch, "followers")
    known = known.join(_aligned(followers, "of_followers"), "block")
    scores = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return scratch.finish(known.mapInArrow(lambda batches: _scores(batches, model), scores))


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks of token numbers; a block ends with the text that fills it."""
    held: list[tuple] = []
    size = number = 0
    for batch in batches:
        for row, data, bounds in pieces(batch.column("text")):
            words, ranges = word_hashes(data, bounds)
            texts = len(bounds) - 1
            tokens = np.full(len(words) + texts, END)
            tokens[np.arange(len(words)) + np.repeat(np.arange(texts), np.diff(ranges))] = words
            held.append((tokens, np.diff(ranges) + 1, batch.slice(row, texts)))
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield _block(held, number)
                held, size, number = [], 0, number + 1
    if held:
        yield _block(held, number)


def _block(held: list[tuple], number: int) -> pa.RecordBatch:
    tokens, sizes = (np.concatenate([x[i] for x in held]) for i in (0, 1))
    ids, learn = (pa.concat_arrays([x[2].column(name) for x in held]) for name in ("doc_id", "learn"))
    words, coded = np.unique(np.append(tokens, START), return_inverse=True)
    whole = pa.array([0, len(sizes)], pa.int32())
    columns = [
        pa.array([TaskContext.get().partitionId() << 32 | number]),
        pa.ListArray.from_arrays(whole, ids),
        pa.ListArray.from_arrays(whole, learn),
        pa.ListArray.from_arrays(whole, pa.array(sizes)),
        pa.array([len(tokens)]),
        pa.array([int(sizes[learn.to_numpy(zero_copy_only=False)].sum())]),
        pa.array([pack(np.diff(words, prepend=np.uint64(0)))]),
        pa.array([pack(coded[:-1].astype(np.int32))]),
    ]
    names = ["block", "doc_ids", "learn", "sizes", "n_tokens", "n_learned", "words", "tokens"]
    return pa.RecordBatch.from_arrays(columns, names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "doc_ids"} | {
                "doc_ids": batch.column("doc_ids")[i].values if "doc_ids" in batch.schema.names else None
            }


def _shares(blocks: DataFrame, count: Callable[[dict], tuple], bits: int) -> DataFrame:
    """What each block adds to the totals: sorted keys and numbers for them, cut by leading key bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, values = count(row)
            parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(keys)]
            spans = list(zip(cuts[:-1], cuts[1:]))
            columns = [
                pa.array([row["block"]] * len(spans)),
                pa.array([int(parts[a]) for a, _ in spans]),
                pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans]),
                pa.array([[pack(x[a:b]) for x in values] for a, b in spans], pa.list_(pa.binary())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "part", "keys", "numbers"])

    return blocks.mapInArrow(run, "block long, part long, keys binary, numbers array<binary>")


def _totals(shares: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The shares with their numbers replaced by the sums over all blocks.

    own marks the keys for which this block stands, one block per key; spectrum
    counts them by their first total.
    """
    return scratch.save(shares.groupBy("part").applyInArrow(_add_up, TOTALS), name)


def _add_up(shares: pa.Table) -> pa.Table:
    shares = shares.sort_by("block")
    keys = [np.cumsum(unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in shares.column("keys")]
    stops = np.cumsum([len(x) for x in keys])[:-1]
    _, lead, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    own = np.zeros(len(place), bool)
    own[lead] = True
    numbers = [[unpack(x, np.float64) for x in row] for row in shares.column("numbers").to_pylist()]
    totals = [np.bincount(place, np.concatenate(column))[place] for column in zip(*numbers)]
    met = np.minimum(totals[0], RELIABLE + 1).astype(int)
    cut = [np.split(x, stops) for x in (own, met, *totals)]
    columns = [
        shares.column("block"),
        shares.column("part"),
        pa.array([pack(x) for x in cut[0]]),
        pa.array([[pack(x) for x in row] for row in zip(*cut[2:])], pa.list_(pa.binary())),
        pa.array([np.bincount(m[o], minlength=RELIABLE + 2) for o, m in zip(cut[0], cut[1])], pa.list_(pa.int64())),
    ]
    return pa.table(columns, names=["block", "part", "own", "totals", "spectrum"])


def _spectrum(totals: DataFrame) -> list[int]:
    """How many keys have a total of 0, 1, ... up to RELIABLE, and above."""
    sums = totals.agg(*[F.sum(F.col("spectrum")[i]) for i in range(RELIABLE + 2)]).first()
    return [x or 0 for x in sums]


def _aligned(totals: DataFrame, name: str) -> DataFrame:
    parts = F.sort_array(F.collect_list(F.struct("part", "own", "totals")))
    return totals.groupBy("block").agg(parts.alias(name))


def _joined(parts: list[dict]) -> tuple[np.ndarray, list[np.ndarray]]:
    own = np.concatenate([unpack(x["own"], np.bool_) for x in parts])
    return own, [np.concatenate([unpack(x, np.float64) for x in column]) for column in zip(*[p["totals"] for p in parts])]


def _word_counts(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    block = Block(row)
    return block.words, [np.bincount(block.tokens, block.learned, len(block.words))]


def _pair_counts(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    block = Block(row)
    keys, _, _, pair = block.pairs()
    return keys, [np.bincount(pair, block.learned, len(keys))]


def _followers(row: dict, model: Model) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per word, the pairs it begins: their count, what the discounts keep, and how likely their words are."""
    block = Block(row)
    _, first, second, _ = block.pairs()
    own, (met,) = _joined(row["of_pairs"])
    _, (counts,) = _joined(row["of_words"])
    own &= met > 0
    first, second, met = first[own], second[own], met[own]
    sums = [met, model.discounted(met), model.word(counts[second])]
    return block.words, [np.bincount(first, x, len(block.words)) for x in sums]


def _scores(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        block = Block(row)
        _, first, second, pair = block.pairs()
        _, (counts,) = _joined(row["of_words"])
        _, (met,) = _joined(row["of_pairs"])
        divisor, backoff = model.after(*_joined(row["of_followers"])[1])
        word = model.word(counts)
        seen = met > 0
        chance = backoff[first] * word[second]
        chance[seen] = model.discounted(met[seen]) / divisor[first[seen]]
        text = np.repeat(np.arange(len(block.sizes)), block.sizes)
        add = lambda values: pa.array(np.bincount(text, values, len(block.sizes)))
        columns = [
            row["doc_ids"],
            pa.array(block.sizes),
            add((counts > 0)[block.tokens]).cast(pa.int64()),
            pa.array(np.full(len(block.sizes), model.tokens)),
            add(np.log10(word)[block.tokens]),
            add(np.log10(chance)[pair]),
        ]
        names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        yield pa.RecordBatch.from_arrays(columns, names)
