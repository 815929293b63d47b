"""Periodic runs of words: passages that repeat one phrase over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.arrow_text import byte_codes, mix

# Every distance modulo COVER_SIZE is a difference of two members of COVER.
COVER_SIZE, COVER = 13, np.array([0, 1, 3, 9])
# Word pairs that one step compares, which bounds its memory.
STEP_PAIRS = 1 << 20
SLICE_BYTES = 1 << 20
PLACES = byte_codes(31)[:64]
RUNS = "array<struct<start:long,length:long,period:long>>"


class CommonExtension:
    """How many words two places of a sequence have in common from there on.

    Only suffixes at places in the difference cover are sorted. Any two places
    are at most COVER_SIZE - 1 words before two such suffixes at the same
    distance, whose common length is a range minimum over the sorted order.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words = np.append(words.astype(np.int64) + 1, np.zeros(2 * COVER_SIZE, np.int64))
        self.rank_of = np.full(COVER_SIZE, -1)
        self.rank_of[COVER] = np.arange(len(COVER))
        # First cover member from which a given distance leads to another one.
        self.first = np.array([next(c for c in COVER if (c + d) % COVER_SIZE in COVER) for d in range(COVER_SIZE)])
        starts = np.arange(0, self.size + 1, COVER_SIZE)
        levels = self._levels((starts[:, None] + COVER).ravel())
        order = np.argsort(levels[-1], kind="stable")
        self.ranks = np.argsort(order)
        self.table = self._minima(levels, order)

    def _levels(self, places: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 13, 26, 52, ... words, until all differ."""
        window = self.words[np.minimum(places[:, None] + np.arange(COVER_SIZE), len(self.words) - 1)]
        bits = int(self.size + 1).bit_length()
        ranks = np.zeros(len(places), np.int64)
        for column in window.T:
            ranks = np.unique(ranks << bits | column, return_inverse=True)[1]
        # Places past the end are empty suffixes, which stay equal.
        different = len(places) - max(int((places >= self.size).sum()) - 1, 0)
        levels, step = [ranks], len(COVER)
        while step < len(places) and ranks.max() + 1 < different:
            later = np.zeros(len(places), np.int64)
            later[:-step] = ranks[step:] + 1
            ranks = np.unique(ranks * (len(places) + 1) + later, return_inverse=True)[1]
            levels.append(ranks)
            step *= 2
        return levels

    def _minima(self, levels: list[np.ndarray], order: np.ndarray) -> list[np.ndarray]:
        """Common lengths of neighbours in sorted order, and their minima over 2, 4, 8, ... neighbours."""
        one, other = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(one), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            inside = (one < len(order)) & (other < len(order))
            same = np.zeros(len(one), bool)
            same[inside] = levels[level][one[inside]] == levels[level][other[inside]]
            common += same * (COVER_SIZE << level)
            one, other = (x + same * (len(COVER) << level) for x in (one, other))
        one, other = (x // len(COVER) * COVER_SIZE + COVER[x % len(COVER)] for x in (one, other))
        common += self._compare(one, other, np.full(len(one), COVER_SIZE))
        table = [common]
        while len(table[-1]) > 1 << len(table) - 1:
            reach = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-reach], table[-1][reach:]))
        return table

    def _compare(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words of each two places, counted one by one up to most."""
        found = np.zeros(len(one), np.int64)
        left = np.flatnonzero(most > 0)
        while len(left):
            places = np.maximum(one[left], other[left]) + found[left]
            inside = places < self.size
            left = left[inside]
            left = left[self.words[one[left] + found[left]] == self.words[other[left] + found[left]]]
            found[left] += 1
            left = left[found[left] < most[left]]
        return found

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common length from each place in one and in other, where one < other."""
        ahead = (self.first[(other - one) % COVER_SIZE] - one) % COVER_SIZE
        found = self._compare(one, other, ahead)
        far = np.flatnonzero((found == ahead) & (other + ahead < self.size))
        if len(far):
            a, b = (self._rank(x[far] + ahead[far]) for x in (one, other))
            a, b = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((b - a).astype(float))[1] - 1
            common = np.zeros(len(far), np.int64)
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                minima = self.table[k]
                common[at] = np.minimum(minima[a[at]], minima[b[at] - (1 << int(k))])
            found[far] += common
        return found

    def _rank(self, places: np.ndarray) -> np.ndarray:
        return self.ranks[places // COVER_SIZE * len(COVER) + self.rank_of[places % COVER_SIZE]]


def find_runs(words: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs as rows (start, length, smallest period), by start, then period.

    words are numbers from 0 below their count. A run is at least two periods and
    least words long and can't be extended. It covers two neighbouring multiples
    of its period, so comparing such places for every period finds all of them.
    """
    size = len(words)
    found = np.zeros((0, 3), np.int64)
    if size < max(least, 2):
        return found
    ahead, back = CommonExtension(words), CommonExtension(words[::-1])
    first = 1
    while first <= size // 2:
        periods = np.arange(first, min(size // 2, first + STEP_PAIRS) + 1)
        pairs = np.cumsum((size - 1) // periods)
        periods = periods[: max(int(np.searchsorted(pairs, STEP_PAIRS, side="right")), 1)]
        first = int(periods[-1]) + 1
        counts = (size - 1) // periods
        period = np.repeat(periods, counts)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * period
        equal = words[place] == words[place + period]
        period, place = period[equal], place[equal]
        stop = place + period + ahead(place, place + period)
        start = place.copy()
        inner = np.flatnonzero(place > 0)
        # Read backwards, the later of two places comes first.
        mirrored = size - place[inner]
        start[inner] -= back(mirrored - period[inner], mirrored)
        long = stop - start >= np.maximum(2 * period, least)
        new = np.column_stack((start[long], stop[long] - start[long], period[long]))
        found = np.concatenate((found, new))
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        lead = np.ones(len(found), bool)
        lead[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[lead]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapsed(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of size words stay when each run keeps only its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row of docs.

    Words stand between ASCII white space. runs are the periodic runs of at least
    two periods and least words: first word, number of words and smallest period,
    ordered by start, then period. collapsed is the text with single spaces and
    without the words that only repeat: those in a run after its first period.
    Null and empty texts have no words or runs and collapse to an empty text;
    repeated rows are treated one by one; an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[list[bytes]] = []
            size = first = 0
            for row, text in enumerate(batch.column("text").cast(pa.large_binary()), 1):
                text = text.as_py() or b""
                held.append(text.split())
                size += len(text)
                if size > SLICE_BYTES or row == batch.num_rows:
                    ids = batch.column("doc_id").slice(first, len(held))
                    yield _runs_of(ids, held, least)
                    held, size, first = [], 0, row

    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")


def _runs_of(ids: pa.Array, texts: list[list[bytes]], least: int) -> pa.RecordBatch:
    sizes = np.array([len(words) for words in texts])
    flat = pa.array([word for words in texts for word in words], pa.binary())
    numbers = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    for row in _recurring(numbers, bounds, least // 2):
        words = texts[row]
        found[row] = find_runs(np.unique(numbers[bounds[row] : bounds[row + 1]], return_inverse=True)[1], least)
        if len(found[row]):
            texts[row] = [words[i] for i in np.flatnonzero(collapsed(len(words), found[row]))]
    every = np.concatenate(found)
    runs = pa.StructArray.from_arrays([pa.array(column) for column in every.T], ["start", "length", "period"])
    stops = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
    columns = [
        ids,
        pa.array(sizes, pa.int64()),
        pa.ListArray.from_arrays(pa.array(stops), runs),
        pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def _recurring(numbers: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Texts in which some string of width words occurs twice.

    A run of at least 2 * width words and two periods has such a string at its
    start and again one period later, so all other texts have no runs.
    """
    if width < 1:
        return np.flatnonzero(np.diff(bounds))
    places = max(len(numbers) - width + 1, 0)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = owner[:places].astype(np.uint64)
    for i in range(width):
        keys = mix(keys * PLACES[0] + numbers[i : i + places].astype(np.uint64) + np.uint64(1))
    whole = owner[:places] == owner[width - 1 :][:places]
    keys, owner = keys[whole], owner[:places][whole]
    order = np.argsort(keys)
    again = keys[order][1:] == keys[order][:-1]
    return np.unique(owner[order[1:][again]])
