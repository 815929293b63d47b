"""Toxic passages as maximum-scoring segments over per-word log-odds."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.labelled import Logistic, labelled_texts

WORDS = re.compile(r"[^\W\d_]+")
# Score of a word without a toxic sign; two signs join across about 14 such words.
BACKGROUND = -0.5
# A word unseen in training takes the score of its beginning.
STEMS = (5, 4)
MEMORY = 150_000
# Weight of the prior against all counts, and deviations from it that make a sign.
SHARE, MIN_Z = 0.05, 2.8
PASSAGES = "array<struct<start:int,stop:int,score:double>>"


def terms(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


class Scores(dict):
    """Word scores with those looked up before, bounded in size."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        if len(self) > MEMORY:
            self.clear()
        score = next((self.odds[term] for term in terms(word) if term in self.odds), 0.0)
        self[word] = score
        return score


class ToxicityModel:
    """Log-odds of toxic terms and the extreme-value scale of segment scores.

    counts maps a term to the toxic and the clean texts that hold it. The
    log-odds compare both under a Dirichlet prior in proportion to the term's
    overall frequency, which weighs as much as the given share of all counts; only terms that lean to toxic by min_z standard
    deviations or more keep a score.
    """

    def __init__(self, counts: dict[str, tuple[int, int]], totals: tuple[int, int], share: float = SHARE, min_z: float = MIN_Z):
        every = max(sum(totals), 1)
        prior = share * every
        self.odds: dict[str, float] = {}
        chance = 0.0
        moments: list[tuple[float, float]] = []
        for term, (toxic, clean) in counts.items():
            alpha = prior * (toxic + clean) / every
            ratio = [
                (count + alpha) / (total + prior - count - alpha) for count, total in ((toxic, totals[0]), (clean, totals[1]))
            ]
            odds = math.log(ratio[0] / ratio[1])
            if odds / math.sqrt(1 / (toxic + alpha) + 1 / (clean + alpha)) >= min_z and odds > 1:
                self.odds[term] = odds
                if not term.endswith("*"):
                    rate = (clean + alpha) / (totals[1] + prior)
                    chance += rate
                    moments.append((rate, odds))
        self.scale = self._scale(moments, max(1 - chance, 0.0))
        self.calibrated: Logistic | None = None
        self.share = 0.0
        self._scores: Scores | None = None

    @staticmethod
    def _scale(moments: list[tuple[float, float]], rest: float) -> float:
        """The rate at which chance segments of clean text get rarer with their score."""
        low, high = 0.0, 5.0
        for _ in range(60):
            middle = (low + high) / 2
            total = rest * math.exp(middle * BACKGROUND) + sum(p * math.exp(middle * s) for p, s in moments)
            low, high = (middle, high) if total < 1 else (low, middle)
        return max(low, 0.05)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_scores": None}

    def segments(self, words: list[str]) -> tuple[list[tuple[int, int, float]], list[int]]:
        """All maximal scoring segments as (first sign, last sign, score), and the places of the signs.

        The signs are the words with a score; every occurrence counts.
        """
        if self._scores is None:
            self._scores = Scores(self.odds)
        scores = list(map(self._scores.__getitem__, words))
        signs = [place for place, score in enumerate(scores) if score]
        # Each segment: first and last sign, the running total before and after it, and
        # the place of the nearest earlier one that starts lower, which keeps the search linear.
        found: list[tuple[int, int, float, float, int]] = []
        total, last = 0.0, -1
        for number, place in enumerate(signs):
            total += BACKGROUND * (place - last - 1)
            segment = (number, number, total, total + scores[place])
            total, last = segment[3], place
            k = len(found) - 1
            while True:
                while k >= 0 and found[k][2] >= segment[2]:
                    k = found[k][4]
                if k < 0 or found[k][3] >= segment[3]:
                    break
                start, _, before, _, earlier = found[k]
                segment = (start, segment[1], before, segment[3])
                del found[k:]
                k = earlier
            found.append((*segment, k))
        return [(a, b, after - before) for a, b, before, after, _ in found], signs

    def passages(self, text: str) -> tuple[list[tuple[int, int, float]], float]:
        """Significant passages as (first word, last word, significance), and their sum as the text's evidence.

        Chance segments of n words exceed a score s with odds of about
        n * exp(-scale * s); the significance is the negative logarithm of that.
        Inside one passage a word scores once, so that endless repeats of one
        doubtful word do not add up.
        """
        words = WORDS.findall(text.lower())
        segments, signs = self.segments(words)
        least = math.log(max(len(words), 1)) / self.scale
        rated = []
        for first, last, score in segments:
            if score > least:
                parts = self._parts(words, signs, first, last, least)
                rated += [(signs[a], signs[b], self.scale * (s - least)) for a, b, s in parts if s > least]
        return rated, sum(x[2] for x in rated)

    def _parts(
        self, words: list[str], signs: list[int], first: int, last: int, drop: float
    ) -> list[tuple[int, int, float]]:
        """A segment's passages as (first sign, last sign, score), with repeats inside a passage as harmless words.

        A passage ends at its highest total once the total falls by drop from
        there, so a second copy further down starts a passage of its own.
        """
        found = []
        gaps = [(first, last)]
        while gaps:
            first, last = gaps.pop()
            while first <= last:
                end, _ = self._best_end(words, signs, range(first, last + 1), drop)
                start, score = self._best_end(words, signs, range(end, first - 1, -1), math.inf)
                found.append((start, end, score))
                if start > first:
                    gaps.append((first, start - 1))
                first = end + 1
        return sorted(found)

    def _best_end(self, words: list[str], signs: list[int], numbers: range, drop: float) -> tuple[int, float]:
        """The sign at which a passage over these signs, in this order, has its highest total, and that total."""
        seen: set[str] = set()
        total, best, end, before = 0.0, 0.0, numbers[0], signs[numbers[0]]
        for number in numbers:
            place = signs[number]
            word = words[place]
            total += BACKGROUND * max(abs(place - before) - 1, 0)
            total += BACKGROUND if word in seen else self._scores[word]
            seen.add(word)
            before = place
            if total > best:
                best, end = total, number
            elif drop < math.inf and total <= max(best - drop, 0.0):
                break
        return end, best

    def calibrate(self, evidence: np.ndarray, labels: np.ndarray) -> None:
        self.share = float(labels.mean()) if len(labels) else 0.0
        if len(set(labels.tolist())) == 2:
            self.calibrated = Logistic(np.log1p(evidence)[:, None], labels)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        if self.calibrated is None:
            return np.full(len(evidence), self.share)
        return self.calibrated(np.log1p(evidence)[:, None])


def _leaning(totals: tuple[int, int]) -> Column:
    """Whether counts of a term make it a sign of toxic text, as ToxicityModel decides."""
    prior = SHARE * max(sum(totals), 1)
    alpha = SHARE * (F.col("toxic") + F.col("clean"))
    counts = [F.col(name) + alpha for name in ("toxic", "clean")]
    toxic, clean = (count / (F.lit(total + prior) - count) for count, total in zip(counts, totals))
    odds = F.log(toxic / clean)
    return (odds > 1) & (odds / F.sqrt(1 / counts[0] + 1 / counts[1]) >= MIN_Z * (1 - 1e-9))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, **options) -> ToxicityModel:
    """Fit on at most per_class toxic and per_class clean texts (labels.toxic 1 and 0).

    Texts are counted and scored where they lie. The driver gets the counts of the
    terms that lean to toxic text, however rare, and one number per text of the
    sample.
    """
    sample = labelled_texts(docs, labels, "toxic", per_class, **options)
    counted = sample.mapInArrow(_count, "term string, toxic long, clean long")
    counted = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counted = counted.where("toxic > 1 or term = ''").persist()
    totals = counted.where("term = ''").select("toxic", "clean").first()
    totals = tuple(totals) if totals else (0, 0)
    signs = counted.where((F.col("term") != "") & _leaning(totals)).collect()
    counted.unpersist()
    model = ToxicityModel({row.term: (row.toxic, row.clean) for row in signs}, totals)
    rated = sample.mapInArrow(lambda batches: _rate(batches, model), "label int, evidence double").collect()
    model.calibrate(np.array([x.evidence for x in rated]), np.array([x.label for x in rated], float))
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each word and each beginning; the empty term has the sum over all words."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            words = set(WORDS.findall((text.as_py() or "").lower()))
            counts[label].update({term for word in words for term in terms(word)})
            counts[label][""] += len(words)
        keys = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(keys, pa.string()), *(pa.array([counts[i][k] for k in keys], pa.int64()) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])


def _rate(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        evidence = [model.passages(text.as_py() or "")[1] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(evidence, pa.float64())], ["label", "evidence"])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, score, passages) of every row of docs; null texts count as empty.

    passages are the significant toxic ones: character offsets into the text
    and the significance.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            evidence, found = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                passages, total = model.passages(text)
                evidence.append(total)
                found.append(_placed(text, passages))
            columns = [batch.column("doc_id"), pa.array(model.score(np.array(evidence, float))), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "passages"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double, passages {PASSAGES}")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of docs that score below the threshold, columns unchanged."""
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [model.passages(text.as_py() or "")[1] for text in batch.column(position)]
            yield batch.filter(pa.array(model.score(np.array(evidence, float)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def _placed(text: str, passages: list[tuple[int, int, float]]) -> list[dict]:
    """Passages with character offsets in place of word numbers."""
    if not passages:
        return []
    words = [match.span() for match in WORDS.finditer(text)]
    return [
        {"start": words[min(a, len(words) - 1)][0], "stop": words[min(b, len(words) - 1)][1], "score": score}
        for a, b, score in passages
    ]
