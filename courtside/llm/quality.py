"""Text quality by compression with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.labelled import Logistic, labelled_texts

DICTIONARY_BYTES = 112_640
LEVEL = 3
# A dictionary learns from a text of up to this size as a whole, and from evenly
# spread pieces of a longer one, which have this size together.
SAMPLE_TEXT_BYTES = 20_000
PIECES = 5


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """One compressor per worker process and dictionary."""
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data)


class QualityModel:
    """Scores texts by how much better one of two dictionaries compresses them."""

    def __init__(self, good: list[bytes], bad: list[bytes]):
        self.good, self.bad = _dictionary(good), _dictionary(bad)
        self.calibrated: Logistic | None = None
        self.share = 0.5

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        self.share = float(labels.mean()) if len(labels) else 0.5
        if len(set(labels.tolist())) == 2:
            self.calibrated = Logistic(features, labels)

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Normalised size difference, compression ratio and length, with their products."""
        good, bad = compressor(self.good).compress, compressor(self.bad).compress
        sizes = np.array([(len(good(x)), len(bad(x)), len(x)) for x in texts], float).reshape(-1, 3)
        difference = (sizes[:, 0] - sizes[:, 1]) / (sizes[:, 0] + sizes[:, 1])
        ratio = np.log((sizes[:, :2].min(axis=1) + 20) / (sizes[:, 2] + 20))
        length = np.log(sizes[:, 2] + 20)
        plain = np.column_stack((difference, ratio, length))
        crossed = np.column_stack((difference * ratio, difference * length, ratio * length))
        return np.column_stack((plain, plain**2, crossed))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Likelihood of good quality, 0 to 1; without both labels, the sample's share."""
        if self.calibrated is None or not texts:
            return np.full(len(texts), self.share)
        return self.calibrated(self.features(texts))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; none from too few or too short samples."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000, **options) -> QualityModel:
    """Fit on at most per_class good and per_class bad texts (labels.quality 1 and 0) of any length.

    The driver gets at most SAMPLE_TEXT_BYTES of each text for the dictionaries;
    the features are computed from the whole texts, where they lie.
    """
    sample = labelled_texts(docs, labels, "quality", per_class, **options).where(F.octet_length("text") > 0)
    parts = sample.select(F.xxhash64("text").alias("place"), "label", "text")
    parts = parts.mapInArrow(_pieces, "place long, label int, number int, piece binary").collect()
    parts.sort(key=lambda row: (row.place, row.number))
    model = QualityModel(*([bytes(row.piece) for row in parts if row.label == label] for label in (1, 0)))
    rows = sample.mapInArrow(lambda batches: _measure(batches, model), "label int, features array<double>").collect()
    rows.sort()
    model.calibrate(np.array([row.features for row in rows]), np.array([row.label for row in rows], float))
    return model


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as a whole, or evenly spread pieces of a long one."""
    names = ["place", "label", "number", "piece"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    for batch in batches:
        rows = []
        for place, label, text in zip(*(batch.column(name) for name in ("place", "label", "text"))):
            data, size = text.as_py().encode(), SAMPLE_TEXT_BYTES // PIECES
            if len(data) <= SAMPLE_TEXT_BYTES:
                found = [data]
            else:
                starts = [(len(data) - size) * number // (PIECES - 1) for number in range(PIECES)]
                found = [data[start : start + size] for start in starts]
            rows += [(place.as_py(), label.as_py(), number, piece) for number, piece in enumerate(found)]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)


def _measure(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [model.features([text.as_py().encode()])[0].tolist() for text in batch.column("text")]
        columns = [batch.column("label"), pa.array(features, pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["label", "features"])


def score_quality(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, score) of every row of docs from its whole text; null texts count as empty."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [(x.as_py() or "").encode() for x in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(texts))], ["doc_id", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double")
