"""Vector operators against brute force on small made-up vectors."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm.embedding_duplicates import near_embeddings, usable
from courtside.llm.hamming_search import nearest_codes, sign_code
from courtside.sources.scratch import Scratch


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 24))
    data = np.concatenate([centres, centres[:12] + rng.normal(size=(12, 24)) * 0.2, centres[:5], centres[5:8] * 3])
    rows = [(i, x.tolist(), "a", 1) for i, x in enumerate(data)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None, 1.0], [float("inf")] * 24]
    rows += [(100 + i, x, None, None) for i, x in enumerate(odd)] + [(None, centres[0].tolist(), "b", 2)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, code int").repartition(3)


def test_near_embeddings_equal_brute_force(vectors):
    rows = [r for r in vectors.collect() if r.vec_id is not None]
    good = [r for r in rows if r.vec_id < 100]
    ids = np.array([r.vec_id for r in good])
    unit = np.array([r.embedding for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    labels = ids
    while ((lower := np.where(linked, labels, 999).min(axis=1)) != labels).any():
        labels = lower
    want = {(i, n - 1, c, i == c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), labels.tolist())}
    want |= {(r.vec_id, 0, r.vec_id, True) for r in rows if r.vec_id >= 100} | {(None, 0, None, True)}
    assert set(map(tuple, near_embeddings(vectors).collect())) == want
    assert near_embeddings(vectors.limit(0)).isEmpty()


def test_near_embeddings_store_each_vector_once(spark, monkeypatch):
    stored = []

    def save(scratch, df, table, before=Scratch.save):
        kept = before(scratch, df, table)
        stored.extend(Path(name.removeprefix("file:")).stat().st_size for name in kept.inputFiles())
        return kept

    monkeypatch.setattr(Scratch, "save", save)
    data = np.random.default_rng(6).normal(size=(9000, 64)).astype(np.float32)
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "vec_id long, embedding array<float>")
    assert near_embeddings(rows).where("n_links = 0 and kept").count() == len(data)
    assert sum(stored) < 1.5 * data.nbytes


def test_nearest_codes_equal_brute_force(vectors):
    codes = vectors.select("vec_id", F.when(usable("embedding"), sign_code("embedding")).alias("bits"))
    found = nearest_codes(codes, F.col("vec_id") % 5 == 0, k=4, id_col="vec_id", code_col="bits")
    rows = sorted((i, bits) for i, bits in codes.collect() if i is not None and bits is not None)
    want = set()
    for query, bits in rows:
        if query % 5 == 0:
            near = sorted((bin((bits ^ other) & 2**64 - 1).count("1"), i) for i, other in rows if i != query)
            want |= {(query, rank, i, distance) for rank, (distance, i) in enumerate(near[:4], 1)}
    assert set(map(tuple, found.collect())) == want


def test_sign_codes_refuse_more_than_64_components(spark):
    vectors = lambda size: spark.createDataFrame([([1.0] * size,)], "v array<double>").select(sign_code("v"))
    assert vectors(64).first()[0] == -1
    with pytest.raises(Exception, match="at most 64 components"):
        vectors(65).collect()
