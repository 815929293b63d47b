"""Embeddings that nearly coincide, by a pigeonhole join over rotated subspaces.

Two unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c. Cut into blocks after a common rotation, they must come within their
share of it in at least one block. Each block is joined by range on its own, and
every pair within the share is verified on the whole vectors.

The vectors are stored once, in tiles, and every tile meets every other by
reading both again. What is written therefore grows with the vectors, not with
the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from courtside.llm.components import connected_components, star_links
from courtside.sources.scratch import Scratch

BLOCKS = 4
# Vectors are compared tile by tile; a tile holds this many bytes of them at most.
TILE_BYTES = 1 << 21
# Pairs of tiles that a task holds at a time.
TILE_PAIRS = 4
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
NEAR_ROWS = 256
PAIRS = 1 << 16
SLACK = 1e-9


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(31).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def usable(vector: str | Column) -> Column:
    """Whether an embedding is non-null, finite and not zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_embeddings(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """Group vectors linked by a cosine of at least the given one.

    Returns per row of vectors: vec_id, n_links (other rows linked directly),
    component_id (the smallest id reachable over links, its own included) and
    kept (whether the two are equal). Vectors that are null, zero or not finite,
    and rows without an id, have no links. Equal vectors are compared once and
    counted as often as they occur. Only vectors of one length can be linked.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "near-embeddings")
    single = vectors.select(vector_col).schema[0].dataType == ArrayType(FloatType())
    v = F.col(vector_col) if single else F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), v.alias("v"))
    good = rows.where(F.col("vec_id").isNotNull() & usable("v"))
    # Equal vectors are found by 128 bits of hashes, so that only one of them is moved.
    good = good.select("*", F.xxhash64("v").alias("k1"), F.xxhash64(F.lit(1), "v").alias("k2"))
    distinct = good.groupBy("k1", "k2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min_by("v", "vec_id").alias("v")
    )
    tiles = distinct.mapInArrow(_tiles, "size int, k1 binary, k2 binary, id binary, copies binary, v binary")
    tiles = scratch.save(tiles.withColumn("tile", F.monotonically_increasing_id()), "tiles")
    distinct = tiles.drop("v").mapInArrow(_members, "k1 long, k2 long, id long, copies long")
    one, other = (
        tiles.select(*[F.col(name).alias(f"{side}_{name}") for name in ("tile", "size", "id", "copies", "v")])
        for side in ("one", "other")
    )
    met = one.hint("shuffle_replicate_nl").join(other, F.col("one_tile") <= F.col("other_tile"))
    share = (2 - 2 * cosine) / BLOCKS
    found = met.mapInArrow(lambda batches: _links(batches, cosine, share), "id long, other long, links long")
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(TILE_PAIRS))
    try:
        found = scratch.save(found, "links")
    finally:
        spark.conf.set(BATCH_CONF, before)
    counts = found.where("links > 0").groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("other is not null").select("id", "other"))
    named = (
        distinct.join(counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "k1",
            "k2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    matched = good.drop("v").join(named, ["k1", "k2"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where(~(F.col("vec_id").isNotNull() & usable("v")))
    alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return scratch.finish(matched.unionByName(alone).withColumn("kept", kept))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length packed into rows of bounded size, with their keys, ids and copies."""
    names = ["k1", "k2", "id", "copies"]
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def pack(size: int, least: int) -> Iterator[pa.RecordBatch]:
        """Tiles of the waiting vectors, as long as at least so many are left."""
        facts, data = (np.concatenate(x) for x in zip(*waiting[size]))
        full = max(TILE_BYTES // (size * data.itemsize), 1)
        while len(data) >= (least or full):
            blobs = [*(np.ascontiguousarray(x).tobytes() for x in facts[:full].T), data[:full].tobytes()]
            columns = [pa.array([size], pa.int32()), *(pa.array([x], pa.binary()) for x in blobs)]
            yield pa.RecordBatch.from_arrays(columns, ["size", *names, "v"])
            facts, data = facts[full:], data[full:]
        waiting[size] = [(facts, data)]

    for batch in batches:
        vectors = batch.column("v")
        sizes = vectors.value_lengths().to_numpy()
        facts = np.column_stack([batch.column(name).to_numpy() for name in names])
        for size in np.unique(sizes).tolist():
            chosen = np.flatnonzero(sizes == size)
            data = vectors.take(pa.array(chosen)).flatten().to_numpy().reshape(-1, size)
            waiting.setdefault(size, []).append((facts[chosen], data))
            yield from pack(size, 0)
    for size in waiting:
        yield from pack(size, 1)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys, ids and copies of the vectors in tiles, one row per vector."""
    names = ["k1", "k2", "id", "copies"]
    for batch in batches:
        for row in range(len(batch)):
            columns = [pa.array(np.frombuffer(batch.column(name)[row].as_py(), np.int64)) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names)


def _links(batches: Iterator[pa.RecordBatch], cosine: float, share: float) -> Iterator[pa.RecordBatch]:
    """Per vector its number of links in a pair of tiles, and links that connect what is linked there."""
    for batch in batches:
        for row in batch.to_pylist():
            size = row["one_size"]
            if size != row["other_size"]:
                continue
            same = row["one_tile"] == row["other_tile"]
            sides = []
            for side in ("one",) if same else ("one", "other"):
                ids, copies = (np.frombuffer(row[f"{side}_{name}"], np.int64) for name in ("id", "copies"))
                kind = np.float32 if len(row[f"{side}_v"]) == len(ids) * size * 4 else np.float64
                data = np.frombuffer(row[f"{side}_v"], kind).reshape(-1, size).astype(np.float64)
                unit = data / np.linalg.norm(data, axis=1, keepdims=True)
                sides.append((ids, copies, unit, unit @ rotation(size)))
            yield _tile_links(sides[0], sides[-1], same, cosine, share)


def _tile_links(one: tuple, other: tuple, same: bool, cosine: float, share: float) -> pa.RecordBatch:
    """Links between two tiles. A pair is counted in the first block in which it is within the share."""
    (ids, copies, unit, turned), (far_ids, far_copies, far_unit, far_turned) = one, other
    counts, far_counts = np.zeros(len(ids), np.int64), np.zeros(len(far_ids), np.int64)
    cuts = np.cumsum([0, *(len(x) for x in np.array_split(np.arange(unit.shape[1]), BLOCKS))])
    # With fewer components than blocks the last blocks are empty.
    cuts = np.unique(cuts)
    stars: list[tuple[np.ndarray, np.ndarray]] = []
    for block, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        # The product of these is the squared distance within the block.
        part, far = turned[:, low:high], far_turned[:, low:high]
        length, far_length = (part**2).sum(axis=1), (far**2).sum(axis=1)
        left = np.column_stack((-2 * part, length, np.ones(len(part)))).astype(np.float32)
        right = np.column_stack((far, np.ones(len(far)), far_length)).astype(np.float32).T
        for start in range(0, len(left), NEAR_ROWS):
            hits = np.flatnonzero(left[start : start + NEAR_ROWS] @ right <= share + 1e-5)
            for first in range(0, len(hits), PAIRS):
                a, b = np.divmod(hits[first : first + PAIRS], len(far_ids))
                a += start
                linked = (ids[a] != far_ids[b]) & (np.einsum("ij,ij->i", unit[a], far_unit[b]) >= cosine)
                a, b = a[linked], b[linked]
                within = np.add.reduceat((turned[a] - far_turned[b]) ** 2, cuts[:-1], axis=1) <= share + SLACK
                mine = within.argmax(axis=1) == block
                a, b = a[mine], b[mine]
                np.add.at(counts, a, far_copies[b])
                if not same:
                    np.add.at(far_counts, b, copies[a])
                if len(a):
                    stars.append(star_links(ids[a], far_ids[b]))
    near, far = star_links(*map(np.concatenate, zip(*stars))) if stars else (ids[:0], ids[:0])
    seen, far_seen = np.flatnonzero(counts), np.flatnonzero(far_counts)
    named = np.concatenate((ids[seen], far_ids[far_seen]))
    links = np.concatenate((counts[seen], far_counts[far_seen], np.zeros(len(near), np.int64)))
    ends = pa.array([None] * len(named) + far.tolist(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate((named, near))), ends, pa.array(links)], ["id", "other", "links"])
