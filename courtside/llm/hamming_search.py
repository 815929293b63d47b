"""Exact nearest neighbours of binary codes by incremental multi-index hashing."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.scratch import Scratch

SEGMENTS = 4
SEGMENT_BITS = 16
# Codes in one index and queries asked of it in one task, by expectation.
BLOCK_CODES = 1 << 16
BLOCK_QUERIES = 1 << 12
# Looked-up buckets handled at once.
LOOKUPS = 1 << 21


def sign_code(vector: str) -> Column:
    """The signs of up to 64 components as the bits of a long; null for a null vector or component.

    A longer vector is an error, as its first components would be lost.
    """
    start = F.lit(0).cast("long")
    code = F.aggregate(vector, start, lambda bits, x: F.shiftleft(bits, 1).bitwiseOR((x > 0).cast("long")))
    error = F.raise_error(F.lit("sign codes hold at most 64 components")).cast("long")
    return F.when(F.size(vector) > 64, error).otherwise(code)


def nearest_codes(codes: DataFrame, queries: Column, k: int = 10, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """The k rows nearest to each query row by Hamming distance of 64-bit codes, the row itself left out.

    queries selects the query rows of codes. Returns query_id, rank (from 1),
    neighbour_id and distance; equal distances rank by id. Rows without a code
    or an id take no part; a table with fewer than k other rows gives what there
    is. Equal codes are indexed and searched once, with their k + 1 smallest ids.
    """
    scratch = Scratch(codes.sparkSession, "nearest-codes")
    rows = codes.select(
        F.col(id_col).cast("long").alias("id"), F.col(code_col).cast("long").alias("code"), queries.alias("asked")
    ).where("id is not null and code is not null")
    rows = scratch.save(rows, "rows")
    first = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = rows.select("code", "id").distinct().withColumn("place", first).where(F.col("place") <= k + 1)
    index = index.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    index = scratch.save(index, "index")
    asked = rows.where("asked").select("code").distinct()
    blocks = -(-index.count() // BLOCK_CODES) or 1
    groups = -(-asked.count() // BLOCK_QUERIES) or 1
    number = lambda total: F.pmod(F.xxhash64("code"), F.lit(total)).cast("int")
    every = lambda total: F.explode(F.sequence(F.lit(0), F.lit(total - 1)))
    held = index.select("code", "ids", number(blocks).alias("block"), every(groups).alias("group"))
    nothing = F.lit(None).cast("array<bigint>").alias("ids")
    wanted = asked.select("code", nothing, every(blocks).alias("block"), number(groups).alias("group"))
    found = held.unionByName(wanted).groupBy("block", "group").applyInArrow(
        lambda table: _search(table, k + 1), "query long, distance int, id long"
    )
    best = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    found = found.withColumn("place", best).where(F.col("place") <= k + 1).drop("place")
    near = rows.where("asked").select(F.col("id").alias("query_id"), "code").distinct()
    near = near.join(found, near.code == found["query"]).where("query_id <> id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    near = near.withColumn("rank", rank).where(F.col("rank") <= k)
    return scratch.finish(near.select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance"))


@lru_cache(maxsize=None)
def flips(radius: int) -> np.ndarray:
    """All patterns of radius set bits in one segment."""
    patterns = np.arange(1 << SEGMENT_BITS)
    return patterns[np.bitwise_count(patterns) == radius]


def _search(table: pa.Table, k: int) -> pa.Table:
    """The k nearest ids to every query code in one block of codes.

    Codes are indexed by each of their segments. Looking up all segment values
    at distances up to r finds every code within SEGMENTS * (r + 1) - 1 bits, so
    a query is done once its kth distance is within that; r grows until then.
    """
    stored = table.column("ids").is_valid().to_numpy()
    every = table.column("code").to_numpy().view(np.uint64)
    codes, queries = every[stored], every[~stored]
    ids = [x for x in table.column("ids").to_pylist() if x is not None]
    copies = np.array([len(x) for x in ids], np.int64)
    shifts = np.arange(SEGMENTS, dtype=np.uint64) * np.uint64(SEGMENT_BITS)
    mask = np.uint64((1 << SEGMENT_BITS) - 1)
    segments = [(codes >> shift & mask).astype(np.int64) for shift in shifts]
    orders = [np.argsort(x, kind="stable") for x in segments]
    starts = [np.searchsorted(x[o], np.arange((1 << SEGMENT_BITS) + 1)) for x, o in zip(segments, orders)]
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    step = max(1, LOOKUPS // max(len(codes), 1 << 12))
    for first in range(0, len(queries) if len(codes) else 0, step):
        part = queries[first : first + step]
        distance = np.full((len(part), len(codes)), 255, np.uint8)
        active = np.arange(len(part))
        for radius in range(SEGMENT_BITS + 1):
            for shift, order, start in zip(shifts, orders, starts):
                values = (part[active] >> shift & mask).astype(np.int64)[:, None] ^ flips(radius)
                counts = (start[values + 1] - start[values]).ravel()
                hit = np.flatnonzero(counts)
                counts = counts[hit]
                base = start[values.ravel()[hit]] - np.cumsum(counts) + counts
                who = np.repeat(active[hit // values.shape[1]], counts)
                which = order[np.repeat(base, counts) + np.arange(len(who))]
                distance[who, which] = np.bitwise_count(part[who] ^ codes[which])
            covered = SEGMENTS * (radius + 1) - 1
            within = (distance[active] <= covered) @ copies
            active = active[within < k]
            if not len(active):
                break
        nearest = np.sort(distance, axis=1)[:, min(k, len(codes)) - 1]
        who, which = np.nonzero((distance <= nearest[:, None]) & (distance < 255))
        out.append((part[who], distance[who, which], which))
    rows = [(q, d, x) for a, b, c in out for q, d, w in zip(a.view(np.int64).tolist(), b.tolist(), c.tolist()) for x in ids[w]]
    rows.sort()
    kept, seen = [], (None, 0)
    for row in rows:
        seen = (row[0], seen[1] + 1 if seen[0] == row[0] else 1)
        if seen[1] <= k:
            kept.append(row)
    columns = list(zip(*kept)) or [(), (), ()]
    kinds = pa.int64(), pa.int32(), pa.int64()
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query", "distance", "id"])
