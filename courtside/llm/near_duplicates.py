"""Near-duplicate documents by SuperMinHash bands, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.minhash import band_keys, signature
from courtside.llm.shingles import shingle_sets
from courtside.sources.scratch import Scratch

# Documents compared with each other in one task, by expectation.
CHUNK = 384
COLUMNS = 4096


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of percent / 100 or more.

    Returns one row per row of docs: doc_id, n_shingles, component_id (the
    smallest id reachable over links, its own included), kept (whether the two
    ids are equal) and text_hash. Words are split at ASCII white space and
    compared without regard to the case of A-Z; a text with fewer than width
    words is one shingle. Null and empty texts have no shingles and no links.
    A row without an id has its group's component_id and is kept only if no row
    of the group has an id.

    Equal sets are first reduced to one. Sets that share a band of their
    signatures form candidate clusters (at a similarity of 0.75 two sets miss
    each other in all bands once in 200,000 times), and every link inside a
    cluster is decided on the full sets, in blocks of bounded size.
    """
    return _grouped(docs, id_col, text_col, width, percent).drop("component")


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 75) -> DataFrame:
    """The columns of near_duplicates, with the group's own name as component; it needs no ids."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).alias("text"),
    )
    sketches = scratch.save(
        rows.mapInArrow(
            lambda batches: _sketch(batches, width),
            "doc_id long, text_hash long, n_shingles long, node long, bands array<long>",
        ),
        "sketches",
    )
    # One node per distinct set, with the row its shingles can be read from.
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min(row).alias("row"), F.first("bands").alias("bands"))
        .select("node", "row.doc_id", "row.text_hash", "bands")
    )
    nodes = scratch.save(nodes, "nodes")
    clusters = _candidate_clusters(nodes)
    members = scratch.save(_with_shingles(rows, nodes, clusters, width), "members")
    components = _confirmed_components(members, percent)
    grouped = nodes.select("node", "doc_id").join(components.withColumnRenamed("id", "node"), "node")
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = grouped.join(lowest, "component").select("node", "component", "component_id")
    singles = nodes.join(grouped, "node", "left_anti")
    singles = singles.select("node", F.col("node").alias("component"), F.col("doc_id").alias("component_id"))
    result = sketches.join(grouped.unionByName(singles), "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash",
        "component",
    )
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return scratch.finish(result.select("doc_id", "n_shingles", "component_id", kept, "text_hash", "component"))


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """One row of docs from each group of near-duplicates, columns unchanged.

    It is a row with the group's smallest id, or any row where no row of the
    group has an id. Rows without shingles belong to no group and all stay.
    """
    found = _grouped(docs, id_col, text_col, **options).where("n_shingles > 0")
    rows = found.groupBy("component", "doc_id", "text_hash").count()
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "count")).alias("row")
    first = rows.groupBy("component").agg(first).select("row.*")
    names = [F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text")]
    first = first.select(*names, "count").checkpoint()
    same_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_text"))
    dropped = rows.join(first, same_row, "left_anti").select(*names)
    same = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_text"))
    repeated = first.where("count > 1").select("_id", "_text")
    if repeated.isEmpty():
        return docs.join(dropped, same, "left_anti")
    copies = docs.join(repeated, same, "left_semi").withColumn("_text", F.xxhash64(text_col))
    single = copies.dropDuplicates([id_col, "_text"]).drop("_text")
    return docs.join(dropped.unionByName(repeated), same, "left_anti").unionByName(single)


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, bands = [], [], []
        for items in shingle_sets(batch.column("text"), width):
            sizes.append(len(items))
            nodes.append(_node(items))
            bands.append(band_keys(signature(items)).view(np.int64) if len(items) else None)
        columns = [
            batch.column("doc_id"),
            batch.column("text_hash"),
            pa.array(sizes, pa.int64()),
            pa.array(nodes, pa.int64()),
            pa.array(bands, pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "node", "bands"])


def _node(items: np.ndarray) -> int | None:
    """A 64-bit name of a shingle set; two different sets share one with odds of 2**-64."""
    return xxhash.xxh3_64_intdigest(items.tobytes()) - 2**63 if len(items) else None


def _candidate_clusters(nodes: DataFrame) -> DataFrame:
    """(id, cluster) of the nodes that share a band with another node.

    Each band value links its nodes to the smallest of them, so a value that a
    million nodes share gives a million links, not their square.
    """
    bands = nodes.select(F.col("node").alias("id"), F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    links = bands.join(hubs, "band").where("id > hub").select("id", "hub")
    return connected_components(links).withColumnRenamed("component", "cluster")


def _with_shingles(rows: DataFrame, nodes: DataFrame, clusters: DataFrame, width: int) -> DataFrame:
    """(cluster, chunk, chunks, id, items) of the clustered nodes.

    A cluster is dealt at random into chunks of about CHUNK nodes.
    """
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int").alias("chunk")
    places = clusters.join(sizes, "cluster").select("id", "cluster", chunk, "chunks")
    places = places.join(nodes.select(F.col("node").alias("id"), "doc_id", F.col("text_hash").alias("hash")), "id")
    same = (rows.text_hash == places.hash) & rows.doc_id.eqNullSafe(places.doc_id)
    texts = rows.join(places, same).select("cluster", "chunk", "chunks", "id", "text")
    return texts.mapInArrow(
        lambda batches: _shingle_rows(batches, width),
        "cluster long, chunk int, chunks int, id long, items array<long>",
    )


def _shingle_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    names = ["cluster", "chunk", "chunks", "id"]
    for batch in batches:
        items = [x.view(np.int64) for x in shingle_sets(batch.column("text"), width)]
        columns = [batch.column(name) for name in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(items, pa.list_(pa.int64()))], [*names, "items"])


def _confirmed_components(members: DataFrame, percent: int) -> DataFrame:
    """Components of the links confirmed on full sets, inside each cluster.

    First every chunk is compared with itself and with the cluster's first
    chunk. In a group of near copies that already connects nearly all. What is
    outside the cluster's largest component then is compared with the whole
    cluster; two documents inside it need no comparison any more.
    """
    compare = lambda blocks: blocks.groupBy("cluster", "one", "other").applyInArrow(
        lambda table: _linked(table, percent), "a long, b long"
    )
    others = F.when(F.col("chunk") == 0, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("chunk"))
    first = compare(members.select("cluster", F.lit(0).alias("one"), F.explode(others).alias("other"), "id", "items"))
    first = first.checkpoint()
    large = members.where("chunks > 1")
    if large.isEmpty():
        return connected_components(first)
    found = connected_components(first)
    placed = large.select("cluster", "id").join(found, "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id")).checkpoint()
    largest = placed.groupBy("cluster", "component").count().groupBy("cluster")
    largest = largest.agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    open_ids = placed.join(largest, "cluster").where("component <> largest").select("cluster", "id")
    sizes = open_ids.groupBy("cluster").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("open_chunks"))
    one = F.pmod(F.xxhash64("id"), F.col("open_chunks")).cast("int").alias("one")
    every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    each = F.explode(F.sequence(F.lit(0), F.col("open_chunks") - 1)).alias("one")
    large = large.join(sizes, "cluster")
    blocks = (
        large.join(open_ids.select("id"), "id", "left_semi")
        .select("cluster", one, every, "id", "items")
        .unionByName(large.select("cluster", each, F.col("chunk").alias("other"), "id", "items"))
    )
    return connected_components(first.unionByName(compare(blocks)))


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect what is similar in one block: each id with its component's smallest."""
    ids, where = np.unique(table.column("id").to_numpy(), return_index=True)
    items = table.column("items").combine_chunks().take(pa.array(where))
    sizes = items.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, code, count = np.unique(items.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    rank = np.cumsum(count > 1) - 1
    owner, code = owner[shared], rank[code[shared]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int((count > 1).sum()), COLUMNS):
        first, last = np.searchsorted(code, [start, start + COLUMNS])
        part = np.zeros((len(ids), COLUMNS), np.float32)
        part[owner[first:last], code[first:last] - start] = 1
        common += part @ part.T
    common = np.rint(common).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    labels = np.arange(len(ids))
    while True:
        lower = np.where(linked, labels[None, :], len(ids)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            break
        labels = lower
    moved = labels < np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[labels[moved]]})
