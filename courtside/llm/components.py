"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _digest(links: DataFrame) -> tuple:
    hashes = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashes)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every end of a link; component is its smallest id.

    links has two columns of ids. Alternates between hanging each node's larger
    neighbours and its smaller neighbours on the smallest of them, until
    nothing changes; each step keeps the number of links at most as it was,
    and the number of steps grows with the logarithm of the graph's size. Links
    of a node with very many neighbours are spread by the adaptive skew join.
    """
    first, second = links.columns
    a, b = F.greatest(first, second), F.least(first, second)
    links = links.select(a.alias("a"), b.alias("b")).where("a > b").distinct().checkpoint()
    before = _digest(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(lowest, "a")
        hung = larger.select(F.col("far").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        roots = lowest.select("a", F.col("low").alias("b"))
        links = smaller.where("a > b").unionByName(roots).distinct().checkpoint()
        after = _digest(links)
        if after == before:
            break
        before = after
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each id to the smallest of its component, for links within one task."""
    ids, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    one, other = ends[: len(a)], ends[len(a) :]
    labels = np.arange(len(ids))
    while True:
        lower = labels.copy()
        np.minimum.at(lower, one, labels[other])
        np.minimum.at(lower, other, labels[one])
        lower = lower[lower]
        if (lower == labels).all():
            moved = labels < np.arange(len(ids))
            return ids[moved], ids[labels[moved]]
        labels = lower
