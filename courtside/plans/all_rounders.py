"""All-round players: those whom nobody beats in every statistic at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.sources.scratch import Scratch

AVERAGES = ["avg_points", "avg_rebounds", "avg_assists", "avg_steals", "avg_blocks"]

# How many tables of unbeaten rows one task merges.
MERGED = 8


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Distinct rows of points that no other row beats.

    A row beats another if it is at least as high everywhere and higher somewhere.
    It then also comes first in descending order, so the first row left is never
    beaten, and each pass drops what that row beats.
    """
    rest, found = np.unique(points, axis=0)[::-1], []
    while len(rest):
        found.append(rest[0])
        rest = rest[(rest > rest[0]).any(axis=1)]
    return np.array(found).reshape(-1, points.shape[1])


def unbeaten_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of df that no row beats in the given columns; rows with a null take no part.

    Every task first reduces its rows to the unbeaten ones, and these are merged
    over a few shuffles into ever fewer tasks. A task holds one Arrow batch and its
    unbeaten rows, whose number grows with a power of the logarithm of the input
    where the columns are not opposed to each other. Equal rows stay or go together.
    """
    columns = list(columns)
    values = df.dropna(subset=columns).select(*[F.col(name).cast("double") for name in columns])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty((0, len(columns)))
        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            found = unbeaten(np.concatenate((found, rows)))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T], columns)

    best = values.mapInArrow(reduce, values.schema)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while tasks > 1:
        tasks = -(-tasks // MERGED)
        best = best.repartition(tasks).mapInArrow(reduce, values.schema)
    return df.join(best, columns, "left_semi")


def all_round_players(players: DataFrame, min_games: int = 10) -> DataFrame:
    """Players of the career mart whom nobody beats in all five averages together.

    Only players with more than min_games games count; id 0 stands for unidentified
    people and is left out.
    """
    columns = ["player_id", "player_name", *AVERAGES]
    known = players.where((F.col("games_played") > min_games) & (F.col("player_id") != 0)).select(*columns)
    scratch = Scratch(players.sparkSession, "all-rounders")
    return scratch.finish(unbeaten_rows(scratch.save(known, "known"), AVERAGES).select(*columns))
