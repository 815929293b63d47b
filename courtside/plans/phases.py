"""Phases of a career: when a player's scoring level changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.plans.marts import played

# What one more phase has to save in squared points.
PHASE_COST = 500.0
PHASES = "player_id long, games long, cost double, phase_starts array<long>, phase_means array<double>"


def best_division(values: np.ndarray, phase_cost: float = PHASE_COST) -> list[int]:
    """Starts of the phases that divide a series at the least cost.

    The cost is the squared distance of each value from its phase's mean, plus
    phase_cost for every phase after the first. The best division of each
    beginning of the series follows from shorter ones. A start that is worse than
    the best by phase_cost can never catch up and is dropped, so stable careers
    take little more than linear time.
    """
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values * values))
    least = np.zeros(len(values) + 1)
    least[0] = -phase_cost
    came_from = np.zeros(len(values) + 1, int)
    starts = np.zeros(1, int)
    for end in range(1, len(values) + 1):
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = least[starts] + inside
        best = int(np.argmin(costs))
        least[end], came_from[end] = costs[best] + phase_cost, starts[best]
        starts = np.append(starts[costs <= least[end]], end)
    found, end = [], len(values)
    while end:
        end = int(came_from[end])
        found.append(end)
    return found[::-1]


def form_breaks(stg_players: DataFrame, phase_cost: float = PHASE_COST) -> DataFrame:
    """The phases into which each player's points divide best, one row per player.

    A series holds the points of all games played, by date (missing dates first),
    then game id. Returns its length, the cost of the best division, and for each
    phase its first game and mean points. Id 0 stands for unidentified people and
    is left out, as are rows without an id or points. A series is one career, which
    bounds what a task holds at a time.
    """
    games = stg_players.where(played() & F.col("points").isNotNull() & (F.col("player_id") != 0))
    dated = F.struct(F.col("game_date").isNotNull().alias("dated"), "game_date", "game_id", "points")
    series = games.groupBy("player_id").agg(F.sort_array(F.collect_list(dated)).alias("series"))
    series = series.select("player_id", F.col("series.game_id").alias("ids"), F.col("series.points").alias("points"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids, points in zip(batch.column("ids"), batch.column("points")):
                values = points.values.to_numpy(zero_copy_only=False)
                starts = best_division(values, phase_cost)
                phases = np.split(values, starts[1:])
                cost = sum(float(((x - x.mean()) ** 2).sum()) for x in phases) + phase_cost * (len(phases) - 1)
                rows.append((len(values), cost, [ids[i].as_py() for i in starts], [float(x.mean()) for x in phases]))
            kinds = pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64())
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            names = ["player_id", "games", "cost", "phase_starts", "phase_means"]
            yield pa.RecordBatch.from_arrays([batch.column("player_id"), *columns], names)

    return series.mapInArrow(run, PHASES)
