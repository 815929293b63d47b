"""Approximate aggregates: distinct counts by sketch, and quantiles.

Both run as ordinary grouped aggregations with small buffers (HyperLogLog++
for distinct counts, counts per value for percentiles), merged after the
shuffle. A hot key, such as the feed's placeholder athlete, is summarised
within each map task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.plans.marts import played

# Relative standard deviation of the distinct-count sketch: 1% keeps 95% of
# estimates within about 2% of the truth.
DISTINCT_RSD = 0.02
QUANTILES = (0.5, 0.9, 0.99)


def approx_games_played(raw_players: DataFrame) -> DataFrame:
    """Estimated distinct games per athlete over the whole raw table."""
    return (
        raw_players.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(F.approx_count_distinct("game_id", DISTINCT_RSD).cast("long").alias("approx_games"))
    )


def approx_distinct_athletes(raw_players: DataFrame) -> DataFrame:
    """Estimated distinct athletes per season of the raw table."""
    return raw_players.groupBy("season").agg(
        F.approx_count_distinct("athlete_id", DISTINCT_RSD).cast("long").alias("approx_athletes")
    )


def approx_points_quantiles(
    stg_players: DataFrame,
    directory: DataFrame,
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Scoring percentiles per position over played games.

    A player's position is the one in the player directory (the newest
    staged row), joined on player_id. Games are first counted per player and
    points, so a player with very many games brings few rows to the join, and
    the percentiles weigh each of the few distinct points by its count.
    """
    positions = directory.where(F.col("player_position").isNotNull()).select(
        "player_id", "player_position"
    )
    games = stg_players.where(played() & F.col("points").isNotNull())
    games = games.groupBy("player_id", "points").agg(F.count("*").alias("_games"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = (
        games.join(positions, "player_id")
        .groupBy("player_position")
        .agg(F.percentile("points", qs, F.col("_games")).alias("_values"))
    )
    return summary.select(
        "player_position",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("points_q"))).alias("z"),
    ).select("player_position", F.col("z.q").alias("q"), F.col("z.points_q").cast("double").alias("points_q"))
