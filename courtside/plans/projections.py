"""Scoring averages expected in a coming season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.plans.marts import played


def project_player_scoring(stg_players: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Points a game expected in each given season of players who scored in the season before.

    A player's average over all earlier games is drawn towards the mean of all
    players: the fewer the games, and the more a player's games differ compared
    with the players themselves, the further. Both variances are estimated from
    the games before the season, so later ones play no part.
    """
    games = stg_players.where(F.col("player_id").isNotNull() & F.col("points").isNotNull() & played())
    by_season = games.groupBy("player_id", "season").agg(
        F.count("*").alias("n"), F.sum("points").alias("total"), F.sum(F.col("points") ** 2).alias("squares")
    )
    coming = F.explode(F.array(*[F.lit(float(season)) for season in seasons])).alias("coming")
    past = by_season.select("*", coming).where(F.col("season") < F.col("coming"))
    careers = past.groupBy("player_id", "coming").agg(
        *[F.sum(name).alias(name) for name in ("n", "total", "squares")], F.max("season").alias("latest")
    )
    # One row per coming season: sums for an analysis of variance between and within players.
    league = careers.groupBy(F.col("coming").alias("season")).agg(
        F.count("*").alias("players"),
        F.sum("n").alias("games"),
        F.sum(F.col("n") * F.col("n")).alias("games_squared"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.sum(F.col("squares") - F.col("total") ** 2 / F.col("n")).alias("inside"),
        (F.sum(F.col("total") ** 2 / F.col("n")) - F.sum("total") ** 2 / F.sum("n")).alias("across"),
    )
    within = F.col("inside") / F.greatest(F.col("games") - F.col("players"), F.lit(1))
    spread = F.greatest(F.col("games") - F.col("games_squared") / F.col("games"), F.lit(1.0))
    between = F.greatest((F.col("across") - (F.col("players") - 1) * within) / spread, F.lit(0.0))
    league = league.select("season", "mean", within.alias("within"), between.alias("between"))
    weight = F.col("n") * F.col("between")
    weight = F.coalesce(F.try_divide(weight, weight + F.col("within")), F.lit(0.0))
    expected = F.col("mean") + weight * (F.col("total") / F.col("n") - F.col("mean"))
    active = careers.where(F.col("latest") == F.col("coming") - 1)
    return active.join(league, F.col("coming") == F.col("season")).select(
        "player_id", "season", F.greatest(expected, F.lit(0.0)).alias("projected_points")
    )
