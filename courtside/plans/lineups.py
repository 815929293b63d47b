"""Team cores: the largest groups of players who appear together in most games of a season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from courtside.plans.marts import played

CORES = ArrayType(
    StructType([StructField("players", StringType()), StructField("size", LongType()), StructField("games", LongType())])
)


def largest_groups(present: np.ndarray, games: np.ndarray, above: float) -> list[tuple[list[int], int]]:
    """Largest groups of columns that are all true in rows worth more than `above` games.

    present holds one row per line-up and one column per player, games the number
    of games of each line-up. Groups grow player by player in column order. Every
    larger group with an earlier player was then visited before, so a group that
    can't grow is one of the largest unless a group already found contains it.
    """
    found: list[tuple[frozenset[int], int]] = []

    def grow(group: list[int], rows: np.ndarray, later: list[int]) -> None:
        fits = [player for player in later if games[rows & present[:, player]].sum() > above]
        if any(known.issuperset(group + fits) for known, _ in found):
            return
        if not fits:
            found.append((frozenset(group), int(games[rows].sum())))
        for place, player in enumerate(fits):
            grow([*group, player], rows & present[:, player], fits[place + 1 :])

    grow([], np.ones(len(games), bool), list(range(present.shape[1])))
    return [(sorted(group), count) for group, count in found if group]


def frequent_lineups(stg_players: DataFrame) -> DataFrame:
    """(team_id, season, players, size, games, team_games) of every core of a team's season.

    A core is a group of players who all appear in more than half of the team's
    games, while no larger group around it does. Id 0 stands for unidentified
    people and is left out, as are rows without an id.

    Players below half of the games can't be in a core and go first. A game fields a
    limited number of players, so few are left, and Spark counts the games of each
    of their line-ups. A task then searches one season of a team in this short table
    of distinct line-ups, however many games it has.
    """
    season = ["team_id", "season"]
    seen = stg_players.where(played() & (F.col("player_id") != 0)).select(*season, "game_id", "player_id")
    totals = seen.groupBy(*season).agg(F.count_distinct("game_id").alias("team_games"))
    regulars = seen.groupBy(*season, "player_id").agg(F.count("*").alias("player_games"))
    same_season = F.col("s.team_id").eqNullSafe(F.col("t.team_id")) & F.col("s.season").eqNullSafe(F.col("t.season"))
    regulars = regulars.alias("s").join(totals.alias("t"), same_season).where("2 * player_games > team_games")
    regulars = regulars.select("s.*", "team_games").drop("player_games")
    same_player = same_season & (F.col("s.player_id") == F.col("t.player_id"))
    kept = seen.alias("s").join(regulars.alias("t"), same_player).select("s.*", "team_games")
    lineups = kept.groupBy(*season, "team_games", "game_id").agg(F.sort_array(F.collect_list("player_id")).alias("ids"))
    lineups = lineups.groupBy(*season, "team_games", "ids").agg(F.count("*").alias("games"))
    lineups = lineups.groupBy(*season, "team_games").agg(F.collect_list(F.struct("ids", "games")).alias("lineups"))

    @F.pandas_udf(CORES)
    def cores(seasons: pd.Series, team_games: pd.Series) -> pd.Series:
        return pd.Series([_season_cores(*season) for season in zip(seasons, team_games)], dtype=object)

    # Searching costs far more than these few bytes suggest, so the number of tasks is fixed.
    tasks = int(stg_players.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = lineups.repartition(tasks, *season).withColumn("core", F.explode(cores("lineups", "team_games")))
    return found.select(*season, "core.players", "core.size", "core.games", "team_games")


def _season_cores(lineups: list[dict], team_games: int) -> list[dict]:
    players = sorted({player for lineup in lineups for player in lineup["ids"]})
    present = np.array([np.isin(players, lineup["ids"]) for lineup in lineups])
    groups = largest_groups(present, np.array([lineup["games"] for lineup in lineups]), team_games / 2)
    return [
        {"players": ",".join(str(players[i]) for i in group), "size": len(group), "games": games}
        for group, games in groups
    ]
