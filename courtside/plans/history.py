"""Staging as it was: every version of both staged tables, and reads as of a load time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.plans.staging import LOAD_SEQUENCE, project_players, project_teams
from courtside.sources import sinks

PLAYER_HISTORY = "stg_player_history"
TEAM_HISTORY = "stg_team_history"


def versions(projected: DataFrame, key: str) -> DataFrame:
    """Each staged row with the period in which it was the current one.

    projected are raw rows as staged, with their load time. A version lasts from
    the load that made its values current (valid_from) to the next one
    (valid_to, null for today's row). The current row at any load time is the one
    that staging keeps of the rows loaded by then: a running maximum in its order,
    so one sort per id and game yields all versions. A later copy of the current
    row, or an older game date, begins none.
    """
    names = [name for name in projected.columns if name != LOAD_SEQUENCE]
    rest = [name for name in names if name != "game_date"]
    loads = Window.partitionBy(key, "game_id").orderBy(LOAD_SEQUENCE)
    best = F.max(F.struct("game_date", LOAD_SEQUENCE, *rest)).over(loads)
    current = projected.select(key, "game_id", LOAD_SEQUENCE, best.alias("best"))
    current = current.withColumn("row", F.struct(*[F.col(f"best.{name}").alias(name) for name in names]))
    begins = ~F.lag("row").over(loads).eqNullSafe(F.col("row"))
    begun = current.select(key, "game_id", LOAD_SEQUENCE, "row", begins.alias("begins")).where("begins")
    until = F.lead(LOAD_SEQUENCE).over(loads)
    return begun.select("row", F.col(LOAD_SEQUENCE).alias("valid_from"), until.alias("valid_to")).select(
        "row.*", "valid_from", "valid_to"
    )


def write_history(raw_players: DataFrame, raw_teams: DataFrame, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Publish both history tables under the warehouse folder and return them as written."""
    players = sinks.publish_table(
        versions(project_players(raw_players), "player_id"), f"{warehouse}/{PLAYER_HISTORY}", sort_by="player_id"
    )
    teams = sinks.publish_table(
        versions(project_teams(raw_teams), "team_id"), f"{warehouse}/{TEAM_HISTORY}", sort_by="team_id"
    )
    return players, teams


def staged_as_of(spark: SparkSession, warehouse: str, table: str, at: dt.datetime) -> DataFrame:
    """The staged rows of one history table as they were after all loads up to a time."""
    moment = F.lit(at).cast("timestamp")
    rows = sinks.read_table(spark, f"{warehouse}/{table}")
    current = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return rows.where(current).drop("valid_from", "valid_to")


def staging_history(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Versions of both tables in one list: table, id, game, period, date and points."""
    shown = ["table_name", "id", "game_id", "valid_from", "valid_to", "game_date", "points"]
    parts = [
        rows.select(F.lit(name), key, "game_id", "valid_from", "valid_to", "game_date", points).toDF(*shown)
        for rows, name, key, points in (
            (players, "stg_player", "player_id", "points"),
            (teams, "stg_team", "team_id", "team_score"),
        )
    ]
    return parts[0].unionByName(parts[1])
