"""Marts kept up to date from newly loaded rows, without reading all games again.

Beside each mart lies a table of totals: per id, sums and highest values of its
staged rows. A newly loaded row may replace an earlier version of a game, so an
update takes the old version's values back and adds the new ones. Only highest
values can't be taken back; where one is lost, that id's games are read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.plans import marts, staging
from courtside.session import checkpoint_dir
from courtside.sources import sinks


@dataclass(frozen=True)
class Mart:
    """What a mart is made of: its id, raw id column, staging, totals and figures."""

    name: str
    key: str
    raw_key: str
    stage: Callable[[DataFrame], DataFrame]
    sums: Callable[[], dict[str, Column]]
    tops: Callable[[], dict[str, Column]]
    figures: Callable[[DataFrame, Column], DataFrame]

    def totals(self, raw: DataFrame) -> DataFrame:
        return marts.totals(self.stage(raw), self.key, self.sums(), self.tops())


PLAYERS = Mart(
    "player_info", "player_id", "athlete_id", staging.stage_players, marts.player_sums, marts.player_tops, marts.player_figures
)
TEAMS = Mart("team_info", "team_id", "team_id", staging.stage_teams, marts.team_sums, marts.team_tops, marts.team_figures)


def _totals_table(mart: Mart, warehouse: str) -> str:
    return f"{warehouse}/{mart.name}_totals"


def _publish(mart: Mart, totals: DataFrame, warehouse: str) -> DataFrame:
    """Publish the totals, then the mart that follows from them."""
    kept = sinks.publish_table(totals, _totals_table(mart, warehouse), sort_by=mart.key)
    sinks.publish_table(mart.figures(kept, F.col("updated_at")), f"{warehouse}/{mart.name}", sort_by=mart.key)
    return kept


def start_mart(mart: Mart, raw: DataFrame, until: dt.datetime, warehouse: str) -> DataFrame:
    """Build a mart and its totals from all raw rows loaded before a time; returns the totals."""
    moment = F.lit(until).cast("timestamp")
    totals = mart.totals(raw.where(F.col("loaded_at") < moment))
    return _publish(
        mart,
        totals.select(
            "*",
            F.lit(None).cast("timestamp").alias("last_load"),
            moment.alias("updated_at"),
            moment.alias("loaded_until"),
        ),
        warehouse,
    )


def earlier_versions(mart: Mart, old: DataFrame, new: DataFrame) -> DataFrame:
    """Old raw rows that new ones may replace: those of the same id and game.

    The short list of new games goes to the old rows first, so that only rows of
    these games are moved to be joined.
    """
    of_games = old.join(F.broadcast(new.select("game_id").distinct()), "game_id", "left_semi")
    keys = [mart.raw_key, "game_id"]
    return of_games.join(new.select(*keys).distinct(), keys, "left_semi").select(old.columns)


def update_mart(mart: Mart, raw: DataFrame, until: dt.datetime, warehouse: str) -> DataFrame:
    """Bring a mart up to the raw rows loaded before a time; returns the totals.

    The rows since the last update are new. Ids without any keep their row, its
    updated_at included. The totals know up to when they hold all loads and are
    replaced in one piece, so an update that is repeated, or stopped and started
    again, adds nothing twice.
    """
    spark, moment = raw.sparkSession, F.lit(until).cast("timestamp")
    checkpoint_dir(spark)
    before = sinks.read_table(spark, _totals_table(mart, warehouse))
    since = before.agg(F.max("loaded_until")).first()[0]
    if since is None:
        return start_mart(mart, raw, until, warehouse)
    since = F.lit(since)
    is_new = (F.col("loaded_at") >= since) & (F.col("loaded_at") < moment)
    new = raw.where(is_new & F.col(mart.raw_key).isNotNull())
    met = earlier_versions(mart, raw.where(F.col("loaded_at") < since), new)
    changes = _changes(mart, mart.stage(met), mart.stage(met.unionByName(new)))
    loads = new.groupBy(F.col(mart.raw_key).alias(mart.key)).agg(F.max("loaded_at").alias("_load"))
    joined = before.join(changes.join(loads, mart.key), mart.key, "full")

    lost = F.lit(False)
    for name in mart.tops():
        old, gained = F.col(name), F.col(f"_gained_{name}")
        lost |= F.coalesce(F.col(f"_lost_{name}") >= old, F.lit(False)) & ~F.coalesce(gained >= old, F.lit(False))
    touched = F.col("_load").isNotNull()
    added = [(F.coalesce(name, F.lit(0)) + F.coalesce(f"_add_{name}", F.lit(0))).alias(name) for name in mart.sums()]
    merged = joined.select(
        mart.key,
        *added,
        *[F.greatest(name, f"_gained_{name}").alias(name) for name in mart.tops()],
        F.coalesce("_load", "last_load").alias("last_load"),
        F.when(touched, moment).otherwise(F.col("updated_at")).alias("updated_at"),
        F.greatest(since, moment).alias("loaded_until"),
        lost.alias("_lost"),
    ).checkpoint()
    return _publish(mart, _with_tops_read_again(mart, merged, raw.where(F.col("loaded_at") < moment)), warehouse)


def _changes(mart: Mart, old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id, what the new versions of its changed games add, gain and lose."""
    rows = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    sign = F.col("_sign")
    return rows.groupBy(mart.key).agg(
        *[F.sum(value * sign).alias(f"_add_{name}") for name, value in mart.sums().items()],
        *[F.max(F.when(sign > 0, value)).alias(f"_gained_{name}") for name, value in mart.tops().items()],
        *[F.max(F.when(sign < 0, value)).alias(f"_lost_{name}") for name, value in mart.tops().items()],
    )


def _with_tops_read_again(mart: Mart, merged: DataFrame, raw: DataFrame) -> DataFrame:
    """merged with the highest values of ids that lost one taken from all their games."""
    ids = merged.where("_lost").select(F.col(mart.key).alias(mart.raw_key))
    again = mart.totals(raw.join(F.broadcast(ids), mart.raw_key, "left_semi").select(raw.columns))
    again = again.select(mart.key, F.struct(*mart.tops()).alias("_again"))
    found = merged.join(again, mart.key, "left")
    return found.select(
        *[
            F.when(F.col("_lost"), F.col(f"_again.{name}")).otherwise(F.col(name)).alias(name)
            if name in mart.tops()
            else F.col(name)
            for name in merged.columns
            if name != "_lost"
        ]
    )


def _utc_year(moment: str) -> Column:
    return F.year(F.to_utc_timestamp(moment, F.current_timezone()))


def _new_year(year: int) -> dt.datetime:
    return dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)


def update_marts(raw_players: DataFrame, raw_teams: DataFrame, first: int, warehouse: str) -> DataFrame:
    """Start both marts before a year, then update them with each later year's loads.

    Returns one row per mart row, with the year of the last update that held rows
    of its id. Years are those of loaded_at in UTC.
    """
    spark = raw_players.sparkSession
    shown = ["mart", "id", "name", "games_played", "avg_points", "total_points", "avg_turnovers", "last_update"]
    none = F.lit(None).cast("double")
    parts = []
    for mart, raw, columns in (
        (PLAYERS, raw_players, ["player_id", "player_name", "games_played", "avg_points", "total_points", none]),
        (TEAMS, raw_teams, ["team_id", "team_name", "games_played", "avg_points_scored", none, "avg_turnovers"]),
    ):
        newest = raw.agg(F.max(_utc_year("loaded_at"))).first()[0] or first
        totals = start_mart(mart, raw, _new_year(first), warehouse)
        for year in range(first, newest + 1):
            totals = update_mart(mart, raw, _new_year(year + 1), warehouse)
        last = totals.select(F.col(mart.key).alias("_id"), _utc_year("last_load").cast("long").alias("last_update"))
        rows = sinks.read_table(spark, f"{warehouse}/{mart.name}")
        rows = rows.join(last, rows[mart.key] == F.col("_id"))
        parts.append(rows.select(F.lit(mart.name), *columns, "last_update").toDF(*shown))
    return parts[0].unionByName(parts[1])
