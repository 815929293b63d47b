"""Histories, mart updates and player impact against full rebuilds and direct solutions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.plans import games, history, impact, mart_updates, marts, staging
from courtside.schemas import TEAM_RAW_SCHEMA
from courtside.session import new_run_dir
from courtside.sources import sinks, tables


def utc(year: int, month: int = 1) -> dt.datetime:
    return dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)


def same_rows(found, wanted) -> bool:
    found = found.select(wanted.columns)
    return not found.exceptAll(wanted).take(1) and not wanted.exceptAll(found).take(1)


@pytest.fixture(scope="module")
def raw(spark, odd_root):
    players, teams = tables.player_box(spark, odd_root), tables.team_box(spark, odd_root)
    return {"player": players.persist(), "team": teams.persist()}


def test_history_gives_staging_as_of_any_load(spark, raw):
    warehouse = new_run_dir(spark, "test-history")
    written = history.write_history(raw["player"], raw["team"], warehouse)
    stages = (staging.stage_players, history.PLAYER_HISTORY), (staging.stage_teams, history.TEAM_HISTORY)
    for rows, (stage, table), name in zip(written, stages, ("player", "team")):
        for at in (utc(2001), utc(2012, 8), utc(2030)):
            wanted = stage(raw[name].where(F.col("loaded_at") <= F.lit(at)))
            assert same_rows(history.staged_as_of(spark, warehouse, table, at), wanted)
        keys = [f"{name}_id", "game_id", "valid_from"]
        assert rows.groupBy(keys).count().where("count > 1").count() == 0


def test_history_begins_a_version_only_for_new_values(spark):
    # Made-up loads of one game: a copy, a correction, and an older date that arrives late.
    columns = "player_id long, game_id long, game_date string, points double, loaded_at string"
    loads = [("2020-01-05", 10.0, "2020-07-01"), ("2020-01-05", 10.0, "2021-07-01"), ("2020-01-05", 12.0, "2022-07-01"),
             ("2020-01-04", 99.0, "2023-07-01"), ("2020-01-05", None, "2024-07-01")]
    rows = spark.createDataFrame([(1, 7, *load) for load in loads], columns)
    rows = rows.withColumn("game_date", F.to_date("game_date")).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    found = history.versions(rows, "player_id").orderBy("valid_from").collect()
    assert [(x.points, x.valid_from.year, x.valid_to and x.valid_to.year) for x in found] == [
        (10.0, 2020, 2022), (12.0, 2022, 2024), (None, 2024, None)
    ]


def test_updated_marts_equal_a_rebuild(spark, raw):
    warehouse = new_run_dir(spark, "test-updates")
    found = mart_updates.update_marts(raw["player"], raw["team"], 2021, warehouse).persist()
    for mart, build, stage, name in (
        ("player_info", marts.player_info, staging.stage_players, "player"),
        ("team_info", marts.team_info, staging.stage_teams, "team"),
    ):
        wanted = build(stage(raw[name])).drop("updated_at")
        assert same_rows(sinks.read_table(spark, f"{warehouse}/{mart}"), wanted)
        raw_id = "athlete_id" if name == "player" else "team_id"
        late = raw[name].where(F.col("loaded_at") >= F.lit(utc(2021))).groupBy(F.col(raw_id).alias("id"))
        late = late.agg(F.year(F.max("loaded_at")).alias("year"))
        shown = found.where(F.col("mart") == mart).join(late, "id", "left")
        assert shown.where(~F.col("year").eqNullSafe(F.col("last_update"))).count() == 0


def test_repeated_update_changes_nothing_and_lost_records_are_found_again(spark):
    # Made-up games of two teams; the correction takes back team 1's best score and newest date.
    columns = ["team_id", "game_id", "game_date", "team_score", "loaded_at"]
    games_before = [(1, 1, "2020-01-01", 80.0, utc(2020, 7)), (1, 2, "2020-02-01", 120.0, utc(2020, 7)), (2, 1, "2020-01-01", 70.0, utc(2020, 7))]
    raw = spark.createDataFrame([*games_before, (1, 2, "2020-02-02", 75.0, utc(2021, 7))], columns)
    others = {x.name: F.lit(None).cast(x.dataType) for x in TEAM_RAW_SCHEMA if x.name not in columns}
    raw = raw.withColumns(others)
    warehouse = new_run_dir(spark, "test-repeat")
    mart_updates.start_mart(mart_updates.TEAMS, raw, utc(2021), warehouse)
    results = []
    for _ in range(2):
        mart_updates.update_mart(mart_updates.TEAMS, raw, utc(2022), warehouse)
        rows = sinks.read_table(spark, f"{warehouse}/team_info").orderBy("team_id").collect()
        results.append([(x.team_id, x.games_played, x.highest_points_scored, x.lowest_points_scored, x.updated_at) for x in rows])
    assert results[0] == results[1]
    assert [x[:4] for x in results[0]] == [(1, 2, 80.0, 75.0), (2, 1, 70.0, 70.0)]
    assert results[0][0][4] > results[0][1][4]


def test_player_impact_equals_a_direct_solution(spark, raw):
    stg = staging.stage_players(raw["player"]).where("season >= 2018")
    results = games.game_results(staging.stage_teams(raw["team"]))
    found = {x.player_id: x for x in impact.player_impact(stg, results).collect()}
    rows = impact.appearances(stg, results).collect()
    players, met = sorted({x.player_id for x in rows}), sorted({x.game_id for x in rows})
    shares, margins = np.zeros((len(met), len(players))), np.zeros(len(met))
    for x in rows:
        game = np.searchsorted(met, x.game_id)
        shares[game, np.searchsorted(players, x.player_id)] += x.share
        margins[game] = x.margin
    wanted = np.linalg.solve(shares.T @ shares + impact.RIDGE * np.eye(len(players)), shares.T @ margins)
    assert sorted(found) == players and 0 not in found
    assert np.allclose([found[x].impact for x in players], wanted, atol=impact.TOLERANCE)
    assert sum(x.games for x in found.values()) == len(rows)
    assert impact.player_impact(stg.limit(0), results).count() == 0
