"""Hand-computed cases: season runs, merges, streaks, standings and odd files."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from courtside.plans import games, projections, ratings, releases, staging
from courtside.schemas import PLAYER_RAW_SCHEMA
from courtside.sources import tables


def raw_players(spark, *rows):
    """Made-up raw player rows: (athlete_id, game_id, game_date, points, year loaded)."""
    known = ["athlete_id", "game_id", "game_date", "points", "loaded_at"]
    filled = []
    for athlete, game, date, points, year in rows:
        values = dict(zip(known, (athlete, game, date, float(points), dt.datetime(year, 7, 1))))
        filled.append(tuple(values.get(f.name, False if f.name == "did_not_play" else None) for f in PLAYER_RAW_SCHEMA))
    return spark.createDataFrame(filled, PLAYER_RAW_SCHEMA)


def test_long_chain_of_teams_is_one_group(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(150)] + [(900, 901)], "src long, dst long")
    groups = {r.node: r.group for r in ratings.connected_groups(chain).collect()}
    assert groups == {**{i: 0 for i in range(151)}, 900: 900, 901: 900}


def test_standings_count_equal_records_by_team(spark):
    rows = [(5, 1.0, 50.0, 5), (3, 1.0, 75.0, 6), (4, 1.0, 50.0, 5), (9, 1.0, 50.0, 7), (8, 2.0, 10.0, 1), (6, 1.0, 99.0, 9)]
    records = spark.createDataFrame(rows, "team_id long, season double, win_percentage double, wins long")
    names = [(6, "East All-Stars"), (3, "Herons")]
    teams = spark.createDataFrame(names, "team_id long, team_name string")
    found = [(r.season, r.position, r.team_id) for r in games.season_standings(records, teams).collect()]
    assert sorted(found) == [(1.0, 1, 3), (1.0, 2, 9), (1.0, 3, 4), (1.0, 4, 5), (2.0, 1, 8)]


def test_longest_streak_of_high_scoring_games(spark):
    scores = [25, 21, 3, 20, 22, 2, 30, 19]
    rows = [(1, i, f"2020-01-{i // 2 + 1:02}", points, 2020) for i, points in enumerate(scores)]
    rows += [rows[3], (2, 1, "2020-01-01", 4, 2020), (0, 9, None, 40, 2020), (0, 8, "2020-01-01", 20, 2020)]
    found = games.player_streaks(staging.stage_players(raw_players(spark, *rows))).collect()
    assert sorted(map(tuple, found)) == [(0, 2, 9, 8), (1, 2, 0, 1), (2, 0, None, None)]


def test_changes_between_two_versions_of_a_mart(spark):
    kinds = "id long, name string, games_played long, avg_points double, updated_at string"
    old = spark.createDataFrame([(1, "a", 3, 2.5, "x"), (2, None, 1, None, "x"), (3, "c", 4, 1.0, "x")], kinds)
    new = spark.createDataFrame([(1, "A", 3, 2.6, "y"), (2, None, 1, None, "y"), (4, "d", 5, 1.0, "y")], kinds)
    found = releases.mart_changes(old, new, "m", "id").orderBy("id").collect()
    assert list(map(tuple, found)) == [
        ("m", 1, "changed", ["avg_points", "name"], 3, 3),
        ("m", 3, "removed", [], 4, None),
        ("m", 4, "added", [], None, 5),
    ]


def test_projection_beats_repeating_the_last_season(spark, small_root):
    stg = staging.stage_players(tables.player_box(spark, small_root)).persist()
    stats = games.player_season_stats(stg).where("avg_points is not null")
    last = stats.select("player_id", (F.col("season") + 1).alias("season"), F.col("avg_points").alias("last"))
    found = projections.project_player_scoring(stg, [2021, 2022, 2023]).join(last, ["player_id", "season"], "full")
    assert found.where("season in (2021, 2022, 2023) and (projected_points is null or last is null)").isEmpty()
    error = lambda guess: F.sqrt(F.avg((F.col(guess) - F.col("avg_points")) ** 2))
    row = found.join(stats, ["player_id", "season"]).where("projected_points is not null")
    model, repeat = row.agg(error("projected_points"), error("last")).first()
    stg.unpersist()
    assert model < 0.9 * repeat
