"""Hand-computed cases: small raw tables with one row per edge case.

All names, teams and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.plans import marts, reports, staging
from courtside.schemas import PLAYER_RAW_SCHEMA, TEAM_RAW_SCHEMA

LOAD = dt.datetime(2024, 7, 1, 23, 59, tzinfo=dt.timezone.utc)


def player_rows(spark, rows):
    """Raw player rows from (id, game, date, name, position, team, points,
    fg made, fg att, 3pt made, 3pt att, did_not_play)."""
    names = [f.name for f in PLAYER_RAW_SCHEMA.fields]
    out = []
    for i, (pid, game, date, name, pos, team, pts, fgm, fga, tpm, tpa, dnp) in enumerate(rows):
        r = dict.fromkeys(names)
        r.update(
            athlete_id=pid, game_id=game, game_date=date, athlete_display_name=name,
            athlete_short_name=name, athlete_position_name=pos, team_id=1, team_name=team,
            season=2023.0, season_type=2.0, points=pts, field_goals_made=fgm,
            field_goals_attempted=fga, three_point_field_goals_made=tpm,
            three_point_field_goals_attempted=tpa, did_not_play=dnp, loaded_at=LOAD,
        )
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, PLAYER_RAW_SCHEMA)


@pytest.fixture(scope="module")
def players(spark):
    raw = player_rows(spark, [
        (1, 101, "2023-01-01", "Ann Lee", "Guard", "Owls", 10.0, 1.0, 2.0, 0.0, 0.0, False),
        (1, 101, "2023-01-01", "Ann Lee", "Guard", "Owls", 10.0, 1.0, 2.0, 0.0, 0.0, False),
        (1, 102, "2023-01-02", "Ann Lee", "Guard", "Owls", 99.0, 9.0, 9.0, 0.0, 0.0, False),
        (1, 102, "2023-01-03", "Ann Lee", "Guard", "Owls", 21.0, 9.0, 10.0, 0.0, 0.0, False),
        (1, 103, "2024-01-05", "Ann Lee", "Guard", "Foxes", None, None, None, None, None, True),
        (2, 101, "2023-01-01", "Bo Kim", "Center", "Foxes", None, None, None, None, None, True),
        (3, 101, "2023-01-01", "Cy Ray", "Guard", "Foxes", 7.0, 3.0, 8.0, 1.0, 3.0, False),
        (3, 102, "2023-01-03", "Cy Ray", "Guard", "Foxes", 50.0, 20.0, 20.0, 0.0, 0.0, None),
        (4, 103, "2024-01-05", "Di Poe", None, "Owls", 2.0, 1.0, 4.0, 0.0, 1.0, False),
        (5, 103, "2024-01-05", "Ann Lee", "Center", "Owls", 4.0, 2.0, 2.0, 0.0, 0.0, False),
        (None, 103, "2024-01-05", "No Key", "Guard", "Owls", 30.0, 9.0, 9.0, 0.0, 0.0, False),
    ])
    return marts.player_info(staging.stage_players(raw))


def test_player_mart(players):
    got = {
        r["player_id"]: r
        for r in players.select(
            "player_id", "player_name", "team_name", "games_played", "avg_points",
            "total_points", "career_fg_pct", "career_3pt_pct",
        ).collect()
    }
    assert sorted(got) == [1, 3, 4, 5]
    assert tuple(got[1])[1:] == ("Ann Lee", "Foxes", 2, 15.5, 31.0, 83.3, None)
    assert tuple(got[3])[1:] == ("Cy Ray", "Foxes", 1, 7.0, 7.0, 37.5, 33.3)
    assert tuple(got[4])[1:] == ("Di Poe", "Owls", 1, 2.0, 2.0, 25.0, 0.0)
    assert tuple(got[5])[1:] == ("Ann Lee", "Owls", 1, 4.0, 4.0, 100.0, None)


def test_player_reports(players):
    assert reports.total_players(players).first()[0] == 4
    assert reports.league_avg_points(players).first()[0] == 7.1
    counts = [tuple(r) for r in reports.position_counts(players).collect()]
    assert counts == [("Guard", 2), ("Center", 1)]
    guard = reports.position_averages(players).where("player_position = 'Guard'").first()
    assert guard["avg_points"] == 11.25
    names = [r[0] for r in reports.player_choices(players).collect()]
    assert names.count("Ann Lee") == 2
    assert reports.top_scorers(players).count() == 0


def team_rows(spark, rows):
    """Raw team rows from (id, game, date, name, home_away, score, winner, fg pct, lead)."""
    names = [f.name for f in TEAM_RAW_SCHEMA.fields]
    out = []
    for tid, game, date, name, ha, score, win, fgp, lead in rows:
        r = dict.fromkeys(names)
        r.update(
            team_id=tid, game_id=game, game_date=date, team_name=name, team_home_away=ha,
            team_score=score, team_winner=win, field_goal_pct=fgp, largest_lead=lead,
            team_short_display_name=name, season=2024.0, season_type=2.0, loaded_at=LOAD,
        )
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, TEAM_RAW_SCHEMA)


@pytest.fixture(scope="module")
def teams(spark):
    raw = team_rows(spark, [
        (10, 101, "2023-01-01", "Old Owls", "home", 100.0, True, 50.0, 12.0),
        (10, 101, "2023-01-01", "Old Owls", "home", 100.0, True, 50.0, 12.0),
        (10, 102, "2023-01-03", "Old Owls", "away", 90.0, False, 40.0, 3.0),
        (10, 103, "2024-01-05", "Owls", "home", 111.0, True, 45.5, None),
        (10, 104, "2024-01-07", "Owls", "home", 100.0, None, None, 7.0),
        (20, 101, "2023-01-01", "Foxes", "away", 95.0, False, 42.0, 4.0),
        (30, 900, "2024-02-18", "Team Alpha", "home", 180.0, True, 60.0, 20.0),
        (40, 900, "2024-02-18", "East All-Stars", "away", 170.0, False, 55.0, 5.0),
    ])
    return marts.team_info(staging.stage_teams(raw))


def test_team_mart(teams):
    cols = [
        "team_id", "team_name", "games_played", "wins", "losses", "home_games", "away_games",
        "win_percentage", "home_win_percentage", "away_win_percentage", "avg_points_scored",
        "avg_fg_pct", "highest_points_scored", "lowest_points_scored", "largest_lead",
    ]
    got = {r[0]: tuple(r) for r in teams.select(*cols).collect()}
    assert got[10] == (10, "Owls", 4, 2, 1, 3, 1, 50.0, 66.7, 0.0, 100.3, 45.2, 111.0, 90.0, 12.0)
    assert got[20] == (20, "Foxes", 1, 0, 1, 0, 1, 0.0, 0.0, 0.0, 95.0, 42.0, 95.0, 95.0, 4.0)
    assert got[30][:8] == (30, "Team Alpha", 1, 1, 0, 1, 0, 100.0)
    assert got[40][:8] == (40, "East All-Stars", 1, 0, 1, 0, 1, 0.0)


def test_team_reports(teams):
    assert reports.total_teams(teams).first()[0] == 2
    assert reports.team_choices(teams).count() == 4
    card = reports.team_card(teams, "Owls").first()
    assert (card["wins"], card["losses"], card["win_pct_label"]) == (2, 1, "50%")


def test_special_team_filter(spark):
    df = spark.createDataFrame(
        [("Team A",), ("East All-Stars",), ("Dream Team",), ("team a",), (None,)], "team_name string"
    )
    kept = [r[0] for r in reports.regular_teams(df).collect()]
    assert kept == ["Dream Team", "team a", None]


def test_percent_label(spark):
    from courtside.functions import percent_label

    df = spark.createDataFrame([(66.7,), (50.0,), (None,), (100.0,)], "p double")
    assert [r[0] for r in df.select(percent_label("p")).collect()] == ["66.7%", "50%", None, "100%"]


def test_win_pct_divides_then_multiplies(spark):
    from courtside.functions import pct_or_zero

    df = spark.createDataFrame([(23, 80), (0, 0)], "w long, g long")
    assert [r[0] for r in df.select(pct_or_zero("w", "g")).collect()] == [28.7, 0.0]


def test_coerce_numeric(spark):
    from courtside.functions import coerce_numeric

    df = spark.createDataFrame([("+5",), (" -3 ",), ("--",), ("",)], "t string")
    assert [r[0] for r in df.select(coerce_numeric("t")).collect()] == [5.0, -3.0, None, None]


def test_widen_non_id(spark):
    from courtside.operators import widen_non_id

    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "game_id int, ID int, video_count int, points int, season int")
    types = dict(widen_non_id(df).dtypes)
    assert types == {"game_id": "int", "ID": "int", "video_count": "int", "points": "double", "season": "double"}


def test_dedup_survivor_is_stable_under_repartitioning(spark):
    raw = player_rows(spark, [
        (7, 500, "2023-03-01", "Eve Orr", "Guard", "Owls", float(p), 1.0, 2.0, 0.0, 0.0, False)
        for p in range(20)
    ])
    for parts in (1, 3, 8):
        got = staging.stage_players(raw.repartition(parts)).collect()
        assert len(got) == 1 and got[0]["points"] == 19.0


def test_top_scorers_ties_by_short_name(spark):
    from courtside.schemas import PLAYER_INFO_SCHEMA

    names = [f.name for f in PLAYER_INFO_SCHEMA.fields]
    rows = []
    for i in range(12):
        r = dict.fromkeys(names)
        r.update(player_id=i, player_short_name=f"P. {chr(ord('L') - i)}", team_name="Owls",
                 games_played=11, avg_points=20.0)
        rows.append(tuple(r[n] for n in names))
    players = spark.createDataFrame(rows, PLAYER_INFO_SCHEMA)
    got = [r["player_short_name"] for r in reports.top_scorers(players).orderBy("rank").collect()]
    assert got == sorted(f"P. {chr(ord('L') - i)}" for i in range(12))[:10]


def test_game_date_parsing(spark):
    from courtside.functions import cast_game_date

    df = spark.createDataFrame([("2024-01-05",), ("01/05/2024",), ("2024",), (None,)], "d string")
    got = [r[0] for r in df.select(cast_game_date("d")).collect()]
    assert got == [dt.date(2024, 1, 5), None, None, None]


def test_player_vs_position_shape(players):
    rows = reports.player_vs_position(players, "Di Poe").collect()
    assert len(rows) == 10
    avg_rows = [r for r in rows if r["Type"] == "Avg NA"]
    assert len(avg_rows) == 5 and all(r["Value"] is None for r in avg_rows)
    assert {r["Title"] for r in rows} == {"Di Poe vs Average NA"}


def test_exact_repeat_rows_counts_copies_not_hash_groups(spark):
    from courtside.plans.quality import row_checks

    rows = [(1, None, "a"), (1, None, "a"), (1, None, "a"), (None, 1, "a"), (2, 2, None), (2, 2, None), (3, 3, "c")]
    df = spark.createDataFrame(rows, "x long, y long, z string")
    assert row_checks(df, []).first().violations == 3
