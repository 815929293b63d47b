"""Ratings, approximate aggregates and learned models against direct checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.plans import approx, games, marts, ratings
from courtside.sources import tables


@pytest.fixture(scope="module")
def results(spark, small_root):
    return games.game_results(jobs._stg_teams(spark, small_root)).cache()


def test_elo_matches_sequential_replay(results):
    rows = sorted(
        (r for r in results.collect() if r["winner_team_id"] is not None),
        key=lambda r: (r["game_date"] is None, r["game_date"], r["game_id"]),
    )
    rating, games_rated = {}, {}
    for r in rows:
        h, a = r["home_team_id"], r["away_team_id"]
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        d = 20 * ((1.0 if r["winner_team_id"] == h else 0.0) - e)
        rating[h], rating[a] = rh + d, ra - d
        games_rated[h] = games_rated.get(h, 0) + 1
        games_rated[a] = games_rated.get(a, 0) + 1
    got = {r["team_id"]: r for r in ratings.team_elo_ratings(results).collect()}
    assert set(got) == set(rating)
    for t, value in rating.items():
        assert got[t]["rating"] == pytest.approx(value, abs=1e-9)
        assert got[t]["games_rated"] == games_rated[t]


def test_season_end_elo_matches_replay(results):
    rows = sorted(
        (r for r in results.collect() if r["winner_team_id"] is not None),
        key=lambda r: (r["game_date"] is None, r["game_date"], r["game_id"]),
    )
    rating, last, rated = {}, {}, {}
    for r in rows:
        h, a = r["home_team_id"], r["away_team_id"]
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        d = 20 * ((1.0 if r["winner_team_id"] == h else 0.0) - e)
        rating[h], rating[a] = rh + d, ra - d
        for t in (h, a):
            last[(r["season"], t)] = rating[t]
            rated[(r["season"], t)] = rated.get((r["season"], t), 0) + 1
    got = {(r["season"], r["team_id"]): r for r in ratings.team_season_elo(results).collect()}
    assert set(got) == set(last)
    for key, value in last.items():
        assert got[key]["rating"] == pytest.approx(value, abs=1e-9)
        assert got[key]["games_rated"] == rated[key]


def test_simple_ratings_solve_their_equations(results):
    got = {(r["season"], r["team_id"]): r["rating"] for r in ratings.team_simple_ratings(results).collect()}
    sides = games.team_sides(results).where(F.col("points_for").isNotNull()).collect()
    by_team = {}
    for s in sides:
        by_team.setdefault((s["season"], s["team_id"]), []).append(s)
    for key, rows in by_team.items():
        margin = np.mean([r["points_for"] - r["points_against"] for r in rows])
        opp = np.mean([got[(key[0], r["opponent_id"])] for r in rows])
        assert got[key] == pytest.approx(margin + opp, abs=1e-6)
    groups = ratings.connected_groups(
        games.team_sides(results).select(
            F.concat_ws("|", "season", "team_id").alias("src"),
            F.concat_ws("|", "season", "opponent_id").alias("dst"),
        )
    ).collect()
    totals = {}
    for g in groups:
        season, team = g["node"].split("|")
        totals[g["group"]] = totals.get(g["group"], 0.0) + got[(float(season), int(team))]
    assert all(abs(v) < 1e-6 for v in totals.values())


def test_connected_groups(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 6), (7, 7)], "src long, dst long")
    got = {r["node"]: r["group"] for r in ratings.connected_groups(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 7: 7}


def test_approx_games_within_tolerance(spark, small_root):
    raw = tables.player_box(spark, small_root)
    exact = raw.where(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(
        F.count_distinct("game_id").alias("exact")
    )
    est = approx.approx_games_played(raw).join(exact, "athlete_id")
    ok = est.where(F.abs(F.col("approx_games") - F.col("exact")) <= 0.05 * F.col("exact")).count()
    assert ok >= 0.95 * est.count()
    assert est.count() == exact.count()


def test_quantiles_rank_error(spark, small_root):
    stg = jobs._stg_players(spark, small_root)
    got = approx.approx_points_quantiles(stg, marts.player_directory(stg)).collect()
    directory = marts.player_directory(stg)
    points = (
        stg.where(marts.played() & F.col("points").isNotNull())
        .select("player_id", "points")
        .join(directory.select("player_id", "player_position"), "player_id")
        .where(F.col("player_position").isNotNull())
        .groupBy("player_position")
        .agg(F.sort_array(F.collect_list("points")).alias("p"))
        .collect()
    )
    values = {r["player_position"]: r["p"] for r in points}
    for r in got:
        v = values[r["player_position"]]
        n = len(v)
        below = sum(1 for x in v if x < r["points_q"])
        at_most = sum(1 for x in v if x <= r["points_q"])
        target = r["q"] * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


def test_game_winner_probabilities(spark, small_root):
    pred = jobs.predict_game_winner(spark, small_root)
    sums = pred.groupBy("game_id").agg(F.sum("win_probability").alias("s"), F.count("*").alias("n"))
    assert sums.where((F.abs(F.col("s") - 1) > 1e-6) | (F.col("n") != 2)).count() == 0
    assert pred.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0
    # Tasks get the fitted numbers, not the model object with all it refers to.
    assert "UDF" not in pred._jdf.queryExecution().executedPlan().toString()


def test_approx_distinct_athletes_within_tolerance(spark, small_root):
    raw = tables.player_box(spark, small_root)
    exact = raw.groupBy("season").agg(F.count_distinct("athlete_id").alias("exact"))
    est = approx.approx_distinct_athletes(raw).join(exact, "season")
    assert est.count() == exact.count()
    assert est.where(F.abs(F.col("approx_athletes") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
