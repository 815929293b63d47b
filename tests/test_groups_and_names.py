"""Team cores, all-round players, namesakes and player form against plain searches."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from courtside.plans import duckdb_sql, marts, staging
from courtside.plans.all_rounders import unbeaten_rows
from courtside.plans.lineups import frequent_lineups, largest_groups
from courtside.plans.namesakes import match_player_names
from courtside.schemas import PLAYER_RAW_SCHEMA
from courtside.sources import tables
from courtside.streaming.player_form import player_form, track_player_games


@pytest.fixture(scope="module")
def staged(spark, odd_root):
    return staging.stage_players(tables.player_box(spark, odd_root)).persist()


def all_largest(games: list[set], above: float) -> dict[tuple, int]:
    """Every group above the limit without a larger one around it, by trying all groups."""
    players = sorted(set().union(*games))
    counts = {
        frozenset(group): sum(game.issuperset(group) for game in games)
        for size in range(1, len(players) + 1)
        for group in combinations(players, size)
    }
    often = {group: count for group, count in counts.items() if count > above}
    return {tuple(sorted(g)): n for g, n in often.items() if not any(g < other for other in often)}


def test_largest_groups_equal_a_search_of_all_groups():
    rng = np.random.default_rng(4)
    for _ in range(200):
        present = rng.random((rng.integers(1, 9), rng.integers(1, 7))) < rng.choice([0.5, 0.8, 0.95])
        times = rng.integers(1, 4, len(present))
        games = [set(np.flatnonzero(row)) for row, n in zip(present, times) for _ in range(n)]
        above = len(games) / 2
        wanted = all_largest(games, above) if set().union(*games) else {}
        found = largest_groups(present, times, above)
        assert len(found) == len(wanted)
        assert {tuple(group): count for group, count in found} == wanted


def test_cores_of_team_seasons(spark):
    # Made-up games: players 1 and 2 share three of four games, player 3 has two; 0 is nobody.
    lineups = {10: [0, 1, 2], 11: [1, 2, 3], 12: [1, 2], 13: [0, 3], 14: [0]}
    rows = [(7, 2020.0, game, player, False) for game, players in lineups.items() for player in players]
    rows += [(7, 2020.0, 13, 1, True), (7, 2020.0, 13, 2, None), (7, 2020.0, 13, None, False), (8, 2020.0, 10, 5, False)]
    stg = spark.createDataFrame(
        rows, "team_id long, season double, game_id long, player_id long, did_not_play boolean"
    )
    found = sorted(map(tuple, frequent_lineups(stg).collect()))
    assert found == [(7, 2020.0, "1,2", 2, 3, 4), (8, 2020.0, "5", 1, 1, 1)]
    assert frequent_lineups(stg.limit(0)).count() == 0


def test_unbeaten_rows_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(9)
    rows = [tuple(map(float, row)) for row in rng.integers(0, 7, (400, 3))]
    df = spark.createDataFrame([*rows, (9.0, None, 9.0)], "a double, b double, c double").repartition(5)
    beaten = {x for x in rows for y in rows if x != y and all(a <= b for a, b in zip(x, y))}
    assert sorted(map(tuple, unbeaten_rows(df, ["a", "b", "c"]).collect())) == sorted(
        x for x in rows if x not in beaten
    )
    assert unbeaten_rows(df.limit(0), ["a", "b", "c"]).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def same_people(people: list[tuple], games: dict) -> list[tuple]:
    known = [(i, name, " ".join(unicodedata.normalize("NFC", name).lower().split())) for i, name in sorted(people)]
    known = [person for person in known if person[2]]
    return [
        (a, b, name_a, name_b, int(x != y))
        for (a, name_a, x), (b, name_b, y) in combinations(known, 2)
        if abs(len(x) - len(y)) < 2
        and (x == y or one_edit(x, y))
        and not games[a] & games[b]
    ]


def test_namesakes_equal_a_comparison_of_all_names(spark):
    # Made-up names: decomposed accents, odd spaces, one-letter and repeated-letter names.
    names = ["José Aro", "José  Aro", "Jose Aro", " josé aro", "A", "B", "", "  ", "AB", "Anna", "Ana"]
    names += ["Annna", "Anna", "😀a", "😀", "x😀a", None, "Jose Arno", "esoJ", "ba", "ab"]
    people = list(enumerate(names))
    games = defaultdict(set)
    for player, _ in people:
        games[player] = {player % 5, 100 + player}
    directory = spark.createDataFrame(people, "player_id long, player_name string")
    stg = spark.createDataFrame([(p, g) for p in games for g in games[p]], "player_id long, game_id long")
    wanted = same_people([x for x in people if x[0] and x[1] is not None], games)
    assert len(wanted) > 9
    assert sorted(map(tuple, match_player_names(stg, directory).collect())) == wanted
    assert match_player_names(stg, directory.limit(0)).count() == 0


def test_namesakes_of_the_tables(staged):
    # One initial is enough to compare every name with every other.
    directory = marts.player_directory(staged).where("ltrim(player_name) ilike 'm%'")
    games = defaultdict(set)
    for row in staged.select("player_id", "game_id").collect():
        games[row.player_id].add(row.game_id)
    people = directory.where("player_id != 0 and player_name is not null").select("player_id", "player_name")
    wanted = same_people(list(map(tuple, people.collect())), games)
    assert wanted and sorted(map(tuple, match_player_names(staged, directory).collect())) == wanted


def test_cores_of_the_tables_are_counted_right(staged):
    games = defaultdict(lambda: defaultdict(set))
    rows = staged.where("not did_not_play and player_id != 0").select("team_id", "season", "game_id", "player_id")
    for team, season, game, player in rows.collect():
        games[team, season][game].add(player)
    found = frequent_lineups(staged).collect()
    assert Counter((x.team_id, x.season, x.players) for x in found).most_common(1)[0][1] == 1
    for x in found:
        group = set(map(int, x.players.split(",")))
        lineups = games[x.team_id, x.season].values()
        assert (x.size, x.team_games) == (len(group), len(lineups))
        assert x.games == sum(group <= lineup for lineup in lineups) > x.team_games / 2


def test_form_follows_late_and_corrected_rows_over_restarts(spark, odd_root, tmp_path):
    raw = tables.player_box(spark, odd_root)
    landing, kept, checkpoint = (str(tmp_path / name) for name in ("landing", "kept", "checkpoint"))
    lot = F.pmod(F.hash(*raw.columns), F.lit(3))
    for number in (2, 0, 1):
        raw.where(lot == number).coalesce(1).write.mode("append").parquet(landing)
        track_player_games(spark, landing, raw.schema, kept, checkpoint)
    raw.where(lot == 0).coalesce(1).write.mode("append").parquet(landing)
    track_player_games(spark, landing, raw.schema, kept, checkpoint)
    assert_same_rows(player_form(spark, kept), odd_root, duckdb_sql.PLAYER_FORM)


def test_form_batches_write_only_their_own_games(spark, tmp_path):
    landing, kept, checkpoint = (str(tmp_path / name) for name in ("landing", "kept", "checkpoint"))
    # Made-up rows: game 2 comes twice in each of two lots.
    row = {"athlete_id": 1, "game_date": "2020-01-01", "points": 10.0, "did_not_play": False}
    schema = PLAYER_RAW_SCHEMA
    for game in (1, 2, 2):
        rows = [[{**row, "game_id": game}.get(field.name) for field in schema]] * 2
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        track_player_games(spark, landing, schema, kept, checkpoint)
    held = spark.read.parquet(kept).orderBy("batch").select("batch", "player_id", "game_id")
    assert [tuple(found) for found in held.collect()] == [(0, 1, 1), (1, 1, 2), (2, 1, 2)]
    assert not (tmp_path / "checkpoint" / "state").exists()
    assert [(found.games, found.last_game_id) for found in player_form(spark, kept).collect()] == [(2, 2)]
