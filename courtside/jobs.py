"""Named jobs: each takes a SparkSession and a table folder and returns a DataFrame.

A table folder holds the raw tables as <name>.parquet. The report jobs build
the staged tables and marts lazily from the raw tables, so one Catalyst plan
runs from the scan to the report; the writing jobs put their tables under the
session's warehouse folder (see courtside.session).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans import (
    all_rounders,
    approx,
    builds,
    efficiency,
    games,
    history,
    impact,
    learning,
    lineups,
    mart_updates,
    marts,
    namesakes,
    phases,
    projections,
    quality,
    ratings,
    releases,
    reports,
    season_counts,
    staging,
)
from courtside.session import new_run_dir, warehouse_dir
from courtside.sources import extracts, tables

# Selector values the dashboard opens with.
DEFAULT_PLAYER = "Tobin Quarrington"
DEFAULT_TEAM = "Herons"
DEFAULT_POSITION = "Center"


def _stg_players(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_players(tables.player_box(spark, root))


def _stg_teams(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_teams(tables.team_box(spark, root))


def _players(spark: SparkSession, root: str) -> DataFrame:
    return marts.player_info(_stg_players(spark, root))


def _teams(spark: SparkSession, root: str) -> DataFrame:
    return marts.team_info(_stg_teams(spark, root))


# ---- staging and marts ----------------------------------------------------


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    return marts.player_directory(_stg_players(spark, root))


def team_directory(spark: SparkSession, root: str) -> DataFrame:
    return marts.team_directory(_stg_teams(spark, root))


# ---- dashboard ------------------------------------------------------------


def total_players(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_players(_players(spark, root))


def total_teams(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_teams(_teams(spark, root))


def league_avg_points(spark: SparkSession, root: str) -> DataFrame:
    return reports.league_avg_points(_players(spark, root))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_summary(_players(spark, root), _teams(spark, root))


def position_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.position_counts(_players(spark, root))


def position_averages(spark: SparkSession, root: str) -> DataFrame:
    return reports.position_averages(_players(spark, root))


def team_choices(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_choices(_teams(spark, root))


def position_choices(spark: SparkSession, root: str) -> DataFrame:
    return reports.position_choices(_players(spark, root))


def player_choices(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_choices(_players(spark, root), position=DEFAULT_POSITION)


def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_scorers(_players(spark, root))


def top_teams_by_win_pct(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_teams_by_win_pct(_teams(spark, root))


def top_teams_by_scoring(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_teams_by_scoring(_teams(spark, root))


def team_roster(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_roster(_players(spark, root), DEFAULT_TEAM)


def players_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.players_table(_players(spark, root))


def players_page(spark: SparkSession, root: str) -> DataFrame:
    return reports.players_page(_players(spark, root), page=1)


def teams_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.teams_table(_teams(spark, root))


def team_card(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_card(_teams(spark, root), DEFAULT_TEAM)


def player_card(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_card(_players(spark, root), DEFAULT_PLAYER)


def team_offense(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_offense(_teams(spark, root), DEFAULT_TEAM)


def team_defense(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_defense(_teams(spark, root), DEFAULT_TEAM)


def player_shooting(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_shooting(_players(spark, root), DEFAULT_PLAYER)


def player_defense(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_defense(_players(spark, root), DEFAULT_PLAYER)


def player_vs_position(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_vs_position(_players(spark, root), DEFAULT_PLAYER)


def player_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_profile(_players(spark, root), DEFAULT_PLAYER)


def position_cohort(spark: SparkSession, root: str) -> DataFrame:
    return reports.position_cohort(_players(spark, root), DEFAULT_PLAYER)


# ---- games and seasons ----------------------------------------------------


def game_results(spark: SparkSession, root: str) -> DataFrame:
    return games.game_results(_stg_teams(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return games.head_to_head(games.game_results(_stg_teams(spark, root)))


def player_team_stints(spark: SparkSession, root: str) -> DataFrame:
    return games.player_team_stints(_stg_players(spark, root))


def team_name_history(spark: SparkSession, root: str) -> DataFrame:
    return games.team_name_history(_stg_teams(spark, root))


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    return games.player_game_log(_stg_players(spark, root), DEFAULT_PLAYER)


def league_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return games.league_season_summary(_stg_teams(spark, root), _stg_players(spark, root))


def player_career_highs(spark: SparkSession, root: str) -> DataFrame:
    return games.player_career_highs(_stg_players(spark, root))


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return games.player_season_stats(_stg_players(spark, root))


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    return games.team_season_records(_stg_teams(spark, root))


def season_scoring_leaders(spark: SparkSession, root: str) -> DataFrame:
    return games.season_scoring_leaders(games.player_season_stats(_stg_players(spark, root)))


def player_streaks(spark: SparkSession, root: str) -> DataFrame:
    return games.player_streaks(_stg_players(spark, root))


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    stg = _stg_teams(spark, root)
    return games.season_standings(games.team_season_records(stg), marts.team_info(stg))


# ---- data quality ---------------------------------------------------------


def raw_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    raw_players = tables.player_box(spark, root)
    raw_teams = tables.team_box(spark, root)
    return quality.raw_duplicate_summary(
        raw_players,
        staging.stage_players(raw_players),
        raw_teams,
        staging.stage_teams(raw_teams),
    )


def player_box_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.player_box_checks(tables.player_box(spark, root))


def team_box_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.team_box_checks(tables.team_box(spark, root))


def reconcile_team_points(spark: SparkSession, root: str) -> DataFrame:
    return quality.reconcile_team_points(_stg_players(spark, root), _stg_teams(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(tables.player_box(spark, root), tables.team_box(spark, root))


# ---- landed extracts ------------------------------------------------------

LOAD_SEASON = 2024


def load_player_extract(spark: SparkSession, root: str) -> DataFrame:
    return builds.load_extracts(
        tables.extract_lines(spark, root), "player", LOAD_SEASON, f"{warehouse_dir(spark)}/raw"
    )


def load_team_extract(spark: SparkSession, root: str) -> DataFrame:
    return builds.load_extracts(
        tables.extract_lines(spark, root), "team", LOAD_SEASON, f"{warehouse_dir(spark)}/raw"
    )


def quarantine_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    return extracts.quarantined_lines(tables.extract_lines(spark, root))


def extract_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return extracts.schema_report(
        tables.extract_lines(spark, root),
        tables.player_box(spark, root).columns,
        tables.team_box(spark, root).columns,
    )


# ---- writing jobs ---------------------------------------------------------

INGEST_SEASON = 2025
EXPORT_SEASON = 2015


def stage_player_games(spark: SparkSession, root: str) -> DataFrame:
    return builds.write_staged_players(tables.player_box(spark, root), warehouse_dir(spark))


def stage_team_games(spark: SparkSession, root: str) -> DataFrame:
    return builds.write_staged_teams(tables.team_box(spark, root), warehouse_dir(spark))


def build_player_info(spark: SparkSession, root: str) -> DataFrame:
    return builds.write_player_info(_stg_players(spark, root), warehouse_dir(spark))


def build_team_info(spark: SparkSession, root: str) -> DataFrame:
    return builds.write_team_info(_stg_teams(spark, root), warehouse_dir(spark))


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    return builds.refresh_marts(
        tables.player_box(spark, root), tables.team_box(spark, root), warehouse_dir(spark)
    )


def refresh_after_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The yearly run: ingest the newest season, then rebuild the marts with it."""
    raw_root = f"{warehouse_dir(spark)}/raw"
    builds.ingest_season(tables.extract_lines(spark, root), INGEST_SEASON, raw_root)
    return builds.refresh_marts(
        builds.with_ingested(tables.player_box(spark, root), raw_root, tables.PLAYER_BOX),
        builds.with_ingested(tables.team_box(spark, root), raw_root, tables.TEAM_BOX),
        warehouse_dir(spark),
    )


def ingest_season(spark: SparkSession, root: str) -> DataFrame:
    return builds.ingest_season(
        tables.extract_lines(spark, root), INGEST_SEASON, f"{warehouse_dir(spark)}/raw"
    )


# Columns shown from the read-back extract; the round trip covers every column.
EXPORT_COLUMNS = ["athlete_id", "game_id", "game_date", "athlete_display_name", "reason", "points", "loaded_at"]


def export_season_csv(spark: SparkSession, root: str) -> DataFrame:
    back = builds.export_season_csv(
        tables.player_box(spark, root), new_run_dir(spark, "extracts"), "player", EXPORT_SEASON
    )
    return back.select(*EXPORT_COLUMNS)


def export_mart_csv(spark: SparkSession, root: str) -> DataFrame:
    return builds.export_mart_csv(
        _players(spark, root), _teams(spark, root), new_run_dir(spark, "snapshots")
    )


RUN_DATES = [dt.date(2024, 7, 1), dt.date(2025, 7, 1)]
RELEASED_BEFORE = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
COMING_SEASONS = [2021, 2022, 2023, 2024]


def yearly_update(spark: SparkSession, root: str) -> DataFrame:
    """The yearly runs of the landed seasons, in a warehouse folder of their own."""
    return builds.yearly_update(
        tables.extract_lines(spark, root),
        tables.player_box(spark, root),
        tables.team_box(spark, root),
        RUN_DATES,
        new_run_dir(spark, "yearly-update"),
    )


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Both mart snapshots as files, and the dashboard's front page from these files."""
    folder = new_run_dir(spark, "dashboard")
    players = builds.export_mart_csv(_players(spark, root), _teams(spark, root), folder)
    return releases.front_page(players, builds.scan_mart_csv(spark, f"{folder}/team.csv", "team"))


def mart_changes(spark: SparkSession, root: str) -> DataFrame:
    """Players and teams that the loads since the last release added or changed."""
    known = F.col("loaded_at") < F.lit(RELEASED_BEFORE).cast("timestamp")
    old_players, new_players = staging.stage_players_twice(tables.player_box(spark, root), known)
    old_teams, new_teams = staging.stage_teams_twice(tables.team_box(spark, root), known)
    players = marts.player_info(old_players), marts.player_info(new_players)
    teams = marts.team_info(old_teams), marts.team_info(new_teams)
    changes = releases.mart_changes(*players, "player_info", "player_id")
    return changes.unionByName(releases.mart_changes(*teams, "team_info", "team_id"))


UPDATED_SINCE = 2021


def update_marts(spark: SparkSession, root: str) -> DataFrame:
    """Both marts, started before 2021 and brought up to date with each later year's loads."""
    return mart_updates.update_marts(
        tables.player_box(spark, root), tables.team_box(spark, root), UPDATED_SINCE, new_run_dir(spark, "mart-updates")
    )


def staging_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of both staged tables, written as history tables."""
    written = history.write_history(
        tables.player_box(spark, root), tables.team_box(spark, root), new_run_dir(spark, "staging-history")
    )
    return history.staging_history(*written)


def player_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much each player moves the score while on court."""
    return impact.player_impact(_stg_players(spark, root), games.game_results(_stg_teams(spark, root)))


def form_breaks(spark: SparkSession, root: str) -> DataFrame:
    """When each player's scoring level changed."""
    return phases.form_breaks(_stg_players(spark, root))


def frequent_lineups(spark: SparkSession, root: str) -> DataFrame:
    """The core of each team per season: who played together in most of its games."""
    return lineups.frequent_lineups(_stg_players(spark, root))


def all_round_players(spark: SparkSession, root: str) -> DataFrame:
    """Players whom nobody beats in all five main averages together."""
    return all_rounders.all_round_players(_players(spark, root))


def match_player_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of ids that may be one person: nearly the same name, but never the same game."""
    stg = _stg_players(spark, root)
    # Names and games are read several times; the rows are staged once for all of them.
    stg = stg.select("player_id", "game_id", "game_date", "player_name", "player_position", "team_id", "team_name", "did_not_play")
    stg = stg.persist()
    try:
        return namesakes.match_player_names(stg, marts.player_directory(stg))
    finally:
        stg.unpersist()


def team_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """How well each team attacked and defended per possession in every season."""
    stg = _stg_teams(spark, root)
    return efficiency.team_efficiency(games.game_results(stg), stg)


def project_player_scoring(spark: SparkSession, root: str) -> DataFrame:
    return projections.project_player_scoring(_stg_players(spark, root), COMING_SEASONS)


# ---- ratings and approximate aggregates ------------------------------------


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_elo_ratings(games.game_results(_stg_teams(spark, root)))


def team_season_elo(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_season_elo(games.game_results(_stg_teams(spark, root)))


def team_simple_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_simple_ratings(games.game_results(_stg_teams(spark, root)))


def approx_games_played(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_games_played(tables.player_box(spark, root))


def approx_distinct_athletes(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_athletes(tables.player_box(spark, root))


def distinct_over_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Athletes, teams and games of every span of seasons, from sketches stored one load at a time."""
    rows, table = tables.player_box(spark, root), new_run_dir(spark, "season-sketches")
    newest = rows.agg(F.max("season")).first()[0]
    season_counts.add_to_sketches(rows.where(F.col("season") < newest), table, first=True)
    return season_counts.distinct_over_seasons(
        season_counts.add_to_sketches(rows.where(F.col("season") == newest), table)
    )


def approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    stg = _stg_players(spark, root)
    return approx.approx_points_quantiles(stg, marts.player_directory(stg))


# ---- learned models -------------------------------------------------------


def predict_game_winner(spark: SparkSession, root: str) -> DataFrame:
    stg = _stg_teams(spark, root)
    return learning.predict_game_winner(games.game_results(stg), stg)


def predict_player_position(spark: SparkSession, root: str) -> DataFrame:
    stg = _stg_players(spark, root)
    return learning.predict_player_position(marts.player_info(stg), marts.player_directory(stg))


def player_role_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.player_role_clusters(_players(spark, root))


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    return learning.similar_players(_players(spark, root))
