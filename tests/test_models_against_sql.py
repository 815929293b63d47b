"""Each model against an independent DuckDB statement of the same rows."""

from __future__ import annotations

import pytest

from courtside import jobs
from courtside.plans import duckdb_sql as q
from compare import assert_same_rows

CASES = [
    ("stage_players", lambda s, r: jobs._stg_players(s, r), q.STAGED_PLAYERS),
    ("stage_teams", lambda s, r: jobs._stg_teams(s, r), q.STAGED_TEAMS),
    ("player_info", lambda s, r: jobs._players(s, r).drop("updated_at"), q.PLAYER_CAREER_MART),
    ("team_info", lambda s, r: jobs._teams(s, r).drop("updated_at"), q.TEAM_RECORD_MART),
    ("player_directory", jobs.player_directory, q.PLAYER_DIRECTORY),
    ("team_directory", jobs.team_directory, q.TEAM_DIRECTORY),
    ("total_players", jobs.total_players, q.TOTAL_PLAYERS),
    ("total_teams", jobs.total_teams, q.TOTAL_TEAMS),
    ("league_avg_points", jobs.league_avg_points, q.LEAGUE_AVG_POINTS),
    ("dashboard_summary", jobs.dashboard_summary, q.DASHBOARD_SUMMARY),
    ("position_counts", jobs.position_counts, q.POSITION_COUNTS),
    ("position_averages", jobs.position_averages, q.POSITION_AVERAGES),
    ("team_choices", jobs.team_choices, q.TEAM_CHOICES),
    ("position_choices", jobs.position_choices, q.POSITION_CHOICES),
    ("player_choices", jobs.player_choices, q.PLAYER_CHOICES_CENTER),
    ("top_scorers", jobs.top_scorers, q.TOP_SCORERS),
    ("top_teams_by_win_pct", jobs.top_teams_by_win_pct, q.TOP_TEAMS_BY_WIN_PCT),
    ("top_teams_by_scoring", jobs.top_teams_by_scoring, q.TOP_TEAMS_BY_SCORING),
    ("team_roster", jobs.team_roster, q.TEAM_ROSTER_HERONS),
    ("players_table", jobs.players_table, q.PLAYERS_TABLE),
    ("teams_table", jobs.teams_table, q.TEAMS_TABLE),
    ("team_card", jobs.team_card, q.TEAM_CARD_HERONS),
    ("player_card", jobs.player_card, q.PLAYER_CARD_TOBIN),
    ("game_results", jobs.game_results, q.GAME_RESULTS),
    ("head_to_head", jobs.head_to_head, q.HEAD_TO_HEAD),
    ("player_team_stints", jobs.player_team_stints, q.PLAYER_TEAM_STINTS),
    ("team_name_history", jobs.team_name_history, q.TEAM_NAME_HISTORY),
    ("player_game_log", jobs.player_game_log, q.PLAYER_GAME_LOG_TOBIN),
    ("league_season_summary", jobs.league_season_summary, q.LEAGUE_SEASON_SUMMARY),
    ("player_career_highs", jobs.player_career_highs, q.PLAYER_CAREER_HIGHS),
    ("player_season_stats", jobs.player_season_stats, q.PLAYER_SEASON_STATS),
    ("team_season_records", jobs.team_season_records, q.TEAM_SEASON_RECORDS),
    ("late_arrivals", jobs.late_arrivals, q.LATE_ARRIVALS),
    ("raw_duplicate_summary", jobs.raw_duplicate_summary, q.RAW_DUPLICATE_SUMMARY),
    ("reconcile_team_points", jobs.reconcile_team_points, q.RECONCILE_TEAM_POINTS),
    ("player_box_checks", jobs.player_box_checks, q.PLAYER_BOX_CHECKS),
    ("season_scoring_leaders", jobs.season_scoring_leaders, q.SEASON_SCORING_LEADERS),
    ("season_standings", jobs.season_standings, q.SEASON_STANDINGS),
    ("team_offense", jobs.team_offense, q.TEAM_OFFENSE_HERONS),
    ("team_defense", jobs.team_defense, q.TEAM_DEFENSE_HERONS),
    ("player_defense", jobs.player_defense, q.PLAYER_DEFENSE_TOBIN),
    ("player_shooting", jobs.player_shooting, q.PLAYER_SHOOTING_TOBIN),
    ("position_cohort", jobs.position_cohort, q.POSITION_COHORT_TOBIN),
    ("player_profile", jobs.player_profile, q.PLAYER_PROFILE_TOBIN),
    ("player_vs_position", jobs.player_vs_position, q.PLAYER_VS_POSITION_TOBIN),
    ("players_page", jobs.players_page, q.PLAYERS_PAGE_SECOND),
    ("team_box_checks", jobs.team_box_checks, q.TEAM_BOX_CHECKS),
    ("team_efficiency", jobs.team_efficiency, q.TEAM_EFFICIENCY),
    ("all_round_players", jobs.all_round_players, q.ALL_ROUND_PLAYERS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, sql):
    from conftest import data_dir

    root = data_dir(scale)
    assert_same_rows(build(spark, root), root, sql)
