"""Independent SQL statements of the models, for checking the Spark plans.

Each constant is a DuckDB query over the raw tables registered as views
(player_box, team_box, extract_lines) and computes the same rows as the
DataFrame function of the same purpose. The tests run both and compare them.
"""

from __future__ import annotations

from courtside.schemas import PLAYER_STAGE_COLUMNS, TEAM_STAGE_COLUMNS


def _rmean(c: str) -> str:
    """Exact one-decimal mean from integer tenths, halves away from zero."""
    t = f"sum(CAST(round({c} * 10) AS BIGINT))"
    n = f"count({c})"
    return f"(CASE WHEN {n} > 0 THEN sign({t}) * floor((abs({t}) * 2 + {n}) / ({n} * 2)) / 10 END)"


_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)


def _staged(table: str, columns, keys: str) -> str:
    projected = ",\n    ".join(
        f"{_DATE.format(c=old)} AS game_date" if new == "game_date" else f"{old} AS {new}"
        for old, new in columns
    )
    rest = [new for _, new in columns if new != "game_date"]
    order = ", ".join(
        ["game_date DESC NULLS LAST", "loaded_at DESC NULLS LAST"]
        + [f"{c} DESC NULLS LAST" for c in rest]
    )
    names = ", ".join(new for _, new in columns)
    return f"""
SELECT {names} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn
  FROM (SELECT
    {projected},
    loaded_at
  FROM {table}) p
) r WHERE rn = 1"""


STAGED_PLAYERS = _staged("player_box", PLAYER_STAGE_COLUMNS, "player_id, game_id")
STAGED_TEAMS = _staged("team_box", TEAM_STAGE_COLUMNS, "team_id, game_id")

PLAYER_CAREER_MART = f"""
WITH s AS ({STAGED_PLAYERS}),
latest AS (
  SELECT player_id, player_name, player_short_name, player_position, player_image, team_name,
         row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC NULLS LAST, game_id DESC) AS rn
  FROM s WHERE player_id IS NOT NULL),
agg AS (
  SELECT player_id,
    count(DISTINCT game_id) AS games_played,
    {_rmean('points')} AS avg_points,
    {_rmean('rebounds')} AS avg_rebounds,
    {_rmean('assists')} AS avg_assists,
    {_rmean('steals')} AS avg_steals,
    {_rmean('blocks')} AS avg_blocks,
    {_rmean('minutes')} AS avg_minutes,
    round(sum(field_goals_made) / NULLIF(sum(field_goals_attempted), 0) * 100, 1) AS career_fg_pct,
    round(sum(three_point_field_goals_made) / NULLIF(sum(three_point_field_goals_attempted), 0) * 100, 1) AS career_3pt_pct,
    round(sum(free_throws_made) / NULLIF(sum(free_throws_attempted), 0) * 100, 1) AS career_ft_pct,
    sum(points) AS total_points, sum(rebounds) AS total_rebounds, sum(assists) AS total_assists,
    sum(steals) AS total_steals, sum(blocks) AS total_blocks, sum(minutes) AS total_minutes
  FROM s WHERE player_id IS NOT NULL AND did_not_play = false
  GROUP BY player_id)
SELECT l.player_id, player_name, player_short_name, player_position, player_image, team_name,
  games_played, avg_points, avg_rebounds, avg_assists, avg_steals, avg_blocks, avg_minutes,
  career_fg_pct, career_3pt_pct, career_ft_pct, total_points, total_rebounds, total_assists,
  total_steals, total_blocks, total_minutes
FROM latest l JOIN agg a ON l.player_id = a.player_id WHERE rn = 1"""

TEAM_RECORD_MART = f"""
WITH s AS ({STAGED_TEAMS}),
latest AS (
  SELECT team_id, team_name, team_location, team_abbreviation, team_full_name,
         team_short_display_name, team_slug, team_logo,
         row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC NULLS LAST, game_id DESC) AS rn
  FROM s WHERE team_id IS NOT NULL),
agg AS (
  SELECT team_id,
    count(DISTINCT game_id) AS games_played,
    count(*) FILTER (WHERE is_winner = true) AS wins,
    count(*) FILTER (WHERE is_winner = false) AS losses,
    count(*) FILTER (WHERE home_away = 'home') AS home_games,
    count(*) FILTER (WHERE home_away = 'away') AS away_games,
    count(*) FILTER (WHERE home_away = 'home' AND is_winner = true) AS home_wins,
    count(*) FILTER (WHERE home_away = 'away' AND is_winner = true) AS away_wins,
    {_rmean('team_score')} AS avg_points_scored,
    {_rmean('field_goal_pct')} AS avg_fg_pct,
    {_rmean('three_point_field_goal_pct')} AS avg_3pt_pct,
    {_rmean('free_throw_pct')} AS avg_ft_pct,
    {_rmean('assists')} AS avg_assists,
    {_rmean('total_rebounds')} AS avg_rebounds,
    {_rmean('steals')} AS avg_steals,
    {_rmean('blocks')} AS avg_blocks,
    {_rmean('turnovers')} AS avg_turnovers,
    {_rmean('fouls')} AS avg_fouls,
    max(team_score) AS highest_points_scored,
    min(team_score) AS lowest_points_scored,
    max(largest_lead) AS largest_lead
  FROM s WHERE team_id IS NOT NULL GROUP BY team_id)
SELECT l.team_id, team_name, team_location, team_abbreviation, team_full_name,
  team_short_display_name, team_slug, team_logo, games_played, wins, losses, home_games, away_games,
  CASE WHEN games_played > 0 THEN round(wins / games_played * 100, 1) ELSE 0.0 END AS win_percentage,
  CASE WHEN home_games > 0 THEN round(home_wins / home_games * 100, 1) ELSE 0.0 END AS home_win_percentage,
  CASE WHEN away_games > 0 THEN round(away_wins / away_games * 100, 1) ELSE 0.0 END AS away_win_percentage,
  avg_points_scored, avg_fg_pct, avg_3pt_pct, avg_ft_pct, avg_assists, avg_rebounds, avg_steals,
  avg_blocks, avg_turnovers, avg_fouls, highest_points_scored, lowest_points_scored, largest_lead
FROM latest l JOIN agg a ON l.team_id = a.team_id WHERE rn = 1"""

_PLAYERS = f"players AS ({PLAYER_CAREER_MART})"
_TEAMS = f"teams AS ({TEAM_RECORD_MART})"
_REGULAR = "NOT coalesce(contains(team_name, 'All-Stars') OR contains(team_name, 'Team '), false)"

TOTAL_PLAYERS = f"WITH {_PLAYERS} SELECT count(*) AS total_players FROM players"
TOTAL_TEAMS = f"WITH {_TEAMS} SELECT count(*) AS total_teams FROM teams WHERE {_REGULAR}"

_LEAGUE_AVG = """
  SELECT CASE WHEN count(avg_points) > 0 THEN
    sign(sum(CAST(round(avg_points * 10) AS BIGINT)))
    * floor((abs(sum(CAST(round(avg_points * 10) AS BIGINT))) * 2 + count(avg_points))
            / (count(avg_points) * 2)) / 10 END AS league_avg_points
  FROM players"""

LEAGUE_AVG_POINTS = f"WITH {_PLAYERS} {_LEAGUE_AVG}"

DASHBOARD_SUMMARY = f"""
WITH {_PLAYERS}, {_TEAMS}
SELECT (SELECT count(*) FROM players) AS total_players,
       (SELECT count(*) FROM teams WHERE {_REGULAR}) AS total_teams,
       ({_LEAGUE_AVG}) AS league_avg_points"""

POSITION_COUNTS = f"""
WITH {_PLAYERS}
SELECT player_position, count(*) AS n FROM players
WHERE player_position IS NOT NULL GROUP BY player_position"""

_POSITION_MEANS = """
  SELECT player_position,
    sum(CAST(round(avg_points * 10) AS BIGINT)) / (count(avg_points) * 10) AS avg_points,
    sum(CAST(round(avg_rebounds * 10) AS BIGINT)) / (count(avg_rebounds) * 10) AS avg_rebounds,
    sum(CAST(round(avg_assists * 10) AS BIGINT)) / (count(avg_assists) * 10) AS avg_assists,
    sum(CAST(round(avg_steals * 10) AS BIGINT)) / (count(avg_steals) * 10) AS avg_steals,
    sum(CAST(round(avg_blocks * 10) AS BIGINT)) / (count(avg_blocks) * 10) AS avg_blocks
  FROM players WHERE player_position IS NOT NULL GROUP BY player_position"""

POSITION_AVERAGES = f"WITH {_PLAYERS} {_POSITION_MEANS}"

TEAM_CHOICES = f"WITH {_TEAMS} SELECT DISTINCT team_name FROM teams WHERE team_name IS NOT NULL"

POSITION_CHOICES = f"""
WITH {_PLAYERS}
SELECT CAST(0 AS BIGINT) AS ord, 'All' AS player_position
UNION ALL
SELECT row_number() OVER (ORDER BY player_position) AS ord, player_position
FROM (SELECT DISTINCT player_position FROM players WHERE player_position IS NOT NULL) d"""

PLAYER_CHOICES_CENTER = f"""
WITH {_PLAYERS}
SELECT player_name FROM players
WHERE player_position = 'Center' AND player_name IS NOT NULL"""

TOP_SCORERS = f"""
WITH {_PLAYERS}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_points DESC NULLS LAST, player_short_name ASC NULLS LAST,
                                     team_name ASC NULLS LAST) AS rank,
         player_short_name, team_name, avg_points
  FROM players WHERE games_played > 10) t
WHERE rank <= 10"""

TOP_TEAMS_BY_WIN_PCT = f"""
WITH {_TEAMS}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY win_percentage DESC NULLS LAST,
                                     team_short_display_name ASC NULLS LAST) AS rank,
         team_short_display_name, win_percentage
  FROM teams WHERE {_REGULAR} AND games_played > 10) t
WHERE rank <= 10"""

TOP_TEAMS_BY_SCORING = f"""
WITH {_TEAMS}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_points_scored DESC NULLS LAST, team_name ASC NULLS LAST,
                                     team_short_display_name ASC NULLS LAST,
                                     win_percentage DESC NULLS LAST) AS rank,
         team_name, team_short_display_name, avg_points_scored, win_percentage
  FROM teams WHERE {_REGULAR} AND games_played > 10) t
WHERE rank <= 10"""

_ROSTER = """player_name, player_position, games_played, avg_points, avg_rebounds, avg_assists,
  avg_steals, avg_blocks, avg_minutes"""

TEAM_ROSTER_HERONS = f"WITH {_PLAYERS} SELECT {_ROSTER} FROM players WHERE team_name = 'Herons'"
PLAYERS_TABLE = f"WITH {_PLAYERS} SELECT {_ROSTER}, team_name FROM players"

TEAMS_TABLE = f"""
WITH {_TEAMS}
SELECT team_name, team_location, games_played, wins, losses, win_percentage, avg_points_scored,
  avg_rebounds, avg_assists, avg_steals, avg_blocks FROM teams"""

TEAM_CARD_HERONS = f"""
WITH {_TEAMS}
SELECT team_name, wins, losses,
  regexp_replace(CAST(round(win_percentage, 1) AS VARCHAR), '\\.0$', '') || '%' AS win_pct_label
FROM teams WHERE team_name = 'Herons'"""

PLAYER_CARD_TOBIN = f"""
WITH {_PLAYERS}
SELECT player_name, avg_points, avg_rebounds, avg_assists, avg_minutes
FROM players WHERE player_name = 'Tobin Quarrington'"""

PLAYER_DIRECTORY = f"""
WITH s AS ({STAGED_PLAYERS}),
latest AS (
  SELECT player_id, player_name, player_position, team_id, team_name,
    row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC NULLS LAST, game_id DESC) AS rn
  FROM s WHERE player_id IS NOT NULL),
played AS (
  SELECT player_id, count(DISTINCT game_id) AS played_games FROM s
  WHERE player_id IS NOT NULL AND did_not_play = false GROUP BY player_id)
SELECT l.player_id, player_name, player_position, team_id, team_name,
  coalesce(played_games, 0) AS played_games
FROM latest l LEFT JOIN played p ON l.player_id = p.player_id WHERE rn = 1"""

TEAM_DIRECTORY = f"""
WITH s AS ({STAGED_TEAMS})
SELECT team_id, team_name, team_location, team_abbreviation, team_color, team_logo FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC NULLS LAST, game_id DESC) AS rn
  FROM s WHERE team_id IS NOT NULL) t WHERE rn = 1"""

_GAME_RESULTS = f"""
  WITH s AS ({STAGED_TEAMS}),
  g AS (
    SELECT game_id FROM s WHERE game_id IS NOT NULL GROUP BY game_id
    HAVING count(*) = 2 AND count(team_id) = 2 AND min(team_id) <> max(team_id)
       AND count(*) FILTER (WHERE home_away = 'home') = 1
       AND count(*) FILTER (WHERE home_away = 'away') = 1)
  SELECT g.game_id, h.game_date, h.season, h.team_id AS home_team_id, a.team_id AS away_team_id,
    h.team_score AS home_score, a.team_score AS away_score,
    CASE WHEN coalesce(h.is_winner, false) AND NOT coalesce(a.is_winner, false) THEN h.team_id
         WHEN coalesce(a.is_winner, false) AND NOT coalesce(h.is_winner, false) THEN a.team_id
    END AS winner_team_id
  FROM g JOIN s h ON h.game_id = g.game_id AND h.home_away = 'home'
         JOIN s a ON a.game_id = g.game_id AND a.home_away = 'away'"""

GAME_RESULTS = _GAME_RESULTS

HEAD_TO_HEAD = f"""
WITH r AS ({_GAME_RESULTS}),
sides AS (
  SELECT home_team_id AS team_id, away_team_id AS opponent_id, home_score AS pf, away_score AS pa, winner_team_id FROM r
  UNION ALL
  SELECT away_team_id, home_team_id, away_score, home_score, winner_team_id FROM r)
SELECT team_id, opponent_id, count(*) AS games,
  count(*) FILTER (WHERE winner_team_id = team_id) AS wins,
  count(*) FILTER (WHERE winner_team_id = opponent_id) AS losses,
  sum(pf) AS points_for, sum(pa) AS points_against
FROM sides GROUP BY team_id, opponent_id"""

PLAYER_TEAM_STINTS = f"""
WITH s AS ({STAGED_PLAYERS})
SELECT player_id, team_id, min(game_date) AS first_game, max(game_date) AS last_game,
  count(DISTINCT game_id) AS games
FROM s WHERE player_id IS NOT NULL AND team_id IS NOT NULL GROUP BY player_id, team_id"""

TEAM_NAME_HISTORY = f"""
WITH s AS ({STAGED_TEAMS})
SELECT team_id, team_name, min(game_date) AS first_date, max(game_date) AS last_date,
  count(DISTINCT game_id) AS games
FROM s WHERE team_id IS NOT NULL AND team_name IS NOT NULL GROUP BY team_id, team_name"""

PLAYER_GAME_LOG_TOBIN = f"""
WITH s AS ({STAGED_PLAYERS})
SELECT player_id, game_id, game_date, team_name, minutes, points, rebounds, assists, did_not_play
FROM s WHERE player_name = 'Tobin Quarrington'"""

LEAGUE_SEASON_SUMMARY = f"""
WITH t AS ({STAGED_TEAMS}), p AS ({STAGED_PLAYERS}),
ts AS (SELECT season, count(DISTINCT game_id) AS games, count(DISTINCT team_id) AS teams,
              avg(team_score) AS avg_team_score FROM t GROUP BY season),
ps AS (SELECT season, count(DISTINCT player_id) AS players FROM p
       WHERE player_id IS NOT NULL AND did_not_play = false GROUP BY season)
SELECT ts.season, games, teams, coalesce(players, 0) AS players, avg_team_score
FROM ts LEFT JOIN ps ON ts.season IS NOT DISTINCT FROM ps.season"""

PLAYER_CAREER_HIGHS = f"""
WITH s AS ({STAGED_PLAYERS})
SELECT player_id, max(points) AS max_points, max(rebounds) AS max_rebounds,
  max(assists) AS max_assists, max(minutes) AS max_minutes
FROM s WHERE player_id IS NOT NULL AND did_not_play = false GROUP BY player_id"""

PLAYER_SEASON_STATS = f"""
WITH s AS ({STAGED_PLAYERS})
SELECT player_id, season, count(DISTINCT game_id) AS games_played,
  {_rmean('points')} AS avg_points, {_rmean('rebounds')} AS avg_rebounds,
  {_rmean('assists')} AS avg_assists, {_rmean('minutes')} AS avg_minutes,
  round(sum(field_goals_made) / NULLIF(sum(field_goals_attempted), 0) * 100, 1) AS fg_pct
FROM s WHERE player_id IS NOT NULL AND did_not_play = false GROUP BY player_id, season"""

TEAM_SEASON_RECORDS = f"""
WITH s AS ({STAGED_TEAMS})
SELECT team_id, season, count(DISTINCT game_id) AS games_played,
  count(*) FILTER (WHERE is_winner = true) AS wins,
  count(*) FILTER (WHERE is_winner = false) AS losses,
  CASE WHEN count(DISTINCT game_id) > 0
       THEN round(count(*) FILTER (WHERE is_winner = true) / count(DISTINCT game_id) * 100, 1)
       ELSE 0.0 END AS win_percentage,
  {_rmean('team_score')} AS avg_points_scored
FROM s WHERE team_id IS NOT NULL GROUP BY team_id, season"""

LATE_ARRIVALS = """
SELECT table_name, season, count(*) FILTER (WHERE late) AS late_rows, count(*) AS total_rows FROM (
  SELECT 'player_box' AS table_name, season,
    coalesce(loaded_at > make_timestamptz(CAST(season AS INT), 9, 1, 0, 0, 0, 'UTC'), false) AS late
  FROM player_box
  UNION ALL
  SELECT 'team_box', season,
    coalesce(loaded_at > make_timestamptz(CAST(season AS INT), 9, 1, 0, 0, 0, 'UTC'), false)
  FROM team_box) u
GROUP BY table_name, season"""

RAW_DUPLICATE_SUMMARY = f"""
WITH raw AS (
  SELECT 'player_box' AS table_name, season, count(*) AS n FROM player_box GROUP BY season
  UNION ALL SELECT 'team_box', season, count(*) FROM team_box GROUP BY season),
stg AS (
  SELECT 'player_box' AS table_name, season, count(*) AS n FROM ({STAGED_PLAYERS}) GROUP BY season
  UNION ALL SELECT 'team_box', season, count(*) FROM ({STAGED_TEAMS}) GROUP BY season)
SELECT r.table_name, r.season, r.n AS raw_rows, coalesce(s.n, 0) AS staged_rows,
  r.n - coalesce(s.n, 0) AS removed
FROM raw r LEFT JOIN stg s ON r.table_name = s.table_name AND r.season IS NOT DISTINCT FROM s.season"""

RECONCILE_TEAM_POINTS = f"""
WITH p AS ({STAGED_PLAYERS}), t AS ({STAGED_TEAMS}),
pp AS (SELECT team_id, game_id, sum(coalesce(points, 0)) AS player_points FROM p GROUP BY team_id, game_id)
SELECT pp.team_id, pp.game_id, player_points, team_score, player_points - team_score AS diff
FROM pp JOIN t ON pp.team_id = t.team_id AND pp.game_id = t.game_id
WHERE player_points <> team_score"""

PLAYER_BOX_CHECKS = """
WITH c AS (
  SELECT
    count(*) FILTER (WHERE athlete_id IS NULL) AS null_athlete_id,
    count(*) FILTER (WHERE game_date IS NULL) AS null_game_date,
    count(*) FILTER (WHERE game_date IS NOT NULL AND NOT coalesce(
      regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(game_date, '%Y-%m-%d') IS NOT NULL, false)) AS bad_game_date,
    count(*) FILTER (WHERE did_not_play IS NULL) AS null_did_not_play,
    count(*) FILTER (WHERE coalesce(field_goals_made > field_goals_attempted, false)
      OR coalesce(three_point_field_goals_made > three_point_field_goals_attempted, false)
      OR coalesce(free_throws_made > free_throws_attempted, false)) AS made_gt_attempted,
    count(*) FILTER (WHERE did_not_play = false AND minutes IS NULL AND athlete_id <> 0)
      AS played_without_minutes,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_box) d) AS exact_repeat_rows
  FROM player_box)
UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations"""

TEAM_BOX_CHECKS = """
WITH g AS (
  SELECT game_id, count(DISTINCT team_id) AS teams,
    count(DISTINCT CASE WHEN team_winner THEN team_id END) AS winners
  FROM team_box GROUP BY game_id),
c AS (
  SELECT
    (SELECT count(*) FROM team_box WHERE team_id IS NULL) AS null_team_id,
    (SELECT count(*) FROM team_box WHERE team_winner IS NULL) AS null_team_winner,
    (SELECT count(*) FROM team_box WHERE NOT coalesce(team_home_away IN ('home', 'away'), false)) AS bad_home_away,
    (SELECT count(*) FROM g WHERE teams <> 2) AS games_not_two_teams,
    (SELECT count(*) FROM g WHERE winners >= 2) AS both_winners,
    (SELECT count(*) FROM team_box) - (SELECT count(*) FROM (SELECT DISTINCT * FROM team_box) d) AS exact_repeat_rows)
UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations"""

SEASON_SCORING_LEADERS = f"""
WITH s AS ({PLAYER_SEASON_STATS})
SELECT season, rank, player_id, avg_points FROM (
  SELECT season, player_id, avg_points,
    row_number() OVER (PARTITION BY season ORDER BY avg_points DESC NULLS LAST, player_id ASC) AS rank
  FROM s WHERE games_played > 10) t
WHERE rank <= 10"""

SEASON_STANDINGS = f"""
WITH r AS ({TEAM_SEASON_RECORDS}), {_TEAMS}
SELECT season,
  row_number() OVER (PARTITION BY season ORDER BY win_percentage DESC NULLS LAST,
                     wins DESC NULLS LAST, team_id ASC) AS position,
  team_id, win_percentage
FROM r WHERE NOT EXISTS (
  SELECT 1 FROM teams t WHERE t.team_id = r.team_id AND NOT ({_REGULAR}))"""


def _unpivot(source: str, where: str, ids: str, label: str, value: str, pairs) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {ids}, '{name}' AS {label}, CAST({col} AS DOUBLE) AS {value} FROM {source} WHERE {where}"
        for name, col in pairs
    )


_LABEL = "regexp_replace(CAST(round({c}, 1) AS VARCHAR), '\\.0$', '') || '%'"

TEAM_OFFENSE_HERONS = f"""
WITH {_TEAMS}
{_unpivot("teams", "team_name = 'Herons'", "team_slug", "Stat", "Value",
          [("Points", "avg_points_scored"), ("FG%", "avg_fg_pct"), ("3PT%", "avg_3pt_pct"), ("FT%", "avg_ft_pct")])}"""

TEAM_DEFENSE_HERONS = f"""
WITH {_TEAMS}
{_unpivot("teams", "team_name = 'Herons'", "team_slug", "Stat", "Value",
          [("Rebounds", "avg_rebounds"), ("Steals", "avg_steals"), ("Blocks", "avg_blocks"), ("Turnovers", "avg_turnovers")])}"""

PLAYER_DEFENSE_TOBIN = f"""
WITH {_PLAYERS}
{_unpivot("players", "player_name = 'Tobin Quarrington'", "player_image", "Category", "Value",
          [("Steals", "avg_steals"), ("Blocks", "avg_blocks")])}"""

PLAYER_SHOOTING_TOBIN = f"""
WITH {_PLAYERS}, u AS (
{_unpivot("players", "player_name = 'Tobin Quarrington'", "player_image", "Category", "Percentage",
          [("FG%", "career_fg_pct"), ("3PT%", "career_3pt_pct"), ("FT%", "career_ft_pct")])})
SELECT player_image, Category, Percentage, {_LABEL.format(c="Percentage")} AS Label FROM u"""

POSITION_COHORT_TOBIN = f"""
WITH {_PLAYERS}
SELECT player_name, player_position, avg_points FROM players
WHERE player_position IN (
  SELECT player_position FROM players
  WHERE player_name = 'Tobin Quarrington' AND player_position IS NOT NULL)"""

_CHOSEN = f"""
  {_PLAYERS}, pm AS ({_POSITION_MEANS}),
  c AS (
    SELECT p.*, pm.avg_points AS pos_points, pm.avg_rebounds AS pos_rebounds,
      pm.avg_assists AS pos_assists, pm.avg_steals AS pos_steals, pm.avg_blocks AS pos_blocks
    FROM players p LEFT JOIN pm ON p.player_position = pm.player_position
    WHERE p.player_name = 'Tobin Quarrington')"""

PLAYER_PROFILE_TOBIN = f"""
WITH {_CHOSEN}
SELECT player_image, avg_points, avg_rebounds, avg_assists, avg_minutes, career_fg_pct,
  career_3pt_pct, career_ft_pct, avg_steals, avg_blocks, player_position,
  pos_points AS position_avg_points
FROM c"""

_STATS = [("Points", "points"), ("Rebounds", "rebounds"), ("Assists", "assists"),
          ("Steals", "steals"), ("Blocks", "blocks")]

PLAYER_VS_POSITION_TOBIN = f"""
WITH {_CHOSEN}
""" + "\nUNION ALL\n".join(
    [
        f"SELECT player_name || ' vs Average ' || coalesce(player_position, 'NA') AS Title, "
        f"'{name}' AS Statistic, avg_{col} AS Value, player_name AS Type FROM c"
        for name, col in _STATS
    ]
    + [
        f"SELECT player_name || ' vs Average ' || coalesce(player_position, 'NA') AS Title, "
        f"'{name}' AS Statistic, pos_{col} AS Value, 'Avg ' || coalesce(player_position, 'NA') AS Type FROM c"
        for name, col in _STATS
    ]
)

PLAYERS_PAGE_SECOND = f"""
WITH {_PLAYERS}
SELECT page_row - 10 AS page_row, {_ROSTER}, team_name FROM (
  SELECT row_number() OVER (ORDER BY avg_points DESC NULLS LAST, player_name ASC NULLS LAST,
    player_position ASC NULLS LAST, games_played ASC NULLS LAST, avg_rebounds ASC NULLS LAST,
    avg_assists ASC NULLS LAST, avg_steals ASC NULLS LAST, avg_blocks ASC NULLS LAST,
    avg_minutes ASC NULLS LAST, team_name ASC NULLS LAST) AS page_row,
    {_ROSTER}, team_name
  FROM players) t
WHERE page_row BETWEEN 11 AND 20"""

TEAM_EFFICIENCY = f"""
WITH r AS ({_GAME_RESULTS}), s AS ({STAGED_TEAMS}),
sides AS (
  SELECT o.*, r.season AS game_season, x.team_score AS x_score, x.defensive_rebounds AS x_rebounds,
    o.field_goals_attempted + 0.44 * o.free_throws_attempted - o.offensive_rebounds + o.turnovers AS poss,
    x.field_goals_attempted + 0.44 * x.free_throws_attempted - x.offensive_rebounds + x.turnovers AS x_poss
  FROM r JOIN s o ON o.game_id = r.game_id JOIN s x ON x.game_id = r.game_id AND x.team_id <> o.team_id
  WHERE o.team_score + o.field_goals_made + o.three_point_field_goals_made + o.free_throws_made
      + o.defensive_rebounds + x.team_score + x.field_goals_made + x.three_point_field_goals_made
      + x.free_throws_made + x.defensive_rebounds IS NOT NULL)
SELECT team_id, game_season AS season, count(*) AS games,
  100 * sum(team_score) / NULLIF(sum(poss), 0) AS offensive_rating,
  100 * sum(x_score) / NULLIF(sum(x_poss), 0) AS defensive_rating,
  100 * (sum(field_goals_made) + 0.5 * sum(three_point_field_goals_made))
    / NULLIF(sum(field_goals_attempted), 0) AS effective_fg_pct,
  100 * sum(turnovers) / NULLIF(sum(poss), 0) AS turnover_pct,
  100 * sum(offensive_rebounds) / NULLIF(sum(offensive_rebounds) + sum(x_rebounds), 0) AS offensive_rebound_pct,
  100 * sum(free_throws_made) / NULLIF(sum(field_goals_attempted), 0) AS free_throw_rate
FROM sides WHERE poss IS NOT NULL AND x_poss IS NOT NULL
GROUP BY team_id, game_season"""

ALL_ROUND_PLAYERS = f"""
WITH c AS (
  SELECT player_id, player_name, avg_points, avg_rebounds, avg_assists, avg_steals, avg_blocks
  FROM ({PLAYER_CAREER_MART}) WHERE games_played > 10 AND player_id <> 0
    AND avg_points + avg_rebounds + avg_assists + avg_steals + avg_blocks IS NOT NULL)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM c o
  WHERE o.avg_points >= c.avg_points AND o.avg_rebounds >= c.avg_rebounds AND o.avg_assists >= c.avg_assists
    AND o.avg_steals >= c.avg_steals AND o.avg_blocks >= c.avg_blocks
    AND (o.avg_points > c.avg_points OR o.avg_rebounds > c.avg_rebounds OR o.avg_assists > c.avg_assists
      OR o.avg_steals > c.avg_steals OR o.avg_blocks > c.avg_blocks))"""

PLAYER_FORM = f"""
WITH g AS (
  SELECT *, row_number() OVER (
    PARTITION BY player_id ORDER BY game_date DESC NULLS LAST, game_id DESC NULLS LAST) AS place
  FROM ({STAGED_PLAYERS}) WHERE did_not_play = false AND player_id IS NOT NULL)
SELECT player_id, count(*) AS games, avg(points) AS avg_points, avg(rebounds) AS avg_rebounds,
  avg(assists) AS avg_assists, avg(minutes) AS avg_minutes, min_by(game_id, place) AS last_game_id
FROM g WHERE place <= 10 GROUP BY player_id"""
