"""Game-level and season-level models over the staged tables.

All of these are single grouped aggregations (partial aggregation before
one shuffle on the group key), plus per-season rankings as windows that
keep only the top rows of each season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.expressions import is_regular_team, pct_or_null, pct_or_zero, rounded_mean
from courtside.operators.ordering import top_k_per_group
from courtside.operators.reshape import lookup_by_name
from courtside.plans.marts import played


def game_results(stg_teams: DataFrame) -> DataFrame:
    """One row per well-formed game: both sides, scores and the winner.

    A game qualifies when it has exactly two staged rows, of two different
    non-null teams, one at home and one away. The winner is the side marked
    as winner when exactly one side is; otherwise it is null.
    """
    home = F.col("home_away") == F.lit("home")
    away = F.col("home_away") == F.lit("away")
    grouped = (
        stg_teams.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("team_id").alias("_teams"),
            F.min("team_id").alias("_min_team"),
            F.max("team_id").alias("_max_team"),
            F.count(F.when(home, 1)).alias("_homes"),
            F.count(F.when(away, 1)).alias("_aways"),
            F.count(F.when(F.col("is_winner"), 1)).alias("_winners"),
            F.max(F.when(home, F.col("team_id"))).alias("home_team_id"),
            F.max(F.when(away, F.col("team_id"))).alias("away_team_id"),
            F.max(F.when(home, F.col("team_score"))).alias("home_score"),
            F.max(F.when(away, F.col("team_score"))).alias("away_score"),
            F.max(F.when(home, F.col("game_date"))).alias("game_date"),
            F.max(F.when(home, F.col("season"))).alias("season"),
            F.max(F.when(F.col("is_winner"), F.col("team_id"))).alias("_winner"),
        )
    )
    valid = (
        (F.col("_rows") == 2)
        & (F.col("_teams") == 2)
        & (F.col("_min_team") != F.col("_max_team"))
        & (F.col("_homes") == 1)
        & (F.col("_aways") == 1)
    )
    return grouped.where(valid).select(
        "game_id",
        "game_date",
        "season",
        "home_team_id",
        "away_team_id",
        "home_score",
        "away_score",
        F.when(F.col("_winners") == 1, F.col("_winner")).alias("winner_team_id"),
    )


def team_sides(results: DataFrame) -> DataFrame:
    """Each game twice, once from each side: team, opponent, points, outcome."""
    sides = F.explode(
        F.array(
            F.struct(
                F.col("home_team_id").alias("team_id"),
                F.col("away_team_id").alias("opponent_id"),
                F.col("home_score").alias("points_for"),
                F.col("away_score").alias("points_against"),
            ),
            F.struct(
                F.col("away_team_id").alias("team_id"),
                F.col("home_team_id").alias("opponent_id"),
                F.col("away_score").alias("points_for"),
                F.col("home_score").alias("points_against"),
            ),
        )
    )
    return results.select(
        "game_id", "game_date", "season", "winner_team_id", sides.alias("s")
    ).select("game_id", "game_date", "season", "winner_team_id", "s.*")


def head_to_head(results: DataFrame) -> DataFrame:
    """Record of every team against each opponent it met."""
    return (
        team_sides(results)
        .groupBy("team_id", "opponent_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("winner_team_id") == F.col("team_id"), 1)).alias("wins"),
            F.count(F.when(F.col("winner_team_id") == F.col("opponent_id"), 1)).alias("losses"),
            F.sum("points_for").alias("points_for"),
            F.sum("points_against").alias("points_against"),
        )
    )


def player_team_stints(stg_players: DataFrame) -> DataFrame:
    """Each player's spell with each team: first and last game date, games."""
    return (
        stg_players.where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
        .groupBy("player_id", "team_id")
        .agg(
            F.min("game_date").alias("first_game"),
            F.max("game_date").alias("last_game"),
            F.count("game_id").alias("games"),
        )
    )


def team_name_history(stg_teams: DataFrame) -> DataFrame:
    """Every name a team has used, with its first and last date and games."""
    return (
        stg_teams.where(F.col("team_id").isNotNull() & F.col("team_name").isNotNull())
        .groupBy("team_id", "team_name")
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            F.count("game_id").alias("games"),
        )
    )


def player_game_log(stg_players: DataFrame, name: str) -> DataFrame:
    """Every staged game row of players with exactly that name."""
    return lookup_by_name(stg_players, "player_name", name).select(
        "player_id",
        "game_id",
        "game_date",
        "team_name",
        "minutes",
        "points",
        "rebounds",
        "assists",
        "did_not_play",
    )


def player_career_highs(stg_players: DataFrame) -> DataFrame:
    """Single-game highs over each player's played games."""
    return (
        stg_players.where(F.col("player_id").isNotNull() & played())
        .groupBy("player_id")
        .agg(
            F.max("points").alias("max_points"),
            F.max("rebounds").alias("max_rebounds"),
            F.max("assists").alias("max_assists"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def league_season_summary(stg_teams: DataFrame, stg_players: DataFrame) -> DataFrame:
    """Per season: games, teams, players who played, and mean team score."""
    teams = stg_teams.groupBy("season").agg(
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("team_id").alias("teams"),
        F.avg("team_score").alias("avg_team_score"),
    )
    players = (
        stg_players.where(F.col("player_id").isNotNull() & played())
        .select("season", "player_id")
        .distinct()
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("players"))
    )
    joined = teams.join(players, teams["season"].eqNullSafe(players["season"]), "left")
    return joined.select(
        teams["season"],
        "games",
        "teams",
        F.coalesce(F.col("players"), F.lit(0)).alias("players"),
        "avg_team_score",
    )


def player_season_stats(stg_players: DataFrame) -> DataFrame:
    """Per player and season: played games and averages, all season types pooled."""
    return (
        stg_players.where(F.col("player_id").isNotNull() & played())
        .groupBy("player_id", "season")
        .agg(
            F.count("game_id").alias("games_played"),
            rounded_mean("points").alias("avg_points"),
            rounded_mean("rebounds").alias("avg_rebounds"),
            rounded_mean("assists").alias("avg_assists"),
            rounded_mean("minutes").alias("avg_minutes"),
            pct_or_null(F.sum("field_goals_made"), F.sum("field_goals_attempted")).alias(
                "fg_pct"
            ),
        )
    )


def team_season_records(stg_teams: DataFrame) -> DataFrame:
    """Per team and season: games, wins, losses, win % and scoring average."""
    grouped = (
        stg_teams.where(F.col("team_id").isNotNull())
        .groupBy("team_id", "season")
        .agg(
            F.count("game_id").alias("games_played"),
            F.count(F.when(F.col("is_winner"), 1)).alias("wins"),
            F.count(F.when(~F.col("is_winner"), 1)).alias("losses"),
            rounded_mean("team_score").alias("avg_points_scored"),
        )
    )
    return grouped.select(
        "team_id",
        "season",
        "games_played",
        "wins",
        "losses",
        pct_or_zero("wins", "games_played").alias("win_percentage"),
        "avg_points_scored",
    )


def season_scoring_leaders(season_stats: DataFrame, k: int = 10) -> DataFrame:
    """The k best scorers of each season among players with more than ten games."""
    eligible = season_stats.where(F.col("games_played") > 10)
    ranked = top_k_per_group(
        eligible,
        ["season"],
        k,
        [F.col("avg_points").desc_nulls_last(), F.col("player_id").asc()],
    )
    return ranked.select("season", "rank", "player_id", "avg_points")


def season_standings(records: DataFrame, teams: DataFrame) -> DataFrame:
    """Per-season standings of regular teams, by win %, then wins, then id.

    A team is regular by its latest name in the team mart. A season has few
    different records however many teams it has, so positions are counted over
    the records first and then over the teams that share one.
    """
    special = teams.where(~is_regular_team("team_name")).select("team_id")
    regular = records.join(special, "team_id", "left_anti")
    record = ["season", "win_percentage", "wins"]
    better = Window.partitionBy("season").orderBy(
        F.col("win_percentage").desc_nulls_last(), F.col("wins").desc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, -1)
    ahead = regular.groupBy(*record).count()
    ahead = ahead.select(
        *[F.col(name).alias(f"_{name}") for name in record],
        F.coalesce(F.sum("count").over(better), F.lit(0)).alias("_ahead"),
    )
    placed = regular.join(ahead, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in record])
    among = F.row_number().over(Window.partitionBy(*record).orderBy("team_id"))
    ranked = placed.withColumn("position", F.col("_ahead") + among)
    return ranked.select("season", "position", "team_id", "win_percentage")


def player_streaks(stg_players: DataFrame, points: float = 20) -> DataFrame:
    """Each player's longest run of consecutive played games with that many points.

    Returns longest_streak with the first and last game of that run, of the
    earliest one if several are equally long; 0 and nulls for players without
    any. Games follow each other by date, a missing one first, then by id;
    missing points break a run. Misses are counted by day first, so that an id
    with very many games is spread over many tasks.
    """
    hit = F.coalesce(F.col("points") >= points, F.lit(False))
    games = stg_players.where(F.col("player_id").isNotNull() & played())
    games = games.select("player_id", "game_date", "game_id", hit.alias("hit"))
    days = games.groupBy(F.col("player_id").alias("_player"), F.col("game_date").alias("_day")).agg(
        F.count_if(~F.col("hit")).alias("misses")
    )
    earlier = Window.partitionBy("_player").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_player", "_day", F.coalesce(F.sum("misses").over(earlier), F.lit(0)).alias("_before"))
    same_day = (F.col("player_id") == F.col("_player")) & F.col("game_date").eqNullSafe(F.col("_day"))
    so_far = Window.partitionBy("player_id", "game_date").orderBy("game_id")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = F.col("_before") + F.count_if(~F.col("hit")).over(so_far)
    game = F.when(F.col("hit"), F.struct("game_date", "game_id"))
    runs = games.join(days, same_day).withColumn("run", run).groupBy("player_id", "run").agg(
        F.count_if("hit").alias("streak"), F.min(game).alias("first"), F.max(game).alias("last")
    )
    best = F.max_by(F.struct("streak", "first", "last"), F.struct("streak", -F.col("run"))).alias("best")
    return runs.groupBy("player_id").agg(best).select(
        "player_id",
        F.col("best.streak").alias("longest_streak"),
        F.col("best.first.game_id").alias("first_game_id"),
        F.col("best.last.game_id").alias("last_game_id"),
    )
