"""Dashboard reports over the player and team marts.

Every function takes mart DataFrames (and selector values as plain
arguments) and returns a lazy DataFrame. Leaderboards break ties on the
other output columns so the same input always yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.expressions import (
    cohort_label,
    exact_mean_of_tenths,
    exact_round_mean_of_tenths,
    is_regular_team,
    percent_label,
    tenths,
)
from courtside.operators.ordering import paginate, sorted_choices, top_k
from courtside.operators.reshape import labelled_unpivot, lookup_by_name

ALL = "All"

POSITION_STATS = [
    ("Points", "avg_points"),
    ("Rebounds", "avg_rebounds"),
    ("Assists", "avg_assists"),
    ("Steals", "avg_steals"),
    ("Blocks", "avg_blocks"),
]

ROSTER_COLUMNS = [
    "player_name",
    "player_position",
    "games_played",
    "avg_points",
    "avg_rebounds",
    "avg_assists",
    "avg_steals",
    "avg_blocks",
    "avg_minutes",
]


def regular_teams(teams: DataFrame) -> DataFrame:
    """Teams other than all-star and exhibition sides."""
    return teams.where(is_regular_team("team_name"))


def min_games(df: DataFrame, more_than: int = 10) -> DataFrame:
    """Rows with strictly more than the given number of games."""
    return df.where(F.col("games_played") > more_than)


# ---- KPIs -----------------------------------------------------------------


def total_players(players: DataFrame) -> DataFrame:
    """Number of players in the player mart."""
    return players.agg(F.count(F.lit(1)).alias("total_players"))


def total_teams(teams: DataFrame) -> DataFrame:
    """Number of regular teams in the team mart, with any number of games."""
    return regular_teams(teams).agg(F.count(F.lit(1)).alias("total_teams"))


def league_avg_points(players: DataFrame) -> DataFrame:
    """Unweighted mean of career scoring averages, to one decimal.

    The one-decimal inputs are summed exactly as whole tenths, so the
    result does not depend on row order; halves round away from zero.
    """
    agg = players.agg(
        F.sum(tenths("avg_points")).alias("_tenths"),
        F.count("avg_points").alias("_n"),
    )
    return agg.select(
        exact_round_mean_of_tenths("_tenths", "_n").cast("double").alias("league_avg_points")
    )


def dashboard_summary(players: DataFrame, teams: DataFrame) -> DataFrame:
    """The three headline figures in one row.

    Each side is reduced to one partial row first; the two rows are then
    unioned and folded together, so no join of the tables is needed.
    """
    from_players = players.agg(
        F.count(F.lit(1)).alias("total_players"),
        F.sum(tenths("avg_points")).alias("_tenths"),
        F.count("avg_points").alias("_n"),
    ).withColumn("total_teams", F.lit(None).cast("long"))
    from_teams = total_teams(teams).select(
        F.lit(None).cast("long").alias("total_players"),
        F.lit(None).cast("long").alias("_tenths"),
        F.lit(None).cast("long").alias("_n"),
        "total_teams",
    )
    folded = from_players.unionByName(from_teams).agg(
        *[F.max(c).alias(c) for c in ["total_players", "total_teams", "_tenths", "_n"]]
    )
    return folded.select(
        "total_players",
        "total_teams",
        exact_round_mean_of_tenths("_tenths", "_n").cast("double").alias("league_avg_points"),
    )


def position_counts(players: DataFrame) -> DataFrame:
    """Players per non-null position, largest first, then by position."""
    return (
        players.where(F.col("player_position").isNotNull())
        .groupBy("player_position")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("player_position").asc())
    )


def position_averages(players: DataFrame) -> DataFrame:
    """Per position, exact unweighted means of the players' averages."""
    aggs = []
    for _, c in POSITION_STATS:
        aggs += [F.sum(tenths(c)).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = (
        players.where(F.col("player_position").isNotNull())
        .groupBy("player_position")
        .agg(*aggs)
    )
    return grouped.select(
        "player_position",
        *[exact_mean_of_tenths(f"_s_{c}", f"_n_{c}").alias(c) for _, c in POSITION_STATS],
    )


# ---- selector lists -------------------------------------------------------


def team_choices(teams: DataFrame, with_all: bool = False) -> DataFrame:
    """Distinct team names, special sides included, in binary text order."""
    if with_all:
        return sorted_choices(teams, "team_name", lead=ALL)
    return sorted_choices(teams, "team_name")


def position_choices(players: DataFrame) -> DataFrame:
    """'All' (ord 0), then the distinct positions in binary text order."""
    return sorted_choices(players, "player_position", lead=ALL)


def filter_optional(players: DataFrame, position: str = ALL, team: str = ALL) -> DataFrame:
    """Equality filters on position and team; 'All' switches one off."""
    out = players
    if position != ALL:
        out = out.where(F.col("player_position") == F.lit(position))
    if team != ALL:
        out = out.where(F.col("team_name") == F.lit(team))
    return out


def player_choices(players: DataFrame, position: str = ALL, team: str = ALL) -> DataFrame:
    """Player names for the selector, not de-duplicated, in binary order."""
    return (
        filter_optional(players, position, team)
        .select("player_name")
        .where(F.col("player_name").isNotNull())
        .orderBy("player_name")
    )


# ---- leaderboards ---------------------------------------------------------


def top_scorers(players: DataFrame, k: int = 10) -> DataFrame:
    """Best career scorers among players with more than ten games."""
    order = [
        F.col("avg_points").desc_nulls_last(),
        F.col("player_short_name").asc_nulls_last(),
        F.col("team_name").asc_nulls_last(),
    ]
    eligible = min_games(players).select("player_short_name", "team_name", "avg_points")
    return top_k(eligible, k, order)


def top_teams_by_win_pct(teams: DataFrame, k: int = 10) -> DataFrame:
    """Best regular teams with more than ten games by win percentage."""
    order = [
        F.col("win_percentage").desc_nulls_last(),
        F.col("team_short_display_name").asc_nulls_last(),
    ]
    eligible = min_games(regular_teams(teams)).select(
        "team_short_display_name", "win_percentage"
    )
    return top_k(eligible, k, order)


def top_teams_by_scoring(teams: DataFrame, k: int = 10) -> DataFrame:
    """Best regular teams with more than ten games by average points scored."""
    order = [
        F.col("avg_points_scored").desc_nulls_last(),
        F.col("team_name").asc_nulls_last(),
        F.col("team_short_display_name").asc_nulls_last(),
        F.col("win_percentage").desc_nulls_last(),
    ]
    eligible = min_games(regular_teams(teams)).select(
        "team_name", "team_short_display_name", "avg_points_scored", "win_percentage"
    )
    return top_k(eligible, k, order)


def _best_scorer_first(columns: list[str]) -> list[Column]:
    rest = [F.col(c).asc_nulls_last() for c in columns if c != "avg_points"]
    return [F.col("avg_points").desc_nulls_last(), *rest]


def team_roster(players: DataFrame, team: str) -> DataFrame:
    """Players whose latest team has the given name, best scorer first."""
    return (
        lookup_by_name(players, "team_name", team)
        .select(*ROSTER_COLUMNS)
        .orderBy(*_best_scorer_first(ROSTER_COLUMNS))
    )


PLAYERS_TABLE_COLUMNS = ROSTER_COLUMNS + ["team_name"]


def players_table(players: DataFrame) -> DataFrame:
    """All players with the roster columns plus team, best scorer first."""
    return players.select(*PLAYERS_TABLE_COLUMNS).orderBy(
        *_best_scorer_first(PLAYERS_TABLE_COLUMNS)
    )


def players_page(players: DataFrame, page: int, size: int = 10) -> DataFrame:
    """One page of the players table, pages numbered from 0."""
    table = players.select(*PLAYERS_TABLE_COLUMNS)
    return paginate(table, _best_scorer_first(PLAYERS_TABLE_COLUMNS), page, size)


def teams_table(teams: DataFrame) -> DataFrame:
    """Teams with record and main averages, unfiltered."""
    return teams.select(
        "team_name",
        "team_location",
        "games_played",
        "wins",
        "losses",
        "win_percentage",
        "avg_points_scored",
        "avg_rebounds",
        "avg_assists",
        "avg_steals",
        "avg_blocks",
    )


# ---- cards and profiles ---------------------------------------------------


def team_card(teams: DataFrame, team: str) -> DataFrame:
    """Wins, losses and printed win percentage of each team with that name."""
    return lookup_by_name(teams, "team_name", team).select(
        "team_name",
        "wins",
        "losses",
        percent_label("win_percentage").alias("win_pct_label"),
    )


def player_card(players: DataFrame, name: str) -> DataFrame:
    """Points, rebounds, assists and minutes per game of each matching player."""
    return lookup_by_name(players, "player_name", name).select(
        "player_name", "avg_points", "avg_rebounds", "avg_assists", "avg_minutes"
    )


def team_offense(teams: DataFrame, team: str) -> DataFrame:
    """Offense profile as (Stat, Value) rows; team_slug tells namesakes apart."""
    return labelled_unpivot(
        lookup_by_name(teams, "team_name", team),
        ["team_slug"],
        [
            ("Points", "avg_points_scored"),
            ("FG%", "avg_fg_pct"),
            ("3PT%", "avg_3pt_pct"),
            ("FT%", "avg_ft_pct"),
        ],
        "Stat",
        "Value",
    )


def team_defense(teams: DataFrame, team: str) -> DataFrame:
    """Defense profile as (Stat, Value) rows."""
    return labelled_unpivot(
        lookup_by_name(teams, "team_name", team),
        ["team_slug"],
        [
            ("Rebounds", "avg_rebounds"),
            ("Steals", "avg_steals"),
            ("Blocks", "avg_blocks"),
            ("Turnovers", "avg_turnovers"),
        ],
        "Stat",
        "Value",
    )


def player_shooting(players: DataFrame, name: str) -> DataFrame:
    """Career shooting percentages as (Category, Percentage, Label) rows."""
    rows = labelled_unpivot(
        lookup_by_name(players, "player_name", name),
        ["player_image"],
        [
            ("FG%", "career_fg_pct"),
            ("3PT%", "career_3pt_pct"),
            ("FT%", "career_ft_pct"),
        ],
        "Category",
        "Percentage",
    )
    return rows.withColumn("Label", percent_label("Percentage"))


def player_defense(players: DataFrame, name: str) -> DataFrame:
    """Steals and blocks per game as (Category, Value) rows."""
    return labelled_unpivot(
        lookup_by_name(players, "player_name", name),
        ["player_image"],
        [("Steals", "avg_steals"), ("Blocks", "avg_blocks")],
        "Category",
        "Value",
    )


def _chosen_with_position_means(players: DataFrame, name: str) -> DataFrame:
    """Matching players joined to their position's means (null for no position).

    The position means have one row per position, and the join is on that
    key, so each chosen player gains exactly one set of means.
    """
    means = position_averages(players).select(
        "player_position",
        *[F.col(c).alias(f"pos_{c}") for _, c in POSITION_STATS],
    )
    chosen = lookup_by_name(players, "player_name", name)
    return chosen.join(means, "player_position", "left")


def player_vs_position(players: DataFrame, name: str) -> DataFrame:
    """Five statistics of the player next to the mean of the player's position."""
    chosen = _chosen_with_position_means(players, name)
    label, title = cohort_label(F.col("player_name"), F.col("player_position"))
    framed = chosen.select(
        title.alias("Title"),
        F.col("player_name").alias("_player_type"),
        label.alias("_avg_type"),
        *[F.col(c) for _, c in POSITION_STATS],
        *[F.col(f"pos_{c}") for _, c in POSITION_STATS],
    )
    player_rows = labelled_unpivot(
        framed.withColumnRenamed("_player_type", "Type"),
        ["Title", "Type"],
        [(stat, c) for stat, c in POSITION_STATS],
        "Statistic",
        "Value",
    )
    average_rows = labelled_unpivot(
        framed.withColumnRenamed("_avg_type", "Type"),
        ["Title", "Type"],
        [(stat, f"pos_{c}") for stat, c in POSITION_STATS],
        "Statistic",
        "Value",
    )
    return player_rows.unionByName(average_rows).select("Title", "Statistic", "Value", "Type")


def player_profile(players: DataFrame, name: str) -> DataFrame:
    """Everything the player tab shows, one row per player with that name."""
    chosen = _chosen_with_position_means(players, name)
    return chosen.select(
        "player_image",
        "avg_points",
        "avg_rebounds",
        "avg_assists",
        "avg_minutes",
        "career_fg_pct",
        "career_3pt_pct",
        "career_ft_pct",
        "avg_steals",
        "avg_blocks",
        "player_position",
        F.col("pos_avg_points").alias("position_avg_points"),
    )


def position_cohort(players: DataFrame, name: str) -> DataFrame:
    """Every player sharing a position with a player of that name.

    A left-semi join on position: each player row is kept at most once, and
    null positions match nothing.
    """
    positions = (
        lookup_by_name(players, "player_name", name)
        .where(F.col("player_position").isNotNull())
        .select("player_position")
        .distinct()
    )
    return players.join(positions, "player_position", "left_semi").select(
        "player_name", "player_position", "avg_points"
    )
