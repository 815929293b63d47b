"""Career and team-record marts built from the staged tables.

Averages are rounded exactly from integer sums of tenths (inputs are whole
numbers or one-decimal percentages), so a half is always recognised as one.

Each mart is one aggregation over the staged rows, grouped by the entity id:
the newest row's attributes come from max_by over (game_date, game_id), and
the statistics are conditional aggregates over the same rows. One shuffle on
the entity id, with partial aggregation before it, replaces the separate
window-and-join a row-at-a-time reading of the model would suggest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.expressions import (
    exact_round_mean_of_tenths,
    pct_or_null,
    pct_or_zero,
    tenths,
)
from courtside.schemas import PLAYER_AVERAGED

PLAYER_ATTRIBUTES = [
    "player_name",
    "player_short_name",
    "player_position",
    "player_image",
    "team_name",
]

TEAM_ATTRIBUTES = [
    ("team_name", "team_name"),
    ("team_location", "team_location"),
    ("team_abbreviation", "team_abbreviation"),
    ("team_full_name", "team_full_name"),
    ("team_short_display_name", "team_short_display_name"),
    ("team_slug", "team_slug"),
    ("team_logo", "team_logo"),
]

# Team averages: output column and the staged column averaged.
TEAM_AVERAGES = [
    ("avg_points_scored", "team_score"),
    ("avg_fg_pct", "field_goal_pct"),
    ("avg_3pt_pct", "three_point_field_goal_pct"),
    ("avg_ft_pct", "free_throw_pct"),
    ("avg_assists", "assists"),
    ("avg_rebounds", "total_rebounds"),
    ("avg_steals", "steals"),
    ("avg_blocks", "blocks"),
    ("avg_turnovers", "turnovers"),
    ("avg_fouls", "fouls"),
]

# Tasks per core that add up a stored table; fewer tasks move fewer subtotals.
TOTAL_TASKS_PER_CORE = 3

SHOOTING = [
    ("career_fg_pct", "field_goals_made", "field_goals_attempted"),
    ("career_3pt_pct", "three_point_field_goals_made", "three_point_field_goals_attempted"),
    ("career_ft_pct", "free_throws_made", "free_throws_attempted"),
]


def played() -> Column:
    """A played row: did_not_play is false. A missing flag does not count."""
    return F.coalesce(~F.col("did_not_play"), F.lit(False))


def newest_of(columns: list[str]) -> Column:
    """Struct of the given columns from the row with the newest game.

    Newest means latest game_date (missing dates lose), then highest game_id.
    Staged rows are unique per (entity, game_id), so there are no ties.
    """
    return F.max_by(
        F.struct(*[F.col(c) for c in columns]),
        F.struct(F.col("game_date"), F.col("game_id")),
    )


def filter_played(stg: DataFrame) -> DataFrame:
    """Staged player rows of games actually played."""
    return stg.where(played())


def games_played(stg: DataFrame, key: str) -> DataFrame:
    """Distinct games per entity (staged rows are unique per entity and game)."""
    return (
        stg.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("game_id").alias("games_played"))
    )


def latest_rows(stg: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The given columns from each entity's newest staged row."""
    grouped = stg.where(F.col(key).isNotNull()).groupBy(key).agg(newest_of(columns).alias("_l"))
    return grouped.select(key, *[F.col(f"_l.{c}").alias(c) for c in columns])


def updated_at(as_of: dt.datetime | None) -> Column:
    """Build-time stamp of mart rows; fixed when as_of is given."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def player_sums() -> dict[str, Column]:
    """Values of a staged player row that add up to the career figures; null adds nothing."""
    sums = {"games_played": F.when(F.col("game_id").isNotNull(), 1)}
    for c in PLAYER_AVERAGED:
        sums |= {f"_tenths_{c}": tenths(c), f"_n_{c}": F.when(F.col(c).isNotNull(), 1), f"_sum_{c}": F.col(c)}
    for _, made, attempted in SHOOTING:
        sums |= {f"_sum_{made}": F.col(made), f"_n_{made}": F.when(F.col(made).isNotNull(), 1)}
        sums |= {f"_sum_{attempted}": F.col(attempted)}
    return {name: F.when(played(), value) for name, value in sums.items()}


def player_tops() -> dict[str, Column]:
    """Values of a staged player row of which the highest counts: the newest game's attributes."""
    return {"_latest": F.struct("game_date", "game_id", *PLAYER_ATTRIBUTES)}


def team_sums() -> dict[str, Column]:
    """Values of a staged team row that add up to the record; null adds nothing."""
    win, home, away = F.col("is_winner"), F.col("home_away") == "home", F.col("home_away") == "away"
    counted = {
        "games_played": F.col("game_id").isNotNull(),
        "wins": win,
        "losses": ~win,
        "home_games": home,
        "away_games": away,
        "_home_wins": home & win,
        "_away_wins": away & win,
    }
    sums = {name: F.when(condition, 1) for name, condition in counted.items()}
    for name, c in TEAM_AVERAGES:
        sums |= {f"_tenths_{name}": tenths(c), f"_n_{name}": F.when(F.col(c).isNotNull(), 1)}
    return sums


def team_tops() -> dict[str, Column]:
    """Values of a staged team row of which the highest counts; the lowest score is held negated."""
    return {
        "_latest": F.struct("game_date", "game_id", *[c for c, _ in TEAM_ATTRIBUTES]),
        "highest_points_scored": F.col("team_score"),
        "_lowest": -F.col("team_score"),
        "largest_lead": F.col("largest_lead"),
    }


def totals(stg: DataFrame, key: str, sums: dict[str, Column], tops: dict[str, Column]) -> DataFrame:
    """Sums and highest values of the staged rows of every id; rows without an id are left out."""
    added = [F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()]
    highest = [F.max(value).alias(name) for name, value in tops.items()]
    return stg.where(F.col(key).isNotNull()).groupBy(key).agg(*added, *highest)


def stored_totals(stg: DataFrame, key: str, sums: dict[str, Column], tops: dict[str, Column]) -> DataFrame:
    """totals of a staged table that is read from files.

    The files lie by day, so every task meets most ids. Numbers are therefore added up
    in a few long tasks, which keep one row per id and sort nothing. The newest game's
    attributes are then read from each id's last day only; the list of these days is as
    short as the mart and goes to every task.
    """
    spark, known = stg.sparkSession, stg.where(F.col(key).isNotNull())
    numbers = {name: value for name, value in tops.items() if name != "_latest"}
    tasks = TOTAL_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    added = totals(known.coalesce(tasks), key, sums, numbers)
    last = known.coalesce(tasks).groupBy(F.col(key).alias("_id")).agg(F.max("game_date").alias("_day"))
    of_last_day = (F.col(key) == F.col("_id")) & F.col("game_date").eqNullSafe(F.col("_day"))
    latest = known.join(F.broadcast(last), of_last_day, "left_semi").groupBy(F.col(key).alias("_id"))
    latest = latest.agg(F.max(tops["_latest"]).alias("_latest"))
    return added.join(latest, F.col(key) == F.col("_id")).select(key, *sums, *tops)


def _mean(name: str) -> Column:
    return exact_round_mean_of_tenths(f"_tenths_{name}", f"_n_{name}").cast("double")


def player_figures(sums: DataFrame, stamp: Column) -> DataFrame:
    """Mart rows from the totals of players who played."""

    def total(c: str) -> Column:
        return F.when(F.col(f"_n_{c}") > 0, F.col(f"_sum_{c}"))

    return sums.where(F.col("games_played") > 0).select(
        "player_id",
        *[F.col(f"_latest.{c}").alias(c) for c in PLAYER_ATTRIBUTES],
        "games_played",
        *[_mean(c).alias(f"avg_{c}") for c in PLAYER_AVERAGED],
        *[pct_or_null(total(made), F.col(f"_sum_{attempted}")).alias(name) for name, made, attempted in SHOOTING],
        *[total(c).alias(f"total_{c}") for c in PLAYER_AVERAGED],
        stamp.alias("updated_at"),
    )


def team_figures(sums: DataFrame, stamp: Column) -> DataFrame:
    """Mart rows from the totals of teams."""
    return sums.select(
        "team_id",
        *[F.col(f"_latest.{c}").alias(out) for c, out in TEAM_ATTRIBUTES],
        "games_played",
        "wins",
        "losses",
        "home_games",
        "away_games",
        pct_or_zero("wins", "games_played").alias("win_percentage"),
        pct_or_zero("_home_wins", "home_games").alias("home_win_percentage"),
        pct_or_zero("_away_wins", "away_games").alias("away_win_percentage"),
        *[_mean(name).alias(name) for name, _ in TEAM_AVERAGES],
        "highest_points_scored",
        (-F.col("_lowest")).alias("lowest_points_scored"),
        "largest_lead",
        stamp.alias("updated_at"),
    )


def player_info(stg: DataFrame, as_of: dt.datetime | None = None, stored: bool = False) -> DataFrame:
    """Player career mart: one row per player id with at least one played game.

    Latest name, position, image and team come from the newest staged row,
    did-not-play rows included. Over played rows: distinct games, averages
    of points, rebounds, assists, steals, blocks and minutes, shooting
    percentages as ratios of sums (null without attempts), and totals. stored says
    that stg is read from files, where reading it again is cheap.
    """
    add_up = stored_totals if stored else totals
    return player_figures(add_up(stg, "player_id", player_sums(), player_tops()), updated_at(as_of))


def team_info(stg: DataFrame, as_of: dt.datetime | None = None, stored: bool = False) -> DataFrame:
    """Team record mart: one row per team id over all seasons and season types.

    Branding comes from the newest staged row. A missing winner flag makes a
    game count but neither as a win nor a loss; only exact 'home' and 'away'
    count as home or away games. Win percentages are 0 without games. stored is
    as in player_info.
    """
    add_up = stored_totals if stored else totals
    return team_figures(add_up(stg, "team_id", team_sums(), team_tops()), updated_at(as_of))


def player_directory(stg: DataFrame) -> DataFrame:
    """Latest attributes of every player id, including those who never played."""
    grouped = (
        stg.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            newest_of(["player_name", "player_position", "team_id", "team_name"]).alias(
                "_latest"
            ),
            F.count(F.when(played(), F.col("game_id"))).alias("played_games"),
        )
    )
    return grouped.select(
        "player_id",
        "_latest.player_name",
        "_latest.player_position",
        "_latest.team_id",
        "_latest.team_name",
        "played_games",
    )


def team_directory(stg: DataFrame) -> DataFrame:
    """Latest branding of every team id; colours keep their leading zeros."""
    cols = ["team_name", "team_location", "team_abbreviation", "team_color", "team_logo"]
    grouped = (
        stg.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(newest_of(cols).alias("_latest"))
    )
    return grouped.select("team_id", *[F.col(f"_latest.{c}").alias(c) for c in cols])
