"""Team efficiency: points per hundred possessions and the four factors behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIGURES = [
    "team_score",
    "field_goals_made",
    "field_goals_attempted",
    "three_point_field_goals_made",
    "free_throws_made",
    "free_throws_attempted",
    "offensive_rebounds",
    "defensive_rebounds",
    "turnovers",
]

# Free throws come in pairs and after made baskets; this share of them ends a possession.
FREE_THROW_POSSESSIONS = 0.44


def _possessions(side: str) -> Column:
    shots = F.col(f"{side}.field_goals_attempted") + FREE_THROW_POSSESSIONS * F.col(f"{side}.free_throws_attempted")
    return shots - F.col(f"{side}.offensive_rebounds") + F.col(f"{side}.turnovers")


def _percent(part: Column, whole: Column) -> Column:
    return 100 * part / F.nullif(whole, F.lit(0.0))


def team_efficiency(results: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """One row per team and season with the ratios of its summed figures.

    results are the games to count and stg_teams the figures of both sides. A game
    in which a side lacks one of FIGURES is left out whole. Ratios are unrounded,
    and null where there is nothing to divide by.
    """
    figures = F.struct("team_id", *FIGURES)
    complete = stg_teams.dropna(subset=FIGURES).select("game_id", "team_id", figures.alias("side"))
    at_home = F.col("team_id") == F.col("home_team_id")
    games = results.select("game_id", "season", "home_team_id").join(complete, "game_id").groupBy("game_id", "season")
    games = games.agg(
        F.max(F.when(at_home, F.col("side"))).alias("home"), F.max(F.when(~at_home, F.col("side"))).alias("away")
    ).where("home is not null and away is not null")
    both = F.array(
        F.struct(F.col("home").alias("own"), F.col("away").alias("other")),
        F.struct(F.col("away").alias("own"), F.col("home").alias("other")),
    )
    sides = games.select("season", F.inline(both))
    sums = sides.groupBy(F.col("own.team_id").alias("team_id"), "season").agg(
        F.count("*").alias("games"),
        *[
            F.struct(*[F.sum(f"{side}.{name}").alias(name) for name in FIGURES]).alias(side)
            for side in ("own", "other")
        ],
    )
    own, attempts = F.col("own"), F.col("own.field_goals_attempted")
    rebounds = own["offensive_rebounds"] + F.col("other.defensive_rebounds")
    return sums.select(
        "team_id",
        "season",
        "games",
        _percent(own["team_score"], _possessions("own")).alias("offensive_rating"),
        _percent(F.col("other.team_score"), _possessions("other")).alias("defensive_rating"),
        _percent(own["field_goals_made"] + 0.5 * own["three_point_field_goals_made"], attempts).alias(
            "effective_fg_pct"
        ),
        _percent(own["turnovers"], _possessions("own")).alias("turnover_pct"),
        _percent(own["offensive_rebounds"], rebounds).alias("offensive_rebound_pct"),
        _percent(own["free_throws_made"], attempts).alias("free_throw_rate"),
    )
