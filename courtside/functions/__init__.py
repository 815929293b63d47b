"""Column expressions shared by the models and reports."""

from courtside.functions.expressions import (
    cast_game_date,
    cohort_label,
    coerce_numeric,
    exact_mean_of_tenths,
    exact_round_mean_of_tenths,
    is_regular_team,
    pct_or_null,
    pct_or_zero,
    percent_label,
    round_tenth,
    rounded_mean,
    season_of,
)

__all__ = [
    "cast_game_date",
    "cohort_label",
    "coerce_numeric",
    "exact_mean_of_tenths",
    "exact_round_mean_of_tenths",
    "is_regular_team",
    "pct_or_null",
    "pct_or_zero",
    "percent_label",
    "round_tenth",
    "rounded_mean",
    "season_of",
]
