"""Scalar column expressions.

Every function returns a Column built from Spark built-ins, so it runs inside
whole-stage code generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A game date as the feeds write it: four-digit year, two-digit month and day.
GAME_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Team names of exhibition sides (all-star games), matched anywhere in the name
# and case-sensitively.
SPECIAL_TEAM_MARKERS = ("All-Stars", "Team ")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_game_date(c) -> Column:
    """Parse a yyyy-MM-dd text date; anything else (e.g. 01/05/2024) is null."""
    c = _col(c)
    return F.when(c.rlike(GAME_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_game_date(c) -> Column:
    """True when a non-null text date parses as yyyy-MM-dd."""
    return cast_game_date(c).isNotNull()


def coerce_numeric(c) -> Column:
    """Signed text such as '+5' or ' -3 ' to a double; '--' and junk become null."""
    c = _col(c)
    return F.trim(c.cast("string")).try_cast("double")


def round_tenth(c) -> Column:
    """Round to one decimal, halves away from zero."""
    return F.round(_col(c), 1)


def pct_or_null(made, attempted) -> Column:
    """made / attempted * 100 to one decimal; null when attempts are 0 or null."""
    made, attempted = _col(made), _col(attempted)
    return F.round(made / F.nullif(attempted, F.lit(0)) * 100, 1)


def pct_or_zero(n, d) -> Column:
    """n / d * 100 to one decimal, and 0 when there is nothing to divide by."""
    n, d = _col(n), _col(d)
    return F.when(d > 0, F.round(n / d * 100, 1)).otherwise(F.lit(0.0))


def tenths(c) -> Column:
    """A one-decimal value as a whole number of tenths, for exact sums."""
    return F.round(_col(c) * 10).cast("long")


def exact_mean_of_tenths(sum_tenths, n) -> Column:
    """Mean of one-decimal values from their exact sum of tenths and count.

    One division of two exact integers gives the correctly rounded double,
    independent of the order in which rows were added.
    """
    sum_tenths, n = _col(sum_tenths), _col(n)
    return F.when(n > 0, sum_tenths / (n * 10))


def exact_round_mean_of_tenths(sum_tenths, n) -> Column:
    """That mean rounded to one decimal, halves away from zero, in integers."""
    sum_tenths, n = _col(sum_tenths), _col(n)
    magnitude = F.floor((F.abs(sum_tenths) * 2 + n) / (n * 2))
    return F.when(n > 0, F.signum(sum_tenths) * magnitude / 10)


def rounded_mean(c) -> Column:
    """Aggregate: mean of one-decimal values rounded to one decimal, exactly.

    Summing whole tenths as integers makes the result independent of the
    order rows are added in, so halves are recognised and rounded away from
    zero the same way on every run and every partitioning.
    """
    c = _col(c)
    return exact_round_mean_of_tenths(F.sum(tenths(c)), F.count(c)).cast("double")


def percent_label(c) -> Column:
    """Print a percentage with at most one decimal: 66.7%, 50%; null stays null."""
    text = F.round(_col(c), 1).cast("string")
    return F.concat(F.regexp_replace(text, r"\.0$", ""), F.lit("%"))


def is_regular_team(name) -> Column:
    """False for all-star and exhibition sides; a missing name counts as regular."""
    name = _col(name)
    special = name.contains(SPECIAL_TEAM_MARKERS[0])
    for marker in SPECIAL_TEAM_MARKERS[1:]:
        special = special | name.contains(marker)
    return ~F.coalesce(special, F.lit(False))


def cohort_label(name, position):
    """Series label 'Avg <position>' and title '<name> vs Average <position>'.

    A missing position prints as NA. Returns the pair (label, title).
    """
    position = F.coalesce(_col(position), F.lit("NA"))
    label = F.concat(F.lit("Avg "), position)
    title = F.concat(_col(name), F.lit(" vs Average "), position)
    return label, title


def season_of(run_date) -> Column:
    """The season a yearly load fetches: the calendar year of the run date."""
    return F.year(_col(run_date)).cast("double")
