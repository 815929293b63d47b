"""Data-quality reports over the raw and staged tables.

Row rules and exact repeats come from one scan: rows are grouped by a short
fingerprint of all their columns, so no whole row is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.expressions import is_valid_game_date


def _rule_rows(counts: DataFrame, rules: Sequence[str]) -> DataFrame:
    """One row per rule from a one-row frame with a column per rule."""
    return counts.unpivot([], list(rules), "rule", "violations").select(
        "rule", F.col("violations").cast("long").alias("violations")
    )


def _fingerprint(raw: DataFrame) -> list[Column]:
    """Three columns that are equal for equal rows and, in practice, for no others.

    Two 64-bit hashes with different starts leave odds below 1e-14 that any two
    of 10**12 different rows agree. Hashes skip nulls, so the third column says
    where the nulls are.
    """
    columns = [F.col(f"`{name}`") for name in raw.columns]
    nulls = F.concat(*[F.when(column.isNull(), "1").otherwise("0") for column in columns])
    return [
        F.xxhash64(F.lit(1), *columns).alias("_h1"),
        F.xxhash64(F.lit(2), *columns).alias("_h2"),
        F.xxhash64(nulls).alias("_nulls"),
    ]


def table_fingerprint(rows: DataFrame) -> str:
    """A short text that is equal for equal rows in any order and, in practice, for no others."""
    first, second, nulls = _fingerprint(rows)
    sums = [F.sum(F.xxhash64(part, nulls).cast("decimal(20,0)")) for part in (first, second)]
    return "/".join(str(part) for part in rows.agg(F.count("*"), *sums).first())


def row_checks(raw: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Violations of each row rule, and exact repeats: rows minus distinct rows over all columns."""
    names = [name for name, _ in rules]
    flags = [F.coalesce(rule, F.lit(False)).alias(name) for name, rule in rules]
    rows = raw.select(*_fingerprint(raw), *flags)
    distinct = rows.groupBy("_h1", "_h2", "_nulls", *names).agg(F.count("*").alias("_copies"))
    counts = distinct.agg(
        *[F.coalesce(F.sum(F.when(F.col(name), F.col("_copies"))), F.lit(0)).alias(name) for name in names],
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("exact_repeat_rows"),
    )
    return _rule_rows(counts, [*names, "exact_repeat_rows"])


def player_box_checks(raw: DataFrame) -> DataFrame:
    """Data-quality counts on the raw player table, one row per rule."""
    made_attempted = [
        ("field_goals_made", "field_goals_attempted"),
        ("three_point_field_goals_made", "three_point_field_goals_attempted"),
        ("free_throws_made", "free_throws_attempted"),
    ]
    over = F.lit(False)
    for made, attempted in made_attempted:
        over = over | F.coalesce(F.col(made) > F.col(attempted), F.lit(False))
    rules = [
        ("null_athlete_id", F.col("athlete_id").isNull()),
        ("null_game_date", F.col("game_date").isNull()),
        (
            "bad_game_date",
            F.col("game_date").isNotNull() & ~is_valid_game_date("game_date"),
        ),
        ("null_did_not_play", F.col("did_not_play").isNull()),
        ("made_gt_attempted", over),
        (
            "played_without_minutes",
            (F.col("did_not_play") == F.lit(False))
            & F.col("minutes").isNull()
            & (F.col("athlete_id") != F.lit(0)),
        ),
    ]
    return row_checks(raw, rules)


def team_box_checks(raw: DataFrame) -> DataFrame:
    """Data-quality counts on the raw team table, one row per rule."""
    row_rules = row_checks(
        raw,
        [
            ("null_team_id", F.col("team_id").isNull()),
            ("null_team_winner", F.col("team_winner").isNull()),
            (
                "bad_home_away",
                ~F.coalesce(F.col("team_home_away").isin("home", "away"), F.lit(False)),
            ),
        ],
    )
    per_game = raw.groupBy("game_id").agg(
        F.count_distinct("team_id").alias("_teams"),
        F.count_distinct(F.when(F.col("team_winner"), F.col("team_id"))).alias("_winners"),
    )
    game_counts = per_game.agg(
        F.count(F.when(F.col("_teams") != 2, 1)).alias("games_not_two_teams"),
        F.count(F.when(F.col("_winners") >= 2, 1)).alias("both_winners"),
    )
    game_rules = _rule_rows(game_counts, ["games_not_two_teams", "both_winners"])
    return row_rules.unionByName(game_rules)


def raw_duplicate_summary(
    raw_players: DataFrame,
    stg_players: DataFrame,
    raw_teams: DataFrame,
    stg_teams: DataFrame,
) -> DataFrame:
    """Raw rows, staged rows and rows removed by staging, per table and season.

    The four inputs are tagged and unioned, then counted in one aggregation,
    so no join is needed and a season missing on one side still shows.
    """
    def tagged(df: DataFrame, table: str, raw_side: bool) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col("season"),
            F.lit(1 if raw_side else 0).alias("_raw"),
            F.lit(0 if raw_side else 1).alias("_staged"),
        )

    union = (
        tagged(raw_players, "player_box", True)
        .unionByName(tagged(stg_players, "player_box", False))
        .unionByName(tagged(raw_teams, "team_box", True))
        .unionByName(tagged(stg_teams, "team_box", False))
    )
    counts = union.groupBy("table_name", "season").agg(
        F.sum("_raw").cast("long").alias("raw_rows"),
        F.sum("_staged").cast("long").alias("staged_rows"),
    )
    return counts.withColumn("removed", F.col("raw_rows") - F.col("staged_rows"))


def late_arrivals(raw_players: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Rows loaded after 1 September (UTC) of their season's year.

    Yearly loads run at the start of July, so a row loaded after September
    of its season came with a later year's load.
    """
    def flagged(df: DataFrame, table: str) -> DataFrame:
        cutoff = F.make_timestamp(
            F.col("season").cast("int"), F.lit(9), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
        )
        return df.select(
            F.lit(table).alias("table_name"),
            "season",
            F.coalesce(F.col("loaded_at") > cutoff, F.lit(False)).alias("_late"),
        )

    union = flagged(raw_players, "player_box").unionByName(flagged(raw_teams, "team_box"))
    return union.groupBy("table_name", "season").agg(
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def reconcile_team_points(stg_players: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """Team games whose staged player points do not add up to the team score.

    Player points are summed per (team_id, game_id) before the join, so the
    join sees one row per team game on each side.
    """
    player_points = stg_players.groupBy("team_id", "game_id").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("player_points")
    )
    scores = stg_teams.select("team_id", "game_id", "team_score")
    joined = player_points.join(scores, ["team_id", "game_id"], "inner")
    return joined.where(F.col("player_points") != F.col("team_score")).select(
        "team_id",
        "game_id",
        "player_points",
        "team_score",
        (F.col("player_points") - F.col("team_score")).alias("diff"),
    )
