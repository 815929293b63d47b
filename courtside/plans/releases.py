"""What a release of the marts shows: the dashboard's front page and the changes since an earlier load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.plans import reports


def front_page(players: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per item on the dashboard's front page: panel, position, label, value.

    Headline figures have position 1 and no label. The rows of a ranking are
    numbered in the order of its report; each ranking has ten rows at most, or
    one per player position.
    """
    panels = [
        _figure(reports.total_players(players)),
        _figure(reports.total_teams(teams)),
        _figure(reports.league_avg_points(players)),
        _ranking("top_scorers", reports.top_scorers(players), "player_short_name", "avg_points", "team_name"),
        _ranking(
            "top_teams_by_win_pct", reports.top_teams_by_win_pct(teams), "team_short_display_name", "win_percentage"
        ),
        _ranking(
            "top_teams_by_scoring",
            reports.top_teams_by_scoring(teams),
            "team_short_display_name",
            "avg_points_scored",
            first="team_name",
        ),
        _ranking("position_counts", reports.position_counts(players), "player_position", "n"),
    ]
    page = panels[0]
    for panel in panels[1:]:
        page = page.unionByName(panel)
    return page


def _figure(report: DataFrame) -> DataFrame:
    """A report of one figure as a panel named after it."""
    name = report.columns[0]
    return report.select(
        F.lit(name).alias("panel"),
        F.lit(1).cast("long").alias("position"),
        F.lit(None).cast("string").alias("label"),
        F.col(name).cast("double").alias("value"),
    )


def _ranking(panel: str, report: DataFrame, label: str, value: str, last: str = "", first: str = "") -> DataFrame:
    """A ranked report as a panel; ties go by first, then label, then last."""
    ties = [F.col(name).asc_nulls_last() for name in (first, label, last) if name]
    place = F.row_number().over(Window.orderBy(F.col(value).desc_nulls_last(), *ties))
    return report.select(
        F.lit(panel).alias("panel"),
        place.cast("long").alias("position"),
        F.col(label).alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def mart_changes(old: DataFrame, new: DataFrame, mart: str, key: str) -> DataFrame:
    """Rows of a mart that two versions of it do not share, and the columns that differ.

    Returns mart, id, change ('added', 'removed' or 'changed'), changed_columns
    in alphabetical order (empty unless changed), games_before and games_after.
    updated_at is not compared. Sums of decimals depend on the order of rows in
    their last bits, so doubles are compared to six decimals.
    """
    names = sorted(set(new.columns) - {key, "updated_at"})
    doubles = {name for name, kind in new.dtypes if kind == "double"}

    def version(table: DataFrame, name: str) -> DataFrame:
        columns = [F.round(c, 6).alias(c) if c in doubles else F.col(c) for c in names]
        return table.select(F.col(key).alias("id"), F.struct(*columns).alias(name))

    def differs(name: str) -> Column:
        return F.when(~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}")), F.lit(name))

    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    both = version(old, "before").join(version(new, "after"), "id", "full").withColumn("change", change)
    differing = F.array_compact(F.array(*map(differs, names)))
    columns = F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>"))
    return (
        both.withColumn("changed_columns", columns)
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
        .select(
            F.lit(mart).alias("mart"),
            "id",
            "change",
            "changed_columns",
            F.col("before.games_played").alias("games_before"),
            F.col("after.games_played").alias("games_after"),
        )
    )
