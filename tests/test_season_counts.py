"""Distinct counts from merged sketches, held against exact counts."""

import pytest

from courtside import jobs
from courtside.plans import season_counts
from courtside.sources import tables


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_every_span_is_close_to_the_exact_count(spark, folder, request):
    root = request.getfixturevalue(folder)
    rows = tables.player_box(spark, root).select("season", *season_counts.COUNTED).toPandas()
    seasons = sorted(rows["season"].unique())
    found = jobs.distinct_over_seasons(spark, root).collect()
    spans = {(first, last) for first in seasons for last in seasons if first <= last}
    assert {(row.first_season, row.last_season) for row in found} == spans and len(found) == len(spans)
    for row in found:
        inside = rows[rows["season"].between(row.first_season, row.last_season)]
        for column, name in season_counts.COUNTED.items():
            assert row[name] == pytest.approx(inside[column].nunique(), rel=0.05)


def test_adding_the_same_rows_again_changes_nothing(spark, tmp_path):
    # Made-up ids; one athlete plays in both seasons, one row has none.
    rows = [(2001, 1, 10, 100), (2001, 2, 10, 100), (2002, 2, 11, 101), (2002, None, 11, 101)]
    rows = spark.createDataFrame(rows, "season int, athlete_id int, team_id int, game_id int")
    table = str(tmp_path / "sketches")
    season_counts.add_to_sketches(rows.where("season = 2001"), table, first=True)
    for _ in range(2):
        sketches = season_counts.add_to_sketches(rows, table)
    found = {tuple(row) for row in season_counts.distinct_over_seasons(sketches).collect()}
    assert found == {(2001, 2001, 2, 1, 1), (2001, 2002, 2, 2, 2), (2002, 2002, 1, 1, 1)}
    empty = season_counts.add_to_sketches(rows.limit(0), str(tmp_path / "empty"), first=True)
    assert season_counts.distinct_over_seasons(empty).isEmpty()
