"""Large inputs are computed once and moved only where needed; all rows here are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators.ordering import newest_per_key
from courtside.plans import mart_updates, marts, staging
from courtside.schemas import PLAYER_INFO_SCHEMA, PLAYER_RAW_SCHEMA, STG_PLAYER_SCHEMA


def counted_players(spark, rows=60):
    """Career rows, and a counter of how often one of them is computed."""
    averages = [f.name for f in PLAYER_INFO_SCHEMA.fields if f.name.startswith(("avg_", "career_"))]
    players = spark.range(rows).select(
        F.col("id").alias("player_id"),
        F.lit(80).cast("long").alias("games_played"),
        *[(F.col("id") * (i + 3) % 17).cast("double").alias(name) for i, name in enumerate(averages)],
    )
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    return players.mapInArrow(count, players.schema), computed


def test_newest_rows_are_sorted_only_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 2), (1, 3), (None, 4)], "k long, v long")
    newest = newest_per_key(rows, ["k"], [F.col("v").desc()])
    assert sorted(newest.collect(), key=lambda r: r.v) == [(1, 3), (None, 4)]
    plan = newest._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.index("Repartition" if "Repartition" in plan else "Exchange")


def test_updates_move_only_rows_of_new_games(spark):
    old = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (1, 11, "c"), (None, 10, "d")], "athlete_id long, game_id long, x string")
    new = spark.createDataFrame([(1, 10), (1, 10), (2, 12)], "athlete_id long, game_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        met = mart_updates.earlier_versions(mart_updates.PLAYERS, old, new)
        assert met.collect() == [(1, 10, "a")]
        assert "BroadcastHashJoin" in met._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_two_versions_of_staging_move_the_rows_once(spark):
    day = F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") * 7 % 5).cast("int"))
    filled = {"athlete_id": F.col("id") % 3, "game_id": F.col("id") % 4, "points": F.col("id") * 11 % 8, "loaded_at": day}
    columns = [filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PLAYER_RAW_SCHEMA]
    raw = spark.range(90).select(*columns)
    known = F.col("loaded_at") < F.lit("2020-01-03").cast("timestamp")
    before, now = staging.stage_players_twice(raw, known)
    assert sorted(map(str, before.collect())) == sorted(map(str, staging.stage_players(raw.where(known)).collect()))
    assert sorted(map(str, now.collect())) == sorted(map(str, staging.stage_players(raw).collect()))
    both = before.unionByName(now)
    assert both.count() == 24
    both.collect()
    plan = both._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_namesakes_stage_the_rows_once(spark, monkeypatch):
    filled = {
        "player_id": F.col("id") % 20 + 1,
        "game_id": F.col("id"),
        "player_name": F.concat(F.lit("Made Up "), F.col("id") % 20 % 10),
        "did_not_play": F.lit(False),
    }
    columns = [filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STG_PLAYER_SCHEMA]
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    staged = spark.range(60).select(*columns).mapInArrow(count, STG_PLAYER_SCHEMA)
    monkeypatch.setattr(jobs, "_stg_players", lambda spark, root: staged)
    assert jobs.match_player_names(spark, "").count() == 190
    assert computed.value == 60


def test_staging_by_day_moves_settled_rows_once(spark):
    days = F.array(*[F.lit(text) for text in ("2020-01-01", "2020-01-02", "01/05/2020")])
    game = F.col("id") % 12
    filled = {
        "athlete_id": F.when(F.col("id") % 4 > 0, F.col("id") % 4),
        "game_id": F.when(game > 0, game),
        "game_date": F.when(game < 6, days[0]).otherwise(days[(F.col("id") % 5 % 3).cast("int")]),
        "points": F.col("id") * 11 % 8,
    }
    columns = [filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PLAYER_RAW_SCHEMA]
    raw = spark.range(200).select(*columns)
    by_day = staging.stage_players_by_day(raw)
    assert sorted(map(str, by_day.collect())) == sorted(map(str, staging.stage_players(raw).collect()))
    plan = by_day._jdf.queryExecution().sparkPlan().toString()
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert ["hashpartitioning(game_date" in line for line in dealt] == [True, False]
    assert plan.index("LeftAnti") < plan.index(dealt[1])


def test_rows_are_dealt_by_day_without_their_texts(spark):
    game = F.col("id") % 12
    filled = {
        "athlete_id": F.when(F.col("id") % 4 > 0, F.col("id") % 4),
        "game_id": game,
        "game_date": F.lit("2020-01-01"),
        "athlete_display_name": F.when(F.col("id") % 5 > 0, F.lit("Made Up")),
        "athlete_short_name": F.when(F.col("id") % 5 == 0, F.lit("Made Up")),
        "points": F.col("id") * 11 % 8,
        "loaded_at": F.date_add(F.lit("2021-01-01").cast("date"), F.col("id").cast("int")),
    }
    columns = [filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PLAYER_RAW_SCHEMA]
    raw = spark.range(200).select(*columns)
    by_day = staging.stage_players_by_day(raw)
    assert sorted(map(str, by_day.collect())) == sorted(map(str, staging.stage_players(raw).collect()))

    def dealt(node):
        below = [found for i in range(node.children().size()) for found in dealt(node.children().apply(i))]
        return [node.output().mkString(","), *below] if node.nodeName() == "RepartitionByExpression" else below

    moved = dealt(by_day._jdf.queryExecution().optimizedPlan())
    assert "points" in moved[0] and "player_name" not in moved[0]


def test_stored_games_add_up_without_sorting_them(spark):
    day = F.when(F.col("id") % 7 > 0, F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 7 % 4).cast("int")))
    filled = {
        "player_id": F.when(F.col("id") % 6 > 0, F.col("id") % 6),
        "game_id": F.when(F.col("id") > 9, F.col("id")),
        "game_date": F.when(F.col("id") % 6 != 5, day),
        "player_name": F.concat(F.lit("Made Up "), F.col("id")),
        "did_not_play": F.col("id") % 3 == 0,
        "points": F.col("id") * 11 % 8,
    }
    columns = [filled.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STG_PLAYER_SCHEMA]
    staged = spark.range(200).select(*columns)
    parts = ("player_id", marts.player_sums(), marts.player_tops())
    stored, once = marts.stored_totals(staged, *parts), marts.totals(staged, *parts)
    assert stored.columns == once.columns
    assert sorted(map(str, stored.collect())) == sorted(map(str, once.collect()))
    plan = stored._jdf.queryExecution().sparkPlan().toString()
    assert [line.count("sum(") for line in plan.splitlines() if "SortAggregate" in line] == [0, 0]
