"""Physical plan checks: built-in operators on the report path, bounded windows."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtside import jobs
from courtside.plans import impact


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_uses_window_group_limit(spark, small_root):
    text = plan_text(jobs._stg_players(spark, small_root))
    assert "WindowGroupLimit" in text


def test_reports_have_no_python_or_cartesian_steps(spark, small_root):
    for job in (jobs.top_scorers, jobs.dashboard_summary, jobs.player_vs_position,
                jobs.season_standings, jobs.head_to_head, jobs.reconcile_team_points,
                jobs.load_player_extract, jobs.player_box_checks):
        text = plan_text(job(spark, small_root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, job.__name__


def test_scan_prunes_columns(spark, small_root):
    text = plan_text(jobs.top_teams_by_win_pct(spark, small_root))
    assert "opponent_team_id" not in text.split("ReadSchema")[1].split("\n")[0]


def test_impact_steps_leave_the_appearances_in_place(spark):
    number = F.col("id")
    shares = spark.range(1000).select((number % 50).alias("game_id"), (number % 7).alias("player_id"), F.lit(0.5).alias("share"))
    shares = shares.repartition("game_id").sortWithinPartitions("game_id").persist()
    shares.count()
    state = spark.range(7).select(number.alias("player_id"), F.lit(1.0).alias("u"))
    step = impact._with_product(state, shares, 30.0, 7)
    assert {row.w for row in step.collect()} <= {30 + 5 * n for n in range(140, 150)}
    plan = step._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "Window" in plan and "hashpartitioning(game_id" not in plan
    shares.unpersist()
