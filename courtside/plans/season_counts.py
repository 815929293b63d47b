"""Distinct athletes, teams and games over any span of seasons, from stored sketches.

Distinct counts of single seasons can't be added up, because most athletes play in
several. Sketches can be merged, so one small row per season answers every span
without reading the raw rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources import sinks

# Counted column of the raw player rows -> name of its sketch and its count.
COUNTED = {"athlete_id": "athletes", "team_id": "teams", "game_id": "games"}
# 2**14 registers: two of three counts are within 0.8 % of the truth, nearly all within 2.5 %.
SKETCH_BITS = 14


def season_sketches(raw_players: DataFrame) -> DataFrame:
    """One row per season with a sketch of its athletes, teams and games.

    Repeated rows and corrections don't change a sketch. Null ids aren't counted.
    """
    sketches = [
        F.hll_sketch_agg(F.col(column).cast("long"), SKETCH_BITS).alias(name) for column, name in COUNTED.items()
    ]
    return raw_players.groupBy("season").agg(*sketches)


def add_to_sketches(new_rows: DataFrame, table: str, first: bool = False) -> DataFrame:
    """Merge newly loaded raw rows into the stored sketches and return these.

    Only the new rows and the stored sketches are read. Rows that were added
    before change nothing, so a run can be repeated. first starts the table.
    """
    sketches = season_sketches(new_rows)
    if not first:
        both = sinks.read_table(new_rows.sparkSession, table).unionByName(sketches)
        sketches = both.groupBy("season").agg(*[F.hll_union_agg(name).alias(name) for name in COUNTED.values()])
    return sinks.publish_table(sketches, table)


def distinct_over_seasons(sketches: DataFrame) -> DataFrame:
    """Estimated athletes, teams and games of every span of seasons in the sketches.

    Returns first_season, last_season, athletes, teams, games. From every first
    season on, the sketches of the following ones are merged step by step.
    """
    until_now = F.collect_list("season").over(Window.orderBy("season"))
    spans = sketches.withColumn("firsts", until_now).withColumn("first_season", F.explode("firsts"))
    span = Window.partitionBy("first_season").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.select(
        "first_season",
        F.col("season").alias("last_season"),
        *[F.hll_union_agg(name).over(span).alias(name) for name in COUNTED.values()],
    )
    counts = [F.hll_sketch_estimate(name).alias(name) for name in COUNTED.values()]
    return merged.select("first_season", "last_season", *counts)
