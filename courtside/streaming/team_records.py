"""Running team records over the raw team table read as a stream.

Team rows arrive in load order. The first arrival of each (team_id, game_id)
counts and later repeats and corrections are ignored. Each micro-batch keeps
its earliest-loaded row per key and writes it to its own batch folder, so the
cost of a batch does not grow with those before it. A re-run batch rewrites only
its folder, so restarts neither lose nor double-count a game. Reading keeps the
row of the earliest batch per key and counts records over those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEYS = ["team_id", "game_id"]
KEPT_SCHEMA = "team_id long, game_id long, team_winner boolean, loaded_at timestamp"


def _kept_dir(state_root: str, batch_id: int) -> str:
    return f"{state_root}/batch={batch_id:012d}"


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The earliest-loaded row of each (team_id, game_id) in a batch."""
    return batch.groupBy(*KEYS).agg(
        F.min_by(F.col("team_winner"), F.col("loaded_at")).alias("team_winner"),
        F.min("loaded_at").alias("loaded_at"),
    )


def track_team_records(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    state_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Fold every landed team file not processed before into the kept rows."""

    # An always-empty folder before the first batch, so the kept table exists.
    empty = spark.createDataFrame([], KEPT_SCHEMA)
    empty.write.mode("overwrite").parquet(_kept_dir(state_root, -1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first_arrivals(batch).write.mode("overwrite").parquet(_kept_dir(state_root, batch_id))

    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .select(*KEYS, "team_winner", "loaded_at")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def team_records(spark: SparkSession, state_root: str) -> DataFrame:
    """Games, wins and losses per team from the kept first arrivals."""
    kept = spark.read.schema(KEPT_SCHEMA + ", batch long").parquet(state_root)
    games = kept.where(F.col("team_id").isNotNull()).groupBy(*KEYS)
    return (
        games.agg(F.min(F.struct("batch", "team_winner"))["team_winner"].alias("team_winner"))
        .groupBy("team_id")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.count(F.when(F.col("team_winner"), 1)).alias("wins"),
            F.count(F.when(~F.col("team_winner"), 1)).alias("losses"),
        )
    )
