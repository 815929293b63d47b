"""Current form of every player over a stream of raw player rows.

The stream's state is a table of kept rows: each micro-batch writes the newest version
of every (player, game) it holds to a folder of its own, which a repeated batch replaces,
so the cost of a batch does not grow with those before it. Reading keeps the newest
version over all batches, in the order that staging uses. That choice does not depend on
the order of arrival, so late, repeated and corrected rows end where a rebuild from all
rows would put them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.operators.ordering import newest_per_key, top_k_per_group
from courtside.plans.marts import played
from courtside.plans.staging import project_players, survivor_order
from courtside.schemas import PLAYER_STAGE_COLUMNS

GAME = ["player_id", "game_id"]
MEANS = ["points", "rebounds", "assists", "minutes"]


def newest_versions(rows: DataFrame) -> DataFrame:
    """The newest version of every (player, game); nulls count as oldest."""
    return newest_per_key(rows, GAME, survivor_order(PLAYER_STAGE_COLUMNS))


def track_player_games(
    spark: SparkSession, landing: str, schema: StructType, kept: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Take in every landed player file not processed before.

    kept receives the newest versions of the games in each batch and checkpoint the files
    taken in; a later start with the same folders goes on where the last one stopped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        games = newest_versions(project_players(batch).where("player_id is not null"))
        # Streams keep all shuffle partitions; one file per core is enough for a batch.
        games = games.coalesce(spark.sparkContext.defaultParallelism)
        games.write.mode("overwrite").parquet(f"{kept}/batch={batch_id:012d}")

    landed = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = landed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def player_form(spark: SparkSession, kept: str, games: int = 10) -> DataFrame:
    """Means over every player's newest played games, at most `games` of them.

    Newest is by date, a missing one being oldest, then by game id. Means skip nulls
    and are unrounded.
    """
    staged = newest_versions(spark.read.parquet(kept).drop("batch")).where(played())
    order = [F.col("game_date").desc_nulls_last(), F.col("game_id").desc_nulls_last()]
    newest = top_k_per_group(staged, ["player_id"], games, order)
    return newest.groupBy("player_id").agg(
        F.count("*").alias("games"),
        *[F.avg(name).alias(f"avg_{name}") for name in MEANS],
        F.min_by("game_id", "rank").alias("last_game_id"),
    )
