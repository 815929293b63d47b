"""Incremental ingest of landed extracts with Structured Streaming.

The landing area holds extract lines as Parquet files (file_name, line_no,
line), each landed file carrying whole extracts. A file-source stream picks
up files not seen before; the source's checkpoint records which files each
micro-batch read, so after a restart a batch is re-run with exactly the same
files and files already committed are never read again.

Each micro-batch is parsed with the batch parser (courtside.sources.extracts)
and written to one folder per batch id. Rewriting a batch after a failure
replaces that folder, so a restart at any point neither loses nor repeats a
row: the output is the union of the batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources import extracts

LINES_SCHEMA = "file_name string, line_no long, line string"

PLAYER_ROWS = "player_rows"
TEAM_ROWS = "team_rows"
QUARANTINE = "quarantine"


def _batch_dir(output_root: str, part: str, batch_id: int) -> str:
    return f"{output_root}/{part}/batch={batch_id:012d}"


def ingest_extract_stream(
    spark: SparkSession,
    landing: str,
    output_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Process every landed file not processed before, then stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for kind, schema, part in (
                (extracts.PLAYER_KIND, extracts.PLAYER_EXTRACT_SCHEMA, PLAYER_ROWS),
                (extracts.TEAM_KIND, extracts.TEAM_EXTRACT_SCHEMA, TEAM_ROWS),
            ):
                chosen = extracts.select_files(batch, kind)
                stored = extracts.with_new_columns(chosen, schema)
                rows = extracts.typed_rows(extracts.checked_lines(chosen), extracts.headers(chosen), stored)
                rows.write.mode("overwrite").parquet(_batch_dir(output_root, part, batch_id))
            extracts.tokenized(batch).where(~F.col("field_count_ok")).select(
                "file_name", "line_no", "line"
            ).write.mode("overwrite").parquet(_batch_dir(output_root, QUARANTINE, batch_id))
        finally:
            batch.unpersist()

    query = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_rows(spark: SparkSession, output_root: str, part: str = PLAYER_ROWS) -> DataFrame:
    """All rows the stream has appended to one output, without the batch column.

    A column that some extracts lack is null in their rows.
    """
    return spark.read.option("mergeSchema", "true").parquet(f"{output_root}/{part}").drop("batch")
