"""Table sinks: atomically published table versions and append-only tables.

A published table is a folder with two parts:

    <table>/versions/<version>/   the data of one complete write
    <table>/commits/<version>/    a one-row record written after the data

A writer puts the data into a fresh version folder and only then records the
commit, so readers, which open the newest committed version, never see a
half-written or mixed table. A run that stops midway leaves an uncommitted
folder that no reader opens; rerunning simply writes a new version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "version string, row_count long, batch string, committed_at timestamp"

# Listing a day-partitioned table fans out into one listing task per folder
# by default (up to 10,000); a few tasks per core list thousands of day
# folders far faster.
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def bounded_listing(spark: SparkSession) -> Iterator[None]:
    """List partition folders with few tasks inside the block, then as before."""
    before = spark.conf.get(LISTING_CONF, "10000")
    wanted = max(spark.sparkContext.defaultParallelism * 2, 8)
    spark.conf.set(LISTING_CONF, str(min(int(before), wanted)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_CONF, before)


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def spread_by_day(df: DataFrame, date_col: str, cluster_col: str) -> DataFrame:
    """Rows of df placed for a write by day, sorted by entity within a day.

    Rows are rebalanced by day: a day's rows meet in one task, adaptive
    execution splits a day that is too large for one and joins small ones, and
    df is computed once, since no sample of it is needed to place the rows.
    """
    return df.hint("rebalance", date_col).sortWithinPartitions(date_col, cluster_col)


def publish_table(
    df: DataFrame,
    table: str,
    partition_by: str | None = None,
    sort_by: str | None = None,
    schema: StructType | None = None,
    placed: bool = False,
    batch: str | None = None,
) -> DataFrame:
    """Write df as the new version of a table, commit it, and return it read back.

    The returned DataFrame reads the committed files, so later steps start
    from storage instead of recomputing df. Rows are counted while they are
    written. placed says that df already lies together and sorted by partition_by.
    batch names the rows that this version adds to the one before.
    """
    spark = df.sparkSession
    version = new_version()
    data_path = f"{table}/versions/{version}"
    if partition_by and not placed:
        df = spread_by_day(df, partition_by, sort_by or partition_by)
    elif sort_by:
        df = df.sortWithinPartitions(sort_by)
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("row_count")).write.mode("overwrite")
    writer = writer.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(data_path)
    commit = spark.createDataFrame(
        [(version, written.get["row_count"], batch)], "version string, row_count long, batch string"
    ).withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("overwrite").json(f"{table}/commits/{version}")
    return _read_version(spark, data_path, schema)


def _read_version(spark: SparkSession, data_path: str, schema: StructType | None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    with bounded_listing(spark):
        df = reader.parquet(data_path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def committed_versions(spark: SparkSession, table: str) -> DataFrame:
    """Commit records of a table: version, row_count, batch, committed_at."""
    return spark.read.schema(COMMIT_SCHEMA).json(f"{table}/commits/*")


def _newest_record(spark: SparkSession, table: str) -> Row:
    row = committed_versions(spark, table).orderBy(F.col("version").desc()).first()
    if row is None:
        raise FileNotFoundError(f"table {table} has no committed version")
    return row


def latest_commit(spark: SparkSession, table: str) -> tuple[str, int]:
    """Version and row count of the newest commit (one small row to the driver)."""
    row = _newest_record(spark, table)
    return row["version"], row["row_count"]


def latest_batch(spark: SparkSession, table: str) -> str | None:
    """The batch that the newest commit names, if any."""
    return _newest_record(spark, table)["batch"]


def read_table(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed version of a published table."""
    version, _ = latest_commit(spark, table)
    return _read_version(spark, f"{table}/versions/{version}", schema)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; columns are aligned by name on read."""
    df.write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read an append-only table whose files may differ in columns."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.select(*columns) if columns else df
