"""Scans of the raw tables.

A table folder holds one Parquet dataset per table, named <table>.parquet.
Scans are lazy; Catalyst prunes columns and pushes filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAYER_BOX = "player_box"
TEAM_BOX = "team_box"
EXTRACT_LINES = "extract_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of a named table in a table folder."""
    return spark.read.parquet(table_path(root, name))


def player_box(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, PLAYER_BOX)


def team_box(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, TEAM_BOX)


def extract_lines(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, EXTRACT_LINES)


def scan_season(spark: SparkSession, path: str, season: float) -> DataFrame:
    """Box scores of one season from a raw table; the filter reaches the scan."""
    return spark.read.parquet(path).where(F.col("season") == F.lit(float(season)))
