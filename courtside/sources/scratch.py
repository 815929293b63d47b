"""Intermediate tables of one run, kept on storage that every executor reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.session import checkpoint_dir, new_run_dir


class Scratch:
    """Parquet tables that live for one run of an operator.

    save() writes a table and reads it back, so later steps start from storage
    and a lost executor repeats only the running step. finish() stores the
    operator's result as a checkpoint and removes the folder this run made.
    """

    def __init__(self, spark: SparkSession, name: str):
        checkpoint_dir(spark)
        self.spark = spark
        self.folder = new_run_dir(spark, name)

    def save(self, df: DataFrame, table: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        kept = result.checkpoint()
        self.remove()
        return kept

    def remove(self) -> None:
        """Remove the folder that this run made."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
