"""Column-level operators: type widening and projection helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def widen_integers(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Cast every integer column not excluded to double; other types untouched.

    Yearly extracts write counts as integers one year and decimals the next;
    widening them keeps appends to the raw tables type-stable.
    """
    skip = set(exclude)
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("double").alias(f.name)
            if isinstance(f.dataType, IntegralType) and f.name not in skip
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def id_columns(columns: Iterable[str]) -> list[str]:
    """Columns treated as identifiers: the lower-cased name contains 'id'."""
    return [c for c in columns if "id" in c.lower()]


def widen_non_id(df: DataFrame) -> DataFrame:
    """widen_integers, keeping identifier columns as whole numbers."""
    return widen_integers(df, exclude=id_columns(df.columns))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """All columns but the named ones."""
    return df.drop(*cols)
