"""Reshaping operators: labelled unpivot and lookups by display name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_unpivot(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[tuple[str, str]],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Turn value columns into (label, value) rows, one per (label, column) pair.

    Null values are kept, so a profile always has every statistic row.
    """
    labelled = df.select(
        *ids, *[F.col(column).cast("double").alias(label) for label, column in values]
    )
    return labelled.unpivot(
        list(ids), [label for label, _ in values], label_col, value_col
    )


def lookup_by_name(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose display name equals value exactly (case and spaces matter).

    Names are not keys: several rows may match, and each is returned.
    """
    return df.where(F.col(column) == F.lit(value))
