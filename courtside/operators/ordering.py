"""Order-dependent operators: newest row per key, top-k, pages, choice lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last_order(cols: Sequence) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under the given ordering.

    Rows are dealt by key first, so that the only sort is that of one small
    partition in memory; a limit ahead of the shuffle would sort, and spill, a
    whole input split of wide rows. Row_number() == 1 lets Spark plan a
    WindowGroupLimit, which drops losing rows as they are read. Null keys form
    their own group, as in SQL PARTITION BY.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.repartition(*keys).withColumn("_newest_rank", rank).where("_newest_rank = 1").drop("_newest_rank")


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows under an ordering, numbered 1..k in rank_col.

    The limit runs first (TakeOrderedAndProject keeps only k rows per task), so
    the numbering window only ever sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int | None,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of each group (all rows when k is None), numbered from 1.

    With a k, Spark keeps only the first k rows per group on each side of the
    shuffle (WindowGroupLimit).
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")
    ranked = df.withColumn(rank_col, rank)
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def paginate(
    df: DataFrame,
    order: Sequence[Column],
    page: int,
    size: int = 10,
    row_col: str = "page_row",
) -> DataFrame:
    """Rows page*size+1 .. (page+1)*size of the ordered table, numbered 1..size."""
    window = df.orderBy(*order).offset(page * size).limit(size)
    numbered = window.withColumn(
        row_col, F.row_number().over(Window.orderBy(*order)).cast("long")
    )
    return numbered.select(row_col, *df.columns)


def sorted_choices(df: DataFrame, column: str, lead: str | None = None) -> DataFrame:
    """Distinct non-null values of a column in binary text order.

    With lead, the list starts with that sentinel (ord 0) and values follow
    with ord 1, 2, ...; the numbering runs over the distinct values only, in
    one task, so it is meant for categorical columns with a small domain
    (positions). Without lead the result is a distributed sort.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    if lead is None:
        return values.orderBy(column)
    numbered = values.withColumn(
        "ord", F.row_number().over(Window.orderBy(column)).cast("long")
    )
    sentinel = df.sparkSession.createDataFrame([(0, lead)], f"ord long, {column} string")
    return sentinel.unionByName(numbered.select("ord", column)).orderBy("ord")
