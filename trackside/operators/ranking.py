"""Top-k, top-1 per group and ranking windows.

Ties are broken deterministically (key ascending, NULLs last) so that a rerun
returns the same row; any tied row is a valid answer to the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by_desc: str, tie_breakers: list[str]) -> list[Column]:
    return [F.col(by_desc).desc()] + [F.col(c).asc_nulls_last() for c in tie_breakers]


def top_k(df: DataFrame, by_desc: str, tie_breakers: list[str], k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest ``by_desc``; planned as TakeOrderedAndProject."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return df.orderBy(*_order(by_desc, tie_breakers)).limit(k)


def rank_within(
    df: DataFrame, partition_by: list[str], by_desc: str, tie_breakers: list[str], name: str = "rn"
) -> DataFrame:
    """Number rows 1, 2, ... within each partition, largest ``by_desc`` first."""
    w = Window.partitionBy(*partition_by).orderBy(*_order(by_desc, tie_breakers))
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(
    df: DataFrame, partition_by: list[str], by_desc: str, tie_breakers: list[str]
) -> DataFrame:
    """The first row of each partition by descending ``by_desc``.

    ``row_number() == 1`` lets Spark insert a WindowGroupLimit below the
    shuffle, so each task forwards one candidate per group.
    """
    ranked = rank_within(df, partition_by, by_desc, tie_breakers, "_rn")
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def sort_desc(df: DataFrame, by_desc: str, tie_breakers: list[str]) -> DataFrame:
    """Whole result ordered by ``by_desc`` descending (a range shuffle)."""
    return df.orderBy(*_order(by_desc, tie_breakers))
