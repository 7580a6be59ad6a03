"""Grouped counts and per-group status lists over the fact model.

Every aggregate here is decomposable (counts, sums, min/max), so Spark runs a
partial aggregate before the shuffle: a key that holds a third of all rows is
reduced to one row per task before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.timeparts import hour_text, utc_date, utc_hour

TS = "actual_timestamp_utc"
STATUS = "variation_status"


def count_by_key(
    fact: DataFrame, key: str = "company_name", status_col: str = STATUS
) -> DataFrame:
    """Non-NULL statuses per key; a NULL key is its own group, all-NULL groups count 0."""
    return fact.groupBy(key).agg(F.count(status_col).alias("status_count"))


def count_by_date_hour(fact: DataFrame, ts_col: str = TS, status_col: str = STATUS) -> DataFrame:
    """Rows per UTC date, UTC clock hour ('HH:00:00') and status; empty hours are absent."""
    return (
        fact.select(
            utc_date(ts_col).alias("actual_date"),
            utc_hour(ts_col).alias("_hour"),
            F.col(status_col).alias("variation_status"),
        )
        .groupBy("actual_date", "_hour", "variation_status")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select("actual_date", hour_text("_hour").alias("actual_hour"), "variation_status", "record_count")
    )


def status_runs(
    fact: DataFrame, keys: tuple[str, ...] = ("train_guid", "company_name"), status_col: str = STATUS
) -> DataFrame:
    """Per group, ``_runs``: each non-NULL status ``s`` with its number ``n``, sorted by code point.

    Counts per (group, status) come first, so the shuffle carries one row per
    distinct status of a group instead of one per movement.
    """
    per_status = fact.groupBy(*keys, status_col).agg(F.count(F.lit(1)).alias("_n"))
    entry = F.when(
        F.col(status_col).isNotNull(),
        F.struct(F.col(status_col).alias("s"), F.col("_n").cast("int").alias("n")),
    )
    return per_status.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_runs"))


def expand_runs(runs: DataFrame, out_col: str = "variation_statuses") -> DataFrame:
    """The runs as one list per group, in which each status is repeated."""
    statuses = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["s"], r["n"])))
    return runs.withColumn(out_col, statuses).drop("_runs")


def collect_statuses(
    fact: DataFrame,
    keys: tuple[str, ...] = ("train_guid", "company_name"),
    status_col: str = STATUS,
    out_col: str = "variation_statuses",
) -> DataFrame:
    """Per group, its non-NULL statuses sorted by code point, repeats kept.

    Groups of only NULL statuses get an empty list. A list is as long as its
    group has records; ``reports.status_run_lengths`` tells the same in little.
    """
    return expand_runs(status_runs(fact, keys, status_col), out_col)


def count_matching_by_group(
    fact: DataFrame,
    keys: tuple[str, ...],
    statuses: list[str],
    status_col: str = STATUS,
    out_col: str = "bad_records",
) -> DataFrame:
    """Per group, the number of rows whose status is exactly one of ``statuses``.

    ``count_if`` returns 0, never NULL, for a group of only NULL statuses, so
    testing it against 0 keeps such groups, as ``NOT EXISTS`` does.
    """
    return fact.groupBy(*keys).agg(F.count_if(F.col(status_col).isin(statuses)).alias(out_col))
