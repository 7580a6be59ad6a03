"""Row filters over the fact model: one day, recent days, exact statuses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.timeparts import as_date, in_utc_day

TS = "actual_timestamp_utc"
STATUS = "variation_status"


def filter_day(df: DataFrame, day: dt.date | str, ts_col: str = TS) -> DataFrame:
    """Rows whose timestamp lies in the UTC day; NULL timestamps belong to no day.

    A range on the raw column, so it reaches the Parquet scan as pushed filters.
    """
    return df.where(in_utc_day(ts_col, as_date(day)))


def filter_status(df: DataFrame, status: str = "LATE", status_col: str = STATUS) -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces matter).

    The report SQL writes ``LIKE 'LATE'``; plain equality keeps '%' and '_'
    ordinary characters and pushes down as an equality filter.
    """
    return df.where(F.col(status_col) == F.lit(status))


def filter_status_in(
    df: DataFrame,
    statuses: Iterable[str] = ("LATE", "OFF ROUTE"),
    status_col: str = STATUS,
) -> DataFrame:
    """Rows whose status is exactly one of ``statuses``; NULL never matches."""
    return df.where(F.col(status_col).isin(list(statuses)))


def filter_recent_days(
    df: DataFrame,
    as_of: dt.date | str | None = None,
    days: int = 3,
    ts_col: str = TS,
) -> DataFrame:
    """Rows on or after ``as_of`` minus ``days`` (UTC dates), with no upper bound.

    ``as_of`` defaults to today's date in UTC. NULL timestamps are dropped.
    """
    if as_of is None:
        today = dt.datetime.now(dt.timezone.utc).date()
    else:
        today = as_date(as_of)
    cutoff = today - dt.timedelta(days=days)
    start = dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=dt.timezone.utc)
    # Same rows as utc_date(ts) >= cutoff, written as a pushable range.
    return df.where(F.col(ts_col) >= F.lit(start))
