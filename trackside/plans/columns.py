"""Per-row calendar columns of each movement's actual timestamp (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackside.functions import timeparts
from trackside.plans.sqltext import naive_utc

TS = "actual_timestamp"


def event_date(movements: DataFrame) -> DataFrame:
    return movements.select(TS, timeparts.utc_date(TS).alias("event_date"))


def time_of_day(movements: DataFrame) -> DataFrame:
    return movements.select(TS, timeparts.utc_time_of_day(TS).alias("time_of_day"))


def hour_bucket(movements: DataFrame) -> DataFrame:
    return movements.select(TS, timeparts.utc_hour_bucket(TS).alias("actual_hour"))


def format_day(movements: DataFrame) -> DataFrame:
    return movements.select(TS, timeparts.utc_day_text(TS).alias("day_text"))


def partition_label(movements: DataFrame) -> DataFrame:
    return movements.select(TS, timeparts.utc_partition_label(TS).alias("partition_label"))


# Reference SQL (DuckDB) over ``movements``.
EVENT_DATE_SQL = naive_utc(
    "SELECT actual_timestamp, CAST(timezone('UTC', actual_timestamp) AS DATE) AS event_date FROM movements",
    ["actual_timestamp"],
)
TIME_OF_DAY_SQL = naive_utc(
    "SELECT actual_timestamp, strftime(timezone('UTC', actual_timestamp), '%H:%M:%S.%f') AS time_of_day "
    "FROM movements",
    ["actual_timestamp"],
)
HOUR_BUCKET_SQL = naive_utc(
    "SELECT actual_timestamp, strftime(timezone('UTC', actual_timestamp), '%H:00:00') AS actual_hour "
    "FROM movements",
    ["actual_timestamp"],
)
FORMAT_DAY_SQL = naive_utc(
    "SELECT actual_timestamp, strftime(timezone('UTC', actual_timestamp), '%Y-%m-%d') AS day_text "
    "FROM movements",
    ["actual_timestamp"],
)
PARTITION_LABEL_SQL = naive_utc(
    "SELECT actual_timestamp, strftime(timezone('UTC', actual_timestamp), '%Y%m%d') AS partition_label "
    "FROM movements",
    ["actual_timestamp"],
)
