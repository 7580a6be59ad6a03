"""Reading one day of movements from a relational source over JDBC.

The day's range is split across ``num_partitions`` parallel range queries on
``actual_timestamp``. Spark's partition bounds only split the read; they do
not filter it, so the day predicate is applied as well, and Spark sends it to
the database as a WHERE clause.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trackside.functions.timeparts import as_date, day_start
from trackside.plans.ingest import extract_day


def read_source_table(
    spark: SparkSession,
    url: str,
    table: str,
    day: dt.date | str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The source table, range-partitioned over one UTC day, for ``extract_day``."""
    day = as_date(day)
    start = day_start(day)
    end = start + dt.timedelta(days=1)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "actual_timestamp")
        .option("lowerBound", start.strftime("%Y-%m-%d %H:%M:%S"))
        .option("upperBound", end.strftime("%Y-%m-%d %H:%M:%S"))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def extract_day_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    day: dt.date | str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """All 29 columns of one UTC day's rows of a relational table."""
    source = read_source_table(spark, url, table, day, properties, num_partitions)
    return extract_day(source, day)
