"""The dashboard's hourly counts, stored by day and renewed only for days that were loaded again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.timeparts import utc_date, utc_hour_bucket
from trackside.plans.models import build_fact
from trackside.schemas import PARTITION_COLUMN
from trackside.sources.tables import read_stored

COUNTS = f"actual_hour string, company_name string, variation_status string, records long, {PARTITION_COLUMN} date"


def hourly_counts(movements: DataFrame, companies: DataFrame) -> DataFrame:
    """Fact records per UTC day, hour, company and status; an empty status counts as NULL, rows without a time don't count."""
    fact = build_fact(movements, companies).where("actual_timestamp_utc IS NOT NULL")
    return fact.groupBy(
        utc_date("actual_timestamp_utc").alias(PARTITION_COLUMN),
        utc_hour_bucket("actual_timestamp_utc").alias("actual_hour"),
        "company_name",
        F.nullif("variation_status", F.lit("")).alias("variation_status"),
    ).agg(F.count(F.lit(1)).alias("records"))


def renew_counts(spark: SparkSession, table_path: str, companies: DataFrame, counts_path: str, days: Iterable[dt.date] | None = None) -> None:
    """Count ``days`` of the stored movements again, by default all, and replace these days in the stored counts.

    Only the partitions of these days are read and written. A day that has lost
    all its movements keeps one row of 0 records, so that its old counts go.
    Renewing a day twice changes nothing.
    """
    movements = read_stored(spark, table_path)
    days = None if days is None else sorted(set(days))
    if days is not None:
        movements = movements.where(F.col(PARTITION_COLUMN).isin(days))
    counts = hourly_counts(movements.drop(PARTITION_COLUMN), companies)
    if days:
        counts = counts.unionByName(spark.createDataFrame([(day, 0) for day in days], f"{PARTITION_COLUMN} date, records long"), allowMissingColumns=True)
    if days != []:
        (
            counts.hint("rebalance", PARTITION_COLUMN)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN)
            .parquet(counts_path)
        )


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """``actual_date``, ``actual_hour``, ``company_name``, ``variation_status`` and ``records`` as stored."""
    stored = spark.read.schema(COUNTS).parquet(counts_path).where("records > 0")
    return stored.select(PARTITION_COLUMN, "actual_hour", "company_name", "variation_status", "records")


HOURLY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', m.actual_timestamp) AS DATE) AS actual_date,
       strftime(timezone('UTC', m.actual_timestamp), '%H:00:00') AS actual_hour, c.company_name,
       nullif(m.variation_status, '') AS variation_status, count(*) AS records
FROM movements m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id
WHERE m.actual_timestamp IS NOT NULL GROUP BY ALL
"""
