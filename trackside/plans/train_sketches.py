"""Distinct trains per company over any range of days, from small summaries of each day.

A theta sketch per company and day stands for the day's trains. Sketches of
many days combine into that of their union or intersection, so a train that
runs on several days counts once. Up to ``2 ** SIZE`` trains the counts are exact,
beyond that they are within about 2%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.timeparts import utc_date
from trackside.schemas import PARTITION_COLUMN

#: Trains that a sketch keeps at most, as a power of two.
SIZE = 14
SKETCHES = f"company_name string, trains binary, {PARTITION_COLUMN} date"


def write_train_sketches(fact: DataFrame, path: str) -> None:
    """Store one sketch of the trains of each company and UTC day; days that ``fact`` has replace those stored."""
    rows = fact.where("train_guid IS NOT NULL AND actual_timestamp_utc IS NOT NULL")
    sketches = rows.groupBy("company_name", utc_date("actual_timestamp_utc").alias(PARTITION_COLUMN)).agg(
        F.theta_sketch_agg("train_guid", SIZE).alias("trains")
    )
    writer = sketches.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION_COLUMN).parquet(path)


def trains_in_periods(spark: SparkSession, path: str, first: tuple[dt.date, dt.date], second: tuple[dt.date, dt.date]) -> DataFrame:
    """Distinct trains per company in two periods of days, in either and in both, from the stored sketches alone.

    Periods include their last day and may overlap. Companies without trains in
    either have no row; NULL is a company of its own.
    """
    day = F.col(PARTITION_COLUMN)
    in_first, in_second = day.between(*map(F.lit, first)), day.between(*map(F.lit, second))
    trains = F.col("trains")
    sketches = spark.read.schema(SKETCHES).parquet(path).where(in_first | in_second)
    found = sketches.groupBy("company_name").agg(
        F.theta_union_agg(F.when(in_first, trains), SIZE).alias("first"),
        F.theta_union_agg(F.when(in_second, trains), SIZE).alias("second"),
        F.theta_union_agg(trains, SIZE).alias("either"),
    )

    def count(sketch: F.Column | str) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    return found.select(
        "company_name",
        count("first").alias("first_trains"),
        count("second").alias("second_trains"),
        count("either").alias("either_trains"),
        count(F.theta_intersection("first", "second")).alias("both_trains"),
    )
