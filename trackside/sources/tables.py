"""Reading the source tables and the day-partitioned movements table.

The stored table is Parquet partitioned by ``actual_date``, the UTC day of
``actual_timestamp``. A day is the unit of reload: replacing one partition
never touches another, so a rerun of any day is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.timeparts import as_date, in_utc_day, utc_date, utc_partition_label
from trackside.schemas import COMPANIES_SCHEMA, MOVEMENT_NAMES, MOVEMENTS_SCHEMA, PARTITION_COLUMN


def read_parquet_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``, with its declared schema when given.

    A declared schema skips reading file footers to infer one, and a file
    whose columns differ fails instead of being silently reinterpreted.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_movements(spark: SparkSession, folder: str) -> DataFrame:
    """The operational movements table, 29 columns in table order."""
    return read_parquet_table(spark, folder, "movements", MOVEMENTS_SCHEMA).select(*MOVEMENT_NAMES)


def read_movements_as_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The movements table with the columns and types that its files have, for checks of the table itself."""
    return read_parquet_table(spark, folder, "movements")


def read_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The operating-company lookup (toc_id, company_name)."""
    return read_parquet_table(spark, folder, "operating_companies", COMPANIES_SCHEMA).select(
        "toc_id", "company_name"
    )


def conform(df: DataFrame) -> DataFrame:
    """Select the 29 movement columns in order, cast to the fixed types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MOVEMENTS_SCHEMA.fields])


def with_partition_date(df: DataFrame) -> DataFrame:
    """Add ``actual_date``, the UTC day of ``actual_timestamp`` (NULL stays NULL)."""
    return df.withColumn(PARTITION_COLUMN, utc_date("actual_timestamp"))


def write_partitioned(movements: DataFrame, table_path: str, mode: str = "errorifexists") -> None:
    """Store movements as Parquet with one partition folder per UTC day.

    By default the table must not exist yet; pass ``mode="overwrite"`` to
    replace a whole table on purpose (single days are replaced with
    ``replace_day_partition``).

    Rows are rebalanced by day before writing: each task writes one day
    folder, adaptive execution merges small days into fewer tasks and splits
    a day holding a third of all rows over many tasks, each near the advisory
    partition size. Rows with a NULL time go to the NULL-date partition.
    """
    staged = with_partition_date(conform(movements))
    (
        staged.hint("rebalance", PARTITION_COLUMN)
        .write.mode(mode)
        .partitionBy(PARTITION_COLUMN)
        .parquet(table_path)
    )


def read_stored(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table with ``actual_date`` (29 columns plus the partition date)."""
    df = spark.read.parquet(table_path)
    return df.select(*MOVEMENT_NAMES, F.col(PARTITION_COLUMN).cast("date").alias(PARTITION_COLUMN))


def scan_source(
    spark: SparkSession,
    table_path: str,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
) -> DataFrame:
    """Stored rows (29 columns), optionally only the partition days ``first``..``last``.

    The day range is a filter on the partition column, so only those folders
    are listed and read; NULL-date rows are then excluded.
    """
    df = read_stored(spark, table_path)
    if first is not None or last is not None:
        cond = F.col(PARTITION_COLUMN).isNotNull()
        if first is not None:
            cond = cond & (F.col(PARTITION_COLUMN) >= F.lit(as_date(first)))
        if last is not None:
            cond = cond & (F.col(PARTITION_COLUMN) <= F.lit(as_date(last)))
        df = df.where(cond)
    return df.select(*MOVEMENT_NAMES)


def guard_day(rows: DataFrame, day: dt.date) -> DataFrame:
    """Attach ``actual_date = day``, failing the job on any row outside the UTC day.

    The check runs inside the write itself, so a stray row aborts the job
    before its commit and the table stays as it was.
    """
    ok = in_utc_day("actual_timestamp", day)
    guarded = F.when(ok, F.lit(day)).otherwise(
        F.raise_error(F.lit(f"row outside day {day.isoformat()} or without actual_timestamp"))
    )
    return conform(rows).withColumn(PARTITION_COLUMN, guarded.cast("date"))


def replace_day_partition(
    rows: DataFrame, table_path: str, day: dt.date | str, empty_rows_known: bool | None = None
) -> bool:
    """Replace exactly the partition of ``day`` with ``rows``; other days stay untouched.

    Dynamic partition overwrite replaces only the partitions present in the
    written data; the guard makes sure that is ``day`` alone. Empty ``rows``
    leave the partition as it was. Returns whether anything was written.
    """
    day = as_date(day)
    if empty_rows_known is None:
        empty_rows_known = rows.isEmpty()
    if empty_rows_known:
        return False
    (
        guard_day(rows, day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(table_path)
    )
    return True


def replace_partitions(dated_rows: DataFrame, table_path: str) -> None:
    """Replace the day partitions present in ``dated_rows`` (29 columns + actual_date).

    One job for any number of days; partitions absent from the rows stay.
    The rows come from per-day landing files or staging folders, so each task
    already holds one day's rows and writes no extra shuffle.
    """
    (
        dated_rows.select(*MOVEMENT_NAMES, PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(table_path)
    )


def guard_folder_day(rows: DataFrame, day_col: str, valid_col: str | None = None) -> DataFrame:
    """Attach ``actual_date`` from ``day_col``, failing on any row of another UTC day.

    With ``valid_col``, a row whose flag is false (a malformed record) fails
    the job as well. The check sits in the partition column itself, so it
    runs for every written row and cannot be pruned away.
    """
    ok = F.col("actual_timestamp").isNotNull() & (utc_date("actual_timestamp") == F.col(day_col))
    if valid_col is not None:
        ok = ok & F.col(valid_col)
    guarded = F.when(ok, F.col(day_col)).otherwise(
        F.raise_error(
            F.concat(F.lit("malformed record or row outside its landing day "), F.col(day_col).cast("string"))
        )
    )
    return rows.withColumn(PARTITION_COLUMN, guarded.cast("date"))


def audit_days(spark: SparkSession, table_path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Stored rows per day of ``first``..``last`` (days with rows only).

    The filter is on the partition column, so only those folders are read.
    """
    stored = spark.read.parquet(table_path)
    return (
        stored.where(
            (F.col(PARTITION_COLUMN) >= F.lit(first)) & (F.col(PARTITION_COLUMN) <= F.lit(last))
        )
        .groupBy(F.col(PARTITION_COLUMN).cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )


def load_audit(spark: SparkSession, table_path: str, day: dt.date | str) -> DataFrame:
    """Row and column count of one stored day, labelled 'yyyyMMdd'.

    Counting with a filter on the partition column reads that folder only.
    """
    day = as_date(day)
    label = day.strftime("%Y%m%d")
    stored = spark.read.parquet(table_path).where(F.col(PARTITION_COLUMN) == F.lit(day))
    counted = stored.agg(F.count(F.lit(1)).alias("num_rows"))
    return counted.select(
        F.lit(label).alias("partition_label"),
        F.col("num_rows").cast("bigint"),
        F.lit(len(MOVEMENT_NAMES)).cast("int").alias("num_columns"),
    )


__all__ = [
    "conform",
    "guard_day",
    "load_audit",
    "read_companies",
    "read_movements",
    "read_stored",
    "replace_day_partition",
    "scan_source",
    "utc_partition_label",
    "write_partitioned",
]
