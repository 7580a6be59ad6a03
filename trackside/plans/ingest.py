"""Daily ingestion: extract a day, land it as CSV, load it into its partition.

The unit of work is the UTC day. Landing a day replaces that day's folder;
loading replaces that day's table partition and nothing else. Every step can
therefore be repeated, so a stopped or failed run is restarted by running it
again with the same parameters.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackside.functions.digest import row_digest
from trackside.functions.timeparts import as_date, in_utc_day, in_utc_days, utc_date
from trackside.plans.sqltext import SOURCE_TIMESTAMPS, naive_utc
from trackside.schemas import MOVEMENT_NAMES, MOVEMENTS_SCHEMA
from trackside.session import new_work_dir
from trackside.sources import landing
from trackside.sources.tables import (
    audit_days,
    conform,
    guard_folder_day,
    replace_day_partition,
    replace_partitions,
)

log = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("partition_label", T.StringType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
        T.StructField("columns_loaded", T.IntegerType(), True),
    ]
)

LOAD_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
        T.StructField("columns_loaded", T.IntegerType(), True),
    ]
)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rows_exported", T.LongType(), True),
    ]
)

# Days landed concurrently by a backfill; each is its own small write job.
DEFAULT_LANDING_PARALLELISM = 8


def extract_day(source: DataFrame, day: dt.date | str) -> DataFrame:
    """All 29 columns of the source rows whose actual time lies in the UTC day.

    The half-open range reaches Parquet as pushed filters and JDBC as a WHERE
    clause; NULL times never qualify; repeats stay.
    """
    return conform(source).where(in_utc_day("actual_timestamp", as_date(day)))


def days_in_range(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day ``first``..``last`` inclusive, as (day)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def day_row_counts(source: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Source rows per UTC day within ``first``..``last`` (days with rows only)."""
    return (
        source.where(in_utc_days("actual_timestamp", first, last))
        .groupBy(utc_date("actual_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )


def skip_empty_days(spark: SparkSession, source: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Per day of the range: its source row count and whether to 'run' or 'skip' it."""
    first, last = as_date(first), as_date(last)
    counts = day_row_counts(source, first, last)
    return (
        days_in_range(spark, first, last)
        .join(counts, "day", "left")
        .select(
            "day",
            F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
            F.when(F.coalesce("source_rows", F.lit(0)) > 0, "run").otherwise("skip").alias("action"),
        )
    )


# Target size of one landing CSV file, in rows; a day is written as
# ceil(rows / LANDING_ROWS_PER_FILE) files, so large days land in several parts
# that load in parallel and small days land as one file.
LANDING_ROWS_PER_FILE = 1_000_000

# Days that a backfill loads in one write; what is loaded survives a stop.
DAYS_PER_LOAD = 16

# Groups of days loaded at the same time, so that the last files of one don't leave cores idle.
LOADS_AT_ONCE = 2


def _sized(rows: DataFrame, row_count: int, rows_per_file: int) -> DataFrame:
    # A shuffle of the day's rows, unlike coalesce, leaves the scan of the source as parallel as it was.
    return rows.repartition(max(1, math.ceil(row_count / rows_per_file)))


def export_day_direct(
    spark: SparkSession, source: DataFrame, landing_root: str, day: dt.date | str
) -> DataFrame:
    """Export one day straight to its landing folder as uncompressed CSV; no load follows.

    An empty day writes nothing and leaves the folder as it was. The day's
    row count comes first (one aggregate over the pushed-down day range) and
    decides whether anything is written.
    """
    day = as_date(day)
    rows = extract_day(source, day)
    exported = rows.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if exported == 0:
        return spark.createDataFrame([(day, "skipped", 0)], EXPORT_SCHEMA)
    landing.land_day(_sized(rows, exported, LANDING_ROWS_PER_FILE), landing_root, day)
    return spark.createDataFrame([(day, "exported", int(exported))], EXPORT_SCHEMA)


def _stage_records(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The CSV records of ``rows`` as ``value`` and ``_day``, stored by day below the shared folder."""
    stage = new_work_dir(spark, "backfill-stage")
    (
        landing.as_landing_records(rows.withColumn("_day", utc_date("actual_timestamp")), "_day")
        .hint("rebalance", "_day")
        .write.partitionBy("_day")
        .parquet(stage)
    )
    return spark.read.schema("value string, _day date").parquet(stage)


def _land_days(
    spark: SparkSession,
    source: DataFrame,
    landing_root: str,
    counts: dict[dt.date, int],
    parallelism: int,
    rows_per_file: int,
    staged: DataFrame | None = None,
) -> None:
    """Land each day with rows; several days read a staged copy of the range.

    With more than one day, the range is extracted once, unless its ``staged``
    records are given, so each day's landing reads only its own partition
    instead of scanning the source again.
    """
    days = sorted(d for d, n in counts.items() if n > 0)
    if staged is None and len(days) > 1:
        staged = _stage_records(spark, conform(source).where(in_utc_days("actual_timestamp", days[0], days[-1])))

    def day_records(d: dt.date) -> DataFrame:
        if staged is None:
            return _sized(landing.as_landing_records(extract_day(source, d)), counts[d], rows_per_file)
        records = staged.where(F.col("_day") == F.lit(d)).select("value")
        # Staged records are only copied, so one task can do a day that fits one file without a shuffle.
        return records.coalesce(1) if counts[d] <= rows_per_file else _sized(records, counts[d], rows_per_file)

    def land(d: dt.date) -> None:
        landing.land_records(day_records(d), landing_root, d)

    if parallelism <= 1 or len(days) <= 1:
        for d in days:
            land(d)
        return
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(land, days))


def load_landed_days(spark: SparkSession, landing_root: str, table_path: str, days: list[dt.date]) -> None:
    """Load the landed files of ``days`` into their partitions in one guarded pass.

    Spark checks each file's header against the 29 names; a malformed value
    or a row outside its folder's day raises inside the write. Any failure
    fails the job before its commit, leaving the table as it was.
    """
    files = landing.list_csv_files(spark, [f"{landing.day_folder(landing_root, d)}/*" for d in days])
    if not files:
        return
    records = landing.read_data_records(spark, files, verify_header=True)
    dated = guard_folder_day(
        records.withColumn("_folder_day", landing.folder_day(F.col("file_path"))), "_folder_day", "_valid"
    )
    replace_partitions(dated, table_path)


def load_in_groups(
    spark: SparkSession, landing_root: str, table_path: str, days: list[dt.date], days_per_load: int = DAYS_PER_LOAD
) -> None:
    """Load landed days group by group, and each day of a group that fails by itself.

    A day that can't be loaded keeps its earlier partition and doesn't hold up
    the others; once they are loaded, an error names all such days.
    """
    failed: dict[dt.date, Exception] = {}

    def load(group: list[dt.date]) -> None:
        try:
            load_landed_days(spark, landing_root, table_path, group)
        except Exception as error:
            if len(group) == 1:
                failed[group[0]] = error
            else:
                for day in group:
                    load([day])

    with ThreadPoolExecutor(max_workers=LOADS_AT_ONCE) as pool:
        list(pool.map(load, [days[i : i + days_per_load] for i in range(0, len(days), days_per_load)]))
    if failed:
        names = ", ".join(day.isoformat() for day in sorted(failed))
        raise RuntimeError(f"days not loaded: {names}") from failed[min(failed)]


def backfill_days(
    spark: SparkSession,
    source: DataFrame,
    landing_root: str,
    table_path: str,
    first: dt.date | str,
    last: dt.date | str,
    parallelism: int = DEFAULT_LANDING_PARALLELISM,
    rows_per_file: int = LANDING_ROWS_PER_FILE,
) -> DataFrame:
    """Ingest every day of ``first``..``last``: land each day's CSV, then load them.

    1. Count source rows per day (one aggregate over the range).
    2. Land each non-empty day, replacing its folder (days run concurrently,
       from one staged extract of the range when there are several).
    3. Read the landed files back and replace the partitions of those days,
       a bounded group of days in each dynamic-overwrite write. The same pass
       checks every header (Spark's header check), every value and every row's
       day. A day that fails stays as it was, the others are loaded, and the
       job then ends with an error that names the failed days.
    4. Audit the stored partitions.

    Empty days are skipped: nothing is landed or loaded and their earlier
    files and partitions stay. Every step overwrites what it writes, so
    running again after a stop converges on the same table and report.
    """
    first, last = as_date(first), as_date(last)
    counts = {r["day"]: int(r["source_rows"]) for r in day_row_counts(source, first, last).collect()}
    loaded_days = sorted(d for d, n in counts.items() if n > 0)
    if loaded_days:
        _land_days(spark, source, landing_root, counts, parallelism, rows_per_file)
        load_in_groups(spark, landing_root, table_path, loaded_days)
    audited = {r["day"]: int(r["num_rows"]) for r in audit_days(spark, table_path, first, last).collect()} if loaded_days else {}
    rows = []
    day = first
    while day <= last:
        label = day.strftime("%Y%m%d")
        if day in counts and counts[day] > 0:
            rows.append((day, "loaded", label, audited.get(day, 0), len(MOVEMENT_NAMES)))
        else:
            rows.append((day, "skipped", label, 0, 0))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def ingest_day(
    spark: SparkSession, source: DataFrame, landing_root: str, table_path: str, day: dt.date | str
) -> DataFrame:
    """The daily job: extract one UTC day, land it as CSV, load its partition, audit it."""
    day = as_date(day)
    return backfill_days(spark, source, landing_root, table_path, day, day, parallelism=1)


def reload_days(spark: SparkSession, source: DataFrame, landing_root: str, table_path: str, days: list[dt.date]) -> None:
    """Ingest the given days again, which needn't follow each other; days without source rows stay as they are."""
    if not days:
        return
    first, last = min(days), max(days)
    rows = conform(source).where(in_utc_days("actual_timestamp", first, last) & utc_date("actual_timestamp").isin(days))
    staged = _stage_records(spark, rows)
    # The days of the staged records suffice to count them, so the source isn't scanned for that.
    times = staged.select(F.timestamp_seconds(F.unix_date("_day").cast("long") * 86_400).alias("actual_timestamp"))
    counts = {r["day"]: int(r["source_rows"]) for r in day_row_counts(times, first, last).collect()}
    if counts:
        _land_days(spark, rows, landing_root, counts, DEFAULT_LANDING_PARALLELISM, LANDING_ROWS_PER_FILE, staged)
        load_in_groups(spark, landing_root, table_path, sorted(counts))


def load_landing_day(spark: SparkSession, landing_root: str, table_path: str, day: dt.date | str) -> DataFrame:
    """Triggered load of one landed day into its table partition.

    'skipped' when the folder is missing or holds no CSV data record,
    'failed' (table untouched) when any file has a wrong header, a bad value
    or a row of another day, else 'loaded' with the row and column counts.
    """
    day = as_date(day)
    check = landing.check_day(spark, landing_root, day)
    if check.empty:
        result = (day, "skipped", 0, 0)
    elif not check.ok:
        result = (day, "failed", None, None)
    else:
        rows = landing.typed_rows(spark, list(check.files))
        replace_day_partition(rows, table_path, day, empty_rows_known=False)
        result = (day, "loaded", check.data_records, len(MOVEMENT_NAMES))
    log.info("load of %s: %s, %s rows, %s columns", day, result[1], result[2], result[3])
    return spark.createDataFrame([result], LOAD_SCHEMA)


def days_to_reload(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Per UTC day, how source and stored rows differ and whether the day must be ingested again.

    Rows that agree in all 29 columns pair one to one. Each side is counted by
    day and digest before the comparison, so only short keys are shuffled.
    ``reload`` holds for a day with source rows that has missing or surplus ones.
    """

    def counted(rows: DataFrame, mine: str, other: str) -> DataFrame:
        return rows.where(F.col("actual_timestamp").isNotNull()).select(
            utc_date("actual_timestamp").alias("day"), row_digest(empty_is_null=True).alias("row"), F.lit(1).alias(mine), F.lit(0).alias(other)
        )

    both = counted(conform(source), "source", "stored").unionByName(counted(conform(stored), "stored", "source"))
    surplus = F.col("stored") - F.col("source")
    days = (
        both.groupBy("day", "row")
        .agg(F.sum("source").alias("source"), F.sum("stored").alias("stored"))
        .groupBy("day")
        .agg(
            F.sum("source").alias("source_rows"),
            F.sum("stored").alias("stored_rows"),
            F.sum(F.greatest(-surplus, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(surplus, F.lit(0))).alias("surplus_rows"),
        )
    )
    return days.withColumn("reload", (F.col("source_rows") > 0) & (F.col("missing_rows") + F.col("surplus_rows") > 0))


__all__ = [
    "days_to_reload",
    "backfill_days",
    "export_day_direct",
    "extract_day",
    "ingest_day",
    "load_landing_day",
    "reload_days",
    "skip_empty_days",
]


# Reference SQL (DuckDB) over ``movements``, for the jobs run on the most
# recent UTC day of the source (or, for ranges, on every day it spans).
_UTC_DAY = "CAST(timezone('UTC', actual_timestamp) AS DATE)"
_LATEST_DAY = f"(SELECT max({_UTC_DAY}) FROM movements)"

EXTRACT_LATEST_DAY_SQL = naive_utc(
    f"SELECT * FROM movements WHERE {_UTC_DAY} = {_LATEST_DAY}", SOURCE_TIMESTAMPS
)

WRITE_PARTITIONED_SQL = naive_utc(f"SELECT *, {_UTC_DAY} AS actual_date FROM movements", SOURCE_TIMESTAMPS)

_DAY_COUNTS = f"""
WITH counts AS (
  SELECT {_UTC_DAY} AS day, count(*) AS n FROM movements WHERE actual_timestamp IS NOT NULL GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts
)
"""

SKIP_EMPTY_DAYS_SQL = _DAY_COUNTS + """
SELECT day, coalesce(n, 0) AS source_rows,
       CASE WHEN coalesce(n, 0) > 0 THEN 'run' ELSE 'skip' END AS action
FROM days LEFT JOIN counts USING (day)
"""

BACKFILL_DAYS_SQL = _DAY_COUNTS + """
SELECT day, CASE WHEN n > 0 THEN 'loaded' ELSE 'skipped' END AS status,
       strftime(day, '%Y%m%d') AS partition_label, coalesce(n, 0) AS rows_loaded,
       CAST(CASE WHEN n > 0 THEN 29 ELSE 0 END AS INTEGER) AS columns_loaded
FROM days LEFT JOIN counts USING (day)
"""

INGEST_LATEST_DAY_SQL = f"""
SELECT day, 'loaded' AS status, strftime(day, '%Y%m%d') AS partition_label, count(*) AS rows_loaded,
       CAST(29 AS INTEGER) AS columns_loaded
FROM (SELECT {_UTC_DAY} AS day FROM movements) WHERE day = {_LATEST_DAY} GROUP BY day
"""

EXPORT_LATEST_DAY_SQL = f"""
SELECT day, 'exported' AS status, count(*) AS rows_exported
FROM (SELECT {_UTC_DAY} AS day FROM movements) WHERE day = {_LATEST_DAY} GROUP BY day
"""

LAND_LATEST_DAY_SQL = f"""
SELECT day, count(*) AS data_records
FROM (SELECT {_UTC_DAY} AS day FROM movements) WHERE day = {_LATEST_DAY} GROUP BY day
"""
