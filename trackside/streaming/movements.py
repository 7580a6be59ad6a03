"""Live versions of the reports over a stream of movement files.

Each query is a Structured Streaming aggregation over movement rows as they
arrive, joined to the (static, size-checked) company lookup exactly like the
fact. No watermark is set: a row counts however late it arrives, so the
state keeps one entry per group (per day and hour, per company and status,
per train and company).

Results go to a *changelog*: every micro-batch writes the groups it updated
into its own ``batch_id`` partition, overwriting that partition if the batch
is replayed after a failure. The current value of a group is its row with the
highest ``batch_id``; the ``read_*`` functions assemble the current report
from that. Stopping and restarting a query with the same checkpoint folder
neither loses nor double-counts a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.timeparts import utc_date, utc_hour_bucket
from trackside.operators import ranking
from trackside.plans import models, quality
from trackside.schemas import DISQUALIFYING_STATUSES, LATE, MOVEMENTS_SCHEMA

# State store backed by RocksDB keeps large per-pair state off the JVM heap.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def movement_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Movement rows from Parquet files appearing in ``folder``, a few files per batch."""
    return (
        spark.readStream.schema(MOVEMENTS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def streaming_fact(stream: DataFrame, companies: DataFrame) -> DataFrame:
    """The fact over streamed rows: each row joined to the static lookup."""
    return models.build_fact(stream, companies)


# Stateful aggregations ---------------------------------------------------


def late_counts_by_hour(fact: DataFrame) -> DataFrame:
    """Running LATE records per UTC day and hour (timestamped rows only)."""
    return (
        fact.where((F.col("variation_status") == LATE) & F.col("actual_timestamp_utc").isNotNull())
        .select(
            utc_date("actual_timestamp_utc").alias("actual_date"),
            utc_hour_bucket("actual_timestamp_utc").alias("actual_hour"),
        )
        .groupBy("actual_date", "actual_hour")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def status_counts_by_company(fact: DataFrame) -> DataFrame:
    """Running fact records per (company, status)."""
    return fact.groupBy("company_name", "variation_status").agg(F.count(F.lit(1)).alias("records"))


def pair_bad_counts(fact: DataFrame) -> DataFrame:
    """Running LATE / OFF ROUTE records per (train, company); 0 means still clean."""
    return fact.groupBy("train_guid", "company_name").agg(
        F.count_if(F.col("variation_status").isin(DISQUALIFYING_STATUSES)).alias("bad_records")
    )


def quality_counts(stream: DataFrame) -> DataFrame:
    """Running not-null and accepted-value failure counts of the staged columns."""
    return quality.value_check_counts(models.stage_movements(stream))


BOARD = (
    "actual_timestamp", "event_type", "loc_stanox", "variation_status", "timetable_variation", "next_report_stanox", "train_terminated"
)


def train_board(stream: DataFrame) -> DataFrame:
    """Each train's latest report so far, by its own time and whatever the order of arrival."""
    reports = stream.where("train_id IS NOT NULL AND actual_timestamp IS NOT NULL")
    return reports.groupBy("train_id").agg(F.max(F.struct(*BOARD)).alias("latest"))


#: How long after a departure a train has to be reported at its next location, in minutes.
OVERDUE_MINUTES = 60


def unanswered_departures(stream: DataFrame) -> DataFrame:
    """Per train, place and clock hour, the departures towards the place that no report there has answered yet.

    A report answers departures of its own hour and the one before, so it
    counts in both; a group's state holds the distinct times of one hour.
    ``newest`` is the latest time among all reports of the group.
    """
    at = F.col("actual_timestamp")
    hour = F.floor(F.unix_micros(at) / 3_600_000_000)
    none = F.lit(None).cast("timestamp")

    def role(place: str, hour, departed_at, reported_at):
        return F.struct(F.col(place).alias("place"), hour.alias("hour"), departed_at.alias("departed_at"), reported_at.alias("reported_at"))

    departs = (F.col("event_type") == "DEPARTURE") & F.col("next_report_stanox").isNotNull()
    roles = F.array(
        role("loc_stanox", hour, none, at),
        role("loc_stanox", hour - 1, none, at),
        F.when(departs, role("next_report_stanox", hour, at, none)),
    )
    departure = F.struct("role.departed_at", "loc_stanox")
    groups = (
        stream.where("actual_timestamp IS NOT NULL")
        .select("train_id", "loc_stanox", F.explode(F.array_compact(roles)).alias("role"))
        .groupBy("train_id", "role.place", "role.hour")
        .agg(
            F.collect_set(F.when(F.col("role.departed_at").isNotNull(), departure)).alias("departures"),
            F.collect_set("role.reported_at").alias("reports"),
            F.max(F.coalesce("role.departed_at", "role.reported_at")).alias("newest"),
        )
    )
    open_ones = F.expr(f"""filter(departures, d -> train_id IS NOT NULL AND NOT exists(reports, r ->
        r BETWEEN d.departed_at AND d.departed_at + INTERVAL {OVERDUE_MINUTES} MINUTES))""")
    return groups.select("train_id", "place", "hour", open_ones.alias("unanswered"), "newest")


def newest_event(stream: DataFrame) -> DataFrame:
    """Running newest actual_timestamp of the stream."""
    return stream.agg(F.max("actual_timestamp").alias("max_event_time"))


# Changelog sink ------------------------------------------------------------


def _write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def snapshot_path(path: str) -> str:
    """Where the snapshots of the changelog at ``path`` are kept."""
    return f"{path.rstrip('/')}-snapshots"


def write_changelog(
    batch: DataFrame,
    batch_id: int,
    path: str,
    keys: list[str] | None = None,
    snapshot_every: int = 0,
) -> None:
    """Write one micro-batch's updated groups into its own batch partition (idempotent).

    With ``keys`` and ``snapshot_every``, every that many batches the current
    value of every group is also written as a snapshot, so that reading the
    current report needs the latest snapshot and the batches after it only.
    """
    _write_batch_partition(batch, batch_id, path)
    if keys is not None and snapshot_every > 0 and batch_id > 0 and batch_id % snapshot_every == 0:
        spark = batch.sparkSession
        if batch_id in _batch_ids(spark, snapshot_path(path)):
            return  # a replayed batch: its snapshot is already written
        state = current(spark, path, keys, upto=batch_id)
        # Each snapshot is its own folder, so writing it never overwrites what it reads.
        state.write.mode("overwrite").parquet(f"{snapshot_path(path)}/batch_id={batch_id}")


def _start(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes its number of state partitions.

    A stateful query keeps the shuffle partition count it first started with
    (it is stored in the checkpoint), so size it for the state it will hold:
    hundreds for a large stream, the core count for a small one.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_changelog(
    aggregate: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    keys: list[str] | None = None,
    snapshot_every: int = 0,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a changelog at ``output_path``.

    Give the aggregate's grouping ``keys`` and ``snapshot_every`` to keep
    reads of the current report bounded as the changelog grows.
    """
    spark = aggregate.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(
            lambda batch, batch_id: write_changelog(batch, batch_id, output_path, keys, snapshot_every)
        )
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return _start(writer, spark, state_partitions)


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids present under ``path``, from Spark's file listing (no data read)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise
    ids = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith("batch_id="):
                ids.add(int(part.split("=", 1)[1]))
    return sorted(ids)


def latest_rows(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """The rows of a changelog that hold its current values, and some older ones.

    Starts from the newest snapshot (at or before ``upto``) when there is one
    and reads only the batch partitions after it.
    """
    log = spark.read.parquet(path)
    snapshots = [i for i in _batch_ids(spark, snapshot_path(path)) if upto is None or i <= upto]
    if snapshots:
        base = snapshots[-1]
        log = (
            spark.read.parquet(snapshot_path(path))
            .where(F.col("batch_id") == base)
            .unionByName(log.where(F.col("batch_id") > base))
        )
    return log if upto is None else log.where(F.col("batch_id") <= upto)


def current(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Latest value of every group in a changelog (the row with the highest batch_id)."""
    log = latest_rows(spark, path, upto)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    if not keys:
        latest = log.agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    else:
        # A batch has one row per group at most, so aggregating before the shuffle would
        # sort all rows that a task reads and hardly merge any.
        latest = log.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# Current reports from changelogs -----------------------------------------


def read_late_counts_by_hour(spark: SparkSession, path: str) -> DataFrame:
    return current(spark, path, ["actual_date", "actual_hour"]).select(
        "actual_date", "actual_hour", F.col("record_count").cast("bigint")
    )


def read_status_counts_by_company(spark: SparkSession, path: str) -> DataFrame:
    return current(spark, path, ["company_name", "variation_status"]).select(
        "company_name", "variation_status", F.col("records").cast("bigint")
    )


def read_peak_late_hour_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Each day's hour with the most LATE records, from the current hourly counts."""
    counts = read_late_counts_by_hour(spark, path)
    best = ranking.top_per_group(counts, ["actual_date"], "record_count", ["actual_hour"])
    return best.select("actual_date", "actual_hour", F.lit(LATE).alias("variation_status"), "record_count")


def read_never_late_or_off_route(spark: SparkSession, path: str) -> DataFrame:
    """Pairs whose current bad-record count is 0 (counts only grow, so a pair never returns)."""
    pairs = current(spark, path, ["train_guid", "company_name"])
    return pairs.where(F.col("bad_records") == 0).select("train_guid", "company_name")


def read_train_board(spark: SparkSession, path: str) -> DataFrame:
    """Where each train was last reported, how late it was and where it is expected next."""
    return current(spark, path, ["train_id"]).select("train_id", *[F.col(f"latest.{name}").alias(name) for name in BOARD])


def read_overdue_trains(spark: SparkSession, path: str) -> DataFrame:
    """Departures that no report at the next location has answered in time, as of the newest report of all."""
    groups = current(spark, path, ["train_id", "place", "hour"])
    # A group's newest time never falls, so the latest of all needs no look at which rows are current.
    newest = latest_rows(spark, path).agg(F.max("newest")).first()[0]
    departures = groups.select("train_id", "place", F.explode("unanswered").alias("d"))
    return departures.select("train_id", "d.departed_at", "d.loc_stanox", F.col("place").alias("next_report_stanox")).where(
        F.col("departed_at") + F.expr(f"INTERVAL {OVERDUE_MINUTES} MINUTES") < F.lit(newest)
    )


def read_quality_counts(spark: SparkSession, path: str) -> DataFrame:
    return quality.value_check_rows(current(spark, path, []))


# Freshness monitor ----------------------------------------------------------


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def start_freshness_monitor(
    stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    clock: Callable[[], dt.datetime] = _utc_now,
    warn_after_seconds: float = 3600.0,
    error_after_seconds: float = 7200.0,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Grade, at every micro-batch, how far the newest event time lags the clock.

    Each batch appends (batch_id, checked_at, max_event_time, lag_seconds,
    status) to the monitor log: 'pass' within ``warn_after_seconds``, 'warn'
    up to ``error_after_seconds``, else 'error'.
    """

    def grade(batch: DataFrame, batch_id: int) -> None:
        checked_at = clock()
        lag = (F.unix_micros(F.lit(checked_at)) - F.unix_micros("max_event_time")).cast("double") / 1e6
        graded = batch.select(
            F.lit(checked_at).alias("checked_at"),
            "max_event_time",
            lag.alias("lag_seconds"),
        ).withColumn(
            "status",
            F.when(F.col("lag_seconds").isNull(), "error")
            .when(F.col("lag_seconds") <= warn_after_seconds, "pass")
            .when(F.col("lag_seconds") <= error_after_seconds, "warn")
            .otherwise("error"),
        )
        _write_batch_partition(graded, batch_id, output_path)

    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    writer = (
        newest_event(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(grade)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return _start(writer, spark, state_partitions)


def read_freshness_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "batch_id", "checked_at", "max_event_time", "lag_seconds", "status"
    )
