"""Runnable jobs: each reads the tables of one folder and returns its result.

A folder holds ``movements.parquet`` and ``operating_companies.parquet``
(and ``landing_records.parquet`` for the landing jobs). Every job here is a
function ``(spark, tables_dir) -> DataFrame`` that composes the library's
DataFrame functions; only small summaries (a day plan, a check result) are
brought to the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators import aggregates, filters
from trackside.plans import cleaning, columns, dashboard, ingest, models, quality, refresh, reports, runs, train_sketches
from trackside.plans import delay_chains as chains
from trackside.session import configure, new_work_dir
from trackside.sources import catalog, landing, landing_faults, tables
from trackside.sources.tables import read_stored
from trackside.sources.tables import write_partitioned as store_partitioned


def read_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's movements, on a session set to the library's settings (UTC and the rest).

    Jobs are entry points, so they pin the session zone: calendar parts never
    depend on it, but timestamps are shown and exchanged in UTC.
    """
    configure(spark)
    return tables.read_movements(spark, tables_dir)


def read_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.read_companies(spark, tables_dir)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.build_fact(read_movements(spark, tables_dir), read_companies(spark, tables_dir))


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stage_movements(read_movements(spark, tables_dir))


# Models -----------------------------------------------------------------


def stg_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir)


def stg_operating_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stage_companies(read_companies(spark, tables_dir))


def join_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.join_companies(
        _staged(spark, tables_dir), models.stage_companies(read_companies(spark, tables_dir))
    )


def fct_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(spark, tables_dir)


# Headline reports -------------------------------------------------------


def most_late_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_late_company(_fact(spark, tables_dir))


def most_on_time_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_on_time_company(_fact(spark, tables_dir))


def most_off_route_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_off_route_train(_fact(spark, tables_dir))


def peak_late_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_late_hour_per_day(_fact(spark, tables_dir))


def never_late_or_off_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.never_late_or_off_route(_fact(spark, tables_dir))


# Filters, aggregates and ranking over the fact --------------------------


def filter_recent_days(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, days: int = 3
) -> DataFrame:
    return filters.filter_recent_days(_fact(spark, tables_dir), as_of, days)


def filter_day(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Fact rows of one UTC day (default: the latest day of the source)."""
    if day is None:
        day = _day_or_latest(read_movements(spark, tables_dir), None)
    return filters.filter_day(_fact(spark, tables_dir), day)


def filter_status(spark: SparkSession, tables_dir: str, status: str = "LATE") -> DataFrame:
    return filters.filter_status(_fact(spark, tables_dir), status)


def filter_status_in(
    spark: SparkSession, tables_dir: str, statuses: tuple[str, ...] = ("LATE", "OFF ROUTE")
) -> DataFrame:
    return filters.filter_status_in(_fact(spark, tables_dir), statuses)


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.count_by_key(_fact(spark, tables_dir))


def count_by_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.count_by_date_hour(_fact(spark, tables_dir))


def collect_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_lists(_fact(spark, tables_dir))


def not_exists_in_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clean_status_lists(_fact(spark, tables_dir))


def unnest_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unnest_status_lists(_fact(spark, tables_dir))


def status_run_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_run_lengths(_fact(spark, tables_dir))


def rank_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rank_hours(_fact(spark, tables_dir))


def top_k(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return reports.top_late_companies(_fact(spark, tables_dir), k)


def top_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_hour_per_date_status(_fact(spark, tables_dir))


def sort_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sorted_late_hour_counts(_fact(spark, tables_dir))


def trains_with_late_or_off_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trains_with_late_or_off_route(_fact(spark, tables_dir))


# Calendar columns -------------------------------------------------------


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.event_date(read_movements(spark, tables_dir))


def time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.time_of_day(read_movements(spark, tables_dir))


def hour_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.hour_bucket(read_movements(spark, tables_dir))


def format_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.format_day(read_movements(spark, tables_dir))


def partition_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.partition_label(read_movements(spark, tables_dir))


# Quality ----------------------------------------------------------------


def _as_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return models.stage_available(tables.read_movements_as_stored(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_as_stored(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_as_stored(spark, tables_dir))


def check_column_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_column_exists(_as_stored(spark, tables_dir))


def check_column_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_column_type(_as_stored(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(_as_stored(spark, tables_dir))


def source_freshness(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    return quality.source_freshness(read_movements(spark, tables_dir), as_of)


def accepted_values_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.accepted_values_offenders(_staged(spark, tables_dir))


def check_lookup_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_lookup_unique(read_companies(spark, tables_dir))


def unmatched_company_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_company_ids(read_movements(spark, tables_dir), read_companies(spark, tables_dir))


def failed_landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of ``landing_records`` that keep their day from loading, with the reason."""
    configure(spark)
    return landing_faults.faulty_records(tables.read_parquet_table(spark, tables_dir, "landing_records"))


def restore_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the movements table anew from all ``landing_records``; the records held back are stored beside it."""
    configure(spark)
    work = new_work_dir(spark, "restored")
    records = tables.read_parquet_table(spark, tables_dir, "landing_records")
    landing_faults.restore_table(records, f"{work}/movements", f"{work}/held-back")
    return read_stored(spark, f"{work}/movements")


def clean_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the mended movements, the rows that can't be mended apart, and return all of them."""
    folder = new_work_dir(spark, "clean-movements")
    cleaning.store_cleaned(read_movements(spark, tables_dir), folder)
    return cleaning.read_cleaned(spark, folder)


def duplicate_movement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_movement_rows(read_movements(spark, tables_dir))


def correction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.correction_summary(read_movements(spark, tables_dir))


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.apply_corrections(read_movements(spark, tables_dir))


# Dashboard and trend reports --------------------------------------------


def _late_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.join_companies_keep(
        read_movements(spark, tables_dir), read_companies(spark, tables_dir), ["timetable_variation"]
    )


def status_counts_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.status_counts_by_company(_fact(spark, tables_dir))


def daily_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.daily_status_counts(read_movements(spark, tables_dir))


def company_daily_late_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.company_daily_late_counts(_fact(spark, tables_dir))


def most_late_company_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.most_late_company_per_day(_fact(spark, tables_dir))


def on_time_share_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.on_time_share_by_company(_fact(spark, tables_dir))


def train_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.train_status_summary(read_movements(spark, tables_dir))


def late_counts_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.late_counts_by_location(read_movements(spark, tables_dir))


def late_minutes_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.late_minutes_by_company(_late_joined(spark, tables_dir))


def late_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.late_hour_of_day_profile(_fact(spark, tables_dir))


def approx_distinct_trains_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.approx_distinct_trains_by_company(_fact(spark, tables_dir))


def approx_late_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.approx_late_minutes_quantiles(_late_joined(spark, tables_dir))


def punctuality_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.punctuality_cube(_fact(spark, tables_dir))


def unusual_late_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.unusual_late_days(read_movements(spark, tables_dir))


def trains_in_any_period(
    spark: SparkSession,
    tables_dir: str,
    first: tuple[dt.date, dt.date] = (dt.date(2025, 10, 1), dt.date(2025, 10, 31)),
    second: tuple[dt.date, dt.date] = (dt.date(2025, 11, 1), dt.date(2025, 11, 30)),
) -> DataFrame:
    """Store a summary of each company's trains per day, and answer two periods from the summaries."""
    summaries = new_work_dir(spark, "train-sketches")
    train_sketches.write_train_sketches(_fact(spark, tables_dir), summaries)
    return train_sketches.trains_in_periods(spark, summaries, first, second)


# Ingestion ----------------------------------------------------------------
#
# Jobs that write take a fresh folder below spark.checkpoint.dir, the folder
# every executor can reach. Without an explicit day they work on the most
# recent UTC day of the source; without a range, on every day it spans.


def source_day_span(movements: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last UTC day with a timestamped row.

    A plain MIN/MAX of one column: the scan reads that column only and each
    task sends one partial row.
    """
    row = movements.agg(F.min("actual_timestamp").alias("first"), F.max("actual_timestamp").alias("last")).first()

    def day(value):
        if value is None:
            return None
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).date()

    return day(row["first"]), day(row["last"])


def _day_or_latest(movements: DataFrame, day: dt.date | str | None) -> dt.date | str:
    if day is not None:
        return day
    latest = source_day_span(movements)[1]
    if latest is None:
        raise ValueError("the source has no timestamped rows; pass a day")
    return latest


def extract_day(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    movements = read_movements(spark, tables_dir)
    return ingest.extract_day(movements, _day_or_latest(movements, day))


def export_csv(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Write one day's rows as landing CSV and return what reads back from it."""
    movements = read_movements(spark, tables_dir)
    folder = new_work_dir(spark, "export")
    landing.write_csv(ingest.extract_day(movements, _day_or_latest(movements, day)), folder)
    return landing.read_csv_export(spark, folder)


def land_day(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Land one day under a landing root; report the data records of every day folder there."""
    movements = read_movements(spark, tables_dir)
    root = new_work_dir(spark, "landing")
    day = _day_or_latest(movements, day)
    landing.land_day(ingest.extract_day(movements, day), root, day)
    return landing.landed_day_counts(spark, root)


def skip_empty_day(
    spark: SparkSession, tables_dir: str, first: dt.date | str | None = None, last: dt.date | str | None = None
) -> DataFrame:
    movements = read_movements(spark, tables_dir)
    if first is None or last is None:
        span = source_day_span(movements)
        first, last = first or span[0], last or span[1]
    return ingest.skip_empty_days(spark, movements, first, last)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the movements day-partitioned and return the stored table."""
    table = new_work_dir(spark, "movements-table")
    store_partitioned(read_movements(spark, tables_dir), table)
    return read_stored(spark, table)


def ingest_day(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    movements = read_movements(spark, tables_dir)
    work = new_work_dir(spark, "ingest")
    return ingest.ingest_day(
        spark, movements, f"{work}/landing", f"{work}/movements", _day_or_latest(movements, day)
    )


def backfill_days(
    spark: SparkSession, tables_dir: str, first: dt.date | str | None = None, last: dt.date | str | None = None
) -> DataFrame:
    movements = read_movements(spark, tables_dir)
    if first is None or last is None:
        span = source_day_span(movements)
        first, last = first or span[0], last or span[1]
    work = new_work_dir(spark, "backfill")
    return ingest.backfill_days(spark, movements, f"{work}/landing", f"{work}/movements", first, last)


def export_day_direct(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    movements = read_movements(spark, tables_dir)
    root = new_work_dir(spark, "export-direct")
    return ingest.export_day_direct(spark, movements, root, _day_or_latest(movements, day))


# Publishing and the model build ----------------------------------------------


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the seed table and the nine model views over the folder's tables."""
    return catalog.publish_views(
        spark,
        f"{tables_dir.rstrip('/')}/movements.parquet",
        f"{tables_dir.rstrip('/')}/operating_companies.parquet",
        new_work_dir(spark, "catalog"),
    )


def refresh_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and count the nine models, then run the 24 column checks on the same movements.

    The checks' report is stored beside the catalog, in the folder that the log names.
    """
    work = new_work_dir(spark, "catalog")
    configure(spark)
    counts, report = refresh.refresh_models(spark, tables_dir, work)
    report.write.parquet(f"{work}/column-checks")
    failing = spark.read.parquet(f"{work}/column-checks").where(F.col("status") != "pass").count()
    refresh.log.warning("%d of 24 column checks failed; see %s/column-checks", failing, work)
    return counts


# Late-risk model ----------------------------------------------------------


def late_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the first 80% of history, score every movement with a late probability."""
    from trackside.plans import risk

    # An id that is listed twice counts with the first of its names, so each movement is scored once.
    companies = read_companies(spark, tables_dir).groupBy("toc_id").agg(F.min("company_name").alias("company_name"))
    joined = models.join_companies_keep(read_movements(spark, tables_dir), companies, ["loc_stanox", "event_type"])
    features = risk.risk_features(joined)
    model = risk.fit_risk_model(features, new_work_dir(spark, "late-risk-model"))
    return model.score(features)


# Train runs ------------------------------------------------------------------


def train_run_delay_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.train_run_delay_growth(read_movements(spark, tables_dir))


def delay_growth_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.delay_growth_by_section(apply_corrections(spark, tables_dir))


def busiest_moment_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.busiest_moment_per_day(quality.apply_corrections(read_movements(spark, tables_dir), keep_repeats=True))


def forecast_arrival_delay(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2025, 11, 16)) -> DataFrame:
    return runs.forecast_arrival_delay(read_movements(spark, tables_dir), since)


def location_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.location_peak_hours(read_movements(spark, tables_dir))


def delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chains.delay_chains(quality.apply_corrections(read_movements(spark, tables_dir), keep_repeats=True))
