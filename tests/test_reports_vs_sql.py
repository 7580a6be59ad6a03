"""Every report, model and check against its reference SQL run by DuckDB."""

import os

import pytest

from compare import assert_same
from trackside import jobs
from trackside.plans import columns, dashboard, models, quality, reports, runs

CASES = [
    ("stg_movements", jobs.stg_movements, models.STG_MOVEMENTS_SQL, False),
    ("stg_operating_companies", jobs.stg_operating_companies, models.STG_OPERATING_COMPANIES_SQL, False),
    ("join_companies", jobs.join_companies, models.JOIN_COMPANIES_SQL, False),
    ("fct_movements", jobs.fct_movements, models.FCT_MOVEMENTS_SQL, False),
    ("most_late_company", jobs.most_late_company, reports.MOST_LATE_COMPANY_SQL, False),
    ("most_on_time_company", jobs.most_on_time_company, reports.MOST_ON_TIME_COMPANY_SQL, False),
    ("most_off_route_train", jobs.most_off_route_train, reports.MOST_OFF_ROUTE_TRAIN_SQL, False),
    ("peak_late_hour_per_day", jobs.peak_late_hour_per_day, reports.PEAK_LATE_HOUR_PER_DAY_SQL, False),
    ("never_late_or_off_route", jobs.never_late_or_off_route, reports.NEVER_LATE_OR_OFF_ROUTE_SQL, False),
    ("count_by_key", jobs.count_by_key, reports.COUNT_BY_KEY_SQL, False),
    ("count_by_date_hour", jobs.count_by_date_hour, reports.COUNT_BY_DATE_HOUR_SQL, False),
    ("collect_statuses", jobs.collect_statuses, reports.STATUS_LISTS_SQL, False),
    ("not_exists_in_array", jobs.not_exists_in_array, reports.CLEAN_STATUS_LISTS_SQL, False),
    ("unnest_statuses", jobs.unnest_statuses, reports.UNNEST_STATUS_LISTS_SQL, False),
    ("rank_hours", jobs.rank_hours, reports.RANK_HOURS_SQL, False),
    ("top_k", jobs.top_k, reports.TOP_LATE_COMPANY_SQL, False),
    ("top_per_group", jobs.top_per_group, reports.TOP_HOUR_PER_DATE_STATUS_SQL, False),
    ("sort_by_count", jobs.sort_by_count, reports.SORTED_LATE_HOUR_COUNTS_SQL, True),
    ("trains_with_late_or_off_route", jobs.trains_with_late_or_off_route,
     reports.TRAINS_WITH_LATE_OR_OFF_ROUTE_SQL, False),
    ("filter_status", jobs.filter_status, reports.fact_filter_sql("variation_status = 'LATE'"), False),
    ("filter_status_in", jobs.filter_status_in,
     reports.fact_filter_sql("variation_status IN ('LATE', 'OFF ROUTE')"), False),
    ("filter_day_latest", jobs.filter_day, reports.LATEST_DAY_FACT_SQL, False),
    ("filter_day", lambda spark, tables: jobs.filter_day(spark, tables, "2025-10-15"),
     reports.fact_filter_sql("actual_timestamp_utc >= TIMESTAMPTZ '2025-10-15 00:00:00+00' "
                             "AND actual_timestamp_utc < TIMESTAMPTZ '2025-10-16 00:00:00+00'"), False),
    ("event_date", jobs.event_date, columns.EVENT_DATE_SQL, False),
    ("time_of_day", jobs.time_of_day, columns.TIME_OF_DAY_SQL, False),
    ("hour_bucket", jobs.hour_bucket, columns.HOUR_BUCKET_SQL, False),
    ("format_day", jobs.format_day, columns.FORMAT_DAY_SQL, False),
    ("partition_label", jobs.partition_label, columns.PARTITION_LABEL_SQL, False),
    ("check_not_null", jobs.check_not_null, quality.CHECK_NOT_NULL_SQL, False),
    ("check_accepted_values", jobs.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL, False),
    ("check_column_exists", jobs.check_column_exists, quality.CHECK_COLUMN_EXISTS_SQL, False),
    ("check_column_type", jobs.check_column_type, quality.CHECK_COLUMN_TYPE_SQL, False),
    ("quality_report", jobs.quality_report, quality.QUALITY_REPORT_SQL, False),
    ("accepted_values_offenders", jobs.accepted_values_offenders, quality.ACCEPTED_VALUES_OFFENDERS_SQL, False),
    ("check_lookup_unique", jobs.check_lookup_unique, quality.CHECK_LOOKUP_UNIQUE_SQL, False),
    ("unmatched_company_ids", jobs.unmatched_company_ids, quality.UNMATCHED_COMPANY_IDS_SQL, False),
    ("duplicate_movement_rows", jobs.duplicate_movement_rows, quality.DUPLICATE_MOVEMENT_ROWS_SQL, False),
    ("correction_summary", jobs.correction_summary, quality.CORRECTION_SUMMARY_SQL, False),
    ("status_counts_by_company", jobs.status_counts_by_company, dashboard.STATUS_COUNTS_BY_COMPANY_SQL, False),
    ("daily_status_counts", jobs.daily_status_counts, dashboard.DAILY_STATUS_COUNTS_SQL, False),
    ("company_daily_late_counts", jobs.company_daily_late_counts, dashboard.COMPANY_DAILY_LATE_COUNTS_SQL, False),
    ("most_late_company_per_day", jobs.most_late_company_per_day, dashboard.MOST_LATE_COMPANY_PER_DAY_SQL, False),
    ("on_time_share_by_company", jobs.on_time_share_by_company, dashboard.ON_TIME_SHARE_BY_COMPANY_SQL, False),
    ("train_status_summary", jobs.train_status_summary, dashboard.TRAIN_STATUS_SUMMARY_SQL, False),
    ("late_counts_by_location", jobs.late_counts_by_location, dashboard.LATE_COUNTS_BY_LOCATION_SQL, True),
    ("late_minutes_by_company", jobs.late_minutes_by_company, dashboard.LATE_MINUTES_BY_COMPANY_SQL, False),
    ("punctuality_cube", jobs.punctuality_cube, dashboard.PUNCTUALITY_CUBE_SQL, False),
    ("unusual_late_days", jobs.unusual_late_days, dashboard.UNUSUAL_LATE_DAYS_SQL, False),
    ("delay_growth_by_section", jobs.delay_growth_by_section, runs.DELAY_GROWTH_BY_SECTION_SQL, False),
    ("busiest_moment_per_day", jobs.busiest_moment_per_day, runs.BUSIEST_MOMENT_PER_DAY_SQL, False),
    ("late_hour_of_day_profile", jobs.late_hour_of_day_profile, dashboard.LATE_HOUR_OF_DAY_PROFILE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql, ordered):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), tables, sql, ordered)
