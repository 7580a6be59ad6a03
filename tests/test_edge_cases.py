"""Hand-built movements that exercise fan-out, unknown companies, ties, NULLs and day edges."""

import datetime as dt

import pytest

from helpers import companies_df, movement, movements_df, ts
from trackside.functions.timeparts import utc_date, utc_hour_bucket, utc_time_of_day
from trackside.plans import models, reports

LOOKUP = [("06", "Alpha"), ("20", "Beta"), ("88", "Gamma"), ("88", "Delta"), ("45", "Unused")]

ROWS = [
    movement(train_id="T1", toc_id="06", actual_timestamp=ts("2023-05-01 08:00:00"), variation_status="LATE"),
    movement(train_id="T1", toc_id="06", actual_timestamp=ts("2023-05-01 08:59:59.999999"), variation_status="LATE"),
    movement(train_id="T1", toc_id="06", actual_timestamp=ts("2023-05-01 23:59:59.999999"), variation_status="LATE"),
    movement(train_id="T2", toc_id="88", actual_timestamp=ts("2023-05-01 09:10:00"), variation_status="LATE"),
    movement(train_id="T2", toc_id="88", actual_timestamp=ts("2023-05-01 09:20:00"), variation_status="LATE"),
    movement(train_id="T3", toc_id="20", actual_timestamp=ts("2023-05-02 00:00:00"), variation_status="LATE"),
    movement(train_id="T3", toc_id="20", actual_timestamp=ts("2023-05-02 07:00:00"), variation_status="LATE"),
    movement(train_id="T4", toc_id="99", actual_timestamp=ts("2023-05-02 10:00:00"), variation_status="ON TIME"),
    movement(train_id="T4", toc_id="99", actual_timestamp=ts("2023-05-02 10:30:00"), variation_status="ON TIME"),
    movement(train_id="T5", toc_id="88", actual_timestamp=ts("2023-05-02 11:00:00"), variation_status="ON TIME"),
    movement(train_id="T6", toc_id="99", actual_timestamp=ts("2023-05-02 12:00:00"), variation_status="OFF ROUTE"),
    movement(train_id="T7", toc_id="88", actual_timestamp=ts("2023-05-02 13:00:00"), variation_status="OFF ROUTE"),
    movement(train_id="T1", toc_id="20", actual_timestamp=ts("2023-05-03 06:00:00"), variation_status="EARLY"),
    movement(train_id="T8", toc_id="06", actual_timestamp=ts("2023-05-03 07:00:00"), variation_status=None),
]


@pytest.fixture()
def fact(spark):
    return models.build_fact(movements_df(spark, ROWS), companies_df(spark, LOOKUP))


def test_fact_fans_out_repeated_ids(fact):
    assert fact.count() == 18


def test_top_reports(fact):
    assert [tuple(r) for r in reports.most_late_company(fact).collect()] == [("Alpha", 3)]
    assert [tuple(r) for r in reports.most_on_time_company(fact).collect()] == [(None, 2)]
    assert [tuple(r) for r in reports.most_off_route_train(fact).collect()] == [("T7", 2)]


def test_peak_hour_counts_fan_out_and_takes_earliest_tied_hour(fact):
    rows = sorted(tuple(r) for r in reports.peak_late_hour_per_day(fact).collect())
    assert rows == [
        (dt.date(2023, 5, 1), "09:00:00", "LATE", 4),
        (dt.date(2023, 5, 2), "00:00:00", "LATE", 1),
    ]


def test_never_late_keeps_null_groups_and_each_company(fact):
    rows = sorted(reports.never_late_or_off_route(fact).collect(), key=lambda r: (r[0], r[1] or ""))
    assert [tuple(r) for r in rows] == [
        ("T1", "Beta"),
        ("T4", None),
        ("T5", "Delta"),
        ("T5", "Gamma"),
        ("T8", "Alpha"),
    ]


def test_array_form_agrees_with_count_form(fact):
    via_lists = {(r[0], r[1]) for r in reports.clean_status_lists(fact).collect()}
    via_counts = {(r[0], r[1]) for r in reports.never_late_or_off_route(fact).collect()}
    assert via_lists == via_counts
    lists = {(r[0], r[1]): r[2] for r in reports.status_lists(fact).collect()}
    assert lists[("T8", "Alpha")] == []
    assert lists[("T1", "Alpha")] == ["LATE", "LATE", "LATE"]


def test_reports_are_empty_without_movements(spark):
    fact = models.build_fact(movements_df(spark, []), companies_df(spark, LOOKUP))
    for report in (
        reports.most_late_company,
        reports.most_on_time_company,
        reports.most_off_route_train,
        reports.peak_late_hour_per_day,
        reports.never_late_or_off_route,
    ):
        assert report(fact).count() == 0


def test_calendar_parts_ignore_session_zone(spark):
    df = movements_df(spark, [movement(actual_timestamp=ts("2023-06-01 23:30:00.000042"))])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = df.select(
            utc_date("actual_timestamp"), utc_hour_bucket("actual_timestamp"), utc_time_of_day("actual_timestamp")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(row) == (dt.date(2023, 6, 1), "23:00:00", "23:30:00.000042")


def test_correction_summary_matches_originals(spark):
    from trackside.plans import quality

    planned = ts("2023-05-01 08:00:00")
    rows = [
        movement(train_id="C1", loc_stanox="00001", planned_timestamp=planned,
                 actual_timestamp=ts("2023-05-01 08:01:00"), correction_ind=False),
        movement(train_id="C1", loc_stanox="00001", planned_timestamp=planned,
                 actual_timestamp=ts("2023-05-01 08:03:00"), correction_ind=True),
        # A correction with no original report.
        movement(train_id="C2", loc_stanox="00002", planned_timestamp=planned,
                 actual_timestamp=ts("2023-05-01 07:58:00"), correction_ind=True),
        # No planned time: it can't be matched, but counts.
        movement(train_id="C3", loc_stanox="00003", actual_timestamp=ts("2023-05-01 09:00:00"), correction_ind=True),
    ]
    got = [tuple(r) for r in quality.correction_summary(movements_df(spark, rows)).collect()]
    assert got == [(dt.date(2023, 5, 1), 3, 1, 120.0, 120.0)]
