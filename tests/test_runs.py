"""Train runs and location peak hours, by hand and against reference SQL."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from helpers import movement, movements_df, ts
from trackside import jobs
from trackside.plans import runs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_match_reference_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    assert_same(jobs.train_run_delay_growth(spark, tables), tables, runs.TRAIN_RUN_DELAY_GROWTH_SQL)
    assert_same(jobs.location_peak_hours(spark, tables), tables, runs.LOCATION_PEAK_HOURS_SQL)


def test_runs_cross_midnight_and_split_on_gaps(spark):
    rows = [
        movement(train_id="R1", actual_timestamp=ts("2024-01-15 23:00:00"), variation_status="EARLY", timetable_variation=1),
        movement(train_id="R1", actual_timestamp=ts("2024-01-16 00:30:00"), variation_status="LATE", timetable_variation=4),
        movement(train_id="R1", actual_timestamp=ts("2024-01-16 01:00:00"), variation_status="LATE", timetable_variation=7),
        # Just over six hours after the last report: a new run of the same id.
        movement(train_id="R1", actual_timestamp=ts("2024-01-16 07:00:01"), variation_status="ON TIME", timetable_variation=0),
        # Off route, the delay is unknown.
        movement(train_id="R1", actual_timestamp=ts("2024-01-16 08:00:00"), variation_status="OFF ROUTE", timetable_variation=0),
        movement(train_id=None, actual_timestamp=ts("2024-01-16 07:00:00"), variation_status="LATE", timetable_variation=9),
    ]
    got = sorted(tuple(r) for r in runs.train_run_delay_growth(movements_df(spark, rows)).collect())
    assert got == [
        ("R1", dt.datetime(2024, 1, 15, 23, 0), dt.datetime(2024, 1, 16, 1, 0), 3, -1, 7, 8, 7),
        ("R1", dt.datetime(2024, 1, 16, 7, 0, 1), dt.datetime(2024, 1, 16, 8, 0), 2, 0, None, None, 0),
    ]


def report(train, at, event, at_location, to=None, delay=None):
    status = None if delay is None else "LATE" if delay > 0 else "EARLY" if delay < 0 else "ON TIME"
    return movement(
        train_id=train, actual_timestamp=ts(f"2024-01-15 {at}"), event_type=event, loc_stanox=at_location, next_report_stanox=to,
        variation_status=status, timetable_variation=abs(delay or 0),
    )


def test_sections_take_the_next_arrival_of_the_same_train(spark):
    rows = [
        report("A", "05:59:00", "DEPARTURE", "1", "2", 1),
        report("A", "06:20:00", "ARRIVAL", "2", delay=4),
        # At the same time the least late arrival counts, and a known delay before an unknown one.
        report("A", "06:20:00", "ARRIVAL", "2", delay=3),
        report("A", "06:20:00", "ARRIVAL", "2"),
        report("A", "07:00:00", "ARRIVAL", "2", delay=-9),
        # An arrival at the instant of departure counts, one of another train or before it doesn't.
        report("B", "08:00:00", "DEPARTURE", "1", "2", 5),
        report("B", "08:00:00", "ARRIVAL", "2", delay=2),
        report("C", "09:00:00", "DEPARTURE", "1", "2", 0),
        report("C", "08:59:00", "ARRIVAL", "2", delay=0),
        # Six hours later is in time, a second more isn't.
        report("D", "10:00:00", "DEPARTURE", "3", "4"),
        report("D", "16:00:00", "ARRIVAL", "4", delay=1),
        report("E", "10:00:00", "DEPARTURE", "5", "6", 0),
        report("E", "16:00:01", "ARRIVAL", "6", delay=1),
    ]
    got = {tuple(r) for r in runs.delay_growth_by_section(movements_df(spark, rows)).collect()}
    assert got == {("1", "2", 3, 2, 2, -1, -0.5), ("3", "4", 1, 1, 0, None, None), ("5", "6", 1, 0, 0, None, None)}


def test_a_run_counts_as_under_way_at_both_its_ends(spark):
    rows = [report(t, at, "ARRIVAL", "1") for t, at in [("A", "08:00:00"), ("A", "09:00:00"), ("B", "09:00:00"), ("B", "10:00:00"), ("C", "23:30:00")]]
    rows.append(movement(train_id="C", actual_timestamp=ts("2024-01-16 00:10:00")))
    got = sorted(tuple(r) for r in runs.busiest_moment_per_day(movements_df(spark, rows)).collect())
    assert got == [
        (dt.date(2024, 1, 15), 2, dt.datetime(2024, 1, 15, 9, 0)),
        (dt.date(2024, 1, 16), 1, dt.datetime(2024, 1, 16, 0, 0)),
    ]


def test_forecast_beats_an_unchanged_delay_and_ignores_later_reports(spark, data_dir):
    movements = jobs.read_movements(spark, os.path.join(data_dir, "sf0.1"))
    since = dt.date(2025, 11, 16)
    got = runs.forecast_arrival_delay(movements, since).toPandas()
    assert got.predicted_delay.notna().all() and len(got) > 1000
    known = got.dropna(subset=["last_delay"])
    assert (known.predicted_delay - known.last_delay).abs().mean() < 0.9 * (known.first_delay - known.last_delay).abs().mean()
    # Every report after a run's first one says something else: only what is learned from may not change.
    first = runs.train_runs(movements).select("train_id", F.col("run_start").alias("actual_timestamp"), F.lit(True).alias("first"))
    marked = movements.join(first, ["train_id", "actual_timestamp"], "left")
    later = F.col("first").isNull() & (F.col("actual_timestamp") >= F.lit(ts("2025-11-16 00:00:00")))
    changed = marked.withColumn("timetable_variation", F.when(later, 99).otherwise(F.col("timetable_variation")))
    again = runs.forecast_arrival_delay(changed, since).toPandas()
    keys = ["train_id", "run_start"]
    assert got.set_index(keys).predicted_delay.sort_index().equals(again.set_index(keys).predicted_delay.sort_index())


def test_forecast_without_history_keeps_the_first_delay(spark):
    rows = [report("A", "08:00:00", "DEPARTURE", "1", "2", 7), report("A", "09:00:00", "ARRIVAL", "2", delay=9)]
    got = runs.forecast_arrival_delay(movements_df(spark, rows), dt.date(2024, 1, 15)).collect()
    assert [(r.first_delay, r.last_delay, r.predicted_delay) for r in got] == [(7, 9, 7.0)]
