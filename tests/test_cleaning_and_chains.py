"""Mended movements and chains of late reports, by hand and against reference SQL. All rows are made up for the tests."""

import os

import pytest

from compare import assert_same
from helpers import movement, movements_df, ts
from trackside import jobs
from trackside.plans import cleaning, delay_chains, models, quality


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_match_reference_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    assert_same(jobs.clean_movements(spark, tables), tables, cleaning.CLEAN_MOVEMENTS_SQL)
    assert_same(jobs.delay_chains(spark, tables), tables, delay_chains.DELAY_CHAINS_SQL)


def test_values_are_mended_where_their_meaning_is_sure(spark, scratch):
    at = ts("2024-01-15 10:00:00")

    def row(train, **values):
        return movement(**{"train_id": train, "actual_timestamp": at, "variation_status": "LATE", "toc_id": "06", **values})

    rows = [
        row("A", event_type=" arrival\t", event_source="manual\r\n", variation_status="Off Route", offroute_ind=None),
        row("A", toc_id=None),
        row("B", toc_id=None), row("B", toc_id="07"), row("B", toc_id="08"),
        # A dotless i is no I, and a blank inside a word is no white space around it.
        row("C", event_type="arrıval"), row("D", variation_status="ONTIME", offroute_ind=None),
        row(None, toc_id=None), row("E", actual_timestamp=None, toc_id=None),
    ]
    cleaning.store_cleaned(movements_df(spark, rows), scratch)
    got = cleaning.read_cleaned(spark, scratch)
    assert {(r.train_id, r.toc_id, r.event_type, r.event_source, r.variation_status, r.offroute_ind, r.fault) for r in got.collect()} == {
        ("A", "06", "ARRIVAL", "MANUAL", "OFF ROUTE", True, None), ("A", "06", "ARRIVAL", "AUTOMATIC", "LATE", False, None),
        ("B", None, "ARRIVAL", "AUTOMATIC", "LATE", False, "toc_id"), ("B", "07", "ARRIVAL", "AUTOMATIC", "LATE", False, None),
        ("B", "08", "ARRIVAL", "AUTOMATIC", "LATE", False, None), ("C", "06", "arrıval", "AUTOMATIC", "LATE", False, "event_type"),
        ("D", "06", "ARRIVAL", "AUTOMATIC", "ONTIME", None, "offroute_ind"), (None, None, "ARRIVAL", "AUTOMATIC", "LATE", False, "train_id"),
        ("E", None, "ARRIVAL", "AUTOMATIC", "LATE", False, "actual_timestamp"),
    }
    usable = cleaning.read_cleaned(spark, scratch, usable=True)
    assert usable.count() == 4 and cleaning.read_cleaned(spark, scratch, usable=False).count() == 5
    assert quality.quality_report(models.stage_movements(usable.drop("fault"))).where("status != 'pass'").isEmpty()
    again = cleaning.clean_movements(got.drop("fault"))
    assert again.exceptAll(got).isEmpty() and got.exceptAll(again).isEmpty()


def test_chains_follow_the_train_first_and_then_the_place(spark):
    def late(train, at, place, status="LATE"):
        return movement(train_id=train, actual_timestamp=ts(f"2024-01-15 {at}"), loc_stanox=place, variation_status=status)

    rows = [
        late("A", "08:59:00", "1"), late("A", "09:59:00", "2"), late("A", "09:59:00", "2"),
        # Behind A at the same place, and then on its own way.
        late("B", "10:14:00", "2"), late("B", "11:00:00", "3"),
        # A second too late for either rule.
        late("C", "11:15:01", "3"), late("A", "10:59:01", "9"),
        late("D", "11:15:02", "3", "EARLY"), late(None, "11:15:02", "3"), late("D", "11:15:02", None),
    ]
    # One long chain along the clock, over many hours.
    rows += [late("L", f"{hour:02}:{minute:02}:00", f"x{hour}") for hour in range(24) for minute in (0, 30)]
    got = {(r.train_id, r.loc_stanox, r.started_at.strftime("%H:%M:%S"), r.late_reports, r.trains) for r in delay_chains.delay_chains(movements_df(spark, rows)).collect()}
    assert got == {("A", "1", "08:59:00", 4, 2), ("C", "3", "11:15:01", 1, 1), ("A", "9", "10:59:01", 1, 1), ("L", "x0", "00:00:00", 48, 1)}
    assert delay_chains.delay_chains(movements_df(spark, [])).isEmpty()
