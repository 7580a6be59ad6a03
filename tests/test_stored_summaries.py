"""Summaries that are stored and renewed: hourly counts, trains per day, outcomes of the column checks."""

import datetime as dt
import os
import pathlib

import pytest

from compare import assert_same
from helpers import companies_df, movement, movements_df, ts
from trackside import jobs
from trackside.plans import refresh, stored_counts, train_sketches
from trackside.sources import tables

UTC = dt.timezone.utc
COMPANIES = [("01", "One"), ("01", "Uno"), ("02", None)]


def late(day, hour, status="LATE", toc="01"):
    return movement(actual_timestamp=ts(f"2024-01-{day} {hour}:30:00"), variation_status=status, toc_id=toc)


def files(path):
    return {str(f): f.stat().st_mtime_ns for f in pathlib.Path(path.removeprefix("file:")).rglob("*.parquet")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_of_a_stored_table_match_reference_sql(spark, data_dir, scratch, folder):
    folder = os.path.join(data_dir, folder)
    tables.write_partitioned(jobs.read_movements(spark, folder), f"{scratch}/table")
    stored_counts.renew_counts(spark, f"{scratch}/table", jobs.read_companies(spark, folder), f"{scratch}/counts")
    assert_same(stored_counts.read_counts(spark, f"{scratch}/counts"), folder, stored_counts.HOURLY_COUNTS_SQL)


def test_only_renewed_days_are_counted_again(spark, scratch):
    table, counts, companies = f"{scratch}/table", f"{scratch}/counts", companies_df(spark, COMPANIES)
    rows = [late(15, "08"), late(15, "08", ""), late(16, "09", "EARLY", "02"), late(17, "10", toc=None), late(17, "10", None, None)]
    tables.write_partitioned(movements_df(spark, rows), table)
    stored_counts.renew_counts(spark, table, companies, counts)
    before = files(counts)

    # Two days change; one of them is not renewed yet.
    tables.replace_day_partition(movements_df(spark, [late(16, "11"), late(16, "11")]), table, "2024-01-16")
    tables.replace_day_partition(movements_df(spark, [late(17, "23")]), table, "2024-01-17")
    gone = dt.date(2024, 1, 20)
    for _ in range(2):
        stored_counts.renew_counts(spark, table, companies, counts, [dt.date(2024, 1, 16), gone])
        got = {tuple(r) for r in stored_counts.read_counts(spark, counts).collect()}
        assert got == {
            (dt.date(2024, 1, 15), "08:00:00", "One", "LATE", 1), (dt.date(2024, 1, 15), "08:00:00", "Uno", "LATE", 1),
            (dt.date(2024, 1, 15), "08:00:00", "One", None, 1), (dt.date(2024, 1, 15), "08:00:00", "Uno", None, 1),
            (dt.date(2024, 1, 16), "11:00:00", "One", "LATE", 2), (dt.date(2024, 1, 16), "11:00:00", "Uno", "LATE", 2),
            (dt.date(2024, 1, 17), "10:00:00", None, "LATE", 1), (dt.date(2024, 1, 17), "10:00:00", None, None, 1),
        }
    after = files(counts)
    others = {f for f in before if "2024-01-16" not in f}
    assert others and {f: after.get(f) for f in others} == {f: before[f] for f in others}
    stored_counts.renew_counts(spark, table, companies, counts, [])
    assert files(counts) == after


def test_trains_of_any_period_from_sketches(spark, data_dir, scratch):
    fact = jobs.fct_movements(spark, os.path.join(data_dir, "sf0.1"))
    train_sketches.write_train_sketches(fact, scratch)
    seen = {}
    for r in fact.where("train_guid IS NOT NULL AND actual_timestamp_utc IS NOT NULL").selectExpr("company_name", "train_guid", "date(actual_timestamp_utc) AS day").distinct().collect():
        seen.setdefault(r.company_name, []).append((r.day, r.train_guid))
    october, november = (dt.date(2025, 10, 1), dt.date(2025, 10, 31)), (dt.date(2025, 11, 1), dt.date(2025, 11, 30))
    for first, second in [(october, november), (october, october), ((dt.date(2025, 10, 5), dt.date(2025, 11, 5)), (dt.date(2025, 11, 5), dt.date(2025, 11, 5)))]:
        want = {}
        for company, trains in seen.items():
            a, b = ({t for day, t in trains if low <= day <= high} for low, high in (first, second))
            if a | b:
                want[company] = (len(a), len(b), len(a | b), len(a & b))
        got = {r[0]: tuple(r)[1:] for r in train_sketches.trains_in_periods(spark, scratch, first, second).collect()}
        # Sketches are exact up to 16,384 trains.
        assert got == want


def test_each_build_keeps_its_own_outcome(spark, scratch):
    good = movement(actual_timestamp=ts("2024-01-15 08:00:00"), train_id="A", variation_status="LATE", toc_id="01")
    bad = movement(actual_timestamp=ts("2024-01-15 09:00:00"), train_id=None, variation_status="late", toc_id="01")
    history, first, second = f"{scratch}/history", dt.datetime(2024, 1, 16, tzinfo=UTC), dt.datetime(2024, 1, 16, 1, tzinfo=UTC)
    for name, rows in (("clean", [good]), ("faulty", [good, bad])):
        movements_df(spark, rows).write.parquet(f"{scratch}/{name}/movements.parquet")
        companies_df(spark, COMPANIES).write.parquet(f"{scratch}/{name}/operating_companies.parquet")

    def outcome():
        rows = refresh.read_check_history(spark, history).collect()
        assert len({(r.built_at, r.column_name, r.check_name) for r in rows}) == len(rows)
        return {at: (len(of), {r.build_ok for r in of}, sum(r.failures for r in of)) for at in {r.built_at for r in rows} for of in [[r for r in rows if r.built_at == at]]}

    at = [t.replace(tzinfo=None) for t in (first, second)]
    counts = refresh.record_build(spark, f"{scratch}/clean", f"{scratch}/catalog", history, first)
    assert {r.model: r.row_count for r in counts.collect()}["fct_movements"] == 2
    refresh.record_build(spark, f"{scratch}/faulty", f"{scratch}/catalog", history, second)
    assert outcome() == {at[0]: (24, {True}, 0), at[1]: (24, {False}, 2)}
    refresh.record_build(spark, f"{scratch}/faulty", f"{scratch}/catalog", history, first)
    refresh.record_build(spark, f"{scratch}/clean", f"{scratch}/catalog", history, second)
    assert outcome() == {at[0]: (24, {False}, 2), at[1]: (24, {True}, 0)}
