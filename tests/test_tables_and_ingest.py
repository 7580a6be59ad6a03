"""Day-partitioned table, idempotent day loads, the daily ingest and backfills."""

import contextlib
import datetime as dt
import io
import os

import pytest

from helpers import movement, movements_df, ts
from trackside.plans import ingest
from trackside.sources import tables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def source(spark):
    return movements_df(spark, [
        movement(train_id="A1", actual_timestamp=ts("2024-01-14 23:59:59.999999"), platform=" 1"),
        movement(train_id="A2", actual_timestamp=ts("2024-01-15 00:00:00")),
        movement(train_id="A2", actual_timestamp=ts("2024-01-15 00:00:00")),
        movement(train_id="A3", actual_timestamp=ts("2024-01-15 13:45:00.5"), train_file_address='x,"y"\nz'),
        movement(train_id="A4", actual_timestamp=ts("2024-01-17 08:00:00")),
        movement(train_id="A5", actual_timestamp=None),
    ])


def test_write_partitioned_keeps_every_row(spark, source, scratch):
    tables.write_partitioned(source, f"{scratch}/t")
    stored = tables.read_stored(spark, f"{scratch}/t")
    assert stored.count() == 6
    by_day = {r[0]: r[1] for r in stored.groupBy("actual_date").count().collect()}
    assert by_day == {dt.date(2024, 1, 14): 1, dt.date(2024, 1, 15): 3, dt.date(2024, 1, 17): 1, None: 1}
    plan = tables.scan_source(spark, f"{scratch}/t", "2024-01-15", "2024-01-15")
    assert plan.count() == 3
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.explain("formatted")
    assert "PartitionFilters: [isnotnull(actual_date" in out.getvalue()


def test_replace_day_partition_guard_and_idempotence(spark, source, scratch):
    table = f"{scratch}/t"
    tables.write_partitioned(source, table)
    before = rows_of(tables.read_stored(spark, table))
    stray = movements_df(spark, [movement(actual_timestamp=ts("2024-01-16 00:00:00"))])
    with pytest.raises(Exception):
        tables.replace_day_partition(stray, table, "2024-01-15")
    assert rows_of(tables.read_stored(spark, table)) == before
    assert tables.replace_day_partition(source.limit(0), table, "2024-01-15") is False
    assert rows_of(tables.read_stored(spark, table)) == before
    new = movements_df(spark, [movement(train_id="N1", actual_timestamp=ts("2024-01-15 05:00:00"))])
    tables.replace_day_partition(new, table, "2024-01-15")
    once = rows_of(tables.read_stored(spark, table))
    tables.replace_day_partition(new, table, "2024-01-15")
    assert rows_of(tables.read_stored(spark, table)) == once
    assert tables.read_stored(spark, table).where("actual_date = '2024-01-15'").count() == 1
    assert tables.read_stored(spark, table).count() == 4
    audit = tables.load_audit(spark, table, "2024-01-15").first()
    assert tuple(audit) == ("20240115", 1, 29)
    assert tables.load_audit(spark, table, "2024-03-01").first().num_rows == 0


def test_extract_day_boundaries(source):
    got = ingest.extract_day(source, "2024-01-15")
    assert sorted(r.train_id for r in got.collect()) == ["A2", "A2", "A3"]


def test_skip_empty_days(spark, source):
    got = [tuple(r) for r in ingest.skip_empty_days(spark, source, "2024-01-14", "2024-01-17").orderBy("day").collect()]
    assert got == [
        (dt.date(2024, 1, 14), 1, "run"),
        (dt.date(2024, 1, 15), 3, "run"),
        (dt.date(2024, 1, 16), 0, "skip"),
        (dt.date(2024, 1, 17), 1, "run"),
    ]


def test_ingest_day_round_trips_and_reruns(spark, source, scratch):
    root, table = f"{scratch}/landing", f"{scratch}/table"
    first = ingest.ingest_day(spark, source, root, table, "2024-01-15").first()
    assert tuple(first) == (dt.date(2024, 1, 15), "loaded", "20240115", 3, 29)
    stored = tables.read_stored(spark, table).drop("actual_date")
    assert rows_of(stored) == rows_of(ingest.extract_day(source, "2024-01-15"))
    again = ingest.ingest_day(spark, source, root, table, "2024-01-15").first()
    assert tuple(again) == tuple(first)
    assert tables.read_stored(spark, table).count() == 3
    skipped = ingest.ingest_day(spark, source, root, table, "2024-01-16").first()
    assert tuple(skipped) == (dt.date(2024, 1, 16), "skipped", "20240116", 0, 0)
    assert not os.path.exists(os.path.join(root.replace("file:", ""), "movements", "2024-01-16"))


def test_backfill_restart_converges(spark, source, scratch):
    root, table = f"{scratch}/landing", f"{scratch}/table"
    # A first run that stopped after loading only one day.
    ingest.ingest_day(spark, source, root, table, "2024-01-14")
    report = ingest.backfill_days(spark, source, root, table, "2024-01-14", "2024-01-17")
    got = [tuple(r) for r in report.orderBy("day").collect()]
    assert [(r[0].day, r[1], r[3]) for r in got] == [
        (14, "loaded", 1), (15, "loaded", 3), (16, "skipped", 0), (17, "loaded", 1)
    ]
    once = rows_of(tables.read_stored(spark, table))
    report2 = ingest.backfill_days(spark, source, root, table, "2024-01-14", "2024-01-17")
    assert [tuple(r) for r in report2.orderBy("day").collect()] == got
    assert rows_of(tables.read_stored(spark, table)) == once
    assert tables.read_stored(spark, table).count() == 5


@pytest.mark.parametrize(
    "tamper",
    [
        lambda text: text.replace("toc_id", "toc", 1),
        lambda text: text.replace("2024-01-15 13:45:00.500000+00:00", "2024-01-15 13:61:00+00:00"),
        lambda text: text.replace("2024-01-15 13:45:00.500000+00:00", "2024-01-16 13:45:00+00:00"),
    ],
    ids=["header", "value", "other-day"],
)
def test_guarded_load_fails_and_keeps_the_table(spark, source, scratch, tamper):
    root, table = f"{scratch}/landing", f"{scratch}/table"
    ingest.ingest_day(spark, source, root, table, "2024-01-15")
    before = rows_of(tables.read_stored(spark, table))
    folder = os.path.join(root.replace("file:", ""), "movements", "2024-01-15")
    changed = 0
    for name in os.listdir(folder):
        if name.endswith(".csv"):
            path = os.path.join(folder, name)
            text = open(path, newline="").read()
            new = tamper(text)
            changed += new != text
            with open(path, "w", newline="") as f:
                f.write(new)
    assert changed
    with pytest.raises(Exception):
        ingest.load_landed_days(spark, root, table, [dt.date(2024, 1, 15)])
    assert rows_of(tables.read_stored(spark, table)) == before
