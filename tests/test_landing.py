"""Landing CSV: lossless export round trip and strict validation of landed days.

Files are written by the test with Python's csv module, the way a day
export is written; all rows and values are made up for the test.
"""

import csv
import datetime as dt
import io
import os

import pytest

from helpers import movement, movements_df, ts
from trackside.plans import ingest
from trackside.schemas import MOVEMENT_NAMES
from trackside.sources import tables


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def record(**values) -> list[str]:
    base = {
        "event_type": "ARRIVAL",
        "event_source": "AUTOMATIC",
        "offroute_ind": "False",
        "train_id": "1A23BC0015",
        "toc_id": "06",
        "variation_status": "LATE",
        "timetable_variation": "3",
    }
    base.update(values)
    return [base.get(name, "") for name in MOVEMENT_NAMES]


def write_file(root: str, day: str, name: str, rows: list[list[str]], header=None) -> None:
    folder = os.path.join(local(root), "movements", day)
    os.makedirs(folder, exist_ok=True)
    buf = io.StringIO()
    writer = csv.writer(buf)
    writer.writerow(header or MOVEMENT_NAMES)
    writer.writerows(rows)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(buf.getvalue())


@pytest.fixture()
def landed(scratch):
    root = f"{scratch}/rail"
    # 2024-01-15: two good files and a log file that is not data.
    write_file(root, "2024-01-15", "part-0.csv", [
        record(actual_timestamp="2024-01-15 10:00:00+00:00", platform=" 3",
               train_file_address='note, with "quotes"\nand a line break'),
        record(actual_timestamp="2024-01-15 12:30:00.123456+01:00", delay_monitoring_point="True"),
    ])
    write_file(root, "2024-01-15", "part-1.csv", [record(actual_timestamp="2024-01-15 23:59:59")])
    with open(os.path.join(local(root), "movements", "2024-01-15", "export.log"), "w") as f:
        f.write("export started\r\nexport finished\r\n")
    # 2024-01-16: a header that renames a column.
    renamed = [("toc" if n == "toc_id" else n) for n in MOVEMENT_NAMES]
    write_file(root, "2024-01-16", "part-0.csv", [record(actual_timestamp="2024-01-16 10:00:00+00:00")], renamed)
    # 2024-01-17: an impossible hour.
    write_file(root, "2024-01-17", "part-0.csv", [
        record(actual_timestamp="2024-01-17 10:00:00+00:00"),
        record(actual_timestamp="2024-01-17 25:00:00+00:00"),
    ])
    # 2024-01-18: a record with 28 fields.
    write_file(root, "2024-01-18", "part-0.csv", [record(actual_timestamp="2024-01-18 10:00:00+00:00")[:-1]])
    # 2024-01-19: 00:30 at +01:00 is 23:30 UTC the day before.
    write_file(root, "2024-01-19", "part-0.csv", [record(actual_timestamp="2024-01-19 00:30:00+01:00")])
    # 2024-01-21: a boolean written in lower case.
    write_file(root, "2024-01-21", "part-0.csv", [
        record(actual_timestamp="2024-01-21 10:00:00+00:00", correction_ind="true")
    ])
    # 2024-01-20: only a log file.
    os.makedirs(os.path.join(local(root), "movements", "2024-01-20"), exist_ok=True)
    with open(os.path.join(local(root), "movements", "2024-01-20", "export.log"), "w") as f:
        f.write("nothing exported\r\n")
    return root


def test_load_landing_day_statuses(spark, landed, scratch):
    table = f"{scratch}/table"
    tables.write_partitioned(
        movements_df(spark, [movement(actual_timestamp=ts("2024-01-10 09:00:00"), train_id="OLD")]), table
    )
    loaded = ingest.load_landing_day(spark, landed, table, "2024-01-15").first()
    assert (loaded.status, loaded.rows_loaded, loaded.columns_loaded) == ("loaded", 3, 29)
    before = sorted(map(tuple, tables.read_stored(spark, table).collect()), key=str)
    failed = ingest.load_landing_day(spark, landed, table, "2024-01-16").first()
    assert (failed.status, failed.rows_loaded, failed.columns_loaded) == ("failed", None, None)
    skipped = ingest.load_landing_day(spark, landed, table, "2024-02-01").first()
    assert (skipped.status, skipped.rows_loaded) == ("skipped", 0)
    assert sorted(map(tuple, tables.read_stored(spark, table).collect()), key=str) == before
    again = ingest.load_landing_day(spark, landed, table, "2024-01-15").first()
    assert again.status == "loaded"
    assert tables.read_stored(spark, table).count() == 4


def test_days_are_landed_from_records_that_are_made_once(spark, scratch, monkeypatch):
    notes = {"15": 'a "b",\r\nc', "16": None, "17": "\n"}
    rows = [movement(actual_timestamp=ts(f"2024-01-{day} 08:00:00.000010"), train_file_address=note) for day, note in notes.items()]
    monkeypatch.setattr(ingest, "new_work_dir", lambda spark, name: f"{scratch}/stage")
    source = movements_df(spark, rows)
    report = ingest.backfill_days(spark, source, f"{scratch}/landing", f"{scratch}/table", "2024-01-15", "2024-01-17")
    assert [r.rows_loaded for r in report.orderBy("day").collect()] == [1, 1, 1]
    assert spark.read.parquet(f"{scratch}/stage").columns == ["value", "_day"]
    stored = tables.read_stored(spark, f"{scratch}/table").select(*MOVEMENT_NAMES)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, source.collect()), key=str)
