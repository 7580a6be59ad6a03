"""Checks of broken tables, days to reload, corrections and loads that meet a bad day."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from helpers import movement, movements_df, ts
from trackside import jobs
from trackside.plans import ingest, quality
from trackside.session import new_work_dir
from trackside.sources import tables


@pytest.mark.parametrize("change", ["missing", "mistyped"])
def test_checks_see_the_columns_of_the_files(spark, scratch, change):
    rows = movements_df(spark, [movement(toc_id="06"), movement(toc_id="07")])
    broken = rows.drop("toc_id") if change == "missing" else rows.withColumn("toc_id", F.col("toc_id").cast("int"))
    broken.write.parquet(f"{scratch}/movements.parquet")
    report = {(r[0], r[1]): (r[2], r[3]) for r in jobs.quality_report(spark, scratch).collect()}
    assert len(report) == 24
    assert report["toc_guid", "column_type"] == (1, "fail")
    assert report["toc_guid", "column_exists"] == ((1, "fail") if change == "missing" else (0, "pass"))
    assert report["toc_guid", "not_null"] == ((None, "fail") if change == "missing" else (0, "pass"))


def test_a_small_day_keeps_the_scan_parallel(spark):
    source = movements_df(spark, [movement(train_id=str(i)) for i in range(40)]).repartition(7)
    sized = ingest._sized(source, 40, 1_000_000)
    assert sized.rdd.getNumPartitions() == 1
    assert "Coalesce" not in sized._jdf.queryExecution().executedPlan().toString()


def test_a_bad_day_does_not_hold_up_the_others(spark, scratch):
    days = [dt.date(2023, 5, d) for d in (1, 2, 3)]
    for day in days:
        ingest.landing.land_day(movements_df(spark, [movement(actual_timestamp=ts(f"{day} 08:00:00"))]), scratch, day)
    # The second folder holds a row of another day.
    stray = movements_df(spark, [movement(actual_timestamp=ts("2023-06-09 08:00:00"))])
    ingest.landing.land_day(stray, scratch, days[1])
    with pytest.raises(RuntimeError, match="2023-05-02"):
        ingest.load_in_groups(spark, scratch, f"{scratch}/table", days)
    stored = tables.read_stored(spark, f"{scratch}/table")
    assert sorted(r[0] for r in stored.select("actual_date").collect()) == [days[0], days[2]]


def test_a_group_of_days_does_not_wait_for_the_one_before(spark, monkeypatch):
    together, loaded = threading.Barrier(2, timeout=20), []

    def load(spark, landing_root, table_path, days):
        together.wait()
        loaded.extend(days)

    monkeypatch.setattr(ingest, "load_landed_days", load)
    days = [dt.date(2023, 5, d) for d in (1, 2, 3, 4)]
    ingest.load_in_groups(spark, "landing", "table", days, days_per_load=2)
    assert sorted(loaded) == days


def test_groups_loaded_together_fill_one_table(spark, scratch):
    days = [dt.date(2023, 5, d) for d in (1, 2, 3, 4, 5)]
    for day in days:
        ingest.landing.land_day(movements_df(spark, [movement(actual_timestamp=ts(f"{day} 08:00:00"))]), scratch, day)
    for _ in range(2):
        ingest.load_in_groups(spark, scratch, f"{scratch}/table", days, days_per_load=1)
        stored = tables.read_stored(spark, f"{scratch}/table")
        assert sorted(r[0] for r in stored.select("actual_date").collect()) == days


def test_a_late_row_asks_for_a_reload_until_its_day_is_ingested(spark):
    work = new_work_dir(spark, "reload")
    early = [movement(train_id=t, actual_timestamp=ts("2023-05-01 08:00:00")) for t in ("A", "B", "B")]
    before = movements_df(spark, early)
    after = movements_df(spark, [*early, movement(train_id="C", actual_timestamp=ts("2023-05-01 09:00:00"))])
    ingest.ingest_day(spark, before, f"{work}/landing", f"{work}/table", "2023-05-01")
    day = dt.date(2023, 5, 1)

    def state():
        return [tuple(r) for r in ingest.days_to_reload(after, tables.scan_source(spark, f"{work}/table")).collect()]

    assert state() == [(day, 4, 3, 1, 0, True)]
    ingest.ingest_day(spark, after, f"{work}/landing", f"{work}/table", day)
    assert state() == [(day, 4, 4, 0, 0, False)]


def test_reloading_days_reads_the_source_once(spark):
    work, read = new_work_dir(spark, "reload"), spark.sparkContext.accumulator(0)
    times = [*[ts("2023-05-01 08:00:00")] * 2, ts("2023-05-02 23:59:59"), ts("2040-01-01 00:00:00"), None]
    source = movements_df(spark, [movement(train_id="A", actual_timestamp=at) for at in times])

    def counted(row):
        read.add(1)
        return row

    source = spark.createDataFrame(source.rdd.map(counted), source.schema)
    days = [dt.date(2023, 5, 1), dt.date(2023, 5, 3), dt.date(2040, 1, 1)]
    ingest.reload_days(spark, source, f"{work}/landing", f"{work}/table", days)
    assert read.value == len(times)
    stored = [r.actual_timestamp for r in tables.read_stored(spark, f"{work}/table").collect()]
    assert sorted(str(at)[:10] for at in stored) == ["2023-05-01", "2023-05-01", "2040-01-01"]


def test_applying_corrections_twice_changes_nothing(spark, data_dir):
    once = quality.apply_corrections(tables.read_movements(spark, f"{data_dir}/sf0.001"))
    twice = quality.apply_corrections(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_every_movement_is_scored_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert jobs.late_risk_model(spark, folder).count() == tables.read_movements(spark, folder).count()
