"""Jobs with no fixed reference SQL, checked against direct computations."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import movement, movements_df, ts
from trackside import jobs
from trackside.plans import reports
from trackside.streaming import movements as live


def test_recent_days_keep_everything_from_the_cutoff_on(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    fact = jobs.fct_movements(spark, tables)
    got = jobs.filter_recent_days(spark, tables, as_of="2025-11-20", days=3)
    expected = fact.where(F.col("actual_timestamp_utc") >= F.lit(ts("2025-11-17 00:00:00")))
    assert got.count() == expected.count() > 0
    assert got.where(F.col("actual_timestamp_utc") < F.lit(ts("2025-11-17 00:00:00"))).count() == 0
    recent = reports.most_late_company(got).first()
    assert recent.count_late_train == max(
        r[1] for r in expected.where("variation_status = 'LATE'").groupBy("company_name").count().collect()
    )


def test_refresh_counts_every_model(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    counts = {r.model: r.row_count for r in jobs.refresh_models(spark, tables).collect()}
    fact = jobs.fct_movements(spark, tables)
    assert counts == {
        "stg_movements": jobs.stg_movements(spark, tables).count(),
        "stg_operating_companies": jobs.stg_operating_companies(spark, tables).count(),
        "join_companies": fact.count(),
        "fct_movements": fact.count(),
        "most_late_company": reports.most_late_company(fact).count(),
        "most_on_time_company": reports.most_on_time_company(fact).count(),
        "most_off_route_train": reports.most_off_route_train(fact).count(),
        "peak_late_hour_per_day": reports.peak_late_hour_per_day(fact).count(),
        "never_late_or_off_route": reports.never_late_or_off_route(fact).count(),
    }


def test_freshness_monitor_grades_against_its_clock(spark, scratch):
    source = f"{scratch}/source"
    movements_df(spark, [movement(actual_timestamp=ts("2024-01-15 10:00:00"))]).coalesce(1).write.parquet(source)
    stream = live.movement_stream(spark, source)
    def clock():
        return dt.datetime(2024, 1, 15, 11, 30, tzinfo=dt.timezone.utc)

    query = live.start_freshness_monitor(stream, f"{scratch}/log", f"{scratch}/ck", clock=clock)
    query.awaitTermination()
    rows = live.read_freshness_log(spark, f"{scratch}/log").collect()
    assert rows and {(r.lag_seconds, r.status) for r in rows} == {(5400.0, "warn")}
