"""Streaming reports equal the batch reports, survive a restart, and withdraw failed days."""

import csv
import io
import os


from helpers import companies_df, movement, movements_df, ts
from trackside.plans import models, reports
from trackside.schemas import MOVEMENT_NAMES
from trackside.streaming import movements as live

LOOKUP = [("06", "Alpha"), ("88", "Gamma"), ("88", "Delta")]

BATCHES = [
    [
        movement(train_id="T1", toc_id="06", actual_timestamp=ts("2024-01-15 08:10:00"), variation_status="LATE"),
        movement(train_id="T2", toc_id="88", actual_timestamp=ts("2024-01-15 09:00:00"), variation_status="ON TIME"),
    ],
    [
        movement(train_id="T2", toc_id="88", actual_timestamp=ts("2024-01-15 09:30:00"), variation_status="LATE"),
        movement(train_id="T3", toc_id="99", actual_timestamp=None, variation_status="EARLY"),
    ],
    [
        # Arrives days late, after rows with later times.
        movement(train_id="T1", toc_id="06", actual_timestamp=ts("2024-01-15 08:50:00"), variation_status="LATE"),
        movement(train_id="T4", toc_id="06", actual_timestamp=ts("2024-01-16 10:00:00"), variation_status=None),
    ],
]


def write_batch(spark, folder, i):
    movements_df(spark, BATCHES[i]).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_counts_equal_batch_and_survive_restart(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"
    companies = companies_df(spark, LOOKUP)
    write_batch(spark, source, 0)
    write_batch(spark, source, 1)

    def start():
        fact = live.streaming_fact(live.movement_stream(spark, source), companies)
        return [
            live.start_changelog(live.late_counts_by_hour(fact), f"{out}/hours", f"{out}/ck-hours"),
            live.start_changelog(live.pair_bad_counts(fact), f"{out}/pairs", f"{out}/ck-pairs"),
            live.start_changelog(live.status_counts_by_company(fact), f"{out}/status", f"{out}/ck-status"),
        ]

    for q in start():
        run(q)
    write_batch(spark, source, 2)
    for q in start():  # restart from the same checkpoints
        run(q)

    all_rows = movements_df(spark, [r for b in BATCHES for r in b])
    fact = models.build_fact(all_rows, companies)
    hours = {tuple(r) for r in live.read_late_counts_by_hour(spark, f"{out}/hours").collect()}
    assert hours == {(r[0], r[1], r[3]) for r in reports.late_hour_counts(fact).collect() if r[0] is not None}
    pairs = {tuple(r) for r in live.read_never_late_or_off_route(spark, f"{out}/pairs").collect()}
    assert pairs == {tuple(r) for r in reports.never_late_or_off_route(fact).collect()}
    assert ("T2", "Gamma") not in pairs
    status = {tuple(r) for r in live.read_status_counts_by_company(spark, f"{out}/status").collect()}
    expected = {tuple(r) for r in fact.groupBy("company_name", "variation_status").count().collect()}
    assert status == expected
    peak = live.read_peak_late_hour_per_day(spark, f"{out}/hours").collect()
    assert [(r.actual_hour, r.record_count) for r in peak] == [("08:00:00", 2)]


def _csv(rows, header=MOVEMENT_NAMES):
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(header)
    w.writerows(rows)
    return buf.getvalue()


def _record(stamp):
    values = {"event_type": "ARRIVAL", "actual_timestamp": stamp, "variation_status": "LATE", "toc_id": "06"}
    return [values.get(n, "") for n in MOVEMENT_NAMES]


def test_snapshots_keep_the_current_report_unchanged(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"
    companies = companies_df(spark, LOOKUP)
    for i in range(3):
        write_batch(spark, source, i)
    fact = live.streaming_fact(live.movement_stream(spark, source), companies)
    keys = ["train_guid", "company_name"]
    run(live.start_changelog(live.pair_bad_counts(fact), f"{out}/pairs", f"{out}/ck", keys=keys, snapshot_every=1))
    snaps = live._batch_ids(spark, live.snapshot_path(f"{out}/pairs"))
    assert snaps == [1, 2]
    all_rows = movements_df(spark, [r for b in BATCHES for r in b])
    expected = {tuple(r) for r in reports.never_late_or_off_route(models.build_fact(all_rows, companies)).collect()}
    assert {tuple(r) for r in live.read_never_late_or_off_route(spark, f"{out}/pairs").collect()} == expected
    # Replaying the last batch's snapshot step changes nothing.
    last = spark.read.parquet(f"{out}/pairs").where("batch_id = 2").drop("batch_id")
    live.write_changelog(last, 2, f"{out}/pairs", keys, 1)
    assert {tuple(r) for r in live.read_never_late_or_off_route(spark, f"{out}/pairs").collect()} == expected


def test_board_shows_the_latest_report_whatever_the_order_of_arrival(spark, scratch):
    def at(time, train="T1", **values):
        return movement(train_id=train, actual_timestamp=time and ts(f"2024-01-{time}:00"), **values)

    batches = [
        [at("15 09:00", loc_stanox="2", variation_status="LATE", timetable_variation=4), at(None, "T2"), at("15 09:00", None)],
        # Later by arrival, earlier by its own time.
        [at("15 08:00", loc_stanox="1", next_report_stanox="2"), at("15 07:00", "T3", loc_stanox="7")],
        [at("16 10:00", loc_stanox=None, event_type=None), at("15 07:00", "T3", loc_stanox="7")],
    ]
    boards = []
    for order in ([0, 1, 2], [2, 1, 0]):
        folder = f"{scratch}/{order[0]}"
        for i in order:
            movements_df(spark, batches[i]).coalesce(1).write.mode("append").parquet(f"{folder}/source")
            stream = live.movement_stream(spark, f"{folder}/source")
            run(live.start_changelog(live.train_board(stream), f"{folder}/log", f"{folder}/ck", keys=["train_id"], snapshot_every=1))
        boards.append({r.train_id: (r.actual_timestamp.isoformat(), r.event_type, r.loc_stanox, r.variation_status) for r in live.read_train_board(spark, f"{folder}/log").collect()})
    assert boards[0] == boards[1] == {"T1": ("2024-01-16T10:00:00", None, None, None), "T3": ("2024-01-15T07:00:00", "ARRIVAL", "7", None)}


def test_a_late_answer_withdraws_the_alert_of_an_overdue_train(spark, scratch):
    def report(train, at, place, to=None, event="DEPARTURE"):
        return movement(train_id=train, actual_timestamp=ts(f"2024-01-15 {at}"), loc_stanox=place, next_report_stanox=to, event_type=event)

    batches = [
        [report("A", "09:30:00", "1", "2"), report("B", "09:30:00", "1", "2"), report("C", "09:30:00", None, "2"), report("C", "09:30:00", None, "2")],
        # A second too late for B, and of no known train.
        [report("B", "10:30:01", "2", event=None), report(None, "09:40:00", "2"), report("D", "11:00:00", "3", "4"), report("E", "11:00:01", "3", "4")],
        [report(None, "12:00:01", None), report("A", "10:30:00", "2", event="ARRIVAL")],
    ]
    alerts = []
    for order in ([0, 1, 2], [2, 1, 0]):
        folder = f"{scratch}/{order[0]}"
        for i in order:
            movements_df(spark, batches[i]).coalesce(1).write.mode("append").parquet(f"{folder}/source")
            stream = live.movement_stream(spark, f"{folder}/source")
            keys = ["train_id", "place", "hour"]
            run(live.start_changelog(live.unanswered_departures(stream), f"{folder}/log", f"{folder}/ck", keys=keys, snapshot_every=1))
            found = live.read_overdue_trains(spark, f"{folder}/log").collect()
            alerts.append(sorted((r.train_id, r.departed_at.strftime("%H:%M:%S"), r.loc_stanox, r.next_report_stanox) for r in found))
    late = [("B", "09:30:00", "1", "2"), ("C", "09:30:00", None, "2")]
    assert alerts[1] == [("A", "09:30:00", "1", "2"), *late]
    assert alerts[2] == alerts[5] == [*late, ("D", "11:00:00", "3", "4")]


def test_changelog_rows_are_sorted_only_where_their_group_is(spark, scratch):
    # Whole rows sorted before the shuffle fill a task's memory, as a file's rows take far more than the file.
    for batch, rows in enumerate([[("A", 1), (None, 2), ("B", None)], [("A", None), (None, 5)], [("", 7)]]):
        live.write_changelog(spark.createDataFrame(rows, "place string, n int"), batch, f"{scratch}/log", ["place"], 1 if batch == 1 else 0)
    found = live.current(spark, f"{scratch}/log", ["place"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.rpartition("Exchange")[2]
    assert {(r.place, r.n) for r in found.collect()} == {("A", None), (None, 5), ("B", None), ("", 7)}
    assert found.count() == 4
