"""Train runs: how a train's delay develops along its route, and where and when it does.

A run is the reports of one train id whose times follow each other with gaps
of at most six hours; a run may pass midnight. Reports without an id or a time
belong to no run. A signed delay is +minutes for LATE, -minutes for EARLY, 0
for ON TIME, and NULL where a report doesn't say: off route, without a status or with an unknown one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR, day_start, utc_date, utc_hour_bucket
from trackside.operators import ranking
from trackside.plans.quality import APPLY_CORRECTIONS_SQL
from trackside.plans.sqltext import naive_utc
from trackside.schemas import EARLY, LATE, ON_TIME

RUN_GAP_HOURS = 6
#: Past runs that a forecast is based on, at least.
LEAST_RUNS = 30


def signed_delay() -> F.Column:
    minutes, status = F.col("timetable_variation"), F.col("variation_status")
    return F.when(status == LATE, minutes).when(status == EARLY, -minutes).when(status == ON_TIME, F.lit(0))


def train_runs(movements: DataFrame, gap_hours: int = RUN_GAP_HOURS) -> DataFrame:
    """``train_id``, ``run_start``, ``run_end``, ``reports``, ``first``, ``last`` and ``max_delay`` of each run.

    ``first`` and ``last`` are the run's outer reports, each with its ``delay``, ``toc_id`` and ``loc_stanox``. Of reports
    at the same time the first has the smallest and the last the largest delay, known ones before unknown.

    Runs are found in two steps so that no train id's reports meet in one
    task: session windows within each (train id, UTC day) first, which
    shuffles by id and day; then the few day pieces of each id are chained
    where the gap between them is small enough (a run crossing midnight).
    The second step sees one row per piece, not per report.
    """
    reports = movements.where(F.col("train_id").isNotNull() & F.col("actual_timestamp").isNotNull()).select(
        "train_id", utc_date("actual_timestamp").alias("_day"), "actual_timestamp", signed_delay().alias("delay"), "toc_id", "loc_stanox"
    )
    unknown = F.col("delay").isNull()
    values = ("delay", "toc_id", "loc_stanox")
    pieces = reports.groupBy("train_id", "_day", F.session_window("actual_timestamp", f"{gap_hours} hours")).agg(
        F.min("actual_timestamp").alias("run_start"),
        F.max("actual_timestamp").alias("run_end"),
        F.count(F.lit(1)).alias("reports"),
        F.min(F.struct("actual_timestamp", unknown.alias("unknown"), *values)).alias("first"),
        F.max(F.struct("actual_timestamp", (~unknown).alias("known"), *values)).alias("last"),
        F.max("delay").alias("max_delay"),
    )
    order = Window.partitionBy("train_id").orderBy("run_start", "run_end")
    gap_before = F.unix_micros("run_start") - F.unix_micros(F.lag("run_end").over(order))
    starts = pieces.withColumn("_new", F.when(gap_before <= gap_hours * MICROS_PER_HOUR, 0).otherwise(1))
    numbered = starts.withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("train_id", "_run").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("reports").cast("bigint").alias("reports"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("max_delay").alias("max_delay"),
    )


def train_run_delay_growth(movements: DataFrame) -> DataFrame:
    """Per run: its span, report count, delay at the first and last report, the change, and the largest delay."""
    first, last = F.col("first.delay"), F.col("last.delay")
    return train_runs(movements).select(
        "train_id", "run_start", "run_end", "reports", first.alias("first_delay"), last.alias("last_delay"),
        (last - first).alias("delay_growth"), "max_delay",
    )


def delay_growth_by_section(corrected: DataFrame, within_hours: int = 6) -> DataFrame:
    """Minutes lost between leaving one location and arriving at the next, per section of line.

    A departure that names the next location starts a section. Its arrival is the
    first one there of the same train, at or after the departure and within
    ``within_hours``; of several at that time the least late. Takes movements with
    their corrections applied.

    Rows are dealt by train, location and stretch of time, with each arrival also
    in the stretch before its own. One pass back in time over such a group then
    meets the next arrival before each departure, so no rows are paired up and no
    train's whole history is in one task.
    """
    stretch = within_hours * MICROS_PER_HOUR
    rows = corrected.where("train_id IS NOT NULL AND actual_timestamp IS NOT NULL AND loc_stanox IS NOT NULL").select(
        "train_id", "event_type", "loc_stanox", "next_report_stanox", F.unix_micros("actual_timestamp").alias("at"), signed_delay().alias("delay")
    )
    part = F.floor(F.col("at") / stretch)
    departures = rows.where("event_type = 'DEPARTURE' AND next_report_stanox IS NOT NULL").select(
        "train_id", F.col("next_report_stanox").alias("to_stanox"), part.alias("part"), "at", "delay", F.col("loc_stanox").alias("from_stanox"), F.lit(False).alias("arrives")
    )
    arrivals = rows.where("event_type = 'ARRIVAL'").select(
        "train_id", F.col("loc_stanox").alias("to_stanox"), F.explode(F.array(part, part - 1)).alias("part"), "at", "delay", F.lit(None).cast("string").alias("from_stanox"), F.lit(True).alias("arrives")
    )
    back = (
        Window.partitionBy("train_id", "to_stanox", "part")
        .orderBy(F.desc("at"), F.desc("arrives"), F.desc_nulls_first("delay"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    arrival = F.last(F.when(F.col("arrives"), F.struct("at", "delay")), ignorenulls=True).over(back)
    sections = departures.unionByName(arrivals).withColumn("arrival", arrival).where("NOT arrives")
    sections = sections.withColumn("arrival", F.when(F.col("arrival.at") - F.col("at") <= stretch, F.col("arrival")))
    lost = F.col("arrival.delay") - F.col("delay")
    return (
        sections.groupBy("from_stanox", "to_stanox")
        .agg(F.count("*").alias("departures"), F.count("arrival").alias("arrivals"), F.count(lost).alias("measured"), F.sum(lost).alias("lost_minutes"))
        .withColumn("avg_lost_minutes", F.col("lost_minutes") / F.nullif("measured", F.lit(0)))
    )


def forecast_arrival_delay(movements: DataFrame, since: dt.date, least_runs: int = LEAST_RUNS) -> DataFrame:
    """How late each run that starts on or after ``since`` will be at its last report, foretold at its first.

    The forecast is the median last delay of past runs that set out equally late,
    of the same company if ``least_runs`` of them are known, else of all. A run that
    set out as late as too few others is taken to lose what runs lose in the
    median. Only runs that started before ``since`` are learned from, of the run itself
    only its first report counts. Runs without a known first delay have no forecast.
    """
    runs = train_runs(movements).select(
        "train_id", "run_start", F.col("first.delay").alias("first_delay"), F.col("last.delay").alias("last_delay"), F.col("first.toc_id").alias("toc_id")
    ).where("first_delay IS NOT NULL")
    start = F.lit(day_start(since))
    past = runs.where((F.col("run_start") < start) & F.col("last_delay").isNotNull())

    def usual(*keys: str) -> DataFrame:
        return past.groupBy(*keys).agg(F.median("last_delay").alias("_".join(("usual", *keys[1:]))), F.count("*").alias("n")).where(F.col("n") >= least_runs).drop("n")

    growth = past.agg(F.median(F.col("last_delay") - F.col("first_delay"))).first()[0] or 0.0
    forecast = F.coalesce("usual_toc_id", "usual", F.col("first_delay") + growth).cast("double")
    return (
        runs.where(F.col("run_start") >= start)
        .join(usual("first_delay", "toc_id"), ["first_delay", "toc_id"], "left")
        .join(usual("first_delay"), "first_delay", "left")
        .select("train_id", "run_start", "first_delay", "last_delay", forecast.alias("predicted_delay"))
    )


def busiest_moment_per_day(corrected: DataFrame) -> DataFrame:
    """For each UTC day, the most trains under way at one instant, and the earliest such instant.

    A run is under way from its first to its last report, both included, on every
    day that it touches. Starts and ends are counted per instant before a sweep
    through each day adds them up, so a day's window has one row per instant.
    """
    first, last = F.unix_micros("run_start"), F.unix_micros("run_end")
    days = F.explode(F.sequence(F.floor(first / MICROS_PER_DAY), F.floor(last / MICROS_PER_DAY))).alias("day")
    spans = train_runs(corrected).select(days, first.alias("first"), last.alias("last"))
    midnight = F.col("day") * MICROS_PER_DAY
    began = F.struct(F.greatest("first", midnight).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ended = F.struct(F.least("last", midnight + MICROS_PER_DAY - 1).alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    instants = spans.select("day", F.inline(F.array(began, ended))).groupBy("day", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Those that end at an instant are still under way then.
    under_way = instants.withColumn("trains", F.sum(F.col("starts") - F.col("ends")).over(so_far) + F.col("ends"))
    best = under_way.groupBy("day").agg(F.max(F.struct("trains", (-F.col("at")).alias("earliest"))).alias("best"))
    return best.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("best.trains").alias("trains"), F.timestamp_micros(-F.col("best.earliest")).alias("busiest_at")
    )


def location_peak_hours(movements: DataFrame) -> DataFrame:
    """Per reporting location, the UTC hour of day with the most LATE records."""
    counts = (
        movements.where((F.col("variation_status") == LATE) & F.col("actual_timestamp").isNotNull())
        .select("loc_stanox", utc_hour_bucket("actual_timestamp").alias("actual_hour"))
        .groupBy("loc_stanox", "actual_hour")
        .agg(F.count(F.lit(1)).alias("late_records"))
    )
    best = ranking.top_per_group(counts, ["loc_stanox"], "late_records", ["actual_hour"])
    return best.select("loc_stanox", "actual_hour", "late_records")


# Reference SQL (DuckDB) over ``movements``: a gap of more than six hours starts a run.
_DELAY = """CASE variation_status WHEN 'LATE' THEN timetable_variation WHEN 'EARLY' THEN -timetable_variation
                 WHEN 'ON TIME' THEN 0 END"""


def _runs_sql(source: str) -> str:
    return f"""
WITH r AS (
  SELECT train_id, actual_timestamp, toc_id, {_DELAY} AS delay
  FROM {source} WHERE train_id IS NOT NULL AND actual_timestamp IS NOT NULL
), g AS (
  SELECT *, CASE WHEN actual_timestamp - lag(actual_timestamp) OVER w <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS new_run
  FROM r WINDOW w AS (PARTITION BY train_id ORDER BY actual_timestamp)
), n AS (
  SELECT *, sum(new_run) OVER (PARTITION BY train_id ORDER BY actual_timestamp
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM g
), runs AS (
  SELECT train_id, min(actual_timestamp) AS run_start, max(actual_timestamp) AS run_end, count(*) AS reports,
         first(delay ORDER BY actual_timestamp, delay NULLS LAST, toc_id NULLS FIRST) AS first_delay,
         last(delay ORDER BY actual_timestamp, delay NULLS FIRST) AS last_delay, max(delay) AS max_delay
  FROM n GROUP BY train_id, run_no
)
"""


TRAIN_RUN_DELAY_GROWTH_SQL = naive_utc(_runs_sql("movements") + """
SELECT train_id, run_start, run_end, reports, first_delay, last_delay, last_delay - first_delay AS delay_growth, max_delay
FROM runs
""", ["run_start", "run_end"])

DELAY_GROWTH_BY_SECTION_SQL = f"""
WITH m AS (
  SELECT row_number() OVER () AS id, train_id, event_type, loc_stanox, next_report_stanox, actual_timestamp AS at, {_DELAY} AS delay
  FROM ({APPLY_CORRECTIONS_SQL}) WHERE train_id IS NOT NULL AND actual_timestamp IS NOT NULL
), s AS (
  SELECT d.id, any_value(d.loc_stanox) AS from_stanox, any_value(d.next_report_stanox) AS to_stanox, count(a.at) > 0 AS arrived,
         first(a.delay ORDER BY a.at, a.delay NULLS LAST) - any_value(d.delay) AS lost
  FROM m d LEFT JOIN m a ON a.event_type = 'ARRIVAL' AND a.train_id = d.train_id AND a.loc_stanox = d.next_report_stanox
                        AND a.at BETWEEN d.at AND d.at + INTERVAL 6 HOUR
  WHERE d.event_type = 'DEPARTURE' AND d.loc_stanox IS NOT NULL AND d.next_report_stanox IS NOT NULL GROUP BY d.id
)
SELECT from_stanox, to_stanox, count(*) AS departures, count(*) FILTER (WHERE arrived) AS arrivals, count(lost) AS measured,
       CAST(sum(lost) AS BIGINT) AS lost_minutes, sum(lost) / nullif(count(lost), 0) AS avg_lost_minutes
FROM s GROUP BY ALL
"""

BUSIEST_MOMENT_PER_DAY_SQL = _runs_sql(f"({APPLY_CORRECTIONS_SQL})") + """
, days AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', run_start), date_trunc('day', run_end), INTERVAL 1 DAY)) AS TIMESTAMP) AS day,
         run_start, run_end FROM runs
), moments AS (SELECT DISTINCT day, greatest(day, run_start) AS moment FROM days)
SELECT CAST(day AS DATE) AS day, max(trains) AS trains, arg_max(moment, row(trains, -epoch_us(moment))) AS busiest_at
FROM (SELECT m.day, m.moment, count(*) AS trains FROM moments m JOIN days d ON d.day = m.day AND m.moment BETWEEN d.run_start AND d.run_end GROUP BY ALL)
GROUP BY 1
"""

LOCATION_PEAK_HOURS_SQL = """
SELECT loc_stanox, actual_hour, late_records FROM (
  SELECT *, row_number() OVER (PARTITION BY loc_stanox
                               ORDER BY late_records DESC, actual_hour ASC NULLS LAST) AS rn
  FROM (SELECT loc_stanox, strftime(timezone('UTC', actual_timestamp), '%H:00:00') AS actual_hour,
               count(*) AS late_records
        FROM movements WHERE variation_status = 'LATE' AND actual_timestamp IS NOT NULL
        GROUP BY ALL)) WHERE rn = 1
"""
