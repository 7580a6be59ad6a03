"""Chains of late reports: which first one set off the others, along a train and on to trains behind it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.plans.quality import APPLY_CORRECTIONS_SQL
from trackside.schemas import LATE
from trackside.session import new_work_dir

#: How much older the late report may be that another one follows, in minutes.
SAME_TRAIN_MINUTES = 60
SAME_PLACE_MINUTES = 15

REPORT = ["train_id", "loc_stanox", "actual_timestamp"]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _with_previous(reports: DataFrame, key: str, minutes: int, name: str) -> DataFrame:
    """Add the id of the previous report with the same ``key``, if it is at most ``minutes`` (60 or less) older.

    Windows span one clock hour of a key and know the hour before it, so that
    no task has to hold the whole history of a busy place.
    """
    micros = F.unix_micros("actual_timestamp")
    hour = F.floor(micros / 3_600_000_000)
    spread = reports.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "_hour", F.when(F.col("_own"), hour).otherwise(hour + 1)
    )
    before = Window.partitionBy(key, "_hour").orderBy("actual_timestamp", "train_id", "loc_stanox")
    near: Column = micros - F.lag(micros).over(before) <= minutes * 60_000_000
    return spread.withColumn(name, F.when(near, F.lag("id").over(before))).where("_own").drop("_own", "_hour")


def delay_chains(movements: DataFrame) -> DataFrame:
    """One row per late report that follows no other, with the late reports and trains that lead back to it.

    A late report follows the train's previous one within the hour, else the
    previous one at its location within a quarter of an hour. Reports equal in
    train, location and time are one; rows lacking any of these are left out.
    Each round doubles how far back a report sees, so the number of rounds
    grows with the logarithm of the longest chain.
    """
    late = movements.where(F.col("variation_status") == LATE).select(*REPORT).dropna().distinct()
    # Stored before they are used, since the ids depend on how the rows are spread.
    reports = _stored(late.withColumn("id", F.monotonically_increasing_id()), "late-reports")
    linked = _with_previous(reports, "train_id", SAME_TRAIN_MINUTES, "_train")
    linked = _with_previous(linked, "loc_stanox", SAME_PLACE_MINUTES, "_place")
    chains = _stored(linked.select("id", F.coalesce("_train", "_place", "id").alias("start")), "delay-chains")
    while True:
        ahead = chains.toDF("start", "ahead")
        seen = chains.join(ahead, "start").select("id", F.col("ahead").alias("start"), (F.col("ahead") != F.col("start")).alias("moved"))
        seen = _stored(seen, "delay-chains")
        chains = seen.select("id", "start")
        if seen.where("moved").isEmpty():
            break
    sizes = (
        reports.join(chains, "id")
        .groupBy("start", "train_id")
        .agg(F.count("*").alias("n"))
        .groupBy("start")
        .agg(F.sum("n").alias("late_reports"), F.count("*").alias("trains"))
    )
    return reports.join(sizes, F.col("id") == F.col("start")).select(
        "train_id", "loc_stanox", F.col("actual_timestamp").alias("started_at"), "late_reports", "trains"
    )


DELAY_CHAINS_SQL = f"""
WITH RECURSIVE late AS (
  SELECT DISTINCT train_id, loc_stanox, actual_timestamp AS reported_at FROM ({APPLY_CORRECTIONS_SQL})
  WHERE variation_status = 'LATE' AND train_id IS NOT NULL AND loc_stanox IS NOT NULL AND actual_timestamp IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY reported_at, train_id, loc_stanox) AS n FROM late
), previous AS (
  SELECT *, lag(n) OVER t AS train_n, lag(reported_at) OVER t AS train_at, lag(n) OVER p AS place_n, lag(reported_at) OVER p AS place_at
  FROM numbered WINDOW t AS (PARTITION BY train_id ORDER BY n), p AS (PARTITION BY loc_stanox ORDER BY n)
), links AS (
  SELECT n, train_id, CASE WHEN reported_at - train_at <= INTERVAL 60 MINUTE THEN train_n
                           WHEN reported_at - place_at <= INTERVAL 15 MINUTE THEN place_n END AS follows FROM previous
), led AS (
  SELECT n AS start, n, train_id FROM links WHERE follows IS NULL
  UNION ALL SELECT led.start, links.n, links.train_id FROM led JOIN links ON links.follows = led.n
)
SELECT any_value(s.train_id) AS train_id, any_value(s.loc_stanox) AS loc_stanox, any_value(s.reported_at) AS started_at,
       count(*) AS late_reports, count(DISTINCT led.train_id) AS trains
FROM led JOIN numbered s ON s.n = led.start GROUP BY s.n
"""
