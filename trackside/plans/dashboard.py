"""Dashboard tables and trend reports beyond the five headline reports.

Each is one grouped aggregate (partial aggregation before the shuffle), at
most followed by a top-1-per-group window over the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.timeparts import utc_date, utc_hour_bucket
from trackside.operators import filters, ranking
from trackside.schemas import EARLY, LATE, OFF_ROUTE, ON_TIME

RATED_STATUSES = [ON_TIME, EARLY, LATE, OFF_ROUTE]


def status_counts_by_company(fact: DataFrame) -> DataFrame:
    """Fact records per (company, status); NULLs are values, statuses kept as written."""
    return fact.groupBy("company_name", "variation_status").agg(F.count(F.lit(1)).alias("records"))


def daily_status_counts(movements: DataFrame) -> DataFrame:
    """Movement records per UTC day and status, over the source rows (no fan-out)."""
    return (
        movements.select(utc_date("actual_timestamp").alias("actual_date"), "variation_status")
        .groupBy("actual_date", "variation_status")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def company_daily_late_counts(fact: DataFrame) -> DataFrame:
    """Per company and UTC day: all records and LATE records (timestamped rows only)."""
    return (
        fact.where(F.col("actual_timestamp_utc").isNotNull())
        .select("company_name", utc_date("actual_timestamp_utc").alias("actual_date"), "variation_status")
        .groupBy("company_name", "actual_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("variation_status") == LATE).alias("late_records"),
        )
    )


def most_late_company_per_day(fact: DataFrame) -> DataFrame:
    """For every UTC day, the company with the most LATE records that day."""
    counts = (
        filters.filter_status(fact, LATE)
        .where(F.col("actual_timestamp_utc").isNotNull())
        .select(utc_date("actual_timestamp_utc").alias("actual_date"), "company_name")
        .groupBy("actual_date", "company_name")
        .agg(F.count(F.lit(1)).alias("count_late_train"))
    )
    best = ranking.top_per_group(counts, ["actual_date"], "count_late_train", ["company_name"])
    return best.select("actual_date", "company_name", "count_late_train")


def on_time_share_by_company(fact: DataFrame) -> DataFrame:
    """Share of a company's rated records that are ON TIME or EARLY (NULL when none rated)."""
    status = F.col("variation_status")
    agg = fact.groupBy("company_name").agg(
        F.count_if(status.isin(RATED_STATUSES)).alias("rated"),
        F.count_if(status.isin([ON_TIME, EARLY])).alias("on_time"),
    )
    share = F.when(F.col("rated") > 0, F.col("on_time").cast("double") / F.col("rated"))
    return agg.withColumn("on_time_share", share)


def train_status_summary(movements: DataFrame) -> DataFrame:
    """Per train_id (NULL a value): all records and records per status."""
    status = F.col("variation_status")
    return movements.groupBy("train_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(status == EARLY).alias("early"),
        F.count_if(status == ON_TIME).alias("on_time"),
        F.count_if(status == LATE).alias("late"),
        F.count_if(status == OFF_ROUTE).alias("off_route"),
    )


def late_counts_by_location(movements: DataFrame) -> DataFrame:
    """LATE records and minutes per reporting location, busiest first."""
    counts = (
        filters.filter_status(movements, LATE)
        .groupBy("loc_stanox")
        .agg(
            F.count(F.lit(1)).alias("late_records"),
            F.coalesce(F.sum("timetable_variation"), F.lit(0)).cast("bigint").alias("late_minutes"),
        )
    )
    return ranking.sort_desc(counts, "late_records", ["loc_stanox"])


def late_minutes_by_company(late_joined: DataFrame) -> DataFrame:
    """Total and average minutes late per company over LATE records.

    ``late_joined`` is the source joined to the lookup as the fact joins it,
    keeping ``timetable_variation``.
    """
    return (
        filters.filter_status(late_joined, LATE)
        .groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("late_records"),
            F.coalesce(F.sum("timetable_variation"), F.lit(0)).cast("bigint").alias("late_minutes"),
            F.avg("timetable_variation").alias("avg_late_minutes"),
        )
    )


def late_hour_of_day_profile(fact: DataFrame) -> DataFrame:
    """LATE records per UTC hour of day across all days, with contributing days.

    Counting per (hour, date) first and then per hour gives the distinct day
    count without a separate distinct aggregation.
    """
    per_day = (
        filters.filter_status(fact, LATE)
        .where(F.col("actual_timestamp_utc").isNotNull())
        .select(
            utc_hour_bucket("actual_timestamp_utc").alias("actual_hour"),
            utc_date("actual_timestamp_utc").alias("actual_date"),
        )
        .groupBy("actual_hour", "actual_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_day.groupBy("actual_hour")
        .agg(F.sum("n").cast("bigint").alias("record_count"), F.count(F.lit(1)).alias("days"))
        .withColumn("avg_per_day", F.col("record_count").cast("double") / F.col("days"))
    )


# HyperLogLog sketch size: 2^12 registers, about 1.6% standard error; small
# cardinalities are counted exactly by the sketch's coupon list.
HLL_LG_CONFIG_K = 12


def approx_distinct_trains_by_company(fact: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Records and an approximate count of distinct non-NULL trains per company.

    One mergeable sketch per company and task is all that crosses the shuffle,
    so a company holding a third of all rows costs no more than a small one.
    """
    return fact.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.round(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("train_guid", lg_config_k)), F.lit(0))
        )
        .cast("bigint")
        .alias("approx_trains"),
    )


# Rank accuracy of the quantile sketch: a returned value's rank is within
# late_records / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000


def approx_late_minutes_quantiles(late_joined: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of minutes late per company."""
    q = F.percentile_approx("timetable_variation", [0.5, 0.9, 0.99], accuracy)
    return (
        filters.filter_status(late_joined, LATE)
        .where(F.col("timetable_variation").isNotNull())
        .groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("late_records"), q.alias("_q"))
        .select(
            "company_name",
            "late_records",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def punctuality_cube(fact: DataFrame) -> DataFrame:
    """Records by company, UTC day and status, with every subtotal and the grand total.

    ``all_companies``, ``all_days`` and ``all_statuses`` tell a sum over all values, whose
    column is NULL, from a value that is NULL itself. Rows are counted at the
    finest grain first, so that only these counts are copied to the eight groupings.
    """
    keys = {"company_name": "all_companies", "actual_date": "all_days", "variation_status": "all_statuses"}
    finest = fact.groupBy("company_name", utc_date("actual_timestamp_utc").alias("actual_date"), "variation_status").agg(
        F.count(F.lit(1)).alias("records")
    )
    sums = finest.cube(*keys).agg(*[(F.grouping(k) == 1).alias(name) for k, name in keys.items()], F.sum("records").alias("records"))
    return sums.select(*keys, *keys.values(), "records")


def unusual_late_days(movements: DataFrame, days_before: int = 14, least: int = 5, factor: float = 3) -> DataFrame:
    """Locations and UTC days with at least ``least`` LATE records and over ``factor`` times the location's usual number.

    Usual is the median of the ``days_before`` days before, in which a day without
    LATE records counts as 0. Days whose history would start before the first
    day of the movements aren't judged. The window runs over one row per
    location and day.
    """
    first_day = movements.agg(F.min(utc_date("actual_timestamp"))).first()[0]
    late = (
        movements.where((F.col("variation_status") == LATE) & F.col("loc_stanox").isNotNull() & F.col("actual_timestamp").isNotNull())
        .groupBy("loc_stanox", utc_date("actual_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("late_records"))
    )
    before = Window.partitionBy("loc_stanox").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    counts = F.array_sort(F.collect_list("late_records").over(before))
    padded = F.concat(F.array_repeat(F.lit(0).cast("long"), days_before - F.size("counts")), F.col("counts"))
    middle = (padded[(days_before - 1) // 2] + padded[days_before // 2]) / 2
    return (
        late.withColumn("counts", counts)
        .where(F.date_sub("day", days_before) >= F.lit(first_day))
        .select("loc_stanox", "day", "late_records", middle.alias("usual_late"))
        .where((F.col("late_records") >= least) & (F.col("late_records") > factor * F.col("usual_late")))
    )


# Reference SQL (DuckDB) over ``movements`` and ``operating_companies``.
_FACT_CTE = """
WITH fact AS (
  SELECT m.event_type, m.actual_timestamp AS actual_timestamp_utc, m.event_source,
         m.train_id AS train_guid, m.toc_id AS toc_guid, c.company_name, m.variation_status,
         m.timetable_variation
  FROM movements m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id
)
"""

STATUS_COUNTS_BY_COMPANY_SQL = _FACT_CTE + """
SELECT company_name, variation_status, count(*) AS records FROM fact GROUP BY ALL
"""

DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(timezone('UTC', actual_timestamp) AS DATE) AS actual_date, variation_status,
       count(*) AS records
FROM movements GROUP BY ALL
"""

COMPANY_DAILY_LATE_COUNTS_SQL = _FACT_CTE + """
SELECT company_name, CAST(timezone('UTC', actual_timestamp_utc) AS DATE) AS actual_date,
       count(*) AS records,
       count(CASE WHEN variation_status = 'LATE' THEN 1 END) AS late_records
FROM fact WHERE actual_timestamp_utc IS NOT NULL GROUP BY ALL
"""

MOST_LATE_COMPANY_PER_DAY_SQL = _FACT_CTE + """
SELECT actual_date, company_name, count_late_train FROM (
  SELECT *, row_number() OVER (PARTITION BY actual_date
                               ORDER BY count_late_train DESC, company_name ASC NULLS LAST) AS rn
  FROM (SELECT CAST(timezone('UTC', actual_timestamp_utc) AS DATE) AS actual_date, company_name,
               count(*) AS count_late_train
        FROM fact WHERE variation_status = 'LATE' AND actual_timestamp_utc IS NOT NULL
        GROUP BY ALL)) WHERE rn = 1
"""

ON_TIME_SHARE_BY_COMPANY_SQL = _FACT_CTE + """
SELECT company_name, rated, on_time,
       CASE WHEN rated > 0 THEN CAST(on_time AS DOUBLE) / rated END AS on_time_share
FROM (SELECT company_name,
             count(CASE WHEN variation_status IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE') THEN 1 END) AS rated,
             count(CASE WHEN variation_status IN ('ON TIME', 'EARLY') THEN 1 END) AS on_time
      FROM fact GROUP BY company_name)
"""

TRAIN_STATUS_SUMMARY_SQL = """
SELECT train_id, count(*) AS records,
       count(CASE WHEN variation_status = 'EARLY' THEN 1 END) AS early,
       count(CASE WHEN variation_status = 'ON TIME' THEN 1 END) AS on_time,
       count(CASE WHEN variation_status = 'LATE' THEN 1 END) AS late,
       count(CASE WHEN variation_status = 'OFF ROUTE' THEN 1 END) AS off_route
FROM movements GROUP BY train_id
"""

LATE_COUNTS_BY_LOCATION_SQL = """
SELECT loc_stanox, count(*) AS late_records,
       CAST(coalesce(sum(timetable_variation), 0) AS BIGINT) AS late_minutes
FROM movements WHERE variation_status = 'LATE' GROUP BY loc_stanox
ORDER BY late_records DESC, loc_stanox ASC NULLS LAST
"""

LATE_MINUTES_BY_COMPANY_SQL = _FACT_CTE + """
SELECT company_name, count(*) AS late_records,
       CAST(coalesce(sum(timetable_variation), 0) AS BIGINT) AS late_minutes,
       avg(timetable_variation) AS avg_late_minutes
FROM fact WHERE variation_status = 'LATE' GROUP BY company_name
"""

LATE_HOUR_OF_DAY_PROFILE_SQL = _FACT_CTE + """
SELECT strftime(timezone('UTC', actual_timestamp_utc), '%H:00:00') AS actual_hour,
       count(*) AS record_count,
       count(DISTINCT CAST(timezone('UTC', actual_timestamp_utc) AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(timezone('UTC', actual_timestamp_utc) AS DATE)) AS avg_per_day
FROM fact WHERE variation_status = 'LATE' AND actual_timestamp_utc IS NOT NULL
GROUP BY 1
"""

PUNCTUALITY_CUBE_SQL = _FACT_CTE + """
, f AS (SELECT company_name, CAST(timezone('UTC', actual_timestamp_utc) AS DATE) AS actual_date, variation_status FROM fact)
SELECT company_name, actual_date, variation_status, grouping(company_name) = 1 AS all_companies,
       grouping(actual_date) = 1 AS all_days, grouping(variation_status) = 1 AS all_statuses, count(*) AS records
FROM f GROUP BY CUBE (company_name, actual_date, variation_status)
"""

UNUSUAL_LATE_DAYS_SQL = """
WITH m AS (SELECT loc_stanox, variation_status, CAST(timezone('UTC', actual_timestamp) AS DATE) AS day FROM movements),
late AS (SELECT loc_stanox, day, count(*) AS n FROM m WHERE variation_status = 'LATE' AND loc_stanox IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
history AS (
  SELECT l.loc_stanox, l.day, l.n, coalesce(b.n, 0) AS before
  FROM late l CROSS JOIN range(1, 15) d(back) LEFT JOIN late b ON b.loc_stanox = l.loc_stanox AND b.day = l.day - CAST(back AS INTEGER)
  WHERE l.n >= 5 AND l.day - 14 >= (SELECT min(day) FROM m)
)
SELECT loc_stanox, day, n AS late_records, median(before) AS usual_late FROM history GROUP BY ALL HAVING n > 3 * median(before)
"""
