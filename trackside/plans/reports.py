"""The punctuality reports over the movement fact.

All reports count movement *records*, not distinct trains, over all history.
A lookup id listed twice credits both companies; unknown ids fall into one
NULL company, which can win. Ties go to the smallest key (NULLs last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators import aggregates, filters, ranking
from trackside.plans.sqltext import naive_utc
from trackside.schemas import DISQUALIFYING_STATUSES, LATE, OFF_ROUTE, ON_TIME


def _top_count(fact: DataFrame, status: str, key: str, out: str, k: int = 1) -> DataFrame:
    counts = (
        filters.filter_status(fact, status)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(out))
    )
    return ranking.top_k(counts, out, [key], k)


def most_late_company(fact: DataFrame) -> DataFrame:
    """The company with the most LATE records; EARLY is not late. No LATE rows: no row."""
    return _top_count(fact, LATE, "company_name", "count_late_train")


def most_on_time_company(fact: DataFrame) -> DataFrame:
    """The company with the most ON TIME records (a count, not a rate)."""
    return _top_count(fact, ON_TIME, "company_name", "count_on_time_train")


def most_off_route_train(fact: DataFrame) -> DataFrame:
    """The train with the most OFF ROUTE records, judged by the status text."""
    return _top_count(fact, OFF_ROUTE, "train_guid", "count_off_route")


def top_late_companies(fact: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` companies with the most LATE records, largest first."""
    return _top_count(fact, LATE, "company_name", "count_late_train", k)


def late_hour_counts(fact: DataFrame) -> DataFrame:
    """Hourly counts of LATE records: (actual_date, actual_hour, variation_status, record_count)."""
    return aggregates.count_by_date_hour(filters.filter_status(fact, LATE))


def peak_late_hour_per_day(fact: DataFrame) -> DataFrame:
    """Each day's UTC hour with the most LATE records; days without LATE rows are absent.

    The sort the report SQL places before its window is left out: it does not
    change which rows win and would cost Spark an extra range shuffle.
    """
    best = ranking.top_per_group(
        late_hour_counts(fact), ["actual_date"], "record_count", ["actual_hour"]
    )
    return best.select("actual_date", "actual_hour", "variation_status", "record_count")


def rank_hours(fact: DataFrame) -> DataFrame:
    """LATE hour counts numbered 1, 2, ... within each day by descending count."""
    ranked = ranking.rank_within(
        late_hour_counts(fact), ["actual_date"], "record_count", ["actual_hour"], "rn"
    )
    return ranked.select("actual_date", "actual_hour", "variation_status", "record_count", "rn")


def top_hour_per_date_status(fact: DataFrame) -> DataFrame:
    """For each (date, status), the hour with the most records."""
    best = ranking.top_per_group(
        aggregates.count_by_date_hour(fact),
        ["actual_date", "variation_status"],
        "record_count",
        ["actual_hour"],
    )
    return best.select("actual_date", "variation_status", "actual_hour", "record_count")


def sorted_late_hour_counts(fact: DataFrame) -> DataFrame:
    """LATE hour counts from busiest hour down (the row order is the result)."""
    return ranking.sort_desc(late_hour_counts(fact), "record_count", ["actual_date", "actual_hour"])


def status_lists(fact: DataFrame) -> DataFrame:
    """(train_guid, company_name, variation_statuses) with sorted, repeated statuses."""
    return aggregates.collect_statuses(fact)


def clean_status_lists(fact: DataFrame) -> DataFrame:
    """Status lists holding no LATE or OFF ROUTE element (empty lists kept)."""
    runs = aggregates.status_runs(fact)
    return aggregates.expand_runs(runs.where(~F.exists("_runs", lambda r: r["s"].isin(DISQUALIFYING_STATUSES))))


def unnest_status_lists(fact: DataFrame) -> DataFrame:
    """What the status lists hold, one row per status: (train_guid, company_name, status).

    These are the fact's own rows, so no list is built.
    """
    return fact.where(F.col("variation_status").isNotNull()).select(
        "train_guid", "company_name", F.col("variation_status").alias("status")
    )


def status_run_lengths(fact: DataFrame) -> DataFrame:
    """Per (train, company) pair, each status with its number of records.

    It tells what the status lists tell in a size that doesn't grow with the
    records of a pair. NULL is a value in all three columns.
    """
    return fact.groupBy("train_guid", "company_name", "variation_status").agg(F.count("*").alias("records"))


def never_late_or_off_route(fact: DataFrame) -> DataFrame:
    """(train, company) pairs with no LATE or OFF ROUTE record.

    EARLY and NULL statuses do not disqualify. Same rows as collecting each
    pair's statuses and testing the list with ``NOT EXISTS``, but as one
    partial-aggregated count, with no per-group array.
    """
    bad = aggregates.count_matching_by_group(
        fact, ("train_guid", "company_name"), DISQUALIFYING_STATUSES
    )
    return bad.where(F.col("bad_records") == 0).select("train_guid", "company_name")


def trains_with_late_or_off_route(fact: DataFrame) -> DataFrame:
    """(train, company) pairs with at least one LATE or OFF ROUTE record, and how many."""
    bad = aggregates.count_matching_by_group(
        fact, ("train_guid", "company_name"), DISQUALIFYING_STATUSES
    )
    return bad.where(F.col("bad_records") > 0)


# Reference SQL (DuckDB) over the source tables ``movements`` and
# ``operating_companies``. Ties are broken as in the library.
FACT_CTE = """
WITH fact AS (
  SELECT m.event_type, m.actual_timestamp AS actual_timestamp_utc, m.event_source,
         m.train_id AS train_guid, m.toc_id AS toc_guid, c.company_name, m.variation_status
  FROM movements m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id
)
"""

MOST_LATE_COMPANY_SQL = FACT_CTE + """
SELECT company_name, count(*) AS count_late_train FROM fact
WHERE variation_status = 'LATE' GROUP BY company_name
ORDER BY count_late_train DESC, company_name ASC NULLS LAST LIMIT 1
"""

MOST_ON_TIME_COMPANY_SQL = FACT_CTE + """
SELECT company_name, count(*) AS count_on_time_train FROM fact
WHERE variation_status = 'ON TIME' GROUP BY company_name
ORDER BY count_on_time_train DESC, company_name ASC NULLS LAST LIMIT 1
"""

MOST_OFF_ROUTE_TRAIN_SQL = FACT_CTE + """
SELECT train_guid, count(*) AS count_off_route FROM fact
WHERE variation_status = 'OFF ROUTE' GROUP BY train_guid
ORDER BY count_off_route DESC, train_guid ASC NULLS LAST LIMIT 1
"""

TOP_LATE_COMPANY_SQL = MOST_LATE_COMPANY_SQL

LATE_HOUR_COUNTS_CTE = FACT_CTE + """
, late_hours AS (
  SELECT CAST(timezone('UTC', actual_timestamp_utc) AS DATE) AS actual_date,
         strftime(timezone('UTC', actual_timestamp_utc), '%H:00:00') AS actual_hour,
         variation_status, count(*) AS record_count
  FROM fact WHERE variation_status = 'LATE' GROUP BY ALL
)
"""

PEAK_LATE_HOUR_PER_DAY_SQL = LATE_HOUR_COUNTS_CTE + """
SELECT actual_date, actual_hour, variation_status, record_count FROM (
  SELECT *, row_number() OVER (PARTITION BY actual_date
                               ORDER BY record_count DESC, actual_hour ASC NULLS LAST) AS rn
  FROM late_hours) WHERE rn = 1
"""

RANK_HOURS_SQL = LATE_HOUR_COUNTS_CTE + """
SELECT actual_date, actual_hour, variation_status, record_count,
       CAST(row_number() OVER (PARTITION BY actual_date
                               ORDER BY record_count DESC, actual_hour ASC NULLS LAST) AS INTEGER) AS rn
FROM late_hours
"""

SORTED_LATE_HOUR_COUNTS_SQL = LATE_HOUR_COUNTS_CTE + """
SELECT actual_date, actual_hour, variation_status, record_count FROM late_hours
ORDER BY record_count DESC, actual_date ASC NULLS LAST, actual_hour ASC NULLS LAST
"""

COUNT_BY_DATE_HOUR_SQL = FACT_CTE + """
SELECT CAST(timezone('UTC', actual_timestamp_utc) AS DATE) AS actual_date,
       strftime(timezone('UTC', actual_timestamp_utc), '%H:00:00') AS actual_hour,
       variation_status, count(*) AS record_count
FROM fact GROUP BY ALL
"""

TOP_HOUR_PER_DATE_STATUS_SQL = """
SELECT actual_date, variation_status, actual_hour, record_count FROM (
  SELECT *, row_number() OVER (PARTITION BY actual_date, variation_status
                               ORDER BY record_count DESC, actual_hour ASC NULLS LAST) AS rn
  FROM (""" + COUNT_BY_DATE_HOUR_SQL + """)) WHERE rn = 1
"""

COUNT_BY_KEY_SQL = FACT_CTE + """
SELECT company_name, count(variation_status) AS status_count FROM fact GROUP BY company_name
"""

STATUS_LISTS_SQL = FACT_CTE + """
SELECT train_guid, company_name,
       list_sort(coalesce(list(variation_status) FILTER (WHERE variation_status IS NOT NULL),
                          CAST([] AS VARCHAR[]))) AS variation_statuses
FROM fact GROUP BY train_guid, company_name
"""

CLEAN_STATUS_LISTS_SQL = """
SELECT * FROM (""" + STATUS_LISTS_SQL + """) g
WHERE NOT EXISTS (SELECT 1 FROM unnest(g.variation_statuses) AS u(s) WHERE u.s IN ('LATE', 'OFF ROUTE'))
"""

UNNEST_STATUS_LISTS_SQL = FACT_CTE + """
SELECT train_guid, company_name, variation_status AS status FROM fact
WHERE variation_status IS NOT NULL
"""

STATUS_RUN_LENGTHS_SQL = FACT_CTE + """
SELECT train_guid, company_name, variation_status, count(*) AS records FROM fact GROUP BY ALL
"""

NEVER_LATE_OR_OFF_ROUTE_SQL = """
SELECT train_guid, company_name FROM (""" + CLEAN_STATUS_LISTS_SQL + """)
"""

TRAINS_WITH_LATE_OR_OFF_ROUTE_SQL = FACT_CTE + """
SELECT train_guid, company_name,
       count(CASE WHEN variation_status IN ('LATE', 'OFF ROUTE') THEN 1 END) AS bad_records
FROM fact GROUP BY train_guid, company_name
HAVING count(CASE WHEN variation_status IN ('LATE', 'OFF ROUTE') THEN 1 END) > 0
"""


def fact_filter_sql(where: str) -> str:
    """Reference SQL for a filter over the fact."""
    return naive_utc(FACT_CTE + f"SELECT * FROM fact WHERE {where}", ["actual_timestamp_utc"])


LATEST_DAY_FACT_SQL = fact_filter_sql(
    "CAST(timezone('UTC', actual_timestamp_utc) AS DATE) = "
    "(SELECT max(CAST(timezone('UTC', actual_timestamp) AS DATE)) FROM movements)"
)
