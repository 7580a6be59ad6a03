"""Column checks, freshness and data-quality findings for the movement data.

The value checks (not-null and accepted values) over the staged model are all
computed in a single aggregate pass and unpivoted into report rows; the
schema checks come from the DataFrame's schema and read no data. A missing
or mistyped column gives failing rows, never an exception.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackside.functions.digest import row_digest
from trackside.functions.timeparts import utc_date
from trackside.operators.joins import rows_without_match, with_likely_match
from trackside.plans.sqltext import SOURCE_TIMESTAMPS, naive_utc
from trackside.schemas import ACCEPTED_VALUES, CHECKED_COLUMNS, LATE, MOVEMENT_NAMES

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), True),
        T.StructField("check_name", T.StringType(), True),
        T.StructField("failures", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

NOT_NULL = "not_null"
ACCEPTED = "accepted_values"
EXISTS = "column_exists"
TYPE = "column_type"


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _value_check_specs(checks: tuple[str, ...]) -> list[tuple[str, str]]:
    specs: list[tuple[str, str]] = []
    if NOT_NULL in checks:
        specs += [(name, NOT_NULL) for name, _ in CHECKED_COLUMNS]
    if ACCEPTED in checks:
        specs += [(name, ACCEPTED) for name in ACCEPTED_VALUES]
    return specs


def _failure_count(staged: DataFrame, column: str, check: str) -> Column:
    if column not in staged.columns:
        return F.max(F.lit(None).cast("bigint"))
    c = F.col(column)
    if check == NOT_NULL:
        return F.count_if(c.isNull())
    return F.count_if(c.isNotNull() & ~c.cast("string").isin(ACCEPTED_VALUES[column]))


def value_check_counts(staged: DataFrame, checks: tuple[str, ...] = (NOT_NULL, ACCEPTED)) -> DataFrame:
    """One row of failure counts, one column per check, in a single aggregate.

    Works on a batch or a streaming DataFrame (a global streaming aggregate).
    """
    specs = _value_check_specs(checks)
    return staged.agg(
        *[_failure_count(staged, col, chk).alias(f"c{i}") for i, (col, chk) in enumerate(specs)]
    )


def value_check_rows(counts: DataFrame, checks: tuple[str, ...] = (NOT_NULL, ACCEPTED)) -> DataFrame:
    """Unpivot a row of failure counts into (column_name, check_name, failures, status)."""
    specs = _value_check_specs(checks)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.lit(chk).alias("check_name"),
                    F.col(f"c{i}").cast("bigint").alias("failures"),
                )
                for i, (col, chk) in enumerate(specs)
            ]
        )
    )
    return (
        counts.select(rows.alias("r"))
        .select("r.*")
        .withColumn("status", _status(F.col("failures")))
    )


def value_checks(staged: DataFrame, checks: tuple[str, ...] = (NOT_NULL, ACCEPTED)) -> DataFrame:
    """Not-null and accepted-value failures of the checked columns, one pass over the data."""
    return value_check_rows(value_check_counts(staged, checks), checks)


def check_not_null(staged: DataFrame) -> DataFrame:
    """NULL count of each of the seven checked columns (an empty string is not NULL)."""
    return value_checks(staged, (NOT_NULL,))


def check_accepted_values(staged: DataFrame) -> DataFrame:
    """Count of non-NULL values outside each enumerated column's list (exact match)."""
    return value_checks(staged, (ACCEPTED,))


def _schema_rows(staged: DataFrame, check: str) -> DataFrame:
    fields = {f.name: f.dataType for f in staged.schema.fields}
    rows = []
    for name, declared in CHECKED_COLUMNS:
        if check == EXISTS:
            ok = name in fields
        else:
            ok = name in fields and fields[name] == declared
        failures = 0 if ok else 1
        rows.append((name, check, failures, "pass" if ok else "fail"))
    return staged.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def check_column_exists(staged: DataFrame) -> DataFrame:
    """Whether each checked column exists by exact name; reads no values."""
    return _schema_rows(staged, EXISTS)


def check_column_type(staged: DataFrame) -> DataFrame:
    """Whether each checked column exists with its declared type; reads no values."""
    return _schema_rows(staged, TYPE)


def quality_report(staged: DataFrame) -> DataFrame:
    """All 24 declared column checks; every check is evaluated even when others fail."""
    return (
        value_checks(staged)
        .unionByName(check_column_exists(staged))
        .unionByName(check_column_type(staged))
    )


def source_freshness(
    movements: DataFrame,
    as_of: dt.datetime | None = None,
    warn_after_seconds: float = 3600.0,
    error_after_seconds: float = 7200.0,
    ts_col: str = "actual_timestamp",
) -> DataFrame:
    """Age of the newest event time at ``as_of`` (default now), graded pass / warn / error.

    An empty table (no non-NULL time) is an error.
    """
    if as_of is None:
        as_of_col = F.current_timestamp()
    else:
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        as_of_col = F.lit(as_of)
    newest = movements.agg(F.max(ts_col).alias("max_loaded_at"))
    age = (F.unix_micros("as_of") - F.unix_micros("max_loaded_at")).cast("double") / F.lit(1e6)
    return (
        newest.withColumn("as_of", as_of_col)
        .withColumn("age_seconds", age)
        .withColumn(
            "status",
            F.when(F.col("age_seconds").isNull(), "error")
            .when(F.col("age_seconds") <= warn_after_seconds, "pass")
            .when(F.col("age_seconds") <= error_after_seconds, "warn")
            .otherwise("error"),
        )
        .select("max_loaded_at", "as_of", "age_seconds", "status")
    )


def accepted_values_offenders(staged: DataFrame) -> DataFrame:
    """Each unaccepted non-NULL value of the enumerated columns, with its row count.

    The three columns are unpivoted in one pass, so the data is read once.
    """
    present = [c for c in ACCEPTED_VALUES if c in staged.columns]
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    (F.col(c).isNotNull() & ~F.col(c).isin(ACCEPTED_VALUES[c])).alias("bad"),
                )
                for c in present
            ]
        )
    )
    return (
        staged.select(pairs.alias("p"))
        .select("p.*")
        .where("bad")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_lookup_unique(companies: DataFrame) -> DataFrame:
    """Lookup ids listed more than once, with their names sorted by code point."""
    per_name = companies.groupBy("toc_id", "company_name").agg(F.count(F.lit(1)).cast("int").alias("n"))
    grouped = per_name.groupBy("toc_id").agg(
        F.sum("n").cast("bigint").alias("names"),
        F.sort_array(F.collect_list(F.struct("company_name", "n"))).alias("_runs"),
    )
    return grouped.where(F.col("names") > 1).select(
        "toc_id",
        "names",
        F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["company_name"], r["n"]))).alias(
            "company_names"
        ),
    )


def unmatched_company_ids(
    movements: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Movement operator ids with no lookup row (NULL included), with row and LATE counts.

    Counting per id first shrinks the movements to one row per id before the
    anti-join, whatever the table size.
    """
    per_id = movements.groupBy("toc_id").agg(
        F.count(F.lit(1)).alias("movement_rows"),
        F.count_if(F.col("variation_status") == LATE).alias("late_rows"),
    )
    ids = companies.select(F.col("toc_id").alias("_lookup_id")).distinct()
    return rows_without_match(per_id, ids, F.col("toc_id") == F.col("_lookup_id"))


def duplicate_movement_rows(movements: DataFrame) -> DataFrame:
    """Rows repeated exactly in all 29 columns (NULL equals NULL), with their copies."""
    shown = ["train_id", "actual_timestamp", "loc_stanox", "event_type"]
    return (
        movements.groupBy(*shown, row_digest().alias("_row"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*shown, "copies")
    )


# Reference SQL (DuckDB) over ``movements`` and ``operating_companies``.
CHECK_NOT_NULL_SQL = """
SELECT column_name, 'not_null' AS check_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'event_type' AS column_name, count(*) FILTER (WHERE event_type IS NULL) AS failures FROM movements
  UNION ALL SELECT 'actual_timestamp_utc', count(*) FILTER (WHERE actual_timestamp IS NULL) FROM movements
  UNION ALL SELECT 'event_source', count(*) FILTER (WHERE event_source IS NULL) FROM movements
  UNION ALL SELECT 'train_guid', count(*) FILTER (WHERE train_id IS NULL) FROM movements
  UNION ALL SELECT 'offroute_ind', count(*) FILTER (WHERE offroute_ind IS NULL) FROM movements
  UNION ALL SELECT 'variation_status', count(*) FILTER (WHERE variation_status IS NULL) FROM movements
  UNION ALL SELECT 'toc_guid', count(*) FILTER (WHERE toc_id IS NULL) FROM movements
)
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT column_name, 'accepted_values' AS check_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'event_type' AS column_name,
         count(*) FILTER (WHERE event_type NOT IN ('ARRIVAL', 'DEPARTURE')) AS failures FROM movements
  UNION ALL SELECT 'event_source',
         count(*) FILTER (WHERE event_source NOT IN ('AUTOMATIC', 'MANUAL')) FROM movements
  UNION ALL SELECT 'variation_status',
         count(*) FILTER (WHERE variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE')) FROM movements
)
"""

_SCHEMA_ROWS = """
SELECT * FROM (VALUES ('event_type'), ('actual_timestamp_utc'), ('event_source'), ('train_guid'),
                      ('offroute_ind'), ('variation_status'), ('toc_guid')) AS t(column_name)
"""

CHECK_COLUMN_EXISTS_SQL = (
    "SELECT column_name, 'column_exists' AS check_name, CAST(0 AS BIGINT) AS failures, 'pass' AS status FROM ("
    + _SCHEMA_ROWS
    + ")"
)

CHECK_COLUMN_TYPE_SQL = (
    "SELECT column_name, 'column_type' AS check_name, CAST(0 AS BIGINT) AS failures, 'pass' AS status FROM ("
    + _SCHEMA_ROWS
    + ")"
)

QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"({q})" for q in [CHECK_NOT_NULL_SQL, CHECK_ACCEPTED_VALUES_SQL, CHECK_COLUMN_EXISTS_SQL, CHECK_COLUMN_TYPE_SQL]
)

ACCEPTED_VALUES_OFFENDERS_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'event_type' AS column_name, event_type AS value FROM movements
  WHERE event_type NOT IN ('ARRIVAL', 'DEPARTURE')
  UNION ALL SELECT 'event_source', event_source FROM movements
  WHERE event_source NOT IN ('AUTOMATIC', 'MANUAL')
  UNION ALL SELECT 'variation_status', variation_status FROM movements
  WHERE variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE')
) GROUP BY ALL
"""

CHECK_LOOKUP_UNIQUE_SQL = """
SELECT toc_id, count(*) AS names, list_sort(list(company_name)) AS company_names
FROM operating_companies GROUP BY toc_id HAVING count(*) > 1
"""

UNMATCHED_COMPANY_IDS_SQL = """
SELECT toc_id, count(*) AS movement_rows,
       count(CASE WHEN variation_status = 'LATE' THEN 1 END) AS late_rows
FROM movements m
WHERE NOT EXISTS (SELECT 1 FROM operating_companies c WHERE c.toc_id = m.toc_id)
GROUP BY toc_id
"""

DUPLICATE_MOVEMENT_ROWS_SQL = naive_utc("""
SELECT train_id, actual_timestamp, loc_stanox, event_type, copies FROM (
  SELECT *, count(*) AS copies FROM movements GROUP BY ALL HAVING count(*) > 1)
""", ["actual_timestamp"])


# A correction re-reports an earlier movement: the same train, location,
# event type and planned time, with correction_ind set and a moved actual time.
CORRECTION_KEY = ["train_id", "loc_stanox", "event_type", "planned_timestamp"]


def correction_summary(movements: DataFrame) -> DataFrame:
    """Per UTC day: correction records, how many match an original report, and how far they move it.

    Every correction counts on the day of its own time, or on a NULL day. It
    matches if an original report has the same key, all parts filled; the shift
    is measured from the earliest such report. Only the few corrections and the
    originals with their keys are joined.
    """
    micros = F.unix_micros("actual_timestamp")
    corrections = (
        movements.where("correction_ind")
        .groupBy(utc_date("actual_timestamp").alias("actual_date"), *CORRECTION_KEY)
        .agg(
            F.count("*").alias("n"),
            F.count(micros).alias("timed"),
            F.sum(micros).alias("sum"),
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
        )
    )
    originals = (
        movements.where("NOT correction_ind AND actual_timestamp IS NOT NULL")
        .join(corrections.select(*CORRECTION_KEY).distinct(), CORRECTION_KEY, "left_semi")
        .groupBy(*CORRECTION_KEY)
        .agg(F.min(micros).alias("original"))
    )
    matched = F.col("original").isNotNull()
    shifted = F.when(matched, F.col("timed"))
    widest = F.greatest(F.abs(F.col("first") - F.col("original")), F.abs(F.col("last") - F.col("original")))
    return (
        corrections.join(originals, CORRECTION_KEY, "left")
        .groupBy("actual_date")
        .agg(
            F.sum("n").cast("bigint").alias("corrections"),
            F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).cast("bigint").alias("matched"),
            (
                F.sum(F.col("sum") - F.col("timed") * F.col("original"))
                / F.when(F.sum(shifted) > 0, F.sum(shifted))
                / F.lit(1e6)
            ).alias("avg_shift_seconds"),
            (F.max(widest) / F.lit(1e6)).alias("max_abs_shift_seconds"),
        )
    )


CORRECTION_SUMMARY_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', actual_timestamp) AS DATE) AS actual_date,
         train_id, loc_stanox, event_type, planned_timestamp, epoch_us(actual_timestamp) AS moved
  FROM movements WHERE correction_ind
), o AS (
  SELECT train_id, loc_stanox, event_type, planned_timestamp, min(epoch_us(actual_timestamp)) AS original
  FROM movements WHERE NOT correction_ind AND actual_timestamp IS NOT NULL GROUP BY ALL
)
SELECT actual_date, count(*) AS corrections, count(original) AS matched,
       sum(moved - original) / count(moved - original) / 1e6 AS avg_shift_seconds,
       max(abs(moved - original)) / 1e6 AS max_abs_shift_seconds
FROM c LEFT JOIN o USING (train_id, loc_stanox, event_type, planned_timestamp) GROUP BY 1
"""


def apply_corrections(movements: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Movements with each corrected report replaced by its latest correction, and repeated rows once.

    A report is known by ``CORRECTION_KEY``; a row with a NULL part stays as it
    is. Corrections that tie for the latest time all stay, a NULL time is the
    earliest. Only rows that may be repeated or corrected are shuffled whole; hashes
    tell them from the others. With ``keep_repeats``, for callers to whom they
    make no difference, repeated rows stay and only the columns in use are read.
    """
    key, row = F.xxhash64(*CORRECTION_KEY), F.xxhash64(*MOVEMENT_NAMES)
    latest = (
        movements.where("correction_ind")
        .dropna(subset=CORRECTION_KEY)
        .groupBy(*CORRECTION_KEY)
        .agg(F.max("actual_timestamp").alias("_latest"), F.lit(True).alias("_corrected"))
    )
    rows = with_likely_match(movements.select(*MOVEMENT_NAMES), "_unsure", key, latest.select(key))
    if not keep_repeats:
        repeated = movements.groupBy(row.alias("_row")).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        rows = with_likely_match(rows, "_repeated", row, repeated.select("_row"))
        rows = rows.withColumn("_unsure", F.col("_unsure") | F.col("_repeated"))
    unsure = rows.where("_unsure").select(*MOVEMENT_NAMES)
    current = F.col("correction_ind") & F.col("actual_timestamp").eqNullSafe(F.col("_latest"))
    settled = (
        (unsure if keep_repeats else unsure.distinct())
        .join(latest, CORRECTION_KEY, "left")
        .where(F.col("_corrected").isNull() | F.coalesce(current, F.lit(False)))
        .select(*MOVEMENT_NAMES)
    )
    return rows.where("NOT _unsure").select(*MOVEMENT_NAMES).unionByName(settled)


APPLY_CORRECTIONS_SQL = naive_utc("""
WITH d AS (SELECT DISTINCT * FROM movements), latest AS (
  SELECT train_id, loc_stanox, event_type, planned_timestamp, max(actual_timestamp) AS at
  FROM d WHERE correction_ind GROUP BY ALL
)
SELECT d.* FROM d LEFT JOIN latest l
  ON d.train_id = l.train_id AND d.loc_stanox = l.loc_stanox AND d.event_type = l.event_type
 AND d.planned_timestamp = l.planned_timestamp
WHERE l.train_id IS NULL OR (d.correction_ind AND d.actual_timestamp IS NOT DISTINCT FROM l.at)
""", SOURCE_TIMESTAMPS)
