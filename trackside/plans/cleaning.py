"""Mending the values that make the column checks fail, and setting aside what can't be mended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.joins import with_likely_match
from trackside.plans.sqltext import SOURCE_TIMESTAMPS, naive_utc
from trackside.schemas import ACCEPTED_VALUES, CHECKED_COLUMNS, MOVEMENT_NAMES, OFF_ROUTE, STAGED_RENAMES

_SOURCE_NAMES = {staged: name for name, staged in STAGED_RENAMES.items()}
#: The checked columns under the names of the source table, in table order.
CHECKED_NAMES = [_SOURCE_NAMES.get(name, name) for name, _ in CHECKED_COLUMNS]


def accepted_value(name: str) -> Column:
    """The accepted value that a text means but for the case of A-Z and white space around it; else the text."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    meant = F.btrim(F.translate(name, letters, letters.upper()), F.lit(" \t\r\n"))
    return F.when(meant.isin(ACCEPTED_VALUES[name]), meant).otherwise(F.col(name))


def with_known_companies(movements: DataFrame) -> DataFrame:
    """Movements whose missing company is that of their train's other rows, if these agree on one.

    Only the rows without a company are joined; all others pass by without a
    shuffle, however many trains lack one.
    """
    lacks = F.col("toc_id").isNull() & F.col("train_id").isNotNull()
    lacking = movements.where(lacks)
    train = F.xxhash64("train_id")
    known = movements.where("toc_id IS NOT NULL").select("train_id", "toc_id")
    companies = (
        with_likely_match(known, "_asked", train, lacking.select(train))
        .where("_asked")
        .groupBy("train_id")
        .agg(F.min("toc_id").alias("_company"), F.max("toc_id").alias("_other"))
        .where("_company = _other")
    )
    found = lacking.drop("toc_id").join(companies, "train_id", "left").withColumnRenamed("_company", "toc_id")
    return movements.where(~lacks).unionByName(found.select(*movements.columns))


def clean_movements(movements: DataFrame) -> DataFrame:
    """All movements with mended values and ``fault``, the first checked column that is still wrong, or NULL.

    Event types, sources and statuses get the spelling of the accepted value they
    mean, missing companies come from the same train, and a missing off-route flag
    from the status. Rows without a fault pass every column check.
    """
    mended = with_known_companies(movements).withColumns({name: accepted_value(name) for name in ACCEPTED_VALUES})
    status = F.col("variation_status")
    off_route = F.when(status.isin(ACCEPTED_VALUES["variation_status"]), status == OFF_ROUTE)
    mended = mended.withColumn("offroute_ind", F.coalesce("offroute_ind", off_route))
    faults = []
    for name in CHECKED_NAMES:
        wrong = F.col(name).isNull()
        if name in ACCEPTED_VALUES:
            wrong |= ~F.col(name).isin(ACCEPTED_VALUES[name])
        faults.append(F.when(wrong, F.lit(name)))
    return mended.select(*MOVEMENT_NAMES, F.coalesce(*faults).alias("fault"))


def store_cleaned(movements: DataFrame, folder: str) -> None:
    """Write the cleaned movements to a new folder in one pass, the rows with a fault in a partition of their own."""
    cleaned = clean_movements(movements)
    cleaned.withColumn("usable", F.col("fault").isNull()).write.partitionBy("usable").parquet(folder)


def read_cleaned(spark: SparkSession, folder: str, usable: bool | None = None) -> DataFrame:
    """The stored rows with their ``fault``; with ``usable``, only those without a fault or only those with one."""
    stored = spark.read.parquet(folder)
    if usable is not None:
        stored = stored.where(F.col("usable") == usable)
    return stored.select(*MOVEMENT_NAMES, "fault")


def _meant_sql(name: str) -> str:
    meant = f"trim(translate({name}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' ' || chr(9) || chr(10) || chr(13))"
    values = ", ".join(f"'{value}'" for value in ACCEPTED_VALUES[name])
    return f"CASE WHEN {meant} IN ({values}) THEN {meant} ELSE {name} END AS {name}"


CLEAN_MOVEMENTS_SQL = naive_utc(f"""
WITH one AS (
  SELECT train_id AS id, min(toc_id) AS company FROM movements WHERE train_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT toc_id) = 1
), spelt AS (
  SELECT m.* REPLACE ({", ".join(_meant_sql(name) for name in ACCEPTED_VALUES)}, coalesce(toc_id, company) AS toc_id)
  FROM movements m LEFT JOIN one ON train_id = id
), flagged AS (
  SELECT * REPLACE (CASE WHEN offroute_ind IS NULL AND variation_status IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE')
                         THEN variation_status = 'OFF ROUTE' ELSE offroute_ind END AS offroute_ind)
  FROM spelt
)
SELECT *, CASE
  WHEN event_type IS NULL OR event_type NOT IN ('ARRIVAL', 'DEPARTURE') THEN 'event_type'
  WHEN actual_timestamp IS NULL THEN 'actual_timestamp'
  WHEN event_source IS NULL OR event_source NOT IN ('AUTOMATIC', 'MANUAL') THEN 'event_source'
  WHEN train_id IS NULL THEN 'train_id'
  WHEN offroute_ind IS NULL THEN 'offroute_ind'
  WHEN variation_status IS NULL OR variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE') THEN 'variation_status'
  WHEN toc_id IS NULL THEN 'toc_id' END AS fault
FROM flagged
""", SOURCE_TIMESTAMPS)
