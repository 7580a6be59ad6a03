"""Staged, joined and fact models of the movement data.

Each model is a plain ``DataFrame -> DataFrame`` function. Composed, they form
one lazy plan: Catalyst prunes the 29 source columns to the few a report
reads and pushes report filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.plans.sqltext import naive_utc
from trackside.schemas import FACT_NAMES, JOINED_NAMES, MOVEMENT_NAMES, MOVEMENTS_SCHEMA, STAGED_RENAMES


def stage_movements(movements: DataFrame) -> DataFrame:
    """All rows and the 29 columns in table order; seven renamed, nothing cast or cleaned."""
    return movements.select(*[F.col(n).alias(STAGED_RENAMES.get(n, n)) for n in MOVEMENT_NAMES])


def with_all_columns(movements: DataFrame) -> DataFrame:
    """The 29 columns in table order, NULL where the table lacks one."""
    return movements.select(
        *[
            F.col(f.name) if f.name in movements.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in MOVEMENTS_SCHEMA.fields
        ]
    )


def stage_available(movements: DataFrame) -> DataFrame:
    """The columns that a table has, staged names for the seven renamed ones; for checks of the table itself."""
    return movements.withColumnsRenamed(STAGED_RENAMES)


def stage_companies(companies: DataFrame) -> DataFrame:
    """The company lookup's two columns; repeated ids are kept (no de-duplication)."""
    return companies.select("toc_id", "company_name")


def join_companies(staged_movements: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """Left join on the operator id, narrowed to seven columns.

    Ids compare exactly (case, spaces, leading zeros). An id listed twice in
    the lookup yields two rows; unknown or NULL ids keep a NULL company.
    """
    m = staged_movements.select(
        "event_type", "actual_timestamp_utc", "event_source", "train_guid", "variation_status", "toc_guid"
    )
    c = staged_companies.select(F.col("toc_id").alias("_lookup_id"), "company_name")
    joined = m.join(c, F.col("toc_guid") == F.col("_lookup_id"), "left")
    return joined.select(*JOINED_NAMES)


def fact_movements(joined: DataFrame) -> DataFrame:
    """The movement fact: the joined model in report column order."""
    return joined.select(*FACT_NAMES)


def build_fact(movements: DataFrame, companies: DataFrame) -> DataFrame:
    """Source movements and lookup to the fact in one plan."""
    return fact_movements(join_companies(stage_movements(movements), stage_companies(companies)))


def join_companies_keep(movements: DataFrame, companies: DataFrame, extra: list[str]) -> DataFrame:
    """Source movements joined to the lookup as the fact does, keeping extra source columns.

    Used by reports that need columns the fact drops (minutes late, location).
    """
    m = movements.select("variation_status", "toc_id", "train_id", "actual_timestamp", *extra)
    c = companies.select(F.col("toc_id").alias("_lookup_id"), "company_name")
    joined = m.join(c, F.col("toc_id") == F.col("_lookup_id"), "left")
    return joined.drop("_lookup_id")


# Reference SQL (DuckDB) for the models, over the source tables registered
# under their own names; timestamps come out as UTC wall-clock values.
STG_MOVEMENTS_SQL = naive_utc("""
SELECT event_type, gbtt_timestamp AS gbtt_timestamp_utc, original_loc_stanox,
       planned_timestamp AS planned_timestamp_utc, timetable_variation,
       original_loc_timestamp AS original_loc_timestamp_utc,
       current_train_id AS current_train_guid, delay_monitoring_point, next_report_run_time,
       reporting_stanox, actual_timestamp AS actual_timestamp_utc, correction_ind, event_source,
       train_file_address, platform, division_code, train_terminated, train_id AS train_guid,
       offroute_ind, variation_status, train_service_code, toc_id AS toc_guid, loc_stanox,
       auto_expected, direction_ind, route, planned_event_type, next_report_stanox, line_ind
FROM movements
""", ["gbtt_timestamp_utc", "planned_timestamp_utc", "original_loc_timestamp_utc", "actual_timestamp_utc"])

STG_OPERATING_COMPANIES_SQL = "SELECT toc_id, company_name FROM operating_companies"

JOIN_COMPANIES_SQL = naive_utc("""
SELECT m.event_type, m.actual_timestamp AS actual_timestamp_utc, m.event_source,
       m.train_id AS train_guid, m.variation_status, m.toc_id AS toc_guid, c.company_name
FROM movements m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id
""", ["actual_timestamp_utc"])

FCT_MOVEMENTS_SQL = naive_utc("""
SELECT m.event_type, m.actual_timestamp AS actual_timestamp_utc, m.event_source,
       m.train_id AS train_guid, m.toc_id AS toc_guid, c.company_name, m.variation_status
FROM movements m LEFT JOIN operating_companies c ON m.toc_id = c.toc_id
""", ["actual_timestamp_utc"])
