"""Fixed schemas, column names and value lists of the movement data.

Schemas are declared, never inferred: operator ids carry leading zeros
("06") that inference would turn into numbers, and CSV landing files bind
columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of a movement report, in table order, with their types.
MOVEMENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("event_type", T.StringType()),
    ("gbtt_timestamp", T.TimestampType()),
    ("original_loc_stanox", T.StringType()),
    ("planned_timestamp", T.TimestampType()),
    ("timetable_variation", T.LongType()),
    ("original_loc_timestamp", T.TimestampType()),
    ("current_train_id", T.StringType()),
    ("delay_monitoring_point", T.BooleanType()),
    ("next_report_run_time", T.StringType()),
    ("reporting_stanox", T.StringType()),
    ("actual_timestamp", T.TimestampType()),
    ("correction_ind", T.BooleanType()),
    ("event_source", T.StringType()),
    ("train_file_address", T.StringType()),
    ("platform", T.StringType()),
    ("division_code", T.StringType()),
    ("train_terminated", T.BooleanType()),
    ("train_id", T.StringType()),
    ("offroute_ind", T.BooleanType()),
    ("variation_status", T.StringType()),
    ("train_service_code", T.StringType()),
    ("toc_id", T.StringType()),
    ("loc_stanox", T.StringType()),
    ("auto_expected", T.BooleanType()),
    ("direction_ind", T.StringType()),
    ("route", T.StringType()),
    ("planned_event_type", T.StringType()),
    ("next_report_stanox", T.StringType()),
    ("line_ind", T.StringType()),
]

MOVEMENT_NAMES: list[str] = [name for name, _ in MOVEMENT_COLUMNS]

MOVEMENTS_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in MOVEMENT_COLUMNS]
)

# The stored table adds the UTC day of actual_timestamp as its partition column.
PARTITION_COLUMN = "actual_date"

STORED_MOVEMENTS_SCHEMA = T.StructType(
    MOVEMENTS_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.DateType(), True)]
)

COMPANIES_SCHEMA = T.StructType(
    [
        T.StructField("toc_id", T.StringType(), True),
        T.StructField("company_name", T.StringType(), True),
    ]
)

# Staging renames: timestamps gain a _utc suffix (values are not shifted) and
# the three identifiers become *_guid.
STAGED_RENAMES: dict[str, str] = {
    "gbtt_timestamp": "gbtt_timestamp_utc",
    "planned_timestamp": "planned_timestamp_utc",
    "original_loc_timestamp": "original_loc_timestamp_utc",
    "actual_timestamp": "actual_timestamp_utc",
    "current_train_id": "current_train_guid",
    "train_id": "train_guid",
    "toc_id": "toc_guid",
}

STAGED_NAMES: list[str] = [STAGED_RENAMES.get(n, n) for n in MOVEMENT_NAMES]

# Status texts used by the reports; comparisons are exact (case and spaces).
LATE = "LATE"
ON_TIME = "ON TIME"
EARLY = "EARLY"
OFF_ROUTE = "OFF ROUTE"
DISQUALIFYING_STATUSES = [LATE, OFF_ROUTE]

# Accepted values of the three enumerated columns of the staged movements.
ACCEPTED_VALUES: dict[str, list[str]] = {
    "event_type": ["ARRIVAL", "DEPARTURE"],
    "event_source": ["AUTOMATIC", "MANUAL"],
    "variation_status": ["ON TIME", "EARLY", "LATE", "OFF ROUTE"],
}

# The seven checked columns of the staged movements and their declared types.
CHECKED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("event_type", T.StringType()),
    ("actual_timestamp_utc", T.TimestampType()),
    ("event_source", T.StringType()),
    ("train_guid", T.StringType()),
    ("offroute_ind", T.BooleanType()),
    ("variation_status", T.StringType()),
    ("toc_guid", T.StringType()),
]

# Column order of the joined (intermediate) model and of the fact model.
JOINED_NAMES = [
    "event_type",
    "actual_timestamp_utc",
    "event_source",
    "train_guid",
    "variation_status",
    "toc_guid",
    "company_name",
]
FACT_NAMES = [
    "event_type",
    "actual_timestamp_utc",
    "event_source",
    "train_guid",
    "toc_guid",
    "company_name",
    "variation_status",
]


def ddl(schema: T.StructType) -> str:
    """DDL text of a schema, for readers that take a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
