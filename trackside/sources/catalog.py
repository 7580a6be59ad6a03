"""Publishing the lookup and the nine models as catalog objects.

The lookup becomes a table in namespace ``seed``; the models become views in
``staging``, ``intermediate`` and ``reporting`` over the stored movements
table's location. Views are SQL text evaluated on every read, so a later load
shows up without republishing, and persistent views may only refer to
persistent objects, which is why the source is addressed by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NAMESPACES = ("seed", "staging", "intermediate", "reporting")

OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("namespace", T.StringType(), True),
        T.StructField("object_name", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
    ]
)

# UTC calendar parts from epoch microseconds, whatever the session zone.
_UTC_DATE = "date_from_unix_date(CAST(floor(unix_micros({ts}) / 86400000000) AS INT))"
_UTC_HOUR = (
    "CASE WHEN {ts} IS NOT NULL THEN format_string('%02d:00:00', "
    "CAST(floor(pmod(unix_micros({ts}), 86400000000) / 3600000000) AS INT)) END"
)


def _quote_path(path: str) -> str:
    return path.replace("`", "``")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def view_definitions(movements_path: str) -> list[tuple[str, str, str]]:
    """(namespace, view name, SELECT text) of the nine models, in build order."""
    src = f"parquet.`{_quote_path(movements_path)}`"
    ts = "actual_timestamp_utc"
    date = _UTC_DATE.format(ts=ts)
    hour = _UTC_HOUR.format(ts=ts)
    top = (
        "SELECT {key}, count(*) AS {out} FROM reporting.fct_movements "
        "WHERE variation_status = '{status}' GROUP BY {key} "
        "ORDER BY {out} DESC, {key} ASC NULLS LAST LIMIT 1"
    )
    return [
        (
            "staging",
            "stg_movements",
            "SELECT event_type, gbtt_timestamp AS gbtt_timestamp_utc, original_loc_stanox, "
            "planned_timestamp AS planned_timestamp_utc, timetable_variation, "
            "original_loc_timestamp AS original_loc_timestamp_utc, current_train_id AS current_train_guid, "
            "delay_monitoring_point, next_report_run_time, reporting_stanox, "
            "actual_timestamp AS actual_timestamp_utc, correction_ind, event_source, train_file_address, "
            "platform, division_code, train_terminated, train_id AS train_guid, offroute_ind, "
            "variation_status, train_service_code, toc_id AS toc_guid, loc_stanox, auto_expected, "
            f"direction_ind, route, planned_event_type, next_report_stanox, line_ind FROM {src}",
        ),
        (
            "staging",
            "stg_operating_companies",
            "SELECT toc_id, company_name FROM seed.operating_companies",
        ),
        (
            "intermediate",
            "join_companies",
            "SELECT m.event_type, m.actual_timestamp_utc, m.event_source, m.train_guid, "
            "m.variation_status, m.toc_guid, c.company_name "
            "FROM staging.stg_movements m LEFT JOIN staging.stg_operating_companies c "
            "ON m.toc_guid = c.toc_id",
        ),
        (
            "reporting",
            "fct_movements",
            "SELECT event_type, actual_timestamp_utc, event_source, train_guid, toc_guid, company_name, "
            "variation_status FROM intermediate.join_companies",
        ),
        (
            "reporting",
            "most_late_company",
            top.format(key="company_name", out="count_late_train", status="LATE"),
        ),
        (
            "reporting",
            "most_on_time_company",
            top.format(key="company_name", out="count_on_time_train", status="ON TIME"),
        ),
        (
            "reporting",
            "most_off_route_train",
            top.format(key="train_guid", out="count_off_route", status="OFF ROUTE"),
        ),
        (
            "reporting",
            "peak_late_hour_per_day",
            "SELECT actual_date, actual_hour, variation_status, record_count FROM ("
            " SELECT *, row_number() OVER (PARTITION BY actual_date"
            "  ORDER BY record_count DESC, actual_hour ASC NULLS LAST) AS rn FROM ("
            f"  SELECT {date} AS actual_date, {hour} AS actual_hour, variation_status,"
            "   count(*) AS record_count FROM reporting.fct_movements"
            "   WHERE variation_status = 'LATE' GROUP BY 1, 2, 3)) WHERE rn = 1",
        ),
        (
            "reporting",
            "never_late_or_off_route",
            "SELECT train_guid, company_name FROM reporting.fct_movements "
            "GROUP BY train_guid, company_name "
            "HAVING count_if(variation_status IN ('LATE', 'OFF ROUTE')) = 0",
        ),
    ]


MODEL_NAMES = [name for _, name, _ in view_definitions("x")]


def publish_views(
    spark: SparkSession,
    movements_path: str,
    companies_path: str,
    catalog_dir: str,
    companies_format: str = "parquet",
    companies_options: dict[str, str] | None = None,
) -> DataFrame:
    """Create the four namespaces (if missing), the seed table and the nine views.

    ``catalog_dir`` holds the namespaces' own folders. Publishing again
    replaces each object with the same definition. Returns one row per
    published object: (namespace, object_name, kind).
    """
    for ns in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION {_literal(f'{catalog_dir}/{ns}.db')}")
    options = {"path": companies_path, **(companies_options or {})}
    opts = ", ".join(f"{_literal(k)} {_literal(v)}" for k, v in options.items())
    if spark.catalog.tableExists("seed.operating_companies"):
        if spark.catalog.getTable("seed.operating_companies").tableType == "MANAGED":
            raise ValueError("seed.operating_companies holds data of its own; move it before publishing")
        # An external table: only its entry goes, the files stay.
        spark.sql("DROP TABLE seed.operating_companies")
    spark.sql(
        "CREATE TABLE seed.operating_companies (toc_id STRING, company_name STRING) "
        f"USING {companies_format} OPTIONS ({opts})"
    )
    for ns, name, select in view_definitions(movements_path):
        spark.sql(f"CREATE OR REPLACE VIEW {ns}.{name} AS {select}")
    rows = [("seed", "operating_companies", "table")] + [
        (ns, name, "view") for ns, name, _ in view_definitions(movements_path)
    ]
    return spark.createDataFrame(rows, OBJECTS_SCHEMA)


def published(spark: SparkSession) -> DataFrame:
    """The objects currently in the four namespaces, as (namespace, object_name, kind)."""
    rows = []
    for ns in NAMESPACES:
        if not spark.catalog.databaseExists(ns):
            continue
        for t in spark.catalog.listTables(ns):
            kind = "view" if t.tableType.upper() == "VIEW" else "table"
            rows.append((ns, t.name, kind))
    return spark.createDataFrame(rows, OBJECTS_SCHEMA)
