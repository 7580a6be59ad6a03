"""The operating-company lookup, loaded from its seed CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackside.schemas import COMPANIES_SCHEMA

SEED_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """Both columns as text exactly as written once quoting is undone.

    The schema is given, never inferred: inference would read the id "06" as
    the number 6. Repeated ids are kept.
    """
    return spark.read.schema(COMPANIES_SCHEMA).options(**SEED_READ_OPTIONS).csv(path)
