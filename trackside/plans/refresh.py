"""The hourly model build: publish the models, count them, run the column checks."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.plans import models, reports
from trackside.plans.quality import quality_report
from trackside.schemas import CHECKED_COLUMNS, STAGED_RENAMES
from trackside.sources.catalog import publish_views
from trackside.sources.tables import read_companies, read_movements_as_stored

log = logging.getLogger(__name__)


def model_row_counts(movements: DataFrame, companies: DataFrame) -> DataFrame:
    """Rows of each of the nine models over the given tables, in one Spark job."""
    staged, lookup = models.stage_movements(movements), models.stage_companies(companies)
    joined = models.join_companies(staged, lookup)
    fact = models.fact_movements(joined)
    built = {
        "stg_movements": staged,
        "stg_operating_companies": lookup,
        "join_companies": joined,
        "fct_movements": fact,
        "most_late_company": reports.most_late_company(fact),
        "most_on_time_company": reports.most_on_time_company(fact),
        "most_off_route_train": reports.most_off_route_train(fact),
        "peak_late_hour_per_day": reports.peak_late_hour_per_day(fact),
        "never_late_or_off_route": reports.never_late_or_off_route(fact),
    }
    counts = [
        model.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        for name, model in built.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh_models(spark: SparkSession, tables_dir: str, catalog_dir: str) -> tuple[DataFrame, DataFrame]:
    """Publish the nine models, and return their row counts and the 24 column checks.

    The movements are read once: the few columns that the models and checks use
    are stored below ``catalog_dir``, so a load in between can't mix two states of
    the table. A column that the table lacks is NULL in the counts and fails its checks.
    """
    folder = tables_dir.rstrip("/")
    publish_views(spark, f"{folder}/movements.parquet", f"{folder}/operating_companies.parquet", catalog_dir)
    source = read_movements_as_stored(spark, folder)
    used = [name for name in source.columns if STAGED_RENAMES.get(name, name) in dict(CHECKED_COLUMNS)] or source.columns
    snapshot = f"{catalog_dir}/build-{uuid.uuid4().hex[:12]}"
    source.select(*used).write.parquet(snapshot)
    movements = spark.read.parquet(snapshot)
    counts = model_row_counts(models.with_all_columns(movements), read_companies(spark, folder))
    return counts, quality_report(models.stage_available(movements))


HISTORY = "built_at timestamp, column_name string, check_name string, failures long, status string, build_ok boolean, build string"


def record_build(spark: SparkSession, tables_dir: str, catalog_dir: str, history_path: str, built_at: dt.datetime) -> DataFrame:
    """Build the models as ``refresh_models`` does, store the outcome of the checks under ``built_at``, and return the row counts.

    All 24 checks are stored, passed or failed. Recording the same time again
    replaces that build's rows and no others.
    """
    counts, report = refresh_models(spark, tables_dir, catalog_dir)
    checks = report.collect()
    build_ok = all(check["status"] == "pass" for check in checks)
    rows = [(built_at, *check, build_ok, f"{built_at.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S.%f}") for check in checks]
    (
        spark.createDataFrame(rows, HISTORY)
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("build")
        .parquet(history_path)
    )
    log.info("build of %s: %s", built_at, "all checks pass" if build_ok else "some checks fail")
    return counts


def read_check_history(spark: SparkSession, history_path: str) -> DataFrame:
    """``built_at``, ``column_name``, ``check_name``, ``failures``, ``status`` and ``build_ok`` of all recorded builds."""
    return spark.read.schema(HISTORY).parquet(history_path).drop("build")
