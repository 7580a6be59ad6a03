"""Jobs that leave most rows out of their shuffles, on small invented movements."""

import pytest
from helpers import movement, movements_df, ts
from pyspark.sql import functions as F

from trackside.functions.digest import row_digest
from trackside.operators.joins import with_likely_match
from trackside.plans import cleaning, ingest, quality


@pytest.fixture()
def no_small_tables(spark):
    """Joins as they are when no table is small enough for a broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_likely_matches_include_every_match(spark):
    numbers = spark.range(0, 1000, 7).selectExpr("id * 1000003 - 500 AS n")
    rows = spark.range(1000).selectExpr("id", "id * 1000003 - 500 AS n").unionByName(spark.sql("SELECT -1L AS id, CAST(NULL AS BIGINT) AS n"))
    found = {r.id for r in with_likely_match(rows, "hit", F.col("n"), numbers).where("hit").collect()}
    assert found == set(range(0, 1000, 7))


def test_rows_without_repeat_or_correction_are_not_shuffled(spark, scratch, no_small_tables):
    key = dict(loc_stanox="1", planned_timestamp=ts("2024-01-15 10:00:00"), correction_ind=False)
    rows = [movement(train_id=f"T{i}", actual_timestamp=ts("2024-01-15 10:00:00"), **key) for i in range(500)]
    rows += [rows[3], movement(**{**key, "train_id": "T5", "correction_ind": True, "actual_timestamp": ts("2024-01-15 10:05:00")})]
    movements_df(spark, rows).write.parquet(f"{scratch}/m")
    result = quality.apply_corrections(spark.read.parquet(f"{scratch}/m"))
    found = result.collect()
    assert len(found) == 500
    assert [r.actual_timestamp.minute for r in found if r.train_id == "T5"] == [5]
    # The unshuffled rows come out of a branch of their own.
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union")
    repeats = quality.apply_corrections(spark.read.parquet(f"{scratch}/m"), keep_repeats=True)
    assert repeats.count() == 501 and repeats.distinct().count() == 500


def test_missing_companies_are_found_without_joining_all_movements(spark, no_small_tables):
    at = ts("2024-01-15 10:00:00")
    rows = [movement(train_id="A", toc_id=None, actual_timestamp=at), movement(train_id="A", toc_id="1", actual_timestamp=at)]
    rows += [movement(train_id="B", toc_id=c, actual_timestamp=at) for c in ("1", "2", None)]
    cleaned = cleaning.with_known_companies(movements_df(spark, rows))
    assert sorted((r.train_id, r.toc_id or "") for r in cleaned.collect()) == [("A", "1"), ("A", "1"), ("B", ""), ("B", "1"), ("B", "2")]
    assert "LeftSemi" not in cleaned._jdf.queryExecution().optimizedPlan().toString()


def test_short_digests_tell_rows_apart(spark):
    at = ts("2024-01-15 10:00:00")
    source = [movement(actual_timestamp=at, platform=None, route="1"), movement(actual_timestamp=at, platform="", route="2")]
    stored = [movement(actual_timestamp=at, platform="1", route=None), movement(actual_timestamp=at, platform=None, route="2")]
    day = ingest.days_to_reload(movements_df(spark, source), movements_df(spark, stored)).first()
    assert (day.source_rows, day.stored_rows, day.missing_rows, day.surplus_rows) == (2, 2, 1, 1)


@pytest.mark.parametrize("empty_is_null", [True, False])
def test_digests_tell_which_column_is_missing(spark, empty_is_null):
    at = ts("2024-01-15 10:00:00")
    values = [dict(planned_timestamp=at), dict(gbtt_timestamp=at), dict(auto_expected=False), dict(train_terminated=False), dict(route="1"), dict(platform="1"), dict(platform=""), {}]
    digests = movements_df(spark, [movement(**v) for v in values]).select(row_digest(empty_is_null).alias("row"))
    assert digests.distinct().count() == len(values) - empty_is_null
