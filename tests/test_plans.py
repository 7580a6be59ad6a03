"""The physical plans Spark picks for the reports: pushdown, pruning, broadcast, partial aggregation."""

import contextlib
import io
import os

import pytest

from trackside import jobs


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def plan_text(df) -> str:
    df.collect()  # let adaptive execution settle the final plan
    return formatted(df)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_status_filter_and_pruning_reach_the_scan(spark, tables):
    df = jobs.most_late_company(spark, tables)
    text = formatted(df)
    assert "PushedFilters: [IsNotNull(variation_status), EqualTo(variation_status,LATE)]" in text
    assert "ReadSchema: struct<variation_status:string,toc_id:string>" in text


def test_lookup_is_broadcast_and_top1_is_take_ordered(spark, tables):
    text = plan_text(jobs.most_late_company(spark, tables))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text


def test_peak_hour_limits_each_day_before_the_shuffle(spark, tables):
    text = plan_text(jobs.peak_late_hour_per_day(spark, tables))
    assert "WindowGroupLimit" in text


def test_never_late_is_a_plain_hash_aggregate(spark, tables):
    text = plan_text(jobs.never_late_or_off_route(spark, tables))
    assert "ObjectHashAggregate" not in text
    assert "partial_count_if" in text or "partial_count" in text


def test_day_filter_is_a_pushed_range(spark, tables):
    df = jobs.filter_day(spark, tables, "2025-10-15")
    text = formatted(df)
    assert "GreaterThanOrEqual(actual_timestamp" in text
    assert "LessThan(actual_timestamp" in text
