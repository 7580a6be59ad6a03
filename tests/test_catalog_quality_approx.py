"""Published views, checks on broken inputs, approximate aggregates and the risk model."""

import math
import os

from pyspark.sql import functions as F

from trackside import jobs
from trackside.plans import dashboard, models, quality, reports, risk
from trackside.sources import catalog
from trackside.sources.tables import read_companies, read_movements


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_views_match_dataframe_reports(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    objects = jobs.publish_views(spark, tables)
    assert objects.count() == 10
    again = jobs.publish_views(spark, tables)
    assert rows_of(again) == rows_of(objects)
    listed = {(r.namespace, r.object_name, r.kind) for r in catalog.published(spark).collect()}
    assert ("seed", "operating_companies", "table") in listed
    fact = jobs.fct_movements(spark, tables)
    assert rows_of(spark.table("reporting.fct_movements")) == rows_of(fact)
    for name, fn in [
        ("most_late_company", reports.most_late_company),
        ("most_on_time_company", reports.most_on_time_company),
        ("most_off_route_train", reports.most_off_route_train),
        ("peak_late_hour_per_day", reports.peak_late_hour_per_day),
        ("never_late_or_off_route", reports.never_late_or_off_route),
    ]:
        assert rows_of(spark.table(f"reporting.{name}")) == rows_of(fn(fact)), name


def test_checks_report_missing_and_mistyped_columns(spark, data_dir):
    staged = models.stage_movements(read_movements(spark, os.path.join(data_dir, "sf0.001")))
    broken = staged.drop("offroute_ind").withColumn("toc_guid", F.col("toc_guid").try_cast("int"))
    report = {(r.column_name, r.check_name): r for r in quality.quality_report(broken).collect()}
    assert len(report) == 24
    assert report[("offroute_ind", "column_exists")].status == "fail"
    assert report[("offroute_ind", "not_null")].failures is None
    assert report[("offroute_ind", "not_null")].status == "fail"
    assert report[("toc_guid", "column_type")].status == "fail"
    assert report[("toc_guid", "column_exists")].status == "pass"


def test_freshness_grades(spark, data_dir):
    import datetime as dt

    movements = read_movements(spark, os.path.join(data_dir, "sf0.001"))
    newest = movements.agg(F.max("actual_timestamp")).first()[0].replace(tzinfo=dt.timezone.utc)
    for minutes, status in [(15, "pass"), (60, "pass"), (75, "warn"), (135, "error")]:
        row = quality.source_freshness(movements, newest + dt.timedelta(minutes=minutes)).first()
        assert row.status == status
        assert math.isclose(row.age_seconds, minutes * 60)
    empty = quality.source_freshness(movements.limit(0), newest).first()
    assert (empty.max_loaded_at, empty.age_seconds, empty.status) == (None, None, "error")


def test_approx_distinct_within_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    fact = jobs.fct_movements(spark, tables)
    exact = {
        r[0]: r[1]
        for r in fact.groupBy("company_name").agg(F.count_distinct("train_guid")).collect()
    }
    for r in dashboard.approx_distinct_trains_by_company(fact).collect():
        truth = exact[r.company_name]
        if truth < 100:
            assert r.approx_trains == truth
        else:
            assert abs(r.approx_trains - truth) <= 0.05 * truth


def test_approx_quantiles_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    joined = models.join_companies_keep(
        read_movements(spark, tables), read_companies(spark, tables), ["timetable_variation"]
    )
    got = {r.company_name: r for r in dashboard.approx_late_minutes_quantiles(joined).collect()}
    values = {}
    for r in joined.where("variation_status = 'LATE' AND timetable_variation IS NOT NULL").select(
        "company_name", "timetable_variation"
    ).collect():
        values.setdefault(r[0], []).append(r[1])
    for company, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[company]
        assert row.late_records == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_risk_model_beats_chance_on_held_out_days(spark, data_dir):
    from pyspark.sql import Observation

    # A session that has used observations must still be able to score.
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    scored = jobs.late_risk_model(spark, os.path.join(data_dir, "sf0.01"))
    assert risk.held_out_auc(scored) > 0.55
    assert scored.where("late_probability < 0 OR late_probability > 1").count() == 0


def test_weighted_training_equals_row_training(spark, data_dir, scratch):
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    tables = os.path.join(data_dir, "sf0.001")
    joined = models.join_companies_keep(
        read_movements(spark, tables), read_companies(spark, tables), ["loc_stanox", "event_type"]
    )
    features = risk.risk_features(joined).where("label IS NOT NULL")
    # Saved and reloaded, as the library scores, so no training summary travels with the model.
    risk._pipeline(0.01, 100).fit(features.withColumn("weight", F.lit(1.0))).save(f"{scratch}/rows")
    risk._pipeline(0.01, 100).fit(risk.weighted_training_rows(features)).save(f"{scratch}/weighted")
    rows_fit = PipelineModel.load(f"{scratch}/rows")
    weighted_fit = PipelineModel.load(f"{scratch}/weighted")

    def probabilities(model):
        scored = model.transform(features).select(vector_to_array("probability")[1].alias("p"))
        return [r.p for r in scored.collect()]

    a, b = probabilities(rows_fit), probabilities(weighted_fit)
    assert len(a) == len(b) > 0
    assert max(abs(x - y) for x, y in zip(a, b)) < 1e-3
