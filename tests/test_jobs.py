"""End-to-end jobs: everybody is scored, and files land where the caller wants them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carecost.operators import measures, metrics, models, sketches
from carecost.plans import measure_jobs, member_jobs, model_jobs, report_jobs
from carecost.plans.storage import current_run
from carecost.schemas import CLAIM_LINES_SCHEMA, FEATURE_COLUMNS
from carecost.sources.tables import load_tables

FEW_TREES = {"maxIter": 3}


@pytest.mark.parametrize("k, n", [("0.005", 5), ("0.004", 4), ("0.125", 125), ("0.0001", 1), ("0.10", 100)])
def test_budgets_are_not_rounded(spark, k, n):
    ranked = spark.range(1, 1001).select(F.lit("m").alias("model"), F.col("id").alias("rank"), F.lit(1).alias("label"))
    assert metrics.top_fraction(ranked, k).count() == n
    row = metrics.capture_at_k(ranked, [k]).first()
    assert (row["n"], row["hits"], float(row["k"])) == (n, n, float(k))


def test_every_member_is_scored(spark, small_dir):
    scores = report_jobs.member_risk_scores(spark, small_dir)
    members = member_jobs.member_features(spark, small_dir)
    assert members.where(F.greatest(*[F.col(c).isNull().cast("int") for c in FEATURE_COLUMNS]) == 1).count() > 0
    assert scores.where("score IS NOT NULL").count() == scores.count() == members.count()
    assert scores.join(members, "member_id").count() == members.count()


def test_missing_features_take_the_training_mean(spark):
    rows = spark.createDataFrame([(1, [1.0] + [2.0] * 29), (2, [3.0] + [None] * 29), (3, [None] * 30)], "i int, features array<double>")
    filled = {r["i"]: r["features"] for r in models.fill_missing(rows, rows.where("i < 3")).collect()}
    assert filled == {1: [1.0] + [2.0] * 29, 2: [3.0] + [2.0] * 29, 3: [2.0] * 30}


def test_risk_report_files(spark, small_dir):
    output = tempfile.mkdtemp(prefix="report-")
    comparison = report_jobs.high_cost_risk_report(spark, small_dir, output, FEW_TREES).collect()
    output = current_run(spark, output)
    report = spark.read.json(os.path.join(output, "model_report")).first()
    size = model_jobs.population_summary(spark, small_dir).first()
    assert report["n_train"] + report["n_test"] == size["n_members"]
    assert len(comparison) == 3 and all(r["n_test"] == report["n_test"] and 0.5 < r["roc_auc"] <= 1 for r in comparison)
    assert spark.read.parquet(os.path.join(output, "member_features")).count() == size["n_members"]
    measures_csv = spark.read.option("header", True).csv(os.path.join(output, "quality_measures", "overall"))
    assert measures_csv.count() == 5


def test_outreach_lists_high_risk_members_with_a_gap(spark, small_dir):
    listed = report_jobs.care_gap_outreach(spark, small_dir, k="0.25").collect()
    members = member_jobs.member_features(spark, small_dir).count()
    assert listed and all(r["rank"] <= members // 4 and r["rx"] < 4 for r in listed)


def test_measures_without_members_and_small_counts(spark, small_dir):
    t = load_tables(spark, small_dir)
    rows = measures.quality_measure_report(t.members.limit(0), t.claim_lines).collect()
    assert [(r["scope"], r["eligible_population"], r["rate_pct"]) for r in rows] == [("overall", 0, None)] * 5
    # Made-up lines: 95 members in no known category.
    lines = [(i, 1, f"M{i % 95}", 1, None, None, None, None) for i in range(300)]
    found = sketches.approx_distinct_members(spark.createDataFrame(lines, CLAIM_LINES_SCHEMA, verifySchema=False)).collect()
    assert [(r["category"], r["est_members"]) for r in found] == [(None, 95)]


def test_model_input_and_basis(spark, small_dir):
    features = {r["member_id"]: r for r in member_jobs.member_features(spark, small_dir).collect()}
    for r in member_jobs.feature_matrix_projection(spark, small_dir).collect():
        row = features[r["member_id"]]
        assert r["features"] == [None if row[c] is None else float(row[c]) for c in FEATURE_COLUMNS]
    knots = model_jobs.mars_knots(spark, small_dir).collect()
    for r in model_jobs.mars_basis(spark, small_dir).limit(20).collect():
        row, wanted = features[r["member_id"]], [1.0]
        for k in knots:
            away = float(row[k["feature"]]) - k["knot"]
            wanted += [max(away, 0.0), max(-away, 0.0)]
        assert r["basis"] == pytest.approx(wanted)


def test_measure_files_can_be_written_again(spark, small_dir):
    output = tempfile.mkdtemp(prefix="measures-")
    first, again = (measure_jobs.measure_csv_export(spark, small_dir, output=output).collect() for _ in range(2))
    assert first == again and len(first) > 5
