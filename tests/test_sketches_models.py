"""Approximate summaries against exact brute force, and model invariants."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecost.operators import claims
from carecost.operators import models, sketches
from carecost.operators.features import feature_projection, member_features
from carecost.sources.tables import load_tables


@pytest.fixture(scope="module")
def mid(spark, mid_dir):
    return load_tables(spark, mid_dir)


def _distinct_lines(lines):
    seen = {}
    for r in lines.collect():
        seen.setdefault((r["claim_id"], r["line_no"]), r)
    return list(seen.values())


def _category(raw):
    if raw is None:
        return None
    c = raw.strip().lower().replace(" ", "_")
    return c if c in {"emergency", "inpatient", "outpatient", "pharmacy", "primary_care", "specialist"} else None


def test_approx_threshold_rank_bound(spark, mid):
    outcomes = member_features(mid.members, mid.claim_lines, mid.sdoh).select("member_id", "y2_total_paid")
    row = sketches.approx_threshold(outcomes).collect()[0]
    values = np.array([r[0] for r in outcomes.select("y2_total_paid").collect()])
    assert row["n_members"] == len(values)
    assert row["threshold"] in set(values)
    share = float(np.mean(values <= row["threshold"]))
    assert 0.89 <= share <= 0.91
    assert row["n_positive"] == int(np.sum(values >= row["threshold"]))


def test_approx_distinct_members_within_five_percent(spark, mid):
    exact = {}
    for r in _distinct_lines(mid.claim_lines):
        exact.setdefault((r["plan_year"], _category(r["service_category"])), set()).add(r["member_id"])
    got = {(r["plan_year"], r["category"]): r["est_members"] for r in sketches.approx_distinct_members(mid.claim_lines).collect()}
    assert set(got) == set(exact)
    for k, members in exact.items():
        n = len(members)
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_paid_quantiles_rank_bound(spark, mid):
    by_cat = {}
    for r in _distinct_lines(mid.claim_lines):
        if r["paid_amount"] is not None:
            by_cat.setdefault(_category(r["service_category"]), []).append(r["paid_amount"])
    rows = sketches.approx_paid_quantiles(mid.claim_lines).collect()
    for r in rows:
        vals = sorted(by_cat[r["category"]])
        n = len(vals)
        assert r["n_lines"] == n and r["value"] in set(vals)
        lo = sum(v < r["value"] for v in vals)
        hi = sum(v <= r["value"] for v in vals)
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_exact(spark, mid):
    counts = Counter((r["plan_year"], r["member_id"]) for r in _distinct_lines(mid.claim_lines))
    totals = Counter()
    for (y, _), c in counts.items():
        totals[y] += c
    got = {(r["plan_year"], r["member_id"]): r["est_lines"] for r in sketches.heavy_hitters(mid.claim_lines).collect()}
    for (y, m), c in counts.items():
        if c > 0.001 * totals[y]:
            assert got[(y, m)] == c
        if c <= 0.0009 * totals[y]:
            assert (y, m) not in got


def test_tasks_that_drop_repeated_lines_hold_a_bounded_share(spark, monkeypatch):
    monkeypatch.setattr(claims, "LINES_PER_TASK", 100)
    once = spark.range(1000).selectExpr("id AS claim_id", "1 AS line_no", "'M1' AS member_id")  # made-up lines
    found = claims.distinct_claim_lines(once.unionByName(once), ["member_id"])
    held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 1000 and max(held) <= 100


def test_boosting_importances_sum_to_one(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] + 0.2 * rng.normal(size=400) > 0).astype(float)
    df = spark.createDataFrame([([float(v) for v in row], float(t)) for row, t in zip(x, y)], "features array<double>, label double")
    model = models.fit_gradient_boosting(df, maxIter=10)
    imps = models.feature_importances(model, ["a", "b", "c"])
    assert sum(v for _, v in imps) == pytest.approx(1.0)
    assert max(imps, key=lambda t: t[1])[0] == "a"


def _plain_tree(x, target, depth):
    """Predictions of a regression tree that tries every split of every feature."""
    best, found = np.sum((target - target.mean()) ** 2) - 1e-9, None
    for i in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[:, i])[:-1]:
            left = x[:, i] <= cut
            error = sum(np.sum((target[side] - target[side].mean()) ** 2) for side in (left, ~left))
            if error < best - 1e-9:
                best, found = error, left
    if found is None:
        return np.full(len(target), target.mean())
    out = np.empty(len(target))
    for side in (found, ~found):
        out[side] = _plain_tree(x[side], target[side], depth - 1)
    return out


def test_boosting_equals_plain_boosting_over_all_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 20, size=(300, 3)).astype(float)
    side = np.where(x[:, 0] + 0.5 * x[:, 1] + 4 * rng.normal(size=300) > 15, 1.0, -1.0)
    score = _plain_tree(x, side, 3)
    for _ in range(11):
        score = score + 0.05 * _plain_tree(x, 4 * side / (1 + np.exp(2 * side * score)), 3)
    rows = [(i, row.tolist(), float(s > 0)) for i, (row, s) in enumerate(zip(x, side))]
    df = spark.createDataFrame(rows, "id int, features array<double>, label double").repartition(3)
    model = models.fit_gradient_boosting(df, maxIter=12, subsamplingRate=1.0)
    found = [r["score"] for r in models.score_with_model(model, df).orderBy("id").collect()]
    assert found == pytest.approx(1 / (1 + np.exp(-2 * score)), rel=1e-9)


def test_split_parts_are_disjoint_and_complete(spark, small_dir):
    t = load_tables(spark, small_dir)
    labels = member_features(t.members, t.claim_lines, t.sdoh).select("member_id", F.col("target_high_cost_y2").alias("label"))
    split = models.stratified_split(labels).collect()
    ids = [r["member_id"] for r in split]
    assert len(ids) == len(set(ids)) == labels.count()
    assert {r["split"] for r in split} == {"train", "test"}


def test_boosting_does_not_depend_on_how_rows_arrive(spark, monkeypatch):
    """The same trees from rows in 2 and in 8 partitions, with all rows together and dealt."""
    rng = np.random.default_rng(2)
    rows = [([float(v) for v in rng.normal(size=3)], float(rng.random() < 0.3)) for _ in range(600)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    for most in (1_000, 100):
        monkeypatch.setattr(models, "BOOSTING_ROWS", most)
        scores = [
            [r["score"] for r in models.score_with_model(models.fit_gradient_boosting(df.repartition(n), maxIter=5), df).collect()]
            for n in (2, 8)
        ]
        assert scores[0] == pytest.approx(scores[1], rel=1e-12)
