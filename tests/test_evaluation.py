"""Model comparison, feature groups, segments and the de-identified extract against plain versions."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

import numpy as np
import pytest

from carecost.operators import metrics, release
from carecost.operators.members import current_members
from carecost.plans import member_jobs, model_jobs
from carecost.schemas import CONDITION_COLUMNS, FEATURE_COLUMNS, FEATURE_GROUPS
from carecost.sources.tables import read_table
from test_outlook import fitted_scores


def area(scores, labels):
    """Places of positives among negatives, and of negatives among positives."""
    s, y = np.array(scores, float), np.array(labels) == 1
    wins = (s[y][:, None] > s[~y]) + 0.5 * (s[y][:, None] == s[~y])
    return wins.mean(1), wins.mean(0)


@pytest.mark.parametrize("positives", [2, 9, 25])
def test_auc_difference(spark, positives):
    rng = np.random.default_rng(positives)
    rows = [(float(rng.integers(0, 6)), float(rng.normal()), int(i < positives)) for i in range(40)]
    (u, v), (u2, v2) = (area([r[c] for r in rows], [r[2] for r in rows]) for c in (0, 1))
    error = np.sqrt((u - u2).var(ddof=1) / positives + (v - v2).var(ddof=1) / (40 - positives))
    wanted = (u.mean(), u2.mean(), u.mean() - u2.mean(), error, (u.mean() - u2.mean()) / error)
    table = spark.createDataFrame(rows, "a double, b double, label int")
    assert tuple(metrics.auc_difference(table).first()) == pytest.approx(wanted)
    swapped = metrics.auc_difference(table.selectExpr("b a", "exp(a) b", "label")).first()
    assert (swapped["difference"], swapped["z"]) == pytest.approx((-wanted[2], -wanted[4]))


def test_auc_difference_without_an_answer(spark):
    def compare(rows):
        return tuple(metrics.auc_difference(spark.createDataFrame(rows, "a double, b double, label int")).first())

    assert compare([]) == compare([(1.0, 2.0, 1)]) == (None,) * 5
    assert compare([(1.0, 2.0, 1), (0.0, 2.0, 0), (0.0, 1.0, 0)]) == (1.0, 0.75, 0.25, None, None)
    assert compare([(1.0, 2.0, 1), (0.0, 1.0, 0)] * 2) == (1.0, 1.0, 0.0, 0.0, None)


def test_auc_difference_equals_the_areas(spark, small_dir):
    row = model_jobs.model_auc_difference(spark, small_dir).first()
    areas = {r["model"]: r["roc_auc"] for r in model_jobs.roc_auc(spark, small_dir).collect()}
    assert (row["auc_a"], row["auc_b"]) == pytest.approx((areas["claim_count"], areas["total_paid"]))


def test_feature_group_value(spark, small_dir):
    assert sorted(sum(FEATURE_GROUPS.values(), [])) == sorted(FEATURE_COLUMNS)
    members = sorted((r.asDict() for r in member_jobs.member_features(spark, small_dir).collect()), key=lambda r: r["member_id"])
    train, test = [], []
    for label in (0, 1):
        for i, r in enumerate((r for r in members if r["target_high_cost_y2"] == label), 1):
            (train if i % 4 else test).append(r)
    found = {(r["left_out"], r["segment"]): r for r in model_jobs.feature_group_value(spark, small_dir, new_below=11).collect()}
    assert len(found) == 10
    for left_out in ("none", *FEATURE_GROUPS):
        columns = [c for c in FEATURE_COLUMNS if c not in FEATURE_GROUPS.get(left_out, [])]
        scores = fitted_scores(
            [[r[c] for c in columns] for r in train], [r["target_high_cost_y2"] for r in train], [[r[c] for c in columns] for r in test])
        for segment in ("all", "new"):
            rows = [(s, r["target_high_cost_y2"]) for s, r in zip(scores, test) if segment == "all" or r["months_enrolled_y1"] < 11]
            row = found[left_out, segment]
            assert row["members"] == len(rows)
            both = len({y for _, y in rows}) == 2
            assert row["roc_auc"] == (pytest.approx(area(*zip(*rows))[0].mean(), abs=1e-6) if both else None)


@pytest.mark.parametrize("k", [1, 3, 11])
def test_deidentified_extract(spark, small_dir, k):
    members = {r["member_id"]: r for r in current_members(read_table(spark, small_dir, "members")).collect()}
    rows = member_jobs.deidentified_member_extract(spark, small_dir, secret="made up for the test", k=k).collect()
    names = {hmac.new(b"made up for the test", m.encode(), hashlib.sha256).hexdigest(): m for m in members}
    groups = Counter(tuple(r[c] for c in release.GROUP_COLUMNS) for r in rows)
    assert rows and min(groups.values()) >= k and len({r["pseudonym"] for r in rows}) == len(rows)
    assert "member_id" not in rows[0].asDict()
    for r in rows:
        m = members[names[r["pseudonym"]]]
        assert r["age_band"] == (None if m["age"] is None else m["age"] // 10 * 10)
        assert (r["sex"], *[r[c] for c in CONDITION_COLUMNS]) == (m["sex"], *[m[c] for c in CONDITION_COLUMNS])
        assert r["zip3"] in (None, m["zip3"])
    if k == 1:
        assert len(rows) == len(members) and all(r["zip3"] == members[names[r["pseudonym"]]]["zip3"] for r in rows)


def test_small_groups(spark):
    """Two members of a group of one area each share a group once the area is hidden; a lone one goes."""
    rows = [(1, 30, "F", None, "a")] * 2 + [(2, 30, "F", None, "b"), (3, 30, "F", None, "c"), (4, 40, None, None, None)]
    table = spark.createDataFrame(rows, "id int, age_band int, sex string, plan_type string, zip3 string")
    found = Counter(map(tuple, release.hide_small_groups(table, 2).select("id", "zip3").collect()))
    assert found == {(1, "a"): 2, (2, None): 1, (3, None): 1}
