"""Risk scores for the time ahead, drift, the outreach trajectory and the claims triangle against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecost.operators import models
from carecost.operators.claims import distinct_claim_lines, with_category
from carecost.operators.reserving import completion_triangle
from carecost.plans import member_jobs, model_jobs, profile_jobs
from carecost.schemas import CATEGORIES, CLAIM_LINES_SCHEMA, FEATURE_COLUMNS
from carecost.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return with_category(distinct_claim_lines(read_table(spark, small_dir, "claim_lines"))).collect()


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return {r["member_id"]: r.asDict() for r in member_jobs.member_features(spark, small_dir).collect()}


def claim_features(lines, members, year):
    """The twelve claims features of every member from one year's lines."""
    own = defaultdict(list)
    for r in lines:
        if r["plan_year"] == year:
            own[r["member_id"]].append(r)
    out = {}
    for m in members:
        paid = [r["paid_amount"] for r in own[m] if r["paid_amount"] is not None]
        row = {"total_paid": sum(paid), "claim_count": len(own[m]), "max_claim": max(paid, default=0)}
        row["avg_claim"] = float(sum(paid)) / len(paid) if paid else 0
        for c in CATEGORIES:
            row[f"paid_{c}"] = sum(r["paid_amount"] or 0 for r in own[m] if r["category"] == c)
        row["er_visits"] = sum(r["category"] == "emergency" for r in own[m])
        row["ip_admits"] = sum(r["category"] == "inpatient" for r in own[m])
        out[m] = {k: float(v) for k, v in row.items()}
    return out


def fitted_scores(train, label, rows):
    """Newton's method on dense matrices; missing values count as average."""
    train, rows = (np.array([[np.nan if v is None else float(v) for v in r] for r in t]) for t in (train, rows))
    mean, scale = np.nanmean(train, 0), np.nanstd(train, 0)
    scale[scale == 0] = 1
    x, new = (np.c_[np.ones(len(t)), np.nan_to_num((t - mean) / scale)] for t in (train, rows))
    y, beta, penalty = np.array(label, float), np.zeros(x.shape[1]), np.eye(x.shape[1])
    penalty[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ beta)
    return 1 / (1 + np.exp(-new @ beta))


def test_next_year_scores(spark, small_dir, lines, features):
    second = claim_features(lines, features, 2)
    columns = [c for c in FEATURE_COLUMNS if c != "months_enrolled_y1"]
    rows = [[second[m][c[3:]] if c.startswith("y1_") else f[c] for c in columns] for m, f in features.items()]
    wanted = fitted_scores([[f[c] for c in columns] for f in features.values()], [f["target_high_cost_y2"] for f in features.values()], rows)
    found = {r["member_id"]: r["score"] for r in model_jobs.next_year_risk_scores(spark, small_dir).collect()}
    assert found == pytest.approx(dict(zip(features, wanted)), abs=1e-7)


def test_cold_start_scores(spark, small_dir, features):
    columns = [c for c in FEATURE_COLUMNS if "y1" not in c]
    old, new = ({m: f for m, f in features.items() if (f["months_enrolled_y1"] < 11) == is_new} for is_new in (False, True))
    train, rows = ([[f[c] for c in columns] for f in part.values()] for part in (old, new))
    wanted = fitted_scores(train, [f["target_high_cost_y2"] for f in old.values()], rows)
    found = {r["member_id"]: r["score"] for r in model_jobs.cold_start_risk_scores(spark, small_dir, min_months=11).collect()}
    assert len(columns) == 17 and new and found == pytest.approx(dict(zip(new, wanted)), abs=1e-7)


@pytest.mark.parametrize("labels, score", [([1, 1], 1.0), ([0, 0], 0.0), ([], None)])
def test_scores_without_two_labels(spark, labels, score):
    train = spark.createDataFrame([(1.0, y) for y in labels], "age double, target_high_cost_y2 int")
    rows = spark.createDataFrame([("a", 1.0), ("b", None)], "member_id string, age double")
    assert [r["score"] for r in models.risk_scores(train, rows, ["age"]).collect()] == [score] * 2


def test_feature_drift(spark, small_dir, lines, features):
    years = [claim_features(lines, features, y) for y in (1, 2)]
    found = profile_jobs.feature_drift_report(spark, small_dir).collect()
    assert len(found) == 12
    for r in found:
        a, b = (np.sort([f[r["feature"]] for f in year.values()]) for year in years)
        values = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, values, "right") - np.searchsorted(b, values, "right")).max() / len(a)
        assert tuple(r)[1:] == pytest.approx((a.mean(), b.mean(), gap))


def test_outreach_trajectory(spark, small_dir, lines, features):
    top = sorted(features, key=lambda m: (-features[m]["y1_total_paid"], m))[: max(1, len(features) // 20)]
    paid, engaged = defaultdict(Decimal), set()
    for r in lines:
        if r["plan_year"] == 2 and r["member_id"] in top and 1 <= (r["service_day"] or 0) <= 273:
            quarter = (r["service_day"] - 1) // 91 + 1
            paid[r["member_id"], quarter] += r["paid_amount"] or 0
            if quarter == 1 and r["category"] in ("primary_care", "specialist"):
                engaged.add(r["member_id"])
    found = {(r["engaged"], r["quarter"]): r for r in profile_jobs.outreach_cost_trajectory(spark, small_dir).collect()}
    assert len(found) == 6
    for (group, quarter), r in found.items():
        members = [m for m in top if (m in engaged) == group]
        total, first = (sum((paid[m, q] for m in members), Decimal(0)) for q in (quarter, 1))
        assert (r["members"], r["paid"]) == (len(members), total)
        assert r["mean_paid"] == (pytest.approx(float(total) / len(members)) if members else None)
        assert r["change_pct"] == (pytest.approx(100 * (float(total) / float(first) - 1), abs=1e-9) if first else None)


def completed(lines, as_of):
    """The triangle cell by cell."""
    def number(day):
        return day.year * 12 + day.month

    paid, months = defaultdict(float), {}
    for r in lines:
        if r["service_day"] is not None and r["received_at"] < dt.datetime.combine(as_of, dt.time()):
            served = dt.date(2024, 1, 1) + dt.timedelta(365 * (r["plan_year"] - 1) + r["service_day"] - 1)
            if served < as_of:
                month = served.replace(day=1)
                months[month] = number(as_of) - 1 - number(month)
                paid[month, max(0, number(r["received_at"]) - number(month))] += float(r["paid_amount"] or 0)
    longest = max(months.values(), default=-1)
    cells = {(m, j): sum(paid[m, i] for i in range(j + 1)) for m, age in months.items() for j in range(age + 1)}
    seen = dict(cells)
    for j in range(longest):
        older = [m for m, age in months.items() if age > j]
        base = sum(seen[m, j] for m in older)
        factor = sum(seen[m, j + 1] for m in older) / base if base else 1
        for m in months:
            if (m, j + 1) not in seen:
                cells[m, j + 1] = cells[m, j] * factor
    return {key: (key in seen, pytest.approx(value)) for key, value in cells.items()}


def test_triangle_of_unpriced_claims(spark):
    # Made-up lines: one not priced, one that arrived before its service date.
    early = dt.datetime(2024, 1, 3)
    rows = [(1, 1, "M1", 1, None, None, 5, early), (2, 1, "M1", 1, None, Decimal(7), 40, early)]
    found = completion_triangle(spark.createDataFrame(rows, CLAIM_LINES_SCHEMA), "2024-03-01").orderBy("service_month", "lag").collect()
    assert [(r["lag"], r["observed"], r["paid"]) for r in found] == [(0, True, 0.0), (1, True, 0.0), (0, True, 7.0), (1, False, 7.0)]
