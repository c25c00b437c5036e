"""Trends, cost drivers, past feature tables and hospital stays against plain Python versions."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carecost.operators.claims import distinct_claim_lines, with_category
from carecost.plans import measure_jobs, member_jobs, profile_jobs
from carecost.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return with_category(distinct_claim_lines(read_table(spark, small_dir, "claim_lines"))).collect()


def test_trend_repeats_both_years(spark, small_dir):
    rows = measure_jobs.measure_trend_by_year(spark, small_dir).collect()
    years = [{(r["plan_type"], r["ordinal"]): r for r in measure_jobs.quality_measures_by_plan(spark, small_dir, y).collect()} for y in (1, 2)]
    assert len(rows) == len(years[0]) == len(years[1])
    for r in rows:
        a, b = (y[r["plan_type"], r["ordinal"]] for y in years)
        assert (r["eligible_y1"], r["numerator_y2"]) == (a["eligible_population"], b["numerator"])
        missing = a["rate_pct"] is None or b["rate_pct"] is None
        assert r["rate_change"] == (None if missing else pytest.approx(b["rate_pct"] - a["rate_pct"], abs=1e-9))


def test_cost_drivers(spark, small_dir, lines):
    high = {r["member_id"] for r in member_jobs.high_cost_label(spark, small_dir).where("target_high_cost_y2 = 1").collect()}
    paid = defaultdict(lambda: defaultdict(Decimal))
    for r in lines:
        if r["plan_year"] == 1 and r["member_id"] in high:
            paid[r["member_id"]][r["category"]] += r["paid_amount"] or 0
    wanted = {}
    for member, spend in paid.items():
        total, so_far = sum(spend.values()), Decimal(0)
        for i, (c, p) in enumerate(sorted(spend.items(), key=lambda e: (-e[1], e[0] is None, e[0] or "")), 1):
            if total > 0 and 2 * so_far <= total:
                wanted[member, i] = (c, p)
            so_far += p
    found = member_jobs.member_cost_drivers(spark, small_dir).collect()
    assert wanted and {(r["member_id"], r["position"]): (r["category"], r["paid"]) for r in found} == wanted


def test_features_as_of(spark, small_dir):
    late = member_jobs.member_features_as_of(spark, small_dir, "2100-01-01")
    assert sorted(map(str, late.collect())) == sorted(map(str, member_jobs.member_features(spark, small_dir).collect()))
    past = member_jobs.member_features_as_of(spark, small_dir)
    assert past.agg(F.sum("y1_claim_count")).first()[0] < late.agg(F.sum("y1_claim_count")).first()[0]
    assert member_jobs.member_features_as_of(spark, small_dir, "1990-01-01").isEmpty()


def test_backtest_equals_past_feature_tables(spark, small_dir):
    months = ["1990-01-01 00:00:00+00:00", "2024-07-01 00:00:00+00:00", "2100-01-01 00:00:00+00:00"]
    found = {(r["as_of"].year, str(r["k"])): r for r in profile_jobs.outreach_backtest(spark, small_dir, months).collect()}
    assert len(found) == 9
    for month in months:
        rows = member_jobs.member_features_as_of(spark, small_dir, month).collect()
        rows.sort(key=lambda r: (-r["y1_total_paid"], r["member_id"]))
        positives = sum(r["target_high_cost_y2"] for r in rows)
        for k in ("0.05", "0.10", "0.20"):
            r = found[int(month[:4]), k]
            n = min(len(rows), max(1, int(len(rows) * Decimal(k))))
            hits = sum(x["target_high_cost_y2"] for x in rows[:n])
            assert (r["members"], r["n"], r["hits"]) == (len(rows), n, hits)
            assert r["capture"] == (pytest.approx(hits / positives) if positives else None)
            assert r["lift"] == (pytest.approx(hits / n / (positives / len(rows))) if positives else None)
