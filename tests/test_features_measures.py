"""Hand-built members and claims with known features, label and measure values."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from carecost.operators import features as feat
from carecost.operators import measures as ms
from carecost.operators.members import current_members
from carecost.schemas import CLAIM_LINES_SCHEMA, MEMBERS_SCHEMA, SDOH_SCHEMA
from carecost.sources.tables import load_tables

T0 = dt.datetime(2024, 1, 1)

# (member_id, age, sex, plan_type, zip3, months, conditions)
MEMBERS = [
    ("A", 70, "F", "HMO", "z001", 12, {"cond_diabetes", "cond_hypertension"}),
    ("B", 45, "M", " hmo ", "z001", 6, {"cond_depression"}),
    ("C", 30, "F", "PPO", "z002", 12, set()),
    ("D", 60, "M", "ppo", "z999", 12, {"cond_diabetes"}),
    ("E", 10, None, "PPO", "z002", 3, set()),
]

CLAIMS = [
    ("A", 1, "inpatient", "9000.00", 10),
    ("A", 1, "emergency", "1000.00", 9),
    ("A", 1, "pharmacy", "200.00", 40),
    ("B", 1, "primary_care", "150.00", 5),
    ("B", 1, "Primary Care", "50.00", 90),
    ("D", 1, "outpatient", "600.00", 7),
    ("A", 2, "primary_care", "100.00", 20),
    ("A", 2, "specialist", "300.00", 30),
    ("A", 2, "inpatient", "8000.00", 200),
    ("A", 2, "pharmacy", "50.00", 1),
    ("A", 2, "pharmacy", "50.00", 91),
    ("A", 2, " PHARMACY", "50.00", 181),
    ("A", 2, "pharmacy", "50.00", 271),
    ("B", 2, "emergency", "1200.00", 15),
    ("C", 2, "emergency", "900.00", 50),
    ("C", 2, "primary_care", "100.00", 60),
    ("D", 2, "specialist", "400.00", 70),
    ("D", 2, "pharmacy", "20.00", 2),
    ("D", 2, "pharmacy", "20.00", 92),
    ("D", 2, "pharmacy", "20.00", 182),
    ("Z", 2, "inpatient", "99999.00", 1),
]


@pytest.fixture(scope="module")
def tables(spark):
    conds = ["cond_diabetes", "cond_chf", "cond_copd", "cond_ckd", "cond_depression", "cond_hypertension"]
    rows = []
    for mid, age, sex, plan, zip3, months, c in MEMBERS:
        rows.append((mid, age, sex, plan, zip3, months, *[int(x in c) for x in conds], T0))
    # An older record of B with another plan, superseded by the row above.
    rows.append(("B", 44, "M", "PPO", "z002", 6, 0, 0, 0, 0, 0, 0, T0 - dt.timedelta(days=30)))
    members = spark.createDataFrame(rows, MEMBERS_SCHEMA)
    lines = [
        (i + 1, 1, m, y, cat, Decimal(amt), day, T0 + dt.timedelta(days=day))
        for i, (m, y, cat, amt, day) in enumerate(CLAIMS)
    ]
    lines.append(lines[0])  # a repeated delivery of the first line
    claims = spark.createDataFrame(lines, CLAIM_LINES_SCHEMA)
    sdoh = spark.createDataFrame(
        [("z001", 0.5, 0.3, 0.3, 0.3), ("z002", 0.0, 0.3, 0.3, 0.3)], SDOH_SCHEMA
    )
    return members, claims, sdoh


def test_current_members_keep_latest_record(tables):
    members, _, _ = tables
    b = current_members(members).where("member_id = 'B'").collect()
    assert len(b) == 1 and b[0]["age"] == 45


def test_feature_values(tables):
    members, claims, sdoh = tables
    out = {r["member_id"]: r for r in feat.member_features(members, claims, sdoh).collect()}
    assert set(out) == set("ABCDE")
    a = out["A"]
    assert (a["y1_total_paid"], a["y1_claim_count"], a["y1_avg_claim"], a["y1_max_claim"]) == (10200.0, 3, 3400.0, 9000.0)
    assert (a["y1_er_visits"], a["y1_ip_admits"], a["condition_count"], a["sex_f"]) == (1, 1, 2, 1)
    assert (a["y2_total_paid"], a["target_high_cost_y2"], a["plan_hmo"]) == (8600.0, 1, 1)
    b = out["B"]
    assert (b["y1_total_paid"], b["y1_claim_count"], b["y1_avg_claim"], b["y1_max_claim"]) == (200.0, 2, 100.0, 150.0)
    assert b["y1_paid_primary_care"] == 200.0 and b["plan_hmo"] == 1
    assert (out["C"]["y1_total_paid"], out["C"]["y1_claim_count"], out["C"]["y2_total_paid"]) == (0.0, 0, 1000.0)
    assert out["D"]["adi_proxy"] is None and out["D"]["y1_max_claim"] == 600.0
    assert out["E"]["sex_f"] == 0 and out["E"]["y2_total_paid"] == 0.0
    assert [out[m]["target_high_cost_y2"] for m in "ABCDE"] == [1, 0, 0, 0, 0]


def test_label_threshold_interpolates(tables):
    members, claims, sdoh = tables
    n, threshold = feat.cost_threshold(feat.feature_frame(members, claims, sdoh))
    assert n == 5 and threshold == pytest.approx(5640.0)


def test_expected_cost(tables):
    members, _, sdoh = tables
    out = {r["member_id"]: r for r in feat.expected_cost_score(members, sdoh).collect()}
    assert out["A"]["expected_cost"] == pytest.approx(8188.05)
    assert out["B"]["prorated_cost"] == pytest.approx(1389.375)
    assert out["C"]["expected_cost"] == pytest.approx(1200.0)
    assert out["D"]["expected_cost"] is None and out["D"]["prorated_cost"] is None
    assert out["E"]["prorated_cost"] == pytest.approx(300.0)


def _as_map(rows, key="measure"):
    return {r[key]: (r["numerator"], r["eligible_population"], r["rate_pct"]) for r in rows}


def test_overall_measures(tables):
    members, claims, _ = tables
    rows = ms.quality_measures(members, claims, 2).collect()
    assert [r["ordinal"] for r in rows] == [1, 2, 3, 4, 5]
    got = [(r["numerator"], r["eligible_population"], r["rate_pct"]) for r in rows]
    assert got == [(1, 2, 50.0), (1, 1, 100.0), (2, 3, 66.7), (0, 1, 0.0), (1, 3, 33.3)]


def test_measures_by_plan(tables):
    members, claims, _ = tables
    rows = ms.quality_measures_by_plan(members, claims, 2).collect()
    hmo = [(r["numerator"], r["eligible_population"], r["rate_pct"]) for r in rows if r["plan_type"] == "HMO"]
    ppo = [(r["numerator"], r["eligible_population"], r["rate_pct"]) for r in rows if r["plan_type"] == "PPO"]
    assert hmo == [(1, 1, 100.0), (1, 1, 100.0), (1, 2, 50.0), (0, 1, 0.0), (1, 2, 50.0)]
    assert ppo == [(0, 1, 0.0), (0, 0, None), (1, 1, 100.0), (0, 0, None), (0, 1, 0.0)]


def test_report_rollup_adds_up(tables):
    members, claims, _ = tables
    rows = ms.quality_measure_report(members, claims, 2).collect()
    overall = {r["measure"]: r for r in rows if r["scope"] == "overall"}
    for m, o in overall.items():
        per_plan = [r for r in rows if r["scope"] == "plan" and r["measure"] == m]
        assert sum(r["eligible_population"] for r in per_plan) == o["eligible_population"]
        assert sum(r["numerator"] for r in per_plan) == o["numerator"]


def test_year_two_changes_no_feature(tables, spark):
    members, claims, sdoh = tables
    from pyspark.sql import functions as F

    bumped = claims.withColumn(
        "paid_amount", F.when(F.col("plan_year") == 2, F.col("paid_amount") * 2).otherwise(F.col("paid_amount")).cast("decimal(12,2)")
    )
    cols = ["member_id", "y1_total_paid", "y1_claim_count", "y1_paid_pharmacy", "y1_er_visits"]
    a = sorted(feat.feature_frame(members, claims, sdoh).select(*cols).collect())
    b = sorted(feat.feature_frame(members, bumped, sdoh).select(*cols).collect())
    assert a == b


def test_feature_steps_are_small_enough_to_be_compiled(spark, small_dir, capsys):
    """The JVM only interprets methods of 8000 bytes and more, which makes them many times slower."""
    t = load_tables(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        feat.feature_frame(t.members, t.claim_lines, t.sdoh).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
