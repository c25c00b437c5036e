"""Ranks, running totals, exact quantiles and ranking metrics against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecost.functions.columns import half_even_ratio, safe_rate
from carecost.operators import metrics
from carecost.operators.quantiles import array_quantiles, exact_quantiles, order_statistics
from carecost.operators.ranking import rank_rows, running_totals

SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.4, 0.3, 0.2, 0.1]
LABELS = [1, 0, 1, 1, 0, 0, 0, 1, 0, 0]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", f"k{i + 1:02d}", s, y) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(rows, "model string, member_id string, score double, label int")


def test_auc_and_average_precision(scored):
    conf = metrics.cumulative_confusion(scored)
    assert metrics.roc_auc(conf).collect()[0]["roc_auc"] == pytest.approx(0.770833, abs=1e-6)
    assert metrics.average_precision(conf).collect()[0]["average_precision"] == pytest.approx(0.729167, abs=1e-6)


def test_lift_and_capture_budgets(scored):
    ranked = metrics.score_rank(scored)
    lift = {str(r["k"]): (r["n"], r["lift"]) for r in metrics.lift_at_k(ranked, ["0.05", "0.20", "0.50"]).collect()}
    cap = {str(r["k"]): r["capture"] for r in metrics.capture_at_k(ranked, ["0.05", "0.20", "0.50"]).collect()}
    assert lift["0.05"] == (1, pytest.approx(2.5)) and cap["0.05"] == pytest.approx(0.25)
    assert lift["0.20"] == (2, pytest.approx(1.25)) and cap["0.20"] == pytest.approx(0.25)
    assert lift["0.50"] == (5, pytest.approx(1.5)) and cap["0.50"] == pytest.approx(0.75)


def test_cut_through_tie_keeps_lower_key(scored):
    top = metrics.top_fraction(metrics.score_rank(scored), "0.20").collect()
    assert sorted(r["member_id"] for r in top) == ["k01", "k02"]


def test_roc_curve_drops_collinear_points(scored):
    pts = sorted(metrics.roc_curve(metrics.cumulative_confusion(scored)).collect(), key=lambda r: r["point"])
    assert pts[0]["threshold"] == float("inf") and (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert [r["point"] for r in pts] == list(range(len(pts)))
    assert pts[-1]["fpr"] == 1.0 and pts[-1]["tpr"] == 1.0
    # Point (fp 5, tp 4) lies on the line between its neighbours and is dropped.
    expect = [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (4, 3), (4, 4), (6, 4)]
    assert [(r["fpr"], r["tpr"]) for r in pts] == [pytest.approx((fp / 6, tp / 4)) for fp, tp in expect]


def test_half_even_rates(spark):
    df = spark.createDataFrame([(1, 16), (3, 16), (0, 0), (3, 2000)], "n long, d long")
    got = [r[0] for r in df.select(safe_rate("n", "d")).collect()]
    assert got == [6.2, 18.8, None, 0.2]
    assert df.select(half_even_ratio("n", "d", scale=4)).collect()[0][0] == 0.0625


def _hot_rows(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    score = rng.integers(0, 40, n).astype(float)
    score[: n // 3] = 5.0  # a third of all rows share one score
    label = rng.integers(0, 2, n)
    rows = [("a" if i % 4 else "b", f"m{i:05d}", float(s), int(y)) for i, (s, y) in enumerate(zip(score, label))]
    return spark.createDataFrame(rows, "model string, member_id string, score double, label int")


def test_ranks_match_a_sort_under_heavy_ties(spark):
    df = _hot_rows(spark)
    got = {(r["model"], r["member_id"]): r["rank"] for r in metrics.score_rank(df).collect()}
    rows = df.collect()
    for model in ("a", "b"):
        ordered = sorted((r for r in rows if r["model"] == model), key=lambda r: (-r["score"], r["member_id"]))
        assert [got[(model, r["member_id"])] for r in ordered] == list(range(1, len(ordered) + 1))


def test_running_totals_any_partition_count(spark):
    df = _hot_rows(spark)
    order = [F.col("score").desc(), F.col("member_id").asc()]
    a = {r["member_id"]: r["tp"] for r in running_totals(df, ["model"], order, {"tp": F.col("label")}, 3).collect()}
    b = {r["member_id"]: r["tp"] for r in running_totals(df, ["model"], order, {"tp": F.col("label")}, 11).collect()}
    assert a == b


def test_rank_rows_many_groups(spark):
    df = _hot_rows(spark).withColumn("grp", F.col("member_id").substr(-2, 2))
    ranked = rank_rows(df, ["grp"], [F.col("score").asc(), F.col("member_id").asc()], "r").collect()
    by = {}
    for r in ranked:
        by.setdefault(r["grp"], []).append((r["score"], r["member_id"], r["r"]))
    for rows in by.values():
        rows.sort()
        assert [x[2] for x in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("window", [200_000, 50])
def test_exact_quantiles_match_numpy(spark, window):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.exponential(1000, 4000).round(2), np.zeros(2500), np.full(700, 42.0)])
    groups = np.where(np.arange(len(vals)) % 3 == 0, "x", "y")
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, vals)], "g string, v double")
    probs = [0.0, 0.1, 0.5, 0.9, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs, ["g"], max_window_rows=window, pivots=8)
    for g in ("x", "y"):
        n, qs = got[(g,)]
        expect = np.quantile(vals[groups == g], probs)
        assert n == int((groups == g).sum())
        assert qs == pytest.approx(list(expect), rel=1e-12, abs=1e-9)


def test_order_statistics_narrowing_path(spark):
    vals = list(range(1000)) * 3
    df = spark.createDataFrame([(float(v),) for v in vals], "_v double")
    wanted = {(): [0, 1, 1500, 2999]}
    got = order_statistics(df, [], wanted, max_window_rows=40, pivots=4)
    ref = sorted(vals)
    assert got[()] == {r: float(ref[r]) for r in wanted[()]}


def test_calibration_deciles_match_brute_force(spark):
    df = _hot_rows(spark, n=1003)
    got = {(r["model"], r["decile"]): r for r in metrics.calibration_by_decile(df).collect()}
    rows = df.collect()
    for model in ("a", "b"):
        ordered = sorted((r for r in rows if r["model"] == model), key=lambda r: (-r["score"], r["member_id"]))
        n = len(ordered)
        for d in range(1, 11):
            part = [r for i, r in enumerate(ordered) if (10 * i) // n + 1 == d]
            g = got[(model, d)]
            assert g["members"] == len(part)
            assert g["mean_score"] == pytest.approx(sum(r["score"] for r in part) / len(part))
            assert g["observed_rate"] == pytest.approx(sum(r["label"] for r in part) / len(part))


def test_ranking_moves_rows_once_before_offsets(spark):
    df = _hot_rows(spark)
    running = running_totals(df, ["model"], [F.col("score").desc(), F.col("member_id")], {"tp": F.col("label")}, 5)
    plan = running._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and plan.count("LogicalRDD") == 2  # stored rows meet totals per partition and group
    physical = running._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in physical and "SortMergeJoin" not in physical


def test_array_quantiles_match_numpy(spark):
    rng = np.random.default_rng(8)
    n = 5_000
    columns = [rng.exponential(1_000, n).round(2), rng.integers(0, 2, n), np.where(rng.random(n) < 0.4, 0, rng.normal(size=n)),
               np.full(n, 7.0), np.full(n, np.nan), rng.integers(18, 90, n)]
    holes = rng.random((len(columns), n)) < 0.05
    rows = [([None if holes[i, r] or c[r] != c[r] else float(c[r]) for i, c in enumerate(columns)],) for r in range(n)]
    probs = [0.0, 0.1, 0.37, 0.5, 0.9, 0.999, 1.0]
    df = spark.createDataFrame(rows, "features array<double>").repartition(5)
    for accuracy in (10_000, 20):  # few pivots leave many values between them
        found = array_quantiles(df, "features", len(columns), probs, accuracy)
        assert sorted(found) == [0, 1, 2, 3, 5]
        for i, values in found.items():
            assert values == pytest.approx(list(np.quantile(columns[i][~holes[i]].astype(float), probs)), rel=1e-12), i
    assert array_quantiles(df.limit(0), "features", 3, probs) == {}
