"""Population profile jobs over the feature table, and the rule-based outreach list."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.operators import member_history, metrics, profiles
from carecost.operators.measures import DEFAULT_MEASURE_YEAR, measure_by_name, member_measure_gaps
from carecost.plans.member_jobs import member_features
from carecost.plans.model_jobs import rule_scored
from carecost.sources.tables import load_tables

#: Twelve month starts, from the second quarter of plan year 1 on.
BACKTEST_MONTHS = [f"{2024 + (m > 12)}-{(m - 1) % 12 + 1:02d}-01 00:00:00+00:00" for m in range(4, 16)]


def cost_by_deprivation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cost_by_deprivation_band(member_features(spark, data_dir))


def high_cost_profile_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.high_cost_profile_by_plan(member_features(spark, data_dir))


def condition_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.condition_cost_profile(member_features(spark, data_dir))


def cost_persistence_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cost_persistence_by_decile(member_features(spark, data_dir))


def pharmacy_gap_top_spenders(
    spark: SparkSession, data_dir: str, k: str = "0.05", year: int = DEFAULT_MEASURE_YEAR
) -> DataFrame:
    """Top year-1 spenders who are eligible for, but miss, the chronic pharmacy measure."""
    t = load_tables(spark, data_dir)
    scored = rule_scored(member_features(spark, data_dir)).where(F.col("model") == "total_paid")
    top = metrics.top_fraction(metrics.score_rank(scored), Decimal(k))
    label = measure_by_name("chronic_pharmacy").label
    gaps = member_measure_gaps(t.members, t.claim_lines, year).where((F.col("measure") == label) & ~F.col("met"))
    return top.join(gaps.select("member_id", F.col("n_pharmacy").alias("rx")), "member_id").select(
        "member_id", "rank", F.col("score").alias("y1_total_paid"), "rx"
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the claims features of plan year 2 have moved from those of year 1."""
    t = load_tables(spark, data_dir)
    return profiles.feature_drift(t.members, t.claim_lines)


def outreach_cost_trajectory(spark: SparkSession, data_dir: str, k: str = "0.05") -> DataFrame:
    """Quarterly cost of engaged and unengaged members among the top share k of year-1 spenders."""
    t = load_tables(spark, data_dir)
    features = member_features(spark, data_dir)
    scored = rule_scored(features).where(F.col("model") == "total_paid")
    return profiles.outreach_trajectory(metrics.top_fraction(metrics.score_rank(scored), k), t.claim_lines)


def plan_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-1 cost per member month of each plan, beside what its members' risks let expect."""
    t = load_tables(spark, data_dir)
    return profiles.plan_cost_index(t.members, t.claim_lines, t.sdoh)


def outreach_backtest(
    spark: SparkSession, data_dir: str, months: list[str] | None = None, ks: tuple[str, ...] = ("0.05", "0.10", "0.20")
) -> DataFrame:
    """What outreach to the top spenders known at each month start would have captured; by default from April of year 1 on."""
    t = load_tables(spark, data_dir)
    return member_history.outreach_backtest(t.members, t.claim_lines, months or BACKTEST_MONTHS, list(ks))
