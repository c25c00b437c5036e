"""Approximate one-pass summaries for populations too large for exact passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecost.operators import sketches
from carecost.plans.member_jobs import member_outcome_spend
from carecost.sources.tables import read_table


def approx_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_threshold(member_outcome_spend(spark, data_dir))


def approx_distinct_members_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_members(read_table(spark, data_dir, "claim_lines"))


def approx_paid_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_paid_quantiles(read_table(spark, data_dir, "claim_lines"))


def approx_top_members_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(read_table(spark, data_dir, "claim_lines"))
