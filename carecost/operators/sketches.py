"""One-pass approximate summaries for very large populations.

Quantiles use Spark's mergeable Greenwald-Khanna summary (percentile_approx)
with accuracy 10,000, i.e. a rank error of at most 0.01% of the rows, far
inside the 1% the reports promise. Distinct members are counted exactly, as
there are few groups per member. Heavy hitters come from a partial
(map-side combined) count per member, which is one pass and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.operators.claims import distinct_claim_lines, with_category

QUANTILE_ACCURACY = 10_000
PAID_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_threshold(outcomes: DataFrame, q: float = 0.9) -> DataFrame:
    """An observed y2_total_paid value at rank q (±0.01% of N), N, and members at or above it."""
    est = outcomes.agg(
        F.percentile_approx("y2_total_paid", q, QUANTILE_ACCURACY).alias("threshold"),
        F.count(F.lit(1)).alias("n_members"),
    )
    joined = outcomes.crossJoin(F.broadcast(est))
    return joined.groupBy("threshold", "n_members").agg(
        F.sum(F.when(F.col("y2_total_paid") >= F.col("threshold"), 1).otherwise(0)).cast("long").alias("n_positive")
    )


def approx_distinct_members(claim_lines: DataFrame) -> DataFrame:
    """Distinct members per (plan_year, category), null being a category.

    Repeats are dropped on the map side first, so counting exactly moves one row per member and group.
    """
    lines = with_category(distinct_claim_lines(claim_lines, ["member_id", "plan_year", "service_category"]))
    served = lines.select("plan_year", "category", "member_id").distinct()
    return served.groupBy("plan_year", "category").agg(F.count(F.lit(1)).alias("est_members"))


def approx_paid_quantiles(claim_lines: DataFrame, qs=PAID_QUANTILES) -> DataFrame:
    """Per category: approximate paid-amount quantiles and the exact number of priced lines."""
    priced = claim_lines.where(F.col("paid_amount").isNotNull())
    lines = with_category(distinct_claim_lines(priced, ["service_category", "paid_amount"]))
    agg = lines.groupBy("category").agg(
        F.percentile_approx("paid_amount", list(qs), QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("category", F.inline(pairs), "n_lines").select(
        "category", "q", F.col("value").cast("decimal(12,2)").alias("value"), "n_lines"
    )


def heavy_hitters(claim_lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Members holding more than `share` of a plan year's distinct lines, with their line counts."""
    lines = distinct_claim_lines(claim_lines, ["member_id", "plan_year"])
    per_member = lines.groupBy("plan_year", "member_id").agg(F.count(F.lit(1)).alias("est_lines"))
    totals = per_member.groupBy("plan_year").agg(F.sum("est_lines").alias("_L"))
    return (
        per_member.join(F.broadcast(totals), "plan_year")
        .where(F.col("est_lines") > F.col("_L") * F.lit(share))
        .select("plan_year", "member_id", "est_lines")
    )
