"""Illustrative care-quality measures: who should have had certain care, and who had it.

They show how such measures are computed and must not be reported as official
rates: they look at claim categories only. Each measure is data: a label, an eligibility condition
and a "met" condition over a member's visit counts for one plan year.

All five measures, and any segmentation of them, come from one aggregate
of ten conditional counts over a member-level table; segments (plan,
area) are grouping keys, not separate passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecost.functions.columns import count_where, normalize_plan, safe_rate
from carecost.operators.claims import distinct_claim_lines, with_category
from carecost.operators.members import current_members
from carecost.schemas import CATEGORIES, CONDITION_COLUMNS
from carecost.session import checkpointed

DEFAULT_MEASURE_YEAR = 2


@dataclass(frozen=True)
class Measure:
    ordinal: int
    label: str
    eligible: Column
    met: Column


def _n(cat: str) -> Column:
    return F.col(f"n_{cat}")


def measures() -> list[Measure]:
    """The five measures, in report order. Labels are reported verbatim."""
    PC, SP, IP, ED, RX = _n("primary_care"), _n("specialist"), _n("inpatient"), _n("emergency"), _n("pharmacy")
    return [
        Measure(1, "Diabetes care engagement (proxy CDC measure)", F.col("cond_diabetes") == 1, PC + SP >= 2),
        Measure(2, "Follow-up after inpatient stay (FUH-style)", IP >= 1, PC + SP >= 1),
        Measure(3, "Members not ED-reliant (EDU-style, inverse)", ED + PC > 0, ED <= PC),
        Measure(4, "Behavioral health engagement (AMM-style proxy)", F.col("cond_depression") == 1, PC + SP >= 1),
        Measure(
            5,
            "Chronic pharmacy engagement (PDC-inspired proxy)",
            F.greatest(*[F.coalesce(F.col(c), F.lit(0)) for c in CONDITION_COLUMNS]) >= 1,
            RX >= 4,
        ),
    ]


def measure_by_name(name: str) -> Measure:
    keys = {
        "diabetes_care": 1,
        "inpatient_followup": 2,
        "not_ed_reliant": 3,
        "behavioral_health": 4,
        "chronic_pharmacy": 5,
    }
    return measures()[keys[name] - 1]


def visit_counts(claim_lines: DataFrame, year: int) -> DataFrame:
    """Per member_id (any, known or not): line counts per category in one plan year."""
    in_year = claim_lines.where(F.col("plan_year") == year)
    lines = with_category(distinct_claim_lines(in_year, ["member_id", "service_category"]))
    return lines.groupBy("member_id").agg(
        *[F.count(F.when(F.col("category") == c, F.lit(1))).alias(f"_c_{c}") for c in CATEGORIES]
    )


def member_visit_crosstab(members: DataFrame, claim_lines: DataFrame, year: int = DEFAULT_MEASURE_YEAR) -> DataFrame:
    """Current members with zero-filled n_<category> counts for the year, plus member columns."""
    joined = current_members(members).join(visit_counts(claim_lines, year), "member_id", "left")
    for c in CATEGORIES:
        joined = joined.withColumn(f"n_{c}", F.coalesce(F.col(f"_c_{c}"), F.lit(0)).cast("long")).drop(f"_c_{c}")
    return joined


def measure_counts(member_rows: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Five rows per group: ordinal, measure, eligible_population, numerator, rate_pct."""
    group_cols = list(group_cols or [])
    ms = measures()
    aggs = []
    for m in ms:
        aggs.append(count_where(m.eligible).alias(f"_e{m.ordinal}"))
        aggs.append(count_where(m.eligible & m.met).alias(f"_m{m.ordinal}"))
    wide = member_rows.groupBy(*group_cols).agg(*aggs)
    return explode_measures(wide, group_cols)


def explode_measures(wide: DataFrame, keep_cols: list[str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(m.ordinal).alias("ordinal"),
                F.lit(m.label).alias("measure"),
                F.col(f"_e{m.ordinal}").alias("eligible_population"),
                F.col(f"_m{m.ordinal}").alias("numerator"),
            )
            for m in measures()
        ]
    )
    long = wide.select(*keep_cols, F.inline(rows))
    return long.withColumn("rate_pct", safe_rate("numerator", "eligible_population"))


def quality_measures(members: DataFrame, claim_lines: DataFrame, year: int = DEFAULT_MEASURE_YEAR) -> DataFrame:
    """All five measures over all current members for one plan year."""
    return measure_counts(member_visit_crosstab(members, claim_lines, year)).orderBy("ordinal")


def quality_measures_by(
    members: DataFrame, claim_lines: DataFrame, segment: Column, name: str, year: int = DEFAULT_MEASURE_YEAR
) -> DataFrame:
    """The five measures within each value of a member segment (null is its own segment)."""
    rows = member_visit_crosstab(members, claim_lines, year).withColumn(name, segment)
    return measure_counts(rows, [name]).orderBy(F.col(name).asc_nulls_last(), "ordinal")


def quality_measures_by_plan(members: DataFrame, claim_lines: DataFrame, year: int = DEFAULT_MEASURE_YEAR) -> DataFrame:
    return quality_measures_by(members, claim_lines, normalize_plan("plan_type"), "plan_type", year)


def quality_measures_by_area(members: DataFrame, claim_lines: DataFrame, year: int = DEFAULT_MEASURE_YEAR) -> DataFrame:
    return quality_measures_by(members, claim_lines, F.col("zip3"), "zip3", year)


def quality_measure_report(members: DataFrame, claim_lines: DataFrame, year: int = DEFAULT_MEASURE_YEAR) -> DataFrame:
    """Overall and per-plan measures; the overall counts are sums of the per-plan counts.

    The few per-plan counts are checkpointed, so writing and returning the
    report reads the claims once. Without members the overall rows count zero.
    """
    rows = member_visit_crosstab(members, claim_lines, year).withColumn("plan_type", normalize_plan("plan_type"))
    counts = {}
    for m in measures():
        counts |= {f"_e{m.ordinal}": m.eligible, f"_m{m.ordinal}": m.eligible & m.met}
    by_plan = checkpointed(rows.groupBy("plan_type").agg(*[count_where(c).alias(n) for n, c in counts.items()]))
    overall = by_plan.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts])
    wide = by_plan.withColumn("scope", F.lit("plan")).unionByName(
        overall.withColumns({"scope": F.lit("overall"), "plan_type": F.lit(None).cast("string")})
    )
    return explode_measures(wide, ["scope", "plan_type"]).orderBy(
        F.col("scope"), F.col("plan_type").asc_nulls_last(), "ordinal"
    ).select("scope", "plan_type", "ordinal", "measure", "eligible_population", "numerator", "rate_pct")


def member_measure_gaps(members: DataFrame, claim_lines: DataFrame, year: int = DEFAULT_MEASURE_YEAR) -> DataFrame:
    """One row per current member and measure they are eligible for, with met true/false."""
    rows = member_visit_crosstab(members, claim_lines, year)
    entries = F.array(
        *[
            F.struct(
                F.lit(m.ordinal).alias("ordinal"),
                F.lit(m.label).alias("measure"),
                m.eligible.alias("eligible"),
                m.met.alias("met"),
            )
            for m in measures()
        ]
    )
    out = rows.select("member_id", normalize_plan("plan_type").alias("plan_type"), *[f"n_{c}" for c in CATEGORIES], F.inline(entries))
    return out.where(F.col("eligible")).drop("eligible")


def cohort_members(
    members: DataFrame,
    claim_lines: DataFrame,
    year: int = DEFAULT_MEASURE_YEAR,
    flags: list[str] | None = None,
    min_visits: int = 2,
    plan: str | None = None,
) -> DataFrame:
    """Members with every listed flag set, enough primary-care/specialist visits and, optionally, a plan."""
    flags = ["cond_diabetes"] if flags is None else flags
    rows = member_visit_crosstab(members, claim_lines, year).withColumn("visits", _n("primary_care") + _n("specialist"))
    cond = F.col("visits") >= min_visits
    for f in flags:
        cond = cond & (F.col(f) == 1)
    if plan is not None:
        cond = cond & (normalize_plan("plan_type") == plan)
    return rows.where(cond).select("member_id", F.col("visits").cast("long").alias("visits"))


def cohort_claims(members: DataFrame, claim_lines: DataFrame, plan: str = "Medicare Advantage") -> DataFrame:
    """Distinct claim lines (any year) of current members of one canonical plan type.

    Adaptive execution broadcasts a cohort whose measured size is small, and
    else splits the partition of a member with an outsized share of lines.
    """
    cohort = current_members(members).where(normalize_plan("plan_type") == plan).select("member_id")
    cols = ["member_id", "plan_year", "service_category", "paid_amount", "service_day"]
    lines = distinct_claim_lines(claim_lines, cols)
    return lines.join(cohort, "member_id", "left_semi").select(
        "claim_id", "line_no", "member_id", "plan_year", "service_category", "paid_amount", "service_day"
    )


def measure_trend(members: DataFrame, claim_lines: DataFrame, years: tuple[int, int] = (1, 2)) -> DataFrame:
    """Per plan type and measure: counts and rates of both plan years, and the change in percentage points.

    Members count under their current plan and conditions in both years, whose visits come from one pass over the claims.
    """
    in_years = claim_lines.where(F.col("plan_year").isin(*years))
    lines = with_category(distinct_claim_lines(in_years, ["member_id", "plan_year", "service_category"]))
    counts = [F.count_if((F.col("category") == c) & (F.col("plan_year") == y)).alias(f"{c}_{y}") for y in years for c in CATEGORIES]
    visits = current_members(members).join(lines.groupBy("member_id").agg(*counts), "member_id", "left")
    by_year = F.array(*[
        F.struct(F.lit(i).alias("year"), *[F.coalesce(F.col(f"{c}_{y}"), F.lit(0)).alias(f"n_{c}") for c in CATEGORIES])
        for i, y in enumerate(years, 1)
    ])
    both = visits.select(normalize_plan("plan_type").alias("plan_type"), *CONDITION_COLUMNS, F.inline(by_year))
    rows = measure_counts(both, ["plan_type", "year"])
    of_year = lambda name, i: F.max(F.when(F.col("year") == i, F.col(name)))
    columns = {"eligible": "eligible_population", "numerator": "numerator", "rate_pct": "rate_pct"}
    trend = rows.groupBy("plan_type", "ordinal", "measure").agg(
        *[of_year(name, i).alias(f"{short}_y{i}") for i in (1, 2) for short, name in columns.items()]
    )
    return trend.withColumn("rate_change", F.round(F.col("rate_pct_y2") - F.col("rate_pct_y1"), 1))
