"""Member-level features: year-1 utilisation, area indices, encodings and the high-cost label.

Every per-member claim statistic comes from one conditional aggregate over
the distinct claim lines, grouped by member_id. Grouping happens before the
member join, with map-side partial aggregation, so a member holding a tenth
of all lines adds one row per map task to the shuffle rather than a tenth
of the data to one join partition. The aggregate then joins the member
table one row per side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecost.functions.columns import normalize_plan
from carecost.operators.claims import distinct_claim_lines, with_category
from carecost.operators.members import current_members
from carecost.operators.quantiles import exact_quantile
from carecost.schemas import (
    CATEGORIES,
    CONDITION_COLUMNS,
    FEATURE_COLUMNS,
    MONEY_SUM_TYPE,
    PLAN_COLUMNS,
    PLAN_TYPES,
    SDOH_INDICES,
)
from carecost.session import checkpointed

HIGH_COST_QUANTILE = 0.9

# Multipliers of the rule-based expected cost for each chronic condition.
CONDITION_COST_MULTIPLIERS = {
    "cond_diabetes": 1.9,
    "cond_chf": 3.2,
    "cond_copd": 2.4,
    "cond_ckd": 2.8,
    "cond_depression": 1.5,
    "cond_hypertension": 1.3,
}


def with_cents(lines: DataFrame) -> DataFrame:
    """Adds _cents, the paid amount as a whole number: its sums are as exact as those of decimals, and far quicker."""
    return lines.withColumn("_cents", (F.col("paid_amount") * 100).cast("long"))


def _money(cents: F.Column) -> F.Column:
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY_SUM_TYPE)


def year_totals(in_year: F.Column) -> list[F.Column]:
    """Aggregates over the lines that satisfy in_year, under the names that feature columns read; lines come from with_cents."""
    paid = F.when(in_year, F.col("_cents"))
    cat = F.col("category")
    return [
        _money(F.sum(paid)).alias("_y1_sum"),
        F.count(F.when(in_year, F.lit(1))).alias("_y1_lines"),
        F.count(paid).alias("_y1_priced"),
        _money(F.max(paid)).cast("decimal(12,2)").alias("_y1_max"),
        *[_money(F.sum(F.when(cat == c, paid))).alias(f"_y1_paid_{c}") for c in CATEGORIES],
        F.count(F.when(in_year & (cat == "emergency"), F.lit(1))).alias("_y1_er"),
        F.count(F.when(in_year & (cat == "inpatient"), F.lit(1))).alias("_y1_ip"),
    ]


def _lines_of_years(claim_lines: DataFrame, *years: int) -> DataFrame:
    in_years = claim_lines.where(F.col("plan_year").isin(*years))
    return distinct_claim_lines(with_category(in_years), ["member_id", "plan_year", "category", "paid_amount"])


def claim_totals(lines: DataFrame, outcome_year: int = 2, feature_year: int = 1) -> DataFrame:
    """One row per member_id in lines, of which each counts once; lines carry a normalised category."""
    year = F.col("plan_year")
    return with_cents(lines).groupBy("member_id").agg(
        *year_totals(year == feature_year), _money(F.sum(F.when(year == outcome_year, F.col("_cents")))).alias("_y2_sum")
    )


#: How two totals over different lines make up one; all other columns of claim_totals add up.
TOTALS_BY_MAXIMUM = {"_y1_max": F.max}


def member_claim_totals(claim_lines: DataFrame, outcome_year: int = 2, feature_year: int = 1) -> DataFrame:
    """One row per member_id with claims in the feature or outcome year (all ids, known or not)."""
    return claim_totals(_lines_of_years(claim_lines, feature_year, outcome_year), outcome_year, feature_year)


def members_by_year(members: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Every current member twice, with the claim totals of plan years 1 and 2 in turn, from one pass over the claims."""
    year = F.col("plan_year")
    totals = with_cents(_lines_of_years(claim_lines, 1, 2)).groupBy("member_id").agg(
        F.struct(*year_totals(year == 1)).alias("first"), F.struct(*year_totals(year == 2)).alias("second")
    )
    current = current_members(members)
    both = current.join(totals, "member_id", "left").withColumn("plan_year", F.explode(F.array(F.lit(1), F.lit(2))))
    return both.withColumn("totals", F.when(year == 1, F.col("first")).otherwise(F.col("second"))).select(
        *current.columns, "plan_year", "totals.*", F.col("second._y1_sum").alias("_y2_sum")
    )


def _zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0))


def utilization_columns() -> list[F.Column]:
    """Zero-filled year-1 utilisation columns over member_claim_totals (after a left join)."""
    total = F.col("_y1_sum").cast("double")
    return [
        _zero(total).cast("double").alias("y1_total_paid"),
        _zero(F.col("_y1_lines")).cast("long").alias("y1_claim_count"),
        _zero(F.when(F.col("_y1_priced") > 0, total / F.col("_y1_priced"))).cast("double").alias("y1_avg_claim"),
        _zero(F.col("_y1_max").cast("double")).cast("double").alias("y1_max_claim"),
    ]


def spend_by_category_columns() -> list[F.Column]:
    return [_zero(F.col(f"_y1_paid_{c}").cast("double")).cast("double").alias(f"y1_paid_{c}") for c in CATEGORIES]


def acute_visit_columns() -> list[F.Column]:
    return [
        _zero(F.col("_y1_er")).cast("long").alias("y1_er_visits"),
        _zero(F.col("_y1_ip")).cast("long").alias("y1_ip_admits"),
    ]


def outcome_column() -> F.Column:
    return _zero(F.col("_y2_sum").cast("double")).cast("double").alias("y2_total_paid")


def members_with_totals(members: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Current members left-joined to their claim totals; unknown members' lines drop out."""
    return current_members(members).join(member_claim_totals(claim_lines), "member_id", "left")


def encoding_columns() -> list[F.Column]:
    """condition_count, sex_f and one 0/1 column per canonical plan type."""
    plan = normalize_plan("plan_type")
    cols = [
        sum((_zero(F.col(c)) for c in CONDITION_COLUMNS), F.lit(0)).cast("int").alias("condition_count"),
        F.col("sex").eqNullSafe("F").cast("int").alias("sex_f"),
    ]
    cols += [plan.eqNullSafe(p).cast("int").alias(name) for p, name in zip(PLAN_TYPES, PLAN_COLUMNS)]
    return cols


def enrich_with_sdoh(members: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Attach the four area indices on exact zip3; unknown or null areas give nulls."""
    return members.join(sdoh.select("zip3", *SDOH_INDICES), "zip3", "left")


def feature_frame(members: DataFrame, claim_lines: DataFrame, sdoh: DataFrame) -> DataFrame:
    """All feature columns and y2_total_paid, without the label."""
    return frame_from_totals(current_members(members), member_claim_totals(claim_lines), sdoh)


def frame_from_totals(current: DataFrame, totals: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Unlabelled feature rows from current members and per-member claim totals."""
    return enrich_with_sdoh(member_frame(current, totals), sdoh).select(
        "member_id", *FEATURE_COLUMNS, "y2_total_paid"
    )


def member_frame(current: DataFrame, totals: DataFrame) -> DataFrame:
    """Feature rows with the member's area code in place of the area indices.

    Both sides work out their columns before they are joined: together they would make a
    step too large for the JVM to compile, which then takes several times as long.
    """
    known = current.select("member_id", "zip3", *_member_columns())
    spent = totals.select("member_id", *_claims_columns())
    claims = [F.coalesce(f.name, F.lit(0).cast(f.dataType)).alias(f.name) for f in spent.schema if f.name != "member_id"]
    return known.join(spent, "member_id", "left").select(*known.columns, *claims)


def _member_columns() -> list:
    """Features that follow from the member record alone."""
    return ["age", "months_enrolled_y1", *CONDITION_COLUMNS, *encoding_columns()]


def _claims_columns() -> list:
    """Features and outcome that follow from claim totals."""
    return [*utilization_columns(), *spend_by_category_columns(), *acute_visit_columns(), outcome_column()]


def features_by_year(members: DataFrame, claim_lines: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Unlabelled feature rows per current member and plan_year, the y1_ columns taken from that year's lines."""
    frame = members_by_year(members, claim_lines).select(
        "member_id", "plan_year", "zip3", *_member_columns(), *_claims_columns()
    )
    return enrich_with_sdoh(frame, sdoh).drop("zip3")


def cost_threshold(outcomes: DataFrame, q: float = HIGH_COST_QUANTILE) -> tuple[int, float | None]:
    """(n, exact linearly interpolated q-quantile of y2_total_paid over all rows)."""
    return exact_quantile(outcomes, "y2_total_paid", q)


def label_high_cost(outcomes: DataFrame, threshold: float | None) -> DataFrame:
    """target_high_cost_y2 = 1 when y2_total_paid reaches the threshold (ties positive)."""
    thr = F.lit(threshold).cast("double")
    return outcomes.withColumn("target_high_cost_y2", (F.col("y2_total_paid") >= thr).cast("int"))


def member_features(members: DataFrame, claim_lines: DataFrame, sdoh: DataFrame) -> DataFrame:
    """The feature table: one row per current member, thirty features, outcome and label.

    The unlabelled table is checkpointed once, since the exact threshold
    needs its own passes over y2_total_paid before labelling.
    """
    frame = checkpointed(feature_frame(members, claim_lines, sdoh))
    _, threshold = cost_threshold(frame)
    return label_high_cost(frame, threshold).select("member_id", *FEATURE_COLUMNS, "y2_total_paid", "target_high_cost_y2")


def feature_projection(features: DataFrame) -> DataFrame:
    """Model input: features array<double> in fixed order plus the integer label."""
    return features.select(
        "member_id",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        F.col("target_high_cost_y2").cast("int").alias("label"),
    )


def expected_cost_score(members: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Rule-based expected annual cost and its year-1 prorated form, per current member."""
    m = enrich_with_sdoh(current_members(members), sdoh)
    mult = F.lit(1.0)
    for c, factor in CONDITION_COST_MULTIPLIERS.items():
        mult = mult * F.when(F.col(c) == 1, F.lit(factor)).otherwise(F.lit(1.0))
    base = F.lit(1200.0) + F.lit(45.0) * F.greatest(F.col("age") - F.lit(40), F.lit(0)).cast("double")
    cost = base * mult * (F.lit(1.0) + F.lit(0.6) * F.col("adi_proxy"))
    cost = F.when(F.col("age").isNull() | F.col("adi_proxy").isNull(), None).otherwise(cost)
    return m.select(
        "member_id",
        cost.alias("expected_cost"),
        (cost * F.col("months_enrolled_y1") / F.lit(12.0)).alias("prorated_cost"),
    )


def features_as_of(members: DataFrame, claim_lines: DataFrame, sdoh: DataFrame, as_of: str) -> DataFrame:
    """The feature table from the member records and year-1 lines known before as_of, labelled by the full outcome."""
    known = F.lit(as_of).cast("timestamp")
    lines = claim_lines.where((F.col("plan_year") != 1) | (F.col("received_at") < known))
    return member_features(members.where(F.col("updated_at") < known), lines, sdoh)


def cost_drivers(members: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Per high-cost member, the fewest year-1 categories that make up over half of their spend, largest first.

    Spend in no known category is what the known ones leave of the total, so one aggregate over the claims serves all.
    """
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    paid = {c: F.coalesce(F.col(f"_y1_paid_{c}").cast(MONEY_SUM_TYPE), zero) for c in CATEGORIES}
    total = F.coalesce(F.col("_y1_sum").cast(MONEY_SUM_TYPE), zero)
    spend = [*paid.items(), (None, total - sum(paid.values(), zero))]
    entries = F.array(*[
        F.struct(F.lit(c).cast("string").alias("category"), p.cast(MONEY_SUM_TYPE).alias("paid")) for c, p in spend
    ])
    totals = members_with_totals(members, claim_lines)
    frame = checkpointed(totals.select("member_id", outcome_column(), total.alias("total"), entries.alias("entries")))
    _, threshold = cost_threshold(frame)
    high = label_high_cost(frame, threshold).where("target_high_cost_y2 = 1 AND total > 0")
    order = Window.partitionBy("member_id").orderBy(F.desc("paid"), F.asc_nulls_last("category"))
    before = F.coalesce(F.sum("paid").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = high.select("member_id", "total", F.inline("entries")).select(
        "member_id", F.row_number().over(order).alias("position"), "category", "paid",
        (F.col("paid").cast("double") / F.col("total").cast("double")).alias("share"), (2 * before <= F.col("total")).alias("needed"),
    )
    return ranked.where("needed").drop("needed")
