"""Declared schemas and the fixed vocabularies of the health-plan data model.

Every table is read with an explicit schema; nothing is inferred. Category,
plan and condition lists are declared here so that a value missing from the
data still yields its (zero-filled) column instead of silently dropping it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Service categories of a claim line, in the order used by feature columns.
CATEGORIES = ["emergency", "inpatient", "outpatient", "pharmacy", "primary_care", "specialist"]

# Plan types in their canonical spelling, in the order of the plan_* indicator columns.
PLAN_TYPES = ["HMO", "Medicaid MCO", "Medicare Advantage", "PPO"]

# Chronic-condition flag suffixes, in member-table order.
CONDITIONS = ["diabetes", "chf", "copd", "ckd", "depression", "hypertension"]
CONDITION_COLUMNS = [f"cond_{c}" for c in CONDITIONS]

# Area deprivation indices of the sdoh table, in table order.
SDOH_INDICES = ["adi_proxy", "food_insecurity_rate", "transport_barrier_rate", "broadband_access_rate"]


def plan_column(plan: str) -> str:
    """Indicator column name of a plan type, e.g. 'Medicaid MCO' -> 'plan_medicaid_mco'."""
    return "plan_" + plan.lower().replace(" ", "_")


PLAN_COLUMNS = [plan_column(p) for p in PLAN_TYPES]

# The thirty model features, in the fixed order used by every model and report.
FEATURE_COLUMNS = (
    ["age", "months_enrolled_y1"]
    + CONDITION_COLUMNS
    + ["y1_total_paid", "y1_claim_count", "y1_avg_claim", "y1_max_claim"]
    + [f"y1_paid_{c}" for c in CATEGORIES]
    + ["y1_er_visits", "y1_ip_admits"]
    + SDOH_INDICES
    + ["condition_count", "sex_f"]
    + PLAN_COLUMNS
)

# The same features by where they come from.
FEATURE_GROUPS = {
    "claims": [c for c in FEATURE_COLUMNS if c.startswith("y1_")],
    "conditions": [*CONDITION_COLUMNS, "condition_count"],
    "areas": SDOH_INDICES,
    "demographics": ["age", "months_enrolled_y1", "sex_f", *PLAN_COLUMNS],
}

OUTCOME_COLUMNS = ["y2_total_paid", "target_high_cost_y2"]

MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("zip3", T.StringType()),
        T.StructField("months_enrolled_y1", T.IntegerType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in CONDITION_COLUMNS]
    + [T.StructField("updated_at", T.TimestampType())]
)

CLAIM_LINES_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("plan_year", T.IntegerType()),
        T.StructField("service_category", T.StringType()),
        T.StructField("paid_amount", T.DecimalType(12, 2)),
        T.StructField("service_day", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SDOH_SCHEMA = T.StructType(
    [T.StructField("zip3", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in SDOH_INDICES]
)

CLAIM_CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns of a submitted claims CSV file (header order).
CLAIMS_CSV_COLUMNS = ["member_id", "plan_year", "service_category", "paid_amount", "service_day"]

CLAIMS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.StringType()),
        T.StructField("plan_year", T.IntegerType()),
        T.StructField("service_category", T.StringType()),
        T.StructField("paid_amount", T.DecimalType(12, 2)),
        T.StructField("service_day", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "members": MEMBERS_SCHEMA,
    "claim_lines": CLAIM_LINES_SCHEMA,
    "sdoh": SDOH_SCHEMA,
    "claim_csv_lines": CLAIM_CSV_LINES_SCHEMA,
}

CLAIM_KEY = ["claim_id", "line_no"]

# Money sums are exact decimals wide enough for any realistic total.
MONEY_SUM_TYPE = T.DecimalType(22, 2)
