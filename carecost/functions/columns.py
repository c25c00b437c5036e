"""Column expressions shared by every job.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecost.schemas import CATEGORIES, PLAN_TYPES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_category(c: str | Column = "service_category") -> Column:
    """Trimmed, lower-cased category with inner spaces as underscores; null outside the six."""
    cleaned = F.translate(F.lower(F.trim(_col(c))), " ", "_")
    return F.when(_col(c).isin(CATEGORIES), _col(c)).otherwise(F.when(cleaned.isin(CATEGORIES), cleaned))


def normalize_plan(c: str | Column = "plan_type") -> Column:
    """Canonical plan spelling: white space trimmed and collapsed, case ignored; else null."""
    collapsed = F.lower(F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " "))
    return F.create_map(*[F.lit(text) for plan in PLAN_TYPES for text in (plan.lower(), plan)])[collapsed]


def half_even_ratio(num: str | Column, den: str | Column, scale: int, factor: int = 1) -> Column:
    """factor·num/den rounded half-even to `scale` decimals, exactly, in integer arithmetic.

    Null when den is 0 or null. Avoids the binary-double ties that make
    round(100·a/b, 1) disagree with the exact decimal rule.
    """
    unit = 10**scale * factor
    n = _col(num).cast("long") * F.lit(unit)
    d = _col(den).cast("long")
    q = F.floor(n / d).cast("long")
    r = n - q * d
    up = (F.lit(2) * r > d) | ((F.lit(2) * r == d) & (q % 2 != 0))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(d != 0, rounded.cast("double") / F.lit(float(10**scale)))


def safe_rate(num: str | Column, den: str | Column) -> Column:
    """Measure rate: 100·num/den rounded half-even to one decimal, null for an empty cohort."""
    return half_even_ratio(num, den, scale=1, factor=100)


def hinge(x: str | Column, knot: float, direction: int) -> Column:
    """max(0, direction·(x − knot)); null stays null."""
    z = (_col(x) - F.lit(float(knot))) * F.lit(float(direction))
    return F.when(z.isNull(), None).otherwise(F.greatest(z, F.lit(0.0)))


def sigmoid(z: Column) -> Column:
    """Logistic function 1/(1+exp(−z))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def count_where(cond: Column) -> Column:
    """Number of rows meeting a condition, 0 (never null) when none do."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")
