"""Claim-line operators: de-duplication, validation, selections and line-level reports.

A claim line is identified by (claim_id, line_no); repeated deliveries of a
line are identical, so de-duplication keeps one copy per key. No task gets
all lines of a member who has an outsized share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecost.functions.columns import normalize_category
from carecost.operators.members import current_members
from carecost.schemas import CATEGORIES, CLAIM_KEY, CLAIM_LINES_SCHEMA, CONDITION_COLUMNS, MONEY_SUM_TYPE

CLAIM_COLUMNS = [f.name for f in CLAIM_LINES_SCHEMA.fields]

# Plan year 1 starts on this date; plan year y, day d is start + 365·(y−1) + d − 1.
PLAN_YEAR_START = "2024-01-01"


#: Lines that one task compares when repeated deliveries are dropped.
LINES_PER_TASK = 200_000
#: Groups of members, at least, whose lines are counted to find those with an outsized share.
MEMBER_GROUPS = 4096


def distinct_claim_lines(claim_lines: DataFrame, columns: list[str] | None = None, buckets: int = 1) -> DataFrame:
    """One row per (claim_id, line_no), keeping the key and the given columns (default all).

    Deliveries that share a key are identical copies, so a distinct over the
    key and the needed columns equals key-level de-duplication. Lines are dealt
    first, to more tasks the more lines there are: so no task has to
    remember more than its share, and none looks for copies before they have met.
    If the member is among the columns, a member's lines meet in one task, and sums per member move few rows.
    With buckets, as many as a store has, a task's lines also lie in few of them, or in one if there are more tasks.
    """
    wanted = CLAIM_COLUMNS if columns is None else columns
    cols = CLAIM_KEY + [c for c in wanted if c not in CLAIM_KEY]
    if "member_id" in cols:
        dealt = _dealt_by_member(claim_lines, cols, buckets)
        return dealt.distinct().select(*cols)
    tasks = claim_lines.count() // LINES_PER_TASK + 1
    return claim_lines.select(*cols).repartition(tasks, *CLAIM_KEY).distinct()


def _dealt_by_member(claim_lines: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Lines with the number of their task, which holds all lines of a member.

    Members in a group with far more lines than others have theirs dealt by claim line to tasks of their own.
    """
    member = F.xxhash64("member_id")
    groups = -(-MEMBER_GROUPS // buckets) * buckets  # so a group lies in one bucket
    group = F.pmod(member, F.lit(groups)).cast("int")
    sizes = dict(claim_lines.groupBy(group.alias("group")).count().collect())
    total = sum(sizes.values())
    large = [g for g, n in sizes.items() if n > total / groups + LINES_PER_TASK]
    apart = sum(sizes[g] for g in large)
    shares = (total - apart) // LINES_PER_TASK + 1
    places = -(-shares // buckets) * buckets
    tasks = places if shares > buckets else shares
    task = F.pmod(F.pmod(member, F.lit(places)), F.lit(tasks))
    if large:
        more = apart // LINES_PER_TASK + 1
        task = F.when(group.isin(large), tasks + F.pmod(F.xxhash64(*CLAIM_KEY), F.lit(more))).otherwise(task)
        tasks += more
    return claim_lines.select(*columns, task.cast("int").alias("_task")).repartitionById(tasks, "_task")


def with_category(lines: DataFrame, name: str = "category") -> DataFrame:
    return lines.withColumn(name, normalize_category("service_category"))


def money_sum(c) -> F.Column:
    """Exact decimal sum of non-null amounts, 0 when there are none."""
    return F.coalesce(F.sum(c).cast(MONEY_SUM_TYPE), F.lit(0).cast(MONEY_SUM_TYPE))


def year_category_claims(claim_lines: DataFrame, year: int, category: str | None = None) -> DataFrame:
    """Distinct lines of one plan year (and optionally one normalised category)."""
    if category is not None and category not in CATEGORIES:
        raise ValueError(f"unknown category {category!r}")
    in_year = claim_lines.where(F.col("plan_year") == year)
    lines = distinct_claim_lines(in_year, ["member_id", "plan_year", "service_category", "paid_amount", "service_day"])
    lines = with_category(lines)
    if category is not None:
        lines = lines.where(F.col("category") == category)
    return lines.select("claim_id", "line_no", "member_id", "plan_year", "category", "paid_amount", "service_day")


def known_member_flag(lines: DataFrame, members: DataFrame, name: str = "known_member") -> DataFrame:
    """Adds a boolean telling whether the line's member_id exists in members.

    Adaptive execution broadcasts the member ids if their measured size is
    small, and else splits the partition of a member with an outsized share of lines.
    """
    ids = members.select("member_id").distinct().withColumn(name, F.lit(True))
    joined = lines.join(ids, "member_id", "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def validate_claim_lines(claim_lines: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct lines with the first failing rule as reason (null when valid)."""
    lines = with_category(distinct_claim_lines(claim_lines))
    lines = known_member_flag(lines, members)
    reason = (
        F.when(~F.col("known_member"), "unknown_member")
        .when(~F.col("plan_year").isin(1, 2) | F.col("plan_year").isNull(), "bad_year")
        .when(F.col("category").isNull(), "bad_category")
        .when(F.col("paid_amount").isNull(), "missing_amount")
        .when(F.col("service_day").isNull(), "missing_day")
    )
    return lines.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def unknown_member_claims(claim_lines: DataFrame, members: DataFrame) -> DataFrame:
    """Per plan year: lines, distinct members and paid amount of lines naming no known member."""
    lines = distinct_claim_lines(claim_lines, ["member_id", "plan_year", "paid_amount"])
    per_member = lines.groupBy("plan_year", "member_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("paid_amount").alias("paid")
    )
    unknown = per_member.join(members.select("member_id").distinct(), "member_id", "left_anti")
    return unknown.groupBy("plan_year").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("members"), money_sum("paid").alias("paid")
    )


def member_year_spend(claim_lines: DataFrame) -> DataFrame:
    """Per (member_id, plan_year): distinct lines, exact paid total and latest arrival."""
    lines = distinct_claim_lines(claim_lines, ["member_id", "plan_year", "paid_amount", "received_at"])
    return lines.groupBy("member_id", "plan_year").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("paid_amount").alias("paid"),
        F.max("received_at").alias("last_received_at"),
    )


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def service_date(plan_year="plan_year", service_day="service_day") -> F.Column:
    offset = F.lit(365) * (F.col(plan_year) - 1) + F.col(service_day) - 1
    return F.date_add(F.lit(PLAN_YEAR_START).cast("date"), offset.cast("int"))


def late_claims_report(claim_lines: DataFrame, late_days: int = 90) -> DataFrame:
    """Per plan year: lines arriving more than late_days after service, their share and money."""
    lines = distinct_claim_lines(
        claim_lines.where(F.col("service_day").isNotNull()), ["plan_year", "service_day", "paid_amount", "received_at"]
    )
    lag = F.datediff(utc_date("received_at"), service_date())
    lines = lines.withColumn("lag_days", lag).withColumn("late", F.col("lag_days") > late_days)
    out = lines.groupBy("plan_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("late_lines"),
        money_sum(F.when(F.col("late"), F.col("paid_amount"))).alias("late_paid"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )
    return out.select(
        "plan_year",
        "lines",
        "late_lines",
        (F.col("late_lines") / F.col("lines")).alias("late_share"),
        "late_paid",
        "max_lag_days",
    )


def inpatient_stays(claim_lines: DataFrame) -> DataFrame:
    """Runs of consecutive inpatient days per member, with days to the next follow-up visit and to readmission.

    Lines are first summed per member and day, so even a member with a tenth
    of all lines has few rows when days are put in order.
    """
    columns = ["member_id", "plan_year", "service_category", "paid_amount", "service_day"]
    lines = with_category(distinct_claim_lines(claim_lines.where(F.col("service_day").isNotNull()), columns))
    inpatient = F.col("category") == "inpatient"
    days = lines.groupBy("member_id", service_date().alias("day")).agg(
        F.count_if(inpatient).alias("lines"), money_sum(F.when(inpatient, F.col("paid_amount"))).alias("paid"),
        F.max(F.coalesce(F.col("category").isin("primary_care", "specialist"), F.lit(False))).alias("visit"),
    )
    order = Window.partitionBy("member_id").orderBy("day")
    later = F.min(F.when(F.col("visit"), F.col("day"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    in_hospital = days.withColumn("followup", later).where("lines > 0")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(order)) > 1, F.lit(True)).cast("int")
    stays = in_hospital.withColumn("begins", begins).withColumn("stay", F.sum("begins").over(order)).groupBy("member_id", "stay").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("lines").alias("lines"),
        money_sum("paid").alias("paid"), F.max_by("followup", "day").alias("followup"),
    )
    readmitted = F.lead("first_day").over(Window.partitionBy("member_id").orderBy("first_day"))
    return stays.select(
        "member_id", "first_day", "last_day", "lines", "paid", F.datediff("followup", "last_day").alias("days_to_followup"),
        F.datediff(readmitted, "last_day").alias("days_to_readmission"),
    )


def duplicate_payments(claim_lines: DataFrame) -> DataFrame:
    """Lines that probably pay for a service twice: the same member, day, category and amount on another claim.

    The line that arrived first is the original; equal lines of its own claim may be two units and are left alone.
    """
    service = ["member_id", "plan_year", "service_day", "category", "paid_amount"]
    paid = claim_lines.where(F.col("service_day").isNotNull() & (F.col("paid_amount") > 0))
    lines = with_category(distinct_claim_lines(paid)).where(F.col("category").isNotNull())
    arrival = Window.partitionBy(*service).orderBy("received_at", *CLAIM_KEY)
    first = [F.first(c).over(arrival).alias(f"original_{c}") for c in CLAIM_KEY]
    return lines.select(*CLAIM_KEY, "member_id", "paid_amount", *first).where("claim_id != original_claim_id")


def pharmacy_days_covered(members: DataFrame, claim_lines: DataFrame, year: int = 2, supply_days: int = 30) -> DataFrame:
    """Per chronic member with a pharmacy fill: days covered from the first fill to the year's end, and the longest gap.

    An illustration, not an official measure: each fill counts as supply_days, as claims don't say how many they are.
    Lines are reduced to days before these are put in order, so no member has more than 365 rows.
    """
    chronic = current_members(members).where(F.greatest(*CONDITION_COLUMNS) == 1).select("member_id")
    in_year = claim_lines.where((F.col("plan_year") == year) & F.col("service_day").between(1, 365))
    fills = with_category(in_year).where(F.col("category") == "pharmacy").select("member_id", F.col("service_day").alias("day")).distinct()
    until_next = F.lead("day", 1, 366).over(Window.partitionBy("member_id").orderBy("day")) - F.col("day")
    spans = fills.join(chronic, "member_id", "left_semi").withColumn("until_next", until_next)
    out = spans.groupBy("member_id").agg(
        F.count(F.lit(1)).cast("int").alias("fills"), F.min("day").alias("first_fill"),
        F.sum(F.least("until_next", F.lit(supply_days))).cast("int").alias("days_covered"),
        F.greatest(F.max(F.col("until_next") - supply_days), F.lit(0)).alias("longest_gap"),
    )
    days = 366 - F.col("first_fill")
    return out.select(
        "member_id", "fills", "first_fill", "days_covered", (F.col("days_covered") / days).alias("pdc"), "longest_gap",
        (5 * F.col("days_covered") >= 4 * days).alias("adherent"),
    )
