"""What was known about a member when: record versions, the plan at the time of a service, and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecost.functions.columns import normalize_plan
from carecost.operators.claims import distinct_claim_lines, service_date, utc_date
from carecost.operators.features import HIGH_COST_QUANTILE
from carecost.operators.members import MEMBER_COLUMNS
from carecost.operators.quantiles import exact_quantiles
from carecost.operators.ranking import rank_rows
from carecost.session import checkpointed

ATTRIBUTES = [c for c in MEMBER_COLUMNS if c not in ("member_id", "updated_at")]


def version_periods(records: DataFrame) -> DataFrame:
    """Each distinct version of a member's record with the period in which it was current; the last one is open.

    Records that repeat the one before them only prolong its period.
    """
    order = Window.partitionBy("member_id").orderBy("updated_at")
    same = F.struct(ATTRIBUTES).eqNullSafe(F.lag(F.struct(ATTRIBUTES)).over(order)) & (F.row_number().over(order) > 1)
    versions = records.select(MEMBER_COLUMNS).distinct().withColumn("same", same).where("NOT same")
    return versions.select(
        "member_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(order).alias("valid_to"), *ATTRIBUTES
    )


def plan_at_service(members: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Every distinct claim line with the plan that its member's record named on the day of service.

    Before a member's first record, that one counts. A member's few versions travel as one
    array, so lines meet one row per member and are never multiplied; adaptive
    execution splits the partition of a member with an outsized share of lines.
    """
    version = F.struct("updated_at", utc_date("updated_at").alias("day"), normalize_plan("plan_type").alias("plan"))
    versions = members.groupBy("member_id").agg(F.array_sort(F.collect_set(version)).alias("versions"))
    lines = distinct_claim_lines(claim_lines, ["member_id", "plan_year", "service_day", "paid_amount"])
    dated = lines.withColumn("service_date", service_date()).join(versions, "member_id", "left")
    known = F.filter("versions", lambda v: v["day"] <= F.col("service_date"))
    in_force = F.coalesce(F.try_element_at(known, F.lit(-1)), F.try_element_at("versions", F.lit(1)))
    plan = F.when(F.col("service_date").isNotNull(), in_force["plan"])
    return dated.select("claim_id", "line_no", "member_id", "service_date", plan.alias("plan_type"), "paid_amount")


def outreach_backtest(members: DataFrame, claim_lines: DataFrame, months: list[str], ks: list[str]) -> DataFrame:
    """Per month start and budget k, how many of next year's high-cost members the top spenders known by then include.

    One pass over the claims sums each member's spend as known at every month start. A month's members are those
    with a record by then, and its high-cost members the top decile of their later spend.
    """
    starts = F.array(*[F.lit(m).cast("timestamp") for m in months])
    lines = distinct_claim_lines(
        claim_lines.where(F.col("plan_year").isin(1, 2)), ["member_id", "plan_year", "paid_amount", "received_at"]
    )
    first_year = F.col("plan_year") == 1
    spend = lines.groupBy("member_id").agg(
        F.sum(F.when(~first_year, F.col("paid_amount"))).alias("later"),
        F.array(*[F.sum(F.when(first_year & (F.col("received_at") < starts[i]), F.col("paid_amount"))) for i in range(len(months))]).alias("known"),
    )
    firsts = members.groupBy("member_id").agg(F.min("updated_at").alias("since"))
    by_month = firsts.join(spend, "member_id", "left").select("member_id", "since", "later", "known", F.posexplode(starts).alias("month", "start"))
    zero = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    rows = checkpointed(by_month.where(F.col("since") < F.col("start")).select(
        "month", "member_id", zero(F.col("known")[F.col("month")]).alias("known"), zero(F.col("later")).alias("later")
    ))
    spark = members.sparkSession
    # One row per month.
    cuts = exact_quantiles(rows, "later", [HIGH_COST_QUANTILE], ["month"])
    found = [cuts.get((i,), (0, [None])) for i in range(len(months))]
    table = [(i, month, n, cut) for i, (month, (n, (cut,))) in enumerate(zip(months, found))]
    each = spark.createDataFrame(table, "month int, start string, members long, cut double")
    ranked = rank_rows(rows, ["month"], [F.desc("known"), F.asc("member_id")]).join(F.broadcast(each), "month")
    budget = lambda k: F.greatest(F.floor(F.col("members") * F.lit(k).cast("decimal(4,2)")).cast("long"), F.least("members", F.lit(1)))
    high = F.col("later") >= F.col("cut")
    found = ranked.groupBy("month").agg(
        F.count_if(high).alias("positives"), *[F.count_if(high & (F.col("rank") <= budget(k))).alias(f"hits_{i}") for i, k in enumerate(ks)]
    )
    per_k = F.array(*[
        F.struct(F.lit(k).cast("decimal(4,2)").alias("k"), budget(k).alias("n"), F.coalesce(F.col(f"hits_{i}"), F.lit(0)).alias("hits"))
        for i, k in enumerate(ks)
    ])
    out = each.join(found, "month", "left").select(F.to_date(F.col("start").substr(1, 10)).alias("as_of"), "members", "positives", F.inline(per_k))
    share = F.when(F.col("positives") > 0, F.col("hits") / F.col("positives"))
    lift = F.when(F.col("positives") > 0, (F.col("hits") / F.col("n")) / (F.col("positives") / F.col("members")))
    return out.select("as_of", "k", "members", "n", "hits", share.alias("capture"), lift.alias("lift"))
