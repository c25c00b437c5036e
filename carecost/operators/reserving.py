"""Completion of the claims triangle: what has been paid per service month, and what is still to arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.operators.claims import distinct_claim_lines, money_sum, service_date, utc_date
from carecost.session import checkpointed


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def completion_triangle(claim_lines: DataFrame, as_of: str) -> DataFrame:
    """Cumulative paid amount per service month and months of delay, as known at the month's start as_of.

    A cell that lies after as_of is projected: the cell before it grows by the
    factor by which the older months grew at that delay (chain ladder). Claims
    are summed to one row per service month and delay first; all else works on those.
    """
    start = dt.date.fromisoformat(as_of)
    known = F.lit(f"{as_of} 00:00:00+00:00").cast("timestamp")
    lines = distinct_claim_lines(
        claim_lines.where(F.col("service_day").isNotNull() & (F.col("received_at") < known)),
        ["plan_year", "service_day", "paid_amount", "received_at"],
    ).withColumn("served", service_date()).where(F.col("served") < F.lit(start))
    delay = F.greatest(_month_number(utc_date("received_at")) - _month_number(F.col("served")), F.lit(0))
    arrived = checkpointed(
        lines.groupBy(F.trunc("served", "month").alias("service_month"), delay.alias("lag")).agg(money_sum("paid_amount").alias("paid"))
    )
    age = F.lit(start.year * 12 + start.month - 1) - _month_number(F.col("service_month"))
    months = arrived.select("service_month", age.alias("age")).distinct()
    longest = months.agg(F.max("age")).first()[0] or 0

    by_lag = Window.partitionBy("service_month").orderBy("lag")
    cells = months.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(longest)))).join(arrived, ["service_month", "lag"], "left")
    cells = cells.withColumn("paid", F.coalesce(F.sum("paid").over(by_lag), F.lit(0)).cast("double"))
    grown = cells.withColumn("next", F.lead("paid").over(by_lag)).where("age > lag").groupBy("lag").agg(
        F.coalesce(F.try_divide(F.sum("next"), F.sum("paid")), F.lit(1.0)).alias("factor")
    )
    factors = [r["factor"] for r in grown.orderBy("lag").collect()]
    to_come = F.slice(F.lit(factors).cast("array<double>"), F.col("age") + 1, F.greatest(F.col("lag") - F.col("age"), F.lit(0)))
    return cells.select(
        "service_month", "lag", (F.col("lag") <= F.col("age")).alias("observed"),
        F.aggregate(to_come, F.col("paid"), lambda paid, factor: paid * factor).alias("paid"),
    )
