"""Member extracts that may leave the organisation: no identifiers, no small demographic groups."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carecost.functions.columns import normalize_plan
from carecost.operators import features as feat
from carecost.schemas import CONDITION_COLUMNS
from carecost.session import checkpointed

#: Attributes by which somebody who knows a member could find their row.
GROUP_COLUMNS = ["age_band", "sex", "plan_type", "zip3"]


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a string in lowercase hex. The keys that follow from the secret are part of the query plan."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def hide_small_groups(rows: DataFrame, k: int) -> DataFrame:
    """Rows in groups of fewer than k lose their zip3; those still in such a group after that are left out.

    Both steps are decided on the table of group sizes, which joins the rows once.
    """
    sizes = rows.groupBy(*GROUP_COLUMNS).count()
    shown = F.when(F.col("count") >= k, F.col("zip3"))
    regrouped = Window.partitionBy("age_band", "sex", "plan_type", "shown")
    groups = sizes.withColumn("shown", shown).withColumn("total", F.sum("count").over(regrouped)).where(F.col("total") >= k)
    groups = groups.select(*[F.col(c).alias(f"_{c}") for c in GROUP_COLUMNS], "shown")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP_COLUMNS]
    return rows.join(groups, same).withColumn("zip3", F.col("shown")).select(*rows.columns)


def deidentified_members(members: DataFrame, claim_lines: DataFrame, secret: str, k: int = 11) -> DataFrame:
    """One row per current member under a pseudonym, in its order, with coarse attributes and the high-cost label.

    Every combination of age band, sex, plan type and area that is left holds at least k members.
    """
    frame = checkpointed(feat.members_with_totals(members, claim_lines).select(
        "member_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "sex",
        normalize_plan("plan_type").alias("plan_type"), "zip3", *CONDITION_COLUMNS, feat.outcome_column(),
    ))
    _, threshold = feat.cost_threshold(frame)
    kept = hide_small_groups(feat.label_high_cost(frame, threshold), k)
    return kept.select(
        keyed_hash(F.col("member_id"), secret).alias("pseudonym"), *GROUP_COLUMNS, *CONDITION_COLUMNS, "target_high_cost_y2"
    ).orderBy("pseudonym")
