"""Member-table operators: current snapshot, plan segments and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.functions.columns import normalize_plan
from carecost.schemas import MEMBERS_SCHEMA

MEMBER_COLUMNS = [f.name for f in MEMBERS_SCHEMA.fields]


def current_members(members: DataFrame) -> DataFrame:
    """Latest record of each member_id (greatest updated_at).

    An aggregate rather than a window: repeats are combined map-side
    before the shuffle, and records with equal (member_id, updated_at) are
    identical, so whichever one max_by keeps is the same row. Nulls in the
    latest record are kept, not filled from older versions.
    """
    others = [c for c in MEMBER_COLUMNS if c != "member_id"]
    latest = members.groupBy("member_id").agg(
        F.max_by(F.struct(*others), F.col("updated_at")).alias("_latest")
    )
    return latest.select("member_id", *[F.col(f"_latest.{c}").alias(c) for c in others])


def merge_member_snapshot(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Upsert member deliveries into a current member table.

    The merge is the latest-record rule over the union, so it is idempotent
    and independent of delivery order or batching.
    """
    combined = deliveries if current is None else current.select(*MEMBER_COLUMNS).unionByName(deliveries.select(*MEMBER_COLUMNS))
    return current_members(combined)


def distinct_plan_types(current: DataFrame) -> DataFrame:
    """Canonical plan types present among current members with their member counts."""
    return (
        current.select(normalize_plan("plan_type").alias("plan_type"))
        .groupBy("plan_type")
        .agg(F.count(F.lit(1)).alias("n_members"))
        .orderBy(F.col("plan_type").asc_nulls_last())
    )
