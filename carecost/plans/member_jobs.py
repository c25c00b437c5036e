"""Member-level jobs: snapshot, features, label and encodings.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected unless a job needs a scalar (the
exact label threshold).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from carecost.operators import features as feat
from carecost.operators.member_history import version_periods
from carecost.operators.members import current_members, distinct_plan_types as plan_segments
from carecost.operators.release import deidentified_members
from carecost.plans.storage import new_run, write_table
from carecost.plans.store import Store, add_member_records, upsert_members
from carecost.session import checkpointed, new_work_path
from carecost.sources.tables import load_tables, read_table


def member_current_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the delivered member records into the current member table at path."""
    store = Store(spark, path or new_work_path(spark, "member_snapshot"))
    return upsert_members(store, read_table(spark, data_dir, "members"))


def member_utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return feat.members_with_totals(t.members, t.claim_lines).select("member_id", *feat.utilization_columns())


def member_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return feat.members_with_totals(t.members, t.claim_lines).select("member_id", *feat.spend_by_category_columns())


def member_acute_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return feat.members_with_totals(t.members, t.claim_lines).select("member_id", *feat.acute_visit_columns())


def member_outcome_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return feat.members_with_totals(t.members, t.claim_lines).select("member_id", feat.outcome_column())


def _outcomes(spark, data_dir):
    """Year-2 spend per member, checkpointed: the exact threshold takes several passes over it."""
    return checkpointed(member_outcome_spend(spark, data_dir))


def cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 90th percentile of year-2 spend over all current members."""
    n, threshold = feat.cost_threshold(_outcomes(spark, data_dir))
    return spark.createDataFrame([(threshold, n)], "threshold double, n_members bigint")


def high_cost_label(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = _outcomes(spark, data_dir)
    _, threshold = feat.cost_threshold(outcomes)
    return feat.label_high_cost(outcomes, threshold)


def member_sdoh_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return feat.enrich_with_sdoh(current_members(t.members), t.sdoh).select("member_id", "zip3", *feat.SDOH_INDICES)


def member_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return current_members(t.members).select("member_id", *feat.encoding_columns())


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table (not written)."""
    t = load_tables(spark, data_dir)
    return feat.member_features(t.members, t.claim_lines, t.sdoh)


def member_feature_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the feature table and write it as Parquet; returns the written table."""
    with new_run(spark, output) as run:
        return write_table(spark, member_features(spark, data_dir), "member_features", output=run)


def feature_matrix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_projection(member_features(spark, data_dir))


def expected_cost_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return feat.expected_cost_score(t.members, t.sdoh)


def distinct_plan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_segments(current_members(read_table(spark, data_dir, "members")))


def member_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year-1 service categories behind most of each high-cost member's spend."""
    t = load_tables(spark, data_dir)
    return feat.cost_drivers(t.members, t.claim_lines)


def member_features_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31 00:00:00+00:00") -> DataFrame:
    """The feature table as it stood at as_of, so that a backtest sees nothing of the future."""
    t = load_tables(spark, data_dir)
    return feat.features_as_of(t.members, t.claim_lines, t.sdoh, as_of)


def member_version_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merges the delivered records into the history stored at path; returns every version with its period."""
    store = Store(spark, path or new_work_path(spark, "member_history"))
    return version_periods(add_member_records(store, read_table(spark, data_dir, "members")))


def deidentified_member_extract(
    spark: SparkSession, data_dir: str, secret: str | None = None, k: int = 11, output: str | None = None
) -> DataFrame:
    """Writes the extract for outside researchers and returns what was written.

    Pseudonyms are the same for the same secret. Without one they come from a random
    secret that is not kept, so that no two extracts can be linked.
    """
    t = load_tables(spark, data_dir)
    extract = deidentified_members(t.members, t.claim_lines, secrets.token_hex() if secret is None else secret, k)
    with new_run(spark, output) as run:
        return write_table(spark, extract, "member_extract", output=run)
