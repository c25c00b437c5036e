"""Stored tables opened again by new objects, as after a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from carecost.plans import member_jobs
from carecost.operators.features import cost_threshold, member_features
from carecost.plans.storage import list_folder
from carecost.schemas import CLAIM_LINES_SCHEMA
from carecost.streaming import claims_stream


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_member_snapshot_can_be_merged_again(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="restart-"), "members")
    first = _rows(member_jobs.member_current_snapshot(spark, small_dir, path))
    assert _rows(member_jobs.member_current_snapshot(spark, small_dir, path)) == first


def _bucket_folders(store, table):
    """Every bucket folder on disk, with the time its files were written."""
    found = {}
    for version in list_folder(store.spark, f"{store.path}/{table}"):
        for name in list_folder(store.spark, f"{store.path}/{table}/{version}"):
            if name.startswith("bucket="):
                found[f"{version}/{name}"] = os.stat(os.path.join(store.path, table, version, name)).st_mtime_ns
    return found


def test_stream_resumes_in_a_new_process(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    lines, folder = os.path.join(root, "claim_lines.parquet"), os.path.join(root, "state")

    def deliver(*rows):
        data = [(i, 1, m, 2, "pharmacy", Decimal(a), 10, dt.datetime(2025, 1, i, 1)) for i, m, a in rows]
        spark.createDataFrame(data, CLAIM_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(lines)

    def spend():
        return {r["member_id"]: (r["lines"], r["paid"]) for r in claims_stream.streaming_member_spend(spark, root, folder).collect()}

    deliver((1, "M1", "10.00"), (2, "M2", "5.00"))
    assert spend() == {"M1": (1, Decimal("10.00")), "M2": (1, Decimal("5.00"))}
    deliver((1, "M1", "10.00"), (3, "M1", "7.00"))
    wanted = {"M1": (2, Decimal("17.00")), "M2": (1, Decimal("5.00"))}
    assert spend() == wanted and spend() == wanted
    os.rename(os.path.join(folder, "progress"), os.path.join(folder, "lost"))
    assert spend() == wanted  # every file is read again
