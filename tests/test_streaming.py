"""Streaming jobs resume from saved progress and count each claim line once across deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from carecost.operators.features import member_features
from carecost.schemas import CLAIM_LINES_SCHEMA
from carecost.sources.tables import load_tables
from carecost.streaming import claims_stream


def _line(claim_id, member, year, amount, day, received):
    return (claim_id, 1, member, year, "pharmacy", Decimal(amount), 10, dt.datetime(2025, 1, day, received))


def _deliver(spark, folder, rows):
    """Land one delivery as a new Parquet file in the watched folder."""
    spark.createDataFrame(rows, CLAIM_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_follow_arrival_order_not_batches(spark):
    root = tempfile.mkdtemp(prefix="alert-test-")
    folder = os.path.join(root, "claim_lines.parquet")
    # The first file alone crosses 100,000 on day 6 (60,000 + 50,000).
    _deliver(spark, folder, [_line(1, "M1", 2, "60000.00", 5, 1), _line(2, "M1", 2, "50000.00", 6, 1)])
    # A late line received on day 4 moves the crossing to day 5; year-1 lines never count.
    _deliver(spark, folder, [_line(3, "M1", 2, "45000.00", 4, 1), _line(4, "M2", 1, "500000.00", 4, 1)])
    # One file per micro-batch: the alert raised in the first batch is revised by the late line.
    out = claims_stream.streaming_high_cost_alerts(spark, root, max_files_per_trigger=1).collect()
    assert len(out) == 1
    assert out[0]["member_id"] == "M1" and out[0]["running_paid"] == Decimal("105000.00")
    assert out[0]["alert_at"] == dt.datetime(2025, 1, 5, 1)


def test_alert_is_taken_back(spark):
    """A made-up correction of an amount arrives late and takes the member below the threshold again."""
    root = tempfile.mkdtemp(prefix="alert-test-")
    folder, state = os.path.join(root, "claim_lines.parquet"), os.path.join(root, "state")
    _deliver(spark, folder, [_line(1, "M1", 2, "100000.00", 5, 1), _line(2, "M2", 2, "100000.00", 6, 1)])
    assert claims_stream.streaming_high_cost_alerts(spark, root, folder=state).count() == 2
    _deliver(spark, folder, [_line(3, "M1", 2, "-20000.00", 4, 1)])
    out = claims_stream.streaming_high_cost_alerts(spark, root, folder=state).collect()
    assert [r["member_id"] for r in out] == ["M2"]


def test_member_features_follow_the_stream(spark, small_dir):
    """Lines dealt into several files, one of them twice, give the features of a full build."""
    root = tempfile.mkdtemp(prefix="features-test-")
    t = load_tables(spark, small_dir)
    t.members.write.parquet(os.path.join(root, "members.parquet"))
    folder, state = os.path.join(root, "claim_lines.parquet"), os.path.join(root, "state")
    for part in (0, 1, 1, 2):
        t.claim_lines.where(F.pmod("claim_id", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)
        found = claims_stream.streaming_member_features(spark, root, folder=state)
    wanted = member_features(t.members, t.claim_lines, t.sdoh).select(found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
