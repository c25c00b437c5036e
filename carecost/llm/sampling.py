"""Bounded samples for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int, total: int | None = None) -> DataFrame:
    """About `most` rows, never over twice as many; all rows if there are no more.

    They are the rows whose key has a hash below a limit that follows from the
    number of rows, so the sample depends neither on partitioning nor on order,
    and tasks pass on no more than their share of it.
    """
    total = rows.count() if total is None else total
    if total <= most:
        return rows
    limit = int(2**64 * most / total) - 2**63
    return rows.where(F.xxhash64(key) < F.lit(limit)).limit(2 * most)
