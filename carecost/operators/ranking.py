"""Global ranks and running totals without an unpartitioned window.

A window ordered over all members of a model would put every member in one
task. Instead the rows are range-partitioned on (group, order keys) — Spark
samples the keys, so a score shared by a third of all rows is still split,
because the unique tie-breaking key is part of the range key. Each partition is
sorted and summed up where it lies, so every row moves once. What a group had in earlier partitions is
added afterwards; since groups follow one another, at most one group per partition began earlier.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carecost.operators.kernels import running_sums
from carecost.session import checkpointed, shuffle_partitions


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds, per group, running sums of whole numbers in the given total order (current row included).

    ``order`` must be a total order within a group (end with a unique key),
    so that running values do not depend on partitioning. Rows with a null
    group column form a group of their own; without group columns, all rows are one. A group with an outsized share
    of rows is spread over several range partitions.
    """
    parts = num_partitions or shuffle_partitions(df.sparkSession)
    groups, names = [F.col(g) for g in group_cols], list(sums)
    same_group = F.xxhash64(F.lit(0), *groups, *[g.isNull() for g in groups])
    base = df.withColumns({f"_inc_{n}": F.coalesce(c.cast("long"), F.lit(0)) for n, c in sums.items()} | {"_group": same_group})
    ranged = base.repartitionByRange(parts, *groups, *order).sortWithinPartitions(*groups, *order)
    schema = T.StructType([*base.schema, *[T.StructField(f"_loc_{n}", T.LongType()) for n in names], T.StructField("_pid", T.IntegerType())])
    # The partition of a row is stored with it, since planning the shuffle again could place it elsewhere.
    local = checkpointed(ranged.mapInArrow(lambda batches: running_sums(batches, names), schema))
    totals = local.groupBy("_pid", *group_cols).agg(*[F.sum(f"_inc_{n}").alias(n) for n in names])
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    keys = ["_pid", *group_cols]
    offsets = totals.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], *[F.sum(n).over(earlier).alias(f"_off_{n}") for n in names]
    ).where(F.col(f"_off_{names[0]}").isNotNull())
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)))
    # At most one row per partition.
    joined = local.join(F.broadcast(offsets), same, "left")
    out = {n: F.coalesce(F.col(f"_off_{n}"), F.lit(0)) + F.col(f"_loc_{n}") for n in names}
    return joined.select(*[c for c in df.columns if c not in out], *[c.cast("long").alias(n) for n, c in out.items()])


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds a 1-based position in the given total order, per group, with no gaps or repeats."""
    return running_totals(df, group_cols, order, {name: F.lit(1)}, num_partitions)
