"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` merges every distinct value of a group into a
single buffer, which does not survive a billion members. Here the k-th
smallest value is found by narrowing: approximate pivots (one
``percentile_approx`` pass) bracket the wanted rank, exact counts around the
pivots pick the bracket, and once a bracket holds at most ``max_window_rows``
values a window over just that bracket returns the exact order statistic.
Ties are handled by counting values equal to a pivot, so a value shared by a
third of all rows resolves in the counting pass. Only per-target counts
reach the driver, never the values themselves.

Quantiles interpolate linearly between neighbouring order statistics, as
NumPy's default ``linear`` method does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carecost.operators.kernels import pivot_counts, values_between


@dataclass
class _Target:
    tid: int
    group: tuple
    rank: int  # 0-based rank among the group's values
    lo: float | None = None  # exclusive lower bound of the bracket (None = −inf)
    hi: float | None = None  # exclusive upper bound of the bracket (None = +inf)
    base: int = 0  # number of group values <= lo
    cnt: int = 0  # number of group values strictly inside (lo, hi)
    value: float | None = None
    done: bool = field(default=False)


def _brackets(targets: list[_Target]) -> dict[tuple, list[_Target]]:
    """Targets sharing a group and bracket are resolved together, so each value joins one bracket."""
    out: dict[tuple, list[_Target]] = {}
    for t in targets:
        out.setdefault((t.group, t.lo, t.hi, t.base), []).append(t)
    return out


def _bracket_frame(spark, brackets, group_cols, group_types):
    fields = [T.StructField("_bid", T.IntegerType())]
    fields += [T.StructField(g, t) for g, t in zip(group_cols, group_types)]
    fields += [
        T.StructField("_lo", T.DoubleType()),
        T.StructField("_hi", T.DoubleType()),
        T.StructField("_ks", T.ArrayType(T.LongType())),
    ]
    rows = []
    for bid, ((group, lo, hi, base), ts) in enumerate(brackets.items()):
        rows.append([bid, *group, lo, hi, sorted({t.rank - base for t in ts})])
    return spark.createDataFrame(rows, T.StructType(fields))


def _in_bracket(df: DataFrame) -> DataFrame:
    lo_ok = F.col("_lo").isNull() | (F.col("_v") > F.col("_lo"))
    hi_ok = F.col("_hi").isNull() | (F.col("_v") < F.col("_hi"))
    return df.where(lo_ok & hi_ok)


def _joined(values, frame, group_cols):
    hinted = F.broadcast(frame)
    return _in_bracket(values.join(hinted, group_cols, "inner") if group_cols else values.crossJoin(hinted))


def order_statistics(
    values: DataFrame,
    group_cols: list[str],
    wanted: dict[tuple, list[int]],
    max_window_rows: int = 200_000,
    pivots: int = 32,
    accuracy: int = 20_000,
    max_rounds: int = 12,
    counts: dict[tuple, int] | None = None,
) -> dict[tuple, dict[int, float]]:
    """Exact k-th smallest values of column ``_v`` per group.

    ``values`` holds group_cols and a non-null double ``_v``; ``wanted`` maps
    a group key to the 0-based ranks to find; counts per group may be given
    or are counted here. Returns {group: {rank: value}}. The targets table
    broadcast to the values has one row per distinct bracket, bounded by the
    number of groups times wanted ranks.
    """
    spark = values.sparkSession
    types = [values.schema[g].dataType for g in group_cols]
    targets: list[_Target] = []
    for group, ranks in wanted.items():
        for r in sorted(set(ranks)):
            targets.append(_Target(tid=len(targets), group=tuple(group), rank=int(r)))
    if not targets:
        return {}
    group_counts = counts
    if group_counts is None:
        rows = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).collect()
        group_counts = {tuple(r[g] for g in group_cols): r["_n"] for r in rows}
    for t in targets:
        t.cnt = group_counts.get(t.group, 0)
        if not 0 <= t.rank < t.cnt:
            raise ValueError(f"rank {t.rank} outside group {t.group} of {t.cnt} values")

    for _ in range(max_rounds):
        open_targets = [t for t in targets if not t.done]
        if not open_targets:
            break
        small = [t for t in open_targets if t.cnt <= max_window_rows]
        big = [t for t in open_targets if t.cnt > max_window_rows]
        if small:
            _resolve_by_window(spark, values, group_cols, types, small)
        if big:
            _narrow(spark, values, group_cols, types, big, pivots, accuracy)
    if any(not t.done for t in targets):
        raise RuntimeError("exact quantile search did not converge")
    out: dict[tuple, dict[int, float]] = {}
    for t in targets:
        out.setdefault(t.group, {})[t.rank] = t.value
    return out


def _resolve_by_window(spark, values, group_cols, types, targets):
    """Order each (bounded) bracket once and pick all wanted positions in it."""
    brackets = _brackets(targets)
    frame = _bracket_frame(spark, brackets, group_cols, types)
    w = Window.partitionBy("_bid").orderBy("_v")
    picked = (
        _joined(values, frame, group_cols)
        .withColumn("_rn", F.row_number().over(w) - 1)
        .where(F.array_contains("_ks", F.col("_rn")))
        .select("_bid", "_rn", "_v")
        .collect()
    )
    found = {(r["_bid"], r["_rn"]): r["_v"] for r in picked}
    for bid, ((_, _, _, base), ts) in enumerate(brackets.items()):
        for t in ts:
            t.value = found[(bid, t.rank - base)]
            t.done = True


def _narrow(spark, values, group_cols, types, targets, pivots, accuracy):
    """One pivot pass and one counting pass per round, shared by targets with the same bracket."""
    brackets = _brackets(targets)
    frame = _bracket_frame(spark, brackets, group_cols, types)
    joined = _joined(values, frame, group_cols)
    probs = [(j + 1) / (pivots + 1) for j in range(pivots)]
    piv_rows = joined.groupBy("_bid").agg(F.percentile_approx("_v", probs, accuracy).alias("_p")).collect()
    piv = {r["_bid"]: sorted(set(r["_p"])) for r in piv_rows}
    width = max(len(p) for p in piv.values())
    with_p = spark.createDataFrame(
        [(bid, (p + [p[-1]] * (width - len(p)))) for bid, p in piv.items()],
        T.StructType([T.StructField("_bid", T.IntegerType()), T.StructField("_piv", T.ArrayType(T.DoubleType()))]),
    )
    counted = joined.join(F.broadcast(with_p), "_bid")
    aggs = []
    for j in range(width):
        aggs.append(F.sum(F.when(F.col("_v") <= F.col("_piv")[j], 1).otherwise(0)).cast("long").alias(f"le{j}"))
        aggs.append(F.sum(F.when(F.col("_v") < F.col("_piv")[j], 1).otherwise(0)).cast("long").alias(f"lt{j}"))
    counts = {r["_bid"]: r for r in counted.groupBy("_bid").agg(*aggs).collect()}
    for bid, (_, ts) in enumerate(brackets.items()):
        p = piv[bid]
        row = counts[bid]
        le = [row[f"le{j}"] for j in range(len(p))]
        lt = [row[f"lt{j}"] for j in range(len(p))]
        for t in ts:
            _step(t, p, le, lt)


def _step(t: _Target, p: list[float], le: list[int], lt: list[int]) -> None:
    """Move a target into the pivot interval holding its rank, or resolve it on a tied pivot."""
    k = t.rank - t.base
    j = next((i for i in range(len(p)) if le[i] > k), None)
    if j is not None and lt[j] <= k:
        t.value, t.done = p[j], True
    elif j is None:
        t.lo, t.base, t.cnt = p[-1], t.base + le[-1], t.cnt - le[-1]
    elif j == 0:
        t.hi, t.cnt = p[0], lt[0]
    else:
        t.lo, t.hi, t.base, t.cnt = p[j - 1], p[j], t.base + le[j - 1], lt[j] - le[j - 1]


def interpolate(a: float, b: float, t: float) -> float:
    """Linear interpolation in NumPy's form (stable at both ends)."""
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def quantile_ranks(n: int, q: float) -> tuple[int, int, float]:
    """Neighbouring 0-based ranks and fraction of the linear q-quantile of n values."""
    p = q * (n - 1)
    lo = math.floor(p)
    return lo, math.ceil(p), p - lo


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: list[float],
    group_cols: list[str] | None = None,
    **kwargs,
) -> dict[tuple, tuple[int, list[float]]]:
    """Exact linearly interpolated quantiles of value_col per group.

    Nulls are ignored. Returns {group: (n, [quantile per prob])}; groups
    without values are absent.
    """
    group_cols = list(group_cols or [])
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = {tuple(r[g] for g in group_cols): r["_n"] for r in values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).collect()}
    counts = {g: n for g, n in counts.items() if n}
    wanted = {}
    for g, n in counts.items():
        ranks = []
        for q in probs:
            lo, hi, _ = quantile_ranks(n, q)
            ranks += [lo, hi]
        wanted[g] = ranks
    stats = order_statistics(values, group_cols, wanted, counts=counts, **kwargs)
    out = {}
    for g, n in counts.items():
        qs = []
        for q in probs:
            lo, hi, frac = quantile_ranks(n, q)
            qs.append(interpolate(stats[g][lo], stats[g][hi], frac))
        out[g] = (n, qs)
    return out


def exact_quantile(df: DataFrame, value_col: str, q: float, **kwargs) -> tuple[int, float | None]:
    """(n, q-quantile) of one column over the whole DataFrame; quantile None when empty."""
    res = exact_quantiles(df, value_col, [q], **kwargs)
    if not res:
        return 0, None
    n, qs = res[()]
    return n, qs[0]


def array_quantiles(
    rows: DataFrame, column: str, width: int, probs: list[float], accuracy: int = 10_000
) -> dict[int, list[float]]:
    """Exact linearly interpolated quantiles of each of the first `width` elements of an array column.

    Rows stay whole: one aggregate finds pivots close to the wanted ranks for all elements, one
    pass counts around them, and only the values between two pivots that hold a wanted rank are
    taken out and put in order. Nulls are ignored; elements without values are absent.
    """
    arrays = rows.select(F.slice(column, 1, width).cast("array<double>").alias("values"))
    near = sorted({min(max(q + d / accuracy, 0.0), 1.0) for q in probs for d in (-2, 2)})
    found = arrays.agg(*[F.percentile_approx(F.col("values")[i], near, accuracy).alias(str(i)) for i in range(width)]).first()
    pivots = [np.unique(np.array(p or [], float)) for p in found]
    counts: dict[int, dict[int, int]] = {}
    counted = arrays.mapInArrow(lambda batches: pivot_counts(batches, pivots), "feature int, place int, n long")
    for feature, place, n in counted.groupBy("feature", "place").agg(F.sum("n")).collect():
        counts.setdefault(feature, {})[place] = n
    values: dict[tuple[int, int], float] = {}
    wanted: dict[tuple[int, int], dict[int, int]] = {}
    for feature, held in counts.items():
        marks = [-math.inf, *pivots[feature], math.inf]
        places = sorted(held)
        ends = np.cumsum([held[p] for p in places])
        for rank in {r for q in probs for r in quantile_ranks(int(ends[-1]), q)[:2]}:
            at = int(np.searchsorted(ends, rank, "right"))
            if places[at] % 2:
                values[feature, rank] = float(marks[places[at] // 2 + 1])
            else:
                wanted.setdefault((feature, places[at]), {})[rank] = rank - int(ends[at]) + held[places[at]]
    if wanted:
        brackets = [(f, *(float(m) for m in [-math.inf, *pivots[f], math.inf][p // 2:p // 2 + 2])) for f, p in wanted]
        inside = arrays.mapInArrow(lambda batches: values_between(batches, width, brackets), "bracket int, _v double")
        sizes = {(i,): counts[f][p] for i, (f, p) in enumerate(wanted)}
        ranks = {(i,): list(places.values()) for i, places in enumerate(wanted.values())}
        ordered = order_statistics(inside, ["bracket"], ranks, counts=sizes)
        for i, ((feature, _), places) in enumerate(wanted.items()):
            values |= {(feature, rank): ordered[i,][place] for rank, place in places.items()}
    out = {}
    for feature, held in counts.items():
        ranks = [quantile_ranks(sum(held.values()), q) for q in probs]
        out[feature] = [interpolate(values[feature, low], values[feature, high], part) for low, high, part in ranks]
    return out
