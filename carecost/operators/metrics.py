"""Ranking metrics over scored rows (model, member_id, score, label).

Everything is per model. Ranks break score ties by member_id ascending.
The cumulative confusion counts (positives and negatives scored at or above
each distinct score) come from one range-partitioned running total, and
ROC-AUC and average precision are single aggregates over them. Budgets k
are decimals, so n = max(1, floor(N·k)) is exact (0.14 of 2,000 is 280).
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecost.operators.ranking import rank_rows, running_totals
from carecost.session import checkpointed

DEFAULT_KS = ("0.05", "0.10", "0.20")
GAIN_BUDGETS = tuple(f"{i * 0.02:.2f}" for i in range(1, 26))


def score_rank(scored: DataFrame) -> DataFrame:
    """Adds rank: 1 + members of the model with a higher score, or equal score and smaller id."""
    return rank_rows(scored, ["model"], [F.col("score").desc(), F.col("member_id").asc()], "rank")


def cumulative_confusion(scored: DataFrame) -> DataFrame:
    """Per model and distinct score: n_pos, n_neg at that score and tp, fp at or above it."""
    per_score = scored.groupBy("model", "score").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("n_pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("long").alias("n_neg"),
    )
    return running_totals(
        per_score, ["model"], [F.col("score").desc()], {"tp": F.col("n_pos"), "fp": F.col("n_neg")}
    ).select("model", "score", "n_pos", "n_neg", "tp", "fp")


def roc_auc(confusion: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting one half."""
    agg = confusion.groupBy("model").agg(
        F.sum("n_pos").alias("P"),
        F.sum("n_neg").alias("Nn"),
        F.sum(F.col("n_neg").cast("double") * (F.col("tp") - F.col("n_pos")).cast("double")
              + F.col("n_neg").cast("double") * F.col("n_pos").cast("double") / 2.0).alias("_wins"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("Nn") > 0), F.col("_wins") / (F.col("P").cast("double") * F.col("Nn").cast("double")))
    return agg.select("model", auc.alias("roc_auc"), F.col("P").cast("long").alias("n_pos"), F.col("Nn").cast("long").alias("n_neg"))


def auc_difference(paired: DataFrame) -> DataFrame:
    """One row (auc_a, auc_b, difference, std_error, z) for two scores a and b of the same labelled rows.

    The standard error follows from how the two scores place each positive among the
    negatives and each negative among the positives, so it allows for their correlation.
    Rows alike in both scores are counted before anything is joined, and places are whole
    numbers, so the sums are exact and equal rankings differ by exactly zero.
    """
    counts = checkpointed(paired.groupBy("a", "b", (F.col("label") == 1).alias("positive")).agg(F.count(F.lit(1)).alias("n")))
    p, q = counts.agg(F.sum(F.expr("if(positive, n, 0)")), F.sum(F.expr("if(positive, 0, n)"))).first()
    schema = "auc_a double, auc_b double, difference double, std_error double, z double"
    if not p or not q:
        return paired.sparkSession.createDataFrame([(None,) * 5], schema)
    placed = counts
    for score in "ab":
        per_score = counts.groupBy(score).agg(
            F.sum(F.expr("if(positive, n, 0)")).alias("pos"), F.sum(F.expr("if(positive, 0, n)")).alias("neg"))
        at_or_above = running_totals(per_score, [], [F.col(score).desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
        # Twice the number of rows of the other label that are ordered rightly, ties counting one half.
        wins = F.when(F.col("positive"), 2 * (q - F.col("fp")) + F.col("neg")).otherwise(2 * F.col("tp") - F.col("pos"))
        placed = placed.join(at_or_above, score).withColumn(f"wins_{score}", wins).drop("pos", "neg", "tp", "fp")
    whole = lambda c: c.cast("decimal(19,0)")
    n, gap = whole(F.col("n")), whole(F.col("wins_a") - F.col("wins_b"))
    sums = {r["positive"]: r for r in placed.groupBy("positive").agg(
        F.sum(n * whole(F.col("wins_a"))).alias("a"), F.sum(n * whole(F.col("wins_b"))).alias("b"),
        F.sum(n * (gap * gap).cast("decimal(38,0)")).alias("squares")).collect()}
    a, b = (int(sums[True][s]) / (2 * p * q) for s in "ab")
    error = None
    if p > 1 and q > 1:
        spread = 0.0
        for positive, size, others in ((True, p, q), (False, q, p)):
            r = sums[positive]
            squares = size * int(r["squares"]) - int(r["a"] - r["b"]) ** 2
            spread += squares / (4 * others**2 * size**2 * (size - 1))
        error = math.sqrt(spread)
    row = (a, b, a - b, error, (a - b) / error if error else None)
    return paired.sparkSession.createDataFrame([row], schema)


def average_precision(confusion: DataFrame) -> DataFrame:
    """Step-wise Σ n_pos(s)·precision(s) / P over distinct scores; no interpolation."""
    agg = confusion.groupBy("model").agg(
        F.sum("n_pos").alias("P"),
        F.sum(F.col("n_pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"),
    )
    return agg.select("model", F.when(F.col("P") > 0, F.col("_s") / F.col("P")).alias("average_precision"))


def roc_curve(confusion: DataFrame) -> DataFrame:
    """ROC points per model, collinear intermediate points dropped, starting at (0, 0).

    A point's step from the previous point is its own (n_neg, n_pos); its
    step to the next is the next point's. The next point is found by an
    equi-join on the point index, not by an unpartitioned window.
    """
    indexed = rank_rows(confusion, ["model"], [F.col("score").desc()], "_i")
    totals = confusion.groupBy("model").agg(
        F.sum("n_pos").alias("_P"), F.sum("n_neg").alias("_Nn"), F.count(F.lit(1)).alias("_m")
    )
    nxt = indexed.select(
        "model", (F.col("_i") - 1).alias("_i"), F.col("n_pos").alias("_np_next"), F.col("n_neg").alias("_nn_next")
    )
    pts = indexed.join(nxt, ["model", "_i"], "left").join(F.broadcast(totals), "model")
    keep = (
        (F.col("_i") == 1)
        | (F.col("_i") == F.col("_m"))
        | (F.col("n_pos") != F.col("_np_next"))
        | (F.col("n_neg") != F.col("_nn_next"))
    )
    kept = pts.where(keep)
    numbered = rank_rows(kept, ["model"], [F.col("score").desc()], "point")
    fpr = F.when(F.col("_Nn") > 0, F.col("fp") / F.col("_Nn"))
    tpr = F.when(F.col("_P") > 0, F.col("tp") / F.col("_P"))
    curve = numbered.select(
        "model", F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr")
    )
    start = totals.select(
        "model",
        F.lit(0).alias("point"),
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("_Nn") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(curve)


def budget_size(members: Column, k: str | Decimal) -> Column:
    """max(1, floor(N·k)) in exact decimals, whatever the number of places of k."""
    k = Decimal(str(k))
    places = max(0, -k.as_tuple().exponent)
    share = F.lit(k).cast(T.DecimalType(places + 2, places))
    return F.greatest(F.lit(1), F.floor(members.cast(T.DecimalType(18, 0)) * share).cast("long"))


def top_counts(ranked: DataFrame, ks) -> DataFrame:
    """Per model and budget k: n = max(1, floor(N·k)), hits among rank ≤ n, n_members (N) and n_positive (P).

    One conditional aggregate per budget over the ranked rows; no join
    multiplies the member rows by the number of budgets. Column k has two
    places, or as many as the finest budget needs.
    """
    ks = [Decimal(str(k)) for k in ks]
    places = max(2, *(-k.as_tuple().exponent for k in ks))
    totals = ranked.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("n_positive"),
    )
    sized = ranked.join(F.broadcast(totals), "model")
    hits = sized.groupBy("model", "n_members", "n_positive").agg(*[
        F.count_if((F.col("rank") <= budget_size(F.col("n_members"), k)) & (F.col("label") == 1)).alias(f"_h{i}")
        for i, k in enumerate(ks)
    ])
    budgets = F.array(*[
        F.struct(
            F.lit(k).cast(T.DecimalType(places + 2, places)).alias("k"),
            budget_size(F.col("n_members"), k).alias("n"), F.col(f"_h{i}").alias("hits"),
        )
        for i, k in enumerate(ks)
    ])
    return hits.select("model", "n_members", "n_positive", F.inline(budgets))


def lift_at_k(ranked: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    t = top_counts(ranked, ks)
    lift = F.when(
        F.col("n_positive") > 0, (F.col("hits") / F.col("n")) / (F.col("n_positive") / F.col("n_members"))
    )
    return t.select("model", "k", "n", "hits", lift.alias("lift"))


def capture_at_k(ranked: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    t = top_counts(ranked, ks)
    capture = F.when(F.col("n_positive") > 0, F.col("hits") / F.col("n_positive"))
    return t.select("model", "k", "n", "hits", capture.alias("capture"))


def gain_curve(ranked: DataFrame, ks=GAIN_BUDGETS) -> DataFrame:
    t = capture_at_k(ranked, ks)
    return t.withColumn("random_capture", F.col("k").cast("double"))


def top_fraction(ranked: DataFrame, k="0.05") -> DataFrame:
    """The outreach list: per model, members with rank ≤ max(1, floor(N·k))."""
    totals = ranked.groupBy("model").agg(F.count(F.lit(1)).alias("_N"))
    return ranked.join(F.broadcast(totals), "model").where(F.col("rank") <= budget_size(F.col("_N"), k)).drop("_N")


def calibration_by_decile(scored: DataFrame) -> DataFrame:
    """Per model and score decile (1 = highest scores): members, mean score and observed positive rate.

    Deciles come from the global rank (ties by member_id), so every decile
    holds floor or ceil of N/10 members; a well-calibrated model has mean
    score close to the observed rate in each decile.
    """
    ranked = score_rank(scored)
    totals = ranked.groupBy("model").agg(F.count(F.lit(1)).alias("_N"))
    decile = (F.floor(F.lit(10) * (F.col("rank") - 1) / F.col("_N")) + 1).cast("int")
    return (
        ranked.join(F.broadcast(totals), "model")
        .withColumn("decile", decile)
        .groupBy("model", "decile")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.avg("score").alias("mean_score"),
            F.avg(F.col("label").cast("double")).alias("observed_rate"),
        )
        .orderBy("model", "decile")
    )
