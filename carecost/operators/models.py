"""Train/test split, standardisation and the library classifiers.

Model input is the projection's ``features`` array (thirty doubles in fixed
order) and integer ``label``. Boosted trees are in ``boosting``; the
L2 logistic regression is solved by distributed Newton passes, each summing
a small Hessian over partitions. Statistics that feed the models (means,
deviations, class counts) are single aggregates whose results are a handful
of numbers. Scores are the positive-class probability.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecost.functions.columns import sigmoid
from carecost.operators.boosting import BoostedTrees, fit_trees
from carecost.operators.kernels import logistic_newton_terms
from carecost.operators.ranking import rank_rows
from carecost.schemas import FEATURE_COLUMNS

SEED = 42
TEST_FRACTION = "0.25"


# ---------------------------------------------------------------- split


def test_quotas(class_counts: dict[int, int], test_fraction: str = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: n_test = ceil(f·N) shared by largest remainder, ties to the lower label."""
    n = sum(class_counts.values())
    n_test = math.ceil(Decimal(test_fraction) * n)
    quotas, rema = {}, []
    for c in sorted(class_counts):
        share = Decimal(n_test) * class_counts[c] / n if n else Decimal(0)
        quotas[c] = int(share)
        rema.append((share - int(share), c))
    left = n_test - sum(quotas.values())
    for _, c in sorted(rema, key=lambda t: (-t[0], t[1]))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(labels: DataFrame, seed: int = SEED, test_fraction: str = TEST_FRACTION) -> DataFrame:
    """(member_id, label, split): exact stratified sizes; membership depends on seed and member_id only."""
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts, test_fraction)
    keyed = labels.select("member_id", "label", F.xxhash64(F.lit(seed), F.col("member_id")).alias("_h"))
    ranked = rank_rows(keyed, ["label"], [F.col("_h").asc(), F.col("member_id").asc()], "_r")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col("label") == c, F.lit(q)).otherwise(quota)
    return ranked.select("member_id", "label", F.when(F.col("_r") <= quota, "test").otherwise("train").alias("split"))


# ---------------------------------------------------------------- features


def complete_rows(projection: DataFrame) -> DataFrame:
    """Rows of the projection with no null feature; label as double."""
    return projection.where(F.forall("features", lambda x: x.isNotNull())).withColumn(
        "label", F.col("label").cast("double")
    )


def fill_missing(rows: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """Replaces null features by their mean over fit_rows (0 where that has no value)."""
    means, _ = feature_stats(fit_rows)
    filled = [F.coalesce(F.col("features")[i], F.lit(float(m or 0.0))) for i, m in enumerate(means)]
    return rows.withColumn("features", F.array(*filled))


def feature_stats(rows: DataFrame, width: int = len(FEATURE_COLUMNS)) -> tuple[list[float], list[float]]:
    """Per-position mean and population deviation (1 where the deviation is 0)."""
    aggs = []
    for i in range(width):
        aggs += [F.avg(F.col("features")[i]).alias(f"m{i}"), F.stddev_pop(F.col("features")[i]).alias(f"s{i}")]
    r = rows.agg(*aggs).collect()[0]
    means = [r[f"m{i}"] for i in range(width)]
    scales = [r[f"s{i}"] if r[f"s{i}"] else 1.0 for i in range(width)]
    return means, scales


def standardized(features: Column, means: list[float], scales: list[float]) -> Column:
    return F.array(*[(features[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(means, scales))])


def standardize(rows: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """Adds z: features z-scored with the mean and population deviation of fit_rows (default rows)."""
    means, scales = feature_stats(fit_rows if fit_rows is not None else rows)
    return rows.withColumn("z", standardized(F.col("features"), means, scales))


# ---------------------------------------------------------------- logistic


def _newton_terms(data: DataFrame, beta: np.ndarray, input_col: str, width: int):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("row", T.ArrayType(T.DoubleType()))])

    def kernel(batches):
        return logistic_newton_terms(batches, beta, input_col, width)

    summed = data.mapInArrow(kernel, schema).groupBy("i").agg(Summarizer.sum(array_to_vector("row")).alias("row"))
    d = width + 1
    hess, grad, loss = np.zeros((d, d)), np.zeros(d), 0.0
    for r in summed.collect():
        v = r["row"].toArray()
        if r["i"] == d:
            loss = float(v[0])
        else:
            hess[r["i"], :] = v[:d]
            grad[r["i"]] = v[d]
    return hess, grad, loss


def fit_logistic(rows: DataFrame, input_col: str, max_iter: int = 100, tol: float = 1e-12):
    """L2 logistic regression with inverse penalty strength 1 on the raw input columns.

    Minimises Σ log-loss + ½‖w‖² with an unpenalised intercept by Newton's
    method. Each iteration is one distributed pass that sums the
    (d+1)×(d+1) Hessian, the gradient and the loss over partitions; the
    objective is strictly convex, so the iterations converge quadratically
    to its unique optimum, and a step that would raise the objective is
    halved. It stops when the step is tiny or promised a gain below the
    rounding error of the objective, which grows with the rows.
    """
    data = rows.select(F.col(input_col), F.col("label").cast("double")).persist()
    try:
        width = data.select(F.max(F.size(input_col))).first()[0] or 0
        d = width + 1
        pen = np.eye(d)
        pen[0, 0] = 0.0
        beta = np.zeros(d)
        hess, grad, loss = _newton_terms(data, beta, input_col, width)
        objective = loss
        for _ in range(max_iter):
            step = np.linalg.solve(hess + pen, grad + pen @ beta)
            scale = 1.0
            while True:
                trial = beta - scale * step
                t_hess, t_grad, t_loss = _newton_terms(data, trial, input_col, width)
                t_obj = t_loss + 0.5 * float(trial[1:] @ trial[1:])
                if t_obj <= objective + 1e-12 * max(1.0, abs(objective)) or scale < 1e-6:
                    break
                scale /= 2.0
            moved = np.max(np.abs(trial - beta) / (1.0 + np.abs(beta)))
            to_gain = float(step @ (grad + pen @ beta))
            beta, hess, grad, objective = trial, t_hess, t_grad, t_obj
            if moved < tol or to_gain <= 1e-16 * abs(objective):
                break
        else:
            raise RuntimeError(f"logistic regression did not converge in {max_iter} steps")
    finally:
        data.unpersist()
    return float(beta[0]), [float(b) for b in beta[1:]]


def linear_score(x: Column, intercept: float, weights: list[float]) -> Column:
    """Positive-class probability of a fitted linear model, as a JVM-side expression."""
    z = F.lit(intercept)
    for i, w in enumerate(weights):
        z = z + F.lit(w) * x[i]
    return sigmoid(z)


def risk_scores(train: DataFrame, rows: DataFrame, columns: list[str], keep: tuple[str, ...] = ("member_id",)) -> DataFrame:
    """The columns to keep and the score of rows, by a logistic regression of target_high_cost_y2 on the named columns of train.

    Features are standardised over train; a missing one counts as average, so nobody is left
    out. If all of train has one label, that is every score; with no rows in train, scores are null.
    """
    features = F.array(*[F.col(c).cast("double") for c in columns]).alias("features")
    fit_rows = train.select(features, F.col("target_high_cost_y2").alias("label"))
    low, high = fit_rows.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return rows.select(*keep, F.lit(low).cast("double").alias("score"))
    means, scales = feature_stats(fit_rows, len(columns))
    z = F.transform(standardized(F.col("features"), means, scales), lambda v: F.coalesce(v, F.lit(0.0))).alias("z")
    intercept, weights = fit_logistic(fit_rows.select(z, "label"), "z")
    scored = rows.select(*keep, features).select(*keep, z)
    return scored.select(*keep, linear_score(F.col("z"), intercept, weights).alias("score"))


def named_linear_score(intercept: float, weights: dict[str, float]) -> Column:
    """sigmoid(b + Σ w_f·x_f) over named feature columns; null when a weighted feature is null."""
    z = F.lit(float(intercept))
    for name, w in weights.items():
        z = z + F.lit(float(w)) * F.col(name).cast("double")
    return sigmoid(z)


def predicted_class(score: Column) -> Column:
    """1 when the probability exceeds one half, 0 otherwise (exactly 0.5 gives 0)."""
    return F.when(score.isNull(), None).otherwise((score > 0.5).cast("int"))


# ---------------------------------------------------------------- boosting


#: Training data are dealt to the square root of their rows over this number of partitions, and one more.
#: So partitions grow in number and size, and any cluster fits the same trees.
BOOSTING_ROWS = 20_000
GBT_PARAMS = dict(maxIter=300, maxDepth=3, stepSize=0.05, subsamplingRate=0.8)


def fit_gradient_boosting(train: DataFrame, seed: int = SEED, **params) -> BoostedTrees:
    """Boosted trees on the raw (unscaled) features; parameters default to 300 × depth 3 × 0.05 × 0.8.

    Rows are dealt to partitions by their values and sorted there, since they are sampled per partition.
    """
    partitions = math.isqrt(train.count() // BOOSTING_ROWS) + 1
    dealt = train.repartition(partitions, "features").sortWithinPartitions("features", "label")
    return fit_trees(dealt, seed, **{**GBT_PARAMS, **params})


def score_with_model(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Adds score = positive-class probability of fitted trees."""
    return rows.withColumn("score", model.score_column(F.col("features")))


def feature_importances(model: BoostedTrees, names: list[str] = FEATURE_COLUMNS) -> list[tuple[str, float]]:
    return list(zip(names, [float(v) for v in model.importances]))
