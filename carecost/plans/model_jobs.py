"""Ranking, evaluation, split and model jobs.

Ranking-metric jobs evaluate two deterministic rule scores built from the
feature table — year-1 claim-line count ('claim_count') and year-1 paid
total ('total_paid') — so their results can be checked exactly; the same
operators evaluate trained models in the comparison job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.operators import features as feat
from carecost.operators import mars as mars_ops
from carecost.operators import metrics, models
from carecost.operators.features import feature_projection
from carecost.operators.profiles import population_summary as summarize_population
from carecost.operators.ranking import rank_rows
from carecost.operators.segments import member_segments as segment_members
from carecost.plans.member_jobs import high_cost_label, member_features
from carecost.schemas import FEATURE_COLUMNS, FEATURE_GROUPS
from carecost.session import checkpointed
from carecost.sources.tables import load_tables

RULE_SCORES = {"claim_count": "y1_claim_count", "total_paid": "y1_total_paid"}

# Stand-in fixed logistic model used to demonstrate scoring: intercept and weights by feature.
STAND_IN_INTERCEPT = -3.0
STAND_IN_WEIGHTS = {"y1_claim_count": 0.25, "condition_count": 0.3}


def rule_scored(features: DataFrame) -> DataFrame:
    """(model, member_id, score, label) for the two rule scores."""
    parts = [
        features.select(
            F.lit(name).alias("model"),
            "member_id",
            F.col(col).cast("double").alias("score"),
            F.col("target_high_cost_y2").cast("int").alias("label"),
        )
        for name, col in RULE_SCORES.items()
    ]
    return parts[0].unionByName(parts[1])


def _scored(spark, data_dir):
    return rule_scored(member_features(spark, data_dir))


def member_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_rank(_scored(spark, data_dir)).select("model", "member_id", "score", "label", "rank")


def cumulative_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cumulative_confusion(_scored(spark, data_dir))


def outreach_top_fraction(spark: SparkSession, data_dir: str, k: str = "0.05") -> DataFrame:
    ranked = metrics.score_rank(_scored(spark, data_dir))
    return metrics.top_fraction(ranked, k).select("model", "member_id", "rank", "score", "label")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(metrics.cumulative_confusion(_scored(spark, data_dir)))


def model_auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the ROC areas of the two rule scores differ by more than chance."""
    scores = [F.col(column).cast("double").alias(name) for name, column in zip("ab", RULE_SCORES.values())]
    return metrics.auc_difference(member_features(spark, data_dir).select(*scores, F.col("target_high_cost_y2").alias("label")))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(metrics.cumulative_confusion(_scored(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(metrics.cumulative_confusion(_scored(spark, data_dir)))


def lift_at_k(spark: SparkSession, data_dir: str, ks=metrics.DEFAULT_KS) -> DataFrame:
    return metrics.lift_at_k(metrics.score_rank(_scored(spark, data_dir)), ks)


def capture_at_k(spark: SparkSession, data_dir: str, ks=metrics.DEFAULT_KS) -> DataFrame:
    return metrics.capture_at_k(metrics.score_rank(_scored(spark, data_dir)), ks)


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.gain_curve(metrics.score_rank(_scored(spark, data_dir)))


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_population(high_cost_label(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = models.SEED) -> DataFrame:
    labels = high_cost_label(spark, data_dir).select("member_id", F.col("target_high_cost_y2").alias("label"))
    return models.stratified_split(labels, seed)


# ---------------------------------------------------------------- model inputs


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows (no null feature), label as double, checkpointed for repeated passes."""
    return checkpointed(models.complete_rows(feature_projection(member_features(spark, data_dir))))


def split_rows(spark: SparkSession, data_dir: str, seed: int = models.SEED) -> DataFrame:
    """Feature rows of all members with their train/test split, null features filled."""
    return split_feature_rows(member_features(spark, data_dir), seed)


def split_feature_rows(feats: DataFrame, seed: int = models.SEED) -> DataFrame:
    """All rows of a feature table with their stratified train/test split.

    A null feature takes its mean over the training split, so that every member can be scored.
    """
    proj = feature_projection(feats).withColumn("label", F.col("label").cast("double"))
    labels = proj.select("member_id", F.col("label").cast("int").alias("label"))
    split = models.stratified_split(labels, seed).select("member_id", "split")
    rows = checkpointed(proj.join(split, "member_id"))
    return models.fill_missing(rows, rows.where(F.col("split") == "train"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(spark, data_dir)
    return models.standardize(rows).select("member_id", "z")


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on z-scored features; scores every training row."""
    rows = models.standardize(training_rows(spark, data_dir))
    intercept, weights = models.fit_logistic(rows, "z")
    return rows.select("member_id", models.linear_score(F.col("z"), intercept, weights).alias("score"))


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on the training split; scores of the held-out members."""
    rows = split_rows(spark, data_dir)
    model = models.fit_gradient_boosting(rows.where(F.col("split") == "train"))
    test = rows.where(F.col("split") == "test")
    return models.score_with_model(model, test).select("member_id", F.col("label").cast("int").alias("label"), "score")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of every feature; rank, and whether it is among the reported 10 / charted 15."""
    rows = split_rows(spark, data_dir)
    model = models.fit_gradient_boosting(rows.where(F.col("split") == "train"))
    pairs = sorted(models.feature_importances(model), key=lambda t: (-t[1], FEATURE_COLUMNS.index(t[0])))
    data = [(name, imp, i + 1, i < 10, i < 15) for i, (name, imp) in enumerate(pairs)]
    schema = "feature string, importance double, rank int, reported boolean, charted boolean"
    return spark.createDataFrame(data, schema)


# ---------------------------------------------------------------- MARS steps


def mars_knots(spark: SparkSession, data_dir: str, n_knots: int = 7) -> DataFrame:
    knots = mars_ops.candidate_knots(training_rows(spark, data_dir), n_knots)
    data, rank, last = [], 0, None
    for pos, k in knots:
        rank = rank + 1 if pos == last else 0
        last = pos
        data.append((pos, FEATURE_COLUMNS[pos], float(k), rank))
    return spark.createDataFrame(data, "position int, feature string, knot double, rank int")


def mars_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(spark, data_dir)
    hinges = mars_ops.candidate_hinges(mars_ops.candidate_knots(rows))
    return rows.select("member_id", mars_ops.basis_column(hinges).alias("basis"))


def _default_hinges(knots):
    return [mars_ops.Hinge(p, k, d) for p, k in knots if p == FEATURE_COLUMNS.index("y1_claim_count") for d in (1, -1)]


def basis_least_squares(spark: SparkSession, data_dir: str, hinges=None) -> DataFrame:
    """SSE of the label on intercept + hinges (default: both directions of every y1_claim_count knot)."""
    rows = training_rows(spark, data_dir)
    if hinges is None:
        hinges = _default_hinges(mars_ops.candidate_knots(rows))
    m = mars_ops.gram_moments(rows, hinges)
    sse = mars_ops.subset_sse(m, list(range(len(hinges))))
    return spark.createDataFrame([(m.n, len(hinges) + 1, sse)], "n bigint, m_columns int, sse double")


def mars_gcv(spark: SparkSession, data_dir: str, hinges=None, penalty: float = 3.0) -> DataFrame:
    row = basis_least_squares(spark, data_dir, hinges).collect()[0]
    value = mars_ops.gcv(row["sse"], row["n"], row["m_columns"], penalty)
    return spark.createDataFrame(
        [(row["n"], row["m_columns"], row["sse"], value)], "n bigint, m_columns int, sse double, gcv double"
    )


def _mars_search(spark, data_dir, max_terms=24, n_knots=7):
    rows = training_rows(spark, data_dir)
    knots = mars_ops.candidate_knots(rows, n_knots)
    hinges = mars_ops.candidate_hinges(knots)
    m = mars_ops.gram_moments(rows, hinges)
    chosen, trace = mars_ops.forward_pass(m, knots, max_terms)
    return m, hinges, chosen, trace


def mars_forward(spark: SparkSession, data_dir: str, max_terms: int = 24) -> DataFrame:
    _, _, _, trace = _mars_search(spark, data_dir, max_terms)
    data = [(s.step, s.position, FEATURE_COLUMNS[s.position], float(s.knot), float(s.sse)) for s in trace]
    return spark.createDataFrame(data, "step int, position int, feature string, knot double, sse double")


def mars_prune(spark: SparkSession, data_dir: str, penalty: float = 3.0) -> DataFrame:
    m, hinges, chosen, _ = _mars_search(spark, data_dir)
    kept, value = mars_ops.prune(m, chosen, penalty)
    data = []
    for e in kept:
        h = hinges[chosen[e]]
        data.append((e, h.position, FEATURE_COLUMNS[h.position], float(h.knot), h.direction, float(value)))
    return spark.createDataFrame(
        data, "entry int, position int, feature string, knot double, direction int, gcv double"
    )


def mars_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the MARS classifier on the training split and score the held-out members."""
    rows = split_rows(spark, data_dir)
    model = mars_ops.MarsClassifier().fit(rows.where(F.col("split") == "train"))
    test = rows.where(F.col("split") == "test")
    return model.transform(test).select("member_id", F.col("label").cast("int").alias("label"), "score")


def mars_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review labels for every candidate knot in both directions."""
    knots = mars_ops.candidate_knots(training_rows(spark, data_dir))
    data = []
    for pos, k in knots:
        for d in (1, -1):
            data.append((pos, float(k), d, f"{FEATURE_COLUMNS[pos]}: {mars_ops.hinge_label(pos, k, d)}"))
    return spark.createDataFrame(data, "position int, knot double, direction int, label string")


# ---------------------------------------------------------------- fixed-model scoring


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = member_features(spark, data_dir)
    score = models.named_linear_score(STAND_IN_INTERCEPT, STAND_IN_WEIGHTS)
    return feats.select("member_id", score.alias("score"))


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = predict_proba(spark, data_dir)
    return scored.withColumn("predicted", models.predicted_class(F.col("score")))


# ---------------------------------------------------------------- scores for the time ahead


def next_year_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current member's risk of high cost in plan year 3, learnt from how year 1 led to year 2."""
    t = load_tables(spark, data_dir)
    frame = checkpointed(feat.features_by_year(t.members, t.claim_lines, t.sdoh))
    past = frame.where("plan_year = 1")
    _, threshold = feat.cost_threshold(past)
    # Enrolment is known for year 1 alone.
    columns = [c for c in FEATURE_COLUMNS if c != "months_enrolled_y1"]
    return models.risk_scores(feat.label_high_cost(past, threshold), frame.where("plan_year = 2"), columns)


def cold_start_risk_scores(spark: SparkSession, data_dir: str, min_months: int = 6) -> DataFrame:
    """Risk of members enrolled for under min_months, from all that is known of them but claims."""
    features = member_features(spark, data_dir)
    columns = [c for c in FEATURE_COLUMNS if not c.startswith("y1_") and c != "months_enrolled_y1"]
    new = F.col("months_enrolled_y1") < min_months
    return models.risk_scores(features.where(~new), features.where(new), columns)


def feature_group_value(spark: SparkSession, data_dir: str, new_below: int = 6) -> DataFrame:
    """ROC area on held-out members with all features and without each group of them, for all and for new enrollees."""
    labelled = member_features(spark, data_dir).withColumnRenamed("target_high_cost_y2", "label")
    ranked = rank_rows(labelled, ["label"], [F.col("member_id").asc()], "place").withColumnRenamed("label", "target_high_cost_y2")
    rows = checkpointed(ranked)
    test = F.col("place") % 4 == 0
    kept = ("member_id", "months_enrolled_y1", "target_high_cost_y2")
    scored = []
    for left_out in ("none", *FEATURE_GROUPS):
        columns = [c for c in FEATURE_COLUMNS if c not in FEATURE_GROUPS.get(left_out, ())]
        scores = models.risk_scores(rows.where(~test), rows.where(test), columns, kept)
        scored.append(scores.withColumn("left_out", F.lit(left_out)))
    segments = F.when(F.col("months_enrolled_y1") < new_below, F.array(F.lit("all"), F.lit("new"))).otherwise(F.array(F.lit("all")))
    by_segment = reduce(DataFrame.unionByName, scored).select(
        "left_out", F.explode(segments).alias("segment"), "member_id", "score", F.col("target_high_cost_y2").alias("label")
    ).withColumn("model", F.concat_ws("/", "left_out", "segment"))
    areas = metrics.roc_auc(metrics.cumulative_confusion(by_segment))
    names = [(f"{g}/{s}", g, s) for g in ("none", *FEATURE_GROUPS) for s in ("all", "new")]
    return spark.createDataFrame(names, "model string, left_out string, segment string").join(areas, "model", "left").select(
        "left_out", "segment", F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).alias("members"), "roc_auc"
    )


def member_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """The segment of every member, with what sets it apart."""
    return segment_members(member_features(spark, data_dir), segments)
