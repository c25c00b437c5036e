"""End-to-end jobs: model comparison, the model report, risk scores, outreach and the full pipeline."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.operators import mars as mars_ops
from carecost.operators import metrics, models
from carecost.operators.features import member_features
from carecost.operators.measures import measure_by_name, member_measure_gaps, quality_measure_report
from carecost.plans import member_jobs
from carecost.plans.model_jobs import split_feature_rows, split_rows
from carecost.plans.storage import new_run, output_path, write_table
from carecost.schemas import FEATURE_COLUMNS
from carecost.session import checkpointed
from carecost.sources.sinks import write_json_report, write_measure_files
from carecost.sources.tables import Tables, load_tables, read_csv_tables

MODEL_NAMES = ("baseline_logreg", "gradient_boosting", "mars")


class FittedModels:
    """The three classifiers fitted on the training split."""

    def __init__(self, rows: DataFrame, gbt_params: dict | None = None):
        train = rows.where(F.col("split") == "train")
        self.n_train = train.count()
        self.means, self.scales = models.feature_stats(train)
        z_train = train.withColumn("z", models.standardized(F.col("features"), self.means, self.scales))
        with ThreadPoolExecutor() as pool:  # each fit is a row of short jobs, which leave cores idle for the others
            gbt = pool.submit(models.fit_gradient_boosting, train, **(gbt_params or {}))
            lr = pool.submit(models.fit_logistic, z_train, "z")
            mars = pool.submit(mars_ops.MarsClassifier().fit, train)
            self.gbt, self.lr, self.mars = gbt.result(), lr.result(), mars.result()

    def score(self, name: str, rows: DataFrame) -> DataFrame:
        if name == "baseline_logreg":
            z = models.standardized(F.col("features"), self.means, self.scales)
            return rows.withColumn("score", models.linear_score(z, *self.lr))
        if name == "gradient_boosting":
            return models.score_with_model(self.gbt, rows)
        if name == "mars":
            return self.mars.transform(rows)
        raise ValueError(name)

    def scored(self, rows: DataFrame) -> DataFrame:
        parts = [
            self.score(n, rows).select(F.lit(n).alias("model"), "member_id", "score", F.col("label").cast("int").alias("label"))
            for n in MODEL_NAMES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def importances(self) -> list[tuple[str, float]]:
        return sorted(models.feature_importances(self.gbt), key=lambda t: (-t[1], FEATURE_COLUMNS.index(t[0])))


def compare_models(scored: DataFrame) -> DataFrame:
    """Per model: test size, ROC-AUC, average precision, lift at 5/10% and capture at 10/20%."""
    scored = checkpointed(scored)
    conf = metrics.cumulative_confusion(scored)
    ranked = metrics.score_rank(scored)
    auc = metrics.roc_auc(conf).select("model", "roc_auc", (F.col("n_pos") + F.col("n_neg")).alias("n_test"))
    ap = metrics.average_precision(conf)
    lift = metrics.lift_at_k(ranked, ["0.05", "0.10"]).groupBy("model").pivot("k", [Decimal("0.05"), Decimal("0.10")]).agg(F.first("lift"))
    lift = lift.toDF("model", "lift_at_5pct", "lift_at_10pct")
    cap = metrics.capture_at_k(ranked, ["0.10", "0.20"]).groupBy("model").pivot("k", [Decimal("0.10"), Decimal("0.20")]).agg(F.first("capture"))
    cap = cap.toDF("model", "capture_at_10pct", "capture_at_20pct")
    return auc.join(ap, "model").join(lift, "model").join(cap, "model").orderBy("model")


def model_training_and_comparison(spark: SparkSession, data_dir: str, gbt_params: dict | None = None) -> DataFrame:
    """Fit the three classifiers on the training split and compare them on all held-out members."""
    rows = split_rows(spark, data_dir)
    fitted = FittedModels(rows, gbt_params)
    return compare_models(fitted.scored(rows.where(F.col("split") == "test")))


def _model_report(spark, rows, fitted, comparison, base_rate) -> DataFrame:
    """The nested report row: sizes, base rate, per-model metrics, spline basis, top importances."""
    c = {r["model"]: r for r in comparison.collect()}

    def r(v, d):
        return None if v is None else round(float(v), d)

    n_test = rows.where(F.col("split") == "test").count()
    top = [(name, round(v, 4)) for name, v in fitted.importances()[:10]]
    basis = fitted.mars.describe()
    data = {
        "n_train": fitted.n_train,
        "n_test": n_test,
        "base_rate": base_rate,
        "baseline_logreg": {"roc_auc": r(c["baseline_logreg"]["roc_auc"], 4), "avg_precision": r(c["baseline_logreg"]["average_precision"], 4)},
        "gradient_boosting": {
            "roc_auc": r(c["gradient_boosting"]["roc_auc"], 4),
            "avg_precision": r(c["gradient_boosting"]["average_precision"], 4),
            "lift_at_5pct": r(c["gradient_boosting"]["lift_at_5pct"], 2),
            "lift_at_10pct": r(c["gradient_boosting"]["lift_at_10pct"], 2),
            "capture_at_10pct": r(c["gradient_boosting"]["capture_at_10pct"], 3),
            "capture_at_20pct": r(c["gradient_boosting"]["capture_at_20pct"], 3),
        },
        "mars": {
            "roc_auc": r(c["mars"]["roc_auc"], 4),
            "avg_precision": r(c["mars"]["average_precision"], 4),
            "lift_at_5pct": r(c["mars"]["lift_at_5pct"], 2),
            "capture_at_20pct": r(c["mars"]["capture_at_20pct"], 3),
            "n_basis_functions": len(basis),
            "selected_basis": basis[:12],
        },
        "top_features": top,
    }
    schema = (
        "n_train bigint, n_test bigint, base_rate double, "
        "baseline_logreg struct<roc_auc:double, avg_precision:double>, "
        "gradient_boosting struct<roc_auc:double, avg_precision:double, lift_at_5pct:double, lift_at_10pct:double, "
        "capture_at_10pct:double, capture_at_20pct:double>, "
        "mars struct<roc_auc:double, avg_precision:double, lift_at_5pct:double, capture_at_20pct:double, "
        "n_basis_functions:int, selected_basis:array<string>>, "
        "top_features array<struct<feature:string, importance:double>>"
    )
    row = spark.createDataFrame(
        [
            (
                data["n_train"],
                data["n_test"],
                data["base_rate"],
                data["baseline_logreg"],
                data["gradient_boosting"],
                data["mars"],
                [{"feature": f, "importance": v} for f, v in top],
            )
        ],
        schema,
    )
    return row.withColumn(
        "top_features", F.map_from_entries(F.transform("top_features", lambda e: F.struct(e["feature"], e["importance"])))
    )


def _base_rate(features: DataFrame) -> float:
    """High-cost share over every current member, rounded half-even to 4 decimals."""
    from carecost.operators.profiles import population_summary

    return population_summary(features).collect()[0]["base_rate"]


def model_report_json(
    spark: SparkSession, data_dir: str, output: str | None = None, gbt_params: dict | None = None
) -> DataFrame:
    """Fit, compare and write the nested report as JSON to model_report; returns the row read back."""
    features = member_jobs.member_features(spark, data_dir)
    rows = split_feature_rows(features)
    fitted = FittedModels(rows, gbt_params)
    comparison = compare_models(fitted.scored(rows.where(F.col("split") == "test")))
    report = _model_report(spark, rows, fitted, comparison, _base_rate(features))
    with new_run(spark, output) as run:
        path = output_path(spark, "model_report", run)
        write_json_report(report, path)
    return spark.read.schema(report.schema).json(path)


def member_risk_scores(spark: SparkSession, data_dir: str, model: str = "mars", output: str | None = None) -> DataFrame:
    """Fit the chosen classifier on the training split and store a score for every current member."""
    rows = split_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    if model == "mars":
        scored = mars_ops.MarsClassifier().fit(train).transform(rows)
    elif model == "gradient_boosting":
        scored = models.score_with_model(models.fit_gradient_boosting(train), rows)
    elif model == "baseline_logreg":
        means, scales = models.feature_stats(train)
        z = models.standardized(F.col("features"), means, scales)
        lr = models.fit_logistic(train.withColumn("z", z), "z")
        scored = rows.withColumn("score", models.linear_score(z, *lr))
    else:
        raise ValueError(f"unknown model {model!r}")
    out = scored.select(F.lit(model).alias("model"), "member_id", "score", F.col("label").cast("int").alias("label"), "split")
    with new_run(spark, output) as run:
        return write_table(spark, out, "member_risk_scores", output=run)


def model_calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the three trained models on held-out members: mean score vs observed rate per decile."""
    rows = split_rows(spark, data_dir)
    fitted = FittedModels(rows)
    scored = checkpointed(fitted.scored(rows.where(F.col("split") == "test")))
    return metrics.calibration_by_decile(scored)


def care_gap_outreach(spark: SparkSession, data_dir: str, k: str = "0.05", year: int = 2) -> DataFrame:
    """Top share k of members by model score who are eligible for chronic pharmacy engagement but miss it."""
    t = load_tables(spark, data_dir)
    scores = member_risk_scores(spark, data_dir)
    top = metrics.top_fraction(metrics.score_rank(scores.select("model", "member_id", "score", "label")), k)
    label = measure_by_name("chronic_pharmacy").label
    gaps = member_measure_gaps(t.members, t.claim_lines, year).where((F.col("measure") == label) & ~F.col("met"))
    return top.join(gaps.select("member_id", "plan_type", F.col("n_pharmacy").alias("rx")), "member_id").select(
        "member_id", "plan_type", "rank", "score", "label", "rx"
    )


def analyse(
    spark: SparkSession, t: Tables, output: str | None = None, gbt_params: dict | None = None
) -> tuple[DataFrame, DataFrame]:
    """Features → three models → report JSON → both measure files; returns the feature table and the model comparison.

    All results are written to the output folder, or else under the work folder.
    """
    features = write_table(spark, member_features(t.members, t.claim_lines, t.sdoh), "member_features", output=output)
    rows = split_feature_rows(features)
    fitted = FittedModels(rows, gbt_params)
    comparison = checkpointed(compare_models(fitted.scored(rows.where(F.col("split") == "test"))))
    report = _model_report(spark, rows, fitted, comparison, _base_rate(features))
    write_json_report(report, output_path(spark, "model_report", output))
    write_measure_files(spark, quality_measure_report(t.members, t.claim_lines, 2), output)
    return features, comparison


def high_cost_risk_report(
    spark: SparkSession, data_dir: str, output: str | None = None, gbt_params: dict | None = None
) -> DataFrame:
    """The full analysis of a data folder; returns the model comparison."""
    with new_run(spark, output) as run:
        return analyse(spark, load_tables(spark, data_dir), run, gbt_params)[1]


def analysis_from_csv_extracts(
    spark: SparkSession, extracts: str, output: str, gbt_params: dict | None = None, line_breaks: bool = True
) -> DataFrame:
    """The full analysis of members.csv, claims.csv and sdoh.csv in a folder; returns the written feature table.

    Each run into the same output becomes its current one. Rows that could not be read are in its set_aside table.
    Say line_breaks=False if no field holds a line break: large files are then read by many tasks.
    """
    with new_run(spark, output) as run:
        tables, misfits = read_csv_tables(spark, extracts, line_breaks)
        write_table(spark, misfits, "set_aside", output=run)
        return analyse(spark, tables, run, gbt_params)[0]
