"""Quality-measure jobs (illustrative proxies, not certified measure logic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.operators import measures as ms
from carecost.plans.storage import new_run
from carecost.sources.sinks import read_measure_files, write_measure_files
from carecost.sources.tables import load_tables


def _tables(spark, data_dir):
    t = load_tables(spark, data_dir)
    return t.members, t.claim_lines


def member_visit_crosstab(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    members, lines = _tables(spark, data_dir)
    return ms.member_visit_crosstab(members, lines, year).select("member_id", *[f"n_{c}" for c in ms.CATEGORIES])


def _single_measure(spark, data_dir, name, year):
    members, lines = _tables(spark, data_dir)
    ordinal = ms.measure_by_name(name).ordinal
    return (
        ms.quality_measures(members, lines, year)
        .where(F.col("ordinal") == ordinal)
        .select("measure", "eligible_population", "numerator", "rate_pct")
    )


def measure_diabetes_care(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    return _single_measure(spark, data_dir, "diabetes_care", year)


def measure_inpatient_followup(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    return _single_measure(spark, data_dir, "inpatient_followup", year)


def measure_not_ed_reliant(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    return _single_measure(spark, data_dir, "not_ed_reliant", year)


def measure_behavioral_health(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    return _single_measure(spark, data_dir, "behavioral_health", year)


def measure_chronic_pharmacy(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    return _single_measure(spark, data_dir, "chronic_pharmacy", year)


def quality_measures(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    members, lines = _tables(spark, data_dir)
    return ms.quality_measures(members, lines, year)


def quality_measures_by_plan(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    members, lines = _tables(spark, data_dir)
    return ms.quality_measures_by_plan(members, lines, year)


def quality_measures_by_area(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    members, lines = _tables(spark, data_dir)
    return ms.quality_measures_by_area(members, lines, year)


def member_measure_gaps(spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR) -> DataFrame:
    members, lines = _tables(spark, data_dir)
    return ms.member_measure_gaps(members, lines, year).select("member_id", "plan_type", "measure", "met")


def cohort_members(
    spark: SparkSession,
    data_dir: str,
    year: int = ms.DEFAULT_MEASURE_YEAR,
    flags: list[str] | None = None,
    min_visits: int = 2,
    plan: str | None = None,
) -> DataFrame:
    members, lines = _tables(spark, data_dir)
    return ms.cohort_members(members, lines, year, flags, min_visits, plan)


def cohort_claims(spark: SparkSession, data_dir: str, plan: str = "Medicare Advantage") -> DataFrame:
    members, lines = _tables(spark, data_dir)
    return ms.cohort_claims(members, lines, plan)


def quality_measure_report(
    spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR, output: str | None = None
) -> DataFrame:
    """Overall and per-plan measures, both written as CSV files; returns the combined rows."""
    report = ms.quality_measure_report(*_tables(spark, data_dir), year)
    with new_run(spark, output) as run:
        write_measure_files(spark, report, run)
    return report.select("scope", "plan_type", "measure", "eligible_population", "numerator", "rate_pct")


def measure_csv_export(
    spark: SparkSession, data_dir: str, year: int = ms.DEFAULT_MEASURE_YEAR, output: str | None = None
) -> DataFrame:
    """Write both measure CSV files and return them read back. A rerun into the same output becomes its current run."""
    report = ms.quality_measure_report(*_tables(spark, data_dir), year)
    with new_run(spark, output) as run:
        return read_measure_files(spark, write_measure_files(spark, report, run))


def measure_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures of plan years 1 and 2 side by side, per plan type."""
    return ms.measure_trend(*_tables(spark, data_dir))
