"""The analysis of plain CSV extracts: columns by name, odd text, misfits and repeated runs."""

from __future__ import annotations

import os
import tempfile

import pytest

from carecost.plans.report_jobs import analysis_from_csv_extracts
from carecost.schemas import CLAIMS_CSV_SCHEMA
from carecost.sources.tables import read_extract

FEW_TREES = {"maxIter": 2}


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)
    return path


def test_columns_by_name_and_misfits(spark):
    # Made-up extract with deliberately broken rows.
    path = write(tempfile.mkdtemp(prefix="extract-"), "claims.csv", (
        "paid_amount,note,member_id,service_day,plan_year,service_category\n"
        '1.50,x,"a ""b"",\r\nc",5,1, pharmacy \n'
        "1.50,,m,,1,\n"
        "much,,m,5,1,pharmacy\n"
        "1.50,,m,5,one,pharmacy\n"
        "1.50,,m,5\n"
        "1.50,,m,5,1,pharmacy,more\n"
    ))
    rows = read_extract(spark, path, CLAIMS_CSV_SCHEMA).collect()
    assert [r["reason"] for r in rows] == [None, None, "bad_paid_amount", "bad_plan_year", "field_count", "field_count"]
    assert [(r["member_id"], r["service_category"], r["service_day"]) for r in rows[:2]] == [('a "b",\r\nc', " pharmacy ", 5), ("m", None, None)]
    with pytest.raises(ValueError, match="service_day"):
        read_extract(spark, write(tempfile.mkdtemp(prefix="extract-"), "claims.csv", "member_id,plan_year,service_category,paid_amount\n"), CLAIMS_CSV_SCHEMA)


def test_large_files_without_line_breaks_are_split(spark):
    lines = [f"m{i},1,pharmacy,{i}.00,5" for i in range(3_000)]
    path = write(tempfile.mkdtemp(prefix="extract-"), "claims.csv", "\n".join([",".join(CLAIMS_CSV_SCHEMA.names), *lines]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        whole, split = (read_extract(spark, path, CLAIMS_CSV_SCHEMA, line_breaks) for line_breaks in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert sorted(map(str, whole.collect())) == sorted(map(str, split.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_analysis_of_extracts(spark):
    folder, output = tempfile.mkdtemp(prefix="extract-"), tempfile.mkdtemp(prefix="analysis-")
    # Made-up members, each with two equal claims rows that both count.
    conditions = ["diabetes", "chf", "copd", "ckd", "depression", "hypertension"]
    header = ",".join(["updated_at", "member_id", "age", "sex", "plan_type", "zip3", "months_enrolled_y1", *(f"cond_{c}" for c in conditions)])
    members = [f"2024-01-01T00:00:00Z,m{i:02d},{30 + i},F,HMO,z1,12,{i % 2},0,0,0,0,0" for i in range(40)]
    claims = [f"m{i:02d},{y},pharmacy,{i * y}.25,9" for i in range(40) for y in (1, 2) for _ in range(2)]
    write(folder, "members.csv", "\n".join([header, *members, "2024-01-01T00:00:00Z,m99,old,F,HMO,z1,12,0,0,0,0,0,0"]) + "\n")
    write(folder, "claims.csv", "\n".join(["member_id,plan_year,service_category,paid_amount,service_day", *claims]) + "\n")
    write(folder, "sdoh.csv", "adi_proxy,zip3,food_insecurity_rate,transport_barrier_rate,broadband_access_rate\n0.5,z1,0.1,0.2,0.9\n")
    for version in ("v00000001", "v00000002"):
        found = {r["member_id"]: r for r in analysis_from_csv_extracts(spark, folder, output, FEW_TREES).collect()}
        assert len(found) == 40 and found["m07"]["y1_claim_count"] == 2 and found["m07"]["y2_total_paid"] == 28.5
        run = os.path.join(output, version)
        aside = spark.read.parquet(os.path.join(run, "set_aside")).collect()
        assert [(r["extract"], r["reason"]) for r in aside] == [("members", "bad_age")]
        assert spark.read.json(os.path.join(run, "model_report")).first()["n_train"] == 30
        assert spark.read.option("header", True).csv(os.path.join(run, "quality_measures", "by_plan")).count() == 5
