"""Readers for the health-plan tables, always with a declared schema.

``load_tables`` reads the Parquet tables of a data folder, lazily, so that
filters and column selections made later are pushed into the scan;
``read_csv_tables`` reads the same three inputs from CSV files with a header,
for teams that receive plain extracts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecost.schemas import CLAIM_CSV_LINES_SCHEMA, CLAIMS_CSV_SCHEMA, MEMBERS_SCHEMA, SDOH_SCHEMA, TABLE_SCHEMAS
from carecost.session import checkpointed


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of data_dir, read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """The raw deliveries of one data folder."""

    members: DataFrame
    claim_lines: DataFrame
    sdoh: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(
        members=read_table(spark, data_dir, "members"),
        claim_lines=read_table(spark, data_dir, "claim_lines"),
        sdoh=read_table(spark, data_dir, "sdoh"),
    )


def read_claim_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CLAIM_CSV_LINES_SCHEMA).parquet(table_path(data_dir, "claim_csv_lines"))


def read_extract(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """The columns of schema from a CSV file with a header, or a folder of files with one column order.

    Columns are found by name; others are ignored. Text is kept as it is, line
    breaks in quotes included; an empty field is null. For a row that doesn't
    fit, `reason` says why, and `record` holds it as JSON. A file that may have line breaks
    in quoted fields is read by one task; without line_breaks, a large one is split among many.
    """
    options = {"header": True, "multiLine": line_breaks, "quote": '"', "escape": '"'}
    header = spark.read.options(**options).csv(path).columns
    missing = [c for c in schema.names if c not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    texts = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_misfit"]])
    rows = spark.read.schema(texts).options(columnNameOfCorruptRecord="_misfit", **options).csv(path)
    filled = {f: F.nullif(F.col(f"`{f.name}`"), F.lit("")) for f in schema}
    typed = {f: text.try_cast(f.dataType) for f, text in filled.items()}
    reasons = [F.when(F.col("_misfit").isNotNull(), "field_count")]
    reasons += [F.when(filled[f].isNotNull() & typed[f].isNull(), f"bad_{f.name}") for f in schema]
    return rows.select(
        *[column.alias(f.name) for f, column in typed.items()],
        F.coalesce(*reasons).alias("reason"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in texts.names])).alias("record"),
    )


def read_csv_tables(spark: SparkSession, folder: str, line_breaks: bool = True) -> tuple[Tables, DataFrame]:
    """The tables in members.csv, claims.csv and sdoh.csv, and the rows set aside as (extract, reason, record).

    Claims extracts name no claim or line, so each of their rows counts as a line of its own.
    """
    schemas = {"members": MEMBERS_SCHEMA, "claims": CLAIMS_CSV_SCHEMA, "sdoh": SDOH_SCHEMA}
    rows = {
        name: checkpointed(read_extract(spark, f"{folder.rstrip('/')}/{name}.csv", schema, line_breaks).withColumn("row", F.monotonically_increasing_id()))
        for name, schema in schemas.items()
    }
    misfits = [df.where("reason IS NOT NULL").select(F.lit(name).alias("extract"), "reason", "record") for name, df in rows.items()]
    fit = {name: df.where("reason IS NULL") for name, df in rows.items()}
    lines = fit["claims"].select(
        F.col("row").alias("claim_id"), F.lit(1).alias("line_no"), *CLAIMS_CSV_SCHEMA.names, F.lit(None).cast("timestamp").alias("received_at")
    )
    tables = Tables(fit["members"].select(*MEMBERS_SCHEMA.names), lines, fit["sdoh"].select(*SDOH_SCHEMA.names))
    return tables, reduce(DataFrame.unionByName, misfits)
