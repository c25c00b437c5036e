"""Structured Streaming jobs over arriving claim lines.

Claim lines are read as a file stream with the declared schema. Of every
micro-batch, only the lines that the stored claims don't have yet count, however often and
late they are delivered. Their totals are added to the stored ones, in the same
commit that stores the lines themselves. So a batch replayed after a failure neither loses nor
double-counts lines, a small batch opens only the buckets of its own members, and no streaming state
grows with the number of lines.

Claims, results and progress of a job live in one folder. A new
process that is given the folder of an earlier run continues it.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.operators.claims import money_sum, utc_date, with_category
from carecost.operators.features import (
    TOTALS_BY_MAXIMUM, acute_visit_columns, claim_totals, outcome_column, spend_by_category_columns, utilization_columns,
)
from carecost.operators.measures import measure_counts
from carecost.operators.members import current_members
from carecost.operators.ranking import running_totals
from carecost.plans.storage import is_file
from carecost.plans.store import Change, ClaimsTable, NewLines, Store, merged_totals
from carecost.schemas import CATEGORIES, CLAIM_KEY, CLAIM_LINES_SCHEMA, MONEY_SUM_TYPE
from carecost.session import new_work_path
from carecost.sources.tables import read_table, table_path


def claim_line_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Claim-line Parquet files of data_dir as a file stream; new files are picked up as they land."""
    path = table_path(data_dir, "claim_lines")
    reader = spark.readStream.schema(CLAIM_LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):  # a single delivered file: watch its folder for that file name
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(data_dir)
    return reader.parquet(path)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in checkpoint."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def keep_totals(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    keys: list[str],
    summarise: Callable[[DataFrame], DataFrame],
    others: dict[str, Callable[[str], Column]] | None = None,
    max_files_per_trigger: int = 100,
) -> DataFrame:
    """Keeps summarise(lines), one row per keys, up to date in `folder` as lines arrive; returns it.

    Columns of two summaries add up, or are joined as `others` says. Rows are dealt into buckets by the first key.
    """
    store = Store(spark, folder)
    first = keys[:1]

    def handle(batch: DataFrame, _epoch: int) -> None:
        with NewLines(store, batch) as new:
            if new.rows.isEmpty():
                return
            totals = summarise(new.rows)
            buckets = new.buckets if first == ["member_id"] else store.buckets_of(totals, first)
            totals = merged_totals(store.read("totals", buckets), totals, keys, others)
            store.commit(new.change(), Change("totals", totals, first, buckets, replace=True))

    stream = claim_line_stream(spark, data_dir, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle), f"{folder}/progress")
    stored = store.read("totals")
    return summarise(spark.createDataFrame([], CLAIM_LINES_SCHEMA)) if stored is None else stored


def ingest_claims(spark: SparkSession, data_dir: str, table: ClaimsTable, checkpoint: str) -> None:
    def handle(batch: DataFrame, _epoch: int) -> None:
        table.merge(batch)

    run_available(claim_line_stream(spark, data_dir).writeStream.foreachBatch(handle), checkpoint)


def streaming_claims_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest arriving lines into the claims table, each line once."""
    folder = folder or new_work_path(spark, "claims-ingest")
    table = ClaimsTable(spark, f"{folder}/claims")
    ingest_claims(spark, data_dir, table, f"{folder}/progress")
    return table.read()


def streaming_member_spend(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running line counts and paid totals per member and year."""
    keys = ["member_id", "plan_year"]

    def spend(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("lines"), money_sum("paid_amount").alias("paid"), F.max("received_at").alias("last_received_at")
        )

    folder = folder or new_work_path(spark, "member-spend")
    return keep_totals(spark, data_dir, folder, keys, spend, {"last_received_at": F.max})


def streaming_daily_arrivals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Lines and paid per UTC arrival day and category, updated as lines stream in."""
    keys = ["day", "category"]

    def arrivals(lines: DataFrame) -> DataFrame:
        dated = with_category(lines).withColumn("day", utc_date("received_at"))
        return dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), money_sum("paid_amount").alias("paid"))

    return keep_totals(spark, data_dir, folder or new_work_path(spark, "daily-arrivals"), keys, arrivals)


def streaming_quality_measures(spark: SparkSession, data_dir: str, year: int = 2, folder: str | None = None) -> DataFrame:
    """The five measures from visit counts kept per member, against the current member table."""

    def visits(lines: DataFrame) -> DataFrame:
        in_year = with_category(lines.where(F.col("plan_year") == year))
        return in_year.groupBy("member_id").agg(*[F.count_if(F.col("category") == c).alias(f"_c_{c}") for c in CATEGORIES])

    stored = keep_totals(spark, data_dir, folder or new_work_path(spark, "measure-counts"), ["member_id"], visits)
    rows = current_members(read_table(spark, data_dir, "members")).join(stored, "member_id", "left")
    for c in CATEGORIES:
        rows = rows.withColumn(f"n_{c}", F.coalesce(F.col(f"_c_{c}"), F.lit(0)).cast("long"))
    return measure_counts(rows).orderBy("ordinal")


def streaming_member_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The claims features and outcome of every current member, kept up to date as lines arrive.

    Stored are sums, counts and maxima, from which the means follow, so late and repeated lines leave no trace in them.
    """
    folder = folder or new_work_path(spark, "member-features")
    totals = keep_totals(
        spark, data_dir, folder, ["member_id"], lambda lines: claim_totals(with_category(lines)), TOTALS_BY_MAXIMUM
    )
    members = current_members(read_table(spark, data_dir, "members"))
    return members.join(totals, "member_id", "left").select(
        "member_id", *utilization_columns(), *spend_by_category_columns(), *acute_visit_columns(), outcome_column()
    )


def first_crossings(lines: DataFrame, threshold: Decimal) -> DataFrame:
    """Per member, the line at which the running year-2 paid amount first reaches threshold.

    Running sums come from the range-partitioned running-total operator, so
    a member holding a tenth of all lines is spread over many tasks.
    """
    cents = (F.coalesce(F.col("paid_amount"), F.lit(0)) * 100).cast("long")
    y2 = lines.where(F.col("plan_year") == 2).select("member_id", "received_at", *CLAIM_KEY, cents.alias("_paid"))
    order = [F.col("received_at").asc(), F.col("claim_id").asc(), F.col("line_no").asc()]
    running = running_totals(y2, ["member_id"], order, {"_cents": F.col("_paid")})
    thr_cents = int(Decimal(threshold) * 100)
    hits = running.where(F.col("_cents") >= thr_cents)
    first = hits.groupBy("member_id").agg(
        F.min(F.struct("received_at", "claim_id", "line_no", "_cents")).alias("_f")
    )
    return first.select(
        "member_id",
        F.col("_f.received_at").alias("alert_at"),
        (F.col("_f._cents").cast(MONEY_SUM_TYPE) / 100).cast(MONEY_SUM_TYPE).alias("running_paid"),
    )


def streaming_high_cost_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: str = "100000.00",
    max_files_per_trigger: int = 100,
    folder: str | None = None,
) -> DataFrame:
    """One alert per member when running year-2 paid first reaches threshold, independent of batching.

    Members with new year-2 lines have their crossing computed again from all
    their stored lines, so a late line moves an alert, or takes it back.
    """
    store = Store(spark, folder or new_work_path(spark, "high-cost-alerts"))
    member = ["member_id"]

    def handle(batch: DataFrame, _epoch: int) -> None:
        with NewLines(store, batch) as new:
            if new.rows.isEmpty():
                return
            lines = new.rows.where(F.col("plan_year") == 2)
            named = lines.select(member).distinct()
            history = store.read("claims", new.buckets)
            if history is not None:
                earlier = history.where(F.col("plan_year") == 2).join(named, member, "left_semi")
                lines = lines.unionByName(earlier.select(lines.columns))
            alerts, stored = first_crossings(lines, Decimal(threshold)), store.read("alerts", new.buckets)
            if stored is not None:
                alerts = alerts.unionByName(stored.join(named, member, "left_anti"))
            store.commit(new.change(), Change("alerts", alerts, member, new.buckets, replace=True))

    stream = claim_line_stream(spark, data_dir, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle), f"{store.path}/progress")
    stored = store.read("alerts")
    return first_crossings(spark.createDataFrame([], CLAIM_LINES_SCHEMA), Decimal(threshold)) if stored is None else stored
