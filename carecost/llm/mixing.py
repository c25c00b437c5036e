"""Mixing document sources to target weights by systematic sampling.

Each source is to fill a share of the mixture's words. A document's expected
number of copies is its source's target divided by the source's size. Running
totals of these expectations, started at one random offset per source, cross
whole numbers now and then; the document at a crossing is emitted once for each.
Documents run in order of size, so short and long ones are taken alike and what a
source contributes differs from its target by about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.operators.ranking import running_totals
from carecost.session import checkpointed

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code point order, null last, take the weights in turn and share
    the total size by them. A target stops at max_copies times its source's
    size, and the other sources share the excess by weight. With caps in
    ascending order of cap / weight, a source is capped while its cap lies below
    the level that the rest would share.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    place = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * max_copies)
    every = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weights_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    totals = totals.withColumn("level", left / weights_left)
    capped = F.col("cap") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~capped, F.col("level"))).over(every)
    target = F.when(capped, F.col("cap").cast("double")).otherwise(level * F.col("weight"))
    return totals.select("source", "source_size", target.alias("target"))


def sample_copies(sizes: DataFrame, targets: DataFrame, seed: int = 42) -> DataFrame:
    """Adds source_size, target and copies to rows (id, source, size), which are ranked by size within their source."""
    order = [F.col("size"), F.xxhash64("id", F.lit(seed)), F.col("id")]
    ranked = running_totals(sizes, ["source"], order, {"place": F.lit(1)})
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1000)) + 0.5) / 1000
    crossed = F.floor(F.col("place") * rate + start) - F.floor((F.col("place") - 1) * rate + start)
    named = targets.withColumnRenamed("source", "target_source")
    return ranked.join(named, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "id", "source", "size", "source_size", "target", crossed.cast("long").alias("copies")
    )


def mixture(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 42
) -> DataFrame:
    """(id, size, source_size, target, taken) per document; taken is the words that the mixture takes from it.

    Null texts have size 0, null sources form a source, and rows that repeat an
    id are documents of their own. Reruns give the same mixture.
    """
    sizes = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ))
    taken = sample_copies(sizes, source_targets(sizes), seed)
    return taken.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 42
) -> DataFrame:
    """The mixture itself: the documents with all their columns, each as often as it is taken.

    Rows that agree in id, source and size are taken equally often.
    """
    keyed = docs.select(
        F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                 word_count(F.col(text_col)).alias("size")).alias("key"),
        F.struct("*").alias("row"),
    )
    sizes = checkpointed(keyed.select("key.*"))
    chosen = sample_copies(sizes.distinct(), source_targets(sizes), seed).where("copies > 0").select(
        F.struct("id", "source", "size").alias("chosen"), "copies"
    )
    return (
        keyed.join(chosen, F.col("key").eqNullSafe(F.col("chosen")))
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .select("row.*")
    )
