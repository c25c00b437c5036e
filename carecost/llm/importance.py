"""Importance resampling: drawing the documents that look most like a target collection.

Words and runs of consecutive words are hashed into buckets. A bucket's gain is
the logarithm of how much more common it is in the target than in the corpus,
and a document's weight the mean gain of its features. Adding Gumbel noise to the
weights and taking the highest scores draws without replacement, in
proportion to the exponential of the weights.

Scores are whole numbers in a narrow range, so a count of documents per score
gives each document's place without ordering all of them in one task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecost.llm.words import words
from carecost.session import checkpointed

#: Buckets that features are hashed into.
BUCKETS = 10_000
#: Longest run of words that counts as a feature.
RUN = 2
#: Percentage of the long enough documents that is drawn.
PERCENT = 25
#: Words that a document needs to be drawn.
LEAST_WORDS = 20


def feature_buckets(found: list[bytes], run: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every feature: all runs of 1 to `run` of the words, joined by a space.

    A run's checksum goes on from that of the run one word shorter, so no text is put together.
    """
    sums = list(map(crc32, found))
    every = sums.copy()
    for longer in range(1, run):
        sums = list(map(crc32, found[longer:], map(crc32, repeat(b" "), sums)))
        every += sums
    return np.array(every, np.int64) % buckets


def count_features(docs: DataFrame, text_col: str = "text", run: int = RUN, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): how many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(feature_buckets(words(text.as_py()), run, buckets).tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(list(seen), pa.int64()), "n": pa.array(list(seen.values()), pa.int64())})

    return docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(
    docs: DataFrame, target: DataFrame, text_col: str = "text", run: int = RUN, buckets: int = BUCKETS
) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share of the target over that of the documents, rounded down."""
    corpus, wanted = (dict(count_features(rows, text_col, run, buckets).collect()) for rows in (docs, target))
    corpus_size, wanted_size = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    return np.array([
        math.floor(1000 * math.log(
            float(wanted.get(b, 0) + 1) * float(corpus_size) / (float(corpus.get(b, 0) + 1) * float(wanted_size))
        ))
        for b in range(buckets)
    ])


def weigh(
    docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", run: int = RUN
) -> DataFrame:
    """(id, n_words, n_features, weight) per document, the weight being its features' mean gain, rounded down."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = words(text.as_py())
                features = feature_buckets(found, run, len(gains))
                rows.append((len(found), len(features), int(gains[features].sum()) // max(len(features), 1)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"]
            )

    ids = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    return ids.mapInArrow(weights, "id long, n_words long, n_features long, weight long")


def rank_documents(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = 7, run: int = RUN, buckets: int = BUCKETS,
) -> DataFrame:
    """(id, n_features, weight, score, rank) per document; rank is null for those not drawn.

    Of the documents with at least least_words words, percent in a hundred are
    drawn, by highest score and then smallest id. The noise follows from seed and id alone. A null text
    has no words. Rows that repeat an id are ranked each; a null id counts as an empty one.
    """
    weighed = weigh(docs, bucket_gains(docs, target, text_col, run, buckets), id_col, text_col, run)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = checkpointed(
        weighed.withColumn("score", F.col("weight") + noise).withColumn("enough", F.col("n_words") >= least_words)
    )
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = scored.where("enough").groupBy("score").count().select(
        "score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("before")
    )
    most = scored.where("enough").count() * percent // 100
    within = Window.partitionBy("score", "enough").orderBy("id")
    rank = F.col("before") + F.row_number().over(within)
    return scored.join(places, "score", "left").withColumn("rank", rank).select(
        F.col("id").alias(id_col), "n_features", "weight", "score",
        F.when(F.col("enough") & (F.col("rank") <= most), F.col("rank")).alias("rank"),
    )


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents that are drawn, with all their columns; rows that share an id stay or go together."""
    ranked = rank_documents(docs, target, id_col, **settings).where("rank IS NOT NULL")
    return docs.join(ranked.select(id_col).distinct(), id_col, "left_semi")
