"""Ranked search by words: the best documents for each of a set of query texts.

A document's impact on a query is a product of two vectors over the queries'
words: how often the query has a word, and what the word is worth in the document.
Each task takes its documents in order of the length of their vectors, bucket by
bucket. Where the product of both lengths can't reach the query's tenth-best score, the
bucket is passed over; inside a bucket, the query's rarest words are multiplied out and the
rest bounded by the remaining lengths. What is left is scored exactly, in whole numbers.

The longest vectors of the whole corpus are searched first. Their scores are the
bar for all other documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecost.llm.words import words
from carecost.session import checkpointed

#: Query words that are searched in one pass over the documents.
BLOCK = 20_000
#: Numbers that a bucket's table of documents by query words holds at most.
CELLS = 1 << 22
#: Words of a query that are multiplied out before the rest is bounded.
FOCUS = 6
#: Share of documents whose vectors are searched first.
FIRST = 0.02
#: Bounds are raised by this share, so that rounding never hides a document.
MARGIN = 1e-6

MATCHES = "id long, n long, terms array<int>, counts array<int>"


def match_words(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts) per document: its number of words, and how often it has which words of the vocabulary."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                found = words(text.as_py())
                known = Counter(filter(None, map(vocabulary.get, found)))
                sizes.append(len(found))
                terms += known.keys()
                counts += known.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
            ], names=["id", "n", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(match, MATCHES)


def word_weights(matches: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """The weight of each word by the number of documents that hold it, the documents with words, and all their words."""

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_pydict({"term": np.arange(size)[held > 0], "n": held[held > 0]})

    documents, total = matches.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(matches.select("terms").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(size)]
    return np.array(weights, np.int64), documents, total


def weigh_matches(matches: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """(id, length, terms, impacts): what every word is worth in a document that has it, and the length of that vector."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            ends = terms.offsets.to_numpy() - terms.offsets[0].as_py()
            sizes = [25 + 75 * n * documents // max(total, 1) for n in batch.column("n").to_pylist()]
            often = counts.flatten().to_numpy().astype(np.int64)
            worth = 1_000_000_000 * often // (1000 * often + 8 * np.repeat(np.array(sizes, np.int64), np.diff(ends)))
            impacts = weights[terms.flatten().to_numpy()] * worth
            rows = np.repeat(np.arange(len(terms)), np.diff(ends))
            squares = np.bincount(rows, impacts.astype(float) ** 2, len(terms))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.sqrt(squares)), terms,
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impacts)),
            ], names=["id", "length", "terms", "impacts"])

    return matches.mapInArrow(weigh, "id long, length double, terms array<int>, impacts array<long>")


@dataclass
class Query:
    """A query text: the numbers of its words, rarest first, how often it has each, and the lengths of these counts."""

    name: object
    terms: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.length = math.sqrt(float((self.counts ** 2).sum()))
        self.rest = math.sqrt(float((self.counts[FOCUS:] ** 2).sum()))


def _best_of_task(queries: list[Query], bars: list[int], width: int, limit: int):
    """Finds each query's best documents (query, id, score) among rows that arrive longest vector first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = list(bars)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        size = max(1, CELLS // width)
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                bucket = batch.slice(at, size)
                lengths = bucket.column("length").to_numpy() * (1 + MARGIN)
                open_ = [q for q, query in enumerate(queries) if query.length * lengths[0] >= bar[q]]
                if not open_:
                    continue
                ids, terms = bucket.column("id").to_numpy(), bucket.column("terms")
                table = np.zeros((width, len(ids)), np.int64)
                rows = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
                table[terms.flatten().to_numpy(), rows] = bucket.column("impacts").flatten().to_numpy()
                for q in open_:
                    query = queries[q]
                    focus = table[query.terms[:FOCUS]]
                    left = np.sqrt(np.maximum(lengths ** 2 - (focus.astype(float) ** 2).sum(0), 0))
                    reach = query.counts[:FOCUS] @ focus + query.rest * left * (1 + MARGIN)
                    near = np.flatnonzero(reach >= bar[q])
                    scores = query.counts @ table[query.terms[:, None], near]
                    enough = scores >= bar[q]
                    scores = np.concatenate((best[q][0], scores[enough]))
                    named = np.concatenate((best[q][1], ids[near][enough]))
                    order = np.lexsort((named, -scores))[:limit]
                    best[q] = scores[order], named[order]
                    if len(order) == limit:
                        bar[q] = int(scores[order[-1]])
        for q, (scores, named) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(named), q, np.int32)), pa.array(named), pa.array(scores)], names=["query", "id", "score"]
            )

    return search


def _ranked(found: DataFrame, limit: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def _search_block(docs: DataFrame, block: list[tuple[object, Counter]], limit: int, id_col: str, text_col: str) -> DataFrame:
    """(query, id, score, rank) for the queries of one block, numbered as they stand in it."""
    vocabulary = {word: i for i, word in enumerate(sorted({w for _, found in block for w in found}), 1)}
    width = len(vocabulary) + 1
    matches = checkpointed(match_words(docs, vocabulary, id_col, text_col))
    weights, documents, total = word_weights(matches, width)
    queries = []
    for name, found in block:
        terms = np.array([vocabulary[w] for w in found], np.int64)
        order = np.argsort(-weights[terms], kind="stable")
        queries.append(Query(name, terms[order], np.array(list(found.values()), np.int64)[order]))
    named = matches.where("id IS NOT NULL AND size(terms) > 0")
    vectors = weigh_matches(named, weights, documents, total)

    def search(rows: DataFrame, bars: list[int]) -> DataFrame:
        task = _best_of_task(queries, bars, width, limit)
        return _ranked(rows.sortWithinPartitions(F.desc("length")).mapInArrow(task, "query int, id long, score long"), limit)

    long = vectors.agg(F.percentile_approx("length", 1 - FIRST)).first()[0] or 0.0
    first = checkpointed(search(vectors.where(F.col("length") >= long), [1] * len(queries)))
    # At most `limit` scores for each query of the block.
    reached = dict(first.where(F.col("rank") == limit).select("query", "score").collect())
    bars = [reached.get(q, 1) for q in range(len(queries))]
    least = min(bar / query.length for bar, query in zip(bars, queries)) * (1 - MARGIN)
    others = search(vectors.where((F.col("length") < long) & (F.col("length") >= least)), bars)
    return _ranked(first.drop("rank").unionByName(others.drop("rank")), limit)


def best_documents(
    docs: DataFrame, queries: DataFrame, limit: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """(query_col, rank, id_col, score): for each query text, the documents that score highest, at most `limit`.

    Only scores above 0 count; equal ones are ranked by id. Null texts have no words. Documents without an id
    count in the statistics but are not returned. Rows that repeat a query are answered
    each. Queries are taken in blocks, each with a pass over the documents.
    """
    spark = docs.sparkSession
    kind = queries.schema[query_col].dataType.simpleString()
    results, block, size = [], [], 0

    def answer(block: list[tuple[object, Counter]]) -> None:
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"query int, name {kind}")
        found = checkpointed(_search_block(docs, block, limit, id_col, text_col))
        results.append(found.join(names, "query").select(
            F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score"
        ))

    for name, text in queries.select(query_col, query_text_col).toLocalIterator():
        found = Counter(words(text))
        if not found:
            continue
        if block and size + len(found) > BLOCK:
            answer(block)
            block, size = [], 0
        block.append((name, found))
        size += len(found)
    if block:
        answer(block)
    if not results:
        kinds = f"{query_col} {kind}, rank int, {id_col} long, score long"
        return spark.createDataFrame([], kinds)
    return reduce(DataFrame.unionByName, results)
