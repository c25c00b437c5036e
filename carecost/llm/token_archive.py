"""Token archives: tokenised documents as compact files from which any token can be read at once.

Ids are stored as directly addressable codes. The lowest byte of every id forms the
first level; where an id has more, a bit in the level's continuation bitmap
says so and the next byte stands in the next level. A directory of running counts turns a
position into its place in the next level, so reading a token takes a few
lookups, however long the sequence, and frequent (small) ids take a single byte.

An archive is a Parquet table of segments. A segment holds whole documents; segments
follow one another by id within a part, and parts by their number. Because it is written by
Spark, a lost task is simply written again, and only complete archives can be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecost.llm.token_ids import token_bytes

#: A segment is closed once it holds this many tokens.
SEGMENT = 1 << 18
#: Positions between two entries of a level's directory of running counts.
STEP = 512

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("counts", pa.binary())])
SEGMENT_FIELDS = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("tokens", pa.int64()),
    ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL)),
])
SEGMENT_SCHEMA = (
    "part int, first long, tokens long, ids array<long>, lengths array<long>, "
    "levels array<struct<chunks: binary, more: binary, counts: binary>>"
)


def encode(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids."""
    levels = []
    while len(ids) or not levels:
        more = ids > 0xFF
        before = np.concatenate(([0], np.cumsum(more)))[::STEP]
        levels.append({
            "chunks": ids.astype(np.uint8).tobytes(),
            "more": np.packbits(more, bitorder="little").tobytes(),
            "counts": before.astype("<u4").tobytes(),
        })
        ids = ids[more] >> 8
    return levels


def decode(levels: list[dict[str, bytes]], start: int, end: int) -> np.ndarray:
    """The ids at positions start to end, end excluded; nothing outside them is decoded."""
    chunks, more, counts = (levels[0][k] for k in ("chunks", "more", "counts"))
    ids = np.frombuffer(chunks, np.uint8, end - start, start).astype(np.uint32)
    if start == end or len(levels) == 1:
        return ids

    def bits(low: int, high: int) -> np.ndarray:
        held = np.frombuffer(more, np.uint8, (high + 7) // 8 - low // 8, low // 8)
        return np.unpackbits(held, bitorder="little")[low % 8:low % 8 + high - low].astype(bool)

    block = start // STEP
    longer = bits(start, end)
    place = int(np.frombuffer(counts, "<u4", 1, 4 * block)[0]) + int(bits(block * STEP, start).sum())
    ids[longer] |= decode(levels[1:], place, place + int(longer.sum())) << 8
    return ids


def write_archive(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
    segment: int = SEGMENT,
) -> None:
    """Tokenises all documents, each followed by end_id, and writes them in ascending order of id to a new path.

    A null or empty text is end_id alone. Rows without an id come first, and rows that
    repeat an id follow one another by text.
    """

    def close(part: int, first: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(texts), "<u4")
        row = {
            "part": part, "first": first, "tokens": len(tokens), "ids": ids,
            "lengths": [len(t) // 4 for t in texts], "levels": encode(tokens),
        }
        return pa.RecordBatch.from_pylist([row], SEGMENT_FIELDS)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held, ids, texts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            found = token_bytes((t.as_py() for t in batch.column(1)), tokenizer_path, end_id)
            for doc, tokens in zip(batch.column(0).to_pylist(), found):
                ids.append(doc)
                texts.append(tokens)
                held += len(tokens) // 4
                if held >= segment:
                    yield close(part, first, ids, texts)
                    first, held, ids, texts = first + held, 0, [], []
        if ids:
            yield close(part, first, ids, texts)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    ordered.mapInArrow(encoded, SEGMENT_SCHEMA).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of an archive with start, the number of tokens before them."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    # One row per part, of which there are as many as the writer had tasks.
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id", with_tokens: bool = True) -> DataFrame:
    """(id, start, n_tokens, ids_crc32, tokens) per document of an archive.

    tokens holds the ids as little-endian 32-bit numbers (null if not asked for), ids_crc32 is their
    checksum and start the number of tokens of all documents before.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, ids, lengths, levels in zip(*(batch.column(i) for i in range(4))):
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                data = decode(levels.as_py(), 0, int(ends[-1])).astype("<u4").tobytes()
                tokens = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([
                    ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths),
                    pa.array(map(crc32, tokens), pa.int64()),
                    pa.array(tokens if with_tokens else [None] * len(tokens), pa.binary()),
                ], names=["id", "start", "n_tokens", "ids_crc32", "tokens"])

    rows = read_segments(spark, path).select("start", "ids", "lengths", "levels")
    schema = "id long, start long, n_tokens long, ids_crc32 long, tokens binary"
    return rows.mapInArrow(documents, schema).withColumnRenamed("id", id_col)


def read_tokens(spark: SparkSession, path: str, positions: DataFrame, at: str = "position") -> DataFrame:
    """(position, token) for positions counted over the whole archive; those outside it give no row.

    Positions and segments meet through stretches of SEGMENT tokens, so neither side is
    compared with all of the other. Each segment is fetched once for the positions in it
    and only the wanted tokens are decoded.
    """
    stretch = lambda c: F.floor(c / SEGMENT)
    last = F.col("start") + F.col("tokens") - 1
    segments = read_segments(spark, path).select("start", "tokens", "levels")
    places = segments.select("start", "tokens", F.explode(F.sequence(stretch(F.col("start")), stretch(last))).alias("stretch"))
    asked = positions.select(F.col(at).cast("long").alias("position")).distinct()
    inside = F.col("position").between(F.col("start"), last)
    wanted = asked.withColumn("stretch", stretch(F.col("position"))).join(places, "stretch").where(inside)
    # Distinct positions of a segment are at most its tokens.
    grouped = wanted.groupBy("start").agg(F.collect_list("position").alias("positions")).join(segments, "start")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, places, levels in zip(*(batch.column(i) for i in range(3))):
                held, first = levels.as_py(), start.as_py()
                tokens = [int(decode(held, p - first, p - first + 1)[0]) for p in places.as_py()]
                yield pa.RecordBatch.from_arrays([places.values, pa.array(tokens, pa.int64())], names=["position", "token"])

    return grouped.select("start", "positions", "levels").mapInArrow(pick, "position long, token long")
