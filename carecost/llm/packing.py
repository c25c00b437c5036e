"""Packing tokenised documents into full training sequences.

Documents become pieces of at most one sequence. Each partition packs its pieces
best-fit, longest first. Sequences that are nearly full are finished; the others
are merged up a tree: they become items, are dealt to fewer partitions and packed
again, until a round over a single partition, or one that no longer helps.
A sequence carries its pieces along (at most one per token), so no round needs
to look a piece up again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.token_ids import token_bytes
from carecost.session import checkpointed

#: Tokens of a sequence.
SEQUENCE = 4_096
#: Items that one partition packs together.
ITEMS = 100_000
#: A sequence with at most this share of free places is finished.
SLACK = 1 / 256

PIECE = "id long, piece int, start long, length long, ids_crc32 long"


def pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    sequence: int = SEQUENCE, end_id: int = 1,
) -> DataFrame:
    """One row per piece: (id, piece, start, length, ids_crc32). Only documents longer than a sequence are cut."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column(1).to_pylist()
            for doc, data in zip(batch.column(0).to_pylist(), token_bytes(texts, tokenizer_path, end_id)):
                for k, at in enumerate(range(0, len(data), 4 * sequence)):
                    part = data[at:at + 4 * sequence]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in PIECE.split(", ")]
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECE)


def best_fit(lengths: np.ndarray, sequence: int) -> tuple[np.ndarray, int]:
    """The bin of each item, packed longest first into the fullest bin with room, and the number of bins.

    Bins are kept by free places; the bits of one number tell which free sizes
    exist, so the tightest fit is its lowest bit from the item's length up.
    """
    bins = np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(sequence + 1)]
    exists, n = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = exists >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                exists ^= 1 << room
        else:
            room, chosen, n = sequence, n, n + 1
        bins[item] = chosen
        free[room - length].append(chosen)
        exists |= 1 << (room - length)
    return bins, n


def _pack(sequence: int):
    """Packs all items (used, pieces) of a partition into fuller ones."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        used = table.column("used").to_numpy()
        bins, n = best_fit(used, sequence)
        order = np.argsort(bins, kind="stable")
        lists = table.column("pieces").combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())[order]
        per_bin = np.bincount(bins[order], weights=counts, minlength=n).astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(per_bin))).astype(np.int32)
        packed = pa.ListArray.from_arrays(pa.array(ends), lists.take(pa.array(order)).flatten())
        total = np.bincount(bins, weights=used, minlength=n).astype(np.int64)
        for i in range(0, n, 2_000):
            yield pa.RecordBatch.from_arrays([pa.array(total[i:i + 2_000]), packed[i:i + 2_000]], names=["used", "pieces"])

    return pack


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece, with its place in its sequence."""
    for batch in batches:
        lists = batch.column("pieces")
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        flat = lists.flatten()
        lengths = flat.field("length").to_numpy()
        starts = np.concatenate(([0], np.cumsum(lengths)))
        counts = np.diff(bounds)
        rows = pa.RecordBatch.from_struct_array(flat)
        rows = rows.append_column("sequence_id", pa.array(np.repeat(batch.column("sequence_id").to_numpy(), counts)))
        yield rows.append_column("offset", pa.array(starts[:-1] - np.repeat(starts[bounds[:-1]], counts)))


def pack(items: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Places pieces (any columns, with a length) in sequences; adds sequence_id and offset.

    Offsets within a sequence run on without gaps from 0. Nulls in other
    columns are carried along; an empty table gives no rows.
    """
    columns = items.columns
    rows = items.select(F.col("length").cast("long").alias("used"), F.array(F.struct(*columns)).alias("pieces"))
    count, finished = items.count(), []
    while count:
        parts = -(-count // ITEMS)
        packed = checkpointed(rows.repartition(parts).mapInArrow(_pack(sequence), rows.schema))
        open_ = F.col("used") < sequence * (1 - SLACK)
        left = packed.where(open_).count()
        if parts == 1 or left > 0.95 * count:
            finished.append(packed)
            break
        finished.append(packed.where(~open_))
        rows, count = packed.where(open_), left
    if not finished:
        return items.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    out = reduce(DataFrame.unionByName, [done.select("pieces") for done in finished])
    schema = items.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return out.withColumn("sequence_id", F.monotonically_increasing_id()).mapInArrow(_lay_out, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    sequence: int = SEQUENCE, end_id: int = 1,
) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) per piece of every document.

    A null or empty text is the end id alone. Rows that repeat an id are packed each.
    """
    cut = checkpointed(pieces(docs, tokenizer_path, id_col, text_col, sequence, end_id))
    return pack(cut, sequence).withColumnRenamed("id", id_col)
