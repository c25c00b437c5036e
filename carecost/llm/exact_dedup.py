"""Exact de-duplication of documents with prefix trees.

Texts are equal when they are identical after lower-casing A-Z. Every task
first folds the copies inside each batch, so a text that fills a third of the
corpus leaves a task as a few rows. The rest is dealt by text length and content
hash, which spreads texts evenly and brings equal ones together. Each partition
inserts its texts, in byte order, into a compressed prefix tree whose terminal
nodes keep the owner. In byte order a subtree that an insertion has passed can
receive nothing more: it is emitted and dropped, so a task holds one root-to-leaf
path, however many texts it reads, and Spark's sort spills the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.session import shuffle_partitions


def normalise(text: str | None) -> bytes:
    """UTF-8 bytes of the text with A-Z lower-cased; null counts as empty."""
    return b"" if text is None else text.encode().lower()


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by binary search over slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PrefixTree:
    """Compressed prefix tree over byte strings inserted in ascending order.

    Only the path to the last string is kept: (depth, owner) per node, owner
    being [text, id, copies] at terminal nodes and None at branching ones.
    """

    def __init__(self):
        self.path: list[tuple[int, list | None]] = []
        self.last = b""

    def insert(self, text: bytes, owner, copies: int) -> tuple[bool, list[list]]:
        """Adds a string; returns whether it is new, and the owners of the subtree left behind."""
        shared = common_prefix(self.last, text)
        left = []
        while self.path and self.path[-1][0] > shared:
            node = self.path.pop()[1]
            if node:
                left.append(node)
        top = self.path[-1] if self.path else (-1, None)
        if top[0] == len(text) and top[1]:
            node = top[1]
            node[1] = owner if node[1] is None else node[1] if owner is None else max(node[1], owner)
            node[2] += copies
            return False, left
        if top[0] < shared < len(text):
            self.path.append((shared, None))
        self.path.append((len(text), [text, owner, copies]))
        self.last = text
        return True, left

    def close(self) -> list[list]:
        left = [node for _, node in self.path if node]
        self.path = []
        return left


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, the row with the largest id of each distinct text, and its number of copies."""
    for batch in batches:
        best: dict[bytes, list] = {}
        ids = batch.column("id").to_pylist()
        for i, text in enumerate(batch.column("text").to_pylist()):
            key = normalise(text)
            seen = best.setdefault(key, [i, 0])
            seen[1] += 1
            if ids[i] is not None and (ids[seen[0]] is None or ids[i] > ids[seen[0]]):
                seen[0] = i
        rows = pa.array([i for i, _ in best.values()], pa.int64())
        columns = {
            "id": batch.column("id").take(rows),
            "norm": pa.array(list(best), pa.binary()),
            "n_bytes": pa.array([len(k) for k in best], pa.int64()),
            "hash": pa.array([xxhash.xxh3_64_intdigest(k) >> 1 for k in best], pa.int64()),
            "copies": pa.array([n for _, n in best.values()], pa.int64()),
        }
        if "row" in batch.schema.names:
            columns["row"] = batch.column("row").take(rows)
        yield pa.RecordBatch.from_pydict(columns)


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text: its digest, the id that stays and the number of copies."""
    tree = PrefixTree()

    def rows(nodes):
        return pa.RecordBatch.from_pydict({
            "text_sha256": pa.array([hashlib.sha256(t).hexdigest() for t, _, _ in nodes], pa.string()),
            "keep_id": pa.array([i for _, i, _ in nodes], pa.int64()),
            "group_size": pa.array([n for _, _, n in nodes], pa.int64()),
        })

    for batch in batches:
        done = []
        for text, owner, copies in zip(*(batch.column(c).to_pylist() for c in ("norm", "id", "copies"))):
            done += tree.insert(text, owner, copies)[1]
        yield rows(done)
    yield rows(tree.close())


def _first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each distinct text."""
    tree = PrefixTree()
    for batch in batches:
        texts = batch.column("norm").to_pylist()
        new = pa.array([tree.insert(text, None, 1)[0] for text in texts], pa.bool_())
        yield batch.select(["row"]).filter(new)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(normalise(t)).hexdigest() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text_sha256": pa.array(digests, pa.string())})


def _dealt(rows: DataFrame, extra: str = "") -> DataFrame:
    """Folded rows, dealt by length and hash and sorted by text, the largest id first."""
    folded = rows.mapInArrow(_fold, f"id long, norm binary, n_bytes long, hash long, copies long{extra}")
    parts = shuffle_partitions(rows.sparkSession)
    return folded.repartition(parts, "n_bytes", "hash").sortWithinPartitions("norm", F.desc_nulls_last("id"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256).

    Of equal texts the row with the largest id stays; a null id stays only
    where every id of its group is null. Rows that repeat both id and text each
    count in group_size and carry the same answer. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    owners = _dealt(rows).mapInArrow(_owners, "text_sha256 string, keep_id long, group_size long")
    return (
        rows.mapInArrow(_digests, "id long, text_sha256 string")
        .join(owners, "text_sha256")
        .select(
            F.col("id").alias(id_col), "keep_id", "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one row per distinct text, with all their columns.

    The same row stays as in find_copies; of rows repeating id and text, one.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row")
    )
    row = f", row {rows.schema['row'].dataType.simpleString()}"
    return _dealt(rows, row).mapInArrow(_first_rows, row[2:]).select("row.*")
