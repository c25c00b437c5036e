"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; two link when at most max_bits of them differ. If so,
one of their halves differs in at most max_bits // 2. Each half therefore gets a
vantage-point tree: a node holds a half value and a distance, and sends a
fingerprint to its near or far side by Hamming distance. By the triangle
inequality only fingerprints within max_bits // 2 beyond the boundary can have a
partner on the near side, and they are sent there too. Every linked pair so
meets in a leaf, where whole fingerprints are compared: the links are exact.

The upper levels are grown from a bounded sample of fingerprints; each leaf grows
its own further levels over all that reaches it. Many near copies of one text can't be told apart by any
tree, so a leaf that stays crowded is dealt in blocks, and every two blocks meet in a task of their own. Equal fingerprints are folded
first, and a leaf returns the components of its links, not the pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.components import connected_components, unite
from carecost.llm.sampling import bounded_sample
from carecost.session import checkpointed

#: Fingerprints from which the upper levels of the trees are grown, at most.
SAMPLE = 65_536
#: Fingerprints that a leaf compares with each other without splitting further.
LEAF = 2_048
#: Fingerprints in a block of a crowded leaf, about; a task compares two blocks.
BLOCK = 16_384


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text shorter than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), ends[len(words) - n:].tolist())), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 8192):
        ones += np.unpackbits(hashes[i:i + 8192].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """(id, print) per document; print is the fingerprint as a signed 64-bit number."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle_words, seed) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], names=["id", "print"]
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(of, "id long, print long")


def _half(prints: np.ndarray, half: int) -> np.ndarray:
    return ((prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _divide(values: np.ndarray, reach: int) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """A vantage value and boundary, with the members of either side; None if no split thins the values."""
    for vantage in values[np.linspace(0, len(values) - 1, 4).astype(int)]:
        away = np.bitwise_count(values ^ vantage)
        edge = int(np.partition(away, len(away) // 2)[len(away) // 2])
        for boundary in (edge - 1, edge):
            near, far = away <= boundary + reach, away > boundary
            if max(near.sum(), far.sum()) < 0.8 * len(values):
                return int(vantage), boundary, near, far
    return None


def grow(values: np.ndarray, reach: int, most: float) -> tuple | int:
    """A vantage-point tree: (vantage, boundary, near, far), or 0 for a leaf of at most `most` values."""
    if len(values) <= most or (cut := _divide(values, reach)) is None:
        return 0
    vantage, boundary, near, far = cut
    return vantage, boundary, grow(values[near], reach, most), grow(values[far], reach, most)


def route(tree: tuple | int, values: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, positions of the values that reach it)."""
    pending = [(tree, 1, np.arange(len(values)))]
    while pending:
        node, name, at = pending.pop()
        if not len(at):
            continue
        if node == 0:
            yield name, at
            continue
        away = np.bitwise_count(values[at] ^ np.uint32(node[0]))
        pending.append((node[2], 2 * name, at[away <= node[1] + reach]))
        pending.append((node[3], 2 * name + 1, at[away > node[1]]))


def _groups(prints: np.ndarray, half: int, max_bits: int) -> np.ndarray:
    """Per fingerprint of a leaf, the position of the smallest member of its component."""
    roots = np.arange(len(prints))
    reach = max_bits // 2
    pending = [roots.copy()]
    while pending:
        at = pending.pop()
        if len(at) > LEAF and (cut := _divide(_half(prints[at], half), reach)):
            pending += [at[cut[2]], at[cut[3]]]
            continue
        here = prints[at]
        for i in range(0, len(at), 256):
            for j in range(i, len(at), LEAF):
                close = np.bitwise_count(here[i:i + 256, None] ^ here[None, j:j + LEAF]) <= max_bits
                a, b = np.nonzero(close)
                a, b = a + i, b + j
                later = b > a
                roots = unite(roots, at[a[later]], at[b[later]])
    return roots


def deal_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(id, print, leaf, pair): prints (id, print) dealt so that any two within max_bits share a leaf and pair of blocks.

    No leaf and pair has more than two blocks of fingerprints, however many are alike.
    """
    reach = max_bits // 2
    total = prints.count()
    sample = bounded_sample(prints, "print", SAMPLE, total).select("print").toPandas()["print"]
    sample = sample.to_numpy(np.int64).view(np.uint64)
    most = max(16.0, LEAF * len(sample) / max(1, total))
    trees = [grow(_half(sample, half), reach, most) for half in (0, 1)]

    def leaves(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        values = batch.column("print").to_numpy().view(np.uint64)
        for half in (0, 1):
            for leaf, at in route(trees[half], _half(values, half), reach):
                yield 2 * leaf + half, at

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Counter()
        for batch in batches:
            for leaf, at in leaves(batch):
                sizes[leaf] += len(at)
        yield pa.RecordBatch.from_arrays([pa.array(list(sizes), pa.int64()), pa.array(list(sizes.values()), pa.int64())], names=["leaf", "n"])

    rows = prints.select("id", "print")
    sizes = rows.mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
    # The leaves of trees grown from SAMPLE fingerprints, so a few thousand at most.
    blocks = {leaf: -(-n // BLOCK) for leaf, n in sizes.where(F.col("n") > 2 * BLOCK).collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf, at in leaves(batch):
                members, n = batch.take(pa.array(at)), blocks.get(leaf, 1)
                # Fingerprints of near copies share most bits; multiplying spreads them evenly.
                own = (members.column("print").to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(n)
                for other in range(n):
                    pair = np.minimum(own, other) * n + np.maximum(own, other)
                    columns = [*members.columns, pa.array(np.full(len(at), leaf)), pa.array(pair.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "print", "leaf", "pair"])

    return rows.mapInArrow(deal, "id long, print long, leaf long, pair long")


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b): enough links between ids for the components of prints (id, print).

    prints holds each fingerprint once. Any two within max_bits are connected
    by the links returned, and no link joins what such pairs do not connect.
    """

    def compare(table: pa.Table) -> pa.Table:
        half = table.column("leaf")[0].as_py() % 2
        ids = table.column("id").to_numpy()
        roots = _groups(table.column("print").to_numpy().view(np.uint64), half, max_bits)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    return deal_fingerprints(prints, max_bits).groupBy("leaf", "pair").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_bits: int = 3, seed: int = 42,
) -> DataFrame:
    """(id, fingerprint, component_id) per document, component_id being the smallest id reachable by links.

    Null and word-less texts have fingerprint zero and link like any other.
    Rows without an id get a fingerprint and, if a named row has the same one,
    its component; they connect nothing. Rows repeating an id are returned each.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words, seed))
    distinct = checkpointed(prints.where("id IS NOT NULL").groupBy("print").agg(F.min("id").alias("id")))
    parts = connected_components(link_fingerprints(distinct, max_bits))
    named = distinct.join(parts, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "print", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_bits: int = 3, seed: int = 42,
) -> DataFrame:
    """The documents without those whose component has a smaller id; rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits, seed)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
