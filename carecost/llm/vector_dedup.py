"""Near-duplicate embeddings with an inverted multi-index.

Vectors are scaled to length one and cut into halves. Each half has its own
codebook; the pairs of a cell of one and a cell of the other form a grid, and every
vector is stored in the cell nearest to it. To find its partners, a vector visits
cells in order of how far it would have to move to get into them, until the share
of partners wanted has been met, and the vectors stored there are verified by
their cosine in double precision.

How far to go is measured on vectors made to lie exactly at the lowest cosine
that links, in random directions from sampled ones: no real partner is harder to
find on average. Of two cells, only the vectors of one visit the other, so each pair
meets once. Equal vectors are folded first and counted; crowded cells are dealt
in blocks, and a block returns counts and components, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.components import connected_components, unite
from carecost.llm.sampling import bounded_sample
from carecost.session import checkpointed

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 16_384
#: Share of the partners at the lowest cosine that must be found.
RECALL = 0.99
#: Vectors wanted per cell, and per block of a cell's residents or visitors at most, about.
PER_CELL, BLOCK = 4_096, 16_384
#: Products that a task holds at once.
PRODUCTS = 1 << 22


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1), 0)


def codebook(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k centres of the rows of x by Lloyd's rounds; fewer when x has fewer distinct rows."""
    distinct = np.unique(x, axis=0)
    centres = distinct[np.random.default_rng(3).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


class MultiIndex:
    """Two codebooks, and how far a vector looks beyond its own cell."""

    def __init__(self, sample: np.ndarray, total: int, cosine: float, recall: float = RECALL):
        k = max(1, round(np.sqrt(total / PER_CELL)))
        self.cut = sample.shape[1] // 2
        self.books = [codebook(half, k) for half in self.halves(sample)]
        self.reach = 0.0
        random = np.random.default_rng(5)
        near = sample[random.permutation(len(sample))[:4_096]]
        aside = random.normal(size=near.shape)
        aside -= (aside * near).sum(1)[:, None] * near
        length = np.linalg.norm(aside, axis=1)
        near, aside = near[length > 1e-9], aside[length > 1e-9] / length[length > 1e-9, None]
        if len(near):
            partners = cosine * near + np.sqrt(1 - cosine**2) * aside
            (a, b), (i, j) = self.moves(near), np.divmod(self.home(partners), len(self.books[1]))
            rows = np.arange(len(near))
            self.reach = float(np.quantile(a[rows, i] + b[rows, j], recall))

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.cut], x[:, self.cut:]

    def home(self, x: np.ndarray) -> np.ndarray:
        """The cell that each vector is stored in."""
        i, j = (_distances(h, c).argmin(1) for h, c in zip(self.halves(x), self.books))
        return i * len(self.books[1]) + j

    def moves(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per half, the squared distance from each vector to the boundary with every codeword's cell."""
        result = []
        for half, centres in zip(self.halves(x), self.books):
            d = _distances(half, centres)
            best = d.argmin(1)
            apart = np.sqrt(_distances(centres, centres))[best]
            gap = d - d[np.arange(len(d)), best][:, None]
            result.append(np.where(apart > 0, gap / np.maximum(2 * apart, 1e-12), 0) ** 2)
        return tuple(result)

    def visit(self, x: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(positions, cells): walks both sorted codeword sequences and yields the other cells within reach.

        Of two cells, the vectors of one visit the other: the lower if their numbers' sum is even, else the higher.
        """
        first, second = self.moves(x)
        order_a, order_b = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
        first, second = np.take_along_axis(first, order_a, 1), np.take_along_axis(second, order_b, 1)
        for i in range(first.shape[1]):
            for j in range(second.shape[1]):
                rows = np.flatnonzero(first[:, i] + second[:, j] <= self.reach + 1e-12)
                if not len(rows):
                    break
                own, cells = home[rows], order_a[rows, i] * len(self.books[1]) + order_b[rows, j]
                goes = (own != cells) & ((own < cells) == ((own + cells) % 2 == 0))
                yield rows[goes], cells[goes]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of unit vectors; shorter vectors are filled with zeros."""
    offsets, flat = column.offsets.to_numpy(), column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(offsets)
    x = np.zeros((len(column), width))
    x[np.arange(width) < lengths[:, None]] = flat
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(cosine: float, width: int):
    """Links between the residents and the visitors of one block, and among the residents in the first block of visitors.

    Products in single precision settle all pairs but those within rounding error of the lowest cosine.
    """
    error = (width + 4) * 2.0**-23

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        x = _matrix(table.column("v").combine_chunks(), width)
        short = x.astype(np.float32)
        names, node = np.unique(ids, return_inverse=True)
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(names))
        stored = np.flatnonzero(~asks)
        at = np.arange(len(ids)) if table.column("visitors")[0].as_py() == 0 else np.flatnonzero(asks)
        for part in np.array_split(at, len(at) * len(stored) // PRODUCTS + 1):
            products = short[part] @ short[stored].T
            i, j = np.nonzero(products >= cosine - error)
            a, b, near = part[i], stored[j], products[i, j] < cosine + error
            linked = (ids[a] != ids[b]) & (asks[a] | (a < b))
            linked[near] &= np.einsum("ij,ij->i", x[a[near]], x[b[near]]) >= cosine
            a, b = a[linked], b[linked]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
            roots = unite(roots, node[a], node[b])
        keep = links > 0
        return pa.table({"id": ids[keep], "links": links[keep], "root": names[roots[node[keep]]]})

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """(id, n_links, component_id, kept) per vector: other vectors linked directly, smallest id reachable.

    Vectors that are null, zero or hold null or non-finite numbers link with
    nothing. A shorter vector counts as filled up with zeros. Repeated rows are
    linked copies. Different vectors under one id are not linked with each other, but
    share a component with all that either links with.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    usable = F.forall("v", lambda e: e.isNotNull() & (F.abs(e) < float("inf"))) & F.exists("v", lambda e: e != 0)
    usable = F.coalesce(usable & F.col("id").isNotNull(), F.lit(False))
    distinct = checkpointed(rows.where(usable).groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    total, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    lone = (F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not total:
        return rows.select(F.col("id").alias(id_col), *lone)
    sample = bounded_sample(distinct, "id", SAMPLE, total).select("v").toArrow()
    index = MultiIndex(_matrix(sample.column("v").combine_chunks(), width), total, cosine)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), width)
            home = index.home(x)
            for asks, cells in ((False, [home]), (True, [c for _, c in index.visit(x, home)])):
                seen, n = np.unique(np.concatenate([home[:0], *cells]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"cell": seen, "asks": np.full(len(seen), asks), "n": n})

    sizes = distinct.select("v").mapInArrow(count, "cell long, asks boolean, n long").groupBy("cell", "asks").agg(F.sum("n").alias("n"))
    # Two numbers per cell of PER_CELL vectors.
    blocks = {(r["cell"], r["asks"]): -(-r["n"] // BLOCK) for r in sizes.collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each vector to its own cell and to those it visits, to every pair of blocks that it is part of there.

        A block of residents meets each block of visitors, then each other block of residents, the later one as visitors.
        """
        for batch in batches:
            x, ids = _matrix(batch.column("v"), width), batch.column("id").to_numpy()
            home = index.home(x)
            mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)
            for rows, cells, asks in [(np.arange(len(x)), home, False), *((*v, True) for v in index.visit(x, home))]:
                residents = np.array([blocks.get((c, False), 0) for c in cells.tolist()], np.int64)
                visitors = np.array([blocks.get((c, True), 1) for c in cells.tolist()], np.int64)
                n = residents if asks else visitors + residents - 1
                at = np.repeat(np.arange(len(rows)), n)
                if not len(at):
                    continue
                other = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
                own = (mixed[rows] % (visitors if asks else residents))[at]
                if asks:
                    pair, visits = (other, own), np.full(len(at), True)
                else:
                    among = other - visitors[at]  # the other block of residents, if not negative
                    among += among >= own
                    visits = (among >= 0) & (among < own)
                    pair = np.where(visits, among, own), np.where(among < 0, other, visitors[at] + np.maximum(among, own))
                yield pa.RecordBatch.from_pydict({
                    "id": ids[rows[at]], "copies": batch.column("copies").take(pa.array(rows[at])),
                    "v": batch.column("v").take(pa.array(rows[at])), "asks": visits,
                    "cell": cells[at], "residents": pair[0], "visitors": pair[1],
                })

    kind = distinct.schema["v"].dataType.simpleString()
    dealt = distinct.select("id", "copies", "v").mapInArrow(
        deal, f"id long, copies long, v {kind}, asks boolean, cell long, residents long, visitors long"
    )
    found = checkpointed(
        dealt.groupBy("cell", "residents", "visitors").applyInArrow(_compare(cosine, width), "id long, links long, root long")
    )
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(counts, "id", "left").join(parts, F.col("id") == F.col("node"), "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    linked = rows.where(usable).join(known, "v").select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
    return linked.unionByName(rows.where(~usable).select(F.col("id").alias(id_col), *lone))
