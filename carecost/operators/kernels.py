"""Executor-side batch kernels.

These functions run inside Spark tasks on Arrow record batches. The module
imports only NumPy and PyArrow and is registered for pickling by value, so
executors run it without the package being installed on them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle


def hinge_cross_products(
    batches: Iterator[pa.RecordBatch],
    pos: np.ndarray,
    knot: np.ndarray,
    sign: np.ndarray,
    shift: np.ndarray,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Cross-products of [hinge columns − shift…, label, 1] summed over one partition.

    The last column gives the sums and the number of rows. Emits one row per
    column (i, row of the k × k matrix) once the partition is consumed; nothing
    when the partition is empty.
    """
    k = len(pos) + 2
    acc = np.zeros((k, k))
    seen = False
    for batch in batches:
        if batch.num_rows == 0:
            continue
        seen = True
        feats = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
        block = np.empty((batch.num_rows, k))
        block[:, :-2] = np.maximum(0.0, (feats[:, pos] - knot) * sign) - shift
        block[:, -2] = y
        block[:, -1] = 1.0
        acc += block.T @ block
    if seen:
        yield pa.RecordBatch.from_pydict(
            {"i": pa.array(np.arange(k, dtype=np.int32)), "row": pa.array(list(acc), type=pa.list_(pa.float64()))}
        )


def logistic_newton_terms(
    batches: Iterator[pa.RecordBatch], beta: np.ndarray, input_col: str, width: int
) -> Iterator[pa.RecordBatch]:
    """Per-partition Hessian, gradient and log-loss of logistic regression at beta.

    beta[0] is the intercept; rows are [1, x]. Emits one row per parameter
    (i, [H[i, :], g[i]]) plus a final row (width + 1, [loss]).
    """
    d = width + 1
    hess = np.zeros((d, d))
    grad = np.zeros(d)
    loss = 0.0
    seen = False
    for batch in batches:
        if batch.num_rows == 0:
            continue
        seen = True
        x = batch.column(input_col).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
        a = np.empty((batch.num_rows, d))
        a[:, 0] = 1.0
        a[:, 1:] = x
        z = a @ beta
        p = 1.0 / (1.0 + np.exp(-z))
        w = p * (1.0 - p)
        hess += (a * w[:, None]).T @ a
        grad += a.T @ (p - y)
        loss += float(np.sum(np.logaddexp(0.0, z) - y * z))
    if seen:
        rows = [list(hess[i]) + [grad[i]] for i in range(d)] + [[loss]]
        yield pa.RecordBatch.from_pydict(
            {"i": pa.array(np.arange(d + 1, dtype=np.int32)), "row": pa.array(rows, type=pa.list_(pa.float64()))}
        )


def running_sums(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Adds _loc_<name>, the running sum of _inc_<name> within each run of rows of one _group, and _pid, the partition."""
    part = TaskContext.get().partitionId()
    group, carried = None, dict.fromkeys(names, 0)
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column("_group").to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        lengths = np.diff(np.append(starts, len(groups)))
        columns = []
        for name in names:
            total = np.cumsum(batch.column(f"_inc_{name}").to_numpy())
            before = np.where(starts > 0, total[starts - 1], 0)
            if groups[0] == group:
                before[0] = -carried[name]
            columns.append(total - np.repeat(before, lengths))
            carried[name] = int(columns[-1][-1])
        group = groups[-1]
        columns.append(np.full(len(groups), part, np.int32))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *map(pa.array, columns)], names=[*batch.schema.names, *[f"_loc_{n}" for n in names], "_pid"]
        )


def _columns(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The feature arrays of a batch as one row per feature, nulls as NaN."""
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width).T


def pivot_counts(batches: Iterator[pa.RecordBatch], pivots: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Per feature, how many values lie below its first pivot, on it, between it and the next, and so on."""
    counts = [np.zeros(2 * len(p) + 1, np.int64) for p in pivots]
    for batch in batches:
        for values, marks, seen in zip(_columns(batch, len(pivots)), pivots, counts):
            values = values[~np.isnan(values)]
            places = np.searchsorted(marks, values, "left") + np.searchsorted(marks, values, "right")
            seen += np.bincount(places, minlength=len(seen))
    rows = [(i, place, int(n)) for i, seen in enumerate(counts) for place, n in enumerate(seen) if n]
    feature, place, n = zip(*rows) if rows else ((), (), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(feature, pa.int32()), pa.array(place, pa.int32()), pa.array(n, pa.int64())], names=["feature", "place", "n"]
    )


def values_between(
    batches: Iterator[pa.RecordBatch], width: int, wanted: list[tuple[int, float, float]]
) -> Iterator[pa.RecordBatch]:
    """The values of features that lie strictly between two bounds, with the number of their (feature, low, high)."""
    for batch in batches:
        columns = _columns(batch, width)
        for i, (feature, low, high) in enumerate(wanted):
            found = columns[feature][(columns[feature] > low) & (columns[feature] < high)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), i, np.int32)), pa.array(found)], names=["bracket", "_v"])


def _matrix(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All features of a partition, one row per feature, and the labels."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return np.empty((0, 0)), np.empty(0)
    columns = [b.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(b.num_rows, -1).T for b in held]
    return np.hstack(columns), np.concatenate([b.column(1).to_numpy(zero_copy_only=False) for b in held])


def common_values(batches: Iterator[pa.RecordBatch], most: int = 256) -> Iterator[pa.RecordBatch]:
    """Per feature its distinct values and their numbers of rows; of more than `most`, evenly spread ones stand for all."""
    for feature, column in enumerate(_matrix(batches)[0]):
        values, counts = np.unique(column, return_counts=True)
        if len(values) > most:
            ends = np.cumsum(counts)
            at = np.unique(np.searchsorted(ends, ends[-1] * np.arange(1, most + 1) / most))
            values, counts = values[at], np.diff(ends[at], prepend=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([feature], pa.int32()), pa.array([values], pa.list_(pa.float64())), pa.array([counts], pa.list_(pa.int64()))],
            names=["feature", "value", "n"],
        )


#: Rows that are summed up together, so that what is known of them stays in a core's cache.
BLOCK_ROWS = 65_536
#: Features share a 16-bit word as long as all their ranges fit into so many bits.
WORD_BITS = 10


def word_layout(cuts: list[np.ndarray]) -> list[tuple[int, int, int]]:
    """Per feature the word that its range is in, the first bit there, and the number of bits."""
    used, layout = [], {}
    for feature in sorted(range(len(cuts)), key=lambda f: -len(cuts[f])):
        bits = len(cuts[feature]).bit_length()
        word = next((w for w, taken in enumerate(used) if taken + bits <= WORD_BITS), len(used))
        if word == len(used):
            used.append(0)
        layout[feature] = word, used[word], bits
        used[word] += bits
    return [layout[feature] for feature in range(len(cuts))]


def _words(columns: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The range that each value falls into, how many cuts lie below it, packed as word_layout says."""
    layout = word_layout(cuts)
    words = np.zeros((max(word for word, _, _ in layout) + 1, columns.shape[1]), np.uint16)
    for column, marks, (word, shift, _) in zip(columns, cuts, layout):
        words[word] |= np.searchsorted(marks, column).astype(np.uint16) << np.uint16(shift)
    return words


def packed_rows(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A partition's rows as a few words each, and one byte for the label's side, 1 or -1."""
    columns, labels = _matrix(batches)
    if len(labels):
        part, side = TaskContext.get().partitionId(), np.where(labels > 0, 1, -1).astype(np.int8)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "ranges": [_words(columns, cuts).tobytes()], "side": [side.tobytes()]}
        )


def unpacked_rows(row) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(partition, words with one row per word, sides, scores of 0)."""
    part, ranges, side = row
    sides = np.frombuffer(side, np.int8)
    return part, np.frombuffer(ranges, np.uint16).reshape(-1, len(sides)), sides, np.zeros(len(sides))


def _nodes(words: np.ndarray, splits: list, layout: list) -> np.ndarray:
    """The node that each row reaches below the given levels of splits; rows of a node without a split keep left."""
    nodes = np.zeros(words.shape[1], np.min_scalar_type(2 ** len(splits)))
    for level in splits:
        right = np.zeros(len(nodes), bool)
        for node, split in enumerate(level):
            if split:
                word, shift, bits = layout[split[0]]
                beyond = (words[word] & np.uint16((2**bits - 1) << shift)) > np.uint16(split[1] << shift)
                right |= beyond if len(level) == 1 else (nodes == node) & beyond
        nodes = nodes + nodes + right
    return nodes


def _tree_scores(words: np.ndarray, trees: list, layout: list) -> np.ndarray:
    scores = np.zeros(words.shape[1])
    for splits, values in trees:
        scores += values[_nodes(words, splits, layout)]
    return scores


def with_trees(part: tuple, trees: list, layout: list) -> tuple:
    """The rows of a partition with the trees added to their scores."""
    number, words, sides, scores = part
    blocks = [_tree_scores(words[:, i:i + BLOCK_ROWS], trees, layout) for i in range(0, len(sides), BLOCK_ROWS)]
    return number, words, sides, scores + np.concatenate(blocks)


def gradient_sums(
    part: tuple, trees: list, splits: list, right: np.ndarray, layout: list, width: int, seed: list[int], rate: float
) -> np.ndarray:
    """Rows and summed loss gradients per feature, node and range, over a sample of a partition's rows.

    Without splits all rows are one node. Else only one side of every node of the last level counts: the
    right one where `right` says so. Rows are summed per word, so once for all features in it, whose own sums
    follow from these.
    """
    number, words, sides, scores = part
    random = np.random.default_rng([*seed, number])
    used = [max(shift + bits for w, shift, bits in layout if w == word) for word in range(len(words))]
    joint = [np.zeros((2, len(right) << bits)) for bits in used]
    for begin in range(0, len(sides), BLOCK_ROWS):
        block = words[:, begin:begin + BLOCK_ROWS]
        counts = random.random(block.shape[1]) < rate
        nodes = np.zeros(block.shape[1], np.uint8)
        if splits:
            nodes = _nodes(block, splits, layout)
            counts &= (nodes & 1) == right[nodes >> 1]
            nodes >>= 1
        at = np.flatnonzero(counts)
        block, nodes, side = block.take(at, axis=1), nodes[at].astype(np.intp), sides[begin:begin + BLOCK_ROWS][at]
        score = scores[begin:begin + BLOCK_ROWS][at] + _tree_scores(block, trees, layout)
        pull = 4.0 * side / (1.0 + np.exp(2.0 * side * score))
        for word, bits, sums in zip(block, used, joint):
            places = (nodes << bits) + word
            sums[0] += np.bincount(places, minlength=sums.shape[1])
            sums[1] += np.bincount(places, pull, sums.shape[1])
    found = np.zeros((2, len(layout), len(right), width))
    for feature, (word, shift, bits) in enumerate(layout):
        by_range = joint[word].reshape(2, len(right), -1, 2**bits, 2**shift)
        found[:, feature, :, :2**bits] = by_range.sum(axis=(2, 4))
    return found


def boosted_probability(features: pa.Array, cuts: list[np.ndarray], trees: list) -> pa.Array:
    """Probability of label 1 for arrays of features."""
    columns = features.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(features), -1).T
    return pa.array(1.0 / (1.0 + np.exp(-2.0 * _tree_scores(_words(columns, cuts), trees, word_layout(cuts)))))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
