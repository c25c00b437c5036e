"""Duplicate search against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from carecost.llm import exact_dedup, simhash, vector_dedup
from carecost.llm.components import connected_components


def components(nodes, links) -> dict:
    """Smallest member of each node's component."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_prefix_tree_returns_each_text_once():
    rng = random.Random(1)
    texts = sorted("".join(rng.choice("ab") for _ in range(rng.randint(0, 7))).encode() for _ in range(400))
    tree, seen = exact_dedup.PrefixTree(), []
    for i, text in enumerate(texts):
        new, left = tree.insert(text, i, 1)
        assert new == (text not in texts[:i])
        seen += left
    seen += tree.close()
    assert sorted(t for t, _, _ in seen) == sorted(set(texts))
    assert all(texts.count(t) == n and texts[i] == t and t not in texts[i + 1:] for t, i, n in seen)


def test_exact_copies(odd_docs, odd_rows):
    groups = defaultdict(list)
    for i, text, _ in odd_rows:
        groups[(text or "").encode().lower()].append(i)
    wanted = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        wanted += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    assert sorted(map(str, map(tuple, exact_dedup.find_copies(odd_docs).collect()))) == sorted(map(str, wanted))

    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.select("doc_id", "text", "kept").collect()
    assert len(rows) == len(groups) and {r["kept"] for r in rows} == {"kept"}
    assert {(r["text"] or "").encode().lower(): r["doc_id"] for r in rows} == {
        text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()
    }


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)]
    links += [(rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)] + [(5, 5)]
    rng.shuffle(links)
    wanted = components({n for link in links for n in link}, links)
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    assert found == {n: c for n, c in wanted.items() if n != c}


@pytest.mark.parametrize("leaf", [16, 2_048])
def test_close_fingerprints_meet_in_a_leaf(monkeypatch, leaf):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**64, 1_500, dtype=np.uint64)
    near = prints[:500].copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near), dtype=np.uint64)
    prints = np.unique(np.concatenate((prints, near)))
    pairs = [(i, i + 1 + int(j)) for i in range(len(prints))
             for j in np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= 3)]
    trees = [simhash.grow(simhash._half(prints, h), 1, 64) for h in (0, 1)]
    leaves = [set() for _ in prints]
    for h, tree in enumerate(trees):
        for leaf_name, at in simhash.route(tree, simhash._half(prints, h), 1):
            for i in at:
                leaves[i].add((h, leaf_name))
    assert trees[0] != 0 and len(pairs) >= 500
    assert all(leaves[a] & leaves[b] for a, b in pairs)
    joined = [(i, int(r)) for h in (0, 1) for i, r in enumerate(simhash._groups(prints, h, 3))]
    assert components(range(len(prints)), joined) == components(range(len(prints)), pairs)


def test_crowded_leaves_are_compared_in_blocks(spark, monkeypatch):
    """A thousand near copies of one fingerprint, which no tree can part, and two chains that lead away from them."""
    monkeypatch.setattr(simhash, "BLOCK", 100)
    rng = np.random.default_rng(12)
    base, bit = int(rng.integers(0, 2**63)), lambda *bits: sum(1 << b for b in bits)
    prints = {base ^ bit(a, b) for a in range(64) for b in range(a)}
    prints = set(sorted(prints)[::2]) | {base ^ bit(*range(n)) for n in (5, 8, 11, 20, 23)}
    prints |= {int(p) for p in rng.integers(0, 2**63, 300)}
    ids = dict(enumerate(sorted(prints)))
    signed = np.array(list(ids.values()), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame(list(zip(ids, signed)), "id long, print long").repartition(3)
    sizes = simhash.deal_fingerprints(table).groupBy("leaf", "pair").count().toPandas()["count"]
    assert len(sizes) > 20 and sizes.max() <= 2.6 * 100  # blocks differ a little in size
    links = [(a, b) for a in ids for b in range(a) if (ids[a] ^ ids[b]).bit_count() <= 3]
    found = [tuple(r) for r in simhash.link_fingerprints(table).collect()]
    assert components(ids, found) == components(ids, links)


def test_near_duplicate_documents(odd_docs, odd_rows):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    prints = {i: simhash.fingerprint(text) for i, text, _ in odd_rows if i is not None}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    wanted = components(prints, links)
    named = [r for r in rows if r["doc_id"] is not None]
    assert {r["doc_id"]: r["component_id"] for r in named} == wanted
    assert all(int(r["fingerprint"], 16) == prints[r["doc_id"]] for r in named)
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == set(wanted.values()) | {None}


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PER_CELL", 8)
    monkeypatch.setattr(vector_dedup, "BLOCK", 5)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(150, 12))
    x = np.concatenate((x, x[:40] + rng.normal(size=(40, 12)) * 0.15, np.repeat(x[:1], 20, 0), x[3:5] * 7))
    vectors = [v.tolist() for v in x] + [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, v string")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    wanted = components(range(len(vectors)), zip(*map(np.ndarray.tolist, np.nonzero(close))))
    rows = vector_dedup.near_duplicate_vectors(table).collect()
    assert len(rows) == len(vectors)
    links = {r["vec_id"]: r["n_links"] for r in rows}
    assert all(links[i] == 0 for i in range(len(x), len(vectors)))
    assert all(links[i] <= close[i].sum() for i in range(len(x)))
    assert sum(links.values()) >= 0.97 * close.sum()
    assert np.mean([r["component_id"] == wanted[r["vec_id"]] for r in rows]) > 0.95
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)


def test_many_askers_of_a_cell_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 50)
    compare = vector_dedup._compare

    def limited(*args):
        inner = compare(*args)

        def checked(table):
            asks = sum(table.column("asks").to_pylist())
            assert max(asks, table.num_rows - asks) <= 100
            return inner(table)

        return checked

    monkeypatch.setattr(vector_dedup, "_compare", limited)
    monkeypatch.setattr(vector_dedup, "PER_CELL", 20)
    rng = np.random.default_rng(8)
    # Most vectors are near copies of one, spread over cells that each hold few of them.
    x = np.concatenate((rng.normal(size=(200, 8)), 1 + rng.normal(size=(400, 8)) * 0.05))
    table = spark.createDataFrame([(4 * i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert len(rows) == 600 and min(rows[4 * i]["n_links"] for i in range(200, 600)) >= 390


def test_links_count_for_both_ends(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PER_CELL", 4)
    monkeypatch.setattr(vector_dedup.MultiIndex.__init__, "__defaults__", (0.6,))  # many pairs are found from one end only
    x = np.random.default_rng(9).normal(size=(300, 6))
    x = np.concatenate((x, x + np.random.default_rng(10).normal(size=x.shape) * 0.25))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = vector_dedup.near_duplicate_vectors(table).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9).sum(1) - 1
    assert all(r["n_links"] <= close[r["vec_id"]] for r in rows)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["component_id"]] += 1
    assert all((r["n_links"] > 0) == (sizes[r["component_id"]] > 1) for r in rows)


def test_different_vectors_under_one_id(spark):
    """Id 5 names two vectors, each with a partner of its own; id 9 repeats a row."""
    vectors = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (7, [1.0, 0.01]), (8, [0.01, 1.0]), (9, [-1.0, 0.0]), (9, [-1.0, 0.0])]
    rows = vector_dedup.near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()
    assert sorted((r["vec_id"], r["component_id"]) for r in rows) == [(5, 5), (5, 5), (7, 5), (8, 5), (9, 9), (9, 9)]
    assert all(r["n_links"] > 0 for r in rows)


def test_each_pair_of_vectors_meets_once(spark, monkeypatch):
    """Each pair meets in one cell only, so no link is counted twice however many cells and blocks there are."""
    monkeypatch.setattr(vector_dedup, "PER_CELL", 30)
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    monkeypatch.setattr(vector_dedup.MultiIndex.__init__, "__defaults__", (1.0,))
    x = np.random.default_rng(13).normal(size=(500, 5)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9).sum(1) - 1
    links = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert all(links[i] <= n for i, n in enumerate(close)) and sum(links.values()) >= 0.99 * close.sum()


def test_empty_tables(no_docs, spark):
    assert exact_dedup.find_copies(no_docs).isEmpty() and exact_dedup.drop_copies(no_docs).isEmpty()
    assert simhash.near_duplicates(no_docs).isEmpty() and simhash.drop_near_duplicates(no_docs).isEmpty()
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.near_duplicate_vectors(none).isEmpty()
