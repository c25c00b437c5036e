"""Mixing, packing and the whole pipeline."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from carecost.llm import mixing, packing, queries


def test_targets_share_the_total_and_stop_at_the_cap(spark):
    sizes = {"a": 10, "b": 2_000, "c": 30, "Z": 500, "é": 60, None: 400}
    table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights, capped = {s: i % 3 + 1 for i, s in enumerate(order)}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(weights[s] for s in order if s not in capped)
        wanted = {s: 3.0 * sizes[s] if s in capped else rest * weights[s] / free for s in order}
        if not (more := {s for s in order if wanted[s] > 3 * sizes[s]}):
            break
        capped |= more
    found = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert capped and found == pytest.approx(wanted)


def test_mixture_meets_targets(spark, odd_docs, odd_rows):
    rows = mixing.mixture(odd_docs).collect()
    words = Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _ in odd_rows)
    assert Counter((r["doc_id"], r["size"]) for r in rows) == words
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source_size"]].append(r)
    for size, group in by_source.items():
        assert size == sum(r["size"] for r in group)
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= 2 * max(r["size"] for r in group)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixture(odd_docs.repartition(3)).collect()))
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns and not mixed.isEmpty()


def test_best_fit_packs_tightly():
    lengths = np.random.default_rng(1).integers(1, 60, 3_000)
    bins, n = packing.best_fit(lengths, 100)
    assert np.bincount(bins, weights=lengths).max() <= 100 and n <= 1.01 * np.ceil(lengths.sum() / 100)


def test_packing_against_the_tokenizer(odd_docs, odd_rows, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "ITEMS", 20)  # several rounds
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    wanted = Counter()
    for i, text, _ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = ids[start:start + 512]
            wanted[i, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packing.pack_documents(odd_docs, queries.tokenizer_path(), sequence=512).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(places[-1]) <= 512
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 512 + 1


def test_empty_tables(no_docs):
    assert mixing.mixture(no_docs).isEmpty() and mixing.mix(no_docs).isEmpty()
    packed = packing.pack_documents(no_docs, queries.tokenizer_path())
    assert packed.isEmpty() and packed.columns[-2:] == ["sequence_id", "offset"]


def test_pipeline_stages(spark, odd_docs, small_dir):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        docs = kept
    packed = corpus_pipeline.run(spark, small_dir)
    total = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
    assert 0 < packed.select("doc_id").distinct().count() < total
