"""Importance resampling, token archives and ranked search against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from carecost.llm import importance, lexical_search, queries, token_archive, token_ids


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def questions(spark, odd_rows):
    """Query texts taken from the documents; one repeats words, one has unknown words, some have none."""
    texts = [odd_rows[i][1] for i in (3, 9, 20, 41)]
    texts += [texts[0] + " " + texts[0], "Zzz, " + texts[1], "ÄRGER one", "unheard-of", None, "", "?!"]
    return [(i, t) for i, t in enumerate(texts)] + [(0, texts[0])]


def questions_table(spark, questions):
    return spark.createDataFrame(questions, "item_id long, text string")


def test_resampling_equals_a_plain_version(spark, odd_docs, odd_rows, questions):
    def features(text):
        found = plain_words(text)
        both = found + [f"{a} {b}" for a, b in zip(found, found[1:])]
        return len(found), [zlib.crc32(f.encode()) % 100 for f in both]

    corpus = Counter(b for _, t, _ in odd_rows for b in features(t)[1])
    target = Counter(b for _, t in questions for b in features(t)[1])
    size, wanted = corpus.total() + 100, target.total() + 100
    gain = [math.floor(1000 * math.log((target[b] + 1) * size / ((corpus[b] + 1) * wanted))) for b in range(100)]
    rows, enough = [], []
    for i, text, _ in odd_rows:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, len(found), weight, score))
        if n >= 20:
            enough.append((-score, i))
    places = sorted(enough)[:len(enough) * 25 // 100]
    found = importance.rank_documents(odd_docs, questions_table(spark, questions), buckets=100).collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter(rows)
    assert sorted((r["rank"], -r["score"], r["doc_id"]) for r in found if r["rank"]) == [
        (k, *place) for k, place in enumerate(places, 1)
    ]
    drawn = importance.resample(odd_docs, questions_table(spark, questions), buckets=100)
    assert drawn.columns == odd_docs.columns and {r["doc_id"] for r in drawn.collect()} == {i for _, i in places}


def test_codes_give_any_part():
    rng = np.random.default_rng(5)
    for top in (1, 200, 70_000, 2**32 - 1):
        ids = rng.integers(0, top, 3_000, dtype=np.uint32)
        levels = token_archive.encode(ids)
        for start, end in [(0, 3_000), (0, 0), (3_000, 3_000), (511, 514), *rng.integers(0, 3_000, (50, 2)).tolist()]:
            end = max(start, end)
            assert (token_archive.decode(levels, start, end) == ids[start:end]).all()
    assert len(token_archive.decode(token_archive.encode(ids[:0]), 0, 0)) == 0


def test_archive_round_trip(spark, odd_docs, odd_rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    encoded = sorted(
        (-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in odd_rows
    )
    path = str(tmp_path / "archive")
    token_archive.write_archive(odd_docs, queries.tokenizer_path(), path, segment=1_000)
    rows = sorted(token_archive.read_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows[:-1]]).tolist()
    assert [-1 if r["doc_id"] is None else r["doc_id"] for r in rows] == [i for i, _ in encoded]
    assert sorted((r["doc_id"] or -1, np.frombuffer(r["tokens"], "<u4").tolist()) for r in rows) == encoded
    assert all(r["ids_crc32"] == zlib.crc32(r["tokens"]) for r in rows)
    stream = np.frombuffer(b"".join(r["tokens"] for r in rows), "<u4")
    places = [0, 1, 999, 1_000, len(stream) - 1, len(stream), -1, None, 1, *range(2_000, 2_050)]
    found = token_archive.read_tokens(spark, path, spark.createDataFrame([(p,) for p in places], "position long"))
    wanted = {p for p in places if p is not None and 0 <= p < len(stream)}
    assert sorted(map(tuple, found.collect())) == sorted((p, int(stream[p])) for p in wanted)


def test_words_outside_the_plain_rules():
    """Odd words made up for the test get the ids that the tokenizer gives the whole text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    texts = [
        "<|endoftext|>x a<|startoftext|>", "İstanbul ΣΑΣ ς", "é a b\x1cc", "don't WE'LL 12½3 ²x", "﻿ hi\x85there",
        "ﬁ Ǆ ß ẞ", "日本語 テスト", "a ́", "' s 's'S", "×÷ªµº Ünï-çødé", "👩‍👩‍👧 ok", None,
    ]
    for text, found in zip(texts, token_ids.token_bytes(texts, queries.tokenizer_path(), 7)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found, "<u4").tolist() == [*ids, 7], text


def plain_search(odd_rows, questions, limit):
    docs = [(i, Counter(plain_words(t))) for i, t, _ in odd_rows]
    n = sum(1 for _, d in docs if d)
    total = sum(d.total() for _, d in docs)
    held = Counter(w for _, d in docs for w in d)
    out = []
    for item, text in questions:
        scores = []
        for i, found in docs:
            m = 25 + 75 * found.total() * n // total
            score = sum(
                c * math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * found[w] // (1000 * found[w] + 8 * m))
                for w, c in Counter(plain_words(text)).items()
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, cells", [(lexical_search.BLOCK, lexical_search.CELLS), (100, 1)])
def test_search_equals_scoring_every_document(spark, odd_docs, odd_rows, questions, monkeypatch, block, cells):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    found = lexical_search.best_documents(odd_docs, questions_table(spark, questions), limit=5)
    assert sorted(map(tuple, found.collect())) == plain_search(odd_rows, questions, 5)


def test_empty_tables(spark, no_docs, tmp_path):
    none = questions_table(spark, [])
    some = questions_table(spark, [(1, "one text")])
    assert importance.rank_documents(no_docs, none).isEmpty() and importance.resample(no_docs, some).isEmpty()
    assert lexical_search.best_documents(no_docs, some).isEmpty() and lexical_search.best_documents(no_docs, none).isEmpty()
    token_archive.write_archive(no_docs, queries.tokenizer_path(), str(tmp_path / "none"))
    assert token_archive.read_documents(spark, str(tmp_path / "none")).isEmpty()
