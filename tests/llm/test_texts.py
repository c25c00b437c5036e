"""Toxicity, licences, page text, archives and document scores."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from carecost.llm import licenses, page_text, pseudo_likelihood, toxicity, warc
from carecost.session import new_work_path

# Insults made up for the tests, with endings that vary.
STEMS = ["grobnik", "flumpar", "zwackel", "drozzen"]


def _documents(n: int, seed: int) -> list[tuple[int, str, int]]:
    """(doc_id, text, toxic); a quarter hold made-up insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("aeiouklmn") for _ in range(rng.randint(2, 6))) for _ in range(rng.randint(5, 80))]
        if toxic := i % 4 == 0:
            for _ in range(rng.randint(2, 6)):
                words.insert(rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(["", "s", "er", "ing", "ost"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_on_held_out_documents(spark, odd_docs):
    train, test = _documents(600, 1), _documents(400, 2)
    docs = spark.createDataFrame([r[:2] for r in train], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in train] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    held_out = spark.createDataFrame([r[:2] for r in test], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.grade_documents(held_out, model).collect()}
    assert np.mean([found[i]["toxic"] == bool(toxic) for i, _, toxic in test]) > 0.98
    mild, severe = (model.severity(" ".join(STEMS[:k] * k)) for k in (1, 4))
    assert severe > mild
    assert toxicity.grade_documents(odd_docs, model).where("toxic OR severity IS NULL").isEmpty()
    assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns
    harmless = toxicity.fit_severity(docs, labels.where("toxic = 0"))
    assert harmless.severity("grobnik") < 0.01


def test_licences_are_found_by_bands_and_verified(spark, odd_docs):
    assert 1 - (1 - 0.6**2) ** licenses.bands_needed(0.6) >= 1 - licenses.MISSED
    filler = "some words about nothing in particular"
    grant = licenses.NOTICES["MIT-grant"]
    words = grant.split()
    rows = [
        (1, f"{filler} {grant} {filler}", ["MIT-grant"]),
        (2, f"{filler} {' '.join(words[:12] + ['altered'] + words[13:])}", ["MIT-grant"]),
        (3, f"{filler} {' '.join(words[:14])} {filler}", []),
        (4, "RELEASED under\nthe MIT license! And released under the MIT licence.", ["MIT"]),
        (5, f"{licenses.NOTICES['MIT']} {filler} {licenses.NOTICES['MIT']}", ["MIT", "MIT"]),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    hits = licenses.find_licenses(docs, licenses.notices(spark)).collect()
    texts = {r[0]: r[1] for r in rows}
    assert all(h["passage"] == texts[h["doc_id"]][h["start"]:h["end"]] for h in hits)
    assert {i: sorted(h["license"] for h in hits if h["doc_id"] == i) for i, _, _ in rows} == {r[0]: r[2] for r in rows}
    assert licenses.find_licenses(odd_docs, licenses.notices(spark)).isEmpty()
    assert licenses.find_licenses(docs, licenses.notices(spark).limit(0)).isEmpty()


def test_short_notices_are_found_in_long_documents():
    filler = "some words about nothing in particular"
    search = licenses.Templates([*licenses.NOTICES.items(), ("word", "Copyleft"), ("none", "")])
    names = lambda text: [hit[0] for hit in search.find(text)]
    assert names(f"{filler}. All rights reserved.") == ["All-rights-reserved"]
    assert names("All rights reserved") == ["All-rights-reserved"]
    assert names(f"{filler} copyleft copyleft {filler}") == ["word", "word"]
    assert names(f"all {filler} rights reserved") == names("rights reserved") == names("") == []
    start, end = search.find(f"{filler}. All rights reserved.")[0][1:3]
    assert (start, end) == (len(filler) + 2, len(filler) + 21)


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><script>var a = "</p><article>"; </script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a><li><a href='/x>y'>News</a></ul></nav>
<div class="ad banner">Buy many good things now and today</div>
{open}<h1>A   title</h1><p>First <b>bo</b>ld &amp; plain&nbsp;text<br>goes on<p>Second paragraph of the text, with words.
<div id="cookie-notice">We use cookies</div><form>Your name <input></form><script>1 < 2</script><p>3 &lt; 4</p>
<section class="comments"><p>I liked this article a lot, thank you very much for it</p></section>{close}
<aside>See also these other pages</aside><footer>&copy; all of us</footer></body></html>"""
TEXT = "A title\nFirst bold & plain text goes on\nSecond paragraph of the text, with words.\n3 < 4"


def test_main_text_of_pages(spark):
    marked = PAGE.format(open="<article>", close="</article>")
    rows = [(1, marked, TEXT), (2, PAGE.format(open="<div>", close="</div>"), TEXT), (3, None, ""), (4, "", ""),
            (5, "<nav><a>Menu</a></nav>", ""), (6, "<p>Only <i>this", "Only this"), (7, "<p " + "a" * 50_000, "")]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h, _ in rows], "page_id long, url string, html string, text string")
    found = page_text.extract_text(pages, page_text.fit_weights(pages)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: t for i, _, t in rows}
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_best_run_equals_brute_force():
    rng = random.Random(9)
    for _ in range(200):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(0, 12))]
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)), default=0)
        start, end = page_text.best_run(scores)
        assert sum(scores[start:end]) == max(best, 0)


def test_archives_round_trip(spark):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nÄ"
    pages = [(5, "http://a/ b\r\nX: y", tricky), (3, "http://b", tricky), (9, None, None), (8, "http://c", ""),
             (4, "http://d", "once"), (4, "http://d", "once"), (None, "http://e", "nameless")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    path = new_work_path(spark, "archives")
    warc.write_archives(table, path, min_revisit_bytes=1)
    rows = {r["metadata"]["page"]: r for r in warc.read_captures(spark, path).collect()}
    assert len(rows) == 6 and all(r["request"]["uri"] == r["response"]["uri"] for r in rows.values())
    assert bytes(rows["3"]["response"]["payload"]).decode() == tricky
    assert rows["5"]["response"]["type"] == "revisit" and rows["5"]["response"]["payload"] is None
    assert rows["5"]["response"]["refers_to"] == rows["3"]["response"]["record_id"]
    assert rows["5"]["response"]["payload_bytes"] == len(tricky.encode())
    assert [rows[k]["response"]["type"] for k in ("8", "9", "4")] == ["response"] * 3
    empty = new_work_path(spark, "archives")
    warc.write_archives(table.limit(0), empty)
    assert warc.read_captures(spark, empty).isEmpty()


def test_scores_prefer_the_order_of_words(spark, odd_docs):
    rng = random.Random(5)
    phrase = ["the", "cat", "sat", "on", "a", "mat", "and", "ate"]
    order = [" ".join(phrase[(i + k) % 8] for k in range(40)) for i in range(60)]
    mixed = [" ".join(rng.sample(t.split(), 40)) for t in order[:10]]
    corpus = spark.createDataFrame([(i, t) for i, t in enumerate(order)], "doc_id long, text string")
    lexicon, network = pseudo_likelihood.fit(corpus)
    tokens = lexicon.alphabet.tokens
    table = pseudo_likelihood.Predictor(network).log_p(np.arange(tokens**3)).reshape(-1, tokens)
    assert np.allclose(np.exp(table).sum(1), 1, atol=1e-3) and np.allclose(table, network.log_p(network.inner()), atol=1e-4)
    test = spark.createDataFrame(list(enumerate(order[:10] + mixed)), "doc_id long, text string")
    means = {r["doc_id"]: r["mean_log_likelihood"] for r in pseudo_likelihood.score_documents(test, lexicon, network).collect()}
    assert max(means[i] for i in range(10, 20)) + 1 < min(means[i] for i in range(10))
    odd = pseudo_likelihood.score_documents(odd_docs, lexicon, network)
    assert odd.count() == odd_docs.count()
    assert odd.where("n_tokens = 0 AND (log_likelihood <> 0 OR mean_log_likelihood IS NOT NULL)").isEmpty()
    nothing = pseudo_likelihood.fit(odd_docs.limit(0))
    assert pseudo_likelihood.score_documents(odd_docs, *nothing).where("isnan(log_likelihood)").isEmpty()


def test_classes_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "COUNTED", 50)
    sizes = []
    for words in (20, 300, 5_000):
        texts = [" ".join(f"w{i}" for i in range(k, words, 10)) for k in range(10)]
        lexicon, network = pseudo_likelihood.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        sizes.append((len(lexicon.alphabet.vocabulary), lexicon.alphabet.endings))
        assert len(network.bias) == 1 + sum(sizes[-1])
    assert sizes == [(4, 4), (8, 8), (17, 17)]


@pytest.mark.parametrize("common", [2, 200_000])
def test_every_word_is_scored_by_its_count(spark, monkeypatch, common):
    monkeypatch.setattr(pseudo_likelihood, "COMMON", common)
    monkeypatch.setattr(pseudo_likelihood, "BATCH", 5)
    frequent = " ".join(f"w{i:02}" for i in range(63))
    texts = [frequent] * 9 + ["w01 harvesting w02"] * 4 + ["w01 investing w02"]
    lexicon, network = pseudo_likelihood.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    # The last word is made up for the test, with the ending of the others.
    test = ["w01 harvesting w02", "w01 investing w02", "w01 hrvxsting w02", "w01 w02", ""]
    docs = spark.createDataFrame([(7, t) for t in test], "doc_id long, text string")
    rows = pseudo_likelihood.score_documents(docs, lexicon, network).collect()
    assert [r["doc_id"] for r in rows] == [7] * 5 and sorted(r["n_tokens"] for r in rows) == [0, 2, 3, 3, 3]
    unseen, once, often = sorted(r["log_likelihood"] for r in rows if r["n_tokens"] == 3)
    assert np.allclose([once - unseen, often - unseen], np.log([3, 9]), atol=1e-5)
    token = lexicon.alphabet[b"harvesting"]
    n = Counter(w for t in texts for w in t.split() if lexicon.alphabet[w.encode()] == token)
    assert np.isclose(np.exp(lexicon.unseen[token]) * (2 * n.total() + len(n) + 1), 1)
