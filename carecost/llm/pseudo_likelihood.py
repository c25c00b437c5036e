"""Scoring documents by masked pseudo-likelihood.

A small network predicts every token from its neighbours on both sides; the sum of
the log-probabilities it gives to the tokens scores a document. Fluent text scores
high per token; word salad and markup residue score low.

A word is predicted in two steps: its class given the classes of both neighbours,
then the word given its class. The most frequent words are classes of their own; all
others are classed by their endings. There are more of both the more distinct words the
corpus has. The counts of all (left, token, right) triples of classes hold everything
that the network can learn from the corpus. They are summed over the whole corpus by
Spark, and the network is trained on them in numpy.

With V distinct words there are about 4 V^(1/4) classes, so the driver holds at most
64 V^(3/4) triples, and tasks get the network, which grows with the square root of V.

The second step knows every word of the corpus by its count. Tasks hold the counts of
common words, whose number is bounded; the counts of all others stay in a table that
Spark joins with the words of the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import filterfalse, repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.session import checkpointed

#: Width of the network's inner layer.
HIDDEN = 32
#: Tokens whose triples a task counts before it passes them on, about.
COUNTED = 4_000_000
#: Words whose tokens a task remembers.
REMEMBERED = 1_000_000
#: A word is common if it makes up more than one in so many words of the corpus; there can't be more such words.
COMMON = 200_000
#: Rows that a task puts in a batch before it passes them on, about.
BATCH = 200_000


def split(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return (text or "").encode().lower().split()


def ending(word: bytes) -> int:
    """A number for a word's last three bytes."""
    return crc32(word[-3:])


def classes_for(distinct: int) -> int:
    """How many frequent words, and how many classes of endings, a corpus of so many distinct words gets."""
    return max(1, round(2 * distinct**0.25))


class Alphabet(dict):
    """Tokens by word: 0 is the edge of a text, then come the frequent words, then the classes of endings."""

    def __init__(self, vocabulary: list[str], endings: int):
        super().__init__({w.encode(): i + 1 for i, w in enumerate(vocabulary)})
        self.vocabulary, self.endings = vocabulary, endings
        self.tokens = 1 + len(vocabulary) + endings

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self.__init__(self.vocabulary, self.endings)
        token = self[word] = 1 + len(self.vocabulary) + ending(word) % self.endings
        return token

    def __reduce__(self):
        return Alphabet, (self.vocabulary, self.endings)

    def triples(self, words: list[bytes]) -> np.ndarray:
        """Code of (left, right, token) for every word of a text."""
        tokens = np.zeros(len(words) + 2, np.int64)
        tokens[1:-1] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return (tokens[:-2] * self.tokens + tokens[2:]) * self.tokens + tokens[1:-1]


class Network(NamedTuple):
    """One layer over the summed embeddings of both neighbours, and a softmax over tokens."""

    left: np.ndarray
    right: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def inner(self) -> np.ndarray:
        """The inner layer for every pair of neighbours."""
        return np.tanh(self.left[:, None] + self.right[None]).reshape(-1, HIDDEN)

    def log_p(self, inner: np.ndarray) -> np.ndarray:
        """Log-probabilities of all tokens for rows of the inner layer."""
        logits = inner @ self.out + self.bias
        logits -= logits.max(1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(1, keepdims=True))
        return logits


class Predictor:
    """Looks up what a network says of single triples, without a table of all of them."""

    def __init__(self, network: Network):
        self.inner, self.out, self.bias = network.inner(), np.ascontiguousarray(network.out.T), network.bias
        parts = np.array_split(self.inner, len(self.inner) // 4_096 + 1)
        first = np.concatenate([network.log_p(part)[:, 0] for part in parts])
        self.scale = self.inner @ self.out[0] + self.bias[0] - first

    def log_p(self, triples: np.ndarray) -> np.ndarray:
        pairs, tokens = np.divmod(triples, len(self.bias))
        return np.einsum("ij,ij->i", self.inner[pairs], self.out[tokens]) + self.bias[tokens] - self.scale[pairs]


def train(counts: np.ndarray, steps: int = 200, seed: int = 11) -> Network:
    """The network fitted to triple counts [left, right, token]; every step uses all of them."""
    random, tokens = np.random.default_rng(seed), len(counts)
    weights = counts.reshape(-1, tokens).astype(np.float32)
    weights /= max(1.0, float(weights.sum()))
    share = weights.sum(1, keepdims=True)
    network = Network(*[random.normal(0, 0.1, shape).astype(np.float32) for shape in (
        (tokens, HIDDEN), (tokens, HIDDEN), (HIDDEN, tokens))], np.log(weights.sum(0) + 1e-6).astype(np.float32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network]
    for step in range(1, steps + 1):
        hidden = network.inner()
        wrong = np.exp(network.log_p(hidden)) * share - weights
        inner = ((wrong @ network.out.T) * (1 - hidden**2)).reshape(tokens, tokens, HIDDEN)
        for p, (m, v), g in zip(network, moments, (inner.sum(1), inner.sum(0), hidden.T @ wrong, wrong.sum(0))):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


class Lexicon(NamedTuple):
    """The words of a corpus, and how likely each is within its class.

    A word seen n times in a class of N words, V of them distinct, has probability
    (n + 1/2) / (N + (V + 1) / 2), and one that was never seen the same with n = 0.
    So a word is 2n + 1 times as likely as an unseen one, whatever its class.
    """

    alphabet: Alphabet
    unseen: np.ndarray  # log-probability of an unseen word, by token
    common: dict[bytes, float]  # log(2n + 1) of common words; 0 for those that are tokens
    words: DataFrame  # (word, ending, n) of all words


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, ending, n) for every word of all documents, A-Z lower-cased, with the number of its ending."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for text in batch.column(0).to_pylist():
                words.update(split(text))
            yield pa.RecordBatch.from_arrays([
                pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(map(ending, words), pa.int64()),
                pa.array(list(words.values()), pa.int64()),
            ], names=["word", "ending", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word string, ending long, n long")
    return counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def learn_words(docs: DataFrame, text_col: str = "text") -> Lexicon:
    """The lexicon of all documents; its tokens are the most frequent words, ties in code point order."""
    words = checkpointed(count_words(docs, text_col))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = classes_for(distinct)
    vocabulary = [r["word"] for r in words.orderBy(F.desc("n"), "word").limit(size).collect()]
    alphabet = Alphabet(vocabulary, size)
    common = {r["word"].encode(): float(np.log(2 * r["n"] + 1))
              for r in words.where(F.col("n") * COMMON > total).select("word", "n").collect()}
    common |= {w.encode(): 0.0 for w in vocabulary}
    unseen = np.zeros(alphabet.tokens)
    classes = words.where(~F.col("word").isin(vocabulary)).groupBy((F.col("ending") % size).alias("class"))
    for r in classes.agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        unseen[1 + len(vocabulary) + r["class"]] = -np.log(2 * r["n"] + r["v"] + 1)
    return Lexicon(alphabet, unseen, common, words)


def fit(docs: DataFrame, text_col: str = "text") -> tuple[Lexicon, Network]:
    """The lexicon and the network, learned from all documents."""
    lexicon = learn_words(docs, text_col)
    alphabet = lexicon.alphabet

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> pa.RecordBatch:
            seen, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], names=["triple", "n"])

        found, held = [np.zeros(0, np.int64)], 0
        for batch in batches:
            for text in batch.column(0):
                found.append(alphabet.triples(split(text.as_py())))
                held += len(found[-1])
                if held > COUNTED:
                    yield summed()
                    found, held = found[:1], 0
        yield summed()

    rows = docs.select(text_col).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    found = rows.toArrow()  # at most one row per triple of tokens
    counts = np.zeros(alphabet.tokens**3, np.float32)
    counts[found.column("triple").to_numpy()] = found.column("n").to_numpy()
    return lexicon, train(counts.reshape((alphabet.tokens,) * 3))


def score_documents(
    docs: DataFrame, lexicon: Lexicon, network: Network, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_tokens, log_likelihood, mean_log_likelihood) per document.

    A text without words, or null, has log_likelihood 0 and no mean. Rows that repeat
    an id are scored one by one.
    """
    alphabet = lexicon.alphabet
    shared = docs.sparkSession.sparkContext.broadcast((network, lexicon.unseen, lexicon.common))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document and word that isn't common; the first of a document has its id and all other sums."""
        network, unseen, common = shared.value
        predictor = Predictor(network)

        def batch_of(part: pa.RecordBatch, found: list[tuple], words: list[bytes], times: list[int], sizes: list[int]):
            first = np.cumsum([0, *sizes[:-1]])
            at = np.full(len(words), -1)
            at[first] = np.arange(len(sizes))
            n_tokens, known = np.zeros(len(words), np.int64), np.zeros(len(words))
            n_tokens[first], known[first] = zip(*found)
            return pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                part.column(1).take(pa.array(at, mask=at < 0)), pa.array(n_tokens), pa.array(known),
                pa.array(words, pa.binary()).cast(pa.string()), pa.array(times, pa.int64()),
            ], names=["row", "id", "n_tokens", "known", "word", "times"])

        for batch in batches:
            start, found, words, times, sizes = 0, [], [], [], []
            for i, (row, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2))):
                text = split(text.as_py())
                triples = alphabet.triples(text)
                known = predictor.log_p(triples).sum(dtype=np.float64) + unseen[triples % alphabet.tokens].sum()
                found.append((len(text), known + sum(map(common.get, text, repeat(0.0)))))
                # Without such words, the row's own number stands in, so that these rows don't all meet in one task.
                rare = Counter(filterfalse(common.__contains__, text)) or {b"%d" % row: 0}
                words += rare
                times += rare.values()
                sizes.append(len(rare))
                if len(words) > BATCH or i + 1 == batch.num_rows:
                    yield batch_of(batch.slice(start, len(sizes)), found, words, times, sizes)
                    start, found, words, times, sizes = i + 1, [], [], [], []

    rows = docs.select(F.monotonically_increasing_id(), F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        score, "row long, id long, n_tokens long, known double, word string, times long"
    )
    # In steps of 2^-20 the sum is exact, so it doesn't depend on the order of the rows.
    gain = F.round(F.log(2 * F.col("n") + 1) * 2**20) / 2**20
    sums = rows.join(lexicon.words.select("word", "n"), "word", "left").groupBy("row").agg(
        F.max("id").alias(id_col), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("known") + F.sum(F.col("times") * F.coalesce(gain, F.lit(0.0)))).alias("log_likelihood"),
    )
    mean = F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
    return sums.drop("row").withColumn("mean_log_likelihood", mean)
