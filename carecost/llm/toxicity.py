"""Toxicity grading by cumulative-link ordinal regression.

Severity grades are ordered: 0 for harmless text, 1 to 3 for toxic text. One
weight per text feature is shared by all thresholds, so
P(grade >= k) = sigmoid(weights . features - threshold_k), and the expected
severity is the sum of these probabilities. Features are the words of a text and
their beginnings, which recognise inflected forms that no label covers.

The labels only say toxic or not. Among labelled toxic texts the grade follows
from how many different words typical of toxic texts they hold, in thirds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecost.llm.sampling import bounded_sample
from carecost.session import checkpointed

#: Labelled documents that the model is fitted on.
LABELLED = 12_000
#: Features that the model weighs, at most.
FEATURES = 4_096
GRADES = 3
#: Expected severity from which a text counts as toxic.
TOXIC_FROM = 0.5
#: Lengths of the word beginnings used as features.
STEMS = (4, 5)

_WORDS = re.compile(r"\w+")


def features(text: str | None, known: Collection[str] | None = None) -> Counter[str]:
    """How often a text has each lower-cased word and, marked by a hyphen, each beginning of a word.

    With known, only those features are counted.
    """
    words = Counter(_WORDS.findall((text or "").lower()))
    found = Counter()
    for n in (None, *STEMS):
        names = {w: w if n is None else f"{w[:n]}-" for w in words if n is None or len(w) >= n}
        if known is None or not known.isdisjoint(names.values()):
            for word, name in names.items():
                if known is None or name in known:
                    found[name] += words[word]
    return found


def length(text: str | None) -> float:
    """The logarithm of a text's size: the longer it is, the more evidence a verdict takes."""
    return float(np.log2(1 + len(text or "") / 100))


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    length_weight: float
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        """Expected severity grade, between 0 and the highest grade."""
        found = features(text, self.weights.keys())
        score = self.length_weight * length(text)
        score += sum(self.weights[f] * float(np.log2(1 + found[f])) for f in sorted(found))
        return float(sum(1 / (1 + np.exp(np.clip(t - score, -50, 50))) for t in self.thresholds))


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 1_500
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of the cumulative-link model, for features given as (row, column, value).

    Maximises the likelihood of the grades less a small squared penalty, by Adam.
    """
    n = len(grades)
    top = int(GRADES)
    params = np.zeros(n_features + top)
    params[n_features:] = [2.0] + [0.5] * (top - 1)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gaps = np.log1p(np.exp(params[n_features + 1:]))
        cuts = params[n_features] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, weights=params[columns] * values, minlength=n)
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - cuts, -40, 40)))
        edges = np.concatenate((np.ones((n, 1)), above, np.zeros((n, 1))), axis=1)
        slopes = edges * (1 - edges)
        at = np.arange(n)
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-12)
        by_score = (slopes[at, grades] - slopes[at, grades + 1]) / chance / n
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, -slopes[at, grades] / chance / n)
        np.add.at(by_cut, grades + 1, slopes[at, grades + 1] / chance / n)
        by_cut = by_cut[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate((
            np.bincount(columns, weights=by_score[rows] * values, minlength=n_features) - 1e-5 * params[:n_features],
            [later[0]], later[1:] / (1 + np.exp(-params[n_features + 1:])),
        ))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        params += 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    gaps = np.log1p(np.exp(params[n_features + 1:]))
    return params[:n_features], params[n_features] + np.concatenate(([0.0], np.cumsum(gaps)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, documents, toxic documents), summed per batch."""
    for batch in batches:
        every, toxic = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found = features(text)
            every.update(found)
            if label:
                toxic.update(found)
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(list(every), pa.string()),
            "n": pa.array(list(every.values()), pa.int64()),
            "n_toxic": pa.array([toxic[f] for f in every], pa.int64()),
        })


def fit_severity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    labelled: int = LABELLED,
) -> SeverityModel:
    """Fits the model on about `labelled` labelled documents, chosen by a hash of their id.

    Features are those that at least five toxic documents hold, and of whose
    documents at least three in four are toxic. Without toxic labels every
    text gets severity 0.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic")).dropna()
    chosen = bounded_sample(known, "id", labelled)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = checkpointed(texts.join(F.broadcast(chosen), "id").select("text", "toxic"))
    counts = sample.mapInArrow(_count_features, "feature string, n long, n_toxic long").groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    marked = counts.where("n_toxic >= 5 AND 4 * n_toxic >= 3 * n").orderBy(F.desc("n_toxic"), "feature").limit(FEATURES)
    names = [r["feature"] for r in marked.select("feature").collect()]
    if not names:
        return SeverityModel({}, 0.0, (50.0,) * GRADES)
    place = {f: i for i, f in enumerate(names)}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [sorted((place[f], n) for f, n in features(t, place.keys()).items()) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "found": pa.array([[f for f, _ in row] for row in found], pa.list_(pa.int32())),
                "times": pa.array([[n for _, n in row] for row in found], pa.list_(pa.int32())),
                "length": pa.array(map(length, texts), pa.float64()), "toxic": batch.column("toxic"),
            })

    rows = sample.mapInArrow(index, "found array<int>, times array<int>, length double, toxic boolean").toPandas()
    toxic = rows["toxic"].to_numpy(bool)
    whole = np.array([not f.endswith("-") for f in names])
    words = np.array([whole[list(f)].sum() if len(f) else 0 for f in rows["found"]])
    cuts = np.quantile(words[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + np.searchsorted(cuts, words, side="left"), 0)
    place_of = np.arange(len(rows))
    weights, thresholds = fit_ordinal(
        np.concatenate([np.repeat(place_of, rows["found"].map(len)), place_of]),
        np.concatenate([*(np.asarray(f, np.int64) for f in rows["found"]), np.full(len(rows), len(names))]),
        np.concatenate([*(np.log2(1 + np.asarray(n, float)) for n in rows["times"]), rows["length"]]),
        grades, len(names) + 1,
    )
    return SeverityModel(dict(zip(names, map(float, weights))), float(weights[-1]), tuple(map(float, thresholds)))


def expected_severity(model: SeverityModel, text: Column) -> Column:
    """Expected severity of a text column; null and empty texts are scored without features."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.severity, na_action=None).astype("float64")

    return score(text)


def grade_documents(
    docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, severity, grade, toxic, kept) per document; grade is the severity rounded to a whole grade."""
    return docs.select(id_col, expected_severity(model, F.col(text_col)).alias("severity")).select(
        id_col, "severity", F.round("severity").cast("int").alias("grade"),
        (F.col("severity") >= TOXIC_FROM).alias("toxic"), (F.col("severity") < TOXIC_FROM).alias("kept"),
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The documents whose expected severity stays below TOXIC_FROM, with all their columns."""
    return docs.where(expected_severity(model, F.col(text_col)) < TOXIC_FROM)
