"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

#: Columns whose names the operators use internally.
EXTRA = ["id", "row", "key", "copies", "norm", "print", "label", "used", "size", "kept"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, source) with nulls, empty and long texts, copies, near copies and repeated rows."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    long = sentence(rng, 9_000)
    texts += [None, None, "", "", " \n\t ", "One", "ONE", "Ärger ÄRGER", "ärger ärger", long, long.upper()]
    texts += [texts[7]] * 9 + [texts[8] + " end"] * 2 + ["a b c\x1fd", "x" * 5_000]
    rows = [(i * 3 + 1, text, None if i % 11 == 0 else f"s{i % 4}") for i, text in enumerate(texts)]
    return rows + rows[5:7] + [(None, "no name", "s1"), (None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The same rows as a table with further columns."""
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA)
    return spark.createDataFrame([(*row, *EXTRA) for row in odd_rows], schema).repartition(4)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
