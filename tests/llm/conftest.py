from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

#: A clashing extra column and a null, empty, blank, long and repeated text are in every corpus.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, cell string"


def corpus_rows(seed: int = 3) -> list[tuple]:
    """Made-up documents: random words, copies, edited copies, and odd rows."""
    rng = random.Random(seed)
    words = [("".join(rng.choices("abcdeéü", k=rng.randint(2, 7)))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice((3, 40, 90, 200)))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=60))
    for _ in range(15):
        copy = rng.choice(texts).split(" ")
        copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), texts[1] + "\n" + shared, shared + "  " + texts[2], shared + " " + shared, "aaaa " * 150,
              None, "", " \t\n", "x", "word " * 5000, "y" * 5000, "<|endoftext|> a  b \n c", "ÀÉ É İ ß"]
    rng.shuffle(texts)
    rows = [(3 * i, t, "en", f"s{i % 3}" if i % 7 else None, None if t is None else len(t), 1, "c") for i, t in enumerate(texts)]
    return [*rows, rows[5]]


@pytest.fixture(scope="session")
def corpus():
    return corpus_rows()


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str | None]:
    return {row[0]: row[1] for row in corpus}
