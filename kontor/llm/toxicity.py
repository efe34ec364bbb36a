"""Toxic passages and documents.

Each word gets the log-odds of standing in a toxic rather than a clean document,
with the corpus as Dirichlet prior. A linear scan finds all passages whose words'
scores add up to a local maximum. How high such sums come by chance follows an
extreme-value law whose rate solves sum(p * exp(rate * score)) = 1 over clean
words; a passage counts by how far it exceeds that, and a logistic curve, fitted
on documents that did not shape the word scores, turns the sum into a score
from 0 to 1.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from kontor.llm.tables import stored

#: Labelled documents that a model learns from at most, those with the smallest hashes of their ids.
MOST_LABELLED = 100_000
#: Weight of the corpus-wide word shares in the prior, in documents; half a document more keeps unseen words finite.
PRIOR = 10.0
#: Log-odds, less their standard errors, that a word needs for a score of its own.
LEAST_SCORE = 1.0
OTHER_WORD = -0.25
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Word scores, the rate of the extreme-value law, and the logistic curve."""

    scores: dict[str, float]
    rate: float
    bias: float = -2.0
    slope: float = 1.0

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """Significant passages: (first word, word after the last, excess over chance)."""
        words = WORD.findall((text or "").lower())
        hits = [(i, s) for i, w in enumerate(words) if (s := self.scores.get(w)) is not None]
        chance = math.log(len(words) + 1)
        return [(a, b, e) for a, b, s in maximal_segments(hits) if (e := self.rate * s - chance) > 0]

    def evidence(self, text: str | None) -> float:
        """How far the text's passages exceed chance, together, on a flattening scale."""
        return math.log1p(sum(e for _, _, e in self.passages(text)))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + self.slope * self.evidence(text)))))


def maximal_segments(hits: list[tuple[int, float]], other: float = OTHER_WORD) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence, in linear time.

    hits lists (position, score) of words with their own score; every word between
    them scores `other`, below zero. A segment is a run that no longer or shorter
    run around or inside it outscores. Returns (start, end, score), end exclusive.
    """
    open_: list[tuple[int, int, float, float]] = []  # start, end, sum before it, sum at its end
    total, last = 0.0, 0
    for at, score in hits:
        total += other * (at - last)
        last = at + 1
        if score <= 0:
            total += score
            continue
        start, before, total = at, total, total + score
        while True:
            k = len(open_) - 1
            while k >= 0 and open_[k][2] >= before:
                k -= 1
            if k < 0 or open_[k][3] >= total:
                break
            start, before = open_[k][0], open_[k][2]
            del open_[k:]
        open_.append((start, at + 1, before, total))
    return [(a, b, end - before) for a, b, before, end in open_]


def chance_rate(scores: np.ndarray, share: np.ndarray, other: float = OTHER_WORD) -> float:
    """The positive rate with sum(share * exp(rate * score)) = 1, where words without
    a score of their own hold the rest of the shares."""
    rest = 1 - share.sum()
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * scores) + rest * math.exp(middle * other) < 1 else (low, middle)
    return max(low, 1e-3)


def fit(docs: DataFrame, labels: DataFrame, calibration: Column) -> ToxicityModel:
    """Learn from labelled documents: labels has doc_id and toxic (0 or 1; null is left out).

    At most MOST_LABELLED labels are used; how common words are is counted in all documents. Documents for which `calibration` (a
    condition on doc_id) holds set the logistic curve, the others the word scores;
    equal texts count once. Without labels of both kinds every score is the share
    of toxic labels.
    """
    known = (labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    # MOST_LABELLED rows of 12 bytes fit any task, so the texts need no shuffle.
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").withColumn("curve", calibration)
    seen = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), 0))
    learned = texts.filter("not curve").select("toxic", seen.alias("seen"), F.xxhash64("text").alias("copy")).dropDuplicates(["copy"])
    n = {r["toxic"]: r["count"] for r in learned.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, 1.0, bias=30.0 if toxic else -30.0, slope=0.0)
    counts = (learned.select("toxic", F.explode("seen").alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).filter("a > 2"))
    counts = stored(counts, "toxic-words")
    # How often these words stand in the whole corpus. Their table is no larger than the
    # vocabulary of the labelled documents, of which there are MOST_LABELLED at most.
    spoken = docs.select(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0).alias("words"))
    n_docs, n_words = spoken.agg(F.count("*"), F.sum(F.size("words"))).first()
    corpus = (spoken.select(F.explode("words").alias("word")).join(F.broadcast(counts.select("word")), "word")
              .groupBy("word").agg(F.count("*").alias("n")))
    prior = F.least(F.col("n") / n_docs, F.lit(1.0)) * PRIOR + 0.5
    odds = lambda count, total: F.log((count + prior) / (total + PRIOR + 1 - count - prior))
    error = F.sqrt(1 / (F.col("a") + prior) + 1 / (F.col("b") + prior))
    table = (counts.join(corpus, "word").withColumn("score", odds(F.col("a"), toxic) - odds(F.col("b"), clean) - 2 * error)
             .filter(F.col("score") > LEAST_SCORE).orderBy(F.desc("score"), "word").toPandas())
    # Of a word's places in the corpus, the part that stands in clean text.
    share = table["n"].to_numpy(float) / n_words * (table["b"] + 0.5) / (table["a"] + table["b"] + 1)
    share = share.to_numpy(float)
    model = ToxicityModel(dict(zip(table["word"], table["score"])), chance_rate(table["score"].to_numpy(float), share))
    measure = F.pandas_udf(lambda text: text.map(model.evidence).astype("float64"), "double")
    curve = texts.filter("curve").select("toxic", measure(F.coalesce("text", F.lit(""))).alias("evidence")).toPandas()
    model.bias, model.slope = logistic(curve["evidence"].to_numpy(float), curve["toxic"].to_numpy(float))
    return model


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a weak pull towards (-2, 1)."""
    start = np.array([-2.0, 1.0])
    w, design = start.copy(), np.column_stack([np.ones(len(x)), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + 0.1 * (w - start)
        step = np.linalg.solve(design.T * (p * (1 - p)) @ design + 0.1 * np.eye(2), slope)
        w -= np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text, 0 to 1; a null text counts as empty."""
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a document by the CRC-32 of its id's digits; fold 0 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of all labels outside fold 0; fold 1 sets the curve."""
    return fit(docs, labels.filter(fold(F.col("doc_id")) != 0), fold(F.col("doc_id")) == 1)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every document."""
    scored = docs.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
                         toxicity(F.col("text"), learn(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that score below 0.5."""
    return docs.filter(toxicity(docs["text"], learn(docs, labels)) < 0.5)
