"""Quality scores of documents from statistics of their texts.

A text is described by some numbers: shares of kinds of characters, lengths, and how
often words and lines repeat. Random Fourier features of these approximate a Gaussian
kernel, on which a ridge regression learns labels; its normal equations are sums over
all labelled documents, which Spark adds up. An isotonic curve, fitted on documents
that the regression did not see, turns its values into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from kontor.llm.sums import rows_of, summed_matrix
from kontor.llm.tables import stored

#: Random features. Their number sets how closely they follow the kernel.
FEATURES = 256
#: Width of the Gaussian kernel, in standard deviations of the statistics.
KERNEL_WIDTH = 4.0
#: Weight of the ridge penalty, for each labelled document.
RIDGE = 1e-4
#: Steps into which values are sorted for the isotonic curve.
STEPS = 1000

#: Kinds of bytes in UTF-8: all of a letter beyond ASCII count as letters.
KINDS = {
    "small letters": range(ord("a"), ord("z") + 1), "capitals": range(ord("A"), ord("Z") + 1), "digits": range(ord("0"), ord("9") + 1),
    "beyond ASCII": range(128, 256), "white space": b" \t\n\x0b\x0c\r", "line breaks": b"\n", "punctuation": b".,;:!?'\"()-", "marks": b"#$%&*+/<=>@[]\\^_`{|}~!",
}
KIND_OF_BYTE = np.array([[b in kind for kind in KINDS.values()] for b in range(256)], float)
STATISTICS = [*KINDS, "log of bytes", "log of words", "word length", "different words", "most frequent word", "repeated next words", "different lines"]


def statistics(text: str | None) -> np.ndarray:
    """The numbers that describe a text, in the order of STATISTICS. A null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = (text or "").split(), (text or "").split("\n")
    counts = Counter(words)
    n, size = max(len(words), 1), max(len(data), 1)
    kinds = np.bincount(np.frombuffer(data, "u1"), minlength=256) @ KIND_OF_BYTE / size
    return np.array([*kinds, math.log1p(len(data)), math.log1p(len(words)), len(data) / n if words else 0.0, len(counts) / n,
                     max(counts.values(), default=0) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines)])


def described(docs: DataFrame) -> DataFrame:
    """doc_id and `stats`, the statistics of the text, of every row."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], names=["doc_id", "stats"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(describe, columns.drop("text").schema.add("stats", T.ArrayType(T.DoubleType())))


@dataclass
class QualityModel:
    """Centre and scale of the statistics, the ridge weights of their random features, and the isotonic curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    scores: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        rng = np.random.default_rng(20)
        frequencies = rng.normal(size=(len(STATISTICS), FEATURES)) / KERNEL_WIDTH
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((stats - self.centre) / self.scale @ frequencies + phases) * math.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.values, self.scores)


def isotonic(values: np.ndarray, counts: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the shares positive / counts at rising values.

    Neighbouring values whose shares fall are pooled. Returns the middle of each pool and
    its share, drawn towards the overall share by one more document.
    """
    overall = positive.sum() / counts.sum()
    pools: list[list[float]] = []  # documents, positive ones, sum of values
    for value, n, k in zip(values, counts, positive):
        pools.append([n, k, n * value])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    n, k, total = np.array(pools).T
    return total / n, np.maximum.accumulate((k + overall) / (n + 1))


def fit(stats: DataFrame, labels: DataFrame, calibration: Column) -> QualityModel:
    """Learn from all labelled documents: labels has doc_id and quality (0 or 1; null is left out).

    stats comes from `described`. Documents for which `calibration` (a condition on
    doc_id) holds set the isotonic curve, the others the regression. Where either part
    has no labels of both kinds, every score is the share of good labels, or 0.5
    without labels.
    """
    moments = stats.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    rows = {r["i"]: r for r in moments.collect()}
    centre = np.array([rows[i]["mean"] if rows else 0.0 for i in range(len(STATISTICS))])
    scale = np.array([max(rows[i]["sd"] if rows else 1.0, 1e-6) for i in range(len(STATISTICS))])
    model = QualityModel(centre, scale, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    known = labels.filter("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    learned = stored(stats.join(known, "doc_id").select("stats", "quality", F.coalesce(calibration, F.lit(False)).alias("curve")), "labelled-statistics")
    shares = {r["curve"]: r for r in learned.groupBy("curve").agg(F.count("*").alias("n"), F.sum("quality").alias("good")).collect()}
    n = sum(r["n"] for r in shares.values())
    if len(shares) < 2 or not all(0 < r["good"] < r["n"] for r in shares.values()):
        model.scores = np.full(1, sum(r["good"] for r in shares.values()) / n if n else 0.5)
        return model

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        rows = model.features(rows_of(batch.column("stats"), len(STATISTICS)))
        rows = np.column_stack([rows, batch.column("quality").to_numpy()])
        return rows.T @ rows

    sums = summed_matrix(learned.filter("not curve"), equations, (FEATURES + 2, FEATURES + 2))
    penalty = np.diag(np.append(np.full(FEATURES, RIDGE * shares[False]["n"]), 0))
    model.weights = np.linalg.solve(sums[:-1, :-1] + penalty, sums[:-1, -1])

    def regress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = model.features(rows_of(batch.column("stats"), len(STATISTICS))) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(value), batch.column("quality")], names=["value", "quality"])

    step = F.round(F.greatest(F.lit(-1), F.least(F.lit(2), F.col("value"))) * STEPS)
    curve = (learned.filter("curve").select("stats", "quality").mapInArrow(regress, "value double, quality double")
             .groupBy(step.alias("step")).agg(F.avg("value").alias("value"), F.count("*").alias("n"), F.sum("quality").alias("good"))
             .orderBy("step").toPandas())
    model.values, model.scores = isotonic(*(curve[c].to_numpy(float) for c in ("value", "n", "good")))
    return model


def part(doc_id: Column, parts: int = 4) -> Column:
    """Part of a document by the CRC-32 of its id's digits; part 2 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def quality_report(docs: DataFrame, labels: DataFrame, least_score: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of least_score) of every document.

    The score, from 0 to 1, is the probability of a good label. Labels of part 2 are
    held out; part 3 sets the isotonic curve. Null texts count as empty ones, repeated
    rows each for themselves; an empty table gives no rows.
    """
    stats = stored(described(docs), "text-statistics")
    model = fit(stats, labels.filter(part(F.col("doc_id")) != 2), part(F.col("doc_id")) == 3)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(rows_of(batch.column("stats"), len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    scored = stats.mapInArrow(score, stats.drop("stats").schema.add("score", "double"))
    return scored.select("doc_id", F.coalesce(part(F.col("doc_id")) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= least_score).cast("int").alias("predicted"))
