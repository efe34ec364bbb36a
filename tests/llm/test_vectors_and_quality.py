"""Hard negatives, whitening and quality scores against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kontor.llm import hard_negatives, quality, whitening

VECTORS = "vec_id long, embedding array<int>, label int, x string, n long"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Short whole-number vectors with ties and copies, then odd rows and a repeated one."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-4, 9, 5).tolist(), int(rng.integers(0, 4)), "x", 1) for i in range(120)]
    rows += [(200 + i, rows[3][1], i % 3, "x", 1) for i in range(20)]
    return [*rows, (300, None, 1, "x", 1), (310, [1, None, 2, 3, 4], 1, "x", 1), (320, [5, 5, 5, 5, 5], None, "x", 1), rows[10]]


def plain_negatives(vectors: list[tuple]) -> set[tuple]:
    rows = {i: (x, label) for i, x, label, *_ in vectors if label is not None and x is not None and None not in x}
    found = set()
    for anchor in (i for i in rows if i % 10 == 0):
        score = {i: int(np.dot(rows[anchor][0], x)) for i, (x, _) in rows.items() if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][1] == rows[anchor][1]][:5]:
            close = [i for i in ranked if rows[i][1] != rows[anchor][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(close[:5], 1)}
    return found


def test_hard_negatives(spark, vectors, monkeypatch):
    expected = plain_negatives(vectors)
    df = spark.createDataFrame(vectors, VECTORS).repartition(3)
    anchor = F.col("vec_id") % 10 == 0
    rows = hard_negatives.hard_negatives(df, anchor).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 40)  # several tiles on both sides
    assert set(map(tuple, hard_negatives.hard_negatives(df, anchor).collect())) == expected
    assert hard_negatives.hard_negatives(df.limit(0), anchor).count() == 0
    assert hard_negatives.hard_negatives(df, F.lit(False)).count() == 0


def test_scores_stay_exact():
    large = np.array([[2 ** 28, 1], [2 ** 28, -1]])
    assert hard_negatives.scores(large, large).tolist() == [[2 ** 56 + 1, 2 ** 56 - 1], [2 ** 56 - 1, 2 ** 56 + 1]]


def test_rank_one_updates_follow_the_scatter():
    rng = np.random.default_rng(5)
    rows = np.vstack([np.zeros(6), rng.integers(-3, 4, (40, 6)), np.eye(6)[:2] * 1e-9, np.full((3, 6), 2.0)])
    rows[:, 4] = rows[:, 5]
    values, basis = np.zeros(6), np.eye(6)
    for row in rows:
        values, basis = whitening.add_vector(values, basis, row)
    assert np.allclose(basis.T @ basis, np.eye(6), atol=1e-12)
    assert np.allclose(basis * values @ basis.T, rows.T @ rows, atol=1e-10)
    assert (np.diff(values) >= 0).all()


def test_whitening(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED", 3)
    df = spark.createDataFrame(vectors, VECTORS).withColumn("embedding", F.transform("embedding", lambda c: c + 1_000_000))
    known = [(i, np.array(x) + 1_000_000) for i, x, *_ in vectors if x is not None and None not in x]
    fit = np.unique([x for _, x in known], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit - 1_000_000, rowvar=False, bias=True))
    rows = whitening.whiten(df, components=3).collect()
    assert len(rows) == 3 * len(known)
    found = {(r["vec_id"], r["component"]): r for r in rows}
    for component in (1, 2, 3):
        white = np.array([(x - sums / n) @ axes[:, -component] for _, x in known]) / np.sqrt(variances[-component])
        own = np.array([found[i, component]["whitened"] for i, _ in known])
        assert np.allclose(own * np.sign(own @ white), white, atol=1e-8)
    for i, x in known:
        r = found[i, 2]
        assert r["n"] == n and r["deviation"] == int(((n * x - sums) ** 2).sum())
        assert r["explained"] == pytest.approx(variances[-2] / variances.sum()) and r["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (None, [3, 4])], "vec_id long, embedding array<int>")
    assert {tuple(r)[1:6] for r in whitening.whiten(same).collect()} == {(1, 1, 0, None, None), (2, 1, 0, None, None)}
    line = spark.createDataFrame([(1, [1, 1]), (2, [2]), (3, [4, 4])], "vec_id long, embedding array<int>")
    assert whitening.whiten(line).filter("whitened is not null").count() == 6
    assert whitening.whiten(same.limit(0)).count() == 0


def made_up_documents(n: int = 600) -> tuple[list[tuple], list[tuple]]:
    """Plain sentences are good; lines of marks, shouting and repeated words are not."""
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("abcdeghilmnorstu"), rng.integers(2, 9)))
    docs, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.integers(20, 120))]
        bad = i % 4 == 0
        kind = i // 4 % 3
        text = " ".join(words).capitalize() + "."
        if bad:
            text = [" | ".join(words), " ".join(words).upper() + "!!", " ".join(words[:2] * 40)][kind]
        docs.append((i, text, f"s{i % 3}", i, "x"))
        labels.append((i, int(not bad)))
    docs += [(n, None, None, 0, "x"), (n + 1, "", "s", 0, "x"), (n + 2, "word " * 50_000, "s", 0, "x"), (None, "퟿ ́é", "s", 0, "x"), docs[0]]
    return docs, [*labels, (n + 5, 1), (3, None), (None, 0)]


def test_quality_on_held_out_documents(spark):
    docs, labels = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, score long, stats string").repartition(4)
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    rows = quality.quality_report(df, known).collect()
    assert len(rows) == len(docs) and all(0 <= r["score"] <= 1 for r in rows)
    good = {i for i, q in labels if q}
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert len(held) > 100 and np.mean([r["predicted"] == (r["doc_id"] in good) for r in held]) > 0.97
    assert quality.quality_report(df.limit(0), known).count() == 0
    only_good = quality.quality_report(df, known.filter("quality = 1"))
    assert {r["score"] for r in only_good.select("score").distinct().collect()} == {1.0}
    assert {r["score"] for r in quality.quality_report(df, known.limit(0)).collect()} == {0.5}


def test_held_out_labels_change_nothing(spark):
    docs, labels = made_up_documents(200)
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, score long, stats string").coalesce(1)
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    turned = known.withColumn("quality", F.when(quality.part(F.col("doc_id")) == 2, 1 - F.col("quality")).otherwise(F.col("quality")))
    scores = [sorted((r["doc_id"] or -1, round(r["score"], 9)) for r in quality.quality_report(df, k).collect()) for k in (known, turned)]
    assert scores[0] == scores[1]


def test_isotonic_curve_pools_falling_shares():
    values, scores = quality.isotonic(np.array([0.0, 1.0, 2.0, 3.0]), np.array([10, 10, 10, 10]), np.array([0, 6, 4, 10]))
    assert values.tolist() == [0.0, 1.5, 3.0]
    assert scores == pytest.approx([0.5 / 11, 10.5 / 21, 10.5 / 11])
