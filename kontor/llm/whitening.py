"""Whitening of quantised vectors: projections on their principal components at unit variance.

Each task holds the eigendecomposition of the scatter of the vectors it has seen
and updates it with one centred vector at a time, which takes the roots of a
secular equation. The tasks' spectra are then merged, each eigenvector of one being
a further update of the other. The basis found this way is refined by one more
pass: the covariance is projected on it over all vectors, and the eigenvectors of
that small matrix turn the basis into the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from kontor.llm.sums import filled_up, rows_of, summed_matrix
from kontor.llm.tables import stored

#: Vectors that one task takes up one by one, about.
TASK_VECTORS = 50_000
#: Spectra that are merged in one group.
MERGED = 16
#: Steps towards the roots of a secular equation at most; most take five.
MOST_STEPS = 60
SPECTRUM = "part long, spectrum array<double>, basis array<double>"
ROUNDING = 8 * np.finfo(float).eps


def secular_roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots r of 1 + sum(weights / (values - r)) = 0, for rising distinct values and positive weights.

    One root lies above each value and below the next. Each step fits a curve with
    poles at these two and goes to its root, or halves the interval if that lies
    outside. Returns the roots and the matrix of values[j] - root[i], in which each
    root is measured from its nearest value, so that small differences stay exact.
    """
    n = len(values)
    gap = np.append(np.diff(values), weights.sum())
    differences = values - values[:, None]
    high_half = ((weights / (differences - gap[:, None] / 2)).sum(axis=1) < -1) & (np.arange(n) < n - 1)
    nearest = np.arange(n) + high_half
    differences = values - values[nearest][:, None]
    lower = np.where(high_half, -gap, 0.0)
    upper = lower + gap
    low, high = np.where(high_half, -gap / 2, 0.0), np.where(high_half, 0.0, gap)
    root, below = (low + high) / 2, np.tri(n) * weights
    for _ in range(MOST_STEPS):
        inverse = 1 / (differences - root[:, None])
        f = 1 + inverse @ weights
        low, high = np.where(f < 0, root, low), np.where(f < 0, high, root)
        squares = inverse * inverse
        slope, slope_below = squares @ weights, np.einsum("ij,ij->i", squares, below)
        to_lower, to_upper = lower - root, upper - root
        a = (to_lower + to_upper) * f - to_lower * to_upper * slope
        b = to_lower * to_upper * f
        c = f - to_lower * slope_below - to_upper * (slope - slope_below)
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        # Either form is the same root; the one taken adds numbers of equal sign. Without one the interval is halved.
        top, bottom = np.where(a <= 0, a - spread, 2 * b), np.where(a <= 0, 2 * c, a + spread)
        step = top / np.where(bottom == 0, np.nan, bottom)
        after = np.where((root + step >= low) & (root + step <= high), root + step, (low + high) / 2)
        done = np.abs(after - root) <= 1e-12 * np.abs(after)
        root = after
        if done.all():
            break
    return values[nearest] + root, differences - root[:, None]


def add_vector(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of basis * diag(values) * basis' + vector * vector'."""
    values, basis, z = values.copy(), basis.copy(), vector @ basis
    size = z @ z
    least = ROUNDING * max(values[-1], size)
    # Of equal eigenvalues all but one are deflated: turned until the vector has no part in them.
    for i in np.flatnonzero(np.diff(values) <= least):
        if z[i]:
            length = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / length, z[i] / length
            basis[:, i], basis[:, i + 1] = c * basis[:, i] - s * basis[:, i + 1], s * basis[:, i] + c * basis[:, i + 1]
            z[i], z[i + 1] = 0.0, length
    moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > least)
    if not len(moved):
        return values, basis
    old = values[moved]
    new, differences = secular_roots(old, z[moved] ** 2)
    # The weights for which these roots are exact; with them the eigenvectors are orthogonal.
    gaps = old[:, None] - old
    above = np.vstack([gaps[1:], np.full(len(old), -1.0)])
    ratio = np.where(np.tri(len(old), k=-1, dtype=bool).T, gaps, above)
    weight = np.sqrt(np.abs(np.prod(differences / ratio, axis=0))) * np.sign(z[moved])
    turn = (weight / differences).T
    basis[:, moved] = basis[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
    values[moved] = new
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def fitted_basis(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Eigenvectors, as columns, of the scatter of all vectors x of `fit` around sums / n."""
    width = len(sums)
    parts = max(fit.sparkSession.sparkContext.defaultParallelism, -(-n // TASK_VECTORS))

    def spectrum(part: int, values: np.ndarray, basis: np.ndarray) -> pa.Table:
        return pa.table({"part": pa.array([part], pa.int64()), "spectrum": pa.array([values], pa.list_(pa.float64())),
                         "basis": pa.array([basis.ravel()], pa.list_(pa.float64()))})

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, basis = np.zeros(width), np.eye(width)
        for batch in batches:
            for vector in (n * rows_of(batch.column("x"), width) - sums) / n:
                values, basis = add_vector(values, basis, vector)
        yield from spectrum(TaskContext.get().partitionId(), values, basis).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        spectra = zip(table["spectrum"].combine_chunks(), table["basis"].combine_chunks())
        values, basis = (c.values.to_numpy() for c in next(spectra))
        basis = basis.reshape(width, width)
        for other_values, other_basis in spectra:
            roots = np.sqrt(np.maximum(other_values.values.to_numpy(), 0))
            for direction in (other_basis.values.to_numpy().reshape(width, width) * roots).T[roots > 0]:
                values, basis = add_vector(values, basis, direction)
        return spectrum(0, values, basis)

    spectra = fit.repartition(parts, "x").mapInArrow(decompose, SPECTRUM)
    while parts > 1:
        parts = -(-parts // MERGED)
        spectra = (spectra.groupBy((F.col("part") % parts).alias("next")).applyInArrow(
            lambda key, table: merge(table).set_column(0, "part", pa.array([key[0].as_py()], pa.int64())), SPECTRUM))
    return np.array(spectra.first()["basis"]).reshape(width, width)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors on the principal components of all distinct vectors, at unit variance.

    vectors has vec_id and embedding, an array of whole numbers. Rows whose
    embedding is null or holds a null are left out. Shorter vectors are filled up
    with zeros. Returns a row for each other input row, repeated ones too, and
    component (from 1, by falling variance, as many as the vectors are long at
    most): vec_id, component, n (distinct vectors), deviation (squared distance
    from the mean, times n squared; null beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (largest difference
    between the covariance of the whitened distinct vectors and the identity).
    Along a component without variance `whitened` is null, and so is `explained`
    if there is no variance at all. An empty table gives no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    known = vectors.filter(F.forall("embedding", lambda c: c.isNotNull())).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<long>").alias("x"))
    width = known.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    filled = known.withColumn("x", filled_up("x", width))
    fit = stored(filled.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    totals = fit.select(F.posexplode("x").alias("i", "entry")).groupBy("i").agg(F.sum("entry").alias("total")).orderBy("i")
    sums = np.array([r["total"] for r in totals.collect()], "i8")

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (n * rows_of(batch.column("x"), width) - sums) / n

    basis = np.linalg.qr(fitted_basis(fit, n, sums))[0]

    def projected_scatter(batch: pa.RecordBatch) -> np.ndarray:
        projected = centred(batch) @ basis
        return projected.T @ projected

    variances, turn = np.linalg.eigh(summed_matrix(fit, projected_scatter, (width, width)) / n)
    variances, axes = variances[::-1], (basis @ turn)[:, ::-1]
    total = variances.sum()
    kept = min(components, width)
    real = variances[:kept] > width * ROUNDING * max(variances[0], 0)
    axes = axes[:, :kept] * np.sign(axes[np.abs(axes[:, :kept]).argmax(axis=0), np.arange(kept)])
    scaled = axes / np.sqrt(np.where(real, variances[:kept], np.inf))

    def whitened_scatter(batch: pa.RecordBatch) -> np.ndarray:
        white = centred(batch) @ scaled
        return white.T @ white

    error = float(np.abs(summed_matrix(fit, whitened_scatter, (kept, kept)) / n - np.diag(real)).max())
    explained = np.maximum(variances[:kept], 0) / total if total > 0 else np.zeros(kept)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            away = n * rows_of(batch.column("x"), width) - sums
            too_large = (away.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
            deviation = pa.array((away * away).sum(axis=1), mask=too_large)
            each = np.repeat(np.arange(rows), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype="i4"), rows)),
                pa.array(np.full(rows * kept, n)), deviation.take(pa.array(each)),
                pa.array((away / n @ scaled).ravel(), mask=np.tile(~real, rows)),
                pa.array(np.tile(explained, rows), mask=np.full(rows * kept, not total > 0)),
                pa.array(np.full(rows * kept, error))], names=[f.split()[0] for f in schema.split(", ")])

    return filled.mapInArrow(project, schema)
