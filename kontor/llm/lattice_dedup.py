"""Near-duplicate vectors by lattice hashing.

Each unit vector is projected at random to eight dimensions, once for each table,
and decoded to the nearest point of the E8 lattice. Besides that cell it is filed
under the nearest one of the lattice's other coset, so that vectors on both sides
of a cell wall still meet. Vectors that share a cell are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from kontor.llm.components import connected_components, join_roots, linked_pairs, spread_cells, whole_groups
from kontor.llm.tables import stored

TABLES = 6
#: Lattice units for the mean projected length of a unit vector. At cosine 0.98
#: two vectors then lie about half a unit apart, and nearly all such pairs meet in some table.
SCALE = 7.0 / np.sqrt(8.0)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum (the lattice D8)."""
    near = np.rint(x)
    odd = near.sum(axis=1) % 2 != 0
    off = x - near
    rows, worst = np.arange(len(x)), np.abs(off).argmax(axis=1)
    near[rows, worst] += np.where(odd, np.where(off[rows, worst] >= 0, 1, -1), 0)
    return near


def e8_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points of both cosets of D8 that make up E8, in half units."""
    return (2 * _nearest_even(x)).astype("i8"), (2 * _nearest_even(x - 0.5) + 1).astype("i8")


@lru_cache(maxsize=8)
def projections(size: int) -> list[np.ndarray]:
    """One matrix with orthogonal columns for each table, the same in every task."""
    random = np.random.default_rng(8)
    wide = max(size, 8)
    return [np.linalg.qr(random.normal(size=(wide, 8)))[0][:size] * SCALE * np.sqrt(wide / 8) for _ in range(TABLES)]


def _mixed(point: np.ndarray, seed: int) -> np.ndarray:
    key = np.full(len(point), seed, "u8")
    for column in point.T:
        key = (key ^ column.view("u8")) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


def lattice_cells(vectors: np.ndarray) -> np.ndarray:
    """Cells of unit vectors (rows): two for each table."""
    cells = []
    for table, matrix in enumerate(projections(vectors.shape[1])):
        cells += [_mixed(np.ascontiguousarray(p), 1000 * vectors.shape[1] + table) for p in e8_points(vectors @ matrix)]
    return np.stack(cells, axis=1).view("i8")


def _unit_rows(lists: list[list[float]]) -> np.ndarray:
    """Vectors at length one in double precision; shorter ones are filled up with zeros."""
    size = max(map(len, lists), default=0)
    rows = np.array([x if len(x) == size else x + [0.0] * (size - len(x)) for x in lists], "f8").reshape(len(lists), size)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is least_cosine or more.

    vectors has vec_id, embedding (array of numbers) and label. Returns vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id that
    links reach) and kept (whether that is the vector itself), one row for each
    input row. A vector that has no label, is null, empty or all zero, or holds
    null or non-finite numbers links with nothing, nor do vectors of different lengths.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    # Equal vectors are compared once, so a large group of copies is a single row.
    unique = stored(rows.filter("usable").groupBy("label", "embedding")
                    .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding").to_pylist()
            cells: list[list[int]] = [[]] * len(lists)
            for size in set(map(len, lists)):
                at = [i for i, x in enumerate(lists) if len(x) == size]
                for i, row in zip(at, lattice_cells(_unit_rows([lists[i] for i in at])).tolist()):
                    cells[i] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "cells"])

    filed = unique.select("label", "embedding", "node", "copies").mapInArrow(
        file, unique.select("label", "embedding", "node", "copies").schema.add("cells", T.ArrayType(T.LongType())))
    filed = filed.withColumn("cells", F.array_distinct(F.transform("cells", lambda c: F.xxhash64(c, F.col("label")))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            unit = _unit_rows([list(x) for x in rows["embedding"]])
            size = np.array([len(x) for x in rows["embedding"]])
            node, copies, cell = rows["node"], rows["copies"], rows["cell"]
            most = max(map(len, rows["cells"]))
            cells = np.array([[*x, *[x[0]] * (most - len(x))] for x in rows["cells"]], "i8")

            def linked(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                hit = (np.einsum("ij,ij->i", unit[i], unit[j]) >= least_cosine) & (size[i] == size[j])
                i, j = i[hit], j[hit]
                # A pair that shares several cells counts in the lowest of them only.
                shared = (cells[i][:, :, None] == cells[j][:, None, :]).any(axis=2)
                hit[hit] = np.where(shared, cells[i], np.iinfo("i8").max).min(axis=1) == cell[i]
                return hit

            root, links = np.arange(len(node)), np.zeros(len(node), "i8")
            for i, j in linked_pairs(rows, linked):
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root = join_roots(root, i, j)
            hit = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node[hit], node[root[hit]], links[hit])],
                                             names=["a", "b", "links"])

    groups = spread_cells(filed.withColumn("cell", F.explode("cells")), "cell", "node")
    found = stored(groups.select("group", "piece", "across", "node", "copies", "cell", "cells", "embedding")
                   .repartition("group").sortWithinPartitions("group")
                   .mapInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (unique.join(counts, "node", "left").join(connected_components(found.select("a", "b")), "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = rows.filter("usable").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
