"""Connected components of a link table, and links within cells of candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kontor.llm.tables import stored

#: Rows of one cell that are compared in one piece; larger cells are split into pairs of such pieces.
PIECE_ROWS = 1024
#: Rows that a task takes up before it compares them.
TASK_ROWS = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: (node, component), where
    component is the smallest node reachable.

    links has long columns a and b. Each round points every node's larger
    neighbours, then its smaller ones, at its smallest neighbour; the number of
    rounds grows with the logarithm of the longest chain. Null ends and links of
    a node with itself are left out; no links give no rows.
    """
    edges = stored(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before or not state[0]:
            named = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return named.union(edges.select("v", F.col("v").alias("component")).distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        outward = outward.filter("u <> v").distinct()
        least = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(inward.union(least).distinct(), "links")


def spread_cells(rows: DataFrame, cell: str, member: str) -> DataFrame:
    """Give rows that share a cell a common `group` of bounded size.

    A cell of up to PIECE_ROWS rows is one group. A larger one is cut into
    pieces, and each pair of pieces is a group, so that any two rows of a cell
    still meet exactly once however many rows the cell has. `piece` says which
    piece a row belongs to; `across` marks groups where only rows of different
    pieces are to be compared.
    """
    large = (rows.groupBy(cell).agg(F.count("*").alias("n")).filter(F.col("n") > PIECE_ROWS)
             .select(cell, F.ceil(F.col("n") / PIECE_ROWS).cast("int").alias("pieces")))
    own = F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("pieces")).cast("int")
    split = (rows.join(large, cell, "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
             .withColumn("piece", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    return split.select(
        *rows.columns, "piece", (F.col("piece") != F.col("other")).alias("across"),
        F.xxhash64(cell, F.least("piece", "other"), F.greatest("piece", "other")).alias("group"))


def whole_groups(batches: Iterator[pa.RecordBatch], task_rows: int = TASK_ROWS) -> Iterator[dict[str, np.ndarray]]:
    """Columns of sorted batches, cut between groups, task_rows rows or more at a time."""
    held: list[pa.RecordBatch] = []
    n = 0

    def columns(table: pa.Table) -> dict[str, np.ndarray]:
        table = table.combine_chunks()
        return {k: table[k].to_numpy(zero_copy_only=False) for k in table.column_names}

    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < task_rows:
            continue
        table = pa.Table.from_batches(held)
        group = table["group"].to_numpy()
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield columns(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
            n = table.num_rows - cut
    if n:
        yield columns(pa.Table.from_batches(held))


def linked_pairs(rows: dict[str, np.ndarray],
                 test: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all pairs within a group for which test(i, j) holds,
    one array for each distance between the two rows."""
    group, piece, across = rows["group"], rows["piece"], rows["across"]
    i, step = np.arange(len(group)), 1
    while True:
        i = i[i + step < len(group)]
        i = i[group[i] == group[i + step]]
        if not len(i):
            return
        j = i + step
        wanted = ~across[i] | (piece[i] != piece[j])
        a, b = i[wanted], j[wanted]
        for k in range(0, len(a), TASK_ROWS):
            hit = test(a[k:k + TASK_ROWS], b[k:k + TASK_ROWS])
            if hit.any():
                yield a[k:k + TASK_ROWS][hit], b[k:k + TASK_ROWS][hit]
        step += 1


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of the linked positions a and b; every root is its tree's first position."""
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(up := root[root], root):
            root = up
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root
