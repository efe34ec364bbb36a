"""Hard negatives of anchor vectors: rows of another label that score just below a positive.

For each of an anchor's positives the wanted negatives score between a share of the
positive's score and that score. These windows overlap, but their upper limits cut
the scores into slots that don't. Each task keeps only the best rows of each slot,
Spark merges these, and the best rows below a limit are then the slots from that
limit down, one after the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from kontor.llm.sums import filled_up, rows_of
from kontor.llm.tables import stored

#: Numbers in the vectors, and in the scores, that a task holds at a time, about.
BLOCK_NUMBERS = 1 << 22
NO_ROW = np.iinfo("i8").min


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    bound = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if bound < 2 ** 53:  # sums stay exact in double precision, which is faster
        return (anchors.astype(float) @ rows.T.astype(float)).astype("i8")
    return anchors @ rows.T


def slot_table(found: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, "i8")] * 4
    return pa.table(dict(zip(("anchor_id", "slot", "score", "other_id"), columns)))


def best_in_slots(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same_label: bool, most: int) -> pa.Table:
    """The `most` best rows in each slot of each anchor, of its own label or of other ones.

    Both sides have vec_id, label and x; anchors have `limits`, falling scores: slot k
    holds what scores up to limits[k] and more than limits[k + 1]. Equal scores go
    by the smaller id. Returns anchor_id, slot, score and other_id.
    """
    order = np.argsort(rows["vec_id"])[::-1]
    ids, labels, x = (rows[k][order] for k in ("vec_id", "label", "x"))
    shift = len(ids).bit_length()
    room = NO_ROW >> shift
    found: list[tuple[np.ndarray, ...]] = []
    step = max(1, BLOCK_NUMBERS // len(ids))
    for first in range(0, len(anchors["vec_id"]), step):
        part = slice(first, first + step)
        score = scores(anchors["x"][part], x)
        if score.size and (score.max() >= -room or score.min() <= room):
            raise ValueError("scores are too large: scale the vectors to smaller whole numbers")
        # A row's place breaks ties, so one sort puts all rows in order.
        keys = (score << shift) | np.arange(len(ids))
        keys[((anchors["label"][part][:, None] == labels) != same_label) | (anchors["vec_id"][part][:, None] == ids)] = NO_ROW
        keys.sort(axis=1)
        for k, row in enumerate(keys, first):
            limits = np.clip(anchors["limits"][k], room + 1, -room - 2)
            ends = np.append(np.searchsorted(row, (limits + 1) << shift), np.searchsorted(row, NO_ROW, "right"))
            for slot, (end, begin) in enumerate(zip(ends, ends[1:])):
                best = row[max(begin, end - most):end]
                if len(best):
                    found.append((np.full(len(best), anchors["vec_id"][k]), np.full(len(best), slot), best >> shift,
                                  ids[best & ((1 << shift) - 1)]))
    return slot_table(found)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels in the positive's window.

    vectors has vec_id, label and embedding, an array of whole numbers (quantised
    vectors); `anchor` is the condition on vec_id that picks the anchors. Scores are
    inner products; equal scores go by the smaller vec_id. An anchor's positives
    are the `positives` best other rows of its label. A negative scores at most as
    much as the positive and at least least_percent hundredths of that.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows without vec_id, label or embedding, or with a null in it,
    take no part. Of rows with equal vec_id the one with the smallest label and
    embedding counts. Shorter vectors are filled up with zeros. Anchors without
    positives and windows without negatives give no rows, as does an empty table.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda c: c.isNotNull())
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<long>").alias("x"))
    rows = stored(vectors.filter(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
                  .select("vec_id", "row.*"), "labelled-vectors")
    n, width = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    width = max(width or 0, 1)
    rows = rows.withColumn("x", filled_up("x", width))
    anchors = rows.filter(anchor)
    row_tiles = max(2 * rows.sparkSession.sparkContext.defaultParallelism, -(-n * width // BLOCK_NUMBERS))
    anchor_tiles = max(1, -(-anchors.count() * width // BLOCK_NUMBERS))

    def best(anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """Compare every anchor with every row. Both sides are dealt into tiles of bounded
        size, and each pair of tiles is a group of its own."""
        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            if not left.num_rows or not right.num_rows:
                return slot_table([])
            sides = []
            for table in (left.combine_chunks(), right.combine_chunks()):
                sides.append({k: table[k].to_numpy() for k in ("vec_id", "label")} | {"x": rows_of(table["x"].combine_chunks(), width)})
            sides[0]["limits"] = left["limits"].to_pylist()
            return best_in_slots(*sides, same_label, most)

        tile = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        # Renamed copies of the columns, since both sides come from one table.
        copies = [F.col(c).alias(c) for c in ("vec_id", "label", "x", "limits")]
        left = anchors.select(*copies, tile(anchor_tiles).alias("a"), each(row_tiles).alias("r"))
        right = rows.select("vec_id", "label", "x", tile(row_tiles).alias("r"), each(anchor_tiles).alias("a"))
        found = left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(
            compare, "anchor_id long, slot long, score long, other_id long")
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
        return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)

    everything = F.array(F.lit(-NO_ROW - 1))
    own = (best(anchors.withColumn("limits", everything), True, positives).groupBy("anchor_id")
           .agg(F.array_sort(F.collect_list(F.struct("place", "score", "other_id"))).alias("positives")))
    own = stored(own, "positives")
    limited = anchors.join(own, F.col("vec_id") == F.col("anchor_id")).withColumn("limits", F.col("positives.score"))
    slots = (best(limited, False, negatives).groupBy("anchor_id")
             .agg(F.array_sort(F.collect_list(F.struct("slot", "place", "score", "other_id"))).alias("slots")))
    windows = own.join(slots, "anchor_id").select("anchor_id", "slots", F.posexplode("positives").alias("k", "positive"))
    # Lower slots hold lower scores, so those from the positive's own slot down, in a row, are already in order.
    below = F.slice(F.filter("slots", lambda s: s["slot"] >= F.col("k")), 1, negatives)
    close = F.filter(below, lambda s: s["score"] * 100 >= F.col("positive.score") * least_percent)
    return (windows.select("anchor_id", "positive", F.posexplode(close).alias("rank", "negative"))
            .select("anchor_id", F.col("positive.other_id").alias("positive_id"), (F.col("rank") + 1).alias("rank"),
                    F.col("negative.other_id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    F.col("negative.score").alias("negative_score")))
