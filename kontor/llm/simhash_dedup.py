"""Near-duplicate documents by SimHash.

Fingerprints that differ in few bits are found through a coarser measure: the
number of set bits in each two-bit segment. The Manhattan distance between two
such count vectors never exceeds the number of differing bits. A grid over the
counts of each half of the fingerprint therefore brings all close pairs
together: if the whole differs by at most r, one half differs by at most r // 2,
and two vectors that close share a cell when each is filed under every cell
within half that distance. Pairs that meet are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kontor.llm.components import connected_components, join_roots, linked_pairs, spread_cells, whole_groups
from kontor.llm.tables import free_name, stored
from kontor.llm.words import hex16, lower_ascii, majority_bits, vote_columns, words

ODD_BITS = 0x5555555555555555


def shingle_fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """SimHash of each document: (doc_id, simhash long).

    Shingles are runs of shingle_words words, A-Z lower-cased, repeats counted;
    a shorter text is one shingle, and a text without words (or null) has the
    fingerprint zero. A bit is set if over half the shingles' XXH64 values set it.
    Repeated rows give one row.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("copy"),
                        words(lower_ascii(F.col(text_column))).alias("w"))
    last = F.greatest(F.size("w") - shingle_words, F.lit(0))
    each = texts.select("doc_id", "copy", "w", last.alias("last"), F.posexplode("w").alias("i", "first"))
    rest = [F.get("w", F.col("i") + k) for k in range(1, shingle_words)]
    hashed = F.when(F.col("first") != "", F.xxhash64(F.concat_ws(" ", "first", *rest)))
    votes = (each.filter("i <= last").select("doc_id", "copy", hashed.alias("h"))
             .groupBy("doc_id", "copy").agg(*vote_columns(F.col("h"))))
    return votes.select("doc_id", majority_bits().alias("simhash")).distinct()


def grid_cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """File each (simhash, node) under the cells near its counts: one row per cell."""
    high = F.shiftrightunsigned("simhash", 1).bitwiseAND(F.lit(ODD_BITS))
    low = F.col("simhash").bitwiseAND(F.lit(ODD_BITS))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = prints.select("simhash", "node", F.explode(F.array(
        F.struct(F.lit(0).alias("half"), counts.bitwiseAND(F.lit(0xFFFFFFFF)).alias("at")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned(counts, 32).alias("at")))).alias("c"))
    cells = cells.select("simhash", "node", "c.half", "c.at")
    for _ in range(-(-(max_bits // 2) // 2)):
        place = (F.abs("step") - 1) * 2
        one = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        count = F.call_function("shiftright", F.col("at"), place).bitwiseAND(F.lit(3))
        moved = (F.when(F.col("step") == 0, F.col("at"))
                 .when((F.col("step") > 0) & (count < 2), F.col("at") + one)
                 .when((F.col("step") < 0) & (count > 0), F.col("at") - one))
        cells = (cells.withColumn("step", F.explode(F.sequence(F.lit(-16), F.lit(16))))
                 .select("simhash", "node", "half", moved.alias("at")).filter("at is not null"))
    return cells.select("simhash", "node", (F.col("at") * 2 + F.col("half")).alias("cell"))


def link_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all nodes whose fingerprints differ in at most
    max_bits bits. Within a cell only a tree of links is returned, not every pair."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            prints_, node = rows["simhash"].view("u8"), rows["node"]
            root = np.arange(len(node))
            for i, j in linked_pairs(rows, lambda i, j: np.bitwise_count(prints_[i] ^ prints_[j]) <= max_bits):
                root = join_roots(root, i, j)
            tied = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], names=["a", "b"])

    groups = spread_cells(grid_cells(prints, max_bits), "cell", "simhash")
    return (groups.select("group", "piece", "across", F.col("simhash").cast("long").alias("simhash"), "node")
            .repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most max_bits bits.

    Returns (doc_id, simhash, component_id); component_id is the smallest doc_id
    that links reach. Documents without words share the fingerprint zero and are
    linked like any other; rows without doc_id get a null component. Repeated rows
    give one row, an empty table gives none, other columns are not read.
    """
    if not 0 <= max_bits <= 63:
        raise ValueError("max_bits must lie between 0 and 63")
    prints = stored(shingle_fingerprints(docs, shingle_words), "simhash")
    nodes = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("node")).filter("node is not null"), "simhash-nodes")
    # A doc_id with several texts ties their fingerprints together.
    repeated = (prints.join(nodes, "simhash").groupBy("doc_id")
                .agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a <> b").select("a", "b"))
    linked = connected_components(link_prints(nodes, max_bits).union(repeated))
    named = nodes.join(linked, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "simhash", "left").select(
        "doc_id", "simhash", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id.

    Rows without doc_id are kept; rows that repeat a doc_id with the same text are
    kept once."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    left = docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    same_text = free_name(docs, "same text")
    return left.withColumn(same_text, F.xxhash64("text")).dropDuplicates(["doc_id", same_text]).drop(same_text)


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """near_duplicates of four-word shingles at four bits, with the fingerprint in hexadecimal."""
    return near_duplicates(docs, 4, 4).select("doc_id", hex16(F.col("simhash")).alias("fingerprint"), "component_id")
