"""Removing passages of words that stand in an earlier document.

Spans of text that may repeat come in groups that share a short run of words
(see anchored.py); large groups are divided further by longer runs. The suffixes
in a group form a tree: its nodes at depth d are the different runs of d words.
The tree is grown level by level, each twice as deep as the one before, and a
branch with a single suffix is cut at once. The nodes left at the depth of a window
are the repeated passages.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kontor.llm.anchored import repeated_spans, union_of, with_spans, word_symbols

WINDOW_WORDS = 50
#: Words in the run that brings equal windows together.
ANCHOR_WORDS = 16
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def deep_nodes(symbols: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Number of the tree node at `depth` that each suffix in starts runs through,
    -1 where no other suffix of starts does."""
    def shared(key: np.ndarray) -> np.ndarray:
        _, number, count = np.unique(key, return_inverse=True, return_counts=True)
        return np.where(count[number] > 1, number, -1)

    # Every position needs a node at the levels above; positions past the end have their own.
    node, level = np.unique(symbols, return_inverse=True)[1].astype("i8"), 1
    while 2 * level <= depth:
        below = np.full(len(node), -1)
        below[:-level] = node[level:]
        node = np.unique(node * (len(node) + 1) + below + 1, return_inverse=True)[1].astype("i8")
        level *= 2
    return shared(node[starts] * (len(node) + 1) + node[starts + depth - level])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a run of `window` words that also starts in a
    document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one
    space) for every row. Null and empty texts have no words. Rows without doc_id
    lose nothing; rows that repeat a doc_id count as the same document.
    """
    found = repeated_spans(docs, word_symbols, window, ANCHOR_WORDS, False, lambda s, at: deep_nodes(s, at, window))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = WORD.findall((text or "").encode())
                kept, at = [], 0
                for start, stop in union_of(spans):
                    kept += words[at:start]
                    at = stop
                kept += words[at:]
                result.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*result), (pa.int64(), pa.int64(), pa.string()))]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return with_spans(docs, found).mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(cleaned: DataFrame) -> DataFrame:
    """Cleaned documents with the SHA-256 of the kept text in its place."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
