"""Removing byte strings that stand earlier in the corpus.

Spans of text that may repeat come in groups (see anchored.py). Suffixes that end a
possible string are sorted by their first bytes, so that those which share them form
an interval. Breadth-first backward extension then lengthens the strings of all
intervals at once by the bytes in front of their suffixes, the entries of a
Burrows-Wheeler transform, several at a time. An interval with different bytes in front
is divided, and suffixes left alone are dropped. Common strings so appear by increasing
length, and the search stops at the least length that counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kontor.llm.anchored import byte_symbols, repeated_spans, union_of, with_spans

LEAST_BYTES = 100
#: Bytes in the run that brings equal strings together.
ANCHOR_BYTES = 32
#: Bytes that the search goes back at a time; they fit one 64-bit number.
STEP_BYTES = 8


def following_bytes(text: np.ndarray) -> np.ndarray:
    """For each position of a byte text the next STEP_BYTES bytes as a number, zeros after the end."""
    padded = np.append(text, np.zeros(STEP_BYTES - 1, "u1")).astype("u8")
    number = np.zeros(len(text), "u8")
    for k in range(STEP_BYTES):
        number = number << np.uint64(8) | padded[k:k + len(text)]
    return number


def long_intervals(text: np.ndarray, least: int, starts: np.ndarray) -> np.ndarray:
    """For each of the different positions in starts the number of the interval of suffixes
    that share its first `least` bytes (STEP_BYTES at least), -1 where no other suffix from
    starts does."""
    block = following_bytes(text)
    # The search begins with the suffixes from which it reaches a start, sorted by their first bytes.
    at = starts + (least - STEP_BYTES)
    at = at[np.argsort(block[at])]
    first = np.append(True, block[at[1:]] != block[at[:-1]])[:len(at)]  # where an interval begins
    length = STEP_BYTES
    while True:
        several = ~(first & np.append(first[1:], True))
        at, first = at[several], first[several]
        if length == least or not len(at):
            break
        step = min(STEP_BYTES, least - length)
        length += step
        at = at - step
        front = block[at]  # what stands in front; after a shorter step also bytes that are equal anyway
        differs = np.flatnonzero((front[1:] != front[:-1]) & ~first[1:])
        if len(differs):  # an interval with different bytes in front is divided by them
            number = np.cumsum(first)
            divided = np.zeros(number[-1] + 1, bool)
            divided[number[differs]] = True
            member = np.flatnonzero(divided[number])
            order = member[np.lexsort((front[member], number[member]))]
            at[member], front, number = at[order], front[order], number[order]
            first[member[1:]] = (front[1:] != front[:-1]) | (number[1:] != number[:-1])
    found = np.full(len(text), -1)
    found[at] = np.cumsum(first)
    return found[starts]


def remove_repeated_bytes(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Remove every byte covered by a string of `least` bytes that also starts
    earlier, in a document with a smaller doc_id or before in the same one.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the
    bytes left, which may cut a character) for every row. Null texts count as empty.
    Rows without doc_id lose nothing; rows that repeat a doc_id count as the same document.
    """
    found = repeated_spans(docs, byte_symbols, least, ANCHOR_BYTES, True, lambda s, at: long_intervals(s, least, at),
                           plain=lambda text: np.frombuffer(text, "u1"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, runs = (text or "").encode(), union_of(spans)
                ends = [0, *[stop for _, stop in runs]]
                kept = b"".join(data[a:b] for a, b in zip(ends, [*[start for start, _ in runs], len(data)]))
                result.append((len(data), len(data) - len(kept), len(runs), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*result), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(docs, found).mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_report(cleaned: DataFrame) -> DataFrame:
    """Cleaned documents with the SHA-256 of the kept bytes in their place."""
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
