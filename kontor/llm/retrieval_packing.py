"""Packing documents into training windows beside their lexical neighbours.

Documents are dealt into shards by the smallest hash of their words, which texts with
common words tend to share. Each shard has an inverted index with BM25 weights over token ids. A seed
document asks it for its best neighbours; those not yet used follow the seed until
the window is full. The document that the window's end cuts is the next seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kontor.llm.tables import stored
from kontor.llm.tokens import encoder
from kontor.llm.words import words

WINDOW = 4096
#: Tokens in one shard's index, about.
SHARD_IDS = 1 << 19
#: Text that one task packs, in bytes.
TASK_BYTES = 32 << 20
#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75


class ShardIndex:
    """Inverted index of one shard: for each term, its documents and their BM25 weights."""

    def __init__(self, docs: list[np.ndarray]):
        n = len(docs)
        lengths = np.array([len(d) for d in docs])
        terms = np.concatenate(docs).astype("i8") * n + np.repeat(np.arange(n), lengths)
        pairs, counts = np.unique(terms, return_counts=True)
        self.term, self.doc = pairs // n, pairs % n
        self.begin = np.searchsorted(self.term, np.arange(self.term[-1] + 2))
        found_in = np.diff(self.begin)[self.term]
        rarity = np.log1p((n - found_in + 0.5) / (found_in + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weight = rarity * counts * (K1 + 1) / (counts + norm[self.doc])
        self.by_doc = np.argsort(self.doc, kind="stable")
        self.doc_begin = np.searchsorted(self.doc[self.by_doc], np.arange(n + 1))
        self.n = n

    def neighbours(self, seed: int) -> np.ndarray:
        """Documents that share terms with the seed, best first."""
        own = self.by_doc[self.doc_begin[seed]:self.doc_begin[seed + 1]]
        begin, end = self.begin[self.term[own]], self.begin[self.term[own] + 1]
        shared = end - begin > 1  # a term of the seed alone leads to no neighbour
        begin, length = begin[shared], (end - begin)[shared]
        postings = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        scores = np.bincount(self.doc[postings], self.weight[postings], self.n)
        ranked = np.argsort(-scores, kind="stable")
        return ranked[scores[ranked] > 0]


def shard_order(docs: list[np.ndarray], filled: int = 0, window: int = WINDOW) -> list[int]:
    """Order of a shard's documents in which each window holds a seed and its neighbours.
    `filled` tokens of the first window are taken already."""
    index, unused = ShardIndex(docs), np.ones(len(docs), bool)
    order: list[int] = []
    ranked, lowest = iter(()), 0
    for _ in range(len(docs)):
        chosen = next((d for d in ranked if unused[d]), None)
        fresh = chosen is None
        if fresh:
            while not unused[lowest]:
                lowest += 1
            chosen = lowest
        unused[chosen] = False
        order.append(chosen)
        filled += len(docs[chosen])
        if fresh or filled >= window:
            ranked = iter(index.neighbours(chosen))
        filled %= window
    return order


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most `window` tokens.

    Null texts count as empty; each document ends with the end id. Every id lies
    in exactly one piece. Sequences are full; what is left at the end of a task
    goes to sequences whose lengths are powers of two, so that nothing is padded.
    Returns doc_id, start (the document's ids before the piece), length, ids
    (little-endian 32-bit integers), doc_tokens, sequence_id and offset in the
    sequence. Repeated rows are packed each for itself; an empty table gives no rows.
    """
    kinship = F.array_min(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)))
    kin = stored(docs.select("doc_id", "text", kinship.alias("kinship"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")), "kinship")
    tasks = max(1, -(-(kin.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES))
    # Texts of one hash that fill much of a task are dealt to several. There are at most
    # four such hashes for each task, so their table is small.
    pieces = F.ceil(F.sum("size") * 4 / TASK_BYTES).alias("pieces")
    large = kin.groupBy("kinship").agg(pieces).filter("pieces > 1")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        task, sequence, offset = 0, 0, 0
        last: list[tuple] = []  # pieces of the window that is not full yet
        held: list[tuple[int | None, bytes]] = []
        n = 0

        def cut() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, offset, last
            rows = last
            ids = [np.frombuffer(d, "<u4") for _, d in held]
            for k in shard_order(ids, offset, window):
                doc_id, data = held[k]
                start, total = 0, len(data) // 4
                while start < total:
                    length = min(window - offset, total - start)
                    rows.append((doc_id, start, length, data[4 * start:4 * (start + length)], total, task + sequence, offset))
                    start, offset = start + length, offset + length
                    if offset == window:
                        sequence, offset = sequence + 1, 0
            last = [r for r in rows if r[5] == task + sequence]
            yield table([r for r in rows if r[5] != task + sequence])

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        def rest() -> Iterator[tuple]:
            """The last pieces, in sequences as long as the powers of two in their sum."""
            number, at, room = sequence, 0, 1 << (offset.bit_length() - 1) if offset else 0
            left = offset
            for doc_id, start, length, data, total, _, _ in last:
                done = 0
                while done < length:
                    part = min(length - done, room - at)
                    yield (doc_id, start + done, part, data[4 * done:4 * (done + part)], total, task + number, at)
                    done, at = done + part, at + part
                    if at == room:
                        left -= room
                        number, at, room = number + 1, 0, 1 << (left.bit_length() - 1) if left else 0

        for batch in batches:
            for place, doc_id, text in zip(*(batch.column(k) for k in range(3))):
                task = place.as_py() << 32
                held.append((doc_id.as_py(), encode(text.as_py())))
                n += len(held[-1][1]) // 4
                if n >= SHARD_IDS:
                    yield from cut()
                    held, n = [], 0
        if held:
            yield from cut()
        yield table(list(rest()))

    piece = F.pmod(F.xxhash64("doc_id", "size"), F.coalesce("pieces", F.lit(1)))
    dealt = (kin.join(F.broadcast(large), "kinship", "left").withColumn("piece", piece).repartition(tasks, "kinship", "piece")
             .sortWithinPartitions("kinship", "piece", "doc_id", F.xxhash64("text"))
             .select(F.spark_partition_id().cast("long").alias("task"), "doc_id", "text"))
    return dealt.mapInArrow(fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packing_report(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
