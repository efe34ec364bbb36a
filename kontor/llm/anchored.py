"""Repeated windows of a corpus: finding which ones can repeat.

A window is a run of `length` symbols (bytes or words) of one document. Its anchor
is the rarest-looking short run inside it, by hash, so equal windows have equal
anchors at the same place. Neighbouring windows with the same anchor travel as one
span. A span whose whole content stands earlier is a repeat. Only where one anchor
occurs with different contents do single windows need comparing, and only these
spans' contents are moved; each job passes its own comparison for them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kontor.llm.components import whole_groups
from kontor.llm.tables import stored

#: Symbols that are hashed at once; longer documents are taken in pieces that overlap by a window.
CHUNK = 1 << 20
#: Bytes of shorter documents that are hashed at once, few enough for a processor's cache.
HELD_BYTES = 1 << 17
#: Spans of one anchor that are compared in one group. Anchors with more have their
#: windows dealt over several groups by content, once for all copies that a task held together.
GROUP_SPANS = 5_000
#: Spans that a task holds before it looks for repeats among them.
HELD_SPANS = 400_000
#: Different spans of one anchor, of those held, that meet the other tasks' spans; two at least.
#: They show that the anchor has several contents, so the others need no meeting to be compared.
PEERS = 16
#: Symbols of frequent anchors' spans that a task holds before it looks for repeated windows among them.
HELD_SYMBOLS = CHUNK
#: What is known of a span: nothing yet, that it is a repeat, or that its windows must be compared.
OPEN, REPEAT, COMPARE = 0, 1, 2
BASE = 0x9E3779B97F4A7C15 | 1

#: (first symbol of each document, symbols) of a list of texts.
Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up = np.full(2 * CHUNK + 1, BASE, "u8")
    down = np.full(2 * CHUNK + 1, pow(BASE, -1, 1 << 64), "u8")
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RunHashes:
    """Hashes of any runs of up to 2 * CHUNK symbols."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, "u8")
        np.cumsum(symbols * _powers()[0][:len(symbols)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * _powers()[1][start] + (stop - start).astype("u8"))

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all runs of `length` symbols, in order."""
        return mixed((self.sums[length:] - self.sums[:-length]) * _powers()[1][:len(self.sums) - length] + np.uint64(length))


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte is a symbol."""
    first = np.cumsum([0, *map(len, texts)])
    return first, mixed(np.arange(1, 257, dtype="u8"))[np.frombuffer(b"".join(texts), "u1")]


def word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every run of characters other than ASCII white space is a symbol, by its hash."""
    data = np.frombuffer(b" ".join([*texts, b""]), "u1")
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype("i1")))
    start, stop = edge[::2], edge[1::2]
    codes = np.empty(len(start), "u8")
    for a in range(0, len(start), CHUNK // 16):  # words are short; one longer than the table of powers is hashed alone
        b = min(a + CHUNK // 16, len(start))
        low, high = start[a], stop[b - 1]
        if high - low <= 2 * CHUNK:
            codes[a:b] = RunHashes(mixed(data[low:high].astype("u8") + np.uint64(1)))(start[a:b] - low, stop[a:b] - low)
        else:
            for k in range(a, b):
                pieces = [data[x:min(x + CHUNK, stop[k])] for x in range(start[k], stop[k], CHUNK)]
                hashes = [RunHashes(mixed(p.astype("u8") + np.uint64(1)))(np.array([0]), np.array([len(p)])) for p in pieces]
                codes[k] = hashes[0][0] if len(pieces) == 1 else RunHashes(np.concatenate(hashes))(np.array([0]), np.array([len(pieces)]))[0]
    text_start = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return np.searchsorted(start, text_start), codes


def spans(symbols: np.ndarray, first: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Spans of windows that share an anchor: (start, stop, anchor hash, content hash).
    first lists where each document starts, and the end."""
    n, reach = len(symbols), length - gram + 1
    valid = np.zeros(n + 1, "i8")
    long_ = np.diff(first) >= length
    np.add.at(valid, first[:-1][long_], 1)
    np.add.at(valid, first[1:][long_] - length + 1, -1)
    valid = np.cumsum(valid)[:n] > 0
    if not valid.any():
        return tuple(np.zeros(0, t) for t in ("i8", "i8", "u8", "u8"))
    hashes = RunHashes(symbols)
    grams = hashes.of_length(gram)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype="u8")  # of equal hashes the first counts
    have = 1
    while have < reach:
        step = min(have, reach - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype("i8")
    valid = valid[:len(anchor)]
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
    ends = valid.copy()
    ends[:-1] &= ~valid[1:] | begins[1:]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + length
    return start, stop, grams[anchor[start]], hashes(start, stop)


def merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Union of spans within each document, in order."""
    if not len(doc):
        return doc, start, stop
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    _, group = np.unique(doc, return_inverse=True)
    wide = int(stop.max()) + 1
    reach = np.maximum.accumulate(stop + group * wide) - group * wide  # furthest end so far in the document
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])
    head = np.flatnonzero(new)
    return doc[head], start[head], reach[np.append(head[1:], len(doc)) - 1]


def documents_in_pieces(batches: Iterator[pa.RecordBatch], symbols: Symbols, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Symbols of many documents at a time: (symbols, first of each piece, its doc_id, its place in the document)."""
    held: list[tuple[int, bytes]] = []
    size = 0

    def pieces() -> Iterator[tuple[np.ndarray, ...]]:
        first, codes = symbols([t for _, t in held])
        ids = np.array([d for d, _ in held], "i8")
        if len(codes) <= 2 * CHUNK:
            yield codes, first, ids, np.zeros(len(ids), "i8")
            return
        for k, doc_id in enumerate(ids):
            own = codes[first[k]:first[k + 1]]
            for at in range(0, max(1, len(own) - length + 1), CHUNK):
                part = own[at:at + CHUNK + length - 1]
                yield part, np.array([0, len(part)]), np.array([doc_id]), np.array([at])

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            held.append((doc_id, text))
            size += len(text)
            if size >= HELD_BYTES:
                yield from pieces()
                held, size = [], 0
    if held:
        yield from pieces()


def repeated_spans(docs: DataFrame, symbols: Symbols, length: int, gram: int, within: bool,
                   compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
                   plain: Callable[[bytes], np.ndarray] | None = None) -> DataFrame:
    """Symbols covered by windows that also start earlier: (doc_id, start, stop), which may overlap.

    Earlier means in a document with a smaller doc_id or, if `within`, also before
    in the same document. compare(symbols, starts) numbers the windows that begin at
    `starts`, equal ones alike and unique ones -1. It gets a text's symbols as plain()
    gives them, by default as hashes.
    """
    plain = plain or (lambda text: symbols([text])[1])
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    names = ["group", "content", "doc_id", "start", "stop", "state"]
    kind = "group long, content long, doc_id long, start long, stop long, state byte"

    def later(same: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
        """For rows sorted by content, document and start: which have an earlier equal."""
        head = np.flatnonzero(np.append(True, ~same[1:]))
        lead = np.repeat(head, np.diff(np.append(head, len(doc))))
        return (doc > doc[lead]) | (within & (doc == doc[lead]) & (start > start[lead]))

    def rows(*columns: np.ndarray, names: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    def states(n: int, state: int) -> np.ndarray:
        return np.full(n, state, "i1")

    def spread(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Groups for rows that need not meet others."""
        return mixed(doc.view("u8") + start.view("u8")).view("i8")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def settle() -> Iterator[pa.RecordBatch]:
            group, content, doc, start, stop = (np.concatenate(c) for c in zip(*held))
            order = np.lexsort((start, doc, content, group))
            group, content, doc, start, stop = (c[order] for c in (group, content, doc, start, stop))
            same = np.append(False, (group[1:] == group[:-1]) & (content[1:] == content[:-1]))
            known = later(same, doc, start) if len(doc) else same
            head = np.append(True, group[1:] != group[:-1])[:len(group)]
            number = np.cumsum(~same)
            peer = number - np.maximum.accumulate(np.where(head, number, 0))  # place of the content among its anchor's
            crowd = np.flatnonzero(~known & (peer >= PEERS))
            away = spread(doc[crowd], start[crowd])
            yield rows(away, group[crowd], doc[crowd], start[crowd], stop[crowd], states(len(crowd), COMPARE), names=names)
            open_ = np.flatnonzero(~known & (peer < PEERS))
            open_ = open_[np.argsort(order[open_])]  # in the order of the documents, which packs better
            yield rows(group[open_], content[open_], doc[open_], start[open_], stop[open_], states(len(open_), OPEN), names=names)
            doc, start, stop = merged(doc[known], start[known], stop[known])
            away = spread(doc, start)
            yield rows(away, away, doc, start, stop, states(len(doc), REPEAT), names=names)

        for codes, first, ids, place in documents_in_pieces(batches, symbols, length):
            start, stop, anchor, content = spans(codes, first, length, gram)
            owner = np.searchsorted(first, start, side="right") - 1
            move = place[owner] - first[owner]
            held.append((anchor.view("i8"), content.view("i8"), ids[owner], start + move, stop + move))
            if sum(len(h[0]) for h in held) >= HELD_SPANS:
                yield from settle()
                held = []
        if held:
            yield from settle()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle whole spans; keep for comparison those whose anchor has other contents too."""
        for part in whole_groups(batches):
            order = np.lexsort((part["start"], part["doc_id"], part["content"], part["group"]))
            group, content, doc, start, stop, state = (part[n][order] for n in names)
            crowd = state == COMPARE  # these carry their anchor in place of the content
            yield rows(content[crowd], content[crowd], doc[crowd], start[crowd], stop[crowd], state[crowd], names=names)
            group, content, doc, start, stop, state = (c[~crowd] for c in (group, content, doc, start, stop, state))
            if not len(group):
                continue
            same = np.append(False, (group[1:] == group[:-1]) & (content[1:] == content[:-1]))
            repeat = later(same, doc, start) | (state == REPEAT)
            head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            size = np.diff(np.append(head, len(group)))
            contents = np.repeat(np.add.reduceat((~same).astype("i8"), head), size)
            open_ = ~repeat & (contents > 1)
            yield rows(group[open_], content[open_], doc[open_], start[open_], stop[open_], states(open_.sum(), COMPARE), names=names)
            doc, start, stop = merged(doc[repeat], start[repeat], stop[repeat])
            yield rows(doc, doc, doc, start, stop, states(len(doc), REPEAT), names=names)

    settled = stored(texts.mapInArrow(file, kind).repartition("group").sortWithinPartitions("group")
                     .mapInArrow(match, kind), "spans")
    unsure = settled.filter(F.col("state") == COMPARE)
    # A span has many windows, and each takes a row of its own once they are dealt.
    large = (unsure.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.col("stop") - F.col("start") - (length - 1)).alias("windows"))
             .filter(F.col("n") > GROUP_SPANS)
             .select("group", F.greatest(F.ceil(F.col("windows") / GROUP_SPANS), F.lit(2)).cast("long").alias("groups")))
    wanted = (unsure.join(large, "group", "left")
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "group", F.coalesce("groups", F.lit(1)).alias("groups"))).alias("spans")))

    symbol = plain(b"").dtype

    def windows(content: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        """All windows of some spans: (symbols, place in them, span, doc_id, start, whether an equal one among them is earlier)."""
        codes = np.frombuffer(b"".join(content), symbol)
        size = np.array([len(c) for c in content]) // codes.itemsize
        count = size - length + 1
        span = np.repeat(np.arange(len(size)), count)
        offset = np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
        at, doc, start = (np.cumsum(size) - size)[span] + offset, doc[span], start[span] + offset
        number = compare(codes, at)
        hit = np.flatnonzero(number >= 0)
        hit = hit[np.lexsort((start[hit], doc[hit], number[hit]))]
        repeat = np.zeros(len(at), bool)
        if len(hit):
            number = number[hit]
            repeat[hit] = later(np.append(False, number[1:] == number[:-1]), doc[hit], start[hit])
        return codes, at, span, doc, start, repeat

    parts = ["group", "doc_id", "start", "stop", "content"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Contents of the wanted spans, as symbols, with 0 as stop. Those of large groups
        come as single windows, without the later copies among the spans held together;
        these are repeats and come with their stop and no content."""
        held: list[tuple] = []
        size = 0

        def thin() -> Iterator[pa.RecordBatch]:
            group, groups, doc, start, content = zip(*held)
            codes, at, span, doc, start, repeat = windows(content, np.array(doc), np.array(start))
            share = RunHashes(codes.astype("u8"))(at, at + length) % np.array(groups, "u8")[span]
            group = mixed(share + np.array(group, "i8").view("u8")[span]).view("i8")
            open_ = np.flatnonzero(~repeat)
            for k in range(0, len(open_), GROUP_SPANS):
                some = open_[k:k + GROUP_SPANS]
                yield rows(group[some], doc[some], start[some], np.zeros(len(some), "i8"),
                           [codes[a:a + length].tobytes() for a in at[some]], names=parts)
            doc, start, stop = merged(doc[repeat], start[repeat], start[repeat] + length)
            if len(doc):
                yield rows(spread(doc, start), doc, start, stop, [b""] * len(doc), names=parts)

        for batch in batches:
            found = []
            for doc_id, text, wanted_ in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "spans"))):
                codes = plain(text)
                for s in wanted_:
                    content = codes[s["start"]:s["stop"]]
                    if s["groups"] == 1:
                        found.append((s["group"], doc_id, s["start"], 0, content.tobytes()))
                        continue
                    held.append((s["group"], s["groups"], doc_id, s["start"], content.tobytes()))
                    size += len(content)
                    if size >= HELD_SYMBOLS:
                        yield from thin()
                        held, size = [], 0
            if found:
                yield rows(*zip(*found), names=parts)
        if held:
            yield from thin()

    def settle_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, GROUP_SPANS):
            doc, start, stop, content = (part[n] for n in parts[1:])
            known = stop > 0
            yield rows(doc[known], start[known], stop[known], names=parts[1:4])
            if known.all():
                continue
            *_, doc, start, repeat = windows(content[~known], doc[~known], start[~known])
            doc, start, stop = merged(doc[repeat], start[repeat], start[repeat] + length)
            yield rows(doc, start, stop, names=parts[1:4])

    compared = (texts.join(wanted, "doc_id").mapInArrow(cut, "group long, doc_id long, start long, stop long, content binary")
                .repartition("group").sortWithinPartitions("group")
                .mapInArrow(settle_windows, "doc_id long, start long, stop long"))
    return settled.filter(F.col("state") == REPEAT).select("doc_id", "start", "stop").union(compared)


def with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """docs (doc_id, text) with the list of their spans, null where there is none."""
    lists = found.groupBy(F.col("doc_id").alias("span_id")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.select("doc_id", "text").join(lists, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "spans")


def union_of(found: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs covered by a document's spans, in order."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in found or []):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    return runs
