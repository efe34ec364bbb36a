"""Secrets in texts: known forms, and strings too random to be words.

All work is column expressions on the row's own text, so a scan needs no
shuffle and no Python. Positions count code points, the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from kontor.llm.tables import free_name

#: Known forms: (kind, pattern, group that is measured, least length of that group).
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Strings whose entropy is measured.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Width of the sliding window, in characters.
WINDOW = 20
#: Pieces in which a candidate is measured, since Spark counts characters from the start of
#: a string. The next piece starts so much earlier that every window lies whole in one.
PIECE = 200
PIECES = rf"(?=(.{{{WINDOW},{PIECE}}})).{{1,{PIECE - WINDOW + 1}}}"
#: Character classes in the order they are tried: (name, pattern of a window, entropy
#: in bits per character that it must reach). Of random windows, one or two in a hundred
#: stay below. Without capitals or without small letters, a window with a separator is
#: more likely a path or a name than a key.
CLASSES = [("hexadecimal", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.9),
           ("small letters and digits", r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", 3.4),
           ("capitals and digits", r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", 3.4),
           ("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.7)]
#: Whole strings that look random and are harmless: UUIDs.
ALLOWED = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
#: What makes a window harmless. A key next to such a word has windows without it.
HARMLESS = r"(?i)example|sample|placeholder|dummy|xxxx"

SPAN = "array<struct<start:int,rank:int,stop:int,kind:string>>"


def _located(text: Column, pattern: str, found: Column, kept: Column, kind: str, rank: int) -> Column:
    """Spans of the matches in `found` for which the parallel array `kept` holds.

    Spark lists matches without their positions; those follow from the lengths of
    the matches and of the pieces of text between them."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), kept.alias("kept"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + step["size"]).alias("stop"),
                        F.lit(kind).alias("kind"))
        return F.struct((start + F.coalesce(step["size"], F.lit(0))).alias("at"),
                        F.when(step["kept"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.exists(kept, lambda k: k), F.aggregate(steps, start, add, lambda s: s["spans"])).otherwise(
        F.array().cast(SPAN))


def window_entropy(candidate: Column, counts: Callable[[Column, Column], Column] | None = None) -> Column:
    """Highest Shannon entropy, in bits per character, of any WINDOW characters in a row,
    or of those for which counts(window, entropy) holds; 0 if there are none.

    The sum of n log2 n over the window's character counts n is carried along:
    a character that leaves or enters changes only its own term."""
    def term(n: Column) -> Column:
        return n * F.log2(F.greatest(n, F.lit(1)))

    def count(window: Column, char: Column) -> Column:
        return (F.length(window) - F.length(F.replace(window, char, F.lit("")))).cast("double")

    def slide(state: Column, i: Column) -> Column:
        full = i > WINDOW
        before = F.substring(candidate, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
        leaving, entering = F.substring(before, F.lit(1), F.lit(1)), F.substring(candidate, i, F.lit(1))
        rest = F.when(full, F.substring(before, F.lit(2), F.lit(WINDOW))).otherwise(before)
        out = F.when(full, term(count(before, leaving)) - term(count(before, leaving) - 1)).otherwise(0.0)
        total = state["total"] - out + term(count(rest, entering) + 1) - term(count(rest, entering))
        entropy = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        whole = i >= WINDOW
        if counts:
            whole = whole & counts(F.concat(rest, entering), entropy)
        return F.struct(total.alias("total"), F.when(whole, F.greatest(state["most"], entropy))
                        .otherwise(state["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(1), F.length(candidate)),
                       F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("most")), slide, lambda s: s["most"])


def _random(candidate: Column) -> Column:
    """Whether a window of a candidate is as random as its character class demands, and not harmless."""
    def counts(window: Column, entropy: Column) -> Column:
        least = reduce(lambda rest, c: F.when(window.rlike(c[1]), F.lit(c[2])).otherwise(rest), reversed(CLASSES),
                       F.lit(None).cast("double"))
        return (entropy >= min(c[2] for c in CLASSES)) & F.coalesce(entropy >= least, F.lit(False)) & ~window.rlike(HARMLESS)

    def random(piece: Column) -> Column:
        # Every class has digits, so a piece without any needs no measuring.
        return F.when(piece.rlike(ALLOWED) | ~piece.rlike("[0-9]"), F.lit(False)).otherwise(window_entropy(piece, counts) > 0)

    return F.exists(F.regexp_extract_all(candidate, F.lit(PIECES), 1), random)


def find_secrets(docs: DataFrame, text_column: str = "text", name: str = "secret_spans") -> DataFrame:
    """Add the column `name` to docs: array of (start, rank, stop, kind) in order of
    start, then rank. Kinds are those of FORMS, then `entropy`. Null and empty
    texts have none; all rows and other columns stay as they are."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = {kind: F.regexp_extract_all(text, F.lit(pattern), 0) for kind, pattern, _, _ in FORMS}
    tested = {kind: F.regexp_extract_all(text, F.lit(pattern), group) for kind, pattern, group, _ in FORMS}
    spans = [_located(text, pattern, found[kind], F.transform(tested[kind], lambda x: F.length(x) >= least), kind, rank)
             for rank, (kind, pattern, _, least) in enumerate(FORMS)]
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), 0)
    spans.append(_located(text, CANDIDATE, strings, F.transform(strings, _random), "entropy", len(FORMS)))
    return docs.withColumn(name, F.array_sort(F.concat(*spans)))


def joined(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of secrets of each known form, the SHA-256 of the
    list of their spans, and the list of all spans."""
    spans = F.col("secret_spans")
    known = F.filter(spans, lambda s: s["rank"] < len(FORMS))
    counts = [F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")
              for rank, (kind, *_) in enumerate(FORMS)]
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(spans).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in `text` by a mark and set n_chars to the new length.
    No document is dropped; texts without secrets, null ones included, stay as they are."""
    def add(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"),
            F.when(fresh, F.concat(state["out"], F.substring("text", state["at"] + 1, span["start"] - state["at"]), F.lit(mark)))
            .otherwise(state["out"]).alias("out"))

    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    spans = free_name(docs, "secret spans")
    text = free_name(docs, "clean text")
    clean = F.aggregate(spans, state, add,
                        lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))))
    columns = docs.columns
    marked = find_secrets(docs, name=spans).withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))
    return marked.select(*[
        F.col(text).alias(c) if c == "text" else
        F.when(F.size(spans) > 0, F.length(text)).otherwise(F.col(c)).cast("long").alias(c) if c == "n_chars" else
        F.col(c) for c in columns])
