"""SimHash fingerprints of documents, their likeness, and search within a Hamming radius.

Terms are pairs of neighbouring words. Each votes on the 64 signed bits of its
hash with a weight that grows with the length of its first word, since long
words say more about a text than short ones.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, functions as F

from kontor.llm.tables import stored
from kontor.llm.words import hex16, majority_bits, vote_columns, words


def neighbours(docs: DataFrame) -> DataFrame:
    """The order of documents by (doc_id, hash), as (doc_id, hash, last_id, last_hash, half):
    the keys of each document and of the one before it, and half the length of
    that one. The first document follows the last.

    Only keys are ordered. Ranges of equal row counts are ordered each for itself,
    whatever values the ids have, and then one row of each range joins them up.
    """
    keys = docs.select("doc_id", "hash", F.floor(F.length("text") / 2).cast("int").alias("half")).distinct()
    ranges = stored(keys.repartitionByRange("doc_id", "hash").withColumn("range", F.spark_partition_id()), "order")
    order = Window.orderBy("range")
    one = F.struct("doc_id", "hash", "half")
    ends = ranges.groupBy("range").agg(F.max(one).alias("end"))
    ends = ends.select("range", F.coalesce(F.lag("end").over(order), F.max("end").over(Window.partitionBy(F.lit(1)))).alias("end"))
    within = F.lag(one).over(Window.partitionBy("range").orderBy("doc_id", "hash"))
    return (ranges.withColumn("within", within).join(ends, "range").withColumn("last", F.coalesce("within", "end"))
            .select("doc_id", "hash", F.col("last.doc_id").alias("last_id"), F.col("last.hash").alias("last_hash"), F.col("last.half").alias("half")))


def edited_texts(docs: DataFrame) -> DataFrame:
    """Every document with its edited text, whose second half is the start of the next
    document: (doc_id, hash, text, edited, next_id, next_hash), null texts as empty.

    A document sends only as much of its start as the one before it asks for. Rows
    without doc_id are left out; equal doc_ids follow each other in the order of
    their texts' hashes; repeated rows count once.
    """
    docs = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
            .withColumn("hash", F.xxhash64("text")))
    order = neighbours(docs)
    docs = docs.dropDuplicates(["doc_id", "hash"])
    starts = docs.join(order, ["doc_id", "hash"]).select(
        F.col("last_id").alias("doc_id"), F.col("last_hash").alias("hash"), F.col("doc_id").alias("next_id"),
        F.col("hash").alias("next_hash"), F.substring("text", F.lit(1), F.col("half")).alias("start"))
    kept = F.substring("text", F.lit(1), F.length("text") - F.floor(F.length("text") / 2).cast("int"))
    return docs.join(starts, ["doc_id", "hash"]).select(
        "doc_id", "hash", "text", F.concat(kept, "start").alias("edited"), "next_id", "next_hash")


def fingerprint_columns(rows: DataFrame, keys: list[str], texts: dict[str, Column]) -> DataFrame:
    """Fingerprints of several texts of each row: keys, then one long column for each text.
    Rows that agree in all keys give one row."""
    kinds = list(texts)
    listed = rows.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), words(texts[name]).alias("w")) for k, name in enumerate(kinds)])).alias("t"))
    terms = listed.select(*keys, "t.kind", "t.w").select(*keys, "kind", "w", F.posexplode("w").alias("i", "word"))
    terms = terms.select(*keys, "kind", F.when(F.col("word") != "", F.xxhash64("word", F.get("w", F.col("i") + 1))).alias("h"),
                         F.least(F.length("word"), F.lit(8)).cast("long").alias("weight"))
    votes = terms.groupBy(*keys, "kind").agg(*vote_columns(F.col("h"), F.col("weight")))
    prints = votes.select(*keys, "kind", majority_bits().alias("print"))
    return prints.groupBy(*keys).agg(*[
        F.max(F.when(F.col("kind") == k, F.col("print"))).alias(name) for k, name in enumerate(kinds)])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1.0 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All fingerprints within `radius` bits of each query fingerprint.

    queries and prints have a distinct long column `print`. The 64 bits are cut
    into blocks; of any close pair some blocks - radius of them agree, so one
    table for each such choice, keyed by the chosen blocks, finds every pair. A
    pair is returned once, from the first table that holds it: (print, found, bits).
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be less than blocks")
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    tables = [sum(choice) for choice in combinations(masks, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in tables]

    def filed(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("print").alias(name), F.posexplode(F.array(*[
            F.col("print").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("table", "key"))

    difference = F.col("q").bitwiseXOR(F.col("found"))
    first = F.coalesce(*[F.when(difference.bitwiseAND(F.lit(m).cast("long")) == 0, F.lit(k)) for k, m in enumerate(signed)])
    return (filed(queries, "q").join(filed(prints, "found"), ["table", "key"])
            .filter((F.bit_count(difference) <= radius) & (first == F.col("table")))
            .select(F.col("q").alias("print"), "found", F.bit_count(difference).alias("bits")))


def fingerprint_report(docs: DataFrame, query_step: int = 50, radius: int = 3) -> DataFrame:
    """Fingerprint every document and its edited text, whose second half is the
    start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, and n_close: for documents whose id is divisible by
    query_step, how many other documents have a fingerprint within radius bits
    (null for the rest). Repeated rows give one row.
    """
    rows = edited_texts(docs).withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    prints = stored(fingerprint_columns(
        rows, ["doc_id", "hash", "n_chars", "edited_sha256", "next_id", "next_hash"],
        {"own": F.col("text"), "changed": F.col("edited")}), "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("hash").alias("next_hash"), F.col("own").alias("following"))
    asked = F.col("doc_id") % query_step == 0
    copies = prints.groupBy(F.col("own").alias("print")).agg(F.count("*").alias("copies"))
    close = (within_radius(prints.filter(asked).select(F.col("own").alias("print")).distinct(), copies, radius)
             .join(copies.select(F.col("print").alias("found"), "copies"), "found")
             .groupBy("print").agg((F.sum("copies") - 1).alias("n_close")))
    return (prints.join(following, ["next_id", "next_hash"]).join(close, F.col("own") == F.col("print"), "left")
            .select("doc_id", "n_chars", "edited_sha256", hex16(F.col("own")).alias("fingerprint"),
                    hex16(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next"),
                    F.when(asked, F.col("n_close")).alias("n_close")))
