"""Mixing sources by temperature.

Each source's share of the tokens is raised to an exponent between 1 (as it is)
and 0 (all sources alike) and normalised again. The exponent is bisected until
the mix just reaches a wanted entropy, or until the most repeated source would be
read more than a given number of times. The weights are then turned into token
budgets, and each source meets its budget by whole passes over its documents and
a last pass over some of its blocks, drawn in a new order for each pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from kontor.llm.tables import free_name
from kontor.llm.words import words

#: Tokens of one block, about; blocks are shuffled as a whole, then the documents in them.
BLOCK_TOKENS = 200_000


def tempered(tokens: dict, exponent: float) -> dict:
    """Normalised weights of sources whose token shares are raised to an exponent."""
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent if n else 0.0 for s, n in tokens.items()}
    return {s: w / sum(raised.values()) for s, w in raised.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def passes(tokens: dict, weights: dict) -> dict:
    """How often each source is read if the least repeated one is read once."""
    rates = {s: weights[s] / n for s, n in tokens.items() if n}
    return {s: r / min(rates.values()) for s, r in rates.items()}


def find_exponent(tokens: dict, least_entropy: float | None, most_passes: float) -> float:
    """The largest exponent whose mix has the wanted entropy (null: as even as
    possible), held back where a source would be read more than most_passes times."""
    def bisect(holds) -> float:
        """Largest exponent in 0..1 for which holds(weights), if holds turns false as the exponent grows."""
        low, high = 0.0, 1.0
        if holds(tempered(tokens, high)):
            return high
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if holds(tempered(tokens, middle)) else (low, middle)
        return low

    even = 0.0 if least_entropy is None else bisect(lambda w: entropy(w) >= least_entropy)
    allowed = bisect(lambda w: max(passes(tokens, w).values()) > most_passes)
    return max(even, min(1.0, allowed + 1e-12)) if max(passes(tokens, tempered(tokens, even)).values()) > most_passes else even


def mix(docs: DataFrame, least_entropy: float | None = None, most_passes: float = 2.0, seed: int = 1) -> DataFrame:
    """Draw documents so that sources meet their tempered weights.

    Returns doc_id, source, n_tokens (words, one at least), draw (pass number from
    0), block and place (order of the block in its pass), one row each time a
    document is drawn. The largest source is read once, so every document is drawn
    at least once; a document is drawn again while its source's budget lasts. Null
    sources form a source of their own; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "source", F.greatest(F.size(words(F.col("text"))), F.lit(1)).cast("long").alias("n_tokens"),
                       F.xxhash64("text").alias("text_hash"))
    tokens = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    return _drawn(rows, tokens, least_entropy, most_passes, seed)


def _drawn(rows: DataFrame, tokens: dict, least_entropy: float | None, most_passes: float, seed: int) -> DataFrame:
    spark = rows.sparkSession
    rates = passes(tokens, tempered(tokens, find_exponent(tokens, least_entropy, most_passes))) if tokens else {}
    plan = spark.createDataFrame(
        [(s, math.floor(n * rates[s] + 0.5), n, max(1, n // BLOCK_TOKENS)) for s, n in tokens.items()],
        "name string, budget long, total long, blocks long")
    # The number of sources bounds the plan, which Spark may send to every task.
    placed = (rows.join(plan, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.col("blocks")))
              .withColumn("draw", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("budget") - 1) / F.col("total"))))))
    sizes = placed.groupBy("source", "draw", "block", "budget", "total").agg(F.sum("n_tokens").alias("block_tokens"))
    turn = Window.partitionBy("source", "draw").orderBy(F.xxhash64("block", "draw", F.lit(seed)), "block")
    sizes = (sizes.withColumn("place", F.row_number().over(turn).cast("long"))
             .withColumn("left", F.col("budget") - F.col("total") * F.col("draw") - F.sum("block_tokens").over(turn) + F.col("block_tokens"))
             .filter("left > 0").select(F.col("source").alias("s"), F.col("draw").alias("d"), F.col("block").alias("b"), "place", "left"))
    drawn = placed.join(sizes, F.col("source").eqNullSafe(F.col("s")) & (F.col("draw") == F.col("d")) & (F.col("block") == F.col("b")))
    inside = (Window.partitionBy("source", "draw", "block").orderBy(F.xxhash64("doc_id", "draw", "text_hash", F.lit(seed)), "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (drawn.withColumn("earlier", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).filter("earlier < left")
            .select("doc_id", "source", "n_tokens", "draw", "block", "place", "text_hash"))


def mixed_documents(docs: DataFrame, least_entropy: float | None = None, most_passes: float = 1.25, seed: int = 1) -> DataFrame:
    """docs with the rows of small sources repeated as mix() draws them; every row
    is there at least once and keeps all its columns."""
    # The draws keep their columns in one struct, whose name no column of docs has.
    more = free_name(docs, "more")
    draws = (mix(docs, least_entropy, most_passes, seed).filter("draw > 0").groupBy("doc_id", "text_hash").agg(F.max("draw").alias("draws"))
             .select(F.struct("doc_id", "text_hash", "draws").alias(more)))
    drawn = draws[more]
    again = docs.join(draws, docs["doc_id"].eqNullSafe(drawn["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(drawn["text_hash"]), "left")
    times = F.sequence(F.lit(0).cast("long"), F.coalesce(drawn["draws"], F.lit(0).cast("long")))
    return again.select(*[docs[c] for c in docs.columns], F.explode(times).alias(more)).drop(more)
