"""Column functions on the words of a text, evaluated inside Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

SPACES = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; other capitals stay as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def words(text: Column) -> Column:
    """Runs of characters other than white space; a text without any gives one empty word."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)), r"[\x20\x09-\x0D]+")


def vote_columns(hashed: Column, weight: Column | None = None) -> list[Column]:
    """Aggregates that count, for each of 64 bits, the weight of the hashes that
    set it: each of 32 sums holds the counts of two bits, 32 bits apart."""
    pairs = [F.shiftrightunsigned(hashed, k).bitwiseAND(F.lit(0x0000000100000001)) for k in range(32)]
    total = F.count(hashed) if weight is None else F.sum(F.when(hashed.isNotNull(), weight))
    return [F.coalesce(total, F.lit(0)).alias("votes")] + [
        F.coalesce(F.sum(p if weight is None else p * weight), F.lit(0)).alias(f"bits{k}") for k, p in enumerate(pairs)]


def majority_bits() -> Column:
    """The fingerprint of vote_columns: a bit is set if over half the weight sets it."""
    def bit(count: Column, k: int) -> Column:
        value = 1 << k if k < 63 else -(1 << 63)
        return F.when(count * 2 > F.col("votes"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    low = [bit(F.col(f"bits{k}").bitwiseAND(F.lit(0xFFFFFFFF)), k) for k in range(32)]
    high = [bit(F.shiftrightunsigned(F.col(f"bits{k}"), 32), k + 32) for k in range(32)]
    return reduce(lambda a, b: a.bitwiseOR(b), low + high)


def hex16(fingerprint: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
