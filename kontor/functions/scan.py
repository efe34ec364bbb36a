"""Running values over ordered partitions that may be very large.

Ledger and spreadsheet logic needs, per file or account block and in row
order, running sums ("block number so far", "balance so far"), the last
non-null value so far (an account filled down) and the previous row's value.
As one window per file, a file holding a large share of all rows would be
processed by a single task. `running` computes the same values in two levels:

1. windows inside fixed-size chunks of the row number, so a large file is
   spread over many tasks;
2. a window over one summary row per chunk (its sum, its last non-null value,
   its last row's value), which is small, joined back on (key, chunk).

Sums and "last non-null" are associative, so the result equals the single
window exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

CHUNK_ROWS = 1 << 16


def running(df: DataFrame, keys: Sequence[str], order: str, *,
            sums: Mapping[str, Column] | None = None,
            lasts: Mapping[str, Column] | None = None,
            prevs: Mapping[str, Column] | None = None,
            chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add to every row, within its `keys` partition ordered by the
    non-negative integer column `order` (unique within the partition):

    * `sums[name]`: the running sum of the expression up to this row;
    * `lasts[name]`: the last non-null value of the expression up to this row;
    * `prevs[name]`: a struct `v` holding the expression on the previous row,
      or null on the partition's first row.

    Expressions are evaluated on `df`; the added columns replace any column of
    the same name.
    """
    sums, lasts, prevs = dict(sums or {}), dict(lasts or {}), dict(prevs or {})
    keys = list(keys)
    staged = df
    for name, expr in {**sums, **lasts, **prevs}.items():
        staged = staged.withColumn(f"_e_{name}", expr)
    staged = staged.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_rows)).cast("bigint"))

    within = Window.partitionBy(*keys, "_chunk").orderBy(order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged
    for name in sums:
        local = local.withColumn(f"_ls_{name}", F.sum(f"_e_{name}").over(upto))
    for name in lasts:
        local = local.withColumn(f"_ll_{name}", F.last(f"_e_{name}", ignorenulls=True).over(upto))
    for name in prevs:
        local = local.withColumn(f"_lp_{name}", F.lag(F.struct(F.col(f"_e_{name}").alias("v"))).over(within))

    aggs = ([F.sum(f"_e_{n}").alias(f"_ts_{n}") for n in sums]
            + [F.max_by(f"_e_{n}", F.when(F.col(f"_e_{n}").isNotNull(), F.col(order))).alias(f"_tl_{n}")
               for n in lasts]
            + [F.max_by(F.struct(F.col(f"_e_{n}").alias("v")), order).alias(f"_tp_{n}") for n in prevs])
    summary = staged.groupBy(*keys, "_chunk").agg(*aggs)
    chunks = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_chunk",
        *[F.sum(f"_ts_{n}").over(earlier).alias(f"_cs_{n}") for n in sums],
        *[F.last(f"_tl_{n}", ignorenulls=True).over(earlier).alias(f"_cl_{n}") for n in lasts],
        *[F.lag(f"_tp_{n}").over(chunks).alias(f"_cp_{n}") for n in prevs])

    joined = local.join(carry, [*keys, "_chunk"])
    added = {}
    for name in sums:
        cs, ls = F.col(f"_cs_{name}"), F.col(f"_ls_{name}")
        added[name] = F.when(cs.isNull() & ls.isNull(), F.lit(None)).otherwise(
            F.coalesce(cs, F.lit(0)) + F.coalesce(ls, F.lit(0)))
    for name in lasts:
        added[name] = F.coalesce(F.col(f"_ll_{name}"), F.col(f"_cl_{name}"))
    for name in prevs:
        added[name] = F.coalesce(F.col(f"_lp_{name}"), F.col(f"_cp_{name}"))
    out = [added[c].alias(c) if c in added else F.col(c) for c in df.columns]
    out += [col.alias(name) for name, col in added.items() if name not in df.columns]
    return joined.select(*out)
