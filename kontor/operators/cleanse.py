"""Cleansing: which rows can go without breaking a reference.

Deletes are anti joins against the distinct referencing keys; referencing
tables are reduced to their distinct keys first (partial aggregation on the
map side), so a hot key costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def inactive():
    """Soft-deleted rows."""
    return F.col("isactive") == F.lit("N")


def _ref_keys(df: DataFrame, col: str, alias: str = "ref_id") -> DataFrame:
    return df.filter(F.col(col).isNotNull()).select(F.col(col).alias(alias)).distinct()


def first_blocker(key: str, refs: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """For every referenced key, the first referencing table in the given
    order: (key, blocked_by). Each ref is (table name, df, columns)."""
    parts = []
    for prio, (name, df, cols) in enumerate(refs):
        for c in cols:
            parts.append(_ref_keys(df, c, key).withColumn("prio", F.lit(prio))
                         .withColumn("blocked_by", F.lit(name)))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy(key).agg(F.min_by("blocked_by", "prio").alias("blocked_by"))


def purge_inactive(df: DataFrame, key: str, refs: Sequence[tuple[str, DataFrame, Sequence[str]]],
                   candidates=None) -> tuple[DataFrame, DataFrame]:
    """Delete candidate rows (inactive by default) unless a restricting
    reference points at them. Returns (verdicts, new table): verdict
    'blocked' with the first referencing table, else 'deleted'."""
    cand = df.filter(inactive() if candidates is None else candidates).select(key).distinct()
    blockers = first_blocker(key, refs)
    verdicts = (cand.join(blockers, key, "left")
                .select(key, F.when(F.col("blocked_by").isNotNull(), F.lit("blocked"))
                        .otherwise(F.lit("deleted")).alias("verdict"), "blocked_by"))
    deleted = verdicts.filter(F.col("verdict") == "deleted").select(key)
    return verdicts, df.join(deleted, key, "left_anti")


def purge_counts(verdicts: DataFrame, table: str) -> DataFrame:
    """Rows tried, deleted and blocked of a purge."""
    return verdicts.agg(F.count(F.lit(1)).alias("tried"),
                        F.count_if(F.col("verdict") == "deleted").alias("deleted"),
                        F.count_if(F.col("verdict") == "blocked").alias("blocked")) \
        .select(F.lit(table).alias("table_name"), "tried", "deleted", "blocked")


def sweep_unreferenced(df: DataFrame, key: str, used_by: DataFrame, used_col: str,
                       refs: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Mark a row active exactly when `used_by` uses it, whatever it was,
    then delete the now-inactive rows nothing references. One row per key:
    new isactive and verdict 'kept', 'blocked' or 'deleted'."""
    used = _ref_keys(used_by, used_col, key).withColumn("used", F.lit(True))
    blockers = first_blocker(key, refs)
    marked = (df.select(key).join(used, key, "left").join(blockers, key, "left")
              .withColumn("used", F.coalesce(F.col("used"), F.lit(False))))
    return marked.select(
        key, F.when(F.col("used"), F.lit("Y")).otherwise(F.lit("N")).alias("isactive"),
        F.when(F.col("used"), F.lit("kept"))
        .when(F.col("blocked_by").isNotNull(), F.lit("blocked"))
        .otherwise(F.lit("deleted")).alias("verdict"))


def propagate_inactive(dependent: DataFrame, owner: DataFrame, fk: str, owner_key: str) -> DataFrame:
    """Deactivate dependent rows whose owner is inactive; never reactivate.
    Null and dangling owner keys change nothing."""
    dead = owner.filter(inactive()).select(F.col(owner_key).alias(fk)).distinct() \
        .withColumn("owner_dead", F.lit(True))
    j = dependent.join(dead, fk, "left")
    return j.select(*[F.when(F.col("owner_dead"), F.lit("N")).otherwise(F.col("isactive")).alias(c)
                      if c == "isactive" else F.col(c) for c in dependent.columns])


def purge_by_retention(headers: DataFrame, lines: DataFrame, blockers: DataFrame,
                       key: str, selected) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Retention purge of a header/line hierarchy.

    Selected headers lose all their lines; a selected header is deleted
    unless `blockers` (a frame with column `key`) references it, and
    surviving selected headers are set active. Returns (verdicts, new
    headers, new lines).
    """
    sel = headers.filter(selected).select(key, "isactive")
    line_counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("lines_deleted"))
    blocked = _ref_keys(blockers, key, key).withColumn("blocked", F.lit(True))
    verdicts = (sel.join(line_counts, key, "left").join(blocked, key, "left")
                .select(key,
                        F.when(F.col("blocked"), F.lit("kept")).otherwise(F.lit("deleted")).alias("verdict"),
                        F.when(F.col("blocked"), F.lit("Y")).otherwise(F.col("isactive")).alias("isactive"),
                        F.coalesce(F.col("lines_deleted"), F.lit(0)).cast("bigint").alias("lines_deleted")))
    new_lines = lines.join(sel.select(key), key, "left_anti")
    deleted = verdicts.filter(F.col("verdict") == "deleted").select(key)
    kept = verdicts.filter(F.col("verdict") == "kept").select(key, F.lit(True).alias("revive"))
    new_headers = (headers.join(deleted, key, "left_anti").join(kept, key, "left")
                   .select(*[F.when(F.col("revive"), F.lit("Y")).otherwise(F.col(c)).alias(c)
                             if c == "isactive" else F.col(c) for c in headers.columns]))
    return verdicts, new_headers, new_lines


def purge_dependents(products: DataFrame, vendor_products: DataFrame, bom_lines: DataFrame,
                     order_lines: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the vendor rows and bills of materials of inactive products,
    then the inactive products nothing else references. Returns the
    per-table counts and the new tables."""
    dead = products.filter(inactive()).select("m_product_id").distinct()
    vp_tried = vendor_products.join(dead, "m_product_id", "left_semi")
    vp_new = vendor_products.join(dead, "m_product_id", "left_anti")
    dead_parent = dead.select(F.col("m_product_id").alias("parent_id"))
    bom_tried = bom_lines.join(dead_parent, "parent_id", "left_semi")
    bom_new = bom_lines.join(dead_parent, "parent_id", "left_anti")
    refs = (_ref_keys(order_lines, "m_product_id", "m_product_id")
            .unionByName(_ref_keys(bom_new, "component_id", "m_product_id")).distinct())
    prod_deleted = dead.join(refs, "m_product_id", "left_anti")
    prod_new = products.join(prod_deleted, "m_product_id", "left_anti")

    def counts(name: str, tried: DataFrame, deleted: DataFrame) -> DataFrame:
        t = tried.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"),
                                                          F.col("n").alias("tried"))
        d = deleted.agg(F.count(F.lit(1)).alias("deleted")).select(F.lit(name).alias("table_name"),
                                                                   "deleted")
        return t.join(d, "table_name")

    report = (counts("vendor_products", vp_tried, vp_tried)
              .unionByName(counts("bom_lines", bom_tried, bom_tried))
              .unionByName(counts("products", products.filter(inactive()), prod_deleted))
              .withColumn("blocked", F.col("tried") - F.col("deleted")))
    return report, {"products": prod_new, "vendor_products": vp_new, "bom_lines": bom_new}


def purge_aged_facts(facts: DataFrame, master: DataFrame, key: str, date_col: str,
                     before_iso_year: int, scope: str = "posting") -> tuple[DataFrame, DataFrame]:
    """Delete postings of inactive master rows dated before an ISO
    week-based year. A master row qualifies when it has such a posting;
    scope 'posting' deletes only its old postings, scope 'product' all of
    its postings. Returns (deleted postings, remaining postings)."""
    iso_year = F.expr(f"extract(YEAROFWEEK FROM {date_col})")
    dead = master.filter(inactive()).select(key).distinct()
    old = F.coalesce(iso_year < F.lit(before_iso_year), F.lit(False))
    facts_of_dead = facts.join(dead, key, "left_semi")
    if scope == "posting":
        doomed = facts_of_dead.filter(old)
    elif scope == "product":
        qualifying = facts_of_dead.filter(old).select(key).distinct()
        doomed = facts_of_dead.join(qualifying, key, "left_semi")
    else:
        raise ValueError(f"unknown scope {scope!r}")
    keep_cond = ~old if scope == "posting" else F.lit(True)
    if scope == "posting":
        remaining = facts.join(dead, key, "left_anti").unionByName(facts_of_dead.filter(keep_cond))
    else:
        remaining = facts.join(doomed.select(key).distinct(), key, "left_anti")
    return doomed, remaining
