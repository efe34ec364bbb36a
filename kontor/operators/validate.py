"""Validation and profiling of snapshots: what was lost, added or changed.

Row counts are exact aggregates; key comparisons are joins on the keys;
column lists come from schemas (metadata). Nothing is collected per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_census(snapshot: Mapping[str, DataFrame]) -> DataFrame:
    """Every non-empty table with its exact row count (all rows count)."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
              for name, df in snapshot.items()]
    return _union(counts).filter(F.col("rows") > 0)


def schema_drift(spark: SparkSession, src: Mapping[str, DataFrame],
                 tgt: Mapping[str, DataFrame]) -> DataFrame:
    """Per non-empty source table, in name order: columns lost, shared and
    gained in the target (names compared case-insensitively) and its rows."""
    meta = []
    for name, df in src.items():
        s_cols = sorted({c.lower() for c in df.columns})
        t_df = tgt.get(name)
        t_cols = sorted({c.lower() for c in t_df.columns}) if t_df is not None else []
        meta.append((name, s_cols, t_cols))
    cols = spark.createDataFrame(meta, "name string, src array<string>, tgt array<string>")
    census = table_census(src)
    return (cols.join(census, "name")
            .select("name",
                    F.size(F.array_except("src", "tgt")).alias("lost"),
                    F.size(F.array_intersect("src", "tgt")).alias("shared"),
                    F.size(F.array_except("tgt", "src")).alias("gained"),
                    "rows",
                    F.array_sort(F.array_except("src", "tgt")).alias("lost_columns"),
                    F.array_sort(F.array_except("tgt", "src")).alias("gained_columns"))
            .orderBy("name"))


def reconcile_keys(src: DataFrame, tgt: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys on exactly one side: 'missing' (source only) or 'extra' (target only)."""
    s = src.select(*keys).distinct().withColumn("in_src", F.lit(True))
    t = tgt.select(*keys).distinct().withColumn("in_tgt", F.lit(True))
    j = s.join(t, list(keys), "full_outer")
    status = F.when(F.col("in_tgt").isNull(), F.lit("missing")) \
        .when(F.col("in_src").isNull(), F.lit("extra"))
    return j.select(*keys, status.alias("status")).filter(F.col("status").isNotNull())


def key_totals(reconciled: DataFrame) -> DataFrame:
    """Missing, extra and total counts of `reconcile_keys`."""
    return reconciled.agg(F.count_if(F.col("status") == "missing").alias("missing"),
                          F.count_if(F.col("status") == "extra").alias("extra"),
                          F.count(F.lit(1)).alias("total"))


def attribute_drift(src: DataFrame, tgt: DataFrame, key: Sequence[str],
                    cols: Sequence[str], null_safe: bool = False) -> DataFrame:
    """One row per key and column whose values differ on the two sides.

    With `null_safe` False (as with SQL `<>`), null against a value is no
    difference. Values are reported as text.
    """
    s = src.select(*key, *[F.col(c).alias(f"s__{c}") for c in cols])
    t = tgt.select(*key, *[F.col(c).alias(f"t__{c}") for c in cols])
    j = s.join(t, list(key))
    diffs = []
    for c in cols:
        a, b = F.col(f"s__{c}"), F.col(f"t__{c}")
        differs = ~a.eqNullSafe(b) if null_safe else (a != b)
        diffs.append(F.when(F.coalesce(differs, F.lit(False)),
                            F.struct(F.lit(c).alias("column_name"),
                                     a.cast(StringType()).alias("source_value"),
                                     b.cast(StringType()).alias("target_value"))))
    return (j.select(*key, F.explode(F.filter(F.array(*diffs), lambda x: x.isNotNull())).alias("d"))
            .select(*key, "d.column_name", "d.source_value", "d.target_value"))


def dangling_references(edges: Sequence[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Non-null foreign keys with no parent row, per edge and value.

    Each edge is (child_table, child_df, child_column, parent_table,
    parent_df, parent_key). Children are pre-aggregated per value before the
    anti join, so a hot key shuffles one partial count per task.
    """
    frames = []
    for child_name, child, col, parent_name, parent, pkey in edges:
        counts = (child.filter(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))
        keys = parent.select(F.col(pkey).alias("value")).distinct()
        frames.append(counts.join(keys, "value", "left_anti")
                      .select(F.lit(child_name).alias("child_table"), F.lit(col).alias("child_column"),
                              F.lit(parent_name).alias("parent_table"),
                              F.col("value").cast("bigint").alias("value"), "n_rows"))
    return _union(frames)


def usage_profile(frames: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Rows per (table, type, ISO week-based year of a date column).

    `frames` maps a name to (df, type column, date column)."""
    parts = []
    for name, (df, by, date_col) in frames.items():
        parts.append(df.groupBy(F.col(by).alias(by),
                                F.expr(f"extract(YEAROFWEEK FROM {date_col})").cast("int").alias("iso_year"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("name"), F.col(by).cast("bigint").alias(by),
                             "iso_year", "rows"))
    return _union(parts)


def constraint_violations(checks: Sequence[tuple[str, DataFrame, str, int | None, bool]]) -> DataFrame:
    """Values too long for a target column and nulls in mandatory columns.

    Each check is (table, df, column, max_chars or None, mandatory). Lengths
    count Unicode characters; one aggregate per table and column.
    """
    parts = []
    for table, df, col, bound, mandatory in checks:
        is_text = isinstance(df.schema[col].dataType, StringType)
        length = F.char_length(F.col(col))
        aggs = [
            (F.max(length) if is_text else F.lit(None)).cast("int").alias("max_length"),
            (F.count_if(length > F.lit(bound)) if (bound is not None and is_text) else F.lit(0))
            .cast("bigint").alias("too_long"),
            (F.count_if(F.col(col).isNull()) if mandatory else F.lit(0)).cast("bigint").alias("nulls"),
        ]
        parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"),
                                          F.lit(col).alias("column_name"), "max_length",
                                          "too_long", "nulls"))
    return _union(parts)


def compare_counters(src_counters: DataFrame, tgt_counters: DataFrame, names: DataFrame) -> DataFrame:
    """Both sides' counters for the chosen names, tagged by side."""
    s = src_counters.join(names, "name", "left_semi").withColumn("side", F.lit("source"))
    t = tgt_counters.join(names, "name", "left_semi").withColumn("side", F.lit("target"))
    return s.unionByName(t).distinct().orderBy("name", "side")


def value_audit(old: DataFrame, new: DataFrame, key: str, table: str) -> DataFrame:
    """Compare two versions of a table value by value: (table_name, column_name, same,
    changed, lost, gained), one row for each column that either has.

    Rows belong together by `key`, columns by name. A missing row or column counts
    as null, and two nulls count nowhere; so for the key itself, lost and gained are the
    missing and the additional rows. Values of different types are compared as text.
    """
    columns = list(dict.fromkeys([*old.columns, *new.columns]))
    both = (old.select(F.col(key).alias("old_key"), F.struct(*old.columns).alias("old"))
            .join(new.select(F.col(key).alias("new_key"), F.struct(*new.columns).alias("new")), F.col("old_key") == F.col("new_key"), "full"))
    kinds = dict(old.dtypes), dict(new.dtypes)

    def counts(c: str) -> Column:
        a, b = (F.col(f"{side}.{c}") if c in kind else F.lit(None).cast("string") for side, kind in zip(("old", "new"), kinds))
        if c in kinds[0] and c in kinds[1] and kinds[0][c] != kinds[1][c]:
            a, b = a.cast("string"), b.cast("string")
        shared = a.isNotNull() & b.isNotNull()
        equal = a == b if c in kinds[0] and c in kinds[1] else F.lit(False)
        return F.struct(F.lit(c).alias("column_name"), F.count_if(shared & equal).alias("same"), F.count_if(shared & ~equal).alias("changed"),
                        F.count_if(a.isNotNull() & b.isNull()).alias("lost"), F.count_if(a.isNull() & b.isNotNull()).alias("gained"))

    # All columns are counted in one aggregate over one join.
    return both.agg(F.array(*map(counts, columns)).alias("c")).select(F.explode("c").alias("c")).select(F.lit(table).alias("table_name"), "c.*")
