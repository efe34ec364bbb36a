"""Foreign keys of the business tables, declared once, and what follows from them:
in which order tables can be loaded, which rows can't be, and which rows nothing names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from kontor.session import cut_lineage

#: The key of each table that others name.
KEYS = {
    "partners": "c_bpartner_id", "products": "m_product_id", "sales_orders": "c_order_id", "order_lines": "c_orderline_id",
    "invoices": "c_invoice_id", "payments": "c_payment_id", "bom_lines": "bom_line_id",
}


@dataclass(frozen=True)
class Reference:
    """A column that names a row of `parent`. A row can't do without a required one."""

    table: str
    column: str
    parent: str
    required: bool = False


REFERENCES = (
    Reference("partners", "billto_bpartner_id", "partners"),
    Reference("contacts", "c_bpartner_id", "partners"),
    Reference("vendor_products", "m_product_id", "products", required=True),
    Reference("vendor_products", "c_bpartner_id", "partners", required=True),
    Reference("bom_lines", "parent_id", "products", required=True),
    Reference("bom_lines", "component_id", "products", required=True),
    Reference("sales_orders", "c_bpartner_id", "partners", required=True),
    Reference("sales_orders", "dropship_bpartner_id", "partners"),
    Reference("order_lines", "c_order_id", "sales_orders", required=True),
    Reference("order_lines", "m_product_id", "products"),
    Reference("order_lines", "ref_orderline_id", "order_lines"),
    Reference("invoices", "c_bpartner_id", "partners", required=True),
    Reference("invoices", "c_order_id", "sales_orders"),
    Reference("payments", "c_bpartner_id", "partners"),
    Reference("payments", "c_invoice_id", "invoices"),
    Reference("fact_acct", "m_product_id", "products"),
)


def load_groups(tables: Sequence[str], references: Sequence[Reference] = REFERENCES) -> list[list[str]]:
    """The tables in an order in which each comes after those that its rows require.

    Tables that require each other form one group. Optional references set no
    order: they are settled once it is known which rows of all tables load.
    """
    needed = {t: {t} for t in tables}
    while True:
        further = {t: seen | {r.parent for r in references if r.required and r.table in seen and r.parent in needed}
                   for t, seen in needed.items()}
        if further == needed:
            break
        needed = further
    groups = {tuple(u for u in tables if u in needed[t] and t in needed[u]): len(needed[t]) for t in tables}
    return [list(group) for group in sorted(groups, key=groups.get)]


def loadable_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = KEYS,
                  references: Sequence[Reference] = REFERENCES) -> dict[str, DataFrame]:
    """For each table that others name, the keys of its rows that can be loaded, in a column `key`.

    A row can't be loaded if a required reference is null or names no row that can,
    so one missing row rejects all that require it, however many steps away. Where
    tables require each other, or a table itself, rows are rejected until no more
    follow; rows that require each other and miss nothing else stay.
    """
    found: dict[str, DataFrame] = {}
    parents = {r.parent for r in references}

    def narrow(table: str) -> DataFrame:
        columns = {r.column for r in references if r.table == table and r.required}
        return tables[table].select(F.col(keys[table]).alias("key"), *[F.col(c).alias(f"to_{c}") for c in sorted(columns)])

    def with_parents(rows: DataFrame, wanted: Sequence[Reference], there: Mapping[str, DataFrame]) -> DataFrame:
        for r in wanted:
            rows = rows.join(there[r.parent].select(F.col("key").alias(f"to_{r.column}")).distinct(), f"to_{r.column}", "left_semi")
        return rows

    for group in load_groups([t for t in tables if t in parents], references):
        own = {t: [r for r in references if r.table == t and r.required and r.parent in tables] for t in group}
        rows = {t: with_parents(narrow(t), [r for r in own[t] if r.parent not in group], found) for t in group}
        within = {t: [r for r in own[t] if r.parent in group] for t in group}
        before = None
        while any(within.values()):
            rows = {t: cut_lineage(with_parents(rows[t], within[t], rows)) for t in group}
            left = sum(rows[t].count() for t in group)
            if left == before:
                break
            before = left
        found |= {t: cut_lineage(rows[t].filter("key is not null").select("key").distinct()) for t in group}
    return found


def settled(df: DataFrame, table: str, loaded: Mapping[str, DataFrame],
            references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """The table's rows with their references to rows that load, the others null.

    Returns a struct `row` of the table's columns; `failed`, the first required
    reference that names no loaded row (null if all do); `failed_value`, what it held;
    and `blanked`, the number of optional references that became null.
    """
    own = [r for r in references if r.table == table and r.parent in loaded]
    rows = df.select(F.struct(*df.columns).alias("row"))
    for k, r in enumerate(own):
        there = loaded[r.parent].select(F.col("key").alias(f"parent{k}"))
        rows = rows.join(there, F.col(f"row.{r.column}") == F.col(f"parent{k}"), "left")
    missing = {r.column: F.col(f"parent{k}").isNull() for k, r in enumerate(own)}
    required = [r.column for r in own if r.required]
    optional = [r.column for r in own if not r.required]
    failed = F.coalesce(F.lit(None).cast("string"), *[F.when(missing[c], F.lit(c)) for c in required])
    value = F.coalesce(F.lit(None).cast("string"), *[F.when(missing[c], F.coalesce(F.col(f"row.{c}").cast("string"), F.lit(""))) for c in required])
    blanked = sum([(missing[c] & F.col(f"row.{c}").isNotNull()).cast("int") for c in optional], F.lit(0))
    kept = [F.when(~missing[c], F.col(f"row.{c}")).alias(c) if c in optional else F.col(f"row.{c}").alias(c) for c in df.columns]
    return rows.select(F.struct(*kept).alias("row"), failed.alias("failed"), value.alias("failed_value"), blanked.alias("blanked"))


def edges(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = KEYS,
          references: Sequence[Reference] = REFERENCES) -> list[tuple]:
    """The references among the given tables, as `validate.dangling_references` takes them."""
    return [(r.table, tables[r.table], r.column, r.parent, tables[r.parent], keys[r.parent])
            for r in references if r.table in tables and r.parent in tables]


def named_keys(tables: Mapping[str, DataFrame], parent: str, references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """Keys of `parent` that a row of any of the tables names, in a column `key`."""
    found = [tables[r.table].filter(F.col(r.column).isNotNull()).select(F.col(r.column).alias("key")).distinct()
             for r in references if r.parent == parent and r.table in tables]
    both = found[0]
    for more in found[1:]:
        both = both.union(more)
    return both.distinct()
