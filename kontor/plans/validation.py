"""Validation and profiling jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.operators import validate as V
from kontor.sources.tables import ERP_TABLES, read_snapshot, read_table

USER_ATTRIBUTES = ["ad_client_id", "isactive", "name", "phone", "email", "c_bpartner_id"]

# Foreign-key edges checked for dangling references:
# (child table, child column, parent table, parent key).
REFERENCE_EDGES = [
    ("order_lines", "c_order_id", "sales_orders", "c_order_id"),
    ("invoices", "c_order_id", "sales_orders", "c_order_id"),
    ("order_lines", "m_product_id", "products", "m_product_id"),
    ("vendor_products", "m_product_id", "products", "m_product_id"),
    ("bom_lines", "parent_id", "products", "m_product_id"),
    ("bom_lines", "component_id", "products", "m_product_id"),
    ("order_lines", "ref_orderline_id", "order_lines", "c_orderline_id"),
    ("payments", "c_invoice_id", "invoices", "c_invoice_id"),
    ("sales_orders", "c_bpartner_id", "partners", "c_bpartner_id"),
    ("sales_orders", "dropship_bpartner_id", "partners", "c_bpartner_id"),
    ("invoices", "c_bpartner_id", "partners", "c_bpartner_id"),
    ("payments", "c_bpartner_id", "partners", "c_bpartner_id"),
    ("vendor_products", "c_bpartner_id", "partners", "c_bpartner_id"),
    ("contacts", "c_bpartner_id", "partners", "c_bpartner_id"),
    ("partners", "billto_bpartner_id", "partners", "c_bpartner_id"),
]

# Target column bounds in characters, and mandatory columns, checked before loading:
# (table, column, max characters or None, mandatory).
COLUMN_CONSTRAINTS = [
    ("partners", "value", 40, False), ("partners", "name", 60, False),
    ("contacts", "name", 60, False), ("contacts", "phone", 40, False),
    ("contacts", "email", 60, False),
    ("products", "value", 40, False), ("products", "name", 255, False),
    ("products", "description", 255, False), ("products", "sku", 30, True),
    ("invoices", "documentno", 30, False),
    ("order_lines", "m_product_id", None, True),
    ("payments", "c_bpartner_id", None, True),
]


# What usage_profile returns, as DuckDB SQL over the snapshot's tables:
# documents per type and ISO week-based year.
USAGE_PROFILE_SQL = """
SELECT 'sales_orders' AS name, c_doctype_id, CAST(isoyear(dateordered) AS INTEGER) AS iso_year,
       COUNT(*) AS rows
FROM sales_orders GROUP BY ALL
UNION ALL
SELECT 'invoices' AS name, c_doctype_id, CAST(isoyear(dateinvoiced) AS INTEGER) AS iso_year,
       COUNT(*) AS rows
FROM invoices GROUP BY ALL
"""

# What reconcile_contact_keys returns: user keys on one side only.
RECONCILE_CONTACT_KEYS_SQL = """
SELECT COALESCE(s.ad_user_id, t.ad_user_id) AS ad_user_id,
       CASE WHEN t.ad_user_id IS NULL THEN 'missing' ELSE 'extra' END AS status
FROM (SELECT DISTINCT ad_user_id FROM legacy_users) s
FULL OUTER JOIN (SELECT DISTINCT ad_user_id FROM contacts) t ON s.ad_user_id = t.ad_user_id
WHERE s.ad_user_id IS NULL OR t.ad_user_id IS NULL
"""


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty table of the snapshot with its exact row count."""
    return V.table_census(read_snapshot(spark, root, ERP_TABLES))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns lost, shared and gained from the legacy to the current users."""
    src = {"ad_user": read_table(spark, root, "legacy_users")}
    tgt = {"ad_user": read_table(spark, root, "contacts")}
    return V.schema_drift(spark, src, tgt)


def reconcile_contact_keys(spark: SparkSession, root: str) -> DataFrame:
    """User keys missing from the contacts or present only there."""
    return V.reconcile_keys(read_table(spark, root, "legacy_users"),
                            read_table(spark, root, "contacts"), ["ad_user_id"])


def contact_key_totals(spark: SparkSession, root: str) -> DataFrame:
    return V.key_totals(reconcile_contact_keys(spark, root))


def contact_attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    """Users whose attributes differ between the legacy and current rows."""
    return V.attribute_drift(read_table(spark, root, "legacy_users"),
                             read_table(spark, root, "contacts"), ["ad_user_id"], USER_ATTRIBUTES)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys that point to no parent row."""
    tables = {}

    def t(name):
        if name not in tables:
            tables[name] = read_table(spark, root, name)
        return tables[name]

    edges = [(c, t(c), col, p, t(p), key) for c, col, p, key in REFERENCE_EDGES]
    return V.dangling_references(edges)


def usage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Documents per document type and ISO year."""
    return V.usage_profile({
        "sales_orders": (read_table(spark, root, "sales_orders"), "c_doctype_id", "dateordered"),
        "invoices": (read_table(spark, root, "invoices"), "c_doctype_id", "dateinvoiced"),
    })


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values too long for the target and nulls in mandatory columns."""
    tables = {}
    checks = []
    for table, col, bound, mandatory in COLUMN_CONSTRAINTS:
        if table not in tables:
            tables[table] = read_table(spark, root, table)
        checks.append((table, tables[table], col, bound, mandatory))
    return V.constraint_violations(checks)


def audit_migration(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: before cut-over, count per column of the contact table how many values
    arrived unchanged, changed, got lost or appeared."""
    return V.value_audit(read_table(spark, root, "legacy_users"), read_table(spark, root, "contacts"), "ad_user_id", "contacts")
