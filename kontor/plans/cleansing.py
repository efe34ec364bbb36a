"""Cleansing jobs: purge rows that nothing still needs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from kontor.operators import cleanse as C
from kontor.operators import references as R
from kontor.operators.validate import dangling_references
from kontor.session import new_folder
from kontor.sources.tables import read_table, tenant_scope, write_snapshot

MAIN_CLIENT = 1000000
RETENTION_CUTOFF = dt.datetime(2016, 1, 1)
RETENTION_WAREHOUSE = 1000003


# What tenant_scope_products returns: the catalogue one tenant and org see.
TENANT_SCOPE_PRODUCTS_SQL = """
SELECT m_product_id, value, name FROM products
WHERE ad_client_id = 1000000 AND isactive = 'Y' AND ad_org_id IN (0, 1000000)
"""

# What propagate_inactive_contacts returns: contacts of inactive partners
# deactivated, every other contact unchanged.
PROPAGATE_INACTIVE_CONTACTS_SQL = """
SELECT c.ad_user_id,
       CASE WHEN c.c_bpartner_id IN (SELECT c_bpartner_id FROM partners WHERE isactive = 'N')
            THEN 'N' ELSE c.isactive END AS isactive
FROM contacts c
"""

# What purge_inactive_products returns: each inactive product deleted, or
# blocked by the first table (in checking order) that references it.
PURGE_INACTIVE_PRODUCTS_SQL = """
WITH refs AS (
    SELECT m_product_id AS id, 1 AS rank, 'order_lines' AS tbl FROM order_lines
    UNION ALL SELECT m_product_id, 2, 'vendor_products' FROM vendor_products
    UNION ALL SELECT parent_id, 3, 'bom_lines' FROM bom_lines
    UNION ALL SELECT component_id, 3, 'bom_lines' FROM bom_lines
)
SELECT p.m_product_id,
       CASE WHEN MIN(r.rank) IS NULL THEN 'deleted' ELSE 'blocked' END AS verdict,
       arg_min(r.tbl, r.rank) AS blocked_by
FROM (SELECT DISTINCT m_product_id FROM products WHERE isactive = 'N') p
LEFT JOIN refs r ON r.id = p.m_product_id
GROUP BY p.m_product_id
"""


def _t(spark, root, name):
    return read_table(spark, root, name)


def product_references(spark: SparkSession, root: str):
    """Tables that restrict deleting a product, in reporting order."""
    return [("order_lines", _t(spark, root, "order_lines"), ["m_product_id"]),
            ("vendor_products", _t(spark, root, "vendor_products"), ["m_product_id"]),
            ("bom_lines", _t(spark, root, "bom_lines"), ["parent_id", "component_id"])]


def purge_inactive_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Verdict per inactive product: deleted, or blocked by the first
    referencing table. With `out`, the new products table is written."""
    verdicts, new_products = C.purge_inactive(_t(spark, root, "products"), "m_product_id",
                                              product_references(spark, root))
    if out is not None:
        write_snapshot({"products": new_products, "purge_report": C.purge_counts(verdicts, "products")}, out)
    return verdicts


def partner_references(spark: SparkSession, root: str):
    return [("sales_orders", _t(spark, root, "sales_orders"), ["c_bpartner_id", "dropship_bpartner_id"]),
            ("payments", _t(spark, root, "payments"), ["c_bpartner_id"]),
            ("vendor_products", _t(spark, root, "vendor_products"), ["c_bpartner_id"]),
            ("contacts", _t(spark, root, "contacts"), ["c_bpartner_id"]),
            ("partners", _t(spark, root, "partners"), ["billto_bpartner_id"])]


def sweep_unreferenced_partners(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Partners active exactly when invoices use them; unused ones deleted
    unless something else references them. With `out`, the new partners table
    is written with the rows tried, deleted and blocked."""
    partners = _t(spark, root, "partners")
    verdicts = C.sweep_unreferenced(partners, "c_bpartner_id", _t(spark, root, "invoices"), "c_bpartner_id",
                                    partner_references(spark, root))
    if out is not None:
        left = verdicts.filter(F.col("verdict") != "deleted").select("c_bpartner_id", "isactive").distinct()
        swept = partners.drop("isactive").join(left, "c_bpartner_id").select(partners.columns)
        tried = verdicts.filter(F.col("verdict") != "kept")
        write_snapshot({"partners": swept, "purge_report": C.purge_counts(tried, "partners")}, out)
    return verdicts


def propagate_inactive_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts of inactive partners become inactive."""
    out = C.propagate_inactive(_t(spark, root, "contacts"), _t(spark, root, "partners"),
                               "c_bpartner_id", "c_bpartner_id")
    return out.select("ad_user_id", "isactive")


def purge_old_orders(spark: SparkSession, root: str, out: str | None = None,
                     cutoff: dt.datetime = RETENTION_CUTOFF,
                     warehouse: int = RETENTION_WAREHOUSE) -> DataFrame:
    """Retention purge of old or given-warehouse sales orders and their lines.
    With `out`, the new tables are written with the rows tried, deleted and
    blocked of each."""
    selected = (F.col("updated") < F.lit(cutoff)) | (F.col("m_warehouse_id") == F.lit(warehouse))
    verdicts, headers, lines = C.purge_by_retention(
        _t(spark, root, "sales_orders"), _t(spark, root, "order_lines"),
        _t(spark, root, "invoices"), "c_order_id", F.coalesce(selected, F.lit(False)))
    if out is not None:
        n_lines = F.coalesce(F.sum("lines_deleted"), F.lit(0))
        report = C.purge_counts(verdicts.replace("kept", "blocked", "verdict"), "sales_orders").unionByName(
            verdicts.agg(n_lines.alias("tried"), n_lines.alias("deleted"), F.lit(0).cast("bigint").alias("blocked"))
            .withColumn("table_name", F.lit("order_lines")))
        write_snapshot({"sales_orders": headers, "order_lines": lines, "purge_report": report}, out)
    return verdicts


def purge_product_dependents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Vendor rows and BOMs of inactive products, then the products, purged.
    With `out`, the new tables are written, and in `dangling` the keys of
    deleted products that they or the order lines still hold (none is right)."""
    report, tables = C.purge_dependents(_t(spark, root, "products"), _t(spark, root, "vendor_products"),
                                        _t(spark, root, "bom_lines"), _t(spark, root, "order_lines"))
    if out is not None:
        products = _t(spark, root, "products")
        deleted = products.join(tables["products"], "m_product_id", "left_anti").select("m_product_id").distinct()
        holders = [("order_lines", _t(spark, root, "order_lines"), ["m_product_id"]),
                   ("vendor_products", tables["vendor_products"], ["m_product_id"]),
                   ("bom_lines", tables["bom_lines"], ["parent_id", "component_id"])]
        dangling = C.first_blocker("m_product_id", holders).join(deleted, "m_product_id")
        write_snapshot({**tables, "purge_report": report,
                        "dangling": dangling.withColumnRenamed("blocked_by", "held_by")}, out)
    return report


def tenant_scope_products(spark: SparkSession, root: str, client: int = MAIN_CLIENT,
                          org: int = MAIN_CLIENT) -> DataFrame:
    """The product catalogue one tenant and organisation sees."""
    return tenant_scope(_t(spark, root, "products"), client, org).select("m_product_id", "value", "name")


AGED_FACTS_ISO_YEAR = 2014


def purge_aged_facts(spark: SparkSession, root: str, before_iso_year: int = AGED_FACTS_ISO_YEAR,
                     out: str | None = None) -> DataFrame:
    """Delete all accounting postings of inactive products that have one dated
    before the ISO week-based year, so that the product can be purged next.
    Returns per such product how many postings were that old and how many were
    deleted (written with the remaining postings under `out`)."""
    facts = _t(spark, root, "fact_acct")
    doomed, remaining = C.purge_aged_facts(facts, _t(spark, root, "products"), "m_product_id", "dateacct",
                                           before_iso_year, scope="product")
    aged = F.expr("extract(YEAROFWEEK FROM dateacct)") < before_iso_year
    report = doomed.groupBy("m_product_id").agg(F.count_if(aged).alias("aged"), F.count(F.lit(1)).alias("deleted"))
    if out is not None:
        write_snapshot({"fact_acct": remaining, "purge_report": report}, out)
    return report


# Result of purge_aged_facts with its default year.
PURGE_AGED_FACTS_SQL = """
WITH dead AS (SELECT DISTINCT m_product_id FROM products WHERE isactive = 'N')
SELECT f.m_product_id, COUNT(*) FILTER (WHERE isoyear(f.dateacct) < 2014) AS aged, COUNT(*) AS deleted
FROM fact_acct f JOIN dead d ON d.m_product_id = f.m_product_id
GROUP BY f.m_product_id
HAVING COUNT(*) FILTER (WHERE isoyear(f.dateacct) < 2014) > 0
"""


# ----------------------------------------------------------- whole snapshots ----

PURGED_TABLES = ("fact_acct", "order_lines", "sales_orders", "vendor_products", "bom_lines", "products", "partners")


def cleanse_snapshot(spark: SparkSession, root: str, out: str | None = None, before_iso_year: int = AGED_FACTS_ISO_YEAR,
                     cutoff: dt.datetime = RETENTION_CUTOFF, warehouse: int = RETENTION_WAREHOUSE) -> DataFrame:
    """Whole job: clear a snapshot of what should not be migrated.

    Four purges run one after the other, each on the tables that the last one left:
    postings of inactive products that have one from before an ISO year; orders last
    changed before `cutoff` or of one warehouse, with their lines; vendor rows and
    bills of material of inactive products, then the products; partners without
    invoices. Orders, products and partners stay if a remaining row names them, by the
    references declared in operators/references.py.

    Writes the seven purged tables to `out` (a new folder in the shared folder if not
    given), and `dangling`, the references that name no row afterwards. Returns for
    each of the tables the rows tried, deleted, blocked (tried but kept) and remaining.
    """
    out = out or new_folder(spark, "cleansed-snapshot")
    now = {name: _t(spark, root, name) for name in (*PURGED_TABLES, "invoices", "payments", "contacts")}
    before, tried = dict(now), {}

    def replace(**tables: DataFrame) -> None:
        write_snapshot(tables, out)
        now.update({name: _t(spark, out, name) for name in tables})

    def unnamed(rows: DataFrame, table: str) -> DataFrame:
        """Those of the rows that no remaining row of any table names."""
        return rows.join(R.named_keys(now, table).withColumnRenamed("key", R.KEYS[table]), R.KEYS[table], "left_anti")

    tried["fact_acct"], postings = C.purge_aged_facts(now["fact_acct"], now["products"], "m_product_id", "dateacct",
                                                      before_iso_year, scope="product")
    replace(fact_acct=postings)

    old = F.coalesce((F.col("updated") < F.lit(cutoff)) | (F.col("m_warehouse_id") == warehouse), F.lit(False))
    tried["sales_orders"] = now["sales_orders"].filter(old)
    tried["order_lines"] = now["order_lines"].join(tried["sales_orders"], "c_order_id", "left_semi")
    replace(order_lines=now["order_lines"].join(tried["sales_orders"], "c_order_id", "left_anti"))
    deleted = unnamed(tried["sales_orders"], "sales_orders").select("c_order_id").distinct()
    # Old orders that an invoice still needs become active again.
    replace(sales_orders=now["sales_orders"].withColumn("isactive", F.when(old, "Y").otherwise(F.col("isactive")))
            .join(deleted, "c_order_id", "left_anti"))

    tried["products"] = now["products"].filter(C.inactive())
    dead = tried["products"].select("m_product_id").distinct()
    dead_parent = dead.withColumnRenamed("m_product_id", "parent_id")
    tried["vendor_products"] = now["vendor_products"].join(dead, "m_product_id", "left_semi")
    tried["bom_lines"] = now["bom_lines"].join(dead_parent, "parent_id", "left_semi")
    replace(vendor_products=now["vendor_products"].join(dead, "m_product_id", "left_anti"),
            bom_lines=now["bom_lines"].join(dead_parent, "parent_id", "left_anti"))
    replace(products=now["products"].join(unnamed(dead, "products"), "m_product_id", "left_anti"))

    invoiced = now["invoices"].filter("c_bpartner_id is not null").select("c_bpartner_id", F.lit(True).alias("invoiced")).distinct()
    tried["partners"] = now["partners"].join(invoiced, "c_bpartner_id", "left_anti")
    unused = unnamed(tried["partners"], "partners").select("c_bpartner_id").distinct()
    active = F.when(F.col("invoiced"), "Y").otherwise("N").alias("isactive")
    replace(partners=now["partners"].join(unused, "c_bpartner_id", "left_anti").join(invoiced, "c_bpartner_id", "left")
            .select(*[active if c == "isactive" else F.col(c) for c in now["partners"].columns]))

    write_snapshot({"dangling": dangling_references(R.edges(now))}, out)
    count = lambda df, name: df.agg(F.count("*").alias(name))
    reports = [count(tried[t], "tried").join(count(before[t], "before")).join(count(now[t], "remaining"))
               .select(F.lit(t).alias("table_name"), "tried", (F.col("before") - F.col("remaining")).alias("deleted"),
                       (F.col("tried") - F.col("before") + F.col("remaining")).alias("blocked"), "remaining")
               for t in PURGED_TABLES]
    return reduce(DataFrame.union, reports)


# What cleanse_snapshot returns with its default parameters.
CLEANSE_SNAPSHOT_SQL = """
WITH dead AS (SELECT DISTINCT m_product_id AS id FROM products WHERE isactive = 'N'),
     aged AS (SELECT DISTINCT m_product_id AS id FROM fact_acct
              WHERE m_product_id IN (SELECT id FROM dead) AND isoyear(dateacct) < 2014),
     facts AS (SELECT * FROM fact_acct WHERE m_product_id IS NULL OR m_product_id NOT IN (SELECT id FROM aged)),
     old AS (SELECT * FROM sales_orders WHERE updated < TIMESTAMP '2016-01-01' OR m_warehouse_id = 1000003),
     lines AS (SELECT * FROM order_lines WHERE c_order_id IS NULL OR c_order_id NOT IN (SELECT c_order_id FROM old)),
     invoiced AS (SELECT DISTINCT c_order_id AS id FROM invoices WHERE c_order_id IS NOT NULL),
     headers AS (SELECT * FROM sales_orders WHERE c_order_id NOT IN (SELECT c_order_id FROM old)
                 OR c_order_id IN (SELECT id FROM invoiced)),
     offers AS (SELECT * FROM vendor_products WHERE m_product_id NOT IN (SELECT id FROM dead)),
     boms AS (SELECT * FROM bom_lines WHERE parent_id NOT IN (SELECT id FROM dead)),
     named AS (SELECT m_product_id AS id FROM facts UNION SELECT m_product_id FROM lines UNION SELECT component_id FROM boms),
     goods AS (SELECT * FROM products WHERE m_product_id NOT IN (SELECT id FROM dead)
               OR m_product_id IN (SELECT id FROM named WHERE id IS NOT NULL)),
     used AS (SELECT DISTINCT c_bpartner_id AS id FROM invoices WHERE c_bpartner_id IS NOT NULL),
     holders AS (SELECT c_bpartner_id AS id FROM headers UNION SELECT dropship_bpartner_id FROM headers
                 UNION SELECT c_bpartner_id FROM payments UNION SELECT c_bpartner_id FROM offers
                 UNION SELECT c_bpartner_id FROM contacts UNION SELECT billto_bpartner_id FROM partners),
     people AS (SELECT * FROM partners WHERE c_bpartner_id IN (SELECT id FROM used)
                OR c_bpartner_id IN (SELECT id FROM holders WHERE id IS NOT NULL)),
     counts AS (
        SELECT 'fact_acct' AS table_name, (SELECT COUNT(*) FROM fact_acct WHERE m_product_id IN (SELECT id FROM aged)) AS tried,
               (SELECT COUNT(*) FROM fact_acct) AS before, (SELECT COUNT(*) FROM facts) AS remaining
        UNION ALL SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines WHERE c_order_id IN (SELECT c_order_id FROM old)),
               (SELECT COUNT(*) FROM order_lines), (SELECT COUNT(*) FROM lines)
        UNION ALL SELECT 'sales_orders', (SELECT COUNT(*) FROM old), (SELECT COUNT(*) FROM sales_orders), (SELECT COUNT(*) FROM headers)
        UNION ALL SELECT 'vendor_products', (SELECT COUNT(*) FROM vendor_products WHERE m_product_id IN (SELECT id FROM dead)),
               (SELECT COUNT(*) FROM vendor_products), (SELECT COUNT(*) FROM offers)
        UNION ALL SELECT 'bom_lines', (SELECT COUNT(*) FROM bom_lines WHERE parent_id IN (SELECT id FROM dead)),
               (SELECT COUNT(*) FROM bom_lines), (SELECT COUNT(*) FROM boms)
        UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products WHERE isactive = 'N'),
               (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM goods)
        UNION ALL SELECT 'partners', (SELECT COUNT(*) FROM partners WHERE c_bpartner_id NOT IN (SELECT id FROM used)),
               (SELECT COUNT(*) FROM partners), (SELECT COUNT(*) FROM people))
SELECT table_name, tried, before - remaining AS deleted, tried - before + remaining AS blocked, remaining FROM counts
"""
