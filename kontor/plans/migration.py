"""User-domain migration jobs: legacy users into the current contact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from kontor.operators import migrate as M
from kontor.operators import references as R
from kontor.operators.issues import issue_report
from kontor.operators.validate import dangling_references
from kontor.session import new_folder
from kontor.sources.tables import read_table, staged, write_snapshot

MAIN_CLIENT = 1000000
LOAD_USER = 100
CONTACT_KEY = ["ad_user_id"]
CONTACT_DEFAULTS = {"notificationtype": "E", "isloginuser": "N"}

# Tables with a single id key and the key's column, for the id counters.
ID_SEQUENCES = {
    "partners": "c_bpartner_id", "contacts": "ad_user_id", "products": "m_product_id",
    "bom_lines": "bom_line_id", "sales_orders": "c_order_id", "order_lines": "c_orderline_id",
    "invoices": "c_invoice_id", "payments": "c_payment_id",
}


def _users(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "legacy_users"), read_table(spark, root, "contacts")


def conformed_users(legacy: DataFrame, contacts: DataFrame) -> DataFrame:
    """Legacy users on the contact table's columns for a first load: partner
    keys deferred (null), audit users stamped with the load user."""
    return M.conform_columns(legacy, contacts, null_cols=["c_bpartner_id"], audit_user=LOAD_USER,
                             defaults=CONTACT_DEFAULTS)


def conform_contact_columns(spark: SparkSession, root: str) -> DataFrame:
    """Legacy users projected onto the contact table for a first load."""
    legacy, contacts = _users(spark, root)
    return conformed_users(legacy, contacts)


def reload_tenant_contacts(spark: SparkSession, root: str, client: int = MAIN_CLIENT) -> DataFrame:
    """The contact table with one tenant's rows replaced by its legacy users."""
    legacy, contacts = _users(spark, root)
    return M.reload_tenant(conformed_users(legacy, contacts), contacts, client)


def reload_tenant_counts(spark: SparkSession, root: str, client: int = MAIN_CLIENT) -> DataFrame:
    """Rows inserted, deleted and net change of the tenant reload."""
    legacy, contacts = _users(spark, root)
    return M.reload_counts(conformed_users(legacy, contacts), contacts, client)


def append_new_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts plus the legacy users they lack; nothing is deleted."""
    legacy, contacts = _users(spark, root)
    return M.append_rows(conformed_users(legacy, contacts), contacts, CONTACT_KEY)


def append_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Legacy keys that already exist in contacts, as issues."""
    legacy, contacts = _users(spark, root)
    return M.key_collisions(legacy, contacts, CONTACT_KEY, "contacts")


def upsert_contacts(spark: SparkSession, root: str, client: int = MAIN_CLIENT) -> DataFrame:
    """Keyed upsert of legacy users into contacts for one tenant."""
    legacy, contacts = _users(spark, root)
    return M.upsert_rows(legacy, contacts, CONTACT_KEY, client, defaults=CONTACT_DEFAULTS)


def refresh_changed_contacts(spark: SparkSession, root: str, client: int = MAIN_CLIENT) -> DataFrame:
    """Contacts whose legacy row changed later take the legacy values."""
    legacy, contacts = _users(spark, root)
    ids = M.changed_since(legacy, contacts, CONTACT_KEY)
    return M.refresh_rows(legacy, contacts, CONTACT_KEY, ids, client)


def backfill_contact_partners(spark: SparkSession, root: str) -> DataFrame:
    """Deferred partner keys and audit users restored from the legacy rows."""
    legacy, contacts = _users(spark, root)
    filled = M.backfill_columns(legacy, contacts, CONTACT_KEY,
                                ["c_bpartner_id", "createdby", "updatedby"],
                                keep_unmatched=["createdby", "updatedby"])
    return filled.select("ad_user_id", "c_bpartner_id", "createdby", "updatedby")


def recode_notification_type(spark: SparkSession, root: str, client: int = MAIN_CLIENT) -> DataFrame:
    """Notification type of contacts from the legacy contact limitation code."""
    legacy, contacts = _users(spark, root)
    recoded = M.recode_from_source(legacy, contacts, CONTACT_KEY, "contactlimitation",
                                   "notificationtype", M.CONTACT_LIMITATION_TO_NOTIFICATION, client)
    return recoded.select("ad_user_id", "notificationtype")


def login_user_rules() -> list[tuple]:
    """Ordered fixes for contacts: users with a password become login users."""
    return [("set", F.col("password").isNotNull(), "isloginuser", "Y")]


def patch_login_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with a password (an empty one counts) become login users."""
    contacts = read_table(spark, root, "contacts")
    return M.patch_rows(contacts, login_user_rules()).select("ad_user_id", "isloginuser")


def next_ids(spark: SparkSession, root: str) -> DataFrame:
    """Next free tenant and system id of every single-key table."""
    tables = {name: (read_table(spark, root, name).select(col), col)
              for name, col in ID_SEQUENCES.items()}
    return M.next_ids(tables)


def migrate_user_domain(spark: SparkSession, root: str, out: str | None = None,
                        client: int = MAIN_CLIENT) -> DataFrame:
    """Whole job: migrate the user domain from the legacy snapshot.

    Steps: first load of the tenant's users with partner keys deferred, the
    backfill pass restoring partner keys and audit users, recoding of the
    notification type, the login-user patch, and the id counters. Returns
    rows per resulting table (written under `out` when given).
    """
    legacy, contacts = _users(spark, root)
    loaded = M.reload_tenant(conformed_users(legacy, contacts), contacts, client)
    filled = M.backfill_columns(legacy, loaded, CONTACT_KEY, ["c_bpartner_id", "createdby", "updatedby"],
                                keep_unmatched=["createdby", "updatedby"], client=client)
    recoded = M.recode_from_source(legacy, filled, CONTACT_KEY, "contactlimitation", "notificationtype",
                                   M.CONTACT_LIMITATION_TO_NOTIFICATION, client)
    patched = M.patch_rows(recoded, login_user_rules())
    tables = {name: (read_table(spark, root, name).select(col), col)
              for name, col in ID_SEQUENCES.items() if name != "contacts"}
    tables["contacts"] = (patched.select("ad_user_id"), "ad_user_id")
    sequences = M.next_ids(tables)
    outputs = {"contacts": patched, "ad_sequence": sequences,
               "issues": M.key_collisions(legacy.filter(F.col("ad_client_id") != client), contacts,
                                          CONTACT_KEY, "contacts")}
    if out is not None:
        return write_snapshot(outputs, out)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
              for n, df in outputs.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def migration_issue_report(spark: SparkSession, root: str) -> DataFrame:
    return issue_report(append_collisions(spark, root))


# ------------------------------------------------------------ whole tenants ----

TENANT_TABLES = ("partners", "products", "vendor_products", "bom_lines", "sales_orders", "order_lines", "invoices", "payments")
#: Smaller ids belong to the system.
FIRST_TENANT_ID = 1000000
#: What the table id of an archived or attached file says about its owner.
FILE_OWNERS = {318: "invoices", 259: "sales_orders"}


def tenant_rows(spark: SparkSession, root: str, client: int, tables: tuple[str, ...] = TENANT_TABLES) -> dict[str, DataFrame]:
    """All rows of one tenant, active or not."""
    return {name: read_table(spark, root, name).filter(F.col("ad_client_id") == client) for name in tables}


def migrate_tenant(spark: SparkSession, root: str, out: str | None = None, client: int = MAIN_CLIENT) -> DataFrame:
    """Whole job: migrate one tenant's partners, products and documents into an empty target.

    Which rows load follows from the declared references: a row that misses a
    required one is rejected, and with it all rows that require it. Optional
    references to rows that don't load become null. Writes to `out` (a new folder
    in the shared folder if not given) every migrated table, `rejected` (table, row
    as JSON, the reference that failed and its value), and `dangling`, the references
    of the target that name no row, which is empty unless something went wrong.
    Returns a row for each table: source_rows, loaded, rejected, blanked (references
    in loaded rows that became null) and next_id, the first free id of the target.
    """
    out = out or new_folder(spark, "migrated-tenant")
    source = tenant_rows(spark, root, client)
    loaded = R.loadable_keys(source)
    target, rejected, reports = {}, [], []
    for name, rows in source.items():
        judged = staged(R.settled(rows, name, loaded), f"settled-{name}")
        target[name] = judged.filter("failed is null").select("row.*")
        rejected.append(judged.filter("failed is not null").select(
            F.lit(name).alias("table_name"), "failed", "failed_value", F.to_json("row").alias("row")))
        key = "m_product_id" if name not in R.KEYS else R.KEYS[name]
        counts = judged.agg(
            F.count("*").alias("source_rows"), F.count_if(F.col("failed").isNull()).alias("loaded"),
            F.count("failed").alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("failed").isNull(), F.col("blanked"))), F.lit(0)).cast("long").alias("blanked"),
            F.greatest(F.max(F.when(F.col("failed").isNull(), F.col(f"row.{key}"))) + 1, F.lit(FIRST_TENANT_ID)).cast("long").alias("next_id"))
        if name not in R.KEYS:
            counts = counts.withColumn("next_id", F.lit(None).cast("long"))
        reports.append(counts.select(F.lit(name).alias("table_name"), *counts.columns))
    write_snapshot(target | {"rejected": reduce(DataFrame.union, rejected)}, out)
    written = {name: read_table(spark, out, name) for name in target}
    write_snapshot({"dangling": dangling_references(R.edges(written))}, out)
    return reduce(DataFrame.union, reports)


def migrate_stored_documents(spark: SparkSession, root: str, out: str | None = None, client: int = MAIN_CLIENT) -> DataFrame:
    """Whole job: migrate a tenant's archived and attached files with the orders and
    invoices they belong to.

    A file's row loads if its owner does (see migrate_tenant). Writes to `out` (a new
    folder if not given) both tables with their contents, and as `rejected_archives`
    and `rejected_attachments` the other rows with the reason, without contents.
    Returns for each table and kind of owner: source_rows, loaded, rejected, and
    files and n_bytes, the number and size of the files that came along.
    """
    out = out or new_folder(spark, "migrated-documents")
    owners = ("partners", "sales_orders", "invoices")
    loaded = R.loadable_keys(tenant_rows(spark, root, client, owners))
    known = reduce(DataFrame.union, [loaded[t].select(F.lit(i).cast("long").alias("owner_table"), F.col("key").alias("owner"))
                                     for i, t in FILE_OWNERS.items()])
    tables, reports = {}, []
    for name, data in (("archives", F.array("binarydata")), ("attachments", F.col("entries.data"))):
        rows = read_table(spark, root, name).filter(F.col("ad_client_id") == client)
        owner = (F.col("ad_table_id") == F.col("owner_table")) & (F.col("record_id") == F.col("owner"))
        reason = F.when(F.col("ad_table_id").isin(*FILE_OWNERS), "owner not loaded").otherwise("unknown kind of owner")
        tables[f"rejected_{name}"] = (rows.drop("binarydata", "entries").join(known, owner, "left_anti").withColumn("reason", reason))
        # The files are counted while they are written, so their contents are read once.
        contents = F.filter(F.coalesce(data, F.array()), lambda d: d.isNotNull())
        n_bytes = F.aggregate(contents, F.lit(0).cast("long"), lambda total, d: total + F.octet_length(d))
        sums = {f"{what}_{i}": F.coalesce(F.sum(F.when(F.col("ad_table_id") == i, value)), F.lit(0)).cast("long")
                for i in FILE_OWNERS for what, value in (("rows", F.lit(1)), ("files", F.size(contents)), ("bytes", n_bytes))}
        written = Observation(name)
        write_snapshot({name: rows.join(known, owner, "left_semi").observe(written, *[v.alias(k) for k, v in sums.items()])}, out)
        came = spark.createDataFrame([(i, *[written.get[f"{what}_{i}"] for what in ("rows", "files", "bytes")]) for i in FILE_OWNERS],
                                     "ad_table_id long, came long, files long, n_bytes long")
        filled = lambda c: F.coalesce(c, F.lit(0).cast("long"))
        reports.append(rows.groupBy(F.col("ad_table_id").cast("long").alias("ad_table_id")).agg(F.count("*").alias("source_rows"))
                       .join(came, "ad_table_id", "left")
                       .select(F.lit(name).alias("table_name"), "ad_table_id", "source_rows", filled("came").alias("loaded"),
                               (F.col("source_rows") - filled("came")).alias("rejected"), filled("files").alias("files"), filled("n_bytes").alias("n_bytes")))
    write_snapshot(tables, out)
    return reduce(DataFrame.union, reports)


# What migrate_tenant returns with its default tenant.
MIGRATE_TENANT_SQL = """
WITH p AS (SELECT * FROM partners WHERE ad_client_id = 1000000),
     m AS (SELECT * FROM products WHERE ad_client_id = 1000000),
     v AS (SELECT *, c_bpartner_id IN (SELECT c_bpartner_id FROM p) AND m_product_id IN (SELECT m_product_id FROM m) AS ok
           FROM vendor_products WHERE ad_client_id = 1000000),
     b AS (SELECT *, parent_id IN (SELECT m_product_id FROM m) AND component_id IN (SELECT m_product_id FROM m) AS ok
           FROM bom_lines WHERE ad_client_id = 1000000),
     o AS (SELECT *, c_bpartner_id IN (SELECT c_bpartner_id FROM p) AS ok FROM sales_orders WHERE ad_client_id = 1000000),
     l AS (SELECT *, c_order_id IN (SELECT c_order_id FROM o WHERE ok) AS ok FROM order_lines WHERE ad_client_id = 1000000),
     i AS (SELECT *, c_bpartner_id IN (SELECT c_bpartner_id FROM p) AS ok FROM invoices WHERE ad_client_id = 1000000),
     y AS (SELECT * FROM payments WHERE ad_client_id = 1000000),
     counted AS (
        SELECT 'partners' AS table_name, true AS ok, c_bpartner_id AS id,
               (billto_bpartner_id NOT IN (SELECT c_bpartner_id FROM p))::int AS gone FROM p
        UNION ALL SELECT 'products', true, m_product_id, 0 FROM m
        UNION ALL SELECT 'vendor_products', ok, NULL, 0 FROM v
        UNION ALL SELECT 'bom_lines', ok, bom_line_id, 0 FROM b
        UNION ALL SELECT 'sales_orders', ok, c_order_id,
               (dropship_bpartner_id NOT IN (SELECT c_bpartner_id FROM p))::int FROM o
        UNION ALL SELECT 'order_lines', ok, c_orderline_id,
               coalesce((m_product_id NOT IN (SELECT m_product_id FROM m))::int, 0)
               + coalesce((ref_orderline_id NOT IN (SELECT c_orderline_id FROM l WHERE ok))::int, 0) FROM l
        UNION ALL SELECT 'invoices', ok, c_invoice_id,
               (c_order_id NOT IN (SELECT c_order_id FROM o WHERE ok))::int FROM i
        UNION ALL SELECT 'payments', true, c_payment_id,
               coalesce((c_bpartner_id NOT IN (SELECT c_bpartner_id FROM p))::int, 0)
               + coalesce((c_invoice_id NOT IN (SELECT c_invoice_id FROM i WHERE ok))::int, 0) FROM y)
SELECT table_name, COUNT(*) AS source_rows, COUNT(*) FILTER (WHERE coalesce(ok, false)) AS loaded,
       COUNT(*) FILTER (WHERE NOT coalesce(ok, false)) AS rejected,
       coalesce(SUM(gone) FILTER (WHERE coalesce(ok, false)), 0)::bigint AS blanked,
       CASE WHEN table_name <> 'vendor_products'
            THEN greatest(coalesce(MAX(id) FILTER (WHERE coalesce(ok, false)), 0) + 1, 1000000) END AS next_id
FROM counted GROUP BY table_name
"""

# What migrate_stored_documents returns with its default tenant.
MIGRATE_STORED_DOCUMENTS_SQL = """
WITH partner AS (SELECT c_bpartner_id AS id FROM partners WHERE ad_client_id = 1000000),
     owners AS (SELECT DISTINCT 318 AS kind, c_invoice_id AS id FROM invoices
                WHERE ad_client_id = 1000000 AND c_bpartner_id IN (SELECT id FROM partner)
                UNION ALL SELECT DISTINCT 259, c_order_id FROM sales_orders
                WHERE ad_client_id = 1000000 AND c_bpartner_id IN (SELECT id FROM partner)),
     files AS (SELECT 'archives' AS table_name, ad_table_id, record_id, (binarydata IS NOT NULL)::int AS n,
                      coalesce(octet_length(binarydata), 0) AS size FROM archives WHERE ad_client_id = 1000000
               UNION ALL SELECT 'attachments', ad_table_id, record_id,
                      coalesce(len(list_filter(entries, lambda e: e.data IS NOT NULL)), 0),
                      coalesce(list_sum(list_transform(entries, lambda e: octet_length(e.data))), 0)
               FROM attachments WHERE ad_client_id = 1000000)
SELECT f.table_name, f.ad_table_id::bigint AS ad_table_id, COUNT(*) AS source_rows, COUNT(o.id) AS loaded,
       COUNT(*) - COUNT(o.id) AS rejected, coalesce(SUM(n) FILTER (WHERE o.id IS NOT NULL), 0)::bigint AS files,
       coalesce(SUM(size) FILTER (WHERE o.id IS NOT NULL), 0)::bigint AS n_bytes
FROM files f LEFT JOIN owners o ON o.kind = f.ad_table_id AND o.id = f.record_id
GROUP BY f.table_name, f.ad_table_id
"""


# ----------------------------------------------- document types and accounts ----

def counter_comparison(src_doctypes: DataFrame, src_sequences: DataFrame, tgt_doctypes: DataFrame,
                       tgt_sequences: DataFrame, doctype_names: list[str] | None = None) -> DataFrame:
    """Both snapshots' document-number counters, tagged by side, for the
    named document types (all when none are named)."""
    from kontor.operators.validate import compare_counters
    src = M.doctype_counters(src_doctypes, src_sequences)
    tgt = M.doctype_counters(tgt_doctypes, tgt_sequences)
    names = src.select("name").unionByName(tgt.select("name")).distinct()
    if doctype_names is not None:
        names = names.filter(F.col("name").isin(*doctype_names))
    return compare_counters(src, tgt, names).select("side", "name", "c_doctype_id", "ad_sequence_id",
                                                    "currentnext")


def carried_counters(src_doctypes: DataFrame, src_sequences: DataFrame, tgt_doctypes: DataFrame,
                     tgt_sequences: DataFrame) -> DataFrame:
    """Target counters changed by carrying the source's over, old and new."""
    return M.carry_over_counters(src_doctypes, src_sequences, tgt_doctypes, tgt_sequences)[1]


def remapped_doctypes(src_doctypes: DataFrame, tgt_doctypes: DataFrame) -> DataFrame:
    """Target document types renumbered to the source's ids (paired by
    name), all pairs swapped at once; with the id each row had before."""
    mapping = M.doctype_key_mapping(src_doctypes, tgt_doctypes)
    before = tgt_doctypes.withColumn("previous_id", F.col("c_doctype_id"))
    return M.remap_keys(before, "c_doctype_id", mapping)


def cloned_accounts(new_keys: DataFrame, template: DataFrame, key: str) -> DataFrame:
    """Posting-account rows for new master rows, copied from the template row."""
    return M.clone_template_rows(new_keys, template, key)
