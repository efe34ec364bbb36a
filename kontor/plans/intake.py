"""XML order intake and dispatch matching jobs over a snapshot folder."""

from __future__ import annotations

import os

from dataclasses import dataclass
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from kontor.operators import dispatch as D
from kontor.operators import orders as O
from kontor.operators.issues import make_issues, union_issues
from kontor.sources import documents as X
from kontor.sources.tables import read_table, write_snapshot
from kontor.streaming.inbox import drain_inbox
from kontor.session import cut_lineage, new_folder

MAIN_CLIENT = 1000000
FALLBACK_PARTNER = 1000000
INBOX_VENDOR = 1000007
DEFAULT_CATEGORY = 1000000
DEFAULT_TAX_CATEGORY = 1000000
# VAT rate -> tax category (standard, reduced).
TAX_RATES = {"0.19": 1000000, "0.07": 1000001}
# Unit codes of c_uom_id 100 to 106.
KNOWN_UNITS = ("PCE", "C62", "PK", "KGM", "MTR", "BX", "RO")
# Order header settings applied to every order loaded from the inbox.
ORDER_CONFIG = {
    "c_ordersource_id": 1000000,
    "dropship_bpartner_id": INBOX_VENDOR,
    "m_warehouse_id": 1000001,
    "salesrep_id": 1000000,
    "m_pricelist_id": 1000000,
    "deliveryrule": "M",
    "invoicerule": "D",
}
# Tenant defaults attached to incoming rows.
TENANT_DEFAULTS = {
    "m_product_category_id": DEFAULT_CATEGORY,
    "m_pricelist_version_id": 1000000,
    "m_shipper_id": 1000000,
    "dropship_warehouse_id": 1000001,
}

# What identifies a row of the tables that intake writes.
ROW_KEYS = {"products": ["m_product_id"], "vendor_products": ["m_product_id", "c_bpartner_id"],
            "sales_orders": ["c_order_id"], "order_lines": ["c_order_id", "line"]}

# Stands between a file's path and its content's hash while a run works on it.
DELIVERY_MARK = "\x1f"


def plain_paths(df: DataFrame) -> DataFrame:
    """Paths as they were delivered, in the path and issue columns."""
    return df.withColumns({c: F.substring_index(F.col(c), DELIVERY_MARK, 1)
                           for c, kind in df.dtypes if kind == "string" and c in ("path", "source", "key")})


def _by_path(job):
    """Let a job return paths as they were delivered."""
    @wraps(job)
    def run(*args, **kwargs):
        return plain_paths(job(*args, **kwargs))
    return run


@dataclass
class IntakeRun:
    """Frames of one intake run over the inbox and the ERP tables."""

    spark: SparkSession
    root: str
    client: int = MAIN_CLIENT
    files: DataFrame | None = None
    # Rows stored since the snapshot was taken, by table; they replace its rows of the same key.
    stored: dict[str, DataFrame] | None = None

    def _keep(self, df: DataFrame) -> DataFrame:
        """Written to the shared folder, not cached: every task on a cached frame reports the
        metrics of all steps before it to the driver."""
        return cut_lineage(df, self.spark)

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        extra = (self.stored or {}).get(name)
        if extra is None:
            return df
        key = ROW_KEYS[name]
        return df.join(extra.select(*key).distinct(), key, "left_anti").unionByName(extra, allowMissingColumns=True)

    @cached_property
    def inbox(self) -> DataFrame:
        if self.files is not None:
            return self.files
        # A path that arrives with two contents is two deliveries; all steps join on path.
        delivery = F.concat_ws(DELIVERY_MARK, "path", F.hex(F.xxhash64("content")))
        return self.table("inbox_files").withColumn("path", delivery)

    @cached_property
    def parsed(self) -> DataFrame:
        return self._keep(X.parse_orders(self.inbox))

    @cached_property
    def docs(self) -> DataFrame:
        return X.order_documents(self.parsed)

    @cached_property
    def dates(self) -> DataFrame:
        return self._keep(O.document_dates(self.docs))

    @cached_property
    def parties(self) -> DataFrame:
        return self._keep(O.resolve_parties(self.docs))

    @cached_property
    def customers(self) -> DataFrame:
        return self._keep(O.resolve_customers(self.parties, self.table("partners"), self.client,
                                   FALLBACK_PARTNER))

    @cached_property
    def items(self) -> DataFrame:
        return self._keep(O.price_items(self.docs))

    @cached_property
    def vendors(self) -> DataFrame:
        return self._keep(O.vendor_of_orders(self.parties, self.table("partners"), self.client))

    @cached_property
    def matched(self) -> DataFrame:
        suffixes = O.sku_suffixes(self.table("products"), self.table("vendor_products"), self.client)
        return self._keep(O.match_products(self.items, self.vendors, suffixes))

    @cached_property
    def taxes(self) -> DataFrame:
        return self._keep(O.tax_categories(self.items, TAX_RATES, DEFAULT_TAX_CATEGORY))

    @cached_property
    def upserts(self) -> tuple[DataFrame, DataFrame]:
        orders, lines = O.upsert_orders(self.docs, self.dates, self.vendors, self.customers, self.items,
                                        self.matched, self.table("sales_orders"), self.table("order_lines"),
                                        self.client)
        return self._keep(orders), self._keep(lines)

    @cached_property
    def parsed_notices(self) -> DataFrame:
        return self._keep(X.parse_notices(self.inbox))

    @cached_property
    def notice_items(self) -> DataFrame:
        return X.notice_items(self.parsed_notices)

    @cached_property
    def links(self) -> DataFrame:
        return self._keep(D.link_notices(self.notice_items, self.table("sales_orders"), self.client,
                              INBOX_VENDOR))

    @cached_property
    def line_matches(self) -> DataFrame:
        return self._keep(D.match_lines(self.notice_items, self.links, self.table("order_lines"),
                             self.table("products")))

    @cached_property
    def shipments(self) -> tuple[DataFrame, DataFrame]:
        return D.build_shipments(self.line_matches, self.links)

    def order_issues(self) -> DataFrame:
        parts = [X.unreadable_issues(self.parsed, "order_documents"),
                 make_issues(self.dates.filter(~F.col("ok")), "parse_document_dates", F.col("path"),
                             F.col("path"), "unreadable_date"),
                 make_issues(self.items.filter(F.col("error").isNotNull()), "price_order_items",
                             F.col("path"), F.col("item_pos"), F.col("error")),
                 make_issues(self.taxes.filter(F.col("error").isNotNull()), "resolve_tax_categories",
                             F.col("path"), F.col("item_pos"), F.col("error")),
                 make_issues(self.customers.filter(F.col("how") == "fallback"), "resolve_order_customers",
                             F.col("path"), F.col("path"), "fallback_customer"),
                 make_issues(self.matched.filter(F.col("verdict").isin("ambiguous", "no_vendor")),
                             "match_item_products", F.col("path"), F.col("item_pos"), F.col("verdict")),
                 make_issues(self.upserts[0].filter(F.col("action") == "reject"), "upsert_orders",
                             F.col("path"), F.col("order_id"), "rejected"),
                 make_issues(self.upserts[1].filter(F.col("action") == "error"), "upsert_order_lines",
                             F.col("path"), F.col("item_pos"), "line_error")]
        return union_issues(*parts)

    def notice_issues(self) -> DataFrame:
        return union_issues(
            X.unreadable_issues(self.parsed_notices, "dispatch_notice_items"),
            make_issues(self.links.filter(F.col("verdict") != "ok"), "link_dispatch_notices",
                        F.col("path"), F.col("path"), F.col("verdict")),
            make_issues(self.line_matches.filter(F.col("verdict") == "unknown_line"),
                        "match_dispatch_lines", F.col("path"), F.col("item_pos"), "unknown_line"))


def _run(spark: SparkSession, root: str) -> IntakeRun:
    return IntakeRun(spark, root)


@_by_path
def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per readable order document of the inbox."""
    return _run(spark, root).docs.drop("order")


@_by_path
def parse_document_dates(spark: SparkSession, root: str) -> DataFrame:
    """Order dates normalised to UTC timestamps."""
    return _run(spark, root).dates


@_by_path
def resolve_order_parties(spark: SparkSession, root: str) -> DataFrame:
    """Supplier, buyer, invoice recipient and delivery party per order."""
    return _run(spark, root).parties


@_by_path
def resolve_order_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer each order denotes."""
    return _run(spark, root).customers


@_by_path
def price_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order items with unit price, VAT rate and description."""
    return _run(spark, root).items.drop("modified")


@_by_path
def match_item_products(spark: SparkSession, root: str) -> DataFrame:
    """Order items matched to the vendor's products by SKU suffix."""
    return _run(spark, root).matched.drop("modified")


@_by_path
def resolve_tax_categories(spark: SparkSession, root: str) -> DataFrame:
    """Tax category of each order item."""
    return _run(spark, root).taxes


def ensure_units(spark: SparkSession, root: str) -> DataFrame:
    """Units of measure the order items use that are not yet known."""
    return O.new_units(_run(spark, root).items, KNOWN_UNITS)


@_by_path
def create_products_from_orders(spark: SparkSession, root: str) -> DataFrame:
    """Products that incoming orders name but the catalogue lacks."""
    run = _run(spark, root)
    return O.create_products(run.matched, run.items, run.taxes, DEFAULT_CATEGORY)


@_by_path
def upsert_vendor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Vendor price rows set from the latest order item."""
    run = _run(spark, root)
    return O.upsert_vendor_prices(run.matched, run.items, run.table("vendor_products"))


@_by_path
def upsert_orders_from_xml(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update or reject a sales order per order document."""
    return _run(spark, root).upserts[0].select("path", "order_id", "vendor_id", "action", "c_order_id",
                                               "c_bpartner_id", "dateordered")


@_by_path
def upsert_order_lines_from_xml(spark: SparkSession, root: str) -> DataFrame:
    """Insert or update an order line per document item."""
    return _run(spark, root).upserts[1]


@_by_path
def complete_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order status after each applied document: completed or draft."""
    return O.complete_orders(_run(spark, root).upserts[0])


@_by_path
def resolve_tenant_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Order documents with the tenant's default category, price-list
    version, shipper and drop-ship warehouse attached."""
    return O.attach_defaults(_run(spark, root).docs.select("path", "order_id"), TENANT_DEFAULTS)


def catalogue_products_from_inbox(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole job: new products, units and vendor prices from the inbox's
    order documents, before orders are loaded. Returns rows per output
    table (written under `out` when given)."""
    run = _run(spark, root)
    created = O.create_products(run.matched, run.items, run.taxes, DEFAULT_CATEGORY)
    outputs = {
        "products_new": created,
        "units_new": O.new_units(run.items, KNOWN_UNITS),
        "vendor_prices": O.upsert_vendor_prices(run.matched, run.items, run.table("vendor_products")),
        "new_products_per_document": O.new_products_per_document(created),
        "issues": run.order_issues(),
    }
    return _write_or_count(outputs, out)


def load_orders(run: IntakeRun) -> dict[str, DataFrame]:
    """Order headers and lines to store, with the order configuration."""
    orders, lines = run.upserts
    done = O.complete_orders(orders).select("path", "docstatus")
    headers = (orders.filter(F.col("action") != "reject").join(done, "path", "left")
               .select("path", "order_id", "action", "c_order_id", "c_bpartner_id", "dateordered",
                       "docstatus", *[F.lit(v).alias(k) for k, v in ORDER_CONFIG.items()]))
    return {"orders": headers, "order_lines": lines.filter(F.col("action") != "error"),
            "issues": run.order_issues()}


@_by_path
def dispatch_notice_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per shipped item of every readable dispatch notice."""
    return _run(spark, root).notice_items.drop("modified")


@_by_path
def link_dispatch_notices(spark: SparkSession, root: str) -> DataFrame:
    """Each dispatch notice linked to the one order it names."""
    return _run(spark, root).links


@_by_path
def match_dispatch_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each shipped item judged against its order line."""
    return _run(spark, root).line_matches.select("path", "item_pos", "line", "c_orderline_id", "verdict")


@_by_path
def build_shipments(spark: SparkSession, root: str) -> DataFrame:
    """One shipment per linked notice."""
    return _run(spark, root).shipments[0]


def upgrade_dispatch_notices(spark: SparkSession, root: str) -> DataFrame:
    """Version 1.0 dispatch notices rewritten to version 2.0."""
    return X.upgrade_notices(read_table(spark, root, "inbox_files"))


def validate_order_xml(spark: SparkSession, root: str, xsd_path: str | None = None) -> DataFrame:
    """Inbox order documents split into schema-valid and invalid rows.

    With an XSD the split is schema validation; without one it is
    well-formedness and the presence of an ORDER element."""
    files = read_table(spark, root, "inbox_files")
    if xsd_path is not None:
        docs = X.inbox_documents(files, "inbox/orders/")
        return X.validate_xml(docs, xsd_path).select("path", "modified", "valid")
    return X.parse_orders(files).select("path", "modified", F.col("readable").alias("valid"))


def _write_or_count(outputs: dict[str, DataFrame], out: str | None) -> DataFrame:
    outputs = {name: plain_paths(df) for name, df in outputs.items()}
    if out is not None:
        return write_snapshot(outputs, out)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
              for n, df in outputs.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ------------------------------------------------------------ streaming ----

def stored_order_state(orders: DataFrame, lines: DataFrame | None,
                       client: int = MAIN_CLIENT) -> dict[str, DataFrame]:
    """Orders and lines stored by earlier batches, shaped as sales_orders and
    order_lines rows so that the next batch's upsert sees them. An order
    inserted by the stream has no id yet; a stable placeholder (a negative
    hash of order number and vendor) links its lines and is never emitted. An
    order that a document completed stays completed."""
    key = F.coalesce(F.col("c_order_id"), -F.abs(F.xxhash64("order_id", "dropship_bpartner_id")))
    heads = (orders.withColumn("key", key)
             .groupBy("order_id", "dropship_bpartner_id")
             .agg(F.max_by(F.struct("key", "docstatus", "c_bpartner_id"),
                           F.struct(F.col("docstatus") == "CO", "batch_id", "path")).alias("o")))
    sales = heads.select(F.lit(client).cast("bigint").alias("ad_client_id"),
                         F.col("order_id").alias("poreference"),
                         F.col("dropship_bpartner_id").cast("bigint"),
                         F.col("o.key").cast("bigint").alias("c_order_id"),
                         F.col("o.docstatus").alias("docstatus"),
                         F.col("o.c_bpartner_id").cast("bigint").alias("c_bpartner_id"))
    if lines is None:
        return {"sales_orders": sales}
    by_path = orders.select("path", key.alias("c_order_id"))
    stored_lines = (lines.join(by_path, "path").select("c_order_id", F.col("line").cast("bigint"))
                    .distinct())
    return {"sales_orders": sales, "order_lines": stored_lines}


# Steps whose errors fail the whole document (it stays retryable); errors of
# other steps concern single items and are only reported.
ORDER_FAILING_STEPS = ("order_documents", "parse_document_dates", "upsert_orders")
NOTICE_FAILING_STEPS = ("dispatch_notice_items", "link_dispatch_notices", "match_dispatch_lines")


def _failed_sources(issues: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    return (issues.filter((F.col("severity") == "error") & F.col("operator").isin(*steps))
            .select(F.col("source").alias("path")))


def _persisted(outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Batch outputs share most of their plan; keep each once it is computed."""
    return {name: df.persist() for name, df in outputs.items()}


def order_inbox_handler(root: str, client: int = MAIN_CLIENT):
    """Order intake for one micro-batch of order documents: headers, lines
    and issues; documents with an error stay retryable."""
    def handle(spark: SparkSession, docs: DataFrame, prior) -> tuple[dict[str, DataFrame], DataFrame]:
        stored = None
        if prior("orders") is not None:
            stored = stored_order_state(prior("orders"), prior("order_lines"), client)
        run = IntakeRun(spark, root, client, files=docs, stored=stored)
        outputs = load_orders(run)
        placeholder = F.when(F.col("c_order_id") >= 0, F.col("c_order_id"))
        outputs["orders"] = outputs["orders"].withColumn("c_order_id", placeholder)
        outputs = _persisted(outputs)
        return outputs, _failed_sources(outputs["issues"], ORDER_FAILING_STEPS)
    return handle


def notice_inbox_handler(root: str, client: int = MAIN_CLIENT):
    """Dispatch handling for one micro-batch of notices: version 1.0 notices
    upgraded, every notice linked, its order completed, its items matched and
    shipped; notices that name no
    valid order stay retryable."""
    def handle(spark: SparkSession, docs: DataFrame, prior) -> tuple[dict[str, DataFrame], DataFrame]:
        run = IntakeRun(spark, root, client, files=docs)
        shipments, shipment_lines = run.shipments
        if prior("shipments") is not None:  # a notice that comes again with other contents doesn't ship again
            shipped = prior("shipments").select("path").distinct()
            shipments, shipment_lines = (df.join(shipped, "path", "left_anti") for df in (shipments, shipment_lines))
        outputs = {"upgraded_notices": X.upgrade_notices(docs), "shipments": shipments,
                   "shipment_lines": shipment_lines,
                   "completed_orders": D.completed_orders(run.links),
                   "line_matches": run.line_matches.select("path", "item_pos", "line", "c_orderline_id",
                                                           "verdict"),
                   "issues": run.notice_issues()}
        outputs = _persisted(outputs)
        return outputs, _failed_sources(outputs["issues"], NOTICE_FAILING_STEPS)
    return handle


ORDER_INBOX_TABLES = ["orders", "order_lines", "issues"]
NOTICE_INBOX_TABLES = ["upgraded_notices", "completed_orders", "shipments", "shipment_lines", "line_matches", "issues"]


def ingest_order_inbox(spark: SparkSession, root: str, out: str | None = None,
                       inbox: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming whole job: drain the order inbox into `out` (a new folder
    under the session's checkpoint folder when not given), one order intake
    per micro-batch. Returns rows per output table, including processed and
    still-quarantined documents. Rerunning with the same `out` resumes."""
    out = out or new_folder(spark, "order-inbox")
    return drain_inbox(spark, inbox or os.path.join(root, "inbox_files.parquet"), "inbox/orders/", out,
                       order_inbox_handler(root), ORDER_INBOX_TABLES, max_files_per_trigger)


def ingest_dispatch_inbox(spark: SparkSession, root: str, out: str | None = None,
                          inbox: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming whole job: drain the dispatch-notice inbox into `out`,
    upgrading old versions, linking, matching and shipping per micro-batch.
    A notice is shipped once: processed notices are skipped on redelivery and
    a replayed batch replaces its own output."""
    out = out or new_folder(spark, "dispatch-inbox")
    return drain_inbox(spark, inbox or os.path.join(root, "inbox_files.parquet"), "inbox/avis/", out,
                       notice_inbox_handler(root), NOTICE_INBOX_TABLES, max_files_per_trigger)
