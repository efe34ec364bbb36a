"""The whole inbox in one run: products first, then orders, then shipments.

Each stage works through the whole inbox on the tables as the stage before left
them. It writes its rows under `out`, and the next stage reads them from there,
so a lost executor repeats one stage at most and no plan spans all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kontor.operators import dispatch, orders
from kontor.plans.intake import (DEFAULT_CATEGORY, DELIVERY_MARK, KNOWN_UNITS, MAIN_CLIENT, NOTICE_FAILING_STEPS,
                                 ORDER_CONFIG, ORDER_FAILING_STEPS, IntakeRun)
from kontor.session import cut_lineage, new_folder
from kontor.sources.tables import read_table, write_snapshot


def deliveries(files: DataFrame) -> DataFrame:
    """Files whose paths end in the number of their delivery, in order of time and
    content, so that all contents of one path are worked through in turn."""
    number = F.dense_rank().over(Window.partitionBy("path").orderBy("modified", "content"))
    return files.select(F.concat_ws(DELIVERY_MARK, "path", F.lpad(number.cast("string"), 9, "0")).alias("path"), "modified", "content")


def delivered_path(path: str) -> Column:
    return F.substring_index(F.col(path), DELIVERY_MARK, 1)


def with_new_ids(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Rows with the ids that follow the greatest id of a table, without gaps.
    Rows are numbered where they are; only their number per partition is summed up."""
    at = F.col("at")
    placed = cut_lineage(rows.withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumns({"part": F.shiftright(at, 33), "at": at.bitwiseAND(F.lit((1 << 33) - 1))})
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    greatest = table.agg(F.max(column)).first()[0] or 0
    return placed.join(offsets, "part").withColumn(column, F.lit(greatest + 1) + F.col("before") + at).drop("part", "at", "before")


def new_products(run: IntakeRun) -> dict[str, DataFrame]:
    """Products, units and vendor prices that the orders of the inbox bring."""
    created = with_new_ids(orders.create_products(run.matched, run.items, run.taxes, DEFAULT_CATEGORY), "m_product_id", run.table("products"))
    common = ["m_product_id", F.lit(run.client).cast("bigint").alias("ad_client_id"), F.lit("Y").alias("isactive")]
    return {
        "products": created.select(*common, "sku", "name", "isstocked", "m_product_category_id", "c_taxcategory_id", "unit",
                                   delivered_path("first_path").alias("first_path")),
        "vendor_products": created.select(*common, F.col("vendor_id").alias("c_bpartner_id"), F.col("supplier_pid").alias("vendorproductno"),
                                          F.col("price").alias("pricelist"), F.lit("Y").alias("iscurrentvendor")),
        "units": orders.new_units(run.items, KNOWN_UNITS),
        "vendor_prices": orders.upsert_vendor_prices(run.matched, run.items, run.table("vendor_products")),
    }


def changed_orders(run: IntakeRun) -> DataFrame:
    """Orders as the inbox leaves them: one row for each that a document inserted or updated."""
    actions = run.upserts[0]
    latest = F.struct("modified", "path")
    # Once completed, an order takes no more documents, so one that completes it is its last.
    heads = (actions.filter("action <> 'reject'").join(orders.complete_orders(actions).select("path", "docstatus"), "path")
             .join(run.docs.select("path", "modified"), "path").groupBy("order_id", "vendor_id")
             .agg(F.max("c_order_id").alias("c_order_id"), F.max_by("c_bpartner_id", latest).alias("c_bpartner_id"),
                  F.max_by("dateordered", latest).alias("dateordered"), F.max_by("docstatus", latest).alias("docstatus")))
    known = heads.filter("c_order_id is not null")
    added = with_new_ids(heads.filter("c_order_id is null").drop("c_order_id"), "c_order_id", run.table("sales_orders"))
    settings = {k: F.lit(v) for k, v in ORDER_CONFIG.items() if k != "dropship_bpartner_id"}
    return (known.unionByName(added).withColumnsRenamed({"order_id": "poreference", "vendor_id": "dropship_bpartner_id"})
            .withColumns(settings | {"ad_client_id": F.lit(run.client).cast("bigint"), "isactive": F.lit("Y")}))


def changed_lines(run: IntakeRun, heads: DataFrame) -> DataFrame:
    """Order lines as the inbox leaves them: the latest quantity, and for new lines the
    product and price they were first stored with."""
    actions, items = run.upserts
    keys = (actions.select("path", F.col("order_id").alias("poreference"), F.col("vendor_id").alias("dropship_bpartner_id"))
            .join(heads.select("poreference", "dropship_bpartner_id", "c_order_id"), ["poreference", "dropship_bpartner_id"])
            .join(run.docs.select("path", "modified"), "path").select("path", "modified", "c_order_id"))
    # The last item of a line number decides for its document.
    decisive = (items.filter("line is not null").groupBy("path", "line")
                .agg(F.max_by(F.struct("action", "m_product_id", "quantity", "price"), "item_pos").alias("item"))
                .select("path", "line", "item.*").filter("action <> 'error'").join(keys, "path"))
    turn = F.struct("modified", "path")
    lines = decisive.groupBy("c_order_id", "line").agg(
        F.max_by("quantity", turn).alias("qtyentered"), F.min_by(F.struct("m_product_id", F.col("price").alias("priceentered")), turn).alias("first"))
    stored = (run.table("order_lines").groupBy("c_order_id", "line")
              .agg(F.max_by(F.struct("c_orderline_id", "m_product_id", "priceentered"), "c_orderline_id").alias("stored")))
    lines = lines.join(stored, ["c_order_id", "line"], "left").withColumns(
        {"qtyordered": F.col("qtyentered"), "ad_client_id": F.lit(run.client).cast("bigint"), "isactive": F.lit("Y")})
    known = lines.filter("stored is not null").select("*", "stored.*").drop("stored", "first")
    added = lines.filter("stored is null").select("*", "first.*").drop("stored", "first")
    return known.unionByName(with_new_ids(added, "c_orderline_id", run.table("order_lines")), allowMissingColumns=True)


def first_shipments(run: IntakeRun) -> dict[str, DataFrame]:
    """Shipments of the notices, one at most for each path: that of its first delivery which can be shipped."""
    headers, lines = run.shipments
    first = headers.groupBy(delivered_path("path")).agg(F.min("path").alias("path")).select("path")
    return {"shipments": headers.join(first, "path", "left_semi").withColumn("path", delivered_path("path")),
            "shipment_lines": lines.join(first, "path", "left_semi").withColumn("path", delivered_path("path"))}


def failed_files(files: DataFrame, issues: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """Files that a step failed on, whole and with the reasons, to be handed in again."""
    reasons = (issues.filter(F.col("operator").isin(*steps) & (F.col("severity") == "error"))
               .groupBy(F.col("source").alias("path")).agg(F.array_sort(F.collect_set("code")).alias("reasons")))
    return files.join(reasons, "path").withColumn("path", delivered_path("path"))


def process_inbox(spark: SparkSession, root: str, out: str | None = None, files: DataFrame | None = None,
                  client: int = MAIN_CLIENT) -> DataFrame:
    """Work through a mixed inbox and report where every order that it names stands.

    Products that orders name and the catalogue lacks are created first, then orders
    are stored, then notices are shipped and complete the orders they name. New and
    changed rows of every table are written under `out` (a new folder in the shared
    folder when not given), as are the failed files with their reasons
    (`failed_orders`, `failed_notices`); these can be given as `files` to a later run.

    Returns order_id, vendor_id, docstatus, n_lines, n_shipments and n_complete for
    each order that a document which wasn't rejected, or a linked notice, names.
    """
    out = out or new_folder(spark, "inbox")
    files = deliveries(read_table(spark, root, "inbox_files") if files is None else files)

    def store(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        write_snapshot(tables, out)
        return {name: read_table(spark, out, name) for name in tables}

    added = store(new_products(IntakeRun(spark, root, client, files)))
    tables = {name: added[name] for name in ("products", "vendor_products")}

    run = IntakeRun(spark, root, client, files, tables)
    tables |= store({"sales_orders": changed_orders(run)})
    store({"failed_orders": failed_files(files, run.order_issues(), ORDER_FAILING_STEPS)})
    tables |= store({"order_lines": changed_lines(run, tables["sales_orders"])})

    run = IntakeRun(spark, root, client, files, tables)
    shipped = store(first_shipments(run) | {
        "completed_orders": dispatch.completed_orders(run.links), "failed_notices": failed_files(files, run.notice_issues(), NOTICE_FAILING_STEPS)})
    return order_report(run, tables["sales_orders"], shipped["completed_orders"], shipped["shipments"])


def order_report(run: IntakeRun, changed: DataFrame, completed: DataFrame, shipments: DataFrame) -> DataFrame:
    """State of each changed or completed order, under its number and vendor."""
    named = (changed.select("c_order_id").unionByName(completed.select("c_order_id")).distinct()
             .join(completed.select("c_order_id", F.lit(True).alias("completed")), "c_order_id", "left"))
    lines = run.table("order_lines").groupBy("c_order_id").agg(F.count_distinct("line").cast("int").alias("n_lines"))
    sent = shipments.groupBy("c_order_id").agg(F.count("*").cast("int").alias("n_shipments"),
                                               F.count_if(F.col("docstatus") == "CO").cast("int").alias("n_complete"))
    status = F.when(F.col("completed") & F.col("docstatus").isin("DR", "IP"), F.lit("CO")).otherwise(F.col("docstatus"))
    heads = (run.table("sales_orders").join(named, "c_order_id", "left_semi").groupBy("c_order_id")
             .agg(F.max(F.struct("poreference", "dropship_bpartner_id", "docstatus")).alias("head")).select("c_order_id", "head.*"))
    return (heads.join(named, "c_order_id").join(lines, "c_order_id", "left").join(sent, "c_order_id", "left")
            .select(F.col("poreference").alias("order_id"), F.col("dropship_bpartner_id").alias("vendor_id"), status.alias("docstatus"),
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_lines", "n_shipments", "n_complete")]))
