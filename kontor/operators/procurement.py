"""Procurement: what must be bought from whom, and what must be assembled.

All sales orders are handled at once; an error rejects only its order. The
bill-of-materials explosion is a join per level (the BOM is a graph stored as
edges), carrying the path for cycle detection, with the lineage cut at each
level so a deep BOM does not grow the plan without bound.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from kontor.session import cut_lineage

QTY = "decimal(18,6)"


def eligible_orders(orders: DataFrame, doctype: int, source: int, any_status: bool = False) -> DataFrame:
    """Standard sales orders of a source that are in progress ('IP'), or
    also completed ('CO') with `any_status`."""
    statuses = ["IP", "CO"] if any_status else ["IP"]
    return orders.filter((F.col("c_doctype_id") == doctype) & (F.col("c_ordersource_id") == source)
                         & F.col("docstatus").isin(*statuses))


def route_lines(lines: DataFrame, eligible: DataFrame, products: DataFrame,
                bom_lines: DataFrame) -> DataFrame:
    """Route each line of an eligible order: 'buy' (purchased), 'assemble'
    (BOM) or 'in_house'; errors: no_product, unverified_bom, empty_bom."""
    prods = products.select("m_product_id", "ispurchased", "isbom", "isverified",
                            F.lit(True).alias("known"))
    has_bom = (bom_lines.filter(F.col("isactive") == "Y").select(F.col("parent_id").alias("m_product_id"))
               .distinct().withColumn("has_bom", F.lit(True)))
    j = (lines.join(eligible.select("c_order_id"), "c_order_id", "left_semi")
         .join(prods, "m_product_id", "left").join(has_bom, "m_product_id", "left"))
    known = F.coalesce(F.col("known"), F.lit(False)) & F.col("m_product_id").isNotNull()
    route = (F.when(~known, F.lit(None).cast("string"))
             .when(F.col("ispurchased") == "Y", F.lit("buy"))
             .when(F.col("isbom") == "Y", F.lit("assemble"))
             .otherwise(F.lit("in_house")))
    error = (F.when(~known, F.lit("no_product"))
             .when(route == "assemble",
                   F.when(F.col("isverified") == "N", F.lit("unverified_bom"))
                   .when(~F.coalesce(F.col("has_bom"), F.lit(False)), F.lit("empty_bom"))))
    return j.select("c_orderline_id", "c_order_id", "m_product_id", route.alias("route"),
                    error.alias("error"), "line", "qtyordered")


def valid_bom_lines(bom_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """BOM lines that are active and valid on a date (open end when null)."""
    d = F.lit(as_of)
    return bom_lines.filter((F.col("isactive") == "Y") & (F.col("validfrom") <= d)
                            & (F.col("validto").isNull() | (d <= F.col("validto"))))


def explode_bom(routed: DataFrame, bom_lines: DataFrame, products: DataFrame, as_of: dt.date,
                path_qty: bool = True) -> DataFrame:
    """Expand assembled lines through nested BOMs valid on `as_of`.

    One row per root-to-leaf path (product ids from the sold product to the
    leaf). Descends into components that are unstocked BOMs; any other
    component is a leaf. qty is the ordered quantity times the quantities
    along the path (only the leaf's with `path_qty=False`). Errors:
    'percentage' (a path line is a percentage), 'cycle' (the path revisits a
    product; it stops there), 'missing_bom' (a descended product has no valid
    lines), 'bad_leaf' (a leaf that is no item or service).
    """
    edges = valid_bom_lines(bom_lines, as_of).select(
        F.col("parent_id").alias("node"), "component_id", F.col("line").alias("child_line"),
        F.col("quantity").alias("line_qty"), (F.col("isqtypercentage") == "Y").alias("line_pct"))
    prods = products.select(F.col("m_product_id").alias("component_id"), "isbom", "isstocked", "producttype")
    frontier = (routed.filter((F.col("route") == "assemble") & F.col("error").isNull())
                .select("c_orderline_id", F.col("m_product_id").alias("node"),
                        F.array(F.col("m_product_id")).alias("path"),
                        F.lit(None).cast("int").alias("bom_line"),
                        F.col("qtyordered").cast(QTY).alias("qty"), F.lit(0).alias("depth"),
                        F.lit(False).alias("pct")))
    spark = routed.sparkSession
    out = None
    while True:  # ends, since no path visits a product twice
        step = frontier.join(edges, "node", "left")
        # A frontier node without valid lines: the root (depth 0) or a descended BOM.
        missing = step.filter(F.col("component_id").isNull()).select(
            "c_orderline_id", "path", F.col("node").alias("component_id"), "bom_line", "depth", "qty",
            F.when(F.col("pct"), F.lit("percentage")).otherwise(F.lit("missing_bom")).alias("error"))
        child_qty = (F.col("qty") * F.col("line_qty")) if path_qty else F.col("line_qty")
        kids = (step.filter(F.col("component_id").isNotNull())
                .join(prods, "component_id", "left")
                .select("c_orderline_id", "component_id", F.col("child_line").alias("bom_line"),
                        F.array_contains("path", F.col("component_id")).alias("cycle"),
                        F.concat("path", F.array(F.col("component_id"))).alias("path"),
                        F.round(child_qty, 6).cast(QTY).alias("qty"), (F.col("depth") + 1).alias("depth"),
                        (F.col("pct") | F.coalesce(F.col("line_pct"), F.lit(False))).alias("pct"),
                        ((F.col("isbom") == "Y") & (F.col("isstocked") == "N")).alias("descend"),
                        F.col("producttype").isin("I", "S").alias("good_leaf")))
        kids = cut_lineage(kids, spark)
        ends = kids.filter(F.col("cycle") | ~F.coalesce(F.col("descend"), F.lit(False))).select(
            "c_orderline_id", "path", "component_id", "bom_line", "depth", "qty",
            F.when(F.col("pct"), F.lit("percentage"))
            .when(F.col("cycle"), F.lit("cycle"))
            .when(~F.coalesce(F.col("good_leaf"), F.lit(False)), F.lit("bad_leaf")).alias("error"))
        level = missing.unionByName(ends)
        out = level if out is None else out.unionByName(level)
        frontier = kids.filter(~F.col("cycle") & F.coalesce(F.col("descend"), F.lit(False))).select(
            "c_orderline_id", F.col("component_id").alias("node"), "path", "bom_line", "qty", "depth", "pct")
        if frontier.isEmpty():
            break
    return out.select("c_orderline_id", "path", "component_id", F.col("bom_line").cast("int"),
                      F.col("depth").cast("int"), "qty", "error")


def assign_vendors(routed: DataFrame, exploded: DataFrame, vendor_products: DataFrame,
                   excluded: Sequence[int]) -> DataFrame:
    """Exactly one active vendor per bought product or BOM leaf: 'assigned',
    'no_vendor', 'several_vendors' or 'excluded'."""
    bought = (routed.filter((F.col("route") == "buy") & F.col("error").isNull())
              .select("c_orderline_id", F.lit(None).cast("array<bigint>").alias("path"),
                      F.lit(None).cast("int").alias("bom_line"), "m_product_id",
                      F.col("qtyordered").cast(QTY).alias("qty")))
    leaves = (exploded.filter(F.col("error").isNull())
              .select("c_orderline_id", "path", "bom_line", F.col("component_id").alias("m_product_id"), "qty"))
    demand = bought.unionByName(leaves)
    vendors = (vendor_products.filter(F.col("isactive") == "Y")
               .groupBy("m_product_id")
               .agg(F.count_distinct("c_bpartner_id").alias("n_vendors"),
                    F.min("c_bpartner_id").alias("only_vendor")))
    j = demand.join(vendors, "m_product_id", "left")
    n = F.coalesce(F.col("n_vendors"), F.lit(0))
    verdict = (F.when(n == 0, F.lit("no_vendor")).when(n >= 2, F.lit("several_vendors"))
               .when(F.col("only_vendor").isin(*excluded), F.lit("excluded"))
               .otherwise(F.lit("assigned")))
    return j.select("c_orderline_id", "path", "bom_line", "m_product_id", "qty",
                    F.when(n == 1, F.col("only_vendor")).cast("bigint").alias("vendor_id"),
                    verdict.alias("verdict"))


def failed_orders(routed: DataFrame, exploded: DataFrame) -> DataFrame:
    """Orders with a routing or explosion error; each is rejected whole."""
    bad_routes = routed.filter(F.col("error").isNotNull()).select("c_order_id")
    bad_paths = (exploded.filter(F.col("error").isNotNull()).select("c_orderline_id")
                 .join(routed.select("c_orderline_id", "c_order_id"), "c_orderline_id").select("c_order_id"))
    return bad_routes.unionByName(bad_paths).distinct()


def build_purchase_orders(assigned: DataFrame, routed: DataFrame, failed: DataFrame,
                          orders: DataFrame, partners: DataFrame, contacts: DataFrame) -> DataFrame:
    """One purchase order header per (sales order, vendor) with the vendor's
    payment term and first switchboard contact; drop-ship vendors deliver to
    the customer."""
    pairs = (assigned.filter(F.col("verdict") == "assigned")
             .join(routed.select("c_orderline_id", "c_order_id"), "c_orderline_id")
             .select("c_order_id", "vendor_id").distinct()
             .join(failed, "c_order_id", "left_anti"))
    terms = partners.select(F.col("c_bpartner_id").alias("vendor_id"), "c_paymentterm_id") \
        .groupBy("vendor_id").agg(F.max("c_paymentterm_id").alias("c_paymentterm_id"))
    switchboard = (contacts.filter((F.col("isactive") == "Y") & (F.col("name") == "Zentrale"))
                   .groupBy(F.col("c_bpartner_id").alias("vendor_id"))
                   .agg(F.min("ad_user_id").alias("ad_user_id")))
    so = orders.select("c_order_id", "dropship_bpartner_id", "dateordered", "datepromised")
    return (pairs.join(terms, "vendor_id", "left").join(switchboard, "vendor_id", "left")
            .join(so, "c_order_id", "left")
            .select("c_order_id", "vendor_id", "c_paymentterm_id", "ad_user_id",
                    F.when(F.col("vendor_id") == F.col("dropship_bpartner_id"), F.lit("Y"))
                    .otherwise(F.lit("N")).alias("isdropship"),
                    "dateordered", "datepromised"))


def build_purchase_lines(assigned: DataFrame, routed: DataFrame, headers: DataFrame,
                         vendor_products: DataFrame) -> DataFrame:
    """One priced purchase line per demand row, linked to its sales line; a
    component's line number is the sales line plus its BOM line div 10."""
    prices = (vendor_products.filter(F.col("isactive") == "Y")
              .groupBy("m_product_id", F.col("c_bpartner_id").alias("vendor_id"))
              .agg(F.max("pricelist").alias("price")))
    j = (assigned.filter(F.col("verdict") == "assigned")
         .join(routed.select("c_orderline_id", "c_order_id", F.col("line").alias("sales_line")), "c_orderline_id")
         .join(headers.select("c_order_id", "vendor_id"), ["c_order_id", "vendor_id"], "left_semi")
         .join(prices, ["m_product_id", "vendor_id"], "left"))
    line = F.when(F.col("path").isNull(), F.col("sales_line")) \
        .otherwise(F.col("sales_line") + F.floor(F.col("bom_line") / 10).cast("int"))
    return j.select("c_orderline_id", "path", "vendor_id", "m_product_id", line.cast("int").alias("line"),
                    "qty", F.col("price").cast(QTY).alias("price"),
                    F.col("c_orderline_id").alias("ref_orderline_id"))


def plan_production(routed: DataFrame, orders: DataFrame) -> DataFrame:
    """One production batch per assembled line, for the ordered quantity on
    the promised date, with progress counters at zero."""
    return (routed.filter((F.col("route") == "assemble") & F.col("error").isNull())
            .join(orders.select("c_order_id", "datepromised"), "c_order_id", "left")
            .select("c_orderline_id", "m_product_id", F.col("qtyordered").cast(QTY).alias("qty"),
                    "datepromised", F.lit(0).cast(QTY).alias("qty_delivered"),
                    F.lit(0).cast(QTY).alias("qty_produced")))
