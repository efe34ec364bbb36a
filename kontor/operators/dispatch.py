"""Dispatch matching: was what was shipped what was ordered?"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kontor.operators.orders import parse_document_date


def link_notices(items: DataFrame, sales_orders: DataFrame, client: int, vendor: int) -> DataFrame:
    """A notice must name exactly one order, which must exist for the vendor;
    that order is the one the shipment completes."""
    per_notice = items.groupBy("path").agg(
        F.count_distinct("order_id").cast("int").alias("n_orders"),
        F.min("order_id").alias("any_order"))
    orders = (sales_orders.filter((F.col("ad_client_id") == client)
                                  & (F.col("dropship_bpartner_id") == vendor))
              .groupBy(F.col("poreference").alias("any_order"))
              .agg(F.max("c_order_id").alias("c_order_id")))
    j = per_notice.join(orders, "any_order", "left")
    verdict = (F.when(F.col("n_orders") != 1, F.lit("several_orders"))
               .when(F.col("c_order_id").isNull(), F.lit("no_order"))
               .otherwise(F.lit("ok")))
    return j.select("path", "n_orders",
                    F.when(F.col("n_orders") == 1, F.col("any_order")).alias("order_id"),
                    F.when(verdict == "ok", F.col("c_order_id")).cast("bigint").alias("c_order_id"),
                    verdict.alias("verdict"))


def match_lines(items: DataFrame, links: DataFrame, order_lines: DataFrame,
                products: DataFrame) -> DataFrame:
    """Judge each shipped item of a linked notice against its order line:
    'unknown_line', 'substitute' (the ordered SKU does not end with the
    shipped id), 'qty_difference' or 'exact'. Split items (2.1, 2.2) are
    judged singly against line 2."""
    ok = links.filter(F.col("verdict") == "ok").select("path", "c_order_id")
    line = F.col("order_line_ref").try_cast("decimal(18,6)").try_cast("int")
    it = items.join(ok, "path").withColumn("line", line)
    ol = (order_lines.groupBy("c_order_id", "line")
          .agg(F.max_by(F.struct("c_orderline_id", "m_product_id", "qtyentered"), "c_orderline_id").alias("ol"))
          .select("c_order_id", "line", F.col("ol.c_orderline_id").alias("c_orderline_id"),
                  F.col("ol.m_product_id").alias("m_product_id"), F.col("ol.qtyentered").alias("qtyentered")))
    skus = products.select("m_product_id", "sku")
    j = it.join(ol, ["c_order_id", "line"], "left").join(skus, "m_product_id", "left")
    ends = F.coalesce(F.endswith(F.col("sku"), F.col("supplier_pid")), F.lit(False))
    verdict = (F.when(F.col("c_orderline_id").isNull(), F.lit("unknown_line"))
               .when(~ends, F.lit("substitute"))
               .when(~F.col("quantity").eqNullSafe(F.col("qtyentered")), F.lit("qty_difference"))
               .otherwise(F.lit("exact")))
    return j.select("path", "item_pos", "line", "c_orderline_id", verdict.alias("verdict"),
                    "c_order_id", "notice_date_raw", "supplier_pid", "quantity", "unit")


def completed_orders(links: DataFrame) -> DataFrame:
    """The orders that notices name, which a dispatch completes: one row per order."""
    return (links.filter(F.col("verdict") == "ok").groupBy("c_order_id")
            .agg(F.count(F.lit(1)).alias("notices")).withColumn("docstatus", F.lit("CO")))


def build_shipments(matches: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One shipment per linked notice without unknown lines, on the notice
    date; completed only when every notice item is exact. Returns (headers,
    lines); substitute lines carry the notice's unit and a note."""
    per = (matches.groupBy("path")
           .agg(F.bool_or(F.col("verdict") == "unknown_line").alias("unknown"),
                F.bool_and(F.col("verdict") == "exact").alias("all_exact"),
                F.count(F.lit(1)).cast("int").alias("n_lines"),
                F.max("notice_date_raw").alias("notice_date_raw")))
    ok = links.filter(F.col("verdict") == "ok").select("path", "c_order_id")
    headers = (ok.join(per, "path").filter(~F.col("unknown"))
               .select("path", "c_order_id",
                       F.to_date(parse_document_date(F.col("notice_date_raw"))).alias("movementdate"),
                       "n_lines",
                       F.when(F.col("all_exact"), F.lit("CO")).otherwise(F.lit("DR")).alias("docstatus")))
    lines = (matches.join(headers.select("path"), "path", "left_semi")
             .select("path", "item_pos", "c_orderline_id", "line", "quantity", "unit", "verdict",
                     F.when(F.col("verdict") == "substitute",
                            F.concat(F.lit("Ersatzartikel "), F.coalesce(F.col("supplier_pid"), F.lit(""))))
                     .alias("description")))
    return headers, lines
