"""Procurement jobs: purchase orders and production batches from sales orders."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from kontor.operators import procurement as P
from kontor.operators.issues import make_issues, union_issues
from kontor.plans.intake import _write_or_count
from kontor.sources.tables import read_table
from kontor.session import keep_for_run, start_run

STANDARD_ORDER_DOCTYPE = 1000030
SHEET_SOURCE = 1000001
AS_OF = dt.date(2017, 6, 30)
# Vendors whose demand is not ordered by this job.
EXCLUDED_VENDORS = (1000007,)


# What eligible_sales_orders returns: standard sales orders from the sheet
# source that are in progress.
ELIGIBLE_SALES_ORDERS_SQL = """
SELECT c_order_id, docstatus FROM sales_orders
WHERE c_doctype_id = 1000030 AND c_ordersource_id = 1000001 AND docstatus = 'IP'
"""


@dataclass
class ProcurementRun:
    spark: SparkSession
    root: str
    source: int = SHEET_SOURCE
    any_status: bool = False
    as_of: dt.date = AS_OF
    excluded: tuple = EXCLUDED_VENDORS

    def __post_init__(self) -> None:
        start_run(self.spark, "procurement")

    def _keep(self, df: DataFrame) -> DataFrame:
        return keep_for_run("procurement", df)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def eligible(self) -> DataFrame:
        return P.eligible_orders(self.table("sales_orders"), STANDARD_ORDER_DOCTYPE, self.source,
                                 self.any_status)

    @cached_property
    def routed(self) -> DataFrame:
        return self._keep(P.route_lines(self.table("order_lines"), self.eligible, self.table("products"),
                             self.table("bom_lines")))

    @cached_property
    def exploded(self) -> DataFrame:
        return self._keep(P.explode_bom(self.routed, self.table("bom_lines"), self.table("products"),
                             self.as_of))

    @cached_property
    def assigned(self) -> DataFrame:
        return P.assign_vendors(self.routed, self.exploded, self.table("vendor_products"), self.excluded)

    @cached_property
    def failed(self) -> DataFrame:
        return P.failed_orders(self.routed, self.exploded)

    @cached_property
    def headers(self) -> DataFrame:
        return P.build_purchase_orders(self.assigned, self.routed, self.failed, self.table("sales_orders"),
                                       self.table("partners"), self.table("contacts"))

    @cached_property
    def lines(self) -> DataFrame:
        return P.build_purchase_lines(self.assigned, self.routed, self.headers,
                                      self.table("vendor_products"))

    def issues(self) -> DataFrame:
        excluded = (self.assigned.filter(F.col("verdict") == "excluded")
                    .join(self.routed.select("c_orderline_id", "c_order_id"), "c_orderline_id")
                    .select("c_order_id", "m_product_id").distinct())
        return union_issues(
            make_issues(self.routed.filter(F.col("error").isNotNull()), "route_order_lines",
                        F.col("c_order_id"), F.col("c_orderline_id"), F.col("error")),
            make_issues(self.exploded.filter(F.col("error").isNotNull()), "explode_bom",
                        F.col("c_orderline_id"), F.col("component_id"), F.col("error")),
            make_issues(self.assigned.filter(F.col("verdict").isin("no_vendor", "several_vendors")),
                        "assign_vendors", F.col("c_orderline_id"), F.col("m_product_id"), F.col("verdict")),
            make_issues(excluded, "assign_vendors", F.col("c_order_id"), F.col("m_product_id"),
                        "excluded_vendor", severity="warning"))


def eligible_sales_orders(spark: SparkSession, root: str) -> DataFrame:
    """Standard sales orders from the spreadsheet source that are in progress."""
    return ProcurementRun(spark, root).eligible.select("c_order_id", "docstatus")


def route_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each line of an eligible order routed to buy, assemble or in-house."""
    return ProcurementRun(spark, root).routed.select("c_orderline_id", "c_order_id", "m_product_id",
                                                     "route", "error")


def explode_bom(spark: SparkSession, root: str) -> DataFrame:
    """Assembled lines expanded into leaf components with path quantities."""
    return ProcurementRun(spark, root).exploded


def assign_vendors(spark: SparkSession, root: str) -> DataFrame:
    """One vendor per bought product or BOM leaf."""
    return ProcurementRun(spark, root).assigned.drop("bom_line")


def build_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Purchase order headers per sales order and vendor."""
    return ProcurementRun(spark, root).headers


def build_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Priced purchase lines per demand row."""
    return ProcurementRun(spark, root).lines


def plan_production(spark: SparkSession, root: str) -> DataFrame:
    """Production batches for assembled lines."""
    run = ProcurementRun(spark, root)
    return P.plan_production(run.routed, run.table("sales_orders"))


def create_purchase_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole job: purchase orders per vendor and production batches from the
    eligible sales orders; an order that fails is rejected alone. Returns
    rows per output table (written under `out` when given)."""
    run = ProcurementRun(spark, root)
    outputs = {"purchase_orders": run.headers, "purchase_lines": run.lines,
               "productions": P.plan_production(run.routed.join(run.failed, "c_order_id", "left_anti"),
                                                run.table("sales_orders")),
               "issues": run.issues()}
    return _write_or_count(outputs, out)
