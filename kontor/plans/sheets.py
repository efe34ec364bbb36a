"""Spreadsheet order intake jobs: order lists to sales orders and lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from kontor.operators import sheet_orders as X
from kontor.operators.issues import make_issues, union_issues
from kontor.plans.intake import _write_or_count
from kontor.sources.tables import read_table
from kontor.session import keep_for_run, start_run

MAIN_CLIENT = 1000000
MAIN_ORG = 1000000
CENTRAL_PARTNER = 1000000
FALLBACK_CONTACT = 1000000
SHEET_SOURCE = 1000001
MATERIAL_SUFFIX = ""


@dataclass
class SheetRun:
    spark: SparkSession
    root: str
    prefix: str = "bestellungen/"

    def __post_init__(self) -> None:
        start_run(self.spark, "sheets")

    def _keep(self, df: DataFrame) -> DataFrame:
        return keep_for_run("sheets", df)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def rows(self) -> DataFrame:
        return self._keep(X.sheet_rows(self.table("workbook_rows"), self.prefix))

    @cached_property
    def orders(self) -> DataFrame:
        return X.split_orders(self.rows)

    @cached_property
    def partners(self) -> DataFrame:
        return X.match_partner_names(self.orders, self.table("partners"), CENTRAL_PARTNER, MAIN_CLIENT,
                                     MAIN_ORG)

    @cached_property
    def contacts(self) -> DataFrame:
        return X.match_contacts(self.orders, self.partners, self.table("contacts"), MAIN_CLIENT, MAIN_ORG,
                                FALLBACK_CONTACT)

    @cached_property
    def created(self) -> DataFrame:
        return X.create_orders(self.orders, self.partners, self.contacts, self.table("sales_orders"),
                               MAIN_CLIENT, CENTRAL_PARTNER)

    @cached_property
    def lines(self) -> DataFrame:
        return X.build_lines(self.rows, self.created, self.table("products"), self.table("vendor_products"),
                             MAIN_CLIENT, MATERIAL_SUFFIX)

    def issues(self) -> DataFrame:
        return union_issues(
            X.rejected_sheets(self.table("workbook_rows"), self.prefix),
            make_issues(self.partners.filter(F.col("how") != "unique"), "match_sheet_partners",
                        F.col("file"), F.col("first_row"), F.col("how"), severity="warning"),
            make_issues(self.lines.filter(F.col("verdict") != "accepted"), "build_sheet_lines",
                        F.col("file"), F.col("row_no"), F.col("verdict")))


def split_sheet_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders of every order spreadsheet: runs of equal order numbers."""
    return SheetRun(spark, root).orders.select(
        "file", "first_row", "order_no", "contract", "purchasing_group", "dateordered", "datepromised",
        "ship_to_name", "phone", "description", "n_rows")


def match_sheet_partners(spark: SparkSession, root: str) -> DataFrame:
    """Ship-to partner of each spreadsheet order by wildcard name match."""
    return SheetRun(spark, root).partners


def match_sheet_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contact person of each spreadsheet order."""
    return SheetRun(spark, root).contacts


def create_sheet_orders(spark: SparkSession, root: str) -> DataFrame:
    """Sales order to create, or the reason to skip, per spreadsheet order."""
    return SheetRun(spark, root).created.select("file", "first_row", "order_no", "action", "c_bpartner_id",
                                                "ad_user_id", "bill_bpartner_id")


def build_sheet_lines(spark: SparkSession, root: str) -> DataFrame:
    """Priced order lines of created spreadsheet orders."""
    return SheetRun(spark, root).lines


def import_sheet_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole job: order spreadsheets to sales orders with contacts and priced
    lines, reporting unknown partners, products and price gaps. Returns rows
    per output table (written under `out` when given)."""
    run = SheetRun(spark, root)
    terms = (run.table("partners").select(F.col("c_bpartner_id").alias("bill_bpartner_id"),
                                          "c_paymentterm_id")
             .groupBy("bill_bpartner_id").agg(F.max("c_paymentterm_id").alias("c_paymentterm_id")))
    orders = (run.created.filter(F.col("action") == "create")
              .withColumn("c_ordersource_id", F.lit(SHEET_SOURCE))
              .join(terms, "bill_bpartner_id", "left"))
    outputs = {"orders": orders, "order_lines": run.lines.filter(F.col("verdict") != "no_product"),
               "issues": run.issues()}
    return _write_or_count(outputs, out)
