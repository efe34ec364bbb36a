"""Open-item reconciliation jobs over a snapshot folder.

Each function takes a session and the folder holding the tables and returns
the result of one step of the reconciliation; `reconcile_open_items` is the
whole job and writes payments, allocations and the issue report.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from kontor.operators import ledger as L
from kontor.operators.issues import issue_report, union_issues
from kontor.sources.tables import read_table, write_snapshot
from kontor.session import keep_for_run, start_run

MAIN_CLIENT = 1000000


@dataclass
class LedgerRun:
    """The frames of one reconciliation run, defined once and shared, so a
    whole job plans every output from the same typed and grouped rows."""

    spark: SparkSession
    root: str
    client: int = MAIN_CLIENT
    chart: tuple = L.DEFAULT_CHART
    sides: tuple = ("debtor", "creditor")
    create_vendor_invoices: bool = False
    prefix: str = "opos/"
    persist: bool = True
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        start_run(self.spark, "ledger")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        return keep_for_run("ledger", df) if self.persist else df

    @cached_property
    def rows(self) -> DataFrame:
        return L.parse_ledger(self.table("workbook_rows"), self.prefix)

    @cached_property
    def blocks(self) -> DataFrame:
        return L.fill_accounts(self.rows)

    @cached_property
    def accounts(self) -> DataFrame:
        return L.classify_accounts(self.blocks, self.chart)

    @cached_property
    def postings(self) -> DataFrame:
        return L.classify_postings(self.accounts)

    @cached_property
    def grouped(self) -> DataFrame:
        return L.group_open_items(self.postings)

    @cached_property
    def flagged(self) -> DataFrame:
        return self._keep(L.with_group_flags(self.grouped))

    @cached_property
    def balances(self) -> DataFrame:
        return L.group_balances(self.flagged)

    @cached_property
    def folded(self) -> DataFrame:
        return L.fold_discounts(self.flagged)

    @cached_property
    def consolidated(self) -> DataFrame:
        return L.consolidate_invoices(self.flagged)

    @cached_property
    def receivables(self) -> DataFrame:
        return self._keep(L.match_receivables(L.receivable_items(self.consolidated),
                                              self.table("partners"), self.table("invoices"),
                                              self.client))

    @cached_property
    def payables_found(self) -> DataFrame:
        return self._keep(L.match_payables(L.payable_items(self.flagged), self.table("partners"),
                                           self.table("invoices"), self.client))

    @cached_property
    def payables(self) -> DataFrame:
        if self.create_vendor_invoices:
            return L.apply_created_invoices(self.payables_found)
        return self.payables_found

    @cached_property
    def bank_rows(self) -> DataFrame:
        return L.block_partner(L.folded_payments(self.folded), self.table("partners"), self.client)

    @cached_property
    def duplicates(self) -> DataFrame:
        return L.detect_duplicate_payments(self.bank_rows, self.table("payments"), self.client)

    @cached_property
    def items(self) -> DataFrame:
        cols = ["file", "block_no", "group_no", "row_no", "amount", "c_invoice_id"]
        return self.receivables.select(*cols).unionByName(self.payables.select(*cols))

    @cached_property
    def verdicts(self) -> DataFrame:
        return self._keep(L.group_verdicts(self.flagged, self.folded, self.receivables,
                                           self.payables, self.duplicates,
                                           self.table("partners"), self.client, self.sides))

    @cached_property
    def payments(self) -> DataFrame:
        return L.build_payments(self.folded, self.verdicts, self.items)

    def issues(self) -> DataFrame:
        parts = [
            L.ledger_file_issues(self.table("workbook_rows"), self.prefix),
            L.orphan_discount_issues(self.folded),
            L.match_issues(self.receivables, "match_receivables"),
            L.match_issues(self.payables, "match_payables"),
            L.duplicate_issues(self.duplicates),
            L.rejected_group_issues(self.verdicts),
        ]
        if self.create_vendor_invoices:
            parts.append(L.receivables_not_created_issues(self.receivables))
        return union_issues(*parts)


def _run(spark: SparkSession, root: str, **kw) -> LedgerRun:
    return LedgerRun(spark, root, **kw)


def ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed data rows of every accepted open-item ledger workbook."""
    return _run(spark, root).rows


def ledger_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with the account filled down and the block number."""
    return _run(spark, root).blocks.select("file", "row_no", "block_no", "account")


def classify_ledger_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Side of each row's block and class of its contra account."""
    return _run(spark, root).accounts.select("file", "row_no", "side", "contra_class")


def classify_postings(spark: SparkSession, root: str) -> DataFrame:
    """Kind and signed amount of each ledger row inside a block."""
    return _run(spark, root).postings.select("file", "row_no", "block_no", "side", "kind", "amount")


def open_item_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group number and running balance of each ledger row."""
    return _run(spark, root).grouped.select("file", "row_no", "block_no", "group_no",
                                            "running_balance")


def group_balances(spark: SparkSession, root: str) -> DataFrame:
    """One row per open-item group with totals, balance and verdict."""
    return _run(spark, root).balances.select(
        "file", "block_no", "group_no", "account", "side", "first_row", "last_row", "n_rows",
        "invoice_total", "payment_total", "balance", "balanced")


def outstanding_open_items(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger account: settled groups and the amount still outstanding."""
    return L.outstanding_by_account(_run(spark, root).balances)


def fold_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Bank rows of settled groups with their cash discounts attached."""
    return L.folded_payments(_run(spark, root).folded).select(
        "file", "block_no", "group_no", "row_no", "doc_no", "booked", "amount", "discount")


def consolidate_split_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice rows of settled groups, split debtor invoices added up."""
    return _run(spark, root).consolidated.select(
        "file", "block_no", "group_no", "row_no", "side", "doc_no", "booked", "amount", "n_rows")


def match_receivables(spark: SparkSession, root: str) -> DataFrame:
    """Debtor items matched to customers and their unpaid sales invoices."""
    return _run(spark, root).receivables.select(
        "file", "block_no", "group_no", "row_no", "doc_no", "amount", "c_bpartner_id",
        "c_invoice_id", "verdict", "group_ok")


def match_payables(spark: SparkSession, root: str) -> DataFrame:
    """Creditor items matched to purchase invoices in three tiers."""
    return _run(spark, root).payables_found.select(
        "file", "block_no", "group_no", "row_no", "doc_no", "amount", "c_bpartner_id",
        "c_invoice_id", "tier", "verdict", "group_ok")


def create_missing_vendor_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Vendor invoices created on request for unmatched creditor items."""
    run = _run(spark, root, create_vendor_invoices=True)
    return L.create_missing_invoices(run.payables_found, run.client).drop("ad_client_id")


def detect_duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Ledger bank rows checked against existing payments."""
    return _run(spark, root).duplicates.select("file", "row_no",
                                               F.col("partner_id").alias("c_bpartner_id"),
                                               "stored_amount", "verdict")


def build_ledger_payments(spark: SparkSession, root: str) -> DataFrame:
    """One direct-deposit payment per bank row of every accepted group."""
    return _run(spark, root).payments.drop("block_no", "group_no", "side")


def allocate_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Allocation lines of accepted groups without a payment."""
    run = _run(spark, root)
    return L.allocate_offsets(run.verdicts, run.items)


def allocate_single_payment(spark: SparkSession, root: str) -> DataFrame:
    """Allocation lines of accepted groups with exactly one payment."""
    run = _run(spark, root)
    return L.allocate_single_payment(run.verdicts, run.items, run.folded)


def allocate_multi_payment(spark: SparkSession, root: str) -> DataFrame:
    """Allocation lines of accepted groups with several payments."""
    run = _run(spark, root)
    return L.allocate_multi_payment(run.verdicts, run.items, run.folded)


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per side: blocks processed, groups accepted, rejected and open, payments."""
    run = _run(spark, root)
    return L.reconciliation_summary(run.balances, run.verdicts, run.payments)


def run_issue_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the run's warnings and rejections per step, source and code."""
    return issue_report(_run(spark, root).issues())


def reconcile_open_items(spark: SparkSession, root: str, out: str | None = None,
                         create_vendor_invoices: bool = False) -> DataFrame:
    """Whole job: ledger workbooks to payments, allocations and an issue report.

    With `out`, the results are written as new tables under that folder
    (payments, allocation lines of the three kinds, created invoices, issues)
    and the returned frame lists the rows written per table. Without it, the
    returned frame holds the same per-table row counts, computed lazily.
    """
    run = _run(spark, root, create_vendor_invoices=create_vendor_invoices)
    outputs = {
        "payments": run.payments.drop("block_no", "group_no"),
        "allocation_offsets": L.allocate_offsets(run.verdicts, run.items),
        "allocation_single": L.allocate_single_payment(run.verdicts, run.items, run.folded),
        "allocation_multi": L.allocate_multi_payment(run.verdicts, run.items, run.folded),
        "issues": run.issues(),
    }
    if create_vendor_invoices:
        outputs["created_invoices"] = L.create_missing_invoices(run.payables_found, run.client)
    if out is not None:
        return write_snapshot(outputs, out)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in outputs.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
