"""Invoice export jobs: the period's invoices, their file names, their
archived or attached PDFs, and the files written for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from kontor.operators import export as E
from kontor.operators.issues import make_issues, union_issues
from kontor.session import new_folder
from kontor.sources.tables import read_table

PERIOD_START = dt.date(2017, 1, 1)
PERIOD_END = dt.date(2017, 3, 31)
EXTRA_STATUS = E.REVERSED


# What select_period_invoices returns: sales invoices of the first quarter of
# 2017 that are completed, closed or reversed.
SELECT_PERIOD_INVOICES_SQL = """
SELECT c_invoice_id, documentno, dateinvoiced, docstatus FROM invoices
WHERE dateinvoiced BETWEEN DATE '2017-01-01' AND DATE '2017-03-31'
  AND docstatus IN ('CO', 'CL', 'RE') AND issotrx = 'Y'
"""

# What name_invoice_exports returns: the file name of each invoice of both
# sides in that period, and how many invoices share it.
NAME_INVOICE_EXPORTS_SQL = """
WITH named AS (
    SELECT c_invoice_id, issotrx,
           CASE WHEN iscreditmemo = 'Y' THEN 'Gutschrift_'
                WHEN issotrx = 'Y' THEN 'Rechnung_' ELSE 'Eingangsrechnung_' END
           || replace(replace(coalesce(documentno, ''), '/', '_'), '\', '_')
           || CASE WHEN issotrx = 'N' THEN '_' || CAST(c_invoice_id AS VARCHAR) ELSE '' END
           || CASE WHEN docstatus = 'RE' THEN '_storniert' ELSE '' END
           || '.pdf' AS file_name
    FROM invoices
    WHERE dateinvoiced BETWEEN DATE '2017-01-01' AND DATE '2017-03-31'
      AND docstatus IN ('CO', 'CL', 'RE')
)
SELECT c_invoice_id, issotrx, file_name, COUNT(*) OVER (PARTITION BY file_name) AS same_name FROM named
"""


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoices").select(
        "c_invoice_id", "documentno", "dateinvoiced", "docstatus", "issotrx", "iscreditmemo")


def period_warnings(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """A warning row when the period bounds were given reversed (and swapped)."""
    _, _, swapped = E.ordered_period(start, end)
    rows = [(f"{start}..{end}",)] if swapped else []
    period = spark.createDataFrame(rows, "period string")
    return make_issues(period, "select_period_invoices", F.col("period"), F.col("period"),
                       "period_reversed", severity="warning", detail="bounds swapped")


def select_period_invoices(spark: SparkSession, root: str, start: dt.date = PERIOD_START,
                           end: dt.date = PERIOD_END, is_sales: bool = True,
                           extra_status: str = EXTRA_STATUS) -> DataFrame:
    """One side's invoices of the period with status CO, CL or the extra status."""
    return E.select_invoices(_invoices(spark, root), start, end, is_sales, extra_status).select(
        "c_invoice_id", "documentno", "dateinvoiced", "docstatus")


def name_invoice_exports(spark: SparkSession, root: str, start: dt.date = PERIOD_START,
                         end: dt.date = PERIOD_END, extra_status: str = EXTRA_STATUS) -> DataFrame:
    """Export manifest of both sides: file name per invoice, with collisions counted."""
    selected = E.select_invoices(_invoices(spark, root), start, end, None, extra_status)
    return E.name_exports(selected).select("c_invoice_id", "issotrx", "file_name",
                                           F.col("same_name").cast("bigint"))


def export_manifest(spark: SparkSession, root: str,
                    start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
                    extra_status: str = EXTRA_STATUS) -> DataFrame:
    """Manifest of the export: both sides of the period, plus purchase
    invoices dated earlier whose attachment was updated in the period."""
    inv = _invoices(spark, root)
    selected = E.select_invoices(inv, start, end, None, extra_status)
    with_late = E.add_late_attachments(selected, inv, read_table(spark, root, "attachments"), start, end, extra_status)
    return E.name_exports(with_late)


def late_attachment_invoices(spark: SparkSession, root: str,
                             start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
                             extra_status: str = EXTRA_STATUS) -> DataFrame:
    """Purchase invoices of the period plus those dated before it whose
    attachment was updated within it (`late`)."""
    inv = _invoices(spark, root)
    selected = E.select_invoices(inv, start, end, False, extra_status)
    return E.add_late_attachments(selected, inv, read_table(spark, root, "attachments"), start, end, extra_status).select(
        "c_invoice_id", "documentno", "dateinvoiced", "docstatus", "late")


def archived_sales_invoices(spark: SparkSession, root: str,
                            start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Each sales invoice of the period with its archived document, or why none."""
    manifest = E.name_exports(E.select_invoices(_invoices(spark, root), start, end, True, EXTRA_STATUS))
    return E.pick_archives(manifest, read_table(spark, root, "archives")).select(
        "c_invoice_id", "file_name", "n_archives", "status", "ad_archive_id",
        F.length("data").alias("bytes"), "updated")


def purchase_invoice_pdfs(spark: SparkSession, root: str,
                          start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Each purchase invoice of the export with the PDFs of its latest
    attachment, one row per PDF, or why there is none."""
    manifest = export_manifest(spark, root, start, end)
    return E.pick_attachment_pdfs(manifest, read_table(spark, root, "attachments")).select(
        "c_invoice_id", "file_name", "n_attachments", "n_entries", "n_pdfs", "n_not_pdf", "status",
        "ad_attachment_id", F.length("data").alias("bytes"), "updated")


def export_invoice_documents(spark: SparkSession, root: str, out: str | None = None, start: dt.date = PERIOD_START,
                             end: dt.date = PERIOD_END) -> DataFrame:
    """Whole job: write the PDFs of exported invoices into `out` (a new
    folder beside the session's checkpoints when not given; sales from
    their archive, purchases from their attachment), stamped with the
    record's update time, and report every invoice against the files. The
    report (one row per invoice) is materialised once, so the files are
    written once."""
    manifest = E.distinct_names(export_manifest(spark, root, start, end)).persist()
    picked = (E.pick_archives(manifest, read_table(spark, root, "archives")).select("c_invoice_id", "file_name", "status", "data", "updated")
              .unionByName(E.pick_attachment_pdfs(manifest, read_table(spark, root, "attachments"))
                           .select("c_invoice_id", "file_name", "status", "data", "updated")))
    written = E.write_documents(picked, out or new_folder(spark, "invoice-export").removeprefix("file:"))
    report = E.export_report(manifest, picked.drop("data"), written).persist()
    report.count()
    manifest.unpersist()
    return report


def export_issues(spark: SparkSession, report: DataFrame, start: dt.date = PERIOD_START,
                  end: dt.date = PERIOD_END) -> DataFrame:
    """Warnings of an export run: reversed period, missing or ambiguous
    documents."""
    return union_issues(
        period_warnings(spark, start, end),
        make_issues(report.filter(F.col("outcome") != "written"), "export_invoice_documents",
                    F.col("file_name"), F.col("c_invoice_id"), F.col("outcome"), severity="warning"),
        make_issues(report.filter(F.col("pick_status").startswith("several")), "export_invoice_documents",
                    F.col("file_name"), F.col("c_invoice_id"), F.col("pick_status"), severity="warning"))
