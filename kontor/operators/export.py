"""Invoice document export: which invoice PDFs belong to a period, under
which file names, from which archive or attachment, written where.

Selection, naming and the archive/attachment picks are joins and grouped
aggregates keyed on the invoice id. Writing is the one imperative step: each
executor writes the files of its own partition straight to the shared target
folder (`mapInPandas`), so no document passes through the driver. A write is
a whole-file replace under the final name, so a task that is retried after a
lost executor rewrites the same files with the same bytes.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

# Statuses always exported: completed and closed.
EXPORT_STATUSES = ("CO", "CL")
# Status of a reversed invoice; its file name is marked as cancelled.
REVERSED = "RE"
CANCELLED_SUFFIX = "_storniert"
# File name prefixes: credit memo, sales invoice, purchase invoice.
CREDIT_MEMO_PREFIX = "Gutschrift_"
SALES_PREFIX = "Rechnung_"
PURCHASE_PREFIX = "Eingangsrechnung_"
# Application dictionary id of the invoice table, the key archives and
# attachments use for the table they belong to.
INVOICE_TABLE_ID = 318
# Pick statuses of invoices that have a document.
FOUND = ("ok", "several_archives", "several_attachments", "several_pdfs")


def ordered_period(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date, bool]:
    """The period with its bounds in order, and whether they were swapped."""
    return (end, start, True) if start > end else (start, end, False)


def _statuses(extra_status: str | None) -> list[str]:
    return list(EXPORT_STATUSES) + ([extra_status] if extra_status else [])


def select_invoices(invoices: DataFrame, start: dt.date, end: dt.date, is_sales: bool | None,
                    extra_status: str | None = REVERSED) -> DataFrame:
    """Invoices dated in the inclusive period with status CO, CL or the extra
    status; one side (`is_sales` True/False) or both (None). Reversed bounds
    are swapped. The date and status tests reach the Parquet scan."""
    lo, hi, _ = ordered_period(start, end)
    cond = (F.col("dateinvoiced").between(F.lit(lo), F.lit(hi))
            & F.col("docstatus").isin(*_statuses(extra_status)))
    if is_sales is not None:
        cond = cond & (F.col("issotrx") == ("Y" if is_sales else "N"))
    return invoices.filter(cond)


def add_late_attachments(selected: DataFrame, invoices: DataFrame, attachments: DataFrame,
                         start: dt.date, end: dt.date, extra_status: str | None = REVERSED,
                         table_id: int = INVOICE_TABLE_ID) -> DataFrame:
    """Purchase invoices of the export statuses dated before the period whose
    active attachment was updated within it, added to `selected` with
    `late` = true. Both sets are disjoint by date, so a union suffices."""
    lo, hi, _ = ordered_period(start, end)
    touched = (attachments.filter((F.col("ad_table_id") == table_id) & (F.col("isactive") == "Y")
                                  & F.to_date("updated").between(F.lit(lo), F.lit(hi)))
               .select(F.col("record_id").alias("c_invoice_id")))
    late = (invoices.filter((F.col("issotrx") == "N") & (F.col("dateinvoiced") < F.lit(lo))
                            & F.col("docstatus").isin(*_statuses(extra_status)))
            .join(touched, "c_invoice_id", "left_semi"))
    return (selected.withColumn("late", F.lit(False))
            .unionByName(late.withColumn("late", F.lit(True))))


def name_exports(selected: DataFrame) -> DataFrame:
    """Export manifest: a file name per invoice and how many manifest rows
    share it. Sales: prefix + number; purchases add '_' + invoice id;
    reversed invoices add '_storniert'. Slashes in numbers become '_'."""
    prefix = (F.when(F.col("iscreditmemo") == "Y", F.lit(CREDIT_MEMO_PREFIX))
              .when(F.col("issotrx") == "Y", F.lit(SALES_PREFIX))
              .otherwise(F.lit(PURCHASE_PREFIX)))
    number = F.translate(F.coalesce(F.col("documentno"), F.lit("")), "/\\", "__")
    with_id = F.when(F.col("issotrx") == "N", F.concat(F.lit("_"), F.col("c_invoice_id").cast("string")))
    status = F.when(F.col("docstatus") == REVERSED, F.lit(CANCELLED_SUFFIX))
    name = F.concat(prefix, number, F.coalesce(with_id, F.lit("")), F.coalesce(status, F.lit("")),
                    F.lit(".pdf"))
    manifest = selected.withColumn("file_name", name)
    same = manifest.groupBy("file_name").agg(F.count(F.lit(1)).alias("same_name"))
    return manifest.join(same, "file_name")


def pick_archives(manifest: DataFrame, archives: DataFrame,
                  table_id: int = INVOICE_TABLE_ID) -> DataFrame:
    """Archived document of each sales invoice of the manifest. With several
    active archives the latest (by update time, then id) wins; `n_archives`
    tells none (0) or several (> 1)."""
    arch = (archives.filter((F.col("ad_table_id") == table_id) & (F.col("isactive") == "Y"))
            .groupBy(F.col("record_id").alias("c_invoice_id"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_archives"),
                 F.max_by(F.struct("binarydata", "updated", "ad_archive_id"),
                          F.struct("updated", "ad_archive_id")).alias("pick")))
    sales = manifest.filter(F.col("issotrx") == "Y")
    j = sales.join(arch, "c_invoice_id", "left")
    n = F.coalesce(F.col("n_archives"), F.lit(0))
    status = F.when(n == 0, F.lit("no_archive")).when(n > 1, F.lit("several_archives")) \
        .otherwise(F.lit("ok"))
    return j.select("c_invoice_id", "file_name", n.alias("n_archives"), status.alias("status"),
                    F.col("pick.ad_archive_id").alias("ad_archive_id"),
                    F.col("pick.binarydata").alias("data"), F.col("pick.updated").alias("updated"))


def _name_with(name: str, addition: Column) -> Column:
    """A file name with an addition before its extension; null adds nothing."""
    return F.regexp_replace(F.col(name), F.lit(r"\.pdf$"), F.concat(F.coalesce(addition, F.lit("")), F.lit(".pdf")))


def _is_pdf(entry) -> Column:
    """An attachment entry is a PDF when its name has the .pdf extension."""
    return F.lower(entry.getField("name")).endswith(".pdf")


def pick_attachment_pdfs(manifest: DataFrame, attachments: DataFrame,
                         table_id: int = INVOICE_TABLE_ID) -> DataFrame:
    """The PDF entries of the latest active attachment of each purchase
    invoice, one row per PDF. The last PDF has the invoice's file name, earlier
    ones add their position: ' (1)', ' (2)'. An invoice without a PDF has one
    row without data. Counts and `status` report missing attachments, several
    attachments, no entries, non-PDF entries and several PDF entries."""
    att = (attachments.filter((F.col("ad_table_id") == table_id) & (F.col("isactive") == "Y"))
           .groupBy(F.col("record_id").alias("c_invoice_id"))
           .agg(F.count(F.lit(1)).cast("int").alias("n_attachments"),
                F.max_by(F.struct("entries", "updated", "ad_attachment_id"),
                         F.struct("updated", "ad_attachment_id")).alias("pick")))
    purchases = manifest.filter(F.col("issotrx") == "N")
    entries = F.coalesce(F.col("pick.entries"), F.array())
    pdfs = F.filter(entries, _is_pdf)
    j = (purchases.join(att, "c_invoice_id", "left")
         .withColumn("n_entries", F.size(entries))
         .withColumn("n_pdfs", F.size(pdfs))
         .select("*", F.posexplode_outer(pdfs).alias("pos", "pdf")))
    place = F.when(F.col("pos") < F.col("n_pdfs") - 1, F.format_string(" (%d)", F.col("pos") + 1))
    n = F.coalesce(F.col("n_attachments"), F.lit(0))
    status = (F.when(n == 0, F.lit("no_attachment"))
              .when(F.col("n_entries") == 0, F.lit("no_entries"))
              .when(F.col("n_pdfs") == 0, F.lit("not_pdf"))
              .when(F.col("n_pdfs") > 1, F.lit("several_pdfs"))
              .when(n > 1, F.lit("several_attachments"))
              .otherwise(F.lit("ok")))
    return j.select("c_invoice_id", _name_with("file_name", place).alias("file_name"), n.alias("n_attachments"),
                    F.col("n_entries").cast("int"), F.col("n_pdfs").cast("int"),
                    (F.col("n_entries") - F.col("n_pdfs")).cast("int").alias("n_not_pdf"),
                    status.alias("status"), F.col("pick.ad_attachment_id").alias("ad_attachment_id"),
                    F.col("pdf.data").alias("data"), F.col("pick.updated").alias("updated"))


def distinct_names(manifest: DataFrame) -> DataFrame:
    """A manifest in which invoices that share a file name add their id to it,
    so that each gets a file of its own."""
    own = F.when(F.col("same_name") > 1, F.format_string(" (id %d)", F.col("c_invoice_id")))
    return manifest.withColumn("file_name", _name_with("file_name", own))


def _write_partition(directory: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(directory, exist_ok=True)
        for batch in batches:
            written = []
            for name, data, updated in zip(batch["file_name"], batch["data"], batch["updated"]):
                target = os.path.join(directory, name)
                partial = f"{target}.{uuid.uuid4().hex}.part"
                with open(partial, "wb") as fh:
                    fh.write(bytes(data))
                os.replace(partial, target)
                if pd.notna(updated):
                    stamp = pd.Timestamp(updated)
                    stamp = stamp.tz_localize("UTC") if stamp.tzinfo is None else stamp
                    os.utime(target, (stamp.timestamp(), stamp.timestamp()))
                written.append(len(data))
            yield pd.DataFrame({"c_invoice_id": batch["c_invoice_id"], "file_name": batch["file_name"],
                                "bytes": pd.Series(written, dtype="int64")})
    return write


def write_documents(documents: DataFrame, directory: str) -> DataFrame:
    """Write one file per row that has data into `directory` (a folder every
    executor sees), stamped with the record's update time. Returns the
    written files (invoice, file name, bytes); the work runs when the result
    is evaluated."""
    return (documents.filter(F.col("data").isNotNull()).select("c_invoice_id", "file_name", "data", "updated")
            .mapInPandas(_write_partition(directory), "c_invoice_id bigint, file_name string, bytes bigint"))


def export_report(manifest: DataFrame, picked: DataFrame, written: DataFrame) -> DataFrame:
    """Every manifest invoice against the files written for it: how many, their
    bytes, and 'written' or the reason no document was found."""
    files = written.groupBy("c_invoice_id").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    status = picked.groupBy("c_invoice_id").agg(F.max("status").alias("pick_status"))
    return (manifest.select("c_invoice_id", "issotrx", "file_name", "same_name")
            .join(status, "c_invoice_id", "left").join(files, "c_invoice_id", "left")
            .select("c_invoice_id", "issotrx", "file_name", "same_name", "pick_status",
                    F.when(F.col("files") > 0, F.lit("written"))
                    .when(F.col("pick_status").isin(*FOUND), F.lit("no_data"))
                    .otherwise(F.col("pick_status")).alias("outcome"),
                    F.coalesce("files", F.lit(0)).alias("files"), "bytes"))
