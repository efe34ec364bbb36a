"""Open-item reconciliation: from ledger workbook rows to payments and allocations.

An open-item ledger lists, per account, invoices, bank payments, cash discounts
and write-offs. A *block* is the run of rows under one stated account; a
*group* is a run of postings in a block that settle each other. The jobs type
the rows, split blocks into groups, check the balance, match the invoices to
the ERP's invoices and emit payments and allocation lines for accepted groups.

Partitioning: every window here is partitioned by file (or by file and a finer
key), so one hash partitioning by `file` carries the whole chain from the raw
rows to the group verdicts without another exchange. A ledger workbook is
bounded by its sheet size, so one file always fits one task; the hot accounts
of the ledgers are spread over many blocks and files. Lookups into partners,
invoices and payments are shuffle joins that adaptive execution turns into
broadcasts when a side is measured small and splits when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from kontor.functions.cells import (
    MONEY, cell, cell_date, cell_is_empty, cell_money, key_text,
)
from kontor.functions.scan import running
from kontor.operators.issues import make_issues

# The 22 column captions of row 2 of an open-item ledger export, in order.
LEDGER_CAPTIONS = (
    "BL", "Konto", "Beschriftung", "Rechnungs-Nr.", "Datum", "Fälligkeit",
    "Betrag Soll", "Betrag Haben", "Saldo", "S/H Saldo", "Gegenkonto", "R",
    "Ausgl.", "fällig", "Belegfeld 2", "Kz", "Buchungstext", "KOST1", "KOST2",
    "USt%", "Stapel-Nr.", "BSNr.",
)

# Account ranges (inclusive) that decide the side of a ledger block.
DEFAULT_SIDES = (
    ("debtor", 10000, 69999),
    ("creditor", 70000, 99999),
)

# Default chart of accounts (SKR03 ranges, inclusive) for contra accounts.
DEFAULT_CHART = (
    ("revenue", 8120, 8120), ("revenue", 8125, 8125),
    ("revenue", 8300, 8329), ("revenue", 8400, 8410),
    ("bonus", 3750, 3769),
    ("equipment", 400, 490),
    ("outside_services", 3100, 3165),
    ("expense", 2020, 2020), ("expense", 3200, 3429), ("expense", 4200, 4985),
    ("provisions", 970, 979),
    ("bank", 1100, 1130), ("bank", 1200, 1250), ("bank", 1590, 1590),
    ("discount", 3730, 3749), ("discount", 8730, 8749),
    ("write_off", 2309, 2309),
)

# Contra classes that make a row an invoice, per side of the block.
INVOICE_CLASSES = {
    "debtor": ("revenue", "bonus"),
    "creditor": ("bonus", "equipment", "outside_services", "expense", "provisions"),
}

PAYMENT_KINDS = ("bank", "discount", "write_off")
TOLERANCE = 0.005          # a group balances when |balance| <= this
MATCH_TOLERANCE = 0.025    # amounts up to this are ignored / accepted as equal

GROUP_KEY = ["file", "block_no", "group_no"]


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _money(c: Column) -> Column:
    return c.cast(MONEY)


# ---------------------------------------------------------------- L1 ----

def _ledger_frame(rows: DataFrame, prefix: str) -> DataFrame:
    """Ledger files only, one row per (file, row_no). The dedup shuffles on
    (file, row_no), so one very large file still spreads over many tasks."""
    return rows.filter(F.col("file").startswith(prefix)).dropDuplicates(["file", "row_no"])


def _with_layout_checks(ledger: DataFrame) -> DataFrame:
    """Per-file layout facts (fewest cells in a row, caption row, first row
    without a date) as a grouped aggregate joined back: partial aggregation
    keeps a large file from landing in one task, and the per-file table is
    small enough for adaptive execution to broadcast."""
    captions = F.transform(F.slice("cells", 1, len(LEDGER_CAPTIONS)),
                           lambda c: F.coalesce(c.getField("text"), F.lit("\u0000")))
    header_ok = F.coalesce(captions == F.array(*[F.lit(c) for c in LEDGER_CAPTIONS]),
                           F.lit(False))
    booked = cell_date(cell("cells", 5))
    rows = ledger.withColumn("booked", booked)
    per_file = rows.groupBy("file").agg(
        F.min(F.size("cells")).alias("min_cells"),
        F.coalesce(F.max(F.when(F.col("row_no") == 2, header_ok)), F.lit(False)).alias("header_ok"),
        F.min(F.when((F.col("row_no") >= 3) & F.col("booked").isNull(), F.col("row_no"))).alias("stop_row"))
    return rows.join(per_file, "file")


def parse_ledger(rows: DataFrame, prefix: str = "opos/") -> DataFrame:
    """Type the data rows of every accepted ledger workbook.

    A file is accepted when every row has at least 22 cells and row 2 holds
    the 22 captions exactly. Data runs from row 3 to before the first row
    without a date. Rejected files give no rows (see `ledger_file_issues`).
    """
    checked = _with_layout_checks(_ledger_frame(rows, prefix))
    accepted = (F.col("min_cells") >= len(LEDGER_CAPTIONS)) & F.col("header_ok")
    data = (F.col("row_no") >= 3) & (F.col("stop_row").isNull()
                                     | (F.col("row_no") < F.col("stop_row")))

    def c(n: int) -> Column:
        return cell("cells", n)

    return (checked.filter(accepted & data)
            .select(
                "file", F.col("row_no").cast("int").alias("row_no"),
                key_text(c(2)).alias("account"),
                c(3).getField("text").alias("account_name"),
                key_text(c(4)).alias("doc_no"),
                "booked",
                cell_money(c(7)).alias("debit"),
                cell_money(c(8)).alias("credit"),
                (~cell_is_empty(c(9))).alias("balance_set"),
                key_text(c(11)).alias("contra"),
                c(17).getField("text").alias("text"),
                key_text(c(20)).alias("vat"),
            ))


def ledger_file_issues(rows: DataFrame, prefix: str = "opos/") -> DataFrame:
    """One issue per rejected ledger file, with the reason."""
    checked = _with_layout_checks(_ledger_frame(rows, prefix))
    per_file = checked.groupBy("file").agg(F.min("min_cells").alias("min_cells"),
                                           F.bool_and("header_ok").alias("header_ok"))
    bad = per_file.filter((F.col("min_cells") < len(LEDGER_CAPTIONS)) | ~F.col("header_ok"))
    code = F.when(F.col("min_cells") < len(LEDGER_CAPTIONS), F.lit("too_few_columns")) \
        .otherwise(F.lit("wrong_captions"))
    return make_issues(bad, "parse_ledger", F.col("file"), F.col("file"), code,
                       detail=F.concat(F.lit("min cells "), F.col("min_cells").cast("string")))


# ---------------------------------------------------------------- L2 ----

def fill_accounts(ledger: DataFrame) -> DataFrame:
    """Number the account blocks of each file and fill the account down.

    A stated account (neither null nor '0') opens a block, even when it
    repeats the previous one; rows above the first stated account get block 0.
    """
    stated = F.col("account").isNotNull() & (F.col("account") != F.lit("0"))
    filled = running(ledger, ["file"], "row_no", sums={"block_no": stated.cast("int")},
                     lasts={"account": F.when(stated, F.col("account"))})
    return filled.withColumn("block_no", F.col("block_no").cast("int"))


# ---------------------------------------------------------------- L3 ----

def range_class(value: Column, ranges: Sequence[tuple[str, int, int]]) -> Column:
    """Label an integer by the first (label, lo, hi) range holding it.

    The chart is configuration of a few dozen ranges, so it compiles into one
    CASE expression inside whole-stage code generation instead of a join.
    """
    expr = None
    for label, lo, hi in ranges:
        cond = value.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def classify_accounts(blocks: DataFrame, chart=DEFAULT_CHART, sides=DEFAULT_SIDES) -> DataFrame:
    """Add the block's side (debtor / creditor) and the contra account class."""
    acct = F.col("account").try_cast("bigint")
    contra = F.col("contra").try_cast("bigint")
    contra_class = F.when(F.col("contra") == F.lit("div."), F.lit("div")) \
        .otherwise(range_class(contra, chart))
    return (blocks.withColumn("side", range_class(acct, sides))
            .withColumn("contra_class", contra_class))


# ---------------------------------------------------------------- L4 ----

def classify_postings(accounts: DataFrame) -> DataFrame:
    """Make each row of a block an invoice, bank payment, discount, write-off
    or unclassified row, with its signed amount.

    The same ordered pass over each block also keeps what grouping needs: the
    row's ledger effect (debit minus credit), the block's running balance and
    the previous row's document (`prev_doc`, null on a block's first row), so
    the blocks are scanned once for both steps.
    """
    w = Window.partitionBy("file", "block_no").orderBy("row_no")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cc, side = F.col("contra_class"), F.col("side")
    same_doc_as_prev = F.coalesce(F.col("has_prev") & F.col("prev_doc").eqNullSafe(F.col("doc_no")),
                                  F.lit(False))
    is_invoice = ((side == "debtor") & cc.isin(*INVOICE_CLASSES["debtor"])) | \
                 ((side == "creditor") & cc.isin(*INVOICE_CLASSES["creditor"]))
    kind = (F.when(side.isNull(), F.lit("unclassified"))
            .when(cc.isin(*PAYMENT_KINDS), cc)
            .when(F.coalesce(is_invoice, F.lit(False)), F.lit("invoice"))
            .when(cc == "div", F.when(same_doc_as_prev, F.lit("write_off")).otherwise(F.lit("invoice")))
            .otherwise(F.lit("unclassified")))
    debit, credit = F.col("debit"), F.col("credit")
    amount = (F.when(F.col("kind") == "invoice",
                     F.coalesce(debit, -credit, _zero()))
              .when(F.col("kind").isin(*PAYMENT_KINDS),
                    F.coalesce(credit, -debit, _zero()))
              .otherwise(F.coalesce(debit, _zero()) - F.coalesce(credit, _zero())))
    effect = F.coalesce(debit, _zero()) - F.coalesce(credit, _zero())
    blocks = (accounts.filter(F.col("block_no") >= 1)
              .withColumn("effect", _money(effect))
              .withColumn("running_balance", F.sum("effect").over(upto))
              .withColumn("has_prev", F.lag("row_no").over(w).isNotNull())
              .withColumn("prev_doc", F.lag("doc_no").over(w)))
    return (blocks.withColumn("kind", kind)
            .withColumn("amount", _money(amount))
            .withColumn("running_balance", _money(F.col("running_balance"))))


# ---------------------------------------------------------------- L5 ----

def group_open_items(postings: DataFrame) -> DataFrame:
    """Split each block into groups of postings that settle each other.

    A row starts a group when it is the block's first row, or when its
    document differs from the previous one, its balance cell is empty and the
    group so far sums to zero within 0.005. Amounts are whole cents, so that
    tolerance means exactly zero: every closed group sums to zero and the open
    group's balance equals the block's running sum. Both therefore come from
    plain running sums, with no sequential pass. `postings` is the output of
    `classify_postings`, which carries the effect, running balance and
    previous document this rule reads.
    """
    w = Window.partitionBy("file", "block_no").orderBy("row_no") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    doc_changed = ~F.coalesce(F.col("prev_doc").eqNullSafe(F.col("doc_no")), F.lit(False))
    settled_so_far = F.abs(F.col("running_balance") - F.col("effect")) <= F.lit(TOLERANCE)
    start = ~F.col("has_prev") | (doc_changed & ~F.col("balance_set") & settled_so_far)
    return (postings.withColumn("group_no", F.sum(start.cast("int")).over(w).cast("int"))
            .drop("has_prev", "prev_doc"))


def with_group_flags(grouped: DataFrame) -> DataFrame:
    """Attach group-level facts to every row: balance, balanced, write-offs,
    bank rows. Same partitioning as the groups, so no exchange."""
    wg = Window.partitionBy(*GROUP_KEY)
    return (grouped
            .withColumn("group_balance", _money(F.sum("effect").over(wg)))
            .withColumn("balanced", F.abs(F.col("group_balance")) <= F.lit(TOLERANCE))
            .withColumn("has_write_off", F.max((F.col("kind") == "write_off")).over(wg))
            .withColumn("n_bank", F.sum((F.col("kind") == "bank").cast("int")).over(wg)))


# ---------------------------------------------------------------- L6 ----

def group_balances(grouped: DataFrame) -> DataFrame:
    """One row per group with invoice and payment totals, balance and verdict."""
    kind, amount = F.col("kind"), F.col("amount")

    def total(cond: Column) -> Column:
        return _money(F.coalesce(F.sum(F.when(cond, amount)), _zero()))

    return (grouped.groupBy(*GROUP_KEY)
            .agg(F.max("account").alias("account"), F.max("side").alias("side"),
                 F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"),
                 F.count(F.lit(1)).alias("n_rows"),
                 total(kind == "invoice").alias("invoice_total"),
                 total(kind.isin(*PAYMENT_KINDS)).alias("payment_total"),
                 total(kind == "unclassified").alias("unclassified_total"))
            .withColumn("balance", _money(F.col("invoice_total") - F.col("payment_total")
                                          + F.col("unclassified_total")))
            .withColumn("balanced", F.abs(F.col("balance")) <= F.lit(TOLERANCE))
            .drop("unclassified_total"))


def outstanding_by_account(balances: DataFrame) -> DataFrame:
    """Per (side, account): files, blocks, groups, open groups, open balance
    and settled invoice amount."""
    open_ = ~F.col("balanced")
    return (balances.filter(F.col("side").isNotNull())
            .groupBy("side", "account")
            .agg(F.count_distinct("file").alias("n_files"),
                 F.count_distinct("file", "block_no").alias("n_blocks"),
                 F.count(F.lit(1)).alias("n_groups"),
                 F.count_if(open_).alias("n_open"),
                 _money(F.coalesce(F.sum(F.when(open_, F.col("balance"))), _zero())).alias("open_balance"),
                 _money(F.coalesce(F.sum(F.when(~open_, F.col("invoice_total"))), _zero()))
                 .alias("settled_invoices")))


# ---------------------------------------------------------------- L7 ----

def fold_discounts(flagged: DataFrame) -> DataFrame:
    """Move each cash discount onto the last bank row of its document in its
    balanced group. Groups with a discount whose document has no bank row are
    marked `orphan_discount`. Returns every row of balanced groups with
    `discount` set on bank rows and the group's `orphan` flag."""
    wd = Window.partitionBy("file", "block_no", "group_no", "doc_no")
    wg = Window.partitionBy(*GROUP_KEY)
    kind = F.col("kind")
    return (flagged.filter(F.col("balanced"))
            .withColumn("doc_banks", F.sum((kind == "bank").cast("int")).over(wd))
            .withColumn("doc_last_bank", F.max(F.when(kind == "bank", F.col("row_no"))).over(wd))
            .withColumn("doc_discount", F.sum(F.when(kind == "discount", F.col("amount"))).over(wd))
            .withColumn("orphan", F.max((kind == "discount") & (F.col("doc_banks") == 0)).over(wg))
            .withColumn("discount",
                        _money(F.when((kind == "bank") & (F.col("row_no") == F.col("doc_last_bank")),
                                      F.coalesce(F.col("doc_discount"), _zero()))
                               .otherwise(_zero()))))


def folded_payments(folded: DataFrame) -> DataFrame:
    """Bank rows of balanced groups that are not orphan-discount groups."""
    return folded.filter((F.col("kind") == "bank") & ~F.col("orphan"))


def orphan_discount_issues(folded: DataFrame) -> DataFrame:
    groups = folded.filter(F.col("orphan")).select(*GROUP_KEY).distinct()
    return make_issues(groups, "fold_discounts", F.col("file"),
                       F.concat_ws(".", F.col("block_no"), F.col("group_no")),
                       "orphan_discount", detail="discount without a bank payment")


# ---------------------------------------------------------------- L8 ----

def consolidate_invoices(flagged: DataFrame) -> DataFrame:
    """Add up split debtor invoice rows on revenue accounts that share number
    and date within a balanced group; every other invoice row passes alone."""
    inv = flagged.filter(F.col("balanced") & (F.col("kind") == "invoice"))
    merge = F.coalesce((F.col("side") == "debtor") & F.col("contra_class").isin("revenue", "div"),
                       F.lit(False))
    merged = (inv.filter(merge)
              .groupBy("file", "block_no", "group_no", "doc_no", "booked")
              .agg(F.min("row_no").alias("row_no"), F.max("side").alias("side"),
                   F.max("account").alias("account"),
                   _money(F.sum("amount")).alias("amount"),
                   F.count(F.lit(1)).cast("int").alias("n_rows"),
                   F.max_by("text", "row_no").alias("text")))
    alone = inv.filter(~merge).select("file", "block_no", "group_no", "doc_no", "booked",
                                      "row_no", "side", "account", "amount",
                                      F.lit(1).alias("n_rows"), "text")
    return merged.unionByName(alone)


# ---------------------------------------------------------------- L9/L10 ----

def partner_by_value(partners: DataFrame, client: int) -> DataFrame:
    """Active partners of the client keyed by search key; highest id wins."""
    return (partners.filter((F.col("ad_client_id") == client) & (F.col("isactive") == "Y"))
            .groupBy("value").agg(F.max("c_bpartner_id").alias("partner_id")))


def _latest_invoice(invoices: DataFrame, keys: list[str]) -> DataFrame:
    """One invoice per key: the highest c_invoice_id."""
    cols = [c for c in ["c_invoice_id", "c_bpartner_id", "grandtotal", "ispaid", "iscreditmemo",
                        "c_currency_id"] if c not in keys]
    best = F.max_by(F.struct(*cols), "c_invoice_id")
    return (invoices.groupBy(*keys).agg(best.alias("inv"))
            .select(*keys, *[F.col(f"inv.{c}").alias(c) for c in cols]))


def _scoped_invoices(invoices: DataFrame, client: int, issotrx: str) -> DataFrame:
    return invoices.filter((F.col("ad_client_id") == client) & (F.col("isactive") == "Y")
                           & (F.col("issotrx") == issotrx))


def _group_ok(df: DataFrame) -> DataFrame:
    return df.withColumn("group_ok", F.min(F.col("verdict") == "matched")
                         .over(Window.partitionBy(*GROUP_KEY)))


def receivable_items(consolidated: DataFrame) -> DataFrame:
    return consolidated.filter((F.col("side") == "debtor")
                               & (F.abs("amount") > F.lit(MATCH_TOLERANCE)))


def match_receivables(items: DataFrame, partners: DataFrame, invoices: DataFrame,
                      client: int) -> DataFrame:
    """Match debtor items to the customer and its unpaid sales invoices; the
    first failing check is the verdict, and one failure rejects the group."""
    by_value = partner_by_value(partners, client)
    inv = _latest_invoice(_scoped_invoices(invoices, client, "Y"), ["documentno"])
    j = (items.join(by_value, items["account"] == by_value["value"], "left").drop("value")
         .join(inv, F.col("doc_no") == inv["documentno"], "left").drop("documentno"))
    signed = F.when(F.col("iscreditmemo") == "Y", -F.col("grandtotal")).otherwise(F.col("grandtotal"))
    verdict = (F.when(F.col("partner_id").isNull(), F.lit("no_partner"))
               .when(F.col("c_invoice_id").isNull(), F.lit("no_invoice"))
               .when(F.col("c_bpartner_id") != F.col("partner_id"), F.lit("wrong_partner"))
               .when(F.abs(signed - F.col("amount")) > F.lit(MATCH_TOLERANCE), F.lit("amount"))
               .when(F.col("ispaid") == "Y", F.lit("paid"))
               .otherwise(F.lit("matched")))
    return _group_ok(j.withColumn("verdict", verdict)
                     .withColumn("invoice_partner_id", F.col("c_bpartner_id"))
                     .withColumn("c_bpartner_id", F.col("partner_id"))
                     .withColumn("tier", F.lit(None).cast("int")))


def payable_items(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("balanced") & (F.col("side") == "creditor")
                          & (F.col("kind") == "invoice")
                          & (F.abs("amount") > F.lit(MATCH_TOLERANCE)))


def match_payables(items: DataFrame, partners: DataFrame, invoices: DataFrame,
                   client: int) -> DataFrame:
    """Match creditor items to purchase invoices in three tiers: number (any
    partner), '10' + number of the vendor, then vendor, date and total."""
    by_value = partner_by_value(partners, client)
    purchase = _scoped_invoices(invoices, client, "N")
    t1 = _latest_invoice(purchase, ["documentno"])
    t2 = _latest_invoice(purchase, ["documentno", "c_bpartner_id"])
    t3 = _latest_invoice(purchase, ["c_bpartner_id", "dateinvoiced", "grandtotal"])
    base = items.join(by_value, items["account"] == by_value["value"], "left").drop("value")

    def tier(df: DataFrame, lookup: DataFrame, cond, n: int) -> DataFrame:
        picked = lookup.select(*[F.col(c).alias(f"t{n}_{c}") for c in lookup.columns])
        return df.join(picked, cond(picked), "left")

    j = tier(base, t1, lambda t: F.col("doc_no") == t["t1_documentno"], 1)
    j = tier(j, t2, lambda t: (F.concat(F.lit("10"), F.col("doc_no")) == t["t2_documentno"])
             & (F.col("partner_id") == t["t2_c_bpartner_id"]), 2)
    j = tier(j, t3, lambda t: (F.col("partner_id") == t["t3_c_bpartner_id"])
             & (F.col("booked") == t["t3_dateinvoiced"])
             & (-F.col("amount") == t["t3_grandtotal"]), 3)
    tier_no = (F.when(F.col("t1_c_invoice_id").isNotNull(), F.lit(1))
               .when(F.col("t2_c_invoice_id").isNotNull(), F.lit(2))
               .when(F.col("t3_c_invoice_id").isNotNull(), F.lit(3)))

    def pick(field: str) -> Column:
        return (F.when(F.col("tier") == 1, F.col(f"t1_{field}"))
                .when(F.col("tier") == 2, F.col(f"t2_{field}"))
                .when(F.col("tier") == 3, F.col(f"t3_{field}")))

    j = j.withColumn("tier", tier_no.cast("int"))
    for field in ["c_invoice_id", "ispaid", "c_currency_id", "grandtotal", "iscreditmemo"]:
        j = j.withColumn(field, pick(field))
    j = j.withColumn("invoice_partner_id", pick("c_bpartner_id"))
    verdict = (F.when(F.col("partner_id").isNull(), F.lit("no_partner"))
               .when(F.col("c_invoice_id").isNull(), F.lit("no_invoice"))
               .when(F.col("ispaid") == "Y", F.lit("paid"))
               .otherwise(F.lit("matched")))
    j = j.select(*items.columns, "partner_id", "tier", "c_invoice_id", "ispaid",
                 "c_currency_id", "grandtotal", "iscreditmemo", "invoice_partner_id")
    return _group_ok(j.withColumn("verdict", verdict)
                     .withColumn("c_bpartner_id", F.col("partner_id")))


def match_issues(matched: DataFrame, operator: str) -> DataFrame:
    bad = matched.filter(F.col("verdict") != "matched")
    return make_issues(bad, operator, F.col("file"), F.col("row_no"), F.col("verdict"),
                       detail=F.concat(F.lit("document "), F.coalesce(F.col("doc_no"), F.lit(""))))


# ---------------------------------------------------------------- L11 ----

def create_missing_invoices(payables: DataFrame, client: int) -> DataFrame:
    """New vendor invoices for creditor items that no purchase invoice matches."""
    return (payables.filter((F.col("verdict") == "no_invoice") & F.col("partner_id").isNotNull())
            .select("file", "row_no",
                    F.col("doc_no").alias("documentno"),
                    F.col("booked").alias("dateinvoiced"),
                    F.col("text").alias("description"),
                    _money(-F.col("amount")).alias("grandtotal"),
                    F.col("partner_id").alias("c_bpartner_id"),
                    F.lit("N").alias("issotrx"),
                    F.lit(client).cast("bigint").alias("ad_client_id")))


def apply_created_invoices(payables: DataFrame) -> DataFrame:
    """Count items whose vendor invoice is created on request as matched."""
    created = (F.col("verdict") == "no_invoice") & F.col("partner_id").isNotNull()
    return _group_ok(payables.withColumn("verdict", F.when(created, F.lit("matched"))
                                         .otherwise(F.col("verdict"))))


def receivables_not_created_issues(receivables: DataFrame) -> DataFrame:
    missing = receivables.filter(F.col("verdict") == "no_invoice")
    return make_issues(missing, "create_missing_invoices", F.col("file"), F.col("row_no"),
                       "not implemented", detail="debtor invoices are never created")


# ---------------------------------------------------------------- L12 ----

def block_partner(folded: DataFrame, partners: DataFrame, client: int) -> DataFrame:
    by_value = partner_by_value(partners, client)
    return folded.join(by_value, folded["account"] == by_value["value"], "left").drop("value")


def detect_duplicate_payments(bank_rows: DataFrame, payments: DataFrame, client: int) -> DataFrame:
    """Classify ledger bank rows against existing payments: 'duplicate' (same
    number, partner, date and stored amount), 'same_number' (warning) or 'new'.
    `bank_rows` must carry `partner_id`; rows without a partner are left out."""
    rows = (bank_rows.filter(F.col("partner_id").isNotNull() & F.col("side").isNotNull())
            .withColumn("stored_amount",
                        _money(F.when(F.col("side") == "debtor", F.col("amount"))
                               .otherwise(-F.col("amount"))))
            .withColumn("isreceipt", F.when(F.col("side") == "debtor", F.lit("Y")).otherwise(F.lit("N"))))
    existing = payments.filter(F.col("ad_client_id") == client)
    full = (existing.select(F.col("documentno").alias("p_doc"), F.col("c_bpartner_id").alias("p_bp"),
                            F.col("dateacct").alias("p_date"), F.col("payamt").alias("p_amt"),
                            F.col("isreceipt").alias("p_rec"))
            .distinct().withColumn("dup_hit", F.lit(True)))
    numbers = (existing.select(F.col("documentno").alias("n_doc"), F.col("isreceipt").alias("n_rec"))
               .distinct().withColumn("number_hit", F.lit(True)))
    j = (rows.join(full, (F.col("doc_no") == F.col("p_doc")) & (F.col("partner_id") == F.col("p_bp"))
                   & (F.col("booked") == F.col("p_date")) & (F.col("stored_amount") == F.col("p_amt"))
                   & (F.col("isreceipt") == F.col("p_rec")), "left")
         .join(numbers, (F.col("doc_no") == F.col("n_doc")) & (F.col("isreceipt") == F.col("n_rec")), "left"))
    verdict = (F.when(F.col("dup_hit"), F.lit("duplicate"))
               .when(F.col("number_hit"), F.lit("same_number"))
               .otherwise(F.lit("new")))
    return j.withColumn("verdict", verdict).drop("p_doc", "p_bp", "p_date", "p_amt", "p_rec",
                                                 "dup_hit", "n_doc", "n_rec", "number_hit")


def duplicate_issues(checked: DataFrame) -> DataFrame:
    hits = checked.filter(F.col("verdict") != "new")
    severity = F.when(F.col("verdict") == "duplicate", F.lit("error")).otherwise(F.lit("warning"))
    return make_issues(hits, "detect_duplicate_payments", F.col("file"), F.col("row_no"),
                       F.col("verdict"), severity=severity,
                       detail=F.concat(F.lit("payment "), F.coalesce(F.col("doc_no"), F.lit(""))))


# ---------------------------------------------------------------- verdicts ----

def group_verdicts(flagged: DataFrame, folded: DataFrame, receivables: DataFrame,
                   payables: DataFrame, dup_checked: DataFrame, partners: DataFrame,
                   client: int, sides: Sequence[str] = ("debtor", "creditor")) -> DataFrame:
    """One row per group: whether it is accepted and, if not, why.

    Accepted: balanced, on an enabled side, no write-off, not an orphan-discount
    group, every invoice item matched and no bank row a duplicate.
    """
    groups = (flagged.groupBy(*GROUP_KEY)
              .agg(F.max("side").alias("side"), F.max("account").alias("account"),
                   F.bool_and("balanced").alias("balanced"),
                   F.bool_or("has_write_off").alias("has_write_off"),
                   F.max("n_bank").alias("n_bank")))
    orphans = folded.groupBy(*GROUP_KEY).agg(F.bool_or("orphan").alias("orphan"))
    item_cols = ["file", "block_no", "group_no", "row_no", "verdict", "c_invoice_id", "c_currency_id"]
    items = receivables.select(*item_cols).unionByName(payables.select(*item_cols))
    item_aggs = (items.groupBy(*GROUP_KEY)
                 .agg(F.bool_and(F.col("verdict") == "matched").alias("items_ok"),
                      F.count(F.lit(1)).alias("n_items"),
                      F.max_by("c_invoice_id", "row_no").alias("last_invoice_id"),
                      F.max_by("c_currency_id", F.when(F.col("c_invoice_id").isNotNull(), F.col("row_no")))
                      .alias("currency_id")))
    dups = dup_checked.groupBy(*GROUP_KEY).agg(F.bool_or(F.col("verdict") == "duplicate").alias("dup"))
    by_value = partner_by_value(partners, client)
    g = (groups.join(orphans, GROUP_KEY, "left").join(item_aggs, GROUP_KEY, "left")
         .join(dups, GROUP_KEY, "left")
         .join(by_value, F.col("account") == by_value["value"], "left").drop("value"))
    reason = (F.when(~F.col("balanced"), F.lit("unbalanced"))
              .when(F.col("side").isNull() | ~F.col("side").isin(*sides), F.lit("side_disabled"))
              .when(F.col("has_write_off"), F.lit("write_off"))
              .when(F.coalesce(F.col("orphan"), F.lit(False)), F.lit("orphan_discount"))
              .when(~F.coalesce(F.col("items_ok"), F.lit(True)), F.lit("unmatched_invoice"))
              .when(F.coalesce(F.col("dup"), F.lit(False)), F.lit("duplicate_payment")))
    return (g.withColumn("reject_reason", reason)
            .withColumn("accepted", F.col("reject_reason").isNull())
            .withColumn("n_items", F.coalesce(F.col("n_items"), F.lit(0)))
            .withColumn("c_currency_id", F.coalesce(F.col("currency_id"), F.lit(102)).cast("bigint")))


def rejected_group_issues(verdicts: DataFrame) -> DataFrame:
    bad = verdicts.filter(F.col("balanced") & ~F.col("accepted"))
    return make_issues(bad, "build_payments", F.col("file"),
                       F.concat_ws(".", F.col("block_no"), F.col("group_no")),
                       F.col("reject_reason"), detail=F.concat(F.lit("account "), F.col("account")))


# ---------------------------------------------------------------- L13 ----

def build_payments(folded: DataFrame, verdicts: DataFrame, items: DataFrame) -> DataFrame:
    """One direct-deposit payment per bank row of an accepted group; amounts
    are negated for vendors. A group with one bank row and one invoice item
    links the payment to that invoice."""
    acc = verdicts.filter(F.col("accepted")).select(*GROUP_KEY, "partner_id", "n_items",
                                                    F.col("n_bank").alias("g_banks"),
                                                    "last_invoice_id")
    bank = folded_payments(folded).select(*GROUP_KEY, "row_no", "side", "doc_no", "booked",
                                          "amount", "discount")
    sign = F.when(F.col("side") == "creditor", F.lit(-1)).otherwise(F.lit(1))
    return (bank.join(acc, GROUP_KEY)
            .select("file", "row_no", *[c for c in ["block_no", "group_no"]], "side",
                    F.col("partner_id").alias("c_bpartner_id"),
                    F.col("doc_no").alias("documentno"),
                    F.col("booked").alias("dateacct"),
                    F.when(F.col("side") == "debtor", F.lit("Y")).otherwise(F.lit("N")).alias("isreceipt"),
                    _money(F.col("amount") * sign).alias("payamt"),
                    _money(F.col("discount") * sign).alias("discountamt"),
                    F.lit("A").alias("tendertype"),
                    F.when((F.col("g_banks") == 1) & (F.col("n_items") == 1), F.col("last_invoice_id"))
                    .cast("bigint").alias("c_invoice_id")))


# ---------------------------------------------------------------- L14-L16 ----

def _accepted_items(verdicts: DataFrame, items: DataFrame, n_bank_cond) -> DataFrame:
    acc = verdicts.filter(F.col("accepted") & n_bank_cond(F.col("n_bank"))) \
        .select(*GROUP_KEY, "partner_id", "c_currency_id")
    return items.select(*GROUP_KEY, "row_no", "amount", "c_invoice_id") \
        .join(acc, GROUP_KEY)


def allocate_offsets(verdicts: DataFrame, items: DataFrame) -> DataFrame:
    """Invoices and credit memos that cancel out without a payment: one line
    per invoice item with over/under 0."""
    lines = _accepted_items(verdicts, items, lambda n: n == 0)
    return lines.select("file", "block_no", "group_no", "row_no", "c_invoice_id",
                        F.col("partner_id").alias("c_bpartner_id"), "amount",
                        _zero().alias("over_under"), "c_currency_id")


def allocate_single_payment(verdicts: DataFrame, items: DataFrame, folded: DataFrame) -> DataFrame:
    """One bank payment across the invoices of its group: over/under is the
    payment plus its discount minus the running invoice total."""
    lines = _accepted_items(verdicts, items, lambda n: n == 1)
    pay = folded_payments(folded).select(*GROUP_KEY, F.col("row_no").alias("payment_row"),
                                         F.col("amount").alias("pay_amount"),
                                         F.col("discount").alias("pay_discount"))
    w = Window.partitionBy(*GROUP_KEY).orderBy("row_no") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lines.join(pay, GROUP_KEY)
            .select("file", "block_no", "group_no", "row_no", "payment_row", "c_invoice_id",
                    "amount", _zero().alias("discount"),
                    _money(F.col("pay_amount") + F.col("pay_discount") - F.sum("amount").over(w))
                    .alias("over_under"),
                    "c_currency_id"))


def allocate_multi_payment(verdicts: DataFrame, items: DataFrame, folded: DataFrame) -> DataFrame:
    """Several payments: payment lines first, each adding amount plus
    discount, then invoice lines, each subtracting its amount."""
    acc = verdicts.filter(F.col("accepted") & (F.col("n_bank") >= 2)).select(*GROUP_KEY)
    pays = (folded_payments(folded).join(acc, GROUP_KEY)
            .select(*GROUP_KEY, "row_no", F.lit("payment").alias("kind"),
                    F.lit(None).cast("bigint").alias("c_invoice_id"), "amount",
                    _money(F.col("amount") + F.col("discount")).alias("delta"),
                    F.lit(0).alias("kind_order")))
    invs = (items.join(acc, GROUP_KEY)
            .select(*GROUP_KEY, "row_no", F.lit("invoice").alias("kind"), "c_invoice_id", "amount",
                    _money(-F.col("amount")).alias("delta"), F.lit(1).alias("kind_order")))
    w = Window.partitionBy(*GROUP_KEY).orderBy("kind_order", "row_no") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (pays.unionByName(invs)
            .select("file", "block_no", "group_no", "row_no", "kind", "c_invoice_id", "amount",
                    _money(F.sum("delta").over(w)).alias("over_under")))


# ---------------------------------------------------------------- L17 ----

def reconciliation_summary(balances: DataFrame, verdicts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per side: blocks whose last group balances, groups accepted, rejected and
    open, and payments created."""
    blocks = (balances.filter(F.col("side").isNotNull())
              .groupBy("side", "file", "block_no")
              .agg(F.max_by("balanced", "group_no").alias("last_balanced"))
              .groupBy("side").agg(F.count_if("last_balanced").alias("blocks_processed")))
    groups = (verdicts.filter(F.col("side").isNotNull()).groupBy("side")
              .agg(F.count_if(F.col("balanced") & F.col("accepted")).alias("groups_accepted"),
                   F.count_if(F.col("balanced") & ~F.col("accepted")).alias("groups_rejected"),
                   F.count_if(~F.col("balanced")).alias("groups_open")))
    pays = payments.groupBy("side").agg(F.count(F.lit(1)).alias("payments_created"))
    return (blocks.join(groups, "side", "full").join(pays, "side", "left")
            .select("side",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["blocks_processed", "groups_accepted", "groups_rejected",
                                "groups_open", "payments_created"]]))
