"""The worked open-item ledger: two blocks, five groups, every allocation kind."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kontor.plans import ledger as P
from tests.helpers import (
    INVOICES, PARTNERS, PAYMENTS, ROWS_SCHEMA, audit, erp_frame, ledger_file, ledger_row, money,
    write_tables,
)

LEDGER = [
    ledger_row(10001, "501", "2016-03-01", debit=100.00, contra=8400),
    ledger_row(None, "501", "2016-03-10", credit=98.00, contra=1200),
    ledger_row(None, "501", "2016-03-10", credit=2.00, balance=0, contra=8736),
    ledger_row(None, "502", "2016-03-02", debit=60.00, contra=8400),
    ledger_row(None, "503", "2016-03-03", debit=40.00, contra=8400),
    ledger_row(None, "503", "2016-03-20", credit=100.00, balance=0, contra=1200),
    ledger_row(None, "504", "2016-03-04", debit=30.00, contra=8400),
    ledger_row(None, "505", "2016-03-05", credit=30.00, balance=0, contra=8400),
    ledger_row(None, "506", "2016-03-06", debit=10.00, contra="div."),
    ledger_row(None, "506", "2016-03-07", credit=10.00, balance=0, contra="div."),
    ledger_row(70001, "900", "2016-04-01", credit=1761.80, contra=3400),
    ledger_row(None, "900", "2016-04-02", debit=1761.80, contra=1200),
    ledger_row(None, "900", "2016-04-03", debit=1761.80, contra=1200),
    ledger_row(None, "900", "2016-04-04", credit=1761.80, balance=0, contra=1200),
]

SALES = [("501", 100.00, "N"), ("502", 60.00, "N"), ("503", 40.00, "N"), ("504", 30.00, "N"),
         ("505", 30.00, "Y"), ("506", 10.00, "N")]


def _invoice(i, doc, total, partner, sotrx, memo="N"):
    return {**audit(), "c_invoice_id": i, "documentno": doc, "c_bpartner_id": partner,
            "issotrx": sotrx, "dateinvoiced": dt.date(2016, 3, 1), "grandtotal": money(total),
            "c_currency_id": 102, "ispaid": "N", "docstatus": "CO", "c_doctype_id": 1000002,
            "iscreditmemo": memo}


@pytest.fixture(scope="module")
def worked_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    rows = spark.createDataFrame(ledger_file("opos/debitoren/worked.xlsx", LEDGER), ROWS_SCHEMA)
    partners = erp_frame(spark, [
        {**audit(), "c_bpartner_id": 2001, "value": "10001", "name": "Kunde", "iscustomer": "Y",
         "isvendor": "N"},
        {**audit(), "c_bpartner_id": 2002, "value": "70001", "name": "Lieferant", "iscustomer": "N",
         "isvendor": "Y"},
    ], PARTNERS)
    invoices = [_invoice(3000 + n, d, t, 2001, "Y", m) for n, (d, t, m) in enumerate(SALES)]
    invoices.append(_invoice(3900, "900", 1761.80, 2002, "N"))
    write_tables(root, {"workbook_rows": rows, "partners": partners,
                        "invoices": erp_frame(spark, invoices, INVOICES),
                        "payments": erp_frame(spark, [], PAYMENTS)})
    return root


def _by_row(df, *cols):
    return {r["row_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_kinds_and_groups(spark, worked_root):
    kinds = _by_row(P.classify_postings(spark, worked_root), "kind", "amount")
    assert [kinds[r][0] for r in range(3, 17)] == [
        "invoice", "bank", "discount", "invoice", "invoice", "bank", "invoice", "invoice",
        "invoice", "write_off", "invoice", "bank", "bank", "bank"]
    assert kinds[13][1] == Decimal("-1761.80") and kinds[14][1] == Decimal("-1761.80")
    groups = _by_row(P.open_item_groups(spark, worked_root), "block_no", "group_no")
    assert [f"{groups[r][0]}.{groups[r][1]}" for r in range(3, 17)] == [
        "1.1", "1.1", "1.1", "1.2", "1.2", "1.2", "1.3", "1.3", "1.4", "1.4",
        "2.1", "2.1", "2.1", "2.1"]
    balances = P.group_balances(spark, worked_root).collect()
    assert len(balances) == 5 and all(r["balanced"] for r in balances)


def test_payments_and_allocations(spark, worked_root):
    pays = _by_row(P.build_ledger_payments(spark, worked_root), "payamt", "discountamt",
                   "c_invoice_id", "isreceipt")
    assert pays[4] == (Decimal("98.00"), Decimal("2.00"), 3000, "Y")
    assert pays[8] == (Decimal("100.00"), Decimal("0.00"), None, "Y")
    assert [pays[r][0] for r in (14, 15, 16)] == [Decimal("1761.80"), Decimal("1761.80"),
                                                  Decimal("-1761.80")]
    assert 11 not in pays and 12 not in pays
    single = _by_row(P.allocate_single_payment(spark, worked_root), "over_under", "payment_row")
    assert single[6] == (Decimal("40.00"), 8) and single[7] == (Decimal("0.00"), 8)
    assert single[3] == (Decimal("0.00"), 4)
    offsets = _by_row(P.allocate_offsets(spark, worked_root), "amount", "over_under")
    assert offsets == {9: (Decimal("30.00"), Decimal("0.00")), 10: (Decimal("-30.00"), Decimal("0.00"))}
    multi = P.allocate_multi_payment(spark, worked_root).orderBy(
        F.when(F.col("kind") == "payment", 0).otherwise(1), "row_no").collect()
    assert [r["over_under"] for r in multi] == [Decimal("-1761.80"), Decimal("-3523.60"),
                                                Decimal("-1761.80"), Decimal("0.00")]
    summary = {r["side"]: r for r in P.reconciliation_summary(spark, worked_root).collect()}
    assert summary["debtor"]["groups_accepted"] == 3 and summary["debtor"]["groups_rejected"] == 1
    assert summary["creditor"]["payments_created"] == 3


def test_rerun_adds_nothing(spark, worked_root, tmp_path):
    created = P.build_ledger_payments(spark, worked_root)
    existing = created.select(
        (F.col("row_no") + 5000).cast("bigint").alias("c_payment_id"),
        F.lit(1000000).cast("bigint").alias("ad_client_id"), F.lit(0).cast("bigint").alias("ad_org_id"),
        F.lit("Y").alias("isactive"), F.current_timestamp().alias("created"),
        F.lit(100).cast("bigint").alias("createdby"), F.current_timestamp().alias("updated"),
        F.lit(100).cast("bigint").alias("updatedby"), "documentno", "c_bpartner_id", "isreceipt",
        "dateacct", "payamt", "discountamt", "c_invoice_id", F.lit("CO").alias("docstatus"),
        "tendertype")
    root = str(tmp_path)
    for name in ["workbook_rows", "partners", "invoices"]:
        spark.read.parquet(f"{worked_root}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    existing.write.parquet(f"{root}/payments.parquet")
    assert P.build_ledger_payments(spark, root).count() == 0
    dup = P.detect_duplicate_payments(spark, root).collect()
    assert dup and all(r["verdict"] == "duplicate" for r in dup)
