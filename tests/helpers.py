"""Builders of small ERP-shaped tables for tests."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from kontor.operators.ledger import LEDGER_CAPTIONS

CELL = "struct<text string, number double, date date>"
ROWS_SCHEMA = f"file string, row_no int, cells array<{CELL}>"
TS = dt.datetime(2016, 1, 1)


def txt(value):
    return (value, None, None)


def num(value):
    return (None, float(value), None)


def day(value: str):
    return (None, None, dt.date.fromisoformat(value))


def empty():
    return (None, None, None)


def ledger_row(account=None, doc=None, date=None, debit=None, credit=None,
               balance=None, contra=None, text=None, width=22):
    cells = [empty() for _ in range(width)]
    if account is not None:
        cells[1] = num(account) if isinstance(account, (int, float)) else txt(account)
    if doc is not None:
        cells[3] = num(doc) if isinstance(doc, (int, float)) else txt(doc)
    if date is not None:
        cells[4] = day(date) if "-" in date else txt(date)
    if debit is not None:
        cells[6] = num(debit)
    if credit is not None:
        cells[7] = num(credit)
    if balance is not None:
        cells[8] = num(balance)
    if contra is not None:
        cells[10] = num(contra) if isinstance(contra, (int, float)) else txt(contra)
    if text is not None:
        cells[16] = txt(text)
    return cells


def ledger_file(name: str, data_rows: list[list], captions=LEDGER_CAPTIONS) -> list[tuple]:
    rows = [(name, 1, [txt("OPOS-Liste")] + [empty() for _ in range(21)]),
            (name, 2, [txt(c) for c in captions])]
    for i, cells in enumerate(data_rows, start=3):
        rows.append((name, i, cells))
    rows.append((name, len(data_rows) + 3, ledger_row(debit=1.0)))  # totals row, no date
    return rows


def erp_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", schema)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def audit(client=1000000, org=0, active="Y"):
    return {"ad_client_id": client, "ad_org_id": org, "isactive": active, "created": TS,
            "createdby": 100, "updated": TS, "updatedby": 100}


PARTNERS = ("c_bpartner_id bigint, ad_client_id bigint, ad_org_id bigint, isactive string, "
            "created timestamp, createdby bigint, updated timestamp, updatedby bigint, value string, "
            "name string, iscustomer string, isvendor string, c_paymentterm_id bigint, "
            "billto_bpartner_id bigint")
INVOICES = ("c_invoice_id bigint, ad_client_id bigint, ad_org_id bigint, isactive string, "
            "created timestamp, createdby bigint, updated timestamp, updatedby bigint, "
            "documentno string, c_bpartner_id bigint, issotrx string, dateinvoiced date, "
            "grandtotal decimal(18,2), c_currency_id bigint, ispaid string, docstatus string, "
            "c_doctype_id bigint, iscreditmemo string, c_order_id bigint, description string")
PAYMENTS = ("c_payment_id bigint, ad_client_id bigint, ad_org_id bigint, isactive string, "
            "created timestamp, createdby bigint, updated timestamp, updatedby bigint, "
            "documentno string, c_bpartner_id bigint, isreceipt string, dateacct date, "
            "payamt decimal(18,2), discountamt decimal(18,2), c_invoice_id bigint, "
            "docstatus string, tendertype string")


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def write_tables(folder: str, tables: dict[str, DataFrame]) -> str:
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
