"""A made-up inbox worked through as a whole: what is stored, shipped, completed and kept for another try."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kontor.plans import intake
from kontor.plans.inbox import process_inbox
from kontor.streaming.inbox import INBOX_SCHEMA
from tests.helpers import PARTNERS, audit, erp_frame, write_tables

VENDOR = 1000007
AUDIT = ("ad_client_id bigint, ad_org_id bigint, isactive string, created timestamp, createdby bigint, "
         "updated timestamp, updatedby bigint")


def order(number, lines, date="2017-03-01T10:00:00", declared=None):
    """An order document; lines are (line id, supplier's product id, quantity)."""
    items = "".join(
        f"<ORDER_ITEM><LINE_ITEM_ID>{line}</LINE_ITEM_ID><PRODUCT_ID><SUPPLIER_PID>\n {pid}\n</SUPPLIER_PID>"
        f"<DESCRIPTION_SHORT>part {pid}</DESCRIPTION_SHORT></PRODUCT_ID><QUANTITY>{n}</QUANTITY><ORDER_UNIT>PCE</ORDER_UNIT>"
        "<PRODUCT_PRICE_FIX><PRICE_AMOUNT>2.5</PRICE_AMOUNT></PRODUCT_PRICE_FIX></ORDER_ITEM>" for line, pid, n in lines)
    parties = "".join(f"<PARTY><PARTY_ID>\n {name}\n</PARTY_ID><PARTY_ROLE>{role}</PARTY_ROLE></PARTY>"
                      for name, role in (("V", "supplier"), ("Buyer", "buyer")))
    return (f"<ORDER><ORDER_HEADER><ORDER_INFO><ORDER_ID>{number}</ORDER_ID><ORDER_DATE>{date}</ORDER_DATE><PARTIES>{parties}</PARTIES>"
            f"</ORDER_INFO></ORDER_HEADER><ORDER_ITEM_LIST>{items}</ORDER_ITEM_LIST>"
            f"<ORDER_SUMMARY><TOTAL_ITEM_NUM>{declared or len(lines)}</TOTAL_ITEM_NUM></ORDER_SUMMARY></ORDER>")


def notice(number, lines, date="2017-03-05T10:00:00"):
    items = "".join(
        f"<DISPATCHNOTIFICATION_ITEM><PRODUCT_ID><SUPPLIER_PID>{pid}</SUPPLIER_PID></PRODUCT_ID><QUANTITY>{n}</QUANTITY>"
        f"<ORDER_REFERENCE><ORDER_ID>{number}</ORDER_ID><LINE_ITEM_ID>{line}</LINE_ITEM_ID></ORDER_REFERENCE></DISPATCHNOTIFICATION_ITEM>"
        for line, pid, n in lines)
    return (f"<DISPATCHNOTIFICATION><DISPATCHNOTIFICATION_HEADER><DISPATCHNOTIFICATION_INFO><DISPATCHNOTIFICATION_DATE>{date}"
            "</DISPATCHNOTIFICATION_DATE></DISPATCHNOTIFICATION_INFO></DISPATCHNOTIFICATION_HEADER>"
            f"<DISPATCHNOTIFICATION_ITEM_LIST>{items}</DISPATCHNOTIFICATION_ITEM_LIST></DISPATCHNOTIFICATION>")


FILES = [
    ("orders/a", 1, order("A", [(1, "P1", 2), (2, "P2", 3)])),
    ("orders/a-late", 2, order("A", [(1, "P1", 9)])),  # A is complete by then
    ("orders/b", 1, order("B", [(1, "P1", 1)], declared=2)),
    ("orders/b", 2, order("B", [(1, "P1", 4)], declared=2)),  # the same path again, with another quantity
    ("orders/c-undated", 1, order("C", [(1, "P1", 1)], date="soon")),
    ("avis/a", 5, notice("A", [(1, "P1", 2), (2, "P2", 3)])),
    ("avis/a", 6, notice("A", [(1, "P1", 1)])),  # changed, but already shipped
    ("avis/b", 5, notice("B", [(7, "P1", 4)])),  # an unknown line
    ("avis/c", 5, notice("C", [("1.1", "OLD", 1)])),
    ("avis/c", 5, notice("C", [("1.1", "OLD", 1)])),
    ("avis/nobody", 5, notice("Z", [(1, "P1", 1)])),
]


@pytest.fixture
def snapshot(spark, scratch_dir):
    partners = [{**audit(), "c_bpartner_id": VENDOR, "value": "V", "name": "Vendor", "iscustomer": "N"},
                {**audit(), "c_bpartner_id": 5, "value": "B5", "name": "Buyer", "iscustomer": "Y"}]
    return write_tables(os.path.join(scratch_dir, "snapshot"), {
        "inbox_files": spark.createDataFrame([(f"inbox/{p}.xml", dt.datetime(2017, 3, day), x) for p, day, x in FILES], INBOX_SCHEMA),
        "partners": erp_frame(spark, partners, PARTNERS),
        "products": erp_frame(spark, [{**audit(), "m_product_id": 70, "sku": "X-OLD"}], f"m_product_id bigint, {AUDIT}, sku string"),
        "vendor_products": erp_frame(spark, [{**audit(), "m_product_id": 70, "c_bpartner_id": VENDOR}],
                                     f"m_product_id bigint, c_bpartner_id bigint, {AUDIT}, pricelist decimal(18,6)"),
        "sales_orders": erp_frame(spark, [{**audit(), "c_order_id": 300, "poreference": "C", "docstatus": "IP", "c_bpartner_id": 5,
                                           "dropship_bpartner_id": VENDOR}],
                                  f"c_order_id bigint, {AUDIT}, poreference string, docstatus string, c_bpartner_id bigint, "
                                  "dropship_bpartner_id bigint"),
        "order_lines": erp_frame(spark, [{**audit(), "c_orderline_id": 900, "c_order_id": 300, "line": 1, "m_product_id": 70}],
                                 f"c_orderline_id bigint, {AUDIT}, c_order_id bigint, line int, m_product_id bigint, "
                                 "qtyentered decimal(18,6), priceentered decimal(18,6)")})


def test_products_orders_and_shipments_in_turn(spark, snapshot, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    report = {tuple(r) for r in process_inbox(spark, snapshot, out).collect()}
    assert report == {("A", VENDOR, "CO", 2, 1, 1), ("B", VENDOR, "CO", 1, 0, 0), ("C", VENDOR, "CO", 1, 1, 0)}

    def stored(table, *columns):
        return sorted(tuple(r) for r in spark.read.parquet(f"{out}/{table}.parquet").select(*columns).collect())

    assert {sku for _, sku in stored("products", "m_product_id", "sku")} == {"::P1", "::P2"}
    assert [i for i, _ in stored("products", "m_product_id", "sku")] == [71, 72]
    assert [i for i, *_ in stored("sales_orders", "c_order_id", "poreference")] == [301, 302]
    assert sorted(int(n) for n, in stored("order_lines", "qtyentered")) == [2, 3, 4]
    assert stored("shipments", "path", "n_lines") == [("inbox/avis/a.xml", 2), ("inbox/avis/c.xml", 1)]
    assert stored("failed_notices", "path", "reasons") == [("inbox/avis/b.xml", ["unknown_line"]), ("inbox/avis/nobody.xml", ["no_order"])]
    failed = dict(stored("failed_orders", "path", "reasons"))
    assert failed["inbox/orders/c-undated.xml"] == ["rejected", "unreadable_date"]


def test_rejected_documents_name_their_order(spark, snapshot):
    rows = {r["path"]: r for r in intake.upsert_orders_from_xml(spark, snapshot).collect()}
    undated = rows["inbox/orders/c-undated.xml"]
    assert (undated["action"], undated["c_order_id"], undated["c_bpartner_id"]) == ("reject", 300, 5)


def test_changed_notices_ship_once(spark, snapshot, scratch_dir):
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "stream")
    for day, quantity in ((5, 1), (6, 2)):
        rows = [("inbox/avis/c.xml", dt.datetime(2017, 3, day), notice("C", [(1, "OLD", quantity)]))]
        spark.createDataFrame(rows, INBOX_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        report = {r["table"]: r["rows"] for r in intake.ingest_dispatch_inbox(spark, snapshot, out, inbox).collect()}
        assert (report["shipments"], report["quarantine"]) == (1, 0)


def test_stored_orders_replace_those_of_the_snapshot(spark, snapshot):
    """An order has one current row, and a later document can't open a completed one again."""
    orders = spark.createDataFrame([("C", 300, "DR", 5, VENDOR, "x", 0), ("C", 300, "CO", 5, VENDOR, "a", 0)],
                                   "order_id string, c_order_id long, docstatus string, c_bpartner_id long, "
                                   "dropship_bpartner_id long, path string, batch_id long")
    run = intake.IntakeRun(spark, snapshot, stored=intake.stored_order_state(orders, None))
    assert [(r["c_order_id"], r["docstatus"]) for r in run.table("sales_orders").collect()] == [(300, "CO")]
