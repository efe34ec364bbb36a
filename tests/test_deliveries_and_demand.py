"""One path delivered twice, tenant-bound backfill, uncapped phone numbers, and
components that stand on two lines of a bill of materials; all rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from kontor.operators import migrate, procurement, sheet_orders
from kontor.plans import intake
from kontor.sources.documents import inbox_documents
from kontor.sources.tables import read_table
from tests.conftest import data_dir


def test_each_delivery_of_a_path_gives_one_order_row(spark):
    folder = data_dir("odd")
    files = inbox_documents(read_table(spark, folder, "inbox_files"), "inbox/orders/")
    deliveries = Counter(r["path"] for r in files.select("path").collect())
    rows = Counter(r["path"] for r in intake.upsert_orders_from_xml(spark, folder).collect())
    assert max(deliveries.values()) > 1
    assert all(n <= deliveries[path] for path, n in rows.items())


def test_backfill_leaves_other_tenants_alone(spark):
    schema = "id long, ad_client_id long, partner long"
    source = spark.createDataFrame([(1, 1, 10), (2, 2, 20)], schema)
    target = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, 2, 30), (4, 1, 40)], schema)
    rows = migrate.backfill_columns(source, target, ["id"], ["partner"], client=1).collect()
    assert {r["id"]: r["partner"] for r in rows} == {1: 10, 2: None, 3: 30, 4: None}


def test_long_phone_numbers_match(spark):
    number = "0" + "123456789" * 14
    orders = spark.createDataFrame([("f", 2, "tel " + number)], "file string, first_row int, phone string")
    partners = spark.createDataFrame([("f", 2, 5)], "file string, first_row int, c_bpartner_id long")
    contacts = spark.createDataFrame(
        [(1, "Y", 1, 0, 5, number[1:], "Zentrale"), (2, "Y", 1, 0, 5, number[1:], "Zentrale")],
        "ad_user_id long, isactive string, ad_client_id long, ad_org_id long, c_bpartner_id long, phone string, name string")
    row = sheet_orders.match_contacts(orders, partners, contacts, 1, 0, 99).first()
    assert "phone" in row.asDict().values()


def test_component_on_two_lines_is_ordered_once_for_each(spark):
    day = dt.date(2018, 1, 1)
    routed = spark.createDataFrame([(1, 7, 100, 10, "assemble", None, 2.0)], "c_orderline_id long, c_order_id long, "
                                   "m_product_id long, line int, route string, error string, qtyordered double")
    lines = spark.createDataFrame([(100, 200, 10, 1.0), (100, 200, 20, 3.0)], "parent_id long, component_id long, line int, quantity double")
    lines = lines.withColumns({"isactive": F.lit("Y"), "validfrom": F.lit(day), "validto": F.lit(None).cast("date"),
                               "isqtypercentage": F.lit("N")})
    products = spark.createDataFrame([(200, "N", "Y", "I")], "m_product_id long, isbom string, isstocked string, producttype string")
    vendors = spark.createDataFrame([(200, 5, "Y", 1.5)], "m_product_id long, c_bpartner_id long, isactive string, pricelist double")
    leaves = procurement.explode_bom(routed, lines, products, day)
    assigned = procurement.assign_vendors(routed, leaves, vendors, [])
    headers = spark.createDataFrame([(7, 5)], "c_order_id long, vendor_id long")
    bought = procurement.build_purchase_lines(assigned, routed, headers, vendors).collect()
    assert sorted((r["line"], float(r["qty"])) for r in bought) == [(11, 2.0), (12, 6.0)]
