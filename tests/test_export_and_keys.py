"""Invoice export naming and document picks; counters, key swaps and the
aged-fact purge on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from kontor.operators import cleanse as C
from kontor.operators import export as E
from kontor.operators import migrate as M

INV = ("c_invoice_id bigint, documentno string, dateinvoiced date, docstatus string, issotrx string, "
       "iscreditmemo string")
ENTRY = "struct<name:string,content_type:string,data:binary>"
ATT = (f"ad_attachment_id bigint, ad_table_id bigint, record_id bigint, isactive string, "
       f"updated timestamp, entries array<{ENTRY}>")
D = dt.date


def test_file_names_and_collisions(spark):
    rows = [(5, "77", D(2017, 2, 1), "RE", "N", "Y"), (6, "2017/1", D(2017, 1, 1), "CO", "Y", "N"),
            (7, "2017\\1", D(2017, 3, 31), "CL", "Y", "N"), (8, "9", D(2017, 4, 1), "CO", "Y", "N"),
            (9, "10", D(2017, 2, 2), "DR", "Y", "N"), (10, None, D(2017, 2, 2), "CO", "N", "N")]
    inv = spark.createDataFrame(rows, INV)
    # bounds given reversed are swapped
    sel = E.select_invoices(inv, D(2017, 3, 31), D(2017, 1, 1), None)
    got = {r["c_invoice_id"]: (r["file_name"], r["same_name"]) for r in E.name_exports(sel).collect()}
    assert got == {5: ("Gutschrift_77_5_storniert.pdf", 1), 6: ("Rechnung_2017_1.pdf", 2),
                   7: ("Rechnung_2017_1.pdf", 2), 10: ("Eingangsrechnung__10.pdf", 1)}
    own = {r["c_invoice_id"]: r["file_name"] for r in E.distinct_names(E.name_exports(sel)).collect()}
    assert own == {5: "Gutschrift_77_5_storniert.pdf", 6: "Rechnung_2017_1 (id 6).pdf",
                   7: "Rechnung_2017_1 (id 7).pdf", 10: "Eingangsrechnung__10.pdf"}


def test_late_attachments_and_pdf_pick(spark, scratch_dir):
    inv = spark.createDataFrame([(1, "1", D(2017, 1, 5), "CO", "N", "N"), (2, "2", D(2016, 12, 1), "CO", "N", "N"),
                                 (3, "3", D(2016, 12, 1), "CO", "N", "N"), (4, "4", D(2017, 2, 1), "CL", "N", "N"),
                                 (5, "5", D(2017, 2, 1), "CO", "N", "N")], INV)
    pdf = ("a.PDF", "application/pdf", b"%PDF-1")
    png = ("b.png", "image/png", b"PNG")
    atts = spark.createDataFrame([
        (1, 318, 1, "Y", dt.datetime(2017, 1, 6), [png, pdf, ("c.pdf", "application/pdf", b"%PDF-2")]),
        (2, 318, 2, "Y", dt.datetime(2017, 2, 1), [pdf]),
        (3, 318, 3, "Y", dt.datetime(2016, 12, 2), [pdf]),
        (4, 318, 4, "Y", dt.datetime(2017, 2, 2), [png]),
        (6, 259, 5, "Y", dt.datetime(2017, 2, 2), [pdf]),
    ], ATT)
    sel = E.select_invoices(inv, D(2017, 1, 1), D(2017, 3, 31), False)
    with_late = E.add_late_attachments(sel, inv, atts, D(2017, 1, 1), D(2017, 3, 31))
    assert {(r["c_invoice_id"], r["late"]) for r in with_late.collect()} == {
        (1, False), (4, False), (5, False), (2, True)}
    picked = E.pick_attachment_pdfs(E.name_exports(with_late), atts)
    rows = picked.collect()
    assert {r["file_name"]: bytes(r["data"]) for r in rows if r["c_invoice_id"] == 1} == {
        "Eingangsrechnung_1_1 (1).pdf": b"%PDF-1", "Eingangsrechnung_1_1.pdf": b"%PDF-2"}
    status = {r["c_invoice_id"]: (r["status"], r["data"]) for r in rows}
    assert status[1][0] == "several_pdfs"
    assert status[2] == ("ok", bytearray(b"%PDF-1"))
    assert status[4][0] == "not_pdf" and status[5][0] == "no_attachment"
    written = E.write_documents(picked, scratch_dir).collect()
    assert sorted(r["file_name"] for r in written) == [
        "Eingangsrechnung_1_1 (1).pdf", "Eingangsrechnung_1_1.pdf", "Eingangsrechnung_2_2.pdf"]
    report = {r["c_invoice_id"]: (r["outcome"], r["files"])
              for r in E.export_report(E.name_exports(with_late), picked, E.write_documents(picked, scratch_dir)).collect()}
    assert report == {1: ("written", 2), 2: ("written", 1), 4: ("not_pdf", 0), 5: ("no_attachment", 0)}
    path = os.path.join(scratch_dir, "Eingangsrechnung_2_2.pdf")
    assert open(path, "rb").read() == b"%PDF-1"
    assert dt.datetime.fromtimestamp(os.path.getmtime(path), dt.timezone.utc) == dt.datetime(
        2017, 2, 1, tzinfo=dt.timezone.utc)


def test_key_swap_is_simultaneous(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "id bigint, v string")
    mapping = spark.createDataFrame([(1, 2), (2, 1), (3, 4)], "old bigint, new bigint")
    assert sorted((r["id"] or 0, r["v"]) for r in M.remap_keys(df, "id", mapping).collect()) == [
        (0, "d"), (1, "b"), (2, "a"), (4, "c")]


def test_counters_carry_over_through_document_types(spark):
    dt_schema = "c_doctype_id bigint, name string, isactive string, docnosequence_id bigint"
    seq_schema = "ad_sequence_id bigint, name string, currentnext bigint"
    src_dt = spark.createDataFrame([(1, "SO", "Y", 11), (2, "INV", "Y", 12), (3, "OLD", "N", 13),
                                    (4, "POS", "Y", 11)], dt_schema)
    src_seq = spark.createDataFrame([(11, "s", 500), (12, "i", 900), (13, "o", 999)], seq_schema)
    tgt_dt = spark.createDataFrame([(1, "SO", "Y", 21), (2, "INV", "Y", 22), (3, "OLD", "Y", 23),
                                    (4, "POS", "Y", 21)], dt_schema)
    tgt_seq = spark.createDataFrame([(21, "s", 100), (22, "i", 950), (23, "o", 5)], seq_schema)
    new_seq, report = M.carry_over_counters(src_dt, src_seq, tgt_dt, tgt_seq)
    assert {r["ad_sequence_id"]: r["currentnext"] for r in new_seq.collect()} == {21: 500, 22: 900, 23: 5}
    assert {r["ad_sequence_id"]: r["n_sources"] for r in report.collect()} == {21: 2, 22: 1}


def test_aged_facts_use_iso_week_years(spark):
    facts = spark.createDataFrame([(1, 100, D(2013, 12, 30)), (2, 100, D(2018, 1, 1)),
                                   (3, 200, D(2016, 1, 1)), (4, 200, D(2016, 1, 4)),
                                   (5, 300, D(2010, 1, 1)), (6, None, D(2010, 1, 1))],
                                  "fact_acct_id bigint, m_product_id bigint, dateacct date")
    products = spark.createDataFrame([(100, "N"), (200, "N"), (300, "Y")], "m_product_id bigint, isactive string")
    doomed, remaining = C.purge_aged_facts(facts, products, "m_product_id", "dateacct", 2016, scope="product")
    # 2013-12-30 lies in ISO year 2014 and 2016-01-01 in ISO year 2015
    assert sorted(r["fact_acct_id"] for r in doomed.collect()) == [1, 2, 3, 4]
    assert sorted(r["fact_acct_id"] for r in remaining.collect()) == [5, 6]
