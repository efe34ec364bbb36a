"""Spreadsheet lookups that replace nested loops with equi-joins must give
the same answers as the nested loops."""

from __future__ import annotations

import re


from kontor.operators import sheet_orders as X

PARTNER_SCHEMA = ("c_bpartner_id bigint, name string, isactive string, ad_client_id bigint, "
                  "ad_org_id bigint, billto_bpartner_id bigint")
# Made-up partner names, with umlauts, hyphens, digits, repeats and an inactive row.
PARTNERS = [
    (1, "Nord Ost Schule II", "Y", 1000000, 0, 1000000),
    (2, "Grundschule Süd", "Y", 1000000, 0, 1000000),
    (3, "Grundschule Sued", "Y", 1000000, 1000000, 1000000),
    (4, "Stadtamt 12 Ab", "Y", 1000000, 0, 1000000),
    (5, "Nord-Ost Schule", "N", 1000000, 0, 1000000),
    (6, "Praxis Xy", "Y", 1000001, 0, 1000000),
    (7, "Praxis Xy", "Y", 1000000, 0, 1000000),
    (8, "Praxis Xy", "Y", 1000000, 0, 999),
    (9, "ab", "Y", 1000000, 0, 1000000),
]
SHIP_TO = ["Nord-Ost Schule", "Grundschule Süd", "grundschule s d", "Praxis XY", "12", "Ab",
           "Unbekannt GmbH", None, "Schule"]


def _brute_force(names):
    cands = [p for p in PARTNERS if p[2] == "Y" and p[3] == 1000000 and p[4] in (0, 1000000)
             and p[5] == 1000000]
    out = {}
    for name in names:
        if name is None:
            out[name] = 0, 1000000
            continue
        pattern = "%" + re.sub("[^a-z]", "%", name.lower()) + "%"
        rx = re.compile("^" + re.escape(pattern).replace("%", ".*") + "$", re.S)
        hits = sorted(p[0] for p in cands if rx.match(p[1].lower()))
        out[name] = len(hits), (hits[0] if hits else 1000000)
    return out


def test_partner_names_match_brute_force(spark):
    partners = spark.createDataFrame(PARTNERS, PARTNER_SCHEMA)
    orders = spark.createDataFrame([("f", i, n) for i, n in enumerate(SHIP_TO)],
                                   "file string, first_row int, ship_to_name string")
    got = {r["first_row"]: (r["n_matches"], r["c_bpartner_id"], r["how"])
           for r in X.match_partner_names(orders, partners, 1000000, 1000000, 1000000).collect()}
    expected = _brute_force(SHIP_TO)
    for i, name in enumerate(SHIP_TO):
        n, best = expected[name]
        how = "unique" if n == 1 else ("ambiguous" if n > 1 else "fallback")
        assert got[i] == (n, best, how), name


def test_contacts_by_phone_suffix_and_switchboard(spark):
    # Made-up contacts and phone numbers.
    contacts = spark.createDataFrame([
        (10, 1, "Zentrale", "030 1234", "Y", 1000000, 0),
        (11, 1, "eSelling,", "1234", "Y", 1000000, 0),
        (12, 1, "Frau A", "9", "Y", 1000000, 0),
        (20, 2, "Zentrale", "555", "Y", 1000000, 0),
        (21, 2, "Herr B", "", "Y", 1000000, 0),
        (30, 3, "Herr C", "777", "Y", 1000000, 0),
        (31, 3, "Zentrale", "777", "N", 1000000, 0),
    ], "ad_user_id bigint, c_bpartner_id bigint, name string, phone string, isactive string, "
       "ad_client_id bigint, ad_org_id bigint")
    orders = spark.createDataFrame([("f", 1, "(030) 123-4"), ("f", 2, "keine"), ("f", 3, "777"),
                                    ("f", 4, None)], "file string, first_row int, phone string")
    partners = spark.createDataFrame([("f", 1, 1), ("f", 2, 2), ("f", 3, 3), ("f", 4, 1)],
                                     "file string, first_row int, c_bpartner_id bigint")
    got = {r["first_row"]: (r["ad_user_id"], r["how"])
           for r in X.match_contacts(orders, partners, contacts, 1000000, 1000000, 1000000).collect()}
    assert got == {1: (10, "phone"), 2: (20, "switchboard"), 3: (1000000, "fallback"),
                   4: (10, "switchboard")}


def test_runs_split_on_changing_order_numbers(spark):
    cell = "struct<text string, number double, date date>"

    def row(n, order_no):
        cells = [(None, None, None)] * 26
        cells[0] = (order_no, None, None) if order_no is not None else (None, None, None)
        return ("bestellungen/a.csv", n, cells)

    rows = [("bestellungen/a.csv", 1, [("Bestellnummer", None, None)] + [(None, None, None)] * 25),
            row(2, "A"), row(3, "A"), row(4, "B"), row(5, "A"), row(6, None), row(7, "C")]
    df = spark.createDataFrame(rows, f"file string, row_no int, cells array<{cell}>")
    runs = X.split_orders(X.sheet_rows(df)).select("first_row", "order_no", "n_rows").orderBy("first_row")
    assert [tuple(r) for r in runs.collect()] == [(2, "A", 2), (4, "B", 1), (5, "A", 1)]
