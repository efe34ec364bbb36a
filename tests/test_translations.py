"""Translation exports, made up here: later ones win, broken ones are reported."""

from __future__ import annotations

import datetime as dt
import os

from kontor.plans import labels
from kontor.streaming.inbox import INBOX_SCHEMA
from tests.helpers import write_tables


def export(rows, language="en_US"):
    body = "".join(f'<row id="{i}" trl="{trl}"><value column="Name" original="{own}">{text}</value></row>' for i, trl, own, text in rows)
    return f'<?xml version="1.0"?>\n<translations language="{language}" table="M_Product">{body}</translations>'


def test_labels_from_exports(spark, scratch_dir):
    whole = export([(1, "Y", "Locher", "Punch"), (2, "N", "Stift", "Stift"), (9, "Y", "Alt", "Gone")])
    files = [("a.xml", 1, whole), ("b.xml", 2, export([(1, "Y", "Locher", "Hole punch &amp; more")])),
             ("c.xml", 3, export([(1, "Y", "Locher", "Perforatrice")], "fr_FR")),
             ("cut.xml", 4, export([(3, "Y", "Heft", "Booklet")])[:-20]), ("other.xml", 4, "<orders/>"), ("none.xml", 4, None)]
    root = write_tables(os.path.join(scratch_dir, "snapshot"), {
        "translation_files": spark.createDataFrame([(p, dt.datetime(2017, 1, d), x) for p, d, x in files], INBOX_SCHEMA),
        "products": spark.createDataFrame([(1, "L", "Locher"), (2, "S", "Stift"), (3, "H", "Heft")], "m_product_id long, value string, name string")})
    assert {(r["id"], r["language"], r["column"], r["text"], r["translated"]) for r in labels.read_translations(spark, root).collect()} == {
        (1, "en_US", "Name", "Hole punch & more", True), (2, "en_US", "Name", "Stift", False), (9, "en_US", "Name", "Gone", True),
        (1, "fr_FR", "Name", "Perforatrice", True)}
    assert {r["m_product_id"]: (r["label"], r["translated"]) for r in labels.product_labels(spark, root).collect()} == {
        1: ("Hole punch & more", True), 2: ("Stift", False), 3: ("Heft", False)}
    assert {r["source"] for r in labels.unreadable_translations(spark, root).collect()} == {"cut.xml", "other.xml", "none.xml"}
