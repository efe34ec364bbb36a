"""Purges that write new tables report what they tried, deleted and left."""

from __future__ import annotations

import os

import pytest

from kontor.operators import dispatch
from kontor.plans import cleansing


@pytest.fixture(scope="module")
def snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _report(spark, out):
    return {r["table_name"]: (r["tried"], r["deleted"], r["blocked"])
            for r in spark.read.parquet(os.path.join(out, "purge_report*")).collect()}


def _rows(spark, folder, table):
    return spark.read.parquet(os.path.join(folder, f"{table}*")).count()


def test_partner_sweep_writes_what_is_left(spark, snapshot, scratch_dir):
    verdicts = cleansing.sweep_unreferenced_partners(spark, snapshot, out=scratch_dir).collect()
    n = {v: sum(r["verdict"] == v for r in verdicts) for v in ("kept", "blocked", "deleted")}
    assert _report(spark, scratch_dir) == {"partners": (n["blocked"] + n["deleted"], n["deleted"], n["blocked"])}
    assert _rows(spark, scratch_dir, "partners") == n["kept"] + n["blocked"]


def test_order_purge_reports_both_tables(spark, snapshot, scratch_dir):
    cleansing.purge_old_orders(spark, snapshot, out=scratch_dir)
    report = _report(spark, scratch_dir)
    for table in ("sales_orders", "order_lines"):
        tried, deleted, blocked = report[table]
        assert tried == deleted + blocked
        assert _rows(spark, snapshot, table) - _rows(spark, scratch_dir, table) == deleted > 0


def test_product_purge_leaves_no_dangling_key(spark, snapshot, scratch_dir):
    cleansing.purge_product_dependents(spark, snapshot, out=scratch_dir)
    assert _rows(spark, scratch_dir, "dangling") == 0
    assert set(_report(spark, scratch_dir)) == {"vendor_products", "bom_lines", "products"}


def test_orders_that_notices_name_are_completed(spark):
    links = spark.createDataFrame([("a", 1, "ok"), ("b", 1, "ok"), ("c", None, "no_order"), ("d", 2, "ok")],
                                  "path string, c_order_id bigint, verdict string")
    assert sorted(map(tuple, dispatch.completed_orders(links).collect())) == [(1, 2, "CO"), (2, 1, "CO")]
