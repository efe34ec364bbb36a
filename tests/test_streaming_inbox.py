"""The inbox drain: restarts and redeliveries add nothing, failures stay
retryable and go through once they can."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kontor.streaming.inbox import INBOX_SCHEMA, drain_inbox


def _land(spark, inbox, rows):
    spark.createDataFrame(rows, INBOX_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def _handler(spark, docs, prior):
    sizes = docs.select("path", F.length("content").alias("size"))
    failed = docs.filter(F.col("content").contains("broken")).select("path")
    return {"sizes": sizes}, failed


def _counts(report):
    return {r["table"]: r["rows"] for r in report.collect()}


def test_restart_redelivery_and_retry(spark, scratch_dir):
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    t = dt.datetime(2017, 1, 1)
    _land(spark, inbox, [("in/a.xml", t, "<a/>"), ("in/b.xml", t, "<broken"),
                                      ("other/x.xml", t, "<x/>")])
    first = _counts(drain_inbox(spark, inbox, "in/", out, _handler, ["sizes"]))
    assert first == {"sizes": 2, "processed": 1, "quarantine": 1}

    again = _counts(drain_inbox(spark, inbox, "in/", out, _handler, ["sizes"]))
    # nothing new: only the failed b is tried again
    assert again == {"sizes": 3, "processed": 1, "quarantine": 1}

    # a redelivers unchanged, c is new; the quarantined b is retried and fails again
    _land(spark, inbox, [("in/a.xml", t, "<a/>"), ("in/c.xml", t, "<c/>")])
    second = _counts(drain_inbox(spark, inbox, "in/", out, _handler, ["sizes"]))
    assert second == {"sizes": 5, "processed": 2, "quarantine": 1}

    # a corrected b arrives later and goes through; it supersedes the broken version
    _land(spark, inbox, [("in/b.xml", t + dt.timedelta(days=1), "<b/>")])
    third = _counts(drain_inbox(spark, inbox, "in/", out, _handler, ["sizes"]))
    assert third["processed"] == 3 and third["quarantine"] == 0
    processed = spark.read.parquet(os.path.join(out, "processed"))
    assert processed.groupBy("path", "digest").count().filter("count > 1").count() == 0


def test_a_failure_is_retried_without_new_files(spark, scratch_dir):
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    repaired = []

    def handler(spark, docs, prior):
        ok = docs.filter(F.lit(bool(repaired)) | (F.col("path") == "in/a.xml"))
        return {"shipped": ok.select("path")}, docs.join(ok, "path", "left_anti").select("path")

    _land(spark, inbox, [(f"in/{k}.xml", dt.datetime(2017, 1, 1), "<a/>") for k in "ab"])
    assert _counts(drain_inbox(spark, inbox, "in/", out, handler, ["shipped"])) == {
        "shipped": 1, "processed": 1, "quarantine": 1}
    repaired.append(True)
    for _ in range(2):  # the second run finds nothing left to do
        assert _counts(drain_inbox(spark, inbox, "in/", out, handler, ["shipped"])) == {
            "shipped": 2, "processed": 2, "quarantine": 0}
