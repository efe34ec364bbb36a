"""The frames that the steps of an order intake share."""

from __future__ import annotations

from datetime import datetime

from kontor.plans.intake import IntakeRun
from kontor.streaming.inbox import INBOX_SCHEMA


def test_later_steps_do_not_carry_earlier_ones(spark):
    """What a task reports to the driver grows with the steps behind it, so each step starts afresh."""
    # A made-up order.
    order = ("<ORDER><ORDER_HEADER><ORDER_INFO><ORDER_ID>A1</ORDER_ID><ORDER_DATE>1.2.2024</ORDER_DATE></ORDER_INFO></ORDER_HEADER>"
             "<ORDER_ITEM_LIST><ORDER_ITEM><LINE_ITEM_ID>1</LINE_ITEM_ID><QUANTITY>2</QUANTITY></ORDER_ITEM></ORDER_ITEM_LIST></ORDER>")
    files = spark.createDataFrame([("inbox/orders/a.xml", datetime(2024, 2, 1), order)], INBOX_SCHEMA)
    run = IntakeRun(spark, "", files=files)
    steps = [len(df.rdd.toDebugString().splitlines()) for df in (run.parsed, run.items, run.taxes)]
    assert steps[0] == steps[1] == steps[2]
    assert [r["item_pos"] for r in run.taxes.collect()] == [1]
