"""The order status table under repeated and shuffled changes.  All orders here are made up."""

from __future__ import annotations

import datetime as dt

from shopvalue.operators import quality


def test_status_changes_may_come_again_and_in_any_order(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    orders = spark.createDataFrame([(1, "processing"), (2, "failed")], "order_id bigint, status string")
    changes = [(10, 1, "completed", day(3)), (11, 1, "refunded", day(5)), (12, 1, "on-hold", day(5)), (13, 3, "pending", day(1))]
    feed = lambda rows: spark.createDataFrame(rows, "change_id bigint, order_id bigint, status string, changed_at timestamp_ntz")

    def after(*parts):
        table = quality.order_status_table(orders)
        for part in parts:
            table = quality.upsert_status(table, feed(part))
        return sorted(map(tuple, quality.current_status(table).collect()))

    once = after(changes)
    assert once == [(1, "on-hold", day(5), "processing", True, 3), (2, "failed", None, "failed", True, 0),
                    (3, "pending", day(1), None, False, 1)]
    assert after(changes, changes) == after(changes[2:], changes[:3]) == after(changes[::-1], []) == once
