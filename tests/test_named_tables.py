"""Jobs on catalog tables that have their own names and columns."""

from __future__ import annotations

import pytest

from shopvalue.plans import clv
from shopvalue.sources.catalog import NamedTables
from shopvalue.sources.tables import read_table
from tests.compare import rows_equal, spark_rows


@pytest.fixture
def shop(spark, sf0001) -> NamedTables:
    lines, orders = read_table(spark, sf0001, "order_lines"), read_table(spark, sf0001, "order_headers")
    lines.withColumnsRenamed({"billing_email": "buyer", "total": "order value"}).createOrReplaceTempView("other_lines")
    orders.select("billing_email", "date_created").createOrReplaceTempView("other_orders")
    return NamedTables({"order_lines": "other_lines", "order_headers": "other_orders"},
                       {"order_lines": {"billing_email": "buyer", "total": "order value"}})


def test_jobs_take_named_tables_in_place_of_a_folder(spark, sf0001, shop):
    for job in (clv.basic_clv, clv.granular_clv, clv.customer_monthly_revenue):
        ok, message = rows_equal(spark_rows(job(spark, shop)), spark_rows(job(spark, sf0001)))
        assert ok, message


def test_missing_tables_and_columns_are_named(spark, shop):
    with pytest.raises(ValueError, match="cohort_counts"):
        clv.traditional_clv(spark, shop)
    with pytest.raises(ValueError, match="other_lines has no column purchaser"):
        clv.basic_clv(spark, NamedTables(shop.names, {"order_lines": {"billing_email": "purchaser"}}))
    with pytest.raises(ValueError, match="status"):
        read_table(spark, shop, "order_headers")
        clv.orders(spark, shop, "status")
