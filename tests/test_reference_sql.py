"""Each query that has reference SQL gives the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from shopvalue.plans.registry import JOBS
from tests.compare import duck_rows, rows_equal, spark_rows
from tests.conftest import data_root, duck

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "shopvalue", "plans", "sql")
WITH_SQL = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def test_every_sql_file_names_a_job():
    assert set(WITH_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, name):
    tables_dir = os.path.join(data_root(), "sf0.01")
    ok, msg = rows_equal(spark_rows(JOBS[name](spark, tables_dir)), duck_rows(duck(tables_dir), _sql(name)))
    assert ok, msg


ODD_CHECKED = ["customer_monthly_revenue", "basic_clv", "basic_clv_order_grain", "granular_clv",
               "customer_lifespan", "product_matrix", "product_pair_counts", "training_set",
               "known_customer_lines", "order_line_reconciliation", "order_line_arrival_lag",
               "merge_order_status", "build_cohort_matrix", "retention_by_year",
               "load_customer_metrics", "upstream_metrics_check", "monthly_order_counts",
               "customer_net_value", "cohort_value_curve", "merge_customer_addresses",
               "products_bought_together", "metric_decile_pairs", "clv_from_named_tables",
               "revenue_bridge", "first_product_value", "next_product_offers"]
