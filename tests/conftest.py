"""Shared fixtures: one local Spark session, table folders and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopvalue.session import WORK_DIR, build_session

SHOP_TABLES = ["order_lines", "order_headers", "order_status_changes", "customer_metrics",
               "cohort_counts", "product_catalog", "orders", "lineitem"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shopvalue-test-")
    session = build_session(master="local[8]", app_name="shopvalue-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g",
                                  "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                  WORK_DIR: os.path.join(scratch, "work")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
