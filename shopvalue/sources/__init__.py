"""Readers for the shop's tables and the jobs that write their clean versions."""

from shopvalue.sources.tables import (
    COHORT_KEY,
    LINE_COLUMNS,
    check_columns,
    latest_lines,
    profiled_products,
    read_cohort_cells,
    read_customer_metrics,
    read_order_headers,
    read_order_lines,
    read_product_catalog,
    read_status_changes,
    read_table,
    table_path,
)

__all__ = [
    "COHORT_KEY",
    "LINE_COLUMNS",
    "check_columns",
    "latest_lines",
    "profiled_products",
    "read_cohort_cells",
    "read_customer_metrics",
    "read_order_headers",
    "read_order_lines",
    "read_product_catalog",
    "read_status_changes",
    "read_table",
    "table_path",
]
