"""Jobs on where revenue comes from and how customers can be won and kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvalue.operators import clv, growth, segments
from shopvalue.operators.products import product_matrix
from shopvalue.plans.inputs import clean_lines, orders, products
from shopvalue.session import checkpointed
from shopvalue.sources import tables


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in revenue by new, retained, returned and lapsed customers."""
    return growth.revenue_bridge(orders(spark, tables_dir, "billing_email", "date_created", "total"))


def first_product_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers and first-year revenue by the products of the first order."""
    heads = orders(spark, tables_dir, "order_id", "billing_email", "date_created", "total")
    return growth.first_product_value(heads, clean_lines(spark, tables_dir, "order_id", "base_product"))


def next_product_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three products to offer each customer next."""
    return growth.next_product_offers(clean_lines(spark, tables_dir, "billing_email", "base_product"),
                                      tables.read_product_catalog(spark, tables_dir))


def segment_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a customer of each of the four product-mix segments is worth."""
    slugs = sorted(products(spark, tables_dir))
    lines = checkpointed(clean_lines(spark, tables_dir, "billing_email", "date_created", "total", "base_product", "quantity"))
    matrix = checkpointed(product_matrix(lines, slugs))
    return segments.segment_values(matrix, slugs, clv.customer_monthly_revenue(lines),
                                   clv.customer_lifespan(orders(spark, tables_dir, "billing_email", "date_created")))
