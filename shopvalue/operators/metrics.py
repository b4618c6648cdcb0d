"""Per-customer metrics built from the order table, and checks against upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER = "billing_email"
METRICS = ["ltv", "total_order_count", "avg_order_value", "avg_time_between_orders",
           "non_subscription_orders", "subscription_orders"]


def build_customer_metrics(orders: DataFrame) -> DataFrame:
    """One row per customer (NULL left out) from the orders of every status.

    ``ltv`` is the sum of order totals (0 if none), ``avg_order_value`` their mean
    (NULL if none), ``avg_time_between_orders`` the days from the first to the last
    order date over (orders - 1), 0 for one order; subscription and other orders
    are counted by ``is_subscription`` (NULL counts in neither).
    """
    n = F.count("*")
    span = F.datediff(F.to_date(F.max("date_created")), F.to_date(F.min("date_created")))
    return (orders.filter(F.col(CUSTOMER).isNotNull())
            .groupBy(CUSTOMER)
            .agg(F.coalesce(F.sum("total").cast("double"), F.lit(0.0)).alias("ltv"),
                 n.alias("total_order_count"),
                 F.avg(F.col("total").cast("double")).alias("avg_order_value"),
                 F.when(n > 1, span / (n - 1)).otherwise(F.lit(0.0)).cast("double")
                 .alias("avg_time_between_orders"),
                 F.count_if(F.col("is_subscription") == F.lit(False)).alias("non_subscription_orders"),
                 F.count_if(F.col("is_subscription")).alias("subscription_orders")))


def nonzero_ltv_customers(metrics: DataFrame) -> DataFrame:
    """Rows whose ``ltv`` is neither 0 nor NULL; negative values stay."""
    return metrics.filter(F.col("ltv").isNotNull() & (F.col("ltv") != 0))


def upstream_check(upstream: DataFrame, orders: DataFrame) -> DataFrame:
    """Upstream metrics beside order counts and ltv rebuilt from the orders.

    One row per address in either side (a full outer join on the address, both
    sides one row per address); ``orders_match`` is NULL for addresses missing
    upstream.
    """
    rebuilt = (orders.filter(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER)
               .agg(F.count("*").alias("orders"),
                    F.coalesce(F.sum("total").cast("double"), F.lit(0.0)).alias("ltv")))
    up = upstream.select(CUSTOMER, F.col("total_order_count").alias("upstream_orders"),
                         F.col("ltv").alias("upstream_ltv"), F.lit(True).alias("_up"))
    j = up.join(rebuilt, CUSTOMER, "full_outer")
    return j.select(CUSTOMER,
                    F.coalesce("_up", F.lit(False)).alias("in_upstream"),
                    "upstream_orders",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "upstream_ltv",
                    F.coalesce("ltv", F.lit(0.0)).alias("ltv"),
                    (F.col("upstream_orders") == F.coalesce("orders", F.lit(0))).alias("orders_match"))
