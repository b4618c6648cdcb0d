"""What orders are worth once refunds and unpaid orders are taken out, and who placed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.columns import month_index
from shopvalue.operators.cohorts import month_label
from shopvalue.session import checkpointed

PAID = ("completed", "processing", "refunded")
MONEY_SUM = "decimal(28,2)"


def net_values(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` with ``paid``, ``gross`` and ``refunds`` (negative) of each order.

    The latest change (greatest ``changed_at``, ties to the greater ``change_id``) decides
    whether an order is paid; all its refunds count, whatever followed.  Changes are dealt by
    order once, which serves both the removal of repeated events and the sums.
    """
    per_order = (changes.repartition("order_id").dropDuplicates(["order_id", "change_id"])
                 .groupBy("order_id")
                 .agg(F.max_by("status", F.struct("changed_at", "change_id")).alias("current"),
                      F.sum(F.when(F.col("status") == "refunded", F.col("total"))).alias("refunded")))
    paid = F.coalesce("current", "status").isin(*PAID) & F.col("total").isNotNull()
    amount = lambda value: F.when(F.col("paid"), F.coalesce(value, F.lit(0))).otherwise(0).cast(MONEY_SUM)
    return (orders.join(per_order, "order_id", "left").withColumn("paid", paid)
            .withColumns({"gross": amount("total"), "refunds": amount("refunded")})
            .drop("current", "refunded"))


def customer_net_value(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders, paid orders, gross revenue, refunds and net revenue per address as typed."""
    total = lambda name: F.sum(name).cast(MONEY_SUM)
    return (net_values(orders.filter(F.col("billing_email").isNotNull()), changes)
            .groupBy("billing_email")
            .agg(F.count("*").alias("orders"), F.count_if("paid").alias("paid_orders"),
                 total("gross").alias("gross_revenue"), total("refunds").alias("refunds"))
            .withColumn("net_revenue", (F.col("gross_revenue") + F.col("refunds")).cast(MONEY_SUM)))


def cohort_value_curve(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Net revenue per acquisition month and month since then, and its running sum per customer.

    Orders are summed per customer and month before a customer's first month is looked up, so
    a customer with very many orders is a few dozen rows there.
    """
    last = orders.agg(F.max(month_index("date_created"))).first()[0]
    cohort = Window.partitionBy("cohort")
    cells = (net_values(orders.filter(F.col("billing_email").isNotNull()), changes)
             .groupBy("billing_email", month_index("date_created").alias("month"))
             .agg(F.sum(F.col("gross") + F.col("refunds")).alias("net"))
             .withColumn("cohort", F.min("month").over(Window.partitionBy("billing_email")))
             .groupBy("cohort", (F.col("month") - F.col("cohort")).cast("int").alias("month_offset"))
             .agg(F.sum("net").alias("net"), F.count("*").alias("customers")))
    cells = checkpointed(cells)
    offsets = F.sequence(F.lit(0), (F.lit(last) - F.col("cohort")).cast("int"))
    grid = cells.filter("month_offset = 0").select(
        "cohort", F.col("customers").alias("cohort_size"), F.explode(offsets).alias("month_offset"))
    return (grid.join(cells.drop("customers"), ["cohort", "month_offset"], "left")
            .withColumn("net_revenue", F.coalesce("net", F.lit(0)).cast(MONEY_SUM))
            .select(month_label(F.col("cohort")).alias("cohort_month"),
                    "month_offset", "cohort_size", "net_revenue",
                    (F.sum("net_revenue").over(cohort.orderBy("month_offset")).cast("double")
                     / F.col("cohort_size")).alias("cumulative_value")))


def customer_address(typed: Column) -> Column:
    """An address without white space at its ends and with A-Z in lower case; NULL if nothing is left."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.nullif(F.translate(F.btrim(typed, F.lit(" \t\r\n")), upper, upper.lower()), F.lit(""))


def address_table(orders: DataFrame) -> DataFrame:
    """Each address as typed with its ``customer_email`` and the totals of its orders."""
    return (orders.groupBy("billing_email")
            .agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"),
                 F.min("date_created").alias("first_order_at"), F.max("date_created").alias("last_order_at"))
            .withColumn("customer_email", customer_address(F.col("billing_email")))
            .filter(F.col("customer_email").isNotNull()))


def merge_addresses(addresses: DataFrame) -> DataFrame:
    """One row per customer from an :func:`address_table`."""
    return (addresses.groupBy("customer_email")
            .agg(F.count("*").alias("addresses"), F.sum("orders").alias("orders"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                 F.min("first_order_at").alias("first_order_at"), F.max("last_order_at").alias("last_order_at"))
            .withColumn("lifespan_months", (month_index("last_order_at") - month_index("first_order_at")).cast("int")))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Orders that hold both of two products, and how much more often than by chance (``lift``).

    An order holds at most as many products as the shop sells, so its pairs stay few.
    """
    sold = checkpointed(lines.filter(F.col("base_product").isNotNull())
                        .select("order_id", "base_product").distinct())
    n_orders = sold.agg(F.count_distinct("order_id")).first()[0]
    per_product = sold.groupBy("base_product").agg(F.count("*").alias("n"))
    first = sold.select("order_id", F.col("base_product").alias("product_x"))
    second = sold.select("order_id", F.col("base_product").alias("product_y"))
    both = (first.join(second, "order_id").filter("product_x < product_y")
            .groupBy("product_x", "product_y").agg(F.count("*").alias("orders_both")))
    return (both.join(per_product.toDF("product_x", "orders_x"), "product_x")
            .join(per_product.toDF("product_y", "orders_y"), "product_y")
            .select("product_x", "product_y", "orders_both", "orders_x", "orders_y",
                    (F.col("orders_both").cast("double") * n_orders
                     / (F.col("orders_x").cast("double") * F.col("orders_y"))).alias("lift")))
