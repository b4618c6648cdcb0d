"""Who a shop's revenue comes from, what first orders lead to, and what to offer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.columns import month_index
from shopvalue.operators.cohorts import month_label
from shopvalue.operators.orders import MONEY_SUM
from shopvalue.session import checkpointed

CUSTOMER = "billing_email"
#: Products of a catalog whose pairs, a million at most, are broadcast.
BROADCAST_PRODUCTS = 1_000
#: Customers scored by one task.
TASK_CUSTOMERS = 20_000


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Each month's revenue and customers, split into new, retained, returned and lapsed ones.

    Orders are summed per customer and month first, so a customer has at most one row for
    each month.  A customer who doesn't order in the month after an active one lapses there.
    """
    months = Window.partitionBy(CUSTOMER).orderBy("month")
    active = (orders.filter(F.col(CUSTOMER).isNotNull() & F.col("date_created").isNotNull())
              .groupBy(CUSTOMER, month_index("date_created").alias("month"))
              .agg(F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("spent"))
              .withColumns({"before": F.lag("month").over(months), "spent_before": F.lag("spent").over(months),
                            "after": F.lead("month").over(months)}))
    kind = (F.when(F.col("before").isNull(), "new").when(F.col("before") == F.col("month") - 1, "retained").otherwise("returned"))
    gain = F.when(kind == "retained", F.col("spent") - F.col("spent_before")).otherwise(F.col("spent"))
    here = F.struct("month", kind.alias("kind"), gain.cast(MONEY_SUM).alias("amount"), "spent")
    gone = F.struct((F.col("month") + 1).alias("month"), F.lit("lapsed").alias("kind"), F.col("spent").alias("amount"),
                    F.lit(0).cast(MONEY_SUM).alias("spent"))
    lapses = F.col("after").isNull() | (F.col("after") > F.col("month") + 1)
    moves = active.select(F.inline(F.when(lapses, F.array(here, gone)).otherwise(F.array(here))))
    names = {"new": "new_revenue", "retained": "retained_change", "returned": "returned_revenue", "lapsed": "lapsed_revenue"}
    parts = [c for kind_, amount in names.items() for c in (
        F.count_if(F.col("kind") == kind_).alias(f"{kind_}_customers"),
        F.coalesce(F.sum(F.when(F.col("kind") == kind_, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias(amount))]
    monthly = moves.groupBy("month").agg(F.sum("spent").cast(MONEY_SUM).alias("revenue"), F.count_if(F.col("kind") != "lapsed").alias("active"), *parts)
    # from here on there is one row for each month
    last = F.max(F.when(F.col("active") > 0, F.col("month")))
    span = monthly.agg(F.min("month").alias("first"), last.alias("last"))
    every = span.select(F.explode(F.sequence("first", "last")).alias("month"))
    found = [c for c in monthly.columns if c not in ("month", "active")]
    return every.join(monthly, "month", "left").select(
        month_label(F.col("month")).alias("year_month"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(monthly.schema[c].dataType).alias(c) for c in found])


def first_product_value(orders: DataFrame, lines: DataFrame, days: int = 365) -> DataFrame:
    """What customers do in the ``days`` after a first order, by the products in that order.

    Customers whose time isn't over by the latest order of the table are left out.
    """
    end = F.col("first.date_created") + F.expr(f"INTERVAL {days} DAY")
    latest = orders.agg(F.max("date_created").alias("latest"))
    known = orders.filter(F.col(CUSTOMER).isNotNull() & F.col("date_created").isNotNull())
    first = (known.groupBy(CUSTOMER).agg(F.min(F.struct("date_created", "order_id")).alias("first"))
             .join(F.broadcast(latest), end <= F.col("latest"))  # one row
             .select(CUSTOMER, F.col("first.order_id").alias("first_order"), end.alias("end")))
    year = (known.join(first, CUSTOMER).filter(F.col("date_created") <= F.col("end"))
            .groupBy("first_order").agg((F.count("*") > 1).alias("returned"), F.coalesce(F.sum("total"), F.lit(0)).alias("revenue")))
    bought = lines.filter(F.col("base_product").isNotNull()).select(F.col("order_id").alias("first_order"), "base_product").distinct()
    return (bought.join(year, "first_order").groupBy("base_product")
            .agg(F.count("*").alias("customers"), F.count_if("returned").alias("returning_customers"), F.sum("revenue").alias("revenue"))
            .select("base_product", "customers", "returning_customers", (F.col("returning_customers") / F.col("customers")).alias("return_rate"),
                    (F.col("revenue").cast("double") / F.col("customers")).alias("revenue_per_customer")))


def next_product_offers(lines: DataFrame, catalog: DataFrame, offers: int = 3) -> DataFrame:
    """For each customer the ``offers`` products that buyers of the same products buy most.

    Similarity of two products is the number of their common buyers over the root of the
    product of their numbers of buyers; a product's score adds its similarities to everything
    the customer has bought.  A customer's products are gathered as a set, which the catalog bounds.

    Most customers buy the same few products, so rows are never dealt by product: the similarities
    go to the customers, who are dealt out in tasks of even size.  Only a catalog too large to
    broadcast its pairs is joined by product.
    """
    products = catalog.select("base_product", F.coalesce(~F.col("discontinued"), F.lit(True)).alias("offered"))
    bought = checkpointed(lines.filter(F.col(CUSTOMER).isNotNull()).join(products, "base_product", "left_semi")
                          .groupBy(CUSTOMER).agg(F.collect_set("base_product").alias("bought")))
    common = checkpointed(bought.select(F.explode("bought").alias("x"), "bought").select("x", F.explode("bought").alias("y"))
                          .groupBy("x", "y").agg(F.count("*").cast("double").alias("n")))
    buyers = common.filter("x = y").select("x", "n")
    similar = (common.filter("x <> y").join(buyers.select("x", F.col("n").alias("n_x")), "x")
               .join(buyers.select(F.col("x").alias("y"), F.col("n").alias("n_y")), "y")
               .join(products.filter("offered").select(F.col("base_product").alias("y")), "y", "left_semi")
               .select("x", "y", (F.col("n") / F.sqrt(F.col("n_x") * F.col("n_y"))).alias("similarity")))
    if catalog.count() <= BROADCAST_PRODUCTS:
        similar = F.broadcast(similar)
    customers = bought.repartition(bought.count() // TASK_CUSTOMERS + 1, CUSTOMER)
    best = Window.partitionBy(CUSTOMER).orderBy(F.desc("score"), "base_product")
    return (customers.select(CUSTOMER, "bought", F.explode("bought").alias("x")).join(similar, "x")
            .filter(~F.array_contains("bought", F.col("y")))
            .groupBy(CUSTOMER, F.col("y").alias("base_product")).agg(F.round(F.sum("similarity"), 6).alias("score"))
            .filter("score > 0").withColumn("offer_rank", F.row_number().over(best))
            .filter(F.col("offer_rank") <= offers).select(CUSTOMER, "offer_rank", "base_product", "score"))
