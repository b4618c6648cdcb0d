"""Customer lifetime value and its factors.

Three formulas are offered, all on revenue with no margin or discounting:

* basic:       mean monthly spend x mean lifespan in months
* granular:    mean order value x mean monthly order frequency x mean lifespan
* traditional: mean monthly spend x retention rate / churn rate

Line inputs carry ``billing_email``, ``order_id``, ``date_created`` and ``total``,
where ``total`` is the order's total repeated on every line.  ``revenue_grain``
chooses how it is summed: ``"line"`` adds it once per line (an order with three
lines counts three times), ``"order"`` once per order.

Every step is a grouped aggregate with a partial (map-side) stage, so a customer
holding a large share of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.columns import month_index, safe_divide, year_month
from shopvalue.operators.cohorts import build_cohort_matrix, retention_overall
from shopvalue.operators.scalars import combine_rows
from shopvalue.session import checkpointed

CUSTOMER = "billing_email"


def _keyed_lines(lines: DataFrame) -> DataFrame:
    """Lines with a customer and a date; the others have no customer-month."""
    return lines.filter(F.col(CUSTOMER).isNotNull() & F.col("date_created").isNotNull())


def with_year_month(lines: DataFrame) -> DataFrame:
    """Adds ``year_month``, the ``YYYY-MM`` month of ``date_created`` (NULL for no date)."""
    return lines.withColumn("year_month", year_month("date_created"))


def customer_monthly_revenue(lines: DataFrame, revenue_grain: str = "line") -> DataFrame:
    """Revenue per customer and calendar month.

    Lines without a customer or a date are left out.  Returns ``billing_email``,
    ``year_month`` and ``revenue`` (decimal, exact).
    """
    keyed = _keyed_lines(lines).withColumn("year_month", year_month("date_created"))
    if revenue_grain == "line":
        return keyed.groupBy(CUSTOMER, "year_month").agg(F.sum("total").alias("revenue"))
    if revenue_grain == "order":
        per_order = (keyed.groupBy(CUSTOMER, "year_month", "order_id")
                     .agg(F.max("total").alias("total")))
        return per_order.groupBy(CUSTOMER, "year_month").agg(F.sum("total").alias("revenue"))
    raise ValueError("revenue_grain must be 'line' or 'order'")


def avg_monthly_revenue(lines: DataFrame, revenue_grain: str = "line") -> DataFrame:
    """Mean revenue per active customer-month; months without an order do not count."""
    monthly = customer_monthly_revenue(lines, revenue_grain)
    return monthly.agg(F.avg(F.col("revenue").cast("double")).alias("avg_monthly_revenue"),
                       F.count("*").alias("customer_months"))


def customer_lifespan(orders: DataFrame) -> DataFrame:
    """Calendar months from each customer's first to last order.

    NULL customers form one group, as in a SQL ``GROUP BY``.  The lifespan counts
    month boundaries crossed: 31 January to 1 February is 1.
    """
    return (orders.groupBy(CUSTOMER)
            .agg(F.min("date_created").alias("_first"), F.max("date_created").alias("_last"))
            .select(CUSTOMER,
                    F.to_date("_first").alias("first_order_date"),
                    F.to_date("_last").alias("last_order_date"),
                    (month_index("_last") - month_index("_first")).cast("int")
                    .alias("lifespan_months")))


def avg_lifespan(orders: DataFrame) -> DataFrame:
    """Mean customer lifespan in months; one-time buyers count as 0."""
    return customer_lifespan(orders).agg(
        F.avg("lifespan_months").cast("double").alias("lifespan_months"),
        F.count("*").alias("customers"))


def revenue_per_purchase(lines: DataFrame) -> DataFrame:
    """Mean order value: each order's mean line ``total``, averaged over orders.

    All lines count, whatever their customer or date.
    """
    per_order = lines.groupBy("order_id").agg(F.avg(F.col("total").cast("double")).alias("value"))
    return per_order.agg(F.avg("value").alias("revenue_per_purchase"),
                         F.count("*").alias("orders"))


def purchase_frequency(lines: DataFrame) -> DataFrame:
    """Mean number of distinct orders per active customer-month."""
    keyed = _keyed_lines(lines).withColumn("year_month", year_month("date_created"))
    monthly = (keyed.groupBy(CUSTOMER, "year_month")
               .agg(F.count_distinct("order_id").alias("orders")))
    return monthly.agg(F.avg("orders").cast("double").alias("purchase_frequency"),
                       F.count("*").alias("customer_months"))


def basic_clv(lines: DataFrame, orders: DataFrame, revenue_grain: str = "line") -> DataFrame:
    """Mean monthly spend times mean lifespan: ``avg_monthly_revenue``, ``lifespan_months``, ``clv``."""
    spend = avg_monthly_revenue(lines, revenue_grain).select("avg_monthly_revenue")
    life = avg_lifespan(orders).select("lifespan_months")
    return combine_rows(spend, life).select(
        "avg_monthly_revenue", "lifespan_months",
        (F.col("avg_monthly_revenue") * F.col("lifespan_months")).alias("clv"))


def granular_clv(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order value times monthly order frequency times lifespan.

    Both factors of the lines come from one written row per order, customer and month, so the
    lines themselves are read once.
    """
    placed = checkpointed(with_year_month(lines).groupBy("order_id", CUSTOMER, "year_month")
                          .agg(F.sum(F.col("total").cast("double")).alias("total"), F.count("total").alias("lines")))
    value = (placed.groupBy("order_id").agg(safe_divide(F.sum("total"), F.sum("lines")).alias("value"))
             .agg(F.avg("value").alias("revenue_per_purchase")))
    freq = (placed.filter(F.col(CUSTOMER).isNotNull() & F.col("year_month").isNotNull())
            .groupBy(CUSTOMER, "year_month").agg(F.count("order_id").alias("orders"))
            .agg(F.avg("orders").alias("purchase_frequency")))
    life = avg_lifespan(orders).select("lifespan_months")
    return combine_rows(value, freq, life).select(
        "revenue_per_purchase", "purchase_frequency", "lifespan_months",
        (F.col("revenue_per_purchase") * F.col("purchase_frequency") * F.col("lifespan_months"))
        .alias("clv"))


def traditional_clv(lines: DataFrame, retention: DataFrame, revenue_grain: str = "line") -> DataFrame:
    """Mean monthly spend times retention rate over churn rate.

    ``retention`` is a one-row frame with ``retention_rate`` and ``churn_rate``, for
    instance from :func:`shopvalue.operators.cohorts.retention_overall`.  ``clv``
    is NULL when the churn rate is 0; ``retention_pct`` is the rate in percent.
    """
    spend = avg_monthly_revenue(lines, revenue_grain).select("avg_monthly_revenue")
    rates = retention.select("retention_rate", "churn_rate")
    return combine_rows(spend, rates).select(
        "avg_monthly_revenue", "retention_rate", "churn_rate",
        (F.col("avg_monthly_revenue") * safe_divide("retention_rate", "churn_rate")).alias("clv"),
        (F.col("retention_rate") * 100.0).alias("retention_pct"))


def clv_models(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """All three lifetime values at once, as rows ``model, clv``, for lines that only name their order.

    Each line counts its order's total, a NULL total as 0.  Lines are counted per order
    before they meet the orders, so one row per order is shuffled.
    """
    sold = orders.join(lines.groupBy("order_id").agg(F.count("*").alias("lines")), "order_id")
    monthly = (_keyed_lines(sold).groupBy(CUSTOMER, year_month("date_created").alias("year_month"))
               .agg(F.sum(F.coalesce("total", F.lit(0)) * F.col("lines")).cast("double").alias("revenue"),
                    F.count_distinct("order_id").alias("orders")))
    spend = monthly.agg(F.avg("revenue").alias("revenue"), F.avg("orders").alias("frequency"))
    value = sold.agg(F.avg(F.col("total").cast("double")).alias("order_value"))
    life = avg_lifespan(orders).select("lifespan_months")
    rates = retention_overall(build_cohort_matrix(orders))
    factors = combine_rows(spend, value, life, rates)
    models = {"basic": F.col("revenue") * F.col("lifespan_months"),
              "granular": F.col("order_value") * F.col("frequency") * F.col("lifespan_months"),
              "traditional": F.col("revenue") * safe_divide("retention_rate", "churn_rate")}
    return factors.select(F.inline(F.array(*[F.struct(F.lit(m).alias("model"), v.alias("clv")) for m, v in models.items()])))


def customer_value_summary(lines: DataFrame) -> DataFrame:
    """One row per customer: first and last order, orders, active months, revenue,
    mean spend per active month and lifespan in months (line grain)."""
    keyed = _keyed_lines(lines).withColumn("year_month", year_month("date_created"))
    return (keyed.groupBy(CUSTOMER)
            .agg(F.min("date_created").alias("first_order_at"),
                 F.max("date_created").alias("last_order_at"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("year_month").alias("active_months"),
                 F.sum("total").alias("revenue"))
            .withColumn("avg_monthly_revenue", safe_divide("revenue", "active_months"))
            .withColumn("lifespan_months",
                        (month_index("last_order_at") - month_index("first_order_at")).cast("int")))


def monthly_shop_revenue(orders: DataFrame) -> DataFrame:
    """Orders, distinct buyers, revenue and subscription orders per calendar month,
    each order's total counted once."""
    return (orders.filter(F.col("date_created").isNotNull())
            .withColumn("year_month", year_month("date_created"))
            .groupBy("year_month")
            .agg(F.count("*").alias("orders"),
                 F.count_distinct(CUSTOMER).alias("customers"),
                 F.sum("total").alias("revenue"),
                 F.count_if(F.col("is_subscription")).alias("subscription_orders")))


def _orders_per_month(lines: DataFrame, months: list[str] | None) -> tuple[DataFrame, list[str]]:
    """Distinct orders per customer and month, and the months: those given, else all present.

    The months present are bounded by the table's time span.  To list them the counts are
    written first, so the lines behind them are read once.
    """
    per_month = (with_year_month(_keyed_lines(lines)).groupBy(CUSTOMER, "year_month")
                 .agg(F.count_distinct("order_id").alias("orders")))
    if months is None:
        per_month = checkpointed(per_month)
        months = sorted(r[0] for r in per_month.select("year_month").distinct().collect())
    return per_month, months


def monthly_order_counts(lines: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Distinct orders per customer and month, 0 for every month without one.

    ``months`` (``YYYY-MM``) are the months to report, by default every month present; customers
    who ordered only in other months stay, with zeros.  Each customer's months are folded into
    one map, with at most as many entries as the table has months, and every customer's row is
    expanded over the months, so no join of customers with months is needed.
    """
    per_month, months = _orders_per_month(lines, months)
    if not months:
        return per_month.limit(0)
    per_customer = per_month.groupBy(CUSTOMER).agg(
        F.map_from_entries(F.collect_list(F.struct("year_month", "orders"))).alias("_m"))
    return per_customer.select(CUSTOMER, F.explode(F.array(*[F.lit(m) for m in months])).alias("year_month"),
                               "_m").select(CUSTOMER, "year_month",
                                            F.coalesce(F.col("_m")[F.col("year_month")], F.lit(0))
                                            .cast("bigint").alias("orders"))


def monthly_order_matrix(lines: DataFrame, months: list[str] | None = None) -> DataFrame:
    """The same counts in wide form: one row per customer and one column per month
    (named ``YYYY-MM``), 0 where the customer has no order.

    The months are handed to ``pivot`` as its values, so the pivot is one aggregation by
    customer and Spark does not scan for the distinct months itself.
    """
    per_month, months = _orders_per_month(lines, months)
    wide = per_month.groupBy(CUSTOMER).pivot("year_month", months).agg(F.first("orders"))
    return wide.select(CUSTOMER, *[F.coalesce(F.col(f"`{m}`"), F.lit(0)).cast("bigint").alias(m)
                                   for m in months])
