"""The next-month order forecast for many months at once.

Instead of reading the history again for every snapshot, each customer's orders are added up
once, month by month, and running totals give the features of every month start.  A customer has
a stored row only for months in which something changed; the months between are filled in when
the rows are used, before they are aggregated, so they are never shuffled.

One aggregate then holds what least squares needs for all months: means and covariances of the
features and the label.  Its size is bounded by the number of months.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.columns import month_index
from shopvalue.operators.cohorts import month_label
from shopvalue.operators.forecast import CUSTOMER, solve_symmetric
from shopvalue.session import checkpointed

GRAINS = ("line", "order")
SHARED = ["recency", "frequency", "quantity_avg", "quantity_total"]
VALUES = [*SHARED, "monetary_line", "monetary_order", "label"]


def running_totals(lines: DataFrame) -> DataFrame:
    """Each customer's totals at the month starts where they change, and the orders of the month.

    History at a month start ends at 00:00 of the day before it, so an order counts from the
    first month start that is at least a day after it.  ``month`` is ``12 * year + month``;
    a row holds until ``until``, the month of the customer's next row (NULL: none).  An order is
    told by its id and time; its total counts once per line and once per order.
    """
    orders = (lines.filter(F.col(CUSTOMER).isNotNull() & F.col("date_created").isNotNull())
              .groupBy(CUSTOMER, "order_id", "date_created")
              .agg(F.sum("total").alias("by_line"), F.max("total").alias("by_order"),
                   F.sum("quantity").alias("quantity"), F.count("quantity").alias("quantities")))
    seen_from = month_index(F.col("date_created") + F.expr("INTERVAL 1 DAY - INTERVAL 0.000001 SECOND")) + 1
    history = ["by_line", "by_order", "quantity", "quantities"]
    entries = F.array(
        F.struct(seen_from.alias("month"), F.col("date_created").alias("last"), F.lit(1).alias("frequency"),
                 *history, F.lit(0).alias("label")),
        F.struct(month_index("date_created").alias("month"), F.lit(None).cast("timestamp_ntz").alias("last"), F.lit(0).alias("frequency"),
                 *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in history], F.lit(1).alias("label")))
    monthly = (orders.select(CUSTOMER, F.inline(entries)).groupBy(CUSTOMER, "month")
               .agg(F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ["frequency", *history, "label"]]))
    months = Window.partitionBy(CUSTOMER).orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        CUSTOMER, "month", F.lead("month").over(months).alias("until"), F.max("last").over(so_far).alias("last"), "label",
        *[F.sum(c).over(so_far).alias(c) for c in ["frequency", *history]])


def features_by_month(totals: DataFrame, first: int, last: int) -> DataFrame:
    """A row for each month from ``first`` to ``last`` and each customer known at its start.

    Columns: the customer, ``month``, the shared features, ``monetary_line``, ``monetary_order``
    and ``label``, the orders placed in the month.
    """
    start, end = F.greatest("month", F.lit(first)), F.least(F.coalesce(F.col("until") - 1, F.lit(last)), F.lit(last))
    filled = (totals.filter((F.col("frequency") > 0) & (start <= end))
              .withColumn("changed", F.col("month")).withColumn("month", F.explode(F.sequence(start, end))))
    day = F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1))
    return filled.select(
        CUSTOMER, "month", F.datediff(day, F.to_date("last")).alias("recency"), "frequency",
        F.try_divide(F.col("quantity").cast("double"), F.col("quantities")).alias("quantity_avg"),
        F.coalesce("quantity", F.lit(0)).alias("quantity_total"),
        F.coalesce(F.col("by_line").cast("double"), F.lit(0.0)).alias("monetary_line"),
        F.coalesce(F.col("by_order").cast("double"), F.lit(0.0)).alias("monetary_order"),
        F.when(F.col("month") == F.col("changed"), F.col("label")).otherwise(0).alias("label"))


def fit_months(rows: DataFrame) -> dict[tuple[int, str], list[float]]:
    """Intercept and coefficients (shared features, then monetary) of each month and grain."""
    values = [F.col(c).cast("double") for c in VALUES]
    pairs = [(i, j) for i in range(len(VALUES)) for j in range(i, len(VALUES))]
    moments = rows.groupBy("month").agg(F.array(*map(F.avg, values)).alias("means"),
                                        F.array(*[F.covar_pop(values[i], values[j]) for i, j in pairs]).alias("products"))
    fits = {}
    for month, means, products in moments.collect():  # one row per month
        spread = np.zeros((len(VALUES), len(VALUES)))
        for (i, j), product in zip(pairs, products):
            spread[i, j] = spread[j, i] = product
        for grain in GRAINS:
            used = [VALUES.index(c) for c in [*SHARED, f"monetary_{grain}"]]
            slopes = solve_symmetric(spread[np.ix_(used, used)], spread[used, -1])
            fits[month, grain] = [means[-1] - float(slopes @ np.array(means)[used]), *map(float, slopes)]
    return fits


def rolling_backtest(lines: DataFrame, since: str = "2019-01") -> DataFrame:
    """Forecast and orders of every month from ``since`` on, for totals counted per line and per order.

    Each month is forecast by a model fitted on the month before it.  Customers without any known
    quantity are left out.  A month without anything to fit on has a NULL forecast and NULL errors.
    """
    spark = lines.sparkSession
    totals = checkpointed(running_totals(lines))
    first = int(since[:4]) * 12 + int(since[5:7])
    last = totals.filter("label > 0").agg(F.max("month")).first()[0] or first - 1
    rows = features_by_month(totals, first - 1, last).filter(F.col("quantity_avg").isNotNull())
    fits = fit_months(rows.filter(F.col("month") < last))
    names = ["intercept", *SHARED, "monetary"]
    models = spark.createDataFrame(
        [(month, grain, *fits.get((month - 1, grain), [None] * len(names))) for month in range(first, last + 1) for grain in GRAINS],
        "month int, revenue_grain string, " + ", ".join(f"b_{n} double" for n in names))
    monetary = F.when(F.col("revenue_grain") == "line", F.col("monetary_line")).otherwise(F.col("monetary_order"))
    forecast = F.col("b_intercept") + F.col("b_monetary") * monetary
    for name in SHARED:
        forecast += F.col(f"b_{name}") * F.col(name)
    miss = F.col("forecast") - F.col("label")
    scored = (rows.join(F.broadcast(models), "month").withColumn("forecast", forecast).groupBy("month", "revenue_grain")
              .agg(F.count("*").alias("customers"), F.sum("forecast").alias("predicted_orders"), F.sum("label").alias("actual_orders"),
                   F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(F.abs(miss)).alias("mae")))
    none = F.lit(0).cast("bigint")
    return (models.select("month", "revenue_grain").join(F.broadcast(scored), ["month", "revenue_grain"], "left")
            .select(month_label(F.col("month")).alias("year_month"), "revenue_grain", F.coalesce("customers", none).alias("customers"),
                    "predicted_orders", F.coalesce("actual_orders", none).alias("actual_orders"), "rmse", "mae"))
