"""Cohort retention and churn.

Cohort inputs are in long form, one row per cohort and month offset with
``cohort_month``, ``month_offset``, ``customers`` and ``cohort_size`` (see
:func:`shopvalue.sources.tables.cohort_cells`).  A cell's retention is
``customers / cohort_size``: relative to the cohort's starting size, NULL when the
cell is NULL or the size is 0.

The retention rate is a mean of means: for every offset >= 1 the unweighted mean
over cohorts of the non-NULL retention values, then the mean of those per-offset
means.  It is not weighted by cohort size, and offset 0 (always 1) is left out.  A
flat mean over all cells gives a different number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopvalue.functions.columns import month_index, safe_divide

CUSTOMER = "billing_email"


def with_retention(cells: DataFrame) -> DataFrame:
    return cells.withColumn("retention", safe_divide("customers", "cohort_size"))


def cohorts_of_year(cells: DataFrame, year: str) -> DataFrame:
    """Cells of the cohorts whose label starts with ``year``."""
    return cells.filter(F.col("cohort_month").startswith(str(year)))


def retention_matrix(cells: DataFrame) -> DataFrame:
    return with_retention(cells).select("cohort_month", "month_offset", "retention")


def churn_matrix(cells: DataFrame) -> DataFrame:
    """One minus retention, cell by cell; NULL where retention is NULL."""
    return with_retention(cells).select("cohort_month", "month_offset",
                                        (F.lit(1.0) - F.col("retention")).alias("churn"))


def retention_by_offset(cells: DataFrame) -> DataFrame:
    """Unweighted mean retention over cohorts per offset >= 1, with churn and the
    number of cohorts averaged; offsets without any value get no row."""
    return (with_retention(cells)
            .filter((F.col("month_offset") >= 1) & F.col("retention").isNotNull())
            .groupBy("month_offset")
            .agg(F.avg("retention").alias("retention"), F.count("*").alias("cohorts"))
            .select("month_offset", "retention", (F.lit(1.0) - F.col("retention")).alias("churn"),
                    "cohorts"))


def _rates(cells: DataFrame, by: list[str], count_cohorts: bool = False) -> DataFrame:
    per_offset = (with_retention(cells)
                  .groupBy(*by, "month_offset")
                  .agg(F.avg(F.when(F.col("month_offset") >= 1, F.col("retention")))
                       .alias("offset_mean"),
                       F.count_distinct(F.when(F.col("month_offset") == 0, F.col("cohort_month")))
                       .alias("_starts")))
    extra = [F.sum("_starts").alias("cohorts")] if count_cohorts else []
    return (per_offset.groupBy(*by).agg(F.avg("offset_mean").alias("retention_rate"), *extra)
            .withColumn("churn_rate", F.lit(1.0) - F.col("retention_rate")))


def retention_overall(cells: DataFrame, count_cohorts: bool = False) -> DataFrame:
    """One row: ``retention_rate`` over all cohorts and ``churn_rate = 1 - retention_rate``.

    With ``count_cohorts`` the row also holds ``cohorts``, the number of cohorts with
    an offset-0 cell, taken in the same aggregate.
    """
    return _rates(cells, [], count_cohorts)


def retention_by_year(cells: DataFrame) -> DataFrame:
    """The rates per acquisition year (the label's first four characters).

    A year whose cohorts have no value at offset >= 1 gets NULL rates.
    """
    return _rates(cells.withColumn("year", F.substring("cohort_month", 1, 4)), ["year"]) \
        .select("year", "retention_rate", "churn_rate")


def retention_report(spark: SparkSession, cells: DataFrame, years: list[str]) -> DataFrame:
    """Rates for each listed year and an ``overall`` row over every cohort.

    Listed years without cohorts get NULL rates.  The year list is a parameter of a
    few entries, so it is joined as a broadcast table.
    """
    wanted = spark.createDataFrame([(str(y), i) for i, y in enumerate(years)],
                                   "period string, _pos int")
    yearly = retention_by_year(cells).withColumnRenamed("year", "period")
    listed = wanted.join(F.broadcast(yearly), "period", "left")
    overall = retention_overall(cells).select(F.lit("overall").alias("period"),
                                              F.lit(len(years)).alias("_pos"),
                                              "retention_rate", "churn_rate")
    return (listed.select("period", "_pos", "retention_rate", "churn_rate")
            .unionByName(overall).orderBy("_pos").drop("_pos"))


def month_label(m):
    """Text ``YYYY-MM`` of a month index ``12 * year + month``."""
    return F.format_string("%04d-%02d", F.floor((m - 1) / 12).cast("int"),
                           ((m - 1) % 12 + 1).cast("int"))


def build_cohort_matrix(orders: DataFrame, fill: str = "observed") -> DataFrame:
    """Distinct active customers per acquisition month and month offset.

    A customer's cohort is the month of their earliest order (NULL customers are
    left out).  Each customer is first reduced to the set of months in which they
    ordered: one shuffle by customer, and a set never holds more entries than the
    table has months, so a customer with a huge share of orders stays small.

    ``fill`` decides empty cells: ``"observed"`` gives 0 up to the table's latest
    month and no row after it; ``"null"`` leaves months without a buyer out
    (absent, i.e. NULL in the wide form); ``"zero"`` gives every cohort the same
    width as the oldest one, with 0 also after the latest month.

    Returns ``cohort_month``, ``month_offset``, ``customers`` and ``cohort_size``.
    """
    if fill not in ("observed", "null", "zero"):
        raise ValueError("fill must be 'observed', 'null' or 'zero'")
    active = (orders.filter(F.col(CUSTOMER).isNotNull() & F.col("date_created").isNotNull())
              .groupBy(CUSTOMER)
              .agg(F.collect_set(month_index("date_created")).alias("months"))
              .select(F.array_min("months").alias("cohort"), "months"))
    counts = (active.select("cohort", F.explode("months").alias("m"))
              .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset"))
              .agg(F.count("*").alias("customers")))
    return cohort_grid(counts, fill)


def cohort_grid(counts: DataFrame, fill: str = "observed") -> DataFrame:
    """Cells from counts ``(cohort, month_offset, customers)`` keyed by month index.

    Fills the grid as :func:`build_cohort_matrix` describes and adds the size.  The
    table's latest month is the latest month with a buyer.  ``counts`` is read once:
    each cohort's non-empty cells are gathered into a map from offset to customers
    (never more entries than the table has months), and the grid is generated from
    that map, so no join re-reads the counts or the order table behind them.
    """
    if fill not in ("observed", "null", "zero"):
        raise ValueError("fill must be 'observed', 'null' or 'zero'")
    per_cohort = (counts.filter(F.col("customers") > 0)
                  .groupBy("cohort")
                  .agg(F.map_from_entries(F.collect_list(F.struct(
                           F.col("month_offset").cast("bigint").alias("k"),
                           F.col("customers").cast("bigint").alias("v")))).alias("_cells"),
                       F.max(F.col("month_offset").cast("bigint")).alias("_span"))
                  .withColumn("cohort_size", F.col("_cells")[F.lit(0).cast("bigint")])
                  .filter(F.col("cohort_size").isNotNull()))
    if fill == "null":
        cells = per_cohort.select("cohort", "cohort_size",
                                  F.explode("_cells").alias("month_offset", "customers"))
    else:
        # one row per acquisition month, so this window over the whole frame stays tiny
        everything = Window.partitionBy()
        last = F.max(F.col("cohort").cast("bigint") + F.col("_span")).over(everything)
        width = (last - F.col("cohort")) if fill == "observed" \
            else (last - F.min(F.col("cohort").cast("bigint")).over(everything))
        cells = (per_cohort
                 .select("cohort", "cohort_size", "_cells", width.alias("_width"))
                 .select("cohort", "cohort_size", "_cells",
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_width")))
                         .alias("month_offset"))
                 .withColumn("customers",
                             F.coalesce(F.col("_cells")[F.col("month_offset")], F.lit(0).cast("bigint"))))
    return cells.select(month_label(F.col("cohort")).alias("cohort_month"),
                        F.col("month_offset").cast("int"),
                        F.col("customers").cast("bigint"),
                        F.col("cohort_size").cast("bigint"))
