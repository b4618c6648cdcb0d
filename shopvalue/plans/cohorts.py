"""Cohort retention jobs over the upstream cohort matrix and over the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvalue.operators import cohorts
from shopvalue.plans.inputs import cohort_cells, orders

REPORT_YEARS = ["2018", "2019", "2020", "2021", "2022", "2023"]


def load_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide cohort matrix as one row per cohort and month offset."""
    return cohort_cells(spark, tables_dir)


def cohorts_of_year(spark: SparkSession, tables_dir: str, year: str = "2019") -> DataFrame:
    return cohorts.cohorts_of_year(cohort_cells(spark, tables_dir), year).select(
        "cohort_month", "month_offset", "customers")


def retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.retention_matrix(cohort_cells(spark, tables_dir))


def churn_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.churn_matrix(cohort_cells(spark, tables_dir))


def retention_by_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.retention_by_offset(cohort_cells(spark, tables_dir))


def retention_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.retention_overall(cohort_cells(spark, tables_dir))


def retention_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.retention_by_year(cohort_cells(spark, tables_dir))


def cohort_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates for 2018 to 2023 and for all cohorts together."""
    return cohorts.retention_report(spark, cohort_cells(spark, tables_dir), REPORT_YEARS)


def build_cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = cohorts.build_cohort_matrix(orders(spark, tables_dir, "billing_email", "date_created"))
    return cells.select("cohort_month", "month_offset", "customers")


def order_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention and churn from cohorts built out of the shop's own orders."""
    cells = cohorts.build_cohort_matrix(orders(spark, tables_dir, "billing_email", "date_created"))
    return cohorts.retention_overall(cells, count_cohorts=True).select(
        "retention_rate", "churn_rate", "cohorts")
