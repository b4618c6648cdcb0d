"""Next-month order forecast jobs.

The model is trained at snapshot 2024-02-01 (history to 2024-01-31 00:00, label
= orders in February 2024) on the train share of a seeded 75/25 split (seed 99),
then scores features rebuilt at 2024-03-01 to forecast March 2024.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators import forecast as fc
from shopvalue.operators import inference, rolling
from shopvalue.operators.scalars import combine_rows
from shopvalue.plans.inputs import clean_lines
from shopvalue.session import checkpointed

TRAIN_SNAPSHOT = dt.date(2024, 2, 1)
SCORE_SNAPSHOT = dt.date(2024, 3, 1)
TEST_SIZE = 0.25
SEED = 99
CUSTOMER = "billing_email"
FEATURE_LINE_COLUMNS = ("order_id", "billing_email", "date_created", "total", "quantity")


def _lines(spark, tables_dir):
    return clean_lines(spark, tables_dir, *FEATURE_LINE_COLUMNS)


def history_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines placed by 2024-01-31 00:00, the feature history of the forecast."""
    return fc.history_lines(clean_lines(spark, tables_dir), TRAIN_SNAPSHOT)


def known_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.known_customer_lines(clean_lines(spark, tables_dir), TRAIN_SNAPSHOT)


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.rfm_features(_lines(spark, tables_dir), TRAIN_SNAPSHOT)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.training_set(_lines(spark, tables_dir), TRAIN_SNAPSHOT).select(
        CUSTOMER, *fc.FEATURES, "label")


def next_month_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.training_set(_lines(spark, tables_dir), TRAIN_SNAPSHOT).select(CUSTOMER, "label")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.train_test_split(training_set(spark, tables_dir), CUSTOMER, TEST_SIZE, SEED).select(
        CUSTOMER, "split")


def _fitted(spark, tables_dir, *later, fit_intercept: bool = True):
    """The model, the split training set, and the customers at each ``later`` snapshot.

    All of them are read from one table of features, written once.
    """
    rows = checkpointed(fc.training_sets(_lines(spark, tables_dir), [TRAIN_SNAPSHOT, *later]))
    at = lambda day: rows.filter(F.col("snapshot") == F.lit(day)).drop("snapshot")
    data = fc.train_test_split(at(TRAIN_SNAPSHOT), CUSTOMER, TEST_SIZE, SEED)
    model = fc.fit_least_squares(data.filter(F.col("split") == "train"), fc.FEATURES, "label", fit_intercept=fit_intercept)
    return model, data, *map(at, later)


def order_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, data = _fitted(spark, tables_dir)
    return fc.score(data, model).select(CUSTOMER, "split", "label", "prediction")


def order_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of the next-month order model."""
    model, _ = _fitted(spark, tables_dir)
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.regression_metrics(order_model_predictions(spark, tables_dir))


def forecast_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March 2024 order forecast per customer seen by 2024-02-29 00:00."""
    model, _, known = _fitted(spark, tables_dir, SCORE_SNAPSHOT)
    return fc.score(known, model).select(CUSTOMER, *fc.FEATURES, "prediction")


def forecast_total_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total forecast orders of known customers in March 2024, with hold-out errors."""
    model, data, known = _fitted(spark, tables_dir, SCORE_SNAPSHOT)
    total = (fc.score(known, model).filter(F.col("prediction").isNotNull())
             .agg(F.count("*").alias("customers"), F.sum("prediction").alias("predicted_orders")))
    metrics = fc.regression_metrics(fc.score(data, model))
    errors = metrics.agg(
        *[F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}")
          for m in ("rmse", "mae") for s in ("train", "test")])
    return combine_rows(total, errors).select("customers", "predicted_orders", "train_rmse",
                                              "test_rmse", "train_mae", "test_mae")


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast customer's March 2024 prediction beside the orders actually placed."""
    model, _, known = _fitted(spark, tables_dir, SCORE_SNAPSHOT)
    return fc.score(known, model).select(
        CUSTOMER, "prediction", F.col("label").alias("actual_orders"),
        (F.col("prediction") - F.col("label")).alias("error"))


def _ols(spark, tables_dir):
    """The train customers and their fit without an intercept."""
    model, data = _fitted(spark, tables_dir, fit_intercept=False)
    return data.filter(F.col("split") == "train"), model


def ols_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient table of the no-intercept fit on the train customers."""
    return inference.coefficient_table(spark, *_ols(spark, tables_dir), "label")


def ols_fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inference.fit_statistics(spark, *_ols(spark, tables_dir), "label")


def ols_residual_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inference.residual_diagnostics(spark, *_ols(spark, tables_dir), "label", CUSTOMER)


def rolling_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-month forecast replayed for every month since January 2019, beside the orders placed."""
    return rolling.rolling_backtest(_lines(spark, tables_dir), since="2019-01")
