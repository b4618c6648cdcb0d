"""Reported model results, computed again from the tables that they summarise."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shopvalue.operators.metrics import METRICS
from shopvalue.plans import forecast, metrics, products
from shopvalue.plans.inputs import clean_lines

FEATURES = ["recency", "frequency", "monetary", "quantity_avg", "quantity_total"]


@pytest.fixture(scope="module")
def tables_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def predictions(spark, tables_dir):
    return forecast.order_model_predictions(spark, tables_dir).toPandas()


def test_predictions_are_the_least_squares_fit_of_the_training_rows(spark, tables_dir, predictions):
    rows = forecast.training_set(spark, tables_dir).select("billing_email", *FEATURES).toPandas().merge(predictions, on="billing_email")
    x = np.column_stack([np.ones(len(rows)), rows[FEATURES].astype(float)])
    train = (rows["split"] == "train").to_numpy()
    best, *_ = np.linalg.lstsq(x[train], rows["label"].to_numpy(float)[train], rcond=None)
    assert len(rows) == len(predictions) and np.allclose(x @ best, rows["prediction"], atol=1e-6)
    found = {r.term: r.coefficient for r in forecast.order_model_coefficients(spark, tables_dir).collect()}
    assert np.allclose([found[t] for t in ["intercept", *FEATURES]], best, atol=1e-6)


def test_errors_and_totals_follow_from_the_predictions(spark, tables_dir, predictions):
    miss = (predictions["prediction"] - predictions["label"]).groupby(predictions["split"])
    rmse, mae = miss.apply(lambda e: float(np.sqrt((e ** 2).mean()))), miss.apply(lambda e: float(e.abs().mean()))
    for row in forecast.regression_metrics(spark, tables_dir).collect():
        assert (row["rows"], row.rmse, row.mae) == (miss.size()[row.split], pytest.approx(rmse[row.split]), pytest.approx(mae[row.split]))
    customers = forecast.forecast_customer_orders(spark, tables_dir).toPandas()
    total = forecast.forecast_total_orders(spark, tables_dir).first()
    assert total.customers == len(customers) and total.predicted_orders == pytest.approx(customers["prediction"].sum())
    assert total.test_rmse == pytest.approx(rmse["test"]) and total.train_mae == pytest.approx(mae["train"])


def test_backtest_sets_each_forecast_beside_the_orders_of_the_month(spark, tables_dir):
    lines = clean_lines(spark, tables_dir, "order_id", "billing_email", "date_created").toPandas()
    placed = lines[lines["date_created"].dt.strftime("%Y-%m") == "2024-03"].groupby("billing_email")["order_id"].nunique()
    forecasts = forecast.forecast_customer_orders(spark, tables_dir).toPandas().set_index("billing_email")["prediction"]
    rows = forecast.forecast_backtest(spark, tables_dir).toPandas().set_index("billing_email")
    assert set(rows.index) == set(forecasts.index) and rows.index.is_unique
    assert (rows["actual_orders"] == placed.reindex(rows.index, fill_value=0)).all() and rows["actual_orders"].sum() > 0
    assert np.allclose(rows["prediction"], forecasts[rows.index], equal_nan=True)
    assert np.allclose(rows["error"], rows["prediction"] - rows["actual_orders"], equal_nan=True)


def test_fit_tables_follow_from_the_training_rows(spark, tables_dir):
    rows = forecast.training_set(spark, tables_dir).toPandas().merge(forecast.train_test_split(spark, tables_dir).toPandas(), on="billing_email")
    rows = rows[rows["split"] == "train"].dropna()
    x, y = rows[FEATURES].to_numpy(float), rows["label"].to_numpy(float)
    best, *_ = np.linalg.lstsq(x, y, rcond=None)
    squares = ((y - x @ best) ** 2).sum()
    spread = np.sqrt(squares / (len(y) - len(FEATURES)) * np.diag(np.linalg.inv(x.T @ x)))
    found = {r.feature: r for r in forecast.ols_coefficients(spark, tables_dir).collect()}
    assert [found[f].coefficient for f in FEATURES] == pytest.approx(best, rel=1e-5)
    assert [found[f].std_err for f in FEATURES] == pytest.approx(spread, rel=1e-5)
    fit = forecast.ols_fit_statistics(spark, tables_dir).first()
    assert (fit.n, fit.r_squared) == (len(y), pytest.approx(1 - squares / (y ** 2).sum()))
    assert 0 < forecast.ols_residual_diagnostics(spark, tables_dir).first().durbin_watson < 4


def test_segment_profile_holds_the_means_of_the_segments(spark, tables_dir):
    units = products.product_matrix(spark, tables_dir).toPandas()
    segments = products.kmeans_segments(spark, tables_dir).toPandas()
    means = units.merge(segments, on="billing_email").drop(columns="billing_email").astype(float).groupby("segment").mean()
    profile = products.kmeans_profile(spark, tables_dir).collect()
    assert len(profile) == means.size
    assert all(r.mean_units == round(means.loc[r.segment, r.feature]) for r in profile)


def test_factorisation_profiles_hold_the_means_of_their_segments(spark, tables_dir):
    upstream = metrics.nonzero_ltv_customers(spark, tables_dir).toPandas()
    segments = metrics.nmf_segments(spark, tables_dir).toPandas()
    means = upstream.merge(segments, on="billing_email").groupby("segment", dropna=False)[METRICS].mean()
    profile = metrics.nmf_profile(spark, tables_dir).collect()
    assert len(profile) == means.size
    for row in profile:
        expected = means.loc[np.nan if row.segment is None else row.segment, row.feature]
        assert row.mean_value == pytest.approx(round(expected))
    report = metrics.nmf_fit_report(spark, tables_dir).first()
    assert report.converged and report.customers == segments["segment"].notna().sum() and report.left_out == segments["segment"].isna().sum()


def test_factorisation_profile_from_orders_covers_every_paying_customer(spark, tables_dir):
    built = metrics.build_customer_metrics(spark, tables_dir).toPandas()
    built = built[built["ltv"].notna() & (built["ltv"] != 0)]
    rows = [r for r in metrics.nmf_profile_from_orders(spark, tables_dir).collect() if r.feature == "total_order_count"]
    assert sum(r.customers for r in rows) == len(built)
    orders = sum(r.mean_value * r.customers for r in rows)
    assert orders == pytest.approx(built["total_order_count"].sum(), abs=0.5 * len(built))
