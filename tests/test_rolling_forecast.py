"""The forecast of many months at once against the single-month features and dense least squares."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopvalue.operators import forecast, rolling
from shopvalue.plans.forecast import rolling_forecast_backtest
from shopvalue.plans.inputs import clean_lines
from tests.conftest import data_root

COLUMNS = ["order_id", "billing_email", "date_created", "total", "quantity"]
SNAPSHOTS = [dt.date(2018, 2, 1), dt.date(2019, 12, 1), dt.date(2020, 1, 1), dt.date(2024, 3, 1)]


def index(day: dt.date) -> int:
    return 12 * day.year + day.month


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request) -> str:
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables")
    return folder


def single_month(lines, day, grain):
    rows = forecast.training_set(lines, day, revenue_grain=grain).toPandas().astype({"monetary": float}).set_index("billing_email").sort_index()
    return rows[[*rolling.SHARED, "monetary", "label"]].astype(float)


def test_running_totals_give_the_features_of_each_month(spark, tables_dir):
    lines = clean_lines(spark, tables_dir, *COLUMNS).cache()
    every = rolling.features_by_month(rolling.running_totals(lines), index(SNAPSHOTS[0]), index(SNAPSHOTS[-1])).cache()
    for day in SNAPSHOTS:
        got = every.filter(F.col("month") == index(day)).toPandas().set_index("billing_email").sort_index()
        for grain in rolling.GRAINS:
            expected = single_month(lines, day, grain)
            found = got[[*rolling.SHARED, f"monetary_{grain}", "label"]].astype(float)
            assert list(found.index) == list(expected.index) and np.allclose(found, expected, equal_nan=True)


def test_each_month_is_forecast_by_the_fit_of_the_month_before(spark, tables_dir):
    lines = clean_lines(spark, tables_dir, *COLUMNS).cache()
    rows = {(r.year_month, r.revenue_grain): r for r in rolling_forecast_backtest(spark, tables_dir).collect()}
    assert len(rows) == 2 * (index(dt.date(2024, 3, 1)) - index(dt.date(2019, 1, 1)) + 1)
    for before, month in ((dt.date(2018, 12, 1), dt.date(2019, 1, 1)), (dt.date(2024, 2, 1), dt.date(2024, 3, 1))):
        for grain in rolling.GRAINS:
            past, now = (single_month(lines, day, grain).dropna() for day in (before, month))
            with_one = lambda frame: np.column_stack([np.ones(len(frame)), frame.drop(columns="label")])
            scale = np.abs(with_one(past)).max(0)
            fit = np.linalg.lstsq(with_one(past) / scale, past["label"], rcond=None)[0] / scale
            forecasts = with_one(now) @ fit
            miss, row = forecasts - now["label"], rows[month.isoformat()[:7], grain]
            assert (row.customers, row.actual_orders) == (len(now), now["label"].sum())
            assert [row.predicted_orders, row.rmse, row.mae] == pytest.approx(
                [forecasts.sum(), np.sqrt((miss ** 2).mean()), np.abs(miss).mean()], rel=1e-6)


def test_no_lines_give_no_months(spark):
    none = spark.createDataFrame([], "order_id long, billing_email string, date_created timestamp_ntz, total decimal(18,2), quantity long")
    assert rolling.rolling_backtest(none).isEmpty()
