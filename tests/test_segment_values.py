"""Segments that are fitted with their centres, checked against plain distances."""

from __future__ import annotations

import numpy as np
import pytest

from shopvalue.plans import clv, growth, products


@pytest.fixture(scope="module")
def scaled(spark, sf0001):
    frame = products.standardized_product_matrix(spark, sf0001).toPandas().set_index("billing_email")
    return frame[sorted(frame.columns)]


def test_each_segment_is_worth_what_its_customers_are(spark, sf0001, scaled):
    rows = sorted(growth.segment_value_report(spark, sf0001).collect(), key=lambda r: r.segment)
    centres = np.array([r.centre for r in rows])
    nearest = np.square(scaled.to_numpy()[:, None] - centres).sum(-1).argmin(1)
    monthly = clv.customer_monthly_revenue(spark, sf0001).toPandas()
    lifespans = clv.customer_lifespan(spark, sf0001).toPandas().dropna(subset="billing_email")
    assert [r.segment for r in rows] == [0, 1, 2, 3]
    for row in rows:
        members = scaled[nearest == row.segment]
        assert row.customers == len(members) and np.allclose(members.mean(), row.centre)
        spend = monthly[monthly["billing_email"].isin(members.index.dropna())]["revenue"].astype(float).mean()
        months = lifespans[lifespans["billing_email"].isin(members.index.dropna())]["lifespan_months"].mean()
        assert [row.avg_monthly_revenue, row.lifespan_months, row.clv] == pytest.approx([spend, months, spend * months])


def test_scaled_elbow_reports_centres_that_are_the_means_of_their_customers(spark, sf0001, scaled):
    rows = {r.k: r for r in products.kmeans_elbow_scaled(spark, sf0001).collect()}
    assert sorted(rows) == list(range(1, 11)) and rows[1].sse == pytest.approx(len(scaled) * (scaled.std() > 0).sum())
    for k, row in rows.items():
        away = np.square(scaled.to_numpy()[:, None] - np.array(row.centres)).sum(-1)
        assert row.sse == pytest.approx(away.min(1).sum())
        assert all(np.allclose(scaled[away.argmin(1) == i].mean(), c, atol=1e-9) for i, c in enumerate(row.centres))
