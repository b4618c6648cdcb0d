"""Invariants and numeric cross-checks of the fitted models."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopvalue.functions import stats
from shopvalue.operators import factorization as nmf
from shopvalue.operators import forecast, inference, products, segments


def _frame(spark, x, names):
    rows = [(f"c{i}",) + tuple(float(v) for v in r) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "billing_email string, " + ", ".join(f"{n} double" for n in names))


def test_kmeans_recovers_planted_blobs_at_a_fixed_point(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    truth = np.repeat(np.arange(4), 50)
    x = centres[truth] + rng.normal(scale=0.5, size=(200, 2))
    x = np.column_stack([x, np.full(200, 3.0)])          # a constant column scales to 0
    df = _frame(spark, x, ["u", "v", "w"])
    seg = segments.kmeans_segments(df, ["u", "v", "w"], k=4, seed=123)
    got = dict((r[0], r[1]) for r in seg.select("billing_email", "segment").collect())
    labels = np.array([got[f"c{i}"] for i in range(200)])
    for t in range(4):
        assert len(set(labels[truth == t])) == 1
    assert len(set(labels)) == 4
    z = (x[:, :2] - x[:, :2].mean(0)) / x[:, :2].std(0)
    means = np.array([z[labels == j].mean(0) for j in range(4)])
    d = ((z[:, None, :] - means[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(200), labels] <= d.min(1) * (1 + 1e-9) + 1e-12)
    again = dict((r[0], r[1]) for r in segments.kmeans_segments(df, ["u", "v", "w"], k=4, seed=123)
                 .select("billing_email", "segment").collect())
    assert again == got


def test_elbow_k1_is_total_sum_of_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.poisson(3, size=(120, 3)).astype(float)
    df = _frame(spark, x, ["a", "b", "c"])
    sse = {r["k"]: r["sse"] for r in segments.kmeans_elbow(df, ["a", "b", "c"], ks=[1, 3]).collect()}
    assert sse[1] == pytest.approx(((x - x.mean(0)) ** 2).sum(), rel=1e-9)
    assert sse[3] <= sse[1]


def _nearest_own_mean(x, labels, k):
    """True when every row is (within 1e-9 relative) nearest the mean of its own group."""
    means = np.array([x[labels == j].mean(0) for j in range(k) if np.any(labels == j)])
    ids = np.array([j for j in range(k) if np.any(labels == j)])
    own = np.searchsorted(ids, labels)
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    return bool(np.all(d[np.arange(len(x)), own] <= d.min(1) * (1 + 1e-9) + 1e-12)), d[np.arange(len(x)), own].sum()


def test_kmeans_on_the_product_matrix_is_a_fixed_point(spark, sf001):
    from shopvalue.plans import products as product_jobs
    m = product_jobs.product_matrix(spark, sf001)
    cols = [c for c in m.columns if c != "billing_email"]
    seg = product_jobs.kmeans_segments(spark, sf001)
    got = {r["billing_email"]: r["segment"] for r in seg.collect()}   # the NULL email is one customer
    rows = m.collect()
    assert len(got) == len(rows)
    x = np.array([[float(r[c]) for c in cols] for r in rows])
    labels = np.array([got[r["billing_email"]] for r in rows])
    assert set(labels) == {0, 1, 2, 3}
    sd = x.std(0)
    z = np.where(sd > 0, (x - x.mean(0)) / np.where(sd > 0, sd, 1.0), 0.0)
    assert _nearest_own_mean(z, labels, 4)[0]


def test_elbow_cost_is_the_cost_of_a_fixed_point(spark, sf001):
    from shopvalue.plans import products as product_jobs
    m = product_jobs.product_matrix(spark, sf001)
    cols = [c for c in m.columns if c != "billing_email"]
    x = np.array([[float(r[c]) for c in cols] for r in m.select(*cols).collect()])
    for k in (3, 7):
        centres, cost = segments.fit_kmeans(m.select("billing_email", *[F.col(c).cast("double") for c in cols]),
                                            cols, k, seed=333)
        labels = ((x[:, None, :] - np.array(centres)[None]) ** 2).sum(-1).argmin(1)
        ok, own_cost = _nearest_own_mean(x, labels, k)
        assert ok
        assert cost == pytest.approx(own_cost, rel=1e-9)
        assert cost <= ((x - x.mean(0)) ** 2).sum()


def test_segment_profile_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0, 2.0), (0, 3.0), (1, 3.0), (1, 4.0)], "segment int, v double")
    got = {r["segment"]: r["mean_value"] for r in segments.segment_profile(df, ["v"]).collect()}
    assert got == {0: 2.0, 1: 4.0}


def test_nnls_rows_meets_optimality_conditions():
    rng = np.random.default_rng(1)
    h = rng.random((4, 6))
    x = rng.random((300, 6)) * 3
    w = nmf.nnls_rows(x, h)
    assert np.all(w >= 0)
    grad = (w @ h - x) @ h.T
    assert np.all(grad >= -1e-8)
    assert np.allclose(grad[w > 1e-10], 0, atol=1e-8)


def test_nmf_reconstructs_a_planted_low_rank_matrix(spark):
    rng = np.random.default_rng(11)
    w = rng.random((200, 4))
    h = rng.random((4, 6)) * np.array([100, 1, 10, 5, 2, 1])
    x = w @ h
    df = _frame(spark, x, list("abcdef"))
    comp, err, iters = nmf.fit_nmf(df, list("abcdef"), k=4, max_iter=80, tol=1e-6)
    assert np.all(comp >= 0)
    assert err / (x ** 2).sum() < 1e-2
    weights = nmf.nmf_weights(df, list("abcdef"), comp)
    got = np.array([r["weights"] for r in weights.orderBy(F.length("billing_email"), "billing_email").collect()])
    assert np.all(got >= 0)


def test_nmf_rejects_null_or_negative_input(spark):
    bad = spark.createDataFrame([("a", 1.0, -1.0), ("b", 2.0, 1.0)], "billing_email string, x double, y double")
    with pytest.raises(ValueError):
        nmf.fit_nmf(bad, ["x", "y"], k=1)
    null = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, 1.0)], "billing_email string, x double, y double")
    with pytest.raises(ValueError):
        nmf.fit_nmf(null, ["x", "y"], k=1)


def test_dominant_component_ties_go_first(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0, 0.0],), ([0.0, 0.0, 0.0, 0.0],)], "weights array<double>")
    assert [r[0] for r in df.select(nmf.dominant_component()).collect()] == [1, 0]


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 3)) * [1, 100, 1000] + [0, 50, 2000]
    y = 2 + x @ np.array([0.5, -0.01, 0.002]) + rng.normal(size=500)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, label double")
    model = forecast.fit_least_squares(df, ["a", "b", "c"], "label")
    ref = np.linalg.lstsq(np.column_stack([np.ones(500), x]), y, rcond=None)[0]
    assert model.intercept == pytest.approx(ref[0], rel=1e-8)
    assert model.coefficients == pytest.approx(list(ref[1:]), rel=1e-8)


def test_collinear_features_still_fit(spark):
    rng = np.random.default_rng(9)
    a = rng.normal(size=200)
    y = 1 + 3 * a + rng.normal(size=200) * 0.1
    df = spark.createDataFrame([(float(u), float(2 * u), float(t)) for u, t in zip(a, y)],
                               "a double, b double, label double")
    model = forecast.fit_least_squares(df, ["a", "b"], "label")
    pred = np.array([r[0] for r in forecast.score(df, model).select("prediction").collect()])
    ref = np.column_stack([np.ones(200), a]) @ np.linalg.lstsq(np.column_stack([np.ones(200), a]), y, rcond=None)[0]
    assert np.allclose(pred, ref, rtol=1e-6)
    nointercept = forecast.fit_least_squares(df, ["a", "b"], "label", fit_intercept=False)
    table = inference.coefficient_table(spark, df, nointercept, "label")
    assert table.count() == 2


def test_no_intercept_inference_on_three_points(spark):
    df = spark.createDataFrame([("p", 1.0, 2.0), ("q", 2.0, 2.0), ("r", 3.0, 5.0)],
                               "billing_email string, x double, label double")
    model = forecast.fit_least_squares(df, ["x"], "label", fit_intercept=False)
    coef = inference.coefficient_table(spark, df, model, "label").first()
    assert coef["coefficient"] == pytest.approx(1.5)
    assert coef["std_err"] == pytest.approx(0.231455, rel=1e-5)
    assert coef["p_value"] == pytest.approx(0.022992, rel=1e-4)
    fit = inference.fit_statistics(spark, df, model, "label").first()
    assert fit["r_squared"] == pytest.approx(0.954545, rel=1e-5)
    assert fit["adj_r_squared"] == pytest.approx(0.931818, rel=1e-5)
    assert fit["f_statistic"] == pytest.approx((33 - 1.5) / 1 / (1.5 / 2))


def test_distribution_tails():
    assert stats.t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, rel=1e-6)
    assert stats.t_quantile(0.975, 10) == pytest.approx(2.2281389, rel=1e-6)
    assert stats.f_upper_tail(3.0, 2, 20) == pytest.approx(1.3 ** -10, rel=1e-9)
    assert stats.betainc(2, 3, 0.4) == pytest.approx(0.5248, rel=1e-9)


def test_residual_diagnostics_against_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.random((300, 2)) * 10
    y = x @ [1.0, 2.0] + rng.exponential(size=300)
    df = spark.createDataFrame([(f"k{i:04d}", float(a), float(b), float(t)) for i, ((a, b), t) in enumerate(zip(x, y))],
                               "billing_email string, a double, b double, label double")
    model = forecast.fit_least_squares(df, ["a", "b"], "label", fit_intercept=False)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    e = y - x @ beta
    m = e - e.mean()
    diag = inference.residual_diagnostics(spark, df, model, "label", "billing_email").first()
    assert diag["skew"] == pytest.approx((m ** 3).mean() / (m ** 2).mean() ** 1.5, rel=1e-6)
    assert diag["kurtosis"] == pytest.approx((m ** 4).mean() / (m ** 2).mean() ** 2, rel=1e-6)
    ev = np.linalg.eigvalsh(x.T @ x)
    assert diag["condition_number"] == pytest.approx(math.sqrt(ev.max() / ev.min()), rel=1e-6)
    assert diag["durbin_watson"] == pytest.approx((np.diff(e) ** 2).sum() / (e ** 2).sum(), rel=1e-6)  # one bucket: by key
    several = inference.residual_diagnostics(spark, df, model, "label", "billing_email", rows_per_task=40).first()
    buckets = [r[0] for r in df.orderBy("billing_email").select(F.expr("pmod(xxhash64(billing_email), 8)")).collect()]
    dealt = e[np.argsort(buckets, kind="stable")]
    assert several["durbin_watson"] == pytest.approx((np.diff(dealt) ** 2).sum() / (e ** 2).sum(), rel=1e-6)


def test_boxcox_lambda_maximises_the_likelihood(spark):
    rng = np.random.default_rng(4)
    x = rng.poisson(2, size=(400, 1)).astype(float) ** 2
    df = _frame(spark, x, ["u"])
    got = products.boxcox_lambdas(df, ["u"]).first()
    s = x[:, 0] - x[:, 0].min() + 1

    def f(lam):
        y = np.log(s) if abs(lam) < 1e-12 else (s ** lam - 1) / lam
        return (lam - 1) * np.log(s).sum() - len(s) / 2 * np.log(y.var())
    grid = np.linspace(-5, 5, 20001)
    best = max(f(g) for g in grid)
    assert got["loglik"] >= best - 1e-6 * abs(best)
    assert got["loglik"] == pytest.approx(f(got["lambda"]), rel=1e-9)
    const = _frame(spark, np.ones((5, 1)), ["u"])
    with pytest.raises(ValueError):
        products.boxcox_lambdas(const, ["u"])


def test_density_integrates_to_one(spark):
    rng = np.random.default_rng(8)
    x = np.column_stack([rng.poisson(4, 300), np.full(300, 2)]).astype(float)
    dens = products.kernel_density(_frame(spark, x, ["u", "k"]), ["u", "k"]).orderBy("grid_index").collect()
    assert {r["feature"] for r in dens} == {"u"}
    xs = np.array([r["x"] for r in dens])
    ys = np.array([r["density"] for r in dens])
    assert len(xs) == 200 and np.trapezoid(ys, xs) == pytest.approx(1.0, abs=0.01)
    h = x[:, 0].std(ddof=1) * 300 ** -0.2
    ref = np.exp(-0.5 * ((xs[57] - x[:, 0]) / h) ** 2).sum() / (300 * h * math.sqrt(2 * math.pi))
    assert ys[57] == pytest.approx(ref, rel=1e-9)


def test_standardize_uses_population_std(spark):
    x = np.array([[1.0, 5.0], [2.0, 5.0], [4.0, 5.0]])
    out = products.standardize(_frame(spark, x, ["a", "b"]), ["a", "b"]).orderBy("billing_email").collect()
    a = np.array([r["a"] for r in out])
    assert a == pytest.approx(list((x[:, 0] - x[:, 0].mean()) / x[:, 0].std()))
    assert all(r["b"] == 0.0 for r in out)


def test_kmeans_fills_every_segment_despite_a_far_outlier(spark):
    from shopvalue.operators.segments import kmeans_segments

    values = [0.0] * 500 + [1.0] * 300 + [2.0] * 100 + [50.0] * 3 + [5000.0]
    rows = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "billing_email string, x double")
    assert kmeans_segments(rows, ["x"], k=4).select("segment").distinct().count() == 4


def test_boxcox_finds_the_maximum_of_a_rare_product(spark):
    from shopvalue.operators.products import fit_boxcox

    rows = spark.createDataFrame([(str(i), int(i < 10)) for i in range(1000)], "billing_email string, x int")
    assert abs(fit_boxcox(rows, ["x"])["x"][0] + 1000 / (10 * 0.6931471805599453)) < 0.1


def test_zero_skewness_scores_zero():
    from shopvalue.functions.stats import skew_z

    assert skew_z(0.0, 100) == 0.0


def test_kmeans_takes_many_steps_per_pass_and_ends_where_plain_steps_end(spark, monkeypatch):
    from shopvalue.operators import segments

    x = np.random.default_rng(5).normal(size=(4000, 2))
    starts, ends, steps = {3: x[:3], 5: x[:5]}, {}, 0
    for k, centres in starts.items():
        while True:
            member = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            moved, steps = np.array([x[member == i].mean(axis=0) for i in range(k)]), steps + 1
            if np.allclose(moved, centres, rtol=1e-12, atol=1e-12):
                break
            centres = moved
        ends[k] = sorted(centres.tolist())
    passes, plain = [], segments._sum_segments
    monkeypatch.setattr(segments, "_sum_segments", lambda fits, most: passes.append(len(fits)) or plain(fits, most))
    monkeypatch.setattr(segments, "BORDER_ROWS", 1000)
    found = segments.lloyd_fixed_points(spark.createDataFrame(x.tolist(), "a double, b double").repartition(4), ["a", "b"], starts)
    for k in starts:
        assert np.allclose(found[k][0], ends[k], atol=1e-9)
    assert len(passes) < steps / 3


def test_the_scaled_elbow_holds_a_far_customer_apart(spark):
    from shopvalue.operators import products, segments

    rows = spark.range(3000).selectExpr("cast(id as string) billing_email", "if(id = 7, 100000, id % 5) a", "id % 3 b")
    scaled = products.standardize(rows, ["a", "b"])
    cost = {r.k: r.sse for r in segments.kmeans_elbow(scaled, ["a", "b"], ks=range(1, 5)).collect()}
    assert cost[1] == pytest.approx(6000)
    assert cost[2] <= 6000 and cost[4] < 1


def test_the_elbow_of_many_distinct_customers_takes_few_passes(spark, monkeypatch):
    from shopvalue.operators import segments

    x = np.random.default_rng(3).normal(size=(60_000, 5))
    rows = spark.createDataFrame(pd.DataFrame(x, columns=list("abcde"))).withColumn("billing_email", F.monotonically_increasing_id().cast("string"))
    passes, plain = [], segments._sum_segments
    monkeypatch.setattr(segments, "_sum_segments", lambda fits, *args: passes.append(len(fits)) or plain(fits, *args))
    monkeypatch.setattr(segments, "BORDER_ROWS", 3000)
    monkeypatch.setattr(segments, "START_ROWS", 1000)
    for row in segments.kmeans_elbow(rows, list("abcde"), ks=[8]).collect():
        away = ((x[:, None] - np.array(row.centres)) ** 2).sum(axis=2)
        assert row.sse == pytest.approx(away.min(axis=1).sum(), rel=1e-9)
        assert all(np.allclose(x[away.argmin(axis=1) == i].mean(axis=0), c, atol=1e-7) for i, c in enumerate(row.centres))
    assert len(passes) <= 40
