"""Closed-form linear models against numpy on the tract table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regstack.operators import linear
from regstack.operators.selection import cross_validate, grid_search_linear
from regstack.plans.common import FEATURES, KEY, TARGET, split_tracts


@pytest.fixture(scope="module")
def train_np(spark, small):
    _, train, test = split_tracts(spark, small)
    tr = train.toPandas()
    te = test.toPandas()
    return train, test, tr, te


def _ols(x, y, alpha=0.0):
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, ym - xm @ w


def test_least_squares_matches_numpy(train_np):
    train, _, tr, _ = train_np
    fit = linear.fit_linear(train, FEATURES, TARGET, "linear_regression")
    w, b = _ols(tr[FEATURES].to_numpy(), tr[TARGET].to_numpy())
    assert np.allclose(fit.coef, w, rtol=1e-6, atol=1e-8)
    assert abs(fit.intercept - b) < 1e-6


def test_least_squares_without_intercept(train_np):
    train, _, tr, _ = train_np
    fit = linear.fit_linear(train, FEATURES, TARGET, "linear_regression", {"fit_intercept": False})
    x, y = tr[FEATURES].to_numpy(), tr[TARGET].to_numpy()
    w = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(fit.coef, w, rtol=1e-5, atol=1e-7)
    assert fit.intercept == 0.0


@pytest.mark.parametrize("alpha", [0.01, 1.0, 100.0])
def test_ridge_matches_numpy(train_np, alpha):
    train, _, tr, _ = train_np
    fit = linear.fit_linear(train, FEATURES, TARGET, "ridge", {"alpha": alpha})
    w, b = _ols(tr[FEATURES].to_numpy(), tr[TARGET].to_numpy(), alpha)
    assert np.allclose(fit.coef, w, rtol=1e-6, atol=1e-8)
    assert abs(fit.intercept - b) < 1e-6


def test_ridge_shrinks_with_alpha(train_np):
    train = train_np[0]
    m = linear.moments(train, FEATURES, TARGET)
    norms = [float(np.sum(linear.solve_ridge(m, a)[0] ** 2)) for a in (1e-6, 1, 10, 100, 1000)]
    assert all(x >= y - 1e-12 for x, y in zip(norms, norms[1:]))
    w0, _ = linear.solve_ridge(m, 0.0)
    wsmall, _ = linear.solve_ridge(m, 1e-9)
    assert np.allclose(w0, wsmall, rtol=1e-5, atol=1e-8)


def _objective(x, y, w, b, alpha, r):
    n = len(y)
    res = y - x @ w - b
    return res @ res / (2 * n) + alpha * r * np.abs(w).sum() + alpha * (1 - r) * (w @ w) / 2


@pytest.mark.parametrize("alpha,ratio", [(0.1, 1.0), (1.0, 1.0), (1.0, 0.5), (0.5, 0.2)])
def test_elastic_net_is_optimal(train_np, alpha, ratio):
    """KKT: zero weights have |gradient| <= alpha*r; others balance exactly."""
    train, _, tr, _ = train_np
    x, y = tr[FEATURES].to_numpy(), tr[TARGET].to_numpy()
    m = linear.moments(train, FEATURES, TARGET)
    w, b = linear.solve_elastic_net(m, alpha, ratio)
    n = len(y)
    grad = -(x - x.mean(0)).T @ (y - x @ w - b) / n + alpha * (1 - ratio) * w
    for j in range(len(w)):
        if w[j] == 0:
            assert abs(grad[j]) <= alpha * ratio + 1e-6
        else:
            assert abs(grad[j] + alpha * ratio * np.sign(w[j])) < 1e-5
    base = _objective(x, y, w, b, alpha, ratio)
    rng = np.random.default_rng(0)
    for _ in range(20):
        dw = rng.normal(scale=1e-3, size=len(w))
        w2 = w + dw
        b2 = y.mean() - x.mean(0) @ w2
        assert _objective(x, y, w2, b2, alpha, ratio) >= base - 1e-9


def test_elastic_net_with_ratio_one_is_lasso(train_np):
    m = linear.moments(train_np[0], FEATURES, TARGET)
    a = linear.fit_from_moments("elastic_net", m, {"alpha": 0.3, "l1_ratio": 1.0})
    b = linear.fit_from_moments("lasso", m, {"alpha": 0.3})
    assert np.allclose(a[0], b[0]) and abs(a[1] - b[1]) < 1e-12


def test_cross_validation_from_moments_matches_refits(spark, train_np):
    """One grouped aggregation gives the same fold scores as k separate fits."""
    train, _, _, _ = train_np
    cv = {r["fold"]: r for r in cross_validate(train, KEY, FEATURES, TARGET, k=5).collect()}
    from regstack.operators.prep import assign_folds

    folded = assign_folds(train, KEY, 5).toPandas()
    r2s = []
    for f in range(5):
        tr, te = folded[folded.fold != f], folded[folded.fold == f]
        w, b = _ols(tr[FEATURES].to_numpy(), tr[TARGET].to_numpy())
        p = te[FEATURES].to_numpy() @ w + b
        y = te[TARGET].to_numpy()
        r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        r2s.append(r2)
        assert abs(cv[f]["r2"] - r2) < 1e-8
        assert cv[f]["n_rows"] == len(te)
    assert abs(cv[-1]["r2"] - np.mean(r2s)) < 1e-8
    assert abs(cv[-1]["std"] - np.std(r2s)) < 1e-8
    assert cv[-1]["n_rows"] == len(folded)


def test_grid_search_picks_best_mean(spark, train_np):
    train, test, tr, te = train_np
    out = grid_search_linear(spark, train, test, KEY, FEATURES, TARGET, "ridge", "alpha",
                             (0.01, 1.0, 1000.0), 5).collect()
    chosen = [r for r in out if r["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["cv_r2_mean"] == max(r["cv_r2_mean"] for r in out)
    w, b = _ols(tr[FEATURES].to_numpy(), tr[TARGET].to_numpy(), chosen[0]["alpha"])
    y = te[TARGET].to_numpy()
    p = te[FEATURES].to_numpy() @ w + b
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert abs(chosen[0]["test_r2"] - r2) < 1e-8
    assert all(r["test_r2"] is None for r in out if not r["chosen"])


def test_huber_matches_reweighted_least_squares(spark, tiny):
    """The coefficients equal those of a plain solver run to the end."""
    _, train, _ = split_tracts(spark, tiny)
    fit = linear.fit_huber(train, FEATURES, TARGET)
    rows = train.toPandas()
    x, y = rows[FEATURES].to_numpy(float), rows[TARGET].to_numpy(float)
    centre, size = x.mean(axis=0), x.std(axis=0)
    z = np.column_stack([(x - centre) / size, np.ones(len(x))])
    penalty = np.diag(np.append(1e-4 / size**2, 0.0))
    w, scale = np.linalg.lstsq(z, y, rcond=None)[0], 3 * y.std()
    for _ in range(3000):
        r = np.abs(y - z @ w)
        out = r > 1.35 * scale
        scale = np.sqrt((r[~out] ** 2).sum() / (len(r) - 1.35**2 * out.sum()))
        weight = np.where(r > 1.35 * scale, 1.35 * scale / np.maximum(r, 1e-12), 1.0) / scale
        w = np.linalg.solve(z.T @ (z * weight[:, None]) + penalty, z.T @ (y * weight))
    assert np.allclose(fit.coef * size, w[:-1], atol=1e-3 * np.abs(w[:-1]).max())
    assert abs(fit.extras["scale"] - scale) < 1e-3


def test_huber_resists_outliers(spark):
    rows = [(i, float(x), float(2.0 * x + 1.0)) for i, x in enumerate(np.linspace(0, 10, 200))]
    rows += [(1000 + i, 5.0, 500.0) for i in range(10)]  # made-up gross outliers
    df = spark.createDataFrame(rows, "id BIGINT, x DOUBLE, y DOUBLE")
    fit = linear.fit_huber(df, ["x"], "y", epsilon=1.35, alpha=1e-4)
    assert abs(fit.coef[0] - 2.0) < 0.1
    assert abs(fit.intercept - 1.0) < 0.5
    assert fit.extras["scale"] > 0
    ols = linear.fit_linear(df, ["x"], "y", "linear_regression")
    assert abs(ols.intercept - 1.0) > abs(fit.intercept - 1.0)


def test_prediction_is_null_for_missing_features(spark, tiny):
    from regstack.plans.models import batch_predictions

    out = batch_predictions(spark, tiny)
    t = spark.read.parquet(f"{tiny}/tracts.parquet")
    bad = t.where(" OR ".join(f"{c} IS NULL OR isnan({c})" for c in FEATURES)).select(KEY)
    joined = out.join(bad, KEY)
    assert joined.where(F.col("predicted").isNotNull()).count() == 0
    assert out.count() == t.count()


def test_ridge_penalty_leaderboard_matches_numpy(spark, small, train_np):
    from regstack.plans.flagship import ridge_penalty_leaderboard

    _, _, tr, te = train_np
    rows = ridge_penalty_leaderboard(spark, small).collect()
    assert [r["rank"] for r in rows] == list(range(1, 8))
    r2s = [r["r2"] for r in rows]
    assert r2s == sorted(r2s, reverse=True)
    x, y = tr[FEATURES].to_numpy(), tr[TARGET].to_numpy()
    xt, yt = te[FEATURES].to_numpy(), te[TARGET].to_numpy()
    for r in rows:
        w, b = _ols(x, y, r["alpha"])
        p = xt @ w + b
        assert abs(r["rmse"] - np.sqrt(np.mean((yt - p) ** 2))) < 1e-8
        assert abs(r["mae"] - np.mean(np.abs(yt - p))) < 1e-8
        assert r["n_test"] == len(yt)
