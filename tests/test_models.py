"""Estimators: laws from their definitions, brute-force checks, repeatability."""

import warnings

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regstack.operators.knn import ExactKNN, _topk_fn
from regstack.operators.models import fit_model
from regstack.operators.specs import SpecError, resolve_params
from regstack.operators.svr import fit_svr
from regstack.plans import models as plans
from regstack.plans.common import FEATURES, KEY, TARGET, split_tracts


def _check_report(row, n_trees=None):
    assert row["mae"] <= row["rmse"] + 1e-12
    assert row["r2"] <= 1.0
    if n_trees is not None:
        assert row["n_trees"] == n_trees


def test_random_forest_law_and_repeatability(spark, small):
    a = plans.random_forest_report(spark, small).first()
    _check_report(a, 100)
    assert a["r2"] > 0.5
    b = plans.random_forest_report(spark, small).first()
    assert a == b


def test_forest_ignores_input_partitioning(spark, tiny):
    _, train, test = split_tracts(spark, tiny)
    p = {"n_estimators": "20", "max_depth": "5"}
    one = fit_model("random_forest", p, train.repartition(1), KEY, FEATURES, TARGET)
    many = fit_model("random_forest", p, train.repartition(7), KEY, FEATURES, TARGET)
    r1 = one.transform(test, "p").orderBy(KEY).select("p").collect()
    r7 = many.transform(test, "p").orderBy(KEY).select("p").collect()
    assert r1 == r7


def test_decision_tree_limits(spark, tiny):
    row = plans.decision_tree_report(spark, tiny, max_depth=1).first()
    assert row["n_leaves"] <= 2 and row["depth"] <= 1
    row = plans.decision_tree_report(spark, tiny).first()
    assert row["depth"] <= 10
    _check_report(row)


def test_boosting_and_bagging_laws(spark, tiny):
    g = plans.gradient_boosting_report(spark, tiny, n_estimators=20).first()
    _check_report(g, 20)
    assert g["r2"] > 0.5
    b = plans.bagging_report(spark, tiny).first()
    _check_report(b, 10)
    assert b["r2"] > 0.5


def test_adaboost_keeps_at_most_n_rounds(spark, tiny):
    row = plans.adaboost_report(spark, tiny, n_estimators=10).first()
    assert 1 <= row["n_trees"] <= 10
    _check_report(row)
    assert row == plans.adaboost_report(spark, tiny, n_estimators=10).first()


def test_extra_trees_law(spark, tiny):
    row = plans.extra_trees_report(spark, tiny, n_estimators=10, max_depth=6).first()
    _check_report(row, 10)
    assert row["r2"] > 0.5


def test_sgd_approaches_least_squares(spark, small):
    from regstack.operators import evaluate, linear

    _, train, test = split_tracts(spark, small)
    sgd = fit_model("sgd", {"penalty": "none", "learning_rate": "constant", "eta0": "0.01",
                            "max_iter": "400", "tol": "0.000001"},
                    train, KEY, FEATURES, TARGET)
    ols = linear.fit_linear(train, FEATURES, TARGET, "linear_regression")
    from regstack.operators.models import LinearScorer

    r_sgd = evaluate.score(sgd.transform(test, "p"), TARGET, "p")["r2"]
    r_ols = evaluate.score(LinearScorer(ols).transform(test, "p"), TARGET, "p")["r2"]
    assert abs(r_sgd - r_ols) < 0.02


def test_sgd_uses_every_row_of_a_large_table(spark):
    """The slope of a made-up table of 200,000 rows comes out whole, for each kind of loss."""
    x = F.pmod(F.xxhash64("id"), F.lit(1000)) / 100.0
    table = spark.range(200_000).select("id", x.alias("x"), (3 * x + F.pmod("id", F.lit(7)) - 3 + 5).alias("y"))
    for loss, steps in (("squared_error", "500"), ("huber", "60")):
        params = {"loss": loss, "penalty": "none", "learning_rate": "constant", "tol": "0.0000001", "max_iter": steps, "epsilon": "30"}
        fit = fit_model("sgd", params, table, "id", ["x"], "y").scorer.fit
        assert abs(fit.coef[0] - 3) < 0.01 and abs(fit.intercept - 5) < 0.05


def test_sgd_rates_and_penalties_count(spark):
    """Each rate and schedule leads elsewhere in three steps; l1 ends where the lasso does (made-up rows)."""
    a, b = F.col("id") % 2 * 2 - 1, F.floor(F.col("id") / 2) % 2 * 2 - 1
    table = spark.range(4000).select("id", a.cast("double").alias("a"), b.cast("double").alias("b"), (3 * a + 0.2 * b + 7).alias("y"))

    def slope(**params):
        fit = fit_model("sgd", {"tol": "0.0000001", **params}, table, "id", ["a", "b"], "y").scorer.fit
        return fit.coef.tolist()

    for loss in ("squared_error", "huber"):
        few = {"loss": loss, "max_iter": "3", "epsilon": "30"}
        found = [slope(learning_rate=rate, eta0=eta0, **few)[0] for rate, eta0 in
                 (("constant", "0.001"), ("constant", "0.01"), ("invscaling", "0.01"), ("optimal", "0.01"))]
        assert len({round(x, 4) for x in found}) == 4
        assert abs(found[0] - 3 * (1 - np.exp(-0.3))) < 0.01
    for rate in ("0.01", "1"):
        assert np.allclose(slope(penalty="l1", alpha="0.5", eta0=rate), [2.5, 0.0], atol=1e-3)


def test_knn_matches_brute_force(spark, tiny):
    _, train, test = split_tracts(spark, tiny)
    tr, te = train.toPandas(), test.toPandas()
    a, b = te[FEATURES].to_numpy(), tr[FEATURES].to_numpy()
    ids = tr[KEY].to_numpy()
    for weights, p in (("uniform", 2), ("distance", 1)):
        model = ExactKNN(train, KEY, FEATURES, TARGET, 5, weights, p)
        got = {r[KEY]: r["predicted"] for r in model.predict(test).collect()}
        for i, tid in enumerate(te[KEY].to_numpy()):
            d = (np.abs(a[i] - b) ** p).sum(1) ** (1.0 / p)
            order = sorted(range(len(d)), key=lambda j: (d[j], ids[j]))[:5]
            y = tr[TARGET].to_numpy()[order]
            if weights == "uniform":
                want = y.mean()
            elif (d[order] == 0).any():
                want = y[d[order] == 0].mean()
            else:
                want = (y / d[order]).sum() / (1 / d[order]).sum()
            assert abs(got[int(tid)] - want) < 1e-9


def test_knn_skips_most_blocks(spark, monkeypatch):
    """Boxes over all features leave few blocks to visit, and the neighbours stay exact (made-up rows)."""
    import regstack.operators.knn as knn_mod

    monkeypatch.setattr(knn_mod, "BLOCK_ROWS", 64)
    x = np.random.default_rng(3).random((8000, 3))
    table = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b", "c"]).assign(id=range(8000), y=1.0))
    test = table.where("id % 40 = 0")
    model = ExactKNN(table.where("id % 40 <> 0"), "id", ["a", "b", "c"], "y", 3)
    blocks = model.train.select("block", "sub").distinct().count()
    assert blocks >= 100
    assert model.visits(test).count() < 0.15 * blocks * test.count()
    found = {(r.test_id, r["rank"]): r.train_id for r in model.neighbours(test).collect()}
    ids = np.flatnonzero(np.arange(8000) % 40)
    for i in range(0, 8000, 40):
        nearest = ids[np.argsort(((x[ids] - x[i]) ** 2).sum(axis=1), kind="stable")[:3]]
        assert [found[i, rank] for rank in (1, 2, 3)] == nearest.tolist()


def test_knn_with_a_hot_value_stays_exact(spark):
    """A third of the rows share one coordinate value (made-up input)."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(900):
        x0 = 5.0 if i % 3 == 0 else float(rng.normal())
        rows.append((i, x0, float(rng.normal()), float(rng.normal() * 3)))
    df = spark.createDataFrame(rows, "id BIGINT, a DOUBLE, b DOUBLE, y DOUBLE")
    train, test = df.where("id % 5 <> 0"), df.where("id % 5 = 0")
    import regstack.operators.knn as knn_mod

    old = knn_mod.BLOCK_ROWS, knn_mod.TEST_CHUNK
    knn_mod.BLOCK_ROWS, knn_mod.TEST_CHUNK = 64, 16
    try:
        model = ExactKNN(train, "id", ["a", "b"], "y", 3)
        got = {r["id"]: r["predicted"] for r in model.predict(test).collect()}
    finally:
        knn_mod.BLOCK_ROWS, knn_mod.TEST_CHUNK = old
    tr, te = train.toPandas(), test.toPandas()
    for _, r in te.iterrows():
        d = np.sqrt((tr.a - r.a) ** 2 + (tr.b - r.b) ** 2).to_numpy()
        order = sorted(range(len(d)), key=lambda j: (d[j], tr.id.iloc[j]))[:3]
        assert abs(got[int(r.id)] - tr.y.to_numpy()[order].mean()) < 1e-9


def test_feature_importance_is_normalized(spark, tiny):
    rows = plans.feature_importance_top(spark, tiny).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    vals = [r["importance"] for r in rows]
    assert vals == sorted(vals, reverse=True) and all(0 <= v <= 1 for v in vals)
    assert plans.feature_importance_top(spark, tiny, model="ridge").count() == 0


def test_spec_validation():
    assert resolve_params(" Ridge", {"alpha": "1.0"})[0] == "ridge"
    for name, params in (("catboost", {}), ("ridge", {"alpha": "-3"}), ("lasso", {"alpha": None}),
                         ("knn", {"n_neighbors": "abc"}), ("decision_tree", {"criterion": "poisson"})):
        with pytest.raises(SpecError):
            resolve_params(name, params)
    assert resolve_params("random_forest", {"max_depth": "None"})[1]["max_depth"] is None


def test_svr_tells_whether_it_converged(spark, tiny):
    _, train, _ = split_tracts(spark, tiny)
    with pytest.warns(UserWarning, match="not converged after 2"):
        fit_svr(train, KEY, FEATURES, TARGET, {"max_iter": 2})
    with warnings.catch_warnings():
        warnings.filterwarnings("error", message=".*not converged")
        fit_svr(train, KEY, FEATURES, TARGET, {})


def test_svr_is_repeatable(spark, tiny):
    a = plans.svr_report(spark, tiny).first()
    assert a["mae"] <= a["rmse"]
    assert a == plans.svr_report(spark, tiny).first()


def test_price_ranges_hold_most_prices(spark, small):
    import numpy as np

    rows = plans.prediction_intervals(spark, small, n_estimators=25, learning_rate=0.3).collect()
    assert all(r.lower <= r.median <= r.upper for r in rows) and len({r.tract_id for r in rows}) == len(rows) > 500
    inside = np.mean([r.lower <= r.actual <= r.upper for r in rows])
    low, high = np.quantile([r.actual for r in rows], [0.1, 0.9])
    assert 0.55 <= inside <= 0.95 and np.mean([r.upper - r.lower for r in rows]) < high - low


def test_validation_curve_marks_the_best_value(spark, tiny):
    rows = plans.validation_curve(spark, tiny, values=(1, 4, 12)).collect()
    assert [r["value"] for r in rows] == ["1", "4", "12"]
    assert rows[0].train_r2 < rows[1].train_r2 < rows[2].train_r2
    assert [r.best for r in rows] == [r.test_r2 == max(x.test_r2 for x in rows) for r in rows]
    assert all(r.gap == r.train_r2 - r.test_r2 for r in rows)
    alone = plans.decision_tree_report(spark, tiny, max_depth=4).first()
    assert rows[1].test_r2 == pytest.approx(alone.r2) and rows[1].n_test == alone.n_test
    for wrong in ({"values": (0, 101)}, {"setting": "nonsense"}, {"model": "nonsense"}):
        with pytest.raises(SpecError):
            plans.validation_curve(spark, "/no/such/folder", **wrong)


def test_rows_beyond_the_known_bound_do_not_leave_a_block():
    """Made-up points on a line: only those within ``rho`` are compared further, ties go to the smaller id."""
    train = pd.DataFrame({"id": range(100, 120), "a": np.repeat(np.arange(10.0), 2), "y": np.arange(20.0)})
    test = pd.DataFrame({"id": [1, 2], "a": [3.0, 7.2], "rho": [1.0, np.inf]})
    found = _topk_fn(["a"], 8, 2.0)(test, train)
    assert found[found.test_id == 1].train_id.to_list() == [106, 107, 104, 105, 108, 109]
    assert found[found.test_id == 2].train_id.to_list() == [114, 115, 116, 117, 112, 113, 118, 119]
