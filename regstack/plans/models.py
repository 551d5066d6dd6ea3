"""Queries that fit one estimator on the tract table and report on it."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.operators import evaluate, linear
from regstack.operators.models import fit_model
from regstack.operators.specs import SpecError, resolve_params
from regstack.plans.common import FEATURES, KEY, TARGET, split_tracts, terms_frame, tracts
from regstack.session import cut_lineage


def _coefficients(spark, tables_dir, model, params):
    _, train, _ = split_tracts(spark, tables_dir)
    fit = linear.fit_linear(train, FEATURES, TARGET, model, params)
    return terms_frame(spark, fit.terms())


def linear_regression_terms(spark: SparkSession, tables_dir: str, fit_intercept: bool = True) -> DataFrame:
    """Least-squares coefficients of medv on the 13 raw features."""
    return _coefficients(spark, tables_dir, "linear_regression", {"fit_intercept": fit_intercept})


def ridge_terms(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients: SSE + alpha * sum(w^2), intercept unpenalized."""
    _, p = resolve_params("ridge", {"alpha": str(alpha)})
    return _coefficients(spark, tables_dir, "ridge", p)


def lasso_terms(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Lasso coefficients: SSE/(2n) + alpha * sum(|w|)."""
    _, p = resolve_params("lasso", {"alpha": str(alpha)})
    return _coefficients(spark, tables_dir, "lasso", p)


def elastic_net_terms(spark: SparkSession, tables_dir: str, alpha: float = 1.0,
                      l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net coefficients with mixed L1/L2 penalty."""
    _, p = resolve_params("elastic_net", {"alpha": str(alpha), "l1_ratio": str(l1_ratio)})
    return _coefficients(spark, tables_dir, "elastic_net", p)


def huber_terms(spark: SparkSession, tables_dir: str, epsilon: float = 1.35,
                alpha: float = 1e-4) -> DataFrame:
    """Huber coefficients, intercept and the jointly estimated scale."""
    _, train, _ = split_tracts(spark, tables_dir)
    fit = linear.fit_huber(train, FEATURES, TARGET, epsilon, alpha)
    return terms_frame(spark, fit.terms())


def _test_report(spark, tables_dir, model, params, extra=None) -> DataFrame:
    prepared, train, test = split_tracts(spark, tables_dir)
    counts = prepared.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in counts}
    fitted = fit_model(model, params, train, KEY, FEATURES, TARGET, n.get("train", 0))
    scored = fitted.transform(test, "prediction")
    m = evaluate.score(scored, TARGET, "prediction")
    row = {"n_train": n.get("train", 0), "n_test": n.get("test", 0)}
    cols = ["n_train BIGINT", "n_test BIGINT"]
    for name, typ in (extra or []):
        row[name] = fitted.info.get(name)
        cols.append(f"{name} {typ}")
    row.update({"r2": m["r2"], "rmse": m["rmse"], "mae": m["mae"]})
    cols += ["r2 DOUBLE", "rmse DOUBLE", "mae DOUBLE"]
    names = [c.split()[0] for c in cols]
    return spark.createDataFrame([tuple(row[k] for k in names)], ", ".join(cols))


def sgd_report(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """SGD regressor scored on the test rows."""
    return _test_report(spark, tables_dir, "sgd", params)


def svr_report(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Nystroem-approximated kernel SVR scored on the test rows."""
    return _test_report(spark, tables_dir, "svr", params)


def decision_tree_report(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Regression tree: size, depth and test metrics."""
    return _test_report(spark, tables_dir, "decision_tree", params,
                        [("n_leaves", "INT"), ("depth", "INT")])


def random_forest_report(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Random forest: tree count and test metrics."""
    return _test_report(spark, tables_dir, "random_forest", params, [("n_trees", "INT")])


def extra_trees_report(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Extremely randomized trees: tree count and test metrics."""
    return _test_report(spark, tables_dir, "extra_trees", params, [("n_trees", "INT")])


def gradient_boosting_report(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Boosted trees from a constant start: tree count and test metrics."""
    return _test_report(spark, tables_dir, "gradient_boosting", params, [("n_trees", "INT")])


def prediction_intervals(spark: SparkSession, tables_dir: str, quantiles=(0.1, 0.5, 0.9), **params) -> DataFrame:
    """A price range for every test row: boosted trees for three quantiles, grown in the same jobs."""
    from regstack.operators.boosting import fit_boosted

    specs = [resolve_params("gradient_boosting", {"loss": "quantile", "alpha": q} | params) for q in quantiles]
    _, train, test = split_tracts(spark, tables_dir)
    names, scored = [], test
    for i, (model, _) in enumerate(fit_boosted(specs, train, FEATURES, TARGET, KEY, train.count())):
        names.append(f"_q{i}")
        scored = model.transform(scored, names[-1])
    low, middle, high = (F.array_sort(F.array(*names))[i] for i in range(3))
    return scored.select(KEY, F.col(TARGET).alias("actual"), low.alias("lower"), middle.alias("median"), high.alias("upper"))


def adaboost_report(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """AdaBoost.R2 over depth-3 trees: rounds kept and test metrics."""
    return _test_report(spark, tables_dir, "adaboost", params, [("n_trees", "INT")])


def bagging_report(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Bagged full-depth trees: tree count and test metrics."""
    return _test_report(spark, tables_dir, "bagging", params, [("n_trees", "INT")])


def knn_predictions(spark: SparkSession, tables_dir: str, k: int = 5, weights: str = "uniform",
                    p: int = 2, exact: bool = True) -> DataFrame:
    """Each valid test tract's prediction from its k nearest training tracts."""
    from regstack.operators.knn import ExactKNN

    _, prm = resolve_params("knn", {"n_neighbors": str(k), "weights": weights, "p": str(p)})
    _, train, test = split_tracts(spark, tables_dir)
    model = ExactKNN(train, KEY, FEATURES, TARGET, prm["n_neighbors"], prm["weights"], prm["p"])
    return model.predict(test, KEY, exact, "predicted").select(
        F.col(KEY).cast("bigint").alias("tract_id"), "predicted")


def approx_knn_predictions(spark: SparkSession, tables_dir: str, k: int = 5,
                           weights: str = "uniform", p: int = 2) -> DataFrame:
    """Approximate KNN: neighbours searched only in each row's home block."""
    return knn_predictions(spark, tables_dir, k, weights, p, exact=False)


def feature_importance_top(spark: SparkSession, tables_dir: str, model: str = "random_forest",
                           k: int = 5, **params) -> DataFrame:
    """Top features by impurity importance of a fitted tree ensemble."""
    defaults = {"n_estimators": "100", "max_depth": "10"} if model == "random_forest" else {}
    defaults.update({k2: str(v) for k2, v in params.items()})
    _, train, _ = split_tracts(spark, tables_dir)
    fitted = fit_model(model, defaults, train, KEY, FEATURES, TARGET)
    imp = fitted.importances
    if imp is None:
        return spark.createDataFrame([], "rank INT, feature STRING, importance DOUBLE")
    return evaluate.top_importances(spark, FEATURES, imp, k)


# Tree models whose importances are compared, with their settings.
COMPARED_TREES = {
    "decision_tree": {"max_depth": 10},
    "random_forest": {"n_estimators": 100, "max_depth": 10},
    "extra_trees": {"n_estimators": 100, "max_depth": 10},
    "gradient_boosting": {"n_estimators": 100, "max_depth": 5, "learning_rate": 0.1},
    "adaboost": {"n_estimators": 50, "learning_rate": 1.0},
}


def tree_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance and rank of every feature in each kind of tree model, side by side."""
    train = cut_lineage(split_tracts(spark, tables_dir)[1])
    n = train.count()
    with ThreadPoolExecutor(len(COMPARED_TREES)) as pool:
        fits = pool.map(lambda m: fit_model(m, COMPARED_TREES[m], train, KEY, FEATURES, TARGET, n), COMPARED_TREES)
        rows = [(fit.model_type, feature, float(share), rank) for fit in fits for rank, (feature, share) in enumerate(
            sorted(zip(FEATURES, fit.importances), key=lambda x: (-x[1], x[0])), 1)]
    return spark.createDataFrame(rows, "model_type STRING, feature STRING, importance DOUBLE, rank INT")


def batch_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares fitted on training rows, applied to every tract row."""
    _, train, _ = split_tracts(spark, tables_dir)
    if train.isEmpty():
        return tracts(spark, tables_dir).select(KEY, F.lit(None).cast("double").alias("predicted"))
    fit = linear.fit_linear(train, FEATURES, TARGET, "linear_regression")
    from regstack.operators.models import LinearScorer

    return LinearScorer(fit).transform(tracts(spark, tables_dir), "predicted").select(
        KEY, "predicted")


def scaled_fit_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaler and least squares fitted as one unit; test rows predicted."""
    from pyspark.ml import Pipeline

    from regstack.operators.pipeline import StandardScalerZ, MomentLinearRegression

    _, train, test = split_tracts(spark, tables_dir)
    scaled = [f"z_{c}" for c in FEATURES]
    pipe = Pipeline(stages=[
        StandardScalerZ(inputCols=FEATURES, outputCols=scaled),
        MomentLinearRegression(featureCols=scaled, labelCol=TARGET, predictionCol="predicted"),
    ])
    model = pipe.fit(train)
    return model.transform(test).select(KEY, F.col(TARGET).alias("actual"), "predicted")


def cross_validated_r2(spark: SparkSession, tables_dir: str, k: int = 5, model: str = "linear_regression",
                       **params) -> DataFrame:
    """K-fold R-squared per fold plus a summary row (fold -1)."""
    from regstack.operators.selection import cross_validate

    _, train, _ = split_tracts(spark, tables_dir)
    return cross_validate(train, KEY, FEATURES, TARGET, model, {k2: str(v) for k2, v in params.items()}, k)


def grid_search_ridge(spark: SparkSession, tables_dir: str,
                      alphas=(0.01, 0.1, 1.0, 10.0, 100.0, 1000.0), k: int = 5) -> DataFrame:
    """Ridge grid search by mean CV R-squared, refit and test R-squared."""
    from regstack.operators.selection import grid_search_linear

    _, train, test = split_tracts(spark, tables_dir)
    return grid_search_linear(spark, train, test, KEY, FEATURES, TARGET, "ridge", "alpha", alphas, k)




def validation_curve(spark: SparkSession, tables_dir: str, model: str = "decision_tree", setting: str = "max_depth",
                     values: Sequence = (5, 10, 15, 20)) -> DataFrame:
    """Where a model starts to overfit: training and test R-squared for each value of one setting.

    All other settings keep their defaults.  An unknown model or setting, or a
    value out of range, raises before any table is read.  ``best`` marks the
    highest test R-squared, the earlier value if several share it.
    """
    for value in values:
        if setting not in resolve_params(model, {setting: str(value)})[1]:
            raise SpecError(f"{model}: {setting!r} has no effect")
    rows = cut_lineage(split_tracts(spark, tables_dir)[0])
    train = rows.where("split = 'train'").drop("split")

    def scores(value) -> dict:
        fitted = fit_model(model, {setting: str(value)}, train, KEY, FEATURES, TARGET)
        found = evaluate.regression_metrics(fitted.transform(rows, "prediction"), ["split"], TARGET, "prediction")
        return {r["split"]: r for r in found.collect()}

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(scores, values))
    r2 = [f["test"]["r2"] if "test" in f else None for f in found]
    known = [r for r in r2 if r is not None]
    best = r2.index(max(known)) if known else 0
    table = [(str(v), f["train"]["n"], f["test"]["n"] if "test" in f else 0, f["train"]["r2"], test,
              None if test is None else f["train"]["r2"] - test, i == best)
             for i, (v, f, test) in enumerate(zip(values, found, r2, strict=True))]
    return spark.createDataFrame(table, "value STRING, n_train BIGINT, n_test BIGINT, train_r2 DOUBLE, test_r2 DOUBLE, gap DOUBLE, best BOOLEAN")
