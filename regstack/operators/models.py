"""One entry point for all 14 regressors: ``fit_model(name, params, ...)``.

Params are overlaid on the registry defaults and checked before any data
is read.  The result scores a DataFrame with ``transform(df, out)``; rows with
a null or NaN feature score null.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.operators import boosting, forest, linear
from regstack.operators.prep import all_finite
from regstack.operators.specs import resolve_params


class LinearScorer:
    def __init__(self, fit: linear.LinearFit):
        self.fit = fit

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, F.when(all_finite(self.fit.features), self.fit.prediction()))


@dataclass
class FittedRegressor:
    model_type: str
    params: dict
    scorer: Any
    fit_seconds: float = 0.0
    info: dict = field(default_factory=dict)

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return self.scorer.transform(df, out)

    @property
    def importances(self):
        return self.info.get("importances")


def fit_model(
    model_name: str,
    params: dict | None,
    train: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    n_train: int | None = None,
) -> FittedRegressor:
    """Fit a registry model on training rows (valid rows, no nulls or NaN)."""
    model, p = resolve_params(model_name, params)
    t0 = time.perf_counter()
    feats = list(features)
    if n_train is None:
        n_train = train.count()
    if n_train == 0:
        raise ValueError("cannot fit a model on zero rows")
    info: dict = {}
    if model in linear.LINEAR_SOLVERS:
        fit = linear.fit_linear(train, feats, label, model, p)
        scorer = LinearScorer(fit)
        info["terms"] = fit.terms()
    elif model == "huber":
        fit = linear.fit_huber(train, feats, label, p["epsilon"], p["alpha"], p["max_iter"],
                               bool(p.get("fit_intercept", True)))
        scorer = LinearScorer(fit)
        info["terms"] = fit.terms()
    elif model == "sgd":
        from regstack.operators.sgd import fit_sgd

        fit = fit_sgd(train, feats, label, p)
        scorer = LinearScorer(fit)
        info["terms"] = fit.terms()
    elif model == "decision_tree":
        scorer = forest.fit_decision_tree(train, feats, label, p, key, n_train)
    elif model == "random_forest":
        scorer = forest.fit_random_forest(train, feats, label, p, key, n_train)
    elif model == "bagging":
        scorer = forest.fit_bagging(train, feats, label, p, key, n_train)
    elif model in boosting.MODELS:
        [(scorer, _)] = boosting.fit_boosted([(model, p)], train, feats, label, key, n_train)
    elif model == "extra_trees":
        from regstack.operators.extra_trees import fit_extra_trees

        scorer = fit_extra_trees(train, feats, label, p["n_estimators"], p.get("max_depth"),
                                 p.get("min_samples_leaf", 1), p.get("min_samples_split", 2),
                                 p.get("random_state", 42))
    elif model == "svr":
        from regstack.operators.svr import fit_svr

        scorer = fit_svr(train, key, feats, label, p)
    elif model == "knn":
        from regstack.operators.knn import ExactKNN

        scorer = ExactKNN(train, key, feats, label, p["n_neighbors"], p["weights"], p["p"])
    else:
        raise ValueError(model)
    return as_regressor(model, p, scorer, time.perf_counter() - t0, info)


def as_regressor(model: str, params: dict, scorer: Any, seconds: float, info: dict | None = None) -> FittedRegressor:
    """A regressor with what its scorer tells about itself."""
    info = dict(info or {})
    if hasattr(scorer, "importances") and scorer.importances is not None:
        info["importances"] = scorer.importances
    if hasattr(scorer, "n_trees"):
        info["n_trees"] = scorer.n_trees
    for attr in ("depth", "n_leaves"):
        if getattr(scorer, attr, None) is not None:
            info[attr] = getattr(scorer, attr)
    return FittedRegressor(model, params, scorer, seconds, info)
