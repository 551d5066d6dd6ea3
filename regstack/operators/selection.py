"""Model selection: k-fold cross-validation, grid search and sweeps."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.operators import evaluate, linear
from regstack.operators.models import fit_model
from regstack.operators.prep import assign_folds, check_folds
from regstack.operators.specs import resolve_params

CV_SCHEMA = "fold INT, n_rows BIGINT, r2 DOUBLE, std DOUBLE"


def _pop_std(vals):
    return float(np.std(vals)) if vals else None


def fold_scores(
    train: DataFrame, key: str, features: Sequence[str], label: str,
    model: str, params: dict | None, k: int = 5, seed: int = 42,
) -> list[tuple[int, int, float]]:
    """(fold, n_rows, r2) for each fold, fitting on the other folds.

    Closed-form linear models need one ``groupBy(fold)`` job in total: the
    per-fold moments merge into every training complement exactly.  Other
    models fit once per fold.
    """
    check_folds(k)
    name, p = resolve_params(model, params)
    folded = assign_folds(train, key, k, seed)
    if name in linear.LINEAR_SOLVERS:
        per = linear.grouped_moments(folded, "fold", features, label)
        out = []
        for f in range(k):
            if f not in per:
                continue
            rest = linear.Moments(0.0, np.zeros(len(features) + 1),
                                  np.zeros((len(features) + 1,) * 2))
            for g, m in per.items():
                if g != f:
                    rest = rest.merge(m)
            w, b = linear.fit_from_moments(name, rest, p)
            out.append((f, int(per[f].n), linear.fold_r2(per[f], w, b)))
        return out
    folded = folded.cache()
    out = []
    for f in range(k):
        tr = folded.where(F.col("fold") != f).drop("fold")
        te = folded.where(F.col("fold") == f).drop("fold")
        fitted = fit_model(name, {kk: str(v) for kk, v in p.items()}, tr, key, features, label)
        m = evaluate.score(fitted.transform(te, "_pred"), label, "_pred")
        if m["n"]:
            out.append((f, int(m["n"]), float(m["r2"])))
    folded.unpersist()
    return out


def cross_validate(
    train: DataFrame, key: str, features: Sequence[str], label: str,
    model: str = "linear_regression", params: dict | None = None, k: int = 5, seed: int = 42,
) -> DataFrame:
    scores = fold_scores(train, key, features, label, model, params, k, seed)
    rows = [(f, n, r2, None) for f, n, r2 in scores]
    r2s = [r for _, _, r in scores]
    rows.append((-1, sum(n for _, n, _ in scores), float(np.mean(r2s)) if r2s else None,
                 _pop_std(r2s)))
    return train.sparkSession.createDataFrame(rows, CV_SCHEMA)


def grid_search_linear(
    spark, train: DataFrame, test: DataFrame, key: str, features: Sequence[str], label: str,
    model: str, param: str, values: Sequence[float], k: int = 5, seed: int = 42,
) -> DataFrame:
    """Grid search for a closed-form linear model in two Spark jobs.

    Per-fold moments (one ``groupBy(fold)``) score every grid point on every
    fold; the chosen point is refit from the merged moments and scored on
    test moments (one more aggregation).
    """
    check_folds(k)
    folded = assign_folds(train, key, k, seed)
    per = linear.grouped_moments(folded, "fold", features, label)
    dim = len(features) + 1
    allm = linear.Moments(0.0, np.zeros(dim), np.zeros((dim, dim)))
    for m in per.values():
        allm = allm.merge(m)
    results = []
    for v in values:
        _, p = resolve_params(model, {param: str(v)})
        r2s = []
        for f, mf in per.items():
            rest = linear.Moments(0.0, np.zeros(dim), np.zeros((dim, dim)))
            for g, m in per.items():
                if g != f:
                    rest = rest.merge(m)
            w, b = linear.fit_from_moments(model, rest, p)
            r2s.append(linear.fold_r2(mf, w, b))
        results.append((float(v), float(np.mean(r2s)), _pop_std(r2s), p))
    best = max(results, key=lambda r: (r[1], -r[0]))
    w, b = linear.fit_from_moments(model, allm, best[3])
    tm = linear.moments(test, features, label)
    test_r2 = linear.fold_r2(tm, w, b) if tm.n else None
    rows = [(a, mean, std, a == best[0], test_r2 if a == best[0] else None)
            for a, mean, std, _ in results]
    return spark.createDataFrame(
        rows, "alpha DOUBLE, cv_r2_mean DOUBLE, cv_r2_std DOUBLE, chosen BOOLEAN, test_r2 DOUBLE")
