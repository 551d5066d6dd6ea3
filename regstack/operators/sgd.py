"""Linear models trained by gradient steps over the distributed rows.

Every step uses all rows, at every table size: it moves the weights as far as
``STEP_ROWS`` small steps at the schedule's rate would.  Those are followed on
the quadratic around the current weights, so a high rate cannot overshoot.
For the squared loss one aggregation of co-moments holds all that the steps
need; for other losses each step is one aggregation.  Only the weights and
the features' co-moments live on the driver.
Features are standardized internally (the training statistics come from one
aggregation) so one step size suits every column; the weights are mapped
back to raw features at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.operators.linear import LinearFit, Moments, moments
from regstack.operators.prep import scaler_stats
from regstack.session import cut_lineage

NO_CHANGE_STEPS = 5
STEP_ROWS = 100


def _small_steps(w: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, time: float, l2: float, l1: float) -> np.ndarray:
    """Where ever smaller steps lead from ``w`` if their rates add up to ``time``."""
    shrink = np.append(np.full(len(w) - 1, l2), 0.0)
    bend, slope = curvature + np.diag(shrink), gradient + shrink * w
    size, axes = np.linalg.eigh(bend)
    if l1 == 0:
        size = np.maximum(size, 1e-12)
        return w - axes @ (-np.expm1(-size * time) / size * (axes.T @ slope))
    at = w
    while time > 0:
        step = min(time, 1.0 / size[-1])
        to = at - step * (slope + bend @ (at - w))
        to[:-1] = np.sign(to[:-1]) * np.maximum(np.abs(to[:-1]) - step * l1, 0.0)
        if np.abs(to - at).max() <= 1e-13 * (1 + np.abs(to).max()):
            return to
        at, time = to, time - step
    return at


def descend(
    gradient_sums,
    curvature: np.ndarray,
    intercept: float,
    penalty: str = "l2",
    alpha: float = 1e-4,
    l1_ratio: float = 0.15,
    learning_rate: str = "invscaling",
    eta0: float = 0.01,
    power_t: float = 0.25,
    max_iter: int = 1000,
    tol: float | None = 1e-3,
) -> np.ndarray:
    """Gradient descent; ``gradient_sums(w)`` returns the gradient sums over
    all rows (bias last), the loss sum and the row count; ``curvature`` holds
    the mean products of the standardized features and the bias.  The search
    starts at the constant ``intercept``.
    """
    dim = len(curvature)
    w = np.append(np.zeros(dim - 1), intercept)
    best = math.inf
    stale = 0
    eta_adaptive = eta0
    for t in range(1, max_iter + 1):
        s = gradient_sums(w)
        cnt = s[-1]
        gmean = s[:dim] / cnt
        mean_loss = s[dim] / cnt
        if learning_rate == "constant":
            eta = eta0
        elif learning_rate == "optimal":
            eta = 1.0 / (max(alpha, 1e-12) * (1.0 / max(alpha, 1e-12) ** 0.5 + t))
        elif learning_rate == "adaptive":
            eta = eta_adaptive
        else:
            eta = eta0 / t**power_t
        l2 = alpha if penalty == "l2" else alpha * (1 - l1_ratio) if penalty == "elasticnet" else 0.0
        l1 = alpha if penalty == "l1" else alpha * l1_ratio if penalty == "elasticnet" else 0.0
        w = _small_steps(w, gmean, curvature, eta * STEP_ROWS, l2, l1)
        if tol is not None:
            if mean_loss > best - tol:
                stale += 1
                if stale >= NO_CHANGE_STEPS:
                    if learning_rate == "adaptive" and eta_adaptive > 1e-6:
                        eta_adaptive /= 5.0
                        stale = 0
                    else:
                        break
            else:
                stale = 0
            best = min(best, mean_loss)
    return w


def sql_gradient_sums(data: DataFrame, dim: int, loss: str, epsilon: float):
    """Gradient sums as plain aggregates over columns x0..x{dim-2} and y.

    Stays inside whole-stage code generation: no Python on the executors.
    """
    xs = [F.col(f"x{i}") for i in range(dim - 1)]

    def sums(w):
        pred = F.lit(float(w[-1]))
        for c, wi in zip(xs, w[:-1]):
            pred = pred + c * F.lit(float(wi))
        r = pred - F.col("y")
        a = F.abs(r)
        if loss == "squared_error":
            g, lv = r, F.lit(0.5) * r * r
        elif loss == "huber":
            g = F.when(a <= epsilon, r).otherwise(F.lit(epsilon) * F.signum(r))
            lv = F.when(a <= epsilon, F.lit(0.5) * r * r).otherwise(
                F.lit(epsilon) * a - F.lit(0.5 * epsilon * epsilon))
        else:
            g = F.when(a > epsilon, F.signum(r)).otherwise(F.lit(0.0))
            lv = F.greatest(a - F.lit(epsilon), F.lit(0.0))
        batch = data.select(g.alias("g"), lv.alias("l"), *xs)
        row = batch.agg(*[F.sum(F.col("g") * c) for c in xs], F.sum("g"), F.sum("l"),
                        F.count(F.lit(1))).first()
        vals = [0.0 if v is None else float(v) for v in row]
        return np.array(vals)

    return sums


def mean_products(m: Moments, stats: dict, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """Means over all rows of z*z', z*y and y*y, where z holds the standardized features and a 1."""
    d = len(features)
    sd = np.array([stats[c][1] for c in features])
    mu = np.append((m.mean[:d] - np.array([stats[c][0] for c in features])) / sd, 1.0)
    zz, zy = np.outer(mu, mu), mu * m.mean[d]
    zz[:d, :d] += m.comoment[:d, :d] / m.n / np.outer(sd, sd)
    zy[:d] += m.comoment[:d, d] / m.n / sd
    return zz, zy, m.comoment[d, d] / m.n + m.mean[d] ** 2


def moment_gradient_sums(zz: np.ndarray, zy: np.ndarray, yy: float):
    """Squared-loss gradients from the mean products, without a further pass over the rows."""

    def sums(w):
        return np.concatenate([zz @ w - zy, [0.5 * (w @ zz @ w - 2 * w @ zy + yy), 1.0]])

    return sums


def standardized_rows(
    train: DataFrame, features: Sequence[str], label: str, stats: dict
) -> DataFrame:
    xs = [(F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in features]
    rows = train.select(
        *[x.alias(f"x{i}") for i, x in enumerate(xs)],
        F.col(label).cast("double").alias("y"),
    )
    return cut_lineage(rows)


def fit_sgd(train: DataFrame, features: Sequence[str], label: str, params: dict) -> LinearFit:
    """SGD regressor on raw features (standardized internally)."""
    dim = len(features) + 1
    loss = params.get("loss", "squared_error")
    stats = scaler_stats(train, features)
    products = mean_products(moments(train, features, label), stats, features)
    if loss == "squared_error":
        gradient_sums = moment_gradient_sums(*products)
    else:
        rows = standardized_rows(train, features, label, stats)
        gradient_sums = sql_gradient_sums(rows, dim, loss, float(params.get("epsilon", 0.1)))
    w = descend(
        gradient_sums, products[0], products[1][-1],
        penalty=params.get("penalty", "l2"),
        alpha=float(params.get("alpha", 1e-4)),
        l1_ratio=float(params.get("l1_ratio", 0.15)),
        learning_rate=params.get("learning_rate", "invscaling"),
        eta0=float(params.get("eta0", 0.01)),
        power_t=float(params.get("power_t", 0.25)),
        max_iter=int(params.get("max_iter", 1000)),
        tol=params.get("tol", 1e-3),
    )
    coef = np.array([w[i] / stats[c][1] for i, c in enumerate(features)])
    intercept = float(w[-1] - sum(w[i] * stats[c][0] / stats[c][1] for i, c in enumerate(features)))
    return LinearFit(list(features), coef, intercept)
