"""Linear regressors fitted from distributed sufficient statistics.

Least squares, ridge, lasso and elastic net only need the centered
co-moments of features and label.  A means pass and one aggregation of
mean-shifted product sums (partially aggregated on every executor) yield a
(d+1)x(d+1) matrix; the driver then solves the penalized problem exactly on
that small matrix.  The data never leaves the executors, and the cost is two
passes whatever the row count.

Grouped statistics (per fold, per run) merge exactly with the parallel
co-moment formula, so k-fold cross-validation of every linear model is a
single ``groupBy(fold)`` job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Count, means and centered co-moment sums of [features..., label]."""

    n: float
    mean: np.ndarray
    comoment: np.ndarray  # sum over rows of (v - mean)(v - mean)^T

    @property
    def d(self) -> int:
        return len(self.mean) - 1

    def merge(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        com = self.comoment + other.comoment + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, com)


def _shift_of(df: DataFrame, columns: Sequence[str]) -> tuple[float, list[float]]:
    """Row count and column means: the shift that keeps product sums exact."""
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}")
                                                 for i, c in enumerate(columns)]).first()
    return float(row["n"]), [0.0 if row[f"m{i}"] is None else float(row[f"m{i}"])
                             for i in range(len(columns))]


def moment_aggs(columns: Sequence[str], shift: Sequence[float]) -> list[Column]:
    """Sums of shifted values and of their pairwise products (plain sums)."""
    z = [F.col(c) - F.lit(s) for c, s in zip(columns, shift)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(zi).alias(f"s{i}") for i, zi in enumerate(z)]
    for i in range(len(z)):
        for j in range(i, len(z)):
            aggs.append(F.sum(z[i] * z[j]).alias(f"c{i}_{j}"))
    return aggs


def _row_to_moments(row, k: int, shift: Sequence[float]) -> Moments:
    n = float(row["n"])
    if n == 0:
        return Moments(0.0, np.zeros(k), np.zeros((k, k)))
    sums = np.array([float(row[f"s{i}"]) for i in range(k)])
    raw = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            raw[i, j] = raw[j, i] = float(row[f"c{i}_{j}"])
    offset = sums / n
    com = raw - n * np.outer(offset, offset)
    return Moments(n, np.asarray(shift, dtype=float) + offset, com)


def moments(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """Sufficient statistics of a linear fit: a means pass, then one pass of
    mean-shifted product sums (stable, and cheaper than per-pair covariance
    aggregates)."""
    cols = [*features, label]
    n, shift = _shift_of(df, cols)
    if n == 0:
        return Moments(0.0, np.zeros(len(cols)), np.zeros((len(cols), len(cols))))
    row = df.agg(*moment_aggs(cols, shift)).first()
    return _row_to_moments(row, len(cols), shift)


def grouped_moments(
    df: DataFrame, group: str, features: Sequence[str], label: str
) -> dict:
    """Statistics per value of ``group`` (e.g. fold); one row per group.

    All groups share the global mean as shift, which stays close to every
    group's own mean, so the per-group co-moments keep their precision.
    """
    cols = [*features, label]
    _, shift = _shift_of(df, cols)
    rows = df.groupBy(group).agg(*moment_aggs(cols, shift)).collect()
    return {r[group]: _row_to_moments(r, len(cols), shift) for r in rows}


@dataclass
class LinearFit:
    """Coefficients on raw features plus intercept (and optional extras)."""

    features: list[str]
    coef: np.ndarray
    intercept: float
    extras: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coef):
            expr = expr + F.col(c) * F.lit(float(w))
        return expr

    def terms(self) -> list[tuple[str, float]]:
        out = [("intercept", float(self.intercept))]
        out += [(c, float(w)) for c, w in zip(self.features, self.coef)]
        out += [(k, float(v)) for k, v in self.extras.items()]
        return out


def _raw_second_moments(m: Moments):
    d = m.d
    cxx = m.comoment[:d, :d]
    cxy = m.comoment[:d, d]
    mx = m.mean[:d]
    my = m.mean[d]
    return cxx + m.n * np.outer(mx, mx), cxy + m.n * mx * my


def solve_ridge(m: Moments, alpha: float = 0.0, fit_intercept: bool = True):
    """Minimize sum((y - Xw - b)^2) + alpha * sum(w^2); b unpenalized."""
    d = m.d
    if fit_intercept:
        a, rhs = m.comoment[:d, :d], m.comoment[:d, d]
    else:
        a, rhs = _raw_second_moments(m)
    a = a + alpha * np.eye(d)
    if alpha > 0:
        w = np.linalg.solve(a, rhs)
    else:
        w = np.linalg.lstsq(a, rhs, rcond=None)[0]
    b = float(m.mean[d] - m.mean[:d] @ w) if fit_intercept else 0.0
    return w, b


def solve_elastic_net(
    m: Moments,
    alpha: float,
    l1_ratio: float,
    fit_intercept: bool = True,
    max_sweeps: int = 200_000,
    tol: float = 1e-13,
):
    """Exact coordinate descent in covariance form.

    Minimizes sum((y - Xw - b)^2)/(2n) + alpha*r*|w|_1 + alpha*(1-r)*|w|^2/2.
    Each sweep costs O(d^2) on the driver; no pass over the data.
    """
    d = m.d
    if m.n == 0:
        raise ValueError("cannot fit a model on zero rows")
    if fit_intercept:
        g, c = m.comoment[:d, :d] / m.n, m.comoment[:d, d] / m.n
    else:
        sxx, sxy = _raw_second_moments(m)
        g, c = sxx / m.n, sxy / m.n
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    w = np.zeros(d)
    diag = np.diag(g).copy()
    scale = np.sqrt(np.maximum(diag, 1e-300))
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(d):
            if diag[j] <= 0:
                continue
            rho = c[j] - g[j] @ w + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (diag[j] + l2)
            change = abs(new - w[j]) * scale[j]
            if change > biggest:
                biggest = change
            w[j] = new
        if biggest < tol:
            break
    if l1 > 0:
        w[np.abs(w) < 1e-8] = 0.0
    b = float(m.mean[d] - m.mean[:d] @ w) if fit_intercept else 0.0
    return w, b


def fold_r2(m: Moments, w: np.ndarray, b: float) -> float:
    """R-squared of (w, b) on the rows summarized by ``m``, from moments only."""
    d = m.d
    cxx, cxy, cyy = m.comoment[:d, :d], m.comoment[:d, d], m.comoment[d, d]
    resid_mean = m.mean[d] - m.mean[:d] @ w - b
    sse = cyy - 2 * w @ cxy + w @ cxx @ w + m.n * resid_mean**2
    if cyy <= 0:
        return 1.0 if sse <= 1e-12 * max(1.0, abs(m.mean[d])) else 0.0
    return float(1.0 - sse / cyy)


LINEAR_SOLVERS = ("linear_regression", "ridge", "lasso", "elastic_net")


def fit_from_moments(model: str, m: Moments, params: dict) -> tuple[np.ndarray, float]:
    fi = bool(params.get("fit_intercept", True))
    if model == "linear_regression":
        return solve_ridge(m, 0.0, fi)
    if model == "ridge":
        return solve_ridge(m, float(params.get("alpha", 1.0)), fi)
    if model == "lasso":
        return solve_elastic_net(m, float(params.get("alpha", 1.0)), 1.0, fi)
    if model == "elastic_net":
        return solve_elastic_net(
            m, float(params.get("alpha", 1.0)), float(params.get("l1_ratio", 0.5)), fi
        )
    raise ValueError(f"{model} is not solved from moments")


def fit_linear(
    train: DataFrame, features: Sequence[str], label: str, model: str, params: dict | None = None
) -> LinearFit:
    """Fit one of the closed-form linear models on the training rows."""
    m = moments(train, features, label)
    if m.n == 0:
        raise ValueError("cannot fit a model on zero rows")
    w, b = fit_from_moments(model, m, params or {})
    return LinearFit(list(features), w, b)


def fit_huber(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    epsilon: float = 1.35,
    alpha: float = 1e-4,
    max_iter: int = 100,
    fit_intercept: bool = True,
    tol: float = 1e-10,
) -> LinearFit:
    """Huber regression with a jointly estimated scale (MLlib, L-BFGS).

    MLlib minimizes (1/2n) sum(s + H(r/s) s) + (lambda/2)|w|^2, so the penalty
    alpha*|w|^2 of the un-normalized objective maps to lambda = alpha / n.
    Features are centred first, which leaves the coefficients what they are
    and keeps the intercept from slowing the search.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    if not (1.0 < epsilon <= 10.0):
        raise ValueError(f"epsilon must lie in (1, 10], got {epsilon}")
    if alpha < 0:
        raise ValueError("alpha must be >= 0")
    n, *means = train.agg(F.count(F.lit(1)), *[F.avg(c) for c in features]).first()
    if n == 0:
        raise ValueError("cannot fit a model on zero rows")
    centre = np.array(means, float) if fit_intercept else np.zeros(len(features))
    centred = F.array(*[F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(features, centre, strict=True)])
    vec = train.select(array_to_vector(centred).alias("_features"), label)
    lr = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        loss="huber",
        epsilon=float(epsilon),
        regParam=float(alpha) / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=fit_intercept,
        maxIter=max(int(max_iter), 1000),
        tol=tol,
    )
    model = lr.fit(vec)
    coef = np.array(model.coefficients.toArray())
    return LinearFit(
        list(features),
        coef,
        float(model.intercept - coef @ centre),
        {"scale": float(model.scale)},
    )


class LinearTermsModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted linear model as a persistable ``pyspark.ml`` transformer.

    Scoring is a single projection (intercept + sum of coefficient*feature),
    so it runs inside whole-stage code generation.  Rows with a null or NaN
    feature score null.
    """

    featureCols = Param(Params._dummy(), "featureCols", "feature columns",
                        typeConverter=TypeConverters.toListString)
    coefficients = Param(Params._dummy(), "coefficients", "coefficients",
                         typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept",
                      typeConverter=TypeConverters.toFloat)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column",
                          typeConverter=TypeConverters.toString)

    def __init__(self, featureCols=None, coefficients=None, intercept=0.0,
                 predictionCol="prediction"):
        super().__init__()
        self._setDefault(predictionCol="prediction", intercept=0.0)
        kwargs = {"intercept": float(intercept), "predictionCol": predictionCol}
        if featureCols is not None:
            kwargs["featureCols"] = list(featureCols)
        if coefficients is not None:
            kwargs["coefficients"] = [float(v) for v in coefficients]
        self._set(**kwargs)

    @classmethod
    def from_fit(cls, fit: LinearFit) -> "LinearTermsModel":
        return cls(fit.features, fit.coef, fit.intercept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feats = self.getOrDefault(self.featureCols)
        coefs = self.getOrDefault(self.coefficients)
        expr = F.lit(self.getOrDefault(self.intercept))
        ok = F.lit(True)
        for c, w in zip(feats, coefs):
            expr = expr + F.col(c) * F.lit(w)
            ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
        return dataset.withColumn(
            self.getOrDefault(self.predictionCol), F.when(ok, expr)
        )
