"""Kernel support-vector regression approximated with Nystroem features.

m landmark rows (a parameter, so the broadcast has a proven size bound) are
picked by the smallest seeded hash of the row key - a distributed top-m,
not a driver loop.  The kernel between every row and the landmarks is
mapped through K_mm^(-1/2) (Williams and Seeger 2001), giving m features per
row on the executors; the epsilon-insensitive linear problem on those
features is solved by distributed gradient steps with penalty 1/(C n).
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.functions.core import seeded_key, uniform_hash
from regstack.session import cut_lineage


def kernel(a: np.ndarray, b: np.ndarray, kind: str, gamma: float, degree: int, coef0: float):
    if kind == "linear":
        return a @ b.T
    if kind == "poly":
        return (gamma * (a @ b.T) + coef0) ** degree
    if kind == "sigmoid":
        return np.tanh(gamma * (a @ b.T) + coef0)
    sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.exp(-gamma * np.maximum(sq, 0.0))


class NystroemSVR:
    """Fitted model: landmarks, projection and weights; ``transform`` scores."""

    def __init__(self, features, landmarks, proj, w, kind, gamma, degree, coef0, stats):
        self.features = list(features)
        self.landmarks, self.proj, self.w = landmarks, proj, w
        self.kind, self.gamma, self.degree, self.coef0 = kind, gamma, degree, coef0
        self.stats = stats

    def _map(self, x: np.ndarray) -> np.ndarray:
        k = kernel(x, self.landmarks, self.kind, self.gamma, self.degree, self.coef0)
        return k @ self.proj

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        spark = df.sparkSession
        state = spark.sparkContext.broadcast(
            (self.landmarks, self.proj, self.w, self.kind, self.gamma, self.degree,
             self.coef0, self.stats, self.features)
        )
        from pyspark.sql.types import DoubleType, StructField, StructType

        schema = StructType([*df.schema.fields, StructField(out, DoubleType())])

        def score(batches):
            lm, proj, w, kind, gamma, degree, coef0, stats, feats = state.value
            for pdf in batches:
                x = pdf[feats].to_numpy(dtype=float)
                ok = np.isfinite(x).all(axis=1)
                pred = np.full(len(pdf), np.nan)
                if ok.any():
                    xs = (x[ok] - stats[0]) / stats[1]
                    phi = kernel(xs, lm, kind, gamma, degree, coef0) @ proj
                    pred[ok] = phi @ w[:-1] + w[-1]
                pdf = pdf.copy()
                pdf[out] = np.where(ok, pred, None)
                yield pdf

        return df.mapInPandas(score, schema)


def _normal_sums(rows: DataFrame, w: np.ndarray, c: float, eps: float, first: bool):
    """Weighted normal equations of one IRLS step, summed over all rows.

    Rows outside the epsilon tube get weight C / (|r| - eps) and target
    y - eps*sign(r); rows inside get weight 0.  Partial sums come from numpy
    per Arrow batch and are added by MLlib's Summarizer (partial aggregation).
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    dim = len(w)

    def partial(batches):
        for pdf in batches:
            x = np.stack(pdf["x"].to_numpy())
            y = pdf["y"].to_numpy(float)
            if first:
                a = np.full(len(y), c)
                t = y
                loss = 0.0
            else:
                r = y - x @ w
                e = np.abs(r) - eps
                a = np.where(e > 0, c / np.maximum(e, 1e-6), 0.0)
                t = y - eps * np.sign(r)
                loss = float(np.maximum(e, 0).sum())
            xa = x * a[:, None]
            out = np.concatenate([(xa.T @ x).ravel(), xa.T @ t, [loss]])
            yield pd.DataFrame({"g": [out.tolist()]})

    res = (rows.mapInPandas(partial, "g ARRAY<DOUBLE>")
           .select(array_to_vector("g").alias("g"))
           .select(Summarizer.sum(F.col("g")).alias("s")).first())
    v = np.array(res["s"].toArray())
    return v[: dim * dim].reshape(dim, dim), v[dim * dim: dim * dim + dim], v[-1]


def solve_irls(rows: DataFrame, dim: int, c: float, eps: float, max_iter: int = 100,
               tol: float = 1e-5) -> np.ndarray:
    """Primal SVR, 0.5*|w|^2 + C*sum(max(0, |y - x.w| - eps)), by iteratively
    reweighted least squares (Perez-Cruz et al. 2000); the bias (last
    column) is not penalized.  Each iteration is one Spark job; the driver
    solves a dim x dim system.  A warning tells if the objective still moves
    by more than a share of ``tol`` after ``max_iter`` iterations."""
    reg = np.eye(dim)
    reg[-1, -1] = 1e-9
    w = np.zeros(dim)
    before = np.inf
    for it in range(max_iter):
        a, b, loss = _normal_sums(rows, w, c, eps, first=(it == 0))
        objective = 0.5 * float(w[:-1] @ w[:-1]) + c * loss
        if it > 1 and abs(before - objective) <= tol * max(1.0, objective):
            return w
        before = objective
        w = np.linalg.solve(a + reg, b)
    warnings.warn(f"support-vector regression has not converged after {max_iter} iterations", stacklevel=2)
    return w


def fit_svr(train: DataFrame, key: str, features: Sequence[str], label: str, params: dict) -> NystroemSVR:
    seed = int(params.get("random_state", 42))
    m = int(params.get("n_components", 300))
    kind = params.get("kernel", "rbf")
    degree = int(params.get("degree", 3))
    coef0 = float(params.get("coef0", 0.0))
    c = float(params.get("C", 1.0))
    eps = float(params.get("epsilon", 0.1))
    d = len(features)
    gamma_p = params.get("gamma", "scale")
    if gamma_p == "scale":
        var = train.select(F.explode(F.array(*[F.col(f) for f in features])).alias("v")).agg(
            F.var_pop("v")).first()[0] or 1.0
        gamma = 1.0 / (d * var) if var > 0 else 1.0
    elif gamma_p == "auto":
        gamma = 1.0 / d
    else:
        gamma = float(gamma_p)
    mean = np.zeros(d)
    std = np.ones(d)
    h = uniform_hash(seeded_key(f"svr:{seed}:", key))
    lm_rows = train.select(h.alias("h"), *features).orderBy("h").limit(m).collect()
    landmarks = np.array([[float(r[f]) for f in features] for r in lm_rows])
    kmm = kernel(landmarks, landmarks, kind, gamma, degree, coef0)
    vals, vecs = np.linalg.eigh(kmm)
    keep = vals > max(vals.max(), 0) * 1e-10
    proj = vecs[:, keep] / np.sqrt(vals[keep])
    width = proj.shape[1]
    state = train.sparkSession.sparkContext.broadcast((landmarks, proj, kind, gamma, degree, coef0))

    def featurize(batches):
        lm, pj, kd, gm, dg, c0 = state.value
        for pdf in batches:
            x = pdf[list(features)].to_numpy(dtype=float)
            phi = kernel(x, lm, kd, gm, dg, c0) @ pj
            xs = np.concatenate([phi, np.ones((len(pdf), 1))], axis=1)
            yield pd.DataFrame({"x": list(xs), "y": pdf[label].to_numpy(float),
                                "u": pdf["_u"].to_numpy(float)})

    rows = train.select(*features, label, h.alias("_u")).mapInPandas(
        featurize, "x ARRAY<DOUBLE>, y DOUBLE, u DOUBLE")
    rows = cut_lineage(rows)
    w = solve_irls(rows, width + 1, c, eps, int(params.get("max_iter", 100)))
    return NystroemSVR(features, landmarks, proj, w, kind, gamma, degree, coef0, (mean, std))
