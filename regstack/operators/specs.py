"""Model registry: the 14 regressors, their defaults and parameter checks.

A spec is ``(model name, params)`` with params as text (the way they are
stored in tables).  ``resolve_params`` overlays the caller's params on the
registry defaults, converts them to typed values and checks their ranges, so
an invalid spec fails before any data is read.
"""

from __future__ import annotations

import math

# Registry defaults per model (seed 42 wherever randomness is involved).
DEFAULTS: dict[str, dict] = {
    "linear_regression": {"fit_intercept": True},
    "ridge": {"alpha": 1.0, "fit_intercept": True},
    "lasso": {"alpha": 1.0, "max_iter": 1000, "tol": 1e-4, "fit_intercept": True},
    "elastic_net": {"alpha": 1.0, "l1_ratio": 0.5, "max_iter": 1000, "tol": 1e-4,
                    "fit_intercept": True},
    "huber": {"epsilon": 1.35, "alpha": 1e-4, "max_iter": 100, "fit_intercept": True},
    "sgd": {"loss": "squared_error", "penalty": "l2", "alpha": 1e-4,
            "l1_ratio": 0.15, "learning_rate": "invscaling", "eta0": 0.01,
            "power_t": 0.25, "max_iter": 1000, "tol": 1e-3, "epsilon": 0.1,
            "random_state": 42},
    "decision_tree": {"max_depth": 10, "min_samples_split": 2, "min_samples_leaf": 1,
                      "criterion": "squared_error", "splitter": "best", "random_state": 42},
    "random_forest": {"n_estimators": 100, "max_depth": 10, "min_samples_split": 2,
                      "min_samples_leaf": 1, "max_features": None, "bootstrap": True,
                      "random_state": 42},
    "extra_trees": {"n_estimators": 100, "max_depth": 10, "min_samples_split": 2,
                    "min_samples_leaf": 1, "random_state": 42},
    "gradient_boosting": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 5,
                          "min_samples_split": 2, "min_samples_leaf": 1, "subsample": 1.0,
                          "loss": "squared_error", "alpha": 0.9, "random_state": 42},
    "adaboost": {"n_estimators": 50, "learning_rate": 1.0, "loss": "linear",
                 "random_state": 42},
    "bagging": {"n_estimators": 10, "max_samples": 1.0, "max_features": 1.0,
                "bootstrap": True, "bootstrap_features": False, "random_state": 42},
    "svr": {"kernel": "rbf", "C": 1.0, "epsilon": 0.1, "gamma": "scale", "degree": 3,
            "coef0": 0.0, "n_components": 300, "random_state": 42},
    "knn": {"n_neighbors": 5, "weights": "uniform", "p": 2},
}

# Parameters that pick a method but not a result (a seed does nothing to a fit without
# randomness); accepted and ignored.
IGNORED = {"random_state", "solver", "selection", "algorithm", "leaf_size", "n_jobs", "verbose",
           "warm_start", "shuffle", "cache_size"}

# Allowed ranges: (low, high, low_open, high_open); None means unbounded.
RANGES: dict[str, dict[str, tuple]] = {
    "ridge": {"alpha": (0, 1000, True, False)},
    "lasso": {"alpha": (0, 1000, True, False), "max_iter": (100, 100000, False, False)},
    "elastic_net": {"alpha": (0, 1000, True, False), "l1_ratio": (0, 1, False, False),
                    "max_iter": (100, 100000, False, False)},
    "huber": {"epsilon": (1, 10, True, False), "alpha": (0, None, False, False),
              "max_iter": (10, 10000, False, False)},
    "sgd": {"alpha": (0, None, False, False), "eta0": (0, None, True, False),
            "max_iter": (1, 100000, False, False)},
    "decision_tree": {"max_depth": (1, 100, False, False),
                      "min_samples_split": (2, 100, False, False),
                      "min_samples_leaf": (1, 100, False, False)},
    "random_forest": {"n_estimators": (10, 1000, False, False),
                      "max_depth": (1, 100, False, False),
                      "min_samples_split": (2, 100, False, False),
                      "min_samples_leaf": (1, 100, False, False)},
    "extra_trees": {"n_estimators": (10, 1000, False, False),
                    "max_depth": (1, 100, False, False),
                    "min_samples_leaf": (1, 100, False, False)},
    "gradient_boosting": {"n_estimators": (10, 1000, False, False),
                          "learning_rate": (0, 1, True, False),
                          "max_depth": (1, 50, False, False),
                          "min_samples_split": (2, 100, False, False),
                          "min_samples_leaf": (1, 100, False, False),
                          "subsample": (0, 1, True, False)},
    "adaboost": {"n_estimators": (10, 500, False, False),
                 "learning_rate": (0, 10, True, False)},
    "bagging": {"n_estimators": (5, 200, False, False),
                "max_samples": (0, 1, True, False), "max_features": (0, 1, True, False)},
    "svr": {"C": (0, 1000, True, False), "epsilon": (0, 10, False, False),
            "degree": (1, 10, False, False)},
    "knn": {"n_neighbors": (1, 100, False, False), "p": (1, 5, False, False)},
}

CHOICES: dict[str, dict[str, tuple]] = {
    "sgd": {"loss": ("squared_error", "huber", "epsilon_insensitive"),
            "penalty": ("l2", "l1", "elasticnet", "none"),
            "learning_rate": ("invscaling", "constant", "optimal", "adaptive")},
    "decision_tree": {"criterion": ("squared_error", "friedman_mse"),
                      "splitter": ("best", "random")},
    "gradient_boosting": {"loss": ("squared_error", "absolute_error", "huber", "quantile")},
    "adaboost": {"loss": ("linear", "square", "exponential")},
    "svr": {"kernel": ("rbf", "linear", "poly", "sigmoid")},
    "knn": {"weights": ("uniform", "distance")},
}

# Depth parameters where None or 0 means "as deep as supported".
OPTIONAL_DEPTH = {"decision_tree", "random_forest", "extra_trees"}


class SpecError(ValueError):
    """An unknown model or an invalid parameter value."""


def normalize_model_name(name: str | None) -> str:
    return (name or "").strip().lower()


def _convert(model: str, key: str, value, default):
    if value is None:
        if key == "max_depth" and model in OPTIONAL_DEPTH:
            return None
        raise SpecError(f"{model}: parameter {key!r} has no value")
    if not isinstance(value, str):
        return None if value == 0 and key == "max_depth" and model in OPTIONAL_DEPTH else value
    text = value.strip()
    low = text.lower()
    if key == "max_depth" and model in OPTIONAL_DEPTH and low in ("none", "null", "0"):
        return None
    if isinstance(default, bool) or low in ("true", "false"):
        if low in ("true", "false"):
            return low == "true"
        raise SpecError(f"{model}: {key}={value!r} is not a boolean")
    if key == "max_features" or (key == "gamma" and model == "svr"):
        if low in ("sqrt", "log2", "scale", "auto", "none"):
            return None if low == "none" else low
        try:
            return float(text)
        except ValueError as exc:
            raise SpecError(f"{model}: {key}={value!r} is not valid") from exc
    if isinstance(default, str):
        return text
    try:
        num = float(text)
    except ValueError as exc:
        raise SpecError(f"{model}: {key}={value!r} is not numeric") from exc
    if math.isnan(num) or math.isinf(num):
        raise SpecError(f"{model}: {key}={value!r} is not finite")
    if isinstance(default, int) and not isinstance(default, bool):
        if num != int(num):
            raise SpecError(f"{model}: {key}={value!r} is not an integer")
        return int(num)
    return num


def _check_range(model: str, key: str, v):
    rng = RANGES.get(model, {}).get(key)
    if rng is None or v is None or isinstance(v, str):
        return
    lo, hi, lo_open, hi_open = rng
    bad = (lo is not None and (v < lo or (lo_open and v == lo))) or (
        hi is not None and (v > hi or (hi_open and v == hi))
    )
    if bad:
        raise SpecError(f"{model}: {key}={v} is out of range")


def resolve_params(model_name: str, params: dict | None = None) -> tuple[str, dict]:
    """Overlay params on registry defaults; return (model, typed params).

    Raises ``SpecError`` for an unknown model or parameter, a null value, a
    non-numeric number or a value out of range.
    """
    model = normalize_model_name(model_name)
    if model not in DEFAULTS:
        raise SpecError(f"unknown model {model_name!r}; known: {', '.join(DEFAULTS)}")
    out = dict(DEFAULTS[model])
    for key, value in (params or {}).items():
        if key not in DEFAULTS[model]:
            if key in IGNORED:
                continue
            raise SpecError(f"{model}: unknown parameter {key!r}; known: {', '.join(DEFAULTS[model])}")
        default = DEFAULTS[model][key]
        v = _convert(model, key, value, default)
        if key in CHOICES.get(model, {}) and v not in CHOICES[model][key]:
            raise SpecError(f"{model}: {key}={v!r} is not one of {CHOICES[model][key]}")
        _check_range(model, key, v)
        out[key] = v
    if model == "decision_tree" and out.get("criterion") in ("absolute_error", "poisson"):
        raise SpecError(f"decision_tree: criterion {out['criterion']!r} is not supported")
    if model == "svr" and isinstance(out.get("gamma"), float) and out["gamma"] <= 0:
        raise SpecError("svr: gamma must be positive")
    return model, out
