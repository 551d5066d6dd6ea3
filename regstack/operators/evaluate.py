"""Scoring and evaluation: metrics, errors, residual bins, importances.

Metrics are grouped aggregations with partial (map-side) aggregation, so a
run that holds a large share of all rows does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstack.functions.core import finite


def metric_aggs(y: str, p: str, usable: Column | None = None) -> list[Column]:
    """Aggregates for n, R-squared, RMSE, MAE and MAPE over usable rows.

    R-squared is 1 - SSE/SST with SST = n * var_pop(y) (a stable one-pass
    variance); on a constant target it is 1 when every prediction is exact,
    else 0.  MAPE is 100 * mean(|y - p| / |y|) over rows with y <> 0.
    """
    if usable is None:
        usable = finite(y) & finite(p)
    yy = F.when(usable, F.col(y))
    err = F.when(usable, F.col(y) - F.col(p))
    n = F.count_if(usable)
    sse = F.sum(err * err)
    sst = F.var_pop(yy) * n
    r2 = (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    ape = F.when(usable & (F.col(y) != 0), F.abs(err) / F.abs(F.col(y)))
    return [
        n.cast("bigint").alias("n"),
        r2.alias("r2"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.avg(ape) * 100.0).alias("mape"),
        F.count_if(usable & (F.col(y) == 0)).cast("bigint").alias("n_zero_actual"),
    ]


def regression_metrics(
    df: DataFrame,
    group_cols: Sequence[str] = ("run_id",),
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Per group: n, n_skipped, r2, rmse, mae, mape, n_zero_actual."""
    usable = finite(actual) & finite(predicted)
    aggs = metric_aggs(actual, predicted, usable)
    out = df.groupBy(*group_cols).agg(*aggs, F.count(F.lit(1)).alias("_all"))
    return out.select(
        *group_cols, "n", (F.col("_all") - F.col("n")).alias("n_skipped"),
        "r2", "rmse", "mae", "mape", "n_zero_actual",
    )


def score(df: DataFrame, actual: str, predicted: str) -> dict:
    """Metrics of one scored table, as a small dict on the driver."""
    row = df.agg(*metric_aggs(actual, predicted)).first()
    return {k: row[k] for k in ("n", "r2", "rmse", "mae", "mape")}


def prediction_errors(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per row: error, absolute error and percentage error (null when y = 0)."""
    err = F.col(actual) - F.col(predicted)
    return df.select(
        "run_id", "row_id", actual, predicted,
        err.alias("error"),
        F.abs(err).alias("abs_error"),
        F.when(F.col(actual) != 0, 100.0 * F.abs(err) / F.abs(F.col(actual))).alias("pct_error"),
    )


def residual_diagnostics(
    df: DataFrame, bins: int = 20, group: str = "run_id",
    actual: str = "actual", predicted: str = "predicted",
) -> DataFrame:
    """Residual statistics in equal-width bins of the prediction, per run.

    The range per run is one grouped aggregation joined back on the run key
    (one row per run, small); binning and the second aggregation are
    projections and a partial aggregation on (run, bin).
    """
    if bins < 1:
        raise ValueError("bins must be >= 1")
    usable = df.where(finite(actual) & finite(predicted)).select(group, actual, predicted)
    ranges = usable.groupBy(group).agg(
        F.min(predicted).alias("_lo"), F.max(predicted).alias("_hi")
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(predicted) - F.col("_lo")) / width) + 1, F.lit(bins))
    ).cast("int")
    resid = F.col(actual) - F.col(predicted)
    binned = usable.join(ranges, group).select(
        group, b.alias("bin"), "_lo", "_hi", actual, resid.alias("_r")
    )
    out = binned.groupBy(group, "bin").agg(
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        F.count(F.lit(1)).alias("n"),
        F.avg(actual).alias("mean_actual"),
        F.avg("_r").alias("mean_residual"),
        F.stddev_pop("_r").alias("std_residual"),
    )
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    lo = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("bin") - 1) * w
    )
    hi = F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w)
    )
    return out.select(
        group, "bin", lo.alias("lo"), hi.alias("hi"), "n",
        "mean_actual", "mean_residual", "std_residual",
    )


def approx_abs_error_quantiles(
    df: DataFrame, group: str = "run_id", actual: str = "actual",
    predicted: str = "predicted", accuracy: int = 10_000,
) -> DataFrame:
    """p50/p90/p99 of |actual - predicted| per run, as Greenwald-Khanna sketches.

    ``percentile_approx`` keeps a bounded sketch per group and merges them
    map-side; with accuracy 10 000 the rank error is at most n/10 000.
    """
    usable = df.where(finite(actual) & finite(predicted))
    q = F.percentile_approx(F.abs(F.col(actual) - F.col(predicted)), [0.5, 0.9, 0.99], accuracy)
    return usable.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        group, "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def top_importances(spark, features: Sequence[str], importances, k: int = 5) -> DataFrame:
    """Rank impurity importances (normalized to sum 1) and keep the top k."""
    vals = [float(v) for v in importances]
    total = sum(vals)
    if total > 0:
        vals = [v / total for v in vals]
    pairs = sorted(zip(features, vals), key=lambda t: (-t[1], t[0]))[:k]
    rows = [(i + 1, f, v) for i, (f, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rank INT, feature STRING, importance DOUBLE")


PREDICTION_ERRORS_SQL = """
SELECT run_id, row_id, actual, predicted, actual - predicted AS error, abs(actual - predicted) AS abs_error,
       CASE WHEN actual <> 0 THEN 100.0 * abs(actual - predicted) / abs(actual) END AS pct_error
FROM predictions
"""

REGRESSION_METRICS_SQL = """
WITH u AS (
  SELECT run_id, actual AS y, predicted AS p,
         actual IS NOT NULL AND predicted IS NOT NULL AND NOT isnan(actual) AND NOT isnan(predicted) AS ok
  FROM predictions
), s AS (
  SELECT run_id, count(*) FILTER (WHERE ok) AS n, count(*) FILTER (WHERE NOT ok) AS n_skipped,
         sum((y - p) * (y - p)) FILTER (WHERE ok) AS sse,
         var_pop(y) FILTER (WHERE ok) * count(*) FILTER (WHERE ok) AS sst,
         avg((y - p) * (y - p)) FILTER (WHERE ok) AS mse, avg(abs(y - p)) FILTER (WHERE ok) AS mae,
         100.0 * avg(abs(y - p) / abs(y)) FILTER (WHERE ok AND y <> 0) AS mape,
         count(*) FILTER (WHERE ok AND y = 0) AS n_zero_actual
  FROM u GROUP BY run_id
)
SELECT run_id, n, n_skipped,
       CASE WHEN n = 0 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2,
       sqrt(mse) AS rmse, mae, mape, n_zero_actual
FROM s
"""

RESIDUAL_DIAGNOSTICS_SQL = """
WITH u AS (
  SELECT run_id, actual, predicted FROM predictions
  WHERE actual IS NOT NULL AND predicted IS NOT NULL AND NOT isnan(actual) AND NOT isnan(predicted)
), r AS (
  SELECT run_id, min(predicted) AS lo, max(predicted) AS hi FROM u GROUP BY run_id
), b AS (
  SELECT u.run_id, r.lo, r.hi, u.actual, u.actual - u.predicted AS res,
         CAST(CASE WHEN r.hi = r.lo THEN 1
              ELSE least(floor((u.predicted - r.lo) / ((r.hi - r.lo) / 20)) + 1, 20) END AS INTEGER) AS bin
  FROM u JOIN r USING (run_id)
)
SELECT run_id, bin,
       CASE WHEN any_value(hi) = any_value(lo) THEN any_value(lo)
            ELSE any_value(lo) + (bin - 1) * ((any_value(hi) - any_value(lo)) / 20) END AS lo,
       CASE WHEN any_value(hi) = any_value(lo) THEN any_value(hi)
            WHEN bin = 20 THEN any_value(hi)
            ELSE any_value(lo) + bin * ((any_value(hi) - any_value(lo)) / 20) END AS hi,
       count(*) AS n, avg(actual) AS mean_actual, avg(res) AS mean_residual, stddev_pop(res) AS std_residual
FROM b GROUP BY run_id, bin
"""
