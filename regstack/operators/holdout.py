"""Honest held-out data: observations that leak from training to test, and backtests of retraining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstack.functions.core import is_number
from regstack.operators.evaluate import metric_aggs
from regstack.operators.linear import Moments, fit_from_moments, grouped_moments
from regstack.operators.prep import _FEATS, _TEST, assign_split


def month_of(time: str | Column) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows in which every listed column is a finite number."""
    for c in columns:
        df = df.where(is_number(c))
    return df


def leaked_rows(df: DataFrame, key: str, columns: Sequence[str], test_size: float = 0.2,
                seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Test rows whose observation a training row holds too, and all test rows.

    Training rows are reduced to one row per observation before the join, so
    an observation repeated a million times costs one row there.
    """
    split = assign_split(complete_rows(df, columns), key, test_size, seed)
    test = split.where("split = 'test'").drop("split")
    held = split.where("split = 'train'").groupBy(*columns).agg(
        F.count(F.lit(1)).alias("n_copies"), F.min(key).alias("first_copy_id"))
    return test.select(key, *columns).join(held, list(columns)).select(key, "n_copies", "first_copy_id"), test


_ALL = [*_FEATS, "medv"]
SPLIT_LEAKAGE_SQL = f"""
WITH v AS (SELECT *, {_TEST} < 0.2 AS held_out FROM tracts WHERE {' AND '.join(f'isfinite({c})' for c in _ALL)})
SELECT t.tract_id, count(*) AS n_copies, min(r.tract_id) AS first_copy_id
FROM v t JOIN v r ON {' AND '.join(f't.{c} = r.{c}' for c in _ALL)}
WHERE t.held_out AND NOT r.held_out GROUP BY t.tract_id
"""


def retrain_backtest(df: DataFrame, time: str, features: Sequence[str], target: str, model: str = "ridge",
                     params: dict | None = None) -> DataFrame:
    """Errors of a model refitted each month on all earlier rows, and of one fitted on the first month only.

    Each month's rows are aggregated once into the statistics that a linear
    fit needs.  Adding up those of the earlier months gives every month's
    training set, so twelve refits read the table no more often than one.
    """
    rows = complete_rows(df, [*features, target]).select(*features, target, month_of(time).alias("month")).where(
        "month IS NOT NULL")
    by_month = grouped_moments(rows, "month", features, target)
    months = sorted(by_month)
    fits, seen, stale = [], Moments(0, None, None), None
    for previous, month in zip(months, months[1:]):
        seen = seen.merge(by_month[previous])
        w, b = fit_from_moments(model, seen, params or {})
        fresh = [float(v) for v in (*w, b)]
        stale = stale or fresh
        fits.append((month, int(seen.n), fresh, stale))
    fits = df.sparkSession.createDataFrame(fits, "month DATE, n_train BIGINT, fresh ARRAY<DOUBLE>, stale ARRAY<DOUBLE>")

    def predicted(weights):
        return sum((F.col(c) * F.col(weights)[i] for i, c in enumerate(features)), F.col(weights)[len(features)])

    scored = rows.join(fits, "month").select("month", "n_train", target, predicted("fresh").alias("predicted"),
                                             (F.col(target) - predicted("stale")).alias("stale_error"))
    constant = F.min(target) == F.max(target)
    return scored.groupBy("month", "n_train").agg(
        *metric_aggs(target, "predicted"), constant.alias("constant"),
        F.sqrt(F.avg(F.col("stale_error") * F.col("stale_error"))).alias("stale_rmse")).select(
        "month", "n_train", F.col("n").alias("n_test"), F.when(~F.col("constant"), F.col("r2")).alias("r2_score"),
        "rmse", "mae", "stale_rmse")
