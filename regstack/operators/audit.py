"""Checks of stored models and data: recorded against measured metrics,
repeated runs, challengers, errors by segment and drift between snapshots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstack.functions.core import canonical_params_text, is_number, metric_value, nan_to_null
from regstack.operators.evaluate import metric_aggs
from regstack.operators.holdout import month_of
from regstack.operators.ranking import exact_quantiles, rank_within
from regstack.sources.tables import TRACT_FEATURES

# Predictions that one task compares with the baseline's.
ROWS_PER_PARTITION = 500_000


def _usable() -> Column:
    return is_number("actual") & is_number("predicted")


def production_model_audit(versions: DataFrame, runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Recorded and measured metrics of every version in Production.

    Only predictions of those versions' runs are aggregated.  A version without
    a run, or without usable predictions, keeps its row with null metrics.
    """
    live = versions.where(F.col("current_stage") == "Production").select("name", "version", "run_id")
    measured = (predictions.join(live.select("run_id").distinct(), "run_id", "left_semi")
                .groupBy("run_id").agg(*metric_aggs("actual", "predicted", _usable())))
    recorded = runs.select("run_id", F.lit(True).alias("found"),
                           nan_to_null(metric_value("metrics", "r2_score")).alias("recorded_r2"),
                           nan_to_null(metric_value("metrics", "rmse")).alias("recorded_rmse"))
    return live.join(recorded, "run_id", "left").join(measured, "run_id", "left").select(
        "name", "version", "run_id", F.coalesce("found", F.lit(False)).alias("run_found"),
        "recorded_r2", "recorded_rmse", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_predictions"),
        F.col("r2").alias("measured_r2"), F.col("rmse").alias("measured_rmse"),
        (F.col("rmse") - F.col("recorded_rmse")).alias("rmse_change"))


PRODUCTION_MODEL_AUDIT_SQL = """
WITH m AS (
  SELECT run_id, count(*) AS n, avg(actual) AS mean_y FROM predictions
  WHERE isfinite(actual) AND isfinite(predicted) GROUP BY run_id
), s AS (
  SELECT run_id, any_value(n) AS n, sum((actual - predicted) ** 2) AS sse, sum((actual - mean_y) ** 2) AS sst,
         min(actual) = max(actual) AS constant
  FROM predictions JOIN m USING (run_id) WHERE isfinite(actual) AND isfinite(predicted) GROUP BY run_id
), r AS (
  SELECT run_id, CASE WHEN NOT isnan(metrics['r2_score']) THEN metrics['r2_score'] END AS r2,
         CASE WHEN NOT isnan(metrics['rmse']) THEN metrics['rmse'] END AS rmse FROM runs
)
SELECT name, version, v.run_id, r.run_id IS NOT NULL AS run_found, r.r2 AS recorded_r2, r.rmse AS recorded_rmse,
       coalesce(s.n, 0) AS n_predictions,
       CASE WHEN constant THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS measured_r2,
       sqrt(sse / s.n) AS measured_rmse, sqrt(sse / s.n) - r.rmse AS rmse_change
FROM model_versions v LEFT JOIN r ON v.run_id = r.run_id LEFT JOIN s ON v.run_id = s.run_id
WHERE current_stage = 'Production'
"""


def production_error_trend(versions: DataFrame, predictions: DataFrame, tracts: DataFrame) -> DataFrame:
    """Errors of every version in Production by the month in which its tracts were observed.

    Predictions are reduced to one row per run and month before versions that
    share a run each take their copy.  A version without usable predictions has no row.
    """
    live = versions.where((F.col("current_stage") == "Production") & F.col("run_id").isNotNull()).select(
        "name", "version", "run_id")
    error = F.col("actual") - F.col("predicted")
    monthly = (predictions.where(_usable()).join(live.select("run_id").distinct(), "run_id", "left_semi")
               .select("run_id", F.col("row_id").alias("tract_id"), error.alias("error"))
               .join(tracts.select("tract_id", month_of("recorded_at").alias("month")), "tract_id")
               .groupBy("run_id", "month").agg(
                   F.count("error").alias("n"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mae"),
                   F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")))
    before = F.lag("rmse").over(Window.partitionBy("name", "version").orderBy("month"))
    return live.join(monthly, "run_id").select(
        "name", "version", "month", "run_id", "n", "mean_error", "mae", "rmse", (F.col("rmse") - before).alias("rmse_change"))


PRODUCTION_ERROR_TREND_SQL = """
WITH e AS (
  SELECT v.name, v.version, date_trunc('month', t.recorded_at AT TIME ZONE 'UTC')::DATE AS month, v.run_id,
         p.actual - p.predicted AS e
  FROM model_versions v JOIN predictions p ON p.run_id = v.run_id JOIN tracts t ON t.tract_id = p.row_id
  WHERE v.current_stage = 'Production' AND isfinite(p.actual) AND isfinite(p.predicted)
), m AS (
  SELECT name, version, month, run_id, count(*) AS n, avg(e) AS mean_error, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
  FROM e GROUP BY ALL
)
SELECT *, rmse - lag(rmse) OVER (PARTITION BY name, version ORDER BY month) AS rmse_change FROM m
"""


def reproducibility_audit(runs: DataFrame) -> DataFrame:
    """Settings with several finished runs on one data version, and whether all scored the same."""
    r2, rmse = metric_value("metrics", "r2_score"), metric_value("metrics", "rmse")
    done = runs.where((F.col("status") == "FINISHED") & F.col("parent_run_id").isNull()
                      & is_number(r2) & is_number(rmse))
    same = done.select(F.array_sort(F.map_entries("params")).alias("entries"),
                       metric_value("tags", "dataset_version").alias("dataset_version"),
                       r2.alias("r2"), rmse.alias("rmse")).groupBy("entries", "dataset_version").agg(
        F.count(F.lit(1)).alias("n_runs"), F.min("r2").alias("r2_min"), F.max("r2").alias("r2_max"),
        F.min("rmse").alias("rmse_min"), F.max("rmse").alias("rmse_max"))
    return same.where(F.col("n_runs") > 1).select(
        canonical_params_text(F.map_from_entries("entries")).alias("params_text"), "dataset_version", "n_runs",
        "r2_min", "r2_max", "rmse_min", "rmse_max",
        ((F.col("r2_min") == F.col("r2_max")) & (F.col("rmse_min") == F.col("rmse_max"))).alias("reproducible"))


REPRODUCIBILITY_AUDIT_SQL = """
WITH r AS (
  SELECT list_sort(map_entries(params)) AS e, tags['dataset_version'] AS dataset_version,
         metrics['r2_score'] AS r2, metrics['rmse'] AS rmse
  FROM runs WHERE status = 'FINISHED' AND parent_run_id IS NULL
    AND isfinite(metrics['r2_score']) AND isfinite(metrics['rmse'])
)
SELECT '{' || array_to_string(list_transform(e, lambda x: '"' || x.key || '": ' ||
         coalesce('"' || x.value || '"', 'null')), ', ') || '}' AS params_text,
       dataset_version, count(*) AS n_runs, min(r2) AS r2_min, max(r2) AS r2_max,
       min(rmse) AS rmse_min, max(rmse) AS rmse_max, min(r2) = max(r2) AND min(rmse) = max(rmse) AS reproducible
FROM r GROUP BY e, dataset_version HAVING count(*) > 1
"""


def largest_run(predictions: DataFrame) -> str | None:
    """The run with the most predictions; ties go to the smaller id."""
    top = predictions.groupBy("run_id").count().orderBy(F.col("count").desc(), "run_id").first()
    return top and top["run_id"]


def challenger_comparison(predictions: DataFrame, baseline: str | None = None) -> DataFrame:
    """Every other run's errors against the baseline's on the rows that both predicted.

    Rows are laid out by ``row_id`` once, which serves the mean error per run
    and row as well as the join to the baseline; the number of partitions
    follows the number of rows, so that no task holds more on larger tables.  A run that shares no row
    with the baseline keeps its row, with null errors.
    """
    baseline = baseline or largest_run(predictions)
    error = F.when(_usable(), F.abs(F.col("actual") - F.col("predicted")))
    parts = max(predictions.sparkSession.sparkContext.defaultParallelism, math.ceil(predictions.count() / ROWS_PER_PARTITION))
    errors = predictions.select("run_id", "row_id", error.alias("e")).repartition(parts, "row_id").groupBy(
        "run_id", "row_id").agg(F.avg("e").alias("challenger"))
    base = errors.where(F.col("run_id") == F.lit(baseline)).select("row_id", F.col("challenger").alias("base"))
    both = errors.where(F.col("run_id") != F.lit(baseline)).join(base, "row_id", "left")
    shared = F.col("challenger").isNotNull() & F.col("base").isNotNull()
    gap = F.when(shared, F.col("challenger") - F.col("base"))
    return both.groupBy("run_id").agg(
        F.lit(baseline).alias("baseline_run_id"), F.count(gap).alias("n_shared"),
        F.avg(F.when(shared, F.col("base"))).alias("baseline_mae"),
        F.avg(F.when(shared, F.col("challenger"))).alias("challenger_mae"),
        F.avg(F.when(shared, (F.col("challenger") < F.col("base")).cast("double"))).alias("share_better"),
        F.avg(gap).alias("mae_difference"),
        (F.stddev_samp(gap) / F.sqrt(F.count(gap))).alias("difference_se"))


CHALLENGER_COMPARISON_SQL = """
WITH b AS (SELECT run_id FROM predictions GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1),
e AS (
  SELECT run_id, row_id, avg(abs(actual - predicted)) AS e FROM predictions
  WHERE isfinite(actual) AND isfinite(predicted) GROUP BY run_id, row_id
), s AS (
  SELECT c.run_id, c.e AS ce, base.e AS be FROM e c
  JOIN e base ON c.row_id = base.row_id AND base.run_id = (SELECT run_id FROM b)
)
SELECT r.run_id, (SELECT run_id FROM b) AS baseline_run_id, count(be) AS n_shared, avg(be) AS baseline_mae,
       avg(ce) AS challenger_mae, avg(CASE WHEN ce < be THEN 1.0 WHEN ce >= be THEN 0.0 END) AS share_better,
       avg(ce - be) AS mae_difference, stddev_samp(ce - be) / sqrt(count(be)) AS difference_se
FROM (SELECT DISTINCT run_id FROM predictions) r LEFT JOIN s ON r.run_id = s.run_id
WHERE r.run_id <> (SELECT run_id FROM b) GROUP BY r.run_id
"""


def _unpivot(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    return df.unpivot(list(keys), list(features), "feature", "value")


def quartile_edges(df: DataFrame, key: str, features: Sequence[str]) -> dict[str, list[float]]:
    """Per feature, the smallest values that a quarter, half and three quarters of its values do not exceed.

    At most three numbers a feature reach the driver; the ranking behind them is distributed.
    """
    values = _unpivot(df.select(key, *features), [key], features).where(is_number("value"))
    ranked = rank_within(values, ["feature"], [F.col("value"), F.col(key)])
    totals = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    wanted = reduce(lambda a, b: a | b, [F.col("rank") == F.ceil(F.col("n") * q) for q in (0.25, 0.5, 0.75)])
    picked = ranked.join(F.broadcast(totals), "feature").where(wanted).select(
        "feature", "value", "n", "rank").collect()
    edges: dict[str, list[float]] = {f: [] for f in features}
    for row in picked:
        hits = sum(row["rank"] == -(-row["n"] * q // 4) for q in (1, 2, 3))
        edges[row["feature"]] += [row["value"]] * hits
    return edges


def error_by_segment(predictions: DataFrame, tracts: DataFrame, key: str = "tract_id",
                     features: Sequence[str] = TRACT_FEATURES) -> DataFrame:
    """Errors of every run by quartile segment (1 to 4; 0: no value) of every feature."""
    edges = quartile_edges(tracts, key, features)

    def segment(c: str) -> Column:
        above = [(F.col(c) > F.lit(e)).cast("int") for e in edges[c]]
        return F.when(is_number(c), sum(above, F.lit(1))).otherwise(F.lit(0))

    segments = tracts.select(F.col(key).alias("row_id"), F.array(*[
        F.struct(F.lit(c).alias("feature"), segment(c).alias("segment")) for c in features]).alias("s"))
    scored = predictions.where(_usable()).select("run_id", "row_id", (
        F.col("actual") - F.col("predicted")).alias("e")).join(segments, "row_id")
    return scored.select("run_id", "e", F.inline("s")).groupBy("run_id", "feature", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("e").alias("mean_error"), F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


ERROR_BY_SEGMENT_SQL = f"""
WITH l AS (
  UNPIVOT (SELECT tract_id, {', '.join(f"coalesce({c}, 'NaN') AS {c}" for c in TRACT_FEATURES)} FROM tracts)
  ON {', '.join(TRACT_FEATURES)} INTO NAME feature VALUE v
), q AS (
  SELECT feature, quantile_disc(v, [0.25, 0.5, 0.75]) AS edges FROM l WHERE isfinite(v) GROUP BY feature
), s AS (
  SELECT tract_id, feature, CAST(CASE WHEN isfinite(v) THEN 1 + len(list_filter(edges, lambda e: e < v))
         ELSE 0 END AS INTEGER) AS segment FROM l LEFT JOIN q USING (feature)
)
SELECT run_id, feature, segment, count(*) AS n, avg(actual - predicted) AS mean_error,
       avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ** 2)) AS rmse
FROM predictions JOIN s ON row_id = tract_id WHERE isfinite(actual) AND isfinite(predicted)
GROUP BY run_id, feature, segment
"""

DRIFT_STATISTICS = ("mean", "std", "q25", "q50", "q75", "missing_share")


def data_drift(df: DataFrame, time: str, baseline: tuple[str, str], current: tuple[str, str], key: str = "tract_id",
               features: Sequence[str] = TRACT_FEATURES) -> DataFrame:
    """Mean, deviation, quartiles and missing share of every feature in two time windows.

    A window holds the rows from its first instant up to, but without, its
    last.  Always one row per feature and statistic, null where a window has
    no values.
    """
    def inside(window: tuple[str, str]) -> Column:
        start, end = (F.to_timestamp(F.lit(t)) for t in window)
        return (F.col(time) >= start) & (F.col(time) < end)

    windows = F.array_compact(F.array(F.when(inside(baseline), F.lit("baseline")),
                                      F.when(inside(current), F.lit("current"))))
    rows = df.select(F.explode(windows).alias("window"), key, *features)
    values = _unpivot(rows, ["window", key], features).withColumn("series", F.struct("window", "feature"))
    good = F.when(is_number("value"), F.col("value"))
    moments = values.groupBy("series").agg(
        F.avg(good).alias("mean"), F.stddev_samp(good).alias("std"),
        (F.count_if(good.isNull()) / F.count(F.lit(1))).alias("missing_share"))
    quartiles = exact_quantiles(values.where(is_number("value")), "series", "value", key, [0.25, 0.5, 0.75])
    quartiles = quartiles.toDF("series", "n", "q25", "q50", "q75").drop("n")
    found = moments.join(quartiles, "series", "left").select("series.*", *DRIFT_STATISTICS).unpivot(
        ["window", "feature"], list(DRIFT_STATISTICS), "statistic", "value")
    sides = found.groupBy("feature", "statistic").agg(*[
        F.max(F.when(F.col("window") == w, F.col("value"))).alias(w) for w in ("baseline", "current")])
    every = df.sparkSession.createDataFrame([(f, s) for f in features for s in DRIFT_STATISTICS],
                                            "feature STRING, statistic STRING")
    return every.join(sides, ["feature", "statistic"], "left").select(
        "feature", "statistic", "baseline", "current",
        F.round(F.col("current") - F.col("baseline"), 9).alias("shift"))


DATA_DRIFT_SQL = f"""
WITH l AS (
  UNPIVOT (SELECT recorded_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AS old,
           {', '.join(f"coalesce({c}, 'NaN') AS {c}" for c in TRACT_FEATURES)} FROM tracts
           WHERE recorded_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
             AND recorded_at < TIMESTAMPTZ '2027-01-01 00:00:00+00')
  ON {', '.join(TRACT_FEATURES)} INTO NAME feature VALUE v
), a AS (
  SELECT feature, old, avg(v) FILTER (isfinite(v)) AS mean, stddev_samp(v) FILTER (isfinite(v)) AS std,
         quantile_cont(v, 0.25) FILTER (isfinite(v)) AS q25, quantile_cont(v, 0.5) FILTER (isfinite(v)) AS q50,
         quantile_cont(v, 0.75) FILTER (isfinite(v)) AS q75,
         count(*) FILTER (NOT isfinite(v)) / count(*) AS missing_share
  FROM l GROUP BY feature, old
), s AS (UNPIVOT a ON mean, std, q25, q50, q75, missing_share INTO NAME statistic VALUE v),
k AS (
  SELECT unnest({list(TRACT_FEATURES)}) AS feature, statistic
  FROM (SELECT unnest({list(DRIFT_STATISTICS)}) AS statistic)
)
SELECT k.feature, k.statistic, max(v) FILTER (old) AS baseline, max(v) FILTER (NOT old) AS current,
       round(max(v) FILTER (NOT old) - max(v) FILTER (old), 9) AS shift
FROM k LEFT JOIN s ON k.feature = s.feature AND k.statistic = s.statistic GROUP BY k.feature, k.statistic
"""
