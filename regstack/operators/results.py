"""Result analytics over the run store: leaderboards, families, summaries.

Input is the ``runs`` table (one row per run with ``metrics``, ``params``
and ``tags`` maps).  Per-experiment extremes use grouped aggregates of
structs (partial aggregation, so a dominant experiment is combined on every
executor first); top-k uses a filtered ``row_number`` (partial
``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.functions.core import family_of, finite, is_number, metric_value, nan_to_null
from regstack.operators.ranking import top_k_within
from regstack.session import cut_lineage

FINISHED = "FINISHED"
# Metrics where a higher value is better; every other metric ranks ascending.
HIGHER_IS_BETTER = ("r2_score", "cv_r2_mean", "r2", "test_r2")


def descending(metric: str) -> bool:
    return metric in HIGHER_IS_BETTER


def finished_with(runs: DataFrame, metric: str = "r2_score") -> DataFrame:
    """FINISHED runs whose metric is present, non-null and not NaN."""
    v = metric_value("metrics", metric)
    return runs.where((F.col("status") == FINISHED) & finite(v)).withColumn("_v", v)


def leaderboard(runs: DataFrame, k: int = 5, metric: str = "r2_score") -> DataFrame:
    cand = finished_with(runs, metric)
    order = [F.col("_v").desc() if descending(metric) else F.col("_v").asc(), F.col("run_id")]
    top = top_k_within(cand, ["experiment"], order, k)
    return top.select("experiment", F.col("rank").cast("int"), "run_id", "run_name",
                      F.col("_v").alias("value"))


LEADERBOARD_SQL = """
SELECT experiment, CAST(rank AS INTEGER) AS rank, run_id, run_name, value FROM (
  SELECT experiment, run_id, run_name, metrics['r2_score'] AS value,
         row_number() OVER (PARTITION BY experiment ORDER BY metrics['r2_score'] DESC, run_id) AS rank
  FROM runs
  WHERE status = 'FINISHED' AND metrics['r2_score'] IS NOT NULL AND NOT isnan(metrics['r2_score'])
) WHERE rank <= 5
"""


def algorithm_family(runs: DataFrame) -> DataFrame:
    mt = metric_value("params", "model_type")
    return runs.select("run_id", mt.alias("model_type"), family_of(mt).alias("family"))


FAMILY_CASE_SQL = """CASE
  WHEN {m} IN ('linear_regression','ridge','lasso','elastic_net','huber','sgd') THEN 'linear'
  WHEN {m} IN ('decision_tree','random_forest','extra_trees','gradient_boosting','adaboost','bagging')
    THEN 'tree_ensemble'
  ELSE 'other' END"""

ALGORITHM_FAMILY_SQL = f"""
SELECT run_id, params['model_type'] AS model_type,
       {FAMILY_CASE_SQL.format(m="params['model_type']")} AS family
FROM runs
"""


def _best_struct(value_col: str, *extra: str, higher: bool = True):
    key = -F.col(value_col) if higher else F.col(value_col)
    return F.min(F.struct(key.alias("_k"), F.col("run_id"), *[F.col(c) for c in extra]))


def best_per_family(runs: DataFrame) -> DataFrame:
    cand = finished_with(runs).withColumn("model_type", metric_value("params", "model_type"))
    cand = cand.withColumn("family", family_of("model_type"))
    best = cand.groupBy("experiment", "family").agg(
        _best_struct("_v", "run_name", "model_type", "_v").alias("b"))
    return best.select("experiment", "family", F.col("b.run_id").alias("run_id"),
                       F.col("b.run_name").alias("run_name"),
                       F.col("b.model_type").alias("model_type"),
                       F.col("b._v").alias("r2_score"))


BEST_PER_FAMILY_SQL = f"""
SELECT experiment, family, run_id, run_name, model_type, r2_score FROM (
  SELECT experiment, run_id, run_name, params['model_type'] AS model_type,
         metrics['r2_score'] AS r2_score,
         {FAMILY_CASE_SQL.format(m="params['model_type']")} AS family,
         row_number() OVER (PARTITION BY experiment,
            {FAMILY_CASE_SQL.format(m="params['model_type']")}
            ORDER BY metrics['r2_score'] DESC, run_id) AS rn
  FROM runs
  WHERE status = 'FINISHED' AND metrics['r2_score'] IS NOT NULL AND NOT isnan(metrics['r2_score'])
) WHERE rn = 1
"""


def summary_aggs(value: str = "_v"):
    rm = nan_to_null(metric_value("metrics", "rmse"))
    ma = nan_to_null(metric_value("metrics", "mae"))
    return [
        F.count(F.lit(1)).alias("n_runs"),
        F.avg(value).alias("r2_mean"),
        F.stddev_samp(value).alias("r2_std"),
        F.min(value).alias("r2_min"),
        F.max(value).alias("r2_max"),
        (F.max(value) - F.min(value)).alias("r2_spread"),
        F.avg(rm).alias("rmse_mean"),
        F.avg(ma).alias("mae_mean"),
        F.min(F.struct((-F.col(value)).alias("k"), F.col("run_id"))).alias("_best"),
        F.min(F.struct(F.col(value).alias("k"), F.col("run_id"))).alias("_worst"),
    ]


SUMMARY_COLS = ["n_runs", "r2_mean", "r2_std", "r2_min", "r2_max", "r2_spread", "rmse_mean",
                "mae_mean"]


def results_summary(runs: DataFrame) -> DataFrame:
    out = finished_with(runs).agg(*summary_aggs())
    return out.select(*SUMMARY_COLS, F.col("_best.run_id").alias("best_run_id"),
                      F.col("_worst.run_id").alias("worst_run_id"))


RESULTS_SUMMARY_SQL = """
WITH c AS (
  SELECT run_id, metrics['r2_score'] AS v,
         CASE WHEN NOT isnan(metrics['rmse']) THEN metrics['rmse'] END AS rmse,
         CASE WHEN NOT isnan(metrics['mae']) THEN metrics['mae'] END AS mae
  FROM runs
  WHERE status = 'FINISHED' AND metrics['r2_score'] IS NOT NULL AND NOT isnan(metrics['r2_score'])
)
SELECT count(*) AS n_runs, avg(v) AS r2_mean, stddev_samp(v) AS r2_std, min(v) AS r2_min,
       max(v) AS r2_max, max(v) - min(v) AS r2_spread, avg(rmse) AS rmse_mean, avg(mae) AS mae_mean,
       (SELECT run_id FROM c ORDER BY v DESC, run_id LIMIT 1) AS best_run_id,
       (SELECT run_id FROM c ORDER BY v ASC, run_id LIMIT 1) AS worst_run_id
FROM c
"""


def comparison_table(runs: DataFrame) -> DataFrame:
    fin = runs.where(F.col("status") == FINISHED).select(
        "experiment", "run_id", "run_name",
        nan_to_null(metric_value("metrics", "r2_score")).alias("r2"),
        nan_to_null(metric_value("metrics", "rmse")).alias("rmse"),
        nan_to_null(metric_value("metrics", "mae")).alias("mae"),
    )
    ext = fin.groupBy("experiment").agg(F.max("r2").alias("_r2"), F.min("rmse").alias("_rmse"),
                                        F.min("mae").alias("_mae"))
    j = fin.join(ext, "experiment")
    return j.select(
        "experiment", "run_id", "run_name", "r2", "rmse", "mae",
        F.coalesce(F.col("r2") == F.col("_r2"), F.lit(False)).alias("best_r2"),
        F.coalesce(F.col("rmse") == F.col("_rmse"), F.lit(False)).alias("best_rmse"),
        F.coalesce(F.col("mae") == F.col("_mae"), F.lit(False)).alias("best_mae"),
    )


COMPARISON_TABLE_SQL = """
WITH f AS (
  SELECT experiment, run_id, run_name,
         CASE WHEN NOT isnan(metrics['r2_score']) THEN metrics['r2_score'] END AS r2,
         CASE WHEN NOT isnan(metrics['rmse']) THEN metrics['rmse'] END AS rmse,
         CASE WHEN NOT isnan(metrics['mae']) THEN metrics['mae'] END AS mae
  FROM runs WHERE status = 'FINISHED'
)
SELECT experiment, run_id, run_name, r2, rmse, mae,
       coalesce(r2 = max(r2) OVER (PARTITION BY experiment), false) AS best_r2,
       coalesce(rmse = min(rmse) OVER (PARTITION BY experiment), false) AS best_rmse,
       coalesce(mae = min(mae) OVER (PARTITION BY experiment), false) AS best_mae
FROM f
"""


def sweep_outcome(runs: DataFrame) -> DataFrame:
    g = runs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == FINISHED).alias("successful"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
    )
    return g.select("experiment", "total", F.col("successful").cast("bigint"),
                    F.col("failed").cast("bigint"),
                    (100.0 * F.col("successful") / F.greatest(F.col("total"), F.lit(1)))
                    .alias("success_rate"))


SWEEP_OUTCOME_SQL = """
SELECT experiment, count(*) AS total,
       count(*) FILTER (WHERE status = 'FINISHED') AS successful,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       100.0 * count(*) FILTER (WHERE status = 'FINISHED') / greatest(count(*), 1) AS success_rate
FROM runs GROUP BY experiment
"""


def family_distribution(runs: DataFrame) -> DataFrame:
    """Exact box-plot statistics (linear interpolation at q*(n-1)).

    Quantiles come from a distributed ranking, so a family holding most of
    the runs is still spread over many tasks.
    """
    from regstack.operators.ranking import exact_quantiles

    c = finished_with(runs).withColumn("family", family_of(metric_value("params", "model_type")))
    q = exact_quantiles(c, "family", "_v", "run_id", [0.0, 0.25, 0.5, 0.75, 1.0])
    return q.select("family", "n", F.col("q0").alias("min"), F.col("q1").alias("q1"),
                    F.col("q2").alias("median"), F.col("q3").alias("q3"), F.col("q4").alias("max"))


FAMILY_DISTRIBUTION_SQL = f"""
SELECT {FAMILY_CASE_SQL.format(m="params['model_type']")} AS family, count(*) AS n,
       min(metrics['r2_score']) AS min,
       quantile_cont(metrics['r2_score'], 0.25) AS q1,
       quantile_cont(metrics['r2_score'], 0.5) AS median,
       quantile_cont(metrics['r2_score'], 0.75) AS q3,
       max(metrics['r2_score']) AS max
FROM runs
WHERE status = 'FINISHED' AND metrics['r2_score'] IS NOT NULL AND NOT isnan(metrics['r2_score'])
GROUP BY 1
"""


def approx_family_distribution(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from mergeable sketches; rank error at most n/accuracy."""
    c = finished_with(runs).withColumn("family", family_of(metric_value("params", "model_type")))
    q = F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy)
    g = c.groupBy("family").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("family", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))


GRADE_CUTS = {
    # metric: (higher is better, excellent, good, fair)
    "r2_score": (True, 0.9, 0.8, 0.7),
    "rmse": (False, 2.5, 3.5, 4.5),
    "mae": (False, 2.0, 2.5, 3.5),
    "mape": (False, 10.0, 15.0, 20.0),
}


def grade_metrics(runs: DataFrame, cuts: dict | None = None) -> DataFrame:
    cuts = cuts or GRADE_CUTS
    fin = runs.where(F.col("status") == FINISHED)
    long = fin.select("run_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), metric_value("metrics", m).alias("value"))
        for m in cuts])).alias("e")).select("run_id", "e.metric", "e.value")
    long = long.where(finite("value"))
    band = None
    for m, (hib, ex, gd, fa) in cuts.items():
        v = F.col("value")
        if hib:
            b = F.when(v > ex, "excellent").when(v >= gd, "good").when(v >= fa, "fair").otherwise("poor")
        else:
            b = F.when(v < ex, "excellent").when(v <= gd, "good").when(v <= fa, "fair").otherwise("poor")
        band = (F.when(F.col("metric") == m, b) if band is None
                else band.when(F.col("metric") == m, b))
    return long.select("run_id", "metric", "value", band.alias("band"))


GRADE_METRICS_SQL = """
WITH l AS (
  SELECT run_id, 'r2_score' AS metric, metrics['r2_score'] AS value FROM runs WHERE status = 'FINISHED'
  UNION ALL SELECT run_id, 'rmse', metrics['rmse'] FROM runs WHERE status = 'FINISHED'
  UNION ALL SELECT run_id, 'mae', metrics['mae'] FROM runs WHERE status = 'FINISHED'
  UNION ALL SELECT run_id, 'mape', metrics['mape'] FROM runs WHERE status = 'FINISHED'
)
SELECT run_id, metric, value,
  CASE metric
    WHEN 'r2_score' THEN CASE WHEN value > 0.9 THEN 'excellent' WHEN value >= 0.8 THEN 'good'
                              WHEN value >= 0.7 THEN 'fair' ELSE 'poor' END
    WHEN 'rmse' THEN CASE WHEN value < 2.5 THEN 'excellent' WHEN value <= 3.5 THEN 'good'
                          WHEN value <= 4.5 THEN 'fair' ELSE 'poor' END
    WHEN 'mae' THEN CASE WHEN value < 2 THEN 'excellent' WHEN value <= 2.5 THEN 'good'
                         WHEN value <= 3.5 THEN 'fair' ELSE 'poor' END
    ELSE CASE WHEN value < 10 THEN 'excellent' WHEN value <= 15 THEN 'good'
              WHEN value <= 20 THEN 'fair' ELSE 'poor' END
  END AS band
FROM l WHERE value IS NOT NULL AND NOT isnan(value)
"""

RESULT_METRICS = ("r2_score", "rmse", "mae", "mape", "train_time")


def union_results(runs: DataFrame, fit_cache: DataFrame) -> DataFrame:
    a = runs.select(F.lit("run").alias("source"), F.col("run_id").alias("id"),
                    metric_value("params", "model_type").alias("model_type"),
                    *[metric_value("metrics", m).alias(m) for m in RESULT_METRICS])
    b = fit_cache.select(F.lit("cache").alias("source"), F.col("cache_key").alias("id"),
                         F.col("model_name").alias("model_type"),
                         *[metric_value("metrics", m).alias(m) for m in RESULT_METRICS])
    return a.unionByName(b)


UNION_RESULTS_SQL = """
SELECT 'run' AS source, run_id AS id, params['model_type'] AS model_type,
       metrics['r2_score'] AS r2_score, metrics['rmse'] AS rmse, metrics['mae'] AS mae,
       metrics['mape'] AS mape, metrics['train_time'] AS train_time FROM runs
UNION ALL
SELECT 'cache', cache_key, model_name, metrics['r2_score'], metrics['rmse'], metrics['mae'],
       metrics['mape'], metrics['train_time'] FROM fit_cache
"""


def _prefer(mapcol: str, first: str, second: str):
    return F.when(F.map_contains_key(mapcol, first), F.col(mapcol)[first]).otherwise(
        metric_value(mapcol, second))


def normalize_results(runs: DataFrame) -> DataFrame:
    """Two column dialects (test_* or plain names) read into one schema."""
    mape = F.when(F.map_contains_key("metrics", "test_mape"), F.col("metrics")["test_mape"]).when(
        F.map_contains_key("metrics", "mape"), F.col("metrics")["mape"]).otherwise(F.lit(0.0))
    return runs.select(
        "run_id",
        _prefer("params", "model", "model_type").alias("model"),
        _prefer("metrics", "test_r2", "r2_score").alias("r2"),
        _prefer("metrics", "test_rmse", "rmse").alias("rmse"),
        _prefer("metrics", "test_mae", "mae").alias("mae"),
        mape.alias("mape"),
        _prefer("metrics", "training_time", "train_time").alias("training_time"),
    )


NORMALIZE_RESULTS_SQL = """
SELECT run_id,
  CASE WHEN map_contains(params, 'model') THEN params['model'] ELSE params['model_type'] END AS model,
  CASE WHEN map_contains(metrics, 'test_r2') THEN metrics['test_r2'] ELSE metrics['r2_score'] END AS r2,
  CASE WHEN map_contains(metrics, 'test_rmse') THEN metrics['test_rmse'] ELSE metrics['rmse'] END AS rmse,
  CASE WHEN map_contains(metrics, 'test_mae') THEN metrics['test_mae'] ELSE metrics['mae'] END AS mae,
  CASE WHEN map_contains(metrics, 'test_mape') THEN metrics['test_mape']
       WHEN map_contains(metrics, 'mape') THEN metrics['mape'] ELSE 0.0 END AS mape,
  CASE WHEN map_contains(metrics, 'training_time') THEN metrics['training_time']
       ELSE metrics['train_time'] END AS training_time
FROM runs
"""


def experiment_report(runs: DataFrame) -> DataFrame:
    """Per experiment: summary statistics, best/worst run and best per family."""
    c = finished_with(runs).withColumn("family", family_of(metric_value("params", "model_type")))

    def fam_best(name):
        return F.min(F.when(F.col("family") == name, F.struct(
            (-F.col("_v")).alias("k"), F.col("run_id")))).alias(f"_b_{name}")

    g = c.groupBy("experiment").agg(*summary_aggs(), fam_best("linear"), fam_best("tree_ensemble"),
                                    fam_best("other"))
    return g.select("experiment", *SUMMARY_COLS, F.col("_best.run_id").alias("best_run_id"),
                    F.col("_worst.run_id").alias("worst_run_id"),
                    F.col("_b_linear.run_id").alias("best_linear"),
                    F.col("_b_tree_ensemble.run_id").alias("best_tree_ensemble"),
                    F.col("_b_other.run_id").alias("best_other"))


EXPERIMENT_REPORT_SQL = f"""
WITH c AS (
  SELECT experiment, run_id, metrics['r2_score'] AS v,
         CASE WHEN NOT isnan(metrics['rmse']) THEN metrics['rmse'] END AS rmse,
         CASE WHEN NOT isnan(metrics['mae']) THEN metrics['mae'] END AS mae,
         {FAMILY_CASE_SQL.format(m="params['model_type']")} AS family
  FROM runs
  WHERE status = 'FINISHED' AND metrics['r2_score'] IS NOT NULL AND NOT isnan(metrics['r2_score'])
)
SELECT experiment, count(*) AS n_runs, avg(v) AS r2_mean, stddev_samp(v) AS r2_std,
       min(v) AS r2_min, max(v) AS r2_max, max(v) - min(v) AS r2_spread,
       avg(rmse) AS rmse_mean, avg(mae) AS mae_mean,
       arg_min(run_id, (-v, run_id)) AS best_run_id,
       arg_min(run_id, (v, run_id)) AS worst_run_id,
       arg_min(run_id, (-v, run_id)) FILTER (WHERE family = 'linear') AS best_linear,
       arg_min(run_id, (-v, run_id)) FILTER (WHERE family = 'tree_ensemble') AS best_tree_ensemble,
       arg_min(run_id, (-v, run_id)) FILTER (WHERE family = 'other') AS best_other
FROM c GROUP BY experiment
"""


def sweep_report_by_family(fits: DataFrame) -> DataFrame:
    """Box-plot statistics and the best run of each family in each sweep.

    Copies of a fit count once.  Quantiles come from a distributed ranking, as
    one wide grid may hold a large share of all fits.  A family without scored
    fits keeps its row, with null statistics.
    """
    from regstack.operators.ranking import exact_quantiles

    fits = cut_lineage(fits.dropDuplicates(["run_id"]).select(
        F.struct("sweep_id", family_of("model_type").alias("family")).alias("part"), "run_id", "run_name",
        "model_type", F.when((F.col("status") == "success") & is_number("r2_score"), F.col("r2_score")).alias("r2")))
    scored = F.col("r2").isNotNull()
    best = F.min(F.when(scored, F.struct((-F.col("r2")).alias("k"), "run_id", "run_name", "model_type")))
    totals = fits.groupBy("part").agg(F.count(F.lit(1)).alias("n_fits"), F.count("r2").alias("n_scored"),
                                      best.alias("best"))
    box = exact_quantiles(fits.where(scored), "part", "r2", "run_id", [0.0, 0.25, 0.5, 0.75, 1.0])
    box = box.toDF("part", "n", "min", "q1", "median", "q3", "max").drop("n")
    return totals.join(box, "part", "left").select(
        "part.sweep_id", "part.family", "n_fits", "n_scored", "min", "q1", "median", "q3", "max",
        F.col("best.run_id").alias("best_run_id"), F.col("best.run_name").alias("best_run_name"),
        F.col("best.model_type").alias("best_model_type"))


SWEEP_REPORT_BY_FAMILY_SQL = f"""
WITH f AS (
  SELECT any_value(sweep_id) AS sweep_id, run_id, first(run_name) AS run_name, first(model_type) AS model_type,
         first(CASE WHEN status = 'success' AND isfinite(r2_score) THEN r2_score END) AS r2
  FROM sweep_results GROUP BY run_id
)
SELECT sweep_id, {FAMILY_CASE_SQL.format(m="model_type")} AS family, count(*) AS n_fits, count(r2) AS n_scored,
       min(r2) AS min, quantile_cont(r2, 0.25) AS q1, quantile_cont(r2, 0.5) AS median,
       quantile_cont(r2, 0.75) AS q3, max(r2) AS max,
       arg_min(run_id, (-r2, run_id)) FILTER (r2 IS NOT NULL) AS best_run_id,
       arg_min({{'n': run_name}}, (-r2, run_id)) FILTER (r2 IS NOT NULL).n AS best_run_name,
       arg_min({{'m': model_type}}, (-r2, run_id)) FILTER (r2 IS NOT NULL).m AS best_model_type
FROM f GROUP BY 1, 2
"""
