"""Queries over the run store, registry, fit cache and stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.operators import cache, evaluate, registry, results, runs
from regstack.session import cut_lineage
from regstack.sources.store import change, current_store
from regstack.sources.tables import read_table

# The experiment and model name the registered examples act on.
DEFAULT_EXPERIMENT = "price_model_sweep"
DEFAULT_MODEL_NAME = "price_model"


def _runs(spark, d):
    return read_table(spark, d, "runs")


def leaderboard(spark: SparkSession, tables_dir: str, k: int = 5, metric: str = "r2_score") -> DataFrame:
    """Top k finished runs of each experiment by a metric, ranked from 1."""
    return results.leaderboard(_runs(spark, tables_dir), k, metric)


def algorithm_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's model type and its algorithm family."""
    return results.algorithm_family(_runs(spark, tables_dir))


def best_per_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best finished run of each family in each experiment."""
    return results.best_per_family(_runs(spark, tables_dir))


def results_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row over every finished run with an R-squared."""
    return results.results_summary(_runs(spark, tables_dir))


def comparison_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished runs with flags on the best R-squared, RMSE and MAE."""
    return results.comparison_table(_runs(spark, tables_dir))


def sweep_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, successful and failed runs per experiment."""
    return results.sweep_outcome(_runs(spark, tables_dir))


def family_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of R-squared per family."""
    return results.family_distribution(_runs(spark, tables_dir))


def approx_family_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based R-squared quartiles per family (rank error <= n/10000)."""
    return results.approx_family_distribution(_runs(spark, tables_dir))


def grade_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality band of each finished run's metrics."""
    return results.grade_metrics(_runs(spark, tables_dir))


def union_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-store and fit-cache results as one flat table."""
    return results.union_results(_runs(spark, tables_dir), read_table(spark, tables_dir, "fit_cache"))


def normalize_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results in either column dialect read into one schema."""
    return results.normalize_results(_runs(spark, tables_dir))


def experiment_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report numbers per experiment: summary, best/worst, best per family.

    Also writes them, with the leaderboard and the best runs of each family, as
    tables under ``out_dir``.
    """
    from regstack.session import work_dir

    out_dir = out_dir or work_dir(spark, "experiment-report")
    leaderboard(spark, tables_dir).write.parquet(f"{out_dir}/leaderboard")
    best_per_family(spark, tables_dir).write.parquet(f"{out_dir}/best_per_family")
    results.experiment_report(_runs(spark, tables_dir)).write.parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def runs_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log folded into one row per run (latest value wins)."""
    return runs.runs_from_log(read_table(spark, tables_dir, "run_log")).drop("n_records")


def metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric values by step with the best value so far."""
    return runs.metric_history(read_table(spark, tables_dir, "run_log"))


def nested_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Children under their parents with the best child's score and params."""
    return runs.nested_runs(_runs(spark, tables_dir))


def flatten_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sweep spec with data and training settings as one flat map."""
    return runs.flatten_config(read_table(spark, tables_dir, "sweep_specs"))


def best_run(spark: SparkSession, tables_dir: str, metric: str = "r2_score",
             ascending: bool = False) -> DataFrame:
    """Best run of each experiment by a metric, whatever its status."""
    return runs.best_run(_runs(spark, tables_dir), metric, ascending)


def compare_runs(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                 top_n: int = 10, metric: str = "r2_score") -> DataFrame:
    """Top N runs of one experiment side by side."""
    return runs.compare_runs(_runs(spark, tables_dir), experiment, top_n, metric)


def run_by_name(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                run_name: str | None = None) -> DataFrame:
    """Newest run with a name in an experiment (default: its most used name)."""
    r = _runs(spark, tables_dir)
    if run_name is None:
        run_name = runs.frequent_run_name(r, experiment)
    return runs.run_by_name(r, experiment, run_name or "")


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and R-squared/RMSE extremes per experiment."""
    return runs.experiment_summary(_runs(spark, tables_dir))


def prune_runs(spark: SparkSession, tables_dir: str, keep_top_n: int = 10, metric: str = "r2_score",
               ascending: bool = False, dry_run: bool = True) -> DataFrame:
    """Runs below the top N of their experiment; unless ``dry_run``, they are marked deleted in the session's store."""
    def below() -> DataFrame:
        return runs.prune_candidates(_runs(spark, tables_dir), keep_top_n, metric, ascending)

    if dry_run:
        return below()

    def make():
        gone = cut_lineage(below())
        return [change(gone, "deleted", run_id=F.col("run_id"))], gone

    return current_store(spark).commit(make)


def search_runs(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                metric_filters=(("r2_score", ">=", 0.8),), param_filters=(("model_type", "=", "ridge"),),
                tag_filters=(), statuses=None, start_after=None, start_before=None,
                sort_metric: str = "r2_score", ascending: bool = False, top_n: int = 100) -> DataFrame:
    """Runs passing every filter, sorted and limited."""
    return runs.search_runs(_runs(spark, tables_dir), experiment, metric_filters, param_filters,
                            tag_filters, statuses, start_after, start_before, sort_metric,
                            ascending, top_n)


def diff_runs(spark: SparkSession, tables_dir: str, run_a: str | None = None,
              run_b: str | None = None) -> DataFrame:
    """Two runs side by side (default: the two best finished runs)."""
    r = _runs(spark, tables_dir)
    if run_a is None or run_b is None:
        a, b = runs.top_two_runs(r)
        run_a, run_b = run_a or a or "", run_b or b or ""
    return runs.diff_runs(r, run_a, run_b)


def register_best(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                  name: str = DEFAULT_MODEL_NAME, metric: str = "r2_score", ascending: bool = False) -> DataFrame:
    """Best run registered as the next version of a model, in the session's store."""
    def make():
        new = cut_lineage(registry.register_best(_runs(spark, tables_dir), _versions(spark, tables_dir), experiment, name,
                                                 metric, ascending))
        return [*_new_models(spark, tables_dir, new), _new_versions(new)], new

    return current_store(spark).commit(make)


def _versions(spark, d):
    return read_table(spark, d, "model_versions")


def _new_versions(rows: DataFrame) -> DataFrame:
    return change(rows, "version", name=F.col("name"), version=F.col("version"), stage=F.col("current_stage"), run_id=F.col("run_id"))


def _new_models(spark, d, rows: DataFrame) -> list[DataFrame]:
    known = read_table(spark, d, "registered_models").select("name")
    return [change(rows.join(known, "name", "left_anti"), "model", name=F.col("name"))]


def _moved(rows: DataFrame) -> DataFrame:
    return change(rows, "stage", name=F.col("name"), version=F.col("version"), stage=F.col("current_stage"))


def list_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered models with version counts and their latest version."""
    return registry.list_models(read_table(spark, tables_dir, "registered_models"), _versions(spark, tables_dir))


def transition_stage(spark: SparkSession, tables_dir: str, name: str | None = None,
                     version: int | None = None, stage: str = "Production",
                     archive_existing: bool = True) -> DataFrame:
    """Move a version to a stage (default: newest version of the busiest model), in the session's store."""
    def make():
        versions, which = _versions(spark, tables_dir), (name, version)
        if None in which:
            which = registry.default_transition(versions)
            if which is None:
                raise LookupError("model_versions is empty")
        after = cut_lineage(registry.transition_stage(versions, *which, stage, archive_existing))
        return [_moved(after)], after.select("version", "current_stage", "run_id")

    return current_store(spark).commit(make)


def promote_best_model(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                       name: str = DEFAULT_MODEL_NAME, metric: str = "r2_score", ascending: bool = False,
                       stage: str = "Production", archive_existing: bool = True) -> DataFrame:
    """Register the best run as the next version and move it to a stage, in one commit; all versions afterwards."""
    def make():
        before = _versions(spark, tables_dir)
        after = cut_lineage(registry.promote_best(_runs(spark, tables_dir), before, experiment, name, metric, ascending,
                                                  stage, archive_existing))
        new = after.join(before.where(F.col("name") == name).select("version").distinct(), "version", "left_anti")
        return [*_new_models(spark, tables_dir, new), _new_versions(new), _moved(after)], after

    return current_store(spark).commit(make)


def release_cycle(spark: SparkSession, tables_dir: str, keep_top_n: int = 10) -> DataFrame:
    """Promote each experiment's best run to Production and delete the runs below the top ones, in one commit.

    One row per experiment: the registered run and version (null without a scored
    run), the versions archived, and the runs kept and deleted.
    """
    def make():
        ranked = cut_lineage(runs.ranked_runs(_runs(spark, tables_dir)))
        versions = cut_lineage(_versions(spark, tables_dir))
        new = cut_lineage(registry.next_versions(ranked.where("rank = 1 AND value IS NOT NULL"), versions))
        archived = cut_lineage(versions.where("current_stage = 'Production'").join(new.select("name"), "name", "left_semi")
                               .withColumn("current_stage", F.lit("Archived")))
        gone = ranked.where(F.col("rank") > keep_top_n)
        counts = ranked.groupBy(F.col("experiment")).agg(F.count_if(F.col("rank") <= keep_top_n).alias("n_kept"),
                                                         F.count_if(F.col("rank") > keep_top_n).alias("n_deleted"))
        old = archived.groupBy(F.col("name").alias("experiment")).agg(F.count("*").alias("n_archived"))
        report = counts.join(new.withColumnRenamed("name", "experiment"), "experiment", "left").join(old, "experiment", "left")
        report = report.select("experiment", "run_id", "version", F.coalesce("n_archived", F.lit(0)).alias("n_archived"), "n_kept", "n_deleted")
        changes = [*_new_models(spark, tables_dir, new), _new_versions(new), _moved(archived), change(gone, "deleted", run_id=F.col("run_id"))]
        return changes, report

    return current_store(spark).commit(make)


def cache_key(spark: SparkSession, tables_dir: str, data_hash: str | None = None) -> DataFrame:
    """Content key of each sweep spec."""
    return cache.cache_keys(read_table(spark, tables_dir, "sweep_specs"), data_hash)


def resolve_results(spark: SparkSession, tables_dir: str, data_hash: str | None = None) -> DataFrame:
    """Fresh result, else cached, else unknown, per distinct spec."""
    fc = read_table(spark, tables_dir, "fit_cache")
    data_hash = data_hash or cache.default_data_hash(fc) or ""
    return cache.resolve_results(read_table(spark, tables_dir, "sweep_specs"), fc,
                                 _runs(spark, tables_dir), data_hash)


def _predictions(spark, d):
    return read_table(spark, d, "predictions")


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row error, absolute error and percentage error of stored predictions."""
    return evaluate.prediction_errors(_predictions(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared, RMSE, MAE and MAPE of every run's stored predictions."""
    return evaluate.regression_metrics(_predictions(spark, tables_dir))


def residual_diagnostics(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Residual statistics in equal-width prediction bins per run."""
    return evaluate.residual_diagnostics(_predictions(spark, tables_dir), bins)


def approx_residual_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based p50/p90/p99 of absolute error per run."""
    return evaluate.approx_abs_error_quantiles(_predictions(spark, tables_dir))


def score_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run scored from its stored predictions, ranked per experiment."""
    from regstack.operators.ranking import rank_within

    preds = _predictions(spark, tables_dir)
    # One pass over the predictions: metrics and a fallback run name together.
    m = preds.groupBy("run_id").agg(*evaluate.metric_aggs("actual", "predicted"),
                                    F.min("run_name").alias("_pname"))
    m = m.select("run_id", "n", "r2", "rmse", "mae", "_pname")
    r = _runs(spark, tables_dir).select(
        "run_id", "experiment", "run_name",
        F.try_element_at("params", F.lit("model_type")).alias("model_type"))
    j = m.join(r, "run_id", "left")
    j = j.select("run_id", "experiment", F.coalesce("run_name", "_pname").alias("run_name"),
                 "model_type", "n", "r2", "rmse", "mae")
    ranked = rank_within(j, ["experiment"], [F.col("r2").desc_nulls_last(), F.col("run_id")])
    return ranked.select("run_id", "experiment", "run_name", "model_type", "n", "r2", "rmse", "mae",
                         F.col("rank").cast("int"))


SCORE_ALL_RUNS_SQL = """
WITH u AS (
  SELECT run_id, run_name, actual AS y, predicted AS p,
         actual IS NOT NULL AND predicted IS NOT NULL AND NOT isnan(actual) AND NOT isnan(predicted) AS ok
  FROM predictions
), m AS (
  SELECT run_id, count(*) FILTER (WHERE ok) AS n,
         sum((y - p) * (y - p)) FILTER (WHERE ok) AS sse,
         var_pop(y) FILTER (WHERE ok) * count(*) FILTER (WHERE ok) AS sst,
         sqrt(avg((y - p) * (y - p)) FILTER (WHERE ok)) AS rmse, avg(abs(y - p)) FILTER (WHERE ok) AS mae,
         min(run_name) AS pname
  FROM u GROUP BY run_id
), j AS (
  SELECT m.run_id, r.experiment, coalesce(r.run_name, m.pname) AS run_name,
         r.params['model_type'] AS model_type, m.n,
         CASE WHEN m.n = 0 THEN NULL WHEN m.sst = 0 THEN CASE WHEN m.sse = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - m.sse / m.sst END AS r2, m.rmse, m.mae
  FROM m LEFT JOIN runs r USING (run_id)
)
SELECT run_id, experiment, run_name, model_type, n, r2, rmse, mae,
       CAST(row_number() OVER (PARTITION BY experiment ORDER BY r2 DESC NULLS LAST, run_id) AS INTEGER) AS rank
FROM j
"""
