"""Queries that check stored models, repeated runs and the data behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regstack.operators import audit, comparison, holdout, results, runs
from regstack.session import work_dir
from regstack.sources.tables import TRACT_FEATURES, TRACT_TARGET, read_table


def production_model_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded against measured metrics of every model version in Production."""
    return audit.production_model_audit(*[read_table(spark, tables_dir, t) for t in (
        "model_versions", "runs", "predictions")])


def production_error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly errors of every model version in Production, to see when a model starts to decay."""
    return audit.production_error_trend(*[read_table(spark, tables_dir, t) for t in (
        "model_versions", "predictions", "tracts")])


def setting_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changing one hyperparameter does to R-squared when all else stays the same."""
    return comparison.setting_effects(read_table(spark, tables_dir, "runs"))


def top_models_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the mean of each experiment's three best models beats its members."""
    return comparison.top_models_ensemble(read_table(spark, tables_dir, "runs"), read_table(spark, tables_dir, "predictions"))


def retrain_backtest(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """A year of monthly retraining of a ridge model, next to a model never retrained."""
    return holdout.retrain_backtest(read_table(spark, tables_dir, "tracts"), "recorded_at", TRACT_FEATURES,
                                    TRACT_TARGET, "ridge", {"alpha": alpha})


def reproducibility_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings whose repeated runs on one data version should have scored the same."""
    return audit.reproducibility_audit(read_table(spark, tables_dir, "runs"))


def challenger_comparison(spark: SparkSession, tables_dir: str, baseline: str | None = None) -> DataFrame:
    """Every run against a baseline run, on the tracts that both predicted."""
    return audit.challenger_comparison(read_table(spark, tables_dir, "predictions"), baseline)


def error_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's errors by quartile segment of every tract feature."""
    return audit.error_by_segment(read_table(spark, tables_dir, "predictions"), read_table(spark, tables_dir, "tracts"))


def data_drift(spark: SparkSession, tables_dir: str,
               baseline: tuple[str, str] = ("2026-01-01T00:00:00Z", "2026-07-01T00:00:00Z"),
               current: tuple[str, str] = ("2026-07-01T00:00:00Z", "2027-01-01T00:00:00Z")) -> DataFrame:
    """How each tract feature moved between two windows of the observation time."""
    return audit.data_drift(read_table(spark, tables_dir, "tracts"), "recorded_at", baseline, current)


def sweep_report_by_family(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per finished sweep and model family: spread of R-squared and the best run; written as a report table."""
    out_dir = out_dir or work_dir(spark, "sweep-report")
    results.sweep_report_by_family(read_table(spark, tables_dir, "sweep_results")).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def rebuild_run_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The run store rebuilt from the tracking log and the runs' header records.

    It is written as the ``runs`` table of ``out_dir``, so every run-history
    query can take that folder as its ``tables_dir``.
    """
    out_dir = out_dir or work_dir(spark, "run-store")
    runs.rebuild_run_store(read_table(spark, tables_dir, "run_log"), read_table(
        spark, tables_dir, "run_status_log")).write.parquet(f"{out_dir}/runs.parquet")
    return read_table(spark, out_dir, "runs")
