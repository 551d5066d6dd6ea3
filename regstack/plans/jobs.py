"""End-to-end jobs: configured training, scheduled forest, sweeps, cached
training, promotion and scoring with the best run.

Every job validates its configuration before it reads data, persists the
split once (a written table, so a lost executor re-reads it instead of
recomputing the lineage), and writes its artifacts under ``out_dir`` - by
default a new folder under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.functions.core import is_number
from regstack.operators import cache, evaluate, prep, registry, sweep
from regstack.operators.models import fit_model
from regstack.operators.selection import fold_scores
from regstack.operators.specs import DEFAULTS, resolve_params
from regstack.plans.common import FEATURES, KEY, TARGET, tracts
from regstack.session import cut_lineage, work_dir
from regstack.sources import model_store
from regstack.sources.tables import read_table, with_saved


def persisted_split(spark: SparkSession, tables_dir: str, out_dir: str, test_size: float = 0.2,
                    seed: int = 42):
    """Write valid rows partitioned by split once; return (all, train, test, counts)."""
    t = tracts(spark, tables_dir)
    prepared = prep.prepare(t, KEY, FEATURES, TARGET, test_size, seed)
    prepared.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/split")
    back = spark.read.parquet(f"{out_dir}/split")
    counts = {r["split"]: r["count"] for r in back.groupBy("split").count().collect()}
    train = back.where(F.col("split") == "train").drop("split")
    test = back.where(F.col("split") == "test").drop("split")
    return t, train, test, counts


def train_configured_model(spark: SparkSession, tables_dir: str, model: str = "ridge",
                           params: dict | None = None, test_size: float = 0.2, seed: int = 42,
                           cv_folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Validate config and data, split, cross-validate, fit, score, store.

    Writes the validation report, the fold assignment, the fitted model,
    the run record (params and metrics as JSON) and, for tree models, the
    top five importances.
    """
    name, p = resolve_params(model, {k: str(v) for k, v in (params or {}).items()})
    prep.check_test_size(test_size)
    prep.check_folds(cv_folds)
    out_dir = out_dir or work_dir(spark, f"train-{name}")
    t = tracts(spark, tables_dir)
    report = prep.validate_dataset(t, FEATURES, TARGET)
    report.write.mode("errorifexists").parquet(f"{out_dir}/validation")
    valid = prep.all_finite([*FEATURES, TARGET])
    labelled = prep.assign_split(t.withColumn("_valid", valid), KEY, test_size, seed)
    labelled = labelled.withColumn("split", F.when(F.col("_valid"), F.col("split")).otherwise("invalid"))
    labelled.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/split")
    back = spark.read.parquet(f"{out_dir}/split")
    counts = {r["split"]: r["count"] for r in back.groupBy("split").count().collect()}
    train = back.where(F.col("split") == "train").drop("split", "_valid")
    test = back.where(F.col("split") == "test").drop("split", "_valid")
    str_params = {k: str(v) for k, v in (params or {}).items()}
    prep.assign_folds(train.select(KEY), KEY, cv_folds, seed).write.mode("errorifexists").parquet(
        f"{out_dir}/folds")
    scores = fold_scores(train, KEY, FEATURES, TARGET, name, str_params, cv_folds, seed)
    r2s = [s[2] for s in scores]
    import numpy as np

    cv_mean = float(np.mean(r2s)) if r2s else None
    cv_std = float(np.std(r2s)) if r2s else None
    fitted = fit_model(name, str_params, train, KEY, FEATURES, TARGET, counts.get("train", 0))
    m = evaluate.score(fitted.transform(test, "_pred"), TARGET, "_pred")
    model_path = model_store.save_model(fitted, f"{out_dir}/models", name)
    if fitted.importances is not None:
        evaluate.top_importances(spark, FEATURES, fitted.importances).write.mode("errorifexists").parquet(
            f"{out_dir}/importances")
    record = {"model_type": name, "params": {k: str(v) for k, v in p.items()},
              "metrics": {"r2_score": m["r2"], "rmse": m["rmse"], "mae": m["mae"], "mape": m["mape"],
                          "cv_r2_mean": cv_mean, "cv_r2_std": cv_std,
                          "train_time": fitted.fit_seconds},
              "model_path": model_path}
    record_df = spark.createDataFrame([(json.dumps(record),)], "value STRING").coalesce(1)
    record_df.write.text(f"{out_dir}/run_record")
    row = (name, counts.get("train", 0), counts.get("test", 0), counts.get("invalid", 0), cv_mean,
           cv_std, m["r2"], m["rmse"], m["mae"], m["mape"])
    return spark.createDataFrame([row], (
        "model_type STRING, n_train BIGINT, n_test BIGINT, n_invalid BIGINT, cv_r2_mean DOUBLE, "
        "cv_r2_std DOUBLE, r2_score DOUBLE, rmse DOUBLE, mae DOUBLE, mape DOUBLE"))


def train_chosen_columns(spark: SparkSession, tables_dir: str, target: str = "nox",
                         features: Sequence[str] | None = ("indus", "dis", "age", "rad", "tax"),
                         test_size: float = 0.2, shuffle: bool = False, out_dir: str | None = None) -> DataFrame:
    """Least squares on a chosen target and features, scored on the newest rows.

    Without ``features`` all other tract columns are used.  ``shuffle`` holds
    out a hashed sample instead.  The fitted model is saved under ``out_dir``.
    Invalid settings raise before any data is read.
    """
    columns = [*FEATURES, TARGET]
    features = list(features or [c for c in columns if c != target])
    unknown = sorted({target, *features} - set(columns))
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(unknown)}")
    if target in features:
        raise ValueError(f"target column {target!r} is also listed as a feature")
    prep.check_test_size(test_size)
    out_dir = out_dir or work_dir(spark, "chosen-columns")
    t = tracts(spark, tables_dir).select(KEY, "recorded_at", target, *features)
    usable = t.where(reduce(and_, [is_number(c) for c in (target, *features)]))
    if shuffle:
        split = prep.assign_split(usable, KEY, test_size)
        train, test = (split.where(F.col("split") == s).drop("split") for s in ("train", "test"))
        n_train, n_test = train.count(), test.count()
    else:
        train, test, n_train, n_test = prep.split_newest(usable, "recorded_at", KEY, test_size)
    fitted = fit_model("linear_regression", {}, train, KEY, features, target, n_train)
    model_store.save_model(fitted, f"{out_dir}/models", f"linear_regression_{target}")
    scored = fitted.transform(test, "_pred").agg(F.min("recorded_at").alias("test_from"),
                                                 *evaluate.metric_aggs(target, "_pred"))
    return scored.select(
        F.lit(target).alias("target"), F.lit(len(features)).alias("n_features"),
        F.lit(t.count() - n_train - n_test).cast("bigint").alias("n_unusable"),
        F.lit(n_train).cast("bigint").alias("n_train"), F.lit(n_test).cast("bigint").alias("n_test"),
        "test_from", F.col("r2").alias("r2_score"), "rmse", "mae", "mape")


def model_library(spark: SparkSession, tables_dir: str, out_dir: str | None = None, threads: int = 8,
                  names: Sequence[str] = tuple(DEFAULTS)) -> DataFrame:
    """Fit and save each kind of regressor, load the folder back and compare both on the test rows."""
    out_dir = out_dir or work_dir(spark, "model-library")
    _, train, test, counts = persisted_split(spark, tables_dir, out_dir)
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        models = dict(zip(names, pool.map(lambda name: fit_model(
            name, {}, train, KEY, FEATURES, TARGET, counts.get("train", 0)), names)))
        list(pool.map(lambda name: model_store.save_model(models[name], f"{out_dir}/models", name), models))
    loaded = model_store.load_all_models(f"{out_dir}/models")

    def compare(name: str) -> tuple:
        both = loaded[name].transform(models[name].transform(test, "before"), "after")
        row = both.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias(
            "different"), *evaluate.metric_aggs(TARGET, "after")).first()
        return name, row["rows"], row["different"], row["r2"]

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        rows = list(pool.map(compare, models))
    return spark.createDataFrame(rows, "model_type STRING, n_scored BIGINT, n_different BIGINT, r2_score DOUBLE")


def simple_forest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scheduled job: validate, train a 100-tree forest, score, save the model."""
    out_dir = out_dir or work_dir(spark, "simple-forest")
    t = tracts(spark, tables_dir)
    valid = prep.all_finite([*FEATURES, TARGET])
    y = F.when(valid, F.col(TARGET))
    # Row count and the valid rows' profile in one pass.
    p = t.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(valid).alias("n_valid"),
              F.avg(y).alias("target_mean"), F.stddev_samp(y).alias("target_std")).first()
    n_rows, n_valid = p["n_rows"], p["n_valid"]
    if n_valid == 0:
        raise ValueError("validation failed: no valid rows")
    _, train, test, counts = persisted_split(spark, tables_dir, out_dir)
    fitted = fit_model("random_forest", {"n_estimators": "100", "max_depth": "10",
                                         "random_state": "42"},
                       train, KEY, FEATURES, TARGET, counts.get("train", 0))
    m = evaluate.score(fitted.transform(test, "_pred"), TARGET, "_pred")
    model_store.save_model(fitted, f"{out_dir}/models", "random_forest")
    row = (n_rows, n_valid, p["target_mean"], p["target_std"], counts.get("test", 0), m["r2"],
           m["rmse"], m["mae"])
    out = spark.createDataFrame([row], (
        "n_rows BIGINT, n_valid BIGINT, target_mean DOUBLE, target_std DOUBLE, n_test BIGINT, "
        "r2_score DOUBLE, rmse DOUBLE, mae DOUBLE"))
    out.write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    return out


def model_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                threads: int = 4) -> DataFrame:
    """Fit each distinct plain spec on one split; per-spec metrics and timings."""
    out_dir = out_dir or work_dir(spark, "model-sweep")
    specs = sweep.collect_specs(sweep.plain_specs(read_table(spark, tables_dir, "sweep_specs")))
    _, train, test, _ = persisted_split(spark, tables_dir, out_dir)
    return sweep.run_specs(specs, train, test, KEY, FEATURES, TARGET, None, threads)


def param_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep specs expanded into one spec per grid point."""
    return sweep.param_grid(read_table(spark, tables_dir, "sweep_specs"))


def experiment_sweep_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         threads: int = 4) -> DataFrame:
    """Expand, fit every distinct spec on one persisted split, rank, summarize.

    Writes ``split/``, per-run ``predictions/``, ``results/`` and
    ``summary/`` under ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "experiment-sweep")
    specs = sweep.collect_specs(param_grid(spark, tables_dir))
    _, train, test, _ = persisted_split(spark, tables_dir, out_dir)
    res = sweep.run_specs(specs, train, test, KEY, FEATURES, TARGET, f"{out_dir}/predictions",
                          threads)
    res = sweep.with_family_and_rank(res)
    res = res.select("run_name", "model_type", "family", "status", "r2_score", "rmse", "mae", "mape",
                     F.col("fit_seconds").alias("train_time"), "rank")
    res.write.mode("errorifexists").parquet(f"{out_dir}/results")
    back = spark.read.parquet(f"{out_dir}/results")
    back.agg(F.count(F.lit(1)).alias("total"),
             F.count_if(F.col("status") == "success").alias("successful"),
             F.count_if(F.col("status") == "failed").alias("failed"),
             F.min(F.when(F.col("rank") == 1, F.col("run_name"))).alias("best_run")
             ).write.parquet(f"{out_dir}/summary")
    return back


def cached_training_job(spark: SparkSession, tables_dir: str, data_hash: str | None = None,
                        out_dir: str | None = None, threads: int = 4) -> DataFrame:
    """Reuse cached fits by content key; train and append only the misses.

    Fits that an earlier call appended under ``out_dir`` are reused as well.
    """
    out_dir = out_dir or work_dir(spark, "cached-training")
    fc = with_saved(read_table(spark, tables_dir, "fit_cache"), f"{out_dir}/fit_cache_appended")
    data_hash = data_hash or cache.default_data_hash(fc) or ""
    specs_df = sweep.plain_specs(read_table(spark, tables_dir, "sweep_specs"))
    keyed = cache.spec_keys(specs_df.withColumn("name", F.col("model")), data_hash)
    status = keyed.select("cache_key", "model", "params").join(
        cache.newest_cached(fc), "cache_key", "left")
    rows = status.select("cache_key", "model", F.map_entries("params").alias("e"),
                         "cached_metrics").collect()
    hits = [r for r in rows if r["cached_metrics"] is not None]
    misses = sorted((r for r in rows if r["cached_metrics"] is None), key=lambda r: r["cache_key"])
    out = [(r["cache_key"], r["model"], "cached", r["cached_metrics"].get("r2_score"),
            r["cached_metrics"].get("rmse")) for r in hits]
    if misses:
        _, train, test, _ = persisted_split(spark, tables_dir, work_dir(spark, "cached-training-split"))
        specs = {r["cache_key"]: (r["cache_key"], r["model"], [(e["key"], e["value"]) for e in r["e"]])
                 for r in misses}
        new_rows = []
        for res in sweep.fit_specs(list(specs.values()), train, test, KEY, FEATURES, TARGET,
                                   model_dir=f"{out_dir}/models", threads=threads):
            key, model, entries = specs[res[0]]
            if res[2] != "success":
                out.append((key, model, "unknown", None, None))
                continue
            out.append((key, model, "trained", res[3], res[4]))
            new_rows.append((key, model, dict(entries), data_hash,
                             sweep.model_path_for(f"{out_dir}/models", key),
                             {"r2_score": res[3], "rmse": res[4], "mae": res[5], "mape": res[6],
                              "train_time": res[7]}))
        if new_rows:
            add = spark.createDataFrame(new_rows, (
                "cache_key STRING, model_name STRING, params MAP<STRING,STRING>, data_hash STRING, "
                "model_path STRING, metrics MAP<STRING,DOUBLE>")).withColumn(
                "cached_at", F.current_timestamp())
            add.write.mode("append").parquet(f"{out_dir}/fit_cache_appended")
    return spark.createDataFrame(out, "cache_key STRING, model_type STRING, source STRING, "
                                      "r2_score DOUBLE, rmse DOUBLE")


def pending_fits(spark: SparkSession, tables_dir: str, data_hash: str | None = None, out_dir: str | None = None,
                 train: bool = True) -> DataFrame:
    """Cache hits and misses of the sweep specs for one data version, as found before training.

    The misses are then fitted and appended to the fit cache under ``out_dir``, so
    that a later call finds them; without ``train`` they are only listed.  A spec
    with a list of values is not one fit and stays a miss.
    """
    out_dir = out_dir or work_dir(spark, "cached-training")
    fc = with_saved(read_table(spark, tables_dir, "fit_cache"), f"{out_dir}/fit_cache_appended")
    data_hash = data_hash or cache.default_data_hash(fc) or ""
    pending = cache.pending_fits(read_table(spark, tables_dir, "sweep_specs"), fc, data_hash)
    if train:
        pending = cut_lineage(pending)
        cached_training_job(spark, tables_dir, data_hash, out_dir)
    return pending


def score_with_best(spark: SparkSession, tables_dir: str, experiment: str = "price_model_sweep",
                    metric: str = "r2_score", ascending: bool = False, name: str | None = None,
                    stage: str | None = None) -> DataFrame:
    """Score every tract row with the model of the best run (or a stage).

    The run's ``model_path`` is loaded when it holds a saved model; when
    the stored artifact is not reachable, the model is rebuilt from the
    run's recorded model type and params on the training rows (fits are
    seeded, so the rebuild is repeatable).
    """
    runs = read_table(spark, tables_dir, "runs")
    if name is not None and stage is not None:
        versions = read_table(spark, tables_dir, "model_versions")
        v = (versions.where((F.col("name") == name) & (F.col("current_stage") == stage))
             .orderBy(F.col("version").desc()).select("run_id").limit(1).collect())
        if not v or v[0]["run_id"] is None:
            raise LookupError(f"no {stage} version of {name!r}")
        best = runs.where(F.col("run_id") == v[0]["run_id"]).limit(1).collect()
        if not best:
            raise LookupError(f"run {v[0]['run_id']} is not in the run store")
        best = best[0]
    else:
        best = registry.best_candidate(runs, experiment, metric, ascending).first()
    if best["model_path"] is None:
        raise LookupError(f"run {best['run_id']} saved no model")
    if model_store.exists(best["model_path"]):
        fitted = model_store.load_model_path(best["model_path"])
    else:
        params = dict(best["params"] or {})
        model = params.pop("model_type", None)
        _, p = resolve_params(model, params)
        t = tracts(spark, tables_dir)
        train = prep.prepare(t, KEY, FEATURES, TARGET).where(F.col("split") == "train").drop("split")
        fitted = fit_model(model, params, train, KEY, FEATURES, TARGET)
    scored = fitted.transform(tracts(spark, tables_dir), "predicted")
    return scored.select(KEY, F.lit(best["run_id"]).alias("run_id"), "predicted")


def model_roundtrip(spark: SparkSession, tables_dir: str, name: str = "ridge_alpha_1",
                    folder: str | None = None) -> DataFrame:
    """Fit ridge on all valid rows, save it by name, load it, score with both."""
    folder = folder or work_dir(spark, "model-store")
    t = tracts(spark, tables_dir)
    valid = t.where(prep.all_finite([*FEATURES, TARGET]))
    fitted = fit_model("ridge", {"alpha": "1.0"}, valid, KEY, FEATURES, TARGET)
    model_store.save_model(fitted, folder, name)
    loaded = model_store.load_model(folder, name)
    before = fitted.transform(valid, "predicted_before")
    both = loaded.transform(before, "predicted_after")
    return both.select(KEY, "predicted_before", "predicted_after")


def write_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions written as headed CSV per run and read back unchanged.

    Doubles are written with 17 significant digits (Spark's CSV writer
    keeps Java's shortest round-trip form), NaN as 'NaN', null as empty.
    """
    out_dir = out_dir or work_dir(spark, "results-csv")
    preds = read_table(spark, tables_dir, "predictions")
    schema = "run_id STRING, run_name STRING, row_id BIGINT, actual DOUBLE, predicted DOUBLE"
    (preds.select("run_id", "run_name", "row_id", "actual", "predicted")
     .withColumn("run_key", F.col("run_id"))
     .write.mode("errorifexists").option("header", True).option("nullValue", "")
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).partitionBy("run_key").csv(out_dir))
    back = (spark.read.schema(schema + ", run_key STRING").option("header", True)
            .option("nullValue", "").option("emptyValue", "").csv(out_dir))
    return back.select("run_id", "run_name", "row_id", "actual", "predicted")


WRITE_RESULTS_SQL = """
SELECT run_id, run_name, row_id, actual, predicted FROM predictions
"""


def json_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monitored runs written as JSON records and read back with the schema."""
    out_dir = out_dir or work_dir(spark, "flow-json")
    t = read_table(spark, tables_dir, "monitor_runs")
    t.write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") \
        .option("ignoreNullFields", False).json(out_dir)
    return (spark.read.schema(t.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .json(out_dir))

