"""End-to-end jobs on small, made-up spec tables over the tract data."""

import os

from pyspark.sql import functions as F

from regstack.operators import cache
from regstack.plans import analytics, jobs


def _tables(spark, base, tmp_path, specs, cache_rows=None):
    folder = tmp_path / "tables"
    for name in ("tracts", "fit_cache", "runs", "model_versions"):
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "fit_cache" and cache_rows is not None:
            df = cache_rows(df)
        df.write.parquet(str(folder / f"{name}.parquet"))
    # Made-up sweep specs: a cached fit, two new fits, an unknown model and a bad value.
    spark.createDataFrame(specs, "name STRING, params MAP<STRING,STRING>, description STRING") \
        .write.parquet(str(folder / "sweep_specs.parquet"))
    return str(folder)


def test_cached_training_job(spark, tiny, tmp_path):
    specs = [("ridge", {"alpha": "1.0"}, None), ("linear_regression", {}, None),
             ("Decision_Tree ", {"max_depth": "3"}, None), ("catboost", {"depth": "6"}, None),
             ("ridge", {"alpha": "-3"}, None)]
    hit_key = cache.spec_keys(spark.createDataFrame([specs[0]], "name STRING, params MAP<STRING,STRING>, "
                                                    "description STRING"), "v1").first()["cache_key"]

    def with_hit(fc):
        extra = fc.limit(1).withColumn("cache_key", F.lit(hit_key)).withColumn(
            "metrics", F.create_map(F.lit("r2_score"), F.lit(0.5), F.lit("rmse"), F.lit(4.0))
        ).withColumn("cached_at", F.lit("2030-01-01 00:00:00").cast("timestamp"))
        return fc.unionByName(extra)

    folder = _tables(spark, tiny, tmp_path, specs, with_hit)
    out_dir = str(tmp_path / "out")
    rows = {r["cache_key"]: r for r in jobs.cached_training_job(spark, folder, "v1", out_dir).collect()}
    assert rows[hit_key]["source"] == "cached" and rows[hit_key]["r2_score"] == 0.5
    by_model = {r["model_type"]: r for r in rows.values() if r["cache_key"] != hit_key}
    assert by_model["linear_regression"]["source"] == "trained"
    assert by_model["decision_tree"]["source"] == "trained"
    assert by_model["catboost"]["source"] == "unknown"
    added = spark.read.parquet(f"{out_dir}/fit_cache_appended").collect()
    assert {r["model_name"] for r in added} == {"linear_regression", "decision_tree"}
    for r in added:
        assert os.path.isdir(r["model_path"])
    again = {r["cache_key"]: r["source"] for r in jobs.cached_training_job(spark, folder, "v1", out_dir).collect()}
    assert again == {k: "cached" if r["source"] == "trained" else r["source"] for k, r in rows.items()}


def test_pending_fits_are_trained_once(spark, tiny, tmp_path):
    folder = _tables(spark, tiny, tmp_path, [("ridge", {"alpha": "2.0"}, None), ("ridge", {"alpha": "1,2"}, None)])
    first, second = (sorted(r["status"] for r in jobs.pending_fits(
        spark, folder, "v1", f"{tmp_path}/out", train=True).collect()) for _ in range(2))
    assert first == ["miss", "miss"] and second == ["hit", "miss"]


def test_loaded_models_predict_the_same(spark, tiny):
    rows = jobs.model_library(spark, tiny, names=["ridge", "decision_tree", "knn"]).collect()
    assert {r["model_type"] for r in rows} == {"ridge", "decision_tree", "knn"}
    assert all(r["n_different"] == 0 and r["n_scored"] > 0 and r["r2_score"] is not None for r in rows)


def test_model_sweep_records_failures(spark, tiny, tmp_path):
    specs = [("ridge", {"alpha": "10.0"}, None), ("lasso", {"alpha": None}, None),
             ("catboost", {}, None), ("ridge", {"alpha": "0.1,1.0"}, None)]
    folder = _tables(spark, tiny, tmp_path, specs)
    rows = {r["run_name"]: r for r in jobs.model_sweep(spark, folder).collect()}
    assert set(rows) == {"ridge_alpha=10.0", "lasso_alpha=None", "catboost"}
    assert rows["ridge_alpha=10.0"]["status"] == "success"
    assert rows["ridge_alpha=10.0"]["mae"] <= rows["ridge_alpha=10.0"]["rmse"]
    assert rows["lasso_alpha=None"]["status"] == "failed" and rows["catboost"]["r2_score"] is None
    swept = {r["run_name"]: r for r in jobs.experiment_sweep_job(spark, folder).collect()}
    assert {"ridge_alpha=0.1", "ridge_alpha=1.0"} <= set(swept)
    ranks = sorted(r["rank"] for r in swept.values() if r["status"] == "success")
    assert ranks == list(range(1, len(ranks) + 1))


def test_simple_forest_job(spark, tiny, tmp_path):
    out = str(tmp_path / "forest")
    row = jobs.simple_forest_job(spark, tiny, out).first()
    total = spark.read.parquet(f"{tiny}/tracts.parquet").count()
    assert row["n_rows"] == total and 0 < row["n_valid"] <= total
    assert row["mae"] <= row["rmse"] and row["r2_score"] > 0.5
    assert spark.read.parquet(f"{out}/metrics").count() == 1
    assert os.path.isdir(f"{out}/models/random_forest")


def test_train_configured_model(spark, tiny, tmp_path):
    import pytest

    from regstack.operators.specs import SpecError

    with pytest.raises(SpecError):
        jobs.train_configured_model(spark, "/nonexistent/folder", model="ridge",
                                    params={"alpha": "5000"})
    with pytest.raises(ValueError):
        jobs.train_configured_model(spark, "/nonexistent/folder", model="ridge", cv_folds=40)
    out = str(tmp_path / "train")
    row = jobs.train_configured_model(spark, tiny, model="decision_tree",
                                      params={"max_depth": 4}, out_dir=out).first()
    total = spark.read.parquet(f"{tiny}/tracts.parquet").count()
    assert row["n_train"] + row["n_test"] + row["n_invalid"] == total
    assert row["mae"] <= row["rmse"] and row["r2_score"] <= 1
    assert spark.read.parquet(f"{out}/importances").count() == 5
    assert spark.read.text(f"{out}/run_record").count() == 1
