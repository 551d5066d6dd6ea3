"""Boosting rounds, spec values, stored models, ranks and text that must survive a round trip."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regstack.operators import boosting, extra_trees, ranking, runs, specs
from regstack.plans import jobs
from regstack.sources import landing

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def rows(spark):
    a, b = F.pmod(F.col("id") * 7, F.lit(50)) / 5.0, F.pmod(F.col("id") * 13, F.lit(31)) * 1.0
    return spark.range(400).select("id", a.alias("a"), b.alias("b"), (a * 2 + F.sin(b) * 5).alias("y")).cache()


def predictions(model, rows):
    return np.array([r.p for r in model.transform(rows, "p").orderBy("id").select("p").collect()])


def boosted(rows, name, **params):
    [(model, _)] = boosting.fit_boosted([(name, specs.DEFAULTS[name] | params)], rows, FEATURES, "y", "id", 400)
    return model


def test_every_boosted_tree_is_shrunk(rows):
    model = boosted(rows, "gradient_boosting", n_estimators=1, learning_rate=0.1)
    y = np.array([r.y for r in rows.orderBy("id").collect()])
    assert np.ptp(predictions(model, rows)) <= 0.1 * np.ptp(y) + 1e-9
    assert len(model.importances) == 2 and sum(model.importances) == pytest.approx(1)


@pytest.mark.parametrize("name", ["gradient_boosting", "adaboost"])
def test_first_rounds_equal_a_shorter_fit(rows, name):
    long, short = (boosted(rows, name, n_estimators=n, learning_rate=0.5) for n in (4, 2))
    assert np.allclose(predictions(long.first_members(2), rows), predictions(short, rows))


def test_extra_trees_do_not_depend_on_partitions(rows, monkeypatch):
    one, many = (extra_trees.fit_extra_trees(rows.repartition(n), FEATURES, "y", 12, 5, 3) for n in (1, 5))
    assert (predictions(one, rows) == predictions(many, rows)).all()
    assert sum(one.importances) == pytest.approx(1) and min(one.importances) > 0
    y = np.array([r.y for r in rows.orderBy("id").collect()])
    assert np.mean((predictions(one, rows) - y) ** 2) < 0.3 * np.var(y)
    monkeypatch.setattr(extra_trees, "OPEN_NODES", 150)
    grouped = extra_trees.fit_extra_trees(rows, FEATURES, "y", 12, 5, 3)
    assert grouped.n_trees == 12
    assert np.mean((predictions(grouped, rows) - y) ** 2) < 0.3 * np.var(y)


def test_the_last_level_of_extra_trees_needs_no_further_pass(rows, monkeypatch):
    """What a split leaves on either side is known from the pass that chose it."""
    levels, ranges = [], extra_trees._ranges
    monkeypatch.setattr(extra_trees, "_ranges", lambda *a: levels.append(a[3]) or ranges(*a))
    model = extra_trees.fit_extra_trees(rows, FEATURES, "y", 10, 3)
    assert model.depth == 3 and len(levels) == 3
    x = rows.select(*FEATURES, "y").toPandas()
    leaf = extra_trees.leaves(x[FEATURES].to_numpy(float), model.nodes, model.roots)[:, 0]
    means = x.y.groupby(leaf).mean()
    assert np.allclose(means, model.nodes["value"][means.index], rtol=1e-9)


def test_deep_extra_trees_learn_distinct_rows_by_heart(rows):
    exact = extra_trees.fit_extra_trees(rows, FEATURES, "y", 10, None)
    y = np.array([r.y for r in rows.orderBy("id").collect()])
    assert np.allclose(predictions(exact, rows), y, atol=1e-9)


def test_depth_zero_is_no_limit():
    assert specs.resolve_params("decision_tree", {"max_depth": 0})[1]["max_depth"] is None


def test_ranks_are_whole_on_a_large_skewed_table(spark, tmp_path):
    table = spark.range(100_000).select("id", F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"), F.pmod(F.xxhash64("id"), F.lit(997)).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    ranking.rank_within(table, ["g"], [F.col("v").desc(), F.col("id")]).write.parquet(f"file://{tmp_path}/ranked")
    got = spark.read.parquet(f"file://{tmp_path}/ranked").toPandas().sort_values(["g", "v", "id"], ascending=[True, False, True])
    assert len(got) == 100_000
    assert (got["rank"].to_numpy() == got.groupby("g").cumcount().to_numpy() + 1).all()


def test_nan_metric_passes_no_filter(spark):
    table = spark.createDataFrame([("e", f"r{i}", None, "FINISHED", {"r2_score": v}, {}, {}) for i, v in enumerate([0.9, float("nan"), 0.1])], "experiment string, run_id string, run_name string, status string, metrics map<string,double>, params map<string,string>, tags map<string,string>")
    assert [r.run_id for r in runs.search_runs(table, metric_filters=[("r2_score", ">=", 0.8)]).collect()] == ["r0"]


def test_text_without_header_passes_unchanged(spark):
    files = spark.createDataFrame([("f", bytearray("﻿1 2\n3 4".encode()))], "path string, content binary")
    assert [r.line for r in landing.normalize_csv(files).orderBy("line_no").collect()] == ["﻿1 2", "3 4"]


def test_blanks_around_names_survive(spark, tmp_path):
    spark.createDataFrame([("r", " lead ", 1, 1.5, None)], "run_id string, run_name string, row_id long, actual double, predicted double").write.parquet(f"file://{tmp_path}/predictions.parquet")
    assert jobs.write_results(spark, f"file://{tmp_path}").first().run_name == " lead "
