"""Training on chosen columns, held-out newest rows, and the run store written from the log."""

import numpy as np
import pytest

from regstack.operators import prep
from regstack.plans import analytics, audits, jobs
from tests import oracle


def test_newest_rows_are_held_out(spark):
    rows = [(k, f"2026-01-{1 + k % 3:02d} 00:00:00") for k in range(11)]
    df = spark.createDataFrame(rows, "k LONG, t STRING").selectExpr("k", "cast(t AS timestamp) AS t")
    train, test, n_train, n_test = prep.split_newest(df, "t", "k", 0.2)
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert (n_train, n_test) == (8, 3)
    assert {r.k for r in test.collect()} == {k for k, _ in order[-3:]}
    assert {r.k for r in train.collect()} == {k for k, _ in order[:-3]}
    assert prep.split_newest(df.limit(0), "t", "k")[2:] == (0, 0)


def test_chosen_columns_match_least_squares(spark, tiny):
    got = jobs.train_chosen_columns(spark, tiny).first()
    columns = ["nox", "indus", "dis", "age", "rad", "tax"]
    rows = oracle.duck(tiny).execute(f"SELECT {', '.join(columns)} FROM tracts WHERE " + " AND ".join(
        f"isfinite({c})" for c in columns) + " ORDER BY recorded_at, tract_id").fetchnumpy()
    m = np.column_stack([np.ma.getdata(rows[c]) for c in columns])
    n_test = -(-len(m) // 5)
    x, y = np.column_stack([np.ones(len(m)), m[:, 1:]]), m[:, 0]
    w = np.linalg.lstsq(x[:-n_test], y[:-n_test], rcond=None)[0]
    error = y[-n_test:] - x[-n_test:] @ w
    assert (got.n_train, got.n_test) == (len(m) - n_test, n_test)
    assert got.rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-6)
    assert got.r2_score == pytest.approx(1 - (error**2).sum() / ((y[-n_test:] - y[-n_test:].mean())**2).sum(), rel=1e-6)


@pytest.mark.parametrize("settings", [
    {"target": "price"}, {"features": ["rm", "rooms"]}, {"features": ["nox", "rm"]}, {"test_size": 0.6}])
def test_invalid_settings_fail_before_reading(spark, settings):
    with pytest.raises(ValueError):
        jobs.train_chosen_columns(spark, "/no/such/folder", **settings)


def test_run_queries_read_the_rebuilt_store(spark, tiny, tmp_path):
    built = audits.rebuild_run_store(spark, tiny, f"{tmp_path}/store")
    summary = analytics.experiment_summary(spark, f"{tmp_path}/store")
    assert summary.count() == built.select("experiment").distinct().count()
