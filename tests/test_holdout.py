"""Monthly retraining, test sets without training rows, and checksums of files in parts."""

import hashlib

import numpy as np
import pytest

from regstack.operators import holdout
from regstack.plans import audits, data
from regstack.sources import landing
from tests import oracle


def ridge(x, y, alpha=1.0):
    mx, my = x.mean(0), y.mean()
    w = np.linalg.solve((x - mx).T @ (x - mx) + alpha * np.eye(x.shape[1]), (x - mx).T @ (y - my))
    return lambda z: (z - mx) @ w + my


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backtest_refits_every_month(spark, scale):
    folder = oracle.tables_dir(scale)
    columns = [*audits.TRACT_FEATURES, "medv"]
    rows = oracle.duck(folder).execute(
        "SELECT strftime(recorded_at AT TIME ZONE 'UTC', '%Y-%m-01') AS month, " + ", ".join(columns) + " FROM tracts WHERE "
        + " AND ".join(f"isfinite({c})" for c in columns)).fetchnumpy()
    month, m = np.asarray(rows["month"]), np.column_stack([np.ma.getdata(rows[c]) for c in columns])
    x, y = m[:, :-1], m[:, -1]
    months = sorted(set(month))
    stale = ridge(x[month == months[0]], y[month == months[0]])
    got = {str(r.month): r for r in audits.retrain_backtest(spark, folder).collect()}
    assert sorted(got) == months[1:]
    for k in months[1:]:
        old, new, r = month < k, month == k, got[k]
        e = y[new] - ridge(x[old], y[old])(x[new])
        assert (r.n_train, r.n_test) == (old.sum(), new.sum())
        assert r.rmse == pytest.approx(np.sqrt((e**2).mean()), rel=1e-5)
        assert r.mae == pytest.approx(np.abs(e).mean(), rel=1e-5)
        assert r.stale_rmse == pytest.approx(np.sqrt(((y[new] - stale(x[new]))**2).mean()), rel=1e-5)
        if y[new].min() < y[new].max():
            assert r.r2_score == pytest.approx(1 - (e**2).sum() / ((y[new] - y[new].mean())**2).sum(), rel=1e-5)
        else:
            assert r.r2_score is None


def test_backtest_of_an_empty_table_has_no_rows(spark, tiny):
    tracts = spark.read.parquet(f"{tiny}/tracts.parquet").limit(0)
    assert holdout.retrain_backtest(tracts, "recorded_at", ["rm"], "medv").count() == 0


def test_clean_test_set_and_leaked_rows_are_all_test_rows(spark, odd, tmp_path):
    leaked = {r.tract_id for r in data.split_leakage(spark, odd, str(tmp_path / "out")).collect()}
    clean = spark.read.parquet(str(tmp_path / "out" / "test"))
    tracts = spark.read.parquet(f"{odd}/tracts.parquet")
    _, test = holdout.leaked_rows(tracts, "tract_id", [*data.FEATURES, "medv"])
    kept = {r.tract_id for r in clean.select("tract_id").collect()}
    assert clean.columns == tracts.columns
    assert not kept & leaked
    assert kept | leaked == {r.tract_id for r in test.select("tract_id").collect()}


def test_negative_zero_is_the_same_observation(spark):
    rows = spark.createDataFrame([(k, -0.0 if k % 2 else 0.0, 1.0) for k in range(40)], "k LONG, x DOUBLE, y DOUBLE")
    leaked, test = holdout.leaked_rows(rows, "k", ["x", "y"])
    got = leaked.collect()
    assert len(got) == test.count() > 0
    assert {r.n_copies for r in got} == {40 - len(got)}


@pytest.mark.parametrize("part", [1, 7, 4096])
def test_checksums_of_parts(spark, part):
    contents = [b"", b"a", b"\xef\xbb\xbfabc\r\n", bytes(range(256)) * 33, b"x" * 4096, b"x" * 4097, b"x" * 4097]
    files = spark.createDataFrame([(str(i), bytearray(c)) for i, c in enumerate(contents)], "path STRING, content BINARY")
    for r in landing.multipart_checksums(files, part).collect():
        c = contents[int(r.path)]
        parts = [c[i:i + part] for i in range(0, len(c), part)] or [b""]
        joined = b"".join(hashlib.md5(p).digest() for p in parts)
        assert (r.size_bytes, r.n_parts) == (len(c), len(parts))
        assert r.checksum == f"{hashlib.md5(joined).hexdigest()}-{len(parts)}"
    with pytest.raises(ValueError):
        landing.multipart_checksums(files, 0)
