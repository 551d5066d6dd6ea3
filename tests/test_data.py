"""Splits, folds, fingerprints, readers, writers and the model store."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regstack.operators import prep
from regstack.operators.fingerprint import table_fingerprint
from regstack.plans import data, jobs
from regstack.sources import landing


def test_split_ignores_partitioning_and_grows_monotonically(spark, tiny):
    t = spark.read.parquet(f"{tiny}/tracts.parquet").select("tract_id")
    a = {r[0]: r[1] for r in prep.assign_split(t.repartition(1), "tract_id", 0.2).collect()}
    b = {r[0]: r[1] for r in prep.assign_split(t.repartition(7), "tract_id", 0.2).collect()}
    assert a == b
    c = {r[0]: r[1] for r in prep.assign_split(t, "tract_id", 0.3).collect()}
    assert all(c[k] == "test" for k, v in a.items() if v == "test")
    with pytest.raises(ValueError):
        prep.assign_split(t, "tract_id", 0.9)


def test_folds_are_repeatable(spark, tiny):
    x = data.kfold_assign(spark, tiny).collect()
    y = data.kfold_assign(spark, tiny).collect()
    assert sorted(x) == sorted(y)
    assert {r["fold"] for r in x} <= set(range(5))


def test_fingerprint_laws(spark, tiny):
    t = spark.read.parquet(f"{tiny}/tracts.parquet")
    base = table_fingerprint(t).first()
    assert table_fingerprint(t.repartition(5).orderBy(F.rand(3))).first() == base
    changed = t.withColumn("medv", F.when(F.col("tract_id") == t.first()["tract_id"],
                                          F.col("medv") + 0.1).otherwise(F.col("medv")))
    assert table_fingerprint(changed).first()["fingerprint"] != base["fingerprint"]
    assert table_fingerprint(t.limit(base["n_rows"] - 1)).first()["fingerprint"] != base["fingerprint"]


def _files(spark, items):
    return spark.createDataFrame([(p, bytearray(c.encode("utf-8"))) for p, c in items],
                                 "path STRING, content BINARY")


def test_readers_on_odd_text(spark):
    # Made-up landing files: BOM, CRLF, tabs, blank lines, NA tokens, odd last line.
    files = _files(spark, [
        ("landing/2026-01-01/a.data", " 1 2\t3 \r\n\r\n  \t \n4 NA 6\n7 8 9 10\n"),
        ("landing/2026-01-01/b.csv", "X,Y,Z\r\n1,2,3\n4,,6\n,7,8\n"),
        ("landing/2026-01-02/c.txt", "﻿A preamble line\nmore prose here\n1 2\n3\nwords 4\n\n5 6\n7\n8 9\n"),
        ("landing/2026-01-02/d.data", ""),
    ])
    ws = {r["line_no"]: r for r in landing.read_whitespace(files, 3).collect()}
    assert set(ws) == {1, 4, 5}
    assert ws[1]["values"] == [1.0, 2.0, 3.0] and ws[1]["ok"]
    assert ws[4]["values"] == [4.0, None, 6.0] and not ws[4]["ok"]
    assert ws[5]["n_tokens"] == 4 and not ws[5]["ok"]
    rec = landing.reassemble_records(files).orderBy("record_no").collect()
    assert [r["values"] for r in rec] == [[1.0, 2.0, 3.0], [5.0, 6.0, 7.0]]
    assert [r["line_no"] for r in rec] == [3, 7]
    norm = {r["line_no"]: r for r in landing.normalize_csv(files).where(
        F.col("path").endswith(".csv")).collect()}
    assert norm[2]["line"] == "1 2 3" and norm[3]["rejected"] and norm[4]["rejected"]
    man = {r["path"]: r for r in landing.file_manifest(files).collect()}
    assert man["landing/2026-01-02/d.data"]["size_bytes"] == 0
    assert man["landing/2026-01-02/d.data"]["md5"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert man["landing/2026-01-01/a.data"]["day_files"] == 2


def test_write_results_round_trip(spark, tiny):
    back = jobs.write_results(spark, tiny)
    orig = spark.read.parquet(f"{tiny}/predictions.parquet").select(
        "run_id", "run_name", "row_id", "actual", "predicted")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_json_round_trip(spark, odd):
    back = jobs.json_records(spark, odd)
    orig = spark.read.parquet(f"{odd}/monitor_runs.parquet")
    key = lambda r: r["run_id"]
    a = sorted(back.collect(), key=key)
    b = sorted(orig.collect(), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.asDict(recursive=True) == y.asDict(recursive=True)


def test_strict_validation_raises(spark, tiny):
    with pytest.raises(ValueError):
        data.validate_dataset(spark, tiny, strict=True)
