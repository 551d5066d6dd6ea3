"""Every query with a reference SQL statement agrees with DuckDB on it."""

import os
import re

import pytest

from regstack.operators import audit, cache, runs


def test_more_predictions_are_compared_in_more_partitions(spark, monkeypatch):
    """A task holds about as many rows on a large table as on a small one."""
    rows = spark.range(2000).selectExpr("concat('r', id % 4) AS run_id", "id DIV 4 AS row_id", "1.0D AS actual", "1.0D + id % 4 AS predicted")
    plans = []
    for size in (500_000, 100):
        monkeypatch.setattr(audit, "ROWS_PER_PARTITION", size)
        found = audit.challenger_comparison(rows, "r1")
        assert [tuple(r) for r in found.orderBy("run_id").select("run_id", "n_shared", "mae_difference").collect()] == [
            ("r0", 500, -1.0), ("r2", 500, 1.0), ("r3", 500, 2.0)]
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
    parts = [{int(n) for n in re.findall(r"RepartitionByExpression \[row_id#\d+L?\], (\d+)", plan)} for plan in plans]
    assert parts == [{spark.sparkContext.defaultParallelism}, {20}]
