"""Plan shape: work stays in the JVM, top-k limits before the shuffle."""

import pytest

from regstack.plans import analytics, data


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    analytics.leaderboard, analytics.regression_metrics, analytics.residual_diagnostics,
    analytics.runs_from_log, analytics.metric_history, analytics.experiment_report,
    analytics.score_all_runs,
    data.read_whitespace, data.reassemble_records, data.table_fingerprint,
])
def test_no_python_in_analytics_plans(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


@pytest.mark.parametrize("query", [analytics.leaderboard])
def test_top_k_is_limited_before_the_shuffle(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_prune_columns(spark, tiny):
    plan = _plan(analytics.regression_metrics(spark, tiny))
    assert "ReadSchema: struct<run_id:string,actual:double,predicted:double>" in plan


def test_rank_within_matches_window_on_a_hot_group(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from regstack.operators.ranking import rank_within

    # Made-up rows: group 'hot' holds a third of them; values repeat.
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", float(i % 11), f"r{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp STRING, v DOUBLE, id STRING").repartition(5)
    order = [F.col("v").desc(), F.col("id")]
    got = rank_within(df, ["grp"], order).select("id", "rank").collect()
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(got) == sorted(want.select("id", "rank").collect())
