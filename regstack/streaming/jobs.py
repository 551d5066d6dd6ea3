"""Streaming jobs over append-only tables: run log, callbacks, predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.functions.core import finite
from regstack.operators import runs as runs_ops
from regstack.operators import telemetry
from regstack.session import work_dir
from regstack.streaming.snapshot import SnapshotSink


def _stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a table folder, or over one file.

    The file source watches folders; a single-file table is streamed from
    its parent folder restricted to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_single_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = (spark.read.format("binaryFile").load(path).select("path").limit(2).collect())
    return len(files) == 1 and files[0]["path"].rstrip("/").endswith(path.rstrip("/").rpartition("/")[2])


def _run(agg: DataFrame, sink: SnapshotSink, checkpoint: str, available_now: bool = True,
         max_batches: int | None = None):
    """Run the aggregation into the sink; ``max_batches`` stops early (restarts)."""
    w = agg.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint)
    if max_batches is None:
        q = w.trigger(availableNow=available_now).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    q = w.trigger(processingTime="0 seconds").start()
    try:
        while True:
            q.processAllAvailable() if max_batches <= 0 else None
            prog = q.recentProgress
            done = len([p for p in prog if p.get("numInputRows", 0) > 0])
            if done >= max_batches or max_batches <= 0:
                break
            q.awaitTermination(0.2)
    finally:
        q.stop()
    return q


def run_log_updates(log: DataFrame) -> DataFrame:
    """Streaming winners per (run_id, kind, key); the state lives in Spark."""
    return runs_ops.latest_per_key(log)


def run_log_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 source: str | None = None, max_files_per_trigger: int | None = None,
                 max_batches: int | None = None) -> DataFrame:
    """Fold the run log, read as a stream, into one current record per run.

    Progress (offsets and aggregation state) is kept under
    ``<out_dir>/checkpoint``; running again resumes where it stopped.
    """
    out_dir = out_dir or work_dir(spark, "run-log-sync")
    src = source or f"{tables_dir.rstrip('/')}/run_log.parquet"
    sink = SnapshotSink(f"{out_dir}/winners", ["run_id", "kind", "key"])
    _run(run_log_updates(_stream(spark, src, max_files_per_trigger)), sink,
         f"{out_dir}/checkpoint", max_batches=max_batches)
    win = sink.read(spark)
    if win is None:
        return spark.createDataFrame([], RUN_LOG_SYNC_SCHEMA)
    out = runs_ops.fold_winners(win)
    return out.select("run_id", "experiment", "params", "metrics", "tags", "artifacts",
                      "n_records", F.col("start_time").alias("first_ts"),
                      F.col("end_time").alias("last_ts"))


RUN_LOG_SYNC_SCHEMA = ("run_id STRING, experiment STRING, params MAP<STRING,STRING>, "
                       "metrics MAP<STRING,DOUBLE>, tags MAP<STRING,STRING>, "
                       "artifacts MAP<STRING,STRING>, n_records BIGINT, first_ts TIMESTAMP, "
                       "last_ts TIMESTAMP")

RUN_LOG_SYNC_SQL = runs_ops.RUNS_FROM_LOG_SQL.replace(
    "min(ts) AS start_time, max(ts) AS end_time", "min(ts) AS start_time, max(ts) AS end_time, "
    "count(*) AS n_records").replace(
    "       r.start_time, r.end_time\n", "       r.n_records, r.start_time AS first_ts, r.end_time AS last_ts\n")


def task_state_updates(events: DataFrame) -> DataFrame:
    """Streaming per-task state from idempotent aggregates (repeats are harmless)."""
    t = events.where(F.col("event_type").isin(*telemetry.TASK_EVENTS)).select(
        F.col("task_context.dag_id").alias("dag_id"), F.col("task_context.run_id").alias("run_id"),
        F.col("task_context.task_id").alias("task_id"),
        F.col("task_context.try_number").alias("try_number"), "event_type", "timestamp",
        F.col("error.type").alias("error_type"), F.col("error.message").alias("error_message"))
    et = F.col("event_type")
    is_err = et.isin("task_failure", "task_retry")
    return t.groupBy("dag_id", "run_id", "task_id").agg(
        F.max("try_number").alias("attempts"),
        F.max(F.struct(F.col("try_number"), (et == "task_success").alias("f"))).alias("_s"),
        F.max(F.struct(F.col("try_number"), (et == "task_failure").alias("f"))).alias("_x"),
        F.collect_set(F.when(et == "task_retry", F.col("try_number"))).alias("_retries"),
        F.collect_set(F.when(et == "task_failure", F.col("try_number"))).alias("_failures"),
        F.max(F.when(is_err, F.struct(
            F.col("try_number"), (et == "task_failure").alias("f"), F.col("timestamp"),
            F.col("error_type").isNotNull().alias("_ht"), F.coalesce("error_type", F.lit("")).alias("_t"),
            F.col("error_message").isNotNull().alias("_hm"),
            F.coalesce("error_message", F.lit("")).alias("_m"),
            F.col("error_message")))).alias("_e"),
    )


def stream_task_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None,
                      max_batches: int | None = None) -> DataFrame:
    """Task state kept current while callback events stream in."""
    out_dir = out_dir or work_dir(spark, "task-state")
    src = source or f"{tables_dir.rstrip('/')}/task_events.parquet"
    sink = SnapshotSink(f"{out_dir}/state", ["dag_id", "run_id", "task_id"])
    _run(task_state_updates(_stream(spark, src, max_files_per_trigger)), sink,
         f"{out_dir}/checkpoint", max_batches=max_batches)
    st = sink.read(spark)
    if st is None:
        return spark.createDataFrame([], STREAM_TASK_STATE_SCHEMA)
    at = F.col("attempts")
    state = (F.when((F.col("_s.try_number") == at) & F.col("_s.f"), "success")
             .when((F.col("_x.try_number") == at) & F.col("_x.f"), "failed")
             .otherwise("up_for_retry"))
    return st.select("dag_id", "run_id", "task_id", at.cast("int").alias("attempts"),
                     state.alias("state"), F.size("_retries").cast("bigint").alias("n_retries"),
                     F.size("_failures").cast("bigint").alias("n_failures"),
                     F.col("_e.error_message").alias("last_error_message"))


STREAM_TASK_STATE_SCHEMA = ("dag_id STRING, run_id STRING, task_id STRING, attempts INT, "
                            "state STRING, n_retries BIGINT, n_failures BIGINT, "
                            "last_error_message STRING")

STREAM_TASK_STATE_SQL = ("SELECT dag_id, run_id, task_id, attempts, state, n_retries, n_failures, "
                         "last_error_message FROM (" + telemetry.TASK_EVENT_STATE_SQL + ")")


def prediction_metric_updates(preds: DataFrame) -> DataFrame:
    usable = finite("actual") & finite("predicted")
    y = F.when(usable, F.col("actual"))
    e = F.when(usable, F.col("actual") - F.col("predicted"))
    return preds.groupBy("run_id").agg(
        F.count_if(usable).alias("n"),
        F.var_pop(y).alias("_var"),
        F.sum(e * e).alias("_sse"),
        F.sum(F.abs(e)).alias("_sae"),
        F.sum(F.when(usable & (F.col("actual") != 0), F.abs(e) / F.abs(F.col("actual")))).alias("_ape"),
        F.count_if(usable & (F.col("actual") != 0)).alias("_nz"),
    )


def stream_prediction_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None,
                              max_batches: int | None = None) -> DataFrame:
    """Running R-squared, RMSE, MAE and MAPE per run as predictions stream in."""
    out_dir = out_dir or work_dir(spark, "prediction-metrics")
    src = source or f"{tables_dir.rstrip('/')}/predictions.parquet"
    sink = SnapshotSink(f"{out_dir}/metrics", ["run_id"])
    _run(prediction_metric_updates(_stream(spark, src, max_files_per_trigger)), sink,
         f"{out_dir}/checkpoint", max_batches=max_batches)
    st = sink.read(spark)
    if st is None:
        return spark.createDataFrame([], "run_id STRING, n BIGINT, r2 DOUBLE, rmse DOUBLE, "
                                         "mae DOUBLE, mape DOUBLE")
    n = F.col("n")
    sst = F.col("_var") * n
    r2 = (F.when(n == 0, F.lit(None).cast("double"))
          .when(sst == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_sse") / sst))
    return st.select("run_id", n.cast("bigint").alias("n"), r2.alias("r2"),
                     F.sqrt(F.col("_sse") / n).alias("rmse"), (F.col("_sae") / n).alias("mae"),
                     (100.0 * F.col("_ape") / F.col("_nz")).alias("mape"))


STREAM_PREDICTION_METRICS_SQL = """
SELECT run_id, n, r2, rmse, mae, mape FROM (""" + __import__(
    "regstack.operators.evaluate", fromlist=["REGRESSION_METRICS_SQL"]).REGRESSION_METRICS_SQL + ")"
