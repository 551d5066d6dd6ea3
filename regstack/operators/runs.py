"""Run history: fold the tracking log into runs, and query the run store.

``run_log`` is append-only (param, metric, tag and artifact records).  The
latest value per (run, kind, key) is a grouped ``max`` of a struct, which
aggregates partially on each executor; the per-run maps are built from at
most one entry per key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstack.functions.core import finite, metric_value, nan_to_null, to_double
from regstack.operators.ranking import rank_within, top_k_within

MIN_LONG = -(2**63)
KINDS = ("param", "metric", "tag", "artifact")


def latest_per_key(log: DataFrame) -> DataFrame:
    """Winner per (run_id, kind, key): greatest ts, then greatest step.

    Also carries per-group run facts (first/last ts, newest experiment) so
    the per-run fold needs no second pass over the log.
    """
    step_key = F.coalesce(F.col("step"), F.lit(MIN_LONG))
    return log.groupBy("run_id", "kind", "key").agg(
        F.max(F.struct(F.col("ts"), step_key.alias("s"), F.col("value"))).alias("w"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(F.struct((-F.unix_micros("ts")).alias("t"), F.col("experiment"))).alias("exp"),
        F.count(F.lit(1)).alias("n"),
    )


def _kind_map(kind: str, value: Column | None = None) -> Column:
    v = F.col("w.value") if value is None else value
    return F.map_from_entries(F.filter(
        F.collect_list(F.when(F.col("kind") == kind, F.struct(F.col("key"), v))),
        lambda e: e.isNotNull()))


def runs_from_log(log: DataFrame) -> DataFrame:
    """One row per run: params, metrics, tags, artifacts; latest value wins."""
    return fold_winners(latest_per_key(log))


def fold_winners(win: DataFrame) -> DataFrame:
    """Per-run maps from the per-(run, kind, key) winners of ``latest_per_key``."""
    g = win.groupBy("run_id").agg(
        F.min("exp").alias("exp"),
        _kind_map("param").alias("params"),
        _kind_map("metric", to_double(F.col("w.value"))).alias("metrics"),
        _kind_map("tag").alias("tags"),
        _kind_map("artifact").alias("artifacts"),
        F.min("first_ts").alias("start_time"),
        F.max("last_ts").alias("end_time"),
        F.sum("n").alias("n_records"),
    )
    return g.select("run_id", F.col("exp.experiment").alias("experiment"), "params",
                    F.col("metrics").cast("map<string,double>").alias("metrics"), "tags",
                    "artifacts", "start_time", "end_time", "n_records")


RUNS_FROM_LOG_SQL = """
WITH w AS (
  SELECT run_id, kind, key,
         arg_max(value, (ts, coalesce(step, -9223372036854775808))) AS value
  FROM run_log GROUP BY run_id, kind, key
), r AS (
  SELECT run_id, arg_min(experiment, (-epoch_us(ts), experiment)) AS experiment,
         min(ts) AS start_time, max(ts) AS end_time
  FROM run_log GROUP BY run_id
), m AS (
  SELECT run_id,
    map_from_entries(list({'k': key, 'v': value}) FILTER (WHERE kind = 'param')) AS params,
    map_from_entries(list({'k': key, 'v': CASE
        WHEN lower(trim(value)) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE
        WHEN lower(trim(value)) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE
        WHEN lower(trim(value)) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE
        ELSE TRY_CAST(trim(value) AS DOUBLE) END}) FILTER (WHERE kind = 'metric')) AS metrics,
    map_from_entries(list({'k': key, 'v': value}) FILTER (WHERE kind = 'tag')) AS tags,
    map_from_entries(list({'k': key, 'v': value}) FILTER (WHERE kind = 'artifact')) AS artifacts
  FROM w GROUP BY run_id
)
SELECT r.run_id, r.experiment, coalesce(m.params, MAP {}) AS params, coalesce(m.metrics, MAP {}) AS metrics,
       coalesce(m.tags, MAP {}) AS tags, coalesce(m.artifacts, MAP {}) AS artifacts,
       r.start_time, r.end_time
FROM r JOIN m USING (run_id)
"""


ENDED = ("FINISHED", "FAILED", "KILLED")


def rebuild_run_store(log: DataFrame, headers: DataFrame) -> DataFrame:
    """Run-store rows of all runs that are not deleted.

    The header record with the greatest ``seq`` is a run's current state; the
    log gives its params, tags, metrics and model path.  A run without log
    records has empty maps; log records without a header give no row.
    """
    head = headers.groupBy("run_id").agg(
        F.max(F.struct("seq", "experiment", "run_name", "parent_run_id", "status", "artifact_uri",
                       "lifecycle_stage")).alias("h"),
        F.min(F.struct("seq", "ts")).alias("first"),
        F.min(F.when(F.col("status").isin(*ENDED), F.struct("seq", "ts"))).alias("end"))
    head = head.where(F.col("h.lifecycle_stage") == "active")
    logged = runs_from_log(log).select("run_id", "params", "metrics", "tags", "artifacts")

    def filled(name: str, value_type: str) -> Column:
        return F.coalesce(F.col(name), F.create_map().cast(f"map<string,{value_type}>")).alias(name)

    return head.join(logged, "run_id", "left").select(
        "run_id", "h.experiment", "h.run_name", "h.parent_run_id", "h.status", "h.artifact_uri",
        metric_value("artifacts", "model").alias("model_path"), F.col("first.ts").alias("start_time"),
        F.when(F.col("h.status").isin(*ENDED), F.col("end.ts")).alias("end_time"),
        filled("metrics", "double"), filled("params", "string"), filled("tags", "string"))


REBUILD_RUN_STORE_SQL = """
WITH w AS (
  SELECT run_id, kind, key,
         arg_max(value, (ts, coalesce(step, -9223372036854775808), value)) AS value
  FROM run_log GROUP BY run_id, kind, key
), m AS (
  SELECT run_id, max(value) FILTER (kind = 'artifact' AND key = 'model') AS model_path,
    map_from_entries(list({'k': key, 'v': value}) FILTER (kind = 'param')) AS params,
    map_from_entries(list({'k': key, 'v': TRY_CAST(trim(value) AS DOUBLE)}) FILTER (kind = 'metric')) AS metrics,
    map_from_entries(list({'k': key, 'v': value}) FILTER (kind = 'tag')) AS tags
  FROM w GROUP BY run_id
), h AS (
  SELECT run_id, arg_max({'e': experiment, 'n': run_name, 'p': parent_run_id, 's': status, 'a': artifact_uri,
                          'l': lifecycle_stage}, seq) AS h,
         arg_min(ts, seq) AS start_time,
         arg_min(ts, seq) FILTER (status IN ('FINISHED', 'FAILED', 'KILLED')) AS ended
  FROM run_status_log GROUP BY run_id
)
SELECT h.run_id, h.e AS experiment, h.n AS run_name, h.p AS parent_run_id, h.s AS status, h.a AS artifact_uri,
       model_path, start_time, CASE WHEN h.s IN ('FINISHED', 'FAILED', 'KILLED') THEN ended END AS end_time,
       coalesce(metrics, MAP {}) AS metrics, coalesce(params, MAP {}) AS params, coalesce(tags, MAP {}) AS tags
FROM h LEFT JOIN m USING (run_id) WHERE h.l = 'active'
"""


def metric_history(log: DataFrame) -> DataFrame:
    """Per (run, key, step): latest value, records at the step, best so far."""
    m = log.where(F.col("kind") == "metric").select(
        "run_id", "key", F.coalesce(F.col("step"), F.lit(0)).alias("step"), "ts",
        to_double(F.col("value")).alias("v"))
    per = m.groupBy("run_id", "key", "step").agg(
        F.max(F.struct("ts", "v")).alias("w"), F.count(F.lit(1)).alias("n_logged"))
    per = per.select("run_id", "key", "step", F.col("w.v").alias("value"), "n_logged")
    w = Window.partitionBy("run_id", "key").orderBy("step").rowsBetween(
        Window.unboundedPreceding, 0)
    good = F.when(finite("value"), F.col("value"))
    best = F.when(F.col("key") == "r2_score", F.max(good).over(w)).otherwise(F.min(good).over(w))
    return per.select("run_id", "key", "step", "value", "n_logged", best.alias("best_so_far"))


METRIC_HISTORY_SQL = """
WITH m AS (
  SELECT run_id, key, coalesce(step, 0) AS step, ts,
    CASE WHEN lower(trim(value)) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE
         WHEN lower(trim(value)) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE
         WHEN lower(trim(value)) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE
         ELSE TRY_CAST(trim(value) AS DOUBLE) END AS v
  FROM run_log WHERE kind = 'metric'
), p AS (
  SELECT run_id, key, step, (arg_max({'v': v}, ts)).v AS value, count(*) AS n_logged
  FROM m GROUP BY run_id, key, step
)
SELECT run_id, key, step, value, n_logged,
  CASE WHEN key = 'r2_score'
    THEN max(CASE WHEN NOT isnan(value) THEN value END) OVER w
    ELSE min(CASE WHEN NOT isnan(value) THEN value END) OVER w END AS best_so_far
FROM p
WINDOW w AS (PARTITION BY run_id, key ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def nested_runs(runs: DataFrame) -> DataFrame:
    """Children grouped under their parent; the best child's score and params."""
    kids = runs.where(F.col("parent_run_id").isNotNull()).select(
        "parent_run_id", "run_id", "status", "params",
        metric_value("metrics", "r2_score").alias("r2"))
    agg = kids.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("n_children"),
        F.count_if(F.col("status") == "FINISHED").cast("bigint").alias("n_finished"),
        F.min(F.when(finite("r2"), F.struct((-F.col("r2")).alias("k"), F.col("run_id"))))
        .alias("_b"),
    )
    agg = agg.select("parent_run_id", "n_children", "n_finished",
                     F.col("_b.run_id").alias("best_child_run_id"))
    best = kids.select(F.col("run_id").alias("best_child_run_id"),
                       F.col("r2").alias("best_child_r2"),
                       F.col("params").alias("best_child_params"))
    agg = agg.join(best, "best_child_run_id", "left")
    parents = runs.select(F.col("run_id").alias("parent_run_id"),
                          F.col("run_name").alias("parent_run_name"), F.lit(True).alias("_f"))
    out = agg.join(parents, "parent_run_id", "left")
    return out.select("parent_run_id", F.coalesce("_f", F.lit(False)).alias("parent_found"),
                      "parent_run_name", "n_children", "n_finished", "best_child_run_id",
                      "best_child_r2", "best_child_params")


NESTED_RUNS_SQL = """
WITH k AS (
  SELECT parent_run_id, run_id, status, params, metrics['r2_score'] AS r2 FROM runs
  WHERE parent_run_id IS NOT NULL
), a AS (
  SELECT parent_run_id, count(*) AS n_children,
         count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
         arg_min(run_id, (-r2, run_id)) FILTER (WHERE r2 IS NOT NULL AND NOT isnan(r2)) AS best
  FROM k GROUP BY parent_run_id
)
SELECT a.parent_run_id, p.run_id IS NOT NULL AS parent_found, p.run_name AS parent_run_name,
       a.n_children, a.n_finished, a.best AS best_child_run_id, b.r2 AS best_child_r2,
       b.params AS best_child_params
FROM a LEFT JOIN runs p ON p.run_id = a.parent_run_id
LEFT JOIN k b ON b.run_id = a.best
"""


def flatten_config(specs: DataFrame, data: dict | None = None, training: dict | None = None,
                   tags: Sequence[str] = ("sweep",)) -> DataFrame:
    """Flat ``model.*``/``data.*``/``training.*``/``tags`` map per spec row."""
    data = {"test_size": "0.2", "random_state": "42", "_path": "landing"} if data is None else data
    training = {"cv_folds": "5"} if training is None else training
    fixed = {f"data.{k}": v for k, v in data.items() if not k.startswith("_")}
    fixed.update({f"training.{k}": v for k, v in training.items()})
    fixed["tags"] = ",".join(tags)
    fixed_map = F.create_map(*[F.lit(x) for kv in fixed.items() for x in kv]) if fixed else \
        F.create_map().cast("map<string,string>")
    model_map = F.transform_keys("params", lambda k, v: F.concat(F.lit("model."), k))
    flat = F.map_concat(F.create_map(F.lit("model.name"), F.col("name")), model_map, fixed_map)
    return specs.select("name", flat.alias("flat"))


def best_run(runs: DataFrame, metric: str = "r2_score", ascending: bool = False) -> DataFrame:
    v = metric_value("metrics", metric)
    cand = runs.where(finite(v)).withColumn("value", v)
    order = [F.col("value").asc() if ascending else F.col("value").desc(), F.col("run_id")]
    top = top_k_within(cand, ["experiment"], order, 1)
    return top.select("experiment", "run_id", "run_name", "status", "value", "start_time",
                      "params", "metrics")


BEST_RUN_SQL = """
SELECT experiment, run_id, run_name, status, value, start_time, params, metrics FROM (
  SELECT *, metrics['r2_score'] AS value,
         row_number() OVER (PARTITION BY experiment ORDER BY metrics['r2_score'] DESC, run_id) AS rn
  FROM runs WHERE metrics['r2_score'] IS NOT NULL AND NOT isnan(metrics['r2_score'])
) WHERE rn = 1
"""


def _sort_key(metric: str, ascending: bool) -> list[Column]:
    v = nan_to_null(metric_value("metrics", metric))
    return [v.asc_nulls_last() if ascending else v.desc_nulls_last(), F.col("run_id").asc()]


def compare_runs(runs: DataFrame, experiment: str, top_n: int = 10, metric: str = "r2_score",
                 ascending: bool = False) -> DataFrame:
    exp = runs.where(F.col("experiment") == experiment)
    top = exp.orderBy(*_sort_key(metric, ascending)).limit(top_n)
    w = Window.orderBy(*_sort_key(metric, ascending))
    return top.select(
        F.row_number().over(w).alias("rank"),
        F.substring("run_id", 1, 8).alias("short_id"), "run_name", "status",
        *[metric_value("metrics", m).alias(f"metric_{m}") for m in ("r2_score", "rmse", "mae", "mape")],
        "params")


COMPARE_RUNS_SQL = """
SELECT rank, short_id, run_name, status, metric_r2_score, metric_rmse, metric_mae, metric_mape, params
FROM (
  SELECT CAST(row_number() OVER (ORDER BY
           CASE WHEN isnan(metrics['r2_score']) THEN NULL ELSE metrics['r2_score'] END DESC NULLS LAST,
           run_id) AS INTEGER) AS rank,
         substr(run_id, 1, 8) AS short_id, run_name, status,
         metrics['r2_score'] AS metric_r2_score, metrics['rmse'] AS metric_rmse,
         metrics['mae'] AS metric_mae, metrics['mape'] AS metric_mape, params
  FROM runs WHERE experiment = 'price_model_sweep'
) WHERE rank <= 10
"""


def run_by_name(runs: DataFrame, experiment: str, run_name: str) -> DataFrame:
    m = runs.where((F.col("experiment") == experiment) & (F.col("run_name") == run_name))
    return m.orderBy(F.col("start_time").desc(), F.col("run_id").desc()).limit(1).select(
        "run_id", "run_name", "status", "start_time", "end_time", "metrics", "params")


def frequent_run_name(runs: DataFrame, experiment: str) -> str | None:
    """The most frequent run name of an experiment (ties to the smaller)."""
    row = (runs.where((F.col("experiment") == experiment) & F.col("run_name").isNotNull())
           .groupBy("run_name").count().orderBy(F.col("count").desc(), "run_name").first())
    return None if row is None else row["run_name"]


RUN_BY_NAME_SQL = """
WITH n AS (
  SELECT run_name FROM runs WHERE experiment = 'price_model_sweep' AND run_name IS NOT NULL
  GROUP BY run_name ORDER BY count(*) DESC, run_name LIMIT 1
)
SELECT run_id, run_name, status, start_time, end_time, metrics, params FROM runs
WHERE experiment = 'price_model_sweep' AND run_name = (SELECT run_name FROM n)
ORDER BY start_time DESC, run_id DESC LIMIT 1
"""


def experiment_summary(runs: DataFrame) -> DataFrame:
    fin = F.col("status") == "FINISHED"
    r2 = F.when(fin & finite(metric_value("metrics", "r2_score")), metric_value("metrics", "r2_score"))
    rm = F.when(fin & finite(metric_value("metrics", "rmse")), metric_value("metrics", "rmse"))
    return runs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(fin).cast("bigint").alias("finished_runs"),
        F.max(r2).alias("best_r2"), F.min(r2).alias("worst_r2"), F.avg(r2).alias("mean_r2"),
        F.min(rm).alias("best_rmse"), F.max(rm).alias("worst_rmse"), F.avg(rm).alias("mean_rmse"),
    )


EXPERIMENT_SUMMARY_SQL = """
WITH r AS (
  SELECT experiment, status,
    CASE WHEN status = 'FINISHED' AND NOT isnan(metrics['r2_score']) THEN metrics['r2_score'] END AS r2,
    CASE WHEN status = 'FINISHED' AND NOT isnan(metrics['rmse']) THEN metrics['rmse'] END AS rmse
  FROM runs
)
SELECT experiment, count(*) AS total_runs, count(*) FILTER (WHERE status = 'FINISHED') AS finished_runs,
       max(r2) AS best_r2, min(r2) AS worst_r2, avg(r2) AS mean_r2,
       min(rmse) AS best_rmse, max(rmse) AS worst_rmse, avg(rmse) AS mean_rmse
FROM r GROUP BY experiment
"""


def prune_candidates(runs: DataFrame, keep_top_n: int = 10, metric: str = "r2_score",
                     ascending: bool = False) -> DataFrame:
    """Every run below the top N of its experiment, with its position.

    Full ranks use ``rank_within`` so a dominant experiment is ranked by
    many tasks, not one.
    """
    ranked = rank_within(runs.select("experiment", "run_id", "metrics"), ["experiment"],
                         _sort_key(metric, ascending))
    return ranked.where(F.col("rank") > keep_top_n).select(
        "experiment", "run_id", F.col("rank").cast("bigint"))


def ranked_runs(runs: DataFrame, metric: str = "r2_score") -> DataFrame:
    """``experiment``, ``run_id``, ``value`` of the metric (null if missing or NaN) and ``rank`` in the experiment."""
    ranked = rank_within(runs.select("experiment", "run_id", "metrics"), ["experiment"], _sort_key(metric, False))
    return ranked.select("experiment", "run_id", nan_to_null(metric_value("metrics", metric)).alias("value"), "rank")


PRUNE_RUNS_SQL = """
SELECT experiment, run_id, rank FROM (
  SELECT experiment, run_id, row_number() OVER (PARTITION BY experiment ORDER BY
     CASE WHEN isnan(metrics['r2_score']) THEN NULL ELSE metrics['r2_score'] END DESC NULLS LAST,
     run_id) AS rank
  FROM runs
) WHERE rank > 10
"""


Filter = tuple[str, str, object]
_OPS = {
    "=": lambda a, b: a == b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
}


def _compare(col: Column, op: str, value) -> Column:
    if op not in _OPS:
        raise ValueError(f"unsupported comparison {op!r}")
    return _OPS[op](col, F.lit(value))


def search_runs(
    runs: DataFrame,
    experiment: str | None = None,
    metric_filters: Iterable[Filter] = (),
    param_filters: Iterable[Filter] = (),
    tag_filters: Iterable[Filter] = (),
    statuses: Sequence[str] | None = None,
    start_after=None,
    start_before=None,
    sort_metric: str = "r2_score",
    ascending: bool = False,
    top_n: int = 100,
) -> DataFrame:
    """ANDed filters as Column predicates, then sort and limit.

    A missing key makes its comparison null, which fails the filter.
    """
    cond = F.lit(True)
    if experiment is not None:
        cond = cond & (F.col("experiment") == experiment)
    for name, op, val in metric_filters:
        # NaN sorts above every number and would pass any lower bound.
        cond = cond & F.coalesce(_compare(nan_to_null(metric_value("metrics", name)), op, float(val)), F.lit(False))
    for name, op, val in param_filters:
        cond = cond & F.coalesce(_compare(metric_value("params", name), op, str(val)), F.lit(False))
    for name, op, val in tag_filters:
        cond = cond & F.coalesce(_compare(metric_value("tags", name), op, str(val)), F.lit(False))
    if statuses is not None:
        cond = cond & F.col("status").isin(list(statuses))
    if start_after is not None:
        cond = cond & (F.col("start_time") >= F.lit(start_after).cast("timestamp"))
    if start_before is not None:
        cond = cond & (F.col("start_time") < F.lit(start_before).cast("timestamp"))
    order = _sort_key(sort_metric, ascending)
    hit = runs.where(cond).orderBy(*order).limit(top_n)
    return hit.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "run_id", "run_name", "status",
        nan_to_null(metric_value("metrics", sort_metric)).alias("sort_value"))


SEARCH_RUNS_SQL = """
SELECT rank, run_id, run_name, status, sort_value FROM (
  SELECT CAST(row_number() OVER (ORDER BY
           CASE WHEN isnan(metrics['r2_score']) THEN NULL ELSE metrics['r2_score'] END DESC NULLS LAST,
           run_id) AS INTEGER) AS rank,
         run_id, run_name, status,
         CASE WHEN isnan(metrics['r2_score']) THEN NULL ELSE metrics['r2_score'] END AS sort_value
  FROM runs
  WHERE experiment = 'price_model_sweep' AND metrics['r2_score'] >= 0.8
    AND NOT isnan(metrics['r2_score'])
    AND params['model_type'] = 'ridge'
) WHERE rank <= 100
"""


def diff_runs(runs: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Params and metrics of two runs side by side (full outer join on key)."""
    def side(run_id, tag):
        r = runs.where(F.col("run_id") == run_id)
        p = r.select(F.lit("param").alias("kind"), F.explode("params").alias("key", f"t_{tag}"))
        p = p.withColumn(f"d_{tag}", F.lit(None).cast("double"))
        m = r.select(F.lit("metric").alias("kind"), F.explode("metrics").alias("key", f"d_{tag}"))
        m = m.withColumn(f"t_{tag}", F.col(f"d_{tag}").cast("string"))
        return p.unionByName(m)

    j = side(run_a, "a").join(side(run_b, "b"), ["kind", "key"], "full")
    both_nan = F.isnan("d_a") & F.isnan("d_b")
    same = (F.col("t_a").isNull() & F.col("t_b").isNull()) | F.coalesce(
        F.when(F.col("kind") == "metric", (F.col("d_a") == F.col("d_b")) | both_nan)
        .otherwise(F.col("t_a") == F.col("t_b")), F.lit(False))
    delta = F.when(F.col("kind") == "metric", F.col("d_b") - F.col("d_a"))
    return j.select("kind", "key", F.col("t_a").alias("value_a"), F.col("t_b").alias("value_b"),
                    same.alias("same"), delta.alias("delta"))


def top_two_runs(runs: DataFrame, metric: str = "r2_score") -> tuple[str | None, str | None]:
    """The two best FINISHED runs by a metric (ties to the smaller run_id)."""
    v = metric_value("metrics", metric)
    rows = (runs.where((F.col("status") == "FINISHED") & finite(v))
            .orderBy(v.desc(), F.col("run_id")).select("run_id").limit(2).collect())
    ids = [r["run_id"] for r in rows] + [None, None]
    return ids[0], ids[1]


FLATTEN_CONFIG_SQL = """
SELECT name, map_concat(
         MAP {'model.name': name},
         map_from_entries(list_transform(map_entries(params),
                          lambda kv: {'key': 'model.' || kv.key, 'value': kv.value})),
         MAP {'data.test_size': '0.2', 'data.random_state': '42', 'training.cv_folds': '5',
              'tags': 'sweep'}) AS flat
FROM sweep_specs
"""
