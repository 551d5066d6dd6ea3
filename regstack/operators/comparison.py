"""Comparisons across the run store: effects of single settings, and ensembles of the best runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstack.functions.core import is_number, metric_value


def setting_effects(runs: DataFrame) -> DataFrame:
    """Change of R-squared between two values of a setting while everything else stays the same.

    Runs are comparable when their other params and their data version agree.
    Repeated runs of one value are averaged before values meet, so a setting
    tried a million times with two values still gives one pair.
    """
    r2 = metric_value("metrics", "r2_score")
    done = runs.where((F.col("status") == "FINISHED") & F.col("parent_run_id").isNull() & is_number(r2)).select(
        F.array_sort(F.map_entries("params")).alias("entries"), r2.alias("r2"),
        metric_value("params", "model_type").alias("model_type"),
        metric_value("tags", "dataset_version").alias("dataset_version"))
    tried = done.select("*", F.explode("entries").alias("tried")).where(
        (F.col("tried.key") != "model_type") & F.col("tried.value").isNotNull())
    # Missing values inside a struct compare as equal, so one key serves grouping and joining.
    alike = F.struct("tried.key", F.filter("entries", lambda e: e["key"] != F.col("tried.key")).alias("others"),
                     "dataset_version")
    scores = tried.select(alike.alias("alike"), "model_type", F.col("tried.value").alias("value"), "r2").groupBy(
        "alike", "model_type", "value").agg(F.avg("r2").alias("score"))
    a = scores.select("alike", "model_type", F.col("value").alias("value_a"), F.col("score").alias("score_a"))
    b = scores.select("alike", F.col("value").alias("value_b"), F.col("score").alias("score_b"))
    change = F.col("score_b") - F.col("score_a")
    return a.join(b, "alike").where("value_a < value_b").groupBy(
        "model_type", F.col("alike.key").alias("setting"), "value_a", "value_b").agg(
        F.count(F.lit(1)).alias("n_sets"), F.round(F.avg(change), 9).alias("mean_change"),
        F.round(F.min(change), 9).alias("min_change"), F.round(F.max(change), 9).alias("max_change"))


SETTING_EFFECTS_SQL = """
WITH r AS (
  SELECT params, map_entries(params) AS entries, tags['dataset_version'] AS version, metrics['r2_score'] AS r2
  FROM runs WHERE status = 'FINISHED' AND parent_run_id IS NULL AND isfinite(metrics['r2_score'])
), t AS (SELECT *, unnest(map_keys(params)) AS setting FROM r
), s AS (
  SELECT params['model_type'] AS model_type, setting, params[setting] AS value, version,
         list_sort(list_filter(entries, lambda e: e.key <> setting))::VARCHAR AS others, avg(r2) AS score
  FROM t WHERE setting <> 'model_type' AND params[setting] IS NOT NULL GROUP BY ALL
)
SELECT a.model_type, a.setting, a.value AS value_a, b.value AS value_b, count(*) AS n_sets,
       round(avg(b.score - a.score), 9) AS mean_change, round(min(b.score - a.score), 9) AS min_change,
       round(max(b.score - a.score), 9) AS max_change
FROM s a JOIN s b ON a.setting = b.setting AND a.others = b.others AND a.value < b.value
  AND a.version IS NOT DISTINCT FROM b.version
GROUP BY ALL
"""


def top_models_ensemble(runs: DataFrame, predictions: DataFrame, size: int = 3) -> DataFrame:
    """Errors of the mean prediction of each experiment's best runs, next to those of its members.

    All are measured on the rows that every member has predicted.  One
    aggregation by experiment and row holds the means of all members, so no
    member's predictions are joined to another's.
    """
    if size < 2:
        raise ValueError(f"an ensemble needs two members at least, got {size}")
    usable = predictions.where(is_number("actual") & is_number("predicted"))
    r2 = metric_value("metrics", "r2_score")
    best_first = Window.partitionBy("experiment").orderBy(F.desc("r2"), "run_id")
    ranked = (runs.where((F.col("status") == "FINISHED") & is_number(r2)).select("experiment", "run_id", r2.alias("r2"))
              .join(usable.select("run_id").distinct(), "run_id", "left_semi")
              .withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= size))
    teams = ranked.groupBy("experiment").agg(
        F.array_sort(F.collect_list(F.struct("place", "run_id"))).getField("run_id").alias("members")
    ).where(F.size("members") == size)
    seats = teams.select("experiment", F.posexplode("members").alias("seat", "run_id"))

    def of(seat, column):
        return F.avg(F.when(F.col("seat") == seat, F.col(column)))

    rows = usable.join(seats, "run_id").groupBy("experiment", "row_id").agg(
        F.array(*[of(i, "actual") for i in range(size)]).alias("actuals"),
        F.array(*[of(i, "predicted") for i in range(size)]).alias("guesses"))

    def mean(values):
        return sum((F.col(values)[i] for i in range(1, size)), F.col(values)[0]) / size

    # A row that some member lacks has a null mean, which the aggregates below skip.
    errors = rows.select("experiment", (mean("actuals") - mean("guesses")).alias("error"), *[
        (mean("actuals") - F.col("guesses")[i]).alias(f"error_{i}") for i in range(size)])
    shared = F.col("error").isNotNull()
    member_rmse = [F.sqrt(F.avg(F.when(shared, F.col(f"error_{i}") * F.col(f"error_{i}")))) for i in range(size)]
    measured = errors.groupBy("experiment").agg(
        F.count("error").alias("n_shared"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("ensemble_rmse"),
        F.avg(F.abs("error")).alias("ensemble_mae"), F.least(*member_rmse).alias("best_member_rmse"),
        F.greatest(*member_rmse).alias("worst_member_rmse"))
    return teams.join(measured, "experiment")


TOP_MODELS_ENSEMBLE_SQL = """
WITH p AS (
  SELECT run_id, row_id, avg(actual) AS y, avg(predicted) AS p FROM predictions
  WHERE isfinite(actual) AND isfinite(predicted) GROUP BY run_id, row_id
), r AS (
  SELECT experiment, run_id, row_number() OVER (PARTITION BY experiment ORDER BY metrics['r2_score'] DESC, run_id) AS k
  FROM runs WHERE status = 'FINISHED' AND isfinite(metrics['r2_score']) AND run_id IN (SELECT run_id FROM p)
), m AS (
  SELECT experiment, list(run_id ORDER BY k) AS members FROM r WHERE k <= 3 GROUP BY experiment HAVING count(*) = 3
), s AS (
  SELECT experiment, members, (a.y + b.y + c.y) / 3 AS y, (a.p + b.p + c.p) / 3 AS p, a.p AS pa, b.p AS pb, c.p AS pc
  FROM m JOIN p a ON a.run_id = members[1] JOIN p b ON b.run_id = members[2] AND b.row_id = a.row_id
  JOIN p c ON c.run_id = members[3] AND c.row_id = a.row_id
), e AS (
  SELECT experiment, count(*) AS n, sqrt(avg((y - p) ** 2)) AS rmse, avg(abs(y - p)) AS mae, sqrt(avg((y - pa) ** 2)) AS ea,
         sqrt(avg((y - pb) ** 2)) AS eb, sqrt(avg((y - pc) ** 2)) AS ec FROM s GROUP BY experiment
)
SELECT m.experiment, members, coalesce(n, 0) AS n_shared, rmse AS ensemble_rmse, mae AS ensemble_mae,
       least(ea, eb, ec) AS best_member_rmse, greatest(ea, eb, ec) AS worst_member_rmse
FROM m LEFT JOIN e ON m.experiment = e.experiment
"""
