"""Model registry operations over ``model_versions`` snapshots.

Changes never rewrite a table in place: they return the rows after the change,
and the plans commit them to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.functions.core import finite, metric_value

STAGES = ("Staging", "Production", "Archived", "None")
VERSION_COLS = ["name", "version", "current_stage", "run_id"]


def best_candidate(runs: DataFrame, experiment: str, metric: str = "r2_score",
                   ascending: bool = False) -> DataFrame:
    """The best run of one experiment (any status, ties to smaller run_id).

    Raises ``LookupError`` for an unknown experiment or no candidate.
    """
    v = metric_value("metrics", metric)
    cand = runs.where((F.col("experiment") == experiment) & finite(v)).withColumn("value", v)
    best = cand.orderBy(F.col("value").asc() if ascending else F.col("value").desc(),
                        F.col("run_id")).limit(1)
    if best.isEmpty():
        raise LookupError(f"experiment {experiment!r} has no run with a {metric} value")
    return best


def register_best(runs: DataFrame, versions: DataFrame, experiment: str, name: str,
                  metric: str = "r2_score", ascending: bool = False) -> DataFrame:
    """The best run as version 1 + max(version) of ``name``, stage 'None'."""
    best = best_candidate(runs, experiment, metric, ascending).select(
        F.lit(name).alias("name"), "run_id")
    top = versions.where(F.col("name") == name).groupBy("name").agg(F.max("version").alias("_v"))
    return best.join(top, "name", "left").select(
        "name", (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("int").alias("version"),
        F.lit("None").alias("current_stage"), "run_id")


def next_versions(best: DataFrame, versions: DataFrame, stage: str = "Production") -> DataFrame:
    """The next version of the model named like each run's experiment."""
    top = versions.groupBy("name").agg(F.max("version").alias("_v"))
    return best.select(F.col("experiment").alias("name"), "run_id").join(top, "name", "left").select(
        "name", (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("int").alias("version"), F.lit(stage).alias("current_stage"), "run_id")


REGISTER_BEST_SQL = """
WITH b AS (
  SELECT run_id FROM runs WHERE experiment = 'price_model_sweep'
    AND metrics['r2_score'] IS NOT NULL AND NOT isnan(metrics['r2_score'])
  ORDER BY metrics['r2_score'] DESC, run_id LIMIT 1
)
SELECT 'price_model' AS name,
       CAST(coalesce((SELECT max(version) FROM model_versions WHERE name = 'price_model'), 0) + 1
            AS INTEGER) AS version,
       'None' AS current_stage, b.run_id FROM b
"""


def list_models(models: DataFrame, versions: DataFrame) -> DataFrame:
    agg = versions.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.struct("version", "creation_time", F.col("run_id").isNotNull().alias("_has_run"),
                       F.coalesce("run_id", F.lit("")).alias("_rk"),
                       F.coalesce("current_stage", F.lit("")).alias("_sk"),
                       "current_stage", "run_id")).alias("_l"))
    j = models.join(agg, "name", "left")
    return j.select("name", "description", "creation_time",
                    F.coalesce(F.col("n_versions"), F.lit(0)).alias("n_versions"),
                    F.col("_l.version").alias("latest_version"),
                    F.col("_l.current_stage").alias("latest_stage"),
                    F.col("_l.run_id").alias("latest_run_id"))


LIST_MODELS_SQL = """
WITH v AS (
  SELECT *, count(*) OVER (PARTITION BY name) AS n_versions,
         row_number() OVER (PARTITION BY name ORDER BY version DESC, creation_time DESC,
                            run_id IS NOT NULL DESC, coalesce(run_id, '') DESC,
                            coalesce(current_stage, '') DESC) AS rn
  FROM model_versions
)
SELECT m.name, m.description, m.creation_time, coalesce(v.n_versions, 0) AS n_versions,
       v.version AS latest_version, v.current_stage AS latest_stage, v.run_id AS latest_run_id
FROM registered_models m LEFT JOIN v ON v.name = m.name AND v.rn = 1
"""


def transition_stage(versions: DataFrame, name: str, version: int, stage: str,
                     archive_existing: bool = True) -> DataFrame:
    """All versions of ``name`` after moving ``version`` to ``stage``."""
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {STAGES}, got {stage!r}")
    mine = versions.where(F.col("name") == name)
    if mine.where(F.col("version") == version).isEmpty():
        raise LookupError(f"model {name!r} has no version {version}")
    chosen = F.col("version") == version
    new_stage = F.when(chosen, F.lit(stage))
    if archive_existing and stage in ("Staging", "Production"):
        new_stage = new_stage.when(F.col("current_stage") == stage, F.lit("Archived"))
    return mine.withColumn("current_stage", new_stage.otherwise(F.col("current_stage")))


def default_transition(versions: DataFrame) -> tuple[str, int] | None:
    """The model with most versions (ties to the smaller name), its top version."""
    row = (versions.groupBy("name").agg(F.count(F.lit(1)).alias("c"), F.max("version").alias("v"))
           .orderBy(F.col("c").desc(), "name").first())
    return None if row is None else (row["name"], int(row["v"]))


TRANSITION_STAGE_SQL = """
WITH t AS (
  SELECT name, max(version) AS v FROM model_versions GROUP BY name
  ORDER BY count(*) DESC, name LIMIT 1
)
SELECT version,
       CASE WHEN version = (SELECT v FROM t) THEN 'Production'
            WHEN current_stage = 'Production' THEN 'Archived'
            ELSE current_stage END AS current_stage,
       run_id
FROM model_versions WHERE name = (SELECT name FROM t)
"""


def promote_best(runs: DataFrame, versions: DataFrame, experiment: str, name: str,
                 metric: str = "r2_score", ascending: bool = False, stage: str = "Production",
                 archive_existing: bool = True) -> DataFrame:
    """Register the best run as the next version, then move it to ``stage``."""
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {STAGES}, got {stage!r}")
    new = register_best(runs, versions, experiment, name, metric, ascending)
    mine = versions.where(F.col("name") == name).select(*VERSION_COLS)
    allv = mine.unionByName(new.select(*VERSION_COLS).withColumn("_new", F.lit(True)),
                            allowMissingColumns=True)
    is_new = F.coalesce(F.col("_new"), F.lit(False))
    st = F.when(is_new, F.lit(stage))
    if archive_existing and stage in ("Staging", "Production"):
        st = st.when(F.col("current_stage") == stage, F.lit("Archived"))
    return allv.select("name", "version", st.otherwise(F.col("current_stage")).alias("current_stage"),
                       "run_id")


PROMOTE_BEST_MODEL_SQL = """
WITH b AS (
  SELECT run_id FROM runs WHERE experiment = 'price_model_sweep'
    AND metrics['r2_score'] IS NOT NULL AND NOT isnan(metrics['r2_score'])
  ORDER BY metrics['r2_score'] DESC, run_id LIMIT 1
)
SELECT name, version, CASE WHEN current_stage = 'Production' THEN 'Archived' ELSE current_stage END
       AS current_stage, run_id
FROM model_versions WHERE name = 'price_model'
UNION ALL
SELECT 'price_model', CAST(coalesce((SELECT max(version) FROM model_versions
                                     WHERE name = 'price_model'), 0) + 1 AS INTEGER),
       'Production', b.run_id FROM b
"""
