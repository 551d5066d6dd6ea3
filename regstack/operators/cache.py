"""Content-keyed fit cache: spec keys, hits and misses, result resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.functions.core import canonical_params_text, metric_value

# Spec lists stay small (they are written by people); above this size the
# join falls back to a shuffle instead of a broadcast.
SPEC_BROADCAST_ROWS = 100_000


def spec_keys(specs: DataFrame, data_hash: str | None = None) -> DataFrame:
    """model, params_hash and cache_key per spec row, repeats kept."""
    model = F.lower(F.trim(F.col("name")))
    h = F.md5(F.encode(canonical_params_text("params"), "UTF-8"))
    key = F.concat(F.lit("models/"), model, F.lit("_"), h)
    if data_hash is not None:
        key = F.concat(key, F.lit("_" + data_hash))
    rest = [c for c in specs.columns if c not in ("model", "params_hash", "cache_key")]
    return specs.select(*rest, model.alias("model"), h.alias("params_hash"), key.alias("cache_key"))


def cache_keys(specs: DataFrame, data_hash: str | None = None) -> DataFrame:
    return spec_keys(specs, data_hash).select("model", "params_hash", "cache_key")


def newest_cached(fit_cache: DataFrame) -> DataFrame:
    """Newest row per cache_key (by cached_at), partially aggregated."""
    return fit_cache.groupBy("cache_key").agg(
        F.max_by("metrics", "cached_at").alias("cached_metrics"),
        F.max_by("model_path", "cached_at").alias("cached_model_path"))


def default_data_hash(fit_cache: DataFrame) -> str | None:
    """The most frequent data version in the cache (ties to the smaller)."""
    row = fit_cache.groupBy("data_hash").count().orderBy(F.col("count").desc(), "data_hash").first()
    return None if row is None else row["data_hash"]


def pending_fits(specs: DataFrame, fit_cache: DataFrame, data_hash: str) -> DataFrame:
    keys = spec_keys(specs, data_hash).select("cache_key", "model").distinct()
    hits = newest_cached(fit_cache.where(F.col("cache_key").endswith("_" + data_hash)))
    j = keys.join(hits, "cache_key", "left")
    hit = F.col("cached_metrics").isNotNull()
    return j.select("cache_key", "model", F.when(hit, "hit").otherwise("miss").alias("status"),
                    "cached_metrics")


CANONICAL_PARAMS_SQL = """'{' || coalesce(array_to_string(list_transform(
        list_sort(map_entries(params), 'ASC'),
        lambda e: '"' || e.key || '": ' || CASE WHEN e.value IS NULL THEN 'null'
                                           ELSE '"' || e.value || '"' END), ', '), '') || '}'"""

CACHE_KEY_SQL = f"""
SELECT lower(trim(name)) AS model, md5({CANONICAL_PARAMS_SQL}) AS params_hash,
       'models/' || lower(trim(name)) || '_' || md5({CANONICAL_PARAMS_SQL}) AS cache_key
FROM sweep_specs
"""

PENDING_FITS_SQL = f"""
WITH h AS (
  SELECT data_hash FROM fit_cache GROUP BY data_hash ORDER BY count(*) DESC, data_hash LIMIT 1
), k AS (
  SELECT DISTINCT 'models/' || lower(trim(name)) || '_' || md5({CANONICAL_PARAMS_SQL}) || '_'
         || (SELECT data_hash FROM h) AS cache_key, lower(trim(name)) AS model
  FROM sweep_specs
), c AS (
  SELECT cache_key, arg_max(metrics, cached_at) AS cached_metrics FROM fit_cache GROUP BY cache_key
)
SELECT k.cache_key, k.model, CASE WHEN c.cache_key IS NULL THEN 'miss' ELSE 'hit' END AS status,
       c.cached_metrics
FROM k LEFT JOIN c USING (cache_key)
"""


def distinct_specs(specs: DataFrame) -> DataFrame:
    """Distinct (model, params) specs; maps compare through sorted entries."""
    keyed = specs.select(F.lower(F.trim(F.col("name"))).alias("model"), "params",
                         F.array_sort(F.map_entries("params")).alias("_e"))
    return keyed.groupBy("model", "_e").agg(F.first("params").alias("params")).drop("_e")


def _maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= max_rows else df


def resolve_results(specs: DataFrame, fit_cache: DataFrame, runs: DataFrame,
                    data_hash: str) -> DataFrame:
    """Fresh run result first, then cached result, else 'unknown'."""
    sp = spec_keys(distinct_specs(specs).withColumn("name", F.col("model")), data_hash).select(
        "cache_key", "model", F.col("params").alias("spec_params"))
    sp = _maybe_broadcast(sp, SPEC_BROADCAST_ROWS)
    fin = runs.where(F.col("status") == "FINISHED").select(
        metric_value("params", "model_type").alias("model"), "params", "start_time", "run_id",
        metric_value("metrics", "r2_score").alias("r2"), metric_value("metrics", "rmse").alias("rm"))
    match = F.forall(F.map_entries("spec_params"),
                     lambda e: F.coalesce(F.try_element_at("params", e["key"]) == e["value"],
                                          F.lit(False)))
    fresh = sp.join(fin, "model").where(match).groupBy("cache_key").agg(
        F.max_by(F.struct("r2", "rm"), F.struct("start_time", "run_id")).alias("fresh"))
    cached = newest_cached(fit_cache)
    j = sp.join(fresh, "cache_key", "left").join(cached, "cache_key", "left")
    source = (F.when(F.col("fresh").isNotNull(), "trained")
              .when(F.col("cached_metrics").isNotNull(), "cached").otherwise("unknown"))
    r2 = F.when(F.col("fresh").isNotNull(), F.col("fresh.r2")).otherwise(
        metric_value("cached_metrics", "r2_score"))
    rm = F.when(F.col("fresh").isNotNull(), F.col("fresh.rm")).otherwise(
        metric_value("cached_metrics", "rmse"))
    return j.select("cache_key", source.alias("source"), r2.alias("r2_score"), rm.alias("rmse"))


RESOLVE_RESULTS_SQL = f"""
WITH h AS (
  SELECT data_hash FROM fit_cache GROUP BY data_hash ORDER BY count(*) DESC, data_hash LIMIT 1
), s AS (
  SELECT DISTINCT lower(trim(name)) AS model, list_sort(map_entries(params)) AS ents FROM sweep_specs
), k AS (
  SELECT model, ents, map_from_entries(ents) AS params FROM s
), keyed AS (
  SELECT model, ents, 'models/' || model || '_' || md5({CANONICAL_PARAMS_SQL}) || '_'
         || (SELECT data_hash FROM h) AS cache_key FROM k
), fresh AS (
  SELECT keyed.cache_key,
         arg_max({{'r2': r.metrics['r2_score'], 'rm': r.metrics['rmse']}}, (r.start_time, r.run_id)) AS f
  FROM keyed JOIN runs r ON r.status = 'FINISHED' AND r.params['model_type'] = keyed.model
  WHERE len(keyed.ents) = 0 OR list_bool_and(list_transform(keyed.ents,
          lambda kv: coalesce(r.params[kv.key] = kv.value, false)))
  GROUP BY keyed.cache_key
), cached AS (
  SELECT cache_key, arg_max(metrics, cached_at) AS m FROM fit_cache GROUP BY cache_key
)
SELECT keyed.cache_key,
       CASE WHEN fresh.f IS NOT NULL THEN 'trained' WHEN cached.m IS NOT NULL THEN 'cached'
            ELSE 'unknown' END AS source,
       CASE WHEN fresh.f IS NOT NULL THEN fresh.f.r2 ELSE cached.m['r2_score'] END AS r2_score,
       CASE WHEN fresh.f IS NOT NULL THEN fresh.f.rm ELSE cached.m['rmse'] END AS rmse
FROM keyed LEFT JOIN fresh USING (cache_key) LEFT JOIN cached USING (cache_key)
"""
