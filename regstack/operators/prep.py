"""Projection, validation and preparation of a training table.

Every operator is a function from DataFrames to a DataFrame.  Splits and
folds come from a portable hash of ``(seed, key)`` so they do not depend on
partitioning, file order or the engine that computes them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.functions.core import finite, seeded_key, uniform_hash
from regstack.operators.ranking import rank_within

TEST_SIZE_RANGE = (0.05, 0.5)
FOLDS_RANGE = (2, 20)


def check_test_size(test_size: float) -> float:
    lo, hi = TEST_SIZE_RANGE
    if not (lo <= float(test_size) <= hi):
        raise ValueError(f"test_size must lie in [{lo}, {hi}], got {test_size}")
    return float(test_size)


def check_folds(k: int) -> int:
    lo, hi = FOLDS_RANGE
    if int(k) != k or not (lo <= int(k) <= hi):
        raise ValueError(f"cv folds must be an integer in {lo}..{hi}, got {k}")
    return int(k)


def all_finite(columns: Sequence[str]):
    """Predicate: every listed column is non-null and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & finite(c)
    return cond


def split_hash(key: str, seed: int = 42):
    return uniform_hash(seeded_key(f"{seed}:", key))


def fold_hash(key: str, seed: int = 42):
    return uniform_hash(seeded_key(f"fold:{seed}:", key))


def assign_split(
    df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42, shuffle: bool = True
) -> DataFrame:
    """Add ``split`` = 'test' when U(seed:key) < test_size, else 'train'.

    With ``shuffle=False`` the rows with the highest keys are held out
    instead; that needs a quantile of the key, computed exactly with
    ``percentile`` on the key column (one small aggregation).
    """
    check_test_size(test_size)
    if shuffle:
        return df.withColumn(
            "split", F.when(split_hash(key, seed) < test_size, "test").otherwise("train")
        )
    cut = df.agg(F.percentile(F.col(key).cast("double"), 1.0 - test_size)).first()[0]
    return df.withColumn(
        "split", F.when(F.col(key).cast("double") > F.lit(cut), "test").otherwise("train")
    )


def split_newest(df: DataFrame, time: str, key: str, test_size: float = 0.2) -> tuple[DataFrame, DataFrame, int, int]:
    """Training and test rows with their counts: the newest ``ceil(test_size * n)`` rows are held out.

    Rows are ordered by time, then key.  Only the first test row's position
    reaches the driver; the ranking that finds it is distributed.
    """
    at = F.unix_micros(time)
    n = df.count()
    n_test = math.ceil(Fraction(str(check_test_size(test_size))) * n)
    if n == 0:
        return df, df, 0, 0
    ranked = rank_within(df.select(time, key), [], [at, F.col(key)])
    start, first_key = ranked.where(F.col("rank") == n - n_test + 1).select(at, key).first()
    held_out = (at > start) | ((at == start) & (F.col(key) >= first_key))
    return df.where(~held_out), df.where(held_out), n - n_test, n_test


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` = floor(U('fold:' || seed || ':' || key) * k), in 0..k-1."""
    check_folds(k)
    return df.withColumn("fold", F.floor(fold_hash(key, seed) * F.lit(k)).cast("int"))


def valid_rows(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Rows whose features and target are all present and not NaN."""
    return df.where(all_finite([*features, target]))


def prepare(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Valid rows with a ``split`` column; the shape every estimator takes."""
    cols = [key, *features, target]
    return assign_split(valid_rows(df.select(*cols), features, target), key, test_size, seed)


def select_features(
    df: DataFrame, key: str, features: Sequence[str], target: str
) -> DataFrame:
    """Separate target from features: ``row_id``, ``features`` array, ``label``."""
    if target in features:
        raise ValueError(f"target column {target!r} is also listed as a feature")
    return df.select(
        F.col(key).alias("row_id"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(target).cast("double").alias("label"),
    )


def profile_dataset(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Rows, feature count, missing cells, rows with a gap, target mean/deviation."""
    cols = [*features, target]
    missing = [F.when(~finite(c), 1).otherwise(0) for c in cols]
    cell_sum = missing[0]
    for m in missing[1:]:
        cell_sum = cell_sum + m
    good_target = F.when(finite(target), F.col(target))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(features)).cast("int").alias("n_features"),
        F.coalesce(F.sum(cell_sum), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.count_if(cell_sum > 0).cast("bigint").alias("rows_with_missing"),
        F.avg(good_target).alias("target_mean"),
        F.stddev_samp(good_target).alias("target_std"),
    )


def validate_dataset(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    expected_features: int = 13,
    strict: bool = False,
) -> DataFrame:
    """One row per rule: has_rows, no_missing, feature_count.

    In strict mode a failed rule raises ``ValueError`` (after one small
    aggregation) so a job stops before training.
    """
    prof = profile_dataset(df, features, target)
    rules = prof.select(
        F.inline(
            F.array(
                F.struct(F.lit("has_rows").alias("rule"), F.col("n_rows").alias("observed"),
                         (F.col("n_rows") > 0).alias("passed")),
                F.struct(F.lit("no_missing").alias("rule"), F.col("missing_cells").alias("observed"),
                         (F.col("missing_cells") == 0).alias("passed")),
                F.struct(F.lit("feature_count").alias("rule"),
                         F.col("n_features").cast("bigint").alias("observed"),
                         (F.col("n_features") == F.lit(expected_features)).alias("passed")),
            )
        )
    )
    if strict:
        failed = [r["rule"] for r in rules.collect() if not r["passed"]]
        if failed:
            raise ValueError(f"dataset validation failed: {', '.join(failed)}")
    return rules


def standard_scale(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    train_condition=None,
) -> DataFrame:
    """Z-score features with the training rows' mean and population deviation.

    Statistics come from one global aggregation (a single row on the driver);
    a zero deviation becomes 1.  Null stays null, NaN stays NaN.
    """
    stats = scaler_stats(df if train_condition is None else df.where(train_condition), features)
    return df.select(F.col(key), *[apply_scale(c, *stats[c]).alias(c) for c in features])


def scaler_stats(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    aggs = []
    for c in features:
        good = F.when(finite(c), F.col(c))
        aggs += [F.avg(good).alias(f"m_{c}"), F.stddev_pop(good).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in features:
        m = row[f"m_{c}"]
        s = row[f"s_{c}"]
        out[c] = (0.0 if m is None else float(m), 1.0 if not s else float(s))
    return out


def apply_scale(c: str, mean: float, std: float):
    return (F.col(c) - F.lit(mean)) / F.lit(std)


# Reference SQL over the tract table (DuckDB dialect); U(k) as in uniform_hash.
U_SQL = "(('0x' || substr(md5({k}), 1, 8))::BIGINT::DOUBLE / 4294967296)"
_TEST = U_SQL.format(k="'42:' || CAST(tract_id AS VARCHAR)")
_VALID = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in (
    "crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio", "b",
    "lstat", "medv"))
_MISSING = " + ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 1 ELSE 0 END" for c in (
    "crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio", "b",
    "lstat", "medv"))
_FEATS = ["crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio", "b",
          "lstat"]

SELECT_FEATURES_SQL = f"""
SELECT tract_id AS row_id, [{', '.join(_FEATS)}] AS features, medv AS label FROM tracts
"""

PROFILE_DATASET_SQL = f"""
SELECT count(*) AS n_rows, 13 AS n_features, coalesce(sum({_MISSING}), 0) AS missing_cells,
       count(*) FILTER (WHERE ({_MISSING}) > 0) AS rows_with_missing,
       avg(CASE WHEN NOT isnan(medv) THEN medv END) AS target_mean,
       stddev_samp(CASE WHEN NOT isnan(medv) THEN medv END) AS target_std
FROM tracts
"""

VALIDATE_DATASET_SQL = f"""
WITH p AS (SELECT count(*) AS n, coalesce(sum({_MISSING}), 0) AS m FROM tracts)
SELECT 'has_rows' AS rule, n AS observed, n > 0 AS passed FROM p
UNION ALL SELECT 'no_missing', m, m = 0 FROM p
UNION ALL SELECT 'feature_count', 13, true
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT tract_id, CASE WHEN {_TEST} < 0.2 THEN 'test' ELSE 'train' END AS split FROM tracts
"""

KFOLD_ASSIGN_SQL = f"""
SELECT tract_id, CAST(floor({U_SQL.format(k="'fold:42:' || CAST(tract_id AS VARCHAR)")} * 5) AS INTEGER) AS fold
FROM tracts WHERE {_TEST} >= 0.2
"""

STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS m_{c}, "
    f"coalesce(nullif(stddev_pop(CASE WHEN NOT isnan({c}) THEN {c} END), 0), 1) AS s_{c}"
    for c in _FEATS) + f" FROM tracts WHERE {_TEST} >= 0.2)\nSELECT tract_id, " + ", ".join(
    f"({c} - s.m_{c}) / s.s_{c} AS {c}" for c in _FEATS) + " FROM tracts, s\n"

WRITE_SPLITS_SQL = f"""
SELECT CASE WHEN {_TEST} < 0.2 THEN 'test' ELSE 'train' END AS split, count(*) AS n_rows,
       13 AS n_features, {_FEATS!r}::VARCHAR[] AS feature_names
FROM tracts GROUP BY 1
"""
