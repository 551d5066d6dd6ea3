"""Queries that ingest, validate, split, profile and store the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.operators import holdout, prep
from regstack.plans.common import FEATURES, KEY, TARGET, tracts
from regstack.session import work_dir
from regstack.sources import landing
from regstack.sources.tables import read_table


def _files(spark, d):
    return read_table(spark, d, "landing_files")


def read_whitespace(spark: SparkSession, tables_dir: str, width: int = 14) -> DataFrame:
    """Whitespace-separated ``.data`` landing files as numbered values."""
    return landing.read_whitespace(_files(spark, tables_dir), width)


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headed ``.csv`` landing files as typed columns by header name."""
    return landing.read_delimited(_files(spark, tables_dir))


def normalize_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  write: bool = True) -> DataFrame:
    """Headed CSV rewritten as space-separated text; one text folder per file."""
    out = landing.normalize_csv(_files(spark, tables_dir))
    if write:
        out_dir = out_dir or work_dir(spark, "normalized-text")
        kept = out.where(~F.col("rejected"))
        (kept.repartition("path").sortWithinPartitions("path", "line_no")
         .select(F.regexp_replace("path", "[^A-Za-z0-9_.-]", "_").alias("source"), "line")
         .write.mode("errorifexists").partitionBy("source").text(out_dir))
    return out


def reassemble_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-line records of ``.txt`` landing files rebuilt into rows."""
    return landing.reassemble_records(_files(spark, tables_dir))


def ingest_landing_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All landing layouts as one typed table; good rows and quarantine written.

    Writes ``good/`` (ok records), ``quarantine/`` (bad records with path and
    line) and ``file_counts/`` (records per file and status) under
    ``out_dir``, then returns the full typed table.
    """
    recs = landing.ingest_records(_files(spark, tables_dir))
    out_dir = out_dir or work_dir(spark, "ingest")
    recs = recs.cache()
    recs.where(F.col("status") == "ok").drop("status").write.mode("errorifexists").parquet(f"{out_dir}/good")
    recs.where(F.col("status") == "bad").select("path", "line_no").write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine")
    recs.groupBy("path", "status").count().write.mode("errorifexists").parquet(f"{out_dir}/file_counts")
    return recs


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content hash and size per landing file, totals per day, copies."""
    return landing.file_manifest(_files(spark, tables_dir))


def multipart_checksums(spark: SparkSession, tables_dir: str, part_bytes: int = 4096) -> DataFrame:
    """Checksums of the landing files as an object store gives them to uploads in parts."""
    return landing.multipart_checksums(_files(spark, tables_dir), part_bytes)


def split_leakage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test tracts whose observation is in the training set too; the other test tracts are written.

    ``out_dir`` receives ``leaked/`` (the report) and ``test/`` (the clean test set).
    """
    out_dir = out_dir or work_dir(spark, "clean-test-set")
    leaked, test = holdout.leaked_rows(tracts(spark, tables_dir), KEY, [*FEATURES, TARGET])
    leaked.write.parquet(f"{out_dir}/leaked")
    leaked = spark.read.parquet(f"{out_dir}/leaked")
    test.join(leaked, KEY, "left_anti").write.parquet(f"{out_dir}/test")
    return leaked


def select_features(spark: SparkSession, tables_dir: str, target: str = TARGET,
                    features=None) -> DataFrame:
    """Row key, feature array and label of every tract row."""
    return prep.select_features(tracts(spark, tables_dir), KEY, list(features or FEATURES), target)


def profile_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, features, missing cells, target mean and deviation."""
    return prep.profile_dataset(tracts(spark, tables_dir), FEATURES, TARGET)


def validate_dataset(spark: SparkSession, tables_dir: str, expected_features: int = 13,
                     strict: bool = False) -> DataFrame:
    """Rule checks on the training table; strict mode raises on failure."""
    return prep.validate_dataset(tracts(spark, tables_dir), FEATURES, TARGET, expected_features,
                                 strict)


def train_test_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Repeatable train/test assignment of every tract row."""
    return prep.assign_split(tracts(spark, tables_dir).select(KEY), KEY, test_size, seed)


def kfold_assign(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold of every training row."""
    t = prep.assign_split(tracts(spark, tables_dir).select(KEY), KEY, 0.2, seed)
    return prep.assign_folds(t.where(F.col("split") == "train").drop("split"), KEY, k, seed)


def standard_scale(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every tract row z-scored with training-row statistics."""
    t = tracts(spark, tables_dir)
    return prep.standard_scale(t, KEY, FEATURES, prep.split_hash(KEY, seed) >= 0.2)


def write_splits(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42,
                 out_dir: str | None = None) -> DataFrame:
    """Train and test sets written partitioned by split; sizes reported.

    Counts come from an ``observe`` on the write itself, so the table is
    scanned once.
    """
    from pyspark.sql import Observation

    out_dir = out_dir or work_dir(spark, "splits")
    t = prep.assign_split(tracts(spark, tables_dir), KEY, test_size, seed)
    obs = Observation("split_sizes")
    t = t.observe(obs, F.count_if(F.col("split") == "train").alias("train"),
                  F.count_if(F.col("split") == "test").alias("test"))
    t.write.mode("errorifexists").partitionBy("split").parquet(out_dir)
    sizes = obs.get
    rows = [(s, int(sizes[s]), len(FEATURES), list(FEATURES)) for s in ("train", "test")]
    return spark.createDataFrame(
        rows, "split STRING, n_rows BIGINT, n_features INT, feature_names ARRAY<STRING>")


def table_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-independent fingerprint of the whole tract table."""
    from regstack.operators.fingerprint import table_fingerprint as fp

    return fp(tracts(spark, tables_dir))
