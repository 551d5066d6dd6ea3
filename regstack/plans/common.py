"""Shared steps of the plans: loading and splitting the tract table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.operators.prep import prepare
from regstack.sources.tables import TRACT_FEATURES, TRACT_KEY, TRACT_TARGET, read_table

FEATURES = list(TRACT_FEATURES)
KEY = TRACT_KEY
TARGET = TRACT_TARGET


def tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracts")


def split_tracts(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42):
    """Valid tract rows tagged train/test; returns (prepared, train, test)."""
    prepared = prepare(tracts(spark, tables_dir), KEY, FEATURES, TARGET, test_size, seed)
    train = prepared.where(F.col("split") == "train").drop("split")
    test = prepared.where(F.col("split") == "test").drop("split")
    return prepared, train, test


def terms_frame(spark: SparkSession, terms) -> DataFrame:
    return spark.createDataFrame([(t, float(v)) for t, v in terms],
                                 "term STRING, coefficient DOUBLE")
