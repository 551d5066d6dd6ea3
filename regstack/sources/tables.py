"""Loading the platform's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from regstack.sources.store import as_committed

# Feature columns of the tract table, in table order, and its target.
TRACT_FEATURES: tuple[str, ...] = (
    "crim", "zn", "indus", "chas", "nox", "rm", "age",
    "dis", "rad", "tax", "ptratio", "b", "lstat",
)
TRACT_TARGET = "medv"
TRACT_KEY = "tract_id"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, with the changes of the session's store if it has one."""
    return as_committed(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"), name)


def with_saved(table: DataFrame, folder: str | None) -> DataFrame:
    """The table and the rows that jobs have appended under ``folder``, if there are any yet."""
    saved = read_saved(table.sparkSession, folder)
    return table if saved is None else table.unionByName(saved, allowMissingColumns=True)


def read_saved(spark: SparkSession, folder: str | None) -> DataFrame | None:
    """The rows saved under ``folder``; None when nothing was saved there."""
    if folder is None:
        return None
    try:
        return spark.read.parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
