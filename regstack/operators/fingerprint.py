"""Order- and partition-independent table fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampType


def _text(df: DataFrame, c: str):
    dt = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dt, TimestampType):
        col = F.unix_micros(col).cast("string")
    elif isinstance(dt, (DoubleType, FloatType)):
        # Java's shortest round-trip text; NaN and infinities keep a spelling.
        col = col.cast("string")
    else:
        col = col.cast("string")
    return F.coalesce(col, F.lit(""))


def row_hash(df: DataFrame):
    """First 16 hex digits of md5 of the row's values joined by '|'."""
    text = F.concat_ws("|", *[_text(df, c) for c in df.columns])
    return F.conv(F.substring(F.md5(text), 1, 16), 16, 10).cast("decimal(38,0)")


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and the exact decimal sum of row hashes (repeats included).

    A sum is commutative, so file order and partitioning do not matter, and
    it aggregates partially on every executor.
    """
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.coalesce(F.sum(row_hash(df)), F.lit(0).cast("decimal(38,0)"))
                  .cast("decimal(38,0)").alias("fingerprint"))
