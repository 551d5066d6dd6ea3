"""An idempotent upsert sink for streaming aggregations in update mode."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Batches after which the whole state is written once, to keep reads short.
COMPACT_AFTER = 20


class SnapshotSink:
    """The latest row of each key, kept as the changes of every batch.

    Batch ``b`` writes its rows to a new folder ``<folder>/v=<b>-<uuid>`` and
    then appends that name to ``<folder>/_commits``.  A batch replayed after a
    failure writes another folder for the same ``b``; readers take the last
    commit of each batch, so nothing is counted twice and nothing is
    overwritten.  One batch in ``COMPACT_AFTER`` writes the whole state, where
    readers then start.
    """

    def __init__(self, folder: str, keys: Sequence[str]):
        self.folder = folder.rstrip("/")
        self.keys = list(keys)

    def _versions(self, spark: SparkSession, before: int | None = None) -> list[Row]:
        """The folders that make up the state, ``COMPACT_AFTER`` at most."""
        try:
            commits = spark.read.parquet(f"{self.folder}/_commits")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        last = commits.groupBy("batch_id").agg(F.max_by(F.struct("version", "whole"), "committed_at").alias("c"))
        last = last.select("batch_id", "c.*")
        start = last.where("whole").agg(F.max("batch_id")).first()[0]
        return last.where(F.col("batch_id") >= start).collect() if start is not None else []

    def _latest(self, spark: SparkSession, versions: list[Row], *batches: DataFrame) -> DataFrame:
        parts = [spark.read.parquet(f"{self.folder}/{v.version}").withColumn("_batch", F.lit(v.batch_id))
                 for v in versions]
        parts += [b.withColumn("_batch", F.lit(2**62)) for b in batches]
        if len(parts) == 1:
            return parts[0].drop("_batch")
        rows = reduce(DataFrame.unionByName, parts)
        row = F.struct(*[c for c in rows.columns if c != "_batch"])
        return rows.groupBy(*self.keys).agg(F.max_by(row, "_batch").alias("_row")).select("_row.*")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current state; None before the first batch."""
        versions = self._versions(spark)
        return self._latest(spark, versions) if versions else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = self._versions(spark, before=batch_id)
        whole = not versions or len(versions) >= COMPACT_AFTER
        version = f"v={batch_id}-{uuid.uuid4().hex[:12]}"
        (self._latest(spark, versions, batch) if whole else batch).write.parquet(f"{self.folder}/{version}")
        commit = spark.createDataFrame([(int(batch_id), version, whole)], "batch_id BIGINT, version STRING, whole BOOLEAN")
        commit.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{self.folder}/_commits")
