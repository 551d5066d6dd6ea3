"""The layout of training rows for tree models, and stored models of ``pyspark.ml`` trees.

Training rows are laid out by a hash of the row key into a partition count
derived from the row count, and sorted within partitions, so seeded
ensembles give the same result however the input was partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.operators.prep import all_finite

# Candidate thresholds per feature (quantile bins) of every tree model.
BINS = 64
ROWS_PER_TRAINING_PARTITION = 250_000
SMALL_PARTITIONS = 12
VEC = "_features"


def training_layout(df: DataFrame, key: str, n_rows: int, rows: int = 1000) -> DataFrame:
    """Hash-partition by key into a count fixed by the data size, then sort.

    The count depends only on the row count, so seeded fits do not change
    with the input's partitioning.  Tables too small for many partitions of
    full size get up to ``SMALL_PARTITIONS`` of about ``rows`` rows.
    """
    parts = max(1, math.ceil(n_rows / ROWS_PER_TRAINING_PARTITION), min(SMALL_PARTITIONS, math.ceil(n_rows / rows)))
    return df.repartition(parts, key).sortWithinPartitions(key)


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(features), outputCol=VEC, handleInvalid="keep"
    ).transform(df)


@dataclass
class TreeModel:
    """A fitted tree-based regressor; ``transform`` adds ``prediction``."""

    model_type: str
    features: list[str]
    members: list = field(default_factory=list)
    weights: list = field(default_factory=list)
    init: float = 0.0
    combine: str = "single"  # single | sum
    importances: list | None = None

    @property
    def n_trees(self) -> int:
        if self.combine == "single":
            m = self.members[0]
            return len(m.trees) if hasattr(m, "trees") else 1
        return len(self.members)

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        ok = all_finite(self.features)
        data = assemble(df, self.features)
        if self.combine == "single":
            scored = self.members[0].setPredictionCol("_p").transform(data)
            return scored.withColumn(out, F.when(ok, F.col("_p") + F.lit(self.init))).drop(
                VEC, "_p"
            )
        cols = []
        for i, m in enumerate(self.members):
            data = m.setPredictionCol(f"_p{i}").transform(data)
            cols.append(f"_p{i}")
        expr = F.lit(self.init)
        for c, w in zip(cols, self.weights):
            expr = expr + F.col(c) * F.lit(float(w))
        return data.withColumn(out, F.when(ok, expr)).drop(VEC, *cols)
