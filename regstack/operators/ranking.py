"""Ranking within groups that stays distributed when one group is huge.

A window partitioned by a group sends each group to one task.  For full
rankings (every row gets its position) over groups that can hold a third of
all rows, ``rank_within`` sorts globally with range partitioning (a big
group spans many partitions), numbers rows locally per (partition, group),
and adds the counts of the earlier partitions - a small table of
(partition, group) counts.  Top-k per group uses a filtered ``row_number``
instead, which Spark turns into a partial ``WindowGroupLimit`` before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstack.session import cut_lineage


def top_k_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """First k rows of each group by ``order``; ranks 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Position (1-based) of every row inside its group, by ``order``.

    ``order`` must make rows unique (end it with a key) for ranks to be
    repeatable.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    gcols = [F.col(g) for g in group]
    laid = df.repartitionByRange(parts, *gcols, *order).withColumn("_pid", F.spark_partition_id())
    # Written once: a second range layout may draw other boundaries, and counts and
    # local positions must come from the same one.
    laid = cut_lineage(laid)
    # Each (partition, group) slice is at most one range partition of rows.
    local = Window.partitionBy("_pid", *group).orderBy(*order)
    laid = laid.withColumn("_local", F.row_number().over(local))
    counts = laid.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    cond = [laid["_pid"] == offsets["_pid"]] + [
        laid[g].eqNullSafe(offsets[g]) for g in group]
    joined = laid.join(offsets, cond).select(
        laid["*"], (offsets["_off"] + laid["_local"]).alias(rank_col))
    return joined.drop("_pid", "_local")


def exact_quantiles(df: DataFrame, group: str, value: str, key: str,
                    qs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles at position q*(n-1) of each group's
    sorted values, without gathering a group into one task.

    Values are ranked with ``rank_within``; for each quantile only the two
    rows at the bracketing ranks are joined back (a table of groups x
    quantiles), so the work per task stays bounded however large a group is.
    Returns one row per group with ``n`` and columns ``q0, q1, ...``.
    """
    base = df.select(F.col(group), F.col(value).alias("_v"), F.col(key).alias("_key"))
    ranked = rank_within(base, [group], [F.col("_v").asc(), F.col("_key").asc()], "_rank")
    counts = base.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    points = F.array(*[
        F.struct(F.lit(i).alias("qi"), (F.lit(float(q)) * (F.col("n") - 1)).alias("pos"))
        for i, q in enumerate(qs)])
    targets = counts.select(group, "n", F.explode(points).alias("t"))
    targets = targets.select(group, "n", "t.qi", (F.floor("t.pos") + 1).cast("bigint").alias("lo"),
                             (F.ceil("t.pos") + 1).cast("bigint").alias("hi"),
                             (F.col("t.pos") - F.floor("t.pos")).alias("frac"))
    lo = ranked.select(F.col(group).alias("_g1"), F.col("_rank").alias("lo"), F.col("_v").alias("vlo"))
    hi = ranked.select(F.col(group).alias("_g2"), F.col("_rank").alias("hi"), F.col("_v").alias("vhi"))
    j = (targets.join(lo, (targets[group].eqNullSafe(lo["_g1"])) & (targets["lo"] == lo["lo"]))
         .drop(lo["lo"]).drop("_g1"))
    j = j.join(hi, (j[group].eqNullSafe(hi["_g2"])) & (j["hi"] == hi["hi"])).drop(hi["hi"]).drop("_g2")
    val = F.col("vlo") + F.col("frac") * (F.col("vhi") - F.col("vlo"))
    out = j.groupBy(group, "n").pivot("qi", list(range(len(qs)))).agg(F.first(val))
    return out.select(group, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(qs))])
