"""Count the tokens of each document in flat token files without an index.

A flat file holds the token ids of many documents, each ended by a separator,
and may be cut into blocks anywhere.  Every block is searched for separators on
its own.  A running count over the totals of a file's blocks then gives each
block its place and the last separator before it, which joins the two ends of
documents that lie across blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from regstack.llm import text
from regstack.session import cut_lineage

KINDS = {2: np.uint16, 4: np.uint32}


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path in there."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def read_token_blocks(spark: SparkSession, path: str | list[str], block_bytes: int = 1 << 20) -> DataFrame:
    """Flat token files of any size as rows of ``file``, ``block`` and ``tokens``; each task reads only its blocks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = opened(row["file"])
                with system.open_input_file(name) as file:
                    tokens = file.read_at(min(block_bytes, row["length"] - row["block"] * block_bytes), row["block"] * block_bytes)
                yield pa.record_batch({"file": [row["file"]], "block": pa.array([row["block"]], pa.int64()), "tokens": pa.array([tokens], pa.binary())})

    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    blocks = files.select(F.col("path").alias("file"), "length", F.explode(F.expr(f"sequence(0, (length - 1) div {block_bytes})")).alias("block"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return blocks.repartition(tasks, "file", "block").mapInArrow(read, "file string, block long, tokens binary")


def document_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Length of every document in token files that come in blocks.

    ``blocks`` needs ``file``, ``block`` (its order in the file) and ``tokens``
    (little-endian ids of ``width`` bytes).  Returns ``file``, ``document`` (counted
    from 0 in each file), ``first_token``, ``n_tokens`` without the separator, and
    ``ended``, which is false for tokens behind the last separator.

    Two separators in a row hold a document of no tokens.  A null or empty block
    has no tokens.  A null ``file`` is a file, and a null ``block`` comes first.
    Repeated rows are blocks of their own.  A last token that breaks off is left out.
    """
    kind = KINDS[width]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "tokens"):
            tokens, first = text.unpacked(batch["tokens"], kind)
            at = np.flatnonzero(tokens == separator)
            row = np.searchsorted(first, at, "right") - 1
            begin = np.searchsorted(at, first).astype(np.int32)
            yield pa.record_batch({"file": batch["file"], "block": batch["block"], "length": np.diff(first), "ends": pa.ListArray.from_arrays(begin, pa.array(at - first[row], pa.int64()))})

    over = F.length("tokens") % width
    tokens = F.when(over > 0, F.substring("tokens", F.lit(1), F.length("tokens") - over)).otherwise(F.col("tokens"))
    source = blocks.select(F.col("file").cast("string").alias("file"), F.col("block").cast("long").alias("block"), tokens.alias("tokens"))
    found = source.mapInArrow(search, "file string, block long, length long, ends array<long>")
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))
    before = Window.partitionBy("file").orderBy("block", "length").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.select("file", "block", "length", "row", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last_end"))
    placed = totals.withColumn("start", F.coalesce(F.sum("length").over(before), F.lit(0)))
    placed = placed.withColumn("documents", F.coalesce(F.sum("n").over(before), F.lit(0)))
    placed = placed.withColumn("last", F.col("start") + F.col("last_end")).withColumn("open", F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)) + 1)

    begins = F.expr("concat(array(open), transform(slice(ends, 1, size(ends) - 1), e -> start + e + 1))")
    ended = found.filter("size(ends) > 0").select("row", "ends").join(placed.select("row", "file", "start", "documents", "open"), "row")
    ended = ended.select("file", "documents", F.posexplode(F.arrays_zip(begins.alias("b"), F.expr("transform(ends, e -> start + e)").alias("e"))))
    ended = ended.select("file", (F.col("documents") + F.col("pos")).alias("document"), F.col("col.b").alias("first_token"), (F.col("col.e") - F.col("col.b")).alias("n_tokens"), F.lit(True).alias("ended"))
    rest = placed.groupBy("file").agg(F.sum("length").alias("length"), F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("first_token"))
    rest = rest.filter("length > first_token").select("file", "document", "first_token", (F.col("length") - F.col("first_token")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.unionByName(rest)
