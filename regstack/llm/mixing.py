"""Mix sources to target weights, block by block.

The documents of a source form one stream of words, cut into blocks of fixed
length.  Every output shard draws from a multinomial how many of its slots each
source fills.  The slots of a source are numbered through all shards, and a
pseudorandom permutation of the block numbers says which block fills which
slot, so a source is read evenly and no block comes a third time before all
have come twice.  Blocks and slots meet in a join on the block number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from regstack.llm import text
from regstack.llm.annotate import annotate
from regstack.llm.spans import NULL_ID
from regstack.session import cut_lineage
from regstack.sources.tables import read_table

BLOCK_WORDS = 1024
SHARD_SLOTS = 1 << 14
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the input, and most times that a source may be read.
SHARE = 1.5
MOST_TIMES = 2
_DOCUMENTS_PER_BUCKET = 5000


class Source(NamedTuple):
    """One source: its number in the mix, name, words, and words that the mix should take."""

    stream: int
    source: str | None
    source_size: int
    target: float


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_TIMES) -> list[Source]:
    """Divide ``share`` of all words by weight; what a source cannot give goes to the others.

    Sources take the weights in turn, in the order of their names, null last.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, rest = {}, share * sum(sizes.values()), set(names)
    while rest:
        level = left / sum(weight[s] for s in rest)
        full = {s for s in rest if level * weight[s] >= most * sizes[s]}
        for s in full or rest:
            out[s] = float(most * sizes[s]) if full else level * weight[s]
        left -= sum(out[s] for s in full)
        rest -= full or rest
    return [Source(i, s, sizes[s], out[s]) for i, s in enumerate(names)]


def _slots(source: Source, block: int) -> int:
    """How many slots hold the words to take; each round reads all whole blocks, then the short last one."""
    if not source.source_size:
        return 0
    rounds, rest = divmod(round(source.target), source.source_size)
    return rounds * -(-source.source_size // block) + -(-rest // block)


def _take(rng: np.random.Generator, left: np.ndarray, slots: int) -> np.ndarray:
    """How many of ``slots`` each source fills: multinomial draws by what is left of each, never more than that."""
    counts = np.zeros_like(left)
    while slots > counts.sum():
        rest = left - counts
        counts += np.minimum(rng.multinomial(slots - counts.sum(), rest / rest.sum()), rest)
    return counts


def draw(shard: int, slots: np.ndarray, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first slot number and the slots of each source in one shard.

    All slots are dealt to the two halves of the shards, then to the halves of
    those, with a seed for every range.  So a task finds the counts of its
    shards from the totals alone, and all tasks agree.
    """
    left, used = slots, np.zeros_like(slots)
    low, high = 0, -(-int(slots.sum()) // shard_slots)
    while high - low > 1:
        middle = (low + high) // 2
        first = _take(np.random.default_rng([seed, low, high]), left, (middle - low) * shard_slots)
        if shard < middle:
            left, high = first, middle
        else:
            left, used, low = left - first, used + first, middle
    return used, left


def _shards(spark: SparkSession, sources: list[Source], block: int, shard_slots: int, seed: int) -> DataFrame:
    """For each shard and source, the run of slots that the source fills."""
    slots = np.array([_slots(s, block) for s in sources], np.int64)
    size, target = (np.array(v, np.int64) for v in ([s.source_size for s in sources], [round(s.target) for s in sources]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                first, n = draw(shard, slots, shard_slots, seed)
                stream = np.flatnonzero(n)
                yield pa.record_batch({"shard": np.full(len(stream), shard, np.int32), "stream": stream.astype(np.int32), "first": first[stream], "n": n[stream], "source_size": size[stream], "to_take": target[stream]})

    return spark.range(-(-int(slots.sum()) // shard_slots)).mapInArrow(run, "shard int, stream int, first long, n long, source_size long, to_take long")


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. size - 1 takes each index: a Feistel network, walked until inside."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        h, m, k = half[walking], mask[walking], key[walking].astype(np.uint64)
        left, right = out[walking] >> h, out[walking] & m
        for step in range(4):
            left, right = right, left ^ (text.mix(right + text.mix(k + np.uint64(step))) & m)
        out[walking] = left << h | right
        walking = walking[out[walking] >= size[walking].astype(np.uint64)]
    return out.astype(np.int64)


def _filled(batches: Iterator[pa.RecordBatch], block: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The block and the number of its words that fill each slot."""
    for batch in batches:
        slot, size, target, stream = (batch[c].to_numpy() for c in ("slot", "source_size", "to_take", "stream"))
        whole, per_round = size // block, -(-size // block)
        turn, at = slot // per_round, slot % per_round
        index = at.copy()
        full = at < whole
        index[full] = permuted(at[full], whole[full], stream[full] * 1_000_003 + turn[full] * 101 + seed)
        length = np.where(full, block, size - whole * block)
        taken = np.minimum(length, target - turn * size - at * block)
        yield pa.record_batch({"stream": stream, "shard": batch["shard"], "slot": slot, "block": index, "words": taken})


def plan_mix(docs: DataFrame, block: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0, **mix) -> tuple[DataFrame, DataFrame]:
    """Lay out the documents in streams, and say which parts of them fill the mix.

    Returns two tables.  The first has a row for each document: ``key`` (its
    ``doc_id``), ``content`` (a hash of its text), ``copy`` (counts repeated rows),
    ``size`` in words, ``source``, ``source_size``, ``target`` and ``begin`` in its
    stream.  The second has the parts that the mix takes: ``stream``, ``begin`` of
    the document, ``shard``, ``slot``, ``at`` (first word) and ``words``.
    """
    spark = docs.sparkSession

    def sizes(batch: pa.RecordBatch) -> dict:
        data, offsets = text.as_bytes(batch["text"])
        inside = text.PLAIN.in_word[data]
        start = inside & ~np.r_[False, inside[:-1]]
        edge = offsets[:-1][np.diff(offsets) > 0]
        start[edge] = inside[edge]
        return {"size": text.per_text(start, offsets)}

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("key"), F.xxhash64("text").alias("content"), "source", "text")
    rows = cut_lineage(annotate(keyed, ["key", "content", "source"], sizes, "size long").select("row.*", "size"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # a mix names its sources: they are few
    sources = targets({r.source: r["size"] for r in totals}, **mix)
    buckets = sum(r.n for r in totals) // _DOCUMENTS_PER_BUCKET + 1
    named = spark.createDataFrame(sources, "stream int, source string, source_size long, target double")
    placed = rows.join(F.broadcast(named), rows.source.eqNullSafe(named.source)).drop(named.source)
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("key", "content"), F.lit(buckets)))
    own = Window.partitionBy("stream", "bucket").orderBy("key", "content")
    placed = placed.withColumn("copy", F.row_number().over(Window.partitionBy("stream", "bucket", "key", "content").orderBy("size")))
    placed = placed.withColumn("before", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    first = placed.groupBy("stream", "bucket").agg(F.sum("size").alias("bucket_size"))
    first = first.withColumn("first", F.sum("bucket_size").over(Window.partitionBy("stream").orderBy("bucket")) - F.col("bucket_size")).drop("bucket_size")
    placed = cut_lineage(placed.join(first, ["stream", "bucket"]).withColumn("begin", F.col("first") + F.col("before")).drop("bucket", "before", "first"))

    slots = _shards(spark, sources, block, shard_slots, seed)
    slots = slots.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).select("shard", "stream", "source_size", "to_take", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
    slots = slots.mapInArrow(lambda batches: _filled(batches, block, seed), "stream int, shard int, slot long, block long, words long")

    parts = placed.filter("size > 0").select("stream", "begin", "size", F.explode(F.expr(f"sequence(begin div {block}, (begin + size - 1) div {block})")).alias("block"))
    low, high = F.greatest("begin", F.col("block") * block), F.least(F.col("begin") + F.col("size"), F.col("block") * block + F.col("words"))
    # Spark knows the slots' size only before they are dealt out, and would broadcast any number of them.
    taken = parts.join(slots.hint("merge"), ["stream", "block"]).filter(high > low)
    return placed, taken.select("stream", "begin", "shard", "slot", (low - F.col("begin")).alias("at"), (high - low).alias("words"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for each part of a document in a slot of a shard.

    Returns ``doc_id``, ``source``, ``shard``, ``slot``, ``at`` (first word),
    ``words`` and ``text``; parts in the order of ``slot`` and ``at`` make a shard.
    A null text has no words, and documents without words are in no shard.  A
    null source is a source.  Repeated rows are documents of their own.
    """
    placed, taken = plan_mix(docs, **options)
    parts = placed.join(taken, ["stream", "begin"]).filter("size > 0")
    parts = parts.groupBy("key", "content", "copy").agg(F.collect_list(F.struct("shard", "slot", "at", "words")).alias("parts"))
    keyed = docs.select("doc_id", "source", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("key"), F.xxhash64("text").alias("content"))
    keyed = keyed.withColumn("copy", F.row_number().over(Window.partitionBy("key", "content").orderBy(F.col("source").asc_nulls_last())))

    def cut(batch: pa.RecordBatch) -> dict:
        data, offsets = text.as_bytes(batch["text"])
        words = text.split(data, offsets, text.PLAIN)
        out = []
        for i, parts in enumerate(batch["row"].field("parts").to_pylist()):
            start = np.r_[words.start[words.first[i] : words.first[i + 1]], offsets[i + 1]]
            out.append([p | {"text": data[start[p["at"]] : start[p["at"] + p["words"]]].tobytes().decode()} for p in parts])
        return {"part": pa.array(out, pa.list_(pa.struct({"shard": pa.int32(), "slot": pa.int64(), "at": pa.int64(), "words": pa.int64(), "text": pa.string()})))}

    joined = keyed.join(parts, ["key", "content", "copy"])
    found = annotate(joined, ["doc_id", "source", "parts"], cut, "part array<struct<shard: int, slot: long, at: long, words: long, text: string>>")
    return found.select("row.doc_id", "row.source", F.explode("part").alias("part")).select("doc_id", "source", "part.*")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words the mix takes, beside its source's size and target."""
    placed, taken = plan_mix(read_table(spark, tables_dir, "documents"))
    taken = taken.groupBy("stream", "begin").agg(F.sum("words").alias("taken"))
    found = placed.join(taken, ["stream", "begin"], "left")
    doc_id = F.when(F.col("key") != NULL_ID, F.col("key"))
    return found.select(doc_id.alias("doc_id"), "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))
