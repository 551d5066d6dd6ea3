"""Quality rules: text statistics with fixed limits, and a trained classifier.

The classifier is a logistic regression on hashed word and character n-grams,
fitted on labelled rows and calibrated on labelled rows that it has not seen.
A document is scored in one pass over its Arrow batch: each n-gram looks up its
weight, and the weights are averaged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from regstack.llm import text
from regstack.llm.annotate import annotate
from regstack.session import work_dir
from regstack.sources.tables import read_table

#: Labelled rows that the classifier is fitted on, about; more labels are thinned by a hash of the id.
TRAINING_ROWS = 8000
#: Buckets of hashed n-grams: the first half for words, the second for characters.
BUCKETS = 1 << 15
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHARACTERS = 4
_MAPPED = text.PLAIN.value


class Model(NamedTuple):
    """Weights of the n-gram buckets, intercept, and slope and offset of the calibration."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float


def _equal_before(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys have an equal one before them in sorting order, and which have any equal."""
    order = np.argsort(key)
    same = np.r_[False, key[order][1:] == key[order][:-1]] if len(key) else np.zeros(0, bool)
    later, several = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order] = same
    several[order] = same | np.r_[same[1:], False] if len(key) else same
    return later, several


def _in_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return text.mix(hashes + owner.astype(np.uint64) * np.uint64(text.BASE))


def statistics(data: np.ndarray, offsets: np.ndarray, words: text.Words) -> dict[str, np.ndarray]:
    """Counts that the rules use, for each text."""
    owner = text.owners(words.first)
    lines = text.split(data, offsets, text.LINES)
    filled = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    line_owner = text.owners(lines.first)[filled]
    repeated, _ = _equal_before(_in_text(lines.hash[filled], line_owner))
    triples = text.rolling(words.hash, 3)
    at = np.flatnonzero(owner[: len(triples)] == owner[2:]) if len(triples) else np.zeros(0, np.int64)
    _, several = _equal_before(_in_text(triples[at], owner[at]))
    covered = np.zeros(len(words.hash) + 2, bool)
    for i in range(3):
        covered[at[several] + i] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": text.per_text((data & 0xC0 != 0x80) & text.PLAIN.in_word[data], offsets),
        "n_symbols": text.per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_owner[repeated], minlength=len(offsets) - 1),
        "n_repeat_words": text.per_text(covered[: len(words.hash)], words.first),
    }


def _grams(data: np.ndarray, offsets: np.ndarray, words: text.Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Text and bucket of each word, pair of words, and run of characters."""
    owner = text.owners(words.first)
    half = np.uint64(BUCKETS // 2)
    pairs = text.rolling(words.hash, 2)
    inside = owner[:-1] == owner[1:]
    runs = text.rolling(_MAPPED[data], _CHARACTERS)
    run_owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = run_owner[: len(runs)] == run_owner[_CHARACTERS - 1 :]
    return [
        (np.r_[owner, owner[:-1][inside]], np.r_[words.hash, pairs[inside]] % half),
        (run_owner[: len(runs)][whole], runs[whole] % half + half),
    ]


def _features(batch: pa.RecordBatch) -> dict:
    """Shares of the n-gram buckets in each text, as sparse rows."""
    data, offsets = text.as_bytes(batch["text"])
    rows, buckets, shares = [], [], []
    for owner, bucket in _grams(data, offsets, text.split(data, offsets, text.PLAIN)):
        cell, count = np.unique(owner * BUCKETS + bucket.astype(np.int64), return_counts=True)
        total = np.bincount(owner, minlength=batch.num_rows)
        rows.append(cell // BUCKETS)
        buckets.append(cell % BUCKETS)
        shares.append(count / total[rows[-1]])
    rows, buckets, shares = map(np.concatenate, (rows, buckets, shares))
    order = np.argsort(rows, kind="stable")
    at = np.searchsorted(rows[order], np.arange(batch.num_rows + 1)).astype(np.int32)
    return {"bucket": pa.ListArray.from_arrays(at, pa.array(buckets[order], pa.int32())), "share": pa.ListArray.from_arrays(at, pa.array(shares[order], pa.float64()))}


def _as_vectors(found: DataFrame) -> DataFrame:
    """The rows with ``bucket`` and ``share`` as the sparse vector ``features``.

    They are written with the layout that vectors have in storage and read back
    as vectors, so no row passes through Python and a lost executor costs no refit.
    """
    features = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(BUCKETS).alias("size"), F.col("bucket").alias("indices"), F.col("share").alias("values"))
    path = work_dir(found.sparkSession, "quality-sample")
    found.select("label", "held_out", features.alias("features")).write.parquet(path)
    return found.sparkSession.read.schema(StructType.fromDDL("label double, held_out boolean").add("features", VectorUDT())).parquet(path)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Fit the classifier on ``quality`` (0 or 1) of about ``rows`` labelled documents.

    Three quarters fit the weights, the rest the calibration.  Labels without an
    id or a quality are left out.  Without documents of both kinds there is no
    model, and the result is None.
    """
    labels = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label")).dropna()
    count = labels.count()
    drawn = F.pmod(F.xxhash64("labelled"), F.lit(1_000_000))
    chosen = labels.filter(drawn < int(min(1.0, rows / max(count, 1)) * 1_000_000)).withColumn("held_out", drawn % 4 == 3)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    found = annotate(sample, ["label", "held_out"], _features, "bucket array<int>, share array<double>")
    found = _as_vectors(found.select("row.*", "bucket", "share"))
    kinds = {(r.held_out, r.label) for r in found.select("held_out", "label").distinct().collect()}
    if not {(False, 0.0), (False, 1.0)} <= kinds:
        return None
    fitted = LogisticRegression(regParam=0.01, maxIter=60).fit(found.filter("NOT held_out"))
    margins = fitted.transform(found.filter("held_out")).select("label", array_to_vector(F.slice(vector_to_array("rawPrediction"), 2, 1)).alias("features"))
    slope, offset = 1.0, 0.0
    if {(True, 0.0), (True, 1.0)} <= kinds:
        scale = LogisticRegression(regParam=0.001).fit(margins)
        slope, offset = float(scale.coefficients[0]), scale.intercept
    return Model(fitted.coefficients.toArray(), fitted.intercept, slope, offset)


def judge(docs: DataFrame, model: Model | None, keep: list[str]) -> DataFrame:
    """Apply the rules and the classifier to each text.

    Returns ``row`` (a struct of the columns in ``keep``), ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in runs of three that
    occur twice), ``base_failed``, ``probability`` (of good quality) and ``kept``.

    A null or empty text has no words and fails.  Without a model the
    probability is null and the rules alone decide.  Every row is judged by
    itself, repeated or not.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        data, offsets = text.as_bytes(batch["text"])
        words = text.split(data, offsets, text.PLAIN)
        out = statistics(data, offsets, words)
        if model is None:
            return out | {"probability": pa.nulls(batch.num_rows, pa.float64())}
        margin = np.full(batch.num_rows, model.intercept)
        for owner, bucket in _grams(data, offsets, words):
            total = np.bincount(owner, minlength=batch.num_rows)
            margin += np.bincount(owner, model.weights[bucket.astype(np.int64)], batch.num_rows) / np.maximum(total, 1)
        return out | {"probability": 1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -500, 500)))}

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    found = annotate(docs, keep, compute, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double")
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(F.col("probability") >= MIN_PROBABILITY, F.lit(True)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules and the classifier, with all their columns."""
    return judge(docs, train(docs, labels), docs.columns).filter("kept").select("row.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the statistics behind the quality rules and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    found = judge(docs, train(docs, read_table(spark, tables_dir, "labels")), ["doc_id"])
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
