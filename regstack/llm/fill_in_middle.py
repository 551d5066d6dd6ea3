"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut twice between units (words of ASCII letters, and every other code
point).  The middle goes behind the suffix, each part after a marker.  Where the
cuts lie and which form a document takes depends on its id alone, so a job that
runs again writes the same texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from regstack.llm import text
from regstack.llm.annotate import annotate
from regstack.llm.skip_list import SkipLists
from regstack.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Documents in a hundred that are rearranged, and how many of those have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A) & (_BYTES < 0x80)
_POINT = (_BYTES & 0xC0) != 0x80


def unit_lists(data: np.ndarray, offsets: np.ndarray) -> SkipLists:
    """Skip lists over the units of texts: runs of ASCII letters, and single other code points."""
    letter, point = _LETTER[data], _POINT[data]
    inner = np.zeros_like(letter)
    inner[1:] = letter[1:] & letter[:-1]
    inner[offsets[offsets < len(data)]] = False
    return SkipLists(point & ~inner, point, offsets)


def _draws(seed: int) -> Column:
    """Four numbers that depend on ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Cut each text in three and put the middle last.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``.  Form ``psm`` has prefix, suffix, middle; ``spm`` has suffix,
    prefix, middle; ``plain`` is the text unchanged, with null lengths.

    A null text is an empty one.  Empty texts, and texts that hold a marker, stay
    plain.  Rows without an id draw as if their id were empty; repeated rows give
    repeated results.  Other columns are ignored.
    """

    def cut(batch: pa.RecordBatch) -> dict:
        data, offsets = text.as_bytes(batch["text"])
        lists = unit_lists(data, offsets)
        n = lists.units()
        draws = text.as_long_rows(batch["row"].field("draws"), 4)
        low, high = (lists.find(ranks) for ranks in np.sort(draws[:, :2] % (n[:, None] + 1), axis=1).T)
        forms, outputs = [], []
        for i, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            whole = data[begin:end].tobytes()
            prefix, middle, suffix = whole[: low.byte[i]], whole[low.byte[i] : high.byte[i]], whole[high.byte[i] :]
            if not whole or draws[i, 2] % 100 >= rearranged or any(m.encode() in whole for m in (PREFIX, SUFFIX, MIDDLE)):
                forms.append("plain")
                outputs.append(whole)
            elif draws[i, 3] % 100 < suffix_first:
                forms.append("spm")
                outputs.append(b"".join((SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle)))
            else:
                forms.append("psm")
                outputs.append(b"".join((PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle)))
        plain = np.array(forms, object) == "plain"
        return {
            "n": n,
            "form": pa.array(forms, pa.string()),
            "prefix_chars": pa.array(low.point, pa.int64(), mask=plain),
            "middle_chars": pa.array(high.point - low.point, pa.int64(), mask=plain),
            "output": pa.array(outputs, pa.binary()).cast(pa.string()),
        }

    drawn = docs.select("doc_id", "text", _draws(seed).alias("draws"))
    found = annotate(drawn, ["doc_id", "draws"], cut, "n long, form string, prefix_chars long, middle_chars long, output string")
    return found.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output")


def restored(form: str = "form", output: str = "output") -> Column:
    """The text from which fill_in_middle() made an output."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )


def fill_in_middle_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how it was cut, with digests of the output and of the text rebuilt from it."""
    out = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
