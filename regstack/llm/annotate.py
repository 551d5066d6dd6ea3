"""Add columns computed from the text to each row, without a join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType

from regstack.llm import text


def annotate(docs: DataFrame, keep: list[str], compute: Callable[[pa.RecordBatch], dict], fields: str) -> DataFrame:
    """Columns ``row`` (the kept columns of each row) and ``fields``, which ``compute`` makes from ``text``.

    The kept columns travel inside ``row``, so their names cannot clash with the
    new ones; repeated rows and rows without an id stay what they are.  A kept
    text is sent once, as part of ``row``.
    """
    kept = "text" in keep
    source = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), *([] if kept else [F.col("text").alias("text")]))
    schema = StructType([StructField("row", source.schema["row"].dataType), *DataType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if kept:
            batches = (b.append_column("text", pc.struct_field(b["row"], "text")) for b in batches)
        for batch in text.slices(batches):
            yield pa.record_batch({"row": batch["row"]} | compute(batch))

    return source.mapInArrow(run, schema)
