"""Link tool calls in chats to their results, order them, check and serialise them."""

from __future__ import annotations

import json
import math
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from regstack.llm.annotate import annotate
from regstack.session import cut_lineage

_TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}


class UnusableSchema(ValueError):
    """A schema whose own parts have the wrong form."""


def _is(value: Any, kind: str) -> bool:
    if kind in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or value == int(value))
    return isinstance(value, _TYPES[kind])


def fits(value: Any, schema: Any) -> bool:
    """Whether a value meets a JSON schema's type, enum, required, properties, additionalProperties and items.

    The schema ``true`` takes every value and ``false`` none.
    """
    if isinstance(schema, bool):
        return schema
    if not isinstance(schema, dict):
        raise UnusableSchema(schema)
    kinds, known = schema.get("type", []), schema.get("properties", {})
    kinds = [kinds] if isinstance(kinds, str) else kinds
    lists = kinds, schema.get("enum", []), schema.get("required", [])
    if not (isinstance(known, dict) and all(isinstance(part, list) for part in lists) and all(k in ("number", "integer", *_TYPES) for k in kinds)):
        raise UnusableSchema(schema)
    if kinds and not any(_is(value, kind) for kind in kinds):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        return (
            all(name in value for name in schema.get("required", ()))
            and (schema.get("additionalProperties", True) is not False or value.keys() <= known.keys())
            and all(fits(v, known[k]) for k, v in value.items() if k in known)
        )
    return all(fits(v, schema["items"]) for v in value) if isinstance(value, list) and "items" in schema else True


def canonical(value: Any) -> str:
    """JSON with sorted keys and no white space, equal for equal values; half a surrogate pair stays an escape."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":")).encode(errors="backslashreplace").decode()


def _finite(number: str) -> float:
    """A number, unless it is too large for one or a name such as NaN."""
    if not math.isfinite(value := float(number)):
        raise ValueError(number)
    return value


def _parsed(body: str | None) -> tuple[Any, bool]:
    """The value of a JSON text, or the text and False."""
    try:
        value = json.loads(body or "", parse_constant=_finite, parse_float=_finite)
        canonical(value)
        return value, True
    except (ValueError, RecursionError):
        return body, False


def _status(arguments: Any, whole: bool, schema: Any, described: bool, answered: bool | None) -> str:
    if not described:
        return "unknown_tool"
    try:
        if not (fits(arguments, schema) and whole):
            return "invalid_arguments"
    except UnusableSchema:
        return "unusable_schema"
    return "ok" if answered else "no_result"


def _chain_ends(links: DataFrame) -> DataFrame:
    """Follow calls that need just one other, down to a call that needs none or several.

    Every round doubles the steps taken, so a chain of n calls takes log2(n) rounds.
    Calls of a circle never arrive: the search ends once no more calls do.
    """
    moving = None
    while True:
        onward = links.select(F.col("call_id").alias("needed"), F.col("needed").alias("next"), F.col("steps").alias("more"))
        joined = links.select("call_id", "needed", "steps").join(onward.hint("merge"), "needed", "left")
        links = cut_lineage(joined.select("call_id", F.coalesce("next", "needed").alias("needed"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moved")))
        before, moving = moving, links.filter("moved").count()
        if moving in (0, before):
            return links.drop("moved")


def _levels(calls: DataFrame) -> DataFrame:
    """The step at which each call can run: one after the last call that it needs; none in a circle."""
    ids = calls.select("call_id").distinct()
    needs = calls.select("call_id", F.explode(F.array_distinct("needs")).alias("needed")).distinct()
    needs = needs.join(ids.withColumnRenamed("call_id", "needed").hint("merge"), "needed")
    needs = cut_lineage(needs.withColumn("several", F.count("*").over(Window.partitionBy("call_id")) > 1))
    first = cut_lineage(ids.join(needs.hint("merge"), "call_id", "left_anti").withColumn("level", F.lit(0).cast("long")))
    chains = _chain_ends(needs.filter("NOT several").select("call_id", "needed", F.lit(1).cast("long").alias("steps")))
    ends = chains.select(F.col("call_id").alias("needed"), F.col("needed").alias("end"), "steps")
    merging = needs.filter("several").join(ends.hint("merge"), "needed", "left")
    merging = cut_lineage(merging.select("call_id", F.coalesce("end", "needed").alias("needed"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps")))
    levels, count = first, first.count()
    while True:
        known = levels.withColumnRenamed("call_id", "needed").hint("merge")
        ready = merging.join(known, "needed", "left").groupBy("call_id").agg(F.max(F.col("level") + F.col("steps")).alias("level"), F.bool_and(F.col("level").isNotNull()).alias("whole"))
        levels = cut_lineage(first.union(ready.filter("whole").drop("whole")))
        before, count = count, levels.count()
        if before == count:
            break
    known = levels.withColumnRenamed("call_id", "needed").hint("merge")
    return levels.union(chains.join(known, "needed").select("call_id", F.col("level") + F.col("steps")))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each tool call, with its result, its step and its canonical JSON.

    ``calls`` needs ``conv_id``, ``call_id``, ``tool``, ``arguments`` (JSON) and
    ``needs`` (ids of calls whose results it uses); ``results`` needs ``conv_id``,
    ``call_id`` and ``content``; ``tools`` needs ``tool`` and ``schema`` (a JSON schema of the
    arguments).  Returns ``conv_id``, ``call_id``, ``level``, ``status`` and ``json``.
    Calls in the order of ``level`` have all that they need before them.

    ``status`` is ``circular``, ``unknown_tool`` (also if its schema is not JSON),
    ``unusable_schema``, ``invalid_arguments`` (also if they are not JSON or hold a
    number beyond all bounds), ``no_result`` or ``ok``, the first that applies.

    Ids belong to a conversation: the same id in another one is another call, and
    a null ``conv_id`` is a conversation.  A call with several results takes the
    smallest.  Needs that name no call are ignored.  Calls without an id have no
    result and no needs; repeated calls each have a row.  Results without a call
    are left out.
    """
    calls = calls.select("conv_id", "call_id", "tool", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))
    key = F.struct("conv_id", "call_id").alias("key")
    answers = results.filter("call_id IS NOT NULL").groupBy(key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    named = calls.filter("call_id IS NOT NULL").select(key.alias("call_id"), F.transform("needs", lambda n: F.struct("conv_id", n.alias("call_id"))).alias("needs"))
    known = tools.groupBy("tool").agg(F.min("schema").alias("schema"))
    linked = calls.withColumn("key", key).join(answers.hint("shuffle_hash"), "key", "left").join(known, "tool", "left")
    linked = linked.join(_levels(named).withColumnRenamed("call_id", "key").hint("merge"), "key", "left")
    linked = linked.withColumn("level", F.when(F.col("call_id").isNull(), 0).otherwise(F.col("level")))

    def serialise(batch: pa.RecordBatch) -> dict:
        status, out = [], []
        for row in batch["row"].to_pylist():
            arguments, whole = _parsed(row["arguments"])
            schema, described = _parsed(row["schema"])
            status.append("circular" if row["level"] is None else _status(arguments, whole, schema, described, row["answered"]))
            out.append(canonical({"id": row["call_id"], "name": row["tool"], "arguments": arguments, "result": row["content"]}))
        return {"status": pa.array(status, pa.string()), "json": pa.array(out, pa.string())}

    found = annotate(linked.withColumn("text", F.col("arguments")), ["conv_id", "call_id", "tool", "arguments", "content", "answered", "schema", "level"], serialise, "status string, json string")
    return found.select("row.conv_id", "row.call_id", "row.level", "status", "json")
