import json
import random

from regstack.llm.tool_calls import canonical, fits, link_tool_calls

# All calls, results and tools here are made up for the test.
SCHEMA = {"type": "object", "required": ["city"], "additionalProperties": False, "properties": {"city": {"type": "string"}, "days": {"type": "integer", "enum": [1, 2]}, "tags": {"type": "array", "items": {"type": "string"}}}}


def test_schema_and_canonical_form():
    assert fits({"city": "Bonn", "days": 2, "tags": ["a"]}, SCHEMA)
    for bad in ({}, {"city": 1}, {"city": "x", "days": 3}, {"city": "x", "days": True}, {"city": "x", "tags": [1]}, {"city": "x", "y": 1}, [], None):
        assert not fits(bad, SCHEMA)
    assert canonical({"b": [1, {"d": 1, "c": "ü"}], "a": None}) == '{"a":null,"b":[1,{"c":"ü","d":1}]}'


def test_calls_are_linked_ordered_and_checked(spark):
    good = '{ "days":1, "city":"Bonn"}'
    calls = [
        (1, "a", "weather", good, ["b", "gone"]), (1, "b", "weather", good, []), (1, "c", "weather", good, ["a", "b"]), (1, "d", "weather", '{"city":1}', None),
        (2, "e", "weather", good, ["f"]), (2, "f", "weather", good, ["e"]), (2, "g", "other", good, []), (2, "h", "weather", "{broken", []), (3, None, "weather", good, ["a"]), (3, "b2", "weather", good, []), (3, "b2", "weather", good, []),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, tool string, arguments string, needs array<string>").selectExpr("*", "1 AS level", "2 AS json")
    answers = [(1, "a", "sun"), (1, "b", "rain"), (1, "b", "snow"), (1, "c", None), (1, "d", "x"), (1, None, "lost"), (2, "h", "x"), (2, "z", "no call")]
    results = spark.createDataFrame(answers, "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("weather", json.dumps(SCHEMA))], "tool string, schema string")
    rows = link_tool_calls(calls, results, tools).collect()
    assert len(rows) == 11
    got = {r.call_id: (r.level, r.status) for r in rows}
    assert got == {"a": (1, "ok"), "b": (0, "ok"), "c": (2, "ok"), "d": (0, "invalid_arguments"), "e": (None, "circular"), "f": (None, "circular"), "g": (0, "unknown_tool"), "h": (0, "invalid_arguments"), None: (0, "no_result"), "b2": (0, "no_result")}
    assert next(r.json for r in rows if r.call_id == "b") == '{"arguments":{"city":"Bonn","days":1},"id":"b","name":"weather","result":"rain"}'
    assert link_tool_calls(calls.limit(0), results.limit(0), tools.limit(0)).count() == 0


def test_levels_match_a_search_call_by_call(spark):
    """Long chains, calls that need several others, and circles with calls that lead into them."""
    rng = random.Random(3)
    needs = {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(70)}
    needs |= {f"m{i}": [f"m{j}" for j in rng.sample(range(i), min(i, rng.choice([0, 1, 1, 2])))] for i in range(60)}
    needs |= {"join": ["c69", "c3", "m5"], "after": ["join"], "r0": ["r2"], "r1": ["r0"], "r2": ["r1"], "stuck": ["r1"], "self": ["self"], "mixed": ["stuck", "c1"]}
    want: dict[str, int] = {}
    for _ in needs:
        want |= {c: max((want[n] + 1 for n in of), default=0) for c, of in needs.items() if all(n in want for n in of)}
    calls = spark.createDataFrame([(1, c, "t", "{}", of) for c, of in needs.items()], "conv_id long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("t", "{}")], "tool string, schema string")
    rows = link_tool_calls(calls, results, tools).collect()
    assert len(rows) == len(needs)
    assert {r.call_id: r.level for r in rows} == {c: want.get(c) for c in needs}


def test_odd_json_gets_a_status(spark):
    schemas = {"half": {"properties": {"x": {"type": "string"}}}, "whole": {"properties": {"x": {"type": "integer"}}}, "either": {"properties": {"x": {"type": ["string", "null"]}}}, "any": True, "none": False, "empty": None, "odd": {"type": "date"}, "list": {"required": "x"}}
    wanted = {
        ("half", r'{"x":"\ud83d"}'): "ok", ("whole", '{"x":1e999}'): "invalid_arguments", ("whole", '{"x":-Infinity}'): "invalid_arguments", ("whole", '{"x":2.0}'): "ok",
        ("either", '{"x":null}'): "ok", ("either", '{"x":1}'): "invalid_arguments", ("any", "[1]"): "ok", ("none", "{}"): "invalid_arguments",
        ("empty", "{}"): "unusable_schema", ("odd", "{}"): "unusable_schema", ("list", "{}"): "unusable_schema", ("any", "[" * 200_000): "invalid_arguments", ("any", None): "invalid_arguments",
    }
    calls = spark.createDataFrame([(1, str(i), tool, body, []) for i, (tool, body) in enumerate(wanted)], "conv_id long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, str(i), "x") for i in range(len(wanted))], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([(t, json.dumps(s)) for t, s in schemas.items()], "tool string, schema string")
    rows = {int(r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert [rows[i].status for i in range(len(wanted))] == list(wanted.values())
    assert json.loads(rows[0].json)["arguments"] == {"x": "\ud83d"}


def test_ids_belong_to_their_conversation(spark):
    rows = [(1, "call_1", "t", "{}", []), (2, "call_1", "t", "{}", ["call_2"]), (2, "call_2", "t", "{}", []), (None, "call_1", "t", "{}", ["call_2"])]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "call_1", "one"), (2, "call_1", "two"), (None, "call_1", "none")], "conv_id long, call_id string, content string")
    found = link_tool_calls(calls, results, spark.createDataFrame([("t", "{}")], "tool string, schema string")).collect()
    assert {(r.conv_id, r.call_id, r.level, json.loads(r.json)["result"]) for r in found} == {(1, "call_1", 0, "one"), (2, "call_1", 1, "two"), (2, "call_2", 0, None), (None, "call_1", 0, "none")}
