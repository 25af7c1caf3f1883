"""The transcripts here are made up for the test."""

from __future__ import annotations

import json

from panelforge.llm.tool_calls import link_tool_calls

SCHEMAS = {"add": {"a": ("number", True), "b": ("integer", False)}, "say": {"text": ("string", True)}}


def call(i, name, arguments):
    return {"id": i, "name": name, "arguments": arguments if isinstance(arguments, str) else json.dumps(arguments)}


def asked(*calls):
    return json.dumps({"tool_calls": calls})


def answer(i, content):
    return json.dumps({"tool_call_id": i, "content": content})


def run(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return link_tool_calls(frame, SCHEMAS).collect()


def test_calls_are_linked_checked_and_ordered(spark):
    use = lambda i: {"$result": i}
    rows = [
        (1, 1, "assistant", asked(call("c", "add", {"b": 2, "a": use("d")}), call("e", "say", {"text": "é\n", "z": {"y": 1, "x": [1.5, None]}}))),
        (1, 2, "tool", answer("c", "12")),
        (1, 3, "assistant", asked(call("d", "add", {"a": 1.5, "b": "x"}))),
        (1, 3, "assistant", asked(call("d", "add", {"a": 1.5, "b": "x"}))),
        (1, 4, "tool", answer("d", None)),
        (1, 5, "tool", answer("lost", "?")),
        (2, 1, "assistant", asked(call("p", "say", {"text": use("q")}), call("q", "say", {"text": use("p")}), call("r", "say", {"text": use("r")}))),
        (2, 2, "assistant", asked(call("s", "run", "{}"), call("t", "add", "not json"), call(None, "add", "{}"), call("u", "add", {}))),
        (3, 1, "user", "tool_calls"), (3, 2, "assistant", None), (None, None, None, None), (3, 4, "assistant", '{"tool_calls": 3}'), (3, 5, "tool", "plain"),
    ]
    found = run(spark, rows)
    first = [r for r in found if r.conv_id == 1]
    assert [r.call_id for r in first] == ["e", "d", "c", "lost"]
    by_id = {r.call_id: r for r in found}
    assert by_id["e"].record == '{"arguments":{"text":"é\\n","z":{"x":[1.5,null],"y":1}},"id":"e","name":"say"}'
    assert by_id["e"].errors == ["z is unknown"] and by_id["d"].errors == ["b is no integer"] and by_id["c"].errors == []
    assert (by_id["c"].status, by_id["e"].status, by_id["lost"].status) == ("linked", "unanswered", "orphan result")
    assert by_id["s"].errors == ["unknown tool"] and by_id["t"].errors == ["arguments are no JSON object"] and by_id["u"].errors == ["a is missing"]
    assert json.loads(by_id["t"].record)["arguments"] == ["not json"]
    assert "cyclic" in {by_id[i].status for i in "pq"} and by_id["r"].status == "cyclic"
    assert len(found) == 10


def test_long_chains_come_in_order(spark):
    rows = [(7, i, "assistant", asked(call(str(i), "say", {"text": {"$result": str(i + 1)} if i < 5 else "end"}))) for i in range(6)]
    assert [r.call_id for r in run(spark, rows)] == list("543210")
    assert run(spark, rows[:0]) == []


def test_ids_used_again_name_other_calls(spark):
    say = lambda text: call("call_0", "say", {"text": text})
    rows = [
        (1, 1, "assistant", asked(say("a"))), (1, 2, "tool", answer("call_0", "A")),
        (1, 3, "assistant", asked(say("b"))),
        (1, 300, "assistant", asked(say({"$result": "call_0"}), say("d"))), (1, 500, "tool", answer("call_0", "C")), (1, 501, "tool", answer("call_0", "D")),
        (1, 502, "tool", answer("call_0", "again")), (2, 1, "tool", answer("call_0", "none")), (2, 2, "assistant", asked(say("e"))), (2, 2, "assistant", asked(say("e"))),
        (3, 1, "assistant", asked(say("f"))), (3, 2, "assistant", asked(say({"$result": "call_0"}))),
    ]
    found = [(r.conv_id, r.turn, r.result_turn, r.status, r.copies) for r in run(spark, rows)]
    assert sorted(found, key=str) == sorted([
        (1, 1, 2, "linked", 1), (1, 3, None, "unanswered", 1), (1, 300, 500, "linked", 1), (1, 300, 501, "linked", 1), (1, None, 502, "repeated result", 1),
        (2, None, 1, "orphan result", 1), (2, 2, None, "unanswered", 2), (3, 1, None, "unanswered", 1), (3, 2, None, "unanswered", 1),
    ], key=str)
