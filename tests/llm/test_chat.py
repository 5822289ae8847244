import json

from pyspark.sql import functions as F

from tessera.llm.chat import CALLS, canonical, check_calls, format_chats, schema_errors

SCHEMAS = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "number"}}, "required": ["a"], "additionalProperties": False},
           "find": {"properties": {"kind": {"enum": ["x", "y"]}, "tags": {"type": "array", "items": {"type": "string"}}}}}
MESSAGES = f"conv_id long, turn long, role string, text string, calls {CALLS}, call_id string"


def call(name, arguments, needs=None, of="add"):
    return (name, of, arguments, needs)


def lines(spark, rows):
    """Formats made-up chat turns."""
    out = format_chats(spark.createDataFrame(rows, MESSAGES).withColumn("line", F.lit("clash")), SCHEMAS).collect()
    return [(r.conv_id, r.turn, r.place, list(r.errors), json.loads(r.line), r.line) for r in
            sorted(out, key=lambda r: (r.conv_id or 0, r.turn or 0, r.place, r.line))]


def test_calls_are_linked_ordered_and_canonical(spark):
    rows = [(1, 0, "user", 'Say "é"\n', None, None),
            (1, 1, "assistant", None, [call("c2", '{"b": 1.5, "a": 2}', ["c1"]), call("c1", '{ "a" : 1 }')], None),
            (1, 2, "tool", "two", None, "c2"), (1, 3, "tool", "one", None, "c1"), (1, 4, "tool", "late", None, "c1"),
            (2, 0, "tool", "lost", None, "c1")]
    got = lines(spark, rows)
    assert [g[:4] for g in got] == [(1, 0, 0, []), (1, 1, 0, []), (1, 1, 1, []), (1, 1, 2, []), (1, 4, 0, ["answer: repeated"]), (2, 0, 0, ["no call"])]
    assert got[0][4] == {"content": 'Say "é"\n', "role": "user"} and got[1][4]["content"] is None
    assert got[2][5] == '{"arguments":{"a":1},"id":"c1","name":"add","result":"one","role":"tool"}'
    assert got[3][5] == '{"arguments":{"a":2,"b":1.5},"id":"c2","name":"add","result":"two","role":"tool"}'
    assert all(g[5] == canonical(g[4]) for g in got)


def test_an_id_used_again_gets_its_own_answers(spark):
    one, two = [call("c", '{"a": 1}')], [call("c", '{"a": 2}')]
    rows = [(1, 1, "assistant", None, one, None), (1, 2, "tool", "first", None, "c"), (1, 3, "assistant", None, two, None),
            (1, 4, "tool", "second", None, "c"), (1, 5, "tool", "more", None, "c"), (1, 0, "tool", "early", None, "c"),
            (2, 1, "assistant", None, one, None), (2, 1, "assistant", None, two, None), (2, 1, "tool", "x", None, "c"), (2, 1, "tool", "y", None, "c"),
            (None, 1, "assistant", None, one, None), (None, 1, "tool", "whose", None, "c")]
    got = [(conv, turn, errors, line["result"]) for conv, turn, _, errors, line, _ in lines(spark, rows) if line["role"] == "tool"]
    assert sorted(got, key=str) == sorted([
        (1, 0, ["no call"], "early"), (1, 1, [], "first"), (1, 3, [], "second"), (1, 5, ["answer: repeated"], "more"),
        (2, 1, [], "x"), (2, 1, ["answer: repeated"], "y"), (2, 1, ["id: repeated", "no answer"], None),
        (None, 1, ["no answer"], None), (None, 1, ["no call"], "whose")], key=str)


def test_what_is_wrong_is_listed(spark):
    calls = [call("a", "no json"), call("b", '{"a": "x", "z": 1}'), call("b", "{}"), call(None, '{"a": 1}'), call("e", '{"a": 1}', ["f"]),
             call("f", '{"a": 1}', ["e", "zz"]), call("g", "[1]"), call("h", "{}", of="nothing")]
    errors = {(c["call_id"], c["arguments"]): c["errors"] for c in check_calls([dict(zip(("id", "name", "arguments", "needs"), c)) for c in calls], SCHEMAS)}
    assert errors == {
        ("a", "no json"): ["arguments: no JSON"], ("b", '{"a":"x","z":1}'): ["arguments.a: not of type integer", "arguments.z: unknown"],
        ("b", "{}"): ["id: repeated", "arguments.a: missing"], (None, '{"a":1}'): ["id: missing"], ("e", '{"a":1}'): ["needs: circular"],
        ("f", '{"a":1}'): ["needs: no call zz", "needs: circular"], ("g", "[1]"): ["arguments: not of type object"],
        ("h", "{}"): ["name: no tool nothing"]}
    got = lines(spark, [(1, 0, "assistant", "", calls[:1], None)])
    assert got[1][3] == ["arguments: no JSON", "no answer"] and got[1][4]["arguments"] == "no json"


def test_schemas():
    assert schema_errors({"kind": "z", "tags": ["a", 1]}, SCHEMAS["find"]) == ["arguments.kind: not an allowed value", "arguments.tags[1]: not of type string"]
    assert schema_errors({"a": True}, SCHEMAS["add"]) == ["arguments.a: not of type integer"]

    either = {"properties": {"a": {"type": ["integer", "null"]}}}
    assert schema_errors({"a": None}, either) == schema_errors({"a": 3}, either) == []
    assert schema_errors({"a": True}, either) == ["arguments.a: not of type integer or null"]


def test_half_a_surrogate_pair_stays_escaped(spark):
    """Made-up arguments with broken characters in a value and in a name."""
    got = lines(spark, [(1, 0, "assistant", None, [call("a", r'{"a": 1, "\ud800": "x\udfff\ud83d\ude00"}')], None)])
    assert got[1][5] == r'{"arguments":{"a":1,"\ud800":"x\udfff😀"},"id":"a","name":"add","result":null,"role":"tool"}'
    assert got[1][3] == [r"arguments.\ud800: unknown", "no answer"]


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None), (1, 0, "tool", None, None, None), (1, 0, "tool", None, None, None), (1, 1, "assistant", "x" * 200_000, [], None),
            (1, 2, "tool", None, None, "only")]
    got = lines(spark, rows)
    assert len(got) == 5 and got[0][4] == {"content": None, "role": None} and got[-1][3] == ["no call"]
    assert format_chats(spark.createDataFrame([], MESSAGES), SCHEMAS).count() == 0
