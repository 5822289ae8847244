"""Chat formatting: tool calls linked with their results, checked and written as canonical JSON.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``.  One that calls tools
also has ``calls``: ``id``, ``name``, ``arguments`` (JSON text) and ``needs``, the
ids of calls of the same message whose results it uses.  A tool's answer has the id
in ``call_id``.

Every message and every call becomes one line.  Calls of a message are ordered so
that each follows those that it needs; among equals, the written order holds.  Calls
and answers are dealt out by conversation and id, so not even a conversation with
most of all messages has to fit one task.

An answer belongs to the latest call with its id in the same or an earlier turn, so an
id can be used again in a later turn; a null turn comes before all others.  Of several
answers to one call the first turn's counts, then the smallest text; each further one
gets a line of its own, and so does an answer without a call.

What is wrong with a call is listed, not dropped: ``arguments`` that are no JSON
object or break the tool's schema, an unknown tool, a missing id or one repeated in the
turn, needs that run in a circle or name no call of the message, no answer.  Keys of
JSON objects are sorted, and white space between values is left out; a null text is
``null``.  Half of a surrogate pair in arguments stays a JSON escape.
"""

from __future__ import annotations

import json
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.workers import prepare_workers

CALLS = "array<struct<id: string, name: string, arguments: string, needs: array<string>>>"
CHECKED = T.ArrayType(T.StructType([
    T.StructField("call_id", T.StringType()), T.StructField("name", T.StringType()), T.StructField("arguments", T.StringType()),
    T.StructField("errors", T.ArrayType(T.StringType())), T.StructField("place", T.IntegerType())]))

KINDS = {"object": dict, "array": list, "string": str, "number": (int, float), "integer": int, "boolean": bool, "null": type(None)}


def escape_halves(text: str) -> str:
    """The text with halves of surrogate pairs, which UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: Any) -> str:
    """JSON with sorted keys and without white space; the same value always gives the same text."""
    return escape_halves(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def is_of_type(value: Any, kind: str) -> bool:
    return isinstance(value, KINDS[kind]) and not (isinstance(value, bool) and kind in ("number", "integer"))


def schema_errors(value: Any, schema: dict, where: str = "arguments") -> list[str]:
    """How a value breaks a JSON schema of types, enumerations, properties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_of_type(value, kind) for kind in kinds):
        return [f"{where}: not of type {' or '.join(kinds)}"]
    errors = [f"{where}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{where}.{name}: missing" for name in schema.get("required", ()) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{where}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{where}.{name}: unknown")
    elif isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{where}[{i}]")]
    return errors


def needs_first(calls: list[dict]) -> tuple[list[int], set[int]]:
    """The order in which every call follows those that it needs, and the calls caught in a circle, which come last."""
    by_id = {c["id"]: i for i, c in reversed(list(enumerate(calls)))}
    waiting = {i: {by_id[n] for n in c["needs"] or () if n in by_id} for i, c in enumerate(calls)}
    order: list[int] = []
    while ready := [i for i, needs in waiting.items() if not needs]:
        order += ready
        for i in ready:
            del waiting[i]
        for needs in waiting.values():
            needs.difference_update(ready)
    return order + list(waiting), set(waiting)


def check_calls(calls: list[dict] | None, schemas: dict[str, dict]) -> list[dict]:
    """The calls of one message in order, with canonical arguments and what is wrong with them."""
    calls = [c for c in calls or () if c]
    order, circular = needs_first(calls)
    ids = [c["id"] for c in calls]
    out = []
    for place, i in enumerate(order):
        call, errors = calls[i], []
        if call["id"] is None or call["id"] in ids[:i]:
            errors.append("id: missing" if call["id"] is None else "id: repeated")
        errors += [f"needs: no call {n}" for n in call["needs"] or () if n not in ids]
        errors += ["needs: circular"] if i in circular else []
        arguments = call["arguments"]
        try:
            value = json.loads(arguments or "")
            arguments = canonical(value)
            errors += (schema_errors(value, {"type": "object"} | schemas[call["name"]]) if call["name"] in schemas
                       else [f"name: no tool {call['name']}"])
        except (ValueError, RecursionError):
            errors.append("arguments: no JSON")
        out.append({"call_id": call["id"], "name": call["name"], "arguments": arguments, "errors": [escape_halves(e) for e in errors], "place": place + 1})
    return out


def text_json(text: str) -> Column:
    """A text column as a JSON string or ``null``."""
    quoted = F.to_json(F.struct(F.col(text).alias("t")))  # {"t":"..."}
    return F.when(F.col(text).isNull(), "null").otherwise(quoted.substr(F.lit(6), F.length(quoted) - 6))


def link_answers(rows: DataFrame) -> DataFrame:
    """Calls with the ``text`` of their answer, and the answers left over, both with all their ``errors``.

    In the order of turns, the row after a call is its answer, if it is one.
    """
    none = F.array().cast("array<string>")
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    repeated = F.coalesce(F.array_contains("errors", "id: repeated"), F.lit(False))
    # Rows that can't be linked are spread over all tasks.
    same_id = (Window.partitionBy("conv_id", "call_id", F.when(~known, F.xxhash64("turn", "arguments", "text")))
               .orderBy(F.asc_nulls_first("turn"), "answers", repeated.desc(), F.desc("place"), "name", "arguments", "text"))
    rows = rows.select("*", F.lead(F.struct("answers", "turn", "text")).over(same_id).alias("next"),
                       F.lag("answers").over(same_id).alias("before"), F.min("answers").over(same_id).alias("uncalled"))
    answered = known & F.coalesce("next.answers", F.lit(False))
    again = known & ~repeated & ~F.coalesce("next.answers", F.lit(True)) & F.col("next.turn").eqNullSafe(F.col("turn"))
    of_call = F.concat(F.coalesce("errors", none), F.when(again, F.array(F.lit("id: repeated"))).otherwise(none),
                       F.when(answered, none).otherwise(F.array(F.lit("no answer"))))
    of_answer = F.array(F.when(known & ~F.col("uncalled"), "answer: repeated").otherwise("no call"))
    taken = F.col("answers") & known & ~F.coalesce("before", F.lit(True))
    return rows.where(~taken).select("conv_id", "turn", "call_id", "name", "arguments", "place",
                                     F.when(F.col("answers"), F.col("text")).when(answered, F.col("next.text")).alias("text"),
                                     F.when(F.col("answers"), of_answer).otherwise(of_call).alias("errors"))


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One ``line`` of JSON for each message and call, with ``conv_id``, ``turn``, ``place`` in the turn, and ``errors``."""
    prepare_workers(messages.sparkSession)

    @F.arrow_udf(CHECKED)
    def checked(calls: pa.Array) -> pa.Array:
        return pa.array([check_calls(c, schemas) for c in calls.to_pylist()],
                        pa.list_(pa.struct([("call_id", pa.string()), ("name", pa.string()), ("arguments", pa.string()),
                                            ("errors", pa.list_(pa.string())), ("place", pa.int32())])))

    none = F.array().cast("array<string>")
    answers_call = (F.col("role") == "tool") & F.col("call_id").isNotNull()
    said = messages.where(~F.coalesce(answers_call, F.lit(False))).select(
        "conv_id", "turn", F.lit(0).alias("place"), none.alias("errors"),
        F.concat(F.lit('{"content":'), text_json("text"), F.lit(',"role":'), text_json("role"), F.lit("}")).alias("line"))
    answers = messages.where(answers_call).select("conv_id", "turn", "call_id", "text", F.lit(True).alias("answers"))
    calls = (messages.where(F.size("calls") > 0).select("conv_id", "turn", F.explode(checked(F.col("calls"))).alias("call"))
             .select("conv_id", "turn", "call.*", F.lit(False).alias("answers")))
    linked = link_answers(calls.unionByName(answers, allowMissingColumns=True))
    fields = [("arguments", F.when(F.array_contains("errors", "arguments: no JSON"), text_json("arguments")).otherwise(F.col("arguments"))),
              ("id", text_json("call_id")), ("name", text_json("name")), ("result", text_json("text")), ("role", F.lit('"tool"'))]
    line = F.concat(*(x for i, (name, value) in enumerate(fields) for x in (F.lit(f'{"," if i else "{"}"{name}":'), F.coalesce(value, F.lit("null")))), F.lit("}"))
    return said.unionByName(linked.select("conv_id", "turn", F.coalesce("place", F.lit(0)).alias("place"), "errors", line.alias("line")))
