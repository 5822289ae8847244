"""Jobs over chat messages with tool calls.

``tool_conversations (message_id, conv_id, turn, role, text, tool_calls, tool_call_id)``
may deliver a message more than once; rows with one ``message_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import tables

CALL = ["message_id", "call_no", "call_id", "name", "arguments"]


def conversation_tool_calls(messages: DataFrame) -> DataFrame:
    """Every tool call with each of its answers, or with nulls if it has none.

    An id may be used again, even within one message.  An answer belongs to the latest call
    with its id in earlier messages of its conversation; without such a call it is left out.

    Calls and answers meet in one sorted pass over each id of a conversation, so an id that every
    message uses again doesn't pair all its calls with all its answers.  Calls without an id can't be answered and skip it.
    """
    once = messages.dropDuplicates(["message_id"])
    entries = (once.select("conv_id", "message_id", F.posexplode("tool_calls").alias("at", "call")).where("call is not null")
               .select("conv_id", "message_id", (F.col("at") + 1).alias("call_no"), F.col("call.id").alias("call_id"),
                       "call.name", "call.arguments"))
    calls = entries.select("conv_id", "call_id", "message_id", "call_no", F.struct(*CALL).alias("call"), F.lit(None).cast("string").alias("answer"))
    answers = (once.where("tool_call_id is not null")
               .select("conv_id", F.col("tool_call_id").alias("call_id"), "message_id", F.lit(0).alias("call_no"),
                       F.lit(None).cast(calls.schema["call"].dataType).alias("call"), F.col("text").alias("answer")))
    # An answer comes before the calls of its own message, which it can't belong to.
    order = Window.partitionBy("conv_id", "call_id").orderBy("message_id", "call_no")
    is_answer = F.col("call").isNull()
    linked = (calls.where("call_id is not null").union(answers)
              .select("conv_id", is_answer.alias("is_answer"), F.lead(is_answer).over(order).alias("answered"),
                      F.last("call", ignorenulls=True).over(order).alias("call"), F.col("message_id").alias("answer_id"), "answer")
              .where("call is not null and (is_answer or answered is not true)")
              .select("conv_id", "call.*", F.when(F.col("is_answer"), F.col("answer_id")).alias("answer_id"), "answer"))
    nothing = F.lit(None).cast("bigint").alias("answer_id"), F.lit(None).cast("string").alias("answer")
    return linked.union(entries.where("call_id is null").select("conv_id", *CALL, *nothing))


def run_conversation_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    return conversation_tool_calls(tables.load(spark, folder, "tool_conversations"))


CONVERSATION_TOOL_CALLS_SQL = """
WITH messages AS (SELECT DISTINCT ON (message_id) * FROM tool_conversations),
numbered AS (SELECT conv_id, message_id, tool_calls, unnest(range(1, len(tool_calls) + 1)) AS call_no FROM messages),
calls AS (
  SELECT conv_id, message_id, CAST(call_no AS INTEGER) AS call_no, tool_calls[call_no].id AS call_id,
         tool_calls[call_no].name AS name, tool_calls[call_no].arguments AS arguments
  FROM numbered WHERE tool_calls[call_no] IS NOT NULL
), answers AS (
  SELECT a.message_id AS answer_id, a.text AS answer, c.message_id, c.call_no
  FROM messages a JOIN calls c ON c.conv_id = a.conv_id AND c.call_id = a.tool_call_id AND c.message_id < a.message_id
  QUALIFY row_number() OVER (PARTITION BY a.message_id ORDER BY c.message_id DESC, c.call_no DESC) = 1
)
SELECT c.*, answer_id, answer FROM calls c LEFT JOIN answers USING (message_id, call_no)"""
