"""Build training samples from group conversations, with each participant in turn as the assistant.

Only built-in functions are used. The text of a typical conversation is shuffled once, before it is exploded into
one row per participant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.llm.expressions import let, running, span, text_digest, sanitize_text
from millwright.llm.tables import materialize_with_row_id, with_offsets
from millwright.operators.lookups import LookupTable

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``{opening}{role}``, `` name={name}`` for a user, a newline, the text and ``{closing}``.

    A newline follows each message. Special tokens should begin with ``<|``, which is escaped to ``< |`` in names
    and texts so that a speaker cannot inject a turn.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def header(self, message: Column) -> Column:
        name = F.concat(
            F.lit(" name="),
            F.regexp_replace(_escape_special_tokens(message["name"]), r"\s", "_"),
        )
        return F.concat_ws("", F.lit(self.opening), message["role"], name, F.lit("\n"))

    def render(self, message: Column) -> Column:
        return F.concat(
            self.header(message),
            _escape_special_tokens(message["content"]),
            F.lit(self.closing + "\n"),
        )


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system: str = "system",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    The participant's turns become ``assistant`` messages, other participants' turns become named ``user`` messages,
    and the ``system`` speaker's turns remain system messages. The result has the conversation id, ``perspective``,
    ``part``, ``messages``, the rendered ``text`` and ``loss_spans``: the code point ranges to train on, which cover
    the assistant's content and closing token.

    By default a row holds the whole conversation, regardless of length, and ``part`` is 0. For conversations too
    long for one training sample, ``part_turns`` splits them into parts of that many turns, distributed across tasks.
    Each later part is prefixed with the first part's system turns and rendered only for its own speakers.

    Turns are ordered by number (nulls last), then by speaker and text hash. Duplicate rows are kept as separate
    turns. Null text is treated as empty, a null speaker becomes ``unknown``, and rows with a null conversation id
    form one conversation. A conversation with only system turns gets a null perspective and no loss spans. Text is
    never truncated, empty input produces no rows, and no other columns are read or returned.
    """
    sort_key = F.struct(
        column(turn).isNull().alias("unnumbered"),
        column(turn).alias("turn"),
        F.coalesce(column(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_digest(text).alias("digest"),
    )
    turns_df = turns.select(
        column(conversation).alias("id"),
        sort_key.alias("said"),
        sanitize_text(text).alias("text"),
    )
    parts = (
        _group_whole_conversations(turns_df)
        if part_turns is None
        else _group_conversation_parts(turns_df, system, part_turns)
    )
    participants = F.array_remove(F.array_distinct("turns.said.speaker"), system)

    def to_message(turn_struct: Column) -> Column:
        name = turn_struct["said"]["speaker"]
        role = (
            F.when(name == system, "system")
            .when(name == F.col("perspective"), "assistant")
            .otherwise("user")
        )
        return F.struct(
            role.alias("role"),
            F.when(role == "user", name).alias("name"),
            turn_struct["text"].alias("content"),
        )

    perspectives = parts.withColumn("perspective", F.explode_outer(participants))
    transcripts = perspectives.withColumn("messages", F.transform("turns", to_message))
    return transcripts.withColumn(
        "rendered", F.transform("messages", lambda message: template.render(message))
    ).select(
        F.col("id").alias(conversation),
        "perspective",
        "part",
        "messages",
        F.array_join("rendered", "").alias("text"),
        _loss_spans(F.col("messages"), F.col("rendered"), template).alias("loss_spans"),
    )


def _group_whole_conversations(turns_df: DataFrame) -> DataFrame:
    return _collect_turns(turns_df.withColumn("part", F.lit(0).cast("bigint")))


def _group_conversation_parts(
    turns_df: DataFrame, system: str, part_turns: int
) -> DataFrame:
    """Group turns into parts. Long conversations are numbered across range partitions to avoid data skew."""
    if part_turns < 1:
        raise ValueError("A part needs at least one turn")
    long_ids = LookupTable.of(
        turns_df.groupBy("id").count().filter(F.col("count") > part_turns).select("id")
    )
    materialized = materialize_with_row_id(
        long_ids.join(turns_df, ["id"], "left_semi", null_safe=True)
    )
    numbered = with_offsets(materialized, ["id", "said", "serial"], place=F.lit(1))
    start_offsets = LookupTable.of(
        numbered.groupBy("id").agg(F.min("place").alias("first"))
    )
    assigned = start_offsets.join(numbered, ["id"], "left", null_safe=True)
    assigned = assigned.withColumn("part", F.expr(f"(place - first) div {part_turns}"))

    system_turns = _collect_turns(
        assigned.filter((F.col("part") == 0) & (F.col("said.speaker") == system))
    )
    prompts = LookupTable.of(system_turns.select("id", F.col("turns").alias("prompt")))
    dialogue_parts = _collect_turns(assigned).filter(
        F.exists("turns.said.speaker", lambda name: name != system)
    )
    parts = prompts.join(dialogue_parts, ["id"], "left", null_safe=True)
    turns_with_prompt = F.coalesce(
        F.when(F.col("part") > 0, F.concat("prompt", "turns")), "turns"
    )
    short_conversations = _group_whole_conversations(
        long_ids.join(turns_df, ["id"], "left_anti", null_safe=True)
    )
    return short_conversations.unionByName(
        parts.select("id", "part", turns_with_prompt.alias("turns"))
    )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy("id", "part").agg(
        F.sort_array(F.collect_list(F.struct("said", "text"))).alias("turns")
    )


def _loss_spans(messages: Column, rendered: Column, template: ChatTemplate) -> Column:
    def build_assistant_spans(offsets: Column) -> Column:
        body_spans = F.transform(
            messages,
            lambda message, i: span(
                offsets[i] + F.length(template.header(message)), offsets[i + 1] - 1
            ),
        )
        return F.filter(body_spans, lambda _, i: messages[i]["role"] == "assistant")

    return let(
        running(F.transform(rendered, lambda message: F.length(message))),
        build_assistant_spans,
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))
