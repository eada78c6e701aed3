"""Render conversations for training, once from the view of every participant."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import small_batches

START, END = "<|im_start|>", "<|im_end|>"
PART_TURNS = 64
CONTEXT_ROLES = ("system",)


def _plain(text: str) -> str:
    """Text in which nothing reads as one of the template's own marks."""
    return text.replace("<|", "< |")


def render_view(turns: list[dict], speaker: str, context: tuple[str, ...] = CONTEXT_ROLES) -> tuple[str, list[dict]]:
    """The turns as one text, with ``speaker`` as the assistant, and the character spans to learn from.

    Others are users with their names; context roles stay what they are. A
    span covers what the speaker says and the mark that ends the turn.
    """
    parts, spans, at = [], [], 0
    for turn in turns:
        role, said = turn["role"] or "", _plain(turn["text"] or "")
        if turn["role"] == speaker:
            head = f"{START}assistant\n"
            spans.append({"start": at + len(head), "stop": at + len(head) + len(said) + len(END)})
        else:
            head = f"{START}{role}\n" if role in context else f"{START}user name={_plain(' '.join(role.split())) or 'unknown'}\n"
        parts.append(f"{head}{said}{END}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def rotate_views(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 context: tuple[str, ...] = CONTEXT_ROLES) -> DataFrame:
    """Every conversation from every participant's view: (conversation, speaker, part, text, learn_spans).

    A dialogue is rendered in parts of up to 64 turn numbers, in order, so a
    very long one is spread over many tasks; its parts joined give the whole.
    Turns are ordered by number, then role and text; a turn without a number
    comes first, exactly repeated rows count once, and a missing text is empty.
    A turn without a role belongs to an unknown user, who has no view of their
    own, nor have the context roles. Further columns are ignored.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.struct(
        F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("said"))
    parts = (rows.groupBy("conversation", F.coalesce(F.floor(F.col("said.turn") / PART_TURNS), F.lit(-1)).cast("bigint").alias("part"))
             .agg(F.array_sort(F.collect_set("said")).alias("turns")))
    speakers = (rows.select(F.col("conversation").alias("_of"), F.col("said.role").alias("speaker"))
                .where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*context)).distinct())

    kind = pa.struct([("text", pa.string()), ("learn_spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
    small_batches()

    @F.arrow_udf("struct<text:string,learn_spans:array<struct<start:bigint,stop:bigint>>>")
    def view(turns: pa.Array, speakers: pa.Array) -> pa.Array:
        rendered = (render_view(some.as_py(), speaker.as_py(), context) for some, speaker in zip(turns, speakers))
        return pa.array([{"text": text, "learn_spans": spans} for text, spans in rendered], kind)

    return (parts.join(speakers, F.col("conversation").eqNullSafe(F.col("_of")))
            .select(F.col("conversation").alias(conversation), "speaker", "part", view("turns", "speaker").alias("view"))
            .select(conversation, "speaker", "part", "view.*"))


def conversation_views(spark, folder: str) -> DataFrame:
    """All conversations, rendered once for each participant as the assistant."""
    return rotate_views(spark.read.parquet(f"{folder}/conversations.parquet"))
