"""Conversations as training text, with a loss flag for each segment.

A :class:`ChatTemplate` declares the marks around each turn, the roles whose
text is learned, and a finite-state machine of the allowed turn orders. All
work is in DataFrame expressions: a conversation's turns are gathered in one
row, checked by folding the state machine over their roles, and emitted as
segments. Strings of the template that occur inside a text are escaped, so
the turns can be read back from the formatted text alone.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``begin`` + role + ``after_role`` + text + ``end``.

    ``turns`` maps each state to the roles that may come next; a role is
    also the state after it, and the first state is "". ``final`` are the
    states in which a conversation may end. ``begin`` and ``end`` must hold
    no backslash, which escapes them.
    """

    begin: str = "### "
    after_role: str = ": "
    end: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    turns: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)


def _escape(text: Column, *controls: str) -> Column:
    """``text`` with a backslash in each control string, before its last
    character, and each backslash doubled."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    for control in controls:
        head, last = control[:-1], control[-1]
        behind = f"(?<={re.escape(head)})" if head else ""
        text = F.regexp_replace(text, behind + re.escape(last), r"\\" + ("\\" + last if last in "$\\" else last))
    return text


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text):

    * ``segments``: array of (text, loss); joined, they are the formatted
      text. Only the texts of learned roles have the loss flag.
    * ``valid``: whether the roles follow the template's state machine.

    Turns go by turn, then role, then text, NULLs first; repeated rows are
    turns of their own. A NULL role or text is empty; NULL conv_ids are one
    conversation. Invalid conversations are formatted too. A conversation is
    one row, so it must fit a task's memory.
    """
    template = template or ChatTemplate()
    controls = (template.begin.strip(), template.end.strip())
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            text.alias("text"),
            F.concat(F.lit(template.begin), _escape(role, *controls, template.after_role.strip()), F.lit(template.after_role)).alias("head"),
            _escape(text, *controls).alias("body"),
        ).alias("t"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    allowed = [F.lit(f"{state}\n{role}") for state, roles in template.turns.items() for role in roles]
    state = F.aggregate(
        "turns",
        F.lit(""),
        # A state that no role names stands for a wrong turn, and stays.
        lambda state, t: F.when(F.concat(state, F.lit("\n"), t["role"]).isin(allowed), t["role"]).otherwise(F.lit("\n")),
    )
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(t["head"].alias("text"), F.lit(False).alias("loss")),
                F.struct(t["body"].alias("text"), t["role"].isin(*template.learned).alias("loss")),
                F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return chats.select("conv_id", segments.alias("segments"), state.isin(*template.final).alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The unescaped text under the loss flags, nothing between the segments."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    template = template or ChatTemplate()
    parts = F.split(formatted, re.escape(template.end))
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)  # nothing follows the last end
    # The first unescaped mark after the role ends it.
    mark = template.after_role
    role = f"(?s)^{re.escape(template.begin)}(.*?(?<!\\\\)(?:\\\\\\\\)*){re.escape(mark)}"

    def turn(part: Column) -> Column:
        head = F.regexp_extract(part, role, 1)
        text = part.substr(F.length(head) + len(template.begin) + len(mark) + 1, F.length(part))
        return F.struct(_unescape(head).alias("role"), _unescape(text).alias("text"))

    return F.transform(parts, turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of every formatted conversation, taken from the
    formatted text and its loss flags."""
    chats = format_chats(turns).withColumn("text", formatted_text(F.col("segments")))
    chats = chats.select("conv_id", "valid", "text", read_turns(F.col("text")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every stored conversation."""
    return chat_digests(read_table(spark, data_dir, "conversations"))
