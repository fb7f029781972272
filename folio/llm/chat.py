"""Format conversations as training text with a loss mask.

A declarative template names the strings that mark turns, the allowed order of roles and
the roles that are trained on. All work is done by DataFrame expressions. Marks that occur
inside texts are escaped, so that a formatted conversation can always be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, ordered and trained on.

    ``transitions`` is a finite-state machine over roles: the roles that may follow each
    role, and ``start`` for the first turn. A conversation is valid if it follows them and
    ends with a role of ``last_roles``.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)
    last_roles: tuple[str, ...] = ("assistant",)
    transitions: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})

    def __post_init__(self):
        for mark in self.marks:
            overlaps = any(mark[:k] == mark[-k:] for k in range(1, len(mark)))
            if len(mark) < 2 or "\\" in mark or overlaps:
                raise ValueError(f"a mark needs two characters, no backslash and must not "
                                 f"overlap itself: {mark!r}")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: Column) -> Column:
        """Double each backslash, then break each mark with one after its first character."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for mark in self.marks:
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _state(roles: Column, template: ChatTemplate) -> Column:
    """The state after all turns: the last role, or ``invalid``."""
    allowed = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(role).alias("role"))
                        for before, after in template.transitions.items() for role in after])
    step = lambda state, role: F.when(
        F.array_contains(allowed, F.struct(state.alias("before"), role.alias("role"))), role
    ).otherwise(INVALID)
    return F.aggregate(roles, F.lit(START), step)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``valid``.

    ``segments`` is an array of (``text``, ``loss``); joined, the texts are the formatted
    conversation, and ``loss`` marks what a model is trained on. Rows (``conv_id``,
    ``turn``, ``role``, ``text``) are ordered by turn, then role and text; repeated rows are
    turns of their own; null roles and texts count as empty. ``valid`` tells whether the
    roles follow the template; invalid conversations are formatted all the same.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = (conversations.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("t"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    silent = F.lit(False)
    parts = lambda t: F.array(
        segment(F.concat(F.lit(template.turn_start), template.escape(t["role"]),
                         F.lit(template.text_start)), silent),
        segment(template.escape(t["text"]), t["role"].isin(*template.trained_roles)),
        segment(F.lit(template.turn_end), silent))
    return turns.select(
        "conv_id", F.flatten(F.transform("turns", parts)).alias("segments"),
        _state(F.col("turns.role"), template).isin(*template.last_roles).alias("valid"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(segments["text"], "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of (``role``, ``text``)."""
    pieces = F.split(text, re.escape(template.turn_end))
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        inner = F.substr(piece, F.lit(len(template.turn_start) + 1))
        return F.struct(
            template.unescape(F.substring_index(inner, template.text_start, 1)).alias("role"),
            template.unescape(F.substring_index(inner, template.text_start, -1)).alias("text"))

    return F.transform(turns, turn)


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, as it was before formatting."""
    trained = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(trained, lambda s: template.unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame,
                         template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations and sum up what can be read back from the result.

    Per conversation: the number of turns, a SHA-256 of all roles and texts, length and
    SHA-256 of the text under the loss mask, and the formatted length in characters.
    """
    formatted = (format_conversations(conversations, template)
                 .select("conv_id", "valid", formatted_text(F.col("segments")).alias("formatted"),
                         trained_text(F.col("segments"), template).alias("trained"))
                 .withColumn("turns", read_turns(F.col("formatted"), template)))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return formatted.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")
