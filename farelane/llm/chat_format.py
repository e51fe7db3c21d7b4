"""Chat conversations as training text with a loss flag for every piece.

A template declares how each role's turn opens and closes and whether its text is
trained on. A finite-state machine over the roles says whether turns follow each
other as they should. Control strings inside texts are escaped, so the formatted
conversation can always be read back.

A null text or role is empty. Turns are ordered by turn, then role and text; rows
without a conversation id form one conversation. Conversations whose turns are out
of order are formatted as well and flagged. An empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Role to (opening, closing, trained on); other roles are named between ``other`` and ``named``."""

    turns: dict[str, tuple[str, str, bool]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>", False),
        "user": ("[INST]", "[/INST]", False),
        "assistant": ("<s>", "</s>", True),
    })
    other: str = "<role>"
    named: str = "<text>"
    closing: str = "</role>"
    #: State to the roles that may follow it and the state that each leads to.
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "asked", "user": "answering"},
        "asked": {"user": "answering"},
        "answering": {"assistant": "asked"},
    })

    @property
    def controls(self) -> list[str]:
        return [c for opening, closing, _ in self.turns.values() for c in (opening, closing)] + [self.other, self.named, self.closing]


LLAMA_STYLE = ChatTemplate()


def escape(text: Column, template: ChatTemplate) -> Column:
    """``text`` without any control string: their first character gets a backslash behind it, as does every backslash."""
    starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls)
    return F.regexp_replace(F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE * 2)), f"({starts})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def turn_order_state(roles: Column, template: ChatTemplate) -> Column:
    """The state after all ``roles``; ``invalid`` once a role may not follow."""
    steps = {f"{state} {role}": then for state, next_roles in template.order.items() for role, then in next_roles.items()}
    table = F.create_map(*[F.lit(x) for pair in steps.items() for x in pair])
    step = lambda state, role: F.coalesce(F.try_element_at(table, F.concat(state, F.lit(" "), role)), F.lit("invalid"))
    return F.aggregate(roles, F.lit("start"), step)


def format_conversations(
    rows: DataFrame, template: ChatTemplate = LLAMA_STYLE,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: conv_id, ``segments`` of (text, loss) and whether the turns are in order.

    The segments' texts, put in a row, are the formatted conversation.
    """
    empty = F.lit("")
    turn = F.struct(
        rows[turn_col].alias("turn"), F.coalesce(rows[role_col], empty).alias("role"), F.coalesce(rows[text_col], empty).alias("text")
    )
    grouped = rows.select(rows[id_col].alias("conv_id"), turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        text = escape(t["text"], template)
        out = F.array(
            piece(F.concat(F.lit(template.other), escape(t["role"], template), F.lit(template.named)), False),
            piece(text, False), piece(F.lit(template.closing), False),
        )
        for role, (opening, closing, loss) in template.turns.items():
            out = F.when(t["role"] == role, F.array(piece(F.lit(opening), False), piece(text, loss), piece(F.lit(closing), False))).otherwise(out)
        return out

    last = turn_order_state(F.transform("turns", lambda t: t["role"]), template)
    return grouped.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), (last == "asked").alias("in_order")
    )


def formatted_text(segments: str | Column = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = LLAMA_STYLE) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    openings = [*[t[0] for t in template.turns.values()], template.other]
    pieces = F.filter(F.split(formatted, "|".join(f"(?={re.escape(o)})" for o in openings)), lambda p: p != "")

    def turn(p: Column) -> Column:
        inside = lambda text, opening, closing: unescape(F.substring(text, F.lit(len(opening) + 1), F.length(text) - len(opening) - len(closing)))
        role = F.substring_index(p, template.named, 1)
        text = F.substring(p, F.length(role) + 1, F.length(p))
        out = F.struct(inside(role, template.other, "").alias("role"), inside(text, template.named, template.closing).alias("text"))
        for name, (opening, closing, _) in template.turns.items():
            out = F.when(p.startswith(opening), F.struct(F.lit(name).alias("role"), inside(p, opening, closing).alias("text"))).otherwise(out)
        return out

    return F.transform(pieces, turn)


def trained_text(segments: str | Column = "segments") -> Column:
    """All text under the loss mask, unescaped, nothing between its pieces."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(rows: DataFrame, template: ChatTemplate = LLAMA_STYLE) -> DataFrame:
    """Formats all conversations and reads each back: its turns, its trained text and its length."""
    whole = format_conversations(rows, template).select("conv_id", formatted_text().alias("formatted"), trained_text().alias("trained"), "in_order")
    whole = whole.withColumn("turns", read_turns(F.col("formatted"), template))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "in_order",
    )
