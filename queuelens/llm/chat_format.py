"""Format conversations as training text with a loss flag per segment.

A declarative template gives the text around each turn and names the roles that
are trained on.  Control strings inside roles and texts are escaped, so the
formatted text can always be read back.  A finite-state machine over roles says
whether the turns of a conversation follow one another as they should.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Text around turns, trained roles, and the role order.

    ``transitions`` maps a state to the roles allowed next; the state after a
    turn is its role, and ``start`` is the state before the first.  ``accepted``
    are the states in which a conversation may end.  Every mark must begin with
    ``control``, which escaped text never holds.
    """

    control: str = "<|"
    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_role|>"
    turn_end: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    transitions: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    accepted: tuple[str, ...] = ("assistant",)


def _escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash, then break up each control string with a single one."""
    control = template.control
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))


def _unescape(text: Column, template: ChatTemplate) -> Column:
    control = template.control
    return F.replace(F.replace(text, F.lit(f"{control[0]}\\{control[1:]}"), F.lit(control)), F.lit("\\\\"), F.lit("\\"))


def _next_state(state: Column, role: Column, template: ChatTemplate) -> Column:
    """The state after a turn; ``error`` is never left."""
    allowed = F.lit(False)
    for before, roles in template.transitions.items():
        allowed = allowed | ((state == before) & role.isin(*roles))
    return F.when(allowed, role).otherwise("error")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` is an array of (``text``, ``loss``) that make up the formatted
    text; ``in_order`` is false where the roles break the template's order.  Turns
    are taken by ``turn`` (NULL first), ties by role and text, repeated rows each.
    NULL roles and texts count as empty.  All turns of one conversation meet in
    one row, as its text is one training example.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    end_state = F.aggregate("turns", F.lit("start"), lambda state, t: _next_state(state, t["role"], template))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), _escape(t["role"], template), F.lit(template.role_end))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(_escape(t["text"], template).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.turn_end).alias("text"), F.lit(False).alias("loss")),
        )

    return whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), end_state.isin(*template.accepted).alias("in_order"))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Turns and trained text read from formatted conversations.

    Adds ``formatted`` (the whole text), ``turns`` (array of ``role`` and
    ``text``, unescaped) and ``trained`` (text under the loss flag, unescaped).
    """
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    under_loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"], template))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.role_end, 1)
        text = F.substring_index(F.substring_index(part, template.role_end, -1), template.turn_end, 1)
        return F.struct(_unescape(role, template).alias("role"), _unescape(text, template).alias("text"))

    parts = F.split("formatted", F.concat(F.lit("\\Q"), F.lit(template.turn_start), F.lit("\\E")))
    read = formatted.withColumn("formatted", joined)
    return read.withColumn("turns", F.transform(F.slice(parts, 2, F.size(parts)), turn)).withColumn("trained", F.array_join(under_loss, ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of all conversations, read back from their formatted text."""
    read = read_back(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
