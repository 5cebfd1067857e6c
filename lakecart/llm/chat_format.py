"""Formatting conversations for training, with a loss flag per text segment.

A template declares the marks around a turn, which roles may follow which,
and whose text counts towards the loss.  Each conversation is folded turn by
turn through the template's state machine and comes out as an ordered list of
text segments, each with its loss flag; joined, the segments are the training
text.

Texts cannot forge a mark: a backslash is put between ``<`` and ``|`` wherever
a text has the two together (one more where backslashes stand between them
already), and taken out again on reading.  Escaped text therefore never holds
``<|``, and every text survives the round trip.

Defined results: rows are ordered by turn, then role and text; NULL turn
numbers come first; NULL text and role count as empty; repeated rows are
turns of their own; rows with a NULL conversation id form one conversation;
a conversation that breaks the turn order is formatted all the same, with
``first_bad_turn`` naming the place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, turn order and loss rule of a chat format.

    ``turn_open`` and ``turn_close`` must begin with ``<|``.
    ``follows`` maps a role (or ``start``) to the roles that may come next;
    ``final`` holds the roles a conversation may end with.
    """

    turn_open: str = "<|im_start|>"
    turn_close: str = "<|im_end|>\n"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("user", "assistant")
    loss_roles: tuple[str, ...] = ("assistant",)

    def steps(self) -> list[str]:
        return [f"{a}>{b}" for a, after in self.follows.items() for b in after]


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """Text in which ``<|`` no longer occurs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    # A role ends at the first line feed, so one inside it is written as "<|"-free text too.
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``text``, ``n_turns``, ``first_bad_turn``.

    ``segments`` is an array of ``(text, loss)``; ``text`` joins it.
    ``first_bad_turn`` is the 0-based place of the first turn out of order,
    ``n_turns`` when only the end is wrong, and NULL for a valid conversation.
    """
    filled = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("t"),
    )
    chats = filled.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.turn_open), _escape_role(t.role), F.lit("\n")), no),
                segment(escape(t.text), t.role.isin(*template.loss_roles)),
                segment(F.lit(template.turn_close), no),
            ),
        )
    )

    # The state is the last role; the machine stops at the first step the template does not list.
    start = F.struct(F.lit(START).alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))
    walked = F.aggregate(
        "turns",
        start,
        lambda s, t: F.struct(
            t.role.alias("role"),
            (s["at"] + 1).alias("at"),
            F.coalesce(
                s["bad"], F.when(~F.concat_ws(">", s["role"], t.role).isin(*template.steps()), s["at"])
            ).alias("bad"),
        ),
        lambda s: F.coalesce(s["bad"], F.when(~s["role"].isin(*template.final), s["at"])),
    )
    return chats.select(
        "conv_id",
        segments.alias("segments"),
        F.size("turns").cast("long").alias("n_turns"),
        walked.alias("first_bad_turn"),
    ).select(
        "conv_id",
        "segments",
        F.array_join(F.transform("segments", lambda s: s.text), "").alias("text"),
        "n_turns",
        "first_bad_turn",
    )


def read_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """The ``(role, text)`` turns that a formatted text holds, as they were before formatting."""
    pieces = F.split(text, r"\Q" + template.turn_close + r"\E", -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(template.turn_open) + 1))
        cut = F.instr(body, "\n")
        return F.struct(
            _unescape_role(F.substr(body, F.lit(1), cut - 1)).alias("role"),
            unescape(F.substr(body, cut + 1)).alias("text"),
        )

    return F.transform(turns, turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def chat_digests(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Lengths and digests of what each formatted conversation says, read back from it.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed per turn), ``loss_chars``, ``loss_sha256``, ``formatted_chars``
    and ``first_bad_turn``.
    """
    read = formatted.select(
        "conv_id",
        read_turns(F.col("text"), template).alias("turns"),
        loss_text(F.col("segments")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
        "first_bad_turn",
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "first_bad_turn",
    )
