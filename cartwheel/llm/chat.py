"""Formatting conversations for training: turn order, text segments and loss flags.

A template declares the roles, which role may follow which, the marks around
a turn and the roles whose text counts towards the loss.  A finite-state
machine whose state is the last role checks the order of turns; a turn out of
order is formatted all the same and flagged.

Marks that occur inside a text or a role name are escaped with a backslash, so
the formatted text can be read back without loss.

Turns are ordered by turn number, nulls first, then by role and text.  Null
text and null role are formatted as empty.  Rows with a null conversation id
form one conversation.  Rows stream through sorted partitions; no conversation
is held in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, ordered and weighted."""

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"
    after_turn: str = "\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each role; ``None`` stands for the start.
    follows: dict[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end)


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` with a backslash before each backslash and each control string."""
    marks = "|".join(re.escape(c) for c in (ESCAPE, *template.controls))
    return F.regexp_replace(text, f"({marks})", r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def allowed_turn(role: Column, previous: Column, template: ChatTemplate) -> Column:
    """Whether the machine may step from the previous role (null at the start) to this one."""
    steps = [
        (previous.isNull() if before is None else previous == before) & role.isin(*after)
        for before, after in template.follows.items()
    ]
    allowed = F.lit(False)
    for step in steps:
        allowed = allowed | F.coalesce(step, F.lit(False))
    return allowed


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: its place, whether it is in order, and its text segments.

    ``segments`` holds the mark before the text, the escaped text and the mark
    after it, each with the flag that says whether it counts towards the loss.
    Joined over the turns of a conversation they are its formatted text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    start = F.concat(F.lit(template.turn_start), escaped(role, template), F.lit(template.role_end))
    end = F.lit(template.turn_end + template.after_turn)
    return turns.select(
        "conv_id",
        F.row_number().over(order).alias("position"),
        allowed_turn(role, F.lag(role).over(order), template).alias("in_order"),
        F.array(
            segment(start, F.lit(False)),
            segment(escaped(text, template), role.isin(*template.loss_roles)),
            segment(end, F.lit(False)),
        ).alias("segments"),
    )


SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, turns_in_order boolean"
)


class ConversationDigest:
    """What is read back from the formatted turns of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars, self.in_order = conv_id, 0, 0, 0, True
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, turn: re.Match, segments: list[dict], in_order: bool) -> None:
        role, text = unescaped(turn["role"]), unescaped(turn["text"])
        learnt = "".join(unescaped(s["text"]) for s in segments if s["loss"])
        self.turns += 1
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.chars += len(turn[0])
        self.in_order = self.in_order and in_order

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.turns,
            "turns_sha256": self.all.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.chars,
            "turns_in_order": self.in_order,
        }


def digest_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation: turn count and digests of the texts read back from ``format_turns``."""
    part = r"(?:\\.|[^\\])*?"
    turn_of = re.compile(
        re.escape(template.turn_start)
        + f"(?P<role>{part})"
        + re.escape(template.role_end)
        + f"(?P<text>{part})"
        + re.escape(template.turn_end + template.after_turn),
        re.DOTALL,
    )
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
        + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("turns_in_order", pa.bool_())]
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["position"] == 1:
                    if current:
                        done.append(current.row())
                    current = ConversationDigest(row["conv_id"])
                turn = turn_of.fullmatch("".join(s["text"] for s in row["segments"]))
                current.add(turn, row["segments"], row["in_order"])
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=schema)

    # format_turns leaves each conversation in one partition, in order; the sort is only stated again.
    return formatted.sortWithinPartitions("conv_id", "position").mapInArrow(digests, SUMMARY)
