"""Conversations as training text, from a declarative template.

A finite-state machine over the roles checks the order of turns. Each turn becomes one piece
of text with the span that the loss covers. Control strings inside roles and texts are
escaped, so the formatted text reads back exactly.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are marked, which roles are learnt, and which role may follow which.

    A turn is written as ``begin role role_end text end``.
    """
    begin: str = "### "
    role_end: str = ": "
    end: str = " </turn>\n"
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})

    def escape(self, text: str, *more: str) -> str:
        """``text`` with a backslash before each backslash and each control string."""
        marks = "|".join(map(re.escape, ("\\", self.begin.strip(), self.end.strip(), *more)))
        return re.sub(f"(?={marks})", r"\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def write(self, role: str, text: str) -> tuple[str, int, int]:
        """A formatted turn, and where its text starts and ends."""
        head = self.begin + self.escape(role, self.role_end.strip()) + self.role_end
        body = self.escape(text)
        return head + body + self.end, len(head), len(head) + len(body)

    def read(self, formatted: str):
        """The turns ``(role, text)`` of formatted text."""
        def until(mark):
            return rf"((?:[^\\{re.escape(mark[0])}]++|\\.|(?!{re.escape(mark)}).)*+)"
        turn = re.compile(re.escape(self.begin) + until(self.role_end) + re.escape(self.role_end)
                          + until(self.end) + re.escape(self.end), re.DOTALL)
        at = 0
        while at < len(formatted):
            found = turn.match(formatted, at)
            if not found:
                raise ValueError(f"no turn at character {at}")
            yield self.unescape(found[1]), self.unescape(found[2])
            at = found.end()


def format_conversations(turns: DataFrame, template: Template = Template(),
                         id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per turn, in order within each conversation.

    Returns ``(id, formatted, loss_start, loss_end, in_order)``: the turn's text, the
    characters of it under the loss (none for roles that aren't learnt), and whether the role
    may follow the one before it. The pieces of a conversation joined are its formatted text;
    turns out of order are formatted too. Null roles and texts count as empty; null turn
    numbers come first, and turns of one number are ordered by role and text. A conversation
    is one sequence and passes through one task as a stream, never held as a whole.
    """
    def run(batches):
        conversation, state = None, START
        for batch in batches:
            rows = []
            for one, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (one,) != conversation:
                    conversation, state = (one,), START
                piece, start, end = template.write(role, text)
                learnt = role in template.learnt
                rows.append((one, piece, start if learnt else 0, end if learnt else 0,
                             role in template.follows.get(state, ())))
                state = role
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names) if rows else (
                    pa.RecordBatch.from_arrays([pa.array([], t) for t in kinds], names))

    names = ["id", "formatted", "loss_start", "loss_end", "in_order"]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
    return (turns.select(F.col(id_col).cast("bigint").alias("id"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"),
                         F.coalesce(text_col, F.lit("")).alias("text"))
            .repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .select("id", "role", "text")
            .mapInArrow(run, "id bigint, formatted string, loss_start int, loss_end int, "
                             "in_order boolean"))


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, counts and digests of what its formatted text reads back as.

    ``formatted`` comes from :func:`format_conversations`, whose order it relies on. Digests
    grow turn by turn, so a conversation of any length needs little memory.
    """
    def run(batches):
        held = None
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            out = []
            for one, group in groupby(rows, key=lambda r: r[0]):
                if held is None or held.id != one:
                    out += [held.row()] if held else []
                    held = _Digest(one)
                for row in group:
                    held.add(template, *row[1:])
            if out:
                yield _table(out)
        if held:
            yield _table([held.row()])

    return formatted.select("id", "formatted", "loss_start", "loss_end", "in_order").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
             "loss_sha256 string, formatted_chars bigint, in_order boolean")


class _Digest:
    def __init__(self, one: int | None):
        self.id, self.turns, self.loss_chars, self.chars, self.in_order = one, 0, 0, 0, True
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, template: Template, piece: str, start: int, end: int, in_order: bool) -> None:
        for role, text in template.read(piece):
            self.all.update(f"{role}\n{text}\n".encode())
            self.turns += 1
        learnt = template.unescape(piece[start:end])
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.chars += len(piece)
        self.in_order &= in_order

    def row(self) -> tuple:
        return (self.id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars, self.in_order)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
             "in_order"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
