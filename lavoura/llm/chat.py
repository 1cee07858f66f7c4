"""Chat formatting: turns to training text with a loss mask, and back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which turns may follow each other, and which texts are learned.

    A turn reads: head, role, colon, text, foot. Backslashes and the strings head and foot inside a role or text get a
    backslash before them, and so does the colon inside a role, so the marked text gives back every turn.
    """

    head: str = "### "
    colon: str = ": "
    foot: str = " </turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def escape(self, text: str, *more: str) -> str:
        """text with a backslash before every control string."""
        return re.sub("|".join(map(re.escape, ("\\", *self.controls, *more))), lambda m: "\\" + m[0], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Pieces of one marked turn, each with its loss flag."""
        return [(self.head + self.escape(role, ":") + self.colon, False), (self.escape(text), role in self.learned), (self.foot, False)]

    def read_turn(self, marked: str) -> tuple[str, str]:
        """Role and text of one marked turn."""
        found = re.fullmatch(re.escape(self.head) + r"((?:\\.|[^\\:])*)" + re.escape(self.colon) + r"(.*)" + re.escape(self.foot), marked, re.S)
        if not found:
            raise ValueError(f"not a turn: {marked[:80]!r}")
        return self.unescape(found[1]), self.unescape(found[2])

    def unescape(self, text: str) -> str:
        """text as it was before escape()."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Segments of every conversation: conv_id, turn_no, part, segment, loss, in_order.

    turns has conv_id, turn, role and text; other columns are ignored. Turns go by turn, ties by role and text, nulls
    first, and turn_no counts them from 0. A null role or text counts as empty. Rows without a conv_id are one conversation. in_order is
    false for a turn whose role may not follow the one before by the template; the turn is still written.

    Each conversation is one stream of sorted rows: a task keeps the role and place of the last turn, never a
    whole conversation, however long it is.
    """
    template = template or ChatTemplate()

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state, place = object(), "", 0
        for part in parts:
            out = []
            for conv, role, text in zip(part["conv_id"].astype("Int64").tolist(), part["role"].tolist(), part["text"].tolist(), strict=True):
                conv = None if conv is pd.NA else conv
                if conv != last:
                    last, state, place = conv, template.start, 0
                allowed = role in template.follows.get(state, ())
                out += [(conv, place, k, segment, loss, allowed) for k, (segment, loss) in enumerate(template.segments(role, text))]
                state, place = role, place + 1
            yield pd.DataFrame(out, columns=["conv_id", "turn_no", "part", "segment", "loss", "in_order"]).astype({"conv_id": "Int64"})

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(write, "conv_id long, turn_no long, part int, segment string, loss boolean, in_order boolean")


def chat_digests(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row for each conversation, read back from what format_chats() returned, in its order.

    n_turns; turns_sha256 of role, newline, text, newline for each turn; loss_chars and loss_sha256 of the unescaped text under
    the loss mask; formatted_chars; n_out_of_order turns. Hashes grow segment by segment, so memory is that of one turn.
    """
    template = template or ChatTemplate()

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, row, marked = object(), None, []
        finish = lambda r: (r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5], r[6])
        frame = lambda rows: pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_out_of_order"]).astype({"conv_id": "Int64"})
        for part in parts:
            out = []
            for conv, segment, loss, in_order in zip(part["conv_id"].astype("Int64").tolist(), part["segment"], part["loss"], part["in_order"], strict=True):
                conv = None if conv is pd.NA else conv
                if conv != last:
                    if row:
                        out.append(finish(row))
                    last, row, marked = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0], []
                row[5] += len(segment)
                marked.append(segment)
                if loss:
                    learned = template.unescape(segment)
                    row[3] += len(learned)
                    row[4].update(learned.encode())
                if len(marked) == 3:
                    role, text = template.read_turn("".join(marked))
                    row[1] += 1
                    row[2].update(f"{role}\n{text}\n".encode())
                    row[6] += not in_order
                    marked = []
            yield frame(out)
        if row:
            yield frame([finish(row)])

    return segments.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_out_of_order long")
