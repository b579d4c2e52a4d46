"""Conversations in a chat template, as text segments with a loss flag each.

A declarative template names the markers around each turn, the role whose text is learned,
and which role may follow which. A finite-state machine walks through a conversation's turns,
checks their order and writes the segments. Control strings inside roles and texts are escaped,
so ``read_back`` recovers every turn exactly.

Rows are dealt by conversation and sorted within the task, and both steps stream over them:
a task holds one turn at a time, however long its conversation is.
"""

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
    """``follows`` lists, for each role, the roles that may come next; "" is the start."""

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user", "tool"), "tool": ("assistant",)})
    #: Strings that tokenizers treat as control tokens, besides this template's own markers.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>",
                                 "<|begin_of_text|>", "<|end_of_text|>", "<|eot_id|>",
                                 "<|start_header_id|>", "<|end_header_id|>")

    def escape(self, text: str) -> str:
        """Double every backslash, and put one behind the first character of each control string."""
        strings = "|".join(map(re.escape, (self.begin, self.middle, self.end, *self.reserved)))
        return re.sub(f"(?=(?:{strings}))(.)", r"\1\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\\" if m[1] == "\\" else m[1], text, flags=re.DOTALL)


CHATML = ChatTemplate()
SEGMENTS = "conv_id long, turn_no long, part int, text string, loss boolean, valid boolean"


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Segments of every conversation, in order within their task: conv_id, turn_no (from 0),
    part (0 the turn's opening, 1 its text, 2 its end), text, loss, and valid, which is false
    from the first turn on whose role may not follow the one before.

    ``turns`` holds conv_id, turn, role and text; other columns are not read. Rows go by turn,
    then role and text, NULL first; repeated rows are repeated turns. A NULL role or text
    counts as empty.
    """
    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, turn_no, state, valid = None, 0, "", True
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conv_id != conversation:
                    conversation, turn_no, state, valid = conv_id, 0, "", True
                valid = valid and role in template.follows.get(state, ())
                opening = template.begin + template.escape(role) + template.middle
                rows += [(conv_id, turn_no, 0, opening, False, valid),
                         (conv_id, turn_no, 1, template.escape(text), role in template.learned, valid),
                         (conv_id, turn_no, 2, template.end, False, valid)]
                state, turn_no = role, turn_no + 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENTS.split(", ")])

    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
            .repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(written, SEGMENTS))


def read_back(segments: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """What the formatted text of each conversation says, one row each: conv_id, n_turns,
    turns_sha256 (digest of role, line break, text, line break per turn), loss_chars and
    loss_sha256 (length and digest of all unescaped text under the loss flag), formatted_chars,
    and valid. ``segments`` come as ``format_chats`` gives them, not dealt anew."""
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, turns, loss, counts, valid = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0], True

        def row() -> tuple:
            return (now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2], valid)

        pending = ""
        for batch in batches:
            rows = []
            for conv_id, text, learned, ok in zip(batch["conv_id"], batch["text"], batch["loss"], batch["valid"]):
                if conv_id != now:
                    if now is not None:
                        rows.append(row())
                    now, turns, loss, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                valid = bool(ok)
                counts[2] += len(text)
                if learned:
                    plain = template.unescape(text)
                    counts[1] += len(plain)
                    loss.update(plain.encode("utf-8", "surrogatepass"))
                pending += text
                if pending.endswith(template.end):
                    role, _, said = pending[len(template.begin):-len(template.end)].partition(template.middle)
                    turn = f"{template.unescape(role)}\n{template.unescape(said)}\n"
                    turns.update(turn.encode("utf-8", "surrogatepass"))
                    counts[0] += 1
                    pending = ""
            yield pd.DataFrame(rows, columns=columns)
        if now is not None:
            yield pd.DataFrame([row()], columns=columns)

    return segments.mapInPandas(summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long, valid boolean")
