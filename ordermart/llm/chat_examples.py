"""Chat formatting: every assistant turn as a training example on top of all turns before it."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Markers of the template.  A turn reads START role line-break text END line-break.
START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: Characters of examples that a task gathers before it passes them on.
BATCH_CHARS = 1 << 23

EXAMPLES = (
    "conv_id long, example int, prefix_turns int, prefix_chars long, context string, text string, "
    "loss_start int, loss_end int"
)
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_examples long"
)


def escaped(text: str) -> str:
    """``text`` without any ``<|``: one backslash more between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def formatted_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends in it."""
    name = escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))
    head, body = f"{START}{name}\n", escaped(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def parsed_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted string holds."""
    turns = []
    for part in text.split(START)[1:]:
        name, _, body = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(name))
        turns.append((role, unescaped(body[: body.rindex(END)])))
    return turns


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: the turn trained on, and the whole conversation that leads to it.

    An example reads ``context`` followed by ``text``.  ``context`` holds all turns up to the reply before,
    ``text`` those since then; characters ``loss_start`` to ``loss_end`` of ``text`` are the only ones to
    train on.  ``prefix_turns`` and ``prefix_chars`` measure the context.  Turns after the last reply form
    a last row without a loss range.

    Turns go by ``turn`` (null first), ties by role and text; repeated rows are turns of their own.
    Null roles and texts count as empty.  Null conversation ids form one conversation.  Other columns
    are ignored.  Rows stream through sorted tasks.  Contexts grow with the square of a conversation's
    turns; a task holds about ``BATCH_CHARS`` characters of them at a time.
    """

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, example, turns, context, held, parts = None, 0, 0, "", 0, []
        rows, size = [], 0

        def row(start: int | None, end: int | None) -> tuple:
            own = "".join(parts)
            return None if conv == "null" else conv, example, turns - len(parts), len(context), context, own, start, end

        for frame in frames:
            for conv_id, role, text in zip(frame["conv"], frame["role"], frame["text"], strict=True):
                if conv_id != conv:
                    if parts:
                        rows.append(row(None, None))
                        size += len(context) + held
                    conv, example, turns, context, held, parts = conv_id, 0, 0, "", 0, []
                piece, start, end = formatted_turn(role, text)
                parts.append(piece)
                turns += 1
                if role == TRAINED_ROLE:
                    rows.append(row(held + start, held + end))
                    context += rows[-1][5]
                    size += len(context)
                    example, held, parts = example + 1, 0, []
                else:
                    held += len(piece)
                if size > BATCH_CHARS:
                    yield example_frame(rows)
                    rows, size = [], 0
        if parts:
            rows.append(row(None, None))
        yield example_frame(rows)

    turn = F.coalesce(F.col("conv_id").cast("string"), F.lit("null")).alias("conv")
    return (
        conversations.select(turn, "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "role", "text")
        .select("conv", "role", "text")
        .mapInPandas(expand, EXAMPLES)
    )


def example_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in EXAMPLES.split(", ")])
    kinds = {c.split()[0]: "Int64" for c in EXAMPLES.split(", ") if not c.endswith("string")}
    return frame.astype(kinds)


def with_context(examples: DataFrame) -> DataFrame:
    """The examples that have something to train on, each with its whole context."""
    keys = ("conv_id", "example", "text", "loss_start", "loss_end", "context")
    return examples.where("loss_start is not null").select(*keys)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what reading the formatted examples back gives.

    Takes the rows of :func:`chat_examples` as they come, sorted within tasks.  Turns are read from a
    conversation's last row, whose context and text hold all of it; replies from the loss range of each.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        conv, whole, loss, loss_chars, trained = None, None, hashlib.sha256(), 0, 0

        def row() -> tuple:
            turns = parsed_turns(whole)
            said = hashlib.sha256()
            for role, text in turns:
                said.update(f"{role}\n{text}\n".encode())
            return conv, len(turns), said.hexdigest(), loss_chars, loss.hexdigest(), len(whole), trained

        for frame in frames:
            rows = []
            columns = (frame[c] for c in ("conv_id", "example", "context", "text", "loss_start", "loss_end"))
            for conv_id, example, context, text, start, end in zip(*columns, strict=True):
                if example == 0:
                    if whole is not None:
                        rows.append(row())
                    conv, loss, loss_chars, trained = None if pd.isna(conv_id) else int(conv_id), hashlib.sha256(), 0, 0
                whole = context + text
                if not pd.isna(start):
                    reply = unescaped(whole[len(context) + int(start) : len(context) + int(end)])
                    loss.update(reply.encode())
                    loss_chars, trained = loss_chars + len(reply), trained + 1
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
        if whole is not None:
            yield pd.DataFrame([row()], columns=names).astype({"conv_id": "Int64"})

    return examples.mapInPandas(read, DIGESTS)
