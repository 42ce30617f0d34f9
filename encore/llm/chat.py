"""Formatting conversations as training text, with typed content and a loss mask.

A turn's content is a list of typed parts.  A visitor turns them into one text
with a placeholder for every image, audio or document part, in order, and notes
which file each placeholder stands for and how many tokens it becomes.

Control strings that occur inside texts are escaped by a backslash after their
first character, one more if there are some already; reading takes one away, so
any text comes back as it was and can't open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Control strings of other common templates, which trainers may treat as special.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

_CONTROL = [TURN, TEXT, END, *PLACEHOLDERS.values(), *FOREIGN]
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in _CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in _CONTROL))

#: A part of a turn: ``type`` is text, image, audio or document; ``uri`` names an attachment,
#: ``units`` its size: pixels of an image, seconds of audio, pages of a document.
PART = "struct<type: string, text: string, uri: string, units: double>"
FORMATTED = (
    "conv_id long, turn long, formatted string, loss_start long, loss_end long, "
    "attachments array<struct<type: string, uri: string, position: long, tokens: long>>"
)
FORMATTED_ROWS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("formatted", pa.string()),
        ("loss_start", pa.int64()),
        ("loss_end", pa.int64()),
        (
            "attachments",
            pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()), ("position", pa.int64()), ("tokens", pa.int64())])),
        ),
    ]
)


def escape(text: str) -> str:
    return _PLAIN.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[0][0], text)


class ContentVisitor:
    """Flattens the parts of one turn.  Neighbouring texts are joined before they are escaped."""

    #: Pixels, seconds and pages that one token stands for, by type.
    units_per_token = {"image": 28 * 28, "audio": 0.04, "document": 1 / 500}

    def __init__(self):
        self.text, self.attachments, self._open = "", [], []

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        if kind == "text":
            self._open.append(part["text"] or "")
        elif kind in PLACEHOLDERS:
            self._attachment(kind, part)
        else:
            raise ValueError(f"unknown type of content: {kind}")

    def _attachment(self, kind: str, part: dict) -> None:
        self._close_text()
        tokens = max(1, ceil((part["units"] or 0) / self.units_per_token[kind]))
        self.attachments.append({"type": kind, "uri": part["uri"], "position": len(self.text), "tokens": tokens})
        self.text += PLACEHOLDERS[kind]

    def _close_text(self) -> None:
        self.text += escape("".join(self._open))
        self._open = []

    def finish(self) -> str:
        self._close_text()
        return self.text


def text_part(text: Column) -> Column:
    """The parts of a turn that is only text; null is an empty text."""
    part = F.struct(
        F.lit("text").alias("type"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("double").alias("units"),
    )
    return F.array(part).cast(f"array<{PART}>")


def format_turns(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format every turn; a conversation's text is its turns in order, one after another.

    ``turns`` has ``conv_id, turn, role`` and ``parts`` (an array of typed parts;
    null or an array without parts is an empty text).  Returns per turn ``formatted``, the characters
    ``loss_start`` to ``loss_end`` of it under the loss mask (nulls if none), and
    the attachments with their place in ``formatted`` and their expanded tokens.
    A null role is an empty one.  Turns are formatted where they are read.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turn, role, parts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                visitor = ContentVisitor()
                for part in parts or []:
                    visitor.visit(part)
                role = role or ""
                head, body = f"{TURN}{escape(role)}{TEXT}", visitor.finish()
                for attachment in visitor.attachments:
                    attachment["position"] += len(head)
                mask = (len(head), len(head) + len(body)) if role in trained_roles else (None, None)
                rows.append((conv_id, turn, f"{head}{body}{END}", *mask, visitor.attachments))
            if rows:
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=FORMATTED_ROWS)

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(
        formatted, FORMATTED
    )


_READ_TURN = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
_PLACEHOLDER = re.compile("|".join(map(re.escape, PLACEHOLDERS.values())))


def read_text(body: str) -> str:
    """The text of a formatted turn, or of a part of it, without the places of attachments."""
    return "".join(map(unescape, _PLACEHOLDER.split(body)))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(unescape(role), read_text(body)) for role, body in _READ_TURN.findall(formatted)]


class _Summary:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.all_turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: slice | None) -> None:
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all_turns.update(f"{role}\n{text}\n".encode())
        if loss:
            text = read_text(formatted[loss])
            self.loss_chars += len(text)
            self.loss.update(text.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        digests = self.all_turns.hexdigest(), self.loss_chars, self.loss.hexdigest()
        return self.conv_id, self.turns, *digests, self.chars


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and sums each up.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed
    per turn), ``loss_chars, loss_sha256`` (all text under the loss mask,
    unescaped) and ``formatted_chars``.  Turns are taken in the order of
    ``turn``, nulls first, equal ones by their text.  A task reads conversations
    as a stream, so a very long one takes time but no memory.
    """
    digests = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            rows = []
            for conv_id, text, start, end in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    if current:
                        rows.append(current.row())
                    current = _Summary(conv_id)
                current.add(text, None if start is None else slice(start, end))
            if rows:
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=digests)
        if current:
            yield pa.record_batch(list(zip(*[current.row()], strict=True)), schema=digests)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(
            summed,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
