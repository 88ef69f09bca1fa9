"""Formatting conversations of typed content parts as training text.

A turn's content is a list of parts: text, image, audio or document.  A
visitor flattens them in order.  Text is escaped; every other part becomes a
numbered placeholder whose reference and token count are recorded, so a loader
can put the real tokens there later.

The template is ``<turn ROLE>CONTENT</turn>`` and a newline per turn.  Inside
roles and texts a backslash goes before every backslash and angle bracket, so
nothing in them can be read as a marker, and :func:`read_back` undoes it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Type of a part.  Sizes are pixels for images, seconds for audio and pages for documents.
PART_TYPE = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED_COLUMNS = ("n_turns bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>, "
                     "attachments array<struct<kind: string, ref: string, turn: int, position: bigint, n_tokens: bigint>>")
_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.|<(?:image|audio|document) [0-9]+>)*)</turn>\n", re.S)


def escape(text: str) -> str:
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


@dataclass(frozen=True)
class TokenRates:
    """Tokens that an attachment expands to."""

    image_patch: int = 14
    audio_per_second: float = 25.0
    per_page: int = 1000


@dataclass
class PartVisitor:
    """Flattens parts into one string and notes each attachment."""

    rates: TokenRates = TokenRates()
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    attachments: list[dict[str, Any]] = field(default_factory=list)

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part: dict[str, Any], turn: int) -> None:
        kind = part["kind"] or "text"
        method = getattr(self, f"tokens_of_{kind}", None)
        if kind == "text":
            self.write(escape(part["text"] or ""))
        elif method is None:
            raise ValueError(f"unknown kind of content part: {kind}")
        else:
            self.attachments.append({"kind": kind, "ref": part["ref"], "turn": turn, "position": self.length,
                                     "n_tokens": method(part)})
            self.write(f"<{kind} {len(self.attachments)}>")

    def tokens_of_image(self, part: dict[str, Any]) -> int:
        across = (math.ceil((part[side] or 0) / self.rates.image_patch) for side in ("width", "height"))
        return math.prod(across)

    def tokens_of_audio(self, part: dict[str, Any]) -> int:
        return math.ceil((part["seconds"] or 0) * self.rates.audio_per_second)

    def tokens_of_document(self, part: dict[str, Any]) -> int:
        return (part["pages"] or 0) * self.rates.per_page


def format_turns(turns: Iterable[dict[str, Any]], rates: TokenRates = TokenRates(),
                 learned_roles: tuple[str, ...] = ("assistant",)) -> dict[str, Any]:
    """One conversation's text, the spans that count for the loss, and its attachments."""
    visitor, spans, count = PartVisitor(rates), [], 0
    for turn in turns:
        visitor.write(f"<turn {escape(turn['role'] or '')}>")
        start = visitor.length
        for part in turn["parts"] if turn["parts"] is not None else ():
            visitor.visit(part, count)
        if turn["role"] in learned_roles:
            spans.append({"start": start, "end": visitor.length})
        visitor.write("</turn>\n")
        count += 1
    return {"n_turns": count, "formatted": "".join(visitor.pieces), "loss_spans": spans,
            "attachments": visitor.attachments}


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, content) of every turn of a formatted conversation, unescaped.

    Placeholders stay in the content.  Text that the template did not write is an error.
    """
    turns, at = [], 0
    while at < len(formatted):
        match = _TURN.match(formatted, at)
        if not match:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(match[1]), unescape(match[2])))
        at = match.end()
    return turns


def format_conversations(messages: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", parts_column: str = "parts",
                         rates: TokenRates = TokenRates()) -> DataFrame:
    """One row per conversation: its id, n_turns, formatted, loss_spans, attachments.

    ``parts`` is an array of PART_TYPE.  Turns go by number, nulls first; turns
    with one number go by role, then by content, and repeated rows all stay.
    Null parts or text are empty, a null role is an empty one.  ``loss_spans``
    and positions count characters.  A conversation becomes one string, so it
    must fit into a row.
    """
    turns = messages.groupBy(F.col(conversation_column).alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_column).alias("turn"), F.col(role_column).cast("string").alias("role"),
        F.col(parts_column).cast(f"array<{PART_TYPE}>").alias("parts")))).alias("turns"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = pd.DataFrame([format_turns(turns, rates) for turns in frame["turns"]],
                                columns=["n_turns", "formatted", "loss_spans", "attachments"])
            yield pd.concat([frame[["id"]].reset_index(drop=True), rows], axis=1)

    return (turns.mapInPandas(run, f"id {turns.schema['id'].dataType.simpleString()}, {FORMATTED_COLUMNS}")
            .withColumnRenamed("id", conversation_column))


def text_parts(text: Any) -> Any:
    """A text column as the parts of a turn that has nothing else."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            *[F.lit(None).cast(kind).alias(name) for name, kind in
                              (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"),
                               ("pages", "int"))]))
