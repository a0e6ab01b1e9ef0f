"""Conversations as training text, turn by turn.

A turn's content is a list of typed parts.  A visitor turns each part into text
in order: text stays, with control strings escaped, and images, audio and
documents become placeholders, while their references and the number of tokens
that each will take up are noted.

A turn reads ``<s>role``, a line break, the content and ``</s>``; a conversation
is its turns one after another.  Inside a text a backslash goes after the first
character of a control string, and one more if there are some already, so
escaping can always be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.context import ship_package, target_partitions, written

BEGIN, END = "<s>", "</s>"
#: Placeholder of each kind of attachment, and the tokens of one unit of it: image tile, second of audio, page.
ATTACHMENTS = {"image": ("<image>", 256), "audio": ("<audio>", 25), "document": ("<document>", 600)}
CONTROL = [BEGIN, END, "[INST]", "[/INST]", *(mark for mark, _ in ATTACHMENTS.values())]

_ESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROL))

PARTS_TYPE = "array<struct<type: string, text: string, reference: string, units: long>>"
TURNS_SCHEMA = (
    "conv_id long, turn long, formatted string, loss_start long, loss_end long,"
    " attachments array<struct<type: string, reference: string, position: long, tokens: long>>, attachment_tokens long"
)


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPE.sub(lambda found: found[0][1:], text)


class TurnWriter:
    """Visits the parts of one turn in order and collects its text and attachments."""

    def __init__(self, role: str) -> None:
        self.attachments: list[dict] = []
        self._text: list[str] = []  # neighbouring text parts, which may hold a control string only together
        self._pieces = [BEGIN, escape(role.replace("\\", "\\\\").replace("\n", "\\n")), "\n"]
        self._length = self.start = sum(map(len, self._pieces))

    def visit(self, part: dict) -> None:
        if part["type"] in ATTACHMENTS:
            self._attach(part)
        elif part["type"] in (None, "text"):
            self._text.append(part["text"] or "")
        else:
            raise ValueError(f"unknown part type {part['type']!r}")

    def _attach(self, part: dict) -> None:
        mark, tokens = ATTACHMENTS[part["type"]]
        self._write_text()
        units = 1 if part["units"] is None else part["units"]
        self.attachments.append({"type": part["type"], "reference": part["reference"], "position": self._length, "tokens": tokens * units})
        self._write(mark)

    def _write_text(self) -> None:
        self._write(escape("".join(self._text)))
        self._text.clear()

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self._length += len(text)

    def finish(self) -> tuple[str, int, int]:
        """The formatted turn, and where its content begins and ends."""
        self._write_text()
        return "".join([*self._pieces, END]), self.start, self._length


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and unescaped content of a formatted turn."""
    role, _, content = formatted[len(BEGIN) : -len(END)].partition("\n")
    role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))
    return role, unescape(content)


def format_turns(conversations: DataFrame, parts_column: str | None = None) -> DataFrame:
    """One formatted row per turn of (conv_id, turn, role, text), or with a column of typed parts instead of text.

    The loss mask of a turn runs from loss_start to loss_end, counted in characters
    of `formatted`; it is the content of assistant turns and empty for others.
    Null texts, roles and part lists count as empty, and repeated rows are turns of
    their own.  An empty table gives an empty result.  Other columns are not read.
    """
    ship_package(conversations.sparkSession)
    if parts_column is None:
        empty = F.lit(None)
        parts = F.array(F.struct(F.lit("text").alias("type"), F.col("text"), empty.cast("string").alias("reference"), empty.cast("long").alias("units")))
    else:
        parts = F.col(parts_column).cast(PARTS_TYPE)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            rows = []
            for conv_id, turn, role, content in zip(*(batch[i].to_pylist() for i in range(4))):
                writer = TurnWriter(role or "")
                for part in content or []:
                    if part is not None:
                        writer.visit(part)
                formatted, start, end = writer.finish()
                rows.append((conv_id, turn, formatted, start, end if role == "assistant" else start, writer.attachments, sum(a["tokens"] for a in writer.attachments)))
            names = ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments", "attachment_tokens"]
            attachment = pa.struct([("type", pa.string()), ("reference", pa.string()), ("position", pa.int64()), ("tokens", pa.int64())])
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(attachment), pa.int64()]
            schema = schema or pa.schema(list(zip(names, types)))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema=schema)

    source = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), parts.alias("parts"))
    return source.mapInArrow(write, TURNS_SCHEMA)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back: one row per conversation with its length and digests of its contents.

    Turns are taken in ascending order, null turns first and equal ones by their
    text.  They stream through one after another, so a conversation may be longer
    than memory.
    """
    ordered = turns.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition(target_partitions(turns.sparkSession), "conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        begun, current, n, chars, loss_chars, whole, loss = False, None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, formatted, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if begun and conv_id != current:
                    done.append((current, n, whole.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    n, chars, loss_chars, whole, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                begun, current = True, conv_id
                role, text = read_turn(formatted)
                learned = unescape(formatted[start:end])
                whole.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                n, chars, loss_chars = n + 1, chars + len(formatted), loss_chars + len(learned)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        if begun:
            last = (current, n, whole.hexdigest(), loss_chars, loss.hexdigest(), chars)
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(last, types)], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digest, schema)


def format_report(conversations: DataFrame) -> DataFrame:
    """Format all conversations, write the result, and describe each one from what was written."""
    return conversation_digests(written(format_turns(conversations), "formatted-turns"))
