"""Chat formatting of messages with typed content parts.

A message is a list of parts: text, image, audio or document.  A visitor goes
through them in order and writes text as it is and every attachment as a
placeholder, noting what it refers to and how many tokens the placeholder takes
once a model expands it.  Control strings inside texts and roles get a backslash
after their first character, one more than they had, so reading takes off one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>\n"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# What must not appear inside a text: marks like those above, and the turn and sentence marks of other chat formats.
CONTROL = r"(?=\||/?s>|/?SYS>>|</?SYS>>|/?INST\]|(?:start|end)_of_turn>)"
ESCAPE = re.compile(rf"([<\[])(\\*){CONTROL}")
UNESCAPE = re.compile(rf"([<\[])(\\*)\\{CONTROL}")

PATCH = 28
AUDIO_RATE = 25
PAGE_TOKENS = 1024
PART = "struct<kind string, text string, ref string, width int, height int, seconds double, pages int>"


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


class PartVisitor:
    """Flattens the parts of one message."""

    def __init__(self):
        self.out: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.out.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self.attach(part, math.ceil((part["width"] or 1) / PATCH) * math.ceil((part["height"] or 1) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * AUDIO_RATE))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 1) * PAGE_TOKENS)

    def attach(self, part: dict, tokens: int) -> None:
        self.out.append(PLACEHOLDERS[part["kind"]])
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": max(tokens, 1)})


def format_message(role: str | None, parts: list[dict]) -> tuple[str, int, int, list[dict]]:
    """The formatted turn, the characters from and to which the loss applies, and the attachments."""
    visitor = PartVisitor()
    for part in parts:
        visitor.visit(part)
    head, body = f"{TURN}{escape(role or '')}{BODY}", "".join(visitor.out)
    first = len(head)
    return head + body + END, first, first + len(body) if role == "assistant" else first, visitor.attachments


def text_parts(messages: DataFrame) -> DataFrame:
    """Messages with a plain ``text`` as messages with a single text part."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in
        (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))))
    return messages.select("conv_id", "turn", "role", F.array(part).alias("parts"))


ATTACHMENT = "struct<kind string, ref string, tokens int>"
ARROW_ATTACHMENTS = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int32())]))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [format_message(role, parts or [])
                for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist())]
        texts, begins, ends, attachments = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(texts, pa.string()), pa.array(begins, pa.int32()),
             pa.array(ends, pa.int32()), pa.array(attachments, ARROW_ATTACHMENTS)],
            ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])


def format_turns(messages: DataFrame) -> DataFrame:
    """Format each message; a conversation's text is its turns' texts in order.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``parts``, a list of structs
    like ``PART``.  Returns ``conv_id, turn, formatted, loss_start, loss_end,
    attachments`` for every row.  The loss applies to the text of assistants, from
    ``loss_start`` up to ``loss_end``.  A null role, text or list of parts is empty.
    """
    return messages.select("conv_id", "turn", "role", "parts").mapInArrow(
        _format, f"conv_id long, turn long, formatted string, loss_start int, loss_end int, "
                 f"attachments array<{ATTACHMENT}>")


class Reader:
    """Reads one conversation back from its formatted turns, holding one turn at a time."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, loss_start: int, loss_end: int) -> None:
        role, body = formatted.removeprefix(TURN).removesuffix(END).split(BODY, 1)
        learned = unescape(formatted[loss_start:loss_end])
        self.n_turns += 1
        self.turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars)


DIGESTS = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
           "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(readers: list[Reader]) -> pa.RecordBatch:
        columns = zip(*(reader.row() for reader in readers))
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, DIGESTS.values())],
                                          list(DIGESTS))

    reader = None
    for batch in batches:
        done = []
        for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if reader is None or reader.conv_id != row[0]:
                done += [reader] if reader else []
                reader = Reader(row[0])
            reader.read(*row[1:])
        if done:
            yield batch_of(done)
    if reader:
        yield batch_of([reader])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and return counts and digests of each conversation.

    Turns are read in the order of ``turn``, null first; turns with the same number
    follow the order of their text.  A conversation of any length passes through
    its task one turn at a time.  Rows without a conversation id form one.
    """
    return (turns.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                               "formatted_chars long"))
