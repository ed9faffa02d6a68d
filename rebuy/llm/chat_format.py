"""Chat conversations as training examples, one for every assistant reply.

An example holds all turns before a reply as context and then the reply, the
only part that is trained on.  Turns are marked by control strings; control
strings inside roles and texts are escaped and can be restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.batches import record_batches

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# Beginnings of the control strings of common chat templates.
_CONTROL = re.compile(r"\\|<\||</?s>|\[/?INST\]|<</?SYS>>")
_ESCAPED = re.compile(r"\\\\|\\")
_TURN = re.compile(f"{re.escape(TURN_START)}(.*?){re.escape(ROLE_END)}(.*?){re.escape(TURN_END)}",
                   re.DOTALL)

_EXAMPLE_SCHEMA = pa.schema([("conv_id", pa.int64()), ("reply", pa.int32()), ("text", pa.string()),
                             ("loss_start", pa.int64()), ("loss_end", pa.int64())])
_DIGEST_SCHEMA = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                            ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """Doubles backslashes and puts one after the first sign of control strings."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][1:], text)


def examples_of(turns: Iterable[tuple[str | None, str | None]]
                ) -> Iterator[tuple[int | None, str, int, int]]:
    """Yields ``(reply, text, loss_start, loss_end)`` of one conversation.

    ``reply`` counts the turns before the trained one.  Turns after the last
    reply come as a final example without a trained part.
    """
    context, told = "", True
    for number, (role, text) in enumerate(turns):
        head = f"{TURN_START}{escape(role or '')}{ROLE_END}"
        start = len(context) + len(head)
        context += head + escape(text or "")
        end = len(context)
        context += TURN_END
        told = role == TRAINED_ROLE
        if told:
            yield number, context, start, end
    if not told:
        yield None, context, 0, 0


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted example."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def expand_replies(turns: DataFrame) -> DataFrame:
    """Training examples ``conv_id, reply, text, loss_start, loss_end``.

    ``turns`` has ``conv_id, turn, role, text``; turns with equal numbers are
    ordered by role and text, and repeated rows are turns of their own.  Missing
    roles and texts count as empty, rows without ``conv_id`` as one conversation.
    The trained part is given in code points of ``text``.  Examples of a
    conversation follow each other, and hold its earlier turns again each time.
    """
    ordered = (turns.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text")))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows(batches), key=lambda r: r[0]):
            for example in examples_of((role, text) for _, role, text in own):
                yield conv_id, *example

    return ordered.mapInArrow(lambda batches: record_batches(expand(batches), _EXAMPLE_SCHEMA),
                              "conv_id bigint, reply int, text string, loss_start bigint, "
                              "loss_end bigint")


def digest_examples(examples: DataFrame) -> DataFrame:
    """Reads examples back: one row a conversation, with digests of its contents.

    The examples of a conversation must follow each other, as
    ``expand_replies`` returns them.  The last one holds all turns; the trained
    parts of all of them, in order, are the conversation's replies.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            loss, loss_chars, chars, text = hashlib.sha256(), 0, 0, ""
            for _, _, text, start, end in own:
                trained = unescape(text[start:end])
                loss.update(trained.encode())
                loss_chars += len(trained)
                chars += len(text)
            turns, count = hashlib.sha256(), 0
            for role, body in read_turns(text):
                turns.update(f"{role}\n{body}\n".encode())
                count += 1
            yield conv_id, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return examples.select("conv_id", "reply", "text", "loss_start", "loss_end").mapInArrow(
        lambda batches: record_batches(read(batches), _DIGEST_SCHEMA),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint")
