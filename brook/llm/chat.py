r"""Conversations as training examples.

Every assistant turn becomes an example of its own: all turns before it as context, and only its own text to
learn from. A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed.
Texts may hold such control strings, or those of other templates; a backslash after their first character
takes their effect, and one more is added where one is already, so that the texts can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"

#: Strings that mark turns here or in other templates.
_CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>"
_PLAIN = re.compile(rf"([<\[])(?=\\*(?:{_CONTROL}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_CONTROL}))")


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends."""
    head = f"{BEGIN}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
    body = escape(text)
    return f"{head}{body}{END}", len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of all turns of an example."""
    turns = []
    for turn in formatted.split(BEGIN)[1:]:
        role, _, text = turn.removesuffix(END).partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)))
    return turns


def training_examples(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant"
) -> DataFrame:
    """An example for every turn of the role ``learn``, conversation by conversation.

    Returns ``conv_id``, ``example`` (from 0), ``formatted``, and ``loss_start`` and ``loss_end``, the code
    points of ``formatted`` to learn from. Turns after a conversation's last reply make one more example with
    nothing to learn from, so that no turn is lost.

    Turns are ordered by number, then role and text; repeated rows are turns of their own. Null roles and texts
    count as empty; rows without a conversation number are one conversation. The examples of a conversation
    repeat its beginning, so their size grows with the square of its length, one example at a time.
    """
    dealt = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    kind = dealt.schema["conv_id"].dataType.simpleString()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, parts, length, example, open_, ids = None, [], 0, 0, False, None

        def row(start: int, end: int) -> pa.RecordBatch:
            columns = [pa.array([conv], ids), pa.array([example], pa.int32()), pa.array(["".join(parts)])]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([start], pa.int64()), pa.array([end], pa.int64())],
                names=["conv_id", "example", "formatted", "loss_start", "loss_end"],
            )

        for batch in batches:
            ids, made = batch.column(0).type, []
            for this, who, said in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                if this != conv:
                    if open_:
                        made.append(row(0, 0))
                    conv, parts, length, example, open_ = this, [], 0, 0, False
                formatted, start, end = format_turn(who, said)
                parts.append(formatted)
                open_ = who != learn
                if not open_:
                    made.append(row(length + start, length + end))
                    example += 1
                length += len(formatted)
                if len(made) >= 200:
                    yield from pa.Table.from_batches(made).combine_chunks().to_batches()
                    made = []
            if made:
                yield from pa.Table.from_batches(made).combine_chunks().to_batches()
        if open_:
            yield row(0, 0)

    schema = f"conv_id {kind}, example int, formatted string, loss_start long, loss_end long"
    ordered = dealt.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(expand, schema)


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, as digests, read from their formatted text.

    ``examples`` must come in the order of :func:`training_examples`, a conversation's rows together.
    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed of every turn),
    ``loss_chars`` and ``loss_sha256`` (of all text to learn from), and ``formatted_chars`` (of all examples).
    """
    kind = examples.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        conv, last, loss, learned, chars, ids = None, None, hashlib.sha256(), 0, 0, None

        def summary() -> tuple:
            turns = parse_turns(last)
            whole = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
            return conv, len(turns), whole, learned, loss.hexdigest(), chars

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [ids, *kinds[1:]], strict=True)], names=names)

        for batch in batches:
            ids, made = batch.column(0).type, []
            for this, example, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if example == 0 and last is not None:
                    made.append(summary())
                    loss, learned, chars = hashlib.sha256(), 0, 0
                text = unescape(formatted[start:end])
                loss.update(text.encode())
                conv, last, learned, chars = this, formatted, learned + len(text), chars + len(formatted)
            if made:
                yield batch_of(made)
        if last is not None:
            yield batch_of([summary()])

    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return examples.mapInArrow(digest, schema)
