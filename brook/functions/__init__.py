"""Column expressions shared by batch and streaming jobs."""

from brook.functions.records import message_line, word_with_count_line
from brook.functions.text import (
    ASCII_WHITESPACE,
    SPACE,
    decode_utf8,
    document_lines,
    nonempty_tokens,
    split_tokens,
    strict_integer,
)
from brook.functions.time import utc_instant

__all__ = [
    "ASCII_WHITESPACE",
    "SPACE",
    "decode_utf8",
    "document_lines",
    "message_line",
    "nonempty_tokens",
    "split_tokens",
    "strict_integer",
    "utc_instant",
    "word_with_count_line",
]
