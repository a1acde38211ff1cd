"""Splitting text into lines and tokens, and decoding bytes, as JVM-side column expressions.

Two separator rules are used by the jobs, both matching one character at a time:

* ``SPACE``: only U+0020 separates. Tabs, carriage returns and Unicode spaces stay inside tokens.
* ``ASCII_WHITESPACE``: space, tab, line feed, vertical tab, form feed and carriage return.
  U+2002, U+3000 and other Unicode spaces do not separate.

``split_tokens`` follows the JVM's ``String.split(regex)``: a trailing run of separators is
dropped, an empty line gives one empty token, a line made only of separators gives none, and
leading or doubled separators give empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions for one separator character.
SPACE = " "
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str, separator: str = SPACE) -> Column:
    """Tokens of a line split at each single separator, trailing empty pieces dropped.

    A null line gives a null array, so exploding it gives no rows.
    """
    line = _col(text)
    # \z, not $: in Java regex $ also matches before a final \r or \n.
    trimmed = F.regexp_replace(line, f"(?:{separator})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, separator, -1))
    )


def nonempty_tokens(text: Column | str, separator: str = ASCII_WHITESPACE) -> Column:
    """Tokens of a line with every empty piece dropped, so a run of separators acts as one."""
    return F.filter(F.split(_col(text), f"(?:{separator})+", -1), lambda t: t != "")


def document_lines(text: Column | str) -> Column:
    """Lines of a text cut at each line feed; a final line feed adds no further line.

    ``'a\\n'`` is one line, ``'a\\n\\nb'`` three; carriage returns stay in the line.
    """
    return F.split(F.regexp_replace(_col(text), "\n\\z", ""), "\n", -1)


# Well-formed UTF-8 sequences of two, three and four bytes, each byte read as the character of its number.
_TWO = r"[\xC2-\xDF][\x80-\xBF]"
_THREE = r"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
_FOUR = r"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
# A byte beyond ASCII that neither begins such a sequence nor is its second, third or fourth byte.
_STRAY = (
    rf"(?!{_TWO}|{_THREE}|{_FOUR})(?<!(?={_TWO}|{_THREE}|{_FOUR})[\xC2-\xF4])"
    rf"(?<!(?={_THREE}|{_FOUR})[\xE0-\xF4][\x80-\xBF])(?<!(?={_FOUR})[\xF0-\xF4][\x80-\xBF][\x80-\xBF])[\x80-\xFF]"
)


def decode_utf8(data: Column | str) -> Column:
    """Bytes decoded as UTF-8; each byte outside a well-formed sequence becomes one U+FFFD. Null stays null."""
    text = _col(data).cast("string")
    single = F.regexp_replace(F.decode(_col(data).cast("binary"), "ISO-8859-1"), _STRAY, "\u00EF\u00BF\u00BD")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(single, "ISO-8859-1").cast("string"))


def strict_integer(text: Column | str) -> Column:
    """A base-10 integer with an optional sign and leading zeros; anything else is null."""
    value = _col(text)
    return F.when(value.rlike("\\A[+-]?[0-9]+\\z"), value.try_cast("bigint"))
