"""Text renderings of records, as the jobs print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_line(key: Column, value: Column) -> Column:
    """``key=<key>  value=<value>`` with two spaces before ``value=``; null prints as ``null``."""
    return F.concat(
        F.lit("key="),
        F.coalesce(key.cast("string"), F.lit("null")),
        F.lit("  value="),
        F.coalesce(value.cast("string"), F.lit("null")),
    )


def word_with_count_line(word: Column, cnt: Column) -> Column:
    """``WordWithCount{word='<word>', count=<cnt>}`` with the word inserted unescaped."""
    return F.concat(F.lit("WordWithCount{word='"), word, F.lit("', count="), cnt.cast("string"), F.lit("}"))
