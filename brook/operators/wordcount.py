"""Tokenising lines and counting tokens, for batch tables and streams alike.

Every operator here is a projection, an ``explode`` and at most one aggregation, so Spark
aggregates each partition before the shuffle (a hot word costs one row per partition)
and keeps the work inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brook.functions.text import ASCII_WHITESPACE, SPACE, document_lines, nonempty_tokens, split_tokens

RULES = {"space": SPACE, "whitespace": ASCII_WHITESPACE}


def token_array(text: Column | str, rule: str = "space", drop_empty: bool = False) -> Column:
    """The tokens of a line under a separator rule.

    ``rule`` is ``space`` (U+0020 only), ``whitespace`` (one ASCII whitespace character) or a
    Java regular expression matching one separator.
    """
    separator = RULES.get(rule, rule)
    return nonempty_tokens(text, separator) if drop_empty else split_tokens(text, separator)


def line_tokens(
    df: DataFrame, text: str = "value", keys: Sequence[str] = (), rule: str = "space", drop_empty: bool = False
) -> DataFrame:
    """One row per token: the ``keys`` columns, ``pos`` (0-based within the line) and ``token``."""
    return df.select(
        *keys, F.posexplode(token_array(text, rule, drop_empty)).alias("pos", "token")
    )


def word_count(
    df: DataFrame,
    text: str = "value",
    rule: str = "space",
    drop_empty: bool = False,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """``by..., word, cnt``: occurrences (or summed weights) of each token.

    ``rule='space', drop_empty=False`` is the batch word count; ``rule='whitespace',
    drop_empty=True`` is the stream word count. Repeated lines count every time.
    """
    tokens = df.select(*by, F.explode(token_array(text, rule, drop_empty)).alias("word"), *(
        [weight.alias("_weight")] if weight is not None else []
    ))
    measure = F.sum("_weight") if weight is not None else F.count(F.lit(1))
    return tokens.groupBy(*by, "word").agg(measure.cast("bigint").alias("cnt"))


def document_word_count(df: DataFrame, text: str = "text", rule: str = "space") -> DataFrame:
    """Word count over documents cut into lines at each line feed; a null text gives no lines."""
    lines = df.select(F.explode(document_lines(text)).alias("_line"))
    return (
        lines.select(F.explode(token_array("_line", rule)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """``rank, word, cnt``: the ``n`` highest counts, ties by word in UTF-8 byte order.

    Spark takes the top ``n`` of each partition before merging, so only ``n`` rows per
    partition move.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(n)
    order = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "cnt")


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in the order of ``order``: a repeatable look at a result."""
    return df.orderBy(*order).limit(n)
