"""Running totals per key, and counts in time windows.

Running totals are Spark's streaming aggregation: partial counts per partition before the
shuffle, one state row per key in the state store, and the changed totals emitted per batch.
Totals never expire. Windowed counts group by ``window(time, size, slide)``: each row falls
in ``size / slide`` windows, aligned to the epoch in UTC and half-open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.operators.wordcount import token_array


def running_totals(
    stream: DataFrame, keys: Sequence[str | Column], measures: Sequence[Column] | None = None
) -> DataFrame:
    """Streaming ``keys..., measures``; by default one ``cnt`` of rows per key."""
    return stream.groupBy(*keys).agg(*(measures or [F.count(F.lit(1)).alias("cnt")]))


def word_tokens(
    stream: DataFrame, text: str = "value", rule: str = "whitespace", drop_empty: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per token (column ``word``) of each line, with the ``keep`` columns."""
    return stream.select(*keep, F.explode(token_array(text, rule, drop_empty)).alias("word"))


def running_word_counts(stream: DataFrame, text: str = "value") -> DataFrame:
    """Streaming ``word, cnt``: ASCII-whitespace tokens, empties dropped, one growing total per word."""
    return running_totals(word_tokens(stream, text), ["word"])


def windowed_counts(
    stream: DataFrame,
    time: str,
    keys: Sequence[str],
    size: str,
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Streaming ``window_start, window_end, keys..., cnt`` of rows per window and key.

    Rows with a null time fall in no window. With ``watermark`` the state of windows older
    than the watermark is dropped, and so are rows arriving later than it.
    """
    timed = stream.where(F.col(time).isNotNull())
    if watermark:
        timed = timed.withWatermark(time, watermark)
    window = F.window(time, size, slide or size)
    return (
        timed.groupBy(window.alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            "cnt",
        )
    )


def windowed_word_counts(
    stream: DataFrame,
    time: str | None,
    text: str = "value",
    size: str = "2 seconds",
    slide: str | None = "1 second",
    watermark: str | None = None,
) -> DataFrame:
    """Streaming ``window_start, window_end, word, cnt``: ASCII-whitespace tokens, empties kept.

    ``time=None`` windows on processing time: each micro-batch is stamped with the time it
    runs, so the trigger interval should not exceed the slide.
    """
    if time is None:
        stream, time = stream.withColumn("received_at", F.current_timestamp()), "received_at"
    tokens = stream.select(F.col(time), F.explode(token_array(text, "whitespace", drop_empty=False)).alias("word"))
    return windowed_counts(tokens, time, ["word"], size, slide, watermark)
