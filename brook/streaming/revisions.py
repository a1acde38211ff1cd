"""Counts over deliveries of lines, kept in a stored table, and corrections to counts that were published before.

Lines come in numbered deliveries, in ascending order and each as a whole; a micro-batch holds one delivery or several.
No line is too late to count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from brook.streaming.counts import windowed_counts, word_tokens
from brook.streaming.runs import make_folder, start
from brook.streaming.snapshots import write_batch
from brook.streaming.stored import StoredTable

_COUNTS = [StructField("cnt", LongType()), StructField("last_delivery", IntegerType())]
WORD_COUNTS = StructType([StructField("word", StringType()), *_COUNTS])
WINDOW_COUNTS = StructType([StructField("window_start", TimestampType()), StructField("window_end", TimestampType()), *WORD_COUNTS.fields])
REVISION_SCHEMA = "delivery int, window_start timestamp, window_end timestamp, word string, old_cnt long, new_cnt long"


def word_totals(spark: SparkSession, path: str) -> StoredTable:
    """``word, cnt, last_delivery``: the total of each word, and the last delivery that had it."""
    return StoredTable(spark, path, WORD_COUNTS, ["word"])


def window_totals(spark: SparkSession, path: str) -> StoredTable:
    """``window_start, window_end, word, cnt, last_delivery``."""
    return StoredTable(spark, path, WINDOW_COUNTS, ["window_start", "window_end", "word"])


def revised(added: DataFrame, table: StoredTable, batch_id: int) -> DataFrame:
    """``delivery``, the keys of ``table``, ``old_cnt`` and ``new_cnt``, from what each delivery of a micro-batch added (``cnt``)."""
    upto = Window.partitionBy(*table.keys).orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = table.read(before=batch_id).select(*table.keys, F.col("cnt").alias("stored"))
    new = F.coalesce("stored", F.lit(0)) + F.col("upto")
    return (
        added.withColumn("upto", F.sum("cnt").over(upto))
        .join(before, list(table.keys), "left")
        .select("delivery", *table.keys, (new - F.col("cnt")).alias("old_cnt"), new.alias("new_cnt"))
    )


def _keep(
    lines: DataFrame, count: Callable[[DataFrame], DataFrame], table: StoredTable, checkpoint: str, trigger: str | None, revisions: str | None
) -> StreamingQuery:
    def keep(batch: DataFrame, batch_id: int) -> None:
        changes = revised(count(batch), table, batch_id).persist()
        if revisions:
            write_batch(changes, batch_id, revisions)
        latest = changes.groupBy(*table.keys).agg(F.max("new_cnt").alias("cnt"), F.max("delivery").alias("last_delivery"))
        table.write(latest, batch_id)
        changes.unpersist()

    return start(lines.writeStream.foreachBatch(keep), checkpoint, trigger)


def keep_word_totals(lines: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keeps :func:`word_totals` at ``path`` up to date with ``lines`` (``delivery``, ``value``).

    Tokens are ASCII-whitespace with empties dropped.
    """

    def count(batch: DataFrame) -> DataFrame:
        return word_tokens(batch, keep=["delivery"]).groupBy("delivery", "word").agg(F.count(F.lit(1)).alias("cnt"))

    return _keep(lines, count, word_totals(lines.sparkSession, path), checkpoint, trigger, None)


def revise_window_counts(
    lines: DataFrame, path: str, checkpoint: str, trigger: str | None = None, size: str = "2 seconds", slide: str = "1 second"
) -> StreamingQuery:
    """Counts words in sliding windows of ``sent_at`` and writes each correction (``REVISION_SCHEMA``) to ``path/revisions``.

    A correction tells what a delivery changed: a window's count of a word before and after it. The counts as they are
    now lie in ``path/counts`` (:func:`window_totals`). Tokens are ASCII-whitespace, empties kept.
    """
    make_folder(lines.sparkSession, f"{path}/revisions")

    def count(batch: DataFrame) -> DataFrame:
        tokens = word_tokens(batch, drop_empty=False, keep=["delivery", "sent_at"])
        return windowed_counts(tokens, "sent_at", ["delivery", "word"], size, slide)

    return _keep(lines, count, window_totals(lines.sparkSession, f"{path}/counts"), checkpoint, trigger, f"{path}/revisions")
