"""Running counts per record: every occurrence of a word with the word's total so far.

A micro-batch is cut into parts of consecutive lines. Words are counted per part first, which tells
with what number a word begins in each part; within a part its occurrences are then numbered. A word
that makes up a third of all tokens is so spread over as many tasks as there are parts.

The totals after each micro-batch are written beside the records, and the next one starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brook.operators.wordcount import token_array
from brook.streaming.runs import make_folder, start
from brook.streaming.snapshots import write_batch

RECORD_SCHEMA = "seq long, pos int, word string, cnt long"
TOTALS_SCHEMA = "word string, cnt long"

#: Values of the order column in a part, as a power of two.
PART_BITS = 14


def number_occurrences(tokens: DataFrame, before: DataFrame) -> DataFrame:
    """``seq, pos, word, cnt``: ``tokens`` (``seq, pos, word``) numbered per word by ``seq``, then ``pos``.

    Numbers go on from the totals ``before`` (``word, cnt``). Tokens without a ``seq`` come first.
    """
    parted = tokens.withColumn("part", F.coalesce(F.shiftright("seq", PART_BITS), F.lit(-(1 << 62))))
    earlier = Window.partitionBy("word").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy("word", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("in_batch", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(before, "word", "left")
        .select("word", "part", (F.col("in_batch") + F.coalesce("cnt", F.lit(0))).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy("word", "part").orderBy("seq", "pos"))
    return (
        parted.withColumn("place", place)
        .join(starts, ["word", "part"])
        .select("seq", "pos", "word", (F.col("start") + F.col("place")).alias("cnt"))
    )


def _of_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    return rows.where(F.col("batch_id") == batch_id).drop("batch_id")


def write_occurrence_counts(
    stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None, order: str = "seq", text: str = "value"
) -> StreamingQuery:
    """Writes ``seq, pos, word, cnt`` for every token of the lines in ``stream``; read them with :func:`read_occurrence_counts`.

    Tokens are ASCII-whitespace with empties dropped; ``pos`` is the index among a line's tokens. Within a
    micro-batch occurrences are numbered by ``order``, then ``pos``; micro-batches follow each other as the
    source delivers them (modification time for files, offsets for Kafka), whatever their ``order``.
    A replayed micro-batch replaces its own earlier attempt.
    """
    records, totals = f"{path}/records", f"{path}/totals"
    for folder in (records, totals):
        make_folder(stream.sparkSession, folder)
    tokens = stream.select(
        F.col(order).cast("long").alias("seq"), F.posexplode(token_array(text, "whitespace", drop_empty=True)).alias("pos", "word")
    )

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _of_batch(spark, totals, TOTALS_SCHEMA, batch_id - 1)
        write_batch(number_occurrences(batch, before), batch_id, records)
        new = _of_batch(spark, records, RECORD_SCHEMA, batch_id).select("word", "cnt")
        write_batch(before.union(new).groupBy("word").agg(F.max("cnt").alias("cnt")), batch_id, totals)

    return start(tokens.writeStream.foreachBatch(count), checkpoint, trigger)


def read_occurrence_counts(spark: SparkSession, path: str) -> DataFrame:
    """``seq, pos, word, cnt`` of all micro-batches written under ``path``."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{path}/records").drop("batch_id")
