"""The current state of every message key, kept in a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from brook.streaming.runs import start
from brook.streaming.stored import StoredTable

_KEYS = [StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("key", BinaryType())]
_STATE = [StructField("offset", LongType()), StructField("timestamp", TimestampType()), StructField("value", BinaryType())]


def _states(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, StructType([*_KEYS, *_STATE]), [f.name for f in _KEYS])


def latest_states(spark: SparkSession, path: str) -> DataFrame:
    """``topic, partition, key, offset, timestamp, value``: the latest message of each key that isn't deleted."""
    return _states(spark, path).read().where(F.col("value").isNotNull())


def keep_latest(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keeps :func:`latest_states` at ``path`` up to date with ``messages``.

    Of the messages with a topic, partition and key, the one with the highest offset counts, whenever it is read. If its
    value is null, the key is deleted; the offset stays stored, so that an older message that is read again doesn't bring
    the key back. Messages without a key have no state.
    """
    table = _states(messages.sparkSession, path)
    state = [f.name for f in _STATE]

    def keep(batch: DataFrame, batch_id: int) -> None:
        latest = (
            batch.where(F.col("key").isNotNull())
            .groupBy(*table.keys)
            .agg(F.max_by(F.struct(*state), "offset").alias("new"))
            .select(*table.keys, "new.*")
        )
        before = table.read(before=batch_id).select(*table.keys, F.col("offset").alias("stored"))
        newer = F.col("stored").isNull() | (F.col("stored") < F.col("offset"))
        table.write(latest.join(before, list(table.keys), "left").where(newer), batch_id)

    return start(messages.writeStream.foreachBatch(keep), checkpoint, trigger)
