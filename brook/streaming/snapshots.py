"""Per-micro-batch snapshots of changed totals, and the latest totals read back from them.

A stateful aggregation in ``update`` mode emits, for each micro-batch, the rows whose totals
changed. Each batch is written under ``batch_id=<id>`` with dynamic partition overwrite, so a
batch replayed after a restart replaces its own earlier attempt and nothing else: the output
is exactly once although ``foreachBatch`` itself is at least once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from brook.streaming.runs import make_folder, start


def write_batch(batch: DataFrame, batch_id: int, path: str, num_files: int | None = None) -> None:
    """Writes one micro-batch under ``path/batch_id=<id>``, replacing an earlier attempt of it."""
    out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if num_files:
        out = out.repartition(num_files)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def write_snapshots(
    updates: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    num_files: int | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Runs a streaming aggregation, one snapshot folder per micro-batch.

    In ``update`` mode a folder holds the totals that its batch changed. With a watermark, ``append`` writes
    each window once, in the batch that closes it.
    """
    make_folder(updates.sparkSession, path)
    writer = updates.writeStream.outputMode(mode).foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, path, num_files)
    )
    return start(writer, checkpoint, trigger)


def snapshot_schema(updates: DataFrame) -> StructType:
    return StructType(list(updates.schema.fields) + [StructField("batch_id", LongType(), True)])


def read_snapshots(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All snapshot rows with their ``batch_id``.

    Empty before the first batch; raises an ``AnalysisException`` if there is no such folder.
    """
    return spark.read.schema(schema).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that :func:`write_batch` wrote under ``path`` for all micro-batches, without their batch number."""
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def latest_totals(snapshots: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values of the last batch that changed it (null keys are a group too)."""
    latest = snapshots.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_last")
    )
    return latest.select(*keys, *[F.col("_last")[v].alias(v) for v in values])
