"""Starting stream writers and waiting for them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Bytes of waiting files for each partition of a stream's state.
BYTES_PER_STATE_PARTITION = 4 << 20


def make_folder(spark: SparkSession, path: str) -> None:
    """Makes the folder ``path`` on its own file system unless it is there, so that no batch yet reads as no rows."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(location)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None, path: str | None = None) -> StreamingQuery:
    """Starts ``writer`` with its checkpoint; ``trigger=None`` drains the input and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(path) if path else writer.start()


@contextmanager
def state_sized_for(spark: SparkSession, path: str) -> Iterator[None]:
    """Streams first started inside keep their state in as many partitions as the files now under ``path`` call for.

    Every micro-batch opens, writes and commits each partition of the state, however little it holds. With
    ``spark.sql.shuffle.partitions`` set for large batch jobs, a stream of several micro-batches takes mostly that. The
    setting stays the upper limit, and there is a partition for each core. A stream that was started before keeps its own.

    Executors that hold state in memory hold that of the last micro-batch only, which the next one or a repeat starts from.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    waiting = location.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(location).getLength()
    partitions, versions = "spark.sql.shuffle.partitions", "spark.sql.streaming.maxBatchesToRetainInMemory"
    before = {name: spark.conf.get(name) for name in (partitions, versions)}
    wanted = max(spark.sparkContext.defaultParallelism, -(-waiting // BYTES_PER_STATE_PARTITION))
    spark.conf.set(partitions, str(min(int(before[partitions]), wanted)))
    spark.conf.set(versions, "1")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def finish(query: StreamingQuery) -> StreamingQuery:
    """Waits for a draining query to stop and raises its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
    return query


def finish_triggered(query: StreamingQuery) -> StreamingQuery:
    """Lets a query on a timer take up all input there is, then stops it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def write_each(stream, handler, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Calls ``handler(row)`` for every row on the executors, batch by batch.

    ``handler`` may also be an object with ``open``, ``process`` and ``close`` methods, as
    ``DataStreamWriter.foreach`` accepts. Delivery is at least once: a replayed batch calls it again.
    """
    return start(stream.writeStream.foreach(handler), checkpoint, trigger)
