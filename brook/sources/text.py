"""Text scans: one row per line, with the file each line came from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINE_SCHEMA = StructType([StructField("value", StringType(), True)])


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """``file_name, value``: every line of the text files under ``paths``.

    The schema is fixed to one string column, so nothing is inferred; the file path comes
    from the scan's metadata column.
    """
    return (
        spark.read.schema(LINE_SCHEMA)
        .text(list(paths))
        .select(F.col("_metadata.file_path").alias("file_name"), "value")
    )


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet`` read as a file stream.

    The schema is taken from the table's footer once and then fixed, narrowed to ``columns``
    when given. A table stored as a folder is read with all its part files, and files that appear in it
    later are picked up batch by batch.
    """
    schema = read_table(spark, tables_dir, name).schema
    if columns is not None:
        schema = StructType([schema[c] for c in columns])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    # A file stream reads folders only, so a single file is picked out of the one it lies in.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory()


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 2) -> DataFrame:
    """Lines of text files arriving under ``folder`` as a stream, ``file_name, value``.

    Lines end at line feeds only, so a carriage return stays inside its line.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("_metadata.file_path").alias("file_name"), "value")


def files_per_batch(spark: SparkSession, folder: str, least: int = 8, batches: int = 16) -> int:
    """How many files each micro-batch takes to read those now under ``folder`` in at most ``batches``; never below ``least``.

    A micro-batch has a cost of its own, however little it reads: it commits its state and its output. With a fixed
    number of files, a backlog of many small ones takes mostly that.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(folder)
    waiting = location.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(location).getFileCount()
    return max(least, -(-waiting // batches))


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text server, ``value``, as a stream.

    Spark reads a socket on the driver and cannot replay it after a failure, so this suits
    development and demos; production line streams should come from files or Kafka.
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
