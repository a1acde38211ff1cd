"""Small helpers that the operators of this package share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.session import run_folder

#: What separates words: space, tab, LF, VT, FF and CR. Other Unicode spaces are part of words.
WORD = r"[^\x20\x09-\x0D]+"

BATCH_ROWS = 1000


def freeze(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the session's shared checkpoint folder and read it back.

    This cuts the lineage: what follows sees one fixed version of the rows, which survives the
    loss of executors.
    """
    spark = frame.sparkSession
    folder = run_folder(spark, f"llm-{name}")
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def small_batches(frame: DataFrame) -> None:
    """From now on the session passes texts to Python in batches of at most ``BATCH_ROWS`` rows.

    The default of 10,000 rows holds a hundred megabytes of long texts, several times over.
    """
    conf = frame.sparkSession.conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def release_memory() -> None:
    """Return memory that is no longer in use to the system.

    Python workers live on after a task; what they keep is missing to the stages that follow on the same machine.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work``, for ``mapInArrow``, with a call of :func:`release_memory` at the end of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Arrays of numbers as the rows of a matrix; short ones end in zeros."""
    out = np.zeros((len(column), width))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(column)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[rows, places] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def without(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """``frame`` without the columns that an operator is about to add, whatever their case."""
    taken = {name.lower() for name in names}
    return frame.select(*[F.col(f"`{c}`") for c in frame.columns if c.lower() not in taken])


def tucked(frame: DataFrame, text: str, doc_id: str, **more: str) -> DataFrame:
    """``frame`` with its columns out of the way of those that an operator adds.

    Has ``own``, a struct of all columns but ``text``; ``text``; ``id``, the column ``doc_id``; and the columns that ``more`` names.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in frame.columns if c != text])
    named = [F.col(f"`{c}`").alias(name) for name, c in {"text": text, "id": doc_id, **more}.items()]
    return frame.select(own.alias("own"), *named)


def untucked(columns: Sequence[str], text: str) -> list[Column]:
    """The ``columns`` of a frame that :func:`tucked` packed, under their own names."""
    return [F.col("text").alias(c) if c == text else F.col("own").getField(c).alias(c) for c in columns]


def word_count(text: Column) -> Column:
    """The number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
