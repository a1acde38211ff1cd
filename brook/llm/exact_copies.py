"""Exact copies found by sorting the contents.

Rows are range-partitioned by their text at sampled splitters and sorted there, so equal texts lie
next to each other, and one pass that compares whole neighbouring texts finds the groups of copies.
A splitter is the start of a text and a hash of all of it, which keeps the sample that the driver
gathers small whatever the length of the texts.

A text with very many copies would fill one partition. Such texts are counted beforehand; their sort key
ends in a number taken from the identifier, so that splitters can cut their copies into several runs.
Only these runs have to be joined up. There are at most ``HOT_TEXTS`` such texts, whatever the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.llm.frames import tucked, untucked

ADDED = ("keep_id", "group_size", "kept", "text_sha256")

#: Characters of a text that a splitter holds.
HEAD = 16

#: Texts that are cut into runs at most, the copies that each of them has at least, and the runs it is cut into at most.
HOT_TEXTS = 100_000
LEAST_COPIES = 1000
SPREAD = 256


def _grouped(docs: DataFrame, text: str, doc_id: str, keep: str, least_copies: int) -> DataFrame:
    """The rows of ``docs``, tucked away, with the four ``ADDED`` columns."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    smallest = keep == "smallest"
    rows = (
        tucked(docs, text, doc_id)
        .withColumn("body", F.coalesce("text", F.lit("")))
        .withColumn("hash", F.xxhash64("body"))
    )
    copies = max(least_copies, -(-rows.count() // HOT_TEXTS))
    hot = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > copies).select("hash")
    # Each of these texts has more than one HOT_TEXTSth of all rows.
    firsts = (
        rows.join(F.broadcast(hot), "hash", "left_semi")
        .groupBy("body")
        .agg((F.min("id") if smallest else F.max("id")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(F.sha2("body", 256).alias("sha"), "first", "copies")
    )

    run = Window.partitionBy("head", "hash", "spread", "body").orderBy(
        F.col("id").asc_nulls_last() if smallest else F.col("id").desc_nulls_last()
    )
    whole_run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spread = F.pmod(F.xxhash64("id"), F.lit(SPREAD))
    runs = (
        rows.join(F.broadcast(hot.withColumn("hot", F.lit(True))), "hash", "left")
        .withColumn("spread", F.when(F.col("hot"), spread).otherwise(0))
        .withColumn("head", F.left("body", F.lit(HEAD)))
        .repartitionByRange("head", "hash", "spread")
        .withColumn("place", F.row_number().over(run))
        .withColumn("run_first", F.first("id").over(whole_run))
        .withColumn("run_size", F.count(F.lit(1)).over(whole_run))
        .withColumn("text_sha256", F.sha2("body", 256))
    )
    joined = runs.join(F.broadcast(firsts), F.col("text_sha256") == F.col("sha"), "left")
    cut = F.col("copies").isNotNull()
    return joined.select(
        "own",
        "text",
        F.when(cut, F.col("first")).otherwise(F.col("run_first")).alias("keep_id"),
        F.coalesce("copies", "run_size").alias("group_size"),
        ((F.col("place") == 1) & (~cut | F.col("run_first").eqNullSafe(F.col("first")))).alias("kept"),
        "text_sha256",
    )


def mark_exact_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest", least_copies: int = LEAST_COPIES
) -> DataFrame:
    """All rows of ``docs`` with what became of them.

    Adds ``keep_id`` (identifier of the row that stays of the group of equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` (lowercase hex of the text in UTF-8); input columns of those names
    are replaced, all others stay as they are.

    - Texts are equal when they are identical; a null text counts as the empty text.
    - ``keep`` is ``"smallest"`` or ``"largest"``: which identifier stays. Rows with a null
      identifier stay only if their group has no other.
    - Of repeated rows with the same identifier and text exactly one is kept.
    - An empty table gives an empty result.

    Texts with more than ``least_copies`` copies are cut into runs where they would crowd one partition.
    """
    own = [c for c in docs.columns if c.lower() not in ADDED]
    return _grouped(docs, text, doc_id, keep, least_copies).select(*untucked(own, text), *ADDED)


def drop_exact_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest", least_copies: int = LEAST_COPIES
) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_exact_copies` keeps, with all their columns."""
    return _grouped(docs, text, doc_id, keep, least_copies).where("kept").select(*untucked(docs.columns, text))
