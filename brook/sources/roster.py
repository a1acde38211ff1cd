"""Roster lines ``id name age sex`` split on single spaces.

A line is split like the batch word count splits it (trailing spaces removed, an empty line is
one empty field, doubled or leading spaces give empty fields, tabs do not separate). Fields after
the fourth are ignored. A line with fewer than four fields is malformed: the strict parse fails
on it, the permissive parse fills the missing fields with null, and ``roster_rejects`` lists it.
Fields stay text, so ``01`` keeps its zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.functions.text import SPACE, split_tokens

ROSTER_FIELDS = ("id", "name", "age", "sex")


def parse_roster(
    df: DataFrame,
    text: str = "value",
    keep: Sequence[str] = ("file_name",),
    names: Sequence[str] = ROSTER_FIELDS,
    mode: str = "permissive",
) -> DataFrame:
    """``keep..., id, name, age, sex`` from each line; one output row per input row.

    ``mode='strict'`` fails the job on the first line with fewer fields than ``names``.
    """
    fields = split_tokens(text, SPACE)
    staged = df.select(*keep, F.col(text).alias("_line"), fields.alias("_fields"))
    if mode == "strict":
        staged = staged.where(
            F.when(
                F.size("_fields") < len(names),
                F.raise_error(F.concat(F.lit(f"roster line has fewer than {len(names)} fields: "), F.col("_line"))),
            ).otherwise(F.lit(True))
        )
    elif mode != "permissive":
        raise ValueError(f"unknown mode {mode!r}; use 'strict' or 'permissive'")
    return staged.select(*keep, *[F.get("_fields", i).alias(n) for i, n in enumerate(names)])


def roster_rejects(
    df: DataFrame, text: str = "value", keep: Sequence[str] = ("file_name",), width: int = len(ROSTER_FIELDS)
) -> DataFrame:
    """``keep..., value, fields``: lines with fewer than ``width`` fields, and how many they have."""
    counted = df.select(*keep, F.col(text).alias("value"), F.size(split_tokens(text, SPACE)).cast("int").alias("fields"))
    return counted.where(F.col("fields") < width)


def quarantine(rejects: DataFrame, path: str) -> None:
    """Writes rejected lines to ``path`` as Parquet; refuses to write over existing output."""
    rejects.write.mode("errorifexists").parquet(path)
