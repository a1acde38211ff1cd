"""Keyed sums: row counts and summed weights per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_sum(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column | None = None,
    count_name: str = "cnt",
    sum_name: str | None = None,
) -> DataFrame:
    """``keys..., count_name[, sum_name]``: rows per key and, with a weight, its sum.

    The sum ignores null weights and is null when all are null. Spark aggregates each
    partition before the shuffle, so a key holding a large share of rows stays cheap.
    """
    measures = [F.count(F.lit(1)).alias(count_name)]
    if weight is not None:
        measures.append(F.sum(weight).alias(sum_name or "total"))
    return df.groupBy(*keys).agg(*measures)
