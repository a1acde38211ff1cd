"""Cumulative counts over an ordered key, upper-tail thresholds and band labels.

The literal formulation, ``count(c) OVER (ORDER BY k)`` with no partitioning, sends every
row through one task. Here the work is split instead:

1. count the counted column per distinct key (``groupBy``, aggregated before the shuffle,
   so a key holding a third of the rows costs one row per partition);
2. range-partition the distinct keys into order-preserving buckets and freeze that
   assignment with a reliable ``checkpoint()`` so every later branch sees the same buckets;
3. take running sums inside each bucket and add the totals of all earlier buckets, which
   form a table of at most ``buckets`` rows and are broadcast.

Keys compare by their Spark type: strings by code point, numbers numerically; nulls sort
first. The null key's rows therefore count towards every later key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brook.functions.text import strict_integer
from brook.session import checkpoint_root

# Above this many groups the per-group offsets are joined with a shuffle instead of broadcast.
BROADCAST_GROUP_LIMIT = 100_000


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def cumulative_distribution(
    df: DataFrame,
    key: str,
    counted: str | None = None,
    groups: Sequence[str] = (),
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """``groups..., key, rows, total, cumulative, share`` for each distinct key.

    ``rows`` counts the rows with that key whose ``counted`` column is not null (all rows when
    ``counted`` is None); ``cumulative`` counts those with a key null or <= this one (for the
    null key: the null key's rows); ``total`` counts all of them; ``share`` is
    ``(total - cumulative) / total`` and null when ``total`` is 0. With ``groups`` each group
    has its own ordering and totals. With ``weight`` a row counts as often as that column says.
    """
    checkpoint_root(df.sparkSession)
    measure = F.sum(weight) if weight else F.count(F.col(counted)) if counted else F.count(F.lit(1))
    per_key = df.groupBy(*groups, key).agg(measure.alias("rows"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(key).asc_nulls_first()]

    frozen = (
        per_key.repartitionByRange(_buckets(df, buckets), *order)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = frozen.withColumn("_running", F.sum("rows").over(within))

    # One row per bucket: small by construction, so the offsets are broadcast.
    bucket_order = Window.orderBy("_bucket")
    offsets = (
        frozen.groupBy("_bucket")
        .agg(F.sum("rows").alias("_bucket_rows"))
        .select(
            "_bucket",
            F.coalesce(
                F.sum("_bucket_rows").over(bucket_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_offset"),
            F.sum("_bucket_rows")
            .over(bucket_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            .alias("_all"),
        )
    )
    placed = running.join(F.broadcast(offsets), "_bucket").withColumn("_global", F.col("_running") + F.col("_offset"))

    if not groups:
        result = placed.select(key, "rows", F.col("_all").alias("total"), F.col("_global").alias("cumulative"))
    else:
        group_order = Window.orderBy(*[F.col(g).asc_nulls_first() for g in groups])
        starts = (
            frozen.groupBy(*groups)
            .agg(F.sum("rows").alias("total"))
            .select(
                *groups,
                "total",
                F.coalesce(
                    F.sum("total").over(group_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
                ).alias("_start"),
            )
        )
        if starts.count() <= BROADCAST_GROUP_LIMIT:
            starts = F.broadcast(starts)
        result = placed.join(starts, [placed[g].eqNullSafe(starts[g]) for g in groups]).select(
            *[placed[g] for g in groups],
            key,
            "rows",
            "total",
            (F.col("_global") - F.col("_start")).alias("cumulative"),
        )
    return result.withColumn(
        "share", F.try_divide(F.col("total") - F.col("cumulative"), F.col("total")).cast("double")
    )


def tail_rows(dist: DataFrame, key: str, tail: float = 0.125) -> DataFrame:
    """Distinct non-null keys with at most ``tail`` of the counted rows strictly above them."""
    return dist.where(F.col(key).isNotNull() & (F.col("share") <= F.lit(tail)))


def tail_threshold(dist: DataFrame, key: str, tail: float = 0.125) -> Column:
    """Aggregate: the lowest non-null key whose share of rows strictly above is <= ``tail``."""
    return F.min(F.when(F.col(key).isNotNull() & (F.col("share") <= F.lit(tail)), F.col(key)))


def with_bands(df: DataFrame, threshold: str, label: str, parse_text: bool = False) -> DataFrame:
    """Adds ``low, mid, high`` labels from ``i = threshold div 2``.

    The labels read ``0<label<=i``, ``i<label<=2i`` and ``label>2i``. With ``parse_text`` the
    threshold is text that must be a base-10 integer; any other non-null text fails the job.
    All three labels are null when the threshold is null.
    """
    value = F.col(threshold)
    if parse_text:
        parsed = strict_integer(value)
        value = F.coalesce(
            parsed,
            F.when(value.isNotNull(), F.raise_error(F.concat(F.lit("threshold is not an integer: "), F.col(threshold)))),
        )
    staged = df.withColumn("_bands_value", value.cast("bigint"))
    half = F.expr("_bands_value div 2")
    double = half * 2
    return staged.select(
        *df.columns,
        F.concat(F.lit(f"0<{label}<="), half.cast("string")).alias("low"),
        F.concat(half.cast("string"), F.lit(f"<{label}<="), double.cast("string")).alias("mid"),
        F.concat(F.lit(f"{label}>"), double.cast("string")).alias("high"),
    )


def threshold_bands(
    df: DataFrame, key: str, counted: str | None, tail: float = 0.125, label: str | None = None, buckets: int | None = None
) -> DataFrame:
    """One row ``threshold, low, mid, high``: the upper-tail threshold of ``key`` and its bands.

    A string key is ordered as text and its threshold must read as an integer; a numeric
    key is ordered as a number. The threshold keeps the key's type.
    """
    dist = cumulative_distribution(df, key, counted, buckets=buckets)
    one = dist.agg(tail_threshold(dist, key, tail).alias("threshold"))
    is_text = dict(df.dtypes)[key] == "string"
    return with_bands(one, "threshold", label or key, parse_text=is_text)


def threshold_sweep(
    df: DataFrame,
    key: str,
    counted: str | None,
    tails: Sequence[float],
    label: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """``tail, threshold, low, mid, high`` for several tails from one distribution.

    Labels are null where the threshold is null or does not read as an integer.
    """
    dist = cumulative_distribution(df, key, counted, buckets=buckets)
    one = dist.agg(*[tail_threshold(dist, key, t).alias(f"_t{n}") for n, t in enumerate(tails)])
    rows = one.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(float(t)).alias("tail"), F.col(f"_t{n}").alias("threshold"))
                    for n, t in enumerate(tails)
                ]
            )
        )
    )
    name = label or key
    if dict(df.dtypes)[key] == "string":
        parsed = strict_integer(F.col("threshold").cast("string"))
    else:
        parsed = F.col("threshold").cast("bigint")
    half = F.expr("_sweep_value div 2")
    staged = rows.withColumn("_sweep_value", parsed)
    return staged.select(
        "tail",
        "threshold",
        F.concat(F.lit(f"0<{name}<="), half.cast("string")).alias("low"),
        F.concat(half.cast("string"), F.lit(f"<{name}<="), (half * 2).cast("string")).alias("mid"),
        F.concat(F.lit(f"{name}>"), (half * 2).cast("string")).alias("high"),
    )


def tail_threshold_summary(
    df: DataFrame, key: str, counted: str | None, tail: float = 0.125, buckets: int | None = None
) -> DataFrame:
    """One row ``threshold, total, above``: the threshold, the counted rows, and those above it."""
    dist = cumulative_distribution(df, key, counted, buckets=buckets)
    qualifies = F.col(key).isNotNull() & (F.col("share") <= F.lit(tail))
    return dist.agg(
        tail_threshold(dist, key, tail).alias("threshold"),
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("total"),
        F.min_by(F.when(qualifies, F.col("total") - F.col("cumulative")), F.when(qualifies, F.col(key)))
        .cast("bigint")
        .alias("above"),
    )


def approx_tail_threshold(df: DataFrame, key: str, tail: float = 0.125, accuracy: int = 10_000) -> DataFrame:
    """One row ``n, threshold``: an approximate (1 - tail) quantile over the non-null keys.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the whole table is one
    pass with no shuffle of rows; its rank error is about ``1 / accuracy`` of ``n``.
    """
    present = df.where(F.col(key).isNotNull())
    return present.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(key), F.lit(1.0 - tail), F.lit(accuracy)).alias("threshold"),
    )
