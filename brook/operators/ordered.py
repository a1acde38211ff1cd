"""Running maximum over a global row order without sending the rows through one task.

``max(v) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)`` with no
partitioning runs in one task. Here rows are cut into order-preserving buckets of ``k`` at
approximate quantiles (a pure function of ``k``, so every branch of the plan agrees), the
running maximum is taken inside each bucket, and the maximum of all earlier buckets, a table
of at most ``buckets`` rows, is broadcast and combined.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_max(df: DataFrame, order: str, value: str, name: str = "before_max", buckets: int | None = None) -> DataFrame:
    """Adds ``name``: the largest ``value`` over rows whose numeric ``order`` is strictly lower.

    ``order`` must be unique and not null; the first row gets null.
    """
    spark = df.sparkSession
    count = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    probabilities = [k / count for k in range(1, count)]
    cuts = df.agg(F.percentile_approx(F.col(order).cast("double"), probabilities, 10_000).alias("q")).first()["q"] or []
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    keyed = df.withColumn("_order", F.col(order).cast("double"))
    if len(splits) > 2:
        placed = Bucketizer(splits=splits, inputCol="_order", outputCol="_bucket").transform(keyed)
    else:
        placed = keyed.withColumn("_bucket", F.lit(0.0))

    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumn("_within", F.max(value).over(within))
    # One row per bucket, so the maxima of earlier buckets are broadcast.
    earlier = (
        placed.groupBy("_bucket")
        .agg(F.max(value).alias("_bucket_max"))
        .select(
            "_bucket",
            F.max("_bucket_max")
            .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_earlier"),
        )
    )
    joined = running.join(F.broadcast(earlier), "_bucket")
    return joined.select(*df.columns, F.greatest(F.col("_within"), F.col("_earlier")).alias(name))
