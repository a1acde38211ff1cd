"""Jobs whose result is not fixed by SQL, checked against brute force on the tables."""

import pytest
from pyspark.sql import functions as F

from brook.plans import roster_jobs, stream_jobs, table_jobs
from brook.plans.roster_jobs import ROSTER_PARSE_PERMISSIVE_SQL
from tests.support import duckdb_rows, tables_dir


def _within_rank_bound(values, threshold, p=0.875, eps=0.01):
    n = len(values)
    below = sum(v < threshold for v in values)
    at_or_below = sum(v <= threshold for v in values)
    return threshold in values and below <= (p + eps) * n and at_or_below >= (p - eps) * n


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approximate_age_threshold_is_within_one_percent_of_rank(spark, scale):
    folder = tables_dir(scale)
    _, rows = duckdb_rows(
        f"SELECT TRY_CAST(age AS BIGINT) FROM ({ROSTER_PARSE_PERMISSIVE_SQL}) "
        "WHERE name IS NOT NULL AND regexp_full_match(age, '[+-]?[0-9]+')",
        folder,
    )
    ages = [r[0] for r in rows if r[0] is not None]
    row = roster_jobs.approx_age_threshold_numeric(spark, folder).first()
    assert row.n == len(ages)
    assert _within_rank_bound(ages, row.threshold)
    half = int(row.threshold / 2)
    assert row.low == f"0<age<={half}" and row.high == f"age>{2 * half}"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approximate_price_threshold_is_within_one_percent_of_rank(spark, scale):
    folder = tables_dir(scale)
    _, rows = duckdb_rows("SELECT o_totalprice FROM orders WHERE o_totalprice IS NOT NULL", folder)
    prices = [r[0] for r in rows]
    row = table_jobs.approx_orders_price_threshold(spark, folder).first()
    assert row.n == len(prices) and _within_rank_bound(prices, row.threshold)


def test_batch_snapshots_end_in_the_final_totals(spark):
    folder = tables_dir("sf0.001")
    snaps = stream_jobs.running_word_count_batch_snapshots(spark, folder)
    assert snaps.where(F.col("cnt") <= 0).count() == 0
    last = snaps.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))
    final = stream_jobs.running_word_count(spark, folder)
    assert sorted(last.collect()) == sorted(final.select("word", "cnt").collect())


def test_watermarked_windows_emit_exact_counts_once(spark):
    # The whole table is one batch, so that no line is late.
    folder = tables_dir("sf0.001")
    closed = stream_jobs.sliding_word_count_watermarked(spark, folder)
    exact = stream_jobs.sliding_word_count(spark, folder)
    assert closed.groupBy("window_start", "word").count().where("count > 1").count() == 0
    joined = closed.join(exact.withColumnRenamed("cnt", "exact"), ["window_start", "window_end", "word"], "left")
    assert joined.where(F.col("exact").isNull() | (F.col("cnt") != F.col("exact"))).count() == 0
    assert closed.count() > 0.9 * exact.count()
