"""Cumulative distributions, tail thresholds and band labels."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brook.functions.text import strict_integer
from brook.operators.distribution import (
    approx_tail_threshold,
    cumulative_distribution,
    tail_threshold_summary,
    threshold_bands,
    threshold_sweep,
)
from brook.sources.roster import parse_roster, roster_rejects

# An invented climbing club of sixteen.
ROSTER = [f"{900 + i} {name} {age} {sex}" for i, (name, age, sex) in enumerate([
    ("Ilse", 17, "F"), ("Bo", 41, "M"), ("Cy", 23, "M"), ("Dag", 35, "M"), ("Eno", 23, "M"), ("Fay", 52, "F"),
    ("Gil", 19, "M"), ("Hux", 35, "M"), ("Ivo", 44, "M"), ("Jo", 23, "F"), ("Kim", 27, "F"), ("Lu", 35, "F"),
    ("Mia", 31, "F"), ("Ned", 38, "M"), ("Ola", 29, "F"), ("Pia", 35, "F"),
])]


def _roster(spark, lines):
    return spark.createDataFrame([("class.txt", v) for v in lines], "file_name string, value string")


def test_share_above_that_equals_the_tail_still_counts(spark):
    ages = parse_roster(_roster(spark, ROSTER)).select("name", "age")
    # Exactly two of sixteen are older than 41, an eighth; one more would be older than 38.
    row = threshold_bands(ages, "age", "name", 0.125, label="age").first()
    assert row.asDict() == {"threshold": "41", "low": "0<age<=20", "mid": "20<age<=40", "high": "age>40"}
    assert threshold_bands(ages, "age", "name", 0.124).first().threshold == "44"
    unnamed = ages.withColumn("name", F.when(F.col("age") != "52", F.col("name")))
    dist = {r.age: (r.total, r.cumulative) for r in cumulative_distribution(unnamed, "age", "name").collect()}
    assert (dist["35"], dist["44"], dist["52"]) == ((15, 12), (15, 15), (15, 15))


def test_text_order_differs_from_numeric_order(spark):
    df = spark.createDataFrame([("a", "9"), ("b", "10"), ("c", "10"), ("d", "100")], "name string, age string")
    assert threshold_bands(df, "age", "name", 0.125).first().threshold == "9"
    numeric = df.select("name", strict_integer("age").alias("age"))
    assert threshold_bands(numeric, "age", "name", 0.125).first().threshold == 100


def test_null_names_are_not_counted_but_their_keys_are_candidates(spark):
    df = spark.createDataFrame([("a", 10), ("b", 20), (None, 30)], "name string, age int")
    dist = {r.age: (r.total, r.cumulative) for r in cumulative_distribution(df, "age", "name").collect()}
    assert dist == {10: (2, 1), 20: (2, 2), 30: (2, 2)}
    assert threshold_bands(df, "age", "name", 0.125).first().threshold == 20


def test_null_keys_sort_first(spark):
    df = spark.createDataFrame([("a", None), ("b", None), ("c", 5), ("d", 6)], "name string, age int")
    dist = {r.age: r.cumulative for r in cumulative_distribution(df, "age", "name").collect()}
    assert dist == {None: 2, 5: 3, 6: 4}


def test_odd_threshold_and_empty_input(spark):
    one = spark.createDataFrame([("a", 31)], "name string, age int")
    assert threshold_bands(one, "age", "name").first().asDict() == {
        "threshold": 31, "low": "0<age<=15", "mid": "15<age<=30", "high": "age>30"
    }
    empty = spark.createDataFrame([], "name string, age int")
    assert threshold_bands(empty, "age", "name").first().asDict() == {
        "threshold": None, "low": None, "mid": None, "high": None
    }


def test_negative_threshold_halves_toward_zero(spark):
    df = spark.createDataFrame([("a", -5)], "name string, age int")
    row = threshold_bands(df, "age", "name").first()
    assert (row.low, row.mid, row.high) == ("0<age<=-2", "-2<age<=-4", "age>-4")


def test_text_threshold_that_is_not_an_integer_fails(spark):
    df = spark.createDataFrame([("a", "unknown")], "name string, age string")
    with pytest.raises(Exception, match="not an integer"):
        threshold_bands(df, "age", "name").collect()


def test_sweep_row_for_the_default_tail_equals_the_job(spark):
    ages = parse_roster(_roster(spark, ROSTER + ["09 x 24.0 m", "10 y 5 f"])).select("name", "age")
    sweep = {r.tail: r for r in threshold_sweep(ages, "age", "name", [0.01, 0.125, 0.5]).collect()}
    job = threshold_bands(ages, "age", "name").first()
    assert (sweep[0.125].threshold, sweep[0.125].low) == (job.threshold, job.low)
    assert sweep[0.01].threshold == "52"


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_bucketed_distribution_equals_the_literal_window(spark, buckets):
    rows = [(f"n{k}" if k % 7 else None, (k * 37) % 101 if k % 11 else None) for k in range(600)]
    df = spark.createDataFrame(rows, "name string, k int")
    got = {r.k: (r.rows, r.total, r.cumulative) for r in cumulative_distribution(df, "k", "name", buckets=buckets).collect()}
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy(F.col("k").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    literal = df.select("k", F.count("name").over(total).alias("t"), F.count("name").over(upto).alias("c")).distinct()
    rows_per_key = df.groupBy("k").agg(F.count("name").alias("rows"))
    joined = literal.join(rows_per_key, literal.k.eqNullSafe(rows_per_key.k)).select(literal.k, "rows", "t", "c")
    expected = {r.k: (r.rows, r.t, r.c) for r in joined.collect()}
    assert got == expected


def test_grouped_distribution_restarts_per_group(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 2.0), (1, 5.0), (1, 3.0)], "g int, v double")
    got = {(r.g, r.v): (r.total, r.cumulative) for r in cumulative_distribution(df, "v", None, groups=["g"], buckets=3).collect()}
    assert got == {(0, 1.0): (3, 1), (0, 2.0): (3, 3), (1, 3.0): (2, 1), (1, 5.0): (2, 2)}


def test_threshold_summary_reports_rows_above(spark):
    df = spark.createDataFrame([(k, float(k % 50)) for k in range(400)], "id long, price double")
    row = tail_threshold_summary(df, "price", "id").first()
    # 8 ids per price: 42.0 has 344 at or below it (14% above), 43.0 has 352 (12% above).
    assert (row.threshold, row.total, row.above) == (43.0, 400, 48)


def test_approximate_threshold_is_within_its_rank_bound(spark):
    values = [(k % 997) for k in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "age long")
    row = approx_tail_threshold(df, "age").first()
    n = len(values)
    below = sum(v < row.threshold for v in values)
    at_or_below = sum(v <= row.threshold for v in values)
    assert row.n == n and below <= 0.885 * n and at_or_below >= 0.865 * n


def test_roster_parse_modes(spark):
    df = _roster(spark, ["01 n 20 f x", "01 n 20", "", "a\tb c d e", "  "])
    rows = parse_roster(df).collect()
    assert (rows[0].id, rows[0].sex) == ("01", "f")
    assert rows[1].sex is None
    assert rows[3].id == "a\tb"
    assert [r.fields for r in roster_rejects(df).collect()] == [3, 1, 0]
    with pytest.raises(Exception, match="fewer than 4 fields"):
        parse_roster(df, mode="strict").collect()
    assert parse_roster(df.limit(1), mode="strict").count() == 1


def test_threshold_job_over_roster_text_files(spark, tmp_path):
    from brook.plans.roster_jobs import threshold_bands_of_files

    (tmp_path / "a.txt").write_text("\n".join(ROSTER[:4]) + "\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("\n".join(ROSTER[4:]), encoding="utf-8")
    row = threshold_bands_of_files(spark, str(tmp_path), strict=True).first()
    assert (row.threshold, row.mid) == ("41", "20<age<=40")
    assert threshold_bands_of_files(spark, str(tmp_path), numeric=True).first().threshold == 41


def test_read_lines_keeps_the_file_of_each_line(spark, tmp_path):
    from brook.sources.text import read_lines

    (tmp_path / "one.txt").write_text("x y\n\nz", encoding="utf-8")
    rows = read_lines(spark, str(tmp_path / "one.txt")).collect()
    assert [r.value for r in rows] == ["x y", "", "z"]
    assert all(r.file_name.endswith("one.txt") for r in rows)
