"""Age distribution, tail thresholds and band labels over roster lines (``roster_lines``).

Roster lines read ``id name age sex``. Counted rows are rows with a non-null name, repeats
included. Ages are ordered as text by default (``'100' < '30' < '9'``); the ``_numeric``
jobs read them as base-10 integers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.text import strict_integer
from brook.operators.distribution import (
    approx_tail_threshold,
    cumulative_distribution,
    tail_rows,
    threshold_bands,
    threshold_sweep,
    with_bands,
)
from brook.session import run_folder
from brook.sources.roster import parse_roster, quarantine, roster_rejects
from brook.sources.text import read_lines, read_table

TAIL = 0.125
SWEEP_TAILS = (0.01, 0.05, 0.125, 0.25, 0.5)
# Up to this many distinct ages the per-age distribution is broadcast to the rows.
BROADCAST_AGE_LIMIT = 100_000


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster_lines")


def threshold_bands_of_files(spark: SparkSession, *paths: str, numeric: bool = False, strict: bool = False) -> DataFrame:
    """The threshold-and-bands job over roster text files read with a one-column string schema.

    ``strict`` fails on a line with fewer than four fields; ``numeric`` orders ages as numbers.
    """
    roster = parse_roster(read_lines(spark, *paths), mode="strict" if strict else "permissive")
    ages = roster.select("name", strict_integer("age").alias("age") if numeric else F.col("age"))
    return threshold_bands(ages, "age", "name", TAIL, label="age")


def roster_parse_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, id, name, age, sex``; missing fields are null."""
    return parse_roster(_roster(spark, tables_dir), mode="permissive")


def roster_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, value, fields``: lines with fewer than four fields, written to a quarantine folder.

    The rows returned are the quarantine read back; the strict parse fails exactly when it is
    not empty.
    """
    rejects = roster_rejects(_roster(spark, tables_dir))
    path = f"{run_folder(spark, 'roster_quarantine')}/rejects"
    quarantine(rejects, path)
    return spark.read.schema(rejects.schema).parquet(path)


def _ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_parse_permissive(spark, tables_dir).select("name", "age")


def roster_age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``age, rows, total, cumulative, share`` for each distinct non-null age, as text."""
    dist = cumulative_distribution(_ages(spark, tables_dir), "age", "name")
    return dist.where(F.col("age").isNotNull()).select("age", "rows", "total", "cumulative", "share")


def roster_age_distribution_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``age, rows, total, cumulative, share`` for each distinct integer age, ordered as numbers.

    Ages that do not read as base-10 integers count as null ages: they sort before all and
    add to every cumulative count, but get no row of their own.
    """
    ages = _ages(spark, tables_dir).select("name", strict_integer("age").alias("age"))
    dist = cumulative_distribution(ages, "age", "name")
    return dist.where(F.col("age").isNotNull()).select("age", "rows", "total", "cumulative", "share")


def roster_tail_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``age, cumulative, share`` for the ages whose share of rows above is at most 12.5%."""
    dist = cumulative_distribution(_ages(spark, tables_dir), "age", "name")
    return tail_rows(dist, "age", TAIL).select("age", "cumulative", "share")


def roster_age_cumulative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed row with the table's counted total and the cumulative count at its age.

    The per-age distribution is joined back to the rows on the age, null equal to null. It
    has one row per distinct age; when it is small it is broadcast, otherwise the join is a
    shuffle join whose hot ages adaptive execution splits.
    """
    rows = roster_parse_permissive(spark, tables_dir).select("file_name", "id", "name", "age")
    dist = cumulative_distribution(rows.select("name", "age"), "age", "name").select(
        F.col("age").alias("_age"), "total", F.col("cumulative").alias("current"), "share"
    )
    if dist.count() <= BROADCAST_AGE_LIMIT:
        dist = F.broadcast(dist)
    return rows.join(dist, rows["age"].eqNullSafe(dist["_age"])).select(
        "file_name", "id", "age", "total", "current", "share"
    )


def roster_age_threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``threshold, low, mid, high``: text-ordered age threshold for a 12.5% tail, and bands."""
    return threshold_bands(_ages(spark, tables_dir), "age", "name", TAIL, label="age")


def roster_age_threshold_bands_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``roster_age_threshold_bands`` with ages read as base-10 integers."""
    ages = _ages(spark, tables_dir).select("name", strict_integer("age").alias("age"))
    return threshold_bands(ages, "age", "name", TAIL, label="age")


def roster_age_band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, band, students, share``: how the students of each file spread over the numeric age bands.

    Students are rows with a name. ``band`` is null for ages that are no integer or in no band, and for all if
    there is no threshold; ``share`` is of the file's students.
    """
    bands = roster_age_threshold_bands_numeric(spark, tables_dir).first()
    students = roster_parse_permissive(spark, tables_dir).where(F.col("name").isNotNull())
    band = F.lit(None).cast("string")
    if bands["threshold"] is not None:
        half, age = int(bands["threshold"] / 2), strict_integer("age")
        band = (
            F.when((age > 0) & (age <= half), bands["low"]).when((age > half) & (age <= 2 * half), bands["mid"]).when(age > 2 * half, bands["high"])
        )
    counts = students.groupBy("file_name", band.alias("band")).agg(F.count(F.lit(1)).alias("students"))
    # At most four rows for each file.
    return counts.withColumn("share", F.col("students") / F.sum("students").over(Window.partitionBy("file_name")))


def roster_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``tail, threshold, low, mid, high`` for the tails 1%, 5%, 12.5%, 25% and 50%."""
    return threshold_sweep(_ages(spark, tables_dir), "age", "name", SWEEP_TAILS, label="age")


def approx_age_threshold_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, threshold, low, mid, high``: approximate numeric age threshold for a 12.5% tail.

    Only rows with a name and an integer age take part; the rank error is well under 1%.
    """
    ages = _ages(spark, tables_dir).where(F.col("name").isNotNull()).select(strict_integer("age").alias("age"))
    approx = approx_tail_threshold(ages, "age", TAIL)
    return with_bands(approx, "threshold", "age").select("n", "threshold", "low", "mid", "high")


# SQL stating each result (DuckDB, tables as views under their names): the literal window formulation.

_FIELDS_SQL = """
    SELECT file_name, value,
           CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f
    FROM roster_lines
"""

ROSTER_PARSE_PERMISSIVE_SQL = f"""
SELECT file_name, f[1] AS id, f[2] AS name, f[3] AS age, f[4] AS sex FROM ({_FIELDS_SQL})
"""

ROSTER_PARSE_REJECTS_SQL = f"""
SELECT file_name, value, len(f)::INT AS fields FROM ({_FIELDS_SQL}) WHERE len(f) < 4
"""

_TEXT_AGE_WINDOWS_SQL = f"""
    SELECT file_name, id, name, age,
           count(name) OVER () AS total,
           count(name) OVER (ORDER BY age ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current
    FROM ({ROSTER_PARSE_PERMISSIVE_SQL})
"""

_SHARE_SQL = "CASE WHEN total = 0 THEN NULL ELSE (total - current)::DOUBLE / total END"

ROSTER_AGE_CUMULATIVE_ROWS_SQL = f"""
SELECT file_name, id, age, total, current, {_SHARE_SQL} AS share FROM ({_TEXT_AGE_WINDOWS_SQL})
"""

ROSTER_AGE_DISTRIBUTION_SQL = f"""
SELECT age, count(name)::BIGINT AS rows, any_value(total) AS total, any_value(current) AS cumulative,
       any_value({_SHARE_SQL}) AS share
FROM ({_TEXT_AGE_WINDOWS_SQL})
WHERE age IS NOT NULL
GROUP BY age
"""

ROSTER_TAIL_AGES_SQL = f"""
SELECT age, cumulative, share FROM ({ROSTER_AGE_DISTRIBUTION_SQL}) WHERE share <= 0.125
"""


def _bands_sql(threshold: str, label: str) -> str:
    half = f"({threshold} // 2)"
    return (
        f"'0<{label}<=' || {half} AS low, {half} || '<{label}<=' || ({half} * 2) AS mid, "
        f"'{label}>' || ({half} * 2) AS high"
    )


ROSTER_AGE_THRESHOLD_BANDS_SQL = f"""
SELECT threshold, {_bands_sql('CAST(threshold AS BIGINT)', 'age')}
FROM (
    SELECT min(age) FILTER (WHERE age IS NOT NULL AND {_SHARE_SQL} <= 0.125) AS threshold
    FROM ({_TEXT_AGE_WINDOWS_SQL})
)
"""

ROSTER_AGE_THRESHOLD_BANDS_NUMERIC_SQL = f"""
SELECT threshold, {_bands_sql('threshold', 'age')}
FROM (
    SELECT min(age) FILTER (WHERE age IS NOT NULL AND {_SHARE_SQL} <= 0.125) AS threshold
    FROM (
        SELECT age, count(name) OVER () AS total,
               count(name) OVER (ORDER BY age ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current
        FROM (
            SELECT name, CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN TRY_CAST(age AS BIGINT) END AS age
            FROM ({ROSTER_PARSE_PERMISSIVE_SQL})
        )
    )
)
"""

ROSTER_THRESHOLD_SWEEP_SQL = f"""
SELECT tail, threshold,
       {_bands_sql("CASE WHEN regexp_full_match(threshold, '[+-]?[0-9]+') THEN TRY_CAST(threshold AS BIGINT) END", 'age')}
FROM (
    SELECT t.tail, min(w.age) FILTER (WHERE w.age IS NOT NULL AND
           CASE WHEN w.total = 0 THEN NULL ELSE (w.total - w.current)::DOUBLE / w.total END <= t.tail) AS threshold
    FROM ({_TEXT_AGE_WINDOWS_SQL}) AS w, (VALUES (0.01::DOUBLE), (0.05), (0.125), (0.25), (0.5)) AS t(tail)
    GROUP BY t.tail
)
"""

ROSTER_AGE_DISTRIBUTION_NUMERIC_SQL = f"""
SELECT age, count(name)::BIGINT AS rows, any_value(total) AS total, any_value(current) AS cumulative,
       any_value({_SHARE_SQL}) AS share
FROM (
    SELECT name, age, count(name) OVER () AS total,
           count(name) OVER (ORDER BY age ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current
    FROM (
        SELECT name, CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN TRY_CAST(age AS BIGINT) END AS age
        FROM ({ROSTER_PARSE_PERMISSIVE_SQL})
    )
)
WHERE age IS NOT NULL
GROUP BY age
"""

ROSTER_AGE_BAND_REPORT_SQL = f"""
SELECT file_name, band, count(*)::BIGINT AS students, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM (
    SELECT file_name, CASE WHEN age > 0 AND age <= half THEN low WHEN age > half AND age <= 2 * half THEN mid WHEN age > 2 * half THEN high END AS band
    FROM (
        SELECT file_name, name, CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN TRY_CAST(age AS BIGINT) END AS age
        FROM ({ROSTER_PARSE_PERMISSIVE_SQL})
    ), (SELECT threshold // 2 AS half, low, mid, high FROM ({ROSTER_AGE_THRESHOLD_BANDS_NUMERIC_SQL}))
    WHERE name IS NOT NULL
)
GROUP BY file_name, band
"""
