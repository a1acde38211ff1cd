"""Word-count jobs over text lines (``text_lines``) and documents (``documents``).

``text_lines`` holds ``file_name, line_no, value``: the lines of text files as a text scan
returns them. ``read_lines`` produces the same shape from real files.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.operators.correlation import correlation_of_blocks
from brook.operators.wordcount import document_word_count, line_tokens, top_words, word_count
from brook.sources.text import read_table

#: Keywords of a file at most.
KEYWORDS = 10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt`` over all lines split at each single space, empty tokens kept."""
    return word_count(_lines(spark, tables_dir).select("value"), "value", rule="space")


def batch_word_count_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt`` over all lines split at single ASCII whitespace, empty tokens dropped."""
    return word_count(_lines(spark, tables_dir).select("value"), "value", rule="whitespace", drop_empty=True)


def line_tokens_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, pos, token`` under the single-space rule."""
    return line_tokens(_lines(spark, tables_dir), "value", keys=("file_name", "line_no"), rule="space")


def line_tokens_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, pos, token`` under the single-ASCII-whitespace rule, empties kept."""
    return line_tokens(_lines(spark, tables_dir), "value", keys=("file_name", "line_no"), rule="whitespace")


def per_file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, word, cnt``: the single-space word count of each file."""
    return word_count(_lines(spark, tables_dir), "value", rule="space", by=("file_name",))


def word_count_top_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, word, cnt``: the twenty most frequent tokens of the batch word count."""
    return top_words(batch_word_count(spark, tables_dir), 20)


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt`` over every line of every document, single-space rule."""
    return document_word_count(read_table(spark, tables_dir, "documents").select("text"), "text")


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, rank, word, cnt, files, score``: the ten words that set each text file apart.

    ``score`` is ``cnt * ln(F / files)``, with ``F`` files of which ``files`` hold the word. Words that all files
    hold are no keywords. Spark ranks within each partition first, so few rows of a large file move.
    """
    lines = _lines(spark, tables_dir).select("file_name", "value")
    counts = word_count(lines, "value", rule="whitespace", drop_empty=True, by=("file_name",))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.select("file_name").distinct().count()
    score = F.round(F.col("cnt") * F.log(F.lit(float(total)) / F.col("files")), 6)
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    scored = counts.join(spread.where(F.col("files") < total), "word").withColumn("score", score)
    ranked = scored.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= KEYWORDS)
    return ranked.select("file_name", "rank", "word", "cnt", "files", "score")


def word_correlation_matrix(spark: SparkSession, tables_dir: str, words: int = 1000) -> DataFrame:
    """``word_a, word_b, r``: which of the most frequent words occur in the same documents.

    Pearson correlations between how often each document holds the words, for each pair once, in byte order.
    """
    texts = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull()).select("text")
    documents = texts.count()
    # At most ``words`` rows reach the driver and the tasks.
    frequent = sorted(top_words(word_count(texts, "text", rule="whitespace", drop_empty=True), words).collect(), key=lambda r: r["word"].encode())
    if not frequent:
        return spark.createDataFrame([], "word_a string, word_b string, r double")
    places = {row["word"].encode(): i for i, row in enumerate(frequent)}

    def occurrences(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((len(batch), len(places)))
        for row, text in enumerate(batch.column(0)):
            # Bytes split at ASCII white space only.
            for word, n in Counter(text.as_py().encode().split()).items():
                if word in places:
                    out[row, places[word]] = n
        return out

    matrix = correlation_of_blocks(texts, occurrences, [row["cnt"] / documents for row in frequent]).where("i < j")
    named = F.broadcast(spark.createDataFrame([(i, row["word"]) for i, row in enumerate(frequent)], "place int, word string"))
    return (
        matrix.join(named.toDF("i", "word_a"), "i").join(named.toDF("j", "word_b"), "j").select("word_a", "word_b", "r")
    )


# SQL stating what each job returns (DuckDB, tables as views under their names).

def _space_tokens_sql(col: str) -> str:
    trimmed = f"regexp_replace({col}, ' +$', '')"
    return (
        f"CASE WHEN {col} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({trimmed}, ' ') END"
    )


def _whitespace_tokens_sql(col: str) -> str:
    sep = r"[ \t\n\x0B\f\r]"
    trimmed = f"regexp_replace({col}, '{sep}+$', '')"
    return (
        f"CASE WHEN {col} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({trimmed}, '{sep}') END"
    )


def _nonempty_tokens_sql(col: str) -> str:
    return rf"list_filter(regexp_split_to_array({col}, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')"


BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({_space_tokens_sql('value')}) AS word FROM text_lines)
GROUP BY word
"""

BATCH_WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({_nonempty_tokens_sql('value')}) AS word FROM text_lines)
GROUP BY word
"""

LINE_TOKENS_SPACE_SQL = f"""
SELECT file_name, line_no, (unnest(generate_series(0, len(t) - 1)))::INT AS pos, unnest(t) AS token
FROM (SELECT file_name, line_no, {_space_tokens_sql('value')} AS t FROM text_lines)
"""

LINE_TOKENS_WHITESPACE_SQL = f"""
SELECT file_name, line_no, (unnest(generate_series(0, len(t) - 1)))::INT AS pos, unnest(t) AS token
FROM (SELECT file_name, line_no, {_whitespace_tokens_sql('value')} AS t FROM text_lines)
"""

PER_FILE_WORD_COUNT_SQL = f"""
SELECT file_name, word, count(*)::BIGINT AS cnt
FROM (SELECT file_name, unnest({_space_tokens_sql('value')}) AS word FROM text_lines)
GROUP BY file_name, word
"""

WORD_COUNT_TOP_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY cnt DESC, word ASC))::INT AS rank, word, cnt
FROM ({BATCH_WORD_COUNT_SQL}) AS counts
ORDER BY cnt DESC, word ASC
LIMIT 20
"""

DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (
    SELECT unnest({_space_tokens_sql('line')}) AS word
    FROM (SELECT unnest(string_split(regexp_replace(text, '\\n$', ''), chr(10))) AS line FROM documents)
)
GROUP BY word
"""

FILE_KEYWORDS_SQL = f"""
SELECT file_name, rank::INT AS rank, word, cnt, files, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank
    FROM (
        SELECT *, round(cnt * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files), 6) AS score
        FROM (
            SELECT file_name, word, count(*)::BIGINT AS cnt, (count(*) OVER (PARTITION BY word))::BIGINT AS files
            FROM (SELECT file_name, unnest({_nonempty_tokens_sql('value')}) AS word FROM text_lines)
            GROUP BY file_name, word
        )
    )
    WHERE score > 0
)
WHERE rank <= 10
"""
