"""Jobs over lines that come in deliveries: a table of word totals, and corrections to windows already counted.

Each takes up what has been delivered since its last run with the same ``run`` folder; without one it starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.plans.stream_jobs import LINE_WORDS_KEPT_SQL, LINE_WORDS_SQL, windows_sql
from brook.session import run_folder
from brook.sources.text import table_stream
from brook.streaming.revisions import REVISION_SCHEMA, keep_word_totals, revise_window_counts, word_totals
from brook.streaming.runs import finish
from brook.streaming.snapshots import read_batches


def word_totals_table(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """``word, cnt, last_delivery`` over all lines delivered so far."""
    run = run or run_folder(spark, "word_totals_table")
    lines = table_stream(spark, tables_dir, "line_deliveries", columns=["delivery", "value"])
    finish(keep_word_totals(lines, f"{run}/totals", f"{run}/checkpoint"))
    return word_totals(spark, f"{run}/totals").read()


def sliding_word_count_revisions(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """``delivery, window_start, window_end, word, old_cnt, new_cnt``: what each delivery changed in the 2 s windows sliding by 1 s."""
    run = run or run_folder(spark, "sliding_word_count_revisions")
    lines = table_stream(spark, tables_dir, "line_deliveries", columns=["delivery", "sent_at", "value"])
    finish(revise_window_counts(lines, f"{run}/out", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/out/revisions", REVISION_SCHEMA)


# SQL stating each result (DuckDB, tables as views under their names).

WORD_TOTALS_TABLE_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt, max(delivery)::INT AS last_delivery
FROM ({LINE_WORDS_SQL.format(columns="delivery", table="line_deliveries")}) GROUP BY word
"""

SLIDING_WORD_COUNT_REVISIONS_SQL = f"""
SELECT delivery, window_start, window_end, word, (new_cnt - cnt)::BIGINT AS old_cnt, new_cnt
FROM (
    SELECT *, (sum(cnt) OVER (PARTITION BY window_start, word ORDER BY delivery))::BIGINT AS new_cnt
    FROM ({windows_sql(LINE_WORDS_KEPT_SQL.format(columns="delivery, sent_at", table="line_deliveries"), "epoch_us(sent_at)", "delivery, word", 2, 1)})
)
"""
