"""Streaming jobs over the line stream, the events table and recorded messages.

Each job reads its table as a file stream, runs to the end of the available input with a
checkpoint in a new run folder under the session's ``spark.checkpoint.dir``, and returns
its final result read back from what the stream wrote. The same stream builders run
continuously with a processing-time trigger (see ``brook.streaming``).
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.records import message_line, word_with_count_line
from brook.functions.text import decode_utf8
from brook.functions.time import utc_instant
from brook.operators.ordered import prefix_max
from brook.operators.wordcount import word_count
from brook.session import run_folder
from brook.sources.messages import decode_messages, events_as_messages
from brook.sources.text import read_table, table_path, table_stream, text_file_stream
from brook.streaming.counts import (
    running_totals,
    running_word_counts,
    windowed_counts,
    windowed_word_counts,
)
from brook.streaming.latest import keep_latest, latest_states
from brook.streaming.messages import (
    consumed_offsets,
    log_lines,
    read_archive,
    track_offsets,
    write_archive,
    write_log,
)
from brook.streaming.occurrences import read_occurrence_counts, write_occurrence_counts
from brook.streaming.runs import finish, finish_triggered, start, state_sized_for
from brook.streaming.snapshots import latest_totals, read_snapshots, snapshot_schema, write_snapshots

CHAT_TOPIC = "chat-lines"


def _run_snapshots(spark: SparkSession, job: str, updates: DataFrame, files: str | None = None) -> tuple[str, DataFrame]:
    """``files``: where the stream's input lies, if it is read in several micro-batches."""
    run = run_folder(spark, job)
    with state_sized_for(spark, files) if files else nullcontext():
        query = write_snapshots(updates, f"{run}/out", f"{run}/checkpoint")
    finish(query)
    return run, read_snapshots(spark, f"{run}/out", snapshot_schema(updates))


def _final(
    spark: SparkSession, job: str, updates: DataFrame, keys: list[str], values: list[str], files: str | None = None
) -> DataFrame:
    _, snaps = _run_snapshots(spark, job, updates, files)
    return latest_totals(snaps, keys, values)


# Line stream ---------------------------------------------------------------------------

def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: final totals of the running word count over the line stream."""
    lines = table_stream(spark, tables_dir, "stream_lines", columns=["value"])
    return _final(spark, "running_word_count", running_word_counts(lines), ["word"], ["cnt"])


def running_word_count_batch_snapshots(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``word, cnt, batch_id``: the totals each micro-batch changed, one folder per batch.

    A batch reads ``max_files_per_trigger`` files of the table, or all that are there.
    """
    lines = table_stream(spark, tables_dir, "stream_lines", max_files_per_trigger, ["value"])
    table = table_path(tables_dir, "stream_lines")
    _, snaps = _run_snapshots(spark, "running_word_count_batch_snapshots", running_word_counts(lines), table)
    return snaps


def running_word_count_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, pos, word, cnt`` for every token occurrence of the line stream."""
    run = run_folder(spark, "running_word_count_per_record")
    lines = table_stream(spark, tables_dir, "stream_lines").select("seq", "value")
    finish(write_occurrence_counts(lines, f"{run}/out", f"{run}/checkpoint"))
    return read_occurrence_counts(spark, f"{run}/out")


def _sliding(
    spark: SparkSession, tables_dir: str, job: str, size: str, slide: str, watermark: str | None = None
) -> DataFrame:
    lines = table_stream(spark, tables_dir, "stream_lines").select("arrived_at", "value")
    updates = windowed_word_counts(lines, "arrived_at", "value", size, slide, watermark)
    return _final(spark, job, updates, ["window_start", "word"], ["window_end", "cnt"]).select(
        "window_start", "window_end", "word", "cnt"
    )


def sliding_word_count(spark: SparkSession, tables_dir: str, watermark: str | None = None) -> DataFrame:
    """``window_start, window_end, word, cnt`` in 2 s windows sliding by 1 s on receipt time.

    Without ``watermark`` every line counts however late, and window state is kept; with a
    delay such as ``"5 minutes"`` state is dropped once the watermark passes a window.
    """
    return _sliding(spark, tables_dir, "sliding_word_count", "2 seconds", "1 second", watermark)


def tumbling_word_count(spark: SparkSession, tables_dir: str, watermark: str | None = None) -> DataFrame:
    """``window_start, window_end, word, cnt`` in non-overlapping 2 s windows."""
    return _sliding(spark, tables_dir, "tumbling_word_count", "2 seconds", "2 seconds", watermark)


def sliding_word_count_hourly(spark: SparkSession, tables_dir: str, watermark: str | None = None) -> DataFrame:
    """``window_start, window_end, word, cnt`` in 2 h windows sliding by 1 h."""
    return _sliding(spark, tables_dir, "sliding_word_count_hourly", "2 hours", "1 hour", watermark)


def sliding_word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, word, line``: each window's count printed as ``WordWithCount{...}``.

    The printed lines are written through a single writer into one text file; the counting
    before it stays parallel.
    """
    counts = sliding_word_count(spark, tables_dir)
    line = word_with_count_line(F.col("word"), F.col("cnt")).alias("line")
    run = run_folder(spark, "sliding_word_count_lines")
    printed = alike_counts(counts).repartition(1).select(F.explode(F.array_repeat(line, F.col("times"))).alias("line"))
    printed.write.option("lineSep", "\n").text(f"{run}/lines")
    return counts.select("window_start", "word", line)


def alike_counts(counts: DataFrame) -> DataFrame:
    """``day, word, cnt, times``: how many windows that begin on ``day`` count ``word`` ``cnt`` times.

    Such windows print the same line, so a single writer needs it only once. Taking each day by itself bounds ``times`` by
    the windows of a day.
    """
    day = F.date_trunc("day", "window_start").alias("day")
    return counts.groupBy(day, "word", "cnt").agg(F.count(F.lit(1)).cast("int").alias("times"))


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source_host, lines, late_lines, max_delay_s`` per collector of the line stream.

    A line is late when its ``arrived_at`` is earlier than that of some line with a lower
    ``seq``; its delay is the gap to the latest such line. The largest delay is the smallest
    watermark that would keep every line in the windowed counts.
    """
    lines = read_table(spark, tables_dir, "stream_lines").select("seq", "source_host", "arrived_at")
    ordered = prefix_max(lines, "seq", "arrived_at", "before")
    delay = F.unix_micros("before") - F.unix_micros("arrived_at")
    late = F.col("before").isNotNull() & (delay > 0)
    return ordered.groupBy("source_host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, True)).alias("late_lines"),
        F.max(F.when(late, delay / 1_000_000.0)).alias("max_delay_s"),
    )


def sliding_word_count_watermarked(
    spark: SparkSession, tables_dir: str, watermark: str = "10 seconds", max_files_per_trigger: int | None = None
) -> DataFrame:
    """``window_start, window_end, word, cnt`` emitted once per window when it closes.

    Lines later than the watermark are dropped, and windows still open when the input ends
    are not emitted, as in a running stream. The watermark moves between micro-batches, which read
    ``max_files_per_trigger`` files of the table each, and drops lines from the second batch after that on; a table read in one
    batch has no late lines.
    """
    run = run_folder(spark, "sliding_word_count_watermarked")
    lines = table_stream(spark, tables_dir, "stream_lines", max_files_per_trigger).select("arrived_at", "value")
    closed = windowed_word_counts(lines, "arrived_at", "value", "2 seconds", "1 second", watermark)
    with state_sized_for(spark, table_path(tables_dir, "stream_lines")):
        query = start(closed.writeStream.format("parquet").outputMode("append"), f"{run}/checkpoint", None, f"{run}/out")
    finish(query)
    return spark.read.schema(closed.schema).parquet(f"{run}/out")


# Events --------------------------------------------------------------------------------

def events_running_count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``event_type, cnt``: final running count of events per type."""
    events = table_stream(spark, tables_dir, "events").select("event_type")
    return _final(spark, "events_running_count_by_type", running_totals(events, ["event_type"]), ["event_type"], ["cnt"])


def events_sliding_count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, window_end, event_type, cnt`` in 2 s windows sliding by 1 s on event time."""
    events = table_stream(spark, tables_dir, "events").select(utc_instant(F.col("ts")).alias("ts"), "event_type")
    updates = windowed_counts(events, "ts", ["event_type"], "2 seconds", "1 second")
    return _final(
        spark, "events_sliding_count_by_type", updates, ["window_start", "event_type"], ["window_end", "cnt"]
    ).select("window_start", "window_end", "event_type", "cnt")


def events_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``event_id, line``: each event logged as a message keyed by user id, valued by props."""
    run = run_folder(spark, "events_message_log")
    messages = events_as_messages(table_stream(spark, tables_dir, "events"))
    lines = messages.select("event_id", message_line(F.col("key"), F.col("value")).alias("line"))
    finish_triggered(write_log(lines, f"{run}/out", f"{run}/checkpoint", trigger="5 seconds"))
    return spark.read.schema(lines.schema).parquet(f"{run}/out")


# Messages ------------------------------------------------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "topic_messages")


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, line`` for every delivered message."""
    run = run_folder(spark, "message_log")
    lines = log_lines(_messages(spark, tables_dir))
    finish_triggered(write_log(lines, f"{run}/out", f"{run}/checkpoint", trigger="5 seconds"))
    return spark.read.schema(lines.schema).parquet(f"{run}/out")


def message_archive_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded message stream archived as JSON Lines and read back."""
    run = run_folder(spark, "message_archive_json")
    finish(write_archive(_messages(spark, tables_dir), f"{run}/out", f"{run}/checkpoint"))
    return read_archive(spark, f"{run}/out")


def message_consumed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, next_offset, messages`` after the whole table has been consumed."""
    run = run_folder(spark, "message_consumed_offsets")
    finish(track_offsets(_messages(spark, tables_dir), f"{run}/offsets", f"{run}/checkpoint"))
    return consumed_offsets(spark, f"{run}/offsets")


def message_latest_by_key(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """``topic, partition, key, offset, timestamp, value``: the latest message of each key, without deleted keys.

    With the same ``run`` folder it takes up the messages that have come since its last run; without one it starts anew.
    """
    run = run or run_folder(spark, "message_latest_by_key")
    finish(keep_latest(_messages(spark, tables_dir), f"{run}/states", f"{run}/checkpoint"))
    return latest_states(spark, f"{run}/states")


def message_running_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, key, cnt``: final running count of messages per topic and decoded key."""
    keyed = _messages(spark, tables_dir).select("topic", decode_utf8("key").alias("key"))
    return _final(spark, "message_running_count_by_key", running_totals(keyed, ["topic", "key"]), ["topic", "key"], ["cnt"])


def message_running_bytes_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, messages, bytes``: messages per decoded key and the bytes of their values."""
    keyed = _messages(spark, tables_dir).select(
        decode_utf8("key").alias("key"), F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("size")
    )
    updates = running_totals(
        keyed, ["key"], [F.count(F.lit(1)).alias("messages"), F.sum("size").cast("long").alias("bytes")]
    )
    return _final(spark, "message_running_bytes_by_key", updates, ["key"], ["messages", "bytes"])


def message_sliding_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, window_end, key, cnt`` in 2 s windows sliding by 1 s on message time."""
    keyed = _messages(spark, tables_dir).select("timestamp", decode_utf8("key").alias("key"))
    updates = windowed_counts(keyed, "timestamp", ["key"], "2 seconds", "1 second")
    return _final(
        spark, "message_sliding_count_by_key", updates, ["window_start", "key"], ["window_end", "cnt"]
    ).select("window_start", "window_end", "key", "cnt")


def _chat_values(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("topic") == CHAT_TOPIC).select("timestamp", decode_utf8("value").alias("value"))


def message_sliding_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, window_end, word, cnt`` over chat-lines messages by message time."""
    chat = _chat_values(_messages(spark, tables_dir))
    updates = windowed_word_counts(chat, "timestamp", "value", "2 seconds", "1 second")
    return _final(
        spark, "message_sliding_word_count", updates, ["window_start", "word"], ["window_end", "cnt"]
    ).select("window_start", "window_end", "word", "cnt")


def running_message_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: final running word count over chat-lines messages."""
    chat = _chat_values(_messages(spark, tables_dir)).select("value")
    return _final(spark, "running_message_word_count", running_word_counts(chat), ["word"], ["cnt"])


def running_word_count_of_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 2) -> DataFrame:
    """``word, cnt``: final running word count of text files streamed from ``folder``."""
    lines = text_file_stream(spark, folder, max_files_per_trigger).select("value")
    return _final(spark, "running_word_count_of_files", running_word_counts(lines), ["word"], ["cnt"], folder)


# Batch views of the message table --------------------------------------------------------

def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, timestamp, key, value`` with key and value decoded."""
    return decode_messages(read_table(spark, tables_dir, "topic_messages"))


def message_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, messages, keys, top_key, top_key_messages, top_share`` per topic.

    The hottest decoded key of each topic (ties to the lowest key, null first) and its share
    of the topic's messages, to size partitions and state before a key outgrows one task.
    Counts per (topic, key) are partial before the shuffle; the per-topic step sees one row
    per key.
    """
    messages = read_table(spark, tables_dir, "topic_messages").select("topic", decode_utf8("key").alias("key"))
    per_key = messages.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("cnt"))
    per_topic = per_key.groupBy("topic").agg(
        F.sum("cnt").alias("messages"),
        F.count(F.lit(1)).alias("keys"),
        F.min_by(F.struct("key", "cnt"), F.struct((-F.col("cnt")).alias("c"), F.col("key").alias("k"))).alias("_top"),
    )
    return per_topic.select(
        "topic",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("keys").cast("bigint").alias("keys"),
        F.col("_top.key").alias("top_key"),
        F.col("_top.cnt").cast("bigint").alias("top_key_messages"),
        (F.col("_top.cnt") / F.col("messages")).cast("double").alias("top_share"),
    )


def message_value_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt`` over chat-lines values, ASCII-whitespace tokens, empties dropped."""
    chat = read_table(spark, tables_dir, "topic_messages").where(F.col("topic") == CHAT_TOPIC)
    return word_count(chat.select(decode_utf8("value").alias("value")), "value", rule="whitespace", drop_empty=True)


# SQL stating the final results (DuckDB, tables as views under their names).

def _decoded_sql(col: str) -> str:
    """Bytes decoded as UTF-8 with each 0xFF byte (the malformed byte in recorded topics) as U+FFFD."""
    spaced = f"regexp_replace(hex({col}), '(..)', '\\1 ', 'g')"
    return f"decode(unhex(replace(replace({spaced}, 'FF ', 'EFBFBD '), ' ', '')))"


_SEP = r"[ \t\n\x0B\f\r]"
_NONEMPTY = f"list_filter(regexp_split_to_array(value, '{_SEP}+'), lambda x: x <> '')"
_WHITESPACE_KEEP = (
    f"CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '{_SEP}+$', '') = '' THEN []::VARCHAR[] "
    f"ELSE regexp_split_to_array(regexp_replace(value, '{_SEP}+$', ''), '{_SEP}') END"
)

DECODE_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", "timestamp", {_decoded_sql('key')} AS key, {_decoded_sql('value')} AS value
FROM topic_messages
"""

MESSAGE_ARCHIVE_JSON_SQL = DECODE_MESSAGES_SQL

MESSAGE_LOG_SQL = f"""
SELECT topic, partition, "offset",
       'key=' || coalesce(key, 'null') || '  value=' || coalesce(value, 'null') AS line
FROM ({DECODE_MESSAGES_SQL})
"""

EVENTS_MESSAGE_LOG_SQL = """
SELECT event_id, 'key=' || coalesce(user_id::VARCHAR, 'null') || '  value=' || coalesce(props, 'null') AS line FROM events
"""

MESSAGE_VALUE_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({_NONEMPTY}) AS word
      FROM (SELECT {_decoded_sql('value')} AS value FROM topic_messages WHERE topic = 'chat-lines'))
GROUP BY word
"""

RUNNING_MESSAGE_WORD_COUNT_SQL = MESSAGE_VALUE_WORD_COUNT_SQL

MESSAGE_CONSUMED_OFFSETS_SQL = """
SELECT topic, partition, (max("offset") + 1)::BIGINT AS next_offset, count(DISTINCT "offset")::BIGINT AS messages
FROM topic_messages GROUP BY topic, partition
"""

MESSAGE_LATEST_BY_KEY_SQL = """
SELECT topic, partition, key, "offset", timestamp, value FROM (
    SELECT DISTINCT * FROM topic_messages WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) = 1
) WHERE value IS NOT NULL
"""

MESSAGE_RUNNING_COUNT_BY_KEY_SQL = f"""
SELECT topic, {_decoded_sql('key')} AS key, count(*)::BIGINT AS cnt FROM topic_messages GROUP BY ALL
"""

MESSAGE_RUNNING_BYTES_BY_KEY_SQL = f"""
SELECT {_decoded_sql('key')} AS key, count(*)::BIGINT AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM topic_messages GROUP BY ALL
"""


def windows_sql(source: str, time_us: str, keys: str, size_s: int, slide_s: int) -> str:
    """Counts per window of ``size_s`` seconds sliding by ``slide_s``, over ``source``."""
    steps = ", ".join(f"({k})" for k in range(size_s // slide_s))
    return f"""
    SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + {size_s}) AS window_end, {keys}, count(*)::BIGINT AS cnt
    FROM (
        SELECT (floor({time_us} / {slide_s * 1_000_000}) - k) * {slide_s} AS start_s, {keys}
        FROM ({source}), (VALUES {steps}) AS steps(k)
        WHERE {time_us} IS NOT NULL
    )
    GROUP BY ALL
    """


# Words of a table's lines, with the columns to be filled in: without empty tokens, and with them.
LINE_WORDS_SQL = f"SELECT {{columns}}, unnest({_NONEMPTY}) AS word FROM {{table}}"
LINE_WORDS_KEPT_SQL = f"SELECT {{columns}}, unnest({_WHITESPACE_KEEP}) AS word FROM {{table}}"

_LINE_WORDS_SQL = LINE_WORDS_KEPT_SQL.format(columns="arrived_at", table="stream_lines")

SLIDING_WORD_COUNT_SQL = windows_sql(_LINE_WORDS_SQL, "epoch_us(arrived_at)", "word", 2, 1)
TUMBLING_WORD_COUNT_SQL = windows_sql(_LINE_WORDS_SQL, "epoch_us(arrived_at)", "word", 2, 2)
SLIDING_WORD_COUNT_HOURLY_SQL = windows_sql(_LINE_WORDS_SQL, "epoch_us(arrived_at)", "word", 7200, 3600)

SLIDING_WORD_COUNT_LINES_SQL = f"""
SELECT window_start, word, 'WordWithCount{{word=''' || word || ''', count=' || cnt || '}}' AS line
FROM ({SLIDING_WORD_COUNT_SQL})
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt FROM (SELECT unnest({_NONEMPTY}) AS word FROM stream_lines) GROUP BY word
"""

RUNNING_WORD_COUNT_PER_RECORD_SQL = f"""
SELECT seq, pos, word, (row_number() OVER (PARTITION BY word ORDER BY seq, pos))::BIGINT AS cnt
FROM (SELECT seq, (unnest(generate_series(0, len(t) - 1)))::INT AS pos, unnest(t) AS word
      FROM (SELECT seq, {_NONEMPTY} AS t FROM stream_lines))
"""

EVENTS_RUNNING_COUNT_BY_TYPE_SQL = "SELECT event_type, count(*)::BIGINT AS cnt FROM events GROUP BY event_type"

EVENTS_SLIDING_COUNT_BY_TYPE_SQL = windows_sql("SELECT ts, event_type FROM events", "epoch_us(ts)", "event_type", 2, 1)

MESSAGE_SLIDING_COUNT_BY_KEY_SQL = windows_sql(
    f'SELECT "timestamp", {_decoded_sql("key")} AS key FROM topic_messages', 'epoch_us("timestamp")', "key", 2, 1
)

MESSAGE_SLIDING_WORD_COUNT_SQL = windows_sql(
    f"""SELECT "timestamp", unnest({_WHITESPACE_KEEP}) AS word
        FROM (SELECT "timestamp", {_decoded_sql('value')} AS value FROM topic_messages WHERE topic = 'chat-lines')""",
    'epoch_us("timestamp")',
    "word",
    2,
    1,
)

MESSAGE_KEY_SKEW_SQL = f"""
SELECT topic, messages, keys, key AS top_key, cnt AS top_key_messages, cnt::DOUBLE / messages AS top_share
FROM (
    SELECT topic, key, cnt,
           sum(cnt) OVER (PARTITION BY topic)::BIGINT AS messages,
           count(*) OVER (PARTITION BY topic)::BIGINT AS keys,
           row_number() OVER (PARTITION BY topic ORDER BY cnt DESC, key ASC NULLS FIRST) AS place
    FROM (SELECT topic, {_decoded_sql('key')} AS key, count(*)::BIGINT AS cnt FROM topic_messages GROUP BY ALL)
)
WHERE place = 1
"""

STREAM_LATE_LINES_SQL = """
SELECT source_host, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE delay > 0)::BIGINT AS late_lines,
       max(delay / 1000000.0) FILTER (WHERE delay > 0) AS max_delay_s
FROM (
    SELECT source_host,
           epoch_us(max(arrived_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_us(arrived_at) AS delay
    FROM stream_lines
)
GROUP BY source_host
"""
