"""Long-running stream jobs started from the command line.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version> --py-files brook.zip \\
        brook/plans/services.py message-log --servers broker1:9092,broker2:9092 --topics file-events,audit \\
        --out hdfs:///logs/messages --checkpoint hdfs:///checkpoints/message-log

    spark-submit --py-files brook.zip brook/plans/services.py word-count --files hdfs:///incoming/text \\
        --out hdfs:///counts/words --checkpoint hdfs:///checkpoints/word-count

    spark-submit --py-files brook.zip brook/plans/services.py sliding-count --files hdfs:///incoming/text \\
        --size "2 seconds" --slide "1 second" --out hdfs:///counts/windows --checkpoint hdfs:///checkpoints/windows

Each job runs in micro-batches (5 seconds by default) until stopped, and resumes from its
checkpoint when started again with the same folders; ``--once`` processes what is available
and stops, for backfills.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from brook.sources.messages import read_kafka
from brook.sources.text import text_file_stream
from brook.streaming.counts import running_word_counts, windowed_word_counts
from brook.streaming.messages import log_lines, write_log
from brook.streaming.snapshots import write_snapshots


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a stream job until it is stopped.")
    sub = parser.add_subparsers(dest="job", required=True)
    log = sub.add_parser("message-log", help="write a 'key=... value=...' line per message")
    log.add_argument("--servers", required=True)
    log.add_argument("--topics", required=True, help="comma-separated topic names")
    log.add_argument("--starting-offsets", default="latest")
    count = sub.add_parser("word-count", help="running word count of text files arriving in a folder")
    sliding = sub.add_parser("sliding-count", help="word counts in sliding windows of processing time")
    for job in (count, sliding):
        job.add_argument("--files", required=True)
        job.add_argument("--files-per-batch", type=int, default=16)
        job.add_argument("--output-files", type=int, default=16, help="part files written per micro-batch")
    sliding.add_argument("--size", default="2 seconds")
    sliding.add_argument("--slide", default="1 second")
    sliding.add_argument("--watermark", default="0 seconds", help="close windows this long after they end")
    for job in (log, count, sliding):
        job.add_argument("--out", required=True)
        job.add_argument("--checkpoint", required=True)
        job.add_argument("--trigger", default="5 seconds")
        job.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"brook {args.job}").getOrCreate()
    trigger = None if args.once else args.trigger
    if args.job == "message-log":
        messages = read_kafka(spark, args.servers, args.topics.split(","), args.starting_offsets)
        query = write_log(log_lines(messages), args.out, args.checkpoint, trigger)
    else:
        lines = text_file_stream(spark, args.files, args.files_per_batch).select("value")
        if args.job == "word-count":
            updates = running_word_counts(lines)
        else:
            updates = windowed_word_counts(lines, None, "value", args.size, args.slide, args.watermark)
        # Changed totals are compacted per micro-batch, so a long-running stream does not write one
        # small file per state partition every few seconds.
        # A window of a running service is written once, when it closes. A drained folder has no later
        # batch that would close the last windows, so changed counts are written as they are.
        mode = "append" if args.job == "sliding-count" and not args.once else "update"
        query = write_snapshots(updates, args.out, args.checkpoint, trigger, args.output_files, mode)
    query.awaitTermination()


if __name__ == "__main__":
    main()
