"""The stored state of message keys over several runs. All messages are made up for the test."""

import datetime as dt

from brook.plans.stream_jobs import message_latest_by_key

SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_latest_message_of_each_key_over_several_runs(spark, folder):
    def deliver(*messages):
        rows = [(k, v, "t", p, o, dt.datetime(2026, 1, 1), 0) for p, o, k, v in messages]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
        states = message_latest_by_key(spark, folder, run=f"{folder}/run").collect()
        return sorted((r.partition, bytes(r.key), r.offset, bytes(r.value)) for r in states)

    first = (0, 1, b"a", b"one")
    assert deliver(first, (0, 2, b"", b""), (0, 3, None, b"x"), (1, 1, b"a", b"\xff")) == [
        (0, b"", 2, b""), (0, b"a", 1, b"one"), (1, b"a", 1, b"\xff"),
    ]
    assert deliver((0, 4, b"a", b"two"), (0, 5, b"a", None)) == [(0, b"", 2, b""), (1, b"a", 1, b"\xff")]
    # Old messages that are read again change nothing, not even for a deleted key.
    assert deliver(first, (0, 4, b"a", b"two")) == [(0, b"", 2, b""), (1, b"a", 1, b"\xff")]
    for offset in range(6, 10):
        states = deliver((0, offset, b"a", b"%d" % offset))
    assert states == [(0, b"", 2, b""), (0, b"a", 9, b"9"), (1, b"a", 1, b"\xff")]
