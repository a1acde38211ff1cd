"""Streaming jobs fed from files in several micro-batches, including a stop and restart."""

import datetime as dt
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brook.plans import stream_jobs
from brook.streaming.counts import running_word_counts, windowed_word_counts
from brook.streaming.occurrences import number_occurrences, read_occurrence_counts, write_occurrence_counts
from brook.streaming.runs import finish
from brook.streaming.snapshots import latest_totals, read_snapshots, snapshot_schema, write_snapshots

UTC = dt.timezone.utc


def _drop(folder, n, table: pa.Table):
    """Adds one input file, as a producer dropping a file into the stream's folder would."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, f"{folder}/part-{n:05d}.parquet")


def _lines(folder, n, values, seqs=None, times=None):
    seqs = seqs or list(range(n * 100, n * 100 + len(values)))
    times = times or [dt.datetime(2026, 3, 2, tzinfo=UTC)] * len(values)
    _drop(folder, n, pa.table({
        "seq": pa.array(seqs, pa.int64()),
        "arrived_at": pa.array(times, pa.timestamp("us", tz="UTC")),
        "value": pa.array(values, pa.string()),
    }))


def _stream(spark, folder):
    return spark.readStream.schema("seq long, arrived_at timestamp, value string").option("maxFilesPerTrigger", 1).parquet(folder)


def _snapshots_run(spark, src, out, ck):
    updates = running_word_counts(_stream(spark, src).select("value"))
    finish(write_snapshots(updates, out, ck))
    snaps = read_snapshots(spark, out, snapshot_schema(updates))
    return {(r.batch_id, r.word): r.cnt for r in snaps.collect()}


def test_running_count_emits_changed_totals_per_batch_and_resumes(spark, folder):
    src, out, ck = f"{folder}/in", f"{folder}/out", f"{folder}/ck"
    _lines(src, 0, ["x y x"])
    assert _snapshots_run(spark, src, out, ck) == {(0, "x"): 2, (0, "y"): 1}
    _lines(src, 1, ["x z"])
    # The restart resumes from the checkpoint: batch 0 is not repeated.
    assert _snapshots_run(spark, src, out, ck) == {(0, "x"): 2, (0, "y"): 1, (1, "x"): 3, (1, "z"): 1}
    snaps = read_snapshots(spark, out, snapshot_schema(running_word_counts(_stream(spark, src).select("value"))))
    final = {r.word: r.cnt for r in latest_totals(snaps, ["word"], ["cnt"]).collect()}
    assert final == {"x": 3, "y": 1, "z": 1}


def test_stream_totals_equal_the_batch_count(spark, folder):
    src = f"{folder}/in"
    lines = ["a b\tb", " a  c ", "", "\x0b", "é é é", "a"]
    for n, line in enumerate(lines):
        _lines(src, n, [line])
    updates = running_word_counts(_stream(spark, src).select("value"))
    finish(write_snapshots(updates, f"{folder}/out", f"{folder}/ck"))
    snaps = read_snapshots(spark, f"{folder}/out", snapshot_schema(updates))
    final = {r.word: r.cnt for r in latest_totals(snaps, ["word"], ["cnt"]).collect()}
    assert final == {"a": 3, "b": 2, "c": 1, "é": 2, "é": 1}


def test_per_record_counts_and_restart(spark, folder):
    src, out, ck = f"{folder}/in", f"{folder}/out", f"{folder}/ck"
    _lines(src, 0, ["x y x"], seqs=[1])

    def run():
        finish(write_occurrence_counts(_stream(spark, src).select("seq", "value"), out, ck))
        return sorted(tuple(r) for r in read_occurrence_counts(spark, out).collect())

    assert run() == [(1, 0, "x", 1), (1, 1, "y", 1), (1, 2, "x", 2)]
    _lines(src, 1, ["x z"], seqs=[2])
    assert run() == [(1, 0, "x", 1), (1, 1, "y", 1), (1, 2, "x", 2), (2, 0, "x", 3), (2, 1, "z", 1)]


def test_sliding_windows_two_seconds_by_one(spark, folder):
    src = f"{folder}/in"
    base = dt.datetime(1970, 1, 1, tzinfo=UTC)
    times = [base + dt.timedelta(seconds=s) for s in (10.0, 10.5, 12.0)]
    _lines(src, 0, ["x", "x", "x"], times=times)
    updates = windowed_word_counts(_stream(spark, src), "arrived_at", "value", "2 seconds", "1 second")
    finish(write_snapshots(updates, f"{folder}/out", f"{folder}/ck"))
    snaps = read_snapshots(spark, f"{folder}/out", snapshot_schema(updates))
    got = {
        (int(r.window_start.replace(tzinfo=UTC).timestamp()), int(r.window_end.replace(tzinfo=UTC).timestamp()), r.cnt)
        for r in latest_totals(snaps, ["window_start", "word"], ["window_end", "cnt"]).collect()
    }
    assert got == {(9, 11, 2), (10, 12, 2), (11, 13, 1), (12, 14, 1)}


def _messages(folder, n, rows):
    cols = list(zip(*rows))
    _drop(folder, n, pa.table({
        "key": pa.array(cols[0], pa.binary()),
        "value": pa.array(cols[1], pa.binary()),
        "topic": pa.array(cols[2], pa.string()),
        "partition": pa.array(cols[3], pa.int32()),
        "offset": pa.array(cols[4], pa.int64()),
        "timestamp": pa.array([dt.datetime(2026, 3, 2, 0, 0, 0, 123456, tzinfo=UTC)] * len(rows), pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32()),
    }))


def test_a_word_in_most_lines_is_numbered_in_parts(spark):
    # One word in every line, over several parts of lines, and one that begins late.
    lines = spark.range(0, 50_000, 1, 7)
    tokens = lines.selectExpr("id AS seq", "0 AS pos", "'hot' AS word").union(
        lines.where("id >= 40000").selectExpr("id AS seq", "1 AS pos", "'late' AS word")
    )
    before = spark.createDataFrame([("hot", 5)], "word string, cnt long")
    counted = number_occurrences(tokens, before)
    wrong = counted.where("cnt != CASE word WHEN 'hot' THEN seq + 6 ELSE seq - 39999 END")
    assert counted.count() == 60_000 and wrong.isEmpty()


def test_write_each_calls_a_function_per_row(spark, folder):
    from brook.streaming.runs import write_each

    src = f"{folder}/in"
    _lines(src, 0, ["a", "b"])
    _lines(src, 1, ["c"])
    out = Path(folder) / "seen"
    out.mkdir()

    def handler(row):
        (out / f"{row.seq}.txt").write_text(row.value)

    finish(write_each(_stream(spark, src), handler, f"{folder}/ck", trigger=None))
    assert sorted(p.read_text() for p in out.iterdir()) == ["a", "b", "c"]


def test_utc_instant_ignores_the_session_time_zone(spark):
    from brook.functions.time import utc_instant

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT timestamp_ntz'2026-11-01 08:30:00.000001' AS t")
        micros = df.select(F.unix_micros(utc_instant(F.col("t"))).alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(2026, 11, 1, 8, 30, tzinfo=UTC).timestamp()) * 1_000_000 + 1


def test_text_file_stream_counts_each_file_once_across_a_restart(spark, folder):
    from brook.sources.text import text_file_stream

    src, out, ck = Path(folder) / "files", f"{folder}/out", f"{folder}/ck"
    src.mkdir()
    (src / "a.txt").write_text("x y\tx\r\n", encoding="utf-8")
    (src / "b.txt").write_text("y\x0bz", encoding="utf-8")

    def run():
        updates = running_word_counts(text_file_stream(spark, str(src), max_files_per_trigger=1).select("value"))
        finish(write_snapshots(updates, out, ck))
        snaps = read_snapshots(spark, out, snapshot_schema(updates))
        return {r.word: r.cnt for r in latest_totals(snaps, ["word"], ["cnt"]).collect()}

    assert run() == {"x": 2, "y": 2, "z": 1}
    (src / "c.txt").write_text("x\n", encoding="utf-8")
    assert run() == {"x": 3, "y": 2, "z": 1}


def test_a_backlog_of_many_small_files_takes_few_batches(spark, folder):
    from brook.sources.text import files_per_batch, text_file_stream

    for n in range(50):
        (Path(folder) / "files" / f"source={n}").mkdir(parents=True)
        (Path(folder) / "files" / f"source={n}" / "part.txt").write_text(f"x w{n}\n", encoding="utf-8")
    assert files_per_batch(spark, f"{folder}/files") == 8
    size = files_per_batch(spark, f"{folder}/files", least=2, batches=4)
    updates = running_word_counts(text_file_stream(spark, f"{folder}/files", size).select("value"))
    finish(write_snapshots(updates, f"{folder}/out", f"{folder}/ck"))
    snaps = read_snapshots(spark, f"{folder}/out", snapshot_schema(updates))
    assert sorted(r.cnt for r in snaps.where("word = 'x'").collect()) == [13, 26, 39, 50]
    assert latest_totals(snaps, ["word"], ["cnt"]).count() == 51


def test_a_single_writer_prints_each_window_from_few_rows(spark, folder, monkeypatch):
    # Every tenth second has a line; all but the last of them are alike.
    times = [dt.datetime(2026, 3, 2, 23, tzinfo=UTC) + dt.timedelta(seconds=10 * k) for k in range(720)]
    _lines(f"{folder}/stream_lines.parquet", 0, ["it's  so"] * 719 + ["so so"], times=times)
    monkeypatch.setattr(stream_jobs, "run_folder", lambda spark, job: f"{folder}/{job}")
    rows = stream_jobs.sliding_word_count_lines(spark, folder).collect()
    written = Path(folder, "sliding_word_count_lines", "lines").glob("part-*")
    texts = [path.read_text(encoding="utf-8") for path in written]
    assert len(texts) == 1 and sorted(texts[0].splitlines()) == sorted(r.line for r in rows)
    assert len(rows) == 2 * (3 * 719 + 1)
    monkeypatch.undo()
    alike = stream_jobs.alike_counts(stream_jobs.sliding_word_count(spark, folder))
    assert alike.count() == 7 and alike.agg(F.sum("times")).first()[0] == len(rows)


def test_processing_time_windows_hold_every_token_twice(spark, folder):
    src = f"{folder}/in"
    _lines(src, 0, ["a b", "a"])
    updates = windowed_word_counts(_stream(spark, src), None, "value", "2 seconds", "1 second")
    finish(write_snapshots(updates, f"{folder}/out", f"{folder}/ck"))
    snaps = read_snapshots(spark, f"{folder}/out", snapshot_schema(updates))
    final = latest_totals(snaps, ["window_start", "word"], ["window_end", "cnt"])
    totals = {r.word: r.total for r in final.groupBy("word").agg(F.sum("cnt").alias("total")).collect()}
    assert totals == {"a": 4, "b": 2}


def test_word_count_service_drains_a_folder_once(spark, folder):
    from brook.plans.services import main

    src = Path(folder) / "incoming"
    src.mkdir()
    (src / "a.txt").write_text("p q p\n", encoding="utf-8")
    (src / "b.txt").write_text("q\n", encoding="utf-8")
    out, ck = f"{folder}/out", f"{folder}/ck"
    main(["word-count", "--files", str(src), "--files-per-batch", "1", "--output-files", "1", "--out", out, "--checkpoint", ck, "--once"])
    snaps = spark.read.parquet(out)
    assert {r.word: r.cnt for r in latest_totals(snaps, ["word"], ["cnt"]).collect()} == {"p": 2, "q": 2}
    assert snaps.select("batch_id").distinct().count() == 2


def test_replayed_batch_replaces_only_its_own_snapshot(spark, folder):
    from brook.streaming.snapshots import write_batch

    path = f"{folder}/snapshots"
    first = spark.createDataFrame([("x", 1)], "word string, cnt long")
    write_batch(first, 0, path)
    write_batch(spark.createDataFrame([("y", 2)], "word string, cnt long"), 1, path)
    # A replay of batch 1 after a failure writes the same rows again.
    write_batch(spark.createDataFrame([("y", 2)], "word string, cnt long"), 1, path)
    rows = sorted((r.batch_id, r.word, r.cnt) for r in spark.read.parquet(path).collect())
    assert rows == [(0, "x", 1), (1, "y", 2)]


def test_sliding_count_service_windows_every_token_twice(spark, folder):
    from brook.plans.services import main

    src = Path(folder) / "incoming"
    src.mkdir()
    (src / "a.txt").write_text("p q\n\n", encoding="utf-8")
    out, ck = f"{folder}/out", f"{folder}/ck"
    main(["sliding-count", "--files", str(src), "--out", out, "--checkpoint", ck, "--once", "--output-files", "1"])
    snaps = spark.read.parquet(out)
    final = latest_totals(snaps, ["window_start", "word"], ["window_end", "cnt"])
    totals = {r.word: r.total for r in final.groupBy("word").agg(F.sum("cnt").alias("total")).collect()}
    assert totals == {"p": 2, "q": 2, "": 2}


def test_stream_reads_a_table_of_part_files(spark, folder):
    rows = spark.range(40).selectExpr("id AS seq", "concat('w', id % 3, ' x') AS value")
    rows.repartition(4).write.parquet(f"{folder}/parts/stream_lines.parquet")
    rows.coalesce(1).write.parquet(f"{folder}/whole")
    single = next(Path(folder, "whole").glob("part-*.parquet"))
    Path(folder, "one").mkdir()
    single.rename(Path(folder, "one", "stream_lines.parquet"))
    counts = [{(r.word, r.cnt) for r in stream_jobs.running_word_count(spark, f"{folder}/{d}").collect()} for d in ("parts", "one")]
    assert counts[0] == counts[1] == {("w0", 14), ("w1", 13), ("w2", 13), ("x", 40)}


def test_closed_windows_are_written_once_and_late_lines_dropped(spark, folder):
    table = f"{folder}/stream_lines.parquet"
    # Made-up lines; the fourth arrives minutes after its time.
    for seq, (second, value) in enumerate([(0, "a a"), (200, "b"), (300, "b"), (1, "a late"), (400, "c")]):
        line = spark.range(1).select(F.lit(seq).alias("seq"), F.timestamp_seconds(F.lit(second)).alias("arrived_at"), F.lit(value).alias("value"))
        line.coalesce(1).write.mode("append").parquet(table)
    closed = stream_jobs.sliding_word_count_watermarked(spark, folder, max_files_per_trigger=1)
    assert sorted((r.word, r.cnt) for r in closed.collect()) == [("a", 2)] * 2 + [("b", 1)] * 4
    snaps = stream_jobs.running_word_count_batch_snapshots(spark, folder, max_files_per_trigger=1)
    assert sorted((r.batch_id, r.cnt) for r in snaps.where("word = 'a'").collect()) == [(0, 2), (3, 3)]


def test_windows_of_processing_time_close_when_later_lines_arrive(spark, folder):
    src = f"{folder}/in"
    _lines(src, 0, ["p"])
    updates = windowed_word_counts(_stream(spark, src), None, "value", "2 seconds", "1 second", "0 seconds")
    query = write_snapshots(updates, f"{folder}/out", f"{folder}/ck", trigger="1 second", mode="append")
    try:
        query.processAllAvailable()
        time.sleep(2.5)
        _lines(src, 1, ["q"])
        query.processAllAvailable()
    finally:
        query.stop()
    rows = read_snapshots(spark, f"{folder}/out", snapshot_schema(updates)).where("word = 'p'").collect()
    assert len({r.window_start for r in rows}) == len(rows) == 2 and all(r.cnt == 1 for r in rows)


def _run_in_wide_session(spark, job, *args):
    """The result of ``job`` in a session of 40 shuffle partitions, and how many partitions the state of its stream has."""
    setting = "spark.sql.shuffle.partitions"
    before, root = spark.conf.get(setting), Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    seen = set(root.glob(f"{job.__name__}/*"))
    spark.conf.set(setting, "40")
    try:
        result = job(spark, *args)
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    (run,) = set(root.glob(f"{job.__name__}/*")) - seen
    return result, len([p for p in run.glob("checkpoint/state/0/*") if p.name.isdigit()])


def test_state_has_no_more_partitions_than_its_input_calls_for(spark, folder):
    for n in range(3):
        _lines(f"{folder}/stream_lines.parquet", n, [f"w{n} x"], times=[dt.datetime(2026, 3, 2, n, tzinfo=UTC)])
    cores = spark.sparkContext.defaultParallelism
    assert cores < 40
    snaps, partitions = _run_in_wide_session(spark, stream_jobs.running_word_count_batch_snapshots, folder, 1)
    assert partitions == cores
    assert sorted((r.batch_id, r.cnt) for r in snaps.where("word = 'x'").collect()) == [(0, 1), (1, 2), (2, 3)]
    closed, partitions = _run_in_wide_session(spark, stream_jobs.sliding_word_count_watermarked, folder, "10 seconds", 1)
    assert partitions == cores
    assert sorted((r.word, r.cnt) for r in closed.collect()) == [("w0", 1)] * 2 + [("w1", 1)] * 2 + [("x", 1)] * 4


def test_state_of_a_file_stream_fits_its_files(spark, folder):
    Path(folder, "files").mkdir()
    for n in range(3):
        Path(folder, "files", f"{n}.txt").write_text(f"w{n} x", encoding="utf-8")
    counts, partitions = _run_in_wide_session(spark, stream_jobs.running_word_count_of_files, f"{folder}/files", 1)
    assert partitions == spark.sparkContext.defaultParallelism < 40
    assert {(r.word, r.cnt) for r in counts.collect()} == {("w0", 1), ("w1", 1), ("w2", 1), ("x", 3)}
