"""Property-based checks against plain-Python statements of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brook.functions.text import ASCII_WHITESPACE, SPACE, nonempty_tokens, split_tokens
from brook.operators.distribution import cumulative_distribution

WHITESPACE = " \t\n\x0b\f\r"
# Separators, Unicode spaces that do not separate, letters with and without accents.
ALPHABET = [" ", "\t", "\n", "\x0b", "\f", "\r", " ", "　", "a", "B", "é", "é", ",", "字"]
LINES = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join), min_size=1, max_size=60)
SLOW = settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_rule(line: str, separators: str) -> list[str]:
    """Cut at each single separator; drop a trailing run; an empty line is one empty token."""
    if line == "":
        return [""]
    trimmed = line.rstrip(separators)
    if trimmed == "":
        return []
    return re.split("[" + re.escape(separators) + "]", trimmed)


@SLOW
@given(LINES)
def test_split_rules_match_their_statement(spark, lines):
    df = spark.createDataFrame([(k, v) for k, v in enumerate(lines)], "k int, v string")
    got = df.select(
        "k",
        split_tokens("v", SPACE).alias("s"),
        split_tokens("v", ASCII_WHITESPACE).alias("w"),
        nonempty_tokens("v").alias("n"),
    ).collect()
    for row in got:
        line = lines[row.k]
        assert row.s == split_rule(line, " ")
        assert row.w == split_rule(line, WHITESPACE)
        assert row.n == [t for t in re.split("[" + re.escape(WHITESPACE) + "]", line) if t]


KEYED = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-5, 30)), st.booleans()), min_size=0, max_size=80
)


@SLOW
@given(KEYED, st.integers(1, 9))
def test_distribution_matches_brute_force(spark, rows, buckets):
    df = spark.createDataFrame([(k, "n" if counted else None) for k, counted in rows], "k int, name string")
    got = {
        r.k: (r.rows, r.total, r.cumulative, r.share)
        for r in cumulative_distribution(df, "k", "name", buckets=buckets).collect()
    }
    total = sum(1 for _, counted in rows if counted)
    expected = {}
    for key in {k for k, _ in rows}:
        own = sum(1 for k, c in rows if c and k == key)
        upto = sum(1 for k, c in rows if c and (k is None or (key is not None and k <= key)))
        share = None if total == 0 else (total - upto) / total
        expected[key] = (own, total, upto, share)
    assert got == expected


MATRICES = st.integers(2, 4).flatmap(
    lambda width: st.lists(
        st.lists(st.sampled_from([-2.0, 0.0, 0.5, 1.0, 3.0, 1e6]), min_size=width, max_size=width),
        min_size=2,
        max_size=40,
    )
)


STREAMS = st.tuples(LINES, st.lists(st.integers(0, 60), max_size=3))
STREAM_SETTINGS = settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _write_in_files(folder, lines, cuts):
    """Writes the lines, in order, as several files arriving one after another (one micro-batch each)."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    edges = sorted({0, len(lines), *[c % (len(lines) + 1) for c in cuts]})
    for n, (start, end) in enumerate(zip(edges, edges[1:])):
        pq.write_table(
            pa.table({"seq": pa.array(range(start, end), pa.int64()), "value": pa.array(lines[start:end], pa.string())}),
            f"{folder}/part-{n:03d}.parquet",
        )
        # The file source takes files in order of arrival (modification time).
        os.utime(f"{folder}/part-{n:03d}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))


@STREAM_SETTINGS
@given(STREAMS)
def test_stream_totals_do_not_depend_on_batch_cuts(spark, tmp_path_factory, stream):
    from collections import Counter

    from brook.streaming.counts import running_word_counts
    from brook.streaming.occurrences import read_occurrence_counts, write_occurrence_counts
    from brook.streaming.runs import finish
    from brook.streaming.snapshots import latest_totals, read_snapshots, snapshot_schema, write_snapshots

    lines, cuts = stream
    folder = tmp_path_factory.mktemp("stream")
    (folder / "in").mkdir()
    _write_in_files(folder / "in", lines, cuts)
    source = spark.readStream.schema("seq long, value string").option("maxFilesPerTrigger", 1).parquet(str(folder / "in"))

    updates = running_word_counts(source.select("value"))
    finish(write_snapshots(updates, str(folder / "out"), str(folder / "ck")))
    snaps = read_snapshots(spark, str(folder / "out"), snapshot_schema(updates))
    totals = {r.word: r.cnt for r in latest_totals(snaps, ["word"], ["cnt"]).collect()}
    words = [t for line in lines for t in re.split("[" + re.escape(WHITESPACE) + "]", line) if t]
    assert totals == dict(Counter(words))

    finish(write_occurrence_counts(source, str(folder / "rec"), str(folder / "ck2")))
    got = sorted((r.seq, r.pos, r.word, r.cnt) for r in read_occurrence_counts(spark, str(folder / "rec")).collect())
    seen: Counter = Counter()
    expected = []
    for seq, line in enumerate(lines):
        tokens = [t for t in re.split("[" + re.escape(WHITESPACE) + "]", line) if t]
        for pos, word in enumerate(tokens):
            seen[word] += 1
            expected.append((seq, pos, word, seen[word]))
    assert got == expected
