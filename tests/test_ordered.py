"""Running maximum over a global order, against a brute-force scan."""

import pytest

from brook.operators.ordered import prefix_max


@pytest.mark.parametrize("buckets", [1, 3, 7, 50])
def test_prefix_max_equals_a_scan(spark, buckets):
    rows = [(k, (k * 7919) % 1000 if k % 13 else None) for k in range(1, 400)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.before_max for r in prefix_max(df, "seq", "v", buckets=buckets).collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best, seq
        if v is not None:
            best = v if best is None else max(best, v)


def test_prefix_max_of_a_single_row(spark):
    df = spark.createDataFrame([(5, 1)], "seq long, v long")
    assert prefix_max(df, "seq", "v").first().before_max is None
