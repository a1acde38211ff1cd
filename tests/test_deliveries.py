"""Counts kept over deliveries that arrive one after the other, with stops between them. All lines are made up for the tests."""

from collections import Counter
from datetime import UTC, datetime, timedelta
import random

from brook.plans import delivery_jobs


def test_totals_and_corrections_follow_each_delivery(spark, folder):
    rng = random.Random(1)
    start = datetime(2026, 3, 2, tzinfo=UTC)
    totals, last, windows, corrections = Counter(), {}, Counter(), []
    for delivery in range(1, 11):
        lines = [(delivery, start + timedelta(seconds=rng.randrange(9)), rng.choice(["a b", "a  a", "", "b\t", "c"])) for _ in range(rng.randrange(5))]
        frame = spark.createDataFrame(lines, "delivery int, sent_at timestamp, value string")
        frame.repartition(2).write.mode("append").parquet(f"{folder}/line_deliveries.parquet")
        before = windows.copy()
        for _, sent, value in lines:
            totals.update(value.split())
            last |= dict.fromkeys(value.split(), delivery)
            tokens = value.rstrip("\t").split(" ")
            windows.update((sent - timedelta(seconds=k), word) for k in (0, 1) for word in tokens)
        corrections += [(delivery, w, word, before[w, word], n) for (w, word), n in windows.items() if n != before[w, word]]
        if delivery % 3 != 1:
            # Every third delivery is taken up together with the next one.
            found = delivery_jobs.word_totals_table(spark, folder, f"{folder}/totals").collect()
            assert {r.word: (r.cnt, r.last_delivery) for r in found} == {w: (n, last[w]) for w, n in totals.items()}
    found = delivery_jobs.sliding_word_count_revisions(spark, folder, f"{folder}/windows")
    again = delivery_jobs.sliding_word_count_revisions(spark, folder, f"{folder}/windows")
    for rows in (found.collect(), again.collect()):
        assert sorted((r.delivery, r.window_start.astimezone(UTC), r.word, r.old_cnt, r.new_cnt) for r in rows) == sorted(corrections)
        assert all(r.window_end - r.window_start == timedelta(seconds=2) for r in rows)
