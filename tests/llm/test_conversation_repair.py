"""Conversation repair against plain Python. All turns are made up for the tests, faults included."""

import hashlib
import random

from brook.llm import conversation_repair
from brook.llm.conversation_repair import cheapest_edits, repair_report


def _dp(turns):
    """Backwards over all turns: the least cost and edits from each state, 0 to 3 for the last role."""
    after = {0: 2, 1: 2, 2: 3, 3: 2}

    def inserting(best):
        for _ in range(3):
            best = {q: min(x for x in (best[q], best[after[q]] and (best[after[q]][0] + 2, "I" + best[after[q]][1])) if x) if best[q] or best[after[q]] else None for q in best}
        return best

    best = inserting({0: (0, ""), 1: None, 2: None, 3: (0, "")})
    for turn in reversed(turns):
        new = {}
        for q in range(4):
            ways = [(3, "D", q)]
            if turn != "x":
                extra, role = int(turn.isupper()), turn.lower()
                if role == "s" and q == 0:
                    ways.append((extra, "K", 1))
                if role in "ua" and "ua".index(role) + 2 == after[q]:
                    ways.append((extra, "K", after[q]))
                ways.append((2 + extra, "R", after[q]))
            new[q] = min(((c + best[to][0], e + best[to][1]) for c, e, to in ways if best[to]), default=None)
        best = inserting(new)
    return best[0]


def test_edits_are_the_cheapest_and_first_in_the_alphabet(monkeypatch):
    rng = random.Random(1)
    for length in range(7):
        for _ in range(150):
            turns = "".join(rng.choices("ssuuuaaaoUAxS", k=length))
            cost, edits = cheapest_edits(turns)
            assert (cost, edits) == _dp(turns), turns
    long = ["".join(rng.choices("suuuuaaaaoUAx", k=n)) for n in (17, 33, 64, 200, 801)]
    expected = [_dp(turns) for turns in long]
    assert [cheapest_edits(turns) for turns in long] == expected
    monkeypatch.setattr(conversation_repair, "SEGMENT", 3)
    assert [cheapest_edits(turns) for turns in long] == expected


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello there"), (1, 5, "user", "Hi!"), (1, 6, "user", "Bye.\n"),
    (2, None, "user", " \t"), (2, None, None, "x."), (2, 3, "assistant", None),
    (3, 0, "user", "a."), (3, 0, "user", "a."), (3, 1, "assistant", "b?"),
    (None, 4, "user", "long " * 30_000), (None, 5, "assistant", "ok."),
]


def test_report_of_small_conversations(spark):
    turns = spark.createDataFrame([(*row, "own") for row in ROWS], "conv_id long, turn int, role string, text string, number string")
    known = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id long")
    rows = {r.conv_id: r[1:] for r in repair_report(turns, known).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    kept = ["system:Be kind.", "user:Hi!", "assistant:Hello there"]
    assert rows[1] == (2, 0, 1, 1, 1, 6, "KKKDKI", sha(*kept, "user:Bye.\n", "assistant:"))
    assert rows[2] == (0, 2, 0, 0, 1, 9, "DDD", sha())
    assert rows[3] == (0, 0, 1, 0, 1, 3, "KDK", sha("user:a.", "assistant:b?"))
    assert rows[4] == (0, 0, 0, 0, 0, 0, "", sha())
    assert rows[None] == (0, 0, 0, 1, 0, 1, "KK", sha(f"user:{ROWS[-2][3]}", "assistant:ok."))
    assert repair_report(turns.limit(0), known.limit(0)).count() == 0


def test_one_conversation_with_very_many_turns(spark):
    rng = random.Random(4)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"{i}{rng.choice('..x')}") for i in range(20_000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    row = repair_report(turns, turns.select("conv_id")).first()
    codes = "".join(role[0] if text.endswith(".") else role[0].upper() for _, _, role, text in rows)
    assert (row.cost, row.audit) == _dp(codes)
