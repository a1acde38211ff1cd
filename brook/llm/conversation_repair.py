"""Repair of conversations whose turns are missing, repeated, blank or out of order.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and an assistant's turn.
Turns are kept, given another role, deleted or inserted, at whole-number costs. The edits of a conversation are the
shortest path through a lattice: a node for each number of turns read and each state of that pattern, an arc for each edit.

The path is found by auction. Each node has a price, at most that of any next node plus the arc between them. A path
grows from the start; if its last node's price is below what the cheapest way on costs, the price is raised to it and
the path is shortened by that node, otherwise the path is extended along that way. When it reaches the end, every
shortest path consists of tight arcs, those whose cost is the difference of their prices. Of all these paths, the one
whose edits come first in the alphabet is traced.

Long conversations go through the lattice in segments, with the best way to each state carried on between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.llm.frames import WORD, freeze

#: Turns in a segment.
SEGMENT = 16

#: States: nothing yet, after the system's, a user's and an assistant's turn. ENDED stands for any state that a conversation may end in.
EMPTY, SYSTEM, USER, ASSISTANT, ENDED = range(5)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: What edits cost, by their initials: delete, insert, keep, give another role. A turn that breaks off costs one more unless it is deleted.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}

#: Space, tab, LF, VT, FF and CR.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _kept(state: int, role: str) -> int | None:
    """The state after a turn of ``role`` (its initial), if it may follow ``state``."""
    if role == "s":
        return SYSTEM if state == EMPTY else None
    after = {"u": USER, "a": ASSISTANT}.get(role)
    return after if NEXT[state] == after else None


def _arcs(turns: str) -> list[list[tuple[str, int, int]]]:
    """For each node of a segment's lattice its arcs in the order of their initials: initial, cost and next node."""
    arcs = []
    for place in range(len(turns) + 1):
        for state in range(4):
            here = 5 * place
            out = [("I", COSTS["I"], here + NEXT[state])]
            if place < len(turns):
                turn, onward = turns[place], here + 5
                out.insert(0, ("D", COSTS["D"], onward + state))
                if turn != "x":
                    after, extra = _kept(state, turn.lower()), int(turn.isupper())
                    if after is not None:
                        out.append(("K", COSTS["K"] + extra, onward + after))
                    out.append(("R", COSTS["R"] + extra, onward + NEXT[state]))
            elif state in (EMPTY, ASSISTANT):
                out.append(("", 0, here + ENDED))
            arcs.append(out)
        arcs.append([])
    return arcs


@lru_cache(maxsize=1 << 16)
def shortest_edits(turns: str, source: int, target: int) -> tuple[int, str] | None:
    """The cost and the initials of the cheapest edits that lead from one state to another over ``turns``; None if none do.

    A turn is the initial of its role (``s``, ``u``, ``a`` or ``o`` for any other), a capital if it breaks off, or ``x`` if it must go.
    """
    if target == EMPTY and source != EMPTY:
        return None
    if target == SYSTEM and source != SYSTEM and (source != EMPTY or "s" not in turns.lower()):
        return None
    arcs, end = _arcs(turns), 5 * len(turns) + target
    prices, path = [0] * len(arcs), [source]
    while path[-1] != end:
        node = path[-1]
        cheapest, onward = min(((cost + prices[after], after) for _, cost, after in arcs[node]), default=(1 << 40, node))
        if prices[node] < cheapest:
            prices[node] = cheapest
            if len(path) > 1:
                path.pop()
        else:
            path.append(onward)

    # Follow tight arcs, the first initials first; nodes from which none of them leads to the end are left again.
    trail, choices, dead = [""], [iter(arcs[source])], set()
    nodes = [source]
    while nodes[-1] != end:
        for initial, cost, after in choices[-1]:
            if prices[nodes[-1]] == cost + prices[after] and after not in dead:
                nodes.append(after)
                trail.append(initial)
                choices.append(iter(arcs[after]))
                break
        else:
            dead.add(nodes.pop())
            trail.pop()
            choices.pop()
    return prices[source] - prices[end], "".join(trail)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the initials of the edits that make a whole conversation sound, the first in the alphabet of the cheapest ones."""
    reached, settled = {EMPTY: (0, "")}, []
    for start in range(0, max(1, len(turns)), SEGMENT):
        part, before = turns[start : start + SEGMENT], reached
        reached = {}
        for target in (ENDED,) if start + SEGMENT >= len(turns) else (EMPTY, SYSTEM, USER, ASSISTANT):
            ways = [
                (cost + more[0], edits + more[1])
                for state, (cost, edits) in before.items()
                if (more := shortest_edits(part, state, target)) is not None
            ]
            if ways:
                reached[target] = min(ways)
        # What all of them begin with is settled, so that little is compared and copied again.
        shared = commonprefix([edits for _, edits in reached.values()])
        settled.append(shared)
        reached = {state: (cost, edits[len(shared) :]) for state, (cost, edits) in reached.items()}
    cost, edits = reached[ENDED]
    return cost, "".join(settled) + edits


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) in order, with their faults.

    Turns are numbered from 0 within their conversation by ``turn`` (nulls first), then role and text. Adds
    ``blank`` (no text but white space), ``duplicate`` (role and text were there before), ``truncated`` (the text
    doesn't end in a full stop, an exclamation or a question mark), of which only the first that applies is true;
    ``illegal`` (its role may not follow the one before it) and ``new_turn`` (its turn number is a new one). Null roles and texts count as empty.
    """
    order = F.col("turn").asc_nulls_first()
    same = Window.partitionBy("conv_id", "role", "text").orderBy(order)
    whole = Window.partitionBy("conv_id").orderBy(order, "role", "text", "again")
    initial = F.left("role", F.lit(1))
    follows = F.concat(F.lag(initial).over(whole), initial)
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    blank = ~F.col("text").rlike(WORD)
    return (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .withColumn("again", F.row_number().over(same) > 1)
        .select(
            "conv_id",
            (F.row_number().over(whole) - 1).cast("long").alias("number"),
            "turn",
            "role",
            "text",
            blank.alias("blank"),
            (~blank & F.col("again")).alias("duplicate"),
            (~blank & ~F.col("again") & ~last.isin(".", "!", "?")).alias("truncated"),
            F.coalesce(~follows.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(whole))).alias("new_turn"),
        )
    )


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[tuple[object, Iterator[tuple]]]]:
    """The type of the first column, and runs of rows that are equal in it, read as they come."""
    first = next(batches, None)
    if first is None:
        return pa.null(), iter(())
    rows = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return first.column(0).type, groupby(rows, key=itemgetter(0))


def find_edits(numbered: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, from what :func:`number_turns` returns.

    A row for each edit: ``conv_id``, ``place`` (from 0), ``edit`` (its initial), ``number`` (the turn it concerns; null if
    inserted) and ``role`` (of inserted turns and those given another role). One more row for each conversation, at
    place -1, has all initials as ``edit`` and their cost as ``number``. A task holds two bytes for each turn of a conversation.
    """
    gone = F.col("blank") | F.col("duplicate")
    role = F.left("role", F.lit(1))
    role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    code = F.when(gone, F.lit("x")).when(F.col("truncated"), F.upper(role)).otherwise(role)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, (kind, conversations) = [], _by_conversation(batches)

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            out.clear()
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["conv_id", "place", "edit", "number", "role"])

        for conv, rows in conversations:
            turns = "".join(row[2] for row in rows)
            cost, edits = cheapest_edits(turns)
            out.append((conv, -1, edits, cost, None))
            state, number = EMPTY, 0
            for place, edit in enumerate(edits):
                if edit == "K":
                    state = _kept(state, turns[number].lower())
                elif edit != "D":
                    state = NEXT[state]
                out.append((conv, place, edit, None if edit == "I" else number, ROLES[state] if edit in "IR" else None))
                number += edit != "I"
                if len(out) >= 10_000:
                    yield batch()
        if out:
            yield batch()

    kind = numbered.schema["conv_id"].dataType.simpleString()
    coded = numbered.select("conv_id", "number", code.alias("code")).repartition("conv_id").sortWithinPartitions("conv_id", "number")
    return coded.mapInArrow(find, f"conv_id {kind}, place long, edit string, number long, role string")


def apply_edits(numbered: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place``, ``role`` and ``text``. Inserted turns have no text."""
    kept = edits.where((F.col("place") >= 0) & (F.col("edit") != "D")).alias("e")
    same = F.col("e.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("e.number") == F.col("t.number"))
    return kept.join(numbered.alias("t"), same, "left").select(
        "e.conv_id", "e.place", F.coalesce("e.role", "t.role").alias("role"), F.coalesce("t.text", F.lit("")).alias("text")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` (lowercase hex) of each conversation's ``role:text``, by ``place``, with line feeds between.

    A conversation is read turn by turn and never held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, conversations = _by_conversation(batches)
        for conv, rows in conversations:
            sha, between = hashlib.sha256(), b""
            for _, _, role, text in rows:
                sha.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([sha.hexdigest()])], names=["conv_id", "sha256"])

    ordered = turns.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a digest of the repaired one.

    Returns a row for each ``conv_id`` in ``conversations``, also for those without turns:

    - ``gaps``: turn numbers missing between the lowest and the highest; null ones don't count;
    - ``blank``, ``duplicate``, ``truncated``, ``illegal``: turns with these faults (see :func:`number_turns`);
    - ``cost`` and ``audit``: the cheapest edits and what they cost, ties by the alphabet (see ``COSTS``). Blank and
      duplicate turns are always deleted;
    - ``repaired_sha256``: of the repaired conversation (see :func:`conversation_digests`).
    """
    numbered = freeze(number_turns(turns), "turns")
    edits = freeze(find_edits(numbered), "edits")
    faults = numbered.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")).cast("long").alias("gaps"),
        *[F.count_if(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")],
    )
    costs = edits.where("place = -1").select("conv_id", F.col("number").alias("cost"), F.col("edit").alias("audit"))
    digests = conversation_digests(apply_edits(numbered, edits))
    out = conversations.select("conv_id").distinct().alias("c")
    for i, part in enumerate((faults, costs, digests)):
        out = out.join(part.alias(f"p{i}"), F.col("c.conv_id").eqNullSafe(F.col(f"p{i}.conv_id")), "left")
    return out.select(
        "c.conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
