"""Log-probabilities of texts under a word n-gram model of the corpus itself.

The model is a weighted backoff automaton. Its states are the contexts that were seen, of up to two words, its
arcs the words that followed them. A word without an arc takes the state's failure arc to the state without the
context's first word, which costs the weight that smoothing keeps for shorter contexts; the last such state is
the root, whose arcs are the single words. One pass from left to right over a text carries the state along and
adds up the logarithms.

The automaton of a large corpus fits no single machine, so it never is in one place. Documents are dealt to
blocks. Each block sends its distinct n-grams, packed and cut by hash range, to the tasks that sum up these
ranges over the whole corpus, and gets the totals back: just the states and arcs that its texts can reach.
Where there are many blocks, n-grams reach their range in several steps, each a narrower range of more blocks,
so that the number of messages grows with the number of blocks and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.words import mixed, word_hashes

#: Words in the longest n-gram; contexts have one less.
ORDER = 3

#: The end of a text, which is a token, and the context that a text begins in.
END, START = np.uint64(0xE0D), np.uint64(0x57A27)

#: Characters of text in a block.
BLOCK_CHARS = 6_000_000

#: The most messages that a task sends in one step; a power of 2.
PIECES = 1024

#: Smoothing keeps STRENGTH * n ** POWER of the weight of a context seen n times for shorter contexts.
#: Of eighteen pairs of values, these make texts that weren't learned from likeliest.
STRENGTH, POWER = 2.0, 0.9

#: Tokens that are read in one go; longer texts are read in several spans at once.
SPAN = 1000

STATS = ("tokens", "types", "ones", "twos")


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of ``texts``, and the number of tokens of each text."""
    words, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for chunk in texts.chunks:
        for _, hashes, sizes in word_hashes(chunk):
            words.append(np.insert(hashes, np.cumsum(sizes), END))
            counts.append(sizes + 1)
    return np.concatenate(words), np.concatenate(counts)


def _grams(tokens: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Keys of ``width`` bits for the n-grams that end at each token: a row for each length. Those of single words are odd.

    The first token of a text follows ``START`` only, so its longer n-grams have the key of that pair.
    """
    grams = [tokens]
    for _ in range(1, ORDER):
        before = np.roll(grams[-1], 1)
        before[starts] = START
        grams.append(mixed(before * np.uint64(0xD6E8FEB86659FD93) + tokens))
    keys = np.stack(grams) >> np.uint64(64 - width) & ~np.uint64(1)
    keys[0] |= np.uint64(1)
    return keys


def _distinct(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``keys``, and the place of each key among them.

    Numbers are sorted ten times as fast as their positions, so each position rides along in the lower bits of its
    key. Few keys then stand in the wrong order, which the second sort mends in one pass.
    """
    bits = np.uint64(len(keys).bit_length())
    order = np.sort(keys << np.uint64(64 - width) >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    order = (order & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        order, ordered = order[mended], ordered[mended]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), dtype=np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], place


def _squeeze(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight stand together, which makes those of small numbers vanish."""
    planes = np.ascontiguousarray(numbers, np.uint64).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _spread(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, whose lower three bytes are random and stay as they are."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8)[:, :3].tobytes() + _squeeze(steps >> np.uint64(24))


def _unpack(data: bytes, count: int) -> np.ndarray:
    steps = _spread(data[3 * count :]) << np.uint64(24)
    steps.view(np.uint8).reshape(-1, 8)[:, :3] = np.frombuffer(data, np.uint8, 3 * count).reshape(-1, 3)
    return np.cumsum(steps, dtype=np.uint64)


@dataclass
class Routes:
    """How n-grams with keys of ``width`` bits reach the tasks that count them, in steps of ``bits`` bits.

    A message has the key ``range`` that its sender knows, the ``sender``'s number among those of that range, the
    ``piece`` of the range that it is about, and the sorted ``keys`` there with how often each was ``seen``.
    An answer has the total for each of these keys, and ``STATS`` of all words in the piece.
    """

    width: int
    bits: int

    MESSAGE = "range long, sender long, piece long, keys binary, seen binary"
    ANSWER = "range long, sender long, piece long, totals binary, tokens long, types long, ones long, twos long"

    def messages(self, step: int, known: int, sender: int, keys: np.ndarray, seen: np.ndarray) -> pa.Table:
        pieces = 1 << self.bits
        place = keys >> np.uint64(self.width - self.bits * (step + 1)) & np.uint64(pieces - 1)
        cuts = np.searchsorted(place, np.arange(pieces + 1, dtype=np.uint64))
        return pa.table(
            {
                "range": pa.array([known] * pieces, pa.int64()),
                "sender": pa.array([sender] * pieces, pa.int64()),
                "piece": pa.array(range(pieces), pa.int64()),
                "keys": [_pack(keys[a:b]) for a, b in zip(cuts, cuts[1:])],
                "seen": [_squeeze(seen[a:b]) for a, b in zip(cuts, cuts[1:])],
            }
        )

    def _summed(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The distinct keys of some messages, how often they were seen in all, and the places of each message's keys."""
        seen = [_spread(x.as_py()) for x in table["seen"]]
        keys = [_unpack(x.as_py(), len(s)) for x, s in zip(table["keys"], seen)]
        distinct, place = _distinct(np.concatenate(keys), self.width)
        sums = np.bincount(place, weights=np.concatenate(seen), minlength=len(distinct)).astype(np.uint64)
        return distinct, sums, np.split(place, np.cumsum([len(k) for k in keys])[:-1])

    @staticmethod
    def _answers(table: pa.Table, totals: np.ndarray, places: list[np.ndarray], stats: dict[str, int]) -> pa.Table:
        told = {name: pa.array([int(stats[name])] * len(table), pa.int64()) for name in STATS}
        asked = {name: table[name] for name in ("range", "sender", "piece")}
        return pa.table(asked | {"totals": [_squeeze(totals[place]) for place in places]} | told)

    def totals(self, sent: DataFrame, senders: int, step: int = 0) -> DataFrame:
        """An answer to each of the messages ``sent`` by up to ``senders`` tasks for each range."""
        pieces = 1 << self.bits

        def count(table: pa.Table) -> pa.Table:
            keys, sums, places = self._summed(table)
            words = sums[keys & np.uint64(1) == 1]
            stats = {"tokens": words.sum(), "types": (words > 0).sum(), "ones": (words == 1).sum(), "twos": (words == 2).sum()}
            return self._answers(table, sums, places, stats)

        def relay(table: pa.Table) -> pa.Table:
            keys, sums, _ = self._summed(table)
            known = table["range"][0].as_py() * pieces + table["piece"][0].as_py()
            return self.messages(step + 1, known, table["sender"][0].as_py() // pieces, keys, sums)

        def answer(table: pa.Table, answers: pa.Table) -> pa.Table:
            totals, stats = gathered(answers)
            return self._answers(table, totals, self._summed(table)[2], stats)

        if senders <= pieces:
            return sent.groupBy("range", "piece").applyInArrow(count, self.ANSWER)
        team = F.floor(F.col("sender") / pieces)
        relayed = sent.groupBy("range", "piece", team.alias("team")).applyInArrow(relay, self.MESSAGE)
        answers = self.totals(relayed, -(-senders // pieces), step + 1)
        asker = (F.floor(F.col("range") / pieces), F.pmod("range", F.lit(pieces)), F.col("sender"))
        return sent.groupBy("range", "piece", team).cogroup(answers.groupBy(*asker)).applyInArrow(answer, self.ANSWER)


def gathered(answers: pa.Table) -> tuple[np.ndarray, dict[str, int]]:
    """The totals of all keys that a task asked for, in order, and the sums of ``STATS``."""
    answers = answers.sort_by("piece")
    return np.concatenate([_spread(x.as_py()) for x in answers["totals"]]), {k: sum(answers[k].to_pylist()) for k in STATS}


@dataclass
class Automaton:
    """The states and arcs that a run of tokens can reach, with weights as logarithms to base 10.

    A state is known by the number of words in its context, 0 for the root; which words they are follows from the
    place in the text. For each such number and each token, ``seen`` tells whether the state has an arc for the
    token, ``arc`` has the weight of that arc, and ``fail`` that of the state's failure arc.
    """

    seen: np.ndarray
    arc: np.ndarray
    fail: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, starts: np.ndarray, ends: float, stats: dict[str, int]) -> Automaton:
        """From how often the n-grams of each length that end at each token were seen, and how many texts were."""
        total, types = max(1, stats["tokens"]), stats["types"]
        # Absolute discounting; what it takes from all words is the weight of an unknown one.
        discount = (stats["ones"] + 0.5) / (stats["ones"] + 2 * stats["twos"] + 1)
        known = grams[0]
        arc, fail = np.empty_like(grams), np.ones_like(grams)
        arc[0] = np.where(known > 0, np.maximum(known - discount, 1e-9), max(discount * types, 1e-9)) / total
        for size in range(1, len(grams)):
            context = np.roll(grams[size - 1], 1)
            context[starts] = ends
            kept = STRENGTH * np.maximum(context, 1.0) ** POWER
            fail[size] = np.where(context > 0, kept / (context + kept), 1.0)
            arc[size] = np.where(context > 0, grams[size] / (context + kept), 0.0) + fail[size] * arc[size - 1]
        return cls(grams > 0, np.log10(arc), np.log10(fail))

    def traverse(self, counts: np.ndarray) -> np.ndarray:
        """The log-probability of each text; ``counts`` has their numbers of tokens, none of them 0.

        All texts are read at once, token by token. Those longer than ``SPAN`` are read in spans; a span begins in
        the state that the tokens before it lead to, which is the longest context seen there.
        """
        spans = -(-counts // SPAN)
        text = np.repeat(np.arange(len(counts)), spans)
        part = np.arange(len(text)) - np.repeat(np.cumsum(spans) - spans, spans)
        begin = (np.cumsum(counts) - counts)[text] + part * SPAN
        length = np.minimum(counts[text] - part * SPAN, SPAN)
        longest = np.argsort(-length, kind="stable")
        text, part, begin, length = text[longest], part[longest], begin[longest], length[longest]
        # A text begins after START, a context of one token.
        state = np.where(part > 0, np.logical_and.accumulate(self.seen[:-1, begin - 1]).sum(axis=0), 1)
        score = np.zeros(len(text))
        for step in range(length[0] if len(length) else 0):
            live = np.searchsorted(-length, -step)
            at, now = begin[:live] + step, state[:live]
            for size in range(len(self.seen) - 1, 0, -1):
                failed = (now == size) & ~self.seen[size, at]
                score[:live] += np.where(failed, self.fail[size, at], 0.0)
                now = now - failed
            score[:live] += self.arc[now, at]
            state[:live] = np.where(self.seen[now, at], np.minimum(now + 1, len(self.seen) - 1), 0)
        return np.bincount(text, weights=score, minlength=len(counts))


def _model(width: int) -> tuple[Callable, Callable]:
    """The n-grams of a block's texts: how often each was seen there, and what the totals say about each token."""

    def learn(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, counts = _tokens(table["text"])
        starts = np.cumsum(counts) - counts
        learned = np.tile(np.repeat(~table["held_out"].to_numpy().astype(bool), counts), (ORDER, 1))
        learned[2:, starts] = False
        # The lowest bit tells what was learned; keys leave room for it.
        keys = np.sort((_grams(tokens, starts, width) << np.uint64(1) | learned).ravel())
        firsts = np.flatnonzero(np.append(True, keys[1:] >> np.uint64(1) != keys[:-1] >> np.uint64(1)))
        return keys[firsts] >> np.uint64(1), np.add.reduceat(keys & np.uint64(1), firsts)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        totals, stats = gathered(answers)
        tokens, counts = _tokens(texts["text"])
        starts = np.cumsum(counts) - counts
        _, place = _distinct(_grams(tokens, starts, width).ravel(), width)
        grams = totals.astype(float)[place].reshape(ORDER, -1)
        known = grams[0]
        base = np.log10((known + 1) / (stats["tokens"] + stats["types"] + 1))
        # Every text ends once, so the end was seen as often as the start.
        automaton = Automaton.of(grams, starts, known[starts[0] + counts[0] - 1], stats)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": pa.array(counts, pa.int64()),
                "n_known": pa.array(np.add.reduceat((known > 0).astype(np.int64), starts), pa.int64()),
                "train_tokens": pa.array(np.full(len(counts), stats["tokens"]), pa.int64()),
                "base_score": np.add.reduceat(base, starts),
                "score": automaton.traverse(counts),
            }
        )

    return learn, score


def score_texts(
    docs: DataFrame,
    held_out: str,
    text: str = "text",
    doc_id: str = "doc_id",
    block_chars: int = BLOCK_CHARS,
    pieces: int = PIECES,
) -> DataFrame:
    """A row for each row of ``docs`` with the log-probability (base 10) of its whole text.

    The model learns from all rows but those where the column ``held_out`` is true. Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words, and one for the end), ``n_known`` (tokens that were learned),
    ``train_tokens``, ``score``, and ``base_score``: the same text under single-word counts with one added.

    A null text counts as empty, which has the end as its only token; a null ``held_out`` as false. All
    unknown words are one word to the model. If nothing is learned from, all tokens are unknown.

    N-grams are known by hashes that are long enough for less than one in a million to share one.
    """
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    width = min(63, max(48, chars.bit_length() + 18))
    routes = Routes(width, min((blocks - 1).bit_length(), pieces.bit_length() - 1))
    learn, score = _model(width)
    kind = docs.schema[doc_id].dataType.simpleString()
    dealt = docs.select(
        F.pmod(F.xxhash64(doc_id, text), F.lit(blocks)).alias("block"),
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
        F.col(text).alias("text"),
    ).repartition(blocks, "block")

    def send(table: pa.Table) -> pa.Table:
        return routes.messages(0, 0, table["block"][0].as_py(), *learn(table))

    totals = routes.totals(dealt.groupBy("block").applyInArrow(send, Routes.MESSAGE), blocks)
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(totals.groupBy("sender")).applyInArrow(score, schema)
