"""Byte-level byte-pair encoding, fit for very long words, and its reverse.

A text is cut into words by a pattern, and each word is encoded by itself: its bytes are joined pair by pair,
always the pair whose joined bytes have the lowest rank, the leftmost first. Searching for that pair anew after
each step takes time that grows with the square of a word's length. Here symbols form a linked list, and a queue
holds their pairs: a bucket of positions for each rank, and above the buckets a bitmap in levels of 256 bits that
tells by two find-first-set steps which bucket comes next. Positions whose pair has changed since are stale and skipped.

All words that a worker hasn't met yet share one list, with gaps between them, so a bucket is emptied in one go
for many words at once. That joins the same pairs as word by word, unless joining gives a pair of lower rank than
its own; words where that happens are encoded once more, one pair at a time.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from brook.llm.frames import release_memory

#: How texts are cut into words: contractions, letters, numbers, marks, and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words whose ids a worker remembers from one lot of texts to the next, about.
WORDS_KEPT = 200_000

#: Characters of texts that are encoded together, about, and of a text that are cut into words at a time.
LOT = 1 << 23
CUT = 1 << 20


class RankQueue:
    """Positions by rank; :meth:`pop` gives those of the lowest one."""

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        #: ``levels[0]`` has a bit for each rank with positions, each further level one for each number of the level below that isn't 0.
        self.levels: list[list[int]] = []
        size = max(1, ranks)
        while not self.levels or size > 1:
            size = -(-size // 256)
            self.levels.append([0] * size)

    def push(self, rank: int, positions: np.ndarray) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(positions)
            return
        self.buckets[rank] = [positions]
        for level in self.levels:
            rank, bit = rank >> 8, 1 << (rank & 255)
            before = level[rank]
            level[rank] = before | bit
            if before:
                break

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            self.push(rank, positions[start:end])

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its positions in ascending order, each once; None if the queue is empty."""
        if not self.levels[-1][0]:
            return None
        rank = 0
        for level in reversed(self.levels):
            bits = level[rank]
            rank = rank << 8 | (bits & -bits).bit_length() - 1
        at = rank
        for level in self.levels:
            at, bit = at >> 8, 1 << (at & 255)
            level[at] ^= bit
            if level[at]:
                break
        found = self.buckets.pop(rank)
        positions = np.sort(np.concatenate(found) if len(found) > 1 else found[0])
        return rank, positions[np.diff(positions, prepend=-1) > 0]


class _Numbers(dict):
    """Numbers words as they are looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class BytePairs:
    """Encodes and decodes with the ranks of a vocabulary: ``ranks`` has the rank of each token's bytes, which is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: The id of no symbol, which stands in the gaps between words.
        self.gap = max(ranks.values()) + 1
        self.queue = RankQueue(self.gap)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        joined = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    joined[left * self.gap + right] = rank
        #: Pairs of ids, as one number each, and the ranks of what they join to; a last pair that no symbols make.
        self.pairs = np.array([*sorted(joined), np.iinfo(np.int64).max])
        self.joined = np.array([*(joined[pair] for pair in sorted(joined)), -1])
        #: Numbers of the words met so far, and where the ids of each number stand in ``ids``.
        self.known = _Numbers()
        self.ids, self.starts, self.sizes = (np.empty(0, np.int64) for _ in range(3))

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> BytePairs:
        """From a file with a line for each token: its bytes in base64, a space, its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks that pairs of ids join to, -1 for none."""
        pairs = np.where((left < self.gap) & (right < self.gap), left * self.gap + right, -1)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], -1)

    def merge(self, words: list[bytes], singly: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each word where its own start among them and how many they are. With ``singly`` a word's pairs are joined one at a time."""
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if words else 0
        ids = np.append(self.of_byte[np.frombuffer(b"".join(words), np.uint8)], self.gap)
        # Position n is the gap; it comes after the last symbol of every word and before the first.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[sizes > 0] - 1] = after[n] = n
        before[(ends - sizes)[sizes > 0]] = n
        alive = np.arange(n + 1) < n
        ranks = self._rank(ids, ids[after])
        queue, again = self.queue, []
        queue.push_all(ranks[ranks >= 0], np.flatnonzero(ranks >= 0))
        while (found := queue.pop()) is not None:
            rank, first = found
            first = first[ranks[first] == rank]
            if singly and len(first):
                _, leftmost = np.unique(np.searchsorted(ends, first, side="right"), return_index=True)
                rest = np.delete(first, leftmost)
                if len(rest):
                    queue.push(rank, rest)
                first = first[leftmost]
            second = after[first]
            overlap = second[:-1] == first[1:]
            if overlap.any():
                # Of pairs that share symbols, as in "aaaa", every other one is joined, from the left.
                place = np.arange(len(first))
                first = first[(place - np.maximum.accumulate(np.where(np.append(False, overlap), 0, place))) % 2 == 0]
                second = after[first]
            touching = first[1:][after[second][:-1] == first[1:]]
            if len(touching):
                # One by one, the left pair would have met the first symbol of its neighbour.
                met = self._rank(np.full(len(touching), rank), ids[touching])
                again.append(touching[(met >= 0) & (met < rank)])
            ids[first], alive[second], ranks[second] = rank, False, -1
            after[first] = after[second]
            before[after[first]] = first
            changed = np.concatenate([first, before[first]])
            ranks[changed] = new = self._rank(ids[changed], ids[after[changed]])
            changed, new = changed[new >= 0], new[new >= 0]
            if len(new):
                queue.push_all(new, changed)
                if not singly and new.min() < rank:
                    again.append(changed[new < rank])
        kept = np.flatnonzero(alive)
        ids, cuts = ids[kept], np.searchsorted(kept, np.append(0, ends))
        starts, sizes = cuts[:-1], np.diff(cuts)
        places = np.unique(np.searchsorted(ends, np.concatenate([np.empty(0, np.int64), *again]), side="right"))
        if len(places):
            more, more_starts, sizes[places] = self.merge([words[i] for i in places.tolist()], singly=True)
            starts[places] = more_starts + len(ids)
            ids = np.concatenate([ids, more])
        return ids, starts, sizes

    def _words(self, text: str) -> np.ndarray:
        """The numbers of the words of ``text``. Long texts are cut before spaces that follow something else, where no word reaches across."""
        out, start = array("i"), 0
        while start < len(text):
            cut = text.find(" ", start + CUT)
            while cut > 0 and text[cut - 1].isspace():
                cut = text.find(" ", cut + 1)
            end = cut if cut > 0 else len(text)
            out.extend(map(self.known.__getitem__, self.pattern.findall(text[start:end])))
            start = end
        return np.frombuffer(out, np.int32)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as 32-bit integers."""
        held, size = [], 0
        for text in texts:
            held.append(self._words(text))
            size += len(text)
            if size >= LOT:
                yield from self._ids(held)
                held, size = [], 0
        yield from self._ids(held)

    def _ids(self, texts: list[np.ndarray]) -> Iterator[np.ndarray]:
        new = [word.encode() for word in islice(self.known, len(self.starts), None)]
        ids, starts, sizes = self.merge(new)
        ids, starts = np.concatenate([self.ids, ids]), np.concatenate([self.starts, starts + len(self.ids)])
        sizes = np.concatenate([self.sizes, sizes])
        for words in texts:
            lengths = sizes[words]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[words] - ends + lengths, lengths)
            yield ids[places].astype(np.int32)
        if len(self.known) <= WORDS_KEPT:
            self.ids, self.starts, self.sizes = ids, starts, sizes
        else:
            while len(self.known) > len(self.starts):
                self.known.popitem()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ``ids`` stand for; an id without a token is an error."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _from_file(path: str, pattern: str) -> BytePairs:
    """The vocabulary at ``path``; later tasks of the same worker go on with the words it knows."""
    return BytePairs.from_file(path, pattern)


def token_ids(text: Column, ranks: str, pattern: str = PATTERN) -> Column:
    """The ids of whole texts, an array of integers, under the vocabulary file ``ranks`` (see :meth:`BytePairs.from_file`).

    Null counts as the empty text, which has no ids. There are no special tokens: their strings are ordinary text.
    Every executor must be able to read the file.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = _from_file(ranks, pattern)
        ids, ends = array("i"), [0]
        for found in pairs.encode(t.as_py() or "" for t in texts):
            ids.frombytes(found.tobytes())
            ends.append(len(ids))
        out = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
        release_memory()
        return out

    # So declared, the ids are computed once, however many expressions use them.
    return encode.asNondeterministic()(text)


def text_bytes(ids: Column, ranks: str, pattern: str = PATTERN) -> Column:
    """The texts, in UTF-8, that arrays of ``ids`` stand for; null for null. An id that the vocabulary lacks fails the job."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        pairs = _from_file(ranks, pattern)
        return pa.array([pairs.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists], pa.binary())

    return decode(ids)
