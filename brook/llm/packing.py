"""Packing tokenised documents into sequences of one length.

Documents are packed as they come, by the sum of squares rule: of all windows that a document fits into, it
goes to one whose fill level leaves the smallest sum of squared numbers of windows per level. That keeps
levels in use spread out, so that later documents find a level that they fill up exactly. The levels are an
array; nothing is searched but that array.

Each task packs the rows it reads, so nothing is shuffled. A document longer than a window fills windows of
its own, and what is left of it is packed. Windows still open at the end are joined and cut anew.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from brook.llm.frames import tidy

#: Words whose ids a worker remembers at most; others are looked up anew in each batch.
WORDS_KEPT = 300_000
BATCH_ROWS = 500

#: A full stop or comma between a letter and white space, which is a token of its own.
_MARK = re.compile(rb"(?<=[a-z])([.,])(?![^\x20\x09-\x0D])")


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and capitals and keep letters and marks apart.

    Most words of a corpus are common ones, so each is tokenised once and its ids are remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        #: Which ids end a word, if the vocabulary tells.
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """An array of unsigned 32-bit ids for each text, without special tokens at its ends."""
        words = [_plain(text.encode()).split() for text in texts]
        new = list(set().union(*words) - self.known.keys())
        self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype="<u4") for w in words]
        if len(self.known) > WORDS_KEPT:
            for word in new:
                del self.known[word]
        return ids

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``. Those of letters only are tokenised as one text, which is faster."""
        texts = [word.decode() for word in words]
        letters = [text.lower().isalpha() for text in texts]
        whole = [text for text, plain in zip(texts, letters, strict=True) if plain]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(whole)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(whole):
            letters, ends = [False] * len(words), []
        bounds, packed = (4 * np.append(0, ends)).astype(int).tolist(), ids.tobytes()
        self.known.update(zip((w for w, plain in zip(words, letters, strict=True) if plain), map(packed.__getitem__, map(slice, bounds, bounds[1:]))))
        rest = [i for i, plain in enumerate(letters) if not plain]
        encoded = self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)
        for i, tokens in zip(rest, encoded, strict=True):
            self.known[words[i]] = array("I", tokens.ids).tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at ``path``; later tasks of the same worker go on with the words it knows."""
    return WordTokenizer(path)


def _plain(text: bytes) -> bytes:
    """``text`` in small letters, with full stops and commas at the ends of words set apart: it has the same ids.

    Left as they are: texts that may hold a special token, which is told by its exact letters, and those with
    accents of their own, which some small letters join with but capitals don't.
    """
    return text if b"<|" in text or b"\xcc" in text else _MARK.sub(rb" \1", text.lower())


@dataclass
class Piece:
    """A run of one document's tokens; ``doc`` is the document's identifier and number of tokens."""

    doc: tuple[object, int]
    start: int
    ids: np.ndarray


@dataclass
class Packer:
    """Windows of ``length`` tokens, filled piece by piece."""

    length: int
    open: dict[int, list[list[Piece]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self) -> None:
        #: Open windows at each fill level; full ones aren't counted.
        self.levels = np.zeros(self.length + 1, dtype=np.int64)
        self._all = np.arange(self.length + 1)

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Pack a piece of any length; returns the windows that it fills up."""
        size, full = len(piece.ids), []
        whole = size - size % self.length
        for at in range(0, whole, self.length):
            full.append([Piece(piece.doc, piece.start + at, piece.ids[at : at + self.length])])
        if whole == size:
            return full
        piece, size = Piece(piece.doc, piece.start + whole, piece.ids[whole:]), size - whole
        # What the sum of squares grows by when a window at each level takes the piece. Level 0 is a new window.
        before, after = self.levels[: self.length - size + 1], self.levels[size:]
        growth = np.where(self._all[size:] < self.length, 2 * after + 1, 0) - np.where(self._all[: len(before)] > 0, 2 * before - 1, 0)
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))
        window = self.open[level].pop() if level else []
        window.append(piece)
        if level:
            self.levels[level] -= 1
        if level + size == self.length:
            return [*full, window]
        self.levels[level + size] += 1
        self.open[level + size].append(window)
        return full

    def finish(self) -> list[list[Piece]]:
        """The windows that are still open, joined and cut into full ones; the rest goes to shorter ones whose lengths are powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]
        left, out = sum(len(p.ids) for p in pieces), []
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                piece = pieces.pop(0)
                if len(piece.ids) > room:
                    pieces.insert(0, Piece(piece.doc, piece.start + room, piece.ids[room:]))
                    piece = Piece(piece.doc, piece.start, piece.ids[:room])
                window.append(piece)
                room -= len(piece.ids)
            out.append(window)
        self.open.clear()
        self.levels[:] = 0
        return out


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """The pieces of all documents, packed into sequences of ``length`` tokens.

    Each document is its token ids under the tokenizer file at ``tokenizer`` (see :class:`WordTokenizer` for
    what it must be like) and then ``end_id``. Returns for each piece ``doc_id``, ``start`` (its document's
    tokens before it), ``length``, ``token_ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence).

    Every token lies in exactly one piece, and pieces fill their sequence without gaps. Sequences are full
    but for a few at the end of each task, whose lengths are powers of two below ``length``. A null text
    counts as empty: such a document is its ``end_id``. Repeated rows are packed each on its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_tokenizer(tokenizer), Packer(length)
        sequence = TaskContext.get().partitionId() << 33

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                at = 0
                for p in window:
                    out.append((p.doc[0], p.start, len(p.ids), p.ids.tobytes(), p.doc[1], sequence, at))
                    at += len(p.ids)
                sequence += 1
            columns = list(zip(*out, strict=True)) or [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

        names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            kinds[0] = batch.column(0).type
            for at in range(0, len(batch), BATCH_ROWS):
                part, full = batch.slice(at, BATCH_ROWS), []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for name, tokens in zip(part.column(0).to_pylist(), words.encode(texts), strict=True):
                    tokens = np.append(tokens, np.uint32(end_id))
                    full += packer.place(Piece((name, len(tokens)), 0, tokens))
                yield rows(full)
        if kinds[0] is not None:
            yield rows(packer.finish())

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(doc_id, text).mapInArrow(tidy(pack), schema)
