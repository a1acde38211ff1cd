"""Byte-pair ids against the tiktoken library, on texts made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from brook.llm import byte_pairs, jobs

SPACES = [chr(c) for c in range(0x10FFFF) if not 0xD800 <= c < 0xE000 and (chr(c).isspace() or c in (0x180E, 0x200B, 0xFEFF))]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def known(ranks):
    pairs = byte_pairs.BytePairs.from_file(ranks)
    return pairs, tiktoken.Encoding("reference", pat_str=byte_pairs.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def _texts():
    rng = random.Random(1)
    pieces = [*SPACES, *"aaabcé'ßжЯ中文字ñ0१२.,!?-_\x00́", "'s", "'LL", "'re", "\U0001f600", "  ", "\r\n", "the ", " Haus", "<|endoftext|>"]
    yield from ("", " ", "  x", "x  ", "it's  12 o'clock\n\n  now ", "a" * 5000, "ab" * 3001, "中" * 2000, " " * 999, "é" * 777 + "x")
    for n in (3, 10, 40, 300):
        for _ in range(150):
            yield "".join(rng.choices(pieces, k=n))
    yield "".join(rng.choices("abcdefgh", k=60_000))


def test_ids_are_those_of_the_library(known, monkeypatch):
    pairs, library = known
    texts = list(_texts())
    expected = [library.encode_ordinary(text) for text in texts]
    assert [ids.tolist() for ids in pairs.encode(texts)] == expected
    monkeypatch.setattr(byte_pairs, "CUT", 7)
    monkeypatch.setattr(byte_pairs, "LOT", 1000)
    monkeypatch.setattr(byte_pairs, "WORDS_KEPT", 10)
    pairs = byte_pairs.BytePairs(pairs.ranks)
    assert [ids.tolist() for ids in pairs.encode(texts)] == expected
    words = [text.encode() for text in texts if text]
    uncut = tiktoken.Encoding("uncut", pat_str=r"[\s\S]+", mergeable_ranks=pairs.ranks, special_tokens={})
    expected = [uncut.encode_ordinary(word.decode()) for word in words]
    for singly, some in ((False, words), (True, words[:200])):
        ids, starts, sizes = pairs.merge(some, singly)
        assert [ids[a : a + n].tolist() for a, n in zip(starts, sizes)] == expected[: len(some)]


def test_pairs_of_lower_rank_than_their_symbols_go_first():
    # A vocabulary made up so that joining "bc" gives "abc" a lower rank than "bc" has, with more of them to its right.
    tokens = [*[bytes([i]) for i in range(256)], b"abc", b"bcb", b"bc", b"cb", b"abcbc"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pairs = byte_pairs.BytePairs(ranks)
    library = tiktoken.Encoding("made-up", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choices("abc", k=n)) for n in range(1, 60) for _ in range(5)]
    assert [ids.tolist() for ids in pairs.encode(texts)] == [library.encode_ordinary(text) for text in texts]


def test_queue_gives_all_positions_of_the_lowest_rank():
    rng = random.Random(2)
    queue, held = byte_pairs.RankQueue(70_000), {}
    for _ in range(3000):
        if held and rng.random() < 0.45:
            rank, positions = queue.pop()
            assert (rank, positions.tolist()) == (min(held), sorted(held.pop(min(held))))
        else:
            rank, position = rng.choice([0, 255, 256, 65_535, 65_536, 69_999, rng.randrange(70_000)]), rng.randrange(100)
            held.setdefault(rank, set()).add(position)
            queue.push(rank, np.array([position]))
    while held:
        assert queue.pop()[0] == min(held)
        del held[min(held)]
    assert queue.pop() is None


def test_documents_are_encoded_and_decoded(spark, known, ranks, folder):
    texts = [None, "", "x", "x", "long " * 30_000, "Straße, déjà-vu <|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("own"))
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.byte_pair_tokens(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = known[1].encode_ordinary(text or "")
        listed = ",".join(map(str, ids)).encode()
        assert rows[i][1:] == (len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    empty = docs.limit(0).select(byte_pairs.text_bytes(byte_pairs.token_ids(F.col("text"), ranks), ranks))
    assert empty.count() == 0
