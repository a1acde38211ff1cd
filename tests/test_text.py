"""Splitting rules, tokenising and word counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brook.functions.text import ASCII_WHITESPACE, SPACE, decode_utf8, document_lines, nonempty_tokens, split_tokens
from brook.operators.wordcount import document_word_count, line_tokens, top_words, word_count

VT = "\x0b"
EN_SPACE = " "

SPLIT_CASES = [
    ("a  b", ["a", "", "b"], ["a", "", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], [""]),
    ("  ", [], []),
    ("a\tb", ["a\tb"], ["a", "b"]),
    (f"a{VT}b", [f"a{VT}b"], ["a", "b"]),
    (f"a{EN_SPACE}b", [f"a{EN_SPACE}b"], [f"a{EN_SPACE}b"]),
    ("a \r", ["a", "\r"], ["a"]),
    ("x　y z", ["x　y", "z"], ["x　y", "z"]),
    (None, None, None),
]


@pytest.mark.parametrize("line,space,whitespace", SPLIT_CASES)
def test_split_rules(spark, line, space, whitespace):
    df = spark.createDataFrame([(line,)], "v string")
    row = df.select(split_tokens("v", SPACE).alias("s"), split_tokens("v", ASCII_WHITESPACE).alias("w")).first()
    assert row.s == space
    assert row.w == whitespace


def test_nonempty_tokens_drop_every_empty_piece(spark):
    df = spark.createDataFrame([(" a\t\tb  ",), ("",), (" \t ",), (None,)], "v string")
    got = [r.t for r in df.select(nonempty_tokens("v").alias("t")).collect()]
    assert got == [["a", "b"], [], [], None]


def test_word_count_of_a_harbour_log(spark):
    # Doubled spaces, a word repeated within and across lines, an empty line.
    log = ["ferry in  ferry out", "", "tug  out at noon"]
    lines = spark.createDataFrame([(line,) for line in log], "value string")
    got = {r.word: r.cnt for r in word_count(lines).collect()}
    assert got == {"ferry": 2, "in": 1, "out": 2, "": 3, "tug": 1, "at": 1, "noon": 1}


def test_each_stray_byte_becomes_one_replacement_character(spark):
    cases = {
        b"a\xe2\x82": "a\ufffd\ufffd",
        b"a\xffb": "a\ufffdb",
        b"\x80\xc3\xa9\xa9": "\ufffdé\ufffd",
        b"\xf0\x9f\x98\x80\xf0\x9f\x98": "😀\ufffd\ufffd\ufffd",
        b"\xed\xa0\x80\xe6\xbc\xa2": "\ufffd\ufffd\ufffd漢",
        b"": "",
    }
    rows = spark.createDataFrame([(bytearray(k), v) for k, v in cases.items()], "data binary, text string")
    assert [r.got for r in rows.select(decode_utf8("data").alias("got")).collect()] == list(cases.values())


def test_word_count_keeps_case_accents_and_empty_tokens(spark):
    lines = spark.createDataFrame(
        [("Word word  word.",), ("café café",), ("",), ("   ",), ("Word word  word.",)], "value string"
    )
    got = {r.word: r.cnt for r in word_count(lines).collect()}
    assert got == {"Word": 2, "word": 2, "": 3, "word.": 2, "café": 1, "café": 1}


def test_counts_sum_to_tokens_and_match_a_python_split(spark):
    import re

    lines = [("a b  c",), (" a\tb",), ("b b b ",), ("",), ("　a",)]
    df = spark.createDataFrame(lines, "value string")
    expected = Counter()
    for (line,) in lines:
        expected.update([""] if line == "" else [t for t in re.split(" ", line.rstrip(" "))] if line.rstrip(" ") else [])
    got = Counter({r.word: r.cnt for r in word_count(df).collect()})
    assert got == expected
    ws = Counter({r.word: r.cnt for r in word_count(df, rule="whitespace", drop_empty=True).collect()})
    assert ws == Counter(t for (line,) in lines for t in re.split(r"[ \t\n\x0b\f\r]+", line) if t)


def test_line_tokens_rejoin_to_the_line(spark):
    df = spark.createDataFrame([("f", 1, " a  b  "), ("f", 2, ""), ("f", 3, "  ")], "file_name string, line_no int, value string")
    rows = line_tokens(df, keys=("file_name", "line_no")).collect()
    by_line = {}
    for r in sorted(rows, key=lambda r: (r.line_no, r.pos)):
        by_line.setdefault(r.line_no, []).append(r.token)
    assert " ".join(by_line[1]) == " a  b"
    assert by_line[2] == [""]
    assert 3 not in by_line


def test_document_lines(spark):
    df = spark.createDataFrame([("a\n",), ("a\n\nb",), ("x\r\ny",), (None,)], "text string")
    got = [r.l for r in df.select(document_lines("text").alias("l")).collect()]
    assert got == [["a"], ["a", "", "b"], ["x\r", "y"], None]
    counts = {r.word: r.cnt for r in document_word_count(df).collect()}
    assert counts == {"a": 2, "": 1, "b": 1, "x\r": 1, "y": 1}


def test_top_words_orders_ties_by_utf8_bytes(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("é", 2), ("Z", 2), ("c", 5)], "word string, cnt bigint")
    got = [(r.rank, r.word) for r in top_words(counts, 3).collect()]
    assert got == [(1, "c"), (2, "Z"), (3, "a")]
    assert top_words(counts, 20).count() == 5


def test_per_file_counts_sum_to_the_batch_count(spark):
    df = spark.createDataFrame([("f1", "a b"), ("F1", "a"), ("f1", "a")], "file_name string, value string")
    per_file = word_count(df, by=("file_name",))
    total = per_file.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert {(r.word, r.cnt) for r in total.collect()} == {(r.word, r.cnt) for r in word_count(df).collect()}
    assert per_file.where("file_name = 'F1'").count() == 1


def test_custom_separator(spark):
    df = spark.createDataFrame([("a,b,,c,",)], "value string")
    got = {r.word: r.cnt for r in word_count(df, rule=",").collect()}
    assert got == {"a": 1, "b": 1, "": 1, "c": 1}
