"""Toxicity by a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, digits and signs that stand for
letters, capitals and accents all become plain small letters, so ``1d10t`` and ``IDIOT`` are one word.
An Aho-Corasick automaton then finds all terms of the lexicon in one pass over the text. A match counts
if it is a whole word and doesn't lie within an exception phrase. The weights of the matches, divided
by the length of the text, and their number give the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.llm.frames import freeze, release_memory, tidy, without

ADDED = ("score", "predicted")

#: Letters that look like Latin ones, and the digits that are written for letters.
LOOKALIKES = (
    ("абвгеёіїјкмнорсԁѕтухһԛԝ", "abbreeiijkmhopcdstyxhqw"),
    ("αβγεηικνορτυχω", "abyenikvoptuxw"),
    ("0134578", "oieastb"),
)
#: Signs that are written for letters within a word.
SIGNS = {"@": "a", "$": "s", "!": "i"}

#: Harmless phrases that hold a term that may be abusive.
EXCEPTIONS = ("clown fish", "clown shoes", "idiot proof", "scum line", "trash can", "trash bin", "sore loser rule", "dumb bell")

#: About how many labelled rows a model is fitted on at most, drawn by the hash of their identifier.
FIT_ROWS = 40_000


class _Folding(dict):
    """A table for ``str.translate``; letters that it doesn't name stay, all else becomes a space."""

    def __missing__(self, code: int) -> str:
        self[code] = chr(code) if chr(code).isalpha() else " "
        return self[code]


def _folding() -> _Folding:
    table = _Folding()
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)):
        plain = unicodedata.normalize("NFKD", chr(code))[0]
        if plain.isascii() and plain.isalpha():
            table[code] = plain.lower()
    table |= {code: chr(code).lower() for code in range(ord("A"), ord("Z") + 1)}
    for odd, plain in LOOKALIKES:
        for a, b in zip(odd, plain, strict=True):
            table[ord(a)] = b
            table.setdefault(ord(a.upper()), b)
    table |= dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, *range(0x300, 0x370)])
    return table


FOLDING = _folding()
_SIGN = re.compile(r"(?<=[^\W_])[@$!](?=[^\W_])")


def fold(text: str) -> str:
    """``text`` in plain small letters, with spaces for everything that is no letter."""
    if any(sign in text for sign in SIGNS):
        text = _SIGN.sub(lambda m: SIGNS[m[0]], text)
    return text.translate(FOLDING)


@dataclass
class Lexicon:
    """Terms with their weights, exception phrases, and how matches become a score."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    #: Logistic model over what :meth:`features` returns, with the constant first.
    model: Sequence[float] = (-3.0, 1.0, 1.0, 1.0)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def _built(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(f" {fold(term)} ", (len(fold(term)), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {fold(phrase)} ", (len(fold(phrase)), None))
            self._automaton.make_automaton()
        return self._automaton

    def matches(self, text: str) -> tuple[int, list[tuple[int, float]]]:
        """The number of words in ``text``; where terms outside exception phrases start, and their weights."""
        words = fold(text).split()
        if not self.weights:
            return len(words), []
        found, excepted = [], []
        for end, (length, weight) in self._built().iter(f" {' '.join(words)} "):
            start = end - length
            if weight is None:
                excepted.append((start, end))
            else:
                found.append((start, start + length, weight))
        return len(words), [(s, w) for s, e, w in found if not any(a <= s and e <= b for a, b in excepted)]

    def features(self, text: str) -> tuple[float, float, float]:
        """Weight of the matches, the same for each hundred words, and whether there are any."""
        words, found = self.matches(text)
        weight = sum(w for _, w in found)
        return math.log1p(weight), math.log1p(100 * weight / max(words, 20)), float(bool(found))

    def score(self, text: str) -> float:
        """From 0 to 1; higher is more likely toxic."""
        constant, *slopes = self.model
        x = constant + sum(a * b for a, b in zip(slopes, self.features(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Logistic regression by Newton steps; the constant comes first and isn't shrunk."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return [float(b) for b in beta]


def fit_lexicon(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    doc_id: str = "doc_id",
    exceptions: Sequence[str] = EXCEPTIONS,
    fit_rows: int = FIT_ROWS,
    least_documents: int = 5,
    least_odds: float = 6.0,
) -> Lexicon:
    """A lexicon learned from labelled texts, from about ``fit_rows`` of them at most.

    Copies of a text count once. A word is a term if at least ``least_documents`` toxic texts hold it and its odds of being in a
    toxic text are ``least_odds`` times those of being in another; its weight is the logarithm of that
    ratio. Rows with a null label are left out. Without toxic or without harmless rows the lexicon is
    empty and scores are the share of toxic rows (0 if there are none at all).
    """
    known = labelled.where(F.col(label).isNotNull())
    share = min(1.0, fit_rows / max(1, known.count()))
    rows = freeze(
        known.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) < int(share * (1 << 30)))
        .select(F.coalesce(F.col(text), F.lit("")).alias("text"), (F.col(label) > 0).alias("toxic"))
        .distinct(),
        "labelled",
    )

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                counts = Counter(), Counter()
                for text, toxic in zip(batch["text"].slice(at, 500), batch["toxic"].slice(at, 500), strict=True):
                    counts[toxic.as_py()].update(set(fold(text.as_py()).split()))
                held = list(counts[0].keys() | counts[1].keys())
                yield pa.RecordBatch.from_pydict({"word": held, "a": [counts[1][w] for w in held], "b": [counts[0][w] for w in held]}, words_schema)

    words_schema = pa.schema([("word", pa.string()), ("a", pa.int64()), ("b", pa.int64())])

    counts = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    toxic, harmless = counts.get(True, 0), counts.get(False, 0)
    if not toxic or not harmless:
        share = toxic / max(1, toxic + harmless)
        return Lexicon({}, exceptions, (math.log(max(share, 1e-9) / max(1 - share, 1e-9)), 0.0, 0.0, 0.0))
    odds = ((F.col("a") + 0.5) / (toxic - F.col("a") + 0.5)) / ((F.col("b") + 0.5) / (harmless - F.col("b") + 0.5))
    terms = (
        rows.select("text", "toxic")
        .mapInArrow(tidy(words), "word string, a long, b long")
        .groupBy("word")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .where(F.col("a") >= least_documents)
        .select("word", F.log(odds).alias("weight"))
        .where(F.col("weight") >= math.log(least_odds))
        .collect()
    )
    lexicon = Lexicon({row["word"]: row["weight"] for row in terms}, exceptions)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*lexicon.features(t.as_py()), float(y.as_py())) for t, y in zip(batch["text"], batch["toxic"], strict=True)]
            yield pa.RecordBatch.from_pydict(dict(zip("abcy", np.array(found).reshape(-1, 4).T, strict=True)))

    seen = rows.select("text", "toxic").mapInArrow(tidy(features), "a double, b double, c double, y double").toPandas()
    seen = seen.sort_values(list("abcy")).to_numpy()
    lexicon.model = _fit_logistic(seen[:, :3], seen[:, 3])
    return lexicon


def _score(lexicon: Lexicon, text: Column) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # One text at a time: a batch of long ones as Python strings would take several times its size.
        scores = pa.array([lexicon.score(t.as_py() or "") for t in texts], pa.float64())
        release_memory()
        return scores

    return score(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on).

    Whole texts are read; a null text scores as an empty one. Input columns of those names are replaced.
    """
    scored = without(docs, ADDED).withColumn("score", _score(lexicon, F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with their own columns."""
    return docs.where(_score(lexicon, F.col(text)) < 0.5)
