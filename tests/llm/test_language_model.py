"""The backoff automaton against a plain dictionary of n-grams. All texts are made up for the tests."""

from collections import Counter
from math import log10

import numpy as np
import pytest

from brook.llm import language_model
from brook.llm.language_model import POWER, STRENGTH

START, END = "<start>", "<end>"


class Brute:
    """The same model with a dictionary of all n-grams."""

    def __init__(self, texts):
        self.grams, self.contexts = Counter(), Counter()
        for tokens in texts:
            for i, word in enumerate(tokens):
                for context in self.before(tokens, i):
                    self.grams[*context, word] += 1
                    self.contexts[context] += 1
        words = {g[0]: n for g, n in self.grams.items() if len(g) == 1}
        ones, twos = (sum(n == k for n in words.values()) for k in (1, 2))
        self.words, self.total = words, max(1, sum(words.values()))
        self.discount = (ones + 0.5) / (ones + 2 * twos + 1)

    @staticmethod
    def before(tokens, i):
        """The contexts of token ``i``, longest last."""
        past = (START, *tokens[:i])
        return [past[len(past) - n :] for n in range(min(2, len(past)) + 1)]

    def chance(self, context, word):
        if not context:
            n = self.words.get(word, 0)
            return (n - self.discount if n else max(self.discount * len(self.words), 1e-9)) / self.total
        n, shorter = self.contexts[context], self.chance(context[1:], word)
        kept = STRENGTH * n**POWER
        return (self.grams[*context, word] + kept * shorter) / (n + kept) if n else shorter

    def score(self, tokens):
        return sum(log10(self.chance(self.before(tokens, i)[-1], word)) for i, word in enumerate(tokens))


def _tokens(text):
    return [*(text or "").lower().split(), END]


@pytest.mark.parametrize(("block_chars", "pieces"), [(10**6, 1024), (3000, 1024), (1500, 2)])
def test_scores_match_a_dictionary_of_ngrams(spark, block_chars, pieces):
    """In one block, in several, and with n-grams that take several steps to their range."""
    rng = np.random.default_rng(5)
    texts = [None, "", " \t", "x", "X", "never seen before"]
    texts += [" ".join(f"w{int(x)}" for x in rng.zipf(1.4, n) % 50) for n in rng.integers(1, 80, 80)]
    texts += [texts[10], "a b c " * language_model.SPAN]
    rows = [(i, t, None if i == 3 else i % 5 == 0, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean, block string")
    model = Brute([_tokens(t) for _, t, held, _ in rows if not held])
    for context in [(), (START,), ("w1",), ("w1", "w2"), ("no", "such")]:
        assert sum(model.chance(context, w) for w in [*model.words, "unknown"]) == pytest.approx(1)
    got = {r.doc_id: r for r in language_model.score_texts(docs, "held", block_chars=block_chars, pieces=pieces).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        tokens = _tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(w in model.words for w in tokens))
        assert got[i].train_tokens == model.total
        assert got[i].score == pytest.approx(model.score(tokens))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, True)], "doc_id long, text string, held boolean")
    rows = language_model.score_texts(docs, "held").collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert all(np.isfinite(r.score) for r in rows)
