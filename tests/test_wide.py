"""Very wide correlation matrices and linear fits against numpy."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from brook.plans import table_jobs, text_jobs
from tests.support import duckdb_rows, tables_dir


def _words(folder):
    _, rows = duckdb_rows("SELECT text FROM documents WHERE text IS NOT NULL", folder)
    texts, total = [Counter(text.encode().split()) for (text,) in rows], Counter()
    for text in texts:
        total.update(text)
    return texts, total


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_words_that_occur_together(spark, scale):
    texts, total = _words(tables_dir(scale))
    words = sorted(sorted(total, key=lambda w: (-total[w], w))[:40])
    with np.errstate(invalid="ignore"):
        r = np.corrcoef(np.array([[text[w] for text in texts] for w in words], dtype=float))
    expected = {(a.decode(), b.decode()): r[words.index(a), words.index(b)] for a, b in combinations(words, 2)}
    got = {(r.word_a, r.word_b): r.r for r in text_jobs.word_correlation_matrix(spark, tables_dir(scale), 40).collect()}
    assert got == pytest.approx(expected, abs=1e-9, nan_ok=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_linear_fit_of_the_feature_rows(spark, scale):
    _, rows = duckdb_rows(f"SELECT row_id, dense FROM ({table_jobs.DENSE_FEATURE_VECTORS_SQL}) WHERE dense IS NOT NULL", tables_dir(scale))
    rows = [(i, x) for i, x in rows if all(v is not None and np.isfinite(v) for v in x)]
    x = np.array([x for _, x in rows])
    others = np.column_stack([np.ones(len(x)), np.delete(x, 5, axis=1)])
    best = others @ np.linalg.lstsq(others, x[:, 5], rcond=None)[0]
    got = sorted(tuple(r) for r in table_jobs.feature_linear_fit(spark, tables_dir(scale)).collect())
    expected = sorted((i, actual, predicted) for (i, _), actual, predicted in zip(rows, x[:, 5].tolist(), best.tolist(), strict=True))
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in expected], abs=1e-6)
