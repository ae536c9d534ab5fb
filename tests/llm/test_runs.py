"""Periodic runs against a plain search on every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from screenwise.llm import runs

from .test_corpus import ODD, table


def plain_runs(w):
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic_words(rng, letters):
    w = [rng.randrange(letters) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4)):
        period = [rng.randrange(letters) for _ in range(rng.randint(1, 30))]
        w += (period * 9)[:rng.randint(1, 200)] + [rng.randrange(letters) for _ in range(rng.randrange(9))]
    return w


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_equal_a_plain_search(letters):
    rng = random.Random(letters)
    for _ in range(40):
        texts = [periodic_words(rng, letters) for _ in range(rng.randint(1, 6))]
        text, *columns = runs.find_runs(np.array([x for w in texts for x in w], np.int64), np.array([len(w) for w in texts]))
        for i, w in enumerate(texts):
            assert [tuple(int(c[k]) for c in columns) for k in np.flatnonzero(text == i)] == plain_runs(w)


@pytest.mark.parametrize("b", [1, 2, 8, 64])
def test_blocks_recur_where_a_comparison_says_so(b):
    rng = np.random.default_rng(b)
    values = np.tile(rng.integers(0, int(runs.PRIME), b + b // 2 + 1, dtype=np.uint64), 12)[:8 * b]
    block, distance = runs.recurring_blocks(values, b)
    plain = [(j, d) for d in range(b, 2 * b) for j in range(6)
             if (values[j * b:(j + 1) * b] == values[j * b + d:(j + 1) * b + d]).all()]
    assert list(zip(block, distance)) == plain


def test_texts_without_their_repeats(spark):
    texts = ["a b a b a b a b c", "x " * 7 + "y", *ODD, "été " * 40_000]
    docs = table(spark, [(i, "old", t, i) for i, t in enumerate(texts)] + [(0, None, texts[0], 0)],
                 "doc_id long, RUNS string, text string, extra int")
    rows = runs.with_runs(docs)
    assert rows.columns == ["doc_id", "extra", "runs", "collapsed"] and rows.count() == len(texts) + 1
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows.collect()}
    assert got[0] == ([(0, 8, 2)], "a b c") and got[1] == ([(0, 7, 1)], "x y")
    assert got[2] == got[3] == got[4] == ([], "")
    assert got[6] == ([(0, 10, 2)], "one two three")
    assert got[len(texts) - 2] == ([(0, 30_000, 1)], "word") and got[len(texts) - 1] == ([(0, 40_000, 1)], "été")
    assert runs.with_runs(docs.limit(0)).count() == 0
