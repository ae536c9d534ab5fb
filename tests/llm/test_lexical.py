"""Ranked search against scoring every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from screenwise.llm import lexical

from .test_corpus import ODD, prose, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranking(docs, items, k):
    """(item, rank, document, score) by the scoring rule written out; ``docs`` and ``items`` are pairs of key and text."""
    counts = [(key, Counter(terms(text))) for key, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    many, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for (key, c), n in zip(counts, sizes):
            m = 75 + 25 * n * many // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0 and key is not None:
                scores.append((-score, key))
        out += [(item, r, key, -s) for r, (s, key) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block_chars,bucket", [(10_000_000, 1024), (400, 16)])
def test_ranking_equals_scoring_every_pair(spark, block_chars, bucket):
    rng = random.Random(3)
    texts = [" ".join(prose(i, rng.randint(1, 80))) for i in range(300)] + ODD + [" ".join(prose(i, 12)) for i in (5, 5, 6)]
    docs = list(enumerate(texts)) + [(None, texts[0]), (7, texts[1]), (7, texts[1])]
    items = [(i, " ".join(prose(i, rng.randint(1, 40)))) for i in range(25)] + [(40, None), (41, "!?"), (42, "ÉTÉ été One-TWO word 9"), (0, "ka lo")]
    rows = lexical.rank_documents(table(spark, docs, "doc_id long, text string").repartition(3),
                                  table(spark, items, "item_id long, text string"), k=7, block_chars=block_chars, bucket=bucket)
    assert rows.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, rows.collect())) == sorted(plain_ranking(docs, items, 7))


def test_ranking_of_empty_tables(spark):
    docs, items = table(spark, [(1, "one two")], "doc_id long, text string"), table(spark, [("a", "one")], "item_id string, text string")
    assert lexical.rank_documents(docs.limit(0), items).isEmpty() and lexical.rank_documents(docs, items.limit(0)).isEmpty()
    assert [tuple(r) for r in lexical.rank_documents(docs, items).collect()] == plain_ranking([(1, "one two")], [("a", "one")], 1)
