"""The quality model on texts made up for the tests, and its solver against the optimality conditions."""

from __future__ import annotations

import numpy as np
import pytest

from screenwise.llm import quality_model as model

from .test_corpus import ODD, prose, table


def made_up(i: int) -> str:
    """Prose; every third text is cluttered with symbols."""
    words = prose(i, 20 + i % 60)
    return " ".join(w + "###" if i % 3 == 0 and k % 2 else w for k, w in enumerate(words))


def test_grams_are_the_distinct_ones_of_each_text():
    texts = ["", "abab", "ab", "été " * 2000, "x" * 300_000, *map(made_up, range(100))]
    ids, counts = model.grams(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        data = text.encode()
        plain = {(data + b"\0\0")[i:i + n] for i in range(len(data)) for n in model.GRAMS}
        assert (np.diff(own) > 0).all() and 0.97 * len(plain) <= len(own) <= len(plain)      # few hashes collide


def test_descent_reaches_the_optimum():
    texts = [made_up(i) for i in range(120)]
    good = np.arange(120) % 3 != 0
    good[:6] = ~good[:6]                                     # a few wrong labels, so that some texts stay on the wrong side
    ids, counts = model.grams(texts)
    (weights, ratios), bias = model.descend(ids, counts, good, rounds=300)
    raw = np.divide(weights, ratios, out=np.zeros_like(weights), where=ratios != 0)
    side = np.where(good, 1, -1)
    cost = model.COST * 120 / (2 * np.where(good, good.sum(), (~good).sum()))

    def objective(w, b):
        return (w @ w + b * b) / 2 + (cost * np.maximum(0, 1 - side * model.margins((np.stack([ratios * w, ratios]), b), ids, counts))).sum()
    best, rng = objective(raw, bias), np.random.default_rng(1)
    for size in (1e-3, 1e-2, 0.1, 1):
        for _ in range(20):
            other = raw + size * rng.normal(size=len(raw)) * (ratios != 0)
            assert objective(other, bias + size * rng.normal()) > best * 0.99
    assert objective(raw * 0, 0) > best and objective(raw * 1.2, bias * 1.2) > best * 0.99


def test_quality_of_held_out_texts(spark):
    rows = [(i, made_up(i), 0.5) for i in range(400)]
    docs = table(spark, rows + [(1000 + i, t, None) for i, t in enumerate(ODD)] + [(0, rows[0][1], None)], "doc_id long, text string, Score double")
    labels = table(spark, [(i, int(i % 3 != 0)) for i in range(300)] + [(300, None), (None, 1)], "doc_id long, quality int")
    fitted = model.fit_quality(docs, labels)
    scored = model.score_documents(docs, fitted)
    assert scored.columns == ["doc_id", "score", "predicted"] and scored.count() == docs.count()
    got = {r["doc_id"]: r for r in scored.collect()}
    assert np.mean([got[i]["predicted"] == (i % 3 != 0) for i in range(300, 400)]) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got.values())
    assert got[1000]["score"] == got[1001]["score"]
    assert model.score_documents(docs.limit(0), fitted).count() == 0
    assert fitted[0][1] == model.fit_quality(docs.repartition(5), labels.repartition(3))[0][1]


def test_labels_of_one_kind_or_none(spark):
    docs = table(spark, [(1, "one"), (2, None)], "doc_id long, text string")
    labels = table(spark, [(1, 1)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        assert [r["score"] for r in model.score_documents(docs, model.fit_quality(docs, some)).collect()] == [1.0, 1.0]
    assert model.train(["a", "b"], np.array([False, False])) == 0.0


def test_curve_follows_the_shares():
    margin = np.repeat([-1.0, 0.0, 1.0], 1000)
    good = np.concatenate([np.arange(1000) < n for n in (100, 500, 900)])
    slope, intercept = model.logistic_curve(margin, good)
    assert 1 / (1 + np.exp(-slope - intercept)) == pytest.approx(0.9, abs=0.01) and intercept == pytest.approx(0, abs=0.05)
