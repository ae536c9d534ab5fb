"""Average ranks by buckets against the single-window form."""

from __future__ import annotations

import random

import pytest


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(300):
        a = float(rng.randint(0, 40))          # many ties
        if i % 3 == 0:
            a = 12.0                           # one hot value: a third of all rows
        b = rng.uniform(-5, 5)
        if i % 17 == 0:
            b = float("nan")
        if i % 23 == 0:
            b = None
        if i % 29 == 0:
            a = None
        rows.append((f"T{i:04d}", a, b))
    return rows


@pytest.mark.parametrize("descending", [True, False])
def test_bucketed_ranks_equal_window_ranks(spark, descending):
    from screenwise.operators.ranking import average_rank_window, average_ranks
    df = spark.createDataFrame(_rows(), "key string, a double, b double")
    got = average_ranks(df, [("a", "ra"), ("b", "rb")], descending=descending, buckets=5)
    want = average_rank_window(average_rank_window(df, "a", "ra", descending), "b", "rb", descending)
    g = {r["key"]: (r["ra"], r["rb"]) for r in got.collect()}
    w = {r["key"]: (r["ra"], r["rb"]) for r in want.collect()}
    assert len(g) == 300 and g == w


def test_single_bucket_and_empty_column(spark):
    from screenwise.operators.ranking import average_rank_window, average_ranks
    df = spark.createDataFrame([("x", 1.0, None), ("y", 1.0, None), ("z", 3.0, None)],
                               "key string, a double, b double")
    got = {r["key"]: (r["ra"], r["rb"]) for r in average_ranks(df, [("a", "ra"), ("b", "rb")], buckets=1).collect()}
    want = {r["key"]: r["ra"] for r in average_rank_window(df, "a", "ra").collect()}
    assert {k: v[0] for k, v in got.items()} == want == {"z": 1.0, "x": 2.5, "y": 2.5}
    assert all(v[1] is None for v in got.values())
