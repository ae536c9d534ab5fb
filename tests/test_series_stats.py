"""Series checks, scaling, correlations and verdict features."""

import math

import numpy as np
import pytest

from screenwise.operators import features as ft
from screenwise.operators import series as sr
from screenwise.operators import stats as st
from screenwise.plans import jobs

from .conftest import assert_same_rows

CASES = [
    (jobs.revenue_never_falls, sr.REVENUE_NEVER_FALLS_SQL, ["ticker"]),
    (jobs.roic_moving_floor, sr.ROIC_MOVING_FLOOR_SQL, ["ticker"]),
    (jobs.roic_consistency, sr.ROIC_CONSISTENCY_SQL, ["ticker"]),
    (jobs.eligible_series, sr.ELIGIBLE_SERIES_SQL, ["ticker"]),
    (jobs.enrichment_candidates, sr.ENRICHMENT_CANDIDATES_SQL, ["ticker"]),
    (jobs.impute_series_mean, sr.IMPUTE_SERIES_MEAN_SQL, ["ticker", "year", "metric"]),
    (jobs.interpolate_series, sr.INTERPOLATE_SERIES_SQL, ["ticker", "year", "metric"]),
    (jobs.standard_scale, st.STANDARD_SCALE_SQL, ["ticker", "year", "metric"]),
    (jobs.minmax_scale, st.MINMAX_SCALE_SQL, ["ticker", "year", "metric"]),
    (jobs.verdict_training_rows, ft.VERDICT_TRAINING_ROWS_SQL, ["ticker", "year"]),
    (jobs.label_one_hot, ft.LABEL_ONE_HOT_SQL, ["ticker"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf01, duck, job, sql, key):
    assert_same_rows(job(spark, sf01), duck, sql, key, rel=1e-7, abs_tol=1e-7)


def _series(spark, rows, cols):
    schema = "ticker string, year int, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_hand_cases_moving_floor_and_consistency(spark):
    # ROIC in percentage points; the floor is a fraction of the 3 preceding years' mean
    rows = [("A", 2001 + i, v) for i, v in enumerate([20.0, 20.0, 20.0, 1.0])]
    rows += [("B", 2001 + i, v) for i, v in enumerate([20.0, None, 20.0, 20.0])]
    rows += [("C", 2001 + i, v) for i, v in enumerate([10.0, 10.0, 10.0, 20.0, 20.0, 20.0])]
    rows += [("D", 2001 + i, v) for i, v in enumerate([10.0, 10.0, 10.0, 10.0, 20.0, 20.0, 20.0])]
    rows += [("E", 2001, None)]
    cur = _series(spark, rows, ["roic"])
    floor = {r["ticker"]: r["label"] for r in sr.roic_moving_floor(cur).collect()}
    assert floor["A"] == "SIM" and floor["B"] == "NAO" and floor["E"] == "NAO"
    cons = {r["ticker"]: r["passes"] for r in sr.roic_consistency(cur).collect()}
    assert cons["C"] is True and cons["D"] is False and cons["E"] is True


def test_interpolation_by_position(spark):
    rows = [("A", 2001 + i, v) for i, v in enumerate([None, 10.0, None, 30.0, None])]
    out = sr.interpolate_series(_series(spark, rows, ["revenue"]), ["revenue"])
    got = [r["value"] for r in out.orderBy("year").collect()]
    assert got == [None, 10.0, 20.0, 30.0, 30.0]


def test_revenue_never_falls_cases(spark):
    rows = [("A", 2001, 1.0), ("A", 2002, 1.0), ("A", 2003, None), ("A", 2004, 2.0),
            ("B", 2001, 2.0), ("B", 2002, 1.0), ("C", 2001, None), ("D", 2001, -1.0)]
    out = {r["ticker"]: r["label"] for r in sr.revenue_never_falls(_series(spark, rows, ["revenue"])).collect()}
    assert out == {"A": "SIM", "B": "NAO", "C": "NAO", "D": "SIM"}


def test_correlation_matrix_matches_numpy(spark, sf01):
    m = jobs.correlation_matrix(spark, sf01)
    got = {(r["var1"], r["var2"]): r["r"] for r in m.collect()}
    assert len(got) == 441
    cur = jobs._current(spark, sf01).toPandas()
    names = ["year"] + [c for c in cur.columns if c not in ("ticker", "year", "loaded_at")]
    x = cur[names].astype(float).fillna(0.0).to_numpy()
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            sa, sb = x[:, i].std(), x[:, j].std()
            if sa == 0 or sb == 0:
                assert got[(a, b)] is None
            else:
                ref = 1.0 if i == j else float(np.corrcoef(x[:, i], x[:, j])[0, 1])
                assert math.isclose(got[(a, b)], ref, rel_tol=1e-6, abs_tol=1e-9)
                assert got[(a, b)] == got[(b, a)] or math.isclose(got[(a, b)], got[(b, a)], rel_tol=1e-12)
    strong = jobs.strong_correlations(spark, sf01).collect()
    pairs = {(r["var1"], r["var2"]) for r in strong}
    assert all((b, a) in pairs for a, b in pairs)
    assert all(abs(r["r"]) > 0.7 and r["var1"] != r["var2"] for r in strong)


def test_label_index_and_split(spark, sf01):
    idx = jobs.label_index(spark, sf01).collect()
    classes = sorted({r["buy"] for r in idx if r["buy"] is not None})
    for r in idx:
        if r["buy"] is None:
            assert r["buy_index"] is None and r["decoded"] is None
        else:
            assert r["buy_index"] == float(classes.index(r["buy"])) and r["decoded"] == r["buy"]
    a = {r["ticker"]: r["side"] for r in jobs.split_rows(spark, sf01).collect()}
    b = {r["ticker"]: r["side"] for r in jobs.split_rows(spark, sf01).repartition(7).collect()}
    assert a == b
    tickers = spark.createDataFrame([(f"T{i:04d}",) for i in range(2000)], "ticker string")
    share = ft.split_rows(tickers).filter("side = 'test'").count() / 2000
    assert abs(share - 0.3) < 0.05
