"""Forecast queries: DuckDB statements for the trend rules, brute force for the rest."""

import math

import pytest

from screenwise.operators import forecast as fc
from screenwise.plans import jobs

from .conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [(jobs.trend_direction, fc.TREND_DIRECTION_SQL),
                                     (jobs.classify_forecast, fc.CLASSIFY_FORECAST_SQL)],
                         ids=["trend_direction", "classify_forecast"])
def test_trend_rules_match_duckdb(spark, sf01, duck, job, sql):
    assert_same_rows(job(spark, sf01), duck, sql, ["ticker"], rel=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("job,sql,key", [(jobs.trend_forecast, fc.TREND_FORECAST_SQL, ["ticker", "year", "kind"]),
                                         (jobs.growth_vote, fc.GROWTH_VOTE_SQL, ["ticker"]),
                                         (jobs.holdout_backtest, fc.HOLDOUT_BACKTEST_SQL, ["ticker", "model"]),
                                         (jobs.backtest_errors, fc.BACKTEST_ERRORS_SQL, ["model", "ticker"]),
                                         (jobs.rolling_origin_cv, fc.ROLLING_ORIGIN_CV_SQL, ["ticker"]),
                                         (jobs.smooth_forecast, fc.SMOOTH_FORECAST_SQL, ["ticker", "year", "kind"])],
                         ids=["trend_forecast", "growth_vote", "holdout_backtest", "backtest_errors",
                              "rolling_origin_cv", "smooth_forecast"])
@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_trend_and_vote_match_duckdb(request, spark, job, sql, key, tables):
    """On the scale tables and on the odd copy (NULLs, repeated rows, tied reloads)."""
    folder = request.getfixturevalue(tables)
    con = request.getfixturevalue("duck" if tables == "sf01" else "duck_odd")
    assert_same_rows(job(spark, folder), con, sql, key, rel=1e-6, abs_tol=1e-6)


def _ses(vals, a=0.2):
    level, fits, sse = None, [], 0.0
    for v in vals:
        if level is None:
            level, fits = v, [v]
        else:
            fits.append(level)
            sse += (v - level) ** 2
            level = a * v + (1 - a) * level
    return level, fits, sse


def _ols(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    if sxx == 0:
        return None
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx
    return b, my - b * mx


def _series(spark, sf01, last_year=None, before=None):
    cur = jobs._current(spark, sf01, ["revenue"]).toPandas()
    cur = cur[cur["revenue"].notna()]
    if last_year is not None:
        cur = cur[cur["year"] <= last_year]
    if before is not None:
        cur = cur[cur["year"] < before]
    out = {}
    for t, g in cur.sort_values("year").groupby("ticker"):
        out[t] = (list(g["year"]), list(g["revenue"].astype(float)))
    return out


def test_smoothing_hand_case(spark):
    cur = spark.createDataFrame([("A", 2001, 10.0), ("A", 2002, 20.0), ("A", 2003, 30.0)],
                                "ticker string, year int, revenue double")
    rows = {(r["year"], r["kind"]): r["value"] for r in fc.smooth_forecast(cur).collect()}
    assert rows[(2001, "fit")] == 10 and rows[(2002, "fit")] == 10 and math.isclose(rows[(2003, "fit")], 12)
    assert math.isclose(rows[(2004, "forecast")], 15.6)


def test_smoothing_and_selection_brute_force(spark, sf01):
    series = _series(spark, sf01, last_year=2023)
    got = {(r["ticker"], r["year"], r["kind"]): r["value"] for r in jobs.smooth_forecast(spark, sf01).collect()}
    fitted = {r["ticker"]: r for r in jobs.smooth_forecast_fitted(spark, sf01).collect()}
    for t, (years, vals) in series.items():
        level, fits, _ = _ses(vals)
        for y, f in zip(years, fits):
            assert math.isclose(got[(t, y, "fit")], f, rel_tol=1e-9)
        assert math.isclose(got[(t, years[-1] + 1, "forecast")], level, rel_tol=1e-9)
        best = min(((_ses(vals, a / 10)[2], a / 10) for a in range(1, 10)))
        assert math.isclose(fitted[t]["sse"], best[0], rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(fitted[t]["forecast"], _ses(vals, fitted[t]["alpha"])[0], rel_tol=1e-9)


def test_holdout_and_errors_brute_force(spark, sf01):
    train = _series(spark, sf01, before=2022)
    cur = jobs._current(spark, sf01, ["revenue"]).toPandas()
    actual = {r.ticker: r.revenue for r in cur[(cur.year == 2022) & cur.revenue.notna()].itertuples()}
    got = {(r["ticker"], r["model"]): r for r in jobs.holdout_backtest(spark, sf01).collect()}
    expect = {}
    for t, (years, vals) in train.items():
        if len(vals) < 4 or t not in actual:
            continue
        s = _ses(vals)[0]
        b, a = _ols(years, vals)
        tr = a + b * 2022
        for m, f in [("smoothing", s), ("trend", tr), ("mean", (s + tr) / 2)]:
            expect[(t, m)] = f
    assert set(got) == set(expect)
    for k, f in expect.items():
        assert math.isclose(got[k]["forecast"], f, rel_tol=1e-7)
        assert math.isclose(got[k]["error"], f - actual[k[0]], rel_tol=1e-6, abs_tol=1e-3)
    errs = {(r["model"], r["ticker"]): r for r in jobs.backtest_errors(spark, sf01).collect()}
    overall = errs[("mean", None)]
    vals = [abs(expect[k] - actual[k[0]]) for k in expect if k[1] == "mean"]
    assert overall["n"] == len(vals)
    assert math.isclose(overall["mae"], sum(vals) / len(vals), rel_tol=1e-6)


def test_rolling_origin_brute_force(spark, sf01):
    series = _series(spark, sf01)
    got = {r["ticker"]: r for r in jobs.rolling_origin_cv(spark, sf01).collect()}
    expect = {}
    for t, (_, vals) in series.items():
        n = len(vals)
        start = 2 if 3 <= n <= 3 else 3
        folds = [(_ses(vals[:k])[0], vals[k]) for k in range(start, n)]
        if folds:
            expect[t] = (len(folds), sum(abs(p - a) for p, a in folds) / len(folds))
    assert set(got) == set(expect)
    for t, (k, mae) in expect.items():
        assert got[t]["folds"] == k and math.isclose(got[t]["mae"], mae, rel_tol=1e-9)


def test_stack_recovers_planted_blend(spark):
    # made-up series on which the blend is exact: actual = 5 + 1.0 * trend fit
    rows = [("A", 2000 + i, 100.0 + 10 * i) for i in range(6)]
    cur = spark.createDataFrame(rows, "ticker string, year int, revenue double")
    r = fc.stack_forecasts(cur).collect()[0]
    assert math.isclose(r["trend"], 160.0, rel_tol=1e-9)
    assert math.isclose(r["stacked"], 160.0, rel_tol=1e-6)


def test_votes_and_arima_shapes(spark, sf01):
    votes = jobs.growth_vote(spark, sf01).collect()
    assert all(r["label"] == ("SIM" if r["votes"] >= 1 else "NAO") for r in votes)
    gated = jobs.gated_growth_vote(spark, sf01).collect()
    assert all(r["label"] is None for r in gated if r["gate"] is False)
    ar = jobs.arima_forecast(spark, sf01).filter("kind = 'forecast'").collect()
    assert ar and all(r["value"] is not None and -0.9 <= r["phi"] <= 0.9 for r in ar)
    tuned = jobs.tune_forecast(spark, sf01).collect()
    assert tuned and all(r["forecast"] is not None for r in tuned)
    cv = jobs.expanding_cv(spark, sf01).collect()
    assert cv and all(r["mean_mae"] >= 0 for r in cv)
    sig = jobs.autoregressive_signal(spark, sf01).collect()
    assert {r["status"] for r in sig} <= {"ok", "too_short"}
    reasons = jobs.rejection_reasons(spark, sf01).collect()
    assert reasons and all(r["reason"] for r in reasons)


def test_decomposition_counts_calendar_months(spark):
    # made-up closes: a planted seasonal factor on a line, then the same with three months missing
    import datetime
    season = [1.2, 0.9, 1.0, 1.1, 0.8, 1.0, 1.0, 0.95, 1.05, 1.0, 0.9, 1.1]
    rows = [(t, datetime.date(2018 + i // 12, i % 12 + 1, 1), (100.0 + i) * season[i % 12])
            for t in ("full", "gap") for i in range(48) if not (t == "gap" and 20 <= i < 23)]
    out = fc.decompose_series(spark.createDataFrame(rows, "ticker string, month date, close double")).collect()
    got = {(r["ticker"], r["month"]): r for r in out}
    assert len(out) == len(rows)
    mid = got["full", datetime.date(2020, 1, 1)]
    assert abs(mid["trend"] / 124.0 - 1) < 0.01 and abs(mid["seasonal"] - 1.2) < 0.02
    assert abs(mid["resid"] - 1) < 0.01
    assert got["gap", datetime.date(2019, 6, 1)]["trend"] is None  # its year spans the gap
    assert got["gap", datetime.date(2020, 7, 1)]["trend"] is not None
