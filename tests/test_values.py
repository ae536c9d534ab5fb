"""Values of forecasts, votes, reports and refreshed figures against plain Python versions."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.operators import market as mk
from screenwise.operators import pages as pg
from screenwise.operators import forecast as fc
from screenwise.operators import series as sr
from screenwise.plans import jobs, screen, studies
from screenwise.tables import LABEL_COLUMNS, METRICS, read_table

from .test_forecast import _ols, _series, _ses


def _plain_arima(values):
    """phi, theta, fits and next value by trying every pair of coefficients."""
    d = np.diff(values)
    best = None
    for i in range(-9, 10):
        for j in range(-9, 10):
            phi, theta, e, errors = i / 10, j / 10, 0.0, [0.0]
            for t in range(1, len(d)):
                e = d[t] - phi * d[t - 1] - theta * e
                errors.append(e)
            total = sum(x * x for x in errors)
            if best is None or total < best[0] * (1 - 1e-12):
                best = (total, phi, theta, errors)
    _, phi, theta, errors = best
    fits = [values[0]] + [v + x - e for v, x, e in zip(values, d, errors)]
    return best[0], phi, theta, fits, values[-1] + phi * d[-1] + theta * errors[-1]


def test_forecasts_and_votes(spark, sf01):
    """ARIMA fits, expanding validation, the gated vote and the reasons for dissent, on every company."""
    series = _series(spark, sf01, last_year=2023)
    every_metric = {}
    for r in sorted(jobs._current(spark, sf01).filter("year <= 2023").collect(), key=lambda r: r["year"]):
        for m in METRICS:
            if r[m] is not None:
                years, values = every_metric.setdefault((r["ticker"], m), ([], []))
                years.append(r["year"])
                values.append(r[m])
    arima = {}
    for r in jobs.arima_forecast(spark, sf01).collect():
        arima.setdefault((r["ticker"], r["metric"]), {})[r["kind"], r["year"]] = r
    assert set(arima) == {k for k, (_, v) in every_metric.items() if len(v) >= 3}
    ahead, same = {}, 0
    for (t, m), rows in arima.items():
        years, values = every_metric[t, m]
        got = rows["forecast", years[-1] + 1]
        if m == "revenue":
            ahead[t] = got["value"]
        elif m not in ("roic", "net_debt", "eps"):             # the plain search is slow
            continue
        total, phi, theta, fits, following = _plain_arima(values)
        if (got["phi"], got["theta"]) == (phi, theta):         # other pairs can tie in the last digits
            same += 1
            assert got["value"] == pytest.approx(following, rel=1e-9, abs=1e-9)
            assert [rows["fit", y]["value"] for y in years] == pytest.approx(fits, rel=1e-9, abs=1e-9)
    assert set(ahead) == {t for t, (_, v) in series.items() if len(v) >= 3} and same > 2 * len(ahead)

    cv = {r["ticker"]: r for r in jobs.expanding_cv(spark, sf01).collect()}
    every = _series(spark, sf01)
    assert set(cv) == {t for t, (_, v) in every.items() if len(v) >= 6}
    for t in cv:
        years, values = every[t]
        size, maes = len(values) // 6, []
        for i in range(5):
            start = len(values) - (5 - i) * size
            level, line = _ses(values[:start])[0], _ols(years[:start], values[:start])
            maes.append(np.mean([abs((level + (line[1] + line[0] * y if line else level)) / 2 - v)
                                 for y, v in zip(years[start:start + size], values[start:start + size])]))
        assert cv[t]["mean_mae"] == pytest.approx(np.mean(maes), rel=1e-7)

    reasons = {}
    for r in jobs.rejection_reasons(spark, sf01).collect():
        reasons.setdefault(r["ticker"], set()).add(r["reason"].split(":")[0])
    for t, (years, values) in series.items():
        line = _ols(years, values) if len(years) > 1 else None
        expect = {name for name, f in {"tendencia": line and line[1] + line[0] * (years[-1] + 1), "suavizacao": _ses(values)[0],
                                       "arima": ahead.get(t)}.items() if f is None or not f > values[-1] * (1 + 1e-12 * math.copysign(1, values[-1]))}
        assert reasons.get(t, set()) == expect, t

    roic = {}
    for r in sorted(jobs._current(spark, sf01, ["roic"]).collect(), key=lambda r: r["year"]):
        roic.setdefault(r["ticker"], []).append((r["year"], r["roic"]))
    for r in jobs.gated_growth_vote(spark, sf01).collect():
        own = roic[r["ticker"]]
        low = [v is not None and v < 15 for _, v in own]
        gate = sum(low) <= 3 and not any(low[-3:])
        known = [(y, v) for y, v in own if v is not None and y <= 2023]
        votes = 0
        if known:
            years, values = zip(*known)
            line = _ols(years, values) if len(years) > 1 else None
            votes = (line is not None and line[1] + line[0] * (years[-1] + 1) > values[-1]) + (_ses(values)[0] > values[-1])
        assert (r["gate"], r["votes"]) == (gate, votes)
        assert r["label"] == ("NAO" if not known else None if not gate else "SIM" if votes else "NAO")


def test_first_autoregressive_coefficient(spark, sf01):
    series = {}
    for r in sorted(sr.interpolate_series(jobs._current(spark, sf01), METRICS).collect(), key=lambda r: r["year"]):
        series.setdefault((r["ticker"], r["metric"]), []).append(math.nan if r["value"] is None else r["value"])
    signals = jobs.autoregressive_signal(spark, sf01, lags=3).collect()
    assert sorted((r["ticker"], r["metric"]) for r in signals) == sorted(series)
    for r in signals:
        d = np.diff([v for v in series[r["ticker"], r["metric"]] if not math.isnan(v)])
        if len(d) < 7:
            assert (r["status"], r["signal"]) == ("too_short", None)
            continue
        x = np.array([[d[t - k] for k in (1, 2, 3)] for t in range(3, len(d))])
        first = np.linalg.lstsq(x, d[3:], rcond=None)[0][0]
        assert r["coef1"] == pytest.approx(first, rel=1e-6, abs=1e-9) and r["signal"] == ("SIM" if first > 0 else "NAO")


def test_means_of_incomplete_forecasts(spark):
    rows = spark.createDataFrame([(1.0, 4.0), (2.0, None), (None, None)], "a double, b double")
    assert [tuple(r) for r in rows.select(fc.ensemble_mean(["a", "b"]), fc.ensemble_mean(["a", "b"], skip_missing=True)).collect()] \
        == [(2.5, 2.5), (None, 2.0), (None, None)]


def test_forms_of_notes_and_percentages(spark):
    notes = spark.createDataFrame([("SIM", 1234.5)], "label string, forecast double")
    assert tuple(notes.select(*[screen.note_text(f) for f in ("labelled", "plain", "grouped")]).first()) \
        == (" SIM - previsão: 1234.50", "previsão: 1234.50", "previsão: 1,234")
    cells = spark.createDataFrame([("12,5%",), ("-",), ("(3,20)%",), ("",), (None,)], "cell string")
    got = cells.select(pg.percent_value("cell"), pg.percent_value("cell", as_fraction=True)).collect()
    assert [r[0] for r in got] == [12.5, 0.0, -3.2, None, None]
    assert [r[1] for r in got] == [0.125, None, pytest.approx(-0.032), None, None]


def test_indicators_as_fractions(spark, sf01):
    whole, parts = ({(r["ticker"], r["indicator"], r["year"]): r["value"] for r in
                     jobs.indicator_history_values(spark, sf01, as_fraction=f).collect()} for f in (False, True))
    ratio = {k: parts[k] / v for k, v in whole.items() if v}
    assert set(whole) == set(parts) and {round(x, 6) for x in ratio.values()} == {0.01, 1.0}


def test_reports_hold_what_their_parts_say(spark, sf01):
    """The scorecard equals the single label jobs, the JSON report the ranking, the history the accounts."""
    card = {r["ticker"]: r for r in jobs.scorecard(spark, sf01).collect()}
    seen = set()
    for part in (jobs.growth_labels, jobs.profitability_labels, jobs.liquidity_label, jobs.valuation_labels, jobs.leverage_labels,
                 jobs.earnings_yield_label):
        rows = part(spark, sf01).collect()
        assert {r["ticker"] for r in rows} == set(card)
        for r in rows:
            for c in set(r.asDict()) & set(LABEL_COLUMNS):
                seen.add(c)
                assert card[r["ticker"]][c] == r[c]
    assert seen == set(LABEL_COLUMNS)
    ranked = {r["ticker"]: r for r in jobs.value_quality_rank(spark, sf01).collect()}
    report = {r["ticker"]: json.loads(r["line"]) for r in jobs.ranking_json_report(spark, sf01).collect()}
    assert report == {t: {t: {"e_y": r["earnings_yield"], "roic_score": r["roic_score"], "rank_e_y": r["yield_rank"],
                              "rank_roic": r["roic_rank"], "rank_total": r["total_rank"]}} for t, r in ranked.items()}
    history = {}
    for r in sorted(jobs._current(spark, sf01, ["ebit"]).collect(), key=lambda r: r["year"]):
        history.setdefault(r["ticker"], []).append((r["year"], r["ebit"]))
    got = {r["ticker"]: [tuple(h) for h in r["history"]] for r in jobs.metric_history(spark, sf01, "ebit", 4).collect()}
    assert got == {t: h[:4] for t, h in history.items()}


def test_enterprise_values_of_chosen_tickers(spark, sf01):
    fields = {r["ticker"]: r["ev"] for r in pg.snapshot_fields(read_table(spark, sf01, "filing_pages")).collect()}
    before = {r["ticker"]: r["ev"] for r in read_table(spark, sf01, "listings").collect()}
    chosen = sorted(set(fields) & set(before))[:5] + ["NONE3"]
    got = {r["ticker"]: r["ev"] for r in jobs.enterprise_value_refresh(spark, sf01, chosen).collect()}
    assert got == {t: fields[t] if t in chosen and t in fields else ev for t, ev in before.items()}


def test_buy_windows_are_those_of_the_whole_table(spark, sf01, tmp_path):
    daily, good, fair = {}, {}, {}
    for r in sorted(mk.daily_closes(read_table(spark, sf01, "quote_ticks")).collect(), key=lambda r: r["day"]):
        daily.setdefault(r["ticker"], []).append((r["day"], r["close"]))
    for r in read_table(spark, sf01, "verdicts").collect():
        labels = [r[c] for c in LABEL_COLUMNS if r[c]]
        good[r["ticker"]] = 2 * labels.count("NAO") < len(labels)
    for r in read_table(spark, sf01, "listings").collect():
        fair[r["ticker"]] = r["fair_price"]
    expect = set()
    for t in fair:
        if fair[t] is None or not good.get(t) or t not in daily:
            continue
        run = []
        for day, close in [*daily[t], (None, math.inf)]:
            if fair[t] > close:
                run.append((day, close))
            elif run:
                expect.add((t, run[0][0], day, len(run), min(c for _, c in run), fair[t]))
                run = []
    assert expect
    # the same ticks in shuffled files, a few to a batch, with a stop after the first ones
    tables = tmp_path / "tables"
    for name in ("verdicts", "listings"):
        read_table(spark, sf01, name).write.parquet(f"{tables}/{name}.parquet")
    ticks = read_table(spark, sf01, "quote_ticks").withColumn("_part", F.pmod(F.xxhash64("seq"), F.lit(3)))
    for part in range(3):
        ticks.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{tables}/quote_ticks.parquet")
        if part != 1:
            rows = studies.buy_windows_stream(spark, str(tables), f"{tmp_path}/out", max_files_per_trigger=1).collect()
    assert {tuple(r[c] for c in ("ticker", "opened_on", "closed_on", "days", "lowest_close", "fair_price")) for r in rows} == expect
    assert len(rows) == len(expect) and isinstance(rows[0]["opened_on"], dt.date)
