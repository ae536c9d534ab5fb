"""Backtests, comparisons of screens, price forecasts, bent trends and audits against plain Python versions."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from screenwise.operators import accounts as acc
from screenwise.operators import labels as lab
from screenwise.operators import market as mk
from screenwise.operators import screens, seasonal, turns
from screenwise.plans import jobs, studies
from screenwise.tables import LABEL_COLUMNS, METRICS, read_table

from .test_pages import _tables


def _plain_seasonal(y):
    """The model written out step by step: next twelve values and phi."""
    n = len(y)
    w = {t: (y[t - 1] - y[t - 2]) - (y[t - 13] - y[t - 14]) for t in range(14, n + 1)}
    grid = [i / 5 for i in range(-4, 5)]

    def run(phi, s, theta):
        e, total = {}, 0.0
        for t in range(14, n + 1):
            p = (phi * w.get(t - 1, 0) + s * w.get(t - 12, 0) - phi * s * w.get(t - 13, 0) + theta * e.get(t - 1, 0))
            e[t] = w[t] - p
            total += e[t] ** 2
        return total, e
    sums = {g: run(*g)[0] for g in itertools.product(grid, repeat=3)}
    slack = 1e-9 * sum(v * v for v in w.values())
    tied = [g for g, v in sums.items() if v <= min(sums.values()) + slack]
    phi, s, theta = min(tied, key=lambda g: (abs(g[1]), abs(g[2]), abs(g[0]), g[1], g[2], g[0]))
    e, w, y = run(phi, s, theta)[1], dict(w), list(y)
    for t in range(n + 1, n + 13):
        w[t] = phi * w.get(t - 1, 0) + s * w.get(t - 12, 0) - phi * s * w.get(t - 13, 0) + theta * e.get(t - 1, 0)
        y.append(w[t] + y[t - 2] + y[t - 13] - y[t - 14])
    return y[n:], phi


def test_seasonal_forecast_equals_the_model_written_out(spark):
    rng, rows, expect = random.Random(4), [], {}
    for i, n in enumerate([40, 36, 36, 26, 25, 1, 30, 30]):          # made-up closes
        start = 2019 * 12 + i
        y = [20 + 3 * math.sin(t / 2) + rng.gauss(0, 1) + t / 5 for t in range(n)] if i != 6 else [7.0] * n
        missing = {3, 4, 17} if i in (1, 6) else set()
        for t in sorted(missing):
            y[t] = y[t - 1]
        rows += [(f"T{i}", dt.date((start + t) // 12, (start + t) % 12 + 1, 1), y[t]) for t in range(n) if t not in missing]
        values, phi = _plain_seasonal(y) if n >= 26 else ([None] * 12, None)
        for k, v in enumerate(values):
            m = start + n + k
            expect[f"T{i}", dt.date(m // 12, m % 12 + 1, 1)] = (v, phi, phi and ("SIM" if phi > 0 else "NAO"))
    rng.shuffle(rows)
    got = seasonal.seasonal_price_forecast(spark.createDataFrame(rows, "ticker string, month date, close double")).collect()
    assert len(got) == len(expect) == 96
    for r in got:
        close, phi, signal = expect[r["ticker"], r["month"]]
        assert r["close"] == (close if close is None else pytest.approx(close, rel=1e-9)) and r["phi"] == phi
        assert r["signal"] == (None if phi is None else "SIM" if phi > 0 else "NAO")


def _plain_turn(years, values, scale):
    x, v = np.array(years, float), np.array(values, float)
    design = lambda c: np.column_stack([np.ones(len(x)), x - x[0], np.maximum(0, x - c)])
    errors = {}
    for c in years[1:-1]:
        w = np.linalg.lstsq(design(c), v, rcond=None)[0]
        errors[c] = ((design(c) @ w - v) ** 2).sum()
    turn = next(c for c in years[1:-1] if errors[c] <= min(errors.values()) + 1e-9 * (v * v).sum())
    penalty = np.vstack([design(turn), [0, 0, scale ** -0.5]])
    a, b, d = np.linalg.lstsq(penalty, np.append(v, 0), rcond=None)[0]
    ahead = years[-1] + 1
    return turn, b, b + d, ahead, a + b * (ahead - years[0]) + d * max(0, ahead - turn)


def test_bent_trends_equal_least_squares_with_a_penalty(spark):
    rng = random.Random(1)
    series = {"A": (list(range(2010, 2016)), [0.0, 0, 0, 10, 20, 30]), "B": ([2010, 2012, 2013, 2019], [5.0, 5, 5, 5]),
              "C": (list(range(2010, 2022)), [3 * min(y, 2016) + 11 * max(0, y - 2016) for y in range(2010, 2022)])}
    for i in range(12):                                                # made-up figures
        years = sorted(rng.sample(range(2009, 2024), rng.randint(4, 15)))
        series[f"R{i}"] = (years, [rng.gauss(0, 1e9) for _ in years])
    rows = [(t, y, float(v)) for t, (ys, vs) in series.items() for y, v in zip(ys, vs)]
    rows += [("S", 2010, 1.0), ("S", 2011, 2.0), ("S", 2012, 3.0), ("S", 2013, None), ("A", 2030, 9.0)]
    current = spark.createDataFrame(rows, "ticker string, year int, revenue double")
    for scale in (0.5, 1e9, 1e-12):
        got = {r["ticker"]: r for r in turns.growth_turns(current, scale, metrics=["revenue"]).collect()}
        assert set(got) == set(series)
        for t, (ys, vs) in series.items():
            turn, before, after, year, ahead = _plain_turn(ys, vs, scale)
            size = max(map(abs, vs))
            assert (got[t]["turn_year"], got[t]["year"]) == (turn, year), t
            assert [got[t][c] for c in ("slope_before", "slope_after", "forecast")] == pytest.approx(
                [before, after, ahead], rel=1e-6, abs=1e-6 * size), (t, scale)
    assert turn and _plain_turn(*series["A"], 0.5)[0] == 2012
    free = {r["ticker"]: r for r in turns.growth_turns(current, 1e12, metrics=["revenue"]).collect()}["C"]
    assert free["turn_year"] == 2016 and (free["slope_before"], free["slope_after"]) == pytest.approx((3, 11), rel=1e-6)


def test_turns_of_every_metric(spark, sf01):
    got = {(r["ticker"], r["metric"]): r for r in studies.growth_turns(spark, sf01).collect()}
    series = defaultdict(list)
    for r in acc.current_accounts(read_table(spark, sf01, "accounts"), sentinel_to_null=True).collect():
        for m in METRICS:
            if r[m] is not None and r["year"] <= 2023:
                series[r["ticker"], m].append((r["year"], r[m]))
    series = {k: sorted(v) for k, v in series.items() if len(v) >= 4}
    assert set(got) == set(series)
    for k, s in series.items():
        turn, before, _, _, ahead = _plain_turn([y for y, _ in s], [v for _, v in s], 0.5)
        size = max(abs(v) for _, v in s)
        assert got[k]["turn_year"] == turn and got[k]["forecast"] == pytest.approx(ahead, rel=1e-5, abs=1e-6 * size), k


def _shown(text):
    """A page's number as a float; None for anything else."""
    digits = text.replace(".", "").replace(",", ".")
    try:
        return float(digits) if text and text[-1] not in "%," and not text.startswith("+") else None
    except ValueError:
        return None


def test_ratios_of_overview_pages(spark, sf01):
    pages = {}
    for r in read_table(spark, sf01, "overview_pages").orderBy("fetched_at").collect():
        if "<table" in r["html"]:
            pages[r["ticker"]] = r["html"]
    got = {r["ticker"]: r for r in studies.snapshot_ratios(spark, sf01).collect()}
    assert set(got) == set(pages) and any(r["net_debt_to_equity"] is None for r in got.values())
    for ticker, html in pages.items():
        cells = [c for t in _tables(html) for row in t["rows"] for c in row]
        first = {}
        for label, value in zip(cells, cells[1:] + [""]):
            if label.startswith("?"):
                first.setdefault(label[1:].strip(), None if value.startswith("?") else _shown(value))
        ratio = lambda a, b: None if a is None or not b else round(a / b + 0.0, 2)
        debt = ratio(first["Dív. Líquida"], first.get("Patrim. Líq")) if "Dív. Líquida" in first else 0.0
        profit = first.get("Lucro Líquido")
        expect = [debt, ratio(None if profit is None else 100 * profit, first.get("Ativo")),
                  first.get("Liquidez Corr", 0.0), first.get("P/VP", 0.0)]
        for a, b in zip(got[ticker][1:], expect):
            assert a == b or (a is not None and b is not None and math.isclose(a, b, abs_tol=0.0101)), (ticker, got[ticker], expect)


def test_overview_labels_that_are_missing_empty_or_repeated(spark):
    cell = lambda label, value: f'<td class="label w1"><span>?</span> {label} </td><td class="data">{value}</td>'
    table = lambda *cells: "<table><tr>" + "".join(cells) + "</tr></table>"
    base = [cell("Patrim. Líq", "2.000"), cell("Ativo", "1.000,0")]
    at = dt.datetime(2023, 1, 1)
    rows = [("BANK3", at, table(*base, cell("Lucro Líquido", "-50"), cell("Lucro Líquido", "999"))),
            ("VOID3", at, table(*base, cell("Dív. Líquida", "-"), cell("P/VP", ""), cell("Liquidez Corr", "n/d"))),
            ("LAST3", at, table(*base, cell("Dív. Líquida", "1.000"))), ("LAST3", at + dt.timedelta(1), "no rows"),
            ("LAST3", at, table(*base, cell("Dív. Líquida", "1.000"))), ("NONE3", at, "<p>nothing</p>")]
    pages = spark.createDataFrame(rows, "ticker string, fetched_at timestamp, html string")
    got = {r["ticker"]: tuple(r[1:]) for r in studies.overview.snapshot_ratios(pages).collect()}
    assert got == {"BANK3": (0.0, -5.0, 0.0, 0.0), "VOID3": (None, None, None, None), "LAST3": (0.5, None, 0.0, 0.0)}


def test_first_load_marks_missing_figures(spark, sf01):
    columns = ["equity", "revenue", "net_income", "net_margin", "roe", "payout", "ebitda", "ebit", "tax", "gross_debt"]
    expect = {}
    for r in jobs.statement_values(spark, sf01).collect():
        row = expect.setdefault((r["ticker"], r["year"]), dict.fromkeys(columns, -1.0))
        if r["metric"] in columns and r["value"] is not None:
            row[r["metric"]] = r["value"]
    got = studies.first_load_rows(spark, sf01)
    assert got.columns == ["ticker", "year", *columns]
    assert {(r["ticker"], r["year"]): {c: r[c] for c in columns} for r in got.collect()} == expect


def _year_ends(daily):
    ends = {}
    for r in sorted(daily, key=lambda r: r["day"]):
        ends[r["ticker"], r["day"].year] = (r["day"], r["close"])
    return {(t, y): (*ends[t, y - 1], *ends[t, y]) for t, y in ends if (t, y - 1) in ends}


def test_backtest_labels_each_year_as_a_screen_of_its_time(spark, sf01):
    current = acc.current_accounts(read_table(spark, sf01, "accounts"), lab.SCORECARD_COLUMNS).cache()
    daily = mk.daily_closes(read_table(spark, sf01, "quote_ticks")).collect()
    returns, expect = _year_ends(daily), {}
    known = {(r["ticker"], r["year"]) for r in current.select("ticker", "year").collect()}
    for year in {y for _, y in returns}:
        as_of, votes = f"{year - 2}-12-31", defaultdict(list)
        for part in (lab.growth_labels, lab.profitability_labels, lab.liquidity_label, lab.valuation_labels, lab.leverage_labels):
            for r in part(current, as_of).collect():
                votes[r["ticker"]] += [v for c, v in r.asDict().items() if c.endswith("_label")]
        for t, own in votes.items():
            if (t, year) in returns and any((t, y) in known for y in range(year - 7, year - 1)):
                bad = own.count("NAO")
                assert len(own) == 10
                expect[t, year] = (10 - bad, bad, 10 - bad > bad, returns[t, year][1], returns[t, year][3])
    got = {(r["ticker"], r["year"]): r for r in studies.screen_backtest(spark, sf01).collect()}
    assert {k: tuple(r[2:7]) for k, r in got.items()} == expect
    assert all(r["price_return"] == r["end_price"] / r["start_price"] - 1 for r in got.values())
    closes = spark.createDataFrame([(r["ticker"], r["day"], r["close"]) for r in daily], "ticker string, day date, close double")
    earlier = screens.screen_backtest(current.filter("year <= 2020"), closes).filter("year = 2022").collect()
    assert {(r["ticker"], 2022): r for r in earlier} == {k: r for k, r in got.items() if k[1] == 2022}


def test_total_return_reinvests_each_payment(spark, sf01):
    daily = mk.daily_closes(read_table(spark, sf01, "quote_ticks")).collect()
    closes = defaultdict(list)
    for r in sorted(daily, key=lambda r: r["day"]):
        closes[r["ticker"]].append((r["day"], r["close"]))
    from zoneinfo import ZoneInfo
    paid = defaultdict(float)
    for r in read_table(spark, sf01, "payouts").distinct().selectExpr("*", "unix_micros(paid_at) AS us").collect():
        if r["amount"] is not None:
            ticker = r["symbol"].strip().upper().removesuffix(".SA")
            day = dt.datetime.fromtimestamp(r["us"] / 1e6, ZoneInfo("America/Sao_Paulo")).date()
            paid[ticker, day] += r["amount"]
    got = {(r["ticker"], r["year"]): r for r in studies.total_return(spark, sf01).collect()}
    ends = _year_ends(daily)
    assert set(got) == set(ends)
    for (t, y), (start, p0, end, p1) in ends.items():
        by_close = defaultdict(float)
        for (ticker, day), amount in paid.items():
            if ticker == t and start < day <= end:
                by_close[[c for c in closes[t] if c[0] <= day][-1]] += amount
        grown = math.prod(1 + a / c for (_, c), a in by_close.items())
        assert got[t, y]["dividends"] == pytest.approx(sum(by_close.values()))
        assert got[t, y]["total_return"] == pytest.approx(p1 / p0 * grown - 1)


def test_screen_compared_with_itself_and_with_a_changed_one(spark):
    schema = "ticker string, " + ", ".join(f"{c} string" for c in LABEL_COLUMNS) + ", total_rank double, buy string"
    row = lambda t, buy="SIM", rank=1.0, **labels: (t, *[labels.get(c, "SIM") for c in LABEL_COLUMNS], rank, buy)
    old = spark.createDataFrame([row("A"), row("B", roe_label=None), row("C"), row("D")], schema)
    new = spark.createDataFrame([row("A", rank=5.0), row("B"), row("C", "NAO"), row("E", None, roe_label=None)], schema)
    assert screens.screen_changes(old, old).isEmpty()
    got = {r["ticker"]: (r["old_buy"], r["new_buy"], r["changed"]) for r in screens.screen_changes(old, new).collect()}
    assert got == {"B": ("SIM", "SIM", ["roe_label"]), "C": ("SIM", "NAO", []), "D": ("SIM", None, sorted(LABEL_COLUMNS)),
                   "E": (None, None, sorted(set(LABEL_COLUMNS) - {"roe_label"}))}


def test_changes_since_the_stored_screen(spark, sf01):
    got = {r["ticker"]: r for r in studies.screen_changes(spark, sf01).collect()}
    old = {r["ticker"]: r for r in read_table(spark, sf01, "verdicts").collect()}
    new = {r["ticker"]: r for r in jobs.scorecard(spark, sf01).collect()}
    ranks = {r["ticker"]: r["total_rank"] for r in jobs.value_quality_rank(spark, sf01).collect()}
    for t in old.keys() | new.keys():
        changed = sorted(c for c in LABEL_COLUMNS if (t in old and old[t][c]) != (t in new and new[t][c])
                         and ((t in old and old[t][c]) or (t in new and new[t][c])))
        assert (got[t]["changed"] if t in got else []) == changed, t
        if t in got:
            assert got[t]["new_rank"] == ranks.get(t) and got[t]["old_rank"] == (old[t]["total_rank"] if t in old else None)


def test_audit_splits_the_accounts(spark, sf01):
    current = {(r["ticker"], r["year"]): r for r in acc.current_accounts(
        read_table(spark, sf01, "accounts"), sentinel_to_null=True).collect()}
    ratio = lambda a, b: None if a is None or not b else 100 * a / b
    expect = {}
    for k, r in current.items():
        implied = {"gross_profit": None if None in (r["revenue"], r["costs"]) else r["revenue"] - r["costs"],
                   "gross_margin": ratio(r["gross_profit"], r["revenue"]), "ebitda_margin": ratio(r["ebitda"], r["revenue"]),
                   "net_margin": ratio(r["net_income"], r["revenue"]), "roe": ratio(r["net_income"], r["equity"])}
        for figure, value in implied.items():
            if None not in (value, r[figure]) and abs(value - r[figure]) > max(0.02, 0.01 * max(abs(value), abs(r[figure]))):
                expect[(*k, figure)] = (r[figure], pytest.approx(value))
    assert expect and {tuple(r[:3]): tuple(r[3:]) for r in studies.accounts_audit(spark, sf01).collect()} == expect
    kept, apart = (jobs.latest_table(spark, sf01, t).collect() for t in ("audited_accounts", "quarantined_accounts"))
    assert {(r["ticker"], r["year"]) for r in apart} == {k[:2] for k in expect}
    assert {(r["ticker"], r["year"]): r for r in kept + apart} == current and len(kept) + len(apart) == len(current)
