"""Whole runs and updates: the screen, forecast notes, enrichment and the tables they publish."""

import numpy as np
import pytest

from screenwise.operators import merges as mg
from screenwise.plans import jobs, screen
from screenwise.tables import LABEL_COLUMNS, TARGETS


def test_screen_run_repeats_and_publishes(spark, sf01):
    first = {r["ticker"]: r for r in jobs.screen_run(spark, sf01).collect()}
    accounts = spark.read.parquet(f"{sf01}/accounts.parquet").select("ticker").distinct()
    pages = jobs.appended_rows(spark, sf01, "page_accounts").select("ticker").distinct()
    assert set(first) == {r["ticker"] for r in accounts.union(pages).collect()}
    for r in first.values():
        assert all(r[c] in ("SIM", "ESTABILIDADE", "NAO") for c in LABEL_COLUMNS)
        assert r["buy"] in ("SIM", "NAO")
    listings = jobs.latest_table(spark, sf01, "listings")
    assert listings.filter("price IS NULL").count() == 0
    ledger = {(r["stage"], r["ticker"], r["run_date"]) for r in jobs.latest_table(spark, sf01, "ledger_entries").collect()}
    assert {r["ticker"]: r for r in jobs.screen_run(spark, sf01).collect()} == first
    assert {(r["stage"], r["ticker"], r["run_date"])
            for r in jobs.latest_table(spark, sf01, "ledger_entries").collect()} == ledger


def test_rank_reaches_the_screen(spark, sf01):
    ranks = {r["ticker"]: r["total_rank"] for r in jobs.value_quality_rank(spark, sf01).collect()}
    stored = {r["ticker"]: r["total_rank"] for r in jobs.latest_table(spark, sf01, "verdicts").collect()}
    assert set(ranks) & set(stored)
    assert all(stored[t] == ranks[t] for t in set(ranks) & set(stored))


def _stacked(values, years):
    """Brute force: smoothing and trend fits, blended by least squares, one year ahead."""
    level, smooth = values[0], [values[0]]
    for v in values[1:]:
        smooth.append(level)
        level = 0.2 * v + 0.8 * level
    level = values[0]
    for v in values[1:]:
        level = 0.2 * v + 0.8 * level
    b, a = np.polyfit(np.array(years) - years[0], values, 1)
    trend = a + b * (np.array(years) - years[0])
    x = np.column_stack([np.ones(len(values)), smooth, trend])
    w = np.linalg.lstsq(x, np.array(values), rcond=None)[0]
    return w[0] + w[1] * level + w[2] * (a + b * (years[-1] + 1 - years[0]))


def test_forecasts_use_every_earlier_year(spark):
    # made-up figures: years up to 2025, one company without the year before the forecast
    years = list(range(2016, 2026))
    revenue = [10.0, 12.0, 19.0, 31.0, 38.0, 55.0, 61.0, 70.0, 88.0, 100.0]
    columns = [c for c in TARGETS if not c.startswith(("debt", "earnings"))] + ["net_debt", "ebit", "equity"]
    rows = [("A", y, *[v if c == "revenue" else (v if c == "net_debt" else 2.0) for c in columns])
            for y, v in zip(years, revenue)]
    rows += [("B", y, *[float(y)] * len(columns)) for y in years[:-1]]
    rows += [("C", y, *[0.0 if c == "ebit" else float(y * y % 7) for c in columns]) for y in years]
    current = spark.createDataFrame(rows, "ticker string, year int, " + ", ".join(f"{c} double" for c in columns))
    got = {(r["ticker"], r["target"]): r["stacked"] for r in screen.forecast_targets(current, "2026-03-01").collect()}
    assert got["A", "revenue"] == pytest.approx(_stacked(revenue, years))
    assert got["A", "debt_to_equity"] == pytest.approx(_stacked([v / 2 for v in revenue], years))
    assert ("A", "roe") not in got          # a constant series
    assert not any(t == "B" for t, _ in got)  # no figures for 2025
    assert ("C", "debt_to_ebit") not in got and ("C", "roe") in got  # division by an EBIT of 0


def test_enrichment_by_hand(spark):
    # made-up pages and accounts: repeated loads, a missing value, a year not held and a tie in ROIC years
    names = ["costs", "gross_profit", "net_debt", "ev_ebit", "current_ratio", "price_to_book", "eps",
             "gross_margin", "ebitda_margin", "roic", "revenue"]
    accounts = spark.createDataFrame(
        [(t, y, *[1.0] * len(names)) for t, y in [("A", 2020), ("A", 2020), ("A", 2021), ("B", 2020), ("C", 2020)]],
        "ticker string, year int, " + ", ".join(f"{n} double" for n in names))
    indicators = spark.createDataFrame(
        [("A", "P/VP", 2020, 5.0), ("A", "LPA", 2020, None), ("A", "ROIC", 2020, 7.0), ("A", "ROIC", 2021, -3.0),
         ("A", "P/VP", 1999, 9.0), ("B", "ROIC", 2020, -1.0)], "ticker string, indicator string, year int, value double")
    results = spark.createDataFrame(
        [("A", "Custos", 2021, 8.0), ("A", "ROIC - (%)", 2021, 6.0), ("B", "ROIC - (%)", 2020, 4.0)],
        "ticker string, item string, year int, value double")
    out = mg.enrich_accounts(accounts, indicators, results)
    rows = {}
    for r in out.collect():
        rows.setdefault((r["ticker"], r["year"]), []).append(r)
    assert {k: len(v) for k, v in rows.items()} == {("A", 2020): 2, ("A", 2021): 1, ("B", 2020): 1, ("C", 2020): 1}
    a20, a21 = rows["A", 2020][0], rows["A", 2021][0]
    assert (a20["price_to_book"], a20["eps"], a20["ev_ebit"], a20["costs"], a20["roic"]) == (5.0, None, None, 1.0, 7.0)
    # one positive year on each page: the indicators win, and their negative value changes nothing
    assert (a21["costs"], a21["gross_profit"], a21["roic"], a21["revenue"]) == (8.0, None, 1.0, 1.0)
    assert rows["B", 2020][0]["roic"] == 4.0 and rows["C", 2020][0]["costs"] == 1.0
    key = sorted(map(repr, out.collect()))
    assert sorted(map(repr, mg.enrich_accounts(out, indicators, results).collect())) == key


def test_rejection_log_accumulates(spark, sf01):
    n = jobs.rejection_reasons(spark, sf01).count()
    before = jobs.appended_rows(spark, sf01, "rejection_log").count()
    jobs.rejection_reasons(spark, sf01, as_of="2023-06-30 00:00:00")
    assert before >= n > 0 and jobs.appended_rows(spark, sf01, "rejection_log").count() > before


def test_forecast_notes_upsert_is_idempotent(spark, sf01):
    first = jobs.forecast_note_refresh(spark, sf01)
    keys = first.groupBy("ticker", "noted_on", "target").count()
    assert keys.filter("count > 1").count() == 0
    new = first.filter("noted_on = DATE'2024-01-15'").collect()
    assert new and all("previsão: " in r["note"] and r["note"].startswith(" ") for r in new)
    again = jobs.forecast_note_refresh(spark, sf01)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))
    assert {r["target"] for r in new} == set(TARGETS)
    stored = spark.read.parquet(f"{sf01}/advice_notes.parquet")
    assert first.count() >= stored.dropDuplicates(["ticker", "noted_on", "target"]).count()
