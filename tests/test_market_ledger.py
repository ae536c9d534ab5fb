"""Dividend, quote, ledger and decision queries against DuckDB statements of the same rules."""

import datetime
import re

import pytest

from screenwise.operators import decisions as dec
from screenwise.operators import ledger as ld
from screenwise.operators import market as mk
from screenwise.plans import jobs

from .conftest import assert_same_rows

CASES = [
    (jobs.dividends_by_year, mk.DIVIDENDS_BY_YEAR_SQL, ["ticker", "year"]),
    (jobs.trailing_dividends, mk.TRAILING_DIVIDENDS_SQL, ["ticker"]),
    (jobs.dividend_refresh, mk.DIVIDEND_REFRESH_SQL, ["ticker"]),
    (jobs.fund_dividend_report, mk.FUND_DIVIDEND_REPORT_SQL, ["ticker"]),
    (jobs.latest_quotes, mk.LATEST_QUOTES_SQL, ["ticker"]),
    (jobs.price_with_fallback, mk.PRICE_WITH_FALLBACK_SQL, ["ticker"]),
    (jobs.daily_closes, mk.DAILY_CLOSES_SQL, ["ticker", "day"]),
    (jobs.symbol_map, mk.SYMBOL_MAP_SQL, ["symbol"]),
    (jobs.quotes_due, ld.QUOTES_DUE_SQL, ["ticker"]),
    (jobs.incomplete_dividend_rows, ld.INCOMPLETE_DIVIDEND_ROWS_SQL, ["ticker"]),
    (jobs.pending_tickers, ld.PENDING_TICKERS_SQL, ["ticker"]),
    (jobs.advance_ledger, ld.ADVANCE_LEDGER_SQL, ["stage", "ticker"]),
    (jobs.buy_decision, dec.BUY_DECISION_SQL, ["ticker"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf01, duck, job, sql, key):
    assert_same_rows(job(spark, sf01), duck, sql, key)


def test_listings_sheet_cells(spark, sf01):
    rows = {r["ticker"]: r for r in jobs.listings_sheet_export(spark, sf01).collect()}
    src = {r["ticker"]: r for r in spark.read.parquet(f"{sf01}/listings.parquet").collect()}
    assert set(rows) == set(src)
    for t, r in rows.items():
        for c in ["price", "ev", "div_last_year", "fair_price"]:
            v = src[t][c]
            if v is None:
                assert r[c] == ""
            else:
                assert "E" not in r[c] and "." not in r[c]
                assert abs(float(r[c].replace(",", ".")) - round(v, 2)) < 0.006


def test_canonical_ticker_matches_trim_upper_suffix_rule(spark):
    """Odd spellings: tabs and newlines, a bare suffix, blanks only, NULL, a doubled suffix."""
    import re
    from screenwise.functions.symbols import canonical_ticker
    vals = [" abcd3.sa ", "\tabc4.SA\n", ".SA", "  ", "", None, "x.sa.sa", "ab.s a", "ab.SA ", "sa3"]
    df = spark.createDataFrame([(v,) for v in vals], "symbol string")
    got = [r[0] for r in df.select(canonical_ticker("symbol")).collect()]
    want = [None if v is None else re.sub(r"\.SA$", "", re.sub(r"^\s+|\s+$", "", v).upper()) for v in vals]
    assert got == want


def test_canonical_ticker_is_idempotent(spark):
    from screenwise.functions.symbols import canonical_ticker
    df = spark.createDataFrame([(" abcd3.sa ",), ("SA3",), ("Wxyz11.Sa",), ("wxyz11",)], "symbol string")
    once = df.select(canonical_ticker("symbol").alias("t"))
    got = [r["t"] for r in once.collect()]
    assert got == ["ABCD3", "SA3", "WXYZ11", "WXYZ11"]
    assert [r["t"] for r in once.select(canonical_ticker("t").alias("t")).collect()] == got


@pytest.mark.parametrize("seq_block", [mk.SEQ_BLOCK, 1, None])
def test_daily_closes_of_odd_ticks(spark, seq_block):
    """Repeated and contradictory deliveries, busy days over several blocks, missing parts, unusable closes."""
    far = 3 * mk.SEQ_BLOCK
    day, t = datetime.date(2023, 3, 1), "2023-03-01 14:00:0"
    rows = [  # made up for this test
        ("abcd3.sa", t + "1", 7, 10.0), ("ABCD3", t + "1", 7, 10.0), ("ABCD3", t + "0", 7, 12.0),
        ("ABCD3", t + "3", far, 11.0), ("ABCD3", t + "3", far, 11.0), ("ABCD3", t + "2", far + 1, 9.0),
        ("ABCD3", t + "9", far + 2, 0.0), ("ABCD3", t + "9", far + 3, None),
        ("ABCD3", "2023-03-02 01:00:00", -5, 8.0), ("ABCD3", t + "0", None, 10.5), ("ABCD3", t + "0", None, 10.5),
        ("WXYZ4", t + "0", None, 5.0), (None, t + "0", 7, 4.0), (None, t + "1", 7, 3.0), ("ABCD3", None, 7, 2.0)]
    ticks = (spark.createDataFrame(rows, "symbol string, ts string, seq long, close double")
             .selectExpr("symbol", "cast(ts as timestamp) as ts", "seq", "close"))
    got = {(r["ticker"], r["day"]): tuple(r)[2:] for r in mk.daily_closes(ticks, seq_block=seq_block).collect()}
    # 01:00 UTC still belongs to the day before on the exchange's clock
    assert got == {("ABCD3", day): (8.0, 12.0, 8.0, 4), ("WXYZ4", day): (5.0, 5.0, 5.0, 0),
                   (None, day): (3.0, 4.0, 3.0, 1), ("ABCD3", None): (2.0, 2.0, 2.0, 1)}


def test_daily_closes_keeps_a_days_ticks_together(spark, sf01):
    """No shuffle deals ticks out by ``seq``: it would leave partial results of each day everywhere."""
    plan = jobs.daily_closes(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not [k for k in keys if "seq#" in k]
