"""Choosing work: due quotes, pending tickers, incomplete rows and the progress ledger.

The ledger records, per stage (``accounts``, ``dividends``, ``quotes``), which
tickers a run finished and when.  A stage's pending work is the universe minus
its ledger; advancing the ledger keeps one entry per (stage, ticker) with the
latest run date, so recording the same run twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_REFRESH = _dt.date(2000, 1, 1)


def _date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)[:10])


def last_refresh(ledger: DataFrame, stage: str = "quotes") -> _dt.date:
    """Latest run date of a stage over all tickers; 2000-01-01 when it never ran.

    A single scalar reaches the driver.
    """
    row = ledger.filter(F.col("stage") == stage).agg(F.max("run_date").alias("d")).first()
    return row["d"] if row and row["d"] is not None else NO_REFRESH


def quotes_due(listings: DataFrame, ledger: DataFrame, as_of="2024-01-15") -> DataFrame:
    """Listings with a NULL price, unless quotes were already refreshed on ``as_of``."""
    last = last_refresh(ledger, "quotes")
    due = listings.filter(F.col("price").isNull())
    if last == _date(as_of):
        due = due.limit(0)
    return due.select("ticker", F.lit(last).cast("date").alias("last_refresh"))


def incomplete_dividend_rows(listings: DataFrame) -> DataFrame:
    """Listings missing any of the three dividend figures, with how many are missing."""
    cols = ["div_last_year", "div_avg", "div_total"]
    missing = sum(F.col(c).isNull().cast("int") for c in cols)
    return listings.select("ticker", missing.alias("missing")).filter(F.col("missing") > 0)


def universe(listings: DataFrame, funds: DataFrame) -> DataFrame:
    return listings.select("ticker").union(funds.select("ticker"))


def pending_tickers(universe_df: DataFrame, ledger: DataFrame, stage: str = "accounts") -> DataFrame:
    """Universe tickers with no ledger entry for ``stage`` (exact, case-sensitive match)."""
    done = ledger.filter(F.col("stage") == stage).select("ticker")
    return universe_df.join(done, "ticker", "left_anti")


def advance_ledger(ledger: DataFrame, done: DataFrame, stage: str, as_of) -> DataFrame:
    """Add (stage, ticker, as_of) for each finished ticker; one entry per (stage, ticker)."""
    new = done.select(F.lit(stage).alias("stage"), "ticker",
                      F.lit(_date(as_of)).cast("date").alias("run_date"))
    return (ledger.select("stage", "ticker", "run_date").unionByName(new)
            .groupBy("stage", "ticker").agg(F.max("run_date").alias("run_date")))


# DuckDB statements of the ledger queries (default parameters), used by the tests.
QUOTES_DUE_SQL = """
WITH r AS (SELECT coalesce(max(run_date), DATE '2000-01-01') AS last_refresh
           FROM ledger_entries WHERE stage = 'quotes')
SELECT l.ticker, r.last_refresh FROM listings l, r
WHERE l.price IS NULL AND r.last_refresh <> DATE '2024-01-15'
"""

INCOMPLETE_DIVIDEND_ROWS_SQL = """
SELECT ticker, CAST((div_last_year IS NULL)::int + (div_avg IS NULL)::int
                    + (div_total IS NULL)::int AS INTEGER) AS missing
FROM listings WHERE div_last_year IS NULL OR div_avg IS NULL OR div_total IS NULL
"""

PENDING_TICKERS_SQL = """
SELECT ticker FROM (SELECT ticker FROM listings UNION ALL SELECT ticker FROM fund_profiles) u
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries e WHERE e.stage = 'accounts' AND e.ticker = u.ticker)
"""

ADVANCE_LEDGER_SQL = """
SELECT stage, ticker, max(run_date) AS run_date FROM (
  SELECT stage, ticker, run_date FROM ledger_entries
  UNION ALL
  SELECT 'quotes', ticker, DATE '2024-01-15' FROM listings WHERE price IS NOT NULL)
GROUP BY stage, ticker
"""
