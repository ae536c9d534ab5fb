"""Keyed merges: enrichment of loaded accounts, enterprise value refresh and note upserts.

Without a table format, a merge returns a new snapshot: the target left-joined
with the incoming rows, where a match flag (not ``coalesce``) decides whether
a column takes the new value, so an incoming NULL does overwrite.  Rows that
exist only in the updates are dropped unless the merge inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pages import labelled_value, latest_pages, plain_number, snapshot_pairs

# Accounts columns read from each page kind: (column, name of its line on the page).
INDICATOR_LINES = {"ev_ebit": "EV/EBIT", "current_ratio": "Liquidez Corrente", "price_to_book": "P/VP",
                   "eps": "LPA", "gross_margin": "Margem Bruta", "ebitda_margin": "Margem EBITDA"}
RESULT_LINES = {"costs": "Custos", "gross_profit": "Lucro Bruto", "net_debt": "Dívida Líquida"}
INDICATOR_ROIC, RESULT_ROIC = "ROIC", "ROIC - (%)"


def update_rows(target: DataFrame, updates: DataFrame, keys, columns) -> DataFrame:
    """Overwrite ``columns`` of matching target rows; incoming NULL overwrites; no inserts."""
    new = updates.select(*keys, F.lit(True).alias("_m"), *[F.col(c).alias(f"_n_{c}") for c in columns])
    joined = target.join(new, list(keys), "left")
    return joined.select(*[F.when(F.col("_m"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in target.columns])


def page_years(values: DataFrame, name_col: str, lines: dict[str, str]) -> DataFrame:
    """One row per (ticker, year) of a page's values with one column per named line; absent lines are NULL."""
    return values.groupBy("ticker", "year").agg(
        *[F.max(F.when(F.col(name_col) == line, F.col("value"))).alias(c) for c, line in lines.items()])


def reconcile_roic(page_roic: DataFrame) -> DataFrame:
    """Per (ticker, year) the ROIC of the page that has more years of positive ROIC for the ticker.

    ``page_roic`` holds ``indicator_roic`` and ``result_roic`` per (ticker,
    year).  A tie, or no such line at all, favours the indicators.  Values that
    are not positive come out as NULL.
    """
    better = page_roic.groupBy("ticker").agg(
        (F.count_if(F.col("result_roic") > 0) > F.count_if(F.col("indicator_roic") > 0)).alias("_results"))
    roic = F.when(F.col("_results"), F.col("result_roic")).otherwise(F.col("indicator_roic"))
    return page_roic.join(better, "ticker").select("ticker", "year", F.when(roic > 0, roic).alias("roic"))


def enrich_accounts(accounts: DataFrame, indicators: DataFrame, results: DataFrame) -> DataFrame:
    """Overwrite nine columns and the reconciled ROIC of the accounts rows whose year a page yields.

    ``indicators`` and ``results`` are long page rows (ticker, name, year,
    value).  Every accounts row stays, repeated loads included, and page years
    that the accounts do not hold add none.  A missing page value overwrites
    with NULL; ROIC changes only where the chosen page has a positive value.
    """
    ind = page_years(indicators, "indicator", INDICATOR_LINES | {"indicator_roic": INDICATOR_ROIC})
    res = page_years(results, "item", RESULT_LINES | {"result_roic": RESULT_ROIC})
    both = (ind.withColumn("_ind", F.lit(True))
            .join(res.withColumn("_res", F.lit(True)), ["ticker", "year"], "full"))
    new = both.join(reconcile_roic(both), ["ticker", "year"])
    new = new.select("ticker", "year", "_ind", "_res",
                     *[F.col(c).alias(f"_n_{c}") for c in [*INDICATOR_LINES, *RESULT_LINES, "roic"]])
    values = {c: F.when(F.col("_ind"), F.col(f"_n_{c}")).otherwise(F.col(c)) for c in INDICATOR_LINES}
    values |= {c: F.when(F.col("_res"), F.col(f"_n_{c}")).otherwise(F.col(c)) for c in RESULT_LINES}
    values["roic"] = F.coalesce("_n_roic", "roic")
    return accounts.join(new, ["ticker", "year"], "left").select(
        *[values[c].alias(c) if c in values else F.col(c) for c in accounts.columns])


def refresh_enterprise_value(listings: DataFrame, pages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Set EV of the chosen tickers from their latest usable snapshot page (a blank writes NULL)."""
    snap = latest_pages(pages, "snapshot").join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    ev = snap.select("ticker", plain_number(labelled_value(snapshot_pairs(F.col("html")), "Valor da firma")).alias("ev"))
    return update_rows(listings, ev, ["ticker"], ["ev"])


def upsert(target: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Insert or replace on ``keys``: target rows without a new row, plus every new row."""
    return target.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows.select(*target.columns))
