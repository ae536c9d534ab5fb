"""The scheduled screening run and the forecast-note refresh.

``run_screen`` composes the whole run: refresh due quotes, recompute
dividends, load accounts from statement pages, label every company on the
eleven indicators, rank by value and quality and decide buy.
The refreshed listings and the current accounts are each read by several
branches (labels, ranking, buy); ``materialize`` lets the caller write them
once and hand the branches the written copy, so the quote ticks and the raw
accounts are scanned once per run and a lost executor does not replay them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import ieee_div, is_finite
from ..operators import accounts as acc
from ..operators import decisions as dec
from ..operators import forecast as fc
from ..operators import labels as lab
from ..operators import market as mk
from ..operators import merges as mg
from ..operators import value_rank as vr
from ..tables import LABEL_COLUMNS, TARGETS


def refreshed_listings(listings: DataFrame, ticks: DataFrame, payouts: DataFrame, ledger: DataFrame,
                       as_of) -> DataFrame:
    """Listings with due prices refreshed from the ticks and dividend figures recomputed."""
    from ..streaming.quotes import refresh_prices
    latest = mk.latest_by_ticker(ticks)
    priced = refresh_prices(listings, latest, ledger, as_of).drop("_refreshed")
    divs = mk.dividend_summary(payouts, listings, as_of)
    return dec.update_columns(priced, divs, ["div_last_year", "div_avg", "div_total"])


def run_screen(accounts: DataFrame, listings: DataFrame, ticks: DataFrame, payouts: DataFrame,
               ledger: DataFrame, as_of, materialize=None, loaded: DataFrame | None = None) -> DataFrame:
    """One row per accounts ticker: the eleven labels, the total rank, the buy decision and the date.

    ``loaded`` holds accounts rows read from statement pages; they fill in the
    company years that the accounts lack and never replace a stored year.
    ``materialize(df, name) -> DataFrame`` (default: identity) stores an
    intermediate result that several branches read and returns the stored copy.
    """
    keep = materialize or (lambda df, name: df)
    columns = sorted(set(lab.SCORECARD_COLUMNS) | {"ebit", "roic"})
    current = acc.current_accounts(accounts, columns)
    if loaded is not None:
        # one grouping picks stored years first and the latest load within them
        stored = accounts.withColumn("_stored", F.lit(1)).unionByName(loaded.withColumn("_stored", F.lit(0)))
        current = acc.current_accounts(stored, columns, prefer="_stored")
    current = keep(current, "screen_accounts")
    fresh = keep(refreshed_listings(listings, ticks, payouts, ledger, as_of), "screen_listings")
    labels = lab.scorecard(current, fresh, as_of).select("ticker", *LABEL_COLUMNS)
    # the ranking reads its scores several times (bucket bounds, totals, ranks)
    scores = keep(vr.value_quality_scores(current, fresh, as_of), "screen_scores")
    ranks = vr.rank_scores(scores).select("ticker", "total_rank")
    screen = labels.join(ranks, "ticker", "left")
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)[:10])
    return dec.with_buy(screen, fresh).withColumn("decided_on", F.lit(day))


SERIES_TARGETS = TARGETS[:-1]  # earnings yield is a single figure, not a yearly series


def target_series(current: DataFrame) -> DataFrame:
    """Per (ticker, target) the year-ordered series ``s`` of every accounts row, NULL as 0.

    The accounts are grouped once per ticker for all targets; the two leverage
    targets are yearly ratios, infinite or NaN where the divisor is 0.
    """
    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    ratios = {"debt_to_ebit": ieee_div(z("net_debt"), z("ebit")), "debt_to_equity": ieee_div(z("net_debt"), z("equity"))}
    wide = current.filter(F.col("year").isNotNull()).select(
        "ticker", "year", *[(ratios[t] if t in ratios else z(t)).alias(t) for t in SERIES_TARGETS])

    def series(t):
        return F.struct(F.lit(t).alias("target"),
                        F.transform("s", lambda p: fc.ns(year=p["year"], value=p[t] + 0.0)).alias("s"))
    return acc.full_series(wide, SERIES_TARGETS).select("ticker", F.inline(F.array(*[series(t) for t in SERIES_TARGETS])))


def forecast_targets(current: DataFrame, as_of) -> DataFrame:
    """Stacked forecasts of year Y = year(as_of) from all earlier years, per eligible (ticker, target).

    Eligible series have 3 rows, 2 distinct values and the year before among
    the years Y-5..Y, and at least 3 earlier rows, all of them finite.
    """
    y = acc.as_of_year(as_of)
    window = F.filter("s", lambda p: p["year"].between(y - 5, y))
    gate = ((F.size(window) >= 3) & (F.size(F.array_distinct(fc.values_of(window))) >= 2)
            & F.exists("s", lambda p: p["year"] == y - 1))
    past = (target_series(current).filter(gate)
            .select("ticker", "target", F.filter("s", lambda p: p["year"] < y).alias("s"))
            .filter(F.forall("s", lambda p: is_finite(p["value"]))))
    return fc.stack_series(past, ("ticker", "target")).select("ticker", "target", "stacked")


def note_text(form: str = "labelled") -> Column:
    """The note of a ``label`` and a ``forecast``.

    ``labelled`` gives ``" SIM - previsão: 1234.56"``, ``plain`` the same without the label
    (``"previsão: 1234.56"``) and ``grouped`` a whole number with thousands set apart (``"previsão: 1,235"``).
    """
    forms = {"labelled": F.format_string(" %s - previsão: %.2f", "label", "forecast"),
             "plain": F.format_string("previsão: %.2f", "forecast"),
             "grouped": F.concat(F.lit("previsão: "), F.format_number("forecast", 0))}
    return forms[form]


def forecast_notes(current: DataFrame, labels: DataFrame, as_of, form: str = "labelled") -> DataFrame:
    """Notes on the forecasts (see ``note_text``) for the eleven targets of the scorecard ``labels``.

    Earnings yield has no yearly series: its note states the scorecard's figure.
    """
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)[:10])
    per_target = labels.select("ticker", F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"{t}_label").alias("label"), F.col(f"{t}_stat").alias("stat"))
        for t in TARGETS])))
    forecast = F.when(F.col("target") == "earnings_yield", F.col("stat")).otherwise(F.col("stacked"))
    return (per_target.join(forecast_targets(current, as_of), ["ticker", "target"], "left")
            .withColumn("forecast", forecast).filter(F.col("forecast").isNotNull())
            .select("ticker", F.lit(day).alias("noted_on"), "target",
                    note_text(form).alias("note"), "label", "forecast"))


def refresh_forecast_notes(notes: DataFrame, current: DataFrame, labels: DataFrame, as_of,
                           form: str = "labelled") -> DataFrame:
    """Upsert new notes on (ticker, day, target) into the stored ones, which keep one row per note."""
    keys = ["ticker", "noted_on", "target"]
    stored = notes.groupBy(*keys).agg(F.max("note").alias("note")).select(
        *keys, "note", F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("forecast"))
    return mg.upsert(stored, forecast_notes(current, labels, as_of, form), keys)


__all__ = ["run_screen", "refreshed_listings", "note_text", "forecast_notes", "forecast_targets", "refresh_forecast_notes"]
