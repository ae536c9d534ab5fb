"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables it needs (``<tables_dir>/<name>.parquet``),
builds one lazy plan from the operators, performs the writes its step
requires (snapshots, reports, ledger entries) under the shared working folder,
and returns the result as a DataFrame.  Parameters default to the values of a
regular screening run.

A job computes its result from the stored tables.  One that updates a table
applies its changes to the table's latest published version and publishes the
outcome, which ``latest_table`` finds; the stored tables are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as acc
from ..operators import decisions as dec
from ..operators import features as ft
from ..operators import forecast as fc
from ..operators import ledger as ld
from ..operators import market as mk
from ..operators import merges as mg
from ..operators import pages as pg
from ..operators import labels as lab
from ..operators import learning as ml
from ..operators import series as sr
from ..operators import stats as st
from ..operators import tuning
from ..operators import value_rank as vr
from ..session import new_output_dir, publish, published_paths
from ..sources import sheets
from ..tables import METRICS, read_table

AS_OF = "2024-01-15"


def _read(spark, base, name) -> DataFrame:
    return read_table(spark, base, name)


def _current(spark, base, columns=None) -> DataFrame:
    return acc.current_accounts(_read(spark, base, "accounts"), columns)


def write_snapshot(df: DataFrame, spark: SparkSession, name: str, partition_by=None,
                   fmt: str = "parquet") -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder and return it read back (lineage cut) with its path."""
    path = new_output_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    getattr(writer, fmt)(path)
    return spark.read.format(fmt).load(path), path


def latest_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as the last job that updated it left it; the stored table before any update."""
    paths = published_paths(spark, tables_dir, name)
    return spark.read.parquet(paths[-1]) if paths else _read(spark, tables_dir, name)


def appended_rows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """All rows that runs appended to a log; None before the first one."""
    paths = published_paths(spark, tables_dir, name)
    return spark.read.parquet(*paths) if paths else None


def write_table(df: DataFrame, spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Write and publish a new version of a table (or the next rows of a log); returns it read back."""
    out, path = write_snapshot(df, spark, name)
    publish(spark, tables_dir, name, path)
    return out


def _record_progress(spark, tables_dir, done: DataFrame, stage: str, as_of) -> None:
    ledger = latest_table(spark, tables_dir, "ledger_entries")
    write_table(ld.advance_ledger(ledger, done, stage, as_of), spark, tables_dir, "ledger_entries")


# ---------------------------------------------------------------- accounts

def accounts_current(spark: SparkSession, tables_dir: str, sentinel_to_null: bool = True) -> DataFrame:
    """Current accounts, written partitioned by year, with the count of dropped loads."""
    raw = _read(spark, tables_dir, "accounts")
    current = acc.current_accounts(raw, sentinel_to_null=sentinel_to_null)
    out, path = write_snapshot(current, spark, "accounts_current", partition_by=["year"])
    acc.dropped_load_count(raw).write.mode("overwrite").json(path + "_dropped")
    return out.select("ticker", F.col("year").cast("int"), *METRICS, "loaded_at")


def value_quality_rank(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rank by earnings yield and ROIC quality; write the JSON report and the screen's ranks."""
    current = _current(spark, tables_dir, ["ebit", "roic"])
    listings = _read(spark, tables_dir, "listings")
    scores, _ = write_snapshot(vr.value_quality_scores(current, listings, as_of), spark, "value_quality_scores")
    ranked, path = write_snapshot(vr.rank_scores(scores), spark, "value_quality_rank")
    vr.ranking_report_lines(ranked).select("line").write.mode("overwrite").text(path + "_report")
    screen = latest_table(spark, tables_dir, "verdicts")
    write_table(dec.update_columns(screen, ranked, ["total_rank"]), spark, tables_dir, "verdicts")
    return ranked


def ranking_json_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The ranking as JSON lines keyed by ticker, written as a text report."""
    ranked = value_quality_rank(spark, tables_dir, as_of)
    lines, _ = write_snapshot(vr.ranking_report_lines(ranked), spark, "ranking_json_report")
    return lines


def growth_labels(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    return lab.growth_labels(_current(spark, tables_dir, ["revenue", "net_income"]), as_of)


def profitability_labels(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    return lab.profitability_labels(_current(spark, tables_dir, ["roe", "roic", "net_margin"]), as_of)


def liquidity_label(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    return lab.liquidity_label(_current(spark, tables_dir, ["current_ratio"]), as_of)


def valuation_labels(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    return lab.valuation_labels(_current(spark, tables_dir, ["price_to_book", "ev_ebit"]), as_of)


def leverage_labels(spark, tables_dir, as_of: str = AS_OF, basis: str = "growth") -> DataFrame:
    return lab.leverage_labels(_current(spark, tables_dir, ["net_debt", "ebit", "equity"]), as_of, basis)


def earnings_yield_label(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    return lab.earnings_yield_label(_current(spark, tables_dir, ["ebit"]),
                                    _read(spark, tables_dir, "listings"), as_of)


def scorecard(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    return lab.scorecard(_current(spark, tables_dir, lab.SCORECARD_COLUMNS),
                         _read(spark, tables_dir, "listings"), as_of)


def leverage_ratios(spark, tables_dir) -> DataFrame:
    return lab.leverage_ratios(_current(spark, tables_dir, ["net_debt", "ebit", "equity"]))


def metric_means(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    return lab.metric_means(_current(spark, tables_dir), as_of, METRICS)


# ---------------------------------------------------------------- dividends and quotes

def dividends_by_year(spark, tables_dir) -> DataFrame:
    return mk.dividends_by_year(_read(spark, tables_dir, "payouts"))


def trailing_dividends(spark, tables_dir, as_of: str = "2024-01-15 00:00:00") -> DataFrame:
    return mk.trailing_dividends(_read(spark, tables_dir, "payouts"), as_of)


def dividend_refresh(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    """Recompute listings' dividend figures; write the new listings and a dividends ledger entry."""
    listings = _read(spark, tables_dir, "listings")
    summary, _ = write_snapshot(mk.dividend_summary(_read(spark, tables_dir, "payouts"), listings, as_of),
                                spark, "dividend_summary")
    cols = ["div_last_year", "div_avg", "div_total"]
    write_table(dec.update_columns(latest_table(spark, tables_dir, "listings"), summary, cols),
                spark, tables_dir, "listings")
    _record_progress(spark, tables_dir, summary.select("ticker"), "dividends", as_of)
    return summary


def fund_dividend_report(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    """Fund income report, also exported as a semicolon sheet."""
    report, path = write_snapshot(
        mk.fund_summary(_read(spark, tables_dir, "payouts"), _read(spark, tables_dir, "fund_profiles"), as_of),
        spark, "fund_dividend_report")
    sheets.export_sheet(sheets.sheet_rows(report, ["ticker"]), path + "_sheet")
    return report


def latest_quotes(spark, tables_dir, as_of: str = "2024-01-01 00:00:00", missing: float = 0.0) -> DataFrame:
    return mk.latest_quotes(_read(spark, tables_dir, "quote_ticks"), _read(spark, tables_dir, "listings"),
                            as_of, missing)


def price_with_fallback(spark, tables_dir) -> DataFrame:
    return mk.price_with_fallback(_read(spark, tables_dir, "quote_ticks"), _read(spark, tables_dir, "listings"))


def daily_closes(spark, tables_dir) -> DataFrame:
    return mk.daily_closes(_read(spark, tables_dir, "quote_ticks"))


def symbol_map(spark, tables_dir) -> DataFrame:
    return mk.symbol_map(_read(spark, tables_dir, "quote_ticks"), _read(spark, tables_dir, "payouts"),
                         _read(spark, tables_dir, "listings"), _read(spark, tables_dir, "fund_profiles"))


# ---------------------------------------------------------------- ledger and decisions

def quotes_due(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    return ld.quotes_due(_read(spark, tables_dir, "listings"), _read(spark, tables_dir, "ledger_entries"), as_of)


def incomplete_dividend_rows(spark, tables_dir) -> DataFrame:
    return ld.incomplete_dividend_rows(_read(spark, tables_dir, "listings"))


def pending_tickers(spark, tables_dir, stage: str = "accounts") -> DataFrame:
    uni = ld.universe(_read(spark, tables_dir, "listings"), _read(spark, tables_dir, "fund_profiles"))
    return ld.pending_tickers(uni, _read(spark, tables_dir, "ledger_entries"), stage)


def advance_ledger(spark, tables_dir, stage: str = "quotes", as_of: str = AS_OF, done=None) -> DataFrame:
    """The ledger with the finished tickers recorded (default: listings with a price), written as a snapshot.

    Only tickers named in ``done`` are published for later runs: the caller has loaded them.  The default
    shows what a run over the priced listings would record, and no run has to believe it.
    """
    finished = done is not None
    if done is None:
        done = _read(spark, tables_dir, "listings").filter(F.col("price").isNotNull()).select("ticker")
    elif isinstance(done, (list, tuple)):
        done = spark.createDataFrame([(t,) for t in done], "ticker string")
    ledger = ld.advance_ledger(_read(spark, tables_dir, "ledger_entries"), done, stage, as_of)
    out, _ = write_snapshot(ledger, spark, "ledger")
    if finished:
        _record_progress(spark, tables_dir, done, stage, as_of)
    return out


def buy_decision(spark, tables_dir) -> DataFrame:
    """Decide buy per screened ticker and write the decision into a new screen snapshot."""
    screen = _read(spark, tables_dir, "verdicts")
    decision, _ = write_snapshot(dec.buy_decision(screen, _read(spark, tables_dir, "listings")),
                                 spark, "buy_decision")
    write_table(dec.update_columns(latest_table(spark, tables_dir, "verdicts"), decision, ["buy"]),
                spark, tables_dir, "verdicts")
    return decision


def listings_sheet_export(spark, tables_dir) -> DataFrame:
    """Listings as a semicolon sheet; its published version replaces the previous export."""
    cols = ["ticker", "price", "ev", "div_last_year", "div_avg", "div_total", "fair_price", "fair_price_avg"]
    rows = sheets.sheet_rows(_read(spark, tables_dir, "listings").select(*cols), ["ticker"])
    path = new_output_dir(spark, "listings_sheet")
    sheets.export_sheet(rows, path)
    publish(spark, tables_dir, "listings_sheet", path)
    return spark.read.schema(rows.schema).option("sep", ";").option("header", True).csv(path) \
        .na.fill("", cols[1:])


# ---------------------------------------------------------------- series checks and statistics

def revenue_never_falls(spark, tables_dir) -> DataFrame:
    return sr.revenue_never_falls(_current(spark, tables_dir, ["revenue"]))


def roic_moving_floor(spark, tables_dir, window: int = 3, floor: float = 0.15) -> DataFrame:
    return sr.roic_moving_floor(_current(spark, tables_dir, ["roic"]), window, floor)


def roic_consistency(spark, tables_dir, floor: float = 15.0) -> DataFrame:
    return sr.roic_consistency(_current(spark, tables_dir, ["roic"]), floor)


def impute_series_mean(spark, tables_dir) -> DataFrame:
    return sr.impute_series_mean(_current(spark, tables_dir), METRICS)


def interpolate_series(spark, tables_dir) -> DataFrame:
    return sr.interpolate_series(_current(spark, tables_dir), METRICS)


def metric_history(spark, tables_dir, metric: str = "revenue", first_n=None) -> DataFrame:
    return sr.metric_history(_current(spark, tables_dir, [metric]), metric, first_n)


def eligible_series(spark, tables_dir, as_of: str = AS_OF, metric: str = "revenue",
                    rule: str = "screen") -> DataFrame:
    return sr.eligible_series(_current(spark, tables_dir, [metric]), as_of, metric, rule)


def enrichment_candidates(spark, tables_dir, since: int = 2009, exclude=()) -> DataFrame:
    return sr.enrichment_candidates(_read(spark, tables_dir, "accounts"), since, exclude)


def correlation_matrix(spark, tables_dir) -> DataFrame:
    return st.correlation_matrix(_current(spark, tables_dir), METRICS)


def strong_correlations(spark, tables_dir, threshold: float = 0.7) -> DataFrame:
    return st.strong_correlations(st.correlation_matrix(_current(spark, tables_dir), METRICS), threshold)


def standard_scale(spark, tables_dir, train_end: int = 2020) -> DataFrame:
    return st.standard_scale(_current(spark, tables_dir), METRICS, train_end)


def minmax_scale(spark, tables_dir, train_end: int = 2020) -> DataFrame:
    return st.minmax_scale(_current(spark, tables_dir), METRICS, train_end)


# ---------------------------------------------------------------- features from verdicts

def verdict_training_rows(spark, tables_dir) -> DataFrame:
    return ft.training_table(_read(spark, tables_dir, "verdicts"), _current(spark, tables_dir))


def label_one_hot(spark, tables_dir) -> DataFrame:
    return ft.one_hot_labels(_read(spark, tables_dir, "verdicts"))


def label_index(spark, tables_dir) -> DataFrame:
    return ft.encode_labels(_read(spark, tables_dir, "verdicts"), "buy")


def split_rows(spark, tables_dir, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    return ft.split_rows(_read(spark, tables_dir, "verdicts"), "ticker", test_fraction, seed)


# ---------------------------------------------------------------- forecasting

def trend_direction(spark, tables_dir, metric: str = "revenue", last_year: int = 2023) -> DataFrame:
    return fc.trend_direction(_current(spark, tables_dir, [metric]), metric, last_year)


def smooth_forecast(spark, tables_dir, metric: str = "revenue", alpha: float = 0.2, horizon: int = 1,
                    last_year: int = 2023) -> DataFrame:
    return fc.smooth_forecast(_current(spark, tables_dir, [metric]), metric, alpha, horizon, last_year)


def smooth_forecast_fitted(spark, tables_dir, metric: str = "revenue", horizon: int = 1,
                           last_year: int = 2023) -> DataFrame:
    return fc.smooth_forecast_fitted(_current(spark, tables_dir, [metric]), metric, horizon, last_year)


def trend_forecast(spark, tables_dir, metric: str = "revenue", horizon: int = 1, last_year: int = 2023,
                   log: bool = False) -> DataFrame:
    return fc.trend_forecast(_current(spark, tables_dir, [metric]), metric, horizon, last_year, log)


def stack_forecasts(spark, tables_dir, metric: str = "revenue", last_year: int = 2023) -> DataFrame:
    return fc.stack_forecasts(_current(spark, tables_dir, [metric]), metric, last_year)


def holdout_backtest(spark, tables_dir, metric: str = "revenue", test_year: int = 2022) -> DataFrame:
    return fc.holdout_backtest(_current(spark, tables_dir, [metric]), metric, test_year)


def backtest_errors(spark, tables_dir, metric: str = "revenue", test_year: int = 2022) -> DataFrame:
    return st.forecast_errors(holdout_backtest(spark, tables_dir, metric, test_year))


def rolling_origin_cv(spark, tables_dir, metric: str = "revenue", initial: int = 3, alpha: float = 0.2) -> DataFrame:
    return fc.rolling_origin_cv(_current(spark, tables_dir, [metric]), metric, initial, alpha)


def expanding_cv(spark, tables_dir, metric: str = "revenue", folds: int = 5) -> DataFrame:
    return fc.expanding_cv(_current(spark, tables_dir, [metric]), metric, folds)


def classify_forecast(spark, tables_dir, metric: str = "revenue", band: float = 0.05,
                      last_year: int = 2023) -> DataFrame:
    return fc.classify_forecast(_current(spark, tables_dir, [metric]), metric, band, last_year)


def growth_vote(spark, tables_dir, metric: str = "revenue", min_votes: int = 1, last_year: int = 2023) -> DataFrame:
    return fc.growth_vote(_current(spark, tables_dir, [metric]), metric, min_votes, last_year)


def gated_growth_vote(spark, tables_dir) -> DataFrame:
    return fc.gated_growth_vote(_current(spark, tables_dir, ["roic"]))


def arima_forecast(spark, tables_dir, metric: str | None = None, horizon: int = 1, last_year: int = 2023) -> DataFrame:
    """ARIMA fits and forecasts of every company's yearly metrics, or of one ``metric``."""
    return fc.arima_forecast(_current(spark, tables_dir, metric and [metric]), metric, horizon, last_year)


def autoregressive_signal(spark, tables_dir, metric: str | None = None, lags: int = 5) -> DataFrame:
    """Growth signal of every company's interpolated yearly metrics, or of one ``metric``."""
    metrics = [metric] if metric else METRICS
    return fc.autoregressive_signal(sr.interpolate_series(_current(spark, tables_dir, metrics), metrics), lags)


def decompose_closes(spark, tables_dir, period: int = 12) -> DataFrame:
    daily = mk.daily_closes(_read(spark, tables_dir, "quote_ticks"))
    return fc.decompose_series(fc.monthly_closes(daily), period)


def tune_forecast(spark, tables_dir, metric: str = "revenue") -> DataFrame:
    return tuning.tune_forecast(_current(spark, tables_dir, [metric]), metric)


def rejection_reasons(spark, tables_dir, metric: str = "revenue", as_of: str = "2024-01-15 00:00:00") -> DataFrame:
    """Reasons for dissenting growth models, appended to the rejection log (see ``appended_rows``)."""
    reasons = fc.rejection_reasons(_current(spark, tables_dir, [metric]), metric, as_of)
    return write_table(reasons, spark, tables_dir, "rejection_log")


# ---------------------------------------------------------------- stored pages

def page_cells(spark, tables_dir) -> DataFrame:
    return pg.page_cells(_read(spark, tables_dir, "filing_pages"))


def page_status(spark, tables_dir) -> DataFrame:
    return pg.page_status(_read(spark, tables_dir, "filing_pages"))


def indicator_history_values(spark, tables_dir, as_fraction: bool = False) -> DataFrame:
    return pg.indicator_history_values(_read(spark, tables_dir, "filing_pages"), as_fraction)


def results_history_values(spark, tables_dir) -> DataFrame:
    return pg.results_history_values(_read(spark, tables_dir, "filing_pages"))


def statement_values(spark, tables_dir) -> DataFrame:
    return pg.statement_values(_read(spark, tables_dir, "filing_pages"), _read(spark, tables_dir, "metric_aliases"))


def statement_wide(spark, tables_dir) -> DataFrame:
    return pg.statement_wide(statement_values(spark, tables_dir))


def snapshot_fields(spark, tables_dir) -> DataFrame:
    return pg.snapshot_fields(_read(spark, tables_dir, "filing_pages"))


def snapshot_earnings_yield(spark, tables_dir) -> DataFrame:
    return pg.snapshot_earnings_yield(snapshot_fields(spark, tables_dir), _read(spark, tables_dir, "listings"))


def annual_dividend_pages(spark, tables_dir) -> DataFrame:
    return pg.annual_dividend_pages(_read(spark, tables_dir, "filing_pages"))


def fund_payment_pages(spark, tables_dir) -> DataFrame:
    return pg.fund_payment_pages(_read(spark, tables_dir, "filing_pages"))


def enterprise_value_refresh(spark, tables_dir, tickers=None) -> DataFrame:
    """Refresh EV of chosen tickers (default: EV NULL or 0) and write the listings snapshot."""
    listings = _read(spark, tables_dir, "listings")
    if tickers is None:
        chosen = listings.filter(F.col("ev").isNull() | (F.col("ev") == 0)).select("ticker")
    else:
        chosen = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    updated, _ = write_snapshot(
        mg.refresh_enterprise_value(listings, _read(spark, tables_dir, "filing_pages"), chosen).select("ticker", "ev"),
        spark, "enterprise_values")
    changed = updated.join(chosen, "ticker", "left_semi")
    write_table(dec.update_columns(latest_table(spark, tables_dir, "listings"), changed, ["ev"]),
                spark, tables_dir, "listings")
    return updated


def enrichment_update(spark, tables_dir) -> DataFrame:
    """Enrich every stored accounts row from indicator and results pages and publish the new accounts."""
    pages = _read(spark, tables_dir, "filing_pages")
    # the parsed page values feed both the column updates and the ROIC reconciliation:
    # parse the HTML once and let both read the written values
    indicators, _ = write_snapshot(pg.indicator_history_values(pages), spark, "indicator_values")
    results, _ = write_snapshot(pg.results_history_values(pages), spark, "results_values")
    return write_table(mg.enrich_accounts(_read(spark, tables_dir, "accounts"), indicators, results),
                       spark, tables_dir, "accounts")


# ---------------------------------------------------------------- streaming jobs

def quote_refresh_stream(spark, tables_dir, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Stream the ticks, refresh due listings' prices, write the listings and a quotes ledger entry.

    Pass the same ``out_dir`` to resume a previous run from its checkpoint.
    """
    from ..streaming import quotes as sq
    out = out_dir or new_output_dir(spark, "quote_refresh_stream")
    latest = sq.run_latest_ticks(spark, tables_dir, f"{out}/state", f"{out}/checkpoint")
    ledger = _read(spark, tables_dir, "ledger_entries")
    listings = _read(spark, tables_dir, "listings")
    refreshed = sq.refresh_prices(listings, latest, ledger, as_of)
    snap, _ = write_snapshot(refreshed, spark, "refreshed_quotes")
    done = snap.filter("_refreshed")
    write_table(dec.update_columns(latest_table(spark, tables_dir, "listings"), done, ["price"]),
                spark, tables_dir, "listings")
    _record_progress(spark, tables_dir, done.select("ticker"), "quotes", as_of)
    return snap.select("ticker", "price", "ev", "div_last_year", "div_avg", "div_total", "fair_price",
                       "fair_price_avg")


def accounts_page_ingest(spark, tables_dir, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Load accounts from stored statement pages once per ticker, resumable from ``out_dir``."""
    from ..streaming import ingest
    out = out_dir or new_output_dir(spark, "accounts_page_ingest")
    return ingest.run_ingest(spark, tables_dir, _read(spark, tables_dir, "ledger_entries"),
                             _read(spark, tables_dir, "metric_aliases"), out, f"{out}/checkpoint", as_of)


# ---------------------------------------------------------------- whole runs

def screen_run(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    """The scheduled run: quotes, dividends and accounts refreshed, companies labelled, ranked and decided.

    Continues from the tables that earlier runs published, and publishes the
    listings, the accounts rows loaded from pages, the ledger and the screen.
    A second run on the same day changes nothing.
    """
    from ..streaming.ingest import page_accounts
    from . import screen
    listings, ledger = (latest_table(spark, tables_dir, t) for t in ("listings", "ledger_entries"))
    statements = _read(spark, tables_dir, "filing_pages").filter(F.col("kind") == "statement")
    todo, _ = write_snapshot(ld.pending_tickers(statements.select("ticker").distinct(), ledger, "accounts"),
                             spark, "screen_pending")
    loaded = page_accounts(statements.join(todo, "ticker", "left_semi"), _read(spark, tables_dir, "metric_aliases"))
    write_table(loaded, spark, tables_dir, "page_accounts")

    kept = {}

    def keep(df, name):
        kept[name] = write_snapshot(df, spark, name)
        return kept[name][0]
    result = screen.run_screen(latest_table(spark, tables_dir, "accounts"), listings,
                               _read(spark, tables_dir, "quote_ticks"), _read(spark, tables_dir, "payouts"),
                               ledger, as_of, keep, appended_rows(spark, tables_dir, "page_accounts"))
    out = write_table(result, spark, tables_dir, "verdicts")
    publish(spark, tables_dir, "listings", kept["screen_listings"][1])
    priced = listings.filter(F.col("price").isNull()).select("ticker")
    for stage, done in {"accounts": todo, "quotes": priced, "dividends": listings.select("ticker")}.items():
        ledger = ld.advance_ledger(ledger, done, stage, as_of)
    write_table(ledger, spark, tables_dir, "ledger_entries")
    return out


def forecast_note_refresh(spark, tables_dir, as_of: str = AS_OF, form: str = "labelled") -> DataFrame:
    """Forecast eligible series, format notes and upsert them into the notes that the last run left.

    ``form`` is one of those that ``screen.note_text`` writes.
    """
    from . import screen
    current, _ = write_snapshot(_current(spark, tables_dir, lab.SCORECARD_COLUMNS), spark, "note_accounts")
    labels = lab.scorecard(current, _read(spark, tables_dir, "listings"), as_of)
    notes = screen.refresh_forecast_notes(latest_table(spark, tables_dir, "advice_notes"), current, labels, as_of, form)
    return write_table(notes, spark, tables_dir, "advice_notes")


# ---------------------------------------------------------------- models

def _write_report(spark, name: str, rows: list[tuple], schema: str) -> None:
    path = new_output_dir(spark, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").json(path)


def forest_buy_classifier(spark, tables_dir, seed: int = 42) -> DataFrame:
    """Forest of 100 trees predicting the previous buy decision; writes the test accuracy."""
    rows = ml.buy_rows(_read(spark, tables_dir, "verdicts"), _read(spark, tables_dir, "listings"), seed=seed)
    scored, acc_, base = ml.forest_buy_classifier(rows, seed=seed)
    out, _ = write_snapshot(scored, spark, "forest_buy_classifier")
    _write_report(spark, "forest_buy_classifier_report", [(acc_, base)], "accuracy double, majority double")
    return out


def neural_buy_classifier(spark, tables_dir, seed: int = 42) -> DataFrame:
    """Two-hidden-layer perceptron predicting buy; writes the test accuracy."""
    rows = ml.buy_rows(_read(spark, tables_dir, "verdicts"), _read(spark, tables_dir, "listings"), seed=seed)
    scored, acc_, base = ml.neural_buy_classifier(rows, seed=seed)
    out, _ = write_snapshot(scored, spark, "neural_buy_classifier")
    _write_report(spark, "neural_buy_classifier_report", [(acc_, base)], "accuracy double, majority double")
    return out


def calendar_price_regression(spark, tables_dir, ticker: str | None = None, seed: int = 42,
                              chosen_day: str = AS_OF) -> DataFrame:
    """Tree models of one ticker's daily close on the calendar date.

    Writes each model's MAE and its price for ``chosen_day``.  The default
    ticker is the one with most ticks.
    """
    ticks = _read(spark, tables_dir, "quote_ticks")
    # counted per raw spelling first, so the spelling is normalised on a few rows only
    spellings, _ = write_snapshot(mk.normalized_ticks(ticks.groupBy("symbol").count()), spark, "tick_spellings")
    if ticker is None:
        ticker = (spellings.groupBy("ticker").agg(F.sum("count").alias("count"))
                  .orderBy(F.desc("count"), "ticker").first()["ticker"])
    # the raw spellings of one ticker filter the tick scan itself; every fit then reads the written closes
    own = ticks.join(spellings.filter(F.col("ticker") == ticker).select("symbol"), "symbol", "left_semi")
    # the forest draws its samples by row position, so its results also depend on how the closes are computed
    daily, _ = write_snapshot(mk.daily_closes(own, seq_block=None), spark, "ticker_closes")
    preds, maes, base, chosen = ml.calendar_price_regression(daily, seed, chosen_day=chosen_day)
    out, _ = write_snapshot(preds, spark, "calendar_price_regression")
    _write_report(spark, "calendar_price_regression_report",
                  [(m, v, base, str(chosen_day), chosen[m]) for m, v in maes.items()],
                  "model string, mae double, mean_baseline_mae double, chosen_day string, chosen_price double")
    return out


def tree_revenue_regression(spark, tables_dir, seed: int = 42) -> DataFrame:
    """Pooled tree models of revenue from same-year figures, scored on 2022; writes MAE per model."""
    rows = ml.revenue_rows(_current(spark, tables_dir))
    preds, maes, base = ml.tree_revenue_regression(rows, seed)
    out, _ = write_snapshot(preds, spark, "tree_revenue_regression")
    _write_report(spark, "tree_revenue_regression_report", [(m, v, base) for m, v in maes.items()],
                  "model string, mae double, mean_baseline_mae double")
    return out


def tune_tree_models(spark, tables_dir, seed: int = 42, folds: int = 3, forest_grid=None,
                     boosted_grid=None) -> DataFrame:
    rows, _ = write_snapshot(ml.revenue_rows(_current(spark, tables_dir)), spark, "revenue_rows")
    return ml.tune_tree_models(rows, folds, seed, forest_grid, boosted_grid)
