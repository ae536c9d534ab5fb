"""Studies beside the regular screening run: backtests, comparisons of screens, price forecasts and audits.

Each job takes a session and the folder holding the tables, as the jobs of ``plans.jobs`` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import accounts as acc
from ..operators import audit, comparison, decisions, features, forecast, labels, learning, market, overview, pages, screens, seasonal, turns, value_rank
from ..session import new_output_dir, publish
from ..streaming import windows
from ..tables import LABEL_COLUMNS, METRICS, read_table
from .jobs import AS_OF, statement_values, write_snapshot, write_table


def _daily(spark, tables_dir) -> DataFrame:
    return market.daily_closes(read_table(spark, tables_dir, "quote_ticks"))


def _report(df: DataFrame, name: str) -> None:
    """Write a small summary as JSON and record where it lies."""
    df.coalesce(1).write.json(new_output_dir(df.sparkSession, name))


def seasonal_price_forecast(spark, tables_dir) -> DataFrame:
    """The next twelve monthly closes of every ticker, with a growth signal."""
    return seasonal.seasonal_price_forecast(forecast.monthly_closes(_daily(spark, tables_dir)))


def growth_turns(spark, tables_dir, scale: float = 0.5, last_year: int = 2023) -> DataFrame:
    """The year in which each company's figures changed course, and the forecast that follows."""
    current = acc.current_accounts(read_table(spark, tables_dir, "accounts"), sentinel_to_null=True)
    return turns.growth_turns(current, scale, last_year)


def snapshot_ratios(spark, tables_dir) -> DataFrame:
    """Ratios of each company from its latest stored overview page."""
    return overview.snapshot_ratios(read_table(spark, tables_dir, "overview_pages"))


def first_load_rows(spark, tables_dir) -> DataFrame:
    """The accounts rows that a first load of every stored statement page appends."""
    return pages.first_load_rows(statement_values(spark, tables_dir))


def screen_backtest(spark, tables_dir) -> DataFrame:
    """Past screens beside the price returns that followed; reports each year's mean returns."""
    current = acc.current_accounts(read_table(spark, tables_dir, "accounts"), labels.SCORECARD_COLUMNS)
    daily, _ = write_snapshot(_daily(spark, tables_dir).select("ticker", "day", "close"), spark, "backtest_closes")
    out, _ = write_snapshot(screens.screen_backtest(current, daily), spark, "screen_backtest")
    _report(screens.backtest_summary(out), "screen_backtest_report")
    return out


def screen_changes(spark, tables_dir, as_of: str = AS_OF) -> DataFrame:
    """What a screen on ``as_of`` would change in the stored one."""
    listings = read_table(spark, tables_dir, "listings")
    current = acc.current_accounts(read_table(spark, tables_dir, "accounts"), labels.SCORECARD_COLUMNS)
    stored, _ = write_snapshot(current, spark, "changes_accounts")
    scores, _ = write_snapshot(value_rank.value_quality_scores(stored, listings, as_of), spark, "changes_scores")
    ranked = value_rank.rank_scores(scores).select("ticker", "total_rank")
    labelled = labels.scorecard(stored, listings, as_of).select("ticker", *LABEL_COLUMNS)
    new = decisions.with_buy(labelled.join(ranked, "ticker", "left").withColumn("buy", F.lit(None).cast("string")), listings)
    return screens.screen_changes(read_table(spark, tables_dir, "verdicts"), new)


def total_return(spark, tables_dir) -> DataFrame:
    """Yearly returns of every stock and fund with dividends reinvested."""
    daily, _ = write_snapshot(_daily(spark, tables_dir).select("ticker", "day", "close"), spark, "return_closes")
    return screens.total_return(daily, read_table(spark, tables_dir, "payouts"))


def model_comparison(spark, tables_dir, year: int = 2022, stack_years=(2020, 2021), seed: int = 42) -> DataFrame:
    """Every forecasting model's revenue for ``year`` beside the actual one; reports predictions and errors.

    The stack learns from the forecasts for ``stack_years``.
    """
    columns = ["revenue", *comparison.COMPARED_FEATURES]
    current, _ = write_snapshot(acc.current_accounts(read_table(spark, tables_dir, "accounts"), columns), spark, "compared_accounts")
    earlier = None
    for y in stack_years:
        forecasts = comparison.predict_year(current, y, seed)
        earlier = forecasts if earlier is None else earlier.union(forecasts)
    earlier, _ = write_snapshot(earlier, spark, "earlier_predictions")
    wanted, _ = write_snapshot(comparison.predict_year(current, year, seed).join(comparison.comparable(current, year), "ticker"),
                               spark, "predictions")
    out, _ = write_snapshot(comparison.stack_predictions(earlier, wanted), spark, "model_comparison")
    _report(out, "model_comparison_predictions")
    _report(comparison.model_errors(out), "model_comparison_errors")
    return out


def yearly_buy_network(spark, tables_dir, seed: int = 42) -> DataFrame:
    """Earlier buy decisions learnt from yearly accounts; reports each ticker's decision and the test accuracy."""
    training = features.training_table(read_table(spark, tables_dir, "verdicts"),
                                       acc.current_accounts(read_table(spark, tables_dir, "accounts")))
    rows, _ = write_snapshot(learning.yearly_buy_rows(training, seed=seed), spark, "yearly_buy_rows")
    scored, right, majority = learning.yearly_buy_network(rows, seed)
    out, _ = write_snapshot(scored, spark, "yearly_buy_network")
    _report(out.select("ticker", "decision").distinct(), "yearly_buy_decisions")
    _report(spark.createDataFrame([(right, majority)], "accuracy double, majority double"), "yearly_buy_accuracy")
    return out


def accounts_audit(spark, tables_dir) -> DataFrame:
    """Contradicted figures of the current accounts.

    Publishes the rows without a contradiction as ``audited_accounts`` and the others as ``quarantined_accounts``.
    """
    current = acc.current_accounts(read_table(spark, tables_dir, "accounts"), sentinel_to_null=True)
    checked, _ = write_snapshot(audit.with_contradictions(current), spark, "checked_accounts")
    for name, rows in {"audited_accounts": F.size("contradictions") == 0, "quarantined_accounts": F.size("contradictions") > 0}.items():
        _, path = write_snapshot(checked.filter(rows).select("ticker", "year", *METRICS, "loaded_at"), spark, name)
        publish(spark, tables_dir, name, path)
    return checked.select("ticker", "year", F.inline("contradictions"))


def buy_windows_stream(spark, tables_dir, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Periods in which good stocks traded below their fair price, kept up to date from the stream of ticks.

    Pass the same ``out_dir`` to go on from where an earlier run ended.
    """
    out = out_dir or new_output_dir(spark, "buy_windows_stream")
    daily = windows.run_daily_closes(spark, tables_dir, f"{out}/closes", f"{out}/checkpoint", max_files_per_trigger)
    candidates = windows.buy_candidates(read_table(spark, tables_dir, "verdicts"), read_table(spark, tables_dir, "listings"))
    return write_table(windows.buy_windows(daily, candidates), spark, tables_dir, "buy_windows")
