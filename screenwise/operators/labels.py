"""The eleven screening labels.

Each company is labelled ``SIM`` (yes), ``ESTABILIDADE`` (stable) or ``NAO``
(no) on: revenue and net income growth, ROE, ROIC and net margin
profitability, liquidity, price-to-book and EV/EBIT valuation, two leverage
ratios and earnings yield.  All rules run on the recent window (years Y-5..Y)
with NULL metrics read as 0, and all arithmetic follows IEEE: ``x / 0`` is
+-infinity, ``0 / 0`` is NaN, both propagate into means, and NaN never passes
a threshold.  Statistics are published with non-finite values as NULL.

Everything is computed from one pass: the accounts are deduplicated, each
ticker's window is gathered into one year-ordered array, and every label is an
expression over that array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import NAN, finite_or_null, ge, gt, ieee_div, le, lt
from ..tables import NO, STABLE, YES
from .accounts import arr_mean, arr_sum, window_series, LATEST_LOAD_ORDER

GROWTH_BAND = 0.05
PROFIT_FLOOR = 0.15
LIQUIDITY_FLOOR = 1.5
PRICE_TO_BOOK_CAP = 1.0
EV_EBIT_CAP = 10.0
DEBT_TO_EBIT_CAP = 3.0
DEBT_TO_EQUITY_CAP = 1.5
YIELD_FLOOR = 10.0


def pair_values(arr: Column, fn) -> Column:
    """``fn(current, previous)`` over year-adjacent rows of an ordered array."""
    n = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.zip_with(F.slice(arr, 2, n), F.slice(arr, 1, n), fn)


def mean_or_nan(arr_of_doubles: Column) -> Column:
    """Mean of a double array; an empty array gives NaN."""
    total = F.aggregate(arr_of_doubles, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr_of_doubles) > 0, total / F.size(arr_of_doubles)).otherwise(F.lit(NAN))


def mean_growth(arr: Column, field: str) -> Column:
    """Mean of ``v / previous - 1`` over adjacent rows (gaps in years ignored), IEEE."""
    return mean_or_nan(pair_values(arr, lambda cur, prev: ieee_div(cur[field], prev[field]) - 1))


def growth_label(g: Column, band: float = GROWTH_BAND) -> Column:
    return (F.when(gt(g, band), YES)
            .when(ge(g, -band) & le(g, band), STABLE)
            .otherwise(NO))


def profitability_label(mean: Column, growth: Column, floor: float = PROFIT_FLOOR) -> Column:
    high = mean.isNotNull() & gt(mean, floor)
    return (F.when(high & gt(growth, 0), YES)
            .when(high & le(growth, 0), STABLE)
            .otherwise(NO))


def threshold_label(passes: Column) -> Column:
    return F.when(F.coalesce(passes, F.lit(False)), YES).otherwise(NO)


def _window(current: DataFrame, as_of, columns) -> DataFrame:
    return window_series(current, as_of, columns, name="w")


def _stats_then(df: DataFrame, keep, stats: dict, publish) -> DataFrame:
    """Compute each statistic once, in its own projection, then the published columns from it.

    The NaN-safe comparisons and ``finite_or_null`` repeat their argument;
    given a column reference instead of the array expression, the plan stays
    small and every array statistic is evaluated once per row.  ``publish``
    maps a dict of statistic columns to the output columns.
    """
    step = df.select(*keep, *[c.alias(f"_st_{n}") for n, c in stats.items()])
    return step.select(*keep, *publish({n: F.col(f"_st_{n}") for n in stats}))


def growth_labels(current: DataFrame, as_of) -> DataFrame:
    """Revenue and net income: growth above 5% is SIM, within +-5% is stable."""
    w = F.col("w")
    metrics = ["revenue", "net_income"]

    def publish(st):
        cols = []
        for m in metrics:
            cols += [finite_or_null(st[m]).alias(f"{m}_growth"), growth_label(st[m]).alias(f"{m}_label")]
        return cols
    return _stats_then(_window(current, as_of, metrics), ["ticker"],
                       {m: mean_growth(w, m) for m in metrics}, publish)


def profitability_labels(current: DataFrame, as_of, floor: float = PROFIT_FLOOR) -> DataFrame:
    """ROE, ROIC, net margin: a mean above the floor with rising growth is SIM.

    The floor is compared with percentage points as stored (0.15 means 0.15%);
    pass ``floor=15`` for fifteen percent.
    """
    w = F.col("w")
    metrics = ["roe", "roic", "net_margin"]
    stats = {}
    for m in metrics:
        stats[m], stats[f"{m}_g"] = arr_mean(w, m), mean_growth(w, m)

    def publish(st):
        cols = []
        for m in metrics:
            cols += [finite_or_null(st[m]).alias(f"{m}_mean"),
                     profitability_label(st[m], st[f"{m}_g"], floor).alias(f"{m}_label")]
        return cols
    return _stats_then(_window(current, as_of, metrics), ["ticker"], stats, publish)


def liquidity_label(current: DataFrame, as_of) -> DataFrame:
    """Mean current ratio of at least 1.5 is SIM."""
    return _stats_then(
        _window(current, as_of, ["current_ratio"]), ["ticker"], {"cr": arr_mean(F.col("w"), "current_ratio")},
        lambda st: [finite_or_null(st["cr"]).alias("current_ratio_mean"),
                    threshold_label(ge(st["cr"], LIQUIDITY_FLOOR)).alias("current_ratio_label")])


def valuation_labels(current: DataFrame, as_of) -> DataFrame:
    """Mean P/B at most 1 and mean EV/EBIT below 10 are SIM; missing (0) and negative pass."""
    w = F.col("w")
    return _stats_then(
        _window(current, as_of, ["price_to_book", "ev_ebit"]), ["ticker"],
        {"pb": arr_mean(w, "price_to_book"), "ee": arr_mean(w, "ev_ebit")},
        lambda st: [finite_or_null(st["pb"]).alias("price_to_book_mean"),
                    threshold_label(le(st["pb"], PRICE_TO_BOOK_CAP)).alias("price_to_book_label"),
                    finite_or_null(st["ee"]).alias("ev_ebit_mean"),
                    threshold_label(lt(st["ee"], EV_EBIT_CAP)).alias("ev_ebit_label")])


def _leverage_stats(w: Column, basis: str):
    ratios = F.transform(w, lambda x: F.struct(
        ieee_div(x["net_debt"], x["ebit"]).alias("r1"),
        ieee_div(x["net_debt"], x["equity"]).alias("r2")))
    if basis == "growth":
        return mean_growth(ratios, "r1"), mean_growth(ratios, "r2")
    if basis == "level":
        return (mean_or_nan(F.transform(ratios, lambda x: x["r1"])),
                mean_or_nan(F.transform(ratios, lambda x: x["r2"])))
    raise ValueError("basis must be 'growth' or 'level'")


def leverage_labels(current: DataFrame, as_of, basis: str = "growth") -> DataFrame:
    """Net debt / EBIT and net debt / equity.

    By default the limits (3 and 1.5) apply to the mean *growth* of each ratio;
    ``basis="level"`` applies them to the mean ratio itself.
    """
    s1, s2 = _leverage_stats(F.col("w"), basis)
    return _stats_then(
        _window(current, as_of, ["net_debt", "ebit", "equity"]), ["ticker"], {"s1": s1, "s2": s2},
        lambda st: [finite_or_null(st["s1"]).alias("debt_to_ebit_stat"),
                    threshold_label(le(st["s1"], DEBT_TO_EBIT_CAP)).alias("debt_to_ebit_label"),
                    finite_or_null(st["s2"]).alias("debt_to_equity_stat"),
                    threshold_label(le(st["s2"], DEBT_TO_EQUITY_CAP)).alias("debt_to_equity_label")])


def _yield_expr(w: Column, ev: Column) -> Column:
    return ieee_div(F.lit(100.0) * arr_mean(w, "ebit"), ev)


def earnings_yield_label(current: DataFrame, listings: DataFrame, as_of) -> DataFrame:
    """100 x mean window EBIT / current EV; 10 or more is SIM (EV 0 with profit is +inf)."""
    ev = listings.select("ticker", "ev")
    return _stats_then(
        _window(current, as_of, ["ebit"]).join(ev, "ticker", "left"), ["ticker"],
        {"y": _yield_expr(F.col("w"), F.col("ev"))},
        lambda st: [finite_or_null(st["y"]).alias("earnings_yield"),
                    threshold_label(ge(st["y"], YIELD_FLOOR)).alias("earnings_yield_label")])


SCORECARD_COLUMNS = ["revenue", "net_income", "roe", "roic", "net_margin", "current_ratio",
                     "price_to_book", "ev_ebit", "net_debt", "ebit", "equity"]


def window_statistics(w: Column, leverage_basis: str = "growth") -> dict[str, Column]:
    """The statistics behind the ten labels that need nothing but a company's window of accounts."""
    stats = {}
    for m in ["revenue", "net_income"]:
        stats[m] = mean_growth(w, m)
    for m in ["roe", "roic", "net_margin"]:
        stats[m], stats[f"{m}_g"] = arr_mean(w, m), mean_growth(w, m)
    stats["current_ratio"] = arr_mean(w, "current_ratio")
    stats["price_to_book"], stats["ev_ebit"] = arr_mean(w, "price_to_book"), arr_mean(w, "ev_ebit")
    stats["debt_to_ebit"], stats["debt_to_equity"] = _leverage_stats(w, leverage_basis)
    return stats


def window_labels(st: dict[str, Column], profit_floor: float = PROFIT_FLOOR) -> dict[str, Column]:
    """The ten labels of ``window_statistics``, by target."""
    labels = {m: growth_label(st[m]) for m in ["revenue", "net_income"]}
    for m in ["roe", "roic", "net_margin"]:
        labels[m] = profitability_label(st[m], st[f"{m}_g"], profit_floor)
    labels["current_ratio"] = threshold_label(ge(st["current_ratio"], LIQUIDITY_FLOOR))
    labels["price_to_book"] = threshold_label(le(st["price_to_book"], PRICE_TO_BOOK_CAP))
    labels["ev_ebit"] = threshold_label(lt(st["ev_ebit"], EV_EBIT_CAP))
    labels["debt_to_ebit"] = threshold_label(le(st["debt_to_ebit"], DEBT_TO_EBIT_CAP))
    labels["debt_to_equity"] = threshold_label(le(st["debt_to_equity"], DEBT_TO_EQUITY_CAP))
    return labels


def scorecard(current: DataFrame, listings: DataFrame, as_of, leverage_basis: str = "growth",
              profit_floor: float = PROFIT_FLOOR) -> DataFrame:
    """All eleven labels per ticker with the statistic behind each, from one scan."""
    w = F.col("w")
    base = window_series(current, as_of, SCORECARD_COLUMNS, name="w").join(
        listings.select("ticker", "ev"), "ticker", "left")
    stats = window_statistics(w, leverage_basis) | {"earnings_yield": _yield_expr(w, F.col("ev"))}

    def publish(st):
        labels = window_labels(st, profit_floor)
        labels["earnings_yield"] = threshold_label(ge(st["earnings_yield"], YIELD_FLOOR))
        cols = []
        for t, label in labels.items():
            cols += [finite_or_null(st[t]).alias(f"{t}_stat"), label.alias(f"{t}_label")]
        return cols
    return _stats_then(base.withColumn("window_rows", F.size(w)), ["ticker", "window_rows"], stats, publish)


def past_scorecards(current: DataFrame, screens: DataFrame, lag: int = 2, years: int = 5) -> DataFrame:
    """Ten labels per (ticker, year) of ``screens``, from the accounts that were public when the year began.

    A screen of year Y sees the accounts of years Y - ``lag`` - ``years`` to Y - ``lag``.  Every accounts
    row is handed to the few screens that see it, so one grouping labels all years.  Screens without any
    accounts give no row.
    """
    seen = current.select("ticker", F.explode(F.sequence(F.col("year") + lag, F.col("year") + lag + years)).alias("_screen"),
                          F.struct("year", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SCORECARD_COLUMNS]).alias("_row"))
    wanted = screens.select("ticker", F.col("year").alias("_screen"))
    windows = (seen.join(wanted, ["ticker", "_screen"], "left_semi").groupBy("ticker", F.col("_screen").alias("year"))
               .agg(F.array_sort(F.collect_list("_row")).alias("w")))
    return _stats_then(windows, ["ticker", "year"], window_statistics(F.col("w")),
                       lambda st: [label.alias(f"{t}_label") for t, label in window_labels(st).items()])


def leverage_ratios(current: DataFrame) -> DataFrame:
    """Yearly net debt / EBIT and net debt / equity (NULL read as 0; non-finite shown as NULL)."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))
    return current.select(
        "ticker", "year",
        finite_or_null(ieee_div(z("net_debt"), z("ebit"))).alias("debt_to_ebit"),
        finite_or_null(ieee_div(z("net_debt"), z("equity"))).alias("debt_to_equity"))


def metric_means(current: DataFrame, as_of, metrics) -> DataFrame:
    """Per ticker and metric: zero-filled window mean and mean of non-NULL history."""
    from .accounts import in_window, unpivot_metrics
    long = unpivot_metrics(current, metrics)
    inw = in_window(as_of)
    return long.groupBy("ticker", "metric").agg(
        F.avg(F.when(inw, F.coalesce("value", F.lit(0.0)))).alias("window_mean"),
        F.avg("value").alias("history_mean"))


__all__ = ["growth_labels", "profitability_labels", "liquidity_label", "valuation_labels",
           "leverage_labels", "earnings_yield_label", "scorecard", "leverage_ratios",
           "metric_means", "mean_growth", "pair_values", "arr_sum"]


def _sql_label_base(columns, as_of_year: int = 2024) -> str:
    from .accounts import CURRENT_ACCOUNTS_CTE
    vals = ", ".join(f"coalesce({c}, 0) AS {c}" for c in columns)
    return f"""{CURRENT_ACCOUNTS_CTE},
tick AS (SELECT DISTINCT ticker FROM accounts),
win AS (SELECT ticker, year, {vals} FROM cur
        WHERE year BETWEEN {as_of_year - 5} AND {as_of_year})"""


def _sql_growth(col: str) -> str:
    return (f"coalesce(avg({col} / prev_{col} - 1), 'nan'::double)")


# DuckDB statements of the label queries (as_of 2024-01-15).
GROWTH_LABELS_SQL = f"""
WITH {_sql_label_base(["revenue", "net_income"])},
pairs AS (SELECT *, lag(revenue) OVER (PARTITION BY ticker ORDER BY year) AS prev_revenue,
                    lag(net_income) OVER (PARTITION BY ticker ORDER BY year) AS prev_net_income
          FROM win),
g AS (SELECT ticker, {_sql_growth("revenue")} AS rg, {_sql_growth("net_income")} AS ng
      FROM pairs GROUP BY ticker)
SELECT t.ticker,
  CASE WHEN isfinite(rg) THEN rg END AS revenue_growth,
  CASE WHEN rg > 0.05 AND NOT isnan(rg) THEN 'SIM'
       WHEN rg BETWEEN -0.05 AND 0.05 THEN 'ESTABILIDADE' ELSE 'NAO' END AS revenue_label,
  CASE WHEN isfinite(ng) THEN ng END AS net_income_growth,
  CASE WHEN ng > 0.05 AND NOT isnan(ng) THEN 'SIM'
       WHEN ng BETWEEN -0.05 AND 0.05 THEN 'ESTABILIDADE' ELSE 'NAO' END AS net_income_label
FROM tick t LEFT JOIN g USING (ticker)
"""

PROFITABILITY_LABELS_SQL = f"""
WITH {_sql_label_base(["roe", "roic", "net_margin"])},
pairs AS (SELECT *, lag(roe) OVER (PARTITION BY ticker ORDER BY year) AS prev_roe,
                    lag(roic) OVER (PARTITION BY ticker ORDER BY year) AS prev_roic,
                    lag(net_margin) OVER (PARTITION BY ticker ORDER BY year) AS prev_net_margin
          FROM win),
g AS (SELECT ticker, avg(roe) AS m1, {_sql_growth("roe")} AS g1, avg(roic) AS m2,
             {_sql_growth("roic")} AS g2, avg(net_margin) AS m3, {_sql_growth("net_margin")} AS g3
      FROM pairs GROUP BY ticker)
SELECT t.ticker,
  CASE WHEN isfinite(m1) THEN m1 END AS roe_mean,
  CASE WHEN m1 > 0.15 AND NOT isnan(m1) AND g1 > 0 AND NOT isnan(g1) THEN 'SIM'
       WHEN m1 > 0.15 AND NOT isnan(m1) AND g1 <= 0 THEN 'ESTABILIDADE' ELSE 'NAO' END AS roe_label,
  CASE WHEN isfinite(m2) THEN m2 END AS roic_mean,
  CASE WHEN m2 > 0.15 AND NOT isnan(m2) AND g2 > 0 AND NOT isnan(g2) THEN 'SIM'
       WHEN m2 > 0.15 AND NOT isnan(m2) AND g2 <= 0 THEN 'ESTABILIDADE' ELSE 'NAO' END AS roic_label,
  CASE WHEN isfinite(m3) THEN m3 END AS net_margin_mean,
  CASE WHEN m3 > 0.15 AND NOT isnan(m3) AND g3 > 0 AND NOT isnan(g3) THEN 'SIM'
       WHEN m3 > 0.15 AND NOT isnan(m3) AND g3 <= 0 THEN 'ESTABILIDADE' ELSE 'NAO' END AS net_margin_label
FROM tick t LEFT JOIN g USING (ticker)
"""

LIQUIDITY_LABEL_SQL = f"""
WITH {_sql_label_base(["current_ratio"])},
g AS (SELECT ticker, avg(current_ratio) AS m FROM win GROUP BY ticker)
SELECT t.ticker, m AS current_ratio_mean,
       CASE WHEN m >= 1.5 AND NOT isnan(m) THEN 'SIM' ELSE 'NAO' END AS current_ratio_label
FROM tick t LEFT JOIN g USING (ticker)
"""

VALUATION_LABELS_SQL = f"""
WITH {_sql_label_base(["price_to_book", "ev_ebit"])},
g AS (SELECT ticker, avg(price_to_book) AS pb, avg(ev_ebit) AS ee FROM win GROUP BY ticker)
SELECT t.ticker, pb AS price_to_book_mean,
       CASE WHEN pb <= 1.0 THEN 'SIM' ELSE 'NAO' END AS price_to_book_label,
       ee AS ev_ebit_mean,
       CASE WHEN ee < 10 THEN 'SIM' ELSE 'NAO' END AS ev_ebit_label
FROM tick t LEFT JOIN g USING (ticker)
"""

LEVERAGE_LABELS_SQL = f"""
WITH {_sql_label_base(["net_debt", "ebit", "equity"])},
r AS (SELECT ticker, year, net_debt / ebit AS r1, net_debt / equity AS r2 FROM win),
pairs AS (SELECT *, lag(r1) OVER (PARTITION BY ticker ORDER BY year) AS prev_r1,
                    lag(r2) OVER (PARTITION BY ticker ORDER BY year) AS prev_r2 FROM r),
g AS (SELECT ticker, {_sql_growth("r1")} AS s1, {_sql_growth("r2")} AS s2 FROM pairs GROUP BY ticker)
SELECT t.ticker,
  CASE WHEN isfinite(s1) THEN s1 END AS debt_to_ebit_stat,
  CASE WHEN s1 <= 3 AND NOT isnan(s1) THEN 'SIM' ELSE 'NAO' END AS debt_to_ebit_label,
  CASE WHEN isfinite(s2) THEN s2 END AS debt_to_equity_stat,
  CASE WHEN s2 <= 1.5 AND NOT isnan(s2) THEN 'SIM' ELSE 'NAO' END AS debt_to_equity_label
FROM tick t LEFT JOIN g USING (ticker)
"""

EARNINGS_YIELD_LABEL_SQL = f"""
WITH {_sql_label_base(["ebit"])},
g AS (SELECT ticker, avg(ebit) AS m FROM win GROUP BY ticker),
y AS (SELECT t.ticker, 100 * g.m / l.ev AS ey
      FROM tick t LEFT JOIN g USING (ticker) LEFT JOIN listings l ON l.ticker = t.ticker)
SELECT ticker, CASE WHEN isfinite(ey) THEN ey END AS earnings_yield,
       CASE WHEN ey >= 10 AND NOT isnan(ey) THEN 'SIM' ELSE 'NAO' END AS earnings_yield_label
FROM y
"""

LEVERAGE_RATIOS_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY {LATEST_LOAD_ORDER}) AS rn
    FROM accounts) WHERE rn = 1),
r AS (SELECT ticker, year, coalesce(net_debt, 0) / coalesce(ebit, 0) AS a,
             coalesce(net_debt, 0) / coalesce(equity, 0) AS b FROM cur)
SELECT ticker, year, CASE WHEN isfinite(a) THEN a END AS debt_to_ebit,
       CASE WHEN isfinite(b) THEN b END AS debt_to_equity
FROM r
"""


def _metric_means_sql() -> str:
    from ..tables import METRICS
    from .accounts import CURRENT_ACCOUNTS_CTE
    return f"""
WITH {CURRENT_ACCOUNTS_CTE},
long AS (SELECT * FROM cur UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(METRICS)})))
SELECT ticker, metric,
       avg(CASE WHEN year BETWEEN 2019 AND 2024 THEN coalesce(value, 0) END) AS window_mean,
       avg(value) AS history_mean
FROM long GROUP BY ticker, metric
"""


METRIC_MEANS_SQL = _metric_means_sql()
