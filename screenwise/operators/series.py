"""Checks and repairs on each company's yearly series.

A series is one ticker's current accounts ordered by year.  Per-ticker checks
gather the series into an array (bounded by the number of calendar years);
per-(ticker, metric) repairs use windows partitioned by (ticker, metric).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import METRICS, NO, YES
from .accounts import as_of_year, full_series, unpivot_metrics, LATEST_LOAD_ORDER
from .labels import pair_values

ENRICHMENT_FIELDS = ["costs", "gross_profit", "net_debt", "gross_margin", "ebitda_margin", "roic"]


def revenue_never_falls(current: DataFrame, metric: str = "revenue") -> DataFrame:
    """SIM when the non-NULL values never decrease year to year; NAO with no values."""
    s = F.filter(F.col("s"), lambda x: x[metric].isNotNull())
    falls = F.exists(pair_values(s, lambda cur, prev: cur[metric] < prev[metric]), lambda b: b)
    return full_series(current, [metric]).select(
        "ticker", F.when((F.size(s) > 0) & ~falls, YES).otherwise(NO).alias("label"))


def roic_moving_floor(current: DataFrame, window: int = 3, floor: float = 0.15) -> DataFrame:
    """SIM when every mean of the ``window`` preceding years' ROIC (as a fraction) reaches ``floor``.

    NULL counts as 0; with ``window`` rows or fewer the check passes; a series
    with no ROIC at all is NAO.
    """
    s = F.transform(F.col("s"), lambda x: F.coalesce(x["roic"], F.lit(0.0)) / 100.0)
    n = F.size(F.col("s"))
    idx = F.sequence(F.lit(window + 1), F.greatest(n, F.lit(window + 1)))
    means = F.transform(F.filter(idx, lambda i: i <= n), lambda i: F.aggregate(
        F.slice(s, i - window, window), F.lit(0.0), lambda a, v: a + v) / window)
    all_null = ~F.exists(F.col("s"), lambda x: x["roic"].isNotNull())
    ok = F.forall(means, lambda m: m >= floor)
    return full_series(current, ["roic"]).select(
        "ticker", F.when(~all_null & ok, YES).otherwise(NO).alias("label"))


def roic_consistency(current: DataFrame, floor: float = 15.0, max_bad: int = 3, latest: int = 3) -> DataFrame:
    """Pass with at most ``max_bad`` years below ``floor`` and none among the ``latest`` rows."""
    s = F.col("s")
    n = F.size(s)
    bad = F.size(F.filter(s, lambda x: x["roic"] < floor)).cast("int")
    tail = F.slice(s, F.greatest(n - (latest - 1), F.lit(1)), latest)
    tail_bad = F.exists(tail, lambda x: F.coalesce(x["roic"] < floor, F.lit(False)))
    return full_series(current, ["roic"]).select(
        "ticker", bad.alias("bad_years"), ((bad <= max_bad) & ~tail_bad).alias("passes"))


def impute_series_mean(current: DataFrame, metrics) -> DataFrame:
    """Fill NULLs with the mean of the same (ticker, metric) series."""
    w = Window.partitionBy("ticker", "metric")
    return unpivot_metrics(current, metrics).select(
        "ticker", "year", "metric",
        F.coalesce("value", F.avg("value").over(w)).alias("filled"),
        F.col("value").isNull().alias("imputed"))


def interpolate_series(current: DataFrame, metrics) -> DataFrame:
    """Linear interpolation over row position; trailing gaps repeat the last value."""
    long = unpivot_metrics(current, metrics)
    order = Window.partitionBy("ticker", "metric").orderBy("year")
    long = long.withColumn("_p", F.row_number().over(order))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    known = F.struct("_p", "value")
    prev = F.last(F.when(F.col("value").isNotNull(), known), ignorenulls=True).over(before)
    nxt = F.first(F.when(F.col("value").isNotNull(), known), ignorenulls=True).over(after)
    long = long.withColumn("_a", prev).withColumn("_b", nxt)
    a, b = F.col("_a"), F.col("_b")
    interp = a["value"] + (b["value"] - a["value"]) * (F.col("_p") - a["_p"]) / (b["_p"] - a["_p"])
    value = (F.when(F.col("value").isNotNull(), F.col("value"))
             .when(a.isNotNull() & b.isNotNull(), interp)
             .when(a.isNotNull(), a["value"]))
    return long.select("ticker", "year", "metric", value.alias("value"))


def metric_history(current: DataFrame, metric: str = "revenue", first_n: int | None = None) -> DataFrame:
    """A metric's (year, value) history per ticker in year order, optionally the first ``first_n``."""
    hist = F.transform(F.col("s"), lambda x: F.struct(x["year"].alias("year"), x[metric].alias("value")))
    if first_n is not None:
        hist = F.slice(hist, 1, first_n)
    return full_series(current, [metric]).select(
        "ticker", hist.alias("history"), F.size(hist).cast("int").alias("years"))


def eligible_series(current: DataFrame, as_of, metric: str = "revenue", rule: str = "screen") -> DataFrame:
    """Forecast gate: >= 3 window rows, >= 2 distinct values and a row for Y-1.

    ``rule="tuned"`` also needs the full history to span more than 2 years.
    """
    y = as_of_year(as_of)
    v = F.coalesce(F.col(metric), F.lit(0.0))
    inw = F.col("year").between(y - 5, y)
    agg = current.groupBy("ticker").agg(
        F.count(F.when(inw, F.lit(1))).cast("int").alias("window_rows"),
        F.count_distinct(F.when(inw, v)).cast("int").alias("distinct_values"),
        F.max(F.when(F.col("year") == y - 1, F.lit(True))).alias("_last"),
        (F.max("year") - F.min("year")).alias("_span"))
    has_last = F.coalesce(F.col("_last"), F.lit(False))
    ok = (F.col("window_rows") >= 3) & (F.col("distinct_values") >= 2) & has_last
    if rule == "tuned":
        ok = ok & (F.col("_span") > 2)
    elif rule != "screen":
        raise ValueError("rule must be 'screen' or 'tuned'")
    return agg.select("ticker", "window_rows", "distinct_values", has_last.alias("has_last_year"),
                      ok.alias("eligible"))


def enrichment_candidates(accounts: DataFrame, since: int = 2009, exclude=()) -> DataFrame:
    """Tickers with rows since ``since`` but no value in any enrichment field (every load counts)."""
    any_value = F.lit(False)
    for c in ENRICHMENT_FIELDS:
        any_value = any_value | F.col(c).isNotNull()
    out = (accounts.filter(F.col("year") >= since)
           .groupBy("ticker").agg(F.max(any_value).alias("_has"))
           .filter(~F.col("_has")).select("ticker"))
    if exclude:
        out = out.filter(~F.col("ticker").isin(*list(exclude)))
    return out


# DuckDB statements of the series queries (default parameters), used by the tests.
_CUR = f"""cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY {LATEST_LOAD_ORDER}) AS rn
    FROM accounts) WHERE rn = 1)"""

REVENUE_NEVER_FALLS_SQL = f"""
WITH {_CUR},
nn AS (SELECT ticker, revenue, lag(revenue) OVER (PARTITION BY ticker ORDER BY year) AS prev
       FROM cur WHERE revenue IS NOT NULL),
t AS (SELECT DISTINCT ticker FROM accounts),
f AS (SELECT ticker, bool_or(revenue < prev) AS falls FROM nn GROUP BY ticker)
SELECT t.ticker, CASE WHEN f.ticker IS NOT NULL AND NOT coalesce(f.falls, false) THEN 'SIM' ELSE 'NAO' END AS label
FROM t LEFT JOIN f USING (ticker)
"""

ROIC_MOVING_FLOOR_SQL = f"""
WITH {_CUR},
s AS (SELECT ticker, roic,
        row_number() OVER (PARTITION BY ticker ORDER BY year) AS pos,
        sum(coalesce(roic, 0) / 100.0) OVER (PARTITION BY ticker ORDER BY year
            ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) / 3 AS m
      FROM cur),
g AS (SELECT ticker, count(roic) AS nn, coalesce(bool_and(m >= 0.15) FILTER (WHERE pos > 3), true) AS ok
      FROM s GROUP BY ticker)
SELECT ticker, CASE WHEN nn > 0 AND ok THEN 'SIM' ELSE 'NAO' END AS label FROM g
"""

ROIC_CONSISTENCY_SQL = f"""
WITH {_CUR},
s AS (SELECT ticker, roic, row_number() OVER (PARTITION BY ticker ORDER BY year DESC) AS back FROM cur),
g AS (SELECT ticker, CAST(count(*) FILTER (WHERE roic < 15) AS INTEGER) AS bad_years,
             count(*) FILTER (WHERE roic < 15 AND back <= 3) AS tail_bad FROM s GROUP BY ticker)
SELECT ticker, bad_years, bad_years <= 3 AND tail_bad = 0 AS passes FROM g
"""

ELIGIBLE_SERIES_SQL = f"""
WITH {_CUR},
g AS (SELECT ticker,
        CAST(count(*) FILTER (WHERE year BETWEEN 2019 AND 2024) AS INTEGER) AS window_rows,
        CAST(count(DISTINCT coalesce(revenue, 0)) FILTER (WHERE year BETWEEN 2019 AND 2024) AS INTEGER)
          AS distinct_values,
        coalesce(bool_or(year = 2023), false) AS has_last_year
      FROM cur GROUP BY ticker)
SELECT *, window_rows >= 3 AND distinct_values >= 2 AND has_last_year AS eligible FROM g
"""

ENRICHMENT_CANDIDATES_SQL = f"""
SELECT ticker FROM accounts WHERE year >= 2009 GROUP BY ticker
HAVING NOT bool_or({" OR ".join(f"{c} IS NOT NULL" for c in ENRICHMENT_FIELDS)})
"""

# DuckDB statement of interpolate_series over the twenty metrics, used by the tests.
INTERPOLATE_SERIES_SQL = f"""
WITH {_CUR},
wide AS (SELECT ticker, year, {", ".join(METRICS)} FROM cur),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(METRICS)}))),
p AS (SELECT *, row_number() OVER (PARTITION BY ticker, metric ORDER BY year) AS pos FROM long),
k AS (SELECT *,
        last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER before AS pa,
        last_value(value IGNORE NULLS) OVER before AS va,
        first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER after AS pb,
        first_value(value IGNORE NULLS) OVER after AS vb
      FROM p
      WINDOW before AS (PARTITION BY ticker, metric ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             after AS (PARTITION BY ticker, metric ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT ticker, year, metric,
       CASE WHEN value IS NOT NULL THEN value
            WHEN va IS NOT NULL AND vb IS NOT NULL THEN va + (vb - va) * (pos - pa) / (pb - pa)
            WHEN va IS NOT NULL THEN va END AS value
FROM k
"""

IMPUTE_SERIES_MEAN_SQL = f"""
WITH {_CUR},
long AS (SELECT ticker, year, metric, value FROM cur
         UNPIVOT INCLUDE NULLS (value FOR metric IN (revenue, costs, gross_profit, net_income, ebitda,
           ebit, tax, gross_debt, net_debt, gross_margin, ebitda_margin, net_margin, roe, roic, equity,
           payout, ev_ebit, current_ratio, price_to_book, eps)))
SELECT ticker, year, metric, coalesce(value, avg(value) OVER (PARTITION BY ticker, metric)) AS filled,
       value IS NULL AS imputed
FROM long
"""
