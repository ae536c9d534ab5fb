"""Current accounts and per-company yearly series.

The accounts table holds every load: exact copies and later reloads with
revised figures.  ``current_accounts`` keeps one row per (ticker, year), the
latest load winning.  It groups on (ticker, year), so partial aggregation
collapses copies before the shuffle and no single ticker's reloads meet in one
task.

Per-company statistics then work on each ticker's year-ordered series.  After
deduplication a ticker has at most one row per calendar year, so a series is
bounded by the span of years, never by the size of the table; collecting it
into an array is safe, and summing it in year order makes share classes with
equal figures produce bit-identical statistics (they tie in rankings).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import METRICS

MISSING_MARKER = -1.0

# Metrics that the first load of a company always fills: the marker stands for an absent figure.
FIRST_LOAD_METRICS = ["revenue", "net_income", "ebitda", "ebit", "tax", "gross_debt", "net_margin", "roe", "equity",
                      "payout"]


def as_of_year(as_of) -> int:
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of[:10])
    return as_of.year


def current_accounts(accounts: DataFrame, columns=None, sentinel_to_null: bool = False,
                     prefer: str | None = None) -> DataFrame:
    """One row per (ticker, year): the row with the greatest ``loaded_at``.

    ``columns`` limits the metrics carried (column pruning reaches the scan).
    Rows sharing the latest ``loaded_at`` are resolved deterministically by
    their values.  With ``sentinel_to_null`` the missing marker -1 becomes NULL.
    ``prefer`` names a number that goes before the load time: greater wins.
    """
    cols = list(METRICS if columns is None else columns)
    order = [F.col(prefer)] if prefer else []
    latest = F.max(F.struct(*order, F.col("loaded_at"), *[F.col(c) for c in cols])).alias("_r")
    out = (accounts.groupBy("ticker", "year").agg(latest)
           .select("ticker", "year", *[F.col(f"_r.{c}").alias(c) for c in cols],
                   F.col("_r.loaded_at").alias("loaded_at")))
    if sentinel_to_null:
        out = out.select("ticker", "year",
                         *[F.when(F.col(c) == MISSING_MARKER, None).otherwise(F.col(c)).alias(c)
                           for c in cols], "loaded_at")
    return out


def mark_missing(accounts: DataFrame, columns=FIRST_LOAD_METRICS) -> DataFrame:
    """Absent figures of a first load become the missing marker -1."""
    return accounts.select(*[F.coalesce(F.col(c), F.lit(MISSING_MARKER)).alias(c) if c in columns else F.col(c)
                             for c in accounts.columns])


def dropped_load_count(accounts: DataFrame) -> DataFrame:
    """How many stored rows the current view drops (older loads and copies)."""
    return accounts.groupBy().agg(
        (F.count(F.lit(1)) - F.count_distinct("ticker", "year")).alias("dropped_rows"))


def unpivot_metrics(current: DataFrame, columns=None, value_name: str = "value") -> DataFrame:
    """Wide accounts to long rows (ticker, year, metric, value)."""
    cols = list(METRICS if columns is None else columns)
    return current.unpivot(["ticker", "year"], cols, "metric", value_name)


def in_window(as_of, years: int = 5) -> Column:
    """Years ``Y-years .. Y`` inclusive, Y = year(as_of): "5 years" spans six calendar years."""
    y = as_of_year(as_of)
    return F.col("year").between(y - years, y)


def window_series(current: DataFrame, as_of, columns, years: int = 5,
                  zero_fill: bool = True, name: str = "w") -> DataFrame:
    """Per ticker, the year-ordered array of the window's rows.

    Every ticker of ``current`` gets a row; a ticker with no row in the window
    gets an empty array.  With ``zero_fill`` NULL metrics become 0 (the
    missing marker -1 stays a value).
    """
    def val(c):
        return F.coalesce(F.col(c), F.lit(0.0)) if zero_fill else F.col(c)
    item = F.struct(F.col("year").alias("year"), *[val(c).alias(c) for c in columns])
    return current.groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.when(in_window(as_of, years), item))).alias(name))


def full_series(current: DataFrame, columns, name: str = "s") -> DataFrame:
    """Per ticker, the year-ordered array of all its rows (values as stored)."""
    item = F.struct(F.col("year").alias("year"), *[F.col(c).alias(c) for c in columns])
    return current.groupBy("ticker").agg(F.array_sort(F.collect_list(item)).alias(name))


def arr_sum(arr: Column, field: str) -> Column:
    """Left-to-right sum of one field over a year-ordered array."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x[field])


def arr_mean(arr: Column, field: str) -> Column:
    """Mean of one field, NULL for an empty array; NaN and infinities propagate."""
    return F.when(F.size(arr) > 0, arr_sum(arr, field) / F.size(arr))


# Order of the loads of one (ticker, year) in the DuckDB statements: the latest load first, and
# among loads sharing it the one whose figures compare greatest in column order (NULL lowest),
# the same row ``current_accounts`` keeps when it carries every metric.
LATEST_LOAD_ORDER = "loaded_at DESC, " + ", ".join(f"{m} DESC NULLS LAST" for m in METRICS)

# DuckDB statement of the current accounts: the CTE the other statements start from.
CURRENT_ACCOUNTS_CTE = f"""cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY {LATEST_LOAD_ORDER}) AS rn
    FROM accounts) WHERE rn = 1)"""

# DuckDB statement of accounts_current with the -1 marker turned into NULL.
ACCOUNTS_CURRENT_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE}
SELECT ticker, year, {", ".join(f"CASE WHEN {m} = -1 THEN NULL ELSE {m} END AS {m}" for m in METRICS)},
       loaded_at
FROM cur
"""
