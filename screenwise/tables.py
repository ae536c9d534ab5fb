"""Declared schemas of the input tables and shared column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 20 annual account metrics, in table order.
METRICS = [
    "revenue", "costs", "gross_profit", "net_income", "ebitda", "ebit", "tax",
    "gross_debt", "net_debt", "gross_margin", "ebitda_margin", "net_margin",
    "roe", "roic", "equity", "payout", "ev_ebit", "current_ratio",
    "price_to_book", "eps",
]

# The 11 screening targets; each has a ``<target>_label`` column in a screen.
TARGETS = [
    "revenue", "net_income", "roe", "roic", "net_margin", "current_ratio",
    "price_to_book", "ev_ebit", "debt_to_ebit", "debt_to_equity", "earnings_yield",
]
LABEL_COLUMNS = [f"{t}_label" for t in TARGETS]

# Label values: yes, stable, no.
YES, STABLE, NO = "SIM", "ESTABILIDADE", "NAO"
LABEL_VALUES = [YES, STABLE, NO]

LISTING_NUMBERS = ["price", "ev", "market_cap", "div_last_year", "div_avg",
                   "div_total", "fair_price", "fair_price_avg"]

_D = T.DoubleType()
_S = T.StringType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "accounts": _struct(("ticker", _S), ("year", T.IntegerType()),
                        *[(m, _D) for m in METRICS], ("loaded_at", T.TimestampType())),
    "listings": _struct(("ticker", _S), ("company", _S), ("sector", _S),
                        *[(c, _D) for c in LISTING_NUMBERS], ("updated_at", T.TimestampType())),
    "fund_profiles": _struct(("ticker", _S), ("fund_name", _S), ("segment", _S),
                             ("price_to_book", _D)),
    "payouts": _struct(("symbol", _S), ("paid_at", T.TimestampType()), ("amount", _D),
                       ("kind", _S), ("source", _S)),
    "quote_ticks": _struct(("symbol", _S), ("source", _S), ("ts", T.TimestampType()),
                           ("seq", T.LongType()), ("close", _D), ("received_at", T.TimestampType())),
    "filing_pages": _struct(("ticker", _S), ("kind", _S), ("fetched_at", T.TimestampType()),
                            ("html", _S)),
    "overview_pages": _struct(("ticker", _S), ("fetched_at", T.TimestampType()), ("html", _S)),
    "ledger_entries": _struct(("stage", _S), ("ticker", _S), ("run_date", T.DateType())),
    "verdicts": _struct(("ticker", _S), *[(c, _S) for c in LABEL_COLUMNS],
                        ("total_rank", _D), ("buy", _S), ("decided_on", T.DateType())),
    "advice_notes": _struct(("ticker", _S), ("noted_on", T.DateType()), ("target", _S),
                            ("note", _S)),
    "metric_aliases": _struct(("alias", _S), ("metric", _S), ("priority", T.IntegerType())),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_dir>/<name>.parquet`` with its declared schema.

    Reads are lazy: a later ``select`` and ``filter`` reach the Parquet scan as
    column pruning and pushed filters.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
