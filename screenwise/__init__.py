"""screenwise: equity screening on Spark.

Turns stored financial pages, quote ticks, payment records and annual accounts
into typed tables; labels each company on growth, profitability, liquidity,
leverage and valuation; ranks companies by earnings yield and return on
invested capital; applies a rule-based buy screen; and forecasts, backtests and
models many series at once.  Every operator takes and returns DataFrames, so
the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
