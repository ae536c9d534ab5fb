"""Ticker spelling: feeds write ``abcd3.sa `` where listings write ``ABCD3``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_SUFFIX = ".SA"
# Blank characters trimmed from feed spellings: space, tab, newline, vertical tab, form feed, return
WHITESPACE = " \t\n\x0b\f\r"


def canonical_ticker(symbol) -> Column:
    """Trim, upper-case and remove one trailing ``.SA`` (any case).

    Only the suffix is removed; characters inside the ticker are never
    stripped, so ``SA3`` stays ``SA3``.  Mapping a ticker again returns it
    unchanged.
    """
    s = symbol if isinstance(symbol, Column) else F.col(symbol)
    # plain string functions, no regular expression: this runs on every tick and payment row
    t = F.upper(F.trim(s, F.lit(WHITESPACE)))
    return F.when(t.endswith(EXCHANGE_SUFFIX), t.substr(F.lit(1), F.length(t) - len(EXCHANGE_SUFFIX))).otherwise(t)


def with_suffix(ticker) -> Column:
    t = ticker if isinstance(ticker, Column) else F.col(ticker)
    return F.concat(t, F.lit(EXCHANGE_SUFFIX))
