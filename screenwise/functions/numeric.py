"""Column helpers for IEEE arithmetic under ANSI mode, rounding and locale numbers.

Spark's ANSI mode raises on ``x / 0``.  The screening rules need IEEE results
instead (``x / 0`` is +-infinity, ``0 / 0`` is NaN) and need comparisons in which
NaN never passes, whereas Spark orders NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def null_double() -> Column:
    return F.lit(None).cast("double")


def ieee_div(a, b) -> Column:
    """``a / b`` with IEEE semantics: +-inf for x/0, NaN for 0/0 or NaN/0; NULL stays NULL."""
    a, b = _c(a), _c(b)
    return (
        F.when(a.isNull() | b.isNull(), null_double())
        .when(b == 0,
              F.when(F.isnan(a) | (a == 0), F.lit(NAN))
              .when(a > 0, F.lit(INF))
              .otherwise(F.lit(-INF)))
        .otherwise(a / b)
    )


def is_finite(c) -> Column:
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c) -> Column:
    """Publish a statistic: infinities and NaN become NULL."""
    c = _c(c)
    return F.when(is_finite(c), c).otherwise(null_double())


def gt(c, x) -> Column:
    """``c > x`` where NaN is false (+inf still passes)."""
    c = _c(c)
    return ~F.isnan(c) & (c > x)


def ge(c, x) -> Column:
    c = _c(c)
    return ~F.isnan(c) & (c >= x)


def le(c, x) -> Column:
    c = _c(c)
    return ~F.isnan(c) & (c <= x)


def lt(c, x) -> Column:
    c = _c(c)
    return ~F.isnan(c) & (c < x)


def round2(c) -> Column:
    """Round half-up to 2 places (on the decimal value Spark prints)."""
    return F.round(_c(c), 2)


def parse_br_number(text) -> Column:
    """Parse a Brazilian-formatted number: ``1.234,56`` -> 1234.56, ``(3,20)`` -> -3.2.

    Thousands dots are dropped and the comma is the decimal sign.  Returns NULL
    for empty text or text that is still not a number.
    """
    t = F.trim(_c(text))
    neg = t.rlike(r"^\(.*\)$")
    core = F.regexp_replace(t, r"^\((.*)\)$", "$1")
    core = F.regexp_replace(F.regexp_replace(core, r"\.", ""), ",", ".")
    core = F.regexp_replace(core, r"\s+", "")
    value = core.try_cast("double")
    value = F.when(core.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), value)
    return F.when(neg, -value).otherwise(value)
