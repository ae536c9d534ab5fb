"""Accounts rows whose figures contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_GAP = 0.02         # figures are stated to two places
LEAST_SHARE = 0.01       # of the greater of both values


def _percent(part: str, whole: str) -> Column:
    return F.try_divide(100 * F.col(part), F.col(whole))


def implied_figures() -> dict[str, Column]:
    """The figures that others of the same row imply; NULL where an operand is missing or a divisor is 0."""
    return {"gross_profit": F.col("revenue") - F.col("costs"), "gross_margin": _percent("gross_profit", "revenue"),
            "ebitda_margin": _percent("ebitda", "revenue"), "net_margin": _percent("net_income", "revenue"),
            "roe": _percent("net_income", "equity")}


def with_contradictions(current: DataFrame) -> DataFrame:
    """Add ``contradictions``: an array of (figure, stated, implied) for figures that the row itself refutes."""
    def checked(figure, implied):
        gap = F.abs(F.col(figure) - implied)
        wrong = (gap > LEAST_GAP) & (gap > LEAST_SHARE * F.greatest(F.abs(F.col(figure)), F.abs(implied)))
        return F.when(wrong, F.struct(F.lit(figure).alias("figure"), F.col(figure).alias("stated"), implied.alias("implied")))
    return current.withColumn("contradictions", F.array_compact(
        F.array(*[checked(figure, implied) for figure, implied in implied_figures().items()])))
