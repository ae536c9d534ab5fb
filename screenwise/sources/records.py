"""Positional records: each year maps to fourteen strings in a fixed order.

The order of the fourteen positions (as they are stored):
revenue, costs, gross_profit, net_income, ebitda, ebit, tax, gross_debt,
net_debt, gross_margin, ebitda_margin, net_margin, roe, roic.

An empty string is NULL; a value with a dot or a comma is a Brazilian-format
number (``1.234,5``); other text is cast directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIONAL_FIELDS = ["revenue", "costs", "gross_profit", "net_income", "ebitda", "ebit", "tax",
                     "gross_debt", "net_debt", "gross_margin", "ebitda_margin", "net_margin", "roe", "roic"]


def positional_value(text) -> F.Column:
    t = F.trim(text)
    br = F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
    parsed = F.when(t.contains(".") | t.contains(","), br.try_cast("double")).otherwise(t.try_cast("double"))
    return F.when((t == "") | t.isNull(), F.lit(None).cast("double")).otherwise(parsed)


def expand_positional_records(records: DataFrame) -> DataFrame:
    """(ticker, years MAP<year, ARRAY<14 strings>>) to one typed row per (ticker, year)."""
    rows = records.select("ticker", F.explode("years").alias("year", "vals"))
    return rows.select("ticker", F.col("year").cast("int").alias("year"),
                       *[positional_value(F.get("vals", i)).alias(name)
                         for i, name in enumerate(POSITIONAL_FIELDS)])
