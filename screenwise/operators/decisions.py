"""The buy decision and updates of the screen.

A stock is bought when its fair price exceeds its current price and its
favourable labels (``SIM`` or ``ESTABILIDADE``) outnumber the unfavourable ones
(``NAO``).  NULL labels abstain.  A price of 0 (a failed quote) passes the
price test; a NULL price does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import LABEL_COLUMNS, NO, STABLE, YES


def count_labels(values) -> F.Column:
    labels = F.array(*[F.col(c) for c in LABEL_COLUMNS])
    return F.size(F.filter(labels, lambda x: x.isin(*values))).cast("int")


def buy_decision(screen: DataFrame, listings: DataFrame, previous: bool = False) -> DataFrame:
    """Per screened ticker: good and bad label counts and the decision.

    With ``previous`` the screen's earlier ``buy`` also votes (the stored
    decision counts as one more label), as a re-run over a filled screen does.
    """
    return _decide(screen, listings, previous).select("ticker", "good", "bad", "buy")


def with_buy(screen: DataFrame, listings: DataFrame) -> DataFrame:
    """The screen with its ``buy`` column set, decided as in ``buy_decision``, without a self-join."""
    return _decide(screen, listings).select(*[c for c in screen.columns if c != "buy"], "buy")


def _decide(screen: DataFrame, listings: DataFrame, previous: bool = False) -> DataFrame:
    good = count_labels([YES, STABLE])
    bad = count_labels([NO])
    if previous:
        good = good + F.col("buy").isin(YES, STABLE).cast("int")
        bad = bad + (F.col("buy") == NO).cast("int")
    prices = listings.select("ticker", F.col("price").alias("_price"), F.col("fair_price").alias("_fair"))
    passes = F.coalesce(F.col("_fair") > F.col("_price"), F.lit(False)) & (F.col("good") > F.col("bad"))
    return (screen.join(prices, "ticker", "left")
            .withColumn("good", good).withColumn("bad", bad)
            .withColumn("buy", F.when(passes, YES).otherwise(NO)))


def update_columns(target: DataFrame, updates: DataFrame, columns, key: str = "ticker") -> DataFrame:
    """``UPDATE target SET columns = updates.columns WHERE key matches``.

    Matched rows take the new values, NULL included; unmatched rows are
    untouched and nothing is inserted.
    """
    new = updates.dropDuplicates([key]).select(F.col(key), F.lit(True).alias("_matched"),
                                               *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(new, key, "left")
    out = [F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
           if c in columns else F.col(c) for c in target.columns]
    return joined.select(*out)


# DuckDB statement of the buy decision, used by the tests.
BUY_DECISION_SQL = f"""
WITH v AS (
  SELECT ticker,
    {" + ".join(f"coalesce(({c} IN ('SIM', 'ESTABILIDADE'))::int, 0)" for c in LABEL_COLUMNS)} AS good,
    {" + ".join(f"coalesce(({c} = 'NAO')::int, 0)" for c in LABEL_COLUMNS)} AS bad
  FROM verdicts)
SELECT v.ticker, CAST(coalesce(good, 0) AS INTEGER) AS good, CAST(coalesce(bad, 0) AS INTEGER) AS bad,
  CASE WHEN l.fair_price > l.price AND coalesce(good, 0) > coalesce(bad, 0) THEN 'SIM' ELSE 'NAO' END AS buy
FROM v LEFT JOIN listings l USING (ticker)
"""
