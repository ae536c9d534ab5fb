"""Which companies are both cheap and profitable?

Ranks every company twice -- by earnings yield (100 x mean window EBIT /
enterprise value) and by ROIC quality (mean ROIC plus its mean growth over
adjacent years whose predecessor is not zero) -- and adds the two ranks.  A
lower total is better; the total is not re-ranked.

Companies with no row in the window, or with an enterprise value of exactly 0,
leave both rankings; a NULL or unknown enterprise value still takes a ROIC rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .accounts import arr_mean, window_series, LATEST_LOAD_ORDER
from .labels import mean_or_nan, pair_values
from .ranking import average_ranks

RANK_COLUMNS = ["ticker", "earnings_yield", "roic_score", "yield_rank", "roic_rank", "total_rank"]


def value_quality_scores(current: DataFrame, listings: DataFrame, as_of) -> DataFrame:
    """Per ticker: earnings yield and ROIC score, before ranking."""
    w = F.col("w")
    growth = F.filter(pair_values(w, lambda cur, prev: F.when(
        prev["roic"] != 0, cur["roic"] / prev["roic"] - 1)), lambda g: g.isNotNull())
    ev = F.col("ev")
    return (window_series(current, as_of, ["ebit", "roic"], name="w")
            .join(listings.select("ticker", "ev"), "ticker", "left")
            .filter((F.size(w) > 0) & (ev.isNull() | (ev != 0)))
            .select(
                "ticker",
                (F.lit(100.0) * arr_mean(w, "ebit") / ev).alias("earnings_yield"),
                F.when((F.size(w) >= 2) & (F.size(growth) > 0),
                       arr_mean(w, "roic") + mean_or_nan(growth)).alias("roic_score")))


def rank_scores(scores: DataFrame, rank=None) -> DataFrame:
    """Add yield_rank, roic_rank and their sum (NULL if either is missing).

    By default both columns are ranked together (``average_ranks``); ``rank``
    may name a one-column ranking such as the single-window oracle.
    """
    if rank is None:
        ranked = average_ranks(scores, [("earnings_yield", "yield_rank"), ("roic_score", "roic_rank")])
    else:
        ranked = rank(rank(scores, "earnings_yield", "yield_rank"), "roic_score", "roic_rank")
    return ranked.withColumn("total_rank", F.col("yield_rank") + F.col("roic_rank")).select(*RANK_COLUMNS)


def value_quality_rank(current: DataFrame, listings: DataFrame, as_of, rank=None) -> DataFrame:
    return rank_scores(value_quality_scores(current, listings, as_of), rank)


def ranking_report_lines(ranked: DataFrame) -> DataFrame:
    """One JSON object per ticker, keyed by the ticker, for audit."""
    body = F.struct(F.col("earnings_yield").alias("e_y"), F.col("roic_score").alias("roic_score"),
                    F.col("yield_rank").alias("rank_e_y"), F.col("roic_rank").alias("rank_roic"),
                    F.col("total_rank").alias("rank_total"))
    return ranked.select("ticker", F.to_json(F.create_map(F.col("ticker"), body),
                                             {"ignoreNullFields": "false"}).alias("line"))


# DuckDB statement of the ranking (as_of 2024-01-15: window 2019..2024), used by the tests.
VALUE_QUALITY_RANK_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY {LATEST_LOAD_ORDER}) AS rn
    FROM accounts) WHERE rn = 1),
win AS (
  SELECT ticker, year, coalesce(ebit, 0) AS ebit, coalesce(roic, 0) AS roic,
         lag(coalesce(roic, 0)) OVER (PARTITION BY ticker ORDER BY year) AS prev
  FROM cur WHERE year BETWEEN 2019 AND 2024),
agg AS (
  SELECT ticker, count(*) AS n, avg(ebit) AS m_ebit, avg(roic) AS m_roic,
         avg(CASE WHEN prev IS NOT NULL AND prev <> 0 THEN roic / prev - 1 END) AS g
  FROM win GROUP BY ticker),
sc AS (
  SELECT a.ticker, 100 * a.m_ebit / l.ev AS earnings_yield,
         CASE WHEN a.n >= 2 AND a.g IS NOT NULL THEN a.m_roic + a.g END AS roic_score
  FROM agg a LEFT JOIN listings l ON a.ticker = l.ticker
  WHERE l.ev IS NULL OR l.ev <> 0),
r AS (
  SELECT *,
    CASE WHEN earnings_yield IS NOT NULL THEN
      rank() OVER (PARTITION BY earnings_yield IS NULL ORDER BY earnings_yield DESC)
      + (count(*) OVER (PARTITION BY earnings_yield) - 1) / 2.0 END AS yield_rank,
    CASE WHEN roic_score IS NOT NULL THEN
      rank() OVER (PARTITION BY roic_score IS NULL ORDER BY roic_score DESC)
      + (count(*) OVER (PARTITION BY roic_score) - 1) / 2.0 END AS roic_rank
  FROM sc)
SELECT ticker, earnings_yield, roic_score, yield_rank, roic_rank, yield_rank + roic_rank AS total_rank
FROM r
"""
