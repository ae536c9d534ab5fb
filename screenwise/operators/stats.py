"""Cross-company statistics: correlations, scaling and forecast errors.

The correlation matrix is one aggregation over all company-years: every pair's
covariance and both deviations come from a single partially aggregated pass,
and the (var1, var2, r) rows are produced from that one result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .accounts import unpivot_metrics, LATEST_LOAD_ORDER


def correlation_matrix(current: DataFrame, metrics) -> DataFrame:
    """Pearson r for every ordered pair of year and the metrics (NULL read as 0).

    MLlib's ``Correlation`` aggregates the rows in one distributed pass; only
    the (variables x variables) matrix reaches the driver.  A constant
    variable gives NULL; the diagonal is 1 otherwise.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation
    names = ["year"] + list(metrics)
    vals = current.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])
    vec = VectorAssembler(inputCols=names, outputCol="_v").transform(vals).select("_v")
    matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    spread = vals.agg(*[(F.max(c) > F.min(c)).alias(c) for c in names]).first()
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            r = None
            if spread[a] and spread[b]:
                r = 1.0 if i == j else float(matrix[i][j])
                if r != r:
                    r = None
            rows.append((a, b, r))
    return current.sparkSession.createDataFrame(rows, "var1 string, var2 string, r double")


def strong_correlations(matrix: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Off-diagonal pairs with |r| above the threshold, in both orders."""
    return matrix.filter((F.col("var1") != F.col("var2")) & (F.abs("r") > threshold))


def standard_scale(current: DataFrame, metrics, train_end: int = 2020) -> DataFrame:
    """Z-scores with each metric's pooled mean and population deviation over training years.

    The statistics table has one row per metric, so joining it back is a
    broadcast of a fixed, small table.
    """
    long = unpivot_metrics(current, metrics)
    stats = (long.filter(F.col("year") <= train_end).groupBy("metric")
             .agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std")))
    z = F.when(F.col("value").isNotNull() & (F.col("_std") > 0),
               (F.col("value") - F.col("_mean")) / F.col("_std"))
    return long.join(F.broadcast(stats), "metric", "left").select("ticker", "year", "metric", z.alias("z"))


def minmax_scale(current: DataFrame, metrics, train_end: int = 2020) -> DataFrame:
    """Per (ticker, metric) 0..1 scaling from the training years; later values may fall outside."""
    long = unpivot_metrics(current, metrics)
    w = Window.partitionBy("ticker", "metric")
    train = F.when(F.col("year") <= train_end, F.col("value"))
    long = long.withColumn("_lo", F.min(train).over(w)).withColumn("_hi", F.max(train).over(w))
    scaled = F.when(F.col("value").isNotNull() & (F.col("_hi") > F.col("_lo")),
                    (F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return long.select("ticker", "year", "metric", scaled.alias("scaled"))


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """MAE, MSE, RMSE and MAPE per (model, ticker) and per model over all tickers.

    ``predictions`` has model, ticker, forecast and actual.  Both grains come
    from one rollup aggregation; the per-model rows have ticker NULL.
    """
    e = F.col("forecast") - F.col("actual")
    pct = F.when(F.col("actual") != 0, F.abs(e) / F.abs(F.col("actual")))
    return (predictions.rollup("model", "ticker")
            .agg(F.grouping("model").alias("_gm"), F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.avg(pct).alias("mape"))
            .filter(F.col("_gm") == 0)
            .select("model", "ticker", "n", "mae", "mse", F.sqrt("mse").alias("rmse"), "mape"))


# DuckDB statements of the statistics queries, used by the tests.
_CUR = f"""cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY {LATEST_LOAD_ORDER}) AS rn
    FROM accounts) WHERE rn = 1)"""

_LONG = """long AS (SELECT ticker, year, metric, value FROM cur
  UNPIVOT INCLUDE NULLS (value FOR metric IN (revenue, costs, gross_profit, net_income, ebitda,
    ebit, tax, gross_debt, net_debt, gross_margin, ebitda_margin, net_margin, roe, roic, equity,
    payout, ev_ebit, current_ratio, price_to_book, eps)))"""

STANDARD_SCALE_SQL = f"""
WITH {_CUR}, {_LONG},
s AS (SELECT metric, avg(value) AS m, stddev_pop(value) AS sd FROM long WHERE year <= 2020 GROUP BY metric)
SELECT ticker, year, metric, CASE WHEN value IS NOT NULL AND sd > 0 THEN (value - m) / sd END AS z
FROM long LEFT JOIN s USING (metric)
"""

MINMAX_SCALE_SQL = f"""
WITH {_CUR}, {_LONG},
s AS (SELECT *, min(CASE WHEN year <= 2020 THEN value END) OVER (PARTITION BY ticker, metric) AS lo,
                max(CASE WHEN year <= 2020 THEN value END) OVER (PARTITION BY ticker, metric) AS hi FROM long)
SELECT ticker, year, metric, CASE WHEN value IS NOT NULL AND hi > lo THEN (value - lo) / (hi - lo) END AS scaled
FROM s
"""
