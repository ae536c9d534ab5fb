"""Comparison of forecasting models on one year's revenue, and their stack.

Trees read a company's other figures of the same year; series models read its
earlier revenues.  The stack weighs all of them by how well they predicted
earlier years, each of those predicted by models that had seen only the years
before it.  So the stack learns from forecasts, never from fits, and nothing of
the compared year or of later ones reaches a prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .forecast import arima_forecast, holdout_backtest

COMPARED_FEATURES = ["net_income", "ebitda", "ebit", "net_margin", "roe", "equity", "payout"]
MODELS = ["forest", "boosting", "arima", "smoothing", "trend"]
MIN_TRAIN = 4


def predict_year(current: DataFrame, year: int, seed: int = 42) -> DataFrame:
    """``ticker``, ``actual`` and one column per model for every company with enough earlier revenues.

    ``current`` holds one row per ticker and year.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    known = current.filter(F.col("revenue").isNotNull() & (F.col("year") <= year))
    rows = VectorAssembler(inputCols=COMPARED_FEATURES, outputCol="features").transform(known.select(
        "ticker", "year", F.col("revenue").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in COMPARED_FEATURES]))
    train, test = rows.filter(F.col("year") < year), rows.filter(F.col("year") == year).select("ticker", "features")
    series = holdout_backtest(current, test_year=year, min_train=MIN_TRAIN)
    out = series.groupBy("ticker").pivot("model", ["smoothing", "trend"]).agg(F.first("forecast")).join(
        series.select("ticker", "actual").distinct(), "ticker")
    ahead = arima_forecast(current, "revenue", 1, year - 1).filter("kind = 'forecast'").select("ticker", F.col("value").alias("arima"))
    out = out.join(ahead, "ticker")
    for name, trees in {"forest": RandomForestRegressor(numTrees=50, maxDepth=8, seed=seed),
                        "boosting": GBTRegressor(maxIter=20, maxDepth=4, seed=seed)}.items():
        out = out.join(trees.fit(train).transform(test).select("ticker", F.col("prediction").alias(name)), "ticker")
    return out.select("ticker", "actual", *MODELS)


def stack_predictions(earlier: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``stacked`` to ``wanted``: the linear blend, with intercept, that suits the ``earlier`` predictions.

    The loss grows linearly beyond usual errors, so a few very large companies do not set the weights.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    scale = earlier.agg(F.avg(F.abs("actual"))).first()[0] or 1.0      # revenues near 1 suit the solver
    scaled = lambda df: df.select("ticker", (F.col("actual") / scale).alias("label"), *[(F.col(m) / scale).alias(m) for m in MODELS])
    model = Pipeline(stages=[VectorAssembler(inputCols=MODELS, outputCol="features"),
                             LinearRegression(loss="huber", regParam=1e-3, maxIter=200)]).fit(scaled(earlier))
    blended = model.transform(scaled(wanted)).select("ticker", (F.col("prediction") * scale).alias("stacked"))
    return wanted.join(blended, "ticker")


def comparable(current: DataFrame, year: int) -> DataFrame:
    """Tickers with a revenue in ``year``, enough earlier ones and more than one distinct value."""
    return (current.filter(F.col("revenue").isNotNull()).groupBy("ticker")
            .agg(F.max(F.col("year") == year).alias("present"), F.count_if(F.col("year") < year).alias("earlier"),
                 (F.max("revenue") > F.min("revenue")).alias("varied"))
            .filter(F.col("present") & F.col("varied") & (F.col("earlier") >= MIN_TRAIN)).select("ticker"))


def model_errors(predictions: DataFrame) -> DataFrame:
    """Mean absolute error and root mean squared error of each model over all companies."""
    long = predictions.unpivot(["ticker", "actual"], [*MODELS, "stacked"], "model", "predicted")
    gap = F.col("predicted") - F.col("actual")
    return long.groupBy("model").agg(F.avg(F.abs(gap)).alias("mae"), F.sqrt(F.avg(gap * gap)).alias("rmse"))
