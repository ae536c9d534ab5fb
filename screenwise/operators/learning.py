"""Supervised models with MLlib: buy classifiers, price and revenue regressions, tuning.

Splits are a hash of (key, seed) only, so a company or a day lands on the same
side whatever the row order or partitioning.  Every model is fitted on the
training side only; test rows never influence the fit or the feature scaling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import LABEL_COLUMNS, LABEL_VALUES, NO, YES
from .features import split_side

NUMERIC_BUY_FEATURES = ["price", "fair_price", "div_last_year", "total_rank"]
REVENUE_FEATURES = ["costs", "gross_profit", "ebitda", "ebit", "tax", "equity", "gross_debt"]


def buy_rows(verdicts: DataFrame, listings: DataFrame, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Verdicts joined to listings: 33 label indicators, 4 numbers (NULL as 0), target and side."""
    ind = [F.coalesce((F.col(c) == v).cast("double"), F.lit(0.0)).alias(f"{c}_{v}")
           for c in LABEL_COLUMNS for v in LABEL_VALUES]
    v = verdicts.select("ticker", "buy", "total_rank", *LABEL_COLUMNS)
    rows = v.join(listings.select("ticker", "price", "fair_price", "div_last_year"), "ticker", "inner")
    return rows.select("ticker", "buy", *ind,
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_BUY_FEATURES],
                       (F.col("buy") == YES).cast("double").alias("label"),
                       split_side("ticker", seed, test_fraction).alias("side"))


def _feature_names():
    return [f"{c}_{v}" for c in LABEL_COLUMNS for v in LABEL_VALUES] + NUMERIC_BUY_FEATURES


def _p_yes():
    from pyspark.ml.functions import vector_to_array
    return F.get(vector_to_array(F.col("probability")), 1)


def forest_depth(feats: DataFrame, seed: int, depths=(2, 5), folds: int = 4, trees: int = 30) -> int:
    """The depth a forest deserves, by cross-validation on the training side.

    A forest has to beat the majority's share by two standard errors, which on a few dozen rows it seldom
    does; else the depth is 0 and every row gets the majority.  Of depths within one standard error of the
    best the least is taken.  ``feats`` holds ``features``, ``label`` and ``ticker``, by which the folds are dealt.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    count, bought = feats.agg(F.count("*"), F.avg("label")).first()
    forest = RandomForestClassifier(numTrees=trees, seed=seed)
    dealt = feats.withColumn("fold", F.pmod(F.xxhash64("ticker", F.lit(seed)), F.lit(folds)).cast("int"))
    checked = CrossValidator(estimator=forest, estimatorParamMaps=ParamGridBuilder().addGrid(forest.maxDepth, list(depths)).build(),
                             evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), numFolds=folds, foldCol="fold",
                             seed=seed, parallelism=folds).fit(dealt)
    best = max(checked.avgMetrics)
    error = (best * (1 - best) / count) ** 0.5
    if best - 2 * error <= max(bought, 1 - bought):
        return 0
    return next(d for d, share in zip(depths, checked.avgMetrics) if share >= best - error)


def forest_buy_classifier(rows: DataFrame, trees: int = 100, seed: int = 42, max_depth: int | None = None):
    """Random forest of ``trees`` trees; returns (test predictions, test accuracy, majority accuracy).

    Without ``max_depth`` the training side chooses it (``forest_depth``).
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    feats = VectorAssembler(inputCols=_feature_names(), outputCol="features").transform(rows)
    train, test = feats.filter("side = 'train'"), feats.filter("side = 'test'")
    depth = forest_depth(train, seed) if max_depth is None else max_depth
    model = RandomForestClassifier(numTrees=trees, seed=seed, maxDepth=depth).fit(train)
    scored = model.transform(test).select(
        "ticker", "buy", F.when(F.col("prediction") == 1.0, "SIM").otherwise("NAO").alias("prediction"),
        _p_yes().alias("probability"))
    return scored, *_accuracies(scored, train)


def neural_buy_classifier(rows: DataFrame, seed: int = 42, max_iter: int = 200):
    """Perceptron with two hidden layers of 64 on standardised features (training statistics)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    train = rows.filter("side = 'train'")
    test = rows.filter("side = 'test'")
    names = _feature_names()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(layers=[len(names), 64, 64, 2], seed=seed, maxIter=max_iter,
                                       labelCol="label"),
    ]).fit(train)
    p = _p_yes()
    scored = model.transform(test).select(
        "ticker", "buy", p.alias("probability"), F.when(p > 0.5, "SIM").otherwise("NAO").alias("decision"))
    acc, base = _accuracies(scored.withColumnRenamed("decision", "prediction"), train)
    return scored, acc, base


def _accuracies(scored: DataFrame, train: DataFrame):
    row = scored.agg(F.avg((F.col("prediction") == F.col("buy")).cast("double")).alias("a")).first()
    majority = train.groupBy("buy").count().orderBy(F.desc("count"), "buy").first()["buy"]
    base = scored.agg(F.avg((F.col("buy") == F.lit(majority)).cast("double")).alias("b")).first()
    return row["a"], base["b"]


YEARLY_BUY_FEATURES = ["revenue", "ebit", "tax", "net_debt", "ebitda_margin", "net_margin", "roic", "payout", "ev_ebit",
                       "current_ratio", "price_to_book", "eps"]


def yearly_buy_rows(training: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """One row per ticker and year of ``training_table``: features (NULL as 0), target and side.

    Share classes of one company, told by the first four characters of the ticker, stand on one side.
    """
    ind = [F.coalesce((F.col(c) == v).cast("double"), F.lit(0.0)).alias(f"{c}_{v}") for c in LABEL_COLUMNS for v in LABEL_VALUES]
    return training.select(
        "ticker", "year", "buy", *ind, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                         for c in ["total_rank", *YEARLY_BUY_FEATURES]],
        (F.col("buy") == YES).cast("double").alias("label"),
        split_side(F.substring("ticker", 1, 4), seed, test_fraction).alias("side"))


def _company_decisions(scored: DataFrame) -> DataFrame:
    """Each ticker's mean score and the decision that follows."""
    mean = scored.groupBy("ticker", "buy").agg(F.avg("score").alias("company_score"))
    return mean.withColumn("decision", F.when(F.col("company_score") > 0.5, YES).otherwise(NO))


def yearly_buy_network(rows: DataFrame, seed: int = 42, iterations=(25, 50, 100)):
    """Perceptron with two hidden layers of 64 on yearly rows; a company is decided by the mean score of its years.

    How long to train is chosen on a quarter of the training companies, which the trial networks do not
    see; the shortest training wins among equals.  Returns (scored rows of both sides, decisions per test
    ticker right, share of them with the training tickers' majority decision).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    names = [c for c in rows.columns if c not in ("ticker", "year", "buy", "label", "side")]

    def fit(part, steps):
        return Pipeline(stages=[
            VectorAssembler(inputCols=names, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            MultilayerPerceptronClassifier(layers=[len(names), 64, 64, 2], seed=seed, maxIter=steps, labelCol="label")]).fit(part)

    def right(model, part):
        decided = _company_decisions(model.transform(part).select("ticker", "buy", _p_yes().alias("score")))
        return decided.agg(F.avg((F.col("decision") == F.col("buy")).cast("double"))).first()[0] or 0.0
    train = rows.filter("side = 'train'")
    inner = split_side(F.substring("ticker", 1, 4), seed + 1, 0.25)
    learnt, checked = train.filter(inner == "train"), train.filter(inner == "test")
    steps = max(iterations, key=lambda n: (right(fit(learnt, n), checked), -n))
    model = fit(train, steps)
    scored = model.transform(rows).select("ticker", "year", "side", "buy", _p_yes().alias("score"))
    out = scored.join(_company_decisions(scored).drop("buy"), "ticker").select(
        "ticker", "year", "side", "buy", "score", "company_score", "decision")
    tickers = train.select("ticker", "buy").distinct().groupBy("buy").count().orderBy(F.desc("count"), "buy").first()
    test = out.filter("side = 'test'").select("ticker", "buy", "decision").distinct()
    row = test.agg(F.avg((F.col("decision") == F.col("buy")).cast("double")), F.avg((F.col("buy") == tickers["buy"]).cast("double"))).first()
    return out, row[0], row[1]


def calendar_price_regression(daily: DataFrame, seed: int = 42, test_fraction: float = 0.3, chosen_day=None):
    """Forest and boosted trees on (year, month, day) of one ticker's daily closes.

    Returns (per-model test predictions, {model: mae}, mae of the training
    mean, {model: price predicted for ``chosen_day``}).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    def calendar(days):
        parts = [part("day").cast("double").alias(n) for n, part in [("y", F.year), ("m", F.month), ("d", F.dayofmonth)]]
        return VectorAssembler(inputCols=["y", "m", "d"], outputCol="features").transform(days.select("*", *parts))
    feats = calendar(daily.select("day", F.col("close").alias("label"),
                                  split_side(F.col("day").cast("string"), seed, test_fraction).alias("side")))
    train, test = feats.filter("side = 'train'"), feats.filter("side = 'test'")
    wanted = None if chosen_day is None else calendar(daily.sparkSession.range(1).select(
        F.lit(str(chosen_day)).cast("date").alias("day"))).first()["features"]
    out, chosen = None, {}
    for name, est in [("forest", RandomForestRegressor(numTrees=50, maxDepth=8, seed=seed)),
                      ("boosted", GBTRegressor(maxIter=30, maxDepth=4, seed=seed))]:
        model = est.fit(train)
        if wanted is not None:
            chosen[name] = model.predict(wanted)
        pred = model.transform(test).select(F.lit(name).alias("model"), "day",
                                            F.col("label").alias("actual"), "prediction")
        out = pred if out is None else out.unionByName(pred)
    errs = out.groupBy("model").agg(F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae")).collect()
    maes = {r["model"]: r["mae"] for r in errs}
    mean = train.agg(F.avg("label")).first()[0]
    base = test.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    return out, maes, base, chosen


def revenue_rows(current: DataFrame, train_end: int = 2021, test_year: int = 2022) -> DataFrame:
    rows = current.filter(F.col("revenue").isNotNull() & (F.col("year") <= test_year))
    return rows.select("ticker", "year", F.col("revenue").cast("double").alias("label"),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in REVENUE_FEATURES],
                       F.when(F.col("year") <= train_end, "train")
                       .when(F.col("year") == test_year, "test").alias("side")).filter(F.col("side").isNotNull())


def tree_revenue_regression(rows: DataFrame, seed: int = 42):
    """One pooled forest and one boosted model predicting revenue from same-year figures."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    feats = VectorAssembler(inputCols=REVENUE_FEATURES, outputCol="features").transform(rows)
    train, test = feats.filter("side = 'train'"), feats.filter("side = 'test'")
    out = None
    for name, est in [("forest", RandomForestRegressor(numTrees=50, maxDepth=8, seed=seed)),
                      ("boosted", GBTRegressor(maxIter=30, maxDepth=4, seed=seed))]:
        pred = est.fit(train).transform(test).select(F.lit(name).alias("model"), "ticker",
                                                     F.col("label").alias("actual"), "prediction")
        out = pred if out is None else out.unionByName(pred)
    maes = {r["model"]: r["mae"] for r in
            out.groupBy("model").agg(F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae")).collect()}
    mean = train.agg(F.avg("label")).first()[0]
    base = test.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    return out, maes, base


FOREST_GRID = {"numTrees": [20, 50], "maxDepth": [4, 8]}
BOOSTED_GRID = {"maxIter": [20], "maxDepth": [3, 5]}


def tune_tree_models(rows: DataFrame, folds: int = 3, seed: int = 42, forest_grid=None,
                     boosted_grid=None) -> DataFrame:
    """Cross-validated grid search over forest and boosting settings for the revenue model.

    The grids map MLlib parameter names to the values to try.

    Folds are assigned by a hash of the ticker, so one company's years stay in
    one fold.  Returns one row per model family: chosen settings, mean CV MAE
    and the MAE of the refitted model on the test year.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    feats = VectorAssembler(inputCols=REVENUE_FEATURES, outputCol="features").transform(rows)
    feats = feats.withColumn("fold", F.pmod(F.xxhash64("ticker", F.lit(seed)), F.lit(folds)).cast("int"))
    train, test = feats.filter("side = 'train'"), feats.filter("side = 'test'")
    ev = RegressionEvaluator(metricName="mae")
    rf = RandomForestRegressor(seed=seed)
    gbt = GBTRegressor(seed=seed)

    def grid(est, settings):
        builder = ParamGridBuilder()
        for name, values in settings.items():
            builder = builder.addGrid(est.getParam(name), values)
        return builder.build()
    grids = {"forest": (rf, grid(rf, forest_grid or FOREST_GRID)),
             "boosted": (gbt, grid(gbt, boosted_grid or BOOSTED_GRID))}
    out = []
    for name, (est, settings_grid) in grids.items():
        cv = CrossValidator(estimator=est, estimatorParamMaps=settings_grid, evaluator=ev, numFolds=folds,
                            foldCol="fold", seed=seed, parallelism=4)
        model = cv.fit(train)
        best = min(range(len(settings_grid)), key=lambda i: model.avgMetrics[i])
        settings = ", ".join(f"{p.name}={v}" for p, v in sorted(settings_grid[best].items(), key=lambda kv: kv[0].name))
        test_mae = ev.evaluate(model.bestModel.transform(test))
        out.append((name, settings, float(model.avgMetrics[best]), float(test_mae)))
    return rows.sparkSession.createDataFrame(out, "model string, settings string, cv_mae double, test_mae double")
