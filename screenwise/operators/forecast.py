"""Forecasting every company's yearly series at once.

One Spark job covers all series: each ticker's non-NULL yearly values are
gathered into a year-ordered array (bounded by the number of calendar years)
and the models are array expressions evaluated in the JVM:

* simple exponential smoothing (level_1 = v_1; fit_t = level_(t-1); flat forecast),
* an ordinary least-squares line on the real year (centred, two-pass),
* their stack, fitted per series by least squares with a minimum-norm fallback,
* ARIMA(1,1,1) by conditional sum of squares over a (phi, theta) grid,
* rolling-origin and expanding-window validation, holdout backtests and votes.

Only the least-squares stack and the autoregressive signal solve small linear
systems per series in a grouped pandas function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..tables import METRICS, NO, STABLE, YES
from .accounts import LATEST_LOAD_ORDER, as_of_year, full_series

ALPHA = 0.2
ALPHA_GRID = [i / 10 for i in range(1, 10)]


# ---------------------------------------------------------------- series and array models

def yearly_series(current: DataFrame, metric: str, last_year: int | None = None,
                  before_year: int | None = None) -> DataFrame:
    """Per accounts ticker: ``s`` = year-ordered non-NULL (year, value) pairs (may be empty)."""
    cond = F.col(metric).isNotNull()
    if last_year is not None:
        cond = cond & (F.col("year") <= last_year)
    if before_year is not None:
        cond = cond & (F.col("year") < before_year)
    item = F.struct(F.col("year").alias("year"), F.col(metric).cast("double").alias("value"))
    return current.groupBy("ticker").agg(F.array_sort(F.collect_list(F.when(cond, item))).alias("s"))


def metric_series(current: DataFrame, metrics=None, last_year: int | None = None) -> DataFrame:
    """Per (ticker, metric): ``s`` = year-ordered non-NULL (year, value) pairs, all metrics from one grouping."""
    metrics = list(METRICS if metrics is None else metrics)
    rows = current if last_year is None else current.filter(F.col("year") <= last_year)

    def series(metric):
        known = F.filter("s", lambda p: p[metric].isNotNull())
        return F.struct(F.lit(metric).alias("metric"), F.transform(
            known, lambda p: ns(year=p["year"], value=p[metric].cast("double"))).alias("s"))
    return full_series(rows, metrics).select("ticker", F.inline(F.array(*[series(m) for m in metrics])))


def ns(**fields) -> Column:
    """A struct with explicit field names (aliases are not kept inside nested lambdas)."""
    args = []
    for k, v in fields.items():
        args += [F.lit(k), v if isinstance(v, Column) else F.lit(v)]
    return F.named_struct(*args)


def last_of(arr) -> Column:
    """Last element of an array, NULL when it is empty."""
    a = arr if isinstance(arr, Column) else F.col(arr)
    return F.get(a, F.size(a) - 1)


def values_of(s: Column) -> Column:
    return F.transform(s, lambda x: x["value"])


def ensemble_mean(forecasts, skip_missing: bool = False) -> Column:
    """Mean of several models' forecasts.

    A missing (NULL) forecast makes the mean missing; with ``skip_missing`` the mean is taken over the
    others, and is missing only when all are.
    """
    def add(acc, x):
        added = ns(total=acc["total"] + x, n=acc["n"] + 1)
        return F.when(x.isNull(), acc).otherwise(added) if skip_missing else added
    return F.aggregate(F.array(*forecasts), ns(total=F.lit(0.0), n=F.lit(0)), add,
                       lambda acc: F.when(acc["n"] > 0, acc["total"] / acc["n"]))


def ses(values: Column, alpha) -> Column:
    """Struct(level, fits, sse) of exponential smoothing over a value array.

    ``level`` is level_n (the flat forecast); ``fits`` holds v_1 then
    level_(t-1); ``sse`` sums (v_t - level_(t-1))^2 for t >= 2.
    """
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    init = ns(level=F.lit(None).cast("double"), fits=F.array().cast("array<double>"), sse=F.lit(0.0))

    def step(acc, v):
        lvl = acc["level"]
        return F.when(lvl.isNull(), ns(level=v, fits=F.array(v), sse=F.lit(0.0))).otherwise(
            ns(level=a * v + (F.lit(1.0) - a) * lvl, fits=F.concat(acc["fits"], F.array(lvl)),
               sse=acc["sse"] + (v - lvl) * (v - lvl)))
    return F.aggregate(values, init, step)


def _sum(arr: Column, fn) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + fn(x))


def ols(points: Column, x: str = "year", y: str = "value") -> Column:
    """Struct(slope, intercept) of the least-squares line; slope NULL without 2 distinct x.

    One pass over the points with x measured from the first point's x, so
    the sums stay small and the result is evaluated once.  The first x rides
    in the accumulator, so the points expression is not re-read per step.
    """
    init = ns(x0=F.get(points, 0)[x].cast("double"), n=F.lit(0.0), sx=F.lit(0.0), sy=F.lit(0.0),
              sxx=F.lit(0.0), sxy=F.lit(0.0))

    def step(acc, p):
        dx = p[x].cast("double") - acc["x0"]
        return ns(x0=acc["x0"], n=acc["n"] + 1, sx=acc["sx"] + dx, sy=acc["sy"] + p[y], sxx=acc["sxx"] + dx * dx,
                  sxy=acc["sxy"] + dx * p[y])

    def finish(acc):
        den = acc["n"] * acc["sxx"] - acc["sx"] * acc["sx"]
        slope = F.when(den > 0, (acc["n"] * acc["sxy"] - acc["sx"] * acc["sy"]) / den)
        return ns(slope=slope, intercept=(acc["sy"] - slope * acc["sx"]) / acc["n"] - slope * acc["x0"])
    return F.aggregate(points, init, step, finish)


def line_at(fit: Column, x) -> Column:
    xc = x if isinstance(x, Column) else F.lit(x)
    return fit["intercept"] + fit["slope"] * xc.cast("double")


def _future_years(last_year_col: Column, horizon: int) -> Column:
    return F.sequence(last_year_col + 1, last_year_col + horizon)


def _with_models(series: DataFrame, alpha: float = ALPHA) -> DataFrame:
    s = F.col("s")
    return (series.withColumn("_ses", ses(values_of(s), alpha))
            .withColumn("_ols", ols(s))
            .withColumn("_n", F.size(s))
            .withColumn("_last_year", last_of(s)["year"])
            .withColumn("_last", last_of(s)["value"]))


# ---------------------------------------------------------------- single models

def trend_direction(current: DataFrame, metric: str = "revenue", last_year: int = 2023) -> DataFrame:
    """SIM when the least-squares slope of value on year is positive."""
    fit = ols(F.col("s"))
    return yearly_series(current, metric, last_year).select(
        "ticker", fit["slope"].alias("slope"),
        F.when(F.coalesce(fit["slope"] > 0, F.lit(False)), YES).otherwise(NO).alias("label"))


def smooth_forecast(current: DataFrame, metric: str = "revenue", alpha: float = ALPHA,
                    horizon: int = 1, last_year: int = 2023) -> DataFrame:
    """Fitted values ('fit') and flat forecasts ('forecast') of exponential smoothing."""
    m = _with_models(yearly_series(current, metric, last_year), alpha).filter(F.col("_n") > 0)
    fits = m.select("ticker", F.inline(F.arrays_zip(
        F.transform("s", lambda x: x["year"]).alias("year"), F.col("_ses.fits").alias("value"))))
    fits = fits.select("ticker", "year", F.lit("fit").alias("kind"), "value")
    fc = m.select("ticker", F.explode(_future_years(F.col("_last_year"), horizon)).alias("year"),
                  F.lit("forecast").alias("kind"), F.col("_ses.level").alias("value"))
    return fits.unionByName(fc)


def smooth_forecast_fitted(current: DataFrame, metric: str = "revenue", horizon: int = 1,
                           last_year: int = 2023, alphas=ALPHA_GRID) -> DataFrame:
    """Smoothing weight chosen per series by least one-step squared error (ties: smaller alpha)."""
    grid = F.array(*[F.lit(float(a)) for a in alphas])
    s = F.col("s")
    cands = F.transform(grid, lambda a: ns(sse=ses(values_of(s), a)["sse"], alpha=a,
                                           level=ses(values_of(s), a)["level"]))
    best = F.element_at(F.array_sort(cands), 1)
    series = yearly_series(current, metric, last_year).filter(F.size("s") > 0)
    return series.select(
        "ticker", F.explode(_future_years(last_of(s)["year"], horizon)).alias("year"),
        best["alpha"].alias("alpha"), best["sse"].alias("sse"), best["level"].alias("forecast"))


def trend_forecast(current: DataFrame, metric: str = "revenue", horizon: int = 1,
                   last_year: int = 2023, log: bool = False) -> DataFrame:
    """Least-squares line on year: fits for series years and forecasts for the next ``horizon``."""
    series = yearly_series(current, metric, last_year)
    s = F.col("s")
    if log:
        series = series.filter(F.forall(s, lambda x: x["value"] > 0))
        pts = F.transform(s, lambda x: ns(year=x["year"], value=F.log(x["value"])))
    else:
        pts = s
    m = series.withColumn("_fit", ols(pts)).filter(F.col("_fit.slope").isNotNull())
    back = F.exp if log else (lambda c: c)
    fits = m.select("ticker", F.explode(F.transform(s, lambda x: x["year"])).alias("year"), "_fit")
    fits = fits.select("ticker", "year", F.lit("fit").alias("kind"), back(line_at(F.col("_fit"), F.col("year"))).alias("value"))
    fc = m.select("ticker", F.explode(_future_years(last_of(s)["year"], horizon)).alias("year"), "_fit")
    fc = fc.select("ticker", "year", F.lit("forecast").alias("kind"),
                   back(line_at(F.col("_fit"), F.col("year"))).alias("value"))
    return fits.unionByName(fc)


# ---------------------------------------------------------------- stacking

_STACK_FIELDS = "year int, smooth double, trend double, stacked double"


def _stack_solver(keys):
    """The per-series solves over Arrow batches, built here so they travel to workers by value."""
    def solve(batches):
        """Least squares of actuals on [1, smoothing fit, trend fit]; minimum-norm when not unique."""
        import numpy as np
        import pandas as pd
        for pdf in batches:
            stacked = []
            for v, sf, tf, s_fc, t_fc in zip(pdf["value"], pdf["s_fit"], pdf["t_fit"], pdf["s_fc"], pdf["t_fc"]):
                sf = np.asarray(sf, dtype=float)
                tf = np.asarray(tf, dtype=float)
                x = np.column_stack([np.ones(len(sf)), np.where(np.isnan(sf), 0.0, sf),
                                     np.where(np.isnan(tf), 0.0, tf)])
                w, *_ = np.linalg.lstsq(x, np.asarray(v, dtype=float), rcond=None)
                stacked.append(float(w[0] + w[1] * s_fc + w[2] * t_fc))
            yield pd.DataFrame({**{k: pdf[k] for k in keys}, "year": pdf["fc_year"].astype("int32"),
                                "smooth": pdf["s_fc"].astype(float), "trend": pdf["t_fc"].astype(float),
                                "stacked": pd.Series(stacked, dtype="float64")})
    return solve


def stack_series(series: DataFrame, keys=("ticker",), min_rows: int = 3) -> DataFrame:
    """Blend smoothing and trend of each series ``s`` by regressing its values on their in-sample fits.

    ``keys`` are the text columns naming a series; the blend forecasts the year
    after its last one.  Each series is already one row (its year-ordered
    arrays), so the small least-squares solves run over whole Arrow batches of
    series, with no regrouping and no per-group pandas frame.
    """
    m = _with_models(series).filter(F.col("_n") >= min_rows)
    fc_year = F.col("_last_year") + 1
    rows = m.select(
        *keys, values_of(F.col("s")).alias("value"), F.col("_ses.fits").alias("s_fit"),
        F.transform("s", lambda p: line_at(F.col("_ols"), p["year"])).alias("t_fit"),
        fc_year.alias("fc_year"), F.col("_ses.level").alias("s_fc"), line_at(F.col("_ols"), fc_year).alias("t_fc"))
    schema = ", ".join([*[f"{k} string" for k in keys], _STACK_FIELDS])
    return rows.mapInPandas(_stack_solver(list(keys)), schema)


def stack_forecasts(current: DataFrame, metric: str = "revenue", last_year: int = 2023,
                    min_rows: int = 3) -> DataFrame:
    """The stacked forecast of one metric per ticker for the year after its last value."""
    return stack_series(yearly_series(current, metric, last_year), min_rows=min_rows)


# ---------------------------------------------------------------- validation

def holdout_backtest(current: DataFrame, metric: str = "revenue", test_year: int = 2022,
                     min_train: int = 4, alpha: float = ALPHA) -> DataFrame:
    """Train on years before ``test_year``; smoothing, trend and their mean against the actual."""
    train = yearly_series(current, metric, before_year=test_year)
    actual = (current.filter((F.col("year") == test_year) & F.col(metric).isNotNull())
              .select("ticker", F.col(metric).cast("double").alias("actual")))
    m = _with_models(train, alpha).filter(F.col("_n") >= min_train).join(actual, "ticker")
    smooth = F.col("_ses.level")
    trend = line_at(F.col("_ols"), test_year)
    models = F.array(F.struct(F.lit("smoothing").alias("model"), smooth.alias("forecast")),
                     F.struct(F.lit("trend").alias("model"), trend.alias("forecast")),
                     F.struct(F.lit("mean").alias("model"), ensemble_mean([smooth, trend]).alias("forecast")))
    return (m.select("ticker", "actual", F.inline(models))
            .select("ticker", "model", "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("error")))


def rolling_origin_cv(current: DataFrame, metric: str = "revenue", initial: int = 3,
                      alpha: float = ALPHA) -> DataFrame:
    """One-step-ahead smoothing forecasts from every cutoff k >= initial; errors pooled per ticker."""
    m = _with_models(yearly_series(current, metric), alpha)
    n = F.col("_n")
    start = F.when((n <= initial) & (n >= 3), F.lit(2)).otherwise(F.lit(initial))
    vals = values_of(F.col("s"))
    # the fit at position k + 1 is level_k, the forecast from the first k values
    folds = F.transform(F.sequence(start + 1, F.greatest(n, start + 1)),
                        lambda i: ns(pred=F.get(F.col("_ses.fits"), i - 1), actual=F.get(vals, i - 1)))
    folds = F.filter(folds, lambda f: f["actual"].isNotNull() & (start < n))
    err = F.transform(folds, lambda f: F.abs(f["pred"] - f["actual"]))
    pct = F.filter(F.transform(folds, lambda f: F.when(f["actual"] != 0, F.abs(f["pred"] - f["actual"])
                                                      / F.abs(f["actual"]))), lambda x: x.isNotNull())
    k = F.size(folds)
    return (m.withColumn("_k", k).filter(F.col("_k") > 0)
            .select("ticker", F.col("_k").cast("int").alias("folds"),
                    (_sum(err, lambda x: x) / F.col("_k")).alias("mae"),
                    F.when(F.size(pct) > 0, _sum(pct, lambda x: x) / F.size(pct)).alias("mape")))


def expanding_cv(current: DataFrame, metric: str = "revenue", folds: int = 5, alpha: float = ALPHA) -> DataFrame:
    """Expanding-window folds of ``n // (folds + 1)`` test years; mean fold MAE of the ensemble.

    The ensemble averages the smoothing level and, where there is one, the trend
    line fitted on each fold's training years.  Series too short for one test year per fold
    give no row.
    """
    m = yearly_series(current, metric).withColumn("_n", F.size("s"))
    size = F.floor(F.col("_n") / (folds + 1)).cast("int")
    m = m.withColumn("_size", size).filter(F.col("_size") >= 1)
    s = F.col("s")

    def fold(i):
        start = F.col("_n") - (F.lit(folds) - i) * F.col("_size")
        train = F.slice(s, 1, start)
        test = F.slice(s, start + 1, F.col("_size"))
        lvl = ses(values_of(train), alpha)["level"]
        fit = ols(train)
        errs = F.transform(test, lambda p: F.abs(
            ensemble_mean([lvl, line_at(fit, p["year"])], skip_missing=True) - p["value"]))
        return _sum(errs, lambda e: e) / F.size(test)
    maes = F.transform(F.sequence(F.lit(0), F.lit(folds - 1)), fold)
    return m.select("ticker", F.lit(folds).alias("folds"), F.size("s").cast("int").alias("rows"),
                    (_sum(maes, lambda x: x) / folds).alias("mean_mae"))


# ---------------------------------------------------------------- labels and votes

def classify_forecast(current: DataFrame, metric: str = "revenue", band: float = 0.05,
                      last_year: int = 2023) -> DataFrame:
    """SIM when next year's trend forecast exceeds the last actual by more than ``band``."""
    m = _with_models(yearly_series(current, metric, last_year))
    f = line_at(F.col("_ols"), F.col("_last_year") + 1)
    last = F.col("_last")
    label = (F.when(f > (1 + band) * last, YES)
             .when((f >= (1 - band) * last) & (f <= (1 + band) * last), STABLE)
             .otherwise(NO))
    return m.select("ticker", last.alias("last"), f.alias("forecast"),
                    F.when(f.isNull(), NO).otherwise(label).alias("label"))


def vote_table(current: DataFrame, metric: str, last_year: int = 2023, alpha: float = ALPHA) -> DataFrame:
    """Per ticker: last value, trend and smoothing forecasts for next year and the up-votes."""
    m = _with_models(yearly_series(current, metric, last_year), alpha)
    trend = line_at(F.col("_ols"), F.col("_last_year") + 1)
    smooth = F.col("_ses.level")
    votes = (F.coalesce(trend > F.col("_last"), F.lit(False)).cast("int")
             + F.coalesce(smooth > F.col("_last"), F.lit(False)).cast("int"))
    return m.select("ticker", F.col("_n").alias("rows"), F.col("_last").alias("last"),
                    trend.alias("trend"), smooth.alias("smoothing"), votes.alias("votes"))


def growth_vote(current: DataFrame, metric: str = "revenue", min_votes: int = 1,
                last_year: int = 2023) -> DataFrame:
    """SIM when at least ``min_votes`` models forecast next year above the last value.

    Smoothing votes up only when the last value is below its smoothed level,
    so on its own it rewards a recent fall.
    """
    v = vote_table(current, metric, last_year)
    return v.select("ticker", F.col("votes").cast("int").alias("votes"),
                    F.when(F.col("votes") >= min_votes, YES).otherwise(NO).alias("label"))


def gated_growth_vote(current: DataFrame, floor: float = 15.0, last_year: int = 2023) -> DataFrame:
    """ROIC vote for tickers whose ROIC history passes the consistency gate; NULL label otherwise."""
    from .series import roic_consistency
    gate = roic_consistency(current, floor).select("ticker", F.col("passes").alias("gate"))
    v = vote_table(current, "roic", last_year).join(gate, "ticker")
    label = (F.when(F.col("rows") == 0, NO)
             .when(~F.col("gate"), F.lit(None).cast("string"))
             .when(F.col("votes") >= 1, YES).otherwise(NO))
    return v.select("ticker", "gate", F.col("votes").cast("int").alias("votes"), label.alias("label"))


def rejection_reasons(current: DataFrame, metric: str = "revenue", logged_at: str = "2024-01-15 00:00:00") -> DataFrame:
    """One reason per model that did not forecast growth, and one for series without data.

    The models see the years before that of ``logged_at``.
    """
    last_year = as_of_year(logged_at) - 1
    v = vote_table(current, metric, last_year)
    ar = arima_forecast(current, metric, 1, last_year).filter(F.col("kind") == "forecast") \
        .select("ticker", F.col("value").alias("arima"))
    v = v.join(ar, "ticker", "left")
    reasons = F.array(
        F.when(F.col("rows") == 0, F.lit("sem dados: no values to forecast")),
        F.when((F.col("rows") > 0) & ~F.coalesce(F.col("trend") > F.col("last"), F.lit(False)),
               F.lit("tendencia: trend forecast not above the last value")),
        F.when((F.col("rows") > 0) & ~F.coalesce(F.col("smoothing") > F.col("last"), F.lit(False)),
               F.lit("suavizacao: smoothing forecast not above the last value")),
        F.when((F.col("rows") > 0) & (F.col("rows") < 3), F.lit("arima: series too short"))
        .when((F.col("rows") >= 3) & ~F.coalesce(F.col("arima") > F.col("last"), F.lit(False)),
              F.lit("arima: ARIMA forecast not above the last value")))
    return (v.select("ticker", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
            .select("ticker", F.lit(metric).alias("metric"),
                    F.to_timestamp(F.lit(logged_at)).alias("logged_at"), "reason"))


# ---------------------------------------------------------------- ARIMA(1,1,1)

ARIMA_GRID = [round(-0.9 + 0.1 * i, 1) for i in range(19)]


def arima_grid() -> Column:
    """Every (phi, theta) pair of ``ARIMA_GRID``, phi-major, as one generated array.

    Built in the JVM from a sequence rather than as hundreds of literals, which
    keeps the plan small.  (i - 9) / 10 is the double nearest to the grid value,
    as ``ARIMA_GRID`` holds it.
    """
    n = len(ARIMA_GRID)
    half = (n - 1) // 2
    return F.transform(F.sequence(F.lit(0), F.lit(n * n - 1)), lambda k: ns(
        phi=(F.floor(k / n) - half) / 10.0, theta=(k % n - half) / 10.0))


def _css(d: Column, phi: Column, theta: Column) -> Column:
    """Conditional sum of squares of ARIMA(1,1,1) on differences ``d`` (e_1 = 0), with the errors."""
    init = ns(sse=F.lit(0.0), e=F.lit(0.0), prev=F.lit(None).cast("double"), errs=F.array().cast("array<double>"))

    def step(acc, x):
        first = acc["prev"].isNull()
        e = F.when(first, F.lit(0.0)).otherwise(x - phi * acc["prev"] - theta * acc["e"])
        return ns(sse=acc["sse"] + e * e, e=e, prev=x, errs=F.concat(acc["errs"], F.array(e)))
    return F.aggregate(d, init, step)


def _css_sse(d: Column, phi: Column, theta: Column) -> Column:
    """The sum of squares alone (the grid search needs no error array).

    Starts from the second difference with e_1 = 0, so no step tests for the
    first element, and adds each error's square one step late, so every
    error is computed once per step (lambdas get no common subexpressions).
    """
    init = ns(sse=F.lit(0.0), e=F.lit(0.0), prev=F.element_at(d, 1))
    rest = F.slice(d, 2, F.greatest(F.size(d) - 1, F.lit(1)))

    def step(acc, x):
        return ns(sse=acc["sse"] + acc["e"] * acc["e"], e=x - phi * acc["prev"] - theta * acc["e"], prev=x)
    return F.aggregate(rest, init, step, lambda acc: acc["sse"] + acc["e"] * acc["e"])


def arima_forecast(current: DataFrame, metric: str | None = None, horizon: int = 1,
                   last_year: int = 2023, min_rows: int = 3) -> DataFrame:
    """ARIMA(1,1,1) without constant, fitted by conditional least squares on a (phi, theta) grid.

    Every metric of every company is a series of its own; ``metric`` limits the work to one.

    Fits are v_(t-1) + predicted difference; forecasts iterate the difference
    equation from the last state.  Ties in the error go to the smaller
    (phi, theta).  Series shorter than ``min_rows`` give nothing.  The grid
    search runs once per series; fits and forecasts come out of one projection.
    """
    series = metric_series(current, metric and [metric], last_year).filter(F.size("s") >= min_rows)
    # the series are small but the search over them is not: adaptive execution, which goes by size, would
    # put them all into a few tasks, so their number is given
    series = series.repartition(int(current.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ticker", "metric")
    vals = values_of(F.col("s"))
    d = F.zip_with(F.slice(vals, 2, F.size(vals) - 1), F.slice(vals, 1, F.size(vals) - 1), lambda a, b: a - b)
    grid = arima_grid()
    # struct order (sse, phi, theta): the minimum breaks ties towards the smaller (phi, theta)
    cands = F.transform(grid, lambda g: ns(sse=_css_sse(F.col("_d"), g["phi"], g["theta"]),
                                           phi=g["phi"], theta=g["theta"]))
    m = series.withColumn("_d", d).withColumn("_best", F.array_min(cands))
    m = m.select("ticker", "metric", "s", "_d", F.col("_best.phi").alias("phi"), F.col("_best.theta").alias("theta"))
    m = m.withColumn("_fit", _css(F.col("_d"), F.col("phi"), F.col("theta")))
    phi, theta = F.col("phi"), F.col("theta")
    # fitted difference = d_t - e_t; first year has no predecessor and is fitted by itself
    fitted = F.concat(F.array(F.element_at(vals, 1)),
                      F.zip_with(F.zip_with(F.col("_d"), F.col("_fit.errs"), lambda a, e: a - e),
                                 F.slice(vals, 1, F.size(vals) - 1), lambda dh, prev: prev + dh))
    fit_rows = F.zip_with(F.col("s"), fitted, lambda x, v: ns(year=x["year"], kind=F.lit("fit"), value=v))
    # d_(n+h) = phi^(h-1) * (phi d_n + theta e_n); the level adds the differences up
    d1 = phi * last_of("_d") + theta * F.col("_fit.e")
    y_last, v_last = last_of("s")["year"], last_of(vals)

    def ahead(h):
        cum = F.when(F.abs(phi) > 0, d1 * (F.lit(1.0) - F.pow(phi, h)) / (F.lit(1.0) - phi)).otherwise(d1)
        return ns(year=(y_last + h).cast("int"), kind=F.lit("forecast"), value=v_last + cum)
    fc_rows = F.transform(F.sequence(F.lit(1), F.lit(horizon)), ahead)
    out = m.select("ticker", "metric", "phi", "theta", F.inline(F.concat(fit_rows, fc_rows)))
    return out.select("ticker", "metric", F.col("year").cast("int").alias("year"), "kind", "value", "phi", "theta")


# ---------------------------------------------------------------- autoregressive signal

_AR_SCHEMA = "ticker string, metric string, lags int, coef1 double, signal string, status string"


def _ar_fitter(p: int):
    """The per-series AR fits over Arrow batches, built here so they travel to workers by value."""
    def fit(batches):
        import numpy as np
        import pandas as pd
        for pdf in batches:
            lags, coef, signal, status = [], [], [], []
            for values in pdf["values"]:
                v = np.asarray(values, dtype=float)
                d = np.diff(v[~np.isnan(v)])
                lags.append(p)
                if len(d) < 2 * p + 1:
                    coef.append(None)
                    signal.append(None)
                    status.append("too_short")
                    continue
                x = np.column_stack([d[p - k:len(d) - k] for k in range(1, p + 1)])
                w, *_ = np.linalg.lstsq(x, d[p:], rcond=None)
                coef.append(float(w[0]))
                signal.append("SIM" if w[0] > 0 else "NAO")
                status.append("ok")
            yield pd.DataFrame({"ticker": pdf["ticker"], "metric": pdf["metric"],
                                "lags": pd.Series(lags, dtype="int32"),
                                "coef1": pd.Series(coef, dtype="float64"), "signal": signal, "status": status})
    return fit


def autoregressive_signal(interpolated: DataFrame, lags: int = 5) -> DataFrame:
    """SIM when the first coefficient of an AR(p) fit on first differences is positive.

    ``interpolated`` is the output of ``interpolate_series``; each (ticker, metric) of it is one series.  Every series is
    fitted with the p asked for; one with fewer than 2p + 1 differences leaves
    the fit undetermined, so its signal is NULL with status ``too_short``.  Each series is gathered into one
    year-ordered array (on the partitioning the interpolation already has),
    and the small solves run over Arrow batches of series.
    """
    series = (interpolated.groupBy("ticker", "metric")
              .agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("_s"))
              .select("ticker", "metric", F.transform("_s", lambda x: x["value"]).alias("values")))
    return series.mapInPandas(_ar_fitter(lags), _AR_SCHEMA)


# ---------------------------------------------------------------- decomposition

def monthly_closes(daily: DataFrame) -> DataFrame:
    """Last daily close of each month per ticker."""
    return (daily.withColumn("month", F.trunc("day", "month"))
            .groupBy("ticker", "month").agg(F.max_by("close", "day").alias("close")))


def decompose_series(monthly: DataFrame, period: int = 12) -> DataFrame:
    """Multiplicative trend (centred 2 x ``period`` moving average), seasonal index and residual.

    The average spans calendar months: a month without a close leaves the trend
    NULL wherever the average would need it.  The seasonal index is the mean
    ratio of closes to trend per calendar month, scaled to average 1 per ticker.
    """
    half = period // 2
    # months numbered on the calendar, so that a frame covers months, not rows
    m = monthly.withColumn("_m", F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy("ticker").orderBy("_m")
    around = w.rangeBetween(-half, half)
    ends = F.sum("close").over(w.rangeBetween(-half, -half)) + F.sum("close").over(w.rangeBetween(half, half))
    inner = F.sum("close").over(w.rangeBetween(-half + 1, half - 1))
    full = F.count("close").over(around) == 2 * half + 1
    m = m.withColumn("trend", F.when(full, (inner + ends / 2) / period)).withColumn("_phase", F.month("month"))
    phases = m.groupBy("ticker", "_phase").agg(F.avg(F.col("close") / F.col("trend")).alias("_raw"))
    scaled = phases.withColumn("seasonal", F.col("_raw") / F.avg("_raw").over(Window.partitionBy("ticker")))
    return m.join(scaled.select("ticker", "_phase", "seasonal"), ["ticker", "_phase"]).select(
        "ticker", "month", "close", "trend", "seasonal",
        (F.col("close") / (F.col("trend") * F.col("seasonal"))).alias("resid"))


_SERIES_SQL = f"""cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY {LATEST_LOAD_ORDER}) AS rn
    FROM accounts) WHERE rn = 1),
t AS (SELECT DISTINCT ticker FROM accounts),
s AS (SELECT ticker, year, revenue AS v FROM cur WHERE revenue IS NOT NULL AND year <= 2023)"""

# DuckDB statement of trend_forecast (revenue, horizon 1, last year 2023, no log), used by the tests.
TREND_FORECAST_SQL = f"""
WITH {_SERIES_SQL},
f AS (SELECT ticker, regr_slope(v, year) AS b, regr_intercept(v, year) AS a, max(year) AS yn
      FROM s GROUP BY ticker HAVING count(DISTINCT year) >= 2)
SELECT s.ticker, s.year, 'fit' AS kind, f.a + f.b * s.year AS value FROM s JOIN f USING (ticker)
UNION ALL
SELECT ticker, CAST(yn + 1 AS INTEGER) AS year, 'forecast' AS kind, a + b * (yn + 1) AS value FROM f
"""

# DuckDB statement of growth_vote (revenue, one vote needed, last year 2023), used by the tests:
# the smoothing level folds the values in year order with alpha 0.2.
GROWTH_VOTE_SQL = f"""
WITH {_SERIES_SQL},
g AS (SELECT ticker, list(v ORDER BY year) AS vs, arg_max(v, year) AS last, max(year) AS yn,
             count(DISTINCT year) AS ny, regr_slope(v, year) AS b, regr_intercept(v, year) AS a
      FROM s GROUP BY ticker),
m AS (SELECT ticker, last, CASE WHEN ny >= 2 THEN a + b * (yn + 1) END AS trend,
             list_reduce(vs, lambda acc, x: 0.2::DOUBLE * x + (1.0::DOUBLE - 0.2::DOUBLE) * acc) AS smooth
      FROM g)
SELECT t.ticker,
       CAST(coalesce((m.trend > m.last)::INTEGER, 0) + coalesce((m.smooth > m.last)::INTEGER, 0) AS INTEGER) AS votes,
       CASE WHEN coalesce((m.trend > m.last)::INTEGER, 0) + coalesce((m.smooth > m.last)::INTEGER, 0) >= 1
            THEN 'SIM' ELSE 'NAO' END AS label
FROM t LEFT JOIN m USING (ticker)
"""

# DuckDB statement of holdout_backtest (revenue, test year 2022), used by the tests.
HOLDOUT_BACKTEST_SQL = f"""
WITH {_SERIES_SQL},
tr AS (SELECT ticker, list(v ORDER BY year) AS vs, regr_slope(v, year) AS b, regr_intercept(v, year) AS a
       FROM s WHERE year < 2022 GROUP BY ticker HAVING count(*) >= 4),
act AS (SELECT ticker, v AS actual FROM s WHERE year = 2022),
m AS (SELECT tr.ticker, act.actual, a + b * 2022 AS trend,
             list_reduce(vs, lambda acc, x: 0.2::DOUBLE * x + (1.0::DOUBLE - 0.2::DOUBLE) * acc) AS smooth
      FROM tr JOIN act USING (ticker)),
f AS (SELECT ticker, 'smoothing' AS model, smooth AS forecast, actual FROM m
      UNION ALL SELECT ticker, 'trend', trend, actual FROM m
      UNION ALL SELECT ticker, 'mean', (smooth + trend) / 2, actual FROM m)
SELECT ticker, model, forecast, actual, forecast - actual AS error FROM f
"""

# DuckDB statement of backtest_errors over the holdout rows above: per (model, ticker) and per model.
_ERRORS = """count(*) AS n, avg(abs(error)) AS mae, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse,
       avg(CASE WHEN actual <> 0 THEN abs(error) / abs(actual) END) AS mape"""
BACKTEST_ERRORS_SQL = f"""
WITH h AS ({HOLDOUT_BACKTEST_SQL})
SELECT model, ticker, {_ERRORS} FROM h GROUP BY model, ticker
UNION ALL
SELECT model, NULL AS ticker, {_ERRORS} FROM h GROUP BY model
"""

# DuckDB statement of rolling_origin_cv (revenue, initial 3, alpha 0.2), used by the tests: the
# prediction for position k + 1 folds the first k values.
ROLLING_ORIGIN_CV_SQL = f"""
WITH {_SERIES_SQL},
sa AS (SELECT ticker, year, revenue AS v FROM cur WHERE revenue IS NOT NULL),
g AS (SELECT ticker, list(v ORDER BY year) AS vs, count(*) AS n FROM sa GROUP BY ticker),
c AS (SELECT ticker, vs, unnest(range(CASE WHEN n <= 3 AND n >= 3 THEN 2 ELSE 3 END, n)) AS k FROM g),
e AS (SELECT ticker, vs[k + 1] AS actual,
             list_reduce(vs[1:k], lambda acc, x: 0.2::DOUBLE * x + (1.0::DOUBLE - 0.2::DOUBLE) * acc) AS pred
      FROM c)
SELECT ticker, CAST(count(*) AS INTEGER) AS folds, avg(abs(pred - actual)) AS mae,
       avg(CASE WHEN actual <> 0 THEN abs(pred - actual) / abs(actual) END) AS mape
FROM e GROUP BY ticker
"""

# DuckDB statement of smooth_forecast (revenue, alpha 0.2, horizon 1, last year 2023), used by the
# tests: the fit of row t > 1 folds the first t - 1 values.
SMOOTH_FORECAST_SQL = f"""
WITH {_SERIES_SQL},
g AS (SELECT ticker, list(v ORDER BY year) AS vs, list(year ORDER BY year) AS ys FROM s GROUP BY ticker),
r AS (SELECT ticker, vs, ys, unnest(range(1, len(vs) + 1)) AS t FROM g)
SELECT ticker, ys[t] AS year, 'fit' AS kind,
       CASE WHEN t = 1 THEN vs[1]
            ELSE list_reduce(vs[1:t - 1], lambda acc, x: 0.2::DOUBLE * x + (1.0::DOUBLE - 0.2::DOUBLE) * acc) END AS value
FROM r
UNION ALL
SELECT ticker, CAST(ys[len(ys)] + 1 AS INTEGER) AS year, 'forecast' AS kind,
       list_reduce(vs, lambda acc, x: 0.2::DOUBLE * x + (1.0::DOUBLE - 0.2::DOUBLE) * acc) AS value
FROM g
"""

# DuckDB statements of the trend queries (revenue, last year 2023), used by the tests.
TREND_DIRECTION_SQL = f"""
WITH {_SERIES_SQL},
g AS (SELECT ticker, regr_slope(v, year) AS slope FROM s GROUP BY ticker)
SELECT t.ticker, g.slope, CASE WHEN g.slope > 0 THEN 'SIM' ELSE 'NAO' END AS label
FROM t LEFT JOIN g USING (ticker)
"""

CLASSIFY_FORECAST_SQL = f"""
WITH {_SERIES_SQL},
g AS (SELECT ticker, regr_slope(v, year) AS b, regr_intercept(v, year) AS a, max(year) AS y,
             arg_max(v, year) AS last FROM s GROUP BY ticker),
f AS (SELECT t.ticker, g.last, a + b * (y + 1) AS forecast FROM t LEFT JOIN g USING (ticker))
SELECT ticker, last, forecast,
  CASE WHEN forecast > 1.05 * last THEN 'SIM'
       WHEN forecast >= 0.95 * last AND forecast <= 1.05 * last THEN 'ESTABILIDADE' ELSE 'NAO' END AS label
FROM f
"""
