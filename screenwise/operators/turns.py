"""Trends that bend once: the year a company's figures changed course.

Every series of at least four years is fitted by a line with one bend, first
at whatever year leaves the least squared error, then with the change of slope
held back by a ridge penalty.  Base level and slope carry no penalty, so the
fit has a closed form: the bend's regressor max(0, year - turn) is freed of its
mean and its trend, and one division gives the change of slope.

A series is an array of at most one value per calendar year, and all fits are
array expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import METRICS
from .forecast import last_of, ns

TIE = 1e-9          # errors this close, in parts of the sum of squares, are equal


def metric_series(current: DataFrame, metrics=METRICS, last_year: int | None = None, min_rows: int = 4) -> DataFrame:
    """One row per ticker and metric: ``s``, its year-ordered non-NULL (year, value) pairs.

    The accounts are grouped once for all metrics; their series are then taken out of the gathered rows.
    """
    rows = current if last_year is None else current.filter(F.col("year") <= last_year)
    gathered = rows.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("year", *metrics))).alias("_rows"))

    def own(metric):
        present = F.filter("_rows", lambda r: r[metric].isNotNull())
        return ns(metric=metric, s=F.transform(present, lambda r: ns(year=r["year"], value=r[metric].cast("double"))))
    return gathered.select("ticker", F.inline(F.array(*map(own, metrics)))).filter(F.size("s") >= min_rows)


def _sum(arr: Column, fn) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda total, p: total + fn(p))


def _over(year: Column, turn: Column) -> Column:
    return F.greatest(year - turn, F.lit(0)).cast("double")


def bent_trends(series: DataFrame, scale: float = 0.5) -> DataFrame:
    """The turning year, the slopes before and after it, and next year's value for each series ``s``.

    ``scale`` is how freely the slope may change: near 0 it gives one straight line, and a large one
    the free fit.  The earliest year wins among equal errors.
    """
    s, n = F.col("s"), F.size("s")
    centred = series.withColumn("_m", ns(x=_sum(s, lambda p: p["year"]) / n, y=_sum(s, lambda p: p["value"]) / n))
    x, y = (lambda p: p["year"] - F.col("_m.x")), (lambda p: p["value"] - F.col("_m.y"))
    spread = centred.withColumn("_s", ns(xx=_sum(s, lambda p: x(p) * x(p)), xy=_sum(s, lambda p: x(p) * y(p)),
                                         yy=_sum(s, lambda p: y(p) * y(p)), vv=_sum(s, lambda p: p["value"] * p["value"])))

    def sums(point):
        """Products of the bend's regressor with itself, the years and the values."""
        h = lambda p: _over(p["year"], point["year"])
        return ns(turn=point["year"], h=_sum(s, h) / n, hh=_sum(s, lambda p: h(p) * h(p)),
                  hx=_sum(s, lambda p: h(p) * x(p)), hy=_sum(s, lambda p: h(p) * y(p)))

    def bend(t):
        """The regressor without its mean and trend: its square, its product with the values, and the error left."""
        own = t["hh"] - n * t["h"] * t["h"] - t["hx"] * t["hx"] / F.col("_s.xx")
        with_y = t["hy"] - t["hx"] * F.col("_s.xy") / F.col("_s.xx")
        return ns(turn=t["turn"], h=t["h"], hx=t["hx"], own=own, with_y=with_y,
                  error=F.col("_s.yy") - F.col("_s.xy") * F.col("_s.xy") / F.col("_s.xx") - with_y * with_y / own)

    bends = spread.withColumn("_bends", F.transform(F.transform(F.slice("s", F.lit(2), n - 2), sums), bend))
    least = bends.withColumn("_least", F.array_min(F.transform("_bends", lambda t: t["error"])) + TIE * F.col("_s.vv"))
    best = least.withColumn("_best", F.get(F.filter("_bends", lambda t: t["error"] <= F.col("_least")), 0))
    change = best.withColumn("_d", F.col("_best.with_y") / (F.col("_best.own") + 1.0 / scale))
    slopes = change.withColumn("_b", (F.col("_s.xy") - F.col("_d") * F.col("_best.hx")) / F.col("_s.xx"))
    ahead = last_of("s")["year"] + 1
    return slopes.select(
        "ticker", "metric", F.col("_best.turn").cast("int").alias("turn_year"), F.col("_b").alias("slope_before"),
        (F.col("_b") + F.col("_d")).alias("slope_after"), ahead.cast("int").alias("year"),
        (F.col("_m.y") + F.col("_b") * (ahead - F.col("_m.x"))
         + F.col("_d") * (_over(ahead, F.col("_best.turn")) - F.col("_best.h"))).alias("forecast"))


def growth_turns(current: DataFrame, scale: float = 0.5, last_year: int = 2023, metrics=METRICS) -> DataFrame:
    """Bent trends of every company and metric with at least four values up to ``last_year``."""
    return bent_trends(metric_series(current, metrics, last_year), scale)
