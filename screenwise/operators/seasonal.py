"""Seasonal ARIMA forecasts of monthly closes, fitted for every ticker at once.

The model is ARIMA(1,1,1) x (1,1,0) with a season of twelve months.  The
doubly differenced closes w follow

    w_t = phi w_(t-1) + s w_(t-12) - phi s w_(t-13) + theta e_(t-1) + e_t

with everything before the first difference taken as 0.  The three
coefficients come from a grid and minimise the squared errors.  A ticker is one
row of arrays, bounded by the months it traded, and the fits run over Arrow
batches of tickers: series of one length share their array operations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = 12
MIN_MONTHS = 26
LEVELS = [i / 5 for i in range(-4, 5)]      # values tried for each coefficient
TIE = 1e-9                                  # errors this close, in parts of the sum of squares, are equal
BLOCK = 256                                 # series fitted together

# Every (phi, s, theta), the preferred one first: among equal errors the smallest coefficients win.
GRID = np.array(sorted(((phi, s, theta) for phi in LEVELS for s in LEVELS for theta in LEVELS),
                       key=lambda g: (abs(g[1]), abs(g[2]), abs(g[0]), g[1], g[2], g[0])))


def fill_months(months: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """One close for every month between the first and the last; a missing month repeats the one before."""
    return np.repeat(closes, np.diff(np.append(months, months[-1] + 1)))


def _expected(w: np.ndarray, t: int, error, phi, s, theta):
    """The model's value of ``w`` (padded with 13 zeros in front) at step ``t``."""
    at = t + SEASON + 1
    return phi * w[..., at - 1] + s * w[..., at - SEASON] - phi * s * w[..., at - SEASON - 1] + theta * error


def fit_and_forecast(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Next year's monthly closes and the chosen phi for series of one length (one series a row)."""
    count, n = closes.shape
    steps = n - SEASON - 1
    change = np.diff(closes, axis=1)
    w = np.zeros((count, SEASON + 1 + steps + SEASON))
    w[:, SEASON + 1:SEASON + 1 + steps] = change[:, SEASON:] - change[:, :-SEASON]

    phi, s, theta = GRID.T
    error, total = np.zeros((count, len(GRID))), np.zeros((count, len(GRID)))
    for t in range(steps):
        error = w[:, None, t + SEASON + 1] - _expected(w[:, None, :], t, error, phi, s, theta)
        total += error * error
    slack = TIE * (w * w).sum(axis=1)
    best = (total <= (total.min(axis=1) + slack)[:, None]).argmax(axis=1)

    phi, s, theta = GRID[best].T
    error = error[np.arange(count), best]
    out = np.concatenate([closes, np.zeros((count, SEASON))], axis=1)
    for k in range(SEASON):
        ahead = _expected(w, steps + k, error, phi, s, theta)
        w[:, SEASON + 1 + steps + k] = ahead
        out[:, n + k] = ahead + out[:, n + k - 1] + out[:, n + k - SEASON] - out[:, n + k - SEASON - 1]
        error = 0.0
    return out[:, n:], phi


def _forecast_batches(batches):
    """Arrow batches of one row per ticker (months counted from year 0, closes) to its forecast."""
    import pandas as pd
    for pdf in batches:
        series = [fill_months(np.asarray(m), np.asarray(c, float)) for m, c in zip(pdf["months"], pdf["closes"])]
        lengths = np.array([len(x) for x in series])
        ahead, phi = np.full((len(series), SEASON), np.nan), np.full(len(series), np.nan)
        for n in np.unique(lengths[lengths >= MIN_MONTHS]):
            rows = np.flatnonzero(lengths == n)
            for part in np.array_split(rows, -(-len(rows) // BLOCK)):
                ahead[part], phi[part] = fit_and_forecast(np.stack([series[i] for i in part]))
        yield pd.DataFrame({"ticker": pdf["ticker"], "last": [int(m[-1]) for m in pdf["months"]],
                            "ahead": list(ahead), "phi": phi})


def seasonal_price_forecast(monthly: DataFrame) -> DataFrame:
    """Forecast twelve monthly closes per ticker; ``SIM`` when the chosen phi is positive.

    ``monthly`` holds ``ticker``, ``month`` (its first day) and ``close``.  Series of fewer than 26
    months get their twelve rows with NULL values.
    """
    number = F.year("month") * 12 + F.month("month") - 1
    series = (monthly.groupBy("ticker")
              .agg(F.array_sort(F.collect_list(F.struct(number.alias("m"), "close"))).alias("s"))
              .select("ticker", F.col("s.m").alias("months"), F.col("s.close").alias("closes")))
    fitted = series.mapInPandas(_forecast_batches, "ticker string, last int, ahead array<double>, phi double")
    phi = F.when(~F.isnan("phi"), F.col("phi"))
    rows = fitted.select("ticker", "last", phi.alias("phi"), F.posexplode("ahead").alias("k", "close"))
    month = F.col("last") + F.col("k") + 1
    return rows.select(
        "ticker", F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias("month"),
        F.when(F.col("phi").isNotNull(), F.col("close")).alias("close"), "phi",
        F.when(F.col("phi") > 0, "SIM").when(F.col("phi").isNotNull(), "NAO").alias("signal"))
