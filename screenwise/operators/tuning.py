"""Search over the settings of a trend model, for every series at once.

A trend is a weighted straight line through a series or its logarithm.  Its
settings are continuous: how quickly older years lose weight and how strongly
the slope is pulled to zero, beside the window of years that count.  Each
setting is judged by its mean percentage error when it forecasts every year
from the years before it.

The search starts with plain lines over all or the last few years, adds a
first round of seeded trials and then looks around the best one in ever closer
rounds, until a round hardly gains.  A series is one row of arrays, bounded by
the span of years, and all trials of a round are array operations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .forecast import yearly_series

WINDOWS = [0, 8, 5, 3]        # years that the plain lines look back; 0 for all
TRIALS = 25                   # seeded trials in a round
ROUNDS = 4                    # rounds at most
GAIN = 0.01                   # the least share of the error that another round must win
DECAY, PENALTY = (1.0, 30.0), (1e-3, 10.0)      # ranges: years in which a weight falls to 1/e, pull of the slope

PLAIN = np.array([(log, window, np.inf, 0.0) for log in (0, 1) for window in WINDOWS])


def predict(years: np.ndarray, values: np.ndarray, target: int, settings: np.ndarray) -> np.ndarray:
    """The value in year ``target`` by each setting (log, window, decay, penalty); log needs positive values."""
    log, window, decay, penalty = settings.T
    x = (years - target).astype(float)
    recent = np.arange(len(x), 0, -1)
    weight = np.exp((x - x[-1]) / decay[:, None]) * ((window == 0)[:, None] | (recent <= window[:, None]))
    with np.errstate(divide="ignore", invalid="ignore"):
        y = np.where(log[:, None] == 1, np.log(values), values)
        total = weight.sum(axis=1)
        mx, my = (weight * x).sum(axis=1) / total, (weight * y).sum(axis=1) / total
        dx = x - mx[:, None]
        spread = (weight * dx * dx).sum(axis=1)
        slope = np.where(spread > 0, (weight * dx * y).sum(axis=1) / (spread * (1 + penalty)), 0.0)
        return np.where(log == 1, np.exp(np.minimum(my - slope * mx, 700)), my - slope * mx)


def percentage_errors(years: np.ndarray, values: np.ndarray, settings: np.ndarray, initial: int = 3) -> np.ndarray:
    """Mean percentage error of each setting over the years after the first ``initial``; infinite where none counts.

    Years with a value of 0 are left out, and so are logarithms of series that are not positive.
    """
    errors = [np.abs(predict(years[:k], values[:k], years[k], settings) - values[k]) / abs(values[k])
              for k in range(initial, len(years)) if values[k] != 0]
    mean = np.mean(errors, axis=0) if errors else np.full(len(settings), np.inf)
    return np.where((settings[:, 0] == 1) & (values.min() <= 0) | np.isnan(mean), np.inf, mean)


def _trials(rng: np.random.Generator, best: np.ndarray | None, width: float) -> np.ndarray:
    """Seeded settings: all over the ranges, or around the best one, within a factor of about ``exp(width)``."""
    def drawn(low, high, at):
        if at is None or not low <= at <= high:          # a plain line has no place in the range
            return np.exp(rng.uniform(np.log(low), np.log(high), TRIALS))
        return at * np.exp(width * rng.normal(size=TRIALS))
    if best is None:
        kind = np.column_stack([rng.integers(0, 2, TRIALS), rng.choice(WINDOWS, TRIALS)])
    else:
        kind = np.tile(best[:2], (TRIALS, 1))
    decay, penalty = (None, None) if best is None else best[2:]
    return np.column_stack([kind, drawn(*DECAY, decay), drawn(*PENALTY, penalty)])


def search(years: np.ndarray, values: np.ndarray, initial: int = 3, seed: int = 42) -> tuple[np.ndarray, float, int]:
    """The best setting found, its error and the number of settings tried; the earliest wins among equals."""
    rng, tried = np.random.default_rng(seed), 0
    best, least = None, np.inf
    for settings, width in [(PLAIN, 0.0), *[(None, 2.0 ** -k) for k in range(ROUNDS)]]:
        if settings is None:
            settings = _trials(rng, best if tried > len(PLAIN) else None, width)
        errors = percentage_errors(years, values, settings, initial)
        tried += len(settings)
        won = errors.min() < least * (1 - GAIN)
        if best is None or errors.min() < least:
            best, least = settings[errors.argmin()], errors.min()
        if tried > len(PLAIN) and not won:
            break
    return best, float(least), tried


def _tuner(initial: int, seed: int):
    """The search over Arrow batches of series, built here so that it travels to workers by value."""
    def tune(batches):
        import pandas as pd
        for pdf in batches:
            rows = []
            for ticker, years, values in zip(pdf["ticker"], pdf["years"], pdf["values"]):
                years, values = np.asarray(years), np.asarray(values, float)
                best, least, tried = search(years, values, initial, seed)
                ahead = int(years[-1]) + 1
                rows.append((ticker, "log" if best[0] else "level", int(best[1]), best[2] if np.isfinite(best[2]) else None, best[3],
                             tried, least if np.isfinite(least) else None, ahead, predict(years, values, ahead, best[None])[0]))
            yield pd.DataFrame(rows, columns=["ticker", "transform", "window", "decay", "penalty", "trials", "cv_mape", "year", "forecast"])
    return tune


def tune_forecast(current: DataFrame, metric: str = "revenue", initial: int = 3, seed: int = 42) -> DataFrame:
    """Each series' best settings, their cross-validated error, the refitted forecast of the year after its last.

    Series need more than ``initial`` values.  ``decay`` is NULL where all years of the window weigh the same.
    """
    series = yearly_series(current, metric).filter(F.size("s") > initial)
    return series.select("ticker", F.col("s.year").alias("years"), F.col("s.value").alias("values")).mapInPandas(
        _tuner(initial, seed), "ticker string, transform string, window int, decay double, penalty double, trials int, "
                               "cv_mape double, year int, forecast double")
