"""Compared and tuned models: nothing of the judged year leaks in, and each beats its trivial rival."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.operators import comparison, tuning
from screenwise.operators import learning as ml
from screenwise.plans import jobs, studies


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forest_is_no_worse_than_the_majority(spark, data_root, tables):
    read = lambda name: spark.read.parquet(f"{data_root}/{tables}/{name}.parquet")
    _, right, majority = ml.forest_buy_classifier(ml.buy_rows(read("verdicts"), read("listings")).cache())
    assert right >= majority


def test_model_comparison(spark, sf01):
    out = studies.model_comparison(spark, sf01)
    got = {r["ticker"]: r for r in out.collect()}
    current = jobs._current(spark, sf01).filter("revenue is not null").cache()
    revenue = {}
    for r in current.collect():
        revenue.setdefault(r["ticker"], {})[r["year"]] = r["revenue"]
    expect = {t: v[2022] for t, v in revenue.items() if 2022 in v and sum(y < 2022 for y in v) >= 4 and len(set(v.values())) > 1}
    assert {t: r["actual"] for t, r in got.items()} == expect
    errors = {r["model"]: r["mae"] for r in comparison.model_errors(out).collect()}
    mean = np.mean([x for v in revenue.values() for y, x in v.items() if y < 2022])
    assert max(errors[m] for m in ("forest", "boosting", "stacked")) < np.mean([abs(x - mean) for x in expect.values()])


def test_predictions_do_not_see_the_predicted_year(spark, sf01):
    current = jobs._current(spark, sf01).cache()
    altered = current.withColumn("revenue", F.when(F.col("year") >= 2022, F.col("revenue") * 3 + 1).otherwise(F.col("revenue")))
    got, other = ({r["ticker"]: [r[m] for m in comparison.MODELS] for r in comparison.predict_year(rows, 2022).collect()}
                  for rows in (current, altered))
    assert got and set(got) == set(other) and all(other[t] == pytest.approx(p, rel=1e-9) for t, p in got.items())


def test_yearly_network_decides_by_the_mean_score(spark, data_root):
    rows = studies.yearly_buy_network(spark, f"{data_root}/sf0.1").collect()
    assert len({(r["ticker"], r["year"]) for r in rows}) == len(rows)
    scores, sides = {}, {}
    for r in rows:
        scores.setdefault(r["ticker"], []).append(r["score"])
        sides.setdefault(r["ticker"][:4], set()).add(r["side"])
    assert all(len(s) == 1 for s in sides.values())
    for r in rows:
        assert r["company_score"] == pytest.approx(np.mean(scores[r["ticker"]]))
        assert r["decision"] == ("SIM" if r["company_score"] > 0.5 else "NAO")
    by_side = lambda side: list({(r["ticker"], r["buy"], r["decision"]) for r in rows if r["side"] == side})
    bought = [b for _, b, _ in by_side("train")]
    test = by_side("test")
    assert len(test) >= 50 and sum(b == d for _, b, d in test) >= sum(b == max(set(bought), key=bought.count) for _, b, _ in test)


def _plain_line(years, values, target, log, window):
    if window:
        years, values = years[-window:], values[-window:]
    v = np.log(values) if log else np.array(values)
    if len(years) < 2:
        return values[-1]
    slope, level = np.polyfit(np.array(years, float) - target, v, 1)
    return np.exp(level) if log else level


def test_search_is_never_worse_than_plain_lines():
    rng = random.Random(2)
    for i in range(40):                                       # made-up series, every fourth with negative values
        years = sorted(rng.sample(range(2009, 2024), rng.randint(4, 14)))
        values = [1e6 * 1.1 ** (y - 2009) * rng.uniform(0.7, 1.3) * (rng.choice([-1, 1]) if i % 4 == 0 else 1) for y in years]
        plain = {}
        for log in (False, True):
            for window in tuning.WINDOWS:
                if not log or min(values) > 0:
                    plain[log, window] = np.mean([abs(_plain_line(years[:k], values[:k], years[k], log, window) - values[k]) / abs(values[k])
                                                  for k in range(3, len(years))])
        x, v = np.array(years), np.array(values)
        errors = tuning.percentage_errors(x, v, tuning.PLAIN)
        assert [e for e in errors if np.isfinite(e)] == pytest.approx(list(plain.values()), rel=1e-6)
        best, least, tried = tuning.search(x, v)
        assert tried >= len(tuning.PLAIN) + 25 and least <= min(plain.values()) * (1 + 1e-9)
        assert least == pytest.approx(tuning.percentage_errors(x, v, best[None])[0]) and tuning.search(x, v)[1] == least


def test_tuned_forecasts_of_all_companies(spark, sf01):
    got = jobs.tune_forecast(spark, sf01).collect()
    assert got and all(r["trials"] >= 33 and r["forecast"] is not None for r in got)
    assert sorted(map(str, jobs.tune_forecast(spark, sf01).collect())) == sorted(map(str, got))
