"""Models beat their trivial baselines and are reproducible for a seed."""

from screenwise.operators import learning as ml
from screenwise.plans import jobs


def test_forest_beats_majority_and_repeats(spark, data_root):
    # a few dozen verdicts leave too few test rows to compare with a baseline; use the larger tables
    base_dir = f"{data_root}/sf0.1"
    rows = ml.buy_rows(spark.read.parquet(f"{base_dir}/verdicts.parquet"),
                       spark.read.parquet(f"{base_dir}/listings.parquet"))
    scored, acc, base = ml.forest_buy_classifier(rows, trees=100, max_depth=5)
    assert acc >= base
    again, _, _ = ml.forest_buy_classifier(rows, trees=100, max_depth=5)
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, again.collect()))
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored.collect())


def test_neural_classifier_shape(spark, sf01):
    out = jobs.neural_buy_classifier(spark, sf01).collect()
    assert out and all(r["decision"] == ("SIM" if r["probability"] > 0.5 else "NAO") for r in out)


def test_revenue_trees_beat_mean(spark, sf01):
    rows = ml.revenue_rows(jobs._current(spark, sf01))
    preds, maes, base = ml.tree_revenue_regression(rows)
    assert set(maes) == {"forest", "boosted"}
    assert all(m < base for m in maes.values())
    assert preds.filter("model = 'forest'").count() == rows.filter("side = 'test'").count()


def test_calendar_regression_beats_mean(spark, sf01):
    daily = jobs.mk.daily_closes(spark.read.parquet(f"{sf01}/quote_ticks.parquet"))
    top = daily.groupBy("ticker").count().orderBy("count", ascending=False).first()["ticker"]
    one = daily.filter(f"ticker = '{top}'").cache()
    preds, maes, base, chosen = ml.calendar_price_regression(one, chosen_day="2023-06-30")
    assert all(m < base for m in maes.values())
    low, high = min(r["close"] for r in one.collect()), max(r["close"] for r in one.collect())
    assert set(chosen) == set(maes) and low <= chosen["forest"] <= high
