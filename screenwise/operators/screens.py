"""Screens over time: how past ones paid off, and what changed since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import LABEL_COLUMNS, NO, STABLE, YES
from .labels import past_scorecards
from .market import EXCHANGE_TZ, canonical_ticker


def yearly_returns(daily: DataFrame) -> DataFrame:
    """Per ticker and year: the last closes of the year before and of the year, and the return between them.

    Years without a close in the year before give no row.
    """
    ends = (daily.groupBy("ticker", F.year("day").alias("year"))
            .agg(F.max("day").alias("end_day"), F.max_by("close", "day").alias("end_price")))
    starts = ends.select("ticker", (F.col("year") + 1).alias("year"), F.col("end_day").alias("start_day"),
                         F.col("end_price").alias("start_price"))
    return ends.join(starts, ["ticker", "year"]).select(
        "ticker", "year", "start_day", "end_day", "start_price", "end_price",
        (F.col("end_price") / F.col("start_price") - 1).alias("price_return"))


def screen_backtest(current: DataFrame, daily: DataFrame) -> DataFrame:
    """Label every company for every past year and put that year's price return beside the labels.

    A year's labels rest on accounts that had been published when it began.  A company is ``picked``
    when its favourable labels outnumber the unfavourable ones.
    """
    returns = yearly_returns(daily).drop("start_day", "end_day")
    labels = past_scorecards(current, returns)
    chosen = F.array(*[F.col(c) for c in labels.columns if c.endswith("_label")])
    count = lambda *values: F.size(F.filter(chosen, lambda x: x.isin(*values))).cast("int")
    counted = labels.select("ticker", "year", count(YES, STABLE).alias("good"), count(NO).alias("bad"))
    return counted.join(returns, ["ticker", "year"]).select(
        "ticker", "year", "good", "bad", (F.col("good") > F.col("bad")).alias("picked"),
        "start_price", "end_price", "price_return")


def backtest_summary(backtest: DataFrame) -> DataFrame:
    """Mean return and number of picked and of other companies per year."""
    return backtest.groupBy("year", "picked").agg(F.avg("price_return").alias("mean_return"),
                                                  F.count("*").alias("companies"))


def screen_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Companies whose labels or buy decision differ between two screens, with the labels that changed.

    Both hold ``ticker``, the eleven label columns, ``total_rank`` and ``buy``.  NULL differs from every
    value but NULL, and a company that one screen lacks has only NULLs there.
    """
    side = lambda df, name: df.select("ticker", *[F.col(c).alias(f"{name}_{c}") for c in [*LABEL_COLUMNS, "total_rank", "buy"]])
    both = side(old, "old").join(side(new, "new"), "ticker", "full")
    changed = F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in sorted(LABEL_COLUMNS)])
    listed = both.withColumn("changed", F.array_compact(changed))
    return (listed.filter((F.size("changed") > 0) | ~F.col("old_buy").eqNullSafe(F.col("new_buy")))
            .select("ticker", "old_buy", "new_buy", F.col("old_total_rank").alias("old_rank"),
                    F.col("new_total_rank").alias("new_rank"), "changed"))


def total_return(daily: DataFrame, payouts: DataFrame) -> DataFrame:
    """Yearly returns with every payment put back into the stock at its last close on or before the payment.

    Payments count from the day after the year's first price up to the day of its last one.  Exact copies
    count once.
    """
    paid = (payouts.filter(F.col("amount").isNotNull()).distinct()
            .select(canonical_ticker("symbol").alias("ticker"),
                    F.to_date(F.from_utc_timestamp("paid_at", EXCHANGE_TZ)).alias("paid_on"), "amount"))
    daily_paid = paid.groupBy("ticker", "paid_on").agg(F.sum("amount").alias("amount"))
    # one row per ticker and calendar day, so that each payment finds its close in one ordered pass
    days = daily.select("ticker", "day", "close").join(
        daily_paid.withColumnRenamed("paid_on", "day"), ["ticker", "day"], "full")
    so_far = Window.partitionBy("ticker").orderBy("day")
    priced = days.select("ticker", "day", "amount", F.last("close", True).over(so_far).alias("close"),
                         F.last(F.when(F.col("close").isNotNull(), F.col("day")), True).over(so_far).alias("close_day"))
    years = yearly_returns(daily)
    # a payment after a year's last close belongs to the following year
    own = (priced.filter(F.col("amount").isNotNull() & F.col("close").isNotNull())
           .withColumn("year", F.explode(F.array(F.year("day"), F.year("day") + 1))))
    within = (own.join(years.select("ticker", "year", "start_day", "end_day"), ["ticker", "year"])
              .filter((F.col("day") > F.col("start_day")) & (F.col("day") <= F.col("end_day"))))
    factors = (within.groupBy("ticker", "year", "close_day").agg(F.sum("amount").alias("amount"), F.max("close").alias("close"))
               .groupBy("ticker", "year").agg(F.sum("amount").alias("dividends"),
                                              F.product(1 + F.col("amount") / F.col("close")).alias("grown")))
    return years.join(factors, ["ticker", "year"], "left").select(
        "ticker", "year", "start_price", "end_price", F.coalesce("dividends", F.lit(0.0)).alias("dividends"), "price_return",
        (F.col("end_price") / F.col("start_price") * F.coalesce("grown", F.lit(1.0)) - 1).alias("total_return"))
