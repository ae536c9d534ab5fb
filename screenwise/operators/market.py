"""Dividends and quotes.

Payments and ticks arrive under raw feed spellings (``abcd3.sa``, `` ABCD3 ``);
every operator first maps them to the exchange ticker.  Payment rows that are
exact copies count once.  Ticks delivered twice share their ``seq`` and count
once; the latest tick is the one with the greatest (ts, seq), so arrival order
and lateness never matter.

All per-ticker aggregations are partial (map-side) aggregations: a ticker that
carries a large share of all ticks is reduced inside each input partition
before the shuffle.  Only the daily closes first gather ticks, in bounded
blocks of each ticker-day, to count repeated deliveries once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round2
from ..functions.symbols import canonical_ticker

EXCHANGE_TZ = "America/Sao_Paulo"
PRIMARY_FEED, SECONDARY_FEED = "feed_a", "feed_b"
SEQ_BLOCK = 65_536  # at most so many distinct ticks of one ticker-day are sorted together


def _date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)[:10])


def distinct_payments(payouts: DataFrame) -> DataFrame:
    """Exact copies count once; adds the exchange ticker and the UTC payment year."""
    return (payouts.select("symbol", "paid_at", "amount", "kind", "source").distinct()
            .withColumn("ticker", canonical_ticker("symbol"))
            .withColumn("year", F.year("paid_at")))


def dividends_by_year(payouts: DataFrame) -> DataFrame:
    """Total and number of payments per ticker and payment year."""
    return (distinct_payments(payouts).groupBy("ticker", "year")
            .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
                 F.count(F.lit(1)).alias("payments")))


def _minus_years(ts: _dt.datetime, years: int) -> _dt.datetime:
    try:
        return ts.replace(year=ts.year - years)
    except ValueError:  # 29 February
        return ts.replace(year=ts.year - years, day=28)


def trailing_dividends(payouts: DataFrame, as_of: str = "2024-01-15 00:00:00",
                       tz: str = EXCHANGE_TZ) -> DataFrame:
    """Sums paid in (as_of - 1y, as_of], (as_of - 6y, as_of] and up to as_of, on the local clock."""
    end = _dt.datetime.fromisoformat(as_of)

    def lit(t):
        return F.to_timestamp(F.lit(t.strftime("%Y-%m-%d %H:%M:%S")))

    local = F.from_utc_timestamp("paid_at", tz)
    upto = local <= lit(end)

    def window_sum(years):
        inside = upto & (local > lit(_minus_years(end, years)))
        return F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0.0))

    any_before = F.count(F.when(upto, F.lit(1))) > 0
    return (distinct_payments(payouts).groupBy("ticker")
            .agg(F.when(any_before, round2(window_sum(1))).alias("last_1y"),
                 F.when(any_before, round2(window_sum(6))).alias("last_6y"),
                 F.when(any_before, round2(F.coalesce(F.sum(F.when(upto, F.col("amount"))),
                                                      F.lit(0.0)))).alias("all_time")))


def dividend_summary(payouts: DataFrame, universe: DataFrame, as_of, years: int = 7,
                     divisor: int = 6) -> DataFrame:
    """Per universe ticker: last year's total, the "six-year" mean and the all-time total.

    The mean adds every year from Y-7 on except the current year -- later years
    included -- and divides by 6.  Rounded half-up to 2 places; no payments
    give zeros.
    """
    y = _date(as_of).year
    pay = distinct_payments(payouts).withColumn("amount", F.coalesce("amount", F.lit(0.0)))
    sums = pay.groupBy("ticker").agg(
        F.sum(F.when(F.col("year") == y - 1, F.col("amount"))).alias("last"),
        F.sum(F.when((F.col("year") >= y - years) & (F.col("year") != y), F.col("amount"))).alias("avg_sum"),
        F.sum("amount").alias("total"))
    return (universe.select("ticker").join(sums, "ticker", "left")
            .select("ticker",
                    round2(F.coalesce("last", F.lit(0.0))).alias("div_last_year"),
                    round2(F.coalesce("avg_sum", F.lit(0.0)) / divisor).alias("div_avg"),
                    round2(F.coalesce("total", F.lit(0.0))).alias("div_total")))


def fund_summary(payouts: DataFrame, funds: DataFrame, as_of, years: int = 7, divisor: int = 6) -> DataFrame:
    """Real-estate funds: last year's income, years Y-7..Y-1 over 6, and P/B (unrounded)."""
    y = _date(as_of).year
    pay = distinct_payments(payouts).withColumn("amount", F.coalesce("amount", F.lit(0.0)))
    sums = pay.groupBy("ticker").agg(
        F.sum(F.when(F.col("year") == y - 1, F.col("amount"))).alias("last"),
        F.sum(F.when(F.col("year").between(y - years, y - 1), F.col("amount"))).alias("six"))
    return (funds.select("ticker", "price_to_book").join(sums, "ticker", "left")
            .select("ticker", F.coalesce("last", F.lit(0.0)).alias("last_year"),
                    (F.coalesce("six", F.lit(0.0)) / divisor).alias("avg_6y"),
                    F.coalesce("price_to_book", F.lit(0.0)).alias("price_to_book")))


def normalized_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("ticker", canonical_ticker("symbol"))


def tick_order() -> Column:
    """(ts, seq) as one number, so that the latest tick comes out of a hash aggregation.

    The greatest of a struct would need every tick sorted by its group first.
    Microseconds take the upper digits and ``seq`` the lower 19; missing parts sort first.
    """
    micros = F.coalesce(F.unix_micros("ts"), F.lit(-10 ** 16)).cast("decimal(17,0)")
    return micros * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.coalesce("seq", F.lit(-1)).cast("decimal(19,0)")


def latest_tick(name: str, cond=None) -> tuple[list[Column], Column]:
    """Aggregates for the latest tick (meeting ``cond``), and the struct (ts, seq, close) to read from them."""
    order = tick_order() if cond is None else F.when(cond, tick_order())
    parts = [F.max_by(c, order).alias(f"_{name}_{c}") for c in ("ts", "seq", "close")]
    found = F.max(order.isNotNull()).alias(f"_{name}")
    tick = F.struct(*[F.col(f"_{name}_{c}").alias(c) for c in ("ts", "seq", "close")])
    return [found, *parts], F.when(F.col(f"_{name}"), tick).alias(name)


def latest_by_ticker(ticks: DataFrame, **conditions) -> DataFrame:
    """Per canonical ticker, the latest (ts, seq, close) tick meeting each named condition.

    ``conditions`` maps an output column to a filter Column, or to None for
    every tick.  Ticks are first reduced per raw symbol spelling (map-side
    partial aggregation, so a ticker carrying a large share of the feed is
    reduced before the shuffle); the spelling is then normalised on those few
    reduced rows instead of on every tick, and the spellings of one ticker
    combine with a second max.
    """
    if not conditions:
        conditions = {"t": None}
    latest = [latest_tick(n, c) for n, c in conditions.items()]
    by_symbol = (ticks.groupBy("symbol").agg(*[a for aggregates, _ in latest for a in aggregates])
                 .select("symbol", *[tick for _, tick in latest]))
    return (by_symbol.withColumn("ticker", canonical_ticker("symbol")).groupBy("ticker")
            .agg(*[F.max(n).alias(n) for n in conditions]))


def latest_quotes(ticks: DataFrame, listings: DataFrame, as_of: str = "2024-01-01 00:00:00",
                  missing: float | None = 0.0) -> DataFrame:
    """Last close per listed ticker up to ``as_of``; no tick gives ``missing``."""
    last = latest_by_ticker(ticks.filter(F.col("ts") <= F.to_timestamp(F.lit(as_of))))
    miss = F.lit(missing).cast("double")
    return (listings.select("ticker").join(last, "ticker", "left")
            .select("ticker",
                    F.when(F.col("t").isNull(), miss).otherwise(round2(F.col("t.close"))).alias("close"),
                    F.col("t.ts").alias("ts"), F.col("t.seq").alias("seq")))


def price_with_fallback(ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Primary feed's last valid close, else the secondary's, else NULL; 2 places."""
    valid = F.col("close").isNotNull() & (F.col("close") != 0)
    src = F.col("source")
    last = latest_by_ticker(ticks, a=valid & (src == PRIMARY_FEED), b=valid & (src == SECONDARY_FEED))
    return (listings.select("ticker").join(last, "ticker", "left")
            .select("ticker",
                    round2(F.coalesce(F.col("a.close"), F.col("b.close"))).alias("price"),
                    F.when(F.col("a").isNotNull(), F.lit(PRIMARY_FEED))
                    .when(F.col("b").isNotNull(), F.lit(SECONDARY_FEED)).alias("price_source")))


def daily_closes(ticks: DataFrame, tz: str = EXCHANGE_TZ, seq_block: int | None = SEQ_BLOCK) -> DataFrame:
    """Per ticker and local trading day: last close, high, low and distinct ticks.

    Repeated deliveries are found by sorting each ticker-day's ticks by ``seq``,
    in blocks of ``seq_block`` consecutive numbers.  A distinct count would deal
    the ticks out by ``seq``, so that every day leaves partial results in many
    partitions, to be shuffled again.  Blocks keep a day's ticks together, and a
    very busy day is still shared by several tasks.  ``None`` takes the distinct
    count, which will do for the ticks of one ticker.
    """
    valid = (normalized_ticks(ticks).filter(F.col("close").isNotNull() & (F.col("close") != 0))
             .withColumn("day", F.to_date(F.from_utc_timestamp("ts", tz))))
    distinct_ticks = F.count_distinct("seq")
    if seq_block is not None:
        # day and block lead the sort because ticks mostly arrive in that order
        by_seq = Window.partitionBy("day", "block", "ticker").orderBy("seq")
        valid = (valid.withColumn("block", F.expr(f"seq div {seq_block}"))
                 .withColumn("repeated", F.col("seq").eqNullSafe(F.lag("seq").over(by_seq))))  # true for a missing seq too
        distinct_ticks = F.count_if(~F.col("repeated"))
    return (valid.groupBy("ticker", "day")
            .agg(F.max_by("close", tick_order()).alias("close"), F.max("close").alias("high"),
                 F.min("close").alias("low"), distinct_ticks.alias("ticks")))


def symbol_map(ticks: DataFrame, payouts: DataFrame, listings: DataFrame,
               funds: DataFrame) -> DataFrame:
    """Every raw symbol spelling to its ticker, with the suffixed form and a listed flag."""
    symbols = ticks.select("symbol").union(payouts.select("symbol")).distinct()
    universe = (listings.select("ticker").union(funds.select("ticker")).distinct()
                .withColumn("in_listings", F.lit(True)))
    return (symbols.withColumn("ticker", canonical_ticker("symbol"))
            .join(universe, "ticker", "left")
            .select("symbol", "ticker", F.concat("ticker", F.lit(".SA")).alias("with_suffix"),
                    F.coalesce("in_listings", F.lit(False)).alias("in_listings")))


_TICKER_SQL = "regexp_replace(upper(trim(symbol)), '\\.SA$', '')"
_PAY_SQL = f"""pay AS (SELECT DISTINCT symbol, paid_at, amount, kind, source FROM payouts),
p AS (SELECT {_TICKER_SQL} AS ticker, year(paid_at) AS year, paid_at, amount FROM pay)"""
_TICK_SQL = f"t AS (SELECT *, {_TICKER_SQL} AS ticker FROM quote_ticks)"

# DuckDB statements of the market queries (default parameters), used by the tests.
DIVIDENDS_BY_YEAR_SQL = f"""
WITH {_PAY_SQL}
SELECT ticker, year, coalesce(sum(amount), 0) AS total, count(*) AS payments
FROM p GROUP BY ticker, year
"""

TRAILING_DIVIDENDS_SQL = f"""
WITH {_PAY_SQL},
l AS (SELECT ticker, amount, timezone('America/Sao_Paulo', paid_at) AS lt FROM p)
SELECT ticker,
  CASE WHEN count(*) FILTER (WHERE lt <= TIMESTAMP '2024-01-15 00:00:00') > 0 THEN
    round(coalesce(sum(amount) FILTER (WHERE lt <= TIMESTAMP '2024-01-15 00:00:00'
                                       AND lt > TIMESTAMP '2023-01-15 00:00:00'), 0), 2) END AS last_1y,
  CASE WHEN count(*) FILTER (WHERE lt <= TIMESTAMP '2024-01-15 00:00:00') > 0 THEN
    round(coalesce(sum(amount) FILTER (WHERE lt <= TIMESTAMP '2024-01-15 00:00:00'
                                       AND lt > TIMESTAMP '2018-01-15 00:00:00'), 0), 2) END AS last_6y,
  CASE WHEN count(*) FILTER (WHERE lt <= TIMESTAMP '2024-01-15 00:00:00') > 0 THEN
    round(coalesce(sum(amount) FILTER (WHERE lt <= TIMESTAMP '2024-01-15 00:00:00'), 0), 2) END AS all_time
FROM l GROUP BY ticker
"""

DIVIDEND_REFRESH_SQL = f"""
WITH {_PAY_SQL},
s AS (SELECT ticker, sum(coalesce(amount, 0)) FILTER (WHERE year = 2023) AS last,
             sum(coalesce(amount, 0)) FILTER (WHERE year >= 2017 AND year <> 2024) AS avg_sum,
             sum(coalesce(amount, 0)) AS total FROM p GROUP BY ticker)
SELECT l.ticker, round(coalesce(last, 0), 2) AS div_last_year,
       round(coalesce(avg_sum, 0) / 6, 2) AS div_avg, round(coalesce(total, 0), 2) AS div_total
FROM listings l LEFT JOIN s USING (ticker)
"""

FUND_DIVIDEND_REPORT_SQL = f"""
WITH {_PAY_SQL},
s AS (SELECT ticker, sum(coalesce(amount, 0)) FILTER (WHERE year = 2023) AS last,
             sum(coalesce(amount, 0)) FILTER (WHERE year BETWEEN 2017 AND 2023) AS six
      FROM p GROUP BY ticker)
SELECT f.ticker, coalesce(last, 0) AS last_year, coalesce(six, 0) / 6 AS avg_6y,
       coalesce(f.price_to_book, 0) AS price_to_book
FROM fund_profiles f LEFT JOIN s USING (ticker)
"""

LATEST_QUOTES_SQL = f"""
WITH {_TICK_SQL},
k AS (SELECT ticker, arg_max(close, (ts, seq)) AS close, max((ts, seq)) AS m FROM t
      WHERE ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY ticker)
SELECT l.ticker, CASE WHEN k.ticker IS NULL THEN 0 ELSE round(k.close, 2) END AS close,
       k.m[1] AS ts, k.m[2] AS seq
FROM listings l LEFT JOIN k USING (ticker)
"""

PRICE_WITH_FALLBACK_SQL = f"""
WITH {_TICK_SQL},
k AS (SELECT ticker,
        arg_max(close, (ts, seq)) FILTER (WHERE source = 'feed_a' AND close IS NOT NULL AND close <> 0) AS a,
        arg_max(close, (ts, seq)) FILTER (WHERE source = 'feed_b' AND close IS NOT NULL AND close <> 0) AS b
      FROM t GROUP BY ticker)
SELECT l.ticker, round(coalesce(a, b), 2) AS price,
       CASE WHEN a IS NOT NULL THEN 'feed_a' WHEN b IS NOT NULL THEN 'feed_b' END AS price_source
FROM listings l LEFT JOIN k USING (ticker)
"""

DAILY_CLOSES_SQL = f"""
WITH {_TICK_SQL}
SELECT ticker, CAST(timezone('America/Sao_Paulo', ts) AS DATE) AS day,
       arg_max(close, (ts, seq)) AS close, max(close) AS high, min(close) AS low,
       count(DISTINCT seq) AS ticks
FROM t WHERE close IS NOT NULL AND close <> 0
GROUP BY 1, 2
"""

SYMBOL_MAP_SQL = f"""
WITH s AS (SELECT symbol FROM quote_ticks UNION SELECT symbol FROM payouts),
u AS (SELECT ticker FROM listings UNION SELECT ticker FROM fund_profiles),
m AS (SELECT symbol, {_TICKER_SQL} AS ticker FROM s)
SELECT symbol, m.ticker, m.ticker || '.SA' AS with_suffix, u.ticker IS NOT NULL AS in_listings
FROM m LEFT JOIN u ON u.ticker = m.ticker
"""
