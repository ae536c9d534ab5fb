"""Streaming jobs equal their batch counterparts and are idempotent across restarts."""

import datetime
import shutil
import tempfile

from screenwise.operators import market as mk
from screenwise.operators import pages as pg
from screenwise.operators.accounts import mark_missing
from screenwise.plans import jobs
from screenwise.streaming import ingest


def test_quote_stream_equals_batch_and_restarts(spark, sf01):
    out = tempfile.mkdtemp(prefix="quotes-")
    first = {r["ticker"]: r for r in jobs.quote_refresh_stream(spark, sf01, out_dir=out).collect()}
    again = {r["ticker"]: r for r in jobs.quote_refresh_stream(spark, sf01, out_dir=out).collect()}
    assert first == again
    listings = {r["ticker"]: r for r in spark.read.parquet(f"{sf01}/listings.parquet").collect()}
    batch = {r["ticker"]: r for r in mk.latest_quotes(spark.read.parquet(f"{sf01}/quote_ticks.parquet"),
                                                      spark.read.parquet(f"{sf01}/listings.parquet"),
                                                      as_of="2100-01-01 00:00:00").collect()}
    assert set(first) == set(listings)
    for t, r in first.items():
        if listings[t]["price"] is None:
            assert r["price"] == batch[t]["close"]
        else:
            assert r["price"] == listings[t]["price"]


def test_page_ingest_loads_each_ticker_once(spark, sf01):
    out = tempfile.mkdtemp(prefix="ingest-")
    loaded = jobs.accounts_page_ingest(spark, sf01, out_dir=out)
    n = loaded.count()
    assert n > 0
    assert loaded.groupBy("ticker", "year").count().filter("count > 1").count() == 0
    again = jobs.accounts_page_ingest(spark, sf01, out_dir=out)
    assert again.count() == n
    ledger = spark.read.parquet(f"{sf01}/ledger_entries.parquet").filter("stage = 'accounts'")
    assert loaded.join(ledger, "ticker", "left_semi").count() == 0
    pages = spark.read.parquet(f"{sf01}/filing_pages.parquet")
    expect = pg.statement_wide(pg.statement_values(pages, spark.read.parquet(f"{sf01}/metric_aliases.parquet")))
    expect = mark_missing(expect.join(ledger, "ticker", "left_anti"), ["revenue"])
    assert expect.count() == n
    diff = expect.select("ticker", "year", "revenue").exceptAll(loaded.select("ticker", "year", "revenue"))
    assert diff.count() == 0


def test_replayed_page_batches_keep_their_rows(spark, sf01):
    """A stop after or before the ledger write, then the same batch again: nothing lost, nothing twice."""
    day = datetime.date(2024, 1, 15)
    pages = spark.read.parquet(f"{sf01}/filing_pages.parquet").filter("kind = 'statement'")
    aliases = spark.read.parquet(f"{sf01}/metric_aliases.parquet")
    ledger = spark.createDataFrame([], "stage string, ticker string, run_date date")
    tickers = sorted(r["ticker"] for r in pages.select("ticker").distinct().collect())
    middle = tickers[len(tickers) // 2]
    # the second batch repeats a ticker of the first one
    batches = [pages.filter(f"ticker <= '{middle}'"), pages.filter(f"ticker >= '{middle}'")]
    out = tempfile.mkdtemp(prefix="replay-")

    def rows(folder):
        loaded = spark.read.parquet(f"{folder}/accounts")
        return sorted((r["ticker"], r["year"], r["batch_id"], r["revenue"]) for r in loaded.collect())
    for i, batch in enumerate(batches):
        ingest.load_batch(batch, i, ledger, aliases, out, day)
    first = rows(out)
    assert {r[2] for r in first} == {0, 1} and len({r[:2] for r in first}) == len(first)
    before = tempfile.mkdtemp(prefix="replay-")
    for part in ["accounts", "claimed", "ledger/batch_id=0"]:
        shutil.copytree(f"{out}/{part}", f"{before}/{part}", dirs_exist_ok=True)
    for folder in (out, before):
        ingest.load_batch(batches[1], 1, ledger, aliases, folder, day)
        assert rows(folder) == first
