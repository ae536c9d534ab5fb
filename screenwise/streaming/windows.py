"""Buy windows from a stream of ticks: periods in which a good stock trades below its fair price.

The stream keeps each ticker-day's latest tick.  Its state has one row per
ticker and trading day, whatever the number of ticks, and has no time limit,
because a late tick may change any day.  Every micro-batch writes the days it
changed under its batch id, so a replayed batch only overwrites its own rows.
The windows are then cut from the days' last states, which makes them those of
the whole table however the ticks arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.symbols import canonical_ticker
from ..operators.decisions import count_labels
from ..operators.market import EXCHANGE_TZ, tick_order
from ..tables import NO, SCHEMAS, STABLE, YES
from .quotes import stream_path


def run_daily_closes(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the tick stream to completion (available-now) and return ``ticker``, ``day`` and ``close``."""
    reader = spark.readStream.schema(SCHEMAS["quote_ticks"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ticks = reader.parquet(stream_path(tables_dir, "quote_ticks")).filter(F.col("close").isNotNull() & (F.col("close") != 0))
    closes = (ticks.groupBy(canonical_ticker("symbol").alias("ticker"), F.to_date(F.from_utc_timestamp("ts", EXCHANGE_TZ)).alias("day"))
              .agg(F.max_by("close", tick_order()).alias("close")))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    query = (closes.writeStream.outputMode("update").foreachBatch(write_changes)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    changes = spark.read.schema("ticker string, day date, close double, batch_id long").parquet(out_dir)
    return changes.groupBy("ticker", "day").agg(F.max_by("close", "batch_id").alias("close"))


def buy_candidates(verdicts: DataFrame, listings: DataFrame) -> DataFrame:
    """``ticker`` and ``fair_price`` of stocks with more favourable than unfavourable labels and a fair price."""
    good = verdicts.filter(count_labels([YES, STABLE]) > count_labels([NO])).select("ticker")
    return listings.filter(F.col("fair_price").isNotNull()).select("ticker", "fair_price").join(good, "ticker", "left_semi")


def buy_windows(daily: DataFrame, candidates: DataFrame) -> DataFrame:
    """Unbroken runs of days that close below the fair price; ``closed_on`` is NULL while a run is open."""
    days = Window.partitionBy("ticker").orderBy("day")
    cheap = F.col("fair_price") > F.col("close")
    marked = daily.join(candidates, "ticker").select(
        "ticker", "day", "close", "fair_price", cheap.alias("cheap"), F.lead("day").over(days).alias("next_day"),
        F.count_if(~cheap).over(days).alias("run"))
    return marked.filter("cheap").groupBy("ticker", "run").agg(
        F.min("day").alias("opened_on"), F.max_by("next_day", "day").alias("closed_on"), F.count("*").cast("int").alias("days"),
        F.min("close").alias("lowest_close"), F.first("fair_price").alias("fair_price")).drop("run")
