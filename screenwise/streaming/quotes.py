"""Quote refresh as a Structured Streaming job.

Ticks are read as a file stream.  A streaming aggregation keeps, per ticker,
the tick with the greatest (ts, seq) -- its state is one row per ticker, so it
is bounded by the universe, not by the number of ticks -- and every
micro-batch writes the complete state under its batch id.  A replayed batch
overwrites its own folder, so restarts add nothing twice, and however the
stream is cut into batches the final state is the same.  The listings are then
refreshed from the last state snapshot in one batch join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round2
from ..functions.symbols import canonical_ticker
from ..operators.ledger import last_refresh
from ..operators.market import latest_tick
from ..tables import SCHEMAS


def stream_path(tables_dir: str, name: str) -> str:
    """A glob naming exactly one stored table, as the file stream source needs a pattern."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def run_latest_ticks(spark: SparkSession, tables_dir: str, state_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the tick stream to completion (available-now) and return the latest state."""
    reader = spark.readStream.schema(SCHEMAS["quote_ticks"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ticks = reader.parquet(stream_path(tables_dir, "quote_ticks"))
    aggregates, tick = latest_tick("t")
    latest = (ticks.withColumn("ticker", canonical_ticker("symbol"))
              .groupBy("ticker").agg(*aggregates).select("ticker", tick))

    def write_state(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")

    query = (latest.writeStream.outputMode("complete").foreachBatch(write_state)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    state = spark.read.parquet(state_dir)
    last = state.agg(F.max("batch_id")).first()[0]
    return state.filter(F.col("batch_id") == last).drop("batch_id")


def refresh_prices(listings: DataFrame, latest: DataFrame, ledger: DataFrame, as_of,
                   missing: float = 0.0) -> DataFrame:
    """Set the price of due listings (NULL price) to their latest close; no tick gives ``missing``.

    Nothing is due when quotes were already refreshed on ``as_of``.
    """
    import datetime as _dt
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)[:10])
    nothing_due = last_refresh(ledger, "quotes") == day
    due = F.lit(False) if nothing_due else F.col("price").isNull()
    joined = listings.join(latest.select("ticker", "t"), "ticker", "left")
    new_price = F.when(F.col("t").isNull(), F.lit(missing)).otherwise(round2(F.col("t.close")))
    cols = [F.when(due, new_price).otherwise(F.col("price")).alias("price") if c == "price" else F.col(c)
            for c in listings.columns]
    return joined.select(*cols, due.alias("_refreshed"))
