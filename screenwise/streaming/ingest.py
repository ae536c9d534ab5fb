"""Resumable loading of annual accounts from stored statement pages.

Pages arrive as a file stream.  Each micro-batch loads the statement pages of
tickers that neither the progress ledger nor an earlier batch holds, and
writes under its batch id first the tickers it claims, then their rows, then
their ledger entries.  A batch only heeds entries of earlier batches, so one
that is replayed after a stop claims the same tickers and writes the same rows
again, wherever the stop came.  Not-found pages count as processed and load
nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.accounts import mark_missing
from ..operators.pages import NOT_FOUND_MARKER, STATEMENT_COLUMNS, statement_values, statement_wide
from ..tables import METRICS, SCHEMAS
from .quotes import stream_path

STAGE = "accounts"


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything the batches wrote under ``path``; empty before the first one."""
    try:
        return spark.read.schema(f"{schema}, batch_id long").parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id long")


def page_accounts(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """First-load accounts rows of each ticker's latest statement page; absent figures carry the marker."""
    loaded_at = (pages.filter((F.col("kind") == "statement") & ~F.col("html").contains(NOT_FOUND_MARKER))
                 .groupBy("ticker").agg(F.max("fetched_at").alias("loaded_at")))
    read = [*STATEMENT_COLUMNS, "equity"]
    wide = statement_wide(statement_values(pages, aliases), read).join(loaded_at, "ticker")
    return mark_missing(wide.select(
        "ticker", F.col("year").cast("int"),
        *[(F.col(m) if m in read else F.lit(None).cast("double")).alias(m) for m in METRICS],
        "loaded_at"))


def load_batch(batch: DataFrame, batch_id: int, ledger: DataFrame, aliases: DataFrame, out_dir: str,
               run_date: _dt.date) -> None:
    """Load one batch of pages; running it again with the same ``batch_id`` gives the same files."""
    spark = batch.sparkSession
    earlier = _written(spark, f"{out_dir}/ledger", "ticker string").filter(F.col("batch_id") < batch_id)
    done = ledger.filter(F.col("stage") == STAGE).select("ticker").union(earlier.select("ticker"))
    statements = batch.filter(F.col("kind") == "statement")
    claimed = f"{out_dir}/claimed/batch_id={batch_id}"
    (statements.select("ticker").distinct().join(done, "ticker", "left_anti")
     .write.mode("overwrite").parquet(claimed))
    todo = spark.read.schema("ticker string").parquet(claimed)
    (page_accounts(statements.join(todo, "ticker", "left_semi"), aliases)
     .write.mode("overwrite").parquet(f"{out_dir}/accounts/batch_id={batch_id}"))
    (todo.select(F.lit(STAGE).alias("stage"), "ticker", F.lit(run_date).alias("run_date"))
     .write.mode("overwrite").parquet(f"{out_dir}/ledger/batch_id={batch_id}"))


def run_ingest(spark: SparkSession, tables_dir: str, ledger: DataFrame, aliases: DataFrame,
               out_dir: str, checkpoint: str, as_of="2024-01-15", files_per_batch: int = 256) -> DataFrame:
    """Load statement pages into accounts once per ticker; returns every row loaded so far.

    ``files_per_batch`` bounds the work that a stop can lose.
    """
    run_date = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)[:10])
    pages = (spark.readStream.schema(SCHEMAS["filing_pages"]).option("maxFilesPerTrigger", files_per_batch)
             .parquet(stream_path(tables_dir, "filing_pages")))
    query = (pages.writeStream.foreachBatch(
        lambda batch, batch_id: load_batch(batch, batch_id, ledger, aliases, out_dir, run_date))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["accounts"])
    return _written(spark, f"{out_dir}/accounts", fields).drop("batch_id")
