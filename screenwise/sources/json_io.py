"""JSON readers and writers: dated price files, reports keyed by ticker, ticker-list ledgers.

* A price file holds one object ``{"DATA": [{"date": "dd/MM/yyyy", "value": x}, ...]}``.
* A keyed report holds objects whose single key is a ticker, one per line
  (``{"ABCD3": {"e_y": 1.5, ...}}``) or one object with many tickers per file.
* A ledger file is a bare JSON array of tickers; a missing ledger reads as empty.

Files are read as whole texts (one row per file) and parsed with ``from_json``
against a declared schema, so no schema inference pass touches the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_FILE_SCHEMA = T.StructType([T.StructField("DATA", T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()), T.StructField("value", T.DoubleType())])))])

RANK_REPORT_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in
                                   ["e_y", "roic_score", "rank_e_y", "rank_roic", "rank_total"]])


def _texts(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("wholetext", True).text(path)
            .select(F.col("value").alias("_text"), F.col("_metadata.file_path").alias("_file")))


def read_price_json(spark: SparkSession, path: str) -> DataFrame:
    """Flatten price files into (source file, date, value) rows; dates are day-first."""
    parsed = _texts(spark, path).select("_file", F.from_json("_text", PRICE_FILE_SCHEMA).alias("j"))
    rows = parsed.select("_file", F.inline_outer("j.DATA"))
    return rows.filter(F.col("date").isNotNull()).select(
        F.col("_file").alias("source_file"),
        F.try_to_timestamp(F.col("date"), F.lit("dd/MM/yyyy")).cast("date").alias("date"),
        F.col("value"))


def read_keyed_json(spark: SparkSession, path: str, value_schema: T.DataType = RANK_REPORT_SCHEMA,
                    lines: bool = True) -> DataFrame:
    """Objects keyed by ticker into (ticker, value) rows; ``value`` follows ``value_schema``."""
    schema = T.MapType(T.StringType(), value_schema)
    if lines:
        src = spark.read.text(path).select(F.col("value").alias("_text"))
    else:
        src = _texts(spark, path).select("_text")
    src = src.filter(F.trim("_text") != "")
    return src.select(F.explode(F.from_json("_text", schema)).alias("ticker", "value"))


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """Bare ticker arrays into one row per ticker; a missing path reads as an empty ledger."""
    try:
        texts = _texts(spark, path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "ticker string")
        raise
    arr = F.from_json("_text", T.ArrayType(T.StringType()))
    return texts.select(F.explode(arr).alias("ticker"))


def write_keyed_report(rows: DataFrame, path: str, key: str = "ticker") -> None:
    """Write one ``{key_value: {other columns}}`` object per line."""
    body = F.struct(*[F.col(c) for c in rows.columns if c != key])
    rows.select(F.to_json(F.create_map(F.col(key), body), {"ignoreNullFields": "false"}).alias("value")) \
        .write.mode("overwrite").text(path)
