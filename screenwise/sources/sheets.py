"""Spreadsheet exports: semicolon sheets with decimal commas, and reading them back.

A sheet is written as one CSV folder (``sep=";"``, header line first).
Numbers are rounded half-up to 2 places and written in plain decimal with a
comma as the decimal sign (``12000000,00``, ``-3,50``); NULL is an empty cell.
Writing replaces the previous sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sheet_cell(c) -> F.Column:
    """A number as sheet text: 2 places, plain decimal, comma as decimal sign, NULL as ''."""
    col = c if isinstance(c, F.Column) else F.col(c)
    text = F.round(col, 2).cast(T.DecimalType(38, 2)).cast("string")
    return F.coalesce(F.translate(text, ".", ","), F.lit(""))


def sheet_rows(df: DataFrame, key_columns) -> DataFrame:
    """Every non-key numeric column formatted as sheet text; text columns unchanged."""
    out = []
    for f in df.schema.fields:
        if f.name in key_columns or isinstance(f.dataType, T.StringType):
            out.append(F.col(f.name))
        else:
            out.append(sheet_cell(f.name).alias(f.name))
    return df.select(*out)


def export_sheet(rows: DataFrame, path: str) -> None:
    """Replace the sheet at ``path`` with a header and the rows."""
    (rows.write.mode("overwrite").option("sep", ";").option("header", True)
     .option("emptyValue", "").option("nullValue", "").csv(path))


def read_sheet_exports(spark: SparkSession, path: str, columns, ticker_from_path: bool = False,
                       numeric=None) -> DataFrame:
    """Read every sheet export under ``path`` into one panel.

    Header rows are recognised by content, not position, so any number of them
    may lead each file: a row whose first cell equals the first column name is
    a header.  Rows with a blank ticker are dropped; a ticker without figures stays.  With ``ticker_from_path`` each file is one
    ticker's tab named ``<TICKER>.csv`` and the ticker comes from the file
    name, or from a ``ticker=<TICKER>`` folder.  ``numeric`` columns are parsed
    from decimal-comma text.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = (spark.read.schema(schema).option("sep", ";").option("header", False)
           .csv(path).select("*", F.col("_metadata.file_path").alias("_file")))
    is_header = F.trim(F.col(columns[0])) == F.lit(columns[0])
    rows = raw.filter(~F.coalesce(is_header, F.lit(False)))
    if ticker_from_path:
        folder = F.regexp_extract("_file", r"ticker=([^/]+)/[^/]*$", 1)
        name = F.regexp_extract("_file", r"([^/.]+)(\.[^/]*)?$", 1)
        rows = rows.withColumn("ticker", F.when(folder != "", folder).otherwise(name))
    rows = rows.filter(F.coalesce(F.trim(F.col("ticker")), F.lit("")) != "")
    for c in numeric or []:
        rows = rows.withColumn(c, F.translate(F.trim(F.col(c)), ",", ".").try_cast("double"))
    return rows.drop("_file")
