"""Column expressions for words and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir

# Separators of plain words: the space and the control characters tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"
# Separators of alphanumeric words: every ASCII character but digits and letters.
NON_ALNUM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else, so that other scripts stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, gap: str = GAP) -> Column:
    """The words of a text in order; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def stored(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Several steps can then read it without repeating the work behind it, and a lost executor
    costs only the tasks it was running.
    """
    path = new_output_dir(spark, f"llm/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored table for broadcasting when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
