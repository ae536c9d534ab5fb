"""Feature preparation from earlier verdicts: indicators, class indexes and stable splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import LABEL_COLUMNS, LABEL_VALUES, METRICS
from .accounts import LATEST_LOAD_ORDER


def one_hot_labels(verdicts: DataFrame, columns=LABEL_COLUMNS, values=LABEL_VALUES,
                   passthrough=("total_rank", "buy")) -> DataFrame:
    """One 0/1 column ``<label>_<value>`` per label column and value; NULL gives all zeros."""
    ind = [F.coalesce((F.col(c) == v).cast("int"), F.lit(0)).alias(f"{c}_{v}")
           for c in columns for v in values]
    return verdicts.select("ticker", *ind, *passthrough)


def encode_labels(df: DataFrame, column: str = "buy") -> DataFrame:
    """Class to its position among the sorted distinct classes (as a double), and back.

    Uses MLlib's ``StringIndexer`` in alphabetical order; the fitted model holds
    only the distinct classes.  NULL stays NULL.
    """
    from pyspark.ml.feature import IndexToString, StringIndexer
    model = StringIndexer(inputCol=column, outputCol=f"{column}_index",
                          stringOrderType="alphabetAsc", handleInvalid="keep").fit(df)
    indexed = model.transform(df).withColumn(
        f"{column}_index", F.when(F.col(column).isNotNull(), F.col(f"{column}_index")))
    back = IndexToString(inputCol=f"{column}_index", outputCol="decoded", labels=model.labels)
    filled = indexed.withColumn("_i", F.coalesce(F.col(f"{column}_index"), F.lit(0.0)))
    decoded = back.setInputCol("_i").transform(filled)
    return decoded.select("ticker", column, f"{column}_index",
                          F.when(F.col(column).isNotNull(), F.col("decoded")).alias("decoded"))


def split_side(key, seed: int = 42, test_fraction: float = 0.3) -> F.Column:
    """'test' or 'train' from a hash of (key, seed) only: stable across runs and partitionings."""
    k = key if isinstance(key, F.Column) else F.col(key)
    u = F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    return F.when(u < test_fraction, "test").otherwise("train")


def split_rows(df: DataFrame, key: str = "ticker", test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    return df.select(key, split_side(key, seed, test_fraction).alias("side"))


def training_table(verdicts: DataFrame, current: DataFrame, suffix: str = "_verdict") -> DataFrame:
    """Each screened ticker's verdict joined to each of its yearly accounts rows (inner)."""
    keep = ["ticker", *LABEL_COLUMNS, "total_rank", "buy"]
    v = verdicts.select(*keep)
    clash = (set(v.columns) & set(current.columns)) - {"ticker"}
    v = v.select(*[F.col(c).alias(c + suffix) if c in clash else F.col(c) for c in v.columns])
    return current.select("ticker", "year", *METRICS).join(v, "ticker", "inner")


# DuckDB statement of the verdict training rows, used by the tests.
VERDICT_TRAINING_ROWS_SQL = f"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY {LATEST_LOAD_ORDER}) AS rn
    FROM accounts) WHERE rn = 1)
SELECT c.ticker, c.year, {", ".join("c." + m for m in METRICS)},
       {", ".join("v." + c for c in LABEL_COLUMNS)}, v.total_rank, v.buy
FROM cur c JOIN verdicts v ON v.ticker = c.ticker
"""

LABEL_ONE_HOT_SQL = f"""
SELECT ticker, {", ".join(f"coalesce(({c} = '{v}')::int, 0) AS {c}_{v}" for c in LABEL_COLUMNS for v in LABEL_VALUES)},
       total_rank, buy
FROM verdicts
"""
