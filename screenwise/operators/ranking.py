"""Average ranks ("ties share the mean of their positions") without a global window.

An unpartitioned window sorts every row in one task.  ``average_rank`` instead:

1. collapses the scores to (distinct value, tie count) with a partially
   aggregated ``groupBy`` -- a hot tie value becomes one row;
2. cuts the distinct values into buckets on approximate quantile boundaries
   (at most ``buckets`` numbers per ranked column reach the driver);
3. takes per-bucket totals (one row per bucket) and turns them into bucket
   offsets;
4. ranks inside each bucket with a window partitioned by bucket;
5. joins the (value, rank) table back on the value.

rank = rows strictly ahead + (ties + 1) / 2.  NULL and NaN get no rank.
``average_rank_window`` is the plain single-window form, kept as the oracle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def average_rank(df: DataFrame, column: str, rank_name: str, descending: bool = True,
                 buckets: int | None = None) -> DataFrame:
    """Append ``rank_name``: the average rank of ``column`` (1 is best)."""
    return average_ranks(df, [(column, rank_name)], descending, buckets)


def average_ranks(df: DataFrame, specs, descending: bool = True, buckets: int | None = None) -> DataFrame:
    """Append one average-rank column per ``(column, rank_name)`` of ``specs``.

    All columns are ranked together: their values go into one long table
    tagged by column, so the bucket boundaries of every column come from one
    aggregation and the bucket totals from another -- two small results reach
    the driver however many columns are ranked.
    """
    specs = list(specs)
    nb = buckets or max(1, df.sparkSession.sparkContext.defaultParallelism, DEFAULT_BUCKETS)
    probs = [i / nb for i in range(1, nb)]
    items = F.array(*[F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_v"))
                      for i, (c, _) in enumerate(specs)])
    scored = df.select(F.inline(items)).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = scored.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_ties"))
    quantiles = {r["_c"]: r["_q"] for r in counts.groupBy("_c").agg(
        F.percentile_approx("_v", probs, 4 * nb).alias("_q")).collect()}
    bounds = {i: sorted(set(b for b in (quantiles.get(i) or []) if b is not None and not math.isnan(b)))
              for i in range(len(specs))}

    # bucket 0 holds the best values; equal values always share a bucket
    def bucket_of(i):
        if not bounds[i]:
            return F.lit(0)
        arr = F.array(*[F.lit(float(b)) for b in bounds[i]])
        if descending:
            return F.size(F.filter(arr, lambda b: b > F.col("_v")))
        return F.size(F.filter(arr, lambda b: b < F.col("_v")))

    def per_column(fn):
        expr = None
        for i in range(len(specs)):
            expr = F.when(F.col("_c") == i, fn(i)) if expr is None else expr.when(F.col("_c") == i, fn(i))
        return expr

    counts = counts.withColumn("_b", per_column(bucket_of))
    totals = {(r["_c"], r["_b"]): r["_n"] for r in
              counts.groupBy("_c", "_b").agg(F.sum("_ties").alias("_n")).collect()}

    def offset_of(i):
        offsets, running = [], 0
        for b in range(len(bounds[i]) + 1):
            offsets.append(float(running))
            running += totals.get((i, b), 0)
        return F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_b") + 1)

    order = F.col("_v").desc() if descending else F.col("_v").asc()
    w = Window.partitionBy("_c", "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        "_c", "_v",
        (per_column(offset_of) + F.coalesce(F.sum("_ties").over(w), F.lit(0)).cast("double")
         + (F.col("_ties") + 1) / 2.0).alias("_r"))
    out = df
    for i, (column, rank_name) in enumerate(specs):
        v = F.col(column).cast("double")
        key = f"_v{i}"
        mine = ranks.filter(F.col("_c") == i).select(F.col("_v").alias(key), F.col("_r").alias(rank_name))
        out = out.withColumn(key, F.when(~F.isnan(v), v)).join(mine, key, "left").drop(key)
    return out


def average_rank_window(df: DataFrame, column: str, rank_name: str,
                        descending: bool = True) -> DataFrame:
    """The same ranks with one global window (single task): the test oracle."""
    v = F.col(column)
    valid = v.isNotNull() & ~F.isnan(v)
    key = F.when(valid, v)
    order = key.desc_nulls_last() if descending else key.asc_nulls_last()
    w = Window.orderBy(order)
    ties = Window.partitionBy(key)
    r = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    return df.withColumn(rank_name, F.when(valid, r.cast("double")))
