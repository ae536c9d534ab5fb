"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (``a``, ``b``).

    Every round takes the smallest label among the neighbours and then follows that label one
    step further, so labels travel in growing strides.  Neighbours are reduced by a partial
    aggregation, never gathered, and each round is written out, so lineage stays short.
    """
    spark = edges.sparkSession
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), spark, "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), spark, "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        stepped = labels.join(near, F.col("node") == F.col("a"), "left").select(
            "node", "component", F.least("component", "near").alias("step"))
        parents = labels.select(F.col("node").alias("parent"), F.col("component").alias("above"))
        moved = stored(stepped.join(parents, F.col("step") == F.col("parent"), "left").select(
            "node", F.least("step", "above").alias("component"),
            (F.least("step", "above") < F.col("component")).alias("moved")), spark, "labels")
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels
