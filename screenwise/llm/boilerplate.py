"""Removing lines that many distinct sites share.

One HyperLogLog sketch of sites per line hash merges by aggregation, so a line seen everywhere costs
no more than any other.  Lines whose estimate lies near the threshold get an exact count of distinct
sites.  Long lines hardly repeat by chance, so two sites are enough for them.  A line above the threshold stays in one document, the one with the smallest key, and is cut
from all others.

Defined results for odd input: NULL and empty texts stay as they are; a NULL site is a site of its
own; rows that share a key are treated as one document; rows without a key keep no shared line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import GAP, stored

MIN_SITES = 3             # distinct sites from which a line counts as boilerplate
LONG_WORDS = 50           # lines of at least so many words count from LONG_SITES sites
LONG_SITES = 2
MIN_WORDS = 3             # shorter lines are never cut
SKETCH_BITS = 10          # 1,024 registers: standard error 3.3 %
NEAR = 4 * 1.04 / math.sqrt(2 ** SKETCH_BITS)   # estimates this close to the threshold are recounted


def _line_hash(line: Column) -> Column:
    """Hash of a line without outer blanks, odd for long lines; NULL for lines that are too short to cut."""
    word = GAP.replace("[", "[^", 1)
    # Possessive and anchored, so that lines with fewer words are read only once.
    long = (F.length(line) >= 2 * LONG_WORDS - 1) & line.rlike(f"^(?:{GAP}+)?(?:{word}+{GAP}+){{{LONG_WORDS - 1}}}{word}")
    return F.when(line.rlike(f"(?:{word}{GAP}){{{MIN_WORDS - 1}}}{word}"),
                  F.xxhash64(F.trim(line)).bitwiseAND(F.lit(-2)).bitwiseOR(long.cast("long")))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` and ``home`` (smallest key) of the lines on at least ``min_sites`` distinct sites.

    Long lines, known by their odd hash, need ``LONG_SITES`` at most.

    ``lines`` holds ``id``, ``site`` and ``line``, one row per document and distinct line hash.
    """
    spark = lines.sparkSession
    needed = F.when(F.col("line").bitwiseAND(F.lit(1)) == 1, min(LONG_SITES, min_sites)).otherwise(min_sites)
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.min("id").alias("home"),
                                  (F.min("site") != F.max("site")).alias("several"))
        .filter(F.col("several") | (needed < 2))
        .select("line", "home", F.hll_sketch_estimate("sites").alias("estimate"))
        .filter(F.col("estimate") >= needed * (1 - NEAR) - 1), spark, "line_spread")
    unsure = F.col("estimate") <= needed * (1 + NEAR) + 1
    exact = (lines.join(spread.filter(unsure).select("line"), "line", "left_semi")
             .groupBy("line").agg(F.countDistinct("site").alias("n")).filter(F.col("n") >= needed))
    return spread.filter(~unsure).select("line", "home").union(
        spread.join(exact, "line", "left_semi").select("line", "home"))


def cut_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                     min_sites: int = MIN_SITES) -> DataFrame:
    """All rows of ``docs`` with shared lines cut from their text, and ``n_cut``, the lines cut.

    A column of ``docs`` named ``n_cut`` is replaced.
    """
    spark = docs.sparkSession
    hashes = F.array_distinct(F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), _line_hash))
    # The outer form keeps Spark from hashing every line once more to skip texts without any.
    lines = stored(docs.select(F.col(key).alias("id"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                               F.explode_outer(hashes).alias("line")).filter("line is not null"), spark, "lines")
    shared = stored(shared_lines(lines, min_sites), spark, "shared_lines")
    cuts = (lines.join(shared, "line").filter(~F.col("id").eqNullSafe(F.col("home")))
            .groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_cut")))
    cuts = stored(cuts, spark, "line_cuts")
    all_lines = F.split(F.col(text), "\n")
    left = F.filter(all_lines, lambda line: ~F.coalesce(F.array_contains("_cut", _line_hash(line)), F.lit(False)))
    kept = [c for c in docs.columns if c.lower() != "n_cut"]
    # The cuts grow with the documents, so the join is a shuffle at every size.
    return (docs.select(*kept).join(cuts.hint("merge"), F.col(key).eqNullSafe(F.col("_id")), "left")
            .withColumn("_left", F.when(F.col("_cut").isNotNull(), left))
            .select(*[F.coalesce(F.array_join("_left", "\n"), F.col(text)).alias(c) if c == text else F.col(c) for c in kept],
                    F.coalesce(F.size(all_lines) - F.size("_left"), F.lit(0)).cast("long").alias("n_cut")))


def boilerplate_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return cut_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))
