"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the documents that the stage before it kept and the folder with the
stored tables, and returns documents again.  The last one returns the mix: the documents it uses,
with ``copies``, how often each is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm import boilerplate, decontaminate, mixing, neardup, quality
from screenwise.llm.text import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the certified cutoffs reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources share; every document stays, with its length brought up to date."""
    cut = boilerplate.cut_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, told by their pairs of neighbouring words."""
    return neardup.drop_near_duplicates(docs, shingle=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix uses, with their sizes, targets and number of copies."""
    mix = mixing.source_mix(docs, whole=True).filter("copies > 0")
    added = [c for c in mix.columns if c not in ("doc_id", "source", "document")]
    return mix.select(*[F.col("document")[c].alias(c) for c in docs.columns if c not in added], *added)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), spark, f"pipeline_{name}")
    return docs
