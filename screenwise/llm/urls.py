"""Allowing or blocking page URLs by policy rules and, where none fits, by a learnt model.

The model is a logistic regression on hashed character n-grams of host and path, trained from a
small table of labelled URLs.

Defined results for odd input: a NULL url or one without ``://`` has an empty host and path, fits
no rule and is judged by the model like any other; labelled rows without a url or label are left
out of the training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import lower_ascii

BUCKETS = 1 << 16         # hashed n-gram features
GRAMS = (3, 4, 5)         # characters in an n-gram

# Policy of the crawl: (host, path prefix, verdict).  A rule covers its host and all subdomains.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL when none does."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _grams(part: Column, mark: str) -> Column:
    """Character n-grams of ``part`` between boundary marks, digits made alike."""
    marked = F.concat(F.lit(mark), F.regexp_replace(part, r"[0-9]+", "0"), F.lit("$"))
    return F.concat(*[F.transform(F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)),
                                  lambda g: F.concat(F.lit(mark), g)) for n in GRAMS])


def _with_grams(urls: DataFrame, url: str) -> DataFrame:
    host, path = url_parts(F.col(url))
    return urls.withColumn("_grams", F.concat(_grams(host, "^"), _grams(path, "/")))


def train_url_model(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> PipelineModel:
    """Fit on a small table of URLs with ``blocked`` 1 or 0."""
    rows = _with_grams(labelled.filter(F.col(url).isNotNull() & F.col(blocked).isNotNull())
                       .select(F.col(url), F.col(blocked).cast("double").alias("_label")), url)
    return Pipeline(stages=[
        HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_grams", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=60,
                           standardization=False, predictionCol="_blocked", rawPredictionCol="_raw", probabilityCol="_p"),
    ]).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, url: str = "url", rules=RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; columns of those names are replaced."""
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict") or c == url]
    scored = model.transform(_with_grams(pages.select(*kept), url))
    host, path = url_parts(F.col(url))
    parts = scored.withColumns({"_host": host, "_path": path})
    ruled = parts.withColumn("_rule", rule_for(F.col("_host"), F.col("_path"), rules))
    return ruled.select(
        *kept, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("_blocked") == 1, "block").otherwise("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, tables_dir: str, labelled: DataFrame) -> DataFrame:
    """Verdict on every stored page's URL, with a model trained from ``labelled``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, train_url_model(labelled)).drop("url")
