"""Quality rules whose cutoffs are chosen from labelled documents under a risk limit.

Every document gets simple measures of its whole text.  For each measure and each stratum
(by default a language) labelled documents decide how strict the cutoff may be: a cutoff is
certified only when the exact binomial tail shows, at the corrected confidence, that it rejects
no more than the allowed share of good documents.  Among certified cutoffs the one that rejects
most low-quality documents net of good ones wins; if none gains anything, that measure rejects
nothing in that stratum.

Defined results for odd input: NULL and empty texts have no words and fail the base rules; a
NULL stratum is a stratum of its own; a stratum without enough labels keeps what the base rules
keep; without any labels only the base rules apply.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import broadcast_if_small, stored, words

WINDOW = 5                # words in a window when looking for repeated passages
FALSE_REJECTION = 0.05    # largest share of good documents that all cutoffs together may reject
RISK = 0.05               # chance that the limit is broken in any stratum
MAX_STRATA = 10_000       # more strata than this are joined by shuffle, not by broadcast
MAX_LABELS = 1_000_000    # more labels than this are joined by shuffle, not by broadcast

# Measures (higher is worse) with the cutoffs that may be chosen for each.
CUTOFFS = {
    "symbol_share": [0.02, 0.05, 0.1, 0.2, 0.5, 1.0],
    "duplicate_line_share": [0.05, 0.1, 0.2, 0.3, 0.5, 0.8],
    "repeat_share": [0.02, 0.05, 0.08, 0.1, 0.15, 0.2],
}


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct column ``measures`` (replacing one of that name) with counts over the whole text (all long).

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters ``#*$%&|<>``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier line;
    ``n_repeat_words``, words inside five-word windows that occur twice or more in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spared = lambda chars: F.length(F.translate(body, chars, ""))
    first = docs.withColumns({
        "_hashes": F.transform(words(F.col(text)), lambda w: F.xxhash64(w)),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    windows = first.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + k) for k in range(WINDOW)]))))
    # Most texts repeat no window; only the others sort theirs to find equal neighbours.
    ordered = windows.withColumn("_ordered", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.array_sort(F.transform("_windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    neighbour = lambda k: F.get(F.col("_ordered"), k)["x"]
    starts = ordered.withColumn("_starts", F.array_sort(F.transform(
        F.filter("_ordered", lambda e, k: e["x"].eqNullSafe(neighbour(k - 1))
                 | e["x"].eqNullSafe(neighbour(k + 1))),
        lambda e: e["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    counts = {
        "n_words": F.size("_hashes"),
        "word_chars": spared(" \t\n\x0b\f\r"),
        "n_symbols": F.length(body) - spared("#*$%&|<>"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    # A condition on the partition is never moved.  Without it, a filter on a measure would be pushed
    # below these steps, and every step would be repeated inside the loops of the next.
    counted = F.struct(*[c.cast("long").alias(n) for n, c in counts.items()])
    return (starts.withColumn("measures", F.when(F.spark_partition_id() >= 0, counted))
            .drop("_hashes", "_lines", "_windows", "_ordered", "_starts"))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    m = F.col("measures")
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def _shares() -> dict[str, Column]:
    m = F.col("measures")
    share = lambda part, whole: F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, shifted by eight so that it holds to double precision."""
    x = n.cast("double") + 9
    shift = reduce(mul, [n.cast("double") + k for k in range(1, 9)])
    return ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5)))
            - F.log(shift))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term.

    Terms more than twelve standard deviations below the mean add less than double precision
    holds, so the sum starts there: its length grows with the square root of ``n``.
    """
    mean, spread = n * p, F.sqrt(n * p * (1 - p))
    first = F.greatest(F.lit(0), F.floor(F.least(mean, k) - 12 * spread - 12)).cast("long")
    term = lambda i: F.exp(_log_factorial(n) - _log_factorial(i) - _log_factorial(n - i)
                           + i * math.log(p) + (n - i) * math.log1p(-p))
    return F.aggregate(F.sequence(first, k), F.lit(0.0), lambda total, i: total + term(i))


def choose_cutoffs(labelled: DataFrame, false_rejection: float = FALSE_REJECTION, risk: float = RISK,
                   cutoffs: dict[str, list[float]] = CUTOFFS) -> DataFrame:
    """One row per stratum with its certified cutoffs, as a map from measure to cutoff.

    ``labelled`` holds ``stratum``, ``measures`` and ``good`` (boolean; NULLs are left out).  The
    allowed share is divided over the measures, the risk over all measures and strata.  A
    stricter cutoff never has the smaller tail, so testing the cutoffs of one measure from
    lenient to strict until one fails needs no further correction.
    """
    spark = labelled.sparkSession
    exceeded = [
        F.transform(F.filter(F.array(*map(F.lit, cutoffs[name])), lambda c: value > c),
                    lambda c: F.struct(F.lit(name).alias("measure"), c.alias("cutoff")))
        for name, value in _shares().items() if name in cutoffs]
    # The nameless entry counts every labelled document once: the size of the holdout.
    everyone = F.array(F.struct(F.lit("").alias("measure"), F.lit(0.0).alias("cutoff")))
    counted = stored(
        labelled.filter(F.col("good").isNotNull() & ~base_failed())
        .select("stratum", F.col("good").cast("long").alias("good"),
                F.explode(F.concat(everyone, *exceeded)).alias("over"))
        .groupBy("stratum", "over.measure", "over.cutoff")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")), spark, "quality_counts")
    holdout = counted.filter("measure = ''").select(F.col("stratum").alias("held"), F.col("good").alias("n_good"))
    strata = max(1, holdout.count())
    tests = counted.filter("measure <> ''").join(holdout, F.col("stratum").eqNullSafe(F.col("held")))
    certified = tests.filter(
        (F.col("bad") > F.col("good"))
        & (binomial_tail(F.col("good"), F.col("n_good"), false_rejection / len(cutoffs))
           <= risk / len(cutoffs) / strata))
    best = certified.groupBy("stratum", "measure").agg(
        F.max_by("cutoff", F.struct(F.col("bad") - F.col("good"), F.col("cutoff"))).alias("cutoff"))
    return stored(best.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs")), spark, "quality_cutoffs")


def judge(measured: DataFrame, chosen: DataFrame, stratum: Column) -> DataFrame:
    """Add, or replace, ``base_failed`` and ``kept``: base rules first, then the stratum's certified cutoffs."""
    limits = broadcast_if_small(chosen.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs")),
                                MAX_STRATA)
    over = [F.coalesce(value > F.col("_cutoffs")[name], F.lit(False)) for name, value in _shares().items()]
    return (measured.join(limits, stratum.eqNullSafe(F.col("_stratum")), "left")
            .withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~reduce(or_, over)})
            .drop("_stratum", "_cutoffs"))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """Cutoffs from the documents that ``labels`` (``key``, ``quality`` 1 good, 0 low) covers."""
    good = labels.filter("quality is not null").select(F.col(key).alias("_key"), (F.col("quality") == 1).alias("good"))
    return choose_cutoffs(
        measured.select(F.col(key), F.col(stratum).alias("stratum"), "measures")
        .join(good, F.col(key) == F.col("_key")).select("stratum", "measures", "good"))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
              text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged, whatever their columns are called.

    Cutoffs are learnt from the labelled documents alone, so the others are measured only once.
    """
    known = broadcast_if_small(labels.filter("quality is not null").select(F.col(key).alias("_key")), MAX_LABELS)
    labelled = docs.select(key, stratum, text).join(known, F.col(key) == F.col("_key"), "left_semi")
    chosen = learn_cutoffs(with_measures(labelled, text), labels, key, stratum)
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col(stratum).alias("stratum"), F.col(text).alias("text"))
    return judge(with_measures(rows), chosen, F.col("stratum")).filter("kept").select("document.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs learnt from the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    measured = stored(with_measures(docs).drop("text"), spark, "quality_measures")
    judged = judge(measured, learn_cutoffs(measured, labels), F.col("lang"))
    return judged.select("doc_id", *[F.col("measures")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")
