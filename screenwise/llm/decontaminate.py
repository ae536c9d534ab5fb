"""Finding benchmark passages in training text, and removing them or their documents.

The windows of every benchmark item (13 words, or the whole item when it is shorter) form a
broadcast hash set.  Each document's own windows are looked up in it as they are read, and equal
hashes are confirmed word by word, so only hits are shuffled.  The windows of a benchmark too large
to broadcast are joined by a shuffle on their hash instead.

Defined results for odd input: NULL and empty texts have no words, no hits and are clean; an item
without words has no windows; copies of an item count as items of their own; an empty benchmark
leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import NON_ALNUM, lower_ascii, stored, words

WINDOW = 13               # consecutive words that count as a benchmark passage
MAX_BROADCAST = 200_000   # benchmark windows that may be broadcast: about 30 MB of text


def _window_hash(start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(F.col("_hashes"), start + k) for k in range(length)])


def _passage(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("_words", start + 1, length), " ")


def _with_words(df: DataFrame, text: str) -> DataFrame:
    """Add ``_words`` (A-Z lower-cased) and ``_hashes``, one hash per word."""
    split = df.withColumn("_words", words(lower_ascii(F.col(text)), NON_ALNUM))
    return split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))


def _windows(split: DataFrame, lengths: list[int], *kept: str) -> DataFrame:
    """One row per window of each length, with its ``start``, ``n`` and ``h``, and ``kept`` columns.

    The positions are exploded first, so that the hashes are computed row by row in generated
    code.  The outer form keeps Spark from splitting every text once more to skip empty ones.
    """
    at = split.select(*kept, "_hashes", F.explode_outer(F.sequence(
        F.lit(0), F.greatest(F.size("_hashes") - min(lengths, default=1), F.lit(0)))).alias("start"))
    return at.select(*kept, "_hashes", "start", F.explode_outer(F.array(*[
        F.struct(F.lit(n).alias("n"), _window_hash(F.col("start"), n).alias("h")) for n in lengths])).alias("w")
    ).filter(F.col("start") + F.col("w.n") <= F.size("_hashes")).select(*kept, "start", "w.n", "w.h")


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of all items: ``hash``, ``length``, ``passage`` and the ``items`` that hold it."""
    items = _with_words(benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("_text")), "_text")
    windows = _windows(items, list(range(1, WINDOW + 1)), "item", "_words")
    return (windows.filter(F.col("n") == F.least(F.size("_words"), F.lit(WINDOW)))
            .groupBy(F.col("h").alias("hash"), F.col("n").alias("length"), _passage(F.col("start"), F.col("n")).alias("passage"))
            .agg(F.collect_set("item").alias("items")))


def find_hits(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
              max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """One row per text that holds benchmark windows: ``_id``, ``_text_hash`` and ``_hits``.

    ``_hits`` lists start, length and items of every window found, sorted by start.  Rows are told
    apart by key and text, so repeated rows share one entry.
    """
    windows = stored(benchmark_windows(benchmark), docs.sparkSession, "benchmark_windows")
    sizes = windows.groupBy("length").count().collect()          # one row per window length: 13 at most
    small = sum(r["count"] for r in sizes) <= max_broadcast
    split = _with_words(docs.select(*_keys(key, text), F.col(text).alias("_text")), "_text").drop("_text")
    scanned = _windows(split, [r["length"] for r in sizes] or [WINDOW], "_id", "_text_hash", "_words")
    same = (F.col("h") == F.col("hash")) & (F.col("n") == F.col("length"))
    # Both sides have the same number of words.  Written as an equality, this check would become a
    # join key and be computed for every window instead of for equal hashes only.
    confirmed = F.concat("passage", F.lit(" ")).startswith(F.concat(_passage(F.col("start"), F.col("n")), F.lit(" ")))
    if small:
        hits = scanned.join(F.broadcast(windows), same & confirmed)
    else:
        hits = (scanned.drop("_words").join(windows, same)
                .join(split.select(F.col("_id").alias("_i"), F.col("_text_hash").alias("_t"), "_words").distinct(),
                      F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_text_hash") == F.col("_t"))).filter(confirmed))
    return hits.groupBy("_id", "_text_hash").agg(F.array_sort(F.collect_set(
        F.struct("start", "length", "items"))).alias("_hits"))


def _keys(key: str, text: str) -> list[Column]:
    return [F.col(key).alias("_id"), F.xxhash64(text).alias("_text_hash")]


def _with_hits(docs: DataFrame, hits: DataFrame, key: str, text: str) -> DataFrame:
    id_, text_hash = _keys(key, text)
    hits = hits.withColumnsRenamed({"_id": "_hit_id", "_text_hash": "_hit_text"})
    return docs.withColumns({"_id": id_, "_text_hash": text_hash}).join(
        hits, F.col("_id").eqNullSafe(F.col("_hit_id")) & (F.col("_text_hash") == F.col("_hit_text")), "left")


def covered_words() -> Column:
    """Number of words inside any hit; hits are sorted by their start."""
    state = lambda n, end: F.struct(n.cast("int").alias("n"), end.cast("int").alias("end"))
    stop = lambda e: e["start"] + e["length"]
    return F.coalesce(F.aggregate(
        "_hits", state(F.lit(0), F.lit(0)),
        lambda acc, e: state(acc["n"] + F.greatest(F.lit(0), stop(e) - F.greatest(acc["end"], e["start"])),
                             F.greatest(acc["end"], stop(e))),
        lambda acc: acc["n"]), F.lit(0)).cast("long")


def contaminated(n_words: Column) -> Column:
    """At least one hit, and at least a twentieth of the words inside hits."""
    return (covered_words() > 0) & (20 * covered_words() >= n_words)


def _n_words(text: str) -> Column:
    return F.size(words(lower_ascii(F.col(text)), NON_ALNUM)).cast("long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with the same columns."""
    found = _with_hits(docs, find_hits(docs, benchmark, key, text), key, text)
    return found.filter(F.col("_hits").isNull() | ~contaminated(_n_words(text))).select(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with the words inside hits cut out of their text, separators included."""
    found = _with_hits(docs, find_hits(docs, benchmark, key, text), key, text)
    word, gap = "[0-9A-Za-z\\x80-\\x{10FFFF}]+", "[^0-9A-Za-z\\x80-\\x{10FFFF}]*"
    left = F.filter(F.regexp_extract_all(F.col(text), F.lit(word + gap), F.lit(0)), lambda _, i: ~F.exists(
        "_hits", lambda h: (i >= h["start"]) & (i < h["start"] + h["length"])))
    cut = F.when(F.col("_hits").isNull(), F.col(text)).otherwise(
        F.concat(F.regexp_extract(F.col(text), "^" + gap, 0), F.array_join(left, "")))
    return found.select(*[cut.alias(c) if c == text else F.col(c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and which items it holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    hits = find_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    # The text stays behind: only its key and word count meet the hits.
    counted = docs.select("doc_id", *_keys("doc_id", "text"), _n_words("text").alias("n_words"))
    found = counted.join(
        hits.withColumnsRenamed({"_id": "_hit_id", "_text_hash": "_hit_text"}),
        F.col("_id").eqNullSafe(F.col("_hit_id")) & (F.col("_text_hash") == F.col("_hit_text")), "left")
    return (
        found.withColumn("_items", F.array_sort(F.array_distinct(F.flatten(F.col("_hits.items")))))
        .select("doc_id", "n_words", covered_words().alias("n_hit"),
                F.coalesce(F.size("_items"), F.lit(0)).cast("long").alias("n_items"),
                F.sha2(F.coalesce(F.array_join("_items", ","), F.lit("")), 256).alias("items_sha256"),
                contaminated(F.col("n_words")).alias("contaminated")))
