"""Near-duplicate documents by MinHash with tensored banding and exact confirmation.

A document is the set of its distinct word shingles.  Banding usually needs a separate group of
minhash values for every hash table.  Here two small collections of ``HALVES`` half keys each are
computed, and every pair of one half key from each collection keys a table, so that
``HALVES ** 2`` tables cost only ``2 * HALVES`` half keys.  Documents that meet in a table are
candidates; links are confirmed on the full sets.

Equal sets are merged first, so copies cost one row each from then on.  In a table slot each set is
first compared with one member only.  Sets that share a slot with other components after that are
joined exactly on their rarest shingles: two sets that are alike enough share one among the first few
of each, at places that their sizes allow.  So no partner in a slot is skipped, and sets of large
families are compared only where they can be linked and are not yet.

Defined results for odd input: texts without words are linked with nothing; rows that share a key
are one document; rows without a key stay on their own and are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .text import lower_ascii, stored, words

HALVES = 10               # half keys in each of the two collections: 100 tables
HALF_ROWS = 3             # minhash values in a half key, six in a table key
SKETCH = 120              # minhash values of which four bits each are kept to estimate similarity
SIMILARITY = 80           # least Jaccard similarity of linked documents, in percent
SEED = 20_011
COUNTERS = 1 << 16        # counters of shingles by which the rarest are put first


def with_shingles(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """Add ``_shingles``: hashes of the distinct ``shingle``-word sequences; shorter texts are one."""
    hashed = docs.withColumn("_hashes", F.transform(words(lower_ascii(F.col(text))), lambda w: F.xxhash64(w)))
    window = lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + k) for k in range(shingle)])
    return hashed.withColumn("_shingles", F.when(
        F.size("_hashes") > 0, F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("_hashes") - shingle, F.lit(0))), window)))
        .otherwise(F.array().cast("array<bigint>"))).drop("_hashes")


def _half_keys(batches):
    """Arrow batches of key and shingles to set size, two set fingerprints, half keys and sketch."""
    rng = np.random.default_rng(SEED)
    odd = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    times, plus, mix = odd(SKETCH), odd(SKETCH), odd(HALF_ROWS + 1)
    for batch in batches:
        sets = batch.column(1)
        n = np.diff(sets.offsets.to_numpy())
        full = n > 0
        values = sets.flatten().to_numpy().view(np.uint64)
        starts = (np.cumsum(n) - n)[full]
        halves = np.zeros((batch.num_rows, 2 * HALVES), np.uint64)
        sketch = np.zeros((batch.num_rows, SKETCH // 15), np.uint64)
        prints = np.zeros((2, batch.num_rows), np.uint64)
        if len(values):
            prints[0, full] = np.add.reduceat(values, starts)
            prints[1, full] = np.bitwise_xor.reduceat(values * mix[-1] >> np.uint64(1), starts)
            for i in range(SKETCH):
                least = np.minimum.reduceat(values * times[i] + plus[i], starts)
                sketch[full, i // 15] = sketch[full, i // 15] << np.uint64(4) | (least * mix[-1]) >> np.uint64(60)
                if i < 2 * HALVES * HALF_ROWS:
                    k, r = divmod(i, HALF_ROWS)
                    halves[full, k] = (halves[full, k] ^ least) * mix[r]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                 for x in (halves, sketch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n.astype(np.int64)), pa.array(prints[0].view(np.int64)),
             pa.array(prints[1].view(np.int64)), *lists], ["id", "n", "p", "q", "halves", "sketch"])


def _may_match(a: str, b: str, similarity: int) -> Column:
    """Whether set sizes and sketches of two sides allow the similarity.

    Each of the sketch's values agrees with a chance of at least ``p`` for alike sets; only pairs
    four standard deviations below that are ruled out.
    """
    unequal = F.lit(0)
    for k in range(SKETCH // 15):
        x = F.get(F.col(f"sketch_{a}"), F.lit(k)).bitwiseXOR(F.get(F.col(f"sketch_{b}"), F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        unequal = unequal + F.bit_count(x.bitwiseAND(F.lit(0x111111111111111)))
    p = similarity / 100 + (1 - similarity / 100) / 16
    sizes = 100 * F.least(f"n_{a}", f"n_{b}") >= similarity * F.greatest(f"n_{a}", f"n_{b}")
    return sizes & (unequal <= SKETCH * (1 - p) + 4 * (SKETCH * p * (1 - p)) ** 0.5)


def _table_keys(classes: DataFrame) -> DataFrame:
    """One row per set and table: ``node`` and ``slot``."""
    keys = F.flatten(F.transform(F.slice("halves", 1, HALVES), lambda x, i: F.transform(
        F.slice("halves", HALVES + 1, HALVES), lambda y, j: F.xxhash64(x, y, i * HALVES + j))))
    return classes.select("node", F.explode(keys).alias("slot"))


def _with_pivots(slots: DataFrame) -> DataFrame:
    """Rows of slots that several sets share, with the slot's pivot, its smallest member."""
    shared = slots.groupBy(F.col("slot").alias("s")).agg(F.min("node").alias("pivot"), F.count("*").alias("members")).filter("members > 1")
    return slots.join(shared, F.col("slot") == F.col("s")).select("node", "slot", "pivot")


def _rarest(sets: DataFrame, similarity: int) -> DataFrame:
    """One row per set and shingle that can be the rarest one shared with a similar set.

    ``sets`` ends with the column ``_shingles``.  It is replaced by ``n``, ``shingle`` and ``most``,
    the size up to which another set can be similar when no rarer shingle is shared.  Shingles are
    ordered by shared counters; the order decides how many sets meet, never which links are found.
    """
    counter = F.col("shingle").bitwiseAND(F.lit(COUNTERS - 1)).alias("counter")
    counts = np.zeros(COUNTERS, np.int64)
    for row in sets.select(F.explode("_shingles").alias("shingle")).groupBy(counter).count().toLocalIterator():
        counts[row["counter"]] = row["count"]
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rows(batches):
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((values, shared.value[values & (COUNTERS - 1)], owner))
            n = sizes[owner].astype(np.int64)
            place = np.arange(len(values)) - (np.cumsum(sizes) - sizes)[owner]
            most = (n - place) * (100 + similarity) // similarity - n
            kept = 100 * most >= similarity * n
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(owner[kept])) for c in batch.columns[:-1]],
                 pa.array(n[kept]), pa.array(values[order][kept]), pa.array(most[kept])],
                [*batch.schema.names[:-1], "n", "shingle", "most"])

    schema = sets.drop("_shingles").schema.add("n", "long").add("shingle", "long").add("most", "long")
    return sets.mapInArrow(rows, schema)


def _pairs_apart(sets: DataFrame, similarity: int) -> DataFrame:
    """All pairs of sets of different components that can be similar enough.

    ``sets`` holds ``node``, ``component``, ``sketch`` and ``_shingles``.  Of each shingle's sets, those
    outside its largest component are compared with all others, so one large component costs no
    pairs of its own.
    """
    spark = sets.sparkSession
    rows = stored(_rarest(sets, similarity), spark, "rare_shingles")
    homes = (rows.groupBy("shingle", "component").count().groupBy(F.col("shingle").alias("s"))
             .agg(F.max_by("component", F.struct("count", "component")).alias("home"), F.count("*").alias("parts"))
             .filter("parts > 1").drop("parts"))
    met = stored(rows.join(homes, F.col("shingle") == F.col("s")).withColumn("guest", F.col("component") != F.col("home"))
                 .drop("s", "home"), spark, "shared_shingles")
    side = lambda name: met.select(*[F.col(c).alias(f"{c}_{name}") for c in met.columns])
    return side("a").filter("guest_a").join(
        side("b"), (F.col("shingle_a") == F.col("shingle_b")) & (F.col("component_a") != F.col("component_b"))
        & (~F.col("guest_b") | (F.col("node_a") < F.col("node_b")))
        & (F.col("n_a") <= F.col("most_b")) & (F.col("n_b") <= F.col("most_a")) & _may_match("a", "b", similarity)
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _sets_of(nodes: DataFrame, docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """The full shingle sets of the documents in ``nodes`` (``node``).

    These documents grow in number with the input, so they are picked by a shuffle at every size.
    """
    return stored(with_shingles(docs.join(nodes.hint("merge"), F.col("id") == F.col("node"), "left_semi"), text, shingle)
                  .select("id", "_shingles"), docs.sparkSession, "candidate_sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(f"id_{name}"), F.col("_shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), F.col("a") == F.col("id_a")).join(side("b"), F.col("b") == F.col("id_b"))
            .filter(100 * both >= similarity * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                    similarity: int = SIMILARITY) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (smallest key reachable by links) and ``kept``."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("_text"))
    halves = with_shingles(docs, "_text", shingle).select("id", "_shingles").mapInArrow(
        _half_keys, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, p bigint, q bigint, halves array<bigint>, sketch array<bigint>")
    signed = stored(halves, spark, "half_keys")
    classes = stored(signed.filter("n > 0 and id is not null").groupBy("n", "p", "q").agg(
        F.min("id").alias("node"), F.first("halves").alias("halves"), F.first("sketch").alias("sketch")), spark, "set_classes")

    met = stored(_with_pivots(_table_keys(classes)), spark, "shared_slots")

    def sketched(rows, node, side):
        """Add size and sketch of the set in column ``node``."""
        return rows.join(classes.select(F.col("node").alias(f"node_{side}"), F.col("n").alias(f"n_{side}"),
                                        F.col("sketch").alias(f"sketch_{side}")), F.col(node) == F.col(f"node_{side}"))

    def candidates(rows):
        """Distinct pairs of set and pivot that sizes and sketches do not rule out."""
        pairs = rows.filter("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
        return sketched(sketched(pairs, "a", "a"), "b", "b").filter(_may_match("a", "b", similarity)).select("a", "b")

    def linked(edges):
        return stored(connected_components(edges), spark, "components")

    def apart(pairs, labels):
        """Only pairs that no chain of links joins yet."""
        of = lambda side: labels.select(F.col("node").alias(f"l_{side}"), F.col("component").alias(f"c_{side}"))
        return (pairs.join(of("a"), F.col("a") == F.col("l_a"), "left").join(of("b"), F.col("b") == F.col("l_b"), "left")
                .filter(F.coalesce("c_a", "a") != F.coalesce("c_b", "b")).select("a", "b"))

    stars = stored(candidates(met), spark, "star_pairs")
    # One pair of each set first: most sets are joined by it, and their other pairs need no check.
    paired = stars.select(F.col("a").alias("node")).union(stars.select("b")).distinct()
    sets = _sets_of(paired, docs, "_text", shingle)
    first = stars.groupBy("a").agg(F.min("b").alias("b"))
    edges = stored(_confirmed(first, sets, similarity), spark, "links")
    rest = stored(apart(stars, linked(edges)).join(first, ["a", "b"], "left_anti"), spark, "other_pairs")
    edges = stored(edges.union(_confirmed(rest, sets, similarity)), spark, "links")
    labels = linked(edges)

    of = labels.select(F.col("node").alias("l"), "component")
    slots = met.join(of, F.col("node") == F.col("l"), "left").groupBy("slot").agg(
        F.min(F.coalesce("component", "node")).alias("low"), F.max(F.coalesce("component", "node")).alias("high"))
    unsettled = met.join(slots.filter("low <> high").select("slot"), "slot", "left_semi").select("node").distinct()
    again = stored(classes.join(unsettled, "node", "left_semi").join(of, F.col("node") == F.col("l"), "left")
                   .select("node", F.coalesce("component", "node").alias("component"), "sketch"), spark, "unsettled_sets")
    sets = _sets_of(again.select("node"), docs, "_text", shingle)
    others = stored(_pairs_apart(again.join(sets, F.col("node") == F.col("id")).drop("id"), similarity), spark, "other_pairs")
    labels = linked(edges.union(_confirmed(others, sets, similarity)))

    groups = classes.join(labels, "node", "left").select(
        F.col("n").alias("n_"), F.col("p").alias("p_"), F.col("q").alias("q_"), F.coalesce("component", "node").alias("component"))
    return signed.join(groups, (F.col("n") == F.col("n_")) & (F.col("p") == F.col("p_")) & (F.col("q") == F.col("q_")), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest key."""
    copies = near_duplicates(docs, key, text, shingle).filter("not kept").select(F.col(key).alias("_copy"))
    return docs.join(copies, F.col(key) == F.col("_copy"), "left_anti")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=2)
