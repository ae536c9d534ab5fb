"""Mixing documents of overlapping sources to target weights.

Documents are summed by membership pattern, the set of sources they belong to.  A minimum-cost flow
routes the patterns' words to the sources' quotas; each further copy of a document costs more than
the one before, so words are repeated only where the quotas need it.  The flow sees patterns, never
documents.  Each pattern then takes whole copies of all its documents and, for what remains, single
copies of documents in a seeded order, so that reruns agree.

Defined results for odd input: NULL and empty texts have size 0 and are never taken; a NULL source is
a source of its own and comes last; rows that share a key are taken or left together.
"""

from __future__ import annotations

from collections import defaultdict, deque
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import broadcast_if_small, stored, words

WEIGHTS = (5, 2, 1)       # of the sources in order, repeating
MAX_COPIES = 3            # times that a document may be used
MAX_PATTERNS = 100_000    # membership patterns that the flow may see; more raise an error
BUCKET_ROWS, MAX_BUCKETS = 1_000, 1 << 16   # documents in a bucket of the seeded order, and buckets
SEED = 7


def quotas(sizes: dict, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> dict:
    """Share the sum of ``sizes`` by weight; what a source cannot hold goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > max_copies * sizes[s]}
        for s in full or open_:
            target[s] = float(max_copies * sizes[s]) if full else share * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def route(patterns: dict[tuple, int], quota: dict, max_copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words taken from each pattern so that quotas are met at least repetition cost.

    ``patterns`` maps the tuple of a pattern's sources to its words.  All first copies are routed before
    any second one, and so on.  Moving words between sources is free, so any path from a pattern to a
    source with room is one of least cost.
    """
    used = dict.fromkeys(patterns, 0)
    room = {s: round(quota[s]) for p in patterns for s in p}
    given: dict = {s: {} for s in room}             # source -> pattern -> words
    closed: set = set()                             # sources that lead to no room; none of them opens again
    for copy in range(1, max_copies + 1):
        for p, size in patterns.items():
            while used[p] < copy * size and (path := _path_to_room(p, room, given, closed)):
                amount = min([copy * size - used[p], room[path[-1][1]]]
                             + [given[left][q] for (_, left), (q, _) in zip(path, path[1:])])
                for (_, left), (q, _) in zip(path, path[1:]):
                    given[left][q] -= amount
                    if not given[left][q]:
                        del given[left][q]
                for q, to in path:
                    given[to][q] = given[to].get(q, 0) + amount
                room[path[-1][1]] -= amount
                used[p] += amount
    return used


def _path_to_room(start: tuple, room: dict, given: dict, closed: set) -> list[tuple]:
    """Shortest chain of (pattern, source it gives to) from ``start`` to a source with room, or an empty list.

    Each pattern after the first moves words from the source before it, which makes room there.
    """
    paths = {s: [(start, s)] for s in start if s not in closed}
    for s in paths:
        if room[s] > 0:
            return paths[s]
    queue = deque(paths)
    while queue:
        s = queue.popleft()
        for q in given[s]:
            for t in q:
                if t not in paths and t not in closed:
                    paths[t] = [*paths[s], (q, t)]
                    if room[t] > 0:
                        return paths[t]
                    queue.append(t)
    closed.update(paths)
    return []


def _fill(rows):
    """Of one pattern's boundary bucket, take in seeded order every document that still fits."""
    rows = rows.sort_values("order")
    left, chosen = int(rows["room"].iloc[0]), []
    for size in rows["size"]:
        chosen.append(size <= left)
        left -= size if chosen[-1] else 0
    return rows.assign(chosen=chosen)[["pattern", "order", "size", "chosen"]]


def _single_copies(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``placed`` with ``extra``: whether a document is taken once more to fill its pattern's ``part``.

    Buckets are taken whole, in order, up to the one that passes the rest; that one is filled document
    by document.  What it leaves open goes on to the buckets after it, until no document there fits.
    """
    spark = placed.sparkSession
    open_ = plan.filter("part > 0").select(F.col("pattern").alias("p"), F.lit(-1).cast("long").alias("after"),
                                           F.col("part").alias("rest"))
    spans, picks = [], []
    while not open_.isEmpty():
        fitting = (placed.select("pattern", "order", "size", "bucket")
                   .join(broadcast_if_small(open_, MAX_PATTERNS), F.col("pattern") == F.col("p"))
                   .filter("size > 0 and size <= rest and bucket > after"))
        filled = stored(fitting.groupBy("pattern", "rest", "bucket").agg(F.sum("size").alias("size")), spark, "buckets")
        before = filled.withColumn("before", F.sum("size").over(Window.partitionBy("pattern").orderBy("bucket")) - F.col("size"))
        edge = stored(before.filter("before <= rest and rest < before + size")
                      .select(F.col("pattern").alias("e"), F.col("bucket").alias("edge"), (F.col("rest") - F.col("before")).alias("room")),
                      spark, "edge_buckets")
        small_edge = broadcast_if_small(edge, MAX_PATTERNS)
        spans.append(open_.join(small_edge, F.col("p") == F.col("e"), "left").select("p", "after", "edge", "rest"))
        picks.append(stored(
            fitting.join(small_edge, (F.col("pattern") == F.col("e")) & (F.col("bucket") == F.col("edge")))
            .groupBy("pattern", "order", "room").agg(F.sum("size").alias("size"))
            .groupBy("pattern").applyInPandas(_fill, "pattern string, order long, size long, chosen boolean")
            .filter("chosen"), spark, "edge_documents"))
        took = picks[-1].groupBy("pattern").agg(F.sum("size").alias("took"))
        open_ = stored(edge.join(took, F.col("e") == F.col("pattern"), "left")
                       .select(F.col("e").alias("p"), F.col("edge").alias("after"),
                               (F.col("room") - F.coalesce("took", F.lit(0))).alias("rest"))
                       .filter("rest > 0"), spark, "open_patterns")
    if not spans:
        return placed.withColumn("extra", F.lit(False))
    ranges = stored(reduce(DataFrame.unionByName, spans).groupBy("p").agg(
        F.collect_list(F.struct("after", "edge", "rest")).alias("spans")), spark, "spans")
    chosen = reduce(DataFrame.unionByName, picks).select(F.col("pattern").alias("c"), F.col("order").alias("o"), "chosen").distinct()
    inside = F.exists("spans", lambda s: (F.col("bucket") > s["after"]) & (F.col("size") <= s["rest"])
                      & (s["edge"].isNull() | (F.col("bucket") < s["edge"])))
    return (placed.join(broadcast_if_small(ranges, MAX_PATTERNS), F.col("pattern") == F.col("p"), "left")
            .join(chosen, (F.col("pattern") == F.col("c")) & (F.col("order") == F.col("o")), "left")
            .withColumn("extra", F.coalesce(inside, F.lit(False)) | F.coalesce("chosen", F.lit(False))))


def mix(sized: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> tuple[DataFrame, dict]:
    """Add ``copies`` to ``sized`` (``id``, ``members`` array of sources, ``size``); also the quotas."""
    spark = sized.sparkSession
    members = F.array_sort(F.array_distinct("members"))
    rows = stored(sized.withColumns({
        "members": members, "pattern": F.to_json(members), "order": F.xxhash64("id", F.lit(seed))}), spark, "sizes")
    found = (rows.groupBy("pattern").agg(F.first("members").alias("members"), F.sum("size").alias("size"), F.count("*").alias("n"))
             .limit(MAX_PATTERNS + 1).collect())
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} membership patterns; group small sources first")
    sizes: dict = defaultdict(int)
    for r in found:
        for s in r["members"]:
            sizes[s] += r["size"]
    found.sort(key=lambda r: r["pattern"])          # in a fixed order, so that reruns agree
    target = quotas(sizes, weights, max_copies)
    taken = route({tuple(r["members"]): r["size"] for r in found}, target, max_copies)
    plan = broadcast_if_small(stored(spark.createDataFrame(
        [(r["pattern"], *(divmod(taken[tuple(r["members"])], r["size"]) if r["size"] else (0, 0)),
          min(MAX_BUCKETS, 1 + r["n"] // BUCKET_ROWS)) for r in found],
        "pattern string, whole long, part long, buckets long"), spark, "mix_plan"), MAX_PATTERNS)

    placed = rows.join(plan, "pattern").withColumn("bucket", F.pmod("order", F.col("buckets")))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra").cast("long")).otherwise(0)
    return (_single_copies(placed, plan).select(*sized.columns, copies.alias("copies")),
            {s: (sizes[s], target[s]) for s in target})


def source_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
               whole: bool = False) -> DataFrame:
    """``key``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` of every document.

    With ``whole``, also ``document``, a struct of the row itself: keys may be missing or repeated, so
    rows cannot be found again by them.
    """
    carried = [F.struct(*docs.columns).alias("document")] if whole else []
    sized = docs.select(F.col(key).alias("id"), F.array(F.col(source)).alias("members"),
                        F.size(words(F.col(text))).cast("long").alias("size"), *carried)
    mixed, quota = mix(sized)
    table = docs.sparkSession.createDataFrame([(s, int(n), float(t)) for s, (n, t) in quota.items()],
                                              "name string, source_size long, target double")
    return (mixed.withColumn("source", F.col("members")[0])
            .join(broadcast_if_small(table, MAX_PATTERNS), F.col("source").eqNullSafe(F.col("name")), "left")
            .select(F.col("id").alias(key), "source", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies", *["document"] * whole))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return source_mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
