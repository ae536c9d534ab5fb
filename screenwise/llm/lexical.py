"""Ranked lexical search: the best documents for each of a set of texts, pruned by vector lengths.

A document is a vector of impacts, one per term of the searched items: how much a term counts in it,
falling with the document's length.  An item is a vector of term weights, higher for rarer terms, and
a document's score is the product of both.  Each task orders its documents by the length of their
vectors and works through them in buckets, longest first:

* by Cauchy-Schwarz no score exceeds the product of both lengths, so a bucket whose longest vector is
  too short for an item's best scores so far is skipped for that item;
* inside a bucket the item's heaviest coordinates are added up, and the lengths of what is left of both
  vectors bound the rest; documents whose bound is too low are out;
* the others are scored exactly, in integers.

Every document is ranked: the bounds only leave out those that cannot be among the best.  A task hands
on its own best documents of each item, and these are merged in two steps, so no task has to rank them all.

Defined results for odd input: documents without terms match nothing; documents without a key count in
the statistics but are not returned; rows that share a key are ranked one by one; items without terms
give no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import stored

CHUNK = 1 << 21            # bytes of text split at a time
CELLS = 1 << 22            # impacts in one bucket's table of terms by documents
BUCKET = 1024              # documents in a bucket, at most
BLOCK_CHARS = 10_000_000   # characters of items searched for in one pass over the documents
SLACK = 1 + 1e-9           # bounds are computed in floating point
MERGES = 64                # parts of an item's candidates that are ranked on their own first
# ASCII letters to lower case, digits and everything beyond ASCII as they are, the rest to blanks.
LETTERS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))


def _terms(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts in a row, and their number in each text."""
    split = [t.translate(LETTERS).split() for t in texts]
    return pa.array([w for s in split for w in s], pa.binary()).dictionary_encode(), np.array([len(s) for s in split], np.int64)


def term_counts(docs: DataFrame, vocabulary: pa.Array, key: str, text: str) -> DataFrame:
    """``key``, ``n`` (terms of the text), and the vocabulary's ``terms`` in it (by place) with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(texts):
        found, n = _terms(texts)
        place = pc.index_in(found.dictionary, value_set=shared.value).fill_null(-1).to_numpy()[found.indices.to_numpy()]
        size = len(shared.value)
        pairs = (np.repeat(np.arange(len(texts)), n) * size + place)[place >= 0]
        pairs, counts = np.unique(pairs, return_counts=True)
        return n, np.bincount(pairs // max(size, 1), minlength=len(texts)), pairs % max(size, 1), counts

    def vectors(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            ends = np.flatnonzero(np.diff(np.cumsum([0, *map(len, texts)]) // CHUNK)) + 1
            parts = [count(texts[a:b]) for a, b in zip([0, *ends], [*ends, len(texts)]) if a < b]
            if parts:
                n, sizes, terms, counts = map(np.concatenate, zip(*parts))
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (terms, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *lists], ["id", "n", "terms", "counts"])

    return docs.select(F.col(key).alias("id"), text).mapInArrow(
        vectors, f"id {docs.schema[key].dataType.simpleString()}, n bigint, terms array<int>, counts array<int>")


class _Best:
    """The best documents of every item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.rows = k, [(np.zeros(0, np.int64), None)] * items
        self.least = np.zeros(items)          # what a document needs at least; 0 until k are found

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        old, known = self.rows[item]
        if known is not None:
            scores, ids = np.concatenate([old, scores]), np.concatenate([known, ids])
        order = np.argsort(ids, kind="stable")
        order = order[np.argsort(-scores[order], kind="stable")][:self.k]
        self.rows[item] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[item] = scores[order[-1]]


class _Item:
    """An item's distinct terms, heaviest first, with the lengths of its vector from each term on."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        place, times = np.unique(terms, return_counts=True)
        self.gain = times * weights[place]                    # what one unit of impact adds to the score
        length = times * np.sqrt(weights[place])
        order = np.argsort(-length, kind="stable")
        self.terms, self.gain = place[order], self.gain[order]
        self.rest = np.sqrt(np.append(np.cumsum((length[order] ** 2)[::-1])[::-1], 0))


def _search_bucket(impacts: np.ndarray, lengths: np.ndarray, ids: np.ndarray, weights: np.ndarray,
                   items: list[_Item], best: _Best) -> None:
    """Add one bucket's documents to the best of every item.

    ``impacts`` is a table of terms by documents and ``lengths`` holds the lengths of the weighted vectors.
    """
    longest = lengths.max(initial=0) * SLACK
    reach = np.array([item.rest[0] for item in items]) * longest
    for q in np.flatnonzero((reach >= best.least) & (reach > 0)):
        item, least = items[q], best.least[q]
        # documents with none of the first ``focus`` terms cannot reach the least score
        focus = int(np.argmax(item.rest * longest < least)) if least else len(item.terms)
        heavy, light = item.terms[:focus], item.terms[focus:]
        part = impacts[heavy]
        score = item.gain[:focus] @ part
        left = lengths ** 2 - weights[heavy] @ (part.astype(float) ** 2)
        bound = (score + item.rest[focus] * np.sqrt(np.maximum(left, 0) + 1e-9 * lengths ** 2)) * SLACK
        chosen = np.flatnonzero((bound >= max(least, 1)))
        exact = score[chosen] + item.gain[focus:] @ impacts[np.ix_(light, chosen)]
        good = exact >= max(least, 1)
        if good.any():
            best.add(q, exact[good], ids[chosen[good]])


def best_documents(vectors: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int,
                   bucket: int = BUCKET) -> DataFrame:
    """``item`` (place in ``items``), ``id`` and ``score`` of each task's ``k`` best documents of every item."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches):
        terms, weights = shared.value
        items, kind = [_Item(t, weights) for t in terms], None
        best, width = _Best(len(items), k), max(1, min(bucket, CELLS // max(1, len(weights))))
        for batch in batches:
            batch = batch.filter(pc.and_(batch.column(0).is_valid(), pc.greater(pc.list_value_length(batch.column(2)), 0)))
            kind, ids, n = batch.column(0).type, batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            sizes = pc.list_value_length(batch.column(2)).to_numpy()
            place, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            damping = 75 + 25 * n * documents // total
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(damping, sizes))
            owner = np.repeat(np.arange(len(n)), sizes)
            lengths = np.sqrt(np.bincount(owner, weights[place] * impact.astype(float) ** 2, minlength=len(n)))
            order, starts = np.argsort(-lengths, kind="stable"), np.cumsum(sizes) - sizes
            for first in range(0, len(order), width):
                docs = order[first:first + width]
                own = np.repeat(np.arange(len(docs)), sizes[docs])
                at = np.arange(len(own)) - np.repeat(np.cumsum(sizes[docs]) - sizes[docs], sizes[docs]) + starts[docs][own]
                table = np.zeros((len(weights), len(docs)), np.int64)
                table[place[at], own] = impact[at]
                _search_bucket(table, lengths[docs], ids[docs], weights, items, best)
        for item, (scores, ids) in enumerate(best.rows):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(scores), item)), pa.array(ids, kind), pa.array(scores)], ["item", "id", "score"])

    return vectors.mapInArrow(search, f"item bigint, id {vectors.schema['id'].dataType.simpleString()}, score bigint")


def _blocks(items: DataFrame, size: int):
    """Rows of ``items`` (an identifier and a text) in lists of about ``size`` characters."""
    block, total = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        total += len(row[1] or "")
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", block_chars: int = BLOCK_CHARS,
                   bucket: int = BUCKET) -> DataFrame:
    """The ``k`` best documents of every item: ``item_key``, ``rank``, ``key`` and ``score``.

    Only positive scores count, and equal ones are ordered by ``key``.  Items are searched for in blocks of
    about ``block_chars`` characters, each with one pass over the documents, so what is broadcast stays bounded.
    """
    spark, out = docs.sparkSession, None
    for number, block in enumerate(_blocks(items.select(item_key, item_text), block_chars)):
        found, n = _terms([(row[1] or "").encode() for row in block])
        place, weights = np.split(found.indices.to_numpy().astype(np.int64), np.cumsum(n)[:-1]), np.zeros(len(found.dictionary), np.int64)
        vectors = stored(term_counts(docs, found.dictionary, key, text), spark, "term_counts")
        documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
        best = best_documents(vectors, place, weights, documents, max(total, 1), k, bucket)
        # merged by parts first: every task has its own k best documents of each item
        order = [F.desc("score"), F.asc("id")]
        parts = Window.partitionBy("item", "part").orderBy(*order)
        whole = Window.partitionBy("item").orderBy(*order)
        ranked = (best.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(MERGES)))
                  .withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= k)
                  .withColumn("rank", F.row_number().over(whole)).filter(F.col("rank") <= k))
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)],
                                      f"place bigint, item_id {items.schema[item_key].dataType.simpleString()}")
        rows = ranked.join(names, F.col("item") == F.col("place")).select(
            F.col("item_id").alias(item_key), "rank", F.col("id").alias(key), "score")
        out = rows if out is None else out.union(rows)
    return out if out is not None else docs.limit(0).crossJoin(items.limit(0).select(F.col(item_key).alias("_item"))).select(
        F.col("_item").alias(item_key), F.lit(0).alias("rank"), key, F.lit(0).cast("long").alias("score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return rank_documents(read("documents"), read("benchmark"))
