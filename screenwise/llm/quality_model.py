"""Quality of documents by a support vector machine over naive Bayes features.

A text is the set of its hashed character n-grams.  Each n-gram is scaled by its log-count ratio, how much
more often good texts hold it than bad ones, and the scaled vectors are brought to length one, so long and
short texts compare.  A linear model with hinge loss is fitted to them by dual coordinate descent on a
bounded sample of labelled documents, and its margins are turned into probabilities by a logistic curve
fitted on texts that the margin's model had not seen.  Scoring covers whole texts in Arrow batches.

Defined results for odd input: texts that are NULL or empty hold no n-gram and get the score of margin
zero plus the model's bias; without good or without bad labelled documents every text scores the share of
good ones, or 1 when there are no labels at all; labels that are NULL are left out.  Input columns named
``score`` or ``predicted`` are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .language import held_out
from .text import broadcast_if_small

BUCKETS = 1 << 16         # hashed n-grams
GRAMS = (1, 2, 3)         # bytes in an n-gram
SAMPLE = 3_000            # good and bad documents that the model is fitted on, at most about, each
SAMPLE_CHARS = 20_000     # longer documents are left out of the sample, never of the scoring
COST = 10.0               # of a text on the wrong side of the margin
ROUNDS = 12               # passes over the sample
THRESHOLD = 0.3           # score from which a document counts as good
CELLS = 1 << 22           # n-gram marks held at a time
CHUNK = 1 << 20           # bytes of text worked on at a time
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)   # odd multipliers that spread the bytes


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all texts in a row, in ascending order, and their number in each text."""
    data = [t.encode("utf-8", "replace") for t in texts]
    ids, counts, marks = [], [], np.zeros(CELLS, bool)
    first = 0
    while first < len(data):
        last, size = first, 0
        while last < len(data) and last - first < CELLS // BUCKETS and (last == first or size + len(data[last]) <= CHUNK):
            size += len(data[last])
            last += 1
        part = data[first:last]
        code = np.frombuffer(b"".join(t + b"\0\0" for t in part) + b"\0\0", np.uint8).astype(np.uint32)
        lengths = np.array([len(t) + 2 for t in part])
        row = np.repeat(np.arange(len(part)) * BUCKETS, lengths)
        mixed = np.zeros(len(row), np.uint32)
        real = code[:len(row)] > 0
        for k in GRAMS:
            mixed = (mixed ^ code[k - 1:len(row) + k - 1]) * MIX[k - 1]
            mixed ^= mixed >> np.uint32(15)
            marks[(row + (mixed & np.uint32(BUCKETS - 1)))[real]] = True
        found = np.flatnonzero(marks)
        marks[found] = False
        ids.append(found % BUCKETS)
        counts.append(np.bincount(found // BUCKETS, minlength=len(part)))
        first = last
    return (np.concatenate(ids), np.concatenate(counts)) if ids else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def log_count_ratios(ids: np.ndarray, owner: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How much more often good texts hold each n-gram than bad ones; 0 for n-grams that no text holds."""
    held = [np.bincount(ids, side[owner], BUCKETS) for side in (good, ~good)]
    ratio = np.log((held[0] + 1) / (good.sum() + 2)) - np.log((held[1] + 1) / ((~good).sum() + 2))
    return np.where(held[0] + held[1] > 0, ratio, 0.0)


def _lengths(ratios: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Lengths of the scaled vectors; 1 for texts without n-grams."""
    total = np.bincount(np.repeat(np.arange(len(counts)), counts), ratios[ids] ** 2, len(counts))
    return np.sqrt(np.where(total > 0, total, 1.0))


def descend(ids: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = ROUNDS,
            seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights of the n-grams themselves and the bias, fitted by dual coordinate descent.

    Every text has one dual variable between 0 and its cost; each step solves for one of them exactly.
    Errors on the rarer kind of text cost more, so that both kinds weigh the same.
    """
    ratios = log_count_ratios(ids, np.repeat(np.arange(len(counts)), counts), good)
    lengths, ends = _lengths(ratios, ids, counts), np.cumsum(counts)
    rows = [(ids[b - n:b], ratios[ids[b - n:b]] / size) for b, n, size in zip(ends, counts, lengths)]
    side = np.where(good, 1.0, -1.0)
    cost = COST * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    square = np.array([x @ x + 1 for _, x in rows])
    weights, bias, dual, rng = np.zeros(BUCKETS), 0.0, np.zeros(len(good)), np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(good)):
            at, x = rows[i]
            slope = side[i] * (weights[at] @ x + bias) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), cost[i])
            if new != dual[i]:
                step = (new - dual[i]) * side[i]
                weights[at] += step * x
                bias += step
                dual[i] = new
    return np.stack([ratios * weights, ratios]), bias


def margins(model: tuple[np.ndarray, float], ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Signed distance of each text from the line between good and bad."""
    (weights, ratios), bias = model
    total = np.bincount(np.repeat(np.arange(len(counts)), counts), weights[ids], len(counts))
    return total / _lengths(ratios, ids, counts) + bias


def logistic_curve(margin: np.ndarray, good: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Slope and intercept of the log-odds of good texts over margins, by Newton's method.

    The targets are pulled in slightly, so that separable margins give a finite slope.
    """
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target) + 1e-6 * w)
    return float(w[0]), float(w[1])


def train(texts: list[str], good: np.ndarray, seed: int = 5):
    """Model and curve; without both kinds of texts, the share of good ones."""
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        return float(good.mean()) if len(good) else 1.0
    ids, counts = grams(texts)
    half = np.random.default_rng(seed).permutation(np.argsort(np.argsort(good, kind="stable")) % 2 == 0)
    unseen = np.zeros(len(texts))
    for own in (half, ~half):
        if good[own].all() or not good[own].any():
            return float(good.mean())
        unseen[~own] = margins(descend(ids[np.repeat(own, counts)], counts[own], good[own]), ids[np.repeat(~own, counts)], counts[~own])
    return descend(ids, counts, good), logistic_curve(unseen, good)


def score_texts(texts: list[str], model) -> np.ndarray:
    """Probability of each text to be good."""
    if isinstance(model, float):
        return np.full(len(texts), model)
    slope, intercept = model[1]
    return 1 / (1 + np.exp(-np.clip(slope * margins(model[0], *grams(texts)) + intercept, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE):
    """Train on about ``sample`` good and as many bad documents of ``labels`` (``key``, ``quality``)."""
    labels = labels.filter(F.col("quality").isNotNull()).select(F.col(key).alias("_key"), (F.col("quality") == 1).alias("_good"))
    sizes = {r["_good"]: r["count"] for r in labels.groupBy("_good").count().collect()}
    draw = F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("_good"), sample / max(1, sizes.get(True, 0))).otherwise(sample / max(1, sizes.get(False, 0)))
    chosen = broadcast_if_small(labels.filter(draw < share), 10 * sample)
    rows = (docs.filter(F.length(text).between(1, SAMPLE_CHARS)).join(chosen, F.col(key) == F.col("_key"))
            .groupBy(F.col(text).alias("t")).agg(F.avg(F.col("_good").cast("int")).alias("y")).collect())
    rows.sort(key=lambda r: r["t"])
    return train([r["t"] for r in rows], np.array([r["y"] >= 0.5 for r in rows], bool))


def score_documents(docs: DataFrame, model, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` up) and drop the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted") and c != text]

    def score(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score_texts(texts, shared.value))], [*kept, "score"])

    scored = docs.select(*kept, text).mapInArrow(score, docs.select(*kept).schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is never learnt from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id"), 5, 0))
    return score_documents(docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "text"), fit_quality(docs, labels))
