"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams on a bounded sample of labelled documents of every language, inside tasks, and
adds the counts up by shuffle.  The matrix of log-probabilities is broadcast, and whole texts are scored
in batches with numpy: the rows of the n-grams that a text holds are summed, as in a product with its
sparse count vector.

Defined results for odd input: texts that are NULL or have no letter are ``und`` with score 0; so is
every text when no labelled text exists.  Ties go to the language that sorts first.  Input columns named
``lang_pred`` or ``score`` are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15         # hashed n-grams
GRAMS = (1, 2, 3)         # characters in an n-gram
SAMPLE = 2_500            # labelled documents of each language that the model is fitted on, about
CHUNK = 1 << 21           # characters of the texts that are scored together
CELLS = 1 << 23           # log-probabilities looked up at a time, however long a text is
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)   # odd multipliers that spread the characters


def chunks(texts: list[str], size: int = CHUNK):
    """Group texts into runs of about ``size`` characters, as (first, last) positions."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _gram_ids(codes: np.ndarray, n: int) -> np.ndarray:
    """Bucket of the n-gram that starts at every character but the last three."""
    mixed = np.full(len(codes) - 3, n, np.uint32)
    for k in range(n):
        mixed = (mixed ^ codes[k:len(codes) - 3 + k]) * MIX[k]
        mixed ^= mixed >> np.uint32(15)
    return mixed & np.uint32(BUCKETS - 1)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of lower-cased texts, each followed by three blanks, and where each text starts."""
    joined = "".join(t.lower() + "   " for t in texts) + "   "
    lengths = [len(t.lower()) + 3 for t in texts]
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), np.cumsum([0] + lengths[:-1])


def _count(batches):
    """Arrow batches of language and text to the n-gram counts of each language in this task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang, text in zip(langs, texts):
            codes, _ = _codes([text])
            row = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for n in GRAMS:
                row += np.bincount(_gram_ids(codes, n), minlength=BUCKETS)
    for lang, row in counts.items():
        found = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(row[found])], ["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
                  sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (n-gram bucket by language).

    About ``sample`` rows of every language are used, chosen by a hash of key and text; all where there
    are fewer, so that a language stays known however rare it is.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    names = sorted(sizes)
    limit = F.map_from_arrays(F.lit(names), F.lit([min(1.0, sample / sizes[n]) * 2.0 ** 53 for n in names]))
    chosen = rows.filter(F.shiftrightunsigned(F.xxhash64(key, text), 11) < limit[F.col(lang)])
    total = (chosen.select(lang, text).mapInArrow(_count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BUCKETS, len(names)), 0.5)
    counts[total["gram"], np.searchsorted(names, total["lang"].to_numpy(str))] += total["n"]
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _log_odds(texts: list[str], logs: np.ndarray) -> np.ndarray:
    """Summed log-probabilities, text by language, looked up block by block."""
    codes, starts = _codes(texts)
    ends = np.append(starts[1:], len(codes) - 3)
    last = np.sort(np.concatenate([ends - 2, ends - 1]))                 # n-grams here would reach into the next text
    blanks, _ = _codes([""])
    total = np.zeros((len(texts), logs.shape[1]))
    step = max(1, CELLS // logs.shape[1])
    for first in range(0, len(codes) - 3, step):
        block = codes[first:first + step + 3]
        text = np.searchsorted(starts, first, "right") - 1               # the text that the block begins in
        later = starts[text + 1:np.searchsorted(starts, first + len(block) - 3)]
        cuts = np.concatenate([[0], later - first])
        blank = last[slice(*np.searchsorted(last, [first, first + len(block) - 3]))] - first
        for n in GRAMS:
            grams = _gram_ids(block, n)
            grams[blank] = _gram_ids(blanks, n)[0]
            total[text:text + len(cuts)] += np.add.reduceat(logs[grams], cuts, axis=0, dtype=np.float64)
    return total


def identify(docs: DataFrame, names: list[str], logs: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (probability of that language) and drop the text."""
    model = docs.sparkSession.sparkContext.broadcast((names, logs))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score") and c != text]

    def score(batches):
        names, logs = model.value
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            known = np.array([bool(names) and any(map(str.isalpha, t)) for t in texts], bool)
            best, sure = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for first, last in chunks(texts) if names else ():
                total = _log_odds(texts[first:last], logs)
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                best[first:last], sure[first:last] = odds.argmax(axis=1), 1 / odds.sum(axis=1)
            labels = [names[b] if k else "und" for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(labels, pa.string()), pa.array(np.where(known, sure, 0.0))], [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept, text).mapInArrow(score, schema)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a stable hash of the key puts a row into the fold kept out of training."""
    return F.crc32(key.cast("string")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is never learnt from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    names, logs = fit_languages(docs.filter(~held_out(F.col("doc_id"), 3, 1)))
    return identify(docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "text"), names, logs)
